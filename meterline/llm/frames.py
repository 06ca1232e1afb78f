"""Small helpers that the corpus operators share: tables, lineage cuts, buckets and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import new_store_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame, label: str = "cut") -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later steps then survive lost executors without recomputing what led here,
    and Spark knows the table's true size when it chooses how to join.
    """
    path = new_store_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: The column that ``numbered`` adds.
ROW = "_row"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row, written so that all later reads agree on it."""
    return cut(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keyed(df: DataFrame, key: str | None = None) -> tuple[DataFrame, str]:
    """``df`` with a key that differs in every row, and its name: the given column, or a number that ``numbered`` writes."""
    if key:
        return df, key
    name = next(name for n in range(len(df.columns) + 1) if (name := f"{ROW}{n or ''}") not in df.columns)
    return cut(df.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def by_place(df: DataFrame, name: str) -> DataFrame:
    """``df`` with each row's place in its files as the number ``name``, so that nothing has to be written.

    That is for a table as it is read from Parquet files; rows of any other frame are
    numbered and written. The files' own numbers are broadcast, one row a file; Spark's
    driver lists all files anyway.
    """
    file, place = f"{name}_file", f"{name}_place"
    try:
        found = df.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    except AnalysisException:
        return cut(df.withColumn(name, F.monotonically_increasing_id()), "numbered")
    files = cut(found.select(file).distinct().withColumn(name, F.row_number().over(Window.orderBy(file))), "files")
    return found.join(F.broadcast(files), file).select(*df.columns, (F.shiftleft(F.col(name).cast("long"), 36) + F.col(place)).alias(name))


def word_blocks(text: bytes, letters: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded length, so that a huge text never needs one list.

    ``letters`` is a translation table that maps every separator to a blank.
    """
    text = text.translate(letters)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def bucketed(members: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Deal the members of every key with company into tiles of at most about ``2 * limit`` rows.

    A key with more than ``limit`` members is sliced, and every pair of slices
    meets in one tile, so all pairs of a hot key still meet but no task holds
    the whole key. Adds ``slice``, ``tile_a`` and ``tile_b``; a pair counts once
    if it is taken from tile (a, b) with one member of each slice. Rows of a
    tile come together, sorted within their partition.
    """
    sizes = cut(members.groupBy(key).agg(F.count("*").alias("n_members")).where("n_members > 1"), "buckets")
    slices = f"CAST(ceil(n_members / {limit}) AS INT)"
    return (
        members.join(sizes, key)
        .withColumn("n_slices", F.expr(slices))
        .withColumn("slice", F.expr(f"CAST(pmod(xxhash64({member}, 7), n_slices) AS INT)"))
        .withColumn("other", F.explode(F.expr("sequence(0, n_slices - 1)")))
        .withColumn("tile_a", F.least("slice", "other"))
        .withColumn("tile_b", F.greatest("slice", "other"))
        .drop("n_members", "n_slices", "other")
        .repartition(key, "tile_a", "tile_b")
        .sortWithinPartitions(key, "tile_a", "tile_b")
    )


def lowest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` items linked by the pairs (a, b), the lowest item that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node reachable. Each round points every node
    at its smallest neighbour, follows the pointers to their ends and merges
    what now coincides, so the rounds grow with the logarithm of the input. All
    tables stay distributed; a node with very many links is only ever counted
    by partial aggregation or joined to a table that holds it once.
    """
    links = cut(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    labels = cut(links.select(F.col("high").alias("node")).union(links.select("low")).distinct().withColumn("component", F.col("node")), "labels")
    while not links.isEmpty():
        parents = cut(links.groupBy("high").agg(F.min("low").alias("parent")), "parents")
        moved = True
        while moved:
            above = parents.select(F.col("high").alias("parent"), F.col("parent").alias("grandparent"))
            jumped = cut(parents.join(above, "parent", "left").select("high", F.coalesce("grandparent", "parent").alias("parent"), F.col("grandparent").isNotNull().alias("moved")), "parents")
            moved = not jumped.where("moved").isEmpty()
            parents = jumped.drop("moved")
        labels = cut(
            labels.join(parents.withColumnRenamed("high", "component"), "component", "left").select("node", F.coalesce("parent", "component").alias("component")), "labels"
        )
        upper = parents.select("high", F.col("parent").alias("high_end"))
        lower = parents.select(F.col("high").alias("low"), F.col("parent").alias("low_end"))
        ends = links.join(upper, "high").join(lower, "low", "left").select("high_end", F.coalesce("low_end", "low").alias("low_end"))
        links = cut(
            ends.where("high_end != low_end").select(F.greatest("high_end", "low_end").alias("high"), F.least("high_end", "low_end").alias("low")).distinct(), "links"
        )
    return labels
