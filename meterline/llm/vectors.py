"""Near-duplicate vectors by cosine within cells of spherical k-means.

The cells' centres are fitted on a bounded sample; every vector is assigned to
its nearest centre. A vector visits every other cell whose border is near enough
for a linked vector to lie beyond it, so that all pairs across borders meet.
Where vectors spread so widely that most visit most cells, they share one cell.
Within cells, blocks of vectors are multiplied in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import bucketed, components, cut, lowest_labels, table
from meterline.llm.simhash import whole_tiles

#: Vectors that the centres are fitted on, at most; each centre gets about 16 of them or more.
SAMPLE = 16_384
#: Cells with more vectors are sliced over several tasks.
SLICE = 4096


def units(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one in double precision; a row's largest component scales it first, so nothing overflows."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit centres that follow the mean direction of their vectors."""
    centres = sample[np.linspace(0, len(sample) - 1, min(cells, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def reach(threshold: float) -> float:
    """How far from a cell's border a unit vector may lie and still link with one beyond it.

    Borders pass through the origin, so a vector at the distance d is at least
    arcsin(d) away from all beyond, and links span at most arccos(threshold).
    """
    return float(np.sqrt(1 - min(max(threshold, 0.0), 1.0) ** 2)) + 1e-7


def cells_of(vectors: np.ndarray, centres: np.ndarray, overlap: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, home): the nearest cell of each unit vector, and those whose border lies within ``overlap``."""
    product = vectors @ centres.T
    home = product.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
    near = (product[np.arange(len(vectors)), home][:, None] - product) / apart[home] <= overlap
    near[np.arange(len(vectors)), home] = True
    row, cell = np.nonzero(near)
    return row, cell, cell == home[row]


def worthwhile(sample: np.ndarray, centres: np.ndarray, margin: float, n: int, slice_rows: int) -> bool:
    """Whether visits to cells move fewer of ``n`` vectors than slices that all meet; judged by a sample."""
    members = np.zeros(len(centres))
    for start in range(0, len(sample), 2048):
        members += np.bincount(cells_of(sample[start:start + 2048], centres, margin)[1], minlength=len(centres))
    members *= n / len(sample)
    return (members * np.ceil(members / slice_rows)).sum() < n * np.ceil(n / slice_rows)


def assign(classes: DataFrame, centres: dict[int, np.ndarray], overlap: float) -> DataFrame:
    """Every class in its cells; vectors of another length have cells of their own."""
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                vectors = part.column("vector").to_numpy(zero_copy_only=False)
                lengths = np.array([len(v) for v in vectors])
                for length in np.unique(lengths):
                    rows = np.flatnonzero(lengths == length)
                    row, cell, home = cells_of(units(vectors[rows]), shared.value.get(int(length), np.ones((1, length))), overlap)
                    own = part.take(pa.array(rows[row]))
                    yield pa.RecordBatch.from_arrays([pa.array(int(length) << 32 | cell.astype(np.int64)), pa.array(home), *own.columns], ["cell", "home", *own.schema.names])

    return classes.mapInArrow(run, f"cell long, home boolean, {', '.join(f'{name} {kind}' for name, kind in classes.dtypes)}")


def compare(cells: DataFrame, threshold: float, slice_rows: int) -> DataFrame:
    """(a, b, n) per tile: how many vectors a class links to, and a lower class of its group if there is one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in whole_tiles(batches, ["cell", "tile_a", "tile_b"], rows=2 * slice_rows):
            for low, high in zip(tiles["starts"], np.append(tiles["starts"][1:], len(tiles["cell"])), strict=True):
                tile = {name: column[low:high] for name, column in tiles.items() if name != "starts"}
                yield link_tile(tile, threshold)

    dealt = bucketed(cells, "cell", "representative", slice_rows)
    return dealt.select("cell", "tile_a", "tile_b", "slice", "home", "representative", "n", "vector").mapInArrow(run, "a long, b long, n long")


def link_tile(tile: dict[str, np.ndarray], threshold: float) -> pa.RecordBatch:
    """Blocked cosine products of one tile's home vectors with all of its vectors."""
    vectors, ids, part = units(tile["vector"]), tile["representative"], tile["slice"]
    across = tile["tile_a"][0] != tile["tile_b"][0]
    label, counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for own in np.unique(part):
        home = np.flatnonzero(tile["home"] & (part == own))
        others = np.flatnonzero((part != own) == across)
        facing, n = vectors[others].T, tile["n"][others]
        for start in range(0, len(home), 512):
            rows = home[start:start + 512]
            near = vectors[rows] @ facing >= threshold
            if not across:
                near[np.arange(len(rows)), np.searchsorted(others, rows)] = False
            counts[rows] = near @ n
            a, b = np.nonzero(near)
            if len(a):
                label = lowest_labels(len(ids), label[rows[a]], label[others[b]])[label]
    linked = np.flatnonzero((counts > 0) | (label != np.arange(len(ids))))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(counts[linked])], ["a", "b", "n"])


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, sample: int = SAMPLE, slice_rows: int = SLICE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per vector.

    Vectors link if their cosine is at least ``threshold``. Those that are null,
    empty, zero or hold null or non-finite components link with nothing, as do
    vectors of different lengths with each other and rows without an id, which are
    kept, each on its own. Equal vectors are compared once and all count. Repeated rows come back as often as they came; other columns are
    ignored.
    """
    column = F.col("vector")
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(column, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull()).withColumn("key", F.when(F.col("usable"), F.xxhash64("vector"))).withColumn("key2", F.when(F.col("usable"), F.xxhash64(F.lit(1), "vector")))
    classes = cut(rows.where("usable").groupBy("key", "key2").agg(F.min("vec_id").alias("representative"), F.count("*").alias("n"), F.first("vector").alias("vector")), "vectors")
    drawn = classes.orderBy(F.xxhash64("representative")).limit(sample).select("vector").toPandas()["vector"].to_numpy()
    total = classes.count()
    cells = int(np.ceil(np.sqrt(total)))
    centres = {}
    for length in {len(v) for v in drawn}:
        own = units([v for v in drawn if len(v) == length])
        fitted = fit_centres(own, max(1, min(cells, len(own) // 16)))
        if worthwhile(own, fitted, reach(threshold), total * len(own) // len(drawn), slice_rows):
            centres[length] = fitted
    found = cut(compare(assign(classes.select("representative", "n", "vector"), centres, reach(threshold)), threshold, slice_rows), "near")
    ends = components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n").alias("links"))
    groups = classes.select("key", "key2", "n", "representative").join(ends, F.col("representative") == F.col("node"), "left").join(counts, F.col("representative") == F.col("a"), "left")
    groups = cut(groups.select("key", "key2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "representative").alias("component")), "groups")
    result = rows.select("vec_id", "key", "key2").join(groups, ["key", "key2"], "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return near_duplicates(table(spark, folder, "embeddings"))
