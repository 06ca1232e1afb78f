"""Conversations that begin alike, as the trie of their beginnings.

Every beginning of a conversation has a digest that continues that of the beginning
before it. Most beginnings belong to one conversation only. A count-min sketch of all
digests proves that without a shuffle: an estimate of one is never too low. From the
first such beginning on, the rest of a conversation is a branch of its own and is
written where it stands; only beginnings that may be shared are brought together and
counted exactly. Texts stay where they are, only their digests move.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.frames import cut

#: Digest of the beginning without turns, which all conversations share.
ROOT = bytes(16)
#: Rows of the sketch; each uses another 32 bits of a digest.
HASHES = 4
#: The most counters in a row of the sketch, and so its size in bytes.
SKETCH_CELLS = 1 << 24
#: Counters that are merged together.
SLICE = 1 << 16
BLOCK = 1 << 15
EMPTY = hashlib.sha256(b"").hexdigest()


def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes, int, bool]]]:
    """Blocks of beginnings (conversation, depth, digest, bytes of the last text, whether it is the whole conversation).

    The batches hold (conversation, digest of a turn, its bytes) in order; a row
    without a digest opens a conversation and adds no turn.
    """
    block: list[tuple[int, int, bytes, int, bool]] = []
    last = None
    for batch in batches:
        for conversation, turn, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if last is None or conversation != last[0]:
                if last:
                    block.append((*last, True))
                last = (conversation, 0, ROOT, 0)
            if turn is not None:
                block.append((*last, False))
                last = (conversation, last[1] + 1, hashlib.md5(last[2] + turn, usedforsecurity=False).digest(), size)
            if len(block) >= BLOCK:
                yield block
                block = []
    if last:
        yield [*block, (*last, True)]


def cells(block: list[tuple], width: int) -> np.ndarray:
    """The counter of each digest in every row of the sketch."""
    return np.frombuffer(b"".join(row[2] for row in block), "<u4").reshape(-1, HASHES) & (width - 1)


def sketch_of(turns: DataFrame, width: int) -> np.ndarray:
    """Count-min sketch of all beginnings; as only one and more matter, counters stop at two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((HASHES, width), np.uint8)
        for block in beginnings(batches):
            for row, found in zip(counters, cells(block, width).T, strict=True):
                at, n = np.unique(found, return_counts=True)
                row[at] = np.minimum(row[at] + np.minimum(n, 2), 2)
        for number, part in enumerate(counters.reshape(-1, min(SLICE, width))):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([zlib.compress(part.tobytes(), 1)])], ["slice", "counters"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = None, None
        for batch in batches:
            for other, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                part = np.frombuffer(zlib.decompress(packed), np.uint8)
                if other == number:
                    total = np.minimum(total + part, 2)
                    continue
                if number is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([total.tobytes()])], ["slice", "counters"])
                number, total = other, part
        if number is not None:
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([total.tobytes()])], ["slice", "counters"])

    schema = "slice int, counters binary"
    parts = turns.mapInArrow(count, schema).repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, schema)
    sketch = np.zeros((HASHES * width // min(SLICE, width), min(SLICE, width)), np.uint8)
    for part in parts.collect():
        sketch[part.slice] = np.frombuffer(part.counters, np.uint8)
    return sketch.reshape(HASHES, width)


def screened(turns: DataFrame, width: int) -> DataFrame:
    """Beginnings that may be shared, and one row with the first and last depth of each conversation's own branch.

    Columns: conv_id, depth, prefix, n_bytes, whole, branch_end; a branch has no prefix.
    """
    sketch = turns.sparkSession.sparkContext.broadcast(sketch_of(turns, width))
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("prefix", pa.binary()), ("n_bytes", pa.int64()), ("whole", pa.bool_()), ("branch_end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, branch = sketch.value, None
        for block in beginnings(batches):
            estimates = np.min([row[at] for row, at in zip(counters, cells(block, width).T, strict=True)], axis=0)
            rows = []
            for (conversation, depth, prefix, size, whole), estimate in zip(block, estimates.tolist(), strict=True):
                if branch is None and estimate == 1:
                    branch = depth
                if branch is None:
                    rows.append((conversation, depth, prefix, size, whole, None))
                elif whole:
                    rows.append((conversation, branch, None, 0, True, depth))
                if whole:
                    branch = None
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)] if rows else [pa.array([], field.type) for field in schema], schema=schema)

    return turns.mapInArrow(run, "conv_id long, depth int, prefix binary, n_bytes long, whole boolean, branch_end int")


def digests_of_members(members: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): a digest of the conversations (prefix, conv_id) of each prefix, in order of their ids.

    Ids stream through the digest in sorted order, so a prefix with very many takes no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for prefix, conversation in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if prefix == current:
                    digest.update(b",%d" % conversation)
                    continue
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = prefix, hashlib.sha256(b"%d" % conversation)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done, strict=True)], ["prefix", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["prefix", "ends_sha256"])

    return members.select("prefix", "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id").mapInArrow(run, "prefix binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, sketch_cells: int = SKETCH_CELLS, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    conv_id and depth name a node: the first ``depth`` turns of its smallest member.
    ``parent_conv_id`` is the smallest member of the node above, null at the root.
    ``n_convs`` counts the members, ``n_children`` the nodes right below, ``n_leaves``
    the nodes without children in the subtree, the node itself included.
    ``saved_bytes`` says how much text the subtree saves if every node's last turn is
    kept once. ``ends_sha256`` digests the ids of members that end at the node.

    Turns come in the order of their number, those without one first; of turns with
    one number the order is arbitrary but fixed. A null role or text counts as empty.
    Rows without a conversation id belong to no conversation and are left out.
    ``conversations`` names conversations (by the same id column) that may have no
    turns. Without any conversation the result is empty. Other columns are ignored.

    ``sketch_cells`` bounds the sketch, which is broadcast: four bytes a cell. Beyond it
    more beginnings are counted exactly; the result is the same.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role_column, text_column))
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.col(turn_column).alias("turn"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    if conversations is not None:
        opened = conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(opened, allowMissingColumns=True)
    rows = cut(rows, "turns")
    width = 1 << min((4 * rows.count()).bit_length(), sketch_cells.bit_length() - 1)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "digest").select("conv_id", "digest", "n_bytes")
    found = cut(screened(ordered, width), "beginnings")

    shared, branches = found.where("prefix IS NOT NULL"), found.where("prefix IS NULL")
    nodes = cut(shared.groupBy("prefix").agg(F.min("conv_id").alias("first"), F.expr("count(*) = count_if(whole) AS childless")), "nodes")
    # Popular beginnings are hot keys here; adaptive execution splits them, as each has one row in ``nodes``.
    placed = shared.join(nodes, "prefix").unionByName(branches.withColumns({"first": F.col("conv_id"), "childless": F.lit(True)}))
    placed = placed.withColumn("own", F.col("first") == F.col("conv_id"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    placed = cut(
        placed.select(
            "*",
            F.lag("first").over(path).alias("parent"),
            F.coalesce(F.lead("own").over(path), F.lit(False)).cast("long").alias("children"),
            F.max(F.expr("whole AND own AND childless")).over(Window.partitionBy("conv_id")).cast("long").alias("leaves"),
            F.sum(F.expr("CASE WHEN own THEN 0 ELSE n_bytes END")).over(Window.partitionBy("conv_id").orderBy(F.desc("depth"))).alias("saved"),
        ),
        "paths",
    )
    counted = placed.where("prefix IS NOT NULL").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"),
    )
    ends = digests_of_members(shared.where("whole"))
    counted = counted.join(ends, "prefix", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY))).drop("prefix")
    own = placed.where("prefix IS NULL").withColumn("at", F.explode(F.sequence("depth", "branch_end"))).select(
        "conv_id", F.col("at").alias("depth"), F.expr("CASE WHEN at = depth THEN parent ELSE conv_id END AS parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.expr("CAST(at < branch_end AS BIGINT) AS n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_bytes"),
        F.expr(f"CASE WHEN at = branch_end THEN sha2(CAST(conv_id AS STRING), 256) ELSE '{EMPTY}' END AS ends_sha256"),
    )
    return counted.unionByName(own).withColumn("depth", F.col("depth").cast("long"))
