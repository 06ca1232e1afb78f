"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared bit-sliced: the fingerprints of a bucket are stored
as vertical bit planes of 64 lanes, bitwise carry-save counters update 64
distances at once, and a block of lanes is abandoned as soon as all of them lie
beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import bucketed, components, cut, keyed, lowest_labels, table, word_blocks

#: A-Z to lower case, and every kind of white space to a blank.
LETTERS = bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
SEED = 42
#: Fingerprints with more company than this in a bucket are sliced over several tasks.
SLICE = 1024
FULL = np.uint64(2**64 - 1)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; zero without words."""
    ones, n, last = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for words in word_blocks(text or b"", LETTERS):
        words = last + words
        last = words[max(0, len(words) - shingle + 1):]
        hashes = np.array([digest(s, SEED) for s in map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))], np.uint64)
        ones += count_bits(hashes)
        n += len(hashes)
    if not n and last:
        return digest(b" ".join(last), SEED)
    return int(sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > n)))


def count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set, lowest bit first."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        block = hashes[start:start + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return ones


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc_id, bits) per document; a text that is null or blank has the fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(run, "doc_id long, bits long")


def near_pairs(prints: np.ndarray, starts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (i < j) of one group whose fingerprints differ in at most ``radius`` bits.

    ``prints`` are unsigned 64-bit fingerprints, those of a group together;
    ``starts`` holds each group's first row.
    """
    n = len(prints)
    sizes = np.diff(np.append(starts, n))
    blocks = -(-sizes // 64)
    first_block = np.cumsum(blocks) - blocks
    place = np.arange(n) - np.repeat(starts, sizes)
    block = np.repeat(first_block, sizes) + place // 64
    lane = (place % 64).astype(np.uint64)
    block_rows = np.flatnonzero(place % 64 == 0)
    gather = lambda bits: np.bitwise_or.reduceat(bits << lane, block_rows)
    planes = np.stack([gather((prints >> np.uint64(p)) & np.uint64(1)) for p in range(64)])
    present = gather(np.ones(n, np.uint64))
    n_blocks = np.repeat(first_block + blocks, sizes) - block  # each row meets its own block and those after it
    left, right = [], []
    edges = np.searchsorted(np.cumsum(n_blocks), np.arange(0, n_blocks.sum(), 1 << 19))
    for low, high in zip(edges, np.append(edges[1:], n), strict=True):
        count = n_blocks[low:high]
        row = np.repeat(np.arange(low, high), count)
        at = block[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        row, at, near = within_radius(prints, planes, present, row, at, radius)
        lanes = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, other = np.nonzero(lanes)
        i, j = row[hit], block_rows[at[hit]] + other
        left.append(i[i < j])
        right.append(j[i < j])
    return np.concatenate(left or [np.zeros(0, int)]), np.concatenate(right or [np.zeros(0, int)])


def within_radius(prints, planes, present, row, at, radius):
    """For each (row, block), the lanes within the radius; blocks without any are dropped on the way."""
    width = max(1, int(radius).bit_length())
    ahead = 2**width - 1 - radius  # counters start so that they overflow just beyond the radius
    counters = [np.full(len(row), FULL if ahead >> k & 1 else 0, np.uint64) for k in range(width)]
    over = ~present[at]
    for p in range(64):
        carry = planes[p, at] ^ (np.uint64(0) - ((prints[row] >> np.uint64(p)) & np.uint64(1)))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if p % 8 == 7:
            alive = over != FULL
            row, at, over, counters = row[alive], at[alive], over[alive], [c[alive] for c in counters]
    return row, at, ~over


def bands(radius: int) -> list[int]:
    """Bit masks of which every two fingerprints within the radius agree on at least one.

    The 64 bits are cut into ``radius + 2`` bands; at least two bands are free of differences.
    """
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(masks, 2)]


def links(classes: DataFrame, radius: int, slice_rows: int = SLICE) -> DataFrame:
    """Links (a, b) that connect all classes (representative, bits) within the radius of each other.

    Within a tile, linked classes are tied to the lowest of their group instead
    of being listed pair by pair.
    """
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in bands(radius)]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(mask).cast("long"))) for k, mask in enumerate(signed)))
    members = classes.select("representative", "bits", F.explode(keys).alias("band"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_tiles(batches, ["band", "tile_a", "tile_b"]):
            ids, prints = tile["representative"], tile["bits"].view(np.uint64)
            a, b = near_pairs(prints, tile["starts"], radius)
            label = lowest_labels(len(ids), a, b)
            tied = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[label[tied]])], ["a", "b"])

    return bucketed(members, "band", "representative", slice_rows).select("band", "tile_a", "tile_b", "representative", "bits").mapInArrow(run, "a long, b long").distinct()


def whole_tiles(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 1 << 15) -> Iterator[dict[str, np.ndarray]]:
    """Columns of about ``rows`` rows at a time, cut only between tiles; ``starts`` has each tile's first row."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        held = {name: np.concatenate([held[name], new[name]]) for name in new} if held else new
        if len(held[keys[0]]) < rows:
            continue
        starts = tile_starts(held, keys)
        if len(starts) > 1:
            yield {name: column[:starts[-1]] for name, column in held.items()} | {"starts": starts[:-1]}
            held = {name: column[starts[-1]:] for name, column in held.items()}
    if held and len(held[keys[0]]):
        yield held | {"starts": tile_starts(held, keys)}


def tile_starts(columns: dict[str, np.ndarray], keys: list[str]) -> np.ndarray:
    """The rows at which any of the key columns changes, and row zero."""
    changes = np.any([columns[key][1:] != columns[key][:-1] for key in keys], axis=0)
    return np.append(0, np.flatnonzero(changes) + 1)


def near_duplicates(docs: DataFrame, radius: int = 3, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc_id, bits, component_id) per document.

    ``component_id`` is the smallest doc_id reachable through fingerprints that
    differ in at most ``radius`` bits. Null and blank texts share the fingerprint
    zero and are linked like any other; repeated rows come back as often as they
    came; a row without an id belongs to its fingerprint's group; an empty table
    gives an empty result. Other columns are ignored.
    """
    prints = cut(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    classes = cut(prints.groupBy("bits").agg(F.min("doc_id").alias("representative")), "classes")
    ends = components(links(classes.where("representative IS NOT NULL"), radius))
    groups = cut(classes.join(ends, classes.representative == ends.node, "left").select("bits", F.coalesce("component", "representative").alias("component_id")), "groups")
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, radius: int = 3, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text", key: str | None = None) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; all columns stay.

    Of several rows with that id one stays; a row without an id stays only if its
    whole group has none. ``key`` names a column that differs in every row; without
    one, the rows are numbered first.
    """
    rows, key = keyed(docs, key)
    groups = near_duplicates(rows, radius, shingle, key, text_column).select(F.col("doc_id").alias("row"), "component_id")
    groups = cut(groups.join(rows.select(F.col(key).alias("row"), F.col(id_column).alias("id")), "row"), "members")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"))
    copies = groups.join(cut(first, "first"), "component_id").where("row != first.row")
    return rows.join(cut(copies.select(F.col("row").alias(key)), "copies"), key, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 bits apart."""
    groups = near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
