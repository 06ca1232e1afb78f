"""Find and remove documents that contain passages of a benchmark.

Each shard of training text gets a suffix array over its words. Every benchmark
window is binary-searched in it, which gives all places where the window occurs
verbatim; chained places make up the longest verbatim stretches. Words that no
benchmark item uses cannot be part of a match, so only runs of benchmark words
are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import ROW, cut, keyed, numbered, table, word_blocks

#: Words are runs of digits, letters and all bytes beyond ASCII; A-Z count as a-z.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
#: Benchmark text that is searched, and so broadcast, at a time.
BLOCK_BYTES = 16 << 20
#: Words of training text that share a suffix array.
SHARD_WORDS = 1 << 20


@dataclass
class Suffixes:
    """A block of benchmark text: its vocabulary and its distinct windows with the items that hold them."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray  # one row of word numbers per window, zero beyond its end
    lengths: np.ndarray
    items: list[str]
    holders: np.ndarray  # numbers of items, those of a window together
    first_holder: np.ndarray


def suffixes_of(rows: list[tuple[str | None, bytes]], window: int) -> Suffixes:
    """The windows of the given (item, text) rows; a shorter item is one window, one without words has none.

    Windows of an item without an id are searched like any other, but name no item.
    """
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[int]] = {}
    items = sorted({item for item, _ in rows if item is not None})
    number = {item: n for n, item in enumerate(items)}
    for item, text in rows:
        words = [vocabulary.setdefault(word, len(vocabulary) + 1) for block in word_blocks(text, LETTERS) for word in block]
        for start in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[start:start + window]), set()).update([number[item]] if item is not None else [])
    windows = np.zeros((len(found), window), np.int32)
    for n, words in enumerate(found):
        windows[n, :len(words)] = words
    counts = np.array([len(held) for held in found.values()], int)
    holders = np.array([item for held in found.values() for item in sorted(held)], int)
    return Suffixes(vocabulary, windows, np.count_nonzero(windows, axis=1), items, holders, np.append(0, np.cumsum(counts)))


def suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes that begin there, compared over ``depth`` words.

    Ranks double: a suffix's rank over 2h words is the pair of the ranks of its two halves.
    """
    rank, reach = words.astype(np.int64), 1
    while reach < depth:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:]
        pair = rank * (after.max(initial=0) + 1) + after
        rank = np.unique(pair, return_inverse=True)[1]
        reach *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


def search(words: np.ndarray, order: np.ndarray, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: for each window, the range of sorted suffixes that begin with it."""
    span = np.arange(windows.shape[1])
    inside = span < lengths[:, None]
    bounds = []
    for after in (False, True):
        low, high = np.zeros(len(windows), int), np.full(len(windows), len(order))
        while (low < high).any():
            middle = (low + high) // 2
            suffix = words[order[np.minimum(middle, len(order) - 1)][:, None] + span]
            differs = (suffix != windows) & inside
            at = differs.argmax(axis=1)[:, None]
            less = np.where(differs.any(axis=1), (np.take_along_axis(suffix, at, 1) < np.take_along_axis(windows, at, 1))[:, 0], after)
            less &= low < high
            low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(high, np.maximum(middle, low)))
        bounds.append(low)
    return bounds[0], bounds[1]


def occurrences(words: np.ndarray, block: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """All (place, window) pairs at which a benchmark window stands in the words of a shard."""
    none = np.zeros(0, int)
    if not len(block.windows) or not len(words):
        return none, none
    known = np.concatenate([[0], (words > 0).astype(np.int8), [0]])
    starts, ends = np.flatnonzero(np.diff(known) > 0), np.flatnonzero(np.diff(known) < 0)
    long = ends - starts >= block.lengths.min()
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return none, none
    # the runs of benchmark words stand one after another, each closed by a zero
    sizes = ends - starts + 1
    shift = starts - (np.cumsum(sizes) - sizes)
    place = np.arange(sizes.sum()) + np.repeat(shift, sizes)
    runs = np.append(words, 0)[place]
    width = block.windows.shape[1]
    order = suffix_array(runs, np.flatnonzero(runs), width)
    low, high = search(np.append(runs, np.zeros(width, runs.dtype)), order, block.windows, block.lengths)
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    return place[order[at]], window


RESULT = "doc_id long, n_words long, matches array<struct<start:int,length:int>>, items array<string>"


def search_shard(ids: list, shard: list[np.ndarray], block: Suffixes) -> pa.RecordBatch:
    """Matches and items of some documents, given as word numbers."""
    sizes = np.array([len(words) for words in shard], int)
    first = np.append(0, np.cumsum(sizes + 1))  # a zero ends each document
    place, window = occurrences(np.concatenate([part for words in shard for part in (words, [0])]), block)
    doc = np.searchsorted(first, place, side="right") - 1
    # chain overlapping occurrences to stretches
    order = np.argsort(place, kind="stable")
    start, reach, owner = place[order], np.maximum.accumulate((place + block.lengths[window])[order]), doc[order]
    opens = np.append(True, start[1:] > reach[:-1])[:len(start)]
    begin = start[opens]
    end = reach[np.append(np.flatnonzero(opens)[1:], len(start)) - 1] if len(start) else start
    matches = [[] for _ in ids]
    for d, a, b in zip(owner[opens].tolist(), begin.tolist(), end.tolist(), strict=True):
        matches[d].append({"start": a - int(first[d]), "length": b - a})
    items: list[set[str]] = [set() for _ in ids]
    for d, w in np.unique(np.stack([doc, window], axis=1), axis=0).tolist():
        items[d].update(block.items[n] for n in block.holders[block.first_holder[w]:block.first_holder[w + 1]])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(sizes), pa.array(matches, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
        ["doc_id", "n_words", "matches", "items"],
    )


def search_block(docs: DataFrame, block: Suffixes) -> DataFrame:
    """Search one block of the benchmark in documents (doc_id, text): see ``RESULT``."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        number = known.vocabulary.get
        ids, shard, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                parts = [np.fromiter((number(word, 0) for word in words), np.int32, len(words)) for words in word_blocks(text.as_py() or b"", LETTERS)]
                ids.append(doc_id.as_py())
                shard.append(np.concatenate(parts) if parts else np.zeros(0, np.int32))
                held += len(shard[-1])
                if held >= SHARD_WORDS:
                    yield search_shard(ids, shard, known)
                    ids, shard, held = [], [], 0
        if ids:
            yield search_shard(ids, shard, known)

    return docs.mapInArrow(run, RESULT)


def benchmark_blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[Suffixes]:
    """The benchmark in blocks of bounded size, read one partition at a time."""
    rows, held = [], 0
    for item, text in items.toLocalIterator():
        rows.append((item, bytes(text)))
        held += len(text)
        if held >= block_bytes:
            yield suffixes_of(rows, window)
            rows, held = [], 0
    yield suffixes_of(rows, window)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Verbatim benchmark passages in every document.

    One row (doc_id, n_words, matches, items) per document: ``matches`` are the
    stretches of words (start, length) covered by benchmark windows, ``items`` the
    ids of the items whose windows occur. An item shorter than a window counts as
    a whole; one without an id is matched but not listed. Null and empty texts have no words; repeated rows come back as often
    as they came; other columns are ignored. A benchmark of more than
    ``block_bytes`` is searched in several passes whose matches are merged.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    items = benchmark.where(F.col(text_column).isNotNull()).select(F.col(item_column).cast("string"), F.col(text_column).cast("binary"))
    blocks = benchmark_blocks(items, window, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return search_block(docs, first)
    docs = numbered(docs)
    passes = [search_block(docs.select(ROW, "text"), block).withColumnRenamed("doc_id", ROW) for block in chain([first, second], blocks)]
    merged = passes[0]
    for further in passes[1:]:
        merged = merged.union(further)
    merged = merged.groupBy(ROW).agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    merged = docs.select(ROW, "doc_id").join(merged, ROW)
    return merged.select("doc_id", "n_words", F.expr(MERGE_STRETCHES).alias("matches"), "items")


#: Overlapping and touching stretches become one.
MERGE_STRETCHES = """
aggregate(array_sort(matches), CAST(array() AS ARRAY<STRUCT<start:INT,length:INT>>), (done, m) ->
  CASE WHEN size(done) > 0 AND m.start <= element_at(done, -1).start + element_at(done, -1).length
       THEN concat(slice(done, 1, size(done) - 1), array(named_struct(
              'start', element_at(done, -1).start,
              'length', greatest(element_at(done, -1).length, m.start + m.length - element_at(done, -1).start))))
       ELSE concat(done, array(m)) END)
"""


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text", key: str | None = None) -> DataFrame:
    """The documents without those that hold a benchmark passage; all columns stay.

    ``key`` names a column that differs in every row; without one, the rows are numbered first.
    """
    rows, key = keyed(docs, key)
    leaks = find_leaks(rows, benchmark, window, id_column=key, text_column=text_column).where("size(matches) > 0")
    return rows.join(cut(leaks.select(F.col("doc_id").alias(key)), "leaks"), key, "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every document, by windows of 10 words."""
    leaks = find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return leaks.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(matches, 0L, (n, m) -> n + m.length) AS n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(matches) > 0 AS contaminated",
        "matches",
    )
