"""Passages that stand, nearly alike, in several documents.

Two such passages share a run of words without a change; how long it is at least
follows from the similarity. All runs of a document that share a min-hash form one
compact window: a node of a Cartesian tree over the hashes of its words. Texts with a
common min-hash therefore include all that share a passage. They all meet, and their
shingles decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import bucketed, by_place, components, cut, table, word_blocks
from meterline.llm.simhash import LETTERS

SHINGLE = 5
WORD = r"[^\x20\x09-\x0D]+"
#: Tells equal rows apart: where each one stands in the table.
PLACE = "_place"
#: All texts that share a min-hash are compared whole up to this number; beyond it, the words around it are compared first.
FEW = 20
#: How many texts with one min-hash a task compares with as many others at a time.
SLICE = 500
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words."""
    parts = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in word_blocks(text, LETTERS)]
    words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    n = max(0, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(size):
        mixed = mixed * MULTIPLIERS[0] + words[k:n + k]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def min_hashes(values: np.ndarray, function: int) -> np.ndarray:
    """The values of one hash function for all shingles."""
    mixed = (values ^ MULTIPLIERS[-1 - function]) * MULTIPLIERS[function]
    mixed ^= mixed >> np.uint64(32)
    return mixed * MULTIPLIERS[1]


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The best value of every ``width`` consecutive ones."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def compact_windows(hashes: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """(left, lowest, right) of all Cartesian tree nodes that span ``width`` hashes or more.

    Every subsequence that lies within left and right and holds ``lowest`` has
    its first minimum there. A node that wide is the minimum of some ``width``
    consecutive hashes, and so are the smaller hashes that bound it; the tree is
    built over those few alone.
    """
    if len(hashes) < width:
        return []
    lowest = sliding(np.minimum, hashes, width)
    around = np.pad(lowest, width - 1, constant_values=lowest.min())
    places = np.flatnonzero(sliding(np.maximum, around, width) == hashes)
    windows, path = [], []  # the path holds (left, place, hash) with growing hashes
    for place, value in [*zip(places.tolist(), hashes[places].tolist(), strict=True), (len(hashes), -1)]:
        while path and path[-1][2] > value:
            left, low, _ = path.pop()
            if place - left >= width:
                windows.append((left, low, place))
        path.append((path[-1][1] + 1 if path else 0, place, value))
    return windows


def needed(width: int, similarity: float) -> int:
    """How many of ``width`` shingles match at least if two passages of that length have the Jaccard similarity."""
    return int(np.ceil(width * 2 * similarity / (1 + similarity) - 1e-9))


def unchanged_words(width: int, similarity: float) -> int:
    """The length of a run of words that any two similar passages of ``width`` shingles or more share.

    Wherever a run ends within a passage, all shingles across that place are lost, so
    few places can be changed. (A passage that repeats its own phrases may do with less.)
    """
    runs = []
    for n in range(width, 5 * width):
        same = needed(n, similarity)
        runs.append(-(-same // (1 + (n - same) // (SHINGLE - 1))))
    return min(runs) + SHINGLE - 1


def windows_of(docs: DataFrame, words: int, run_words: int) -> DataFrame:
    """(place, hash, at) of every document (place, text) with ``words`` words: the lowest hash of each run of ``run_words``, and where it stands."""
    size = run_words // 2 + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, lows, ats = [], [], []
            for place, text in zip(batch.column(0), batch.column(1), strict=True):
                hashes = min_hashes(shingles(text.as_py() or b"", size), 0)
                if len(hashes) + size - 1 >= words:
                    at = np.array(sorted(low for _, low, _ in compact_windows(hashes, run_words - size + 1)), np.int32)
                    at = at[np.flatnonzero(np.diff(hashes[at], prepend=~hashes[at[:1]]))]  # ties continue a window
                    places.append(np.full(len(at), place.as_py()))
                    lows.append(hashes[at].view(np.int64))
                    ats.append(at)
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (places, lows, ats)], ["place", "hash", "at"])

    return docs.mapInArrow(run, "place long, hash long, at int")


def places_of(wanted: np.ndarray, ranked: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where a text, sorted as ``ranked`` by ``order``, holds the wanted shingles."""
    wanted = np.unique(wanted)
    first = np.searchsorted(ranked, wanted)
    counts = np.searchsorted(ranked, wanted, "right") - first
    return np.sort(order[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())])


def stretches(places: np.ndarray, width: int, similarity: float) -> list[tuple[int, int]]:
    """The stretches in which matches, standing at ``places``, fill enough of every ``width`` shingles.

    Two passages of one length have the Jaccard similarity s if 2s / (1 + s) of their shingles match.
    """
    need = needed(width, similarity)
    reach = places[need - 1:] - places[:max(0, len(places) - need + 1)]
    good = np.flatnonzero(reach < width)
    starts, ends = places[good], places[good + need - 1] + 1
    new = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return [*zip(starts[[0, *new]].tolist(), ends[[*(new - 1), -1]].tolist(), strict=True)] if len(good) else []


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """The similarity of two passages' shingle sets."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def densest(places: np.ndarray, width: int, n: int) -> tuple[int, int]:
    """The ``width`` of a text's ``n`` shingles with the most matches."""
    start = int(places[(np.searchsorted(places, places + width) - np.arange(len(places))).argmax()])
    return max(0, min(start, n - width)), min(start + width, n)


def widened(stretch: tuple[int, int], width: int, n: int) -> tuple[int, int]:
    """The stretch with as many neighbours among ``n`` shingles as it lacks to ``width``, as a passage may begin or end with a change."""
    start = max(0, min(stretch[0], n - width))
    return start, max(stretch[1], min(start + width, n))


def shared_passages(own: np.ndarray, other: np.ndarray, order: np.ndarray, width: int, similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """(start, end, other start, other end, similarity) of near-duplicate passages, in shingles.

    A stretch of ``own`` whose shingles stand in ``other`` is compared with the one
    stretch of ``other`` that holds most of them; if the whole is too different, then
    its best ``width`` shingles. What that place doesn't explain is compared again, as
    it may come from elsewhere. ``order`` sorts ``other``.
    """
    ranked = other[order]
    matches = ranked[np.minimum(np.searchsorted(ranked, own), len(ranked) - 1)] == own
    left = stretches(np.flatnonzero(matches), width, similarity)
    length = lambda stretch: stretch[1] - stretch[0]
    while left:
        start, end = left.pop()
        there = max(stretches(places_of(own[start:end], ranked, order), width, similarity), key=length, default=None)
        if there is None:
            continue
        held = start + np.flatnonzero(np.isin(own[start:end], other[slice(*there)]))
        here = max(stretches(held, width, similarity), key=length, default=None)
        if here is None:
            continue
        left += [(start, here[0]), (here[1], end)]
        here, there = widened(here, width, len(own)), widened(there, width, len(other))
        alike = jaccard(own[slice(*here)], other[slice(*there)])
        if alike < similarity:
            here = densest(held, width, len(own))
            there = densest(places_of(own[slice(*here)], ranked, order), width, len(other))
            alike = jaccard(own[slice(*here)], other[slice(*there)])
        if length(here) >= width and alike >= similarity:
            yield *here, *there, alike


def equal_texts(texts: DataFrame) -> DataFrame:
    """(place, doc_id, source, source_doc_id, n_words) of every text that stands earlier in the table, with its first place."""
    digests = cut(texts.where("text IS NOT NULL").selectExpr("place", "doc_id", "unhex(md5(text)) AS digest", f"regexp_count(CAST(text AS STRING), r'{WORD}') AS n_words"), "digests")
    first = digests.groupBy("digest").agg(F.min(F.struct("place", "doc_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    found = digests.join(first, "digest").where("place > first.place")
    return found.selectExpr("place", "doc_id", "first.place AS source", "first.doc_id AS source_doc_id", "CAST(n_words AS BIGINT) AS n_words")


def surroundings(tiles: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """(hash, tile_a, tile_b, place, around): the shingles around each place that a tile's min-hash has in a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, held, text in zip(*batch.columns, strict=True):
                values = shingles(text.as_py()).astype(np.uint32)
                found = {(h["hash"], h["tile_a"], h["tile_b"], place.as_py(), values[max(0, h["at"] - width):h["at"] + width].tobytes()) for h in held.as_py()}
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)], ["hash", "tile_a", "tile_b", "place", "around"])

    grouped = tiles.groupBy("place").agg(F.collect_list(F.struct("hash", "at", "tile_a", "tile_b")).alias("held"))
    return grouped.join(texts.select("place", "text"), "place").mapInArrow(run, "hash long, tile_a int, tile_b int, place long, around binary")


def in_common(parts: list[np.ndarray]) -> np.ndarray:
    """How many different shingles every two of the parts share."""
    row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    _, column, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    row, column = row[counts[column] > 1], shared[column[counts[column] > 1]]
    common = np.zeros((len(parts), len(parts)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = (column >= start) & (column < start + 4096)
        held = np.zeros((len(parts), 4096), np.float32)
        held[row[here], column[here] - start] = 1
        common += held @ held.T
    return common


def connecting(parts: list[np.ndarray], width: int, similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of similar parts that connect all parts which any similar pairs connect, each with the first one if they can."""
    near = in_common(parts) >= needed(width, similarity)
    waiting = np.ones(len(parts), bool)
    for root in range(len(parts)):
        reached = [root] if waiting[root] else []
        waiting[reached] = False
        for one in reached:  # grows on the way
            order = np.argsort(parts[one], kind="stable")
            for other in np.flatnonzero(near[one] & waiting).tolist():
                if any(shared_passages(parts[other], parts[one], order, width, similarity)):
                    waiting[other] = False
                    reached.append(other)
                    yield one, other


def links_of_many(holders: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """(place, source): links that connect the texts around min-hashes which very many texts have."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place")
        places = tile["place"].to_numpy()
        heads: dict[bytes, int] = {}  # equal surroundings are compared once
        head = [heads.setdefault(around, n) for n, around in enumerate(tile["around"].to_pylist())]
        kept = [*heads.values()]
        near = [(kept[a], kept[b]) for a, b in connecting([np.frombuffer(around, np.uint32) for around in heads], width, similarity)]
        a, b = np.array([*near, *zip(head, range(len(head)), strict=True)], np.int64).reshape(-1, 2).T
        return pa.table({"place": np.maximum(places[a], places[b]), "source": np.minimum(places[a], places[b])})

    tiles = bucketed(holders.select("hash", "place", "at"), "hash", "place", SLICE)
    return surroundings(tiles, texts, width).groupBy("hash", "tile_a", "tile_b").applyInArrow(run, "place long, source long").where("place > source")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(source, place, doc_id, source_doc_id, text, source_text) of the pairs (place, source), with each source's rows together.

    Both sides rename all columns: the texts are then dealt out in equal steps, which Spark runs only once.
    """
    own, other = (texts.select(*(F.col(c).alias(f"{side}_{c}") for c in ("place", "doc_id", "text"))) for side in ("own", "source"))
    both = pairs.join(own, F.col("place") == F.col("own_place")).join(other, F.col("source") == F.col("source_place"))
    return both.select("source", "place", F.col("own_doc_id").alias("doc_id"), "source_doc_id", F.col("own_text").alias("text"), "source_text")


def with_class(passages: DataFrame) -> DataFrame:
    """The passages with ``class_id``, the smallest id among all documents that links lead to, instead of the places."""
    classes = components(passages.select(F.col("place").alias("a"), F.col("source").alias("b")))
    members = passages.join(classes.withColumnRenamed("node", "place"), "place").drop("place", "source")
    smallest = members.groupBy("component").agg(F.min(F.least("doc_id", "source_doc_id")).alias("class_id"))
    return members.join(smallest, "component").drop("component")


def find_repeated_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, source_doc_id, start, n_words, source_start, source_n_words, similarity, class_id) of repeated passages.

    A passage has at least ``words`` words and shares its 5-word shingles with a
    passage of ``source_doc_id``, an earlier row of the table. Every two texts that share
    one are listed, unless more than ``FEW`` hold the same words: then as many links are
    listed as connect them all. ``class_id`` is the smallest id of all documents that are
    connected. A text that equals an earlier one is listed once, as a whole, with the
    first such row. Documents without such a passage don't appear; null and short texts
    have none. Every row is compared, also those whose id is missing or comes twice;
    other columns are ignored.
    """
    width = words - SHINGLE + 1
    texts = by_place(docs, PLACE).select(F.col(PLACE).alias("place"), F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    copies = cut(equal_texts(texts), "copies")
    different = texts.select("place", "text").join(copies.select("place"), "place", "left_anti")
    windows = cut(windows_of(different, words, unchanged_words(width, similarity)), "windows")
    known = windows.groupBy("hash").agg(F.min("place").alias("low"), F.max("place").alias("high"), F.count("*").alias("n")).where("low < high").select("hash", "n")
    holders = cut(windows.join(cut(known, "shared"), "hash"), "holders")
    few = holders.where(F.col("n") <= FEW).select("hash", "place").distinct()
    met = few.join(few.withColumnRenamed("place", "source"), "hash").where("place > source").select("place", "source")
    many = links_of_many(holders.where(F.col("n") > FEW), texts, width, similarity)
    pairs = cut(met.union(many).distinct(), "pairs")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None  # rows of one source follow each other
        for batch in batches:
            rows = []
            for source, place, doc_id, source_id, text, source_text in zip(*batch.columns, strict=True):
                if source != known:
                    known, other = source, shingles(source_text.as_py())
                    order = np.argsort(other, kind="stable")
                found = shared_passages(shingles(text.as_py()), other, order, width, similarity)
                rows += [(place.as_py(), source.as_py(), doc_id.as_py(), source_id.as_py(), a, b - a + SHINGLE - 1, c, d - c + SHINGLE - 1, alike) for a, b, c, d, alike in found]
            columns = list(zip(*rows, strict=True)) or [()] * 9
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 8 + [pa.float64()], strict=True)], ["place", "source", "doc_id", "source_doc_id", "start", "n_words", "source_start", "source_n_words", "similarity"])

    schema = "place long, source long, doc_id long, source_doc_id long, start long, n_words long, source_start long, source_n_words long, similarity double"
    passages = with_texts(pairs, texts).mapInArrow(confirm, schema)
    whole = copies.where(F.col("n_words") >= words).selectExpr("place", "source", "doc_id", "source_doc_id", "0L AS start", "n_words", "0L AS source_start", "n_words AS source_n_words", "1D AS similarity")
    return with_class(cut(passages.unionByName(whole), "passages"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one, at a similarity of 0.8 or more."""
    return find_repeated_passages(table(spark, folder, "documents"))
