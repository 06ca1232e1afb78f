"""Remove text that already stands, byte for byte, in an earlier document.

Equal suffixes are found with a difference cover. Of every 21 positions five are
sampled, chosen so that any two equal strings have a sampled position at the same
distance from their starts. Each sampled suffix is named by its first bytes, and
sorting the names shows which stand in several documents. Only the suffixes next to
such a position can repeat, so only these are merged into the final order, where
suffixes with equal beginnings are neighbours. A repeat counts from a fixed length
on, so no suffix is followed beyond it.

Documents lie in blocks of bounded size. A block sends its names, packed and each
once, to the part of the sorted order that they belong to, and gets back one bit for
each. Texts are written once, bucketed by block, and never shuffled.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import cut, table
from meterline.session import new_store_root

PERIOD = 21
#: Every distance below PERIOD, taken modulo PERIOD, is the difference of two of these.
COVER = [0, 1, 4, 14, 16]
BLOCK_BYTES = 8 << 20
PART_BYTES = 32 << 20
RESULT = "doc_id long, n_bytes long, runs array<struct<start: int, stop: int>>, kept binary"


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def unsqueeze(packed: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers that ``squeeze`` packed."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


class Names:
    """Names of strings in one block, each once, in the order of their parts, with the first document that holds it.

    The strings must come in the order of their documents.
    """

    def __init__(self, part: np.ndarray, name: np.ndarray, doc: np.ndarray):
        order = np.lexsort((name, part))  # stable, so the first document stays first
        part, name, sorted_doc = part[order], name[order], doc[order]
        new = np.ones(len(order), bool)
        new[1:] = (part[1:] != part[:-1]) | (name[1:] != name[:-1])
        self.part, self.name, self.first = part[new], name[new], sorted_doc[new]
        self.several = sorted_doc[np.append(new[1:], True)[:len(new)]] > self.first
        self.place = np.empty(len(order), np.int64)  # of every given string among the names
        self.place[order] = np.cumsum(new) - 1

    def packed(self, block: int, with_docs: bool) -> Iterator[tuple]:
        """(part, block, n, names, docs) of every part with names."""
        edges = np.append(np.flatnonzero(np.append(True, self.part[1:] != self.part[:-1])[:len(self.part)]), len(self.part))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            steps = np.diff(self.name[low:high], prepend=self.name.dtype.type(0))
            yield int(self.part[low]), block, high - low, squeeze(steps), squeeze(self.first[low:high]) if with_docs else None


def name_strings(text: bytes, at: np.ndarray, length: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """(part, 64-bit name) of the strings of ``length`` bytes at the given places; eight more bytes must follow the text."""
    words = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
    name, part = np.zeros(len(at), np.uint64), np.full(len(at), length, np.uint64)
    for offset in [*range(0, length - 8, 8), max(0, length - 8)]:
        word = words[at + offset]
        if length < 8:
            word &= np.uint64((1 << 8 * length) - 1)
        name = (name ^ word) * np.uint64(0x9E3779B97F4A7C15)
        name ^= name >> np.uint64(32)
        part = (part + word) * np.uint64(0xC2B2AE3D27D4EB4F)
        part ^= part >> np.uint64(29)
    return (part % np.uint64(parts)).astype(np.min_scalar_type(parts)), name * np.uint64(0xD6E8FEB86659FD93)


def any_within(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """Whether any mark lies from ``before`` places before each place to ``after`` places after it."""
    total = np.concatenate([np.zeros(before + 1, np.int32), np.cumsum(marks, dtype=np.int32)])
    total = np.append(total, np.full(after, total[-1], np.int32))
    return total[before + after + 1:] > total[:len(marks)]


def search(ids: list[int | None], texts: list[bytes], length: int, parts: int) -> Generator[Names, np.ndarray, np.ndarray]:
    """Find the bytes of a block that repeat an earlier document; returns one flag per byte.

    Yields names three times and is sent one flag for each: whether an earlier
    document of another block holds the whole text, whether another block holds the
    sampled string, and whether an earlier document of another block holds the string.
    """
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    numbers = np.array([number or 0 for number in ids], np.int64)
    active = (sizes >= length) & np.array([number is not None for number in ids])

    whole = np.flatnonzero(active)
    part = np.array([xxhash.xxh64_intdigest(texts[k]) % parts for k in whole], np.int32)
    names = Names(part, np.array([xxhash.xxh3_64_intdigest(texts[k]) for k in whole], np.uint64), numbers[whole])
    known = yield names
    copies = whole[known[names.place] | (numbers[whole] > names.first[names.place])]
    active[copies] = False

    text = b"".join(texts) + bytes(8)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    left = np.repeat(np.where(active, ends, 0), sizes) - np.arange(len(doc))  # bytes up to the document's end
    period, cover = (PERIOD, COVER) if length >= PERIOD + 7 else (1, [0])
    sampled = np.flatnonzero(np.resize(np.isin(np.arange(period), cover), len(doc)) & (left > length - period))
    part, name = name_strings(text, sampled, length - period + 1, parts)
    names = Names(part, (name >> np.uint64(32)).astype(np.uint32), numbers[doc[sampled]])
    known = yield names
    shared = np.zeros(len(doc), bool)
    shared[sampled[(known | names.several)[names.place]]] = True

    starts = np.flatnonzero(any_within(shared, 0, period - 1) & (left >= length))
    names = Names(*name_strings(text, starts, length, parts), numbers[doc[starts]])
    known = yield names
    repeats = np.zeros(len(doc), bool)
    repeats[starts[known[names.place] | (numbers[doc[starts]] > names.first[names.place])]] = True
    return any_within(repeats, length - 1, 0) | np.isin(np.arange(len(texts)), copies)[doc]


def resumed(row: dict, length: int, parts: int) -> tuple[Generator, Names | np.ndarray]:
    """The search of a block after all answers so far, and what it yields or returns then."""
    steps = search(row["ids"], row["texts"], length, parts)
    names, answers = next(steps), {}
    for answer in sorted(row["answers"] or [], key=lambda answer: (answer["step"], answer["part"])):
        answers.setdefault(answer["step"], []).append(np.unpackbits(np.frombuffer(answer["flags"], np.uint8), count=answer["n"]))
    for step in range(row["step"]):
        try:
            names = steps.send(np.concatenate([*answers.get(step, []), np.zeros(0, np.uint8)]).astype(bool))
        except StopIteration as end:
            return end.value
    return names


def in_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Documents (doc_id, body) as a table of blocks (block, ids, texts), in the order of ids and bucketed by block."""

    def as_row(block: int, held: list[tuple]) -> pa.RecordBatch:
        held.sort(key=lambda row: (row[0] is not None, row[0] or 0))
        ids, texts = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.binary()))], ["block", "ids", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc_id, body in zip(*batch.columns, strict=True):
                held.append((doc_id.as_py(), body.as_py()))
                size += len(held[-1][1])
                if size >= BLOCK_BYTES:
                    yield as_row(block, held)
                    block, held, size = block + 1, [], 0
        if held:
            yield as_row(block, held)

    name = f"text_blocks_{uuid.uuid4().hex}"
    blocks = docs.mapInArrow(run, "block long, ids array<long>, texts array<binary>")
    # Spark shuffles a bucketed table all the same if it has fewer buckets than a shuffle has partitions.
    buckets = max(parts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", new_store_root(docs.sparkSession, "blocks")).saveAsTable(name)
    return docs.sparkSession.table(name)


def compare(names: DataFrame, step: int) -> DataFrame:
    """Sort the names of all blocks, part by part, and answer each block: (block, step, part, n, flags)."""
    kind = np.uint32 if step == 1 else np.uint64

    def run(group: pa.Table) -> pa.Table:
        sizes = group["n"].to_pylist()
        name = np.concatenate([np.cumsum(unsqueeze(v.as_py(), n, kind), dtype=kind) for v, n in zip(group["names"], sizes, strict=True)])
        if step == 1:
            order = np.argsort(name, kind="stable")
        else:
            doc = np.concatenate([unsqueeze(v.as_py(), n, np.int64) for v, n in zip(group["docs"], sizes, strict=True)])
            order = np.lexsort((doc, name))
            doc = doc[order]
        name = name[order]
        new = np.append(True, name[1:] != name[:-1])
        flags = np.empty(len(name), bool)
        flags[order] = ~(new & np.append(new[1:], True)) if step == 1 else doc > doc[new][np.cumsum(new) - 1]
        packed = [np.packbits(own).tobytes() for own in np.split(flags, np.cumsum(sizes)[:-1])]
        return pa.table({"block": group["block"], "step": pa.array([step] * len(sizes), pa.int32()), "part": group["part"], "n": group["n"], "flags": pa.array(packed, pa.binary())})

    return names.groupBy("part").applyInArrow(run, "block long, step int, part int, n int, flags binary")


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc_id, n_bytes, runs, kept) per document; ``kept`` are the bytes that remain.

    ``runs`` are the maximal (start, stop) stretches of bytes covered by strings of
    ``length`` bytes that also start in a document with a smaller id. Repeats are
    judged on the texts as given, not on what is left of them, and never cross
    documents. Null and short texts lose nothing, nor do rows without an id, which
    no other row repeats either; rows with the same id don't repeat each other, and
    other columns are ignored. Strings count as equal if 64 bits of hash and their
    part of the order, which comes from another hash, agree.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("body"))
    parts = math.ceil((docs.agg(F.sum(F.length("body"))).first()[0] or 1) / PART_BYTES)
    blocks = in_blocks(docs, parts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                rows = list(resumed(row, length, parts).packed(row["block"], row["step"] != 1))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], ["part", "block", "n", "names", "docs"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                covered, at, rows = resumed(row, length, parts), 0, []
                for doc_id, text in zip(row["ids"], row["texts"], strict=True):
                    edges = np.flatnonzero(np.diff(covered[at:at + len(text)], prepend=False, append=False)).tolist()
                    bounds = [0, *edges, len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
                    rows.append({"doc_id": doc_id, "n_bytes": len(text), "runs": [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2], strict=True)], "kept": kept})
                    at += len(text)
                run = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("runs", pa.list_(run)), ("kept", pa.binary())]))

    answers = None
    for step in range(4):
        if answers is None:
            known = blocks.withColumn("answers", F.expr("CAST(NULL AS array<struct<step: int, part: int, n: int, flags: binary>>)"))
        else:
            by_block = answers.groupBy("block").agg(F.collect_list(F.struct("step", "part", "n", "flags")).alias("answers"))
            known = blocks.join(by_block.hint("shuffle_hash"), "block", "left")
        known = known.withColumn("step", F.lit(step))
        if step == 3:
            return known.mapInArrow(finish, RESULT)
        found = cut(compare(known.mapInArrow(ask, "part int, block long, n int, names binary, docs binary"), step), "answers")
        answers = found if answers is None else answers.union(found)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses if strings of 50 bytes stay only where they first stood."""
    found = remove_repeats(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(runs, 0L, (n, r) -> n + r.stop - r.start)").alias("n_removed"),
        F.size("runs").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
