"""Token counts of whole corpora, huge documents included.

A long text is encoded in chunks that overlap. Each chunk reports where its words
begin and how many tokens stand before each; two neighbours are joined at a place
in their overlap where both begin a word. From such a place on, the tokeniser sees
the same text whatever came before, so the counts on both sides are those of the
whole text. Where an overlap has no such place, as within an endless word, the
earlier chunk is encoded anew with twice its length until one is found.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm.frames import table

#: Characters of a chunk beyond its overlap, and of an overlap.
CHUNK, OVERLAP = 1 << 15, 1 << 9
#: Characters after a word's begin that can decide it: the rest of a contraction, or one letter after white space.
LOOKAHEAD = 3


@dataclass
class Chunk:
    """Where the words of a part of a text begin, and the tokens before each place; the part's end closes both."""

    places: np.ndarray
    before: np.ndarray

    @property
    def end(self) -> int:
        return int(self.places[-1])

    def tokens(self, start: int, end: int) -> int:
        """Tokens between two places at which words begin."""
        return int(np.diff(self.before[np.searchsorted(self.places, [start, end])])[0])


class Counter:
    """Counts tokens with a byte-level tokeniser, given as the text of its file."""

    def __init__(self, spec: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        settings = json.loads(spec)
        splits = settings["pre_tokenizer"] or {}
        if splits.get("type") != "ByteLevel" or not splits.get("use_regex") or splits.get("add_prefix_space") or settings["normalizer"]:
            raise ValueError("the tokeniser must split plain text into byte-level words, without a leading blank or normalisation")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.margin = max(LOOKAHEAD, *(len(token["content"]) for token in settings["added_tokens"]), 0)
        self.chunk, self.overlap = chunk, max(overlap, self.margin + 1)

    def encode(self, text: str, start: int, end: int) -> Chunk:
        """The words of ``text[start:end]``, taken by itself."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array(found.word_ids, np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-1))
        offsets = found.offsets
        places = np.fromiter((offsets[k][0] for k in first), np.int64, len(first)) + start
        return Chunk(np.append(places, min(end, len(text))), np.append(first, len(words)))

    def long(self, text: str) -> int:
        """Tokens of one text, from overlapping chunks."""
        reach = self.chunk + self.overlap
        total, begin, next_start = 0, 0, self.chunk
        left = self.encode(text, 0, reach)
        while left.end < len(text):
            right = self.encode(text, next_start, next_start + reach)
            known = left.places[(left.places >= begin) & (left.places <= left.end - self.margin)]
            common = np.intersect1d(known, right.places[:-1])
            if len(common) and common[-1] > begin:
                joint = int(common[-1])
                total += left.tokens(begin, joint)
                begin, left = joint, right
            else:
                left = self.encode(text, begin, begin + 2 * (left.end - begin))
            # the next chunk is the first one to reach beyond what is known
            next_start = max(0, left.end - self.overlap) // self.chunk * self.chunk
        return total + left.tokens(begin, left.end)

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        short = [k for k, text in enumerate(texts) if len(text) <= self.chunk + self.overlap]
        counts = [0] * len(texts)
        for k, found in zip(short, self.tokenizer.encode_batch_fast([texts[k] for k in short], add_special_tokens=False), strict=True):
            counts[k] = len(found)
        for k in set(range(len(texts))).difference(short):
            counts[k] = self.long(texts[k])
        return counts


def count_tokens(docs: DataFrame, path: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens) per document.

    ``path`` is a byte-level tokeniser's file, by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names. Special tokens in a text count as such, none are
    added. Null and empty texts have no tokens; repeated rows come back as often as
    they came; other columns are ignored. ``chunk`` and ``overlap`` bound the memory
    that a long text takes and don't change the result.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        counter = Counter(spec.value, chunk, overlap)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counter.counts(part.column(2).to_pylist()), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    return count_tokens(table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > limit)
