"""Byte-pair encoding and decoding of whole corpora with a word lexicon.

The corpus's frequent words are compiled into a minimal acyclic transducer: an
automaton whose words share prefixes and suffixes and whose outputs, added up
along a path, number the word and so give its token ids. Executors map the
automaton into memory. Words outside of it are merged exactly, many at a time.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import cut, table

WORD_END = "</w>"
NO_MERGE = np.iinfo(np.int32).max
#: Characters of text that are encoded together; words repeat, so more is faster, but takes more memory.
GROUP_CHARS = 2 << 20
#: Longer words are merged with a queue, one by one.
LONG_WORD = 256
LEXICON_WORDS = 1 << 16


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Codec:
    """What a tokenizer file says: how texts split into words, and how the letters of a word merge."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = special
        self.pieces = {i: piece for piece, i in (vocabulary | special).items()}
        splits = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = splits.replace(r"\s", r"\p{White_Space}")
        letters = byte_letters()
        self.inner = np.array([vocabulary[letter] for letter in letters], np.int32)
        self.last = np.array([vocabulary[letter + WORD_END] for letter in letters], np.int32)
        pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in spec["model"]["merges"]], np.int64).reshape(-1, 2)
        self.product = np.array([vocabulary[a + b] for a, b in spec["model"]["merges"]], np.int32)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.rank = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank]

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, special tokens among them, in lists of bounded length."""
        find, specials = regex.compile(self.word).findall, regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        start = 0
        while start < len(text):
            end = text.find(" ", start + (1 << 20))
            end = len(text) if end < 0 else end
            part = text[start:end]
            start = end
            for piece in specials.split(part) if "<|" in part else (part,):
                if piece in self.special:
                    yield [piece]
                elif piece:
                    piece = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                    yield find(piece.lower())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, ``NO_MERGE`` without one."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NO_MERGE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and where each word's begin (one more at the end)."""
        coded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(coded), np.uint8)
        counts = np.ones(len(words), np.int64)
        special = np.array([row for row, word in enumerate(words) if word in self.special], np.int64)
        done = [(np.array([row]), np.array([[self.special[words[row]]]])) for row in special]
        order = np.setdiff1d(np.arange(len(words)), special)
        order = order[np.argsort(sizes[order], kind="stable")]
        edges = np.flatnonzero(np.diff(sizes[order], prepend=-1))
        for low, high in zip(edges, np.append(edges, len(order))[1:], strict=True):
            rows, size = order[low:high], sizes[order[low]]
            symbols = self.inner[data[begins[rows][:, None] + np.arange(size)]]
            symbols[:, -1] = self.last[data[begins[rows] + size - 1]]
            if size > LONG_WORD:
                done += [(rows[k:k + 1], self.merge_long(line.tolist())[None]) for k, line in enumerate(symbols)]
            else:
                done += self.merge_equal(rows, symbols)
        for rows, symbols in done:
            counts[rows] = symbols.shape[1]
        offsets = np.append(0, np.cumsum(counts))
        ids = np.zeros(offsets[-1], np.int32)
        for rows, symbols in done:
            ids[offsets[rows][:, None] + np.arange(symbols.shape[1])] = symbols
        return ids, offsets

    def merge_equal(self, rows: np.ndarray, symbols: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length side by side: each step merges the first best pair of every word."""
        done = []
        rank = self.ranks(symbols[:, :-1], symbols[:, 1:])
        while symbols.shape[1] > 1:
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(at)), at]
            ended = best == NO_MERGE
            if ended.any():
                done.append((rows[ended], symbols[ended]))
                rows, symbols, rank, at, best = rows[~ended], symbols[~ended], rank[~ended], at[~ended], best[~ended]
            if not len(rows):
                return done
            line, width = np.arange(len(rows)), symbols.shape[1]
            symbols[line, at] = self.product[best]
            span = np.arange(width)
            symbols = symbols[span != at[:, None] + 1].reshape(len(rows), width - 1)
            rank = rank[span[:-1] != at[:, None]].reshape(len(rows), width - 2)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            rank[before, at[before] - 1] = self.ranks(symbols[before, at[before] - 1], symbols[before, at[before]])
            rank[after, at[after]] = self.ranks(symbols[after, at[after]], symbols[after, at[after] + 1])
        return [*done, (rows, symbols)]

    def merge_long(self, symbols: list[int]) -> np.ndarray:
        """Merge one long word with a queue of its pairs by rank and place."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        known: dict[tuple[int, int], int] = {}

        def rank(a: int, b: int) -> int:
            if (a, b) not in known:
                known[a, b] = int(self.ranks(np.array([a]), np.array([b]))[0])
            return known[a, b]

        queue = [(r, k, symbols[k], symbols[k + 1]) for k in range(n - 1) if (r := rank(symbols[k], symbols[k + 1])) != NO_MERGE]
        heapq.heapify(queue)
        while queue:
            r, k, a, b = heapq.heappop(queue)
            right = after[k]
            if symbols[k] != a or right >= n or symbols[right] != b:
                continue
            symbols[k], symbols[right] = int(self.product[r]), -1
            after[k] = after[right]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n and (r := rank(symbols[left], symbols[after[left]])) != NO_MERGE:
                    heapq.heappush(queue, (r, left, symbols[left], symbols[after[left]]))
        return np.array([s for s in symbols if s >= 0], np.int32)


class Lexicon:
    """A minimal acyclic transducer from words to token ids, held in flat arrays.

    ``keys`` are state * 256 + byte in order, ``targets`` and ``outputs`` belong to
    them; the outputs on a word's path add up to its number, and ``offsets`` says
    where the ids of that number begin in ``ids``.
    """

    FIELDS = ("keys", "targets", "outputs", "final", "offsets", "ids")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def compile(cls, words: list[str], codec: Codec) -> Lexicon:
        """Build the automaton of the given words; equal endings become one state."""
        coded = sorted({word.encode() for word in words if word})
        states: dict[tuple, int] = {}
        accepted: list[int] = []  # words that can be read from each state
        arcs: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

        def freeze(final: bool, out: list[tuple[int, int]]) -> int:
            state = (final, tuple(out))
            if state not in states:
                states[state] = len(arcs)
                arcs.append(state)
                accepted.append(final + sum(accepted[target] for _, target in out))
            return states[state]

        path: list[list] = [[False, []]]  # the states of the last word that may still grow
        previous = b""
        for word in [*coded, b""]:
            shared = len(os.path.commonprefix([previous, word]))
            for depth in range(len(previous), shared, -1):
                final, out = path.pop()
                path[-1][1].append((previous[depth - 1], freeze(final, out)))
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] |= bool(word)
            previous = word
        root = freeze(*path[0])
        keys, targets, outputs = [], [], []
        for state, (final, out) in enumerate(arcs):
            passed = int(final)
            for byte, target in out:
                keys.append(state * 256 + byte)
                targets.append(target)
                outputs.append(passed)
                passed += accepted[target]
        ids, offsets = codec.merge([word.decode() for word in coded]) if coded else (np.zeros(0, np.int32), np.zeros(1, np.int64))
        final = np.array([f for f, _ in arcs] + [root], np.int64)  # the root's number stands last
        return cls(keys=np.array(keys, np.int64), targets=np.array(targets, np.int64), outputs=np.array(outputs, np.int64), final=final, offsets=offsets.astype(np.int64), ids=ids.astype(np.int64))

    def pack(self) -> tuple[bytes, list[int]]:
        arrays = [getattr(self, name) for name in self.FIELDS]
        return b"".join(a.astype("<i8").tobytes() for a in arrays), [len(a) for a in arrays]

    @classmethod
    def mapped(cls, data: bytes, sizes: list[int]) -> Lexicon:
        """The automaton in a memory-mapped file without a name, which goes with its process."""
        if not data:
            return cls(**{name: np.zeros(size, np.int64) for name, size in zip(cls.FIELDS, sizes, strict=True)})
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            whole = np.memmap(file, "<i8", "r")
        ends = np.cumsum(sizes)
        return cls(**{name: whole[end - size:end] for name, size, end in zip(cls.FIELDS, sizes, ends, strict=True)})

    def find(self, words: list[str]) -> np.ndarray:
        """The number of each word, -1 if it isn't in the lexicon; all words walk the automaton together."""
        coded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(coded), np.uint8)
        number = np.full(len(words), -1)
        row, state, total, depth = np.arange(len(words)), np.full(len(words), self.final[-1]), np.zeros(len(words), np.int64), 0
        while len(row) and len(self.keys):
            ended = sizes[row] == depth
            accepted = ended & (self.final[state] == 1)
            number[row[accepted]] = total[accepted]
            row, state, total = row[~ended], state[~ended], total[~ended]
            key = state * 256 + data[begins[row] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            row, state, total = row[known], self.targets[at[known]], total[known] + self.outputs[at[known]]
            depth += 1
        return number


class Numbers(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def encode_texts(texts: list[str], codec: Codec, lexicon: Lexicon) -> list[np.ndarray]:
    """The token ids of each text."""
    numbers = Numbers()
    parts = [[np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in codec.words(text)] for text in texts]
    words = list(numbers)
    found = lexicon.find(words)
    rest = np.flatnonzero(found < 0)
    merged, begins = codec.merge([words[k] for k in rest])
    # all ids in one array: those of the lexicon, then those just merged
    ids = np.concatenate([lexicon.ids, merged]).astype(np.int32)
    start, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    known = found >= 0
    start[known], size[known] = lexicon.offsets[found[known]], np.diff(lexicon.offsets)[found[known]]
    start[rest], size[rest] = begins[:-1] + len(lexicon.ids), np.diff(begins)
    result = []
    for lists in parts:
        number = np.concatenate(lists) if lists else np.zeros(0, np.int32)
        count = size[number]
        result.append(ids[np.repeat(start[number] - np.cumsum(count) + count, count) + np.arange(count.sum())])
    return result


def decode_ids(ids: np.ndarray, codec: Codec, block: int = 1 << 16) -> Iterator[str]:
    """The decoded text in parts: the tokens of the vocabulary, separated by blanks."""
    for start in range(0, len(ids), block):
        yield (" " if start else "") + " ".join(map(codec.pieces.__getitem__, ids[start:start + block].tolist()))


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of as many documents as are encoded together; a null text is an empty one."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= GROUP_CHARS:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def tokenizer_file(path: str | None) -> str:
    """The given tokenizer file, or else the word-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def frequent_words(texts: DataFrame, codec: Broadcast, words: int) -> list[str]:
    """The most frequent words over all texts, at most so many; of equally frequent words all are taken or none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groups(batches):
            counts: Counter[str] = Counter()
            for text in group:
                for found in codec.value.words(text):
                    counts.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    counts = cut(counts, "words")
    # how many words reach each frequency; distinct frequencies are few
    reached = counts.groupBy("n").count().orderBy(F.desc("n")).toPandas()
    frequent = reached["n"][reached["count"].cumsum() <= words]
    if frequent.empty:
        return []
    return [row.word for row in counts.where(F.col("n") >= int(frequent.min())).select("word").collect() if row.word not in codec.value.special]


def _encoded(docs: DataFrame, path: str | None, lexicon_words: int, id_column: str, text_column: str, schema: str, rows) -> DataFrame:
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    context = docs.sparkSession.sparkContext
    codec = Codec(tokenizer_file(path))
    shared = context.broadcast(codec)
    packed = context.broadcast(Lexicon.compile(frequent_words(texts, shared, lexicon_words), codec).pack())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon.mapped(*packed.value)
        for ids, group in groups(batches):
            yield rows(ids, encode_texts(group, shared.value, lexicon), shared.value)

    return texts.mapInArrow(run, schema)


def encode_decode(docs: DataFrame, path: str | None = None, lexicon_words: int = LEXICON_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc_id, ids, decoded) per document: its token ids and the text they decode to.

    Special tokens in a text count as such. Null and empty texts have no tokens;
    repeated rows come back as often as they came; other columns are ignored.
    ``lexicon_words`` bounds the lexicon's size and doesn't change the result.
    """

    def rows(ids, encoded, codec):
        offsets = np.append(0, np.cumsum([len(e) for e in encoded])).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(encoded).astype(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), tokens, pa.array(["".join(decode_ids(e, codec)) for e in encoded], pa.string())], ["doc_id", "ids", "decoded"])

    return _encoded(docs, path, lexicon_words, id_column, text_column, "doc_id long, ids array<int>, decoded string", rows)


def token_digests(docs: DataFrame, path: str | None = None, lexicon_words: int = LEXICON_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Like ``encode_decode``, with digests in place of the ids and the decoded text."""

    def rows(ids, encoded, codec):
        of_ids, of_text = [], []
        for tokens in encoded:
            of_ids.append(hashlib.sha256(tokens.astype("<u4").tobytes()).hexdigest())
            digest = hashlib.sha256()
            for part in decode_ids(tokens, codec):
                digest.update(part.encode())
            of_text.append(digest.hexdigest())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([len(e) for e in encoded], pa.int64()), pa.array(of_ids), pa.array(of_text)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _encoded(docs, path, lexicon_words, id_column, text_column, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", rows)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return token_digests(table(spark, folder, "documents"))
