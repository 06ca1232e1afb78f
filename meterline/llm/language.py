"""Language identification that fuses the evidence of a text and of where it comes from.

Letter trigrams give the likelihood of a text under each language. The language
that the markup declares, and how often each language occurs at the host, its
domain, its address suffix and everywhere, are further evidence. The host's
priors are smoothed level by level: where a host has few documents, its domain
speaks, then its suffix, then the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import cut, keyed, table

#: Letters in lower case and all bytes beyond ASCII; anything else parts words.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
BINS = 1 << 15
UNKNOWN = "und"


def trigram_blocks(text: bytes, block: int = 1 << 20) -> Iterator[np.ndarray]:
    """The bins of all letter trigrams of a text, in arrays of bounded length."""
    letters = np.frombuffer((b" " + text + b" ").translate(LETTERS), np.uint8)
    for start in range(0, len(letters) - 2, block):
        part = letters[start:start + block + 2].astype(np.uint32)
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        code = code[code & 0xFFFF != 0x2020]
        yield (code * np.uint32(2654435761)) >> np.uint32(17)


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each trigram bin under each, from all labelled texts.

    A last row stands for text in no known language, whose trigrams are all alike.
    The result has one row per language and a fixed number of bins.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1), strict=True):
                own = counts.setdefault(language.as_py(), np.zeros(BINS, np.int64))
                for bins in trigram_blocks(text.as_py()):
                    own += np.bincount(bins, minlength=BINS)
        for language, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(own[used])], ["language", "bin", "n"])

    rows = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(F.col(text_column).cast("binary").alias("text"), F.col(language_column).alias("language"))
    found = rows.mapInArrow(count, "language string, bin int, n long").groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["language"].unique())
    counts = np.full((len(languages) + 1, BINS), 0.5)
    counts[[languages.index(name) for name in found["language"]], found["bin"].astype(int)] += found["n"]
    counts[-1] = 1
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def likelihoods(texts: DataFrame, model: np.ndarray, worth: int) -> DataFrame:
    """Adds ``text_evidence``, the log-likelihood of the column ``body`` under each language, and drops the text.

    Trigrams of a text depend on each other, so a long text weighs as much as
    ``worth`` independent ones. A text without letters gives null.
    """
    shared = texts.sparkSession.sparkContext.broadcast(np.ascontiguousarray(model.T, np.float32))
    rest = [name for name in texts.columns if name != "body"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            evidence = []
            for text in batch.column("body"):
                total, n = np.zeros(table.shape[1]), 0
                for bins in trigram_blocks(text.as_py() or b""):
                    total += table[bins].sum(axis=0, dtype=np.float64)
                    n += len(bins)
                evidence.append((total * min(1.0, worth / n)).tolist() if n else None)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in rest), pa.array(evidence, pa.list_(pa.float64()))], [*rest, "text_evidence"])

    schema = texts.drop("body").withColumn("text_evidence", F.lit(None).cast("array<double>")).schema
    return texts.mapInArrow(run, schema)


def host_priors(guesses: DataFrame, languages: int, weight: float) -> DataFrame:
    """(host, prior): how often each language occurs at every host, smoothed by its domain, suffix and the corpus.

    Grouped aggregation counts (host, guess); higher levels are sums of these
    counts. ``weight`` is the number of documents that the level above is worth.
    """
    span = range(languages)
    counts = guesses.groupBy("host").agg(F.array(*(F.sum(F.when(F.col("guess") == k, 1).otherwise(0)).cast("double") for k in span)).alias("prior"))
    counts = cut(counts.withColumn("domain", F.expr("substring_index(host, '.', -2)")).withColumn("suffix", F.expr("substring_index(host, '.', -1)")), "hosts")
    above = counts.agg(F.array(*(F.sum(F.col("prior")[k]) + 1 for k in span)).alias("upper")).withColumn("everywhere", F.lit(0))
    counts = counts.withColumn("everywhere", F.lit(0))
    previous = "everywhere"
    smooth = f"transform(own, (n, k) -> (n + {weight} * upper[k] / aggregate(upper, 0D, (s, x) -> s + x)) / (aggregate(own, 0D, (s, x) -> s + x) + {weight}))"
    for level in ("suffix", "domain", "host"):
        own = counts.groupBy(level, *({previous} - {level})).agg(F.array(*(F.sum(F.col("prior")[k]) for k in span)).alias("own"))
        above = own.join(above, previous).select(level, F.expr(smooth).alias("upper"))
        previous = level
    return above.withColumnRenamed("upper", "prior")


def identify(texts: DataFrame, model: tuple[list[str], np.ndarray], declared: Column | None = None, host: Column | None = None, text: Column | None = None, keep: tuple[str, ...] = ("doc_id",), trust: float = 0.8, worth: int = 60, weight: float = 20.0) -> DataFrame:
    """The columns ``keep`` with ``language``, ``confidence`` and ``guess_by_text`` of each row.

    ``declared`` is the language that the markup names, believed with probability
    ``trust``; a null or unknown one says nothing. Rows without a host share one.
    A text in no known language, or without any letter, is ``und``. Repeated rows
    come back as often as they came; other columns are ignored.
    """
    languages, table_ = model
    n = len(languages) + 1
    own = F.lower(F.substring(F.coalesce(declared if declared is not None else F.lit(""), F.lit("")), 1, 2))
    rows = texts.select(
        *keep, own.alias("declared"), F.lower(F.coalesce(host if host is not None else F.lit(""), F.lit(""))).alias("host"), (text if text is not None else F.col("text")).cast("binary").alias("body")
    )
    names = F.array(*map(F.lit, [*languages, UNKNOWN]))
    belief = F.array(*(F.when(~F.col("declared").isin(languages), 0.0).when(F.col("declared") == name, float(np.log(trust))).otherwise(float(np.log((1 - trust) / max(1, n - 1)))) for name in [*languages, UNKNOWN]))
    best = "CAST(array_position({0}, array_max({0})) - 1 AS INT)"
    scored = likelihoods(rows, table_, worth).withColumn("evidence", F.zip_with("text_evidence", belief, lambda a, b: a + b))
    scored = cut(scored.withColumn("guess", F.expr(best.format("evidence"))).withColumn("by_text", F.expr(best.format("text_evidence"))).drop("text_evidence"), "evidence")
    priors = cut(host_priors(scored.where("guess IS NOT NULL"), n, weight), "priors")
    posterior = "zip_with(evidence, prior, (e, p) -> e + ln(p))"
    fused = scored.join(priors, "host", "left").withColumn("posterior", F.expr(posterior)).withColumn("top", F.expr("array_max(posterior)"))
    return fused.select(
        *keep,
        F.coalesce(F.get(names, F.expr(best.format("posterior"))), F.lit(UNKNOWN)).alias("language"),
        F.expr("1 / aggregate(posterior, 0D, (s, p) -> s + exp(p - top))").alias("confidence"),
        F.get(names, F.col("by_text")).alias("guess_by_text"),
    )


def keep_known_languages(docs: DataFrame, text_column: str = "text", declared_column: str = "lang", host_column: str = "source", key: str | None = None) -> DataFrame:
    """The documents whose language is known; all columns stay.

    The model is learnt from the documents' own declared languages. ``key`` names a
    column that differs in every row; without one, the rows are numbered first.
    """
    rows, key = keyed(docs, key)
    texts = rows.select(F.col(key).alias("row"), F.col(declared_column).alias("declared_language"), F.col(host_column).alias("from_host"), F.col(text_column).alias("text"))
    found = identify(texts, learn(rows, text_column, declared_column), F.col("declared_language"), F.col("from_host"), keep=("row",))
    unknown = cut(found.where(F.col("language") == UNKNOWN).select(F.col("row").alias(key)), "unknown")
    return rows.join(unknown, key, "left_anti").select(docs.columns)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, its markup and its address; the model comes from labelled documents."""
    pages = table(spark, folder, "pages")
    hidden = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*+>|&#?\w++;"
    return identify(
        pages,
        learn(table(spark, folder, "documents")),
        declared=F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2})", 1),
        host=F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1),
        text=F.regexp_replace("html", hidden, " "),
        keep=("page_id",),
    )
