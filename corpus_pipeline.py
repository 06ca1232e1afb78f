"""The corpus pipeline: documents that are fit to train on, as token ids.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), works on all
documents that the step before it kept, and returns the documents that it keeps;
the last one returns their tokens. ``run`` applies them to the table ``documents``
of a folder, writing each step's result to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import bpe, decontaminate, language, pii, simhash
from meterline.llm.frames import by_place, cut, table


#: Each row's place in the files of the last step tells equal rows apart without another copy of the texts.
PLACE = "_place"


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language."""
    return language.keep_known_languages(by_place(docs, PLACE), key=PLACE).drop(PLACE)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 3-word shingles lie within 3 bits."""
    return simhash.drop_near_duplicates(by_place(docs, PLACE), key=PLACE).drop(PLACE)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_leaks(by_place(docs, PLACE), table(spark, folder, "benchmark"), key=PLACE).drop(PLACE)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, in the texts."""
    return pii.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return bpe.encode_decode(docs)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, folder), "stage")
    return docs
