"""The corpus pipeline end to end over a small table."""

from __future__ import annotations

import corpus_pipeline
from meterline.llm import decontaminate, language, simhash
from meterline.llm.frames import table


def test_stages_keep_clean_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = table(spark, folder, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.cut(stage(spark, docs, folder), "test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    tokens = corpus_pipeline.as_tokens(spark, docs, folder)
    assert tokens.count() == counts[-1]


def test_filters_with_equal_and_missing_ids(spark, documents):
    leak, copy = "one two three four five six seven eight nine ten eleven", "the same short text about nothing at all"
    docs = documents([copy, copy, copy, leak, "another text of its own that nobody else has written"], ids=[7, 7, None, None, None])
    kept = simhash.drop_near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.text[:3]) for r in kept.collect()) == [(0, "ano"), (0, "one"), (7, "the")]
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert sorted(r.text[:3] for r in decontaminate.drop_leaks(docs, items).collect()) == ["ano", "the", "the", "the"]
    assert "12 34" not in [r.text for r in language.keep_known_languages(documents([copy] * 5 + ["12 34"], ids=[1, 2, 3, 4, 5, None])).collect()]


def test_equal_rows_of_files_are_told_apart(spark, documents, data_dir, tmp_path):
    """Copies without or with the same id, in several files: one stays, and an own column named like the key survives."""
    copy = "the same short text about nothing at all"
    for k, ids in enumerate([[7, 7, None], [None, 8, 7]]):
        documents([copy] * 3, ids=ids).coalesce(1).write.parquet(str(tmp_path / f"docs/part={k}"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert [r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()] == [7]
    own = documents([copy, copy]).withColumn("_row", language.F.lit("own"))
    assert [tuple(r) for r in simhash.drop_near_duplicates(own).select("doc_id", "_row").collect()] == [(1, "own")]


def test_empty_documents(spark, documents, data_dir):
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(data_dir / "sf0.001"))
    assert docs.count() == 0
