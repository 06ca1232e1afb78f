"""Benchmark passages in documents, against a plain search for every window."""

from __future__ import annotations

import re

import pytest

from meterline.llm import decontaminate
from meterline.llm.frames import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_leaks(docs, items, window=10):
    """doc id -> (words, words hit, items found)."""
    where = {}
    for item, text in items.items():
        words = words_of(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            where.setdefault(tuple(words[start:start + window]), set()).add(str(item))
    lengths = {len(w) for w in where}
    result = {}
    for doc, text in docs.items():
        words, hit, found = words_of(text), set(), set()
        for start in range(len(words)):
            for n in lengths:
                if held := where.get(tuple(words[start:start + n])) if start + n <= len(words) else None:
                    hit.update(range(start, start + n))
                    found |= held
        result[doc] = (len(words), len(hit), sorted(found))
    return result


def summary(df):
    return {r.doc_id: (r.n_words, sum(m.length for m in r.matches), r["items"]) for r in df.collect()}


ITEMS = {1: "One two, three four five six SEVEN eight nine ten eleven twelve.", 2: "short item", 3: None, 4: "...", 5: "ha " * 30, 10: "two three four five six seven eight nine ten eleven", 6: "Élan vital"}
TEXTS = [
    "zero one two three four five six seven eight nine ten eleven twelve thirteen",
    "one two three four five six seven eight nine",
    "a Short-item here, short item", "short. Item", "ha " * 200, None, "", "élan vital ÉLAN vital", "ten eleven twelve one two", "short",
    "x " * 50 + "one two three four five six seven eight nine ten " + "y " * 5 + "two three four five six seven eight nine ten eleven",
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_against_plain_search(spark, documents, block_bytes):
    items = spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")
    found = summary(decontaminate.find_leaks(documents(TEXTS), items, block_bytes=block_bytes))
    assert found == plain_leaks(dict(enumerate(TEXTS, 1)), ITEMS)


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_rows_with_equal_or_no_ids_stay_apart(spark, documents, block_bytes):
    items = spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")
    found = decontaminate.find_leaks(documents(["a short item", "x y", "short item b c", "z"], ids=[1, 1, None, None]), items, block_bytes=block_bytes)
    assert sorted((r.doc_id or 0, r.n_words, r["items"]) for r in found.collect()) == [(0, 1, []), (0, 4, ["2"]), (1, 2, []), (1, 3, ["2"])]


def test_items_without_an_id_are_matched_but_not_listed(spark, documents):
    items = spark.createDataFrame([(None, "short item"), (2, "short item"), (None, "other words")], "item_id long, text string")
    assert summary(decontaminate.find_leaks(documents(["a short item", "those other words"]), items)) == {1: (3, 2, ["2"]), 2: (3, 2, [])}


def test_matches_are_located(spark, documents):
    items = spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")
    row = decontaminate.find_leaks(documents(TEXTS[:1]), items).first()
    assert [tuple(m) for m in row.matches] == [(1, 12)]


def test_dropping_removes_only_leaks(spark, documents):
    items = spark.createDataFrame([(1, ITEMS[1])], "item_id long, text string")
    docs = documents(TEXTS).withColumn("items", decontaminate.F.lit(1))
    kept = decontaminate.drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6, 7, 8, 9, 10]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert summary(decontaminate.find_leaks(documents(["a b", None]), items)) == {1: (2, 0, []), 2: (0, 0, [])}
    assert decontaminate.find_leaks(documents([]), items).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_tables(spark, data_dir, name):
    folder = str(data_dir / name)
    docs = {r.doc_id: r.text for r in table(spark, folder, "documents").collect()}
    items = {r.item_id: r.text for r in table(spark, folder, "benchmark").collect()}
    found = decontaminate.document_leaks(spark, folder).collect()
    expected = plain_leaks(docs, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in found} == {i: (n, hit, len(held)) for i, (n, hit, held) in expected.items()}
    assert any(r.contaminated for r in found)
