"""Repeated passages: trees against their definition, planted copies found, clean texts left alone."""

from __future__ import annotations

import random

import numpy as np

from meterline.llm import passages


def test_windows_cover_every_subsequence_once():
    rng = np.random.default_rng(2)
    for hashes in (rng.integers(0, 50, 40), np.zeros(30, int), np.arange(25), rng.integers(0, 3, 35)):
        windows = passages.compact_windows(hashes, 5)
        for start in range(len(hashes)):
            for end in range(start + 5, len(hashes) + 1):
                holding = [low for left, low, right in windows if left <= start <= low < end <= right]
                assert len(holding) == 1 and hashes[holding[0]] == hashes[start:end].min()


def found(df):
    return {(r.doc_id, r.source_doc_id): r for r in df.collect()}


def test_planted_passages(spark, documents):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, near = text(70), None
    near = list(passage)
    near[35] = "changed"
    texts = [text(300), text(100) + passage + text(100), text(30) + passage + text(200), near + text(50), text(80) + passage[:40] + text(80), passage, ["ha"] * 500, ["ha"] * 300, text(20)]
    texts = [" ".join(t) for t in texts] + [None, ""]
    rows = found(passages.find_repeated_passages(documents(texts).withColumn("hash", passages.F.lit(1))))
    assert set(rows) == {(3, 2), (4, 2), (4, 3), (6, 2), (6, 3), (6, 4), (8, 7)}
    assert (rows[3, 2].start, rows[3, 2].n_words, rows[3, 2].source_start) == (30, 70, 100)
    assert (rows[6, 2].start, rows[6, 2].n_words, rows[6, 2].similarity) == (0, 70, 1.0)


def test_quotes_and_repeats_hide_no_copy(spark, documents):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, long = text(70), text(80)
    quotes = [text(60) + passage[k:k + 15] + text(60) for k in range(0, 40, 2)]
    copies = [text(40) + passage + text(40) for _ in range(12)]
    texts = quotes + copies + [text(60) + long[:40] + text(90) + long + text(20), text(20) + long + text(70)]
    rows = [r for r in passages.find_repeated_passages(documents([" ".join(t) for t in texts])).collect()]
    assert {r.doc_id for r in rows} == {*range(22, 33), 34}
    assert all(r.source_doc_id in ({33} if r.doc_id == 34 else range(21, r.doc_id)) for r in rows)


def test_every_single_change_is_found(spark, documents):
    """One word of 50 changed, added or left out, wherever it stands; made-up words."""
    rng = random.Random(9)
    text = lambda n: [f"w{rng.randrange(50000)}" for _ in range(n)]
    texts = []
    for k in range(50):
        for new in (["changed"], ["added", None], []):
            passage = text(50 if new else 51)
            near = passage[:k] + [w or passage[k] for w in new] + passage[k + 1:]
            texts += [text(30) + passage + text(30), text(40) + near + text(20)]
    rows = passages.find_repeated_passages(documents([" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.source_doc_id) for r in rows} == {(n + 1, n) for n in range(1, len(texts), 2)}
    assert all(r.class_id == r.source_doc_id and r.n_words >= 50 and r.source_n_words >= 50 for r in rows)


def test_many_holders_stay_connected(spark, documents, monkeypatch):
    """More holders than are compared whole or fit one slice, behind quotes that are too short to count."""
    monkeypatch.setattr(passages, "SLICE", 15)
    rng = random.Random(10)
    text = lambda n: [f"w{rng.randrange(50000)}" for _ in range(n)]
    passage = text(60)
    texts = [text(50) + passage[10:40] + text(50) for _ in range(30)] + [text(rng.randrange(50)) + passage + text(50) for _ in range(40)]
    rows = passages.find_repeated_passages(documents([" ".join(t) for t in texts])).collect()
    assert {r.doc_id for r in rows} | {r.source_doc_id for r in rows} == set(range(31, 71))
    assert {r.class_id for r in rows} == {31}


def test_texts_of_pairs_are_dealt_out_once(spark, tmp_path, capsys):
    path = str(tmp_path / "texts")
    spark.range(40).selectExpr("id AS doc_id", "CONCAT('text ', id) AS text").write.parquet(path)
    texts = passages.by_place(spark.read.parquet(path), "at").selectExpr("doc_id AS place", "doc_id", "CAST(text AS BINARY) AS text")
    pairs = spark.createDataFrame([(k, k // 2) for k in range(1, 40)], "place long, source long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        both = passages.with_texts(pairs, texts)
        rows = both.collect()
        both.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {(r.place, r.source, r.doc_id, r.source_doc_id, bytes(r.text), bytes(r.source_text)) for r in rows} == {(k, k // 2, k, k // 2, b"text %d" % k, b"text %d" % (k // 2)) for k in range(1, 40)}
    assert "Exchange hashpartitioning" in capsys.readouterr().out.split("ReusedExchange", 1)[1].split("\n")[0]


def test_missing_and_repeated_ids(spark, documents):
    rng = random.Random(6)
    one, two = (" ".join(f"w{rng.randrange(5000)}" for _ in range(90)) for _ in range(2))
    rows = passages.find_repeated_passages(documents([one, one, two, two, None], ids=[4, None, 4, 5, None])).collect()
    assert {(r.doc_id, r.source_doc_id) for r in rows} == {(None, 4), (5, 4)}


def test_recall_against_all_pairs(spark, documents):
    """Passages of 50 to 120 words with up to two changed words, each compared with every earlier text."""
    rng = random.Random(7)
    text = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    stock, texts = [text(rng.randrange(50, 120)) for _ in range(25)], []
    for _ in range(220):
        passage = list(rng.choice(stock))
        for _ in range(rng.randrange(3)):
            passage[rng.randrange(len(passage))] = "changed"
        texts.append(text(rng.randrange(80)) + passage[:rng.choice((20, 200, 200))] + text(rng.randrange(80)))

    def grams(words):
        return [" ".join(words[k:k + 5]) for k in range(len(words) - 4)]

    def alike(a, b):
        """Whether some 46 consecutive shingles of each have a similarity of 0.8 or more, on equal offsets."""
        places = {g: k for k, g in enumerate(b)}
        for shift in {places[g] - k for k, g in enumerate(a) if g in places}:
            same = [k for k in range(len(a)) if 0 <= k + shift < len(b) and a[k] == b[k + shift]]
            if any(len([k for k in same if s <= k < s + 46]) >= 41 and s + 46 <= len(a) and 0 <= s + shift <= len(b) - 46 for s in same):
                return True
        return False

    parts = [grams(t) for t in texts]
    expected = {n + 1 for n, part in enumerate(parts) if any(alike(part, other) for other in parts[:n])}
    found = {r.doc_id for r in passages.find_repeated_passages(documents([" ".join(t) for t in texts])).collect()}
    assert len(found & expected) >= 0.95 * len(expected) > 50
    assert len(found - expected) <= 0.05 * len(found)


def test_empty_table(spark, documents):
    assert passages.find_repeated_passages(documents([])).count() == 0


def test_exact_copies_in_the_whole_table(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    first, copies = {}, set()
    for row in passages.table(spark, folder, "documents").orderBy("doc_id").collect():
        if len((row.text or "").split()) >= 60 and first.setdefault(row.text, row.doc_id) != row.doc_id:
            copies.add(row.doc_id)
    assert copies and copies <= {r.doc_id for r in passages.document_passages(spark, folder).collect()}
