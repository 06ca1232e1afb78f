"""Repeated byte strings against a plain search for every one of them."""

from __future__ import annotations

import hashlib

from meterline.llm import suffixes


def plain(docs, length=50):
    """doc id -> (removed runs, remaining bytes)."""
    first = {}
    for doc_id, text in sorted(docs.items()):
        for k in range(len(text) - length + 1):
            first.setdefault(text[k:k + length], doc_id)
    result = {}
    for doc_id, text in docs.items():
        gone = bytearray(len(text) + 2)
        for k in range(len(text) - length + 1):
            if first[text[k:k + length]] < doc_id:
                gone[k + 1:k + length + 1] = b"\1" * length
        runs = [(k, gone.index(0, k + 1) - 1) for k in range(len(text)) if gone[k + 1] and not gone[k]]
        result[doc_id] = (runs, bytes(b for b, g in zip(text, gone[1:], strict=False) if not g))
    return result


def test_against_plain_search(spark, documents):
    line = "A line of exactly so many letters that it repeats: é."
    texts = [line * 2, "x" + line[:49], "x" + line + "y" + line, line[1:], None, "", "é" * 60, "é" * 40 + "z", "z" * 49, "z" * 50, "z" * 120 + line, line[:50] + "q" + line[-50:], line * 2]
    found = {r.doc_id: ([tuple(run) for run in r.runs], bytes(r.kept)) for r in suffixes.remove_repeats(documents(texts).withColumn("runs", suffixes.F.lit(1))).collect()}
    assert found == plain({i: (t or "").encode() for i, t in enumerate(texts, 1)})


def test_empty_table(spark, documents):
    assert suffixes.remove_repeats(documents([])).count() == 0


def test_whole_table(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = {r.doc_id: (r.text or "").encode() for r in suffixes.table(spark, folder, "documents").collect()}
    found = {r.doc_id: (r.n_removed, r.n_spans, r.kept_sha256) for r in suffixes.document_repeats(spark, folder).collect()}
    assert found == {i: (sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept).hexdigest()) for i, (runs, kept) in plain(docs).items()}


def test_many_blocks_and_parts(spark, documents, monkeypatch):
    """Copies, overlaps and repeated ids that lie in different blocks, with names spread over several parts."""
    monkeypatch.setattr(suffixes, "PART_BYTES", 4000)
    words = ["".join(chr(97 + (k * k + j * k) % 26) for k in range(3, 12)) for j in range(40)]
    texts = [" ".join(words[(i * i + j * (1 + i % 3)) % 40] for j in range(i % 37)) for i in range(160)]
    docs = documents(texts + texts[:20]).repartition(9)
    found = {r.doc_id: ([tuple(run) for run in r.runs], bytes(r.kept)) for r in suffixes.remove_repeats(docs).collect()}
    assert found == plain({i: t.encode() for i, t in enumerate(texts + texts[:20], 1)})
    same = documents([texts[30] + "!", texts[30], texts[30], texts[30]], ids=[5, 5, None, 7]).repartition(4)
    assert sorted((r.doc_id or 0, len(r.runs)) for r in suffixes.remove_repeats(same).collect()) == [(0, 0), (5, 0), (5, 0), (7, 1)]
