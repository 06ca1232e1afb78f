"""Token counts from overlapping chunks against those of whole texts."""

from __future__ import annotations

import os
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm import token_counts
from meterline.llm.frames import table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(PATH)
COUNTER = token_counts.Counter(WHOLE.to_str())
PIECES = [" ", "  ", "\n", "\t", "'", "'re", "'l", "l", "re", "word", "Wörter", "7", "2027", "...", "<|endoftext|>", "<|end", "oftext|>", "😀", "日本語", "é", " "]
TEXTS = ["one two", "", None, " ", "a" * 500, "ab " * 300, "the same", "the same", "x" + " " * 400 + "y", "don't we'll " * 50, "<|endoftext|>" * 40, "😀" * 200, "\n\n  z" * 100]


def tokens(text):
    return len(WHOLE.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=120).map("".join), st.integers(1, 60), st.integers(1, 30))
def test_chunks_of_any_size_give_the_count_of_the_whole_text(text, chunk, overlap):
    with patch.multiple(COUNTER, chunk=chunk, overlap=COUNTER.margin + overlap):
        assert COUNTER.long(text) == tokens(text)


@pytest.mark.parametrize("chunk", [20, token_counts.CHUNK])
def test_odd_texts(spark, documents, chunk):
    docs = documents(TEXTS).withColumn("n_tokens", token_counts.F.lit("own"))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, chunk=chunk, overlap=8).collect()}
    assert found == {i: (len((text or "").encode()), tokens(text)) for i, text in enumerate(TEXTS, 1)}


def test_a_word_longer_than_many_chunks():
    text = "so " + "na" * 200_000 + " it ends"
    assert COUNTER.long(text) == tokens(text)


def test_empty_table_and_rows_without_id(spark, documents):
    assert token_counts.count_tokens(documents([])).count() == 0
    assert [tuple(r) for r in token_counts.count_tokens(documents(["a b"], [None])).collect()] == [(None, 3, 2)]


def test_whole_table(spark, data_dir):
    folder = str(data_dir / "odd")
    found = sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.document_token_counts(spark, folder).collect())
    assert found == sorted((r.doc_id, len((r.text or "").encode()), n := tokens(r.text), n > 1024) for r in table(spark, folder, "documents").collect())


def test_other_kinds_of_tokenisers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError, match="byte-level"):
        token_counts.Counter(file.read())
