"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm import bpe
from meterline.llm.frames import table

TEXTS = [
    "Hello  World's <|endoftext|> 123 é ça!! don't\n x😀", "ΑΣ ΟΔΟΣ İstanbul é \x1c a\x1fb \x85  ", "", None, "a" * 3000,
    "abcabc" * 200, "日本語" * 150, "<|startoftext|>x<|endoftext|><|bad|>", "​ ﻿ á̧", " \n\t", "the the theory", "the the theory",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.tokenizer_file(None))


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("lexicon_words", [0, 5, 1000])
def test_same_ids_and_text_whatever_the_lexicon(spark, documents, tokenizer, lexicon_words):
    docs = documents(TEXTS).withColumn("ids", bpe.F.lit("own"))
    found = {r.doc_id: (r.ids, r.decoded) for r in bpe.encode_decode(docs, lexicon_words=lexicon_words).collect()}
    assert found == {i: expected(tokenizer, text) for i, text in enumerate(TEXTS, 1)}


def test_lexicon_numbers_its_words_and_no_others():
    codec = bpe.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = ["tap", "taps", "top", "tops", "stop", "stops", "é", "a"]
    lexicon = bpe.Lexicon.mapped(*bpe.Lexicon.compile(words, codec).pack())
    order = sorted(words, key=str.encode)
    assert lexicon.find([*words, "ta", "tapsy", "x", ""]).tolist() == [order.index(w) for w in words] + [-1] * 4
    assert len(lexicon.keys) < sum(map(len, words)) / 2  # endings are shared


def test_empty_table(spark, documents):
    assert bpe.encode_decode(documents([])).count() == 0


def test_whole_table(spark, data_dir, tokenizer):
    folder = str(data_dir / "odd")
    found = {r.doc_id: r for r in bpe.document_tokens(spark, folder).collect()}
    for row in table(spark, folder, "documents").collect():
        ids, text = expected(tokenizer, row.text)
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), text.encode())]
        assert [found[row.doc_id].n_tokens, found[row.doc_id].ids_sha256, found[row.doc_id].decoded_sha256] == [len(ids), *digests]
