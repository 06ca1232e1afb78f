"""Small tables that the corpus tests build."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts; ids count from 1 unless given."""

    def make(texts, ids=None, lang="en", source="site"):
        ids = ids or range(1, len(texts) + 1)
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in zip(ids, texts, strict=True)], DOCUMENTS)

    return make
