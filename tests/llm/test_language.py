"""Language identification: held-out accuracy, fused evidence and odd rows."""

from __future__ import annotations

import pytest

from meterline.llm import language
from meterline.llm.frames import table


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return table(spark, str(data_dir / "sf0.01"), "documents").where("length(text) > 200").cache()


def test_held_out_accuracy_by_text_alone(labelled):
    model = language.learn(labelled.where("doc_id % 2 = 0"))
    found = language.identify(labelled.where("doc_id % 2 = 1"), model, keep=("doc_id", "lang"))
    rows = found.collect()
    assert sum(r.language == r.lang for r in rows) > 0.97 * len(rows)


def test_markup_and_host_decide_where_the_text_does_not(spark, labelled):
    model = language.learn(labelled)
    french = [(k, "le reonou êanen auxou aichier ouoi que éeau les pour", "fr", "a.site.fr") for k in range(60)]
    rows = [*french, (100, "on", None, "b.site.fr"), (101, "in", "de", "x.org"), (102, "", "en", None), (103, None, None, None), (104, "12 !!", "fr", "a.site.fr"), (105, "жзик вшпг " * 60, None, "x.org"), (105, "жзик вшпг " * 60, None, "x.org")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, d string, h string").withColumn("prior", language.F.lit(1))
    found = [(r.doc_id, r.language) for r in language.identify(texts, model, language.F.col("d"), language.F.col("h")).orderBy("doc_id").collect()]
    assert found[60:] == [(100, "fr"), (101, "de"), (102, "und"), (103, "und"), (104, "und"), (105, "und"), (105, "und")]


def test_filter_keeps_clean_documents(labelled):
    kept = language.keep_known_languages(labelled)
    assert kept.columns == labelled.columns
    assert kept.count() > 0.99 * labelled.count()


def test_empty_table(documents, labelled):
    assert language.identify(documents([]), language.learn(labelled)).count() == 0
    assert language.keep_known_languages(documents([])).count() == 0


def test_pages(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    declared = table(spark, folder, "pages").selectExpr("page_id", "regexp_extract(html, 'lang=\"(..)', 1) AS declared")
    rows = language.page_languages(spark, folder).join(declared, "page_id").collect()
    assert len(rows) == declared.count()
    assert sum(r.language == r.declared for r in rows) > 0.95 * len(rows)
