"""Physical plans: no Python in the hot path, a broadcast lookup, partial aggregation before shuffles."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from meterline import jobs
from meterline.operators import aggregates


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_staging_plan(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    text = plan_text(aggregates.daily_report(jobs.staged(spark, folder)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    # De-duplication aggregates partially on the map side, then once more after its shuffle.
    assert text.count("SortAggregate") >= 2 or text.count("HashAggregate") >= 4
    # Month pruning reaches the Parquet scan.
    assert "yellow_tripdata_2024-01.parquet" in text and "PushedFilters" in text


def test_ingest_plan_has_no_shuffle(spark, data_dir):
    assert "Exchange" not in plan_text(jobs.ingested(spark, str(data_dir / "sf0.001")))


def test_generated_methods_are_short_enough_to_be_compiled(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for trips in (jobs.ingested(spark, folder), jobs.staged(spark, folder)):
            code = spark._jvm.PythonSQLUtils.explainString(trips._jdf.queryExecution(), "codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
