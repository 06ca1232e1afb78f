"""The load log: what counts after loads that repeat, stop, are purged or taken back."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from meterline import jobs
from meterline.operators import aggregates
from tests.landing_fixture import ts, write_landing
BOTH = ["yellow", "green"]


def rows(df):
    return Counter(tuple(r) for r in df.drop("loaded_at").collect())


@pytest.fixture
def pipeline(spark, data_dir):
    pipeline = jobs.new_pipeline(spark, str(data_dir / "sf0.001"), "loads")
    pipeline.seed_lookup()
    return pipeline


def test_load_keys(spark, data_dir):
    checks = {r.run_id: r for r in jobs.check_load_keys(spark, str(data_dir / "sf0.001")).collect()}
    replayed = {r.run_id: r for r in jobs.replay_run_requests(spark, str(data_dir / "sf0.001")).collect()}
    assert {i: r.row_count for i, r in checks.items()} == {i: r.rows_appended for i, r in replayed.items() if r.status == "ok"}
    assert all(r.passed == (r.repeated_in_load == r.loaded_before == 0) for r in checks.values())
    assert any(r.loaded_before for r in checks.values())


def test_a_large_monthly_file_is_written_by_several_tasks(spark, tmp_path):
    """All rows of one month come from a single task; no other task may have to sort them all."""
    yellow = [(1, ts(f"2024-01-{day:02} 08:00:00"), ts(f"2024-01-{day:02} 08:20:00"), 1, 2.0, n, 20, 1, 9.0, 1.0, 0.0, 10.0, "yellow_tripdata_2024-01.parquet") for day in range(1, 31) for n in range(200)]
    folder = str(write_landing(tmp_path / "landing", yellow, [], [(1, "Cash")]))
    size = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
    before = {key: spark.conf.get(key, None) for key in size}
    for key, value in size.items():
        spark.conf.set(key, value)
    try:
        trips = jobs.ingest_trips(spark, folder, "2024-01-01", "2024-01-31", ["yellow"])
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    files = trips.groupBy(jobs.F.input_file_name().alias("file")).count().collect()
    assert sum(f["count"] for f in files) == 6000
    assert max(f["count"] for f in files) <= 3000
