"""Queries without a SQL statement, checked against brute force and their accounting laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from meterline import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_approx_distinct_within_five_percent(spark, folder):
    exact = defaultdict(set)
    rows = Counter()
    for r in jobs.ingested(spark, folder).select("pickup_datetime", "taxi_type", "trip_id").collect():
        key = (r.pickup_datetime[:10], r.taxi_type)
        exact[key].add(r.trip_id)
        rows[key] += 1
    got = jobs.approx_distinct_trips(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (r.trip_date.isoformat(), r.taxi_type)
        assert r.row_count == rows[key]
        assert abs(r.approx_distinct_trip_ids - len(exact[key])) <= 0.05 * len(exact[key])


def test_duration_quantiles_within_rank_bounds(spark, folder):
    groups = defaultdict(list)
    for r in jobs.staged(spark, folder).select("trip_date", "taxi_type", "trip_duration_minutes").collect():
        groups[(r.trip_date, r.taxi_type)].append(r.trip_duration_minutes)
    for r in jobs.approx_duration_quantiles(spark, folder).collect():
        values = sorted(groups[(r.trip_date, r.taxi_type)])
        n = len(values)
        assert r.trip_count == n
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes), (0.99, r.p99_minutes)):
            target = math.ceil(q * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            if n < 100:
                assert lo <= target <= hi
            else:
                assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_rejections_account_for_every_raw_row(spark, folder, data_dir):
    raw = {s: spark.read.parquet(f"{folder}/{s}_tripdata.parquet").count() for s in ("yellow", "green")}
    breakdown = jobs.rejection_breakdown(spark, folder).collect()
    per_service = Counter()
    for r in breakdown:
        per_service[r.taxi_type] += r.row_count
        assert r.row_count > 0
    assert dict(per_service) == raw
    staged = sum(r.row_count for r in breakdown if r.stage == "staged")
    assert staged == jobs.staged(spark, folder).count()
    rejects = jobs.ingest_rejects(spark, folder).count()
    assert rejects + jobs.ingested(spark, folder).count() == sum(raw.values())


def test_dedupe_audit_law(spark, folder):
    for r in jobs.dedupe_audit(spark, folder).collect():
        assert r.rows_in == r.rows_kept + r.exact_removed + r.near_removed


def test_outliers_and_staging_partition_metrics(spark, folder):
    assert jobs.trip_metrics_job(spark, folder).count() == (
        jobs.staged(spark, folder).count() + jobs.outlier_rejects(spark, folder).count()
    )


def test_rejection_stages_read_each_trip_table_once(spark, data_dir):
    plan = jobs.rejection_breakdown(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 2
