"""Zone demand, vendor copies, day trends, key checks and redelivered files."""

from __future__ import annotations

from datetime import date

import pytest

from meterline import jobs
from meterline.operators import aggregates, audits


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_zone_demand_adds_up_to_the_day(spark, folder):
    zones = jobs.zone_daily_demand(spark, folder).groupBy("trip_date").agg({"trip_count": "sum", "total_revenue_amount": "sum", "trip_share_pct": "sum"})
    days = {r.trip_date: r for r in jobs.citywide_daily_report(spark, folder).collect()}
    rows = zones.collect()
    assert len(rows) == len(days)
    for row in rows:
        day = days[row.trip_date]
        assert row["sum(trip_count)"] == day.trip_count
        assert row["sum(total_revenue_amount)"] == pytest.approx(day.total_revenue_amount)
        assert row["sum(trip_share_pct)"] == pytest.approx(100)


def test_vendor_copies_count_each_trip_once(spark, folder):
    kept = {(r.trip_date, r.taxi_type): r.rows_kept for r in jobs.dedupe_audit(spark, folder).collect()}
    rows = jobs.vendor_copy_pairs(spark, folder).collect()
    assert {(r.trip_date, r.taxi_type): r.trip_count for r in rows} == kept
    assert 0 < sum(r.two_vendor_trips for r in rows) < sum(kept.values())


def test_trend_counts_days_without_trips(spark):
    days = spark.createDataFrame([(date(2024, 1, d), "yellow") for d in range(1, 11)], "trip_date date, taxi_type string")
    report = spark.createDataFrame([(date(2024, 1, d), "yellow", 7 * d) for d in (1, 2, 3, 8)], "trip_date date, taxi_type string, trip_count long")
    rows = [tuple(r)[2:] for r in aggregates.service_day_trend(report, days).orderBy("trip_date").collect()]
    assert rows[6:9] == [(0, None, None), (56, 6.0, pytest.approx(2500 / 3)), (0, 13.0, -100.0)]


def test_calendar_holds_every_day(spark, folder):
    rows = jobs.service_day_trend(spark, folder).collect()
    assert len(rows) == 364
    assert sum(r.trip_count for r in rows) == jobs.staged(spark, folder).count()


def test_key_violations(spark, folder):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A"), (1, None), (None, None), (2, "b")], "k long, t string")
    check = lambda *keys: tuple(audits.primary_key_check(table, "t", keys).first())
    assert check("k", "t") == ("t", "k, t", 6, 2, 1, False)
    assert check("t", "k")[2:] == (6, 2, 1, False)
    assert tuple(audits.primary_key_check(table.limit(0), "t", ["k"]).first()) == ("t", "k", 0, 0, 0, True)
    assert [r.passed for r in jobs.check_primary_keys(spark, folder).collect()] == [True, True, False, True]


def test_redelivery_explains_the_later_file(spark, folder):
    rows = jobs.file_redelivery_diff(spark, folder).collect()
    assert {r.change for r in rows} == {"added", "removed"} and all(r.copies > 0 for r in rows)
    a = spark.createDataFrame([(1, 0.0), (1, 0.0), (2, 1.0)], "k long, x double")
    b = spark.createDataFrame([(1, -0.0), (3, 1.0)], "k long, x double")
    assert {(r.k, r.change, r.copies) for r in audits.delivery_difference(a, b).collect()} == {(1, "removed", 1), (2, "removed", 1), (3, "added", 1)}
