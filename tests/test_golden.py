"""Hand-worked trips on every rule boundary, end to end through ingest, staging and report."""

from __future__ import annotations

from datetime import date

import pytest

from meterline import jobs
from tests.landing_fixture import ts, write_landing

Y = "yellow_tripdata_2024-01.parquet"
G = "green_tripdata_2024-01.parquet"


def yellow(pu, do, pax, miles, pay, fare, tip, total, vendor=1):
    return (vendor, ts(pu), ts(do), pax, miles, 100, 200, pay, fare, tip, 0.0, total, Y)


# Boundary trips, all made up for the test (2024-01-01 unless stated).
YELLOW = [
    yellow("2024-01-01 08:00:00", "2024-01-01 08:20:00", 1, 5.0, 2, 20.0, 4.0, 24.0),  # kept
    yellow("2024-01-01 08:00:00", "2024-01-01 08:20:00", 1, 5.0, 2, 20.0, 4.0, 24.0),  # exact copy
    yellow("2024-01-01 09:00:59", "2024-01-01 09:01:01", 2, 0.5, 1, 3.0, 0.0, 3.0),  # 1 minute boundary
    yellow("2024-01-01 10:00:01", "2024-01-01 10:00:59", 1, 0.2, 1, 3.0, 0.0, 3.0),  # 0 minutes
    yellow("2024-01-01 11:00:00", "2024-01-01 14:00:00", 6, 80.0, 2, 200.0, 30.0, 230.0),  # upper bounds
    yellow("2024-01-01 11:00:00", "2024-01-01 14:01:00", 1, 10.0, 1, 50.0, 0.0, 50.0),  # 181 minutes
    yellow("2024-01-01 15:00:00", "2024-01-01 16:00:00", 1, 70.004, 3, 0.0, 0.0, 0.0),  # 70.0 mph
    yellow("2024-01-01 16:00:00", "2024-01-01 17:00:00", 1, 70.01, 1, 90.0, 0.0, 90.0),  # too fast
    yellow("2024-01-01 17:00:00", "2024-01-01 17:10:00", None, 1.0, 1, 10.0, 0.0, 10.0),  # no passengers
    yellow("2024-01-01 17:10:00", "2024-01-01 17:20:00", 7, 1.0, 1, 10.0, 0.0, 10.0),  # 7 passengers
    yellow("2024-01-01 17:20:00", "2024-01-01 17:30:00", 1, 0.0, 1, 10.0, 0.0, 10.0),  # zero miles
    yellow("2024-01-01 17:30:00", "2024-01-01 17:40:00", 1, 1.0, 1, 10.0, 0.0, 9.0),  # total below fare
    yellow("2024-01-01 17:40:00", "2024-01-01 17:50:00", 1, 1.0, 1, float("nan"), 0.0, 10.0),  # NaN fare
    yellow("2024-01-01 17:50:00", "2024-01-01 18:00:00", 1, 1.0, 1, 10.0, 0.0, 10.0, vendor=0),  # vendor 0
    yellow("2024-01-01 18:00:00", "2024-01-01 18:00:00", 1, 1.0, 1, 10.0, 0.0, 10.0),  # not after pickup
    yellow("2024-01-03 00:00:00", "2024-01-03 00:10:00", 1, 1.0, 1, 10.0, 0.0, 10.0),  # outside window
]
GREEN = [
    (1, "2024-01-02 23:50:00", "2024-01-03 00:20:00", 100, 200, 3.0, 6.0, "25.00", 0.0, 0.0, 25.0, 1.0, G),
]
# Lookup with cash under code 1 and card under code 2, made up for the test.
LABELS = [(1, "Cash"), (2, "Credit card"), (3, "No charge"), (4, "Dispute"), (5, "Unknown"), (6, "Voided trip")]


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return str(write_landing(tmp_path_factory.mktemp("golden"), YELLOW, GREEN, LABELS))


def test_ingest_keeps_twelve_rows(spark, golden):
    rows = jobs.ingested(spark, golden, start="2024-01-01", end="2024-01-02")
    assert rows.count() == 12


def test_staging_keeps_five_trips(spark, golden):
    staged = {(r.taxi_type, str(r.pickup_datetime)): r for r in jobs.staged(spark, golden, start="2024-01-01", end="2024-01-02").collect()}
    assert len(staged) == 5
    first = staged[("yellow", "2024-01-01 08:00:00")]
    assert (first.trip_duration_minutes, first.avg_speed_mph, first.tip_rate_pct) == (20, 15.0, 20.0)
    boundary = staged[("yellow", "2024-01-01 09:00:59")]
    assert (boundary.trip_duration_minutes, boundary.avg_speed_mph) == (1, 30.0)
    long_trip = staged[("yellow", "2024-01-01 11:00:00")]
    assert (long_trip.trip_duration_minutes, long_trip.avg_speed_mph, long_trip.tip_rate_pct) == (180, 26.67, 15.0)
    fast = staged[("yellow", "2024-01-01 15:00:00")]
    assert (fast.trip_distance_miles, fast.avg_speed_mph, fast.tip_rate_pct) == (70.0, 70.0, 0.0)
    night = staged[("green", "2024-01-02 23:50:00")]
    assert (night.trip_date, night.trip_duration_minutes, night.avg_speed_mph) == (date(2024, 1, 2), 30, 12.0)


def test_report_rows(spark, golden):
    report = jobs.daily_report(spark, golden, start="2024-01-01", end="2024-01-02").collect()
    assert [(r.trip_date, r.taxi_type) for r in report] == [(date(2024, 1, 1), "yellow"), (date(2024, 1, 2), "green")]
    y, g = report
    assert (y.trip_count, y.total_passengers, y.total_distance_miles) == (4, 10, 155.5)
    assert (y.avg_trip_duration_minutes, y.avg_speed_mph) == (65.25, 35.75)
    assert (y.gross_fare_amount, y.total_tip_amount, y.tip_rate_pct_card, y.total_revenue_amount) == (223.0, 34.0, 15.45, 257.0)
    assert (y.cash_trip_count, y.card_trip_count, y.card_trip_share_pct) == (1, 2, 50.0)
    assert (g.trip_count, g.total_passengers, g.total_distance_miles, g.avg_speed_mph) == (1, 3, 6.0, 12.0)
    assert (g.cash_trip_count, g.card_trip_count, g.card_trip_share_pct, g.tip_rate_pct_card) == (1, 0, 0.0, 0.0)


def test_all_checks_pass(spark, golden):
    statuses = jobs.run_load(spark, golden, start="2024-01-01", end="2024-01-02").collect()
    assert [(s.table_name, s.status) for s in statuses] == [
        ("payment_lookup", "passed"),
        ("trips", "passed"),
        ("trips_clean", "passed"),
        ("trips_daily_report", "passed"),
    ]
    assert [s.row_count for s in statuses] == [6, 12, 5, 2]
