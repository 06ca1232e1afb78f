"""Each declared check against input built to fail it, and the lookup's key rules."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from meterline.operators import quality
from meterline.plans.runs import LookupError_, typed_lookup
from meterline.schemas import REPORT_SCHEMA, STAGED_SCHEMA


def _failed(results) -> dict:
    return {(r.check_name, r.column_name): r.observed for r in results.collect() if not r.passed}


def staged_row(**over):
    base = dict(trip_id=1, trip_date=date(2024, 1, 1), taxi_type="yellow", pickup_datetime=datetime(2024, 1, 1, 8),
                dropoff_datetime=datetime(2024, 1, 1, 8, 20), passenger_count=1, trip_distance_miles=5.0,
                trip_duration_minutes=20, avg_speed_mph=15.0, payment_type_name="Cash", fare_amount=20.0,
                tip_amount=4.0, total_amount=24.0, tip_rate_pct=20.0)
    base.update(over)
    return tuple(base[f.name] for f in STAGED_SCHEMA.fields)


def test_clean_staging_passes_all_18(spark):
    results = quality.staged_checks(spark.createDataFrame([staged_row()], STAGED_SCHEMA))
    assert results.count() == 18 and not _failed(results)


def test_staging_checks_catch_faults(spark):
    rows = [staged_row(), staged_row(payment_type_name=None), staged_row(trip_id=2, avg_speed_mph=71.0),
            staged_row(trip_id=3, trip_duration_minutes=181), staged_row(trip_id=4, taxi_type="Yellow"),
            staged_row(trip_id=5, passenger_count=0, tip_amount=-1.0)]
    failed = _failed(quality.staged_checks(spark.createDataFrame(rows, STAGED_SCHEMA)))
    assert failed == {
        ("not_null", "payment_type_name"): 1,
        ("unique", "trip_id"): 1,
        ("no_unmapped_payment_type", None): 1,
        ("no_outlier_speeds_over_70_mph", None): 1,
        ("no_trips_longer_than_3_hours", None): 1,
        ("accepted_values", "taxi_type"): 1,
        ("positive", "passenger_count"): 1,
        ("non_negative", "tip_amount"): 1,
    }


def report_row(**over):
    base = dict(trip_date=date(2024, 1, 1), taxi_type="yellow", trip_count=2, total_passengers=2,
                total_distance_miles=3.0, avg_trip_duration_minutes=10.0, avg_speed_mph=9.0, gross_fare_amount=20.0,
                total_tip_amount=2.0, tip_rate_pct_card=10.0, total_revenue_amount=22.0, cash_trip_count=1,
                card_trip_count=1, card_trip_share_pct=50.0)
    base.update(over)
    return tuple(base[f.name] for f in REPORT_SCHEMA.fields)


def test_report_checks(spark):
    ok = quality.report_checks(spark.createDataFrame([report_row()], REPORT_SCHEMA))
    assert ok.count() == 19 and not _failed(ok)
    rows = [report_row(), report_row(card_trip_count=2, card_trip_share_pct=100.5),
            report_row(trip_date=date(2024, 1, 2), total_revenue_amount=19.0)]
    failed = _failed(quality.report_checks(spark.createDataFrame(rows, REPORT_SCHEMA)))
    assert failed == {
        ("max", "card_trip_share_pct"): 1,
        ("unique_day_taxi_grain", None): 1,
        ("card_plus_cash_not_above_total_trips", None): 1,
        ("revenue_not_below_fare", None): 1,
    }
    empty = _failed(quality.report_checks(spark.createDataFrame([], REPORT_SCHEMA)))
    assert empty == {("report_not_empty", None): 0}


def test_lookup_rules(spark):
    good = spark.createDataFrame([(1, "Cash"), (2, "Credit card")], "payment_type_id long, payment_type_name string")
    assert [tuple(r) for r in typed_lookup(good).collect()] == [(1, "Cash"), (2, "Credit card")]
    for rows in ([(1, "Cash"), (1, "Card")], [(None, "Cash")], [(1, None)]):
        bad = spark.createDataFrame(rows, "payment_type_id long, payment_type_name string")
        with pytest.raises(LookupError_):
            typed_lookup(bad)
    fractional = spark.createDataFrame([(1.5, "Cash")], "payment_type_id double, payment_type_name string")
    with pytest.raises(LookupError_):
        typed_lookup(fractional)
