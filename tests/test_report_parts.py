"""Totals, payment mix, ratios and audits against the same figures worked out row by row."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from meterline import jobs
from meterline.operators import audits
from meterline.schemas import CARD_LABEL, CASH_LABEL


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def days(spark, folder):
    """Staged trips by pickup day and service."""
    groups = defaultdict(list)
    for trip in jobs.staged(spark, folder).collect():
        groups[trip.trip_date, trip.taxi_type].append(trip)
    return groups


def by_day(df):
    return {(r.trip_date, r.taxi_type): r.asDict() for r in df.collect()}


def total(trips, column):
    return round(sum(trip[column] for trip in trips), 2)


def test_daily_totals(spark, folder, days):
    found = by_day(jobs.daily_totals(spark, folder))
    assert found.keys() == days.keys()
    sums = {"total_distance_miles": "trip_distance_miles", "gross_fare_amount": "fare_amount", "total_tip_amount": "tip_amount", "total_revenue_amount": "total_amount"}
    for key, trips in days.items():
        row, minutes = found[key], sum(t.trip_duration_minutes for t in trips)
        assert (row["trip_count"], row["total_passengers"], row["total_trip_minutes"]) == (len(trips), sum(t.passenger_count for t in trips), minutes)
        assert row["avg_trip_duration_minutes"] == pytest.approx(minutes / len(trips))
        assert {name: row[name] for name in sums} == pytest.approx({name: total(trips, column) for name, column in sums.items()})


def test_payment_mix_and_ratios(spark, folder, days):
    mix, ratios = by_day(jobs.payment_mix(spark, folder)), by_day(jobs.daily_ratios(spark, folder))
    assert mix.keys() == ratios.keys() == days.keys()
    for key, trips in days.items():
        card = [t for t in trips if t.payment_type_name == CARD_LABEL]
        tips, fares = total(card, "tip_amount"), total(card, "fare_amount")
        row = mix[key]
        assert (row["cash_trip_count"], row["card_trip_count"]) == (sum(t.payment_type_name == CASH_LABEL for t in trips), len(card))
        assert (row["card_tip_amount"], row["card_fare_amount"]) == pytest.approx((tips, fares))
        assert row["card_trip_share_pct"] == pytest.approx(100 * len(card) / len(trips), abs=0.00501)
        assert ratios[key]["tip_rate_pct_card"] == pytest.approx(100 * tips / fares if fares else 0, abs=0.00501)
        minutes = sum(t.trip_duration_minutes for t in trips)
        assert ratios[key]["avg_speed_mph"] == pytest.approx(total(trips, "trip_distance_miles") / minutes * 60, abs=0.00501)


def test_reconciliation(spark, folder, days):
    n = sum(map(len, days.values()))
    assert tuple(jobs.report_reconciliation(spark, folder).first()) == (n, n, len(days), len(days), True)
    staged = jobs.staged(spark, folder)
    short = jobs.aggregates.daily_report(staged, ordered=False).where("taxi_type = 'yellow'")
    assert not audits.report_reconciliation(staged, short).first().matched


def test_colliding_trip_ids(spark, folder):
    trips = jobs.ingested(spark, folder).limit(6).withColumn("trip_id", jobs.F.expr("CASE WHEN fare_amount >= 0 THEN 7L END")).checkpoint()
    tuples = {tuple(r) for r in trips.select(audits.KEY_FIELDS).collect()}
    assert [tuple(r) for r in audits.trip_id_collisions(trips.union(trips)).collect()] == [(7, len(tuples))]


def test_report_changes(spark, folder):
    first = jobs.daily_report(spark, folder, "2024-01-01", "2024-03-31").collect()
    both = jobs.ingested(spark, folder, "2024-01-01", "2024-03-31").union(jobs.ingested(spark, folder, "2024-03-15", "2024-04-30"))
    later = jobs.aggregates.daily_report(jobs.clean_plan(both, jobs.payment_types(spark, folder))).collect()
    before = {tuple(r)[:2]: tuple(r) for r in first}
    expected = {(*tuple(r)[:2], "changed" if tuple(r)[:2] in before else "added", before.get(tuple(r)[:2], (None,) * 3)[2], r.trip_count) for r in later if before.get(tuple(r)[:2]) != tuple(r)}
    assert {tuple(r) for r in jobs.report_changes(spark, folder).collect()} == expected


def test_redelivery_difference_turns_the_first_delivery_into_the_later(spark, folder):
    difference = jobs.file_redelivery_diff(spark, folder)
    columns = [c for c in difference.columns if c not in ("change", "copies")]
    first = spark.read.parquet(f"{folder}/yellow_superseded.parquet")
    later = jobs.landing(spark, folder).raw("yellow").join(first.select("file_name").distinct(), "file_name", "left_semi")

    def ingested(raw):
        named = jobs.harmonise(raw, "yellow").withColumn("_source_url", jobs.F.col("file_name"))
        rows = jobs.ingest_rows(named, jobs.RunWindow.parse(*jobs.HALF_YEAR), "")
        return Counter(tuple(r) for r in rows.withColumnRenamed("source_url", "file_name").select(columns).collect())

    rows = ingested(first)
    for r in difference.collect():
        rows[tuple(r[c] for c in columns)] += r.copies if r.change == "added" else -r.copies
    assert +rows == ingested(later) and min(rows.values()) >= 0
