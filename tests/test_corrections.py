"""Files delivered again and corrected lookups: only what they touch changes."""

from __future__ import annotations

from datetime import date

import pytest

from meterline import jobs
from meterline.plans.runs import LookupError_
from meterline.sources.landing import EarlierDeliveries
from tests.landing_fixture import ts, write_landing

JANUARY, FEBRUARY = "yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet"


def trip(start: str, fare: float, file_name: str, payment: int = 1) -> tuple:
    pickup = ts(start)
    return 1, pickup, pickup.replace(minute=20), 1, 2.0, 10, 20, payment, fare, 1.0, 0.0, fare + 1, file_name


@pytest.fixture
def folder(spark, tmp_path):
    """The later delivery of January has a new trip on the 5th, none on the 6th and another fare on the 7th."""
    other = [trip("2024-02-01 08:00:00", 9.0, FEBRUARY, 2), trip("2024-01-05 09:00:00", 8.0, FEBRUARY)]
    same = trip("2024-01-04 08:00:00", 7.0, JANUARY)
    labels = [(1, "Credit card"), (2, "Cash")]
    later = [same, trip("2024-01-05 08:00:00", 5.0, JANUARY), trip("2024-01-07 08:00:00", 6.5, JANUARY)]
    first = [same, trip("2024-01-06 08:00:00", 5.0, JANUARY), trip("2024-01-07 08:00:00", 6.0, JANUARY)]
    write_landing(tmp_path / "first", first, [], labels)
    write_landing(tmp_path / "landing", later + other, [], labels)
    spark.read.parquet(str(tmp_path / "first/yellow_tripdata.parquet")).write.parquet(str(tmp_path / "landing/yellow_superseded.parquet"))
    return str(tmp_path / "landing")


def test_redelivery_changes_only_its_days(spark, folder):
    found = {r.trip_date.day: tuple(r)[2:] for r in jobs.redelivery_rebuild(spark, folder).collect()}
    assert found == {
        5: ("changed", 1, 2, 9.0, 15.0),
        6: ("removed", 1, None, 6.0, None),
        7: ("changed", 1, 1, 7.0, 7.5),
    }


def test_redelivery_in_place_changes_nothing(spark, folder):
    pipeline = jobs.new_pipeline(spark, folder, "again")
    pipeline.seed_lookup()
    window = jobs.RunWindow.parse("2024-01-01", "2024-02-29")
    pipeline.run(window, ["yellow"])
    assert pipeline.apply_redelivery(window, "yellow", "2024-01") == []
    pipeline.run(window, ["yellow"])  # the file is now loaded twice
    assert pipeline.apply_redelivery(window, "yellow", "2024-01") == [date(2024, 1, 4), date(2024, 1, 5), date(2024, 1, 7)]
    assert pipeline.store.trips().where("source_month = '2024-01'").count() == 3
    assert pipeline.store.trips().where("source_month = '2024-02'").count() == 4


def test_corrected_lookup_swaps_cash_and_card(spark, folder, tmp_path):
    (tmp_path / "lookup.csv").write_text("payment_type_id,payment_type_name\n1,Cash\n2,Credit card\n")
    found = {(r.trip_date.month, r.trip_date.day): tuple(r)[2:6] for r in jobs.lookup_correction(spark, folder, str(tmp_path / "lookup.csv")).collect()}
    assert found == {(1, 4): (1, 0, 0, 1), (1, 5): (2, 0, 0, 2), (1, 7): (1, 0, 0, 1), (2, 1): (0, 1, 1, 0)}


@pytest.mark.parametrize("lines", ["1,Cash\n1,Credit card\n", ",Cash\n", "1,\n"])
def test_faulty_lookup_is_refused(spark, folder, tmp_path, lines):
    (tmp_path / "lookup.csv").write_text("payment_type_id,payment_type_name\n" + lines)
    with pytest.raises(LookupError_):
        jobs.lookup_correction(spark, folder, str(tmp_path / "lookup.csv"))


def test_trips_are_not_dealt_out_by_file_name(spark, folder):
    """A month's trips share one file name, so a shuffle by it would bring them all to one task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        earlier = EarlierDeliveries.in_folder(spark, folder)
        earlier.superseded["yellow"] = spark.read.parquet(f"{folder}/yellow_superseded.parquet")
        for rows in (jobs.file_redelivery_diff(spark, folder), earlier.raw("yellow")):
            assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
