"""Layout drift between monthly files, and the forecast of zone demand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from meterline import jobs
from meterline.operators import demand, drift


def test_drift_compares_with_the_latest_month_that_has_a_file(spark):
    january = spark.sql("SELECT 'yellow_tripdata_2024-01.parquet' AS file_name, TIMESTAMP_NTZ '2024-01-01 00:00:00' AS tpep_pickup_datetime, explode(array(1.0D, double('NaN'), NULL)) AS fare_amount, 1 AS VendorID, 'x' AS note")
    march = spark.sql("SELECT 'yellow_tripdata_2024-03.parquet' AS file_name, '2024-03-01 00:00:00' AS tpep_pickup_datetime, explode(array('1.0', 'n/a', '$2')) AS fare_amount, 1 AS vendor_id, 'x' AS note")
    found = drift.layout_drift(drift.file_layouts(january, "yellow").unionByName(drift.file_layouts(march, "yellow")))
    rows = {(r.file_name[-10:-8], r.field, r.source_column): tuple(r)[3:] for r in found.collect()}
    assert len(rows) == 26
    assert rows["01", "fare_amount", "fare_amount"] == ("decimal", 3, 1, 1, None)
    assert rows["03", "fare_amount", "fare_amount"] == ("text", 3, 0, 2, True)
    assert rows["03", "pickup_datetime", "tpep_pickup_datetime"] == ("text", 3, 0, 0, True)
    assert rows["03", "vendor_id", "vendor_id"] == ("integer", 3, 0, 0, True)
    assert rows["03", "dropoff_datetime", None] == (None, 3, None, None, False)
    assert rows["03", None, "note"] == ("text", 3, 0, None, False)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_of_all_files(spark, data_dir, scale):
    rows = jobs.layout_drift(spark, str(data_dir / scale)).collect()
    files = {r.file_name for r in rows}
    assert {"yellow_tripdata_2024-08.parquet", "green_tripdata_2024-07.parquet", "green_tripdata_2024-02.parquet"} <= files
    assert len({(r.file_name, r.field, r.source_column) for r in rows}) == len(rows)
    assert sum(r.field is not None for r in rows) == 12 * len(files)
    assert {r.file_name for r in rows if r.drifted is None} == {"yellow_tripdata_2024-01.parquet", "green_tripdata_2024-01.parquet"}
    assert not any(r.drifted for r in rows if r.file_name == "yellow_tripdata_2024-05.parquet")


def test_forecast_reads_no_later_trips_and_beats_last_week(spark, data_dir):
    last = date(2024, 6, 23)
    trips = jobs.zone_daily_demand(spark, str(data_dir / "sf0.01")).checkpoint()
    rows = demand.zone_demand_forecast(trips, last).collect()
    counts = {(r.trip_date, r.pickup_location_id): r.trip_count for r in trips.collect()}
    assert {r.pickup_location_id for r in rows} == {zone for day, zone in counts if day <= last}
    assert all(r.actual_trips == counts.get((r.trip_date, r.pickup_location_id), 0) for r in rows)
    error = sum((r.predicted_trips - r.actual_trips) ** 2 for r in rows)
    repeated = sum((counts.get((r.trip_date - timedelta(days=7), r.pickup_location_id), 0) - r.actual_trips) ** 2 for r in rows)
    assert error <= 0.8 * repeated
    earlier = demand.zone_demand_forecast(trips.where(f"trip_date <= DATE '{last}'"), last).collect()
    assert {tuple(r)[:3] for r in earlier} == {tuple(r)[:3] for r in rows}
