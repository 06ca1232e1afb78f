"""Monthly files with drifting layouts, missing and corrupt files, and requested runs."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterline import jobs
from tests.landing_fixture import ts


def write_month(folder, name, passenger_type, with_vendor=True, with_pickup=True):
    cols = {
        "tpep_pickup_datetime": pa.array([ts("2024-01-05 10:00:00"), ts("2024-01-06 11:00:00")], pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([ts("2024-01-05 10:20:00"), ts("2024-01-06 11:30:00")], pa.timestamp("us")),
        "passenger_count": pa.array([1, 2], passenger_type),
        "trip_distance": [3.0, 4.0],
        "PULocationID": [10, 11],
        "DOLocationID": [20, 21],
        "payment_type": [1, 2],
        "fare_amount": [12.0, 15.0],
        "tip_amount": [1.0, 0.0],
        "tolls_amount": [0.0, 0.0],
        "total_amount": [13.0, 15.0],
    }
    if with_vendor:
        cols["VendorID"] = [1, 2]
    if not with_pickup:
        del cols["tpep_pickup_datetime"]
    pq.write_table(pa.table(cols), folder / name)


def test_published_files_load_alike_alone_and_together(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    both = jobs.ingest_monthly_files(spark, folder).drop("loaded_at")
    assert {(r.taxi_type, r.source_month) for r in both.select("taxi_type", "source_month").distinct().collect()} == {(s, m) for s in ("yellow", "green") for m in ("2024-07", "2024-08")}
    assert both.where("taxi_type = 'green' AND source_month = '2024-08' AND tolls_amount <> 0").isEmpty()
    green = jobs.ingest_monthly_files(spark, folder, services=["green"]).drop("loaded_at")
    assert sorted(map(tuple, green.collect())) == sorted(map(tuple, both.where("taxi_type = 'green'").collect()))
