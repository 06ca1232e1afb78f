"""Trip rows and deliveries that arrive in any order."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from meterline import jobs
from meterline.streaming.ingest import StreamSource
from meterline.streaming.landing import StreamedLanding

WINDOW = jobs.RunWindow.parse("2024-01-01", "2024-06-30")


def rows(df):
    return Counter(tuple(r) for r in df.drop("source_url", "loaded_at").collect())


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_everything_at_once(spark, folder):
    assert rows(jobs.streaming_landing(spark, folder)) == rows(jobs.ingested(spark, folder))


def test_rows_wait_for_their_listing_leave_and_return(spark, folder, tmp_path):
    """Every step is a restart: a new object over the same progress."""
    name = "yellow_tripdata_2024-05.parquet"
    yellow = spark.read.parquet(f"{folder}/yellow_tripdata.parquet")
    deliveries = spark.read.parquet(f"{folder}/landing_files.parquet")
    others = deliveries.where(f"file_name <> '{name}'")

    def arrive(trips=None, listed=None):
        if trips is not None:
            trips.write.mode("append").parquet(str(tmp_path / "trips"))
        if listed is not None:
            listed.write.mode("append").parquet(str(tmp_path / "listed"))
        landed = StreamedLanding(spark, str(tmp_path / "store"), WINDOW, ["yellow"])
        landed.consume([StreamSource("yellow", str(tmp_path / "trips"))], str(tmp_path / "listed"), folder, max_files_per_trigger=1)
        return rows(landed.trips())

    def listing(day, passed):
        return deliveries.where(f"file_name = '{name}'").limit(1).withColumns({"landed_at": jobs.F.lit(datetime(2025, 1, day)).cast(deliveries.schema["landed_at"].dataType), "checksum_ok": jobs.F.lit(passed)})

    whole = rows(jobs.ingested(spark, folder, services=["yellow"]))
    rest = rows(jobs.ingested(spark, folder, services=["yellow"]).where("source_month <> '2024-05'"))
    late = yellow.where("PULocationID % 2 = 0")
    arrive(late, others)
    assert arrive(yellow.exceptAll(late)) == rest
    assert arrive(listed=listing(2, True)) == whole
    assert arrive(listed=listing(1, False)) == whole  # an older delivery that is listed late
    assert arrive(listed=listing(3, False)) == rest
    assert arrive(listed=listing(4, True)) == whole
    assert arrive(listed=listing(4, True)) == whole
