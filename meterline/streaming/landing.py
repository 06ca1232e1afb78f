"""Continuous ingest from a landing folder whose list of deliveries grows too.

Trip rows and deliveries arrive in any order. Two streams append them, exactly once,
to tables of their own; trip rows lie in a folder for each monthly file. Which folders
count follows from the deliveries listed so far. So rows of a file that isn't listed
yet simply wait in their folder, for as long as it takes; they leave the ingestion
table if a later delivery fails its checksum, and return with one that passes. No row
is moved, and the order of arrival plays no part.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import INGESTED_COLUMNS, INGESTED_SCHEMA
from meterline.sources.landing import available_files
from meterline.sources.runs import RunWindow, expected_files
from meterline.streaming.ingest import StreamSource, streamed_rows_of


@dataclass
class StreamedLanding:
    """Trip rows and deliveries as they arrive, kept under ``root`` with the streams' progress."""

    spark: SparkSession
    root: str
    window: RunWindow
    services: Sequence[str]

    def consume(self, trips: Sequence[StreamSource], deliveries: str, source_base: str, max_files_per_trigger: int | None = None) -> None:
        """Take in everything that has arrived since the last call, also one of an earlier process.

        ``deliveries`` is a path pattern of the tables that list deliveries.
        """
        wanted = [name for _, _, name in expected_files(self.window, self.services)]
        rows = streamed_rows_of(self.spark, trips, wanted, self.window, source_base, max_files_per_trigger)
        listed = self.spark.readStream.schema(self.spark.read.parquet(deliveries).schema).parquet(deliveries)
        queries = [
            table.writeStream.format("parquet")
            .option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
            .partitionBy(*folders)
            .trigger(availableNow=True)
            .start(f"{self.root}/{name}")
            for name, table, folders in (("arrived", rows, ["taxi_type", "source_month"]), ("deliveries", listed, []))
        ]
        for query in queries:
            query.awaitTermination()

    def trips(self) -> DataFrame:
        """The ingestion table: arrived rows of the files whose latest listed delivery passed its checksum."""
        listed = {r.file_name for r in available_files(self.spark.read.parquet(f"{self.root}/deliveries")).collect()}
        folders = [(F.col("taxi_type") == s) & (F.col("source_month") == m) for s, m, name in expected_files(self.window, self.services) if name in listed]
        arrived = self.spark.read.schema(T.StructType(INGESTED_SCHEMA.fields)).parquet(f"{self.root}/arrived")
        return arrived.where(reduce(lambda a, b: a | b, folders, F.lit(False))).select(*INGESTED_COLUMNS)
