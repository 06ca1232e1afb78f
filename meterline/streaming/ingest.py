"""Continuous ingest and continuously maintained staging and report.

Two Structured Streaming queries:

* **ingest** – landed trip rows are read as file streams, harmonised,
  validated, keyed and stamped exactly as in the batch ingest, and appended
  to an ingestion table through Spark's Parquet file sink. The sink commits
  each micro-batch in its metadata log, so a restarted query neither loses
  nor repeats a row. The job is stateless and keeps no watermark: a row
  counts however late it arrives.
* **staging** – reads the ingestion table back as a stream and, for every
  micro-batch, rebuilds the staging and report rows of exactly the pickup
  days the batch touched, from everything ingested so far. A day's rows
  depend only on that day's ingested rows, so the tables end up equal to a
  full rebuild whatever the arrival order, and a retried batch rewrites the
  same days with the same rows.

Progress of both queries lives in checkpoint folders under the store root.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.harmonise import harmonise
from meterline.operators.ingest import fill_defaults, validity_filter, window_filter, with_trip_id
from meterline.plans.runs import TripPipeline
from meterline.plans.store import LOAD_ID, STREAMED, TRIPS_SCHEMA, TripStore
from meterline.schemas import FILE_MONTH_PATTERN, INGESTED_COLUMNS
from meterline.sources.runs import RunWindow, expected_files

# loaded_at of a streamed row: the UTC wall clock of its micro-batch.
BATCH_TIME_SQL = (
    "substring(CAST(timestampadd(MICROSECOND, unix_micros(current_timestamp()), "
    "TIMESTAMP_NTZ '1970-01-01 00:00:00') AS STRING), 1, 19)"
)


@dataclass
class StreamSource:
    """Where a service's landed rows arrive: files, or folders of part files, that match a path pattern."""

    service: str
    path: str

    def read(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        schema = spark.read.parquet(self.path).schema
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path)


def landed_sources(folder: str, services: Sequence[str]) -> list[StreamSource]:
    """Stream sources over the landed tables of a folder (``{service}_tripdata*.parquet``)."""
    return [StreamSource(s, f"{folder.rstrip('/')}/{s}_tripdata*.parquet") for s in services]


def streamed_ingest_rows(
    spark: SparkSession,
    sources: Sequence[StreamSource],
    landing,
    window: RunWindow,
    source_base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The ingestion rows of trip streams, of files that are available now, as a streaming DataFrame."""
    wanted = landing.available_among([f for _, _, f in expected_files(window, [s.service for s in sources])])
    return streamed_rows_of(spark, sources, wanted, window, source_base, max_files_per_trigger)


def streamed_rows_of(
    spark: SparkSession,
    sources: Sequence[StreamSource],
    wanted: Sequence[str],
    window: RunWindow,
    source_base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The ingestion rows that trip streams bring from the ``wanted`` monthly files."""
    parts = []
    for src in sources:
        raw = src.read(spark, max_files_per_trigger)
        raw = raw.where(F.col("file_name").isin(wanted)) if wanted else raw.where(F.lit(False))
        h = harmonise(raw, src.service)
        rows = with_trip_id(fill_defaults(validity_filter(window_filter(h, window))))
        lineage = {
            "source_month": f"regexp_extract(file_name, r'{FILE_MONTH_PATTERN}', 1)",
            "source_url": f"concat('{source_base.rstrip('/')}/', file_name)",
            "loaded_at": BATCH_TIME_SQL,
        }
        parts.append(rows.selectExpr(*[f"{lineage[c]} AS {c}" if c in lineage else c for c in INGESTED_COLUMNS]))
    return reduce(DataFrame.unionByName, parts)


def start_ingest(
    rows: DataFrame, store: TripStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append streamed ingestion rows to the store's ingestion table, exactly once."""
    writer = (
        rows.withColumn(LOAD_ID, F.lit("stream")).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("taxi_type", "source_month")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(store.path(STREAMED))


def rebuild_touched_days(pipeline: TripPipeline):
    """``foreachBatch`` handler: rebuild staging and report for the pickup days a batch touched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One row per pickup day in the batch: bounded by the calendar, not by the data.
        days = [
            date.fromisoformat(r[0])
            for r in batch.select(F.substring("pickup_datetime", 1, 10)).distinct().collect()
            if r[0] is not None
        ]
        pipeline.rebuild_days(days)

    return handle


def start_staging(
    spark: SparkSession, pipeline: TripPipeline, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep staging and the report current as ingested rows stream in."""
    store = pipeline.store
    ingested = spark.readStream.schema(TRIPS_SCHEMA).parquet(store.path(STREAMED))
    writer = ingested.writeStream.foreachBatch(rebuild_touched_days(pipeline)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_streams_to_completion(
    spark: SparkSession,
    pipeline: TripPipeline,
    sources: Sequence[StreamSource],
    landing,
    window: RunWindow,
    services: Sequence[str],
    source_base: str,
    staging: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume everything that has arrived: ingest, then (optionally) keep staging current."""
    chosen = [s for s in sources if s.service in services]
    rows = streamed_ingest_rows(spark, chosen, landing, window, source_base, max_files_per_trigger)
    root = pipeline.store.root
    q = start_ingest(rows, pipeline.store, f"{root}/_checkpoints/ingest")
    q.awaitTermination()
    if staging:
        s = start_staging(spark, pipeline, f"{root}/_checkpoints/staging")
        s.awaitTermination()
