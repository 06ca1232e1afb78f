"""The table store: payment lookup, ingestion, staging, report, checks and audits.

Tables are Parquet folders under one root:

* ``trips`` – appended, partitioned by ``taxi_type``, ``source_month`` and the
  ``load_id`` of the run that wrote it; only folders that ``load_log`` names
  count (see :mod:`meterline.plans.loads`), and a day's rows are read from the
  folders that hold the day;
* ``trips_clean`` – partitioned by ``trip_date``, so a run can rebuild just
  the pickup days it touched with dynamic partition overwrite (both the
  de-duplication key and the report key fix the pickup day, so a day's rows
  depend only on that day's ingested rows); rows are rebalanced on the day
  before writing, so each day gets few files however skewed the days are;
* ``trips_daily_report`` – at most one row per day and service, partitioned by
  day like staging, so a run replaces only the days it touched;
* ``payment_lookup``, ``checks/<table>``, ``load_log`` and ``ingest_rejects``.

Row counts and the set of days written come from ``DataFrame.observe`` on the
write itself, so no table is read twice to learn what a write did.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.plans.loads import EMPTY, LOADED, LOG_SCHEMA, LoadedFile, current, repeated_days
from meterline.schemas import (
    CHECK_RESULT_SCHEMA,
    INGESTED_COLUMNS,
    INGESTED_SCHEMA,
    LOOKUP_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    STAGED_COLUMNS,
    STAGED_SCHEMA,
)

LOAD_ID = "load_id"
#: Streams append to a table of their own: its commit log would hide rows that batch loads add.
STREAMED = "trips_streamed"
TRIPS_SCHEMA = T.StructType(INGESTED_SCHEMA.fields + [T.StructField(LOAD_ID, T.StringType())])


def _read_or_none(spark: SparkSession, paths: Sequence[str], schema: T.StructType, base: str | None = None):
    """The Parquet table at ``paths`` read with a known schema, or None when a path does not exist.

    With the schema given no file footer is opened; only the folders are listed.
    """
    reader = spark.read.schema(schema)
    if base is not None:
        reader = reader.option("basePath", base)
    try:
        return reader.parquet(*paths)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def on_days(trips: DataFrame, days: Sequence[date]) -> DataFrame:
    """Ingested rows whose pickup falls on one of ``days``."""
    texts = sorted({d.isoformat() for d in days})
    upper = (max(days) + timedelta(days=1)).isoformat()
    in_range = (F.col("pickup_datetime") >= texts[0]) & (F.col("pickup_datetime") < upper)
    return trips.where(in_range & F.substring("pickup_datetime", 1, 10).isin(texts))


class TripStore:
    """Named trip tables under ``root`` (any path Spark can write)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._logging = threading.Lock()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reading -----------------------------------------------------------

    def _read(self, name: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
        df = _read_or_none(self.spark, [self.path(name)], schema)
        if df is None:
            return self.spark.createDataFrame([], schema).select(*columns)
        return df.select(*columns)

    def lookup(self) -> DataFrame:
        return self._read("payment_lookup", LOOKUP_SCHEMA, LOOKUP_SCHEMA.fieldNames())

    def loads(self) -> list[LoadedFile]:
        """What each load did with each monthly file, by the time the loads began: one entry per load and file."""
        log = _read_or_none(self.spark, [self.path("load_log")], LOG_SCHEMA)
        return [] if log is None else current(log.collect())

    def trips(self, days: Sequence[date] | None = None, without: Iterable[LoadedFile] = ()) -> DataFrame:
        """Ingested rows (17 columns), optionally those whose pickup falls on one of ``days``, without those of some loads' files.

        For days, only the folders that hold one of them are opened.
        """
        wanted, without = set(days or ()), {e.key for e in without}
        folders = [e.folder for e in self.loads() if e.status == LOADED and e.key not in without and (days is None or e.days & wanted)]
        base = self.path("trips")
        df = _read_or_none(self.spark, [f"{base}/{f}" for f in folders], TRIPS_SCHEMA, base) if folders else None
        streamed = _read_or_none(self.spark, [self.path(STREAMED)], TRIPS_SCHEMA)
        found = [part.select(*INGESTED_COLUMNS) for part in (df, streamed) if part is not None]
        trips = reduce(DataFrame.unionByName, found or [self.spark.createDataFrame([], INGESTED_SCHEMA)])
        return trips if days is None else on_days(trips, days)

    def staging(self) -> DataFrame:
        return self._read("trips_clean", STAGED_SCHEMA, STAGED_COLUMNS)

    def staging_days(self, days: Sequence[date]) -> DataFrame:
        """Staged rows of ``days``, listing only those day partitions."""
        base = self.path("trips_clean")
        parts = [f"{base}/trip_date={d.isoformat()}" for d in sorted(set(days))]
        found = []
        for p in parts:
            df = _read_or_none(self.spark, [p], STAGED_SCHEMA, base)
            if df is not None:
                found.append(p)
        if not found:
            return self.spark.createDataFrame([], STAGED_SCHEMA).select(*STAGED_COLUMNS)
        return _read_or_none(self.spark, found, STAGED_SCHEMA, base).select(*STAGED_COLUMNS)

    def report(self) -> DataFrame:
        return self._read("trips_daily_report", REPORT_SCHEMA, REPORT_COLUMNS).orderBy("trip_date", "taxi_type")

    def checks(self, table_name: str) -> DataFrame:
        return self._read(f"checks/{table_name}", CHECK_RESULT_SCHEMA, CHECK_RESULT_SCHEMA.fieldNames())

    # -- writing -----------------------------------------------------------

    def write_lookup(self, lookup: DataFrame) -> None:
        lookup.write.mode("overwrite").parquet(self.path("payment_lookup"))

    def write_trips(self, rows: DataFrame, files: Sequence[LoadedFile]) -> list[LoadedFile]:
        """Write one load's rows; returns its ``files`` with the rows and pickup days found in each.

        The rows count once these entries are logged. Rows are brought together by
        folder and pickup day and sorted by pickup time, so that a day's rebuild skips
        most row groups, and are counted after that shuffle. No task has to sort more
        than a few days, however large a monthly file is. A load without rows writes no file.
        Only the load's own folders are written, so loads may be written at the same time.
        """
        obs = Observation()
        folders = ["taxi_type", "source_month", LOAD_ID]
        of_file = [f"taxi_type = '{f.taxi_type}' AND source_month = '{f.source_month}' AND {LOAD_ID} = '{f.load_id}'" for f in files]
        counts = [F.expr(f"count_if({test})").alias(f"rows_{k}") for k, test in enumerate(of_file)]
        days = [F.expr(f"collect_set(CASE WHEN {test} THEN substring(pickup_datetime, 1, 10) END)").alias(f"days_{k}") for k, test in enumerate(of_file)]
        with_load = rows if LOAD_ID in rows.columns else rows.withColumn(LOAD_ID, F.lit(files[0].load_id))
        (
            with_load.withColumn("_day", F.substring("pickup_datetime", 1, 10))
            .hint("rebalance", *folders, "_day")
            .drop("_day")
            .observe(obs, *counts, *days)
            .sortWithinPartitions(*folders, "pickup_datetime")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*folders)
            .parquet(self.path("trips"))
        )
        seen = obs.get
        return [
            replace(f, status=LOADED if seen[f"rows_{k}"] else EMPTY, row_count=seen[f"rows_{k}"], days=frozenset(map(date.fromisoformat, seen[f"days_{k}"])))
            for k, f in enumerate(files)
        ]

    def log(self, entries: Sequence[LoadedFile], instead_of: Sequence[LoadedFile] = ()) -> None:
        """Make a load's rows count, and those of the files ``instead_of`` no more, in one step."""
        now = time.time_ns()
        rows = [dict(zip(LOG_SCHEMA.names, e.row(now), strict=True)) for e in [*entries, *(old.removed() for old in instead_of)]]
        if rows:
            # as text, so that the few rows need no Python worker
            parsed = f"SELECT inline(from_json(:rows, 'array<{LOG_SCHEMA.simpleString()}>'))"
            entered = self.spark.sql(parsed, {"rows": json.dumps(rows, default=str)})
            with self._logging:  # two appends to one folder at a time would disturb each other
                entered.write.mode("append").parquet(self.path("load_log"))
        # what no longer counts only takes space
        for folder in (old.folder for old in instead_of if old.status == LOADED):
            empty = self.spark.createDataFrame([], T.StructType([f for f in INGESTED_SCHEMA.fields if f.name not in ("taxi_type", "source_month")]))
            empty.write.mode("overwrite").parquet(f"{self.path('trips')}/{folder}")

    def clear_streamed(self) -> None:
        """Discard all rows that streams loaded."""
        if _read_or_none(self.spark, [self.path(STREAMED)], TRIPS_SCHEMA) is not None:
            self.spark.createDataFrame([], TRIPS_SCHEMA).write.mode("overwrite").parquet(self.path(STREAMED))

    def purge_repeated_loads(self) -> int:
        """Drop the rows whose file and pickup day a later load read again; returns how many went.

        Rows that repeat within one load stay. What remains of a load is written
        beside it and takes its place, with one log entry for all; a purge that
        stops before changes nothing.
        """
        repeated = repeated_days(self.loads())
        if not repeated:
            return 0
        base = self.path("trips")
        rows = _read_or_none(self.spark, [f"{base}/{e.folder}" for e in repeated], TRIPS_SCHEMA, base)
        gone = self.spark.createDataFrame([(*e.key, d.isoformat()) for e, days in repeated.items() for d in days], "load_id string, taxi_type string, source_month string, day string")
        kept = rows.withColumn("day", F.substring("pickup_datetime", 1, 10)).join(gone, gone.columns, "left_anti").drop("day")
        purged = time.time_ns()
        rest = self.write_trips(kept.withColumn(LOAD_ID, F.concat(LOAD_ID, F.lit(f"-{purged}"))), [replace(e, load_id=f"{e.load_id}-{purged}") for e in repeated])
        self.log(rest, instead_of=list(repeated))
        return sum(e.row_count for e in repeated) - sum(e.row_count for e in rest)

    def write_staging(self, staged: DataFrame) -> int:
        """Replace the whole staging table; returns the rows written."""
        return self._replace_all(staged, "trips_clean")

    def write_report(self, report: DataFrame) -> int:
        """Replace the whole report; returns the rows written."""
        return self._replace_all(report, "trips_daily_report")

    def replace_staging_days(self, staged: DataFrame, days: Sequence[date]) -> int:
        return self._replace_days(staged, "trips_clean", STAGED_SCHEMA, days)

    def replace_report_days(self, report: DataFrame, days: Sequence[date]) -> int:
        """Replace the report rows of ``days`` alone; a stopped run can be repeated without touching other days."""
        return self._replace_days(report, "trips_daily_report", REPORT_SCHEMA, days)

    def write_checks(self, table_name: str, results: DataFrame) -> None:
        results.write.mode("overwrite").parquet(self.path(f"checks/{table_name}"))

    def append_table(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def _replace_all(self, df: DataFrame, name: str) -> int:
        obs = Observation(f"replace_{name}")
        (
            df.hint("rebalance", "trip_date")
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("trip_date")
            .parquet(self.path(name))
        )
        return int(obs.get["rows"])

    def _replace_days(self, df: DataFrame, name: str, schema: T.StructType, days: Sequence[date]) -> int:
        """Rewrite the ``trip_date`` partitions of ``days``; days left without rows are emptied."""
        days = sorted(set(days))
        if not days:
            return 0
        obs = Observation(f"days_{name}")
        # compared as text, Spark runs the code that it compiled for other days
        scoped = df.where(F.col("trip_date").cast("string").isin([d.isoformat() for d in days]))
        (
            scoped.hint("rebalance", "trip_date")
            .observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set("trip_date").alias("days"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trip_date")
            .parquet(self.path(name))
        )
        result = obs.get
        written = set(result["days"] or [])
        empty = self.spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "trip_date"]))
        for d in days:
            part = f"{self.path(name)}/trip_date={d.isoformat()}"
            if d not in written and _read_or_none(self.spark, [part], empty.schema) is not None:
                empty.write.mode("overwrite").parquet(part)
        return int(result["rows"])
