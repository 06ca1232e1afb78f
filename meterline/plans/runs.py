"""Runs: seed, ingest, stage and report into a :class:`TripStore`.

A run takes an inclusive window, services and a full-refresh flag. It builds
the payment lookup, appends the window's ingested rows, rebuilds staging and
the report, and checks each table before building the next. Incremental runs
rebuild only the pickup days their load touched; because both the
de-duplication key and the report key fix the pickup day, the result equals
a rebuild from all ingested rows.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from typing import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators import aggregates, quality
from meterline.operators.audits import delivery_difference
from meterline.plans.pipeline import clean_plan, harmonised_sources, ingest_plan, ingest_rows, utc_now_text
from meterline.plans.loads import LOADED, SKIPPED, LoadedFile
from meterline.plans.store import TripStore, on_days
from meterline.schemas import LOOKUP_SCHEMA
from meterline.schemas import DEFAULT_SERVICES, SERVICES
from meterline.sources.runs import RunError, RunWindow, expected_files

log = logging.getLogger(__name__)

#: How many runs over different days may be under way at a time.
RUNS_AT_ONCE = 6


class LookupError_(ValueError):
    """The payment lookup failed a key check and was not written."""


def typed_lookup(source: DataFrame) -> DataFrame:
    """The payment lookup with a 32-bit id and the label as given, validated.

    Raises when an id is missing, not a whole number in 32-bit range, or
    repeated, or when a label is missing. Nothing is written by this function.
    """
    raw_id = F.col("payment_type_id")
    as_double = raw_id.try_cast("double")
    whole = (as_double == F.floor(as_double)) & (as_double >= -2147483648) & (as_double <= 2147483647)
    stats = source.agg(
        F.count_if(raw_id.isNull()).alias("missing_id"),
        F.count_if(raw_id.isNotNull() & ~F.coalesce(whole, F.lit(False))).alias("bad_id"),
        (F.count(raw_id) - F.count_distinct(as_double)).alias("repeated_id"),
        F.count_if(F.col("payment_type_name").isNull()).alias("missing_name"),
    ).first()
    problems = {k: stats[k] for k in ("missing_id", "bad_id", "repeated_id", "missing_name") if stats[k]}
    if problems:
        raise LookupError_(f"payment lookup rejected: {problems}")
    return source.select(
        as_double.cast("int").alias("payment_type_id"), F.col("payment_type_name").cast("string")
    )


def read_lookup_csv(spark, path: str) -> DataFrame:
    """A payment lookup seed from CSV with a header row, failing on malformed lines."""
    schema = T.StructType([T.StructField("payment_type_id", T.StringType()), LOOKUP_SCHEMA["payment_type_name"]])
    return spark.read.csv(path, header=True, schema=schema, mode="FAILFAST")


@dataclass
class IngestOutcome:
    """What one ingest did: its load and what became of each monthly file that it asked for."""

    load_id: str
    files: list[LoadedFile] = field(default_factory=list)

    @property
    def rows(self) -> int:
        return sum(f.row_count or 0 for f in self.files)

    @property
    def days(self) -> list[date]:
        """The pickup days that the load touched."""
        return sorted(set().union(*(f.days for f in self.files)))


@dataclass
class TableStatus:
    table_name: str
    status: str
    row_count: int | None
    failed_checks: int | None


class TripPipeline:
    """Seed, ingest, clean and report trips from ``landing`` into ``store``."""

    def __init__(self, store: TripStore, landing, lookup_source: DataFrame):
        self.store = store
        self.landing = landing
        self.lookup_source = lookup_source
        self.spark = store.spark

    # -- steps ---------------------------------------------------------------

    def seed_lookup(self) -> int:
        lookup = typed_lookup(self.lookup_source)
        self.store.write_lookup(lookup)
        return self.store.lookup().count()

    @staticmethod
    def services(services: Sequence[str] | None) -> list[str]:
        """The known ones of the given services, by default yellow."""
        known = [s for s in SERVICES if s in (DEFAULT_SERVICES if services is None else services)]
        if not known:
            raise RunError("no valid service: use yellow and/or green")
        return known

    def plan(self, window: RunWindow, services: Sequence[str] | None, loaded_at: str | None = None, leave: Collection[str] = ()):
        svc = self.services(services)
        return svc, ingest_plan(self.landing, window, svc, loaded_at, leave)

    def ingest(
        self,
        window: RunWindow,
        services: Sequence[str] | None,
        full_refresh: bool = False,
        loaded_at: str | None = None,
        leave: Collection[str] = (),
    ) -> IngestOutcome:
        """Append the window's rows; raise :class:`RunError` and change nothing when there are none.

        A monthly file that turns out to be damaged while its rows are read is
        skipped whole, and the others are loaded. Files named in ``leave`` are
        neither read nor part of the outcome.
        """
        while True:
            load_id = uuid.uuid4().hex  # what a failed attempt wrote never counts
            _, plan = self.plan(window, services, loaded_at, leave)
            if plan.rows is None:
                raise RunError("no monthly file of the window is available")
            files = [LoadedFile(load_id, s, m, f, SKIPPED, None, window) for s, m, f in plan.expected if f not in leave]
            read = [f for f in files if f.file_name in plan.available]
            try:
                written = self.store.write_trips(plan.rows, read)
                break
            except (PySparkException, Py4JJavaError) as error:
                if not self.landing.damaged_among([f.file_name for f in read]):
                    raise
                log.warning("skipped damaged files: %s", error)
        outcome = IngestOutcome(load_id, [*written, *(f for f in files if f not in read)])
        if outcome.rows == 0:
            raise RunError("no usable row in any monthly file of the window")
        self.store.log(outcome.files, instead_of=self.store.loads() if full_refresh else [])
        if full_refresh:
            self.store.clear_streamed()
        return outcome

    def catch_up(self, window: RunWindow, services: Sequence[str] | None) -> tuple[list[LoadedFile], IngestOutcome]:
        """Load only those monthly files that no earlier load read in full for this window.

        Returns the entries of the files kept as they are, and what the load did.
        """
        kept = [f for f in self.store.loads() if f.status != SKIPPED and f.window.start <= window.start and window.end <= f.window.end]
        wanted = {name for _, _, name in expected_files(window, self.services(services))}
        kept = [f for f in kept if f.file_name in wanted]
        names = {f.file_name for f in kept}
        if names == wanted or not self.landing.available_among(sorted(wanted - names)):
            return kept, IngestOutcome("")
        return kept, self.ingest(window, services, leave=names)

    def undo_load(self, load_id: str) -> list[date]:
        """Take back one load: its rows go, those of other loads stay as written; returns the days rebuilt.

        The load leaves the log last, so an undo that stopped midway can be repeated.
        A load whose rows stand in for purged ones of an earlier load is refused.
        """
        loads = self.store.loads()
        files = [f for f in loads if f.load_id.partition("-")[0] == load_id]
        for f in files:
            if any(o.rest_of_purged and o.key[1:] == f.key[1:] and o.started < f.started and o.window.start <= f.window.end and f.window.start <= o.window.end for o in loads):
                raise RunError(f"rows of earlier loads were purged from {f.file_name} because this load repeats them")
        days = sorted(set().union(*(f.days for f in files)))
        if files:
            self.rebuild_days(days, without=files)
            self.store.log([], instead_of=files)
        return days

    def rebuild_all(self) -> tuple[int, int]:
        """Rebuild staging from every ingested row, then the report from staging."""
        staged = self.store.write_staging(clean_plan(self.store.trips(), self.store.lookup()))
        report = self.store.write_report(aggregates.daily_report(self.store.staging(), ordered=False))
        return staged, report

    def rebuild_days(self, days: Sequence[date], without: Sequence[LoadedFile] = (), more: DataFrame | None = None) -> None:
        """Rebuild only the staging and report rows of ``days``, from all ingested rows but some files', and ``more`` rows."""
        days = sorted(set(days))
        if not days:
            return
        trips = self.store.trips(days, without)
        if more is not None:
            trips = trips.unionByName(on_days(more, days))
        self.store.replace_staging_days(clean_plan(trips, self.store.lookup()), days)
        day_staging = self.store.staging_days(days)
        self.store.replace_report_days(aggregates.daily_report(day_staging, ordered=False), days)

    def replace_lookup(self, source: DataFrame) -> None:
        """Put a corrected payment lookup in place and relabel staging and report; trips are not ingested again."""
        self.lookup_source = source
        self.seed_lookup()
        self.rebuild_all()

    def apply_redelivery(self, window: RunWindow, service: str, month: str) -> list[date]:
        """Take over a monthly file that landed again; returns the days whose ingested rows differ.

        ``window`` spans the runs that loaded the file. Only the days that differ
        are rebuilt. The ingested rows are replaced last, so a run that stopped
        midway finds the same days when it is repeated, and a delivery that is
        already in place changes nothing. Rows that streams loaded are left alone.
        """
        name = f"{service}_tripdata_{month}.parquet"
        if not self.landing.available_among([name]):
            raise RunError(f"{name} is not available")
        sources = harmonised_sources(self.landing, service, [name], window)
        later = reduce(DataFrame.unionByName, (ingest_rows(h, window, utc_now_text()) for h in sources))
        earlier = [f for f in self.store.loads() if (f.taxi_type, f.source_month) == (service, month)]
        of_file = (F.col("taxi_type") == service) & (F.col("source_month") == month)
        difference = delivery_difference(self.store.trips().where(of_file).drop("loaded_at"), later.drop("loaded_at"))
        changed = difference.select(F.to_date(F.substring("pickup_datetime", 1, 10)).alias("day")).distinct().collect()
        days = sorted(row.day for row in changed)
        if days:
            self.rebuild_days(days, earlier, later)
            self.store.log(self.store.write_trips(later, [LoadedFile(uuid.uuid4().hex, service, month, name, LOADED, None, window)]), instead_of=earlier)
        return days

    def run(
        self,
        window: RunWindow,
        services: Sequence[str] | None,
        full_refresh: bool = False,
        incremental: bool = True,
        loaded_at: str | None = None,
    ) -> IngestOutcome:
        """One scheduled or backfill run: append the window, then rebuild what it touched."""
        outcome = self.ingest(window, services, full_refresh, loaded_at)
        if full_refresh or not incremental:
            self.rebuild_all()
        else:
            self.rebuild_days(outcome.days)
        return outcome

    def run_each(self, windows: Sequence[RunWindow], services: Sequence[str] | None) -> list[IngestOutcome | None]:
        """One incremental run per window, begun in the given order; None for a run that found no usable row.

        A run over a few days spends most of its time on planning, so several are
        under way at a time. Each reads and rebuilds only the days of its own window;
        windows that share a day are refused, as their runs could overwrite each other.
        """
        ordered = sorted(windows, key=lambda w: w.start)
        if any(later.start <= earlier.end for earlier, later in zip(ordered, ordered[1:])):
            raise RunError("runs that share a day must follow each other")

        def one(window: RunWindow) -> IngestOutcome | None:
            try:
                return self.run(window, services)
            except RunError as error:
                log.warning("run of %s to %s failed: %s", window.start, window.end, error)
                return None

        with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
            started = [pool.submit(inheritable_thread_target(self.spark)(one), w) for w in windows]
            return [run.result() for run in started]

    def checked_run(
        self, window: RunWindow, services: Sequence[str] | None, full_refresh: bool = False
    ) -> list[TableStatus]:
        """Build lookup, ingestion, staging and report in order, checking each table
        and stopping before the next when a check fails."""
        svc, plan = self.plan(window, services)
        if plan.rows is None or plan.rows.isEmpty():
            raise RunError("no usable row in any monthly file of the window")
        names = [quality.LOOKUP_TABLE, quality.INGESTED_TABLE, quality.STAGED_TABLE, quality.REPORT_TABLE]
        statuses: list[TableStatus] = []

        def checked(name: str, rows: int, results: DataFrame) -> bool:
            self.store.write_checks(name, results)
            failed = quality.failed_count(self.store.checks(name))
            statuses.append(TableStatus(name, "passed" if failed == 0 else "failed", rows, failed))
            return failed == 0

        ok = checked(names[0], self.seed_lookup(), quality.lookup_checks(self.store.lookup()))
        if ok:
            outcome = self.ingest(window, svc, full_refresh)
            ok = checked(names[1], outcome.rows, quality.ingested_checks(self.store.trips()))
        if ok:
            staged = self.store.write_staging(clean_plan(self.store.trips(), self.store.lookup()))
            ok = checked(names[2], staged, quality.staged_checks(self.store.staging()))
        if ok:
            report = self.store.write_report(aggregates.daily_report(self.store.staging(), ordered=False))
            checked(names[3], report, quality.report_checks(self.store.report()))
        for name in names[len(statuses):]:
            statuses.append(TableStatus(name, "not_run", None, None))
        return statuses


def month_windows(first: date, last: date) -> list[RunWindow]:
    """Whole-month windows covering ``first`` to ``last``."""
    out = []
    d = date(first.year, first.month, 1)
    while d <= last:
        nxt = date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        out.append(RunWindow(d, nxt - timedelta(days=1)))
        d = nxt
    return out


def day_windows(first: date, last: date) -> list[RunWindow]:
    return [RunWindow(d, d) for d in RunWindow(first, last).days()]
