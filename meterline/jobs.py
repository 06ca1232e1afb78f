"""Ready-to-run trip jobs over a folder of landed tables.

Every function takes a ``SparkSession`` and the folder holding the landed trip
tables (``yellow_tripdata``, ``green_tripdata``), the ``landing_files``
manifest, ``payment_types`` and ``run_requests``, and returns a DataFrame.
Window, services and other parameters have keyword defaults: the half-year
2024-01-01 to 2024-06-30 for both services.

Jobs that build tables write them into a fresh store under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators import aggregates, audits, demand, drift, quality
from meterline.operators.harmonise import evaluate_once, harmonise
from meterline.operators.ingest import (
    fill_defaults,
    ingest_reject_reason_sql,
    validity_filter,
    window_filter,
    with_trip_id,
)
from meterline.operators.staging import (
    business_rules,
    dedupe,
    drop_outliers,
    outlier_reason,
    payment_join,
    trip_metrics,
    typed_projection,
)
from meterline.plans.loads import LoadedFile
from meterline.plans.pipeline import clean_plan, ingest_plan, ingest_rows, scan_window
from meterline.plans.runs import TripPipeline, day_windows, month_windows, read_lookup_csv, typed_lookup
from meterline.plans.store import TripStore
from meterline.schemas import HARMONISED_COLUMNS, LOOKUP_SCHEMA, SERVICES
from meterline.session import new_store_root
from meterline.sources.landing import EarlierDeliveries, LandedTables, NamedFiles, available_files, by_delivery, latest_deliveries
from meterline.sources.runs import RunError, RunWindow, expected_files, parse_run_requests

HALF_YEAR = ("2024-01-01", "2024-06-30")
BOTH = ("yellow", "green")
# Loads compared across runs carry one fixed load time.
FIXED_LOADED_AT = "2024-07-01 00:00:00"


# -- shared building blocks ----------------------------------------------------


def landing(spark: SparkSession, folder: str) -> LandedTables:
    return LandedTables.in_folder(spark, folder)


def payment_types(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/payment_types.parquet")


def _window(start: str, end: str) -> RunWindow:
    return RunWindow.parse(start, end)


def harmonised_all(spark: SparkSession, folder: str, window: RunWindow | None = None) -> DataFrame:
    """Every row of available files of both services in the common layout.

    Files are picked, and typed pickup times cut to the ``window``, before the
    layouts are mapped, so that both reach the scan.
    """
    land = landing(spark, folder)
    available = available_files(land.manifest())
    parts = (harmonise(scan_window(land.raw(s).join(available, "file_name", "left_semi"), s, window), s) for s in SERVICES)
    return reduce(DataFrame.unionByName, parts)


def ingested(
    spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1], services=BOTH
) -> DataFrame:
    """Ingestion rows of a window without writing them (fixed ``loaded_at``)."""
    plan = ingest_plan(landing(spark, folder), _window(start, end), services, FIXED_LOADED_AT)
    if plan.rows is None:
        raise RunError("no monthly file of the window is available")
    return plan.rows


def rule_passing(spark: SparkSession, folder: str, **window) -> DataFrame:
    return business_rules(typed_projection(ingested(spark, folder, **window)))


def labelled(spark: SparkSession, folder: str, **window) -> DataFrame:
    return payment_join(dedupe(rule_passing(spark, folder, **window)), payment_types(spark, folder))


def metrics(spark: SparkSession, folder: str, **window) -> DataFrame:
    return trip_metrics(labelled(spark, folder, **window))


def staged(spark: SparkSession, folder: str, **window) -> DataFrame:
    """Staged trips of a window, computed without writing tables."""
    return clean_plan(ingested(spark, folder, **window), payment_types(spark, folder))


def new_pipeline(spark: SparkSession, folder: str, label: str) -> TripPipeline:
    store = TripStore(spark, new_store_root(spark, label))
    return TripPipeline(store, landing(spark, folder), payment_types(spark, folder))


# -- ingest operators ----------------------------------------------------------


def harmonise_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Both layouts mapped onto the common trip layout, rows of available files only."""
    return harmonised_all(spark, folder).select(*HARMONISED_COLUMNS)


def parse_text_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct time text of the green files with its parsed value."""
    from meterline.functions.parsing import parse_text_timestamp

    raw = landing(spark, folder).raw("green")
    texts = raw.select(F.col("lpep_pickup_datetime").alias("raw_text")).unionByName(
        raw.select(F.col("lpep_dropoff_datetime").alias("raw_text"))
    )
    distinct = texts.where(F.col("raw_text").isNotNull()).distinct()
    return distinct.select("raw_text", parse_text_timestamp("raw_text").alias("parsed"))


def parse_text_money(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fare text of the green files with its parsed amount."""
    from meterline.functions.parsing import parse_text_money as parse

    raw = landing(spark, folder).raw("green")
    distinct = raw.select(F.col("fare_amount").alias("raw_text")).where(F.col("raw_text").isNotNull()).distinct()
    return distinct.select("raw_text", parse("raw_text").alias("amount"))


def window_filter_job(spark: SparkSession, folder: str, start: str = "2024-02-01", end: str = "2024-02-29") -> DataFrame:
    """Harmonised rows with both times and a pickup inside the window, whatever their file month."""
    return window_filter(harmonised_all(spark, folder, _window(start, end)), _window(start, end)).select(*HARMONISED_COLUMNS)


def validity_filter_job(spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1]) -> DataFrame:
    """Windowed harmonised rows that pass the ingest validity rules."""
    return validity_filter(window_filter(harmonised_all(spark, folder, _window(start, end)), _window(start, end))).select(
        *HARMONISED_COLUMNS
    )


def fill_defaults_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows with ids filled and truncated and times as whole-second text."""
    return fill_defaults(validity_filter_job(spark, folder))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct trip key tuple with its trip id."""
    keyed = with_trip_id(fill_defaults_job(spark, folder))
    cols = [
        "taxi_type",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "fare_amount",
        "total_amount",
        "trip_id",
    ]
    return keyed.select(*cols).distinct()


def ingest_trips(spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1], services=BOTH) -> DataFrame:
    """Ingest a run window into a new store (appended, partitioned, audited) and return the rows."""
    pipeline = new_pipeline(spark, folder, "ingest")
    pipeline.ingest(_window(start, end), services)
    return pipeline.store.trips()


def ingest_monthly_files(spark: SparkSession, folder: str, start: str = "2024-07-01", end: str = "2024-09-30", services=BOTH) -> DataFrame:
    """Ingest separately published monthly files whose layouts differ; months that never landed are skipped.

    The folder holds each file as a table of its own, such as ``yellow_2024_07``.
    """
    window = _window(start, end)
    store = TripStore(spark, new_store_root(spark, "monthly-files"))
    TripPipeline(store, published_files(spark, folder, window, services), payment_types(spark, folder)).ingest(window, services)
    return store.trips()


def published_files(spark: SparkSession, folder: str, window: RunWindow, services=BOTH) -> NamedFiles:
    """The window's monthly files that the folder holds as tables of their own, such as ``yellow_2024_07``."""
    folder = folder.rstrip("/")
    paths = {name: f"{folder}/{s}_{month.replace('-', '_')}.parquet" for s, month, name in expected_files(window, services)}
    return NamedFiles(spark, folder, paths=paths)


def layout_drift(spark: SparkSession, folder: str, start: str = "2024-07-01", end: str = "2024-09-30") -> DataFrame:
    """Per monthly file, what feeds each trip field, what conversion loses and what changed since the month before.

    Covers all files in the landed tables and the separately published files of the window.
    """
    window, landed = _window(start, end), landing(spark, folder)
    published = published_files(spark, folder, window)
    layouts = [drift.file_layouts(landed.raw(service), service) for service in SERVICES]
    for service in SERVICES:
        names = published.available_among([name for _, _, name in expected_files(window, [service])])
        layouts += [drift.file_layouts(rows, service) for rows in published.frames(service, names)]
    return drift.layout_drift(reduce(DataFrame.unionByName, layouts))


def load_results(spark: SparkSession, files: Sequence[LoadedFile]) -> DataFrame:
    """What became of each monthly file that a load asked for."""
    rows = [(f.taxi_type, f.source_month, f.file_name, f.status, f.row_count) for f in files]
    return spark.createDataFrame(rows, "taxi_type string, source_month string, file_name string, status string, row_count long")


def load_audit(spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1], services=BOTH) -> DataFrame:
    """Per expected monthly file of a run: loaded with its rows, empty, or skipped."""
    pipeline = new_pipeline(spark, folder, "audit")
    return load_results(spark, pipeline.ingest(_window(start, end), services).files)


def ingest_rejects(spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1], services=BOTH) -> DataFrame:
    """Every raw row the ingest drops, with the first rule it fails, written to a quarantine table."""
    window = _window(start, end)
    land = landing(spark, folder)
    wanted = land.available_among([f for _, _, f in expected_files(window, services)])
    parts = []
    for service in SERVICES:
        h = harmonise(land.raw(service), service)
        available = "file_name IN ({})".format(", ".join(f"'{w}'" for w in wanted)) if wanted else "false"
        parts.append(h.withColumn("reason", F.expr(ingest_reject_reason_sql(window, available))))
    rejected = reduce(DataFrame.unionByName, parts).where(F.col("reason").isNotNull())
    out = rejected.select(
        "taxi_type",
        "file_name",
        "pickup_datetime",
        "dropoff_datetime",
        "vendor_id",
        "passenger_count",
        "trip_distance_miles",
        "fare_amount",
        "total_amount",
        "reason",
    )
    store = TripStore(spark, new_store_root(spark, "quarantine"))
    store.append_table("ingest_rejects", out)
    return spark.read.parquet(store.path("ingest_rejects"))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per file and month."""
    return audits.late_rows(harmonised_all(spark, folder))


def select_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly files each valid requested run must read, and whether each is available."""
    runs = parse_run_requests(spark.read.parquet(f"{folder.rstrip('/')}/run_requests.parquet"))
    valid = runs.where(F.col("error").isNull())
    months = F.sequence(F.trunc("window_start", "month"), F.trunc("window_end", "month"), F.expr("interval 1 month"))
    files = valid.select("run_id", F.explode("taxi_types").alias("taxi_type"), months.alias("_months")).select(
        "run_id", "taxi_type", F.explode("_months").alias("_month")
    )
    files = files.select(
        "run_id",
        "taxi_type",
        F.date_format("_month", "yyyy-MM").alias("source_month"),
    ).withColumn("file_name", F.concat("taxi_type", F.lit("_tripdata_"), "source_month", F.lit(".parquet")))
    manifest = latest_deliveries(spark.read.parquet(f"{folder.rstrip('/')}/landing_files.parquet")).select(
        "file_name", F.col("checksum_ok").alias("_ok")
    )
    joined = files.join(manifest, "file_name", "left")
    return joined.select(
        "run_id", "taxi_type", "source_month", "file_name", F.coalesce(F.col("_ok"), F.lit(False)).alias("available")
    )


def parse_run_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requested runs validated and normalised, with the first error of each."""
    return parse_run_requests(spark.read.parquet(f"{folder.rstrip('/')}/run_requests.parquet"))


def seed_payment_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payment lookup with its declared types, failing on key problems, into a new store."""
    store = TripStore(spark, new_store_root(spark, "lookup"))
    store.write_lookup(typed_lookup(payment_types(spark, folder)))
    return store.lookup()


# -- staging operators ---------------------------------------------------------


def typed_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    return typed_projection(ingested(spark, folder))


def business_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_passing(spark, folder)


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe(rule_passing(spark, folder))


def payment_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return labelled(spark, folder)


def trip_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return metrics(spark, folder)


def outlier_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated trips staging drops as outliers, with the reason."""
    m = metrics(spark, folder)
    return m.select(
        "trip_id", "trip_date", "taxi_type", "trip_duration_minutes", "trip_distance_miles", outlier_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def unmapped_payment_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips whose payment code has no label, with the code."""
    m = trip_metrics(labelled(spark, folder), keep=["payment_type_id"])
    return drop_outliers(m).where(F.col("payment_type_name").isNull()).select(
        "trip_id", "trip_date", "taxi_type", "payment_type_id"
    )


def duplicate_trip_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_trip_keys(rule_passing(spark, folder))


def dedupe_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dedupe_audit(rule_passing(spark, folder))


def trip_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.trip_id_collisions(ingested(spark, folder))


def rejection_breakdown(spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1], services=BOTH) -> DataFrame:
    """Where every raw row goes, per service, monthly file and stage."""
    window = _window(start, end)
    land = landing(spark, folder)
    wanted = land.available_among([f for _, _, f in expected_files(window, services)])
    parts = []
    for service in SERVICES:
        h = harmonise(land.raw(service), service)
        available = "file_name IN ({})".format(", ".join(f"'{w}'" for w in wanted)) if wanted else "false"
        parts.append(h.withColumn("reason", F.expr(ingest_reject_reason_sql(window, available))))
    classified = evaluate_once(reduce(DataFrame.unionByName, parts))
    # strict casts and defaults are for ingested rows alone: the others keep no values
    values = [c if c in ("taxi_type", "file_name", "reason") else f"CASE WHEN reason IS NULL THEN {c} END AS {c}" for c in classified.columns]
    filled = evaluate_once(fill_defaults(classified.selectExpr(*values)))
    return audits.rejection_stages(typed_projection(with_trip_id(filled), keep=["file_name", "reason"]))


# -- reports -------------------------------------------------------------------


def _built(spark: SparkSession, folder: str, label: str, start: str, end: str, services) -> TripPipeline:
    pipeline = new_pipeline(spark, folder, label)
    pipeline.seed_lookup()
    pipeline.ingest(_window(start, end), services)
    return pipeline


def clean_trips(spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1], services=BOTH) -> DataFrame:
    """Stage a window's trips into a new store, check the staging table, return it."""
    pipeline = _built(spark, folder, "clean", start, end, services)
    store = pipeline.store
    store.write_staging(clean_plan(store.trips(), store.lookup()))
    store.write_checks(quality.STAGED_TABLE, quality.staged_checks(store.staging()))
    return store.staging()


def daily_report(spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1], services=BOTH) -> DataFrame:
    """Daily KPIs per pickup day and service, built and checked in a new store."""
    pipeline = _built(spark, folder, "report", start, end, services)
    pipeline.rebuild_all()
    store = pipeline.store
    store.write_checks(quality.REPORT_TABLE, quality.report_checks(store.report()))
    return store.report()


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.daily_totals(staged(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.payment_mix(staged(spark, folder))


def daily_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.daily_ratios(staged(spark, folder))


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.monthly_report(staged(spark, folder))


def citywide_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.citywide_daily_report(staged(spark, folder))


def payment_code_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.payment_code_profile(labelled(spark, folder))


def approx_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_distinct_trips(ingested(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_duration_quantiles(staged(spark, folder))


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = staged(spark, folder)
    return audits.report_reconciliation(s, aggregates.daily_report(s, ordered=False))


# -- checks --------------------------------------------------------------------


def check_payment_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lookup_checks(typed_lookup(payment_types(spark, folder)))


def check_ingested_trips(spark: SparkSession, folder: str) -> DataFrame:
    pipeline = new_pipeline(spark, folder, "checks")
    pipeline.ingest(_window(*HALF_YEAR), BOTH)
    pipeline.store.write_checks(quality.INGESTED_TABLE, quality.ingested_checks(pipeline.store.trips()))
    return pipeline.store.checks(quality.INGESTED_TABLE)


def check_staged_trips(spark: SparkSession, folder: str) -> DataFrame:
    store = TripStore(spark, new_store_root(spark, "checks"))
    store.write_checks(quality.STAGED_TABLE, quality.staged_checks(staged(spark, folder)))
    return store.checks(quality.STAGED_TABLE)


def check_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    store = TripStore(spark, new_store_root(spark, "checks"))
    report = aggregates.daily_report(staged(spark, folder), ordered=False)
    store.write_checks(quality.REPORT_TABLE, quality.report_checks(report))
    return store.checks(quality.REPORT_TABLE)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and repeated keys of the lookup, the daily report and the delivery manifest."""
    manifest = landing(spark, folder).manifest()
    report = aggregates.daily_report(staged(spark, folder), ordered=False)
    checks = [
        audits.primary_key_check(payment_types(spark, folder), "payment_lookup", ["payment_type_id"]),
        audits.primary_key_check(report, "trips_daily_report", ["trip_date", "taxi_type"]),
        audits.primary_key_check(manifest, "landing_files", ["file_name"]),
        audits.primary_key_check(manifest, "landing_files", ["file_name", "landed_at"]),
    ]
    return reduce(DataFrame.unionByName, checks)


# -- demand and deliveries -------------------------------------------------------


def zone_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup zone and day, with each zone's share of the day."""
    measured = trip_metrics(labelled(spark, folder), keep=["pickup_location_id"])
    return aggregates.zone_daily_demand(drop_outliers(measured))


def zone_demand_forecast(spark: SparkSession, folder: str, last_day: str = "2024-06-23") -> DataFrame:
    """Trips to expect in each pickup zone in the week after ``last_day``, beside those that came."""
    return demand.zone_demand_forecast(zone_daily_demand(spark, folder), date.fromisoformat(last_day))


def cabs_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """How many cabs carry passengers at once: each day's peak, its time and the day's mean per service."""
    return demand.cabs_in_use(staged(spark, folder))


def vendor_copy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and service, how many trips were reported by two vendors."""
    return audits.two_vendor_trips(rule_passing(spark, folder))


def service_day_trend(spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1]) -> DataFrame:
    """Trips of each service on every calendar day against the week before."""
    days = spark.sql(f"SELECT explode(sequence(DATE '{start}', DATE '{end}')) AS trip_date")
    services = spark.createDataFrame([(s,) for s in BOTH], "taxi_type string")
    report = aggregates.daily_totals(staged(spark, folder, start=start, end=end))
    return aggregates.service_day_trend(report, days.join(services))


def file_redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For monthly files delivered twice, the ingested rows that the later delivery added or removed."""
    first = spark.read.parquet(f"{folder.rstrip('/')}/yellow_superseded.parquet")
    later = by_delivery(landing(spark, folder).raw("yellow"), first, "left_semi")

    def rows(raw: DataFrame) -> DataFrame:
        named = harmonise(raw, "yellow").withColumn("_source_url", F.col("file_name"))
        ingested_rows = ingest_rows(named, _window(*HALF_YEAR), FIXED_LOADED_AT)
        return ingested_rows.withColumnRenamed("source_url", "file_name").drop("source_month", "loaded_at")

    found = audits.delivery_difference(rows(first), rows(later))
    head = ["file_name", "change", "copies"]
    return found.select(*head, *(c for c in found.columns if c not in head))


def redelivery_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The half-year loaded with the first delivery of each file, then the later ones applied: report rows that changed."""
    first = spark.read.parquet(f"{folder.rstrip('/')}/yellow_superseded.parquet")
    window = _window(*HALF_YEAR)
    pipeline = new_pipeline(spark, folder, "redelivery")
    current = pipeline.landing
    pipeline.landing = EarlierDeliveries.in_folder(spark, folder)
    pipeline.landing.superseded["yellow"] = first
    pipeline.seed_lookup()
    pipeline.run(window, BOTH, incremental=False)
    before = pipeline.store.report().checkpoint()
    pipeline.landing = current
    months = {name: month for _, month, name in expected_files(window, ["yellow"])}
    again = [r.file_name for r in first.where(F.col("file_name").isin(list(months))).select("file_name").distinct().collect()]
    for name in current.available_among(sorted(again)):
        pipeline.apply_redelivery(window, "yellow", months[name])
    shown = {"trip_count": "trip_count", "total_revenue_amount": "total_revenue"}
    return audits.report_states(before, pipeline.store.report(), shown).where("change IS NOT NULL")


def lookup_correction(spark: SparkSession, folder: str, first_lookup: str) -> DataFrame:
    """Cash and card figures of the daily report with a lookup from the CSV file ``first_lookup``, and with the landed one."""
    pipeline = new_pipeline(spark, folder, "relabel")
    corrected, pipeline.lookup_source = pipeline.lookup_source, read_lookup_csv(spark, first_lookup)
    pipeline.seed_lookup()
    pipeline.run(_window(*HALF_YEAR), BOTH, incremental=False)
    before = pipeline.store.report().checkpoint()
    pipeline.replace_lookup(corrected)
    shown = {c: c for c in ("cash_trip_count", "card_trip_count", "tip_rate_pct_card")}
    return audits.report_states(before, pipeline.store.report(), shown).drop("change")


# -- runs ----------------------------------------------------------------------

RUN_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("failed_checks", T.LongType()),
    ]
)


def run_load(spark: SparkSession, folder: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1], services=BOTH, full_refresh: bool = True) -> DataFrame:
    """The user-facing run on an empty store: lookup, ingestion, staging and report, each checked."""
    pipeline = new_pipeline(spark, folder, "run")
    statuses = pipeline.checked_run(_window(start, end), services, full_refresh)
    rows = [(s.table_name, s.status, s.row_count, s.failed_checks) for s in statuses]
    return spark.createDataFrame(rows, RUN_STATUS_SCHEMA)


def purge_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """January to March loaded, then March 15 to April 30, then the repeated rows dropped: rows per monthly file before and after."""
    pipeline = new_pipeline(spark, folder, "purge")
    store = pipeline.store
    pipeline.ingest(_window("2024-01-01", "2024-03-31"), BOTH)
    pipeline.ingest(_window("2024-03-15", "2024-04-30"), BOTH)
    before = _rows_by_file(pipeline)
    store.purge_repeated_loads()
    after = _rows_by_file(pipeline)
    rows = [(*file, n, after.get(file, 0)) for file, n in before.items() if n]
    return spark.createDataFrame(rows, "taxi_type string, source_month string, rows_before long, rows_after long")


def _rows_by_file(pipeline: TripPipeline) -> dict[tuple[str, str], int]:
    """Ingested rows per service and file month, as logged."""
    counts: dict[tuple[str, str], int] = {}
    for f in pipeline.store.loads():
        counts[f.taxi_type, f.source_month] = counts.get((f.taxi_type, f.source_month), 0) + (f.row_count or 0)
    return counts


def undo_load(spark: SparkSession, folder: str) -> DataFrame:
    """Three overlapping loads of which the second is taken back: the daily report afterwards."""
    pipeline = new_pipeline(spark, folder, "undo")
    pipeline.seed_lookup()
    windows = [("2024-01-01", "2024-03-31"), ("2024-03-15", "2024-04-30"), ("2024-04-20", "2024-05-31")]
    loads = [pipeline.ingest(_window(*w), BOTH) for w in windows]
    pipeline.rebuild_all()
    pipeline.undo_load(loads[1].load_id)
    return pipeline.store.report()


CATCH_UP_SCHEMA = "run int, taxi_type string, source_month string, status string, row_count long"


def catch_up_damaged_files(spark: SparkSession, damaged: NamedFiles, intact: NamedFiles, window: RunWindow, services=BOTH) -> DataFrame:
    """Load monthly files of which some are ``damaged``, then catch up once they are ``intact``: what became of each file in both runs."""
    pipeline = TripPipeline(TripStore(spark, new_store_root(spark, "catch-up")), damaged, spark.createDataFrame([], LOOKUP_SCHEMA))
    results = []
    for run, files in enumerate((damaged, intact), 1):
        pipeline.landing = files
        kept, outcome = pipeline.catch_up(window, services)
        now = {f.file_name: f.status for f in outcome.files} | {f.file_name: "kept" for f in kept}
        counts = _rows_by_file(pipeline)
        results += [(run, s, m, now.get(name, "skipped"), counts.get((s, m), 0)) for s, m, name in expected_files(window, services)]
    table = spark.createDataFrame(results, CATCH_UP_SCHEMA)
    table.write.parquet(pipeline.store.path("load_results"))
    return spark.read.schema(CATCH_UP_SCHEMA).parquet(pipeline.store.path("load_results"))


REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("taxi_types", T.ArrayType(T.StringType())),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("ingested_rows", T.LongType()),
        T.StructField("staged_rows", T.LongType()),
    ]
)


def _requested_runs(spark: SparkSession, folder: str) -> list:
    """The requested runs, parsed, in the order of their requests."""
    requests = spark.read.parquet(f"{folder.rstrip('/')}/run_requests.parquet")
    parsed = parse_run_requests(requests).join(requests.select("run_id", "requested_at"), "run_id")
    return parsed.orderBy("requested_at", "run_id").collect()


def check_load_keys(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested run, the trips that it repeats within itself or from earlier loads.

    A trip id fixes the pickup time, so a load is compared only with folders that hold its days.
    """
    pipeline = new_pipeline(spark, folder, "load-keys")
    store = pipeline.store
    for r in _requested_runs(spark, folder):
        if r.error is not None:
            continue
        try:
            load = pipeline.ingest(RunWindow(r.window_start, r.window_end), list(r.taxi_types), bool(r.full_refresh))
        except RunError:
            continue
        own = {f.key for f in load.files}
        others = [f for f in store.loads() if f.key not in own]
        check = audits.load_key_check(store.trips(load.days, without=others), store.trips(load.days, without=load.files))
        check.select(F.lit(r.run_id).alias("run_id"), "*").write.mode("append").parquet(store.path("checks/load_keys"))
    schema = "run_id long, row_count long, trip_ids long, repeated_in_load long, loaded_before long, passed boolean"
    return spark.read.schema(schema).parquet(store.path("checks/load_keys"))


def replay_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the requested runs in request order on an empty store, recording what each did.

    The request table is a small control table (one row per requested run);
    it is read on the driver, and each request launches its own Spark jobs.
    """
    plan = _requested_runs(spark, folder)
    pipeline = new_pipeline(spark, folder, "replay")
    pipeline.seed_lookup()
    ingested_rows, staged_rows = 0, 0
    out = []
    for r in plan:
        status, appended = "failed", 0
        if r.error is None:
            try:
                outcome = pipeline.run(RunWindow(r.window_start, r.window_end), list(r.taxi_types), bool(r.full_refresh))
                status, appended = "ok", outcome.rows
                ingested_rows = pipeline.store.trips().count()
                staged_rows = pipeline.store.staging().count()
            except RunError:
                status = "failed"
        out.append((r.run_id, status, r.window_start, r.window_end, list(r.taxi_types), appended, ingested_rows, staged_rows))
    return spark.createDataFrame(out, REPLAY_SCHEMA)


def restart_after_stop(spark: SparkSession, folder: str, start: str = "2024-01-01", end: str = "2024-03-31", services=BOTH) -> DataFrame:
    """A run stopped after ingest, then rerun in full: the report equals one clean run's."""
    pipeline = new_pipeline(spark, folder, "restart")
    pipeline.seed_lookup()
    window = _window(start, end)
    pipeline.ingest(window, services)
    pipeline.run(window, services, incremental=False)
    return pipeline.store.report()


def full_refresh_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """A normal half-year run, then a full refresh of April to June for yellow only."""
    pipeline = new_pipeline(spark, folder, "refresh")
    pipeline.seed_lookup()
    pipeline.run(_window(*HALF_YEAR), BOTH, incremental=False)
    pipeline.run(_window("2024-04-01", "2024-06-30"), ["yellow"], full_refresh=True)
    return pipeline.store.report()


def incremental_day_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """January to March fully built, then March 15 to April 30 appended and only its days rebuilt."""
    pipeline = new_pipeline(spark, folder, "incremental")
    pipeline.seed_lookup()
    pipeline.run(_window("2024-01-01", "2024-03-31"), BOTH, incremental=False)
    pipeline.run(_window("2024-03-15", "2024-04-30"), BOTH, incremental=True)
    return pipeline.store.report()


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows an incremental load added or changed."""
    pipeline = new_pipeline(spark, folder, "changes")
    pipeline.seed_lookup()
    pipeline.run(_window("2024-01-01", "2024-03-31"), BOTH, incremental=False)
    before = pipeline.store.report().checkpoint(eager=True)
    pipeline.run(_window("2024-03-15", "2024-04-30"), BOTH, incremental=True)
    return audits.report_changes(before, pipeline.store.report())


def _loop(spark: SparkSession, folder: str, label: str, windows: Sequence[RunWindow]) -> DataFrame:
    pipeline = new_pipeline(spark, folder, label)
    pipeline.seed_lookup()
    pipeline.run_each(windows, BOTH)
    return pipeline.store.report()


def monthly_backfill_loop(spark: SparkSession, folder: str) -> DataFrame:
    """The half-year as six monthly runs; trips in the next month's file are never loaded."""
    return _loop(spark, folder, "monthly", month_windows(date(2024, 1, 1), date(2024, 6, 30)))


def daily_scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One run per calendar day of the half-year, each rebuilding the day it loaded."""
    return _loop(spark, folder, "daily", day_windows(date(2024, 1, 1), date(2024, 6, 30)))


# -- streaming -----------------------------------------------------------------


def _streamed(spark: SparkSession, folder: str, label: str, staging: bool) -> TripPipeline:
    from meterline.streaming.ingest import landed_sources, run_streams_to_completion

    pipeline = new_pipeline(spark, folder, label)
    pipeline.seed_lookup()
    land = landing(spark, folder)
    run_streams_to_completion(
        spark,
        pipeline,
        landed_sources(folder, BOTH),
        land,
        _window(*HALF_YEAR),
        BOTH,
        folder,
        staging=staging,
    )
    return pipeline


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows read as streams, harmonised, validated, keyed and appended exactly once."""
    return _streamed(spark, folder, "stream-ingest", staging=False).store.trips()


def streaming_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Staging kept current as trip rows stream in; the state once the streams are consumed."""
    return _streamed(spark, folder, "stream-clean", staging=True).store.staging()


def streaming_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report kept current as trip rows stream in; the state once the streams are consumed."""
    return _streamed(spark, folder, "stream-report", staging=True).store.report()


def streaming_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows and the deliveries of their files, all read as streams; the ingestion table once they are consumed."""
    from meterline.streaming.ingest import landed_sources
    from meterline.streaming.landing import StreamedLanding

    landed = StreamedLanding(spark, new_store_root(spark, "stream-landing"), _window(*HALF_YEAR), BOTH)
    landed.consume(landed_sources(folder, BOTH), f"{folder.rstrip('/')}/landing_files*.parquet", folder)
    return landed.trips()
