"""Audit and profiling operators over the trip tables.

They answer operational questions about a load – where rows went, which
copies de-duplication collapsed, which files were late, how keys collide –
with grouped aggregations that pre-aggregate before every shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.expressions import month_text, to_cents_sql
from meterline.operators.harmonise import evaluate_once
from meterline.operators.ingest import KEY_FIELDS
from meterline.operators.staging import (
    business_rules_sql,
    dedupe_key_columns,
    outlier_reason,
    survivor_struct,
    survivor_struct_sql,
    trip_metrics,
)
from meterline.schemas import DEDUPE_KEY, TYPED_COLUMNS
from meterline.sources.landing import file_month


def duplicate_trip_keys(rule_passing: DataFrame) -> DataFrame:
    """Groups of rule-passing rows sharing a de-duplication key, with size and distinct ids."""
    grouped = rule_passing.groupBy(*dedupe_key_columns()).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("trip_id").alias("distinct_trip_ids")
    )
    return grouped.where(F.col("row_count") > 1)


def trip_id_collisions(ingested: DataFrame) -> DataFrame:
    """Trip ids carried by more than one distinct key tuple."""
    tuples = ingested.select("trip_id", *KEY_FIELDS).distinct()
    return (
        tuples.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("tuple_count"))
        .where(F.col("tuple_count") > 1)
    )


def dedupe_audit(rule_passing: DataFrame) -> DataFrame:
    """Per pickup day and service: rows in, rows kept, exact and near copies removed.

    Identical rows are counted first (one row per distinct full row), then each
    key group's survivor carries its own multiplicity, so no group is ever
    gathered in one place.
    """
    columns = list(TYPED_COLUMNS)
    distinct_rows = rule_passing.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    best = F.expr(f"max(struct({survivor_struct_sql(columns)} AS row, _copies)) AS _best")
    groups = distinct_rows.groupBy(*dedupe_key_columns()).agg(best, F.sum("_copies").alias("_rows"))
    per_group = groups.select(
        F.to_date("pickup_datetime").alias("trip_date"),
        "taxi_type",
        F.col("_rows").alias("rows_in"),
        (F.col("_best._copies") - 1).alias("exact_removed"),
        (F.col("_rows") - F.col("_best._copies")).alias("near_removed"),
    )
    return per_group.groupBy("trip_date", "taxi_type").agg(
        F.sum("rows_in").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_kept"),
        F.sum("exact_removed").alias("exact_removed"),
        F.sum("near_removed").alias("near_removed"),
    )


def late_rows(harmonised: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month, counted per file and month."""
    with_months = harmonised.where(F.col("pickup_datetime").isNotNull()).select(
        "taxi_type",
        "file_name",
        month_text("pickup_datetime").alias("pickup_month"),
        file_month(F.col("file_name")).alias("_file_month"),
    )
    return (
        with_months.where(F.col("pickup_month") != F.col("_file_month"))
        .groupBy("taxi_type", "file_name", "pickup_month")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


#: Reasons that are stages of their own; the others are validity rules of the ingest.
BEFORE_RULES = ("file_unavailable", "missing_time", "outside_window")


def rejection_stages(typed: DataFrame) -> DataFrame:
    """Counts per service, file and stage of where every raw row went.

    ``typed`` holds every raw row after the typed projection, with ``file_name``
    and the ingest ``reason`` it was dropped for (NULL when ingested). All stages
    are told apart in one pass over the rows. Copies, and rows dropped before
    de-duplication, are counted per key and file before the key is shuffled, so a
    hot key never gathers its rows in one task.
    """
    before = ", ".join(f"'{r}'" for r in BEFORE_RULES)
    dropped = (
        f"CASE WHEN reason IN ({before}) THEN reason WHEN reason IS NOT NULL THEN 'ingest_rule' "
        f"WHEN NOT ({business_rules_sql()}) THEN 'business_rule' END AS _dropped"
    )
    told = evaluate_once(typed.selectExpr(*TYPED_COLUMNS, "file_name", dropped))
    # dropped rows need no key of their own
    keyed = told.selectExpr(
        *[f"CASE WHEN _dropped IS NULL THEN {c} END AS {c}" if c in DEDUPE_KEY and c != "taxi_type" else c for c in told.columns if c != "total_amount"],
        "CASE WHEN _dropped IS NULL THEN total_amount END AS total_amount",
    )
    value_cols = [c for c in TYPED_COLUMNS if c not in DEDUPE_KEY]
    per_file = keyed.groupBy(*dedupe_key_columns(), "_dropped", "file_name").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(survivor_struct(value_cols, ("file_name",))).alias("_best"),
    )
    key_window = Window.partitionBy(*DEDUPE_KEY, "total_rounded", "_dropped")
    survivor_file = F.max(F.col("_best")).over(key_window)["file_name"]
    kept = F.when(F.col("_dropped").isNotNull(), F.col("_copies")).otherwise((F.col("file_name") == survivor_file).cast("long"))
    marked = per_file.withColumn("_kept", kept).select(
        *DEDUPE_KEY,
        *[F.col(f"_best.{c}").alias(c) for c in value_cols if c != "tolls_amount"],
        F.lit(None).cast("string").alias("payment_type_name"),
        "file_name",
        "_dropped",
        "_copies",
        "_kept",
    )
    measured = trip_metrics(marked, keep=["file_name", "_dropped", "_copies", "_kept"])
    last = F.coalesce("_dropped", F.when(outlier_reason().isNull(), "staged").otherwise("outlier"))
    counts = measured.groupBy("taxi_type", "file_name", last.alias("_last")).agg(
        F.sum("_kept").alias("_kept"), F.sum(F.col("_copies") - F.col("_kept")).alias("_removed")
    )
    stages = counts.selectExpr(
        "taxi_type", "file_name", "inline(array(struct(_last AS stage, _kept AS row_count), struct('duplicate' AS stage, _removed AS row_count)))"
    )
    return stages.groupBy("taxi_type", "file_name", "stage").agg(F.sum("row_count").alias("row_count")).where("row_count > 0")


def approx_distinct_trips(ingested: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Rows and estimated distinct trip ids per pickup day and service, from one mergeable sketch per group."""
    keyed = ingested.select(
        F.to_date(F.substring("pickup_datetime", 1, 10)).alias("trip_date"), "taxi_type", "trip_id"
    )
    return keyed.groupBy("trip_date", "taxi_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", log_buckets)).cast("double").alias("approx_distinct_trip_ids"),
    )


def approx_duration_quantiles(staged: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile duration per day and service (mergeable sketch)."""
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    return staged.groupBy("trip_date", "taxi_type").agg(
        F.count(F.lit(1)).alias("trip_count"), q.alias("_q")
    ).select(
        "trip_date",
        "taxi_type",
        "trip_count",
        F.col("_q")[0].cast("long").alias("p50_minutes"),
        F.col("_q")[1].cast("long").alias("p90_minutes"),
        F.col("_q")[2].cast("long").alias("p99_minutes"),
    )


def payment_code_profile(labelled: DataFrame) -> DataFrame:
    """Trips, tipped trips and tips per pickup month, service and payment code, with the label."""
    return labelled.groupBy(
        month_text("pickup_datetime").alias("trip_month"), "taxi_type", "payment_type_id", "payment_type_name"
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.expr(f"CAST(sum({to_cents_sql('tip_amount')}) AS DOUBLE) / 100.0D AS total_tip_amount"),
    )


def report_reconciliation(staged: DataFrame, report: DataFrame) -> DataFrame:
    """One row: staged rows and day-service groups against the report's totals and rows.

    Both tables are stacked and measured in a single aggregation.
    """
    group = F.struct("trip_date", "taxi_type")
    stacked = staged.select(F.lit(True).alias("_staged"), group.alias("_group"), F.lit(0).cast("long").alias("_n"))
    stacked = stacked.unionByName(
        report.select(F.lit(False).alias("_staged"), group.alias("_group"), F.col("trip_count").alias("_n"))
    )
    totals = stacked.agg(
        F.count_if("_staged").alias("staged_rows"),
        F.coalesce(F.sum(F.when(~F.col("_staged"), F.col("_n"))), F.lit(0)).cast("long").alias("report_trip_total"),
        F.count_distinct(F.when(F.col("_staged"), F.col("_group"))).alias("staged_groups"),
        F.count_if(~F.col("_staged")).alias("report_rows"),
    )
    matched = (F.col("staged_rows") == F.col("report_trip_total")) & (F.col("staged_groups") == F.col("report_rows"))
    return totals.select("staged_rows", "report_trip_total", "staged_groups", "report_rows", matched.alias("matched"))


def report_changes(before: DataFrame, after: DataFrame, keys: Sequence[str] = ("trip_date", "taxi_type")) -> DataFrame:
    """Report rows an incremental load added or changed."""
    keys = list(keys)
    measures = [c for c in after.columns if c not in keys]
    b = before.select(*keys, F.struct(*measures).alias("_before"), F.col("trip_count").alias("trip_count_before"))
    a = after.select(*keys, F.struct(*measures).alias("_after"), F.col("trip_count").alias("trip_count_after"))
    joined = a.join(b, keys, "left")
    change = F.when(F.col("_before").isNull(), F.lit("added")).when(
        ~F.col("_before").eqNullSafe(F.col("_after")), F.lit("changed")
    )
    return joined.select(*keys, change.alias("change"), "trip_count_before", "trip_count_after").where(
        F.col("change").isNotNull()
    )


def report_states(before: DataFrame, after: DataFrame, shown: dict[str, str]) -> DataFrame:
    """Every row of two states of the daily report: what happened to it, and the ``shown`` columns in each state.

    ``change`` is ``added``, ``removed``, ``changed`` or NULL for an equal row.
    ``shown`` maps report columns to the names they get before ``_before`` and ``_after``.
    """
    keys = ["trip_date", "taxi_type"]
    measures = F.struct(*(c for c in before.columns if c not in keys))
    both = before.select(*keys, measures.alias("_b")).join(after.select(*keys, measures.alias("_a")), keys, "full")
    change = F.expr("CASE WHEN _b IS NULL THEN 'added' WHEN _a IS NULL THEN 'removed' WHEN NOT (_b <=> _a) THEN 'changed' END")
    values = [F.col(f"{state}.{c}").alias(f"{name}_{when}") for c, name in shown.items() for state, when in (("_b", "before"), ("_a", "after"))]
    return both.select(*keys, change.alias("change"), *values)


def primary_key_check(table: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row: how many rows lack a part of the key, and how many complete keys stand in several rows.

    Rows are counted per key before the shuffle, so a key that repeats very
    often costs no more than others.
    """
    missing = " OR ".join(f"`{k}` IS NULL" for k in keys)
    counts = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.expr("coalesce(sum(_n), 0) AS row_count"),
        F.expr(f"coalesce(sum(_n) FILTER (WHERE {missing}), 0) AS null_key_rows"),
        F.expr(f"count_if(_n > 1 AND NOT ({missing})) AS repeated_keys"),
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(", ".join(keys)).alias("key_columns"),
        "row_count",
        "null_key_rows",
        "repeated_keys",
        F.expr("null_key_rows = 0 AND repeated_keys = 0 AS passed"),
    )


def load_key_check(load: DataFrame, before: DataFrame) -> DataFrame:
    """One row: how many trips a load repeats within itself, and how many ``before`` already holds."""
    counts = load.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"))
    held = before.select("trip_id").distinct().withColumn("_held", F.lit(True))
    return counts.join(held, "trip_id", "left").agg(
        F.expr("coalesce(sum(_n), 0) AS row_count"),
        F.count(F.lit(1)).alias("trip_ids"),
        F.count_if(F.col("_n") > 1).alias("repeated_in_load"),
        F.count("_held").alias("loaded_before"),
    ).withColumn("passed", F.expr("repeated_in_load = 0 AND loaded_before = 0"))


def two_vendor_trips(rule_passing: DataFrame) -> DataFrame:
    """Per pickup day and service: physical trips, and those that two or more vendors reported."""
    vendors = rule_passing.groupBy(*dedupe_key_columns()).agg(F.expr("min(vendor_id) <> max(vendor_id) AS _several"))
    return vendors.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type").agg(
        F.count(F.lit(1)).alias("trip_count"), F.count_if("_several").alias("two_vendor_trips")
    )


def delivery_difference(first: DataFrame, later: DataFrame) -> DataFrame:
    """Rows that two deliveries hold in different numbers, as ``added`` or ``removed`` copies."""
    signed = first.withColumn("_copies", F.lit(-1)).unionByName(later.withColumn("_copies", F.lit(1)))
    difference = signed.groupBy(*first.columns).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
    change = F.when(F.col("_copies") > 0, "added").otherwise("removed")
    return difference.withColumn("change", change).withColumn("copies", F.abs("_copies")).drop("_copies")
