"""Declared data-quality checks, evaluated as Spark aggregations.

Each table's column checks run in one aggregation pass; a check yields a row
``(table_name, check_name, column_name, observed, expected, passed)``. NULL
violates only ``not_null``: the other column checks count non-NULL values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.expressions import ident
from meterline.schemas import SERVICES


@dataclass(frozen=True)
class Check:
    """One declared check: its name, the checked column (None for table checks),
    the aggregate that counts what it observes, and the value it expects."""

    check_name: str
    column_name: str | None
    observed: str
    expected: int = 0


def not_null(col: str) -> Check:
    return Check("not_null", col, f"count_if({ident(col)} IS NULL)")


def unique(col: str) -> Check:
    return Check("unique", col, f"count({ident(col)}) - count(DISTINCT {ident(col)})")


def accepted_values(col: str, values: Sequence[str] = SERVICES) -> Check:
    listed = ", ".join(f"'{v}'" for v in values)
    return Check("accepted_values", col, f"count_if({ident(col)} IS NOT NULL AND {ident(col)} NOT IN ({listed}))")


def non_negative(col: str) -> Check:
    return Check("non_negative", col, f"count_if({ident(col)} < 0)")


def positive(col: str) -> Check:
    return Check("positive", col, f"count_if({ident(col)} <= 0)")


def at_most(col: str, limit: float) -> Check:
    return Check("max", col, f"count_if({ident(col)} > {limit})")


def custom(name: str, observed: str, expected: int = 0) -> Check:
    return Check(name, None, observed, expected)


def evaluate(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """All ``checks`` over ``df`` in one aggregation, one result row per check."""
    observed = df.agg(*[F.expr(f"CAST({c.observed} AS BIGINT) AS _c{i}") for i, c in enumerate(checks)])
    rows = []
    for i, c in enumerate(checks):
        column = f"'{c.column_name}'" if c.column_name is not None else "CAST(NULL AS STRING)"
        rows.append(
            f"named_struct('table_name', '{table_name}', 'check_name', '{c.check_name}', "
            f"'column_name', {column}, 'observed', _c{i}, 'expected', CAST({c.expected} AS BIGINT), "
            f"'passed', _c{i} = {c.expected})"
        )
    return observed.selectExpr(f"inline(array({', '.join(rows)}))")


def grouped_duplicates(df: DataFrame, table_name: str, name: str, keys: Sequence[str]) -> DataFrame:
    """Table check counting key groups that hold more than one row (expected 0)."""
    dup_groups = df.groupBy(*keys).count().where("count > 1")
    return evaluate(dup_groups, table_name, [custom(name, "count(1)")])


LOOKUP_TABLE = "payment_lookup"
INGESTED_TABLE = "trips"
STAGED_TABLE = "trips_clean"
REPORT_TABLE = "trips_daily_report"


def lookup_checks(lookup: DataFrame) -> DataFrame:
    """The three declared checks of the payment lookup."""
    checks = [not_null("payment_type_id"), unique("payment_type_id"), not_null("payment_type_name")]
    return evaluate(lookup, LOOKUP_TABLE, checks)


def ingested_checks(trips: DataFrame) -> DataFrame:
    """The 17 declared checks of the ingestion table."""
    checks = [not_null("trip_id"), accepted_values("taxi_type"), not_null("vendor_id")]
    checks += [not_null("pickup_datetime"), not_null("dropoff_datetime")]
    checks += [not_null("pickup_location_id"), not_null("dropoff_location_id")]
    checks += [non_negative("passenger_count"), non_negative("trip_distance_miles"), not_null("payment_type_id")]
    checks += [non_negative(c) for c in ("fare_amount", "tip_amount", "tolls_amount", "total_amount")]
    checks += [not_null("source_month"), not_null("source_url"), not_null("loaded_at")]
    return evaluate(trips, INGESTED_TABLE, checks)


def staged_checks(staged: DataFrame) -> DataFrame:
    """The 18 declared checks of the staging table, three of them custom."""
    checks = [not_null("trip_id"), unique("trip_id"), not_null("trip_date"), accepted_values("taxi_type")]
    checks += [not_null("pickup_datetime"), not_null("dropoff_datetime"), positive("passenger_count")]
    checks += [non_negative("trip_distance_miles"), positive("trip_duration_minutes"), non_negative("avg_speed_mph")]
    checks += [not_null("payment_type_name")]
    checks += [non_negative(c) for c in ("fare_amount", "tip_amount", "total_amount", "tip_rate_pct")]
    checks += [
        custom("no_unmapped_payment_type", "count_if(payment_type_name IS NULL)"),
        custom("no_outlier_speeds_over_70_mph", "count_if(avg_speed_mph > 70)"),
        custom("no_trips_longer_than_3_hours", "count_if(trip_duration_minutes > 180)"),
    ]
    return evaluate(staged, STAGED_TABLE, checks)


def report_checks(report: DataFrame) -> DataFrame:
    """The 19 declared checks of the daily report, four of them custom table checks."""
    measures = [
        "trip_count",
        "total_passengers",
        "total_distance_miles",
        "avg_trip_duration_minutes",
        "avg_speed_mph",
        "gross_fare_amount",
        "total_tip_amount",
        "tip_rate_pct_card",
        "total_revenue_amount",
        "cash_trip_count",
        "card_trip_count",
        "card_trip_share_pct",
    ]
    checks = [not_null("trip_date"), accepted_values("taxi_type")]
    checks += [non_negative(c) for c in measures]
    checks += [at_most("card_trip_share_pct", 100)]
    checks += [
        custom("report_not_empty", "CAST(count(1) > 0 AS BIGINT)", expected=1),
        custom("card_plus_cash_not_above_total_trips", "count_if(card_trip_count + cash_trip_count > trip_count)"),
        custom("revenue_not_below_fare", "count_if(total_revenue_amount < gross_fare_amount)"),
    ]
    column_and_row_checks = evaluate(report, REPORT_TABLE, checks)
    grain = grouped_duplicates(report, REPORT_TABLE, "unique_day_taxi_grain", ["trip_date", "taxi_type"])
    return reduce(DataFrame.unionByName, [column_and_row_checks, grain])


def failed_count(results: DataFrame) -> int:
    """Number of failed checks in a result table (an action)."""
    return results.where("NOT passed").count()
