"""Staging operators: typed projection, business rules, de-duplication,
payment labels, per-trip metrics and outlier removal.

De-duplication is a grouped aggregation that keeps the maximum of a struct
ordered by the survivor rules. Spark computes it as a partial aggregate
before the shuffle, so a key holding a large share of all rows collapses to
one row per map task instead of landing whole on one reducer.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.expressions import ident, minute_boundaries_sql, round2_sql
from meterline.operators.harmonise import evaluate_once
from meterline.schemas import (
    DEDUPE_KEY,
    MAX_PASSENGERS,
    MAX_SPEED_MPH,
    MAX_TRIP_MILES,
    MAX_TRIP_MINUTES,
    MIN_PASSENGERS,
    MIN_TRIP_MINUTES,
    SERVICES,
    STAGED_COLUMNS,
    SURVIVOR_ORDER,
)

_INT_COLUMNS = ["vendor_id", "pickup_location_id", "dropoff_location_id", "passenger_count", "payment_type_id"]
_DOUBLE_COLUMNS = ["trip_distance_miles", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]


def _strict_int_sql(name: str) -> str:
    q = ident(name)
    return (
        f"CASE WHEN {q} < -2147483648 OR {q} > 2147483647 "
        f"THEN raise_error(concat('{name} out of 32-bit range: ', CAST({q} AS STRING))) "
        f"ELSE CAST({q} AS INT) END AS {q}"
    )


def _strict_timestamp_sql(name: str) -> str:
    q = ident(name)
    return (
        f"CASE WHEN {q} IS NOT NULL AND try_cast({q} AS TIMESTAMP_NTZ) IS NULL "
        f"THEN raise_error(concat('{name} is not a timestamp: ', {q})) "
        f"ELSE try_cast({q} AS TIMESTAMP_NTZ) END AS {q}"
    )


def typed_projection(ingested: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Strict casts of ingested rows for staging; a value that does not convert fails the job.

    A bad id or time raises an error whatever the session's ANSI setting,
    instead of turning into NULL. Each value is computed once per row: copied into
    the business rules, the casts make generated methods too long for the JVM to compile.
    """
    exprs = ["CAST(trip_id AS BIGINT) AS trip_id", "lower(trim(taxi_type)) AS taxi_type", _strict_int_sql("vendor_id")]
    exprs += [_strict_timestamp_sql("pickup_datetime"), _strict_timestamp_sql("dropoff_datetime")]
    exprs += [_strict_int_sql(c) for c in ("pickup_location_id", "dropoff_location_id", "passenger_count")]
    exprs += ["CAST(trip_distance_miles AS DOUBLE) AS trip_distance_miles", _strict_int_sql("payment_type_id")]
    exprs += [f"CAST({c} AS DOUBLE) AS {c}" for c in ("fare_amount", "tip_amount", "tolls_amount", "total_amount")]
    exprs += [ident(c) for c in keep]
    return evaluate_once(ingested.selectExpr(*exprs))


def business_rules_sql() -> str:
    """Staging rules on unrounded values; a NULL in a tested column fails the row."""
    services = ", ".join(f"'{s}'" for s in SERVICES)
    rules = [
        f"taxi_type IN ({services})",
        "dropoff_datetime > pickup_datetime",
        f"passenger_count BETWEEN {MIN_PASSENGERS} AND {MAX_PASSENGERS}",
        "trip_distance_miles > 0",
        f"trip_distance_miles <= {MAX_TRIP_MILES!r}D",
        "fare_amount >= 0",
        "tip_amount >= 0",
        "tolls_amount >= 0",
        "total_amount >= fare_amount",
    ]
    return " AND ".join(f"coalesce({r}, false)" for r in rules)


def business_rule_conditions() -> Column:
    return F.expr(business_rules_sql())


def business_rules(typed: DataFrame) -> DataFrame:
    """Known service, forward time, 1 to 6 passengers, 0 < miles <= 80, non-negative money, total >= fare."""
    return typed.where(business_rule_conditions())


def dedupe_key_columns() -> list[Column]:
    """The de-duplication key: service, both times, both locations and ``round2(total)``."""
    return [F.col(c) for c in DEDUPE_KEY] + [F.expr(f"{round2_sql('total_amount')} AS total_rounded")]


def survivor_struct_sql(columns: Sequence[str], tiebreak: Sequence[str] = ()) -> str:
    """Struct whose maximum is a group's survivor: survivor order first, then the rest."""
    rest = [c for c in columns if c not in SURVIVOR_ORDER and c not in tiebreak]
    order = [c for c in SURVIVOR_ORDER if c in columns]
    return f"struct({', '.join(ident(c) for c in [*order, *tiebreak, *rest])})"


def survivor_struct(columns: Sequence[str], tiebreak: Sequence[str] = ()) -> Column:
    return F.expr(survivor_struct_sql(columns, tiebreak))


def dedupe(rows: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keep one row per physical trip.

    Groups by service, both times, both locations and ``round2(total)``; keeps
    the highest ``trip_id``, then the highest passengers, distance, payment
    code, tip, fare and total, then the ``tiebreak`` columns. Vendor and fare
    are not in the key, so copies reported by another vendor or with another
    fare collapse. ``tolls_amount`` is dropped.
    """
    value_cols = [c for c in rows.columns if c not in DEDUPE_KEY and c != "tolls_amount"]
    best = F.expr(f"max({survivor_struct_sql(value_cols, tiebreak)}) AS _best")
    grouped = rows.groupBy(*dedupe_key_columns()).agg(best)
    out_cols = [c for c in rows.columns if c != "tolls_amount"]
    return grouped.selectExpr(*[ident(c) if c in DEDUPE_KEY else f"_best.{ident(c)} AS {ident(c)}" for c in out_cols])


def payment_join(deduped: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach ``payment_type_name``; trips whose code has no label keep a NULL label.

    Spark broadcasts the lookup while it is small, so the trips aren't shuffled,
    and joins by shuffle beyond that.
    """
    labels = lookup.selectExpr("CAST(payment_type_id AS INT) AS _pid", "payment_type_name")
    joined = deduped.join(labels, F.expr("payment_type_id = _pid"), "left")
    return joined.drop("_pid")


def raw_speed_sql(distance: str = "trip_distance_miles", minutes: str = "trip_duration_minutes") -> str:
    """Miles over hours as an unrounded double, NULL at zero minutes."""
    hours = f"(CAST({minutes} AS DOUBLE) / 60.0D)"
    return f"(CASE WHEN {hours} = 0 THEN NULL ELSE {distance} / {hours} END)"


def trip_metrics(labelled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pickup date, rounded measures, minute-boundary duration, speed and tip rate (no filter)."""
    base = labelled.selectExpr(
        "trip_id",
        "to_date(pickup_datetime) AS trip_date",
        "taxi_type",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        f"{round2_sql('trip_distance_miles')} AS trip_distance_miles",
        f"{minute_boundaries_sql('pickup_datetime', 'dropoff_datetime')} AS trip_duration_minutes",
        "payment_type_name",
        f"{round2_sql('fare_amount')} AS fare_amount",
        f"{round2_sql('tip_amount')} AS tip_amount",
        f"{round2_sql('total_amount')} AS total_amount",
        *[ident(c) for c in keep],
    )
    # Speed, tip rate and the outlier filter all read the rounded values; pin
    # them so the rounding is not copied into every expression that uses it.
    base = evaluate_once(base)
    ratios = base.selectExpr(
        "*",
        f"{raw_speed_sql()} AS _speed",
        "CASE WHEN fare_amount = 0 THEN 0.0D ELSE 100.0D * tip_amount / fare_amount END AS _tip_rate",
    )
    derived = {"avg_speed_mph": round2_sql("_speed"), "tip_rate_pct": round2_sql("_tip_rate")}
    return ratios.selectExpr(
        *[f"{derived[c]} AS {c}" if c in derived else ident(c) for c in [*STAGED_COLUMNS, *keep]]
    )


def outlier_reason_sql() -> str:
    """``duration`` outside 1 to 180 minutes, else ``speed`` above 70 mph, else NULL."""
    return (
        f"CASE WHEN NOT (trip_duration_minutes BETWEEN {MIN_TRIP_MINUTES} AND {MAX_TRIP_MINUTES}) THEN 'duration' "
        f"WHEN NOT coalesce({raw_speed_sql()} <= {MAX_SPEED_MPH!r}D, false) THEN 'speed' END"
    )


def outlier_reason() -> Column:
    return F.expr(outlier_reason_sql())


def drop_outliers(metrics: DataFrame) -> DataFrame:
    """Trips of 1 to 180 minutes whose unrounded speed is at most 70 mph."""
    return metrics.where(F.expr(f"({outlier_reason_sql()}) IS NULL"))
