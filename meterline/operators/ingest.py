"""Ingest operators: window, validity, defaults, trip key and lineage.

Each is a ``DataFrame -> DataFrame`` step over the common layout produced by
:mod:`meterline.operators.harmonise`; none shuffles. Conditions and
projections are written as Spark SQL text so each costs one call to build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.expressions import ident, to_cents_sql, whole_second_text_sql
from meterline.schemas import TRIP_ID_MODULUS
from meterline.sources.runs import RunWindow

INTEGER_COLUMNS = ["vendor_id", "pickup_location_id", "dropoff_location_id", "passenger_count", "payment_type_id"]
AMOUNT_COLUMNS = ["trip_distance_miles", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]
KEY_FIELDS = [
    "taxi_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "total_amount",
]


def has_times_sql() -> str:
    return "(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL)"


def in_window_sql(window: RunWindow, col: str = "pickup_datetime") -> str:
    lo = window.start_ts.strftime("%Y-%m-%d %H:%M:%S")
    hi = window.end_exclusive_ts.strftime("%Y-%m-%d %H:%M:%S")
    c = ident(col)
    return f"({c} >= TIMESTAMP_NTZ '{lo}' AND {c} < TIMESTAMP_NTZ '{hi}')"


def in_window(window: RunWindow, col: str = "pickup_datetime") -> Column:
    return F.expr(in_window_sql(window, col))


def window_filter(df: DataFrame, window: RunWindow) -> DataFrame:
    """Rows with both times whose pickup lies in ``[start, end + 1 day)``; dropoff is unbounded."""
    return df.where(F.expr(f"{has_times_sql()} AND {in_window_sql(window)}"))


def validity_rules_sql() -> list[tuple[str, str]]:
    """Ingest validity rules in order, each ``(reason, passes)``; a NULL never passes."""
    amounts = " AND ".join(f"coalesce({c} >= 0, false)" for c in AMOUNT_COLUMNS)
    return [
        ("not_after_pickup", "coalesce(dropoff_datetime > pickup_datetime, false)"),
        ("bad_vendor", "coalesce(vendor_id > 0, false)"),
        ("bad_passengers", "coalesce(passenger_count > 0, false)"),
        ("bad_amount", f"({amounts})"),
    ]


def validity_filter(df: DataFrame) -> DataFrame:
    """Drop reversed trips, unknown vendors, empty cabs and negative or missing distance and money."""
    return df.where(F.expr(" AND ".join(passes for _, passes in validity_rules_sql())))


def ingest_reject_reason_sql(window: RunWindow, available: str) -> str:
    """The first ingest rule a harmonised row fails, NULL for a row ingest keeps."""
    branches = [
        f"WHEN NOT ({available}) THEN 'file_unavailable'",
        f"WHEN NOT {has_times_sql()} THEN 'missing_time'",
        f"WHEN NOT {in_window_sql(window)} THEN 'outside_window'",
    ]
    branches += [f"WHEN NOT {passes} THEN '{name}'" for name, passes in validity_rules_sql()]
    return "CASE " + " ".join(branches) + " END"


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing ids become 0 and truncate to 64-bit integers; missing amounts become 0.0;
    times become whole-second text."""
    exprs = []
    for c in df.columns:
        q = ident(c)
        if c in INTEGER_COLUMNS:
            exprs.append(f"CAST(coalesce({q}, 0.0D) AS BIGINT) AS {q}")
        elif c in AMOUNT_COLUMNS:
            exprs.append(f"coalesce({q}, 0.0D) AS {q}")
        elif c in ("pickup_datetime", "dropoff_datetime"):
            exprs.append(f"{whole_second_text_sql(q)} AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)


def trip_key_text_sql() -> str:
    """Canonical text of a trip's eight key fields, money as whole cents."""
    parts = []
    for c in KEY_FIELDS:
        if c in ("fare_amount", "total_amount"):
            parts.append(f"CAST({to_cents_sql(ident(c))} AS STRING)")
        else:
            parts.append(f"CAST({ident(c)} AS STRING)")
    return f"concat_ws('|', {', '.join(parts)})"


def trip_id_sql(text: str) -> str:
    """First 15 hex digits of the MD5 of ``text`` as an integer, modulo the key bound."""
    return f"pmod(CAST(conv(substring(md5({text}), 1, 15), 16, 10) AS BIGINT), {TRIP_ID_MODULUS}L)"


def with_trip_id(df: DataFrame) -> DataFrame:
    """Add ``trip_id`` from the filled, text-timed key fields."""
    return df.selectExpr("*", f"{trip_id_sql(trip_key_text_sql())} AS trip_id")
