"""KPI aggregations over staged trips.

One grouped aggregation computes every measure at once (partial aggregate,
shuffle on the grouping key, final aggregate). Money and distance are summed
as whole cents in 64-bit integers, so sums are exact and independent of the
order rows arrive in; ratios are taken from those sums, then rounded.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.expressions import cents_to_amount_sql, ident, month_text_sql, round2_sql, to_cents_sql
from meterline.schemas import CARD_LABEL, CASH_LABEL, REPORT_MEASURES

_CARD = f"coalesce(payment_type_name = '{CARD_LABEL}', false)"
_CASH = f"coalesce(payment_type_name = '{CASH_LABEL}', false)"

KPI_SUMS_SQL = [
    "count(1) AS trip_count",
    "sum(CAST(passenger_count AS BIGINT)) AS total_passengers",
    f"sum({to_cents_sql('trip_distance_miles')}) AS distance_cents",
    "sum(trip_duration_minutes) AS total_trip_minutes",
    f"sum({to_cents_sql('fare_amount')}) AS fare_cents",
    f"sum({to_cents_sql('tip_amount')}) AS tip_cents",
    f"sum({to_cents_sql('total_amount')}) AS total_cents",
    f"count_if({_CASH}) AS cash_trip_count",
    f"count_if({_CARD}) AS card_trip_count",
    f"sum(CASE WHEN {_CARD} THEN {to_cents_sql('tip_amount')} ELSE 0 END) AS card_tip_cents",
    f"sum(CASE WHEN {_CARD} THEN {to_cents_sql('fare_amount')} ELSE 0 END) AS card_fare_cents",
]

BLENDED_SPEED_SQL = (
    "(CASE WHEN total_trip_minutes = 0 THEN NULL "
    f"ELSE {cents_to_amount_sql('distance_cents')} / CAST(total_trip_minutes AS DOUBLE) * 60.0D END)"
)
CARD_TIP_RATE_SQL = (
    "(CASE WHEN card_fare_cents = 0 THEN 0.0D "
    f"ELSE 100.0D * {cents_to_amount_sql('card_tip_cents')} / {cents_to_amount_sql('card_fare_cents')} END)"
)
CARD_SHARE_SQL = (
    "(CASE WHEN trip_count = 0 THEN NULL ELSE 100.0D * CAST(card_trip_count AS DOUBLE) / CAST(trip_count AS DOUBLE) END)"
)
MEAN_MINUTES_SQL = "(CAST(total_trip_minutes AS DOUBLE) / CAST(trip_count AS DOUBLE))"

# Unrounded ratios, computed once from the sums before they are rounded.
RATIOS_SQL = [
    f"{MEAN_MINUTES_SQL} AS _mean_minutes",
    f"{BLENDED_SPEED_SQL} AS _speed",
    f"{CARD_TIP_RATE_SQL} AS _card_tip_rate",
    f"{CARD_SHARE_SQL} AS _card_share",
]

KPI_MEASURES_SQL = {
    "trip_count": "trip_count",
    "total_passengers": "total_passengers",
    "total_distance_miles": cents_to_amount_sql("distance_cents"),
    "avg_trip_duration_minutes": round2_sql("_mean_minutes"),
    "avg_speed_mph": round2_sql("_speed"),
    "gross_fare_amount": cents_to_amount_sql("fare_cents"),
    "total_tip_amount": cents_to_amount_sql("tip_cents"),
    "tip_rate_pct_card": round2_sql("_card_tip_rate"),
    "total_revenue_amount": cents_to_amount_sql("total_cents"),
    "cash_trip_count": "cash_trip_count",
    "card_trip_count": "card_trip_count",
    "card_trip_share_pct": round2_sql("_card_share"),
}


def kpi_ratios(staged: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """:func:`kpi_sums` plus the unrounded ratios (``_mean_minutes``, ``_speed``,
    ``_card_tip_rate``, ``_card_share``)."""
    return kpi_sums(staged, keys).selectExpr("*", *RATIOS_SQL)


def kpi_sums(staged: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Counts and exact sums per group, before rounding and ratios.

    Money and distance sums are kept in cents (``*_cents`` columns).
    """
    return staged.groupBy(*keys).agg(*[F.expr(s) for s in KPI_SUMS_SQL])


def kpi_report(
    staged: DataFrame,
    keys: Sequence[str],
    key_exprs: Sequence[Column] | None = None,
    ordered: bool = True,
) -> DataFrame:
    """The report's measures per group, ordered by the keys unless ``ordered`` is false."""
    exprs = list(key_exprs) if key_exprs is not None else list(keys)
    sums = kpi_ratios(staged, exprs)
    out = sums.selectExpr(*[ident(k) for k in keys], *[f"{KPI_MEASURES_SQL[c]} AS {c}" for c in REPORT_MEASURES])
    return out.orderBy(*keys) if ordered else out


def daily_report(staged: DataFrame, ordered: bool = True) -> DataFrame:
    """Daily KPIs per pickup day and service, ordered by day then service.

    ``ordered=False`` skips the final sort when the rows are written to a table.
    """
    return kpi_report(staged, ["trip_date", "taxi_type"], ordered=ordered)


def monthly_report(staged: DataFrame) -> DataFrame:
    """The daily KPI set at month and service grain, computed from the month's trips."""
    return kpi_report(
        staged, ["trip_month", "taxi_type"], [F.expr(f"{month_text_sql('trip_date')} AS trip_month"), "taxi_type"]
    )


def citywide_daily_report(staged: DataFrame) -> DataFrame:
    """Daily KPIs over both services together."""
    return kpi_report(staged, ["trip_date"])


def daily_totals(staged: DataFrame) -> DataFrame:
    """Counts, exact sums and mean duration per day and service, unrounded."""
    return kpi_sums(staged, ["trip_date", "taxi_type"]).selectExpr(
        "trip_date",
        "taxi_type",
        "trip_count",
        "total_passengers",
        f"{cents_to_amount_sql('distance_cents')} AS total_distance_miles",
        "total_trip_minutes",
        f"{MEAN_MINUTES_SQL} AS avg_trip_duration_minutes",
        f"{cents_to_amount_sql('fare_cents')} AS gross_fare_amount",
        f"{cents_to_amount_sql('tip_cents')} AS total_tip_amount",
        f"{cents_to_amount_sql('total_cents')} AS total_revenue_amount",
    )


def payment_mix(staged: DataFrame) -> DataFrame:
    """Cash and card counts, card tips and fares, and card share per day and service."""
    return kpi_ratios(staged, ["trip_date", "taxi_type"]).selectExpr(
        "trip_date",
        "taxi_type",
        "cash_trip_count",
        "card_trip_count",
        f"{cents_to_amount_sql('card_tip_cents')} AS card_tip_amount",
        f"{cents_to_amount_sql('card_fare_cents')} AS card_fare_amount",
        f"{round2_sql('_card_share')} AS card_trip_share_pct",
    )


def daily_ratios(staged: DataFrame) -> DataFrame:
    """Blended speed and card tip rate per day and service, as ratios of sums."""
    return kpi_ratios(staged, ["trip_date", "taxi_type"]).selectExpr(
        "trip_date",
        "taxi_type",
        f"{round2_sql('_speed')} AS avg_speed_mph",
        f"{round2_sql('_card_tip_rate')} AS tip_rate_pct_card",
    )


def zone_daily_demand(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup day and zone, with the zone's share of the day's trips."""
    zones = trips.groupBy("trip_date", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.expr(f"CAST(sum({to_cents_sql('total_amount')}) AS DOUBLE) / 100.0D AS total_revenue_amount"),
    )
    share = F.expr("100.0D * trip_count / sum(trip_count) OVER (PARTITION BY trip_date) AS trip_share_pct")
    return zones.select("*", share)


def service_day_trend(report: DataFrame, days: DataFrame) -> DataFrame:
    """Trips of every (trip_date, taxi_type) of ``days`` against the mean of the seven days before.

    Days without trips count as zero; the first seven days have nothing to compare with.
    """
    counts = days.join(report.select("trip_date", "taxi_type", "trip_count"), ["trip_date", "taxi_type"], "left")
    counts = counts.withColumn("trip_count", F.expr("coalesce(trip_count, 0L)"))
    before = "OVER (PARTITION BY taxi_type ORDER BY trip_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    means = counts.selectExpr("*", f"CASE WHEN count(*) {before} = 7 THEN avg(trip_count) {before} END AS prior_week_mean")
    return means.selectExpr("*", "100.0D * (trip_count - prior_week_mean) / nullif(prior_week_mean, 0) AS change_pct")
