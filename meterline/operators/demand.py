"""Cabs in use at once, and the demand to expect in each pickup zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cabs_in_use(trips: DataFrame) -> DataFrame:
    """Peak, first moment of the peak and mean number of trips under way, per calendar day and service.

    A trip counts from its pickup up to, but not including, its dropoff, on every day it
    touches. Changes are summed per moment before they are ordered, so a day's share
    of the work is bounded by its moments, not by its trips.
    """
    days = trips.selectExpr("taxi_type", "pickup_datetime", "dropoff_datetime", "explode(sequence(to_date(pickup_datetime), to_date(dropoff_datetime))) AS trip_date")
    parts = days.selectExpr(
        "trip_date",
        "taxi_type",
        "greatest(pickup_datetime, CAST(trip_date AS TIMESTAMP_NTZ)) AS begins",
        "least(dropoff_datetime, CAST(date_add(trip_date, 1) AS TIMESTAMP_NTZ)) AS ends",
    ).where("begins < ends")
    moves = parts.selectExpr("trip_date", "taxi_type", "inline(array(struct(begins AS moment, 1L AS change, timestampdiff(MICROSECOND, begins, ends) AS used), struct(ends AS moment, -1L AS change, 0L AS used)))")
    moments = moves.groupBy("trip_date", "taxi_type", "moment").agg(F.sum("change").alias("change"), F.sum("used").alias("used"))
    running = moments.selectExpr("*", "sum(change) OVER (PARTITION BY trip_date, taxi_type ORDER BY moment) AS cabs")
    peaks = running.groupBy("trip_date", "taxi_type").agg(F.expr("min(struct(-cabs AS cabs, moment)) AS peak"), F.sum("used").alias("used"))
    return peaks.selectExpr("trip_date", "taxi_type", "-peak.cabs AS peak_cabs", "peak.moment AS peak_at", "used / 86400000000.0D AS mean_cabs")


def zone_demand_forecast(demand: DataFrame, last_day: date, days: int = 7, weeks: int = 8) -> DataFrame:
    """Trips to expect in each pickup zone on the ``days`` after ``last_day``, beside those that came.

    The forecast is the zone's mean over the same weekday of the last ``weeks`` weeks; a day
    without trips counts as zero. Zones without a trip up to ``last_day`` are left out.
    """
    past = f"trip_date <= DATE '{last_day}'"
    recent = f"{past} AND trip_date > DATE '{last_day - timedelta(weeks=weeks)}'"
    ahead = [last_day + timedelta(days=n + 1) for n in range(days)]
    structs = [
        f"struct(DATE '{day}' AS trip_date,"
        f" coalesce(sum(trip_count) FILTER (WHERE {recent} AND weekday(trip_date) = {day.weekday()}), 0) / {weeks}.0D AS predicted_trips,"
        f" coalesce(sum(trip_count) FILTER (WHERE trip_date = DATE '{day}'), 0L) AS actual_trips)"
        for day in ahead
    ]
    zones = demand.groupBy("pickup_location_id").agg(F.expr(f"array({', '.join(structs)}) AS ahead"), F.expr(f"bool_or({past}) AS known"))
    return zones.where("known").selectExpr("pickup_location_id", "inline(ahead)").select("trip_date", "pickup_location_id", "predicted_trips", "actual_trips")
