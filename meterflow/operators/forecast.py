"""Forecast of the trips that start in each zone in each hour of the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.config import utc_time

WEEK_HOURS = 168
# Weeks the model looks back on, how much less each earlier one counts, and how
# many weeks of its own a zone needs to outweigh the city's rhythm.
WEEKS, FADE, PRIOR_WEEKS = 8, 0.9, 12.0


def _hour(at: Column, start: Column) -> Column:
    """Whole hours from ``start``, negative before it."""
    return F.floor((F.unix_seconds(at) - F.unix_seconds(start)) / 3600)


def zone_demand_forecast(fact: DataFrame, start: dt.datetime) -> DataFrame:
    """Per zone and hour of the week from ``start``: actual trips, those a week before, and the forecast.

    Zones are those with a trip before ``start``; only trips before it decide the
    forecast. What a zone may expect in an hour of the week lies between its own
    mean there, in which earlier weeks fade, and its weekly level spread over the
    week as the trips of all zones are. Trips are counted per zone and hour
    first, so all later steps have at most one row per zone and hour of the week.
    """
    origin = utc_time(start)
    trips = fact.where(F.col("pickup_location_id").isNotNull()).select(
        F.col("pickup_location_id").alias("zone"), _hour(F.col("pickup_at"), origin).alias("hour")
    )
    zones = trips.where(F.col("hour") < 0).select("zone").distinct()
    near = trips.where(F.col("hour").between(-WEEKS * WEEK_HOURS, WEEK_HOURS - 1))
    counts = near.groupBy("zone", "hour").agg(F.count(F.lit(1)).alias("trips"))
    slot = F.pmod("hour", F.lit(WEEK_HOURS)).cast("int").alias("slot")
    week = -F.floor(F.col("hour") / WEEK_HOURS)
    weight = F.when(week > 0, F.pow(F.lit(FADE), week - 1)).otherwise(0.0)
    own = counts.groupBy("zone", slot).agg(
        F.sum(F.when(week == 0, F.col("trips"))).alias("actual"),
        F.sum(F.when(week == 1, F.col("trips"))).alias("week_before"),
        F.sum(F.col("trips") * weight).alias("own"),
    )
    grid = zones.select("zone", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))
    grid = grid.join(own, ["zone", "slot"], "left").fillna(0, ["actual", "week_before", "own"])
    grid = grid.withColumns(
        {
            "level": F.sum("own").over(Window.partitionBy("zone")),
            "rhythm": F.sum("own").over(Window.partitionBy("slot")),
        }
    )
    weeks = sum(FADE**n for n in range(WEEKS))
    everything = grid.agg(F.sum("own")).scalar()
    expected = F.col("level") * F.col("rhythm") / F.nullif(everything, F.lit(0.0)) / weeks
    forecast = (F.col("own") + PRIOR_WEEKS * F.coalesce(expected, F.lit(0.0))) / (weeks + PRIOR_WEEKS)
    return grid.select(
        F.col("zone").alias("pickup_location_id"),
        F.timestamp_add("HOUR", F.col("slot"), origin).alias("hour_start"),
        "actual",
        "week_before",
        forecast.alias("forecast"),
    )
