"""Trips recorded again with times a few seconds off."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from meterflow.schemas import NATURAL_KEY

SECONDS_APART = 5
# Trips can only be repeats of each other if these agree.
ALIKE = ["vendor_id", "trip_distance_miles", "total_amount", "pickup_location_id", "dropoff_location_id"]


def _first_of_links(pickups: np.ndarray, dropoffs: np.ndarray, apart: int) -> np.ndarray:
    """For trips sorted by pickup, the first trip that each is linked to, directly or through others."""
    first = np.arange(len(pickups))

    def top(i: int) -> int:
        while first[i] != i:
            first[i] = first[first[i]]
            i = first[i]
        return i

    start = 0
    for i in range(len(pickups)):
        while pickups[i] - pickups[start] > apart:
            start += 1
        for j in start + np.flatnonzero(np.abs(dropoffs[start:i] - dropoffs[i]) <= apart):
            a, b = top(i), top(int(j))
            first[max(a, b)] = min(a, b)
    return np.array([top(i) for i in range(len(pickups))], dtype=int)


@F.pandas_udf(ArrayType(IntegerType()))
def _firsts(pickups: pd.Series, dropoffs: pd.Series) -> pd.Series:
    """For each run of trips, the place of the first trip that each of its trips is linked to."""
    apart = SECONDS_APART * 1_000_000
    return pd.Series([_first_of_links(p, d, apart) for p, d in zip(pickups, dropoffs)], dtype=object)


def near_repeats(fact: DataFrame) -> DataFrame:
    """Trips that repeat an earlier one with pickup and drop-off each at most five seconds off.

    Two trips are linked if everything in ``ALIKE`` is equal (nulls equal) and
    their times are that near; a group is what links join, also through others.
    Returns the natural key of every trip but the first of its group, and the
    first one's times.

    Like trips are sorted by pickup and cut wherever five seconds pass without
    one. A trip that stands alone then, as nearly all do, goes no further. A busy
    zone's trips are spread by distance and charge, and only runs of several
    trips, a few seconds long, are compared pair by pair. Each run is one row of
    times, so that thousands of runs are compared in one call.
    """
    times = {"_pickup": F.unix_micros("pickup_at"), "_dropoff": F.unix_micros("dropoff_at")}
    in_time = Window.partitionBy(*ALIKE).orderBy("_pickup", "_dropoff")
    apart = SECONDS_APART * 1_000_000
    begins = F.col("_pickup") - F.lag("_pickup").over(in_time) > apart
    ends = F.lead("_pickup").over(in_time) - F.col("_pickup") > apart
    cuts = {"_begins": F.coalesce(begins, F.lit(True)), "_ends": F.coalesce(ends, F.lit(True))}
    trips = fact.withColumns(times).select(*ALIKE, *times).withColumns(cuts).where("NOT (_begins AND _ends)")
    trips = trips.withColumn("_run", F.sum(F.col("_begins").cast("long")).over(in_time))
    runs = trips.groupBy(*ALIKE, "_run").agg(F.array_sort(F.collect_list(F.struct(*times))).alias("_trips"))
    runs = runs.withColumn("_firsts", _firsts("_trips._pickup", "_trips._dropoff"))

    def with_first(first: Column, place: Column) -> Column:
        return F.struct((first != place).alias("repeats"), F.get("_trips", place).alias("trip"), F.get("_trips", first).alias("first"))

    linked = runs.select(*ALIKE, F.explode(F.transform("_firsts", with_first)).alias("_link")).where("_link.repeats")
    named = {
        "pickup_at": "trip._pickup", "dropoff_at": "trip._dropoff",
        "first_pickup_at": "first._pickup", "first_dropoff_at": "first._dropoff",
    }
    repeats = linked.withColumns({name: F.timestamp_micros(F.col(f"_link.{c}")) for name, c in named.items()})
    return repeats.select(*NATURAL_KEY, "first_pickup_at", "first_dropoff_at")
