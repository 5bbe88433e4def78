"""How many trips are under way at once, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.plans.fact import FACT_ROWS_SQL

HOUR_MICROS = 3_600_000_000


def trips_under_way(fact: DataFrame) -> DataFrame:
    """Per UTC hour with a trip under way: how many at its start, at its peak and on average.

    A trip counts from its pickup up to, not including, its drop-off. Trips are
    never joined with the hours they span. Each is two changes, up at its pickup
    and down at its drop-off; changes of one instant are summed before the
    shuffle, and each hour sums its own. What is under way when an hour begins is
    the sum of all earlier hours' changes: that running sum is one window over
    one row per hour, whose number grows with the calendar and not with the
    trips. Hours in which nothing changes are filled in from it.
    """
    trips = fact.where(F.col("dropoff_at") > F.col("pickup_at"))
    changes = trips.select(F.col("pickup_at").alias("at"), F.lit(1).alias("change")).unionByName(
        trips.select(F.col("dropoff_at").alias("at"), F.lit(-1).alias("change"))
    )
    instants = changes.groupBy("at").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("hour_start", F.date_trunc("hour", "at"))
    so_far = Window.partitionBy("hour_start").orderBy("at")
    left = HOUR_MICROS - (F.unix_micros("at") - F.unix_micros("hour_start"))
    hours = (
        instants.withColumn("level", F.sum("change").over(so_far))
        .groupBy("hour_start")
        .agg(
            F.sum("change").alias("change"),
            F.max("level").alias("highest"),
            F.coalesce(F.sum(F.when(F.col("at") == F.col("hour_start"), F.col("change"))), F.lit(0)).alias("at_once"),
            F.sum(F.col("change") * left).alias("micros"),
        )
    )
    in_time = Window.orderBy("hour_start")
    hours = hours.withColumns(
        {
            "carried": F.sum("change").over(in_time) - F.col("change"),
            "following": F.lead("hour_start").over(in_time),
        }
    )
    at_start = F.col("carried") + F.col("at_once")
    changing = hours.select(
        "hour_start",
        at_start.alias("at_start"),
        F.greatest(at_start, F.col("carried") + F.col("highest")).alias("peak"),
        (F.col("carried") + F.col("micros") / HOUR_MICROS).alias("mean"),
    ).where(F.col("peak") > 0)
    hour = F.expr("INTERVAL 1 HOUR")
    after = F.col("carried") + F.col("change")
    gaps = hours.where((after > 0) & (F.col("following") > F.col("hour_start") + hour))
    steady = gaps.select(
        F.explode(F.sequence(F.col("hour_start") + hour, F.col("following") - hour, hour)).alias("hour_start"),
        after.alias("at_start"),
        after.alias("peak"),
        after.cast("double").alias("mean"),
    )
    return changing.unionByName(steady)


# Reference SQL (DuckDB): each hour counted on its own from the trips that touch it.
TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT pickup_at AS a, dropoff_at AS b FROM ({FACT_ROWS_SQL}) AS fact WHERE dropoff_at > pickup_at),
touched AS (
  SELECT unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start, a, b FROM trips
),
instants AS (
  SELECT DISTINCT hour_start, greatest(a, hour_start) AS at FROM touched
),
levels AS (
  SELECT i.hour_start, i.at, count(*) AS level
  FROM instants AS i JOIN touched AS t ON t.hour_start = i.hour_start AND t.a <= i.at AND t.b > i.at GROUP BY 1, 2
),
peaks AS (SELECT hour_start, max(level) AS peak FROM levels GROUP BY 1)
SELECT hour_start, count(*) FILTER (WHERE a <= hour_start) AS at_start, any_value(peak) AS peak,
  sum(epoch_us(least(b, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour_start))) / 3600000000 AS mean
FROM touched JOIN peaks USING (hour_start) GROUP BY hour_start
"""
