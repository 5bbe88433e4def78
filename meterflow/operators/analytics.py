"""Analyses of the trip fact.

Every analysis aggregates first and joins or windows afterwards, so joins
and windows only ever see grouped rows (days × zones at most), never trips.
Partial (map-side) aggregation absorbs hot keys such as the airport zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.classify import MAX_DURATION_MINUTES, MAX_DISTANCE_MILES, MAX_TOTAL_AMOUNT
from meterflow.operators.dims import DIM_PICKUP_ZONES_SQL, DIM_TIME_OF_DAY_SQL
from meterflow.plans.fact import FACT_ROWS_SQL

HISTOGRAM_BIN_MINUTES = 5
HISTOGRAM_TOP_MINUTES = 300
TOP_ZONES_PER_DAY = 5
# A zone pair's fare per mile is far off when it is at least this many times
# its distance band's, or at most the inverse; pairs need this many trips.
PAIR_OUTLIER_FACTOR = 2.0
PAIR_OUTLIER_MIN_TRIPS = 10


def _trips() -> F.Column:
    return F.count(F.lit(1)).alias("trips")


def _mean_double(column: str, alias: str) -> F.Column:
    """Mean as double; the sum stays exact (decimal at scale 9) until the division."""
    return F.avg(F.col(column).cast("decimal(38,9)")).cast("double").alias(alias)


def hourly_trip_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_date", "pickup_hour").agg(
        _trips(), F.sum("passenger_count").alias("passengers"), F.sum("total_amount").alias("total_amount")
    )


def time_of_day_profile(fact: DataFrame, bands: DataFrame) -> DataFrame:
    """All five bands in band order, with trips and mean duration, distance and charge."""
    per_band = fact.groupBy("time_of_day").agg(
        _trips(),
        _mean_double("trip_duration_minutes", "avg_duration_minutes"),
        _mean_double("trip_distance_miles", "avg_distance_miles"),
        _mean_double("total_amount", "avg_total_amount"),
    )
    return (
        bands.join(per_band, "time_of_day", "left")
        .fillna(0, ["trips"])
        .select(
            "time_of_day",
            "sort_order",
            "description",
            "trips",
            "avg_duration_minutes",
            "avg_distance_miles",
            "avg_total_amount",
        )
        .orderBy("sort_order")
    )


def payment_mix_by_day(fact: DataFrame) -> DataFrame:
    per_method = fact.groupBy("pickup_date", "payment_method").agg(
        _trips(), F.sum("total_amount").alias("total_amount")
    )
    day = Window.partitionBy("pickup_date")
    return per_method.select(
        "pickup_date",
        "payment_method",
        "trips",
        (F.col("trips") / F.sum("trips").over(day)).alias("share"),
        "total_amount",
    )


def tip_pct_by_time_of_day(fact: DataFrame) -> DataFrame:
    card = fact.where(F.col("tip_pct").isNotNull())
    return card.groupBy("time_of_day", "day_type").agg(
        F.count(F.lit(1)).alias("card_trips"),
        _mean_double("tip_pct", "avg_tip_pct"),
        (F.count_if(F.col("tip_pct") == 0) / F.count(F.lit(1))).alias("zero_tip_share"),
        F.max("tip_pct").alias("max_tip_pct"),
    )


def daily_revenue_by_vendor(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_date", "vendor_id").agg(
        _trips(),
        F.sum("fare_amount").alias("fare_amount"),
        F.sum("tip_amount").alias("tip_amount"),
        F.sum("tolls_amount").alias("tolls_amount"),
        F.sum("total_amount").alias("total_amount"),
    )


def outlier_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_date").agg(
        _trips(),
        F.count_if("is_outlier").alias("outliers"),
        F.count_if(F.col("trip_duration_minutes") > MAX_DURATION_MINUTES).alias("long_duration"),
        F.count_if(F.col("trip_distance_miles") > MAX_DISTANCE_MILES).alias("long_distance"),
        F.count_if(F.col("total_amount") > MAX_TOTAL_AMOUNT).alias("high_total"),
        F.count_if(F.col("fare_amount") < 0).alias("negative_fare"),
        F.count_if(F.col("trip_duration_minutes") < 0).alias("negative_duration"),
    )


def duration_histogram(fact: DataFrame) -> DataFrame:
    """Five-minute bins; one bin (-1) for negative durations, one (300) for 300 and more."""
    minutes = F.col("trip_duration_minutes")
    bin_start = (
        F.when(minutes < 0, F.lit(-1))
        .when(minutes >= HISTOGRAM_TOP_MINUTES, F.lit(HISTOGRAM_TOP_MINUTES))
        .otherwise(F.floor(minutes / HISTOGRAM_BIN_MINUTES) * HISTOGRAM_BIN_MINUTES)
    )
    bins = fact.groupBy(bin_start.cast("bigint").alias("bin_start")).agg(_trips())
    # The window spans the bins only (at most 62 rows), never the trips.
    return bins.select("bin_start", "trips", (F.col("trips") / F.sum("trips").over(Window.partitionBy())).alias("share"))


def fare_per_mile_by_category(fact: DataFrame) -> DataFrame:
    per_trip = F.col("fare_amount").cast("double") / F.col("trip_distance_miles").cast("double")
    grouped = fact.groupBy("trip_distance_category").agg(
        _trips(),
        F.sum("trip_distance_miles").alias("miles"),
        F.sum("fare_amount").alias("fare_amount"),
        F.avg(per_trip).alias("avg_trip_fare_per_mile"),
    )
    return grouped.select(
        "trip_distance_category",
        "trips",
        "miles",
        "fare_amount",
        (F.col("fare_amount").cast("double") / F.col("miles").cast("double")).alias("fare_per_mile"),
        "avg_trip_fare_per_mile",
    )


def rolling_7day_zone_trips(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone and day, and over the seven calendar days ending that day."""
    daily = fact.groupBy("pickup_location_id", "pickup_date").agg(_trips())
    week = (
        Window.partitionBy("pickup_location_id")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-6, Window.currentRow)
    )
    return daily.withColumn("trips_7d", F.sum("trips").over(week))


def with_pickup_zone(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    zone = zones_dim.select(
        F.col("zone_id").alias("pickup_location_id"), "zone_name", "borough", "borough_region"
    )
    return fact.join(zone, "pickup_location_id", "left")


def week_over_week_borough(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Weekly (Monday) trips per pickup borough and the change from the week before."""
    per_zone = fact.groupBy(
        "pickup_location_id", F.to_date(F.date_trunc("week", "pickup_date")).alias("week_start")
    ).agg(_trips())
    weekly = (
        with_pickup_zone(per_zone, zones_dim).groupBy("borough", "week_start").agg(F.sum("trips").alias("trips"))
    )
    previous = weekly.select(
        F.col("borough").alias("_b"),
        F.date_add("week_start", 7).alias("_w"),
        F.col("trips").alias("prev_trips"),
    )
    joined = weekly.join(
        previous,
        F.col("borough").eqNullSafe(F.col("_b")) & (F.col("week_start") == F.col("_w")),
        "left",
    )
    prev = F.coalesce(F.col("prev_trips"), F.lit(0))
    return joined.select(
        "borough",
        "week_start",
        F.col("trips").cast("bigint").alias("trips"),
        prev.cast("bigint").alias("prev_trips"),
        F.when(prev != 0, (F.col("trips") - prev) / prev * 100).cast("double").alias("change_pct"),
    )


def trips_by_zone_pair(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    pairs = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _trips(),
        F.sum("total_amount").alias("total_amount"),
        _mean_double("trip_distance_miles", "avg_distance_miles"),
        _mean_double("trip_duration_minutes", "avg_duration_minutes"),
    )
    boroughs = zones_dim.select("zone_id", "borough")
    pick = boroughs.select(F.col("zone_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough"))
    drop = boroughs.select(F.col("zone_id").alias("dropoff_location_id"), F.col("borough").alias("dropoff_borough"))
    return (
        pairs.join(pick, "pickup_location_id", "left")
        .join(drop, "dropoff_location_id", "left")
        .select(
            "pickup_location_id",
            "dropoff_location_id",
            "pickup_borough",
            "dropoff_borough",
            "trips",
            "total_amount",
            "avg_distance_miles",
            "avg_duration_minutes",
        )
    )


def daily_trips_by_region(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Daily trips and money per pickup borough region; unmatched pickups are 'unknown'."""
    per_zone = fact.groupBy("pickup_date", "pickup_location_id").agg(
        _trips(),
        F.sum("total_amount").alias("total_amount"),
        F.sum("fare_amount").alias("fare_amount"),
        F.sum("tip_amount").alias("tip_amount"),
    )
    region = F.coalesce(F.col("borough_region"), F.lit("unknown")).alias("borough_region")
    return (
        with_pickup_zone(per_zone, zones_dim)
        .groupBy("pickup_date", region)
        .agg(
            F.sum("trips").cast("bigint").alias("trips"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("fare_amount").alias("fare_amount"),
            F.sum("tip_amount").alias("tip_amount"),
        )
    )


def top_pickup_zones_per_day(fact: DataFrame, top: int = TOP_ZONES_PER_DAY) -> DataFrame:
    """The busiest pickup zones of each day; rank = 1 + ids with more trips, ties kept."""
    daily = fact.groupBy("pickup_date", "pickup_location_id").agg(_trips())
    ranked = daily.withColumn(
        "rank", F.rank().over(Window.partitionBy("pickup_date").orderBy(F.col("trips").desc()))
    )
    return ranked.where(F.col("rank") <= top)


def zone_revenue_rank_in_borough(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Pickup zones ranked by revenue inside their borough (equal sums share a rank)."""
    per_zone = fact.groupBy("pickup_location_id").agg(_trips(), F.sum("total_amount").alias("total_amount"))
    zones = zones_dim.select(F.col("zone_id").alias("pickup_location_id"), "borough")
    matched = per_zone.join(zones, "pickup_location_id", "inner")
    by_borough = Window.partitionBy("borough").orderBy(F.col("total_amount").desc())
    return matched.select(
        F.col("pickup_location_id").alias("zone_id"),
        "borough",
        "trips",
        "total_amount",
        F.rank().over(by_borough).alias("rank"),
    )


def distance_mix_by_borough(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    per_zone = fact.groupBy("pickup_location_id", "trip_distance_category").agg(_trips())
    mix = (
        with_pickup_zone(per_zone, zones_dim)
        .groupBy("borough", "trip_distance_category")
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )
    return mix.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("borough")))


# Reference SQL (DuckDB) of each analysis over ``raw_trips`` and ``taxi_zones`` views.
def zone_pair_outliers(
    fact: DataFrame, factor: float = PAIR_OUTLIER_FACTOR, min_trips: int = PAIR_OUTLIER_MIN_TRIPS
) -> DataFrame:
    """Zone pairs whose fare per mile lies far outside that of their distance band.

    Per pickup zone, drop-off zone and distance band: total fare over total
    miles, against the same ratio over the whole band. A pair with at least
    ``min_trips`` trips in the band is listed when its ratio is ``factor``
    times the band's or more, or ``1 / factor`` of it or less: meters that
    charge out of line with the distance, or zone ids that do not fit it.

    Trips are grouped once (map-side combined); the band totals are summed
    from those groups, so the fact is not grouped a second time.
    """
    pairs = fact.groupBy("pickup_location_id", "dropoff_location_id", "trip_distance_category").agg(
        _trips(),
        F.sum("trip_distance_miles").alias("miles"),
        F.sum("fare_amount").alias("fare_amount"),
    )
    bands = pairs.groupBy("trip_distance_category").agg(
        (F.sum("fare_amount").cast("double") / F.sum("miles").cast("double")).alias("band_fare_per_mile")
    )
    rated = pairs.join(bands, "trip_distance_category").withColumn(
        "fare_per_mile", F.col("fare_amount").cast("double") / F.col("miles").cast("double")
    )
    ratio = F.col("fare_per_mile") / F.col("band_fare_per_mile")
    return rated.select(
        "pickup_location_id",
        "dropoff_location_id",
        "trip_distance_category",
        "trips",
        "miles",
        "fare_amount",
        "fare_per_mile",
        "band_fare_per_mile",
        ratio.alias("ratio_to_band"),
    ).where((F.col("trips") >= min_trips) & ((F.col("ratio_to_band") >= factor) | (F.col("ratio_to_band") <= 1 / factor)))


_FACT = f"WITH fact AS ({FACT_ROWS_SQL}), zones AS ({DIM_PICKUP_ZONES_SQL}) "

HOURLY_TRIP_COUNTS_SQL = _FACT + """
SELECT pickup_date, pickup_hour, count(*) AS trips, sum(passenger_count) AS passengers,
       sum(total_amount) AS total_amount
FROM fact GROUP BY pickup_date, pickup_hour
"""

TIME_OF_DAY_PROFILE_SQL = _FACT + f"""
SELECT b.time_of_day, b.sort_order, b.description, coalesce(p.trips, 0) AS trips,
       p.avg_duration_minutes, p.avg_distance_miles, p.avg_total_amount
FROM ({DIM_TIME_OF_DAY_SQL}) AS b
LEFT JOIN (
  SELECT time_of_day, count(*) AS trips,
         CAST(avg(trip_duration_minutes) AS DOUBLE) AS avg_duration_minutes,
         CAST(avg(trip_distance_miles) AS DOUBLE) AS avg_distance_miles,
         CAST(avg(total_amount) AS DOUBLE) AS avg_total_amount
  FROM fact GROUP BY time_of_day
) AS p ON p.time_of_day = b.time_of_day
"""

PAYMENT_MIX_BY_DAY_SQL = _FACT + """
SELECT pickup_date, payment_method, trips, trips / sum(trips) OVER (PARTITION BY pickup_date) AS share,
       total_amount
FROM (SELECT pickup_date, payment_method, count(*) AS trips, sum(total_amount) AS total_amount
      FROM fact GROUP BY pickup_date, payment_method)
"""

TIP_PCT_BY_TIME_OF_DAY_SQL = _FACT + """
SELECT time_of_day, day_type, count(*) AS card_trips, CAST(avg(tip_pct) AS DOUBLE) AS avg_tip_pct,
       count(*) FILTER (WHERE tip_pct = 0) / count(*) AS zero_tip_share, max(tip_pct) AS max_tip_pct
FROM fact WHERE tip_pct IS NOT NULL GROUP BY time_of_day, day_type
"""

DAILY_REVENUE_BY_VENDOR_SQL = _FACT + """
SELECT pickup_date, vendor_id, count(*) AS trips, sum(fare_amount) AS fare_amount, sum(tip_amount) AS tip_amount,
       sum(tolls_amount) AS tolls_amount, sum(total_amount) AS total_amount
FROM fact GROUP BY pickup_date, vendor_id
"""

OUTLIER_SUMMARY_SQL = _FACT + """
SELECT pickup_date, count(*) AS trips, count(*) FILTER (WHERE is_outlier) AS outliers,
       count(*) FILTER (WHERE trip_duration_minutes > 300) AS long_duration,
       count(*) FILTER (WHERE trip_distance_miles > 100) AS long_distance,
       count(*) FILTER (WHERE total_amount > 500) AS high_total,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE trip_duration_minutes < 0) AS negative_duration
FROM fact GROUP BY pickup_date
"""

DURATION_HISTOGRAM_SQL = _FACT + """
SELECT bin_start, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CAST(CASE WHEN trip_duration_minutes < 0 THEN -1
                       WHEN trip_duration_minutes >= 300 THEN 300
                       ELSE 5 * floor(trip_duration_minutes / 5) END AS BIGINT) AS bin_start FROM fact)
GROUP BY bin_start
"""

FARE_PER_MILE_BY_CATEGORY_SQL = _FACT + """
SELECT trip_distance_category, count(*) AS trips, sum(trip_distance_miles) AS miles, sum(fare_amount) AS fare_amount,
       CAST(sum(fare_amount) AS DOUBLE) / CAST(sum(trip_distance_miles) AS DOUBLE) AS fare_per_mile,
       avg(CAST(fare_amount AS DOUBLE) / CAST(trip_distance_miles AS DOUBLE)) AS avg_trip_fare_per_mile
FROM fact GROUP BY trip_distance_category
"""

ROLLING_7DAY_ZONE_TRIPS_SQL = _FACT + """
SELECT d.pickup_location_id, d.pickup_date, d.trips,
       (SELECT sum(w.trips) FROM (SELECT pickup_location_id, pickup_date, count(*) AS trips FROM fact
                                  GROUP BY ALL) AS w
        WHERE w.pickup_location_id IS NOT DISTINCT FROM d.pickup_location_id
          AND w.pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date) AS trips_7d
FROM (SELECT pickup_location_id, pickup_date, count(*) AS trips FROM fact GROUP BY ALL) AS d
"""

WEEK_OVER_WEEK_BOROUGH_SQL = _FACT + """
, weekly AS (
  SELECT z.borough, CAST(date_trunc('week', f.pickup_date) AS DATE) AS week_start, count(*) AS trips
  FROM fact f LEFT JOIN zones z ON z.zone_id = f.pickup_location_id GROUP BY ALL
)
SELECT w.borough, w.week_start, w.trips, coalesce(p.trips, 0) AS prev_trips,
       CASE WHEN coalesce(p.trips, 0) <> 0 THEN CAST((w.trips - p.trips) AS DOUBLE) / p.trips * 100 END AS change_pct
FROM weekly w LEFT JOIN weekly p
  ON p.borough IS NOT DISTINCT FROM w.borough AND p.week_start = w.week_start - 7
"""

TRIPS_BY_ZONE_PAIR_SQL = _FACT + """
SELECT f.pickup_location_id, f.dropoff_location_id, any_value(zp.borough) AS pickup_borough,
       any_value(zd.borough) AS dropoff_borough, count(*) AS trips, sum(f.total_amount) AS total_amount,
       CAST(avg(f.trip_distance_miles) AS DOUBLE) AS avg_distance_miles,
       CAST(avg(f.trip_duration_minutes) AS DOUBLE) AS avg_duration_minutes
FROM fact f LEFT JOIN zones zp ON zp.zone_id = f.pickup_location_id
            LEFT JOIN zones zd ON zd.zone_id = f.dropoff_location_id
GROUP BY f.pickup_location_id, f.dropoff_location_id
"""

DAILY_TRIPS_BY_REGION_SQL = _FACT + """
SELECT f.pickup_date, coalesce(z.borough_region, 'unknown') AS borough_region, count(*) AS trips,
       sum(f.total_amount) AS total_amount, sum(f.fare_amount) AS fare_amount, sum(f.tip_amount) AS tip_amount
FROM fact f LEFT JOIN zones z ON z.zone_id = f.pickup_location_id
GROUP BY ALL
"""

TOP_PICKUP_ZONES_PER_DAY_SQL = _FACT + """
SELECT * FROM (
  SELECT pickup_date, pickup_location_id, trips,
         CAST(rank() OVER (PARTITION BY pickup_date ORDER BY trips DESC) AS INTEGER) AS rank
  FROM (SELECT pickup_date, pickup_location_id, count(*) AS trips FROM fact GROUP BY ALL)
) WHERE rank <= 5
"""

ZONE_REVENUE_RANK_IN_BOROUGH_SQL = _FACT + """
SELECT zone_id, borough, trips, total_amount,
       CAST(rank() OVER (PARTITION BY borough ORDER BY total_amount DESC) AS INTEGER) AS rank
FROM (SELECT z.zone_id, z.borough, count(*) AS trips, sum(f.total_amount) AS total_amount
      FROM fact f JOIN zones z ON z.zone_id = f.pickup_location_id GROUP BY z.zone_id, z.borough)
"""

DISTANCE_MIX_BY_BOROUGH_SQL = _FACT + """
SELECT borough, trip_distance_category, trips, trips / sum(trips) OVER (PARTITION BY borough) AS share
FROM (SELECT z.borough, f.trip_distance_category, count(*) AS trips
      FROM fact f LEFT JOIN zones z ON z.zone_id = f.pickup_location_id GROUP BY ALL)
"""

ZONE_PAIR_OUTLIERS_SQL = _FACT + f"""
, pairs AS (
  SELECT pickup_location_id, dropoff_location_id, trip_distance_category, count(*) AS trips,
         sum(trip_distance_miles) AS miles, sum(fare_amount) AS fare_amount
  FROM fact GROUP BY ALL
), bands AS (
  SELECT trip_distance_category, CAST(sum(fare_amount) AS DOUBLE) / CAST(sum(miles) AS DOUBLE) AS band_fare_per_mile
  FROM pairs GROUP BY ALL
), rated AS (
  SELECT p.*, CAST(p.fare_amount AS DOUBLE) / CAST(p.miles AS DOUBLE) AS fare_per_mile, b.band_fare_per_mile
  FROM pairs p JOIN bands b USING (trip_distance_category)
)
SELECT pickup_location_id, dropoff_location_id, trip_distance_category, trips, miles, fare_amount, fare_per_mile,
       band_fare_per_mile, fare_per_mile / band_fare_per_mile AS ratio_to_band
FROM rated
WHERE trips >= {PAIR_OUTLIER_MIN_TRIPS}
  AND (fare_per_mile / band_fare_per_mile >= {PAIR_OUTLIER_FACTOR} OR fare_per_mile / band_fare_per_mile <= 1 / {PAIR_OUTLIER_FACTOR})
"""
