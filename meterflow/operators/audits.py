"""Reports over the raw trips: copies, late files, bad clocks, staging accounting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.config import utc_time
from meterflow.functions.classify import PAYMENT_CODES
from meterflow.operators.staging import passes_staging, rejected_trips, staging_filter
from meterflow.schemas import RAW_NATURAL_KEY, SOURCE_SCHEMA, TRIP_COLUMNS



def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """Per source file month: rows, distinct rows, exact copies, keys and conflicting keys.

    Each step is an aggregate that Spark combines inside every map task
    before its shuffle: exact copies of a row collapse to one row with its
    multiplicity before any row moves, then distinct rows collapse to one
    row per key, then keys to one row per month. However many copies one
    row or one key has, no task receives them all.
    """
    all_columns = [f.name for f in SOURCE_SCHEMA.fields]
    full_rows = raw.groupBy(*all_columns).agg(F.count(F.lit(1)).alias("n"))
    keys = full_rows.groupBy("data_file_month", *RAW_NATURAL_KEY).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants")
    )
    return keys.groupBy("data_file_month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("variants").cast("bigint").alias("distinct_rows"),
        (F.sum("n") - F.sum("variants")).cast("bigint").alias("exact_copies"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("variants") >= 2).alias("conflicting_keys"),
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Rows each source file month delivers per pickup month, and how many months late."""
    pickup_month = F.trunc(F.to_date("pickup_datetime"), "month")
    grouped = raw.groupBy("data_file_year", "data_file_month", pickup_month.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    late = (F.col("data_file_year") * 12 + F.col("data_file_month")) - (
        F.year("pickup_month") * 12 + F.month("pickup_month")
    )
    return grouped.select("data_file_month", "pickup_month", "rows", late.cast("int").alias("months_late"))


def future_dated_trips(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Raw trips picked up after ``as_of`` (bad clocks), repeats kept."""
    return raw.where(F.col("pickup_datetime") > utc_time(as_of)).select(
        *TRIP_COLUMNS, "data_file_month", F.to_date("pickup_datetime").alias("pickup_date")
    )


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine rows: raw trips staging drops, with the first check each fails."""
    return rejected_trips(raw).select(*TRIP_COLUMNS, "data_file_month", "reason")


def quality_report_by_day(raw: DataFrame) -> DataFrame:
    """One-pass quality profile of raw trips per UTC pickup day (null day its own row)."""
    duration = F.timestamp_diff("MINUTE", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return raw.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("vendor_id").isNull()).alias("null_vendor"),
        F.count_if(F.col("dropoff_datetime").isNull()).alias("null_dropoff"),
        F.count_if(F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(PAYMENT_CODES)).alias(
            "bad_payment"
        ),
        F.count_if((F.col("fare_amount") < 0) | (F.col("total_amount") < 0)).alias("negative_amount"),
        F.count_if(F.col("trip_distance").isNull() | (F.col("trip_distance") <= 0)).alias("bad_distance"),
        F.count_if(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("negative_duration"),
        F.count_if(duration > 300).alias("long_trip"),
        F.count_if(passes_staging()).alias("staged"),
    )


def raw_fact_reconciliation(raw: DataFrame) -> DataFrame:
    """Account for every raw row per file month: rejected, duplicate or fact trip.

    A trip is credited to the earliest file month holding one of its staged
    rows. Only the key columns and the month are shuffled for that.
    """
    per_month = raw.groupBy("data_file_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~passes_staging()).alias("rejected"),
    )
    first_month = (
        raw.where(staging_filter())
        .groupBy(*RAW_NATURAL_KEY)
        .agg(F.min("data_file_month").alias("data_file_month"))
        .groupBy("data_file_month")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    joined = per_month.join(first_month, "data_file_month", "left").fillna(0, ["fact_rows"])
    staged = F.col("raw_rows") - F.col("rejected")
    return joined.select(
        "data_file_month",
        "raw_rows",
        "rejected",
        staged.alias("staged"),
        (staged - F.col("fact_rows")).alias("duplicates_removed"),
        F.col("fact_rows").cast("bigint").alias("fact_rows"),
    )


def unmatched_zone_ids(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and drop-off ids of raw trips that match no zone id, with row counts.

    Ids are counted first (a few hundred groups after map-side combining),
    then anti-joined with the zone ids, so the join never sees raw rows.
    """
    zone_ids = zones.select(F.col("zone_id").alias("location_id")).distinct()
    sides = []
    for side in ("pickup", "dropoff"):
        counted = raw.groupBy(F.col(f"{side}_location_id").alias("location_id")).agg(F.count(F.lit(1)).alias("rows"))
        sides.append(counted.join(zone_ids, "location_id", "left_anti").select(F.lit(side).alias("side"), "location_id", "rows"))
    return sides[0].unionByName(sides[1])


def zone_list_conflicts(zones: DataFrame) -> DataFrame:
    """Zone ids listed more than once, with the number of differing copies."""
    return (
        zones.groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("zone_name", "borough", "zone_geom")).alias("variants"),
        )
        .where(F.col("copies") >= 2)
    )


# Reference SQL (DuckDB) of the raw reports over ``raw_trips`` and ``taxi_zones`` views.
_KEY = "vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount"

DUPLICATE_TRIP_REPORT_SQL = f"""
SELECT data_file_month, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS exact_copies,
       count(DISTINCT ({_KEY})) AS keys,
       (SELECT count(*) FROM (SELECT {_KEY} FROM (SELECT DISTINCT * FROM raw_trips) AS d2
                              WHERE d2.data_file_month = g.data_file_month
                              GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS n FROM raw_trips GROUP BY ALL) AS g
GROUP BY data_file_month
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT data_file_month, pickup_month, count(*) AS rows,
       CAST((data_file_year * 12 + data_file_month) - (year(pickup_month) * 12 + month(pickup_month)) AS INTEGER)
         AS months_late
FROM (SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', pickup_datetime) AS DATE)) AS DATE) AS pickup_month
      FROM raw_trips)
GROUP BY data_file_year, data_file_month, pickup_month
"""

FUTURE_DATED_TRIPS_SQL = """
SELECT * EXCLUDE (data_file_year), CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date
FROM raw_trips WHERE pickup_datetime > TIMESTAMPTZ '2022-09-01 00:00:00+00'
"""

QUALITY_REPORT_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, count(*) AS rows,
  count(*) FILTER (WHERE vendor_id IS NULL) AS null_vendor,
  count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_dropoff,
  count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN ('1','2','3','4','5','6')) AS bad_payment,
  count(*) FILTER (WHERE fare_amount < 0 OR total_amount < 0) AS negative_amount,
  count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance <= 0) AS bad_distance,
  count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS negative_duration,
  count(*) FILTER (WHERE datesub('minute', timezone('UTC', pickup_datetime), timezone('UTC', dropoff_datetime)) > 300)
    AS long_trip,
  count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_distance > 0
                     AND total_amount > 0 AND passenger_count > 0) AS staged
FROM raw_trips GROUP BY 1
"""

_PASSES = """(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND coalesce(trip_distance > 0, false)
  AND coalesce(total_amount > 0, false) AND coalesce(passenger_count > 0, false))"""

RAW_FACT_RECONCILIATION_SQL = f"""
SELECT m.data_file_month, m.raw_rows, m.rejected, m.raw_rows - m.rejected AS staged,
       m.raw_rows - m.rejected - coalesce(f.fact_rows, 0) AS duplicates_removed, coalesce(f.fact_rows, 0) AS fact_rows
FROM (SELECT data_file_month, count(*) AS raw_rows, count(*) FILTER (WHERE NOT {_PASSES}) AS rejected
      FROM raw_trips GROUP BY 1) m
LEFT JOIN (SELECT first_month AS data_file_month, count(*) AS fact_rows
           FROM (SELECT min(data_file_month) AS first_month FROM raw_trips WHERE {_PASSES} GROUP BY {_KEY})
           GROUP BY 1) f USING (data_file_month)
"""

UNMATCHED_ZONE_IDS_SQL = """
SELECT 'pickup' AS side, pickup_location_id AS location_id, count(*) AS rows FROM raw_trips
WHERE pickup_location_id IS NULL OR pickup_location_id NOT IN (SELECT zone_id FROM taxi_zones WHERE zone_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'dropoff', dropoff_location_id, count(*) FROM raw_trips
WHERE dropoff_location_id IS NULL OR dropoff_location_id NOT IN (SELECT zone_id FROM taxi_zones WHERE zone_id IS NOT NULL)
GROUP BY 2
"""

ZONE_LIST_CONFLICTS_SQL = """
SELECT zone_id, count(*) AS copies, count(DISTINCT (zone_name, borough, zone_geom)) AS variants
FROM taxi_zones GROUP BY zone_id HAVING count(*) >= 2
"""
