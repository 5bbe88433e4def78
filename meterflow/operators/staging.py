"""Staging: rename, cast and derive, drop obviously bad rows, keep one row per trip.

The natural key of a trip is (vendor_id, pickup_at, dropoff_at,
trip_distance_miles, total_amount). Nulls compare equal inside the key and
text compares exactly, so 'NULL' and ' 2' are vendor values of their own.

When rows of one key differ elsewhere, the survivor is the first by
``SURVIVOR_ORDER`` (ascending, nulls first). Every staged column outside the
key is in that order, so the surviving row is fully determined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.schemas import NATURAL_KEY, RAW_NATURAL_KEY, STAGING_COLUMNS

# Tie-break among differing rows of one natural key, in staged column names.
SURVIVOR_ORDER = [
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "payment_type",
    "passenger_count",
    "pickup_location_id",
    "dropoff_location_id",
]
# Order among differing raw rows of one key: the staging order, then every
# other raw column, so the surviving raw row is fully determined.
OTHER_TRIP_COLUMNS = ["rate_code", "store_and_fwd_flag", "extra", "mta_tax", "imp_surcharge", "airport_fee"]
TRIP_SURVIVOR_ORDER = SURVIVOR_ORDER + OTHER_TRIP_COLUMNS
RAW_SURVIVOR_ORDER = TRIP_SURVIVOR_ORDER + ["data_file_year", "data_file_month"]

# Rows of one pickup time that a task can take in whole.
CROWD = 1_000_000

# Staging checks in the order they are reported for a rejected row.
REJECT_REASONS = [
    "null_pickup",
    "null_dropoff",
    "distance_not_positive",
    "total_not_positive",
    "passengers_not_positive",
]


def staging_filter(unknown_passengers: bool = False) -> Column:
    """Filter condition of staging, in a form Parquet scans can push down.

    A null checked value makes the condition null, which a filter drops; with
    ``unknown_passengers``, a null passenger count passes.
    """
    passengers = F.col("passenger_count") > 0
    if unknown_passengers:
        passengers = passengers | F.col("passenger_count").isNull()
    return (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("trip_distance") > 0)
        & (F.col("total_amount") > 0)
        & passengers
    )


def passes_staging() -> Column:
    """True for raw rows staging keeps, false otherwise (never null)."""
    return F.coalesce(staging_filter(), F.lit(False))


def reject_reason() -> Column:
    """The first staging check a raw row fails, or null when it passes."""
    return (
        F.when(F.col("pickup_datetime").isNull(), "null_pickup")
        .when(F.col("dropoff_datetime").isNull(), "null_dropoff")
        .when(~F.coalesce(F.col("trip_distance") > 0, F.lit(False)), "distance_not_positive")
        .when(~F.coalesce(F.col("total_amount") > 0, F.lit(False)), "total_not_positive")
        .when(~F.coalesce(F.col("passenger_count") > 0, F.lit(False)), "passengers_not_positive")
    )


def clean_trips(raw: DataFrame, carry: tuple[str, ...] = (), unknown_passengers: bool = False) -> DataFrame:
    """Filtered, renamed and typed trips with their time parts, before de-duplication."""
    return with_time_parts(recorded_trips(raw, unknown_passengers, carry)).select(*STAGING_COLUMNS, *carry)


def recorded_trips(raw: DataFrame, unknown_passengers: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Trips that pass the staging filter, with the recorded columns that staging uses and the pickup day.

    ``pickup_date`` is taken from the raw table's partition column when the
    input has one (same value), so a filter on it stays a partition filter.
    Columns named in ``carry`` (such as ``revised_at``) are passed through.
    """
    pickup_date = F.col("pickup_date") if "pickup_date" in raw.columns else F.to_date("pickup_datetime")
    return raw.where(staging_filter(unknown_passengers)).select(
        F.col("vendor_id"),
        F.col("pickup_datetime").alias("pickup_at"),
        F.col("dropoff_datetime").alias("dropoff_at"),
        pickup_date.alias("pickup_date"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").alias("trip_distance_miles"),
        F.col("pickup_location_id"),
        F.col("dropoff_location_id"),
        F.col("payment_type"),
        F.col("fare_amount"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("total_amount"),
        *[F.col(c) for c in carry],
    )


def with_time_parts(trips: DataFrame) -> DataFrame:
    """Add hour and weekday of the pickup and the duration, which follow from the two times."""
    return trips.withColumns(
        {
            "pickup_hour": F.hour("pickup_at"),
            "pickup_day_of_week": F.dayofweek("pickup_at"),
            "trip_duration_minutes": F.timestamp_diff("MINUTE", F.col("pickup_at"), F.col("dropoff_at")),
        }
    )


def keep_first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first by ``order``.

    ``row_number() = 1`` lets Spark cut each key to one row in every map
    task before the shuffle (a partial window group limit) as well as after
    it, so however often a key repeats, the shuffle carries at most one row
    of it per map task.
    """
    window = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def survivor_order(columns: list[str] = SURVIVOR_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def staged_trips(raw: DataFrame, unknown_passengers: bool = False) -> DataFrame:
    """Staging model: clean trips, one row per natural key.

    ``pickup_date`` is a function of ``pickup_at``, so adding it to the
    window keys leaves the result unchanged and lets a day filter pass below
    the de-duplication. The time parts are added after it, so they are neither
    sorted nor shuffled.
    """
    return _first_trips(recorded_trips(raw, unknown_passengers))


def _first_trips(recorded: DataFrame) -> DataFrame:
    first = keep_first_per_key(recorded, NATURAL_KEY + ["pickup_date"], survivor_order())
    return with_time_parts(first).select(*STAGING_COLUMNS)


def staged_by_time(raw: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Staging model, dealt so that a task holds a stretch of time: few days, or a part of one.

    Rows of one natural key share their pickup time, so they meet in the task of
    their stretch, and the trips are shuffled once for de-duplication and layout
    together. Nothing is cut before that shuffle. If more than ``crowd`` rows may
    share one pickup time, as when one record was sent over and over, copies are
    cut where they are read and the survivors dealt by day in a second shuffle.
    """
    recorded = recorded_trips(raw)
    (most,) = recorded.agg(F.expr("get(approx_top_k(pickup_at, 1), 0).count")).first()
    if (most or 0) > crowd:
        return _first_trips(recorded).hint("rebalance", "pickup_date")
    return _first_trips(recorded.repartitionByRange("pickup_at"))


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops, each with the first check it fails."""
    return raw.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def first_per_key_counted(df: DataFrame, key: list[str], order: list[Column], count_name: str) -> DataFrame:
    """One row per ``key``, the first by ``order``, with the number of rows the key had.

    ``order`` holds expressions sorted ascending with nulls first; the rest
    of the row breaks remaining ties, so the survivor is fully determined.
    Count and survivor are one aggregate (``min`` of a struct), which Spark
    combines inside every map task before the shuffle: a key held by a third
    of all rows still reaches its reducer as one row per map task. A window
    count would need every row of the key in one task.
    """
    rest = [c for c in df.columns if c not in key]
    first = F.min(F.struct(*[e.alias(f"_o{i}") for i, e in enumerate(order)], F.struct(*rest).alias("_row")))
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name), first.alias("_first"))
    return counted.select(*key, "_first._row.*", count_name).select(*df.columns, count_name)


def dedup_raw_by_key(raw: DataFrame) -> DataFrame:
    """One raw row per natural key, without the staging filter, with its copy count."""
    return first_per_key_counted(raw, RAW_NATURAL_KEY, [F.col(c) for c in RAW_SURVIVOR_ORDER], "copies")


# Reference SQL (DuckDB) of the staging model over a ``raw_trips`` view.
STAGED_TRIPS_SQL = """
SELECT vendor_id, pickup_at, dropoff_at, pickup_date, pickup_hour, pickup_day_of_week, passenger_count,
       trip_distance_miles, pickup_location_id, dropoff_location_id, payment_type, fare_amount, tip_amount,
       tolls_amount, total_amount, trip_duration_minutes
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_at, dropoff_at, trip_distance_miles, total_amount
      ORDER BY fare_amount ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST,
               payment_type ASC NULLS FIRST, passenger_count ASC NULLS FIRST,
               pickup_location_id ASC NULLS FIRST, dropoff_location_id ASC NULLS FIRST) AS rn
  FROM (
    SELECT vendor_id,
           pickup_datetime AS pickup_at,
           dropoff_datetime AS dropoff_at,
           CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
           CAST(hour(timezone('UTC', pickup_datetime)) AS INTEGER) AS pickup_hour,
           CAST(dayofweek(timezone('UTC', pickup_datetime)) + 1 AS INTEGER) AS pickup_day_of_week,
           passenger_count,
           trip_distance AS trip_distance_miles,
           pickup_location_id, dropoff_location_id, payment_type,
           fare_amount, tip_amount, tolls_amount, total_amount,
           datesub('minute', timezone('UTC', pickup_datetime), timezone('UTC', dropoff_datetime))
             AS trip_duration_minutes
    FROM raw_trips
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND trip_distance > 0 AND total_amount > 0 AND passenger_count > 0
  ) AS cleaned
) AS ranked
WHERE rn = 1
"""

# Reference SQL (DuckDB): raw rows staging drops, with the first check they fail.
STAGING_REJECTS_SQL = """
SELECT * EXCLUDE (data_file_year) FROM (
  SELECT * EXCLUDE (data_file_year, data_file_month), data_file_year, data_file_month,
    CASE WHEN pickup_datetime IS NULL THEN 'null_pickup'
         WHEN dropoff_datetime IS NULL THEN 'null_dropoff'
         WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance_not_positive'
         WHEN NOT coalesce(total_amount > 0, false) THEN 'total_not_positive'
         WHEN NOT coalesce(passenger_count > 0, false) THEN 'passengers_not_positive'
    END AS reason
  FROM raw_trips
) WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB): one raw row per natural key with its copy count.
DEDUP_NATURAL_KEY_SQL = """
SELECT * EXCLUDE (rn, data_file_year, data_file_month) FROM (
  SELECT *,
    count(*) OVER (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount) AS copies,
    row_number() OVER (
      PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount
      ORDER BY fare_amount ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST,
               payment_type ASC NULLS FIRST, passenger_count ASC NULLS FIRST,
               pickup_location_id ASC NULLS FIRST, dropoff_location_id ASC NULLS FIRST,
               rate_code ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, extra ASC NULLS FIRST,
               mta_tax ASC NULLS FIRST, imp_surcharge ASC NULLS FIRST, airport_fee ASC NULLS FIRST,
               data_file_year ASC NULLS FIRST, data_file_month ASC NULLS FIRST) AS rn
  FROM raw_trips
) WHERE rn = 1
"""
