"""Every version of a trip with the time it was valid, from the raw trips and their revisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.config import utc_time
from meterflow.operators.staging import SURVIVOR_ORDER, clean_trips, keep_first_per_key, survivor_order
from meterflow.schemas import NATURAL_KEY

HISTORY_COLUMNS = [*NATURAL_KEY, "version", "valid_from", "valid_to", *SURVIVOR_ORDER]
HISTORY_SCHEMA = (
    "vendor_id string, pickup_at timestamp, dropoff_at timestamp, trip_distance_miles decimal(38,9), "
    "total_amount decimal(38,9), version int, valid_from timestamp, valid_to timestamp, fare_amount decimal(38,9), "
    "tip_amount decimal(38,9), tolls_amount decimal(38,9), payment_type string, passenger_count bigint, "
    "pickup_location_id string, dropoff_location_id string, pickup_date date"
)


def trip_versions(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """The history of every trip: ``HISTORY_COLUMNS`` and the pickup day.

    The first version is the staged raw trip, valid since ever; each revision
    opens the next one when it is issued. Of several rows for one trip and time
    the first by the survivor order counts. A version that changes nothing is
    dropped, so periods of one trip neither overlap nor leave a gap, and the
    last one is open.

    Two shuffles: the first is cut to one row per trip and time in every map
    task, so repeats of a row never travel; the second brings a trip's few
    versions together.
    """
    first = clean_trips(raw).withColumn("valid_from", F.lit(None).cast("timestamp"))
    later = clean_trips(revisions, carry=("revised_at",)).withColumnRenamed("revised_at", "valid_from")
    key = [*NATURAL_KEY, "pickup_date"]
    columns = [*key, "valid_from", *SURVIVOR_ORDER]
    rows = first.select(*columns).unionByName(later.select(*columns))
    rows = keep_first_per_key(rows, [*key, "valid_from"], survivor_order())
    in_time = Window.partitionBy(*key).orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*SURVIVOR_ORDER)
    rows = rows.withColumns({"_values": values, "_before": F.lag(values).over(in_time)})
    rows = rows.where(F.col("_before").isNull() | ~F.col("_values").eqNullSafe(F.col("_before")))
    return rows.withColumns(
        {"version": F.row_number().over(in_time), "valid_to": F.lead("valid_from").over(in_time)}
    ).select(*HISTORY_COLUMNS, "pickup_date")


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The trips as they stood at a moment: one version of each trip known by then."""
    at = utc_time(moment)
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# Reference SQL (DuckDB): the same history over ``raw_trips`` and ``trip_revisions`` views.
_PASSING = """pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_distance > 0
    AND total_amount > 0 AND passenger_count > 0"""
_VALUES = "fare_amount, tip_amount, tolls_amount, payment_type, passenger_count, pickup_location_id, dropoff_location_id"
_KEY = "vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount"
TRIP_VERSION_HISTORY_SQL = f"""
WITH both_tables AS (
  SELECT {_KEY}, {_VALUES}, NULL::TIMESTAMPTZ AS valid_from FROM raw_trips WHERE {_PASSING}
  UNION ALL
  SELECT {_KEY}, {_VALUES}, revised_at FROM trip_revisions WHERE {_PASSING}
),
single AS (
  SELECT *, ({_VALUES}) AS held FROM both_tables
  QUALIFY row_number() OVER (PARTITION BY {_KEY}, valid_from ORDER BY
    {", ".join(f"{c} NULLS FIRST" for c in _VALUES.split(", "))}) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(held) OVER w AS before FROM single
  WINDOW w AS (PARTITION BY {_KEY} ORDER BY valid_from NULLS FIRST)
)
SELECT vendor_id, pickup_datetime AS pickup_at, dropoff_datetime AS dropoff_at, trip_distance AS trip_distance_miles,
       total_amount, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       {_VALUES}
FROM compared WHERE place = 1 OR held IS DISTINCT FROM before
WINDOW w AS (PARTITION BY {_KEY} ORDER BY valid_from NULLS FIRST)
"""
