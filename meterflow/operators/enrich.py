"""Enrichment: staged trips plus their business classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.classify import (
    day_type,
    distance_category,
    is_outlier,
    payment_method,
    time_of_day,
    tip_pct,
)
from meterflow.operators.staging import STAGED_TRIPS_SQL
from meterflow.schemas import ENRICHED_COLUMNS


def enrich(staged: DataFrame) -> DataFrame:
    """Add time-of-day, day type, distance band, payment label, tip % and outlier flag.

    All six are added in one projection, so they fuse into the same
    generated code as the scan and filter.
    """
    c = staged
    return staged.withColumns(
        {
            "time_of_day": time_of_day(c["pickup_hour"]),
            "day_type": day_type(c["pickup_day_of_week"]),
            "trip_distance_category": distance_category(c["trip_distance_miles"]),
            "payment_method": payment_method(c["payment_type"]),
            "tip_pct": tip_pct(c["payment_type"], c["tip_amount"], c["fare_amount"]),
            "is_outlier": is_outlier(c["trip_duration_minutes"], c["trip_distance_miles"], c["total_amount"]),
        }
    ).select(*ENRICHED_COLUMNS, *[x for x in staged.columns if x not in ENRICHED_COLUMNS])


# Reference SQL (DuckDB) of the enriched trips. The tip percentage is
# computed on whole cents so that rounding half away from zero is exact.
ENRICHED_TRIPS_SQL = f"""
SELECT * EXCLUDE (tip_c, fare_c),
  CASE WHEN pickup_hour BETWEEN 6 AND 9 THEN 'morning_rush'
       WHEN pickup_hour BETWEEN 10 AND 15 THEN 'midday'
       WHEN pickup_hour BETWEEN 16 AND 19 THEN 'evening_rush'
       WHEN pickup_hour BETWEEN 20 AND 23 THEN 'evening'
       ELSE 'overnight' END AS time_of_day,
  CASE WHEN pickup_day_of_week IN (1, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
  CASE WHEN trip_distance_miles < 1 THEN 'short'
       WHEN trip_distance_miles < 5 THEN 'medium'
       WHEN trip_distance_miles < 15 THEN 'long'
       ELSE 'very_long' END AS trip_distance_category,
  CASE payment_type WHEN '1' THEN 'credit_card' WHEN '2' THEN 'cash' WHEN '3' THEN 'no_charge'
       WHEN '4' THEN 'dispute' ELSE 'other' END AS payment_method,
  CASE WHEN payment_type = '1' AND fare_amount > 0 THEN
       CAST(CAST(sign(tip_c) * ((abs(tip_c) * 20000 + fare_c) // (2 * fare_c)) AS DECIMAL(38, 2)) * 0.01
            AS DECIMAL(38, 2))
  END AS tip_pct,
  (coalesce(trip_duration_minutes > 300, false) OR coalesce(trip_distance_miles > 100, false)
   OR coalesce(total_amount > 500, false)) AS is_outlier
FROM (
  SELECT *, CAST(tip_amount * 100 AS HUGEINT) AS tip_c, CAST(fare_amount * 100 AS HUGEINT) AS fare_c
  FROM ({STAGED_TRIPS_SQL}) AS staged
) AS s
"""
