"""The two dimensions: time-of-day bands and pickup zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.classify import TIME_OF_DAY_BANDS, borough_region
from meterflow.operators.staging import keep_first_per_key


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """Five time-of-day bands with their sort order and description.

    Built from an inline VALUES list so the optimizer knows its size and
    always broadcasts it in joins.
    """
    rows = ", ".join(f"('{label}', {order}, '{text}')" for label, order, text in TIME_OF_DAY_BANDS)
    return spark.sql(
        f"SELECT time_of_day, CAST(sort_order AS INT) AS sort_order, description "
        f"FROM VALUES {rows} AS bands(time_of_day, sort_order, description)"
    )


def dim_pickup_zones(zones: DataFrame) -> DataFrame:
    """One row per zone id with name, borough and the borough's region.

    Where the zone list holds an id more than once and the copies differ,
    the first by (zone_name, borough), binary order with nulls first, wins,
    so name and borough always come from one row.
    """
    order = [F.col("zone_name").asc_nulls_first(), F.col("borough").asc_nulls_first()]
    one = keep_first_per_key(zones.select("zone_id", "zone_name", "borough"), ["zone_id"], order)
    return one.withColumn("borough_region", borough_region(F.col("borough")))


def borough_regions(zones: DataFrame) -> DataFrame:
    """Each distinct borough text of the zone list (null included) and its region."""
    return zones.select("borough").distinct().withColumn("borough_region", borough_region(F.col("borough")))


# Reference SQL (DuckDB) of the two dimensions and the borough mapping.
DIM_TIME_OF_DAY_SQL = """
SELECT * FROM (VALUES ('morning_rush', 1, '6am – 9am'), ('midday', 2, '10am – 3pm'),
  ('evening_rush', 3, '4pm – 7pm'), ('evening', 4, '8pm – 11pm'), ('overnight', 5, '12am – 5am'))
  AS bands(time_of_day, sort_order, description)
"""

_REGION_CASE = """CASE borough WHEN 'Manhattan' THEN 'core' WHEN 'Brooklyn' THEN 'outer' WHEN 'Queens' THEN 'outer'
  WHEN 'Bronx' THEN 'outer' WHEN 'Staten Island' THEN 'outer' ELSE 'unknown' END"""

DIM_PICKUP_ZONES_SQL = f"""
SELECT zone_id, zone_name, borough, {_REGION_CASE} AS borough_region
FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY zone_name ASC NULLS FIRST, borough ASC NULLS FIRST) AS rn
      FROM taxi_zones) WHERE rn = 1
"""

BOROUGH_REGION_SQL = f"""
SELECT borough, {_REGION_CASE} AS borough_region FROM (SELECT DISTINCT borough FROM taxi_zones)
"""
