"""Attaching dimension attributes to fact trips.

The zone dimension is a short, bounded list (a few hundred zones) and the
band dimension five rows. Joins carry no broadcast hint: Spark broadcasts
a side whose estimated size is below ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a shuffle join (with AQE skew splitting of the hot
airport zone) if a zone list ever outgrew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.dims import DIM_PICKUP_ZONES_SQL, DIM_TIME_OF_DAY_SQL
from meterflow.plans.fact import FACT_ROWS_SQL


def attach_zone(fact: DataFrame, zones_dim: DataFrame, side: str) -> DataFrame:
    """Left-join the zone of ``<side>_location_id`` as ``<side>_zone_name``,
    ``<side>_borough`` and ``<side>_borough_region``; unmatched ids get nulls."""
    zone = zones_dim.select(
        F.col("zone_id").alias(f"{side}_location_id"),
        F.col("zone_name").alias(f"{side}_zone_name"),
        F.col("borough").alias(f"{side}_borough"),
        F.col("borough_region").alias(f"{side}_borough_region"),
    )
    return fact.join(zone, f"{side}_location_id", "left")


def attach_time_of_day(fact: DataFrame, bands: DataFrame) -> DataFrame:
    """Left-join the band's sort order and description on ``time_of_day``."""
    return fact.join(bands, "time_of_day", "left")


# Reference SQL (DuckDB) of the three joins over ``raw_trips`` and ``taxi_zones`` views.
JOIN_PICKUP_ZONE_SQL = f"""
SELECT f.trip_key, f.pickup_location_id, z.zone_name AS pickup_zone_name, z.borough AS pickup_borough,
       z.borough_region AS pickup_borough_region
FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({DIM_PICKUP_ZONES_SQL}) z ON z.zone_id = f.pickup_location_id
"""

JOIN_DROPOFF_ZONE_SQL = f"""
SELECT f.trip_key, f.dropoff_location_id, z.zone_name AS dropoff_zone_name, z.borough AS dropoff_borough,
       z.borough_region AS dropoff_borough_region
FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({DIM_PICKUP_ZONES_SQL}) z ON z.zone_id = f.dropoff_location_id
"""

JOIN_TIME_OF_DAY_SQL = f"""
SELECT f.trip_key, f.time_of_day, b.sort_order, b.description
FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({DIM_TIME_OF_DAY_SQL}) b ON b.time_of_day = f.time_of_day
"""
