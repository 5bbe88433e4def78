"""Data documentation: every column of the built models with its meaning, tests, lineage and profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.enrich import enrich
from meterflow.operators.quality import TableTests
from meterflow.plans.warehouse import Warehouse

# What each model reads directly.
BUILT_FROM = {
    "staging_trips": ["raw_trips"],
    "trips_enriched": ["staging_trips"],
    "fct_trips": ["trips_enriched"],
    "dim_pickup_zones": ["taxi_zones"],
    "dim_time_of_day": [],
}

# Columns mean the same in every model that has them.
DESCRIPTIONS = {
    "trip_key": "Identifies a trip: MD5 of its natural key's text",
    "vendor_id": "Code of the company that provided the meter",
    "pickup_at": "When the meter was started",
    "dropoff_at": "When the meter was stopped",
    "pickup_date": "Calendar day of the pickup in UTC; the tables are partitioned by it",
    "pickup_hour": "Hour of the pickup in UTC, 0 to 23",
    "pickup_day_of_week": "Weekday of the pickup, 1 for Sunday to 7 for Saturday",
    "passenger_count": "Riders, as the driver entered them",
    "trip_distance_miles": "Distance by the meter",
    "pickup_location_id": "Zone where the trip began",
    "dropoff_location_id": "Zone where the trip ended",
    "payment_type": "Code of the way the trip was paid",
    "fare_amount": "Fare for time and distance",
    "tip_amount": "Tip paid by card",
    "tolls_amount": "Tolls on the way",
    "total_amount": "Everything charged to the rider",
    "trip_duration_minutes": "Whole minutes from pickup to drop-off",
    "time_of_day": "Band of the day in which the trip began",
    "day_type": "Weekday or weekend",
    "trip_distance_category": "Distance as one of a few bands",
    "payment_method": "Name of the way the trip was paid",
    "tip_pct": "Tip as a percentage of the fare, for card trips",
    "is_outlier": "Whether distance, duration or charge is beyond what a trip can have",
    "updated_at": "When the row was written",
    "zone_id": "Identifies a zone",
    "zone_name": "Name of the zone",
    "borough": "Borough that the zone lies in",
    "borough_region": "Group of boroughs: core, outer or unknown",
    "sort_order": "Place of the band in the day",
    "description": "What the band covers",
}

# Sketches of 2**14 registers: a standard error below 1 %.
SKETCH_SIZE = 14


def profile(model: str, table: DataFrame, tests: dict[str, list[str]]) -> DataFrame:
    """One row per column: place, type, meaning, tests and lineage; rows, nulls and distinct values.

    All columns are profiled in one pass. Distinct values are estimated by
    sketches that merge, so no column's values are brought together.
    """
    figures = [
        F.struct(
            F.count_if(F.col(c).isNull()).alias("nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), SKETCH_SIZE)).alias("distinct_values"),
        ).alias(f"_{i}")
        for i, c in enumerate(table.columns)
    ]
    counted = table.agg(F.count(F.lit(1)).alias("row_count"), *figures)
    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(DESCRIPTIONS[field.name]).alias("description"),
            F.array(*map(F.lit, sorted(tests.get(field.name, [])))).cast("array<string>").alias("tests"),
            F.col(f"_{i}").alias("figures"),
        )
        for i, field in enumerate(table.schema)
    ]
    return counted.select("row_count", F.explode(F.array(*columns)).alias("c")).select(
        F.lit(model).alias("model"),
        "c.column_name",
        "c.position",
        "c.data_type",
        "c.description",
        "c.tests",
        F.array(*map(F.lit, BUILT_FROM[model])).cast("array<string>").alias("built_from"),
        "row_count",
        "c.figures.nulls",
        "c.figures.distinct_values",
    )


def model_catalog(wh: Warehouse, declared: list[TableTests]) -> DataFrame:
    """The catalogue of all models in a warehouse, with the tests declared for them."""
    staged = wh.staging()
    models = {
        "staging_trips": staged,
        "trips_enriched": enrich(staged),
        "fct_trips": wh.fact.read(),
        "dim_pickup_zones": wh.read_dim_pickup_zones(),
        "dim_time_of_day": wh.read_dim_time_of_day(),
    }
    tests: dict[str, dict[str, list[str]]] = {model: {} for model in models}
    for table in declared:
        for name, columns in (
            ("not_null", table.not_null), ("unique", table.unique), ("accepted_values", table.accepted_values)
        ):
            for column in columns:
                tests.setdefault(table.model, {}).setdefault(column, []).append(name)
    return reduce(DataFrame.unionByName, [profile(model, table, tests[model]) for model, table in models.items()])


def store_catalog(wh: Warehouse, declared: list[TableTests]) -> DataFrame:
    """Replace the stored catalogue and return it."""
    model_catalog(wh, declared).coalesce(1).write.mode("overwrite").parquet(wh.catalog_path)
    return wh.spark.read.parquet(wh.catalog_path)
