"""Declared schemas of the source, the raw table and the models."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(38, 9)
PCT = DecimalType(38, 2)

# The 18 trip columns of a metered trip record, in source order.
TRIP_FIELDS = [
    StructField("vendor_id", StringType()),
    StructField("pickup_datetime", TimestampType()),
    StructField("dropoff_datetime", TimestampType()),
    StructField("passenger_count", LongType()),
    StructField("trip_distance", MONEY),
    StructField("pickup_location_id", StringType()),
    StructField("dropoff_location_id", StringType()),
    StructField("rate_code", StringType()),
    StructField("store_and_fwd_flag", StringType()),
    StructField("payment_type", StringType()),
    StructField("fare_amount", MONEY),
    StructField("extra", MONEY),
    StructField("mta_tax", MONEY),
    StructField("tip_amount", MONEY),
    StructField("tolls_amount", MONEY),
    StructField("imp_surcharge", MONEY),
    StructField("airport_fee", MONEY),
    StructField("total_amount", MONEY),
]
TRIP_COLUMNS = [f.name for f in TRIP_FIELDS]

FILE_FIELDS = [
    StructField("data_file_year", LongType(), nullable=False),
    StructField("data_file_month", LongType(), nullable=False),
]

# Source file of raw trips: trip columns plus the file they came in.
SOURCE_SCHEMA = StructType(TRIP_FIELDS + FILE_FIELDS)

# Trip corrections: a raw trip record plus when it was issued.
REVISION_SCHEMA = StructType(
    TRIP_FIELDS + FILE_FIELDS + [StructField("revised_at", TimestampType(), nullable=False)]
)

# Published zone list.
ZONE_SCHEMA = StructType(
    [
        StructField("zone_id", StringType()),
        StructField("zone_name", StringType()),
        StructField("borough", StringType()),
        StructField("zone_geom", StringType()),
    ]
)

# Raw table as stored: source columns, partitioned by UTC pickup day.
RAW_TABLE_SCHEMA = StructType(TRIP_FIELDS + FILE_FIELDS + [StructField("pickup_date", DateType())])

# Natural key of a trip in raw column names and in staged column names.
RAW_NATURAL_KEY = ["vendor_id", "pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount"]
NATURAL_KEY = ["vendor_id", "pickup_at", "dropoff_at", "trip_distance_miles", "total_amount"]

STAGING_COLUMNS = [
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_date",
    "pickup_hour",
    "pickup_day_of_week",
    "passenger_count",
    "trip_distance_miles",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_duration_minutes",
]

ENRICHED_COLUMNS = STAGING_COLUMNS + [
    "time_of_day",
    "day_type",
    "trip_distance_category",
    "payment_method",
    "tip_pct",
    "is_outlier",
]

FACT_COLUMNS = [
    "trip_key",
    "vendor_id",
    "pickup_date",
    "pickup_hour",
    "time_of_day",
    "day_type",
    "trip_distance_category",
    "payment_method",
    "pickup_at",
    "dropoff_at",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance_miles",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "tip_pct",
    "is_outlier",
    "updated_at",
]

FACT_SCHEMA = StructType(
    [
        StructField("trip_key", StringType()),
        StructField("vendor_id", StringType()),
        StructField("pickup_hour", IntegerType()),
        StructField("time_of_day", StringType()),
        StructField("day_type", StringType()),
        StructField("trip_distance_category", StringType()),
        StructField("payment_method", StringType()),
        StructField("pickup_at", TimestampType()),
        StructField("dropoff_at", TimestampType()),
        StructField("pickup_location_id", StringType()),
        StructField("dropoff_location_id", StringType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance_miles", MONEY),
        StructField("trip_duration_minutes", LongType()),
        StructField("fare_amount", MONEY),
        StructField("tip_amount", MONEY),
        StructField("tolls_amount", MONEY),
        StructField("total_amount", MONEY),
        StructField("tip_pct", PCT),
        StructField("is_outlier", BooleanType()),
        StructField("updated_at", TimestampType()),
        StructField("pickup_date", DateType()),
    ]
)
