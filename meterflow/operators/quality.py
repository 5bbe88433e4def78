"""Data-quality tests: not-null, unique, accepted values, row assertions, freshness.

Each test returns the failing values or rows as a DataFrame, empty when it
passes. :func:`table_test_report` evaluates all tests declared for one table
in one aggregate over it (plus one narrow group-by per uniqueness test), so a
table is scanned once however many columns are tested.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import utc_time

WARN_AFTER_SECONDS = 24 * 3600
ERROR_AFTER_SECONDS = 48 * 3600

REPORT_COLUMNS = ["model", "column_name", "test", "failures", "status"]


def status_of(failures: Column) -> Column:
    return F.when(failures == 0, "pass").otherwise("fail")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: how many rows hold a null there (one pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]))
    ).select("col.*")
    return stacked.withColumn("status", status_of(F.col("failures")))


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values held by two or more rows, with how many rows hold each."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def unaccepted_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-null values outside ``accepted`` (exact text) and their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def negative_fares(fact: DataFrame) -> DataFrame:
    """Row assertion: fact trips whose fare or total is negative."""
    return fact.where((F.col("fare_amount") < 0) | (F.col("total_amount") < 0)).select(
        "trip_key", "fare_amount", "total_amount"
    )


def freshness(df: DataFrame, loaded_at: str, as_of: dt.datetime) -> DataFrame:
    """Age of the newest ``loaded_at`` value at ``as_of``: pass, warn (> 24 h), error (> 48 h or none)."""
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    stamp = utc_time(as_of)
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), stamp)
    return newest.select(
        stamp.alias("as_of"),
        "max_loaded_at",
        age.alias("age_seconds"),
        freshness_status(age).alias("status"),
    )


def freshness_status(age_seconds: Column) -> Column:
    return (
        F.when(age_seconds.isNull(), "error")
        .when(age_seconds <= WARN_AFTER_SECONDS, "pass")
        .when(age_seconds <= ERROR_AFTER_SECONDS, "warn")
        .otherwise("error")
    )


@dataclass
class TableTests:
    """Tests declared for one model."""

    model: str
    table: DataFrame
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    accepted_values: dict[str, list[str]] = field(default_factory=dict)


def _stray_counts(table: DataFrame, strays: dict[str, Column]) -> DataFrame:
    """Distinct stray values per column.

    Several distinct counts in one aggregate would copy every row once per
    column; here only rows that hold a stray value go further than the scan.
    """
    found = F.array(*[F.struct(F.lit(c).alias("column_name"), stray.cast("string").alias("value")) for c, stray in strays.items()])
    found = table.select(F.explode(F.filter(found, lambda f: f["value"].isNotNull())).alias("f")).select("f.*")
    counts = found.distinct().groupBy().agg(*[F.count_if(F.col("column_name") == c).alias(c) for c in strays])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in strays])
    return counts.select(F.explode(rows).alias("r")).select("r.column_name", F.lit("accepted_values").alias("test"), "r.failures")


def table_test_report(tests: TableTests) -> DataFrame:
    """Report rows ``(model, column_name, test, failures, status)`` of one model.

    not_null counts null rows; accepted_values counts distinct non-null
    values outside the list; unique counts distinct non-null values held by
    two or more rows.
    """
    t = tests.table
    parts: list[DataFrame] = []
    aggregates: list[tuple[str, str, Column]] = []
    for c in tests.not_null:
        aggregates.append((c, "not_null", F.count_if(F.col(c).isNull())))
    strays = {c: F.when(~F.col(c).isin(values), F.col(c)) for c, values in tests.accepted_values.items()}
    if len(strays) == 1:
        aggregates += [(c, "accepted_values", F.count_distinct(stray)) for c, stray in strays.items()]
    elif strays:
        parts.append(_stray_counts(t, strays))
    if aggregates:
        one_pass = t.agg(*[agg.alias(f"_{i}") for i, (_, _, agg) in enumerate(aggregates)])
        rows = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(test).alias("test"), F.col(f"_{i}").alias("failures"))
                for i, (c, test, _) in enumerate(aggregates)
            ]
        )
        parts.append(one_pass.select(F.explode(rows).alias("r")).select("r.*"))
    for c in tests.unique:
        dupes = duplicate_values(t, c).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(dupes.select(F.lit(c).alias("column_name"), F.lit("unique").alias("test"), "failures"))
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        F.lit(tests.model).alias("model"),
        "column_name",
        "test",
        F.col("failures").cast("bigint").alias("failures"),
        status_of(F.col("failures")).alias("status"),
    )


def assertion_report(model: str, name: str, failing_rows: DataFrame) -> DataFrame:
    """Report row of a row assertion: its failures are the rows it returns."""
    return failing_rows.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"),
        F.lit("*").alias("column_name"),
        F.lit(name).alias("test"),
        F.col("failures").cast("bigint").alias("failures"),
        status_of(F.col("failures")).alias("status"),
    )


# Reference SQL (DuckDB) of the single tests over ``raw_trips`` and ``taxi_zones`` views.
_RAW_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "pickup_location_id",
    "dropoff_location_id", "rate_code", "store_and_fwd_flag", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "imp_surcharge", "airport_fee", "total_amount", "data_file_year",
    "data_file_month",
]

TEST_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_trips"
    for c in _RAW_COLUMNS
)

TEST_UNIQUE_SQL = """
SELECT zone_id AS value, count(*) AS rows FROM taxi_zones WHERE zone_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

TEST_ACCEPTED_VALUES_SQL = """
SELECT payment_type, count(*) AS rows FROM raw_trips
WHERE payment_type IS NOT NULL AND payment_type NOT IN ('1', '2', '3', '4', '5', '6') GROUP BY 1
"""

SOURCE_FRESHNESS_SQL = """
SELECT TIMESTAMPTZ '2022-07-01 00:00:00+00' AS as_of, max_loaded_at,
       datesub('second', timezone('UTC', max_loaded_at), TIMESTAMP '2022-07-01 00:00:00') AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN datesub('second', timezone('UTC', max_loaded_at), TIMESTAMP '2022-07-01 00:00:00') <= 86400 THEN 'pass'
            WHEN datesub('second', timezone('UTC', max_loaded_at), TIMESTAMP '2022-07-01 00:00:00') <= 172800 THEN 'warn'
            ELSE 'error' END AS status
FROM (SELECT max(pickup_datetime) AS max_loaded_at FROM raw_trips)
"""
