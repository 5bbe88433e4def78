"""Loading monthly slices of the trip source into the raw table.

The raw table is partitioned by UTC pickup day, so a later job that filters on
``pickup_date`` opens only those folders; a null pickup has a partition too.
Rows keep the year and month of the source file that delivered them. Every load
counts as a whole or not at all (see :mod:`meterflow.sources.parts`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterflow.schemas import TRIP_COLUMNS
from meterflow.sources.parts import part_of
from meterflow.sources.storage import rows_observed
from meterflow.sources.tables import raw_table, read_source

FILE_COLUMNS = ["data_file_year", "data_file_month"]
# The daily flow cycles through these source months of this year.
FLOW_SOURCE_YEAR = 2022
FLOW_MONTH_CYCLE = 6


def source_month(source: DataFrame, year: int, month: int) -> DataFrame:
    """One source file month: its 18 trip columns, file columns and pickup day."""
    return (
        source.where((F.col("data_file_year") == year) & (F.col("data_file_month") == month))
        .select(*TRIP_COLUMNS, *FILE_COLUMNS)
        .withColumn("pickup_date", F.to_date("pickup_datetime"))
    )


def source_months(source: DataFrame) -> list[tuple[int, int]]:
    """(year, month) of every file month that the source holds, in order."""
    months = source.select("data_file_year", "data_file_month").distinct().orderBy("data_file_year", "data_file_month")
    return [(r[0], r[1]) for r in months.collect()]


def ingest_all(spark: SparkSession, source_path: str, raw_path: str) -> int:
    """Append every source month to the raw table in one pass; returns the rows written."""
    source = read_source(spark, source_path).select(*TRIP_COLUMNS, *FILE_COLUMNS)
    return _append_raw(spark, source.withColumn("pickup_date", F.to_date("pickup_datetime")), raw_path)


def _laid_out(rows: DataFrame) -> DataFrame:
    """Rows dealt by day, a heavy day over several tasks, and sorted so that file months lie together."""
    return rows.hint("rebalance", "pickup_date").sortWithinPartitions("pickup_date", *FILE_COLUMNS)


def _append_raw(spark: SparkSession, rows: DataFrame, raw_path: str) -> int:
    """Add rows to the raw table and return how many were written."""
    observed = Observation("raw_rows_written")
    raw_table(spark, raw_path).append(_laid_out(rows.observe(observed, F.count(F.lit(1)).alias("rows"))))
    return rows_observed(observed)


def ingest_month(
    spark: SparkSession, source_path: str, raw_path: str, year: int, month: int
) -> tuple[DataFrame, int]:
    """Append one source month to the raw table (a bag: repeats stay repeats).

    Returns the appended rows (trip columns and ``pickup_date``) and the
    count written, taken from the same pass that wrote them.
    """
    rows = source_month(read_source(spark, source_path), year, month)
    written = _append_raw(spark, rows, raw_path)
    return rows.select(*TRIP_COLUMNS, "pickup_date"), written


def replace_month(spark: SparkSession, source_path: str, raw_path: str, year: int, month: int) -> int:
    """Idempotent ingest: the month's rows replace any earlier load of it, also on days that it no longer has.

    Only the days that the month has or had are written again; other months'
    rows of those days are carried over.
    """
    table = raw_table(spark, raw_path)
    of_month = (F.col("data_file_year") == year) & (F.col("data_file_month") == month)
    rows = source_month(read_source(spark, source_path), year, month)
    days = table.read().where(of_month).select("pickup_date").union(rows.select("pickup_date")).distinct()
    touched = {part_of(day) for (day,) in days.collect()}  # one per calendar day at most
    state = table.parts()
    held = {part: folders for part, folders in (state.folders if state else {}).items() if part in touched}
    observed = Observation("raw_rows_replaced")
    counted = rows.observe(observed, F.count(F.lit(1)).alias("rows"))
    others = table.read_parts(held).where(~of_month)
    table.replace(_laid_out(others.unionByName(counted)), also=touched)
    return rows_observed(observed)


def cycled_source_month(run_date: dt.date) -> int:
    """Source month the daily flow loads on ``run_date``: months 1..6 in a cycle."""
    return (run_date.month - 1) % FLOW_MONTH_CYCLE + 1


def ingest_revisions_month(spark: SparkSession, revisions: DataFrame, target_path: str, month: int) -> int:
    """Append the revisions issued in one file month to a revisions landing table.

    The month lands in as few files as its size allows, and each file holds whole
    pickup days: a stream that merges file by file rewrites each day once a month,
    not once for every task that read the source.
    """
    observed = Observation("revisions_written")
    rows = revisions.where(F.col("data_file_month") == month).observe(observed, F.count(F.lit(1)).alias("rows"))
    dealt = rows.withColumn("pickup_day", F.to_date("pickup_datetime")).hint("rebalance", "pickup_day").drop("pickup_day")
    dealt.write.mode("append").partitionBy("data_file_month").parquet(target_path)
    return rows_observed(observed)


# Reference SQL (DuckDB): the rows one ingest of March 2022 appends.
INGEST_MONTH_SQL = """
SELECT * EXCLUDE (data_file_year, data_file_month), CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date
FROM raw_trips WHERE data_file_year = 2022 AND data_file_month = 3
"""

# Reference SQL (DuckDB): March 2022 ingested twice, raw and staged rows per pickup day.
INGEST_MONTH_RERUN_SQL = """
SELECT d AS pickup_date, 2 * count(*) AS raw_rows,
       count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount))
         FILTER (WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_distance > 0
                   AND total_amount > 0 AND passenger_count > 0) AS staged_rows
FROM (SELECT *, CAST(timezone('UTC', pickup_datetime) AS DATE) AS d FROM raw_trips
      WHERE data_file_year = 2022 AND data_file_month = 3)
GROUP BY d
"""

# Reference SQL (DuckDB): months 2 and 4 appended, month 3 replaced twice.
INGEST_MONTH_REPLACE_SQL = """
SELECT data_file_month, CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, count(*) AS rows
FROM raw_trips WHERE data_file_year = 2022 AND data_file_month IN (2, 3, 4)
GROUP BY 1, 2
"""
