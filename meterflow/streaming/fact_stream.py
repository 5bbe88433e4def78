"""Keeping the trip fact, and per-zone hourly counts, current from a raw stream.

The stream watches the raw table, which keeps every raw row ever ingested.
Each micro-batch only tells which pickup days received new rows; those days
are rebuilt from all raw rows of the day (staging, de-duplication across all
history, enrichment, key) and their fact partitions replaced. The result
after all batches therefore equals a full build over all raw rows, late rows
included, and replaying a batch rewrites the same days with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans.fact import FACT_ROWS_SQL, FactTable, affected_days_load, only_days, run_stamp, touched_days
from meterflow.sources.tables import read_raw_table
from meterflow.streaming.sources import raw_table_stream, run_available

COUNT_SCHEMA = "pickup_location_id string, hour_start timestamp, trips bigint, total_amount decimal(38,9), pickup_date date"


def merge_batch_into_fact(spark: SparkSession, raw_path: str, fact: FactTable, batch: DataFrame) -> DataFrame:
    """Rebuild the fact days a batch touches from the raw table; returns those days.

    The days come from the batch's own raw files, which the rewrite of the
    fact never changes, so they can be evaluated again after it (inside
    each plan's broadcast of the day list) without being stored.
    """
    days = touched_days(batch)
    affected_days_load(fact, read_raw_table(spark, raw_path), days, run_stamp())
    return days


def stream_raw_to_fact(
    spark: SparkSession, raw_path: str, fact: FactTable, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Run the raw → fact stream over all files available now."""
    writer = raw_table_stream(spark, raw_path, files_per_batch).writeStream.foreachBatch(
        lambda batch, _id: merge_batch_into_fact(spark, raw_path, fact, batch)
    )
    run_available(writer, checkpoint)


def zone_hourly_counts(fact_rows: DataFrame) -> DataFrame:
    """Trips and money per pickup zone and UTC pickup hour, with the day for partitioning."""
    return fact_rows.groupBy(
        "pickup_location_id", F.date_trunc("hour", "pickup_at").alias("hour_start"), "pickup_date"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))


def stream_zone_hourly_counts(
    spark: SparkSession,
    raw_path: str,
    fact: FactTable,
    counts_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep per-zone hourly counts current: rebuild the touched fact days, recount only them."""

    def apply(batch: DataFrame, _id: int) -> None:
        days = merge_batch_into_fact(spark, raw_path, fact, batch)
        counts = zone_hourly_counts(only_days(fact.read(), days))
        writer = counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("pickup_date").parquet(counts_path)

    run_available(raw_table_stream(spark, raw_path, files_per_batch).writeStream.foreachBatch(apply), checkpoint)


def read_zone_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return (
        spark.read.schema(COUNT_SCHEMA)
        .parquet(counts_path)
        .select("pickup_location_id", "hour_start", "trips", "total_amount")
    )


# Reference SQL (DuckDB): per-zone hourly counts over the fact of all raw trips.
ZONE_HOURLY_COUNTS_SQL = f"""
SELECT pickup_location_id, date_trunc('hour', pickup_at) AS hour_start, count(*) AS trips,
       sum(total_amount) AS total_amount
FROM ({FACT_ROWS_SQL}) AS fact GROUP BY 1, 2
"""
