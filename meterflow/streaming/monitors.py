"""Running quality counts and freshness per source file month over the raw stream.

Both are streaming aggregations with their state in the checkpoint; the
complete result is rewritten to a small table after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.classify import PAYMENT_CODES
from meterflow.operators.quality import freshness_status
from meterflow.operators.staging import passes_staging
from meterflow.streaming.sources import raw_table_stream, run_available


def quality_counts(raw: DataFrame) -> DataFrame:
    """Per file month: rows, null pickups and drop-offs, stray codes, negative money, rejects."""
    return raw.groupBy("data_file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pickup_datetime").isNull()).alias("null_pickup"),
        F.count_if(F.col("dropoff_datetime").isNull()).alias("null_dropoff"),
        F.count_if(F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(PAYMENT_CODES)).alias(
            "bad_payment"
        ),
        F.count_if((F.col("fare_amount") < 0) | (F.col("total_amount") < 0)).alias("negative_amount"),
        F.count_if(~passes_staging()).alias("rejected"),
    )


def _overwrite(path: str):
    def write(batch: DataFrame, _id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    return write


def stream_quality_counts(
    spark: SparkSession, raw_path: str, out_path: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    counts = quality_counts(raw_table_stream(spark, raw_path, files_per_batch))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(_overwrite(out_path)), checkpoint)


def stream_latest_pickup(
    spark: SparkSession, raw_path: str, out_path: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Latest non-null pickup per source file month, kept as a streaming aggregate."""
    latest = raw_table_stream(spark, raw_path, files_per_batch).groupBy("data_file_year", "data_file_month").agg(
        F.max("pickup_datetime").alias("max_pickup")
    )
    run_available(latest.writeStream.outputMode("complete").foreachBatch(_overwrite(out_path)), checkpoint)


def freshness_by_month(latest: DataFrame) -> DataFrame:
    """Freshness at the end of each file month over all months up to it.

    The window runs over the per-month rows of the streaming aggregate (one
    row per month), not over trips.
    """
    upto = Window.partitionBy("data_file_year").orderBy("data_file_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    month_start = F.make_date(F.col("data_file_year").cast("int"), F.col("data_file_month").cast("int"), F.lit(1))
    with_max = latest.select(
        "data_file_month",
        F.add_months(month_start, 1).cast("timestamp").alias("as_of"),
        F.max("max_pickup").over(upto).alias("max_loaded_at"),
    )
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), F.col("as_of"))
    return with_max.select(
        "data_file_month", "as_of", "max_loaded_at", age.alias("age_seconds"), freshness_status(age).alias("status")
    )


# Reference SQL (DuckDB): per file month quality counts over the whole raw table.
QUALITY_COUNTS_SQL = """
SELECT data_file_month, count(*) AS rows,
  count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup,
  count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_dropoff,
  count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN ('1','2','3','4','5','6')) AS bad_payment,
  count(*) FILTER (WHERE fare_amount < 0 OR total_amount < 0) AS negative_amount,
  count(*) FILTER (WHERE NOT (pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                   AND coalesce(trip_distance > 0, false) AND coalesce(total_amount > 0, false)
                   AND coalesce(passenger_count > 0, false))) AS rejected
FROM raw_trips GROUP BY 1
"""

# Reference SQL (DuckDB): freshness at the end of each file month.
FRESHNESS_BY_MONTH_SQL = """
SELECT data_file_month, as_of, max_loaded_at,
  datesub('second', timezone('UTC', max_loaded_at), timezone('UTC', as_of)) AS age_seconds,
  CASE WHEN max_loaded_at IS NULL THEN 'error'
       WHEN datesub('second', timezone('UTC', max_loaded_at), timezone('UTC', as_of)) <= 86400 THEN 'pass'
       WHEN datesub('second', timezone('UTC', max_loaded_at), timezone('UTC', as_of)) <= 172800 THEN 'warn'
       ELSE 'error' END AS status
FROM (
  SELECT data_file_month,
         CAST(make_date(CAST(data_file_year AS INTEGER), CAST(data_file_month AS INTEGER), 1) + INTERVAL 1 MONTH
              AS TIMESTAMPTZ) AS as_of,
         max(mp) OVER (PARTITION BY data_file_year ORDER BY data_file_month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_loaded_at
  FROM (SELECT data_file_year, data_file_month, max(pickup_datetime) AS mp FROM raw_trips GROUP BY 1, 2)
)
"""
