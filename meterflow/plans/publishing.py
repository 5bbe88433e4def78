"""Publishing the fact day by day: readers only ever see days that passed the data tests."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.classify import DAY_TYPES, PAYMENT_METHODS, TIME_OF_DAY_BANDS
from meterflow.plans.fact import FactTable

NOT_NULL = ["trip_key", "pickup_date", "time_of_day", "day_type", "total_amount"]
ACCEPTED = {
    "time_of_day": [band for band, _, _ in TIME_OF_DAY_BANDS],
    "day_type": DAY_TYPES,
    "payment_method": PAYMENT_METHODS,
}


def day_failures(fact: DataFrame) -> DataFrame:
    """(pickup_date, trips, failures, failed_tests): the fact's data tests applied to each day alone.

    The day is a grouping column of every aggregate, so a day is never brought
    together: nulls and negative fares are counted where rows are read, and
    repeated keys and stray values after a map-side combine.
    """
    tests = {f"{c} not_null": F.count_if(F.col(c).isNull()) for c in NOT_NULL}
    tests["assert_no_negative_fares"] = F.count_if((F.col("fare_amount") < 0) | (F.col("total_amount") < 0))
    counted = fact.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), *[test.alias(name) for name, test in tests.items()]
    )
    counted = counted.select(
        "pickup_date", "trips", F.explode(F.array(*[F.struct(F.lit(n).alias("test"), F.col(n).alias("failures")) for n in tests])).alias("t")
    ).select("pickup_date", "trips", "t.test", "t.failures")
    keys = fact.where("trip_key IS NOT NULL").groupBy("pickup_date", "trip_key").agg(F.count(F.lit(1)).alias("n"))
    found = [keys.where("n > 1").select("pickup_date", F.lit("trip_key unique").alias("test"), F.col("trip_key").alias("value"))]
    for column, values in ACCEPTED.items():
        stray = fact.where(~F.col(column).isin(values)).select("pickup_date", F.col(column).alias("value")).distinct()
        found.append(stray.select("pickup_date", F.lit(f"{column} accepted_values").alias("test"), "value"))
    found = reduce(DataFrame.unionByName, found).groupBy("pickup_date", "test").agg(F.count(F.lit(1)).alias("failures"))
    every = counted.unionByName(found, allowMissingColumns=True)
    return every.groupBy("pickup_date").agg(
        F.max("trips").alias("trips"),
        F.sum("failures").alias("failures"),
        F.sort_array(F.collect_list(F.when(F.col("failures") > 0, F.col("test")))).alias("failed_tests"),
    )


LOG_SCHEMA = (
    "load int, pickup_date date, trips bigint, failures bigint, failed_tests array<string>, published boolean"
)


def publish_days(built: FactTable, published: FactTable, days: list[dt.date], log_path: str, load: int) -> None:
    """Test the given days of ``built`` and publish those without failures, all in one step.

    Days that fail stay as they were last published. Every tested day is added to
    the log with the number of the load and the names of its failed tests.
    """
    spark = built.spark
    chosen = built.read().where(F.col("pickup_date").isin(days))
    tested = [(load, *row, row["failures"] == 0) for row in day_failures(chosen).collect()]  # one row per day
    passed = [day for _, day, _, _, _, passes in tested if passes]
    if passed:
        published.copy_days(built.read().where(F.col("pickup_date").isin(passed)))
    spark.createDataFrame(tested, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
