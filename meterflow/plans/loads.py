"""Load sequences over the raw table: month-by-month loads and their audits.

These jobs replay source months into a warehouse in a given order and
report what the fact gains, so the cost of the strict high-water mark (late
rows lost) can be measured and the day-scoped load checked against a full
build.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans.fact import LoadResult, incremental_load, reload_days, run_stamp
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.ingest import ingest_month
from meterflow.sources.parts import day_of
from meterflow.sources.tables import raw_table

SOURCE_YEAR = 2022


@dataclass(frozen=True)
class RunLog:
    run: int
    months: tuple[int, ...]
    load: LoadResult
    fact_rows: int
    staged_keys: int | None


def load_runs(
    spark: SparkSession,
    source_path: str,
    wh: Warehouse,
    runs: list[list[int]],
    year: int = SOURCE_YEAR,
    count_staged: bool = False,
) -> list[RunLog]:
    """For each run: ingest its source months, then load the fact incrementally.

    The strict mark only ever appends, so the fact size after a run is the
    sum of the rows added so far. With ``count_staged`` each run also counts
    the distinct trips staging sees in the raw table, to measure what the
    mark loses.
    """
    logs = []
    fact_rows = 0
    for number, months in enumerate(runs, start=1):
        for month in months:
            ingest_month(spark, source_path, wh.raw_path, year, month)
        load = incremental_load(wh.fact, wh.raw())
        fact_rows += load.rows_added
        staged = wh.staging().count() if count_staged else None
        logs.append(RunLog(number, tuple(months), load, fact_rows, staged))
    return logs


def run_summary(spark: SparkSession, logs: list[RunLog]) -> DataFrame:
    """One row per run: rows added, fact size, staged keys and keys lost to the mark."""
    rows = [(r.run, r.load.rows_added, r.fact_rows, r.staged_keys, r.staged_keys - r.fact_rows) for r in logs]
    return spark.createDataFrame(
        rows, "run int, rows_added bigint, fact_rows bigint, staged_keys bigint, lost bigint"
    )


def fact_with_load_run(spark: SparkSession, wh: Warehouse, logs: list[RunLog]) -> DataFrame:
    """The fact with ``loaded_in``: the run (its first month) that added each row.

    Every run stamps its rows with its own ``updated_at``, so the run log
    (one row per run) maps stamps back to runs.
    """
    stamps = spark.createDataFrame(
        [(r.load.updated_at, r.months[0]) for r in logs], "updated_at timestamp, loaded_in int"
    )
    return wh.fact.read().join(F.broadcast(stamps), "updated_at", "left")


def load_affected_days(
    spark: SparkSession, source_path: str, wh: Warehouse, months: list[int], year: int = SOURCE_YEAR
) -> None:
    """For each month: ingest it, then rebuild the fact days whose raw partitions it changed."""
    for month in months:
        ingest_month(spark, source_path, wh.raw_path, year, month)
        days = [dt.date.fromisoformat(day) for day in map(day_of, raw_table(spark, wh.raw_path).last_changed()) if day]
        if days:
            reload_days(wh.fact, wh.raw(), days, run_stamp())


def missing_days(loaded: DataFrame, expected: DataFrame) -> DataFrame:
    """Days where ``loaded`` holds fewer trips than ``expected``."""
    exp = expected.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("expected"))
    got = loaded.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("loaded"))
    joined = exp.join(got, "pickup_date", "left").fillna(0, ["loaded"])
    return joined.select(
        "pickup_date", "expected", "loaded", (F.col("expected") - F.col("loaded")).alias("missing")
    ).where(F.col("missing") > 0)
