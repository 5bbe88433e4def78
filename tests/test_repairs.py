"""Loads that meet empty months, new months, stopped writes and drivers in other time zones."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from meterflow import daily, jobs
from meterflow.config import fresh_run_dir
from meterflow.operators import quality
from meterflow.plans import fact as facts
from meterflow.plans.flow import DataTestsFailed
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.ingest import ingest_month
from meterflow.sources.tables import TripTables


def test_month_without_rows_writes_nothing(spark, small_dir):
    folder = fresh_run_dir(spark, "test")
    _, written = ingest_month(spark, TripTables(small_dir).raw_trips_path, folder, 2022, 12)
    assert written == 0
    _, written = ingest_month(spark, TripTables(small_dir).raw_trips_path, folder, 2022, 3)
    assert written == spark.read.parquet(folder).count() > 0


def test_a_further_source_month_reaches_the_models(spark, small_dir):
    """The ninth month is made up: month 8 again, a year later."""
    folder, tables = fresh_run_dir(spark, "test"), TripTables(small_dir)
    raw = tables.raw_trips(spark)
    later = raw.filter("data_file_month = 3").withColumns(
        {c: F.col(c) + F.expr("INTERVAL 1 YEAR") for c in ("pickup_datetime", "dropoff_datetime")}
        | {"data_file_month": F.lit(9).cast("long")}
    )
    raw.unionByName(later).write.parquet(f"{folder}/raw_trips.parquet")
    tables.zones(spark).write.parquet(f"{folder}/taxi_zones.parquet")
    sizes = {r["model"]: r["rows"] for r in jobs.model_row_counts(spark, folder).collect()}
    built = jobs.fct_trips_full_build(spark, folder).count()
    assert sizes["fct_trips"] == built > jobs.fct_trips_full_build(spark, small_dir).count()


def test_second_attempt_completes_a_half_written_load(spark, small_dir):
    raw = TripTables(small_dir).raw_trips(spark).withColumn("pickup_date", F.to_date("pickup_datetime"))
    table = facts.FactTable(spark, fresh_run_dir(spark, "test"))
    mark = dt.date(2022, 3, 1)
    facts.full_build(table, raw.filter(F.col("pickup_date") <= F.lit(mark)))
    # As after a stopped write: only some later days are there.
    table.add_days(facts.build_fact(raw.filter("pickup_date = '2022-04-07'")))
    facts.load_after(table, raw, mark)
    assert table.count() == facts.build_fact(raw).count()


def test_times_are_utc_wherever_the_driver_runs(spark, small_dir, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        report = quality.freshness(TripTables(small_dir).raw_trips(spark), "pickup_datetime", dt.datetime(2022, 7, 1))
        assert report.select(F.col("as_of").cast("string")).first()[0] == "2022-07-01 00:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_daily_program_fails_when_a_data_test_fails(spark, small_dir):
    tables, folder = TripTables(small_dir), fresh_run_dir(spark, "test")
    with pytest.raises(DataTestsFailed):
        daily.main([folder, tables.raw_trips_path, tables.zones_path, "--date", "2022-03-01", "--pause", "0"])
    assert Warehouse(spark, folder).fact.count() > 0
