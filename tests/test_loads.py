"""Incremental loads, the backfill and single-model builds against a plain replay of the monthly files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow import jobs
from meterflow.plans.fact import FACT_ROWS_SQL
from meterflow.schemas import SOURCE_SCHEMA
from tests.compare import assert_same

PASSING_TRIPS = """
SELECT DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount) AS trip,
       CAST(timezone('UTC', pickup_datetime) AS DATE) AS day, data_file_month AS month
FROM raw_trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND trip_distance > 0 AND total_amount > 0 AND passenger_count > 0
"""


def strict_loads(duck, runs: list[list[int]]) -> list[tuple[dict, int]]:
    """Per run of months: the trips loaded, with their days, and the trips that the raw table then holds."""
    rows, held, mark, loads = duck.sql(PASSING_TRIPS).fetchall(), {}, dt.date.min, []
    for months in runs:
        held |= {str(trip): day for trip, day, month in rows if month in months}
        added = {trip: day for trip, day in held.items() if day > mark}
        mark = max([mark, *added.values()])
        loads.append((added, len(held)))
    return loads


def test_incremental_loads_add_only_days_after_the_mark(spark, small_dir, duck_small):
    expected = {m: len(added) for m, (added, _) in enumerate(strict_loads(duck_small, [[m] for m in range(1, 9)]), 1) if added}
    found = jobs.fct_trips_incremental(spark, small_dir).groupBy("loaded_in").count()
    assert {r[0]: r[1] for r in found.collect()} == expected


def test_missing_days_are_those_that_the_mark_lost(spark, small_dir, duck_small):
    loaded, every = {}, {}
    for added, _ in strict_loads(duck_small, [[m] for m in range(1, 9)]):
        loaded |= added
    for added, _ in strict_loads(duck_small, [list(range(1, 9))]):
        every |= added
    counts = {day: list(every.values()).count(day) for day in set(every.values())}
    lost = {day: n - list(loaded.values()).count(day) for day, n in counts.items()}
    found = jobs.fct_missing_days(spark, small_dir).collect()
    assert {r["pickup_date"]: r["missing"] for r in found} == {day: n for day, n in lost.items() if n}


def test_months_loaded_late_are_lost(spark, small_dir, duck_small):
    total, expected = 0, []
    for run, (added, held) in enumerate(strict_loads(duck_small, [[4, 5, 6], [1, 2, 3]]), 1):
        total += len(added)
        expected.append((run, len(added), total, held, held - total))
    rows = jobs.fct_trips_incremental_late(spark, small_dir).orderBy("run").collect()
    assert [tuple(r) for r in rows] == expected and expected[1][4] > 0


def test_backfill_builds_each_run_on_the_last(spark, small_dir, duck_small):
    months = [1, 2, 3, 4, 5, 6, 1, 2]
    sizes = dict(duck_small.sql("SELECT data_file_month, count(*) FROM raw_trips GROUP BY 1").fetchall())
    total, expected = 0, []
    for month, (added, _) in zip(months, strict_loads(duck_small, [[m] for m in months])):
        total += len(added)
        expected.append((month, sizes[month], total))
    rows = jobs.monthly_backfill(spark, small_dir).orderBy("run_date").collect()
    assert [(r["source_month"], r["rows_ingested"], r["fact_rows"]) for r in rows] == expected
    assert all(r["failed_tests"] > 0 for r in rows)  # the tables hold stray payment codes


def test_one_model_is_built_alone(spark, small_dir):
    rows = {r["model"]: r for r in jobs.build_selected_model(spark, small_dir, "dim_time_of_day").collect()}
    assert [m for m, r in rows.items() if r["rebuilt"]] == ["dim_time_of_day"]
    assert rows["dim_time_of_day"]["rows"] == 5 and rows["fct_trips"]["rows"] > 0
    with pytest.raises(ValueError):
        jobs.build_selected_model(spark, small_dir, "trips")


def test_callers_sql_runs_over_the_tables(spark, small_dir, duck_small):
    sql = "SELECT borough, count(*) AS n FROM taxi_zones GROUP BY borough"
    assert_same(jobs.adhoc_sql(spark, small_dir, sql), duck_small, sql)
    assert jobs.adhoc_sql(spark, small_dir).agg(F.sum("trips")).first()[0] == duck_small.sql("FROM raw_trips").count("*").fetchall()[0][0]


def test_negative_fares_are_listed(spark, small_dir, duck_small):
    sql = f"SELECT trip_key, fare_amount, total_amount FROM ({FACT_ROWS_SQL}) WHERE fare_amount < 0 OR total_amount < 0"
    assert_same(jobs.assert_no_negative_fares(spark, small_dir), duck_small, sql)


def test_source_scan_has_the_declared_columns(spark, small_dir, duck_small):
    rows = jobs.scan_source_columns(spark, small_dir)
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in SOURCE_SCHEMA]
    assert_same(rows, duck_small, "SELECT * FROM raw_trips")
