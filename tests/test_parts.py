"""Tables change by whole finished writes: a stop anywhere loses and repeats nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.config import fresh_run_dir
from meterflow.operators.revisions import revision_fact_rows
from meterflow.plans.fact import FactTable, build_fact, full_build, upsert
from meterflow.sources.compaction import compact, compaction_report, data_files
from meterflow.sources.ingest import ingest_month, replace_month
from meterflow.sources.parts import PartTable
from meterflow.sources.tables import TripTables, raw_table, read_source
from tests.compare import normalized, spark_rows

SCHEMA = "n int, pickup_date date"
DAYS = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), None]


def table_of(spark) -> PartTable:
    return PartTable(spark, fresh_run_dir(spark, "parts"), SCHEMA)


def rows(spark, *numbers: tuple[int, int]):
    return spark.createDataFrame([(n, DAYS[day]) for n, day in numbers], SCHEMA)


def held(table: PartTable, number: int | None = None) -> list[tuple]:
    return sorted((r["n"], DAYS.index(r["pickup_date"])) for r in table.read(number).collect())


class Stopped(RuntimeError):
    """Stands for a job that ends before its last step."""


def stop(*_):
    raise Stopped


def test_writes_add_replace_and_restore(spark):
    table = table_of(spark)
    assert held(table) == [] and table.last_changed() == []
    table.append(rows(spark, (1, 0), (2, 1), (3, 2)))
    table.append(rows(spark, (1, 0), (4, 2)))
    assert held(table) == [(1, 0), (1, 0), (2, 1), (3, 2), (4, 2)]
    table.replace(rows(spark, (5, 0)), also=["pickup_date=2022-01-02"])
    assert held(table) == [(3, 2), (4, 2), (5, 0)]
    assert table.last_changed() == ["pickup_date=2022-01-01", "pickup_date=2022-01-02"]
    assert held(table, 0) == [(1, 0), (2, 1), (3, 2)]
    table.restore(0)
    assert held(table) == held(table, 0) and table.numbers() == [0, 1, 2, 3]
    with pytest.raises(ValueError):
        table.read(9)


def test_a_write_that_stops_before_its_note_changes_nothing(spark, monkeypatch):
    table = table_of(spark)
    table.append(rows(spark, (1, 0), (2, 1)))
    with monkeypatch.context() as patched:
        patched.setattr(PartTable, "_note", stop)
        for write in (table.append, table.replace, table.replace_all):
            with pytest.raises(Stopped):
                write(rows(spark, (9, 0)))
    assert held(table) == [(1, 0), (2, 1)]
    table.replace(rows(spark, (9, 0)))
    assert held(table) == [(2, 1), (9, 0)]


def test_an_upsert_that_stops_and_starts_again_ends_with_the_full_fact(spark, small_dir, monkeypatch):
    tables, fact = TripTables(small_dir), FactTable(spark, fresh_run_dir(spark, "parts-upsert"))
    full_build(fact, tables.raw_trips(spark))
    changes = revision_fact_rows(tables.revisions(spark), F.lit(dt.datetime(2030, 1, 1)))
    before = normalized(spark_rows(fact.read()))
    with monkeypatch.context() as patched:
        patched.setattr(PartTable, "_note", stop)
        with pytest.raises(Stopped):
            upsert(fact, changes)
    assert normalized(spark_rows(fact.read())) == before
    upsert(fact, changes)
    merged = fact.read()
    assert merged.count() == merged.select("trip_key").distinct().count() >= len(before)
    assert merged.where(F.col("updated_at") == F.lit(dt.datetime(2030, 1, 1))).count() == changes.count()
    assert normalized(spark_rows(fact.read(0))) == before


def test_a_replaced_month_loses_days_that_the_source_lost(spark, small_dir):
    folder = fresh_run_dir(spark, "parts-month")
    source = read_source(spark, TripTables(small_dir).raw_trips_path)
    source.write.parquet(f"{folder}/first")
    source.where("data_file_month <> 3 OR day(pickup_datetime) > 20").write.parquet(f"{folder}/second")
    for month in (2, 3, 4):
        ingest_month(spark, f"{folder}/first", f"{folder}/raw", 2022, month)
    for _ in range(2):
        written = replace_month(spark, f"{folder}/second", f"{folder}/raw", 2022, 3)
    second = read_source(spark, f"{folder}/second")
    columns = second.columns
    expected = second.where("data_file_month BETWEEN 2 AND 4").select(columns)
    assert written == second.where("data_file_month = 3").count()
    stored = raw_table(spark, f"{folder}/raw").read().select(columns)
    assert normalized(spark_rows(stored)) == normalized(spark_rows(expected))


def test_compaction_keeps_rows_and_runs_once(spark, monkeypatch):
    table = table_of(spark)
    for n in range(3):
        table.append(rows(spark, (n, 0), (1, 2)))
    table.append(rows(spark, (7, 1)))
    before = held(table)
    with monkeypatch.context() as patched:
        patched.setattr(PartTable, "_note", stop)
        with pytest.raises(Stopped):
            compact(table)
    assert held(table) == before
    report = {r["pickup_date"]: tuple(r)[1:] for r in compaction_report(table).collect()}
    assert report == {DAYS[0]: (3, 3, 3, 1), DAYS[1]: (1, 1, 1, 1), DAYS[2]: (3, 3, 3, 1)}
    assert held(table) == before
    numbers = table.numbers()
    assert compact(table) == [] and table.numbers() == numbers
    table.append(rows(spark, (8, 0)))
    assert compact(table) == ["pickup_date=2022-01-01"]


def test_compaction_leaves_large_days_in_several_files(spark):
    # Else Spark would write these tiny files in one task.
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        check_large_days(spark)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def check_large_days(spark):
    table = table_of(spark)
    for start in (0, 5000):
        table.append(rows(spark, *((n, 0) for n in range(start, start + 5000))))
    for start in range(3):
        table.append(rows(spark, (start, 1)))
    size = data_files(table)["pickup_date=2022-01-01"][1]
    table.append(rows(spark, (1, 0)))
    compact(table, size // 2 + 1000)
    files = data_files(table)
    assert files["pickup_date=2022-01-01"][0] == 2 and files["pickup_date=2022-01-02"][0] == 1
    assert len(held(table)) == 10_004


def test_fact_reads_prune_days_over_several_versions(spark, small_dir):
    fact = FactTable(spark, fresh_run_dir(spark, "parts-prune"))
    trips = build_fact(TripTables(small_dir).raw_trips(spark))
    fact.replace_all(trips)
    fact.overwrite_days(trips.where("pickup_date = DATE'2022-03-15'"))
    plan = fact.read().where("pickup_date = DATE'2022-03-15'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert fact.count() == trips.count()
