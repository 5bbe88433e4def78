"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.config import fresh_run_dir
from meterflow.operators.dims import dim_pickup_zones
from meterflow.operators.joins import attach_zone
from meterflow.operators.staging import staged_by_time, staged_trips
from meterflow.plans.fact import FactTable, build_fact, build_in_place, build_laid_out, full_build, merged_days, only_days, reload_days, touched_days
from meterflow.plans.warehouse import Warehouse
from meterflow.schemas import FACT_COLUMNS
from meterflow.sources.ingest import ingest_month
from meterflow.sources.tables import TripTables


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df: DataFrame) -> str:
    """The text of ``df.explain("formatted")``."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_staging_filters_reach_the_scan(spark, small_dir):
    text = formatted(staged_trips(TripTables(small_dir).raw_trips(spark)))
    assert "GreaterThan(trip_distance,0E-9)" in text
    assert "GreaterThan(passenger_count,0)" in text
    assert "rate_code" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_incremental_mark_prunes_raw_partitions(spark, small_dir):
    tables = TripTables(small_dir)
    wh = Warehouse(spark, fresh_run_dir(spark, "plan-incremental"))
    ingest_month(spark, tables.raw_trips_path, wh.raw_path, 2022, 1)
    rows = build_fact(wh.raw().where(F.col("pickup_date") > F.lit(dt.date(2022, 1, 20))))
    text = formatted(rows)
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    assert "(pickup_date#" in text and "> 2022-01-20)" in text


def test_touched_days_prune_by_dynamic_partition_pruning(spark, small_dir):
    tables = TripTables(small_dir)
    wh = Warehouse(spark, fresh_run_dir(spark, "plan-days"))
    for month in (1, 2):
        ingest_month(spark, tables.raw_trips_path, wh.raw_path, 2022, month)
    batch = wh.raw().where(F.col("data_file_month") == 2)
    text = formatted(only_days(wh.raw(), touched_days(batch)))
    assert "dynamicpruningexpression" in text
    assert "SortMergeJoin" not in text


def test_day_reload_scans_and_rewrites_only_the_named_days(spark, small_dir):
    tables = TripTables(small_dir)
    wh = Warehouse(spark, fresh_run_dir(spark, "plan-reload"))
    for month in (2, 3):
        ingest_month(spark, tables.raw_trips_path, wh.raw_path, 2022, month)
    day = dt.date(2022, 3, 15)
    text = formatted(build_fact(wh.raw().where(F.col("pickup_date").isin(day))))
    assert "PartitionFilters: [isnotnull(pickup_date" in text and "2022-03-15" in text
    first = dt.datetime(2030, 1, 1)
    full_build(wh.fact, wh.raw(), first)
    before = {r["pickup_date"]: r["n"] for r in wh.fact.read().groupBy("pickup_date").agg(F.count("*").alias("n")).collect()}
    reload_days(wh.fact, wh.raw(), [day], dt.datetime(2030, 1, 2))
    after = wh.fact.read().groupBy("pickup_date").agg(
        F.count("*").alias("n"), F.max("updated_at").alias("newest"), F.min("updated_at").alias("oldest")
    ).collect()
    assert {r["pickup_date"]: r["n"] for r in after} == before
    for r in after:
        expected = dt.datetime(2030, 1, 2) if r["pickup_date"] == day else first
        assert r["newest"] == r["oldest"] == expected


def test_clustered_read_prunes_days_and_pushes_cluster_columns(spark, small_dir):
    tables = TripTables(small_dir)
    wh = Warehouse(spark, fresh_run_dir(spark, "plan-clustered"))
    full_build(wh.fact, tables.raw_trips(spark))
    rows = wh.fact.read().where(
        F.col("pickup_date").between(F.lit(dt.date(2022, 1, 3)), F.lit(dt.date(2022, 1, 9)))
        & (F.col("time_of_day") == "midday")
        & (F.col("payment_method") == "cash")
    )
    text = formatted(rows)
    assert "(pickup_date#" in text and ">= 2022-01-03)" in text
    assert "EqualTo(time_of_day,midday)" in text and "EqualTo(payment_method,cash)" in text


def test_zone_join_is_broadcast_without_a_hint(spark, small_dir):
    tables = TripTables(small_dir)
    joined = attach_zone(build_fact(tables.raw_trips(spark)), dim_pickup_zones(tables.zones(spark)), "pickup")
    joined.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in plan_text(joined)


def test_duplicate_report_combines_copies_before_the_shuffle(spark, small_dir):
    from meterflow.operators.audits import duplicate_trip_report

    text = formatted(duplicate_trip_report(TripTables(small_dir).raw_trips(spark)))
    assert "HashAggregate" in _map_side(text)
    assert "RepartitionByExpression" not in text and "REPARTITION_BY_COL" not in text


def _map_side(text: str) -> str:
    """The operator tree of a formatted plan below its first exchange: the map side."""
    tree = text.split("\n\n")[0]
    return tree.split("Exchange")[1]


def test_staging_cuts_each_key_to_one_row_before_the_shuffle(spark, small_dir):
    text = formatted(staged_trips(TripTables(small_dir).raw_trips(spark)))
    assert "WindowGroupLimit" in _map_side(text)
    assert "row_number(), 1, Partial" in text


def test_shuffles_start_in_many_pieces_on_a_small_cluster(spark, small_dir):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < 100
    text = plan_text(staged_trips(TripTables(small_dir).raw_trips(spark)))
    assert int(re.search(r"Exchange hashpartitioning\(.*?, (\d+)\)", text).group(1)) >= 200


def test_copy_count_is_combined_before_the_shuffle(spark, small_dir):
    from meterflow.operators.staging import dedup_raw_by_key

    text = formatted(dedup_raw_by_key(TripTables(small_dir).raw_trips(spark)))
    assert "partial_count(1)" in text and "partial_min(" in text
    assert "Aggregate" in _map_side(text)
    assert "Window" not in text


def test_only_recorded_columns_travel_when_the_fact_is_built(spark, small_dir):
    staged = staged_trips(TripTables(small_dir).raw_trips(spark))
    plan = build_laid_out(staged, F.current_timestamp())._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("RebalancePartitions") :]
    assert "md5" in plan and "md5" not in below
    window = plan[plan.index("Window [") :]
    assert "pickup_hour" in plan and "pickup_hour" not in window
    assert plan.index("Sort [") < plan.index("RebalancePartitions")


def test_trips_are_shuffled_once_when_the_fact_is_built(spark, small_dir):
    raw = TripTables(small_dir).raw_trips(spark)
    text = plan_text(build_in_place(staged_by_time(raw), F.current_timestamp()))
    assert text.count("Exchange ") == 1 and "Exchange rangepartitioning(pickup_at" in text


def test_crowded_pickup_times_are_cut_before_they_are_shuffled(spark, small_dir):
    raw = TripTables(small_dir).raw_trips(spark)
    crowded, dealt = staged_by_time(raw, crowd=1), staged_by_time(raw)
    text = plan_text(crowded)
    assert "WindowGroupLimit" in text[text.rindex("Exchange ") :]
    assert crowded.exceptAll(dealt).isEmpty() and dealt.exceptAll(crowded).isEmpty()


def test_building_days_stores_the_same_rows_in_cluster_order(spark, small_dir):
    raw = TripTables(small_dir).raw_trips(spark)
    fact = FactTable(spark, fresh_run_dir(spark, "test-layout"))
    full_build(fact, raw)
    columns = [c for c in FACT_COLUMNS if c != "updated_at"]
    stored, built = fact.read().select(columns), build_fact(raw).select(columns)
    assert stored.exceptAll(built).isEmpty() and built.exceptAll(stored).isEmpty()
    copy = FactTable(spark, fresh_run_dir(spark, "test-copy"))
    day = fact.read().where("pickup_date = DATE'2022-03-15'")
    copy.copy_days(day)
    assert copy.read().exceptAll(day).isEmpty() and copy.count() == day.count()
    for table in (fact, copy):
        rows = table.read().where("pickup_date = DATE'2022-03-15'").select("time_of_day", "payment_method").collect()
        assert rows == sorted(rows)


def test_stored_days_are_shuffled_once_when_changes_are_merged(spark, small_dir):
    fact = FactTable(spark, fresh_run_dir(spark, "plan-merge"))
    full_build(fact, TripTables(small_dir).raw_trips(spark))
    changes = fact.read().where("pickup_date = DATE'2022-03-15'").limit(5)
    text = plan_text(merged_days(fact.read(), changes))
    assert text.count("Exchange rangepartitioning(pickup_at") == 1
    assert "SortMergeJoin" not in text and "Exchange hashpartitioning(trip_key" not in text
