"""Streams give the batch result whatever the order and split of their input."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterflow.config import fresh_run_dir
from meterflow.operators.revisions import revision_fact_rows
from meterflow.plans.fact import FACT_ROWS_SQL, UPSERT_RESENDS_SQL, full_build
from meterflow.plans.warehouse import Warehouse
from meterflow.schemas import FACT_COLUMNS
from meterflow.sources.ingest import ingest_month, ingest_revisions_month
from meterflow.sources.tables import TripTables
from meterflow.streaming.fact_stream import stream_raw_to_fact
from tests.compare import assert_same

FIXED = [c for c in FACT_COLUMNS if c != "updated_at"]


def test_a_month_of_revisions_lands_with_each_pickup_day_in_one_file(spark, medium_dir):
    source = TripTables(medium_dir).revisions(spark).repartition(6)
    landing = f"{fresh_run_dir(spark, 'test-landing')}/revisions"
    written = ingest_revisions_month(spark, source, landing, 4)
    landed = spark.read.parquet(landing)
    assert written == landed.count() == source.where("data_file_month = 4").count()
    held = landed.select(F.to_date("pickup_datetime").alias("day"), F.input_file_name().alias("file")).distinct()
    assert held.groupBy("day").count().where("count > 1").isEmpty()


def test_raw_stream_with_late_months_first_equals_full_build(spark, small_dir, duck_small):
    tables = TripTables(small_dir)
    wh = Warehouse(spark, fresh_run_dir(spark, "test-stream-order"))
    for month in (8, 7, 1, 2, 3, 4, 5, 6):
        ingest_month(spark, tables.raw_trips_path, wh.raw_path, 2022, month)
        stream_raw_to_fact(spark, wh.raw_path, wh.fact, wh.stream_checkpoint("raw"), 3)
    assert_same(wh.fact.read(), duck_small, FACT_ROWS_SQL, FIXED)


def test_batch_upsert_is_idempotent(spark, small_dir, duck_small):
    tables = TripTables(small_dir)
    wh = Warehouse(spark, fresh_run_dir(spark, "test-upsert-twice"))
    full_build(wh.fact, tables.raw_trips(spark))
    from meterflow.plans.fact import upsert

    for _ in range(2):
        upsert(wh.fact, revision_fact_rows(tables.revisions(spark)))
    assert_same(wh.fact.read(), duck_small, UPSERT_RESENDS_SQL, FIXED)
