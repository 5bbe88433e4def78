"""Runnable jobs of the pipeline, one per report or load, each ``(spark, data_dir, ...)``.

``data_dir`` is a folder holding the input tables as Parquet
(``raw_trips.parquet``, ``trip_revisions.parquet``, ``taxi_zones.parquet``).
Jobs that write tables build a fresh warehouse below the cluster's shared
checkpoint folder and return the stored result; the other jobs return lazy
DataFrames that Spark plans as one query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import fresh_run_dir, configure_session
from meterflow.operators import analytics, approx, audits, drift, fleet, forecast, quality, revisions, zone_map
from meterflow.operators.dims import borough_regions, dim_pickup_zones, dim_time_of_day
from meterflow.operators.enrich import enrich
from meterflow.operators.history import HISTORY_COLUMNS, HISTORY_SCHEMA, trip_versions
from meterflow.operators.joins import attach_time_of_day, attach_zone
from meterflow.operators.staging import dedup_raw_by_key, staged_trips
from meterflow.functions.keys import surrogate_key as key_of
from meterflow.plans import flow, loads
from meterflow.plans.catalog import store_catalog
from meterflow.plans.comparison import planned_changes
from meterflow.plans.fact import build_fact, days_reloaded, full_build, reload_days, run_stamp, upsert
from meterflow.plans.warehouse import Warehouse
from meterflow.schemas import FACT_COLUMNS, NATURAL_KEY, SOURCE_SCHEMA, TRIP_COLUMNS
from meterflow.sources import ingest as ingest_jobs
from meterflow.sources.compaction import compaction_report
from meterflow.sources.parts import PartTable
from meterflow.sources.tables import TripTables, raw_table
from meterflow.streaming import fact_stream, monitors
from meterflow.streaming import revisions as revision_stream

YEAR = 2022
ALL_FILE_MONTHS = list(range(1, 9))


def _setup(spark: SparkSession, data_dir: str) -> TripTables:
    configure_session(spark)
    return TripTables(data_dir.rstrip("/"))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_run_dir(spark, label))


def _fact(spark: SparkSession, tables: TripTables) -> DataFrame:
    return build_fact(tables.raw_trips(spark))


def _zones_dim(spark: SparkSession, tables: TripTables) -> DataFrame:
    return dim_pickup_zones(tables.zones(spark))


# -- scan, ingest --------------------------------------------------------------


def scan_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw source read with its declared schema: 18 trip and 2 file columns."""
    tables = _setup(spark, data_dir)
    return tables.raw_trips(spark).select(*[f.name for f in SOURCE_SCHEMA.fields])


def ingest_month(spark: SparkSession, data_dir: str, month: int = 3, year: int = YEAR) -> DataFrame:
    """Append one source month to a day-partitioned raw table; returns the rows appended."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "ingest")
    rows, _ = ingest_jobs.ingest_month(spark, tables.raw_trips_path, wh.raw_path, year, month)
    return rows


def ingest_month_rerun(spark: SparkSession, data_dir: str, month: int = 3) -> DataFrame:
    """Ingest a month twice (a retried run) and compare raw and staged rows per day."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "rerun")
    for _ in range(2):
        ingest_jobs.ingest_month(spark, tables.raw_trips_path, wh.raw_path, YEAR, month)
    raw_rows = wh.raw().groupBy("pickup_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    staged = wh.staging().groupBy("pickup_date").agg(F.count(F.lit(1)).alias("staged_rows"))
    joined = raw_rows.join(staged, raw_rows["pickup_date"].eqNullSafe(staged["pickup_date"]), "left")
    return joined.select(
        raw_rows["pickup_date"], "raw_rows", F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows")
    )


def ingest_month_replace(spark: SparkSession, data_dir: str, month: int = 3) -> DataFrame:
    """Load the neighbouring months, then replace month ``month`` twice; rows per file month and day."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "replace")
    for other in (month - 1, month + 1):
        if 1 <= other <= 12:
            ingest_jobs.ingest_month(spark, tables.raw_trips_path, wh.raw_path, YEAR, other)
    for _ in range(2):
        ingest_jobs.replace_month(spark, tables.raw_trips_path, wh.raw_path, YEAR, month)
    return wh.raw().groupBy("data_file_month", "pickup_date").agg(F.count(F.lit(1)).alias("rows"))


def flow_month_ingest(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2022, 9, 15)) -> DataFrame:
    """Ingest the source month the daily flow picks for ``run_date``."""
    return ingest_month(spark, data_dir, month=ingest_jobs.cycled_source_month(run_date), year=YEAR)


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source month after month, then merge the small files this leaves; rows and files per day."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "compact")
    for year, month in ingest_jobs.source_months(tables.raw_trips(spark)):
        ingest_jobs.ingest_month(spark, tables.raw_trips_path, wh.raw_path, year, month)
    return compaction_report(raw_table(spark, wh.raw_path))


# -- staging and enrichment ------------------------------------------------------


def staging_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return staged_trips(tables.raw_trips(spark))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows staging drops to a quarantine table and return it."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "quarantine")
    rejects = audits.staging_rejects(tables.raw_trips(spark))
    rejects.write.mode("overwrite").partitionBy("reason").parquet(wh.quarantine_path)
    stored = spark.read.schema(rejects.schema).parquet(wh.quarantine_path)  # a clean source leaves no file to infer it from
    return stored.select(*TRIP_COLUMNS, "data_file_month", "reason")


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return enrich(staged_trips(tables.raw_trips(spark)))


def dedup_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return dedup_raw_by_key(tables.raw_trips(spark)).select(*TRIP_COLUMNS, "copies")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    staged = staged_trips(tables.raw_trips(spark))
    return staged.select(*NATURAL_KEY, key_of(staged, NATURAL_KEY).alias("trip_key"))


# -- the fact ----------------------------------------------------------------------


def fct_trips_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact from all raw trips into an empty warehouse and return it."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "full-build")
    full_build(wh.fact, tables.raw_trips(spark))
    return wh.fact.read()


def fct_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load file months 1..8 one by one with the strict high-water mark."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "incremental")
    logs = loads.load_runs(spark, tables.raw_trips_path, wh, [[m] for m in ALL_FILE_MONTHS])
    return loads.fact_with_load_run(spark, wh, logs).select(*FACT_COLUMNS, "loaded_in")


def fct_trips_incremental_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load months 4-6, then 1-3, and count the trips the strict mark loses."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "late")
    logs = loads.load_runs(spark, tables.raw_trips_path, wh, [[4, 5, 6], [1, 2, 3]], count_staged=True)
    return loads.run_summary(spark, logs)


def fct_trips_affected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load months 1..8, each rebuilding the pickup days it touches."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "affected")
    loads.load_affected_days(spark, tables.raw_trips_path, wh, ALL_FILE_MONTHS)
    return wh.fact.read()


def fct_trips_day_reload(
    spark: SparkSession, data_dir: str, days: tuple[dt.date, ...] = (dt.date(2022, 3, 15),)
) -> DataFrame:
    """Build the fact, then reload only ``days`` from the raw table.

    Returns one row per fact day with its trips and whether that day was
    rewritten by the reload; every other day keeps the first build's rows.
    """
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "day-reload")
    ingest_jobs.ingest_all(spark, tables.raw_trips_path, wh.raw_path)
    full_build(wh.fact, wh.raw())
    stamp = run_stamp()
    reload_days(wh.fact, wh.raw(), list(days), stamp)
    return days_reloaded(wh.fact.read(), stamp)


def fct_trips_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the fact incrementally, then rebuild it from scratch over all raw trips."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "refresh")
    loads.load_runs(spark, tables.raw_trips_path, wh, [[m] for m in ALL_FILE_MONTHS])
    full_build(wh.fact, tables.raw_trips(spark))
    return wh.fact.read()


def fct_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where the strictly incremental fact holds fewer trips than a full build."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "missing")
    loads.load_runs(spark, tables.raw_trips_path, wh, [[m] for m in ALL_FILE_MONTHS])
    return loads.missing_days(wh.fact.read(), _fact(spark, tables))


def fct_upsert_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest revision of each trip into a fully built fact."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "upsert")
    full_build(wh.fact, tables.raw_trips(spark))
    upsert(wh.fact, revisions.revision_fact_rows(tables.revisions(spark)))
    return wh.fact.read()


def fct_clustered_read(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2022, 3, 1),
    last_day: dt.date = dt.date(2022, 3, 31),
    time_of_day: str = "evening_rush",
    payment_method: str = "credit_card",
) -> DataFrame:
    """Read the stored fact for a day range, band and payment method (day partitions pruned)."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "clustered")
    full_build(wh.fact, tables.raw_trips(spark))
    return wh.fact.read().where(
        F.col("pickup_date").between(F.lit(first_day), F.lit(last_day))
        & (F.col("time_of_day") == time_of_day)
        & (F.col("payment_method") == payment_method)
    )


def max_watermark(spark: SparkSession, data_dir: str, month: int = 6) -> DataFrame:
    """High-water mark of a fact built from file months 1..``month``."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "watermark")
    raw = tables.raw_trips(spark).where(F.col("data_file_month").between(1, month))
    full_build(wh.fact, raw)
    return wh.fact.read().agg(F.max("pickup_date").alias("watermark"))


# -- dimensions and joins -----------------------------------------------------------


def dim_pickup_zones_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension (replaced on each run) and return it."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "zones")
    wh.build_dim_pickup_zones(tables.zones(spark))
    return wh.read_dim_pickup_zones()


def borough_region(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return borough_regions(tables.zones(spark))


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    joined = attach_zone(_fact(spark, tables), _zones_dim(spark, tables), "pickup")
    return joined.select(
        "trip_key", "pickup_location_id", "pickup_zone_name", "pickup_borough", "pickup_borough_region"
    )


def join_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    joined = attach_zone(_fact(spark, tables), _zones_dim(spark, tables), "dropoff")
    return joined.select(
        "trip_key", "dropoff_location_id", "dropoff_zone_name", "dropoff_borough", "dropoff_borough_region"
    )


def join_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    joined = attach_time_of_day(_fact(spark, tables), dim_time_of_day(spark))
    return joined.select("trip_key", "time_of_day", "sort_order", "description")


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return audits.unmatched_zone_ids(tables.raw_trips(spark), tables.zones(spark))


def zone_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return audits.zone_list_conflicts(tables.zones(spark))


# -- analyses of the fact -----------------------------------------------------------


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.hourly_trip_counts(_fact(spark, tables))


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.time_of_day_profile(_fact(spark, tables), dim_time_of_day(spark))


def payment_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.payment_mix_by_day(_fact(spark, tables))


def tip_pct_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.tip_pct_by_time_of_day(_fact(spark, tables))


def daily_revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.daily_revenue_by_vendor(_fact(spark, tables))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.outlier_summary(_fact(spark, tables))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.duration_histogram(_fact(spark, tables))


def fare_per_mile_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.fare_per_mile_by_category(_fact(spark, tables))


def rolling_7day_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.rolling_7day_zone_trips(_fact(spark, tables))


def week_over_week_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.week_over_week_borough(_fact(spark, tables), _zones_dim(spark, tables))


def trips_by_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.trips_by_zone_pair(_fact(spark, tables), _zones_dim(spark, tables))


def zone_pair_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone pairs whose fare per mile is far out of line with their distance band."""
    tables = _setup(spark, data_dir)
    return analytics.zone_pair_outliers(_fact(spark, tables))


def daily_trips_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.daily_trips_by_region(_fact(spark, tables), _zones_dim(spark, tables))


def top_pickup_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.top_pickup_zones_per_day(_fact(spark, tables))


def zone_revenue_rank_in_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.zone_revenue_rank_in_borough(_fact(spark, tables), _zones_dim(spark, tables))


def distance_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return analytics.distance_mix_by_borough(_fact(spark, tables), _zones_dim(spark, tables))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips are under way at once in each hour, to size the fleet."""
    tables = _setup(spark, data_dir)
    return fleet.trips_under_way(_fact(spark, tables))


def zone_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline, centre and area of each zone with its pickups, for a dashboard's map."""
    tables = _setup(spark, data_dir)
    return zone_map.zone_map_layer(_fact(spark, tables), tables.zones(spark))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2022, 6, 24)
) -> DataFrame:
    """Trips expected in each zone and hour of the week from ``start``, beside what happened."""
    tables = _setup(spark, data_dir)
    return forecast.zone_demand_forecast(_fact(spark, tables), start)


# -- raw audits ------------------------------------------------------------------------


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return audits.duplicate_trip_report(tables.raw_trips(spark))


def compare_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What two planned rules would change in each column of the fact."""
    return planned_changes(_setup(spark, data_dir).raw_trips(spark))


def source_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of each raw column moved since the source file before."""
    return drift.source_drift_report(_setup(spark, data_dir).raw_trips(spark))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return audits.late_arrival_report(tables.raw_trips(spark))


def future_dated_trips(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2022, 9, 1)
) -> DataFrame:
    tables = _setup(spark, data_dir)
    return audits.future_dated_trips(tables.raw_trips(spark), as_of)


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return audits.raw_fact_reconciliation(tables.raw_trips(spark))


def quality_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return audits.quality_report_by_day(tables.raw_trips(spark))


# -- revisions ---------------------------------------------------------------------------


def latest_trip_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return revisions.latest_trip_revisions(tables.revisions(spark)).select(*TRIP_COLUMNS, "revised_at", "revisions")


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return revisions.resend_audit(tables.revisions(spark), _fact(spark, tables))


def revision_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of issue: revision lag after pickup and how often each field changes."""
    tables = _setup(spark, data_dir)
    return revisions.revision_lag_report(tables.revisions(spark), _fact(spark, tables))


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each trip with the time it was valid, and return the table."""
    tables = _setup(spark, data_dir)
    history = PartTable(spark, f"{_warehouse(spark, 'history').root}/trip_versions", HISTORY_SCHEMA)
    history.replace_all(trip_versions(tables.raw_trips(spark), tables.revisions(spark)).hint("rebalance", "pickup_date"))
    return history.read().select(*HISTORY_COLUMNS)


# -- data tests ------------------------------------------------------------------------------


def test_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return quality.null_counts(tables.raw_trips(spark), [f.name for f in SOURCE_SCHEMA.fields])


def test_unique(spark: SparkSession, data_dir: str, column: str = "zone_id") -> DataFrame:
    tables = _setup(spark, data_dir)
    return quality.duplicate_values(tables.zones(spark), column)


def test_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterflow.functions.classify import PAYMENT_CODES

    tables = _setup(spark, data_dir)
    return quality.unaccepted_values(tables.raw_trips(spark), "payment_type", PAYMENT_CODES)


def assert_no_negative_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return quality.negative_fares(_fact(spark, tables))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2022, 7, 1)
) -> DataFrame:
    tables = _setup(spark, data_dir)
    return quality.freshness(tables.raw_trips(spark), "pickup_datetime", as_of)


def _built_warehouse(spark: SparkSession, tables: TripTables, label: str) -> Warehouse:
    """A warehouse holding all raw trips, the full fact and both dimensions."""
    wh = _warehouse(spark, label)
    ingest_jobs.ingest_all(spark, tables.raw_trips_path, wh.raw_path)
    full_build(wh.fact, wh.raw())
    wh.build_dim_time_of_day()
    wh.build_dim_pickup_zones(tables.zones(spark))
    return wh


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared data test over freshly built models; the stored report."""
    tables = _setup(spark, data_dir)
    wh = _built_warehouse(spark, tables, "tests")
    report, _ = flow.run_model_tests(wh)
    return report


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    wh = _built_warehouse(spark, tables, "sizes")
    rows = [(m, wh.model_rows(m)) for m in flow.MODELS]
    return spark.createDataFrame(rows, "model string, rows bigint")


# -- the daily job ----------------------------------------------------------------------------


def daily_flow(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2022, 9, 15)) -> DataFrame:
    """One daily run on an empty warehouse; returns its test report.

    The run itself fails (``DataTestsFailed``) when a test fails; the report
    it stored before failing is what this job returns.
    """
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "daily")
    try:
        flow.daily_flow(wh, tables.raw_trips_path, tables.zones_path, run_date)
    except flow.DataTestsFailed:
        pass
    return spark.read.parquet(wh.report_path)


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models over the whole input and document their columns; the stored catalogue."""
    tables = _setup(spark, data_dir)
    wh = _built_warehouse(spark, tables, "catalog")
    return store_catalog(wh, flow.declared_tests(wh))


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job on the first of each month, January to August 2022, in order."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "backfill")
    dates = [dt.date(YEAR, m, 1) for m in ALL_FILE_MONTHS]
    runs = flow.monthly_backfill(wh, tables.raw_trips_path, tables.zones_path, dates)
    rows = [(r.run_date, r.source_month, r.rows_ingested, r.fact_rows, r.failed_tests) for r in runs]
    return spark.createDataFrame(
        rows, "run_date date, source_month int, rows_ingested bigint, fact_rows bigint, failed_tests bigint"
    )


def build_selected_model(spark: SparkSession, data_dir: str, model: str = "dim_pickup_zones") -> DataFrame:
    """Rebuild one model (or 'all') in a warehouse where all three exist."""
    tables = _setup(spark, data_dir)
    wh = _built_warehouse(spark, tables, "select")
    rows = flow.build_selected(wh, tables.zones_path, model)
    return spark.createDataFrame(rows, "model string, rebuilt boolean, rows bigint")


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = "SELECT payment_type, count(*) AS trips, sum(total_amount) AS total_amount "
    "FROM raw_trips GROUP BY payment_type",
) -> DataFrame:
    """Register the trip tables as views and run a caller's SQL over them."""
    tables = _setup(spark, data_dir)
    tables.raw_trips(spark).createOrReplaceTempView("raw_trips")
    tables.revisions(spark).createOrReplaceTempView("trip_revisions")
    tables.zones(spark).createOrReplaceTempView("taxi_zones")
    return spark.sql(sql)


# -- approximate summaries ---------------------------------------------------------------------


def approx_distinct_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return approx.approx_distinct_trips_per_day(tables.raw_trips(spark))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return approx.approx_fare_quantiles(_fact(spark, tables))


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return approx.approx_top_pickup_zones(tables.raw_trips(spark))


def approx_duration_median_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _setup(spark, data_dir)
    return approx.approx_duration_median_by_zone(_fact(spark, tables))


# -- streams -------------------------------------------------------------------------------------


def stream_raw_to_fact(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the source months one at a time; after each, the stream resumes and merges the new files."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "stream-fact")
    for year, month in ingest_jobs.source_months(tables.raw_trips(spark)):
        ingest_jobs.ingest_month(spark, tables.raw_trips_path, wh.raw_path, year, month)
        fact_stream.stream_raw_to_fact(
            spark, wh.raw_path, wh.fact, wh.stream_checkpoint("raw_to_fact"), files_per_batch
        )
    return wh.fact.read()


def stream_zone_hourly_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "stream-zone")
    counts_path = f"{wh.root}/zone_hourly_counts"
    for year, month in ingest_jobs.source_months(tables.raw_trips(spark)):
        ingest_jobs.ingest_month(spark, tables.raw_trips_path, wh.raw_path, year, month)
        fact_stream.stream_zone_hourly_counts(
            spark, wh.raw_path, wh.fact, counts_path, wh.stream_checkpoint("zone_hourly"), files_per_batch
        )
    return fact_stream.read_zone_hourly_counts(spark, counts_path)


def stream_quality_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "stream-quality")
    out = f"{wh.root}/quality_counts"
    for year, month in ingest_jobs.source_months(tables.raw_trips(spark)):
        ingest_jobs.ingest_month(spark, tables.raw_trips_path, wh.raw_path, year, month)
        monitors.stream_quality_counts(spark, wh.raw_path, out, wh.stream_checkpoint("quality"), files_per_batch)
    return spark.read.parquet(out)


def stream_freshness_monitor(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "stream-fresh")
    out = f"{wh.root}/latest_pickup"
    for year, month in ingest_jobs.source_months(tables.raw_trips(spark)):
        ingest_jobs.ingest_month(spark, tables.raw_trips_path, wh.raw_path, year, month)
        monitors.stream_latest_pickup(spark, wh.raw_path, out, wh.stream_checkpoint("freshness"), files_per_batch)
    return monitors.freshness_by_month(spark.read.parquet(out))


def stream_resend_upserts(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Full build, then revisions landed month by month and applied by the stream."""
    tables = _setup(spark, data_dir)
    wh = _warehouse(spark, "stream-resend")
    full_build(wh.fact, tables.raw_trips(spark))
    landing = f"{wh.root}/revisions_landing"
    applied = f"{wh.root}/applied_revisions"
    source = tables.revisions(spark)
    months = sorted(r[0] for r in source.select("data_file_month").distinct().collect())
    for month in months:
        ingest_jobs.ingest_revisions_month(spark, source, landing, month)
        revision_stream.stream_revision_upserts(
            spark, landing, wh.fact, applied, wh.stream_checkpoint("revisions"), files_per_batch
        )
    return wh.fact.read()
