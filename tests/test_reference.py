"""Every job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from meterflow import jobs
from meterflow.operators import analytics, audits, dims, drift, joins, quality, revisions, staging
from meterflow.operators.enrich import ENRICHED_TRIPS_SQL
from meterflow.plans import comparison, fact, flow
from meterflow.schemas import FACT_COLUMNS
from meterflow.sources import ingest
from meterflow.streaming import fact_stream, monitors
from tests.compare import assert_same

FACT_FIXED = [c for c in FACT_COLUMNS if c != "updated_at"]

CASES = [
    (jobs.staging_trips, staging.STAGED_TRIPS_SQL, None),
    (jobs.staging_rejects, staging.STAGING_REJECTS_SQL, None),
    (jobs.trips_enriched, ENRICHED_TRIPS_SQL, None),
    (jobs.dedup_natural_key, staging.DEDUP_NATURAL_KEY_SQL, None),
    (jobs.surrogate_key, fact.SURROGATE_KEY_SQL, None),
    (jobs.fct_trips_full_build, fact.FACT_ROWS_SQL, FACT_FIXED),
    (jobs.fct_clustered_read, fact.CLUSTERED_READ_SQL, FACT_FIXED),
    (jobs.max_watermark, fact.MAX_WATERMARK_SQL, None),
    (jobs.fct_upsert_resends, fact.UPSERT_RESENDS_SQL, FACT_FIXED),
    (jobs.dim_pickup_zones_table, dims.DIM_PICKUP_ZONES_SQL, None),
    (jobs.borough_region, dims.BOROUGH_REGION_SQL, None),
    (jobs.join_pickup_zone, joins.JOIN_PICKUP_ZONE_SQL, None),
    (jobs.join_dropoff_zone, joins.JOIN_DROPOFF_ZONE_SQL, None),
    (jobs.join_time_of_day, joins.JOIN_TIME_OF_DAY_SQL, None),
    (jobs.hourly_trip_counts, analytics.HOURLY_TRIP_COUNTS_SQL, None),
    (jobs.time_of_day_profile, analytics.TIME_OF_DAY_PROFILE_SQL, None),
    (jobs.payment_mix_by_day, analytics.PAYMENT_MIX_BY_DAY_SQL, None),
    (jobs.tip_pct_by_time_of_day, analytics.TIP_PCT_BY_TIME_OF_DAY_SQL, None),
    (jobs.daily_revenue_by_vendor, analytics.DAILY_REVENUE_BY_VENDOR_SQL, None),
    (jobs.outlier_summary, analytics.OUTLIER_SUMMARY_SQL, None),
    (jobs.duration_histogram, analytics.DURATION_HISTOGRAM_SQL, None),
    (jobs.fare_per_mile_by_category, analytics.FARE_PER_MILE_BY_CATEGORY_SQL, None),
    (jobs.rolling_7day_zone_trips, analytics.ROLLING_7DAY_ZONE_TRIPS_SQL, None),
    (jobs.week_over_week_borough, analytics.WEEK_OVER_WEEK_BOROUGH_SQL, None),
    (jobs.trips_by_zone_pair, analytics.TRIPS_BY_ZONE_PAIR_SQL, None),
    (jobs.daily_trips_by_region, analytics.DAILY_TRIPS_BY_REGION_SQL, None),
    (jobs.top_pickup_zones_per_day, analytics.TOP_PICKUP_ZONES_PER_DAY_SQL, None),
    (jobs.zone_revenue_rank_in_borough, analytics.ZONE_REVENUE_RANK_IN_BOROUGH_SQL, None),
    (jobs.distance_mix_by_borough, analytics.DISTANCE_MIX_BY_BOROUGH_SQL, None),
    (jobs.duplicate_trip_report, audits.DUPLICATE_TRIP_REPORT_SQL, None),
    (jobs.late_arrival_report, audits.LATE_ARRIVAL_REPORT_SQL, None),
    (jobs.future_dated_trips, audits.FUTURE_DATED_TRIPS_SQL, None),
    (jobs.quality_report_by_day, audits.QUALITY_REPORT_BY_DAY_SQL, None),
    (jobs.raw_fact_reconciliation, audits.RAW_FACT_RECONCILIATION_SQL, None),
    (jobs.unmatched_zone_ids, audits.UNMATCHED_ZONE_IDS_SQL, None),
    (jobs.zone_list_conflicts, audits.ZONE_LIST_CONFLICTS_SQL, None),
    (jobs.test_not_null, quality.TEST_NOT_NULL_SQL, None),
    (jobs.test_unique, quality.TEST_UNIQUE_SQL, None),
    (jobs.test_accepted_values, quality.TEST_ACCEPTED_VALUES_SQL, None),
    (jobs.source_freshness, quality.SOURCE_FRESHNESS_SQL, None),
    (jobs.latest_trip_revisions, revisions.LATEST_TRIP_REVISIONS_SQL, None),
    (jobs.resend_audit, revisions.RESEND_AUDIT_SQL, None),
    (jobs.revision_lag_report, revisions.REVISION_LAG_REPORT_SQL, None),
    (jobs.zone_pair_outliers, analytics.ZONE_PAIR_OUTLIERS_SQL, None),
    (jobs.compare_builds, comparison.PLANNED_CHANGES_SQL, None),
    (jobs.source_drift_report, drift.SOURCE_DRIFT_REPORT_SQL, None),
    (jobs.ingest_month, ingest.INGEST_MONTH_SQL, None),
    (jobs.flow_month_ingest, ingest.INGEST_MONTH_SQL, None),
    (jobs.ingest_month_rerun, ingest.INGEST_MONTH_RERUN_SQL, None),
    (jobs.ingest_month_replace, ingest.INGEST_MONTH_REPLACE_SQL, None),
]

SLOW_CASES = [
    (jobs.fct_trips_affected_days, fact.FACT_ROWS_SQL, FACT_FIXED),
    (jobs.fct_trips_full_refresh, fact.FACT_ROWS_SQL, FACT_FIXED),
    (jobs.fct_trips_day_reload, fact.DAY_RELOAD_SQL, None),
    (jobs.stream_raw_to_fact, fact.FACT_ROWS_SQL, FACT_FIXED),
    (jobs.stream_zone_hourly_counts, fact_stream.ZONE_HOURLY_COUNTS_SQL, None),
    (jobs.stream_quality_counts, monitors.QUALITY_COUNTS_SQL, None),
    (jobs.stream_freshness_monitor, monitors.FRESHNESS_BY_MONTH_SQL, None),
    (jobs.stream_resend_upserts, fact.UPSERT_RESENDS_SQL, FACT_FIXED),
    (jobs.model_tests, flow.MODEL_TESTS_SQL, None),
    (jobs.daily_flow, flow.MODEL_TESTS_SQL.replace("FROM raw_trips", "FROM (SELECT * FROM raw_trips WHERE data_file_month = 3)"), None),
]


@pytest.mark.parametrize("job, sql, columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, small_dir, duck_small, job, sql, columns):
    assert_same(job(spark, small_dir), duck_small, sql, columns)


@pytest.mark.parametrize("job, sql, columns", SLOW_CASES, ids=[c[0].__name__ for c in SLOW_CASES])
def test_load_paths_match_reference(spark, small_dir, duck_small, job, sql, columns):
    assert_same(job(spark, small_dir), duck_small, sql, columns)


def test_fact_matches_reference_at_larger_scale(spark, medium_dir, duck_medium):
    assert_same(jobs.fct_trips_full_build(spark, medium_dir), duck_medium, fact.FACT_ROWS_SQL, FACT_FIXED)
