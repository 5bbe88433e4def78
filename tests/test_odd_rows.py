"""Core jobs over the small odd tables (nulls, repeated rows, repeated keys) against reference SQL."""

from __future__ import annotations

import os

import pytest

from meterflow import jobs
from meterflow.operators import analytics, audits, dims, revisions, staging
from meterflow.plans import fact
from meterflow.schemas import FACT_COLUMNS
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

FACT_FIXED = [c for c in FACT_COLUMNS if c != "updated_at"]


@pytest.fixture(scope="module")
def odd_dir():
    folder = f"{os.path.dirname(data_root())}/odd" if not os.path.isdir(f"{data_root()}/odd") else f"{data_root()}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    return folder


CASES = [
    (jobs.fct_trips_full_build, fact.FACT_ROWS_SQL, FACT_FIXED),
    (jobs.staging_rejects, staging.STAGING_REJECTS_SQL, None),
    (jobs.dedup_natural_key, staging.DEDUP_NATURAL_KEY_SQL, None),
    (jobs.dim_pickup_zones_table, dims.DIM_PICKUP_ZONES_SQL, None),
    (jobs.duplicate_trip_report, audits.DUPLICATE_TRIP_REPORT_SQL, None),
    (jobs.raw_fact_reconciliation, audits.RAW_FACT_RECONCILIATION_SQL, None),
    (jobs.week_over_week_borough, analytics.WEEK_OVER_WEEK_BOROUGH_SQL, None),
    (jobs.latest_trip_revisions, revisions.LATEST_TRIP_REVISIONS_SQL, None),
    (jobs.revision_lag_report, revisions.REVISION_LAG_REPORT_SQL, None),
]


@pytest.mark.parametrize("job, sql, columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql, columns):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql, columns)
