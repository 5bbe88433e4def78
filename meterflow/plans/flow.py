"""The daily job and what is built on it: model tests, selection, backfill.

Daily job, in order, each step starting only after the one before
succeeded: ingest the cycled source month; build the models (the fact
incrementally, both dimensions); run every declared data test and fail when any
test fails; write the data documentation. A failed ingest or build is tried
again from its beginning. That is safe, because every table changes by whole
finished writes only. Each run adds its steps to a log table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.classify import (
    ACCEPTED_BOROUGHS,
    DAY_TYPES,
    PAYMENT_CODES,
    PAYMENT_METHODS,
    REGIONS,
    TIME_OF_DAY_BANDS,
)
from meterflow.operators.quality import TableTests, assertion_report, negative_fares, table_test_report
from meterflow.plans.catalog import store_catalog
from meterflow.plans.fact import incremental_load
from meterflow.plans.steps import Step, StepResult, run_steps
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.ingest import FLOW_SOURCE_YEAR, cycled_source_month, ingest_month
from meterflow.sources.tables import read_zones

MODELS = ["fct_trips", "dim_time_of_day", "dim_pickup_zones"]
# Attempts and pause between them for the ingest and build steps.
INGEST_ATTEMPTS, INGEST_PAUSE_SECONDS = 3, 60
BUILD_ATTEMPTS, BUILD_PAUSE_SECONDS = 2, 30


class DataTestsFailed(RuntimeError):
    """Raised by the daily job when some data test fails; the report is kept."""

    def __init__(self, failed: int, report_path: str) -> None:
        super().__init__(f"{failed} data test(s) failed; report at {report_path}")
        self.failed = failed
        self.report_path = report_path


def declared_tests(wh: Warehouse) -> list[TableTests]:
    """The data tests of every model."""
    return [
        TableTests("raw_trips", wh.raw(), not_null=["pickup_datetime", "dropoff_datetime"]),
        TableTests(
            "staging_trips",
            wh.staging(),
            not_null=["pickup_at", "dropoff_at", "trip_distance_miles", "total_amount", "trip_duration_minutes"],
            accepted_values={"payment_type": PAYMENT_CODES},
        ),
        TableTests(
            "fct_trips",
            wh.fact.read(),
            not_null=["trip_key", "pickup_date", "time_of_day", "day_type", "total_amount"],
            unique=["trip_key"],
            accepted_values={
                "time_of_day": [band for band, _, _ in TIME_OF_DAY_BANDS],
                "day_type": DAY_TYPES,
                "payment_method": PAYMENT_METHODS,
            },
        ),
        TableTests("dim_time_of_day", wh.read_dim_time_of_day(), not_null=["time_of_day"], unique=["time_of_day"]),
        TableTests(
            "dim_pickup_zones",
            wh.read_dim_pickup_zones(),
            not_null=["zone_id", "zone_name", "borough", "borough_region"],
            unique=["zone_id"],
            accepted_values={"borough": ACCEPTED_BOROUGHS, "borough_region": REGIONS},
        ),
    ]


def model_test_report(wh: Warehouse) -> DataFrame:
    """Every declared test of the built models plus the negative-fare assertion."""
    reports = [table_test_report(t) for t in declared_tests(wh)]
    reports.append(assertion_report("fct_trips", "assert_no_negative_fares", negative_fares(wh.fact.read())))
    return reduce(DataFrame.unionByName, reports)


def run_model_tests(wh: Warehouse) -> tuple[DataFrame, int]:
    """Store the test report as a table and return it with its number of failed tests."""
    model_test_report(wh).coalesce(1).write.mode("overwrite").parquet(wh.report_path)
    report = wh.spark.read.parquet(wh.report_path)
    failed = report.where(F.col("status") == "fail").count()
    return report, failed


def build_models(wh: Warehouse, zones_path: str) -> int:
    """Load the fact incrementally and rebuild both dimensions; returns the fact's rows."""
    incremental_load(wh.fact, wh.raw())
    wh.build_dim_time_of_day()
    wh.build_dim_pickup_zones(read_zones(wh.spark, zones_path))
    return wh.fact.count()


def daily_steps(
    wh: Warehouse, source_path: str, zones_path: str, run_date: dt.date, pause_seconds: float | None = None
) -> list[Step]:
    """The steps of the daily job for ``run_date``; ``pause_seconds`` replaces the pauses before further attempts."""

    def ingest() -> int:
        month = cycled_source_month(run_date)
        return ingest_month(wh.spark, source_path, wh.raw_path, FLOW_SOURCE_YEAR, month)[1]

    def test() -> None:
        _, failed = run_model_tests(wh)
        if failed:
            raise DataTestsFailed(failed, wh.report_path)

    def document() -> None:
        store_catalog(wh, declared_tests(wh))

    def pause(seconds: float) -> float:
        return seconds if pause_seconds is None else pause_seconds

    return [
        Step("ingest", ingest, INGEST_ATTEMPTS, pause(INGEST_PAUSE_SECONDS)),
        Step("build", lambda: build_models(wh, zones_path), BUILD_ATTEMPTS, pause(BUILD_PAUSE_SECONDS)),
        Step("test", test),
        Step("docs", document),
    ]


RUN_LOG = "run_date date, step string, attempts int, status string, rows bigint, finished_at timestamp"


def run_logged(wh: Warehouse, run_date: dt.date, steps: list[Step]) -> tuple[list[StepResult], Exception | None]:
    """Run the steps and add what happened to the warehouse's run log."""
    results, failure = run_steps(steps)
    finished = dt.datetime.now(dt.timezone.utc)
    rows = [(run_date, r.step, r.attempts, r.status, r.rows, finished) for r in results]
    wh.spark.createDataFrame(rows, RUN_LOG).coalesce(1).write.mode("append").parquet(wh.run_log_path)
    return results, failure


@dataclass(frozen=True)
class DailyRun:
    run_date: dt.date
    source_month: int
    rows_ingested: int
    fact_rows: int
    failed_tests: int


def daily_flow(
    wh: Warehouse,
    source_path: str,
    zones_path: str,
    run_date: dt.date,
    gate: bool = True,
    pause_seconds: float | None = None,
) -> DailyRun:
    """Run the daily job for ``run_date``; without ``gate``, failed data tests do not count as an error."""
    results, failure = run_logged(wh, run_date, daily_steps(wh, source_path, zones_path, run_date, pause_seconds))
    tests_failed = isinstance(failure, DataTestsFailed)
    if failure is not None and (gate or not tests_failed):
        raise failure
    rows = {result.step: result.rows for result in results}
    failed = failure.failed if tests_failed else 0
    return DailyRun(run_date, cycled_source_month(run_date), rows["ingest"], rows["build"], failed)


def monthly_backfill(
    wh: Warehouse, source_path: str, zones_path: str, run_dates: list[dt.date]
) -> list[DailyRun]:
    """Run the daily job once per date, in order, each on the state the last one left.

    Failed tests are reported per run but do not stop the backfill.
    """
    return [daily_flow(wh, source_path, zones_path, d, gate=False) for d in run_dates]


def build_selected(wh: Warehouse, zones_path: str, select: str) -> list[tuple[str, bool, int]]:
    """Rebuild one model (or ``all``): the fact incrementally, dimensions fully.

    Models not selected are left as they are. Returns (model, rebuilt, rows).
    """
    if select != "all" and select not in MODELS:
        raise ValueError(f"unknown model {select!r}; choose one of {MODELS} or 'all'")
    chosen = MODELS if select == "all" else [select]
    for model in chosen:
        if model == "fct_trips":
            incremental_load(wh.fact, wh.raw())
        elif model == "dim_time_of_day":
            wh.build_dim_time_of_day()
        else:
            wh.build_dim_pickup_zones(read_zones(wh.spark, zones_path))
    return [(m, m in chosen, wh.model_rows(m)) for m in MODELS]


def _model_tests_sql() -> str:
    from meterflow.operators.dims import DIM_PICKUP_ZONES_SQL, DIM_TIME_OF_DAY_SQL
    from meterflow.operators.staging import STAGED_TRIPS_SQL
    from meterflow.plans.fact import FACT_ROWS_SQL

    models = {
        "raw_trips": "raw_trips",
        "staging_trips": f"({STAGED_TRIPS_SQL})",
        "fct_trips": f"({FACT_ROWS_SQL})",
        "dim_time_of_day": f"({DIM_TIME_OF_DAY_SQL})",
        "dim_pickup_zones": f"({DIM_PICKUP_ZONES_SQL})",
    }
    checks = [
        ("raw_trips", "pickup_datetime", "not_null", None),
        ("raw_trips", "dropoff_datetime", "not_null", None),
        ("staging_trips", "pickup_at", "not_null", None),
        ("staging_trips", "dropoff_at", "not_null", None),
        ("staging_trips", "trip_distance_miles", "not_null", None),
        ("staging_trips", "total_amount", "not_null", None),
        ("staging_trips", "trip_duration_minutes", "not_null", None),
        ("staging_trips", "payment_type", "accepted_values", PAYMENT_CODES),
        ("fct_trips", "trip_key", "not_null", None),
        ("fct_trips", "pickup_date", "not_null", None),
        ("fct_trips", "time_of_day", "not_null", None),
        ("fct_trips", "day_type", "not_null", None),
        ("fct_trips", "total_amount", "not_null", None),
        ("fct_trips", "trip_key", "unique", None),
        ("fct_trips", "time_of_day", "accepted_values", [b for b, _, _ in TIME_OF_DAY_BANDS]),
        ("fct_trips", "day_type", "accepted_values", DAY_TYPES),
        ("fct_trips", "payment_method", "accepted_values", PAYMENT_METHODS),
        ("dim_time_of_day", "time_of_day", "not_null", None),
        ("dim_time_of_day", "time_of_day", "unique", None),
        ("dim_pickup_zones", "zone_id", "not_null", None),
        ("dim_pickup_zones", "zone_name", "not_null", None),
        ("dim_pickup_zones", "borough", "not_null", None),
        ("dim_pickup_zones", "borough_region", "not_null", None),
        ("dim_pickup_zones", "zone_id", "unique", None),
        ("dim_pickup_zones", "borough", "accepted_values", ACCEPTED_BOROUGHS),
        ("dim_pickup_zones", "borough_region", "accepted_values", REGIONS),
    ]
    parts = []
    for model, column, test, values in checks:
        source = models[model]
        if test == "not_null":
            failures = f"(SELECT count(*) FROM {source} AS t WHERE {column} IS NULL)"
        elif test == "unique":
            failures = (
                f"(SELECT count(*) FROM (SELECT {column} FROM {source} AS t WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1))"
            )
        else:
            listed = ", ".join(f"'{v}'" for v in values)
            failures = (
                f"(SELECT count(DISTINCT {column}) FROM {source} AS t "
                f"WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}))"
            )
        parts.append(f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, {failures} AS failures")
    parts.append(
        f"SELECT 'fct_trips', '*', 'assert_no_negative_fares', "
        f"(SELECT count(*) FROM ({FACT_ROWS_SQL}) AS t WHERE fare_amount < 0 OR total_amount < 0)"
    )
    union = "\nUNION ALL\n".join(parts)
    return f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({union})"


# Reference SQL (DuckDB) of the test report over freshly built models.
MODEL_TESTS_SQL = _model_tests_sql()
