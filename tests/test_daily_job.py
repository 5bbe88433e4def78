"""Steps are retried, skipped and logged; the programs load a month and document the models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow import jobs, load_month
from meterflow.config import fresh_run_dir
from meterflow.plans.catalog import BUILT_FROM
from meterflow.plans.steps import Step, StepResult, run_steps
from meterflow.plans.warehouse import Warehouse
from meterflow.schemas import ENRICHED_COLUMNS, FACT_COLUMNS, STAGING_COLUMNS
from meterflow.sources.tables import TripTables


def failing(times: int, rows: int | None = None):
    left = [times]

    def run() -> int | None:
        left[0] -= 1
        if left[0] >= 0:
            raise RuntimeError("step stopped")
        return rows

    return run


def test_steps_are_retried_and_later_ones_skipped():
    results, failure = run_steps([Step("a", failing(2, 7), 3), Step("b", failing(1), 1), Step("c", failing(0))])
    assert results == [StepResult("a", 3, "done", 7), StepResult("b", 1, "failed"), StepResult("c", 0, "skipped")]
    assert str(failure) == "step stopped"
    assert run_steps([Step("a", failing(0))]) == ([StepResult("a", 1, "done")], None)


def test_program_loads_one_month_and_replaces_it(spark, small_dir, capsys):
    tables, folder = TripTables(small_dir), fresh_run_dir(spark, "test")
    for _ in range(2):
        load_month.main([folder, tables.raw_trips_path, "--month", "3", "--replace"])
    rows = tables.raw_trips(spark).where("data_file_month = 3").count()
    assert Warehouse(spark, folder).raw().count() == rows > 0
    load_month.main([folder, tables.raw_trips_path])
    assert Warehouse(spark, folder).raw().select("data_file_month").distinct().count() == 2
    assert capsys.readouterr().out.count("rows loaded for 2022-") == 3
    with pytest.raises(SystemExit):
        load_month.main([folder, tables.raw_trips_path, "--month", "13"])


def test_catalog_describes_every_column_within_its_error(spark, small_dir):
    rows = jobs.model_catalog(spark, small_dir)
    found = {(r["model"], r["column_name"]): r for r in rows.collect()}
    columns = {"staging_trips": STAGING_COLUMNS, "trips_enriched": ENRICHED_COLUMNS, "fct_trips": FACT_COLUMNS}
    for model, names in columns.items():
        assert [found[model, name]["position"] for name in names] == list(range(1, len(names) + 1))
        assert {found[model, name]["built_from"][0] for name in names} == set(BUILT_FROM[model])
    assert len(found) == rows.count() == sum(map(len, columns.values())) + 4 + 3
    assert all(r["description"] for r in found.values())
    assert found["fct_trips", "trip_key"]["tests"] == ["not_null", "unique"]
    assert found["dim_time_of_day", "sort_order"]["tests"] == found["dim_time_of_day", "sort_order"]["built_from"] == []
    staged = jobs.staging_trips(spark, small_dir)
    exact = staged.agg(F.count("*"), *[F.count_distinct(c) for c in STAGING_COLUMNS], *[F.count_if(F.col(c).isNull()) for c in STAGING_COLUMNS])
    total, *figures = exact.first()
    for i, name in enumerate(STAGING_COLUMNS):
        row = found["staging_trips", name]
        assert (row["row_count"], row["nulls"]) == (total, figures[len(STAGING_COLUMNS) + i])
        assert abs(row["distinct_values"] - figures[i]) <= max(1, 0.05 * figures[i])
