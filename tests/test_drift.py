"""Shifts of column values between source files, on small made-up files."""

from __future__ import annotations

import pytest

from meterflow.operators.drift import source_drift_report
from meterflow.schemas import SOURCE_SCHEMA


def files(spark, months: dict[int, list[tuple]]):
    """Rows holding (payment_type, passenger_count) per file month; all else is null."""
    names = [f.name for f in SOURCE_SCHEMA.fields]
    rows = [
        tuple({"payment_type": p, "passenger_count": n, "data_file_year": 2022, "data_file_month": m}.get(c) for c in names)
        for m, trips in months.items()
        for p, n in trips
    ]
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


def report(raw) -> dict[tuple[int, str], tuple]:
    return {(r["data_file_month"], r["column_name"]): (r["rows"], r["null_share"], r["shift"]) for r in source_drift_report(raw).collect()}


def test_shifts_of_texts_and_numbers(spark):
    january, march = [("1", 1), ("1", 2), ("2", 3), (None, 4)], [("1", 3), ("3", 3), ("3", 4), ("2", None)]
    months = {1: january, 3: march, 4: [(None, 1)]}
    found = report(files(spark, months))
    assert len(found) == 3 * 16
    assert found[1, "payment_type"] == (4, 0.25, None)
    # Shares before: 1 two thirds, 2 one third. After: 1 and 2 a quarter each, 3 half.
    assert found[3, "payment_type"] == (4, 0.0, pytest.approx(0.5))
    # Half of the numbers were at most 2, now none is.
    assert found[3, "passenger_count"] == (4, 0.25, pytest.approx(0.5))
    assert found[4, "payment_type"] == (1, 1.0, None) and found[4, "passenger_count"] == (1, 0.0, pytest.approx(1.0))
    assert found[3, "fare_amount"] == (4, 1.0, None)
    doubled = report(files(spark, months | {3: march * 2}))
    assert {k: v[1:] for k, v in doubled.items()} == {k: (v[1], pytest.approx(v[2]) if v[2] is not None else None) for k, v in found.items()}
    assert doubled[3, "payment_type"][0] == 8


def test_no_rows_give_no_report(spark):
    assert source_drift_report(files(spark, {1: [("1", 1)]}).limit(0)).count() == 0
