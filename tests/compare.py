"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("num", format(value.normalize(), "f") if value == value else "nan")
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        return ("num", f"{value:.9g}")
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if value is None:
        return ("null", "")
    return (type(value).__name__, value)


def _key(row):
    return tuple((t, str(v)) for t, v in row)


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df: DataFrame, columns: list[str] | None = None):
    cols = columns or df.columns
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns: list[str] | None = None):
    rel = con.sql(sql)
    cols = columns or rel.columns
    return [tuple(r) for r in rel.select(*[f'"{c}"' for c in cols]).fetchall()]


def assert_same(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> None:
    got = normalized(spark_rows(df, columns))
    want = normalized(duck_rows(con, sql, columns))
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"first difference at sorted row {i}:\n spark {g}\n ref   {w}"
