"""Loading source files whose columns changed name, order, type or presence.

The schema of every file is read from the file itself. Columns are matched by
name, whatever their case or place. A value is converted only if nothing of it
is lost; a file with a value that does not fit is refused whole, and the report
names the column at fault.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

REPORT_SCHEMA = (
    "file string, status string, missing array<string>, extra array<string>, converted array<string>, "
    "faults array<string>"
)


@dataclass
class Conversion:
    """How one file's columns become the declared ones."""

    columns: list[Column] = field(default_factory=list)
    missing: list[str] = field(default_factory=list)
    extra: list[str] = field(default_factory=list)
    converted: list[str] = field(default_factory=list)
    faults: list[str] = field(default_factory=list)
    checks: dict[str, Column] = field(default_factory=dict)


def _number_text(declared: DataType) -> str:
    """A pattern of the texts that a number column holds without loss."""
    if isinstance(declared, DecimalType):
        digits, places = declared.precision - declared.scale, declared.scale
        return rf"^\s*[+-]?0*\d{{1,{digits}}}(\.\d{{0,{places}}}0*)?\s*$"
    return r"^\s*[+-]?0*\d{1,19}(\.0*)?\s*$"


def _converted(value: Column, found: DataType, declared: DataType) -> tuple[Column, Column | None] | None:
    """The value as the declared type and whether it fits (None: always); nothing if the types have no conversion."""
    if found == declared:
        return value, None
    if isinstance(found, TimestampNTZType) and isinstance(declared, TimestampType):
        # Exact and in UTC, whatever zone the session has.
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.expr("TIMESTAMP'1970-01-01 00:00:00Z'") + (value - epoch), None
    if not isinstance(declared, (DecimalType, LongType)):
        return None
    if isinstance(found, StringType):
        number = value.try_cast("decimal(38,9)" if isinstance(declared, LongType) else declared).try_cast(declared)
        return number, number.isNotNull() & value.rlike(_number_text(declared))
    if isinstance(found, (DecimalType, IntegralType, DoubleType, FloatType)):
        number = value.try_cast(declared)
        return number, number.isNotNull() & (number.try_cast(found) == value)
    return None


def conversion(found: StructType, declared: StructType) -> Conversion:
    """Match a file's columns to the declared ones."""
    plan, by_name = Conversion(), {}
    for held in found:
        by_name.setdefault(held.name.lower(), []).append(held)
    for wanted in declared:
        same = by_name.pop(wanted.name.lower(), [])
        if not same:
            plan.missing.append(wanted.name)
            plan.columns.append(F.lit(None).cast(wanted.dataType).alias(wanted.name))
            continue
        value = F.col(f"`{same[0].name}`")
        change = _converted(value, same[0].dataType, wanted.dataType) if len(same) == 1 else None
        if change is None:
            plan.faults.append(wanted.name)
            continue
        if same[0].dataType != wanted.dataType:
            plan.converted.append(wanted.name)
        if change[1] is not None:
            plan.checks[wanted.name] = value.isNotNull() & ~F.coalesce(change[1], F.lit(False))
        plan.columns.append(change[0].alias(wanted.name))
    plan.extra = [held.name for same in by_name.values() for held in same]
    return plan


def load_files(
    spark: SparkSession, files: list[str], declared: StructType, append: Callable[[DataFrame], object]
) -> DataFrame:
    """Load every file that fits ``declared`` in one write, given to ``append``; returns a report, one row per file.

    Files of one schema are read together, and only the columns whose type
    changed are checked value by value, so files as declared cost one pass.
    The report has status ('loaded' or 'refused'), the missing, extra and
    converted columns, and the columns at fault.
    """
    schemas: dict[str, tuple[StructType, list[str]]] = {}
    for file in files:
        found = spark.read.parquet(file).schema
        schemas.setdefault(found.json(), (found, []))[1].append(file)
    report, accepted = [], []
    for found, alike in schemas.values():
        plan = conversion(found, declared)
        for file in alike:
            faults = list(plan.faults)
            if not faults and plan.checks:
                bad = spark.read.schema(found).parquet(file).agg(*[F.max(c).alias(n) for n, c in plan.checks.items()])
                faults = [name for name, fault in bad.first().asDict().items() if fault]
            report.append((file, "refused" if faults else "loaded", plan.missing, plan.extra, plan.converted, faults))
        good = [row[0] for row in report if row[0] in alike and row[1] == "loaded"]
        if good:
            accepted.append(spark.read.schema(found).parquet(*good).select(*plan.columns))
    if accepted:
        rows = accepted[0]
        for more in accepted[1:]:
            rows = rows.unionByName(more)
        append(rows)
    return spark.createDataFrame(report, REPORT_SCHEMA)
