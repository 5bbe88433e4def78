"""Readers with declared schemas.

Every reader states the columns and types it expects. Before a scan the
file schema is compared with the declared one (footer metadata only), so a
file whose column cannot be read as the declared type fails the job instead
of silently turning into nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StructType

from meterflow.schemas import RAW_TABLE_SCHEMA, REVISION_SCHEMA, SOURCE_SCHEMA, ZONE_SCHEMA
from meterflow.sources.parts import PartTable


class SchemaMismatch(ValueError):
    """A source file does not carry a declared column with a readable type."""


def _readable_as(found: DataType, declared: DataType) -> bool:
    if found == declared:
        return True
    if isinstance(declared, LongType) and isinstance(found, IntegerType):
        return True
    if isinstance(declared, DecimalType) and isinstance(found, DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    return False


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    present = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"{field.name} missing")
        elif not _readable_as(present[field.name], field.dataType):
            problems.append(f"{field.name} is {present[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def _read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip source: the 18 trip columns and the two file columns."""
    return _read_declared(spark, path, SOURCE_SCHEMA)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Trip corrections: trip columns, file columns and ``revised_at``."""
    return _read_declared(spark, path, REVISION_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The published zone list."""
    return _read_declared(spark, path, ZONE_SCHEMA)


def raw_table(spark: SparkSession, path: str) -> PartTable:
    """The raw table that :func:`ingest_month` fills, partitioned by UTC pickup day."""
    return PartTable(spark, path, RAW_TABLE_SCHEMA)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the raw table; filters on ``pickup_date`` prune folders instead of reading rows."""
    return raw_table(spark, path).read()


@dataclass(frozen=True)
class TripTables:
    """The three input tables of the pipeline, kept as Parquet in one folder."""

    folder: str

    @property
    def raw_trips_path(self) -> str:
        return f"{self.folder}/raw_trips.parquet"

    @property
    def revisions_path(self) -> str:
        return f"{self.folder}/trip_revisions.parquet"

    @property
    def zones_path(self) -> str:
        return f"{self.folder}/taxi_zones.parquet"

    def raw_trips(self, spark: SparkSession) -> DataFrame:
        return read_source(spark, self.raw_trips_path)

    def revisions(self, spark: SparkSession) -> DataFrame:
        return read_revisions(spark, self.revisions_path)

    def zones(self, spark: SparkSession) -> DataFrame:
        return read_zones(spark, self.zones_path)
