"""Where the pipeline's tables live and how the models are (re)built."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.dims import dim_pickup_zones, dim_time_of_day
from meterflow.operators.staging import staged_trips
from meterflow.plans.fact import FactTable
from meterflow.sources.tables import read_raw_table


@dataclass
class Warehouse:
    """All tables of one pipeline instance below ``root``."""

    spark: SparkSession
    root: str
    fact: FactTable = field(init=False)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.fact = FactTable(self.spark, f"{self.root}/fct_trips")

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw_trips"

    @property
    def dim_time_of_day_path(self) -> str:
        return f"{self.root}/dim_time_of_day"

    @property
    def dim_pickup_zones_path(self) -> str:
        return f"{self.root}/dim_pickup_zones"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/staging_rejects"

    @property
    def report_path(self) -> str:
        return f"{self.root}/model_tests"

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/model_catalog"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/_streams/{name}"

    # -- models -------------------------------------------------------------
    def raw(self) -> DataFrame:
        """The raw table; empty before the first ingest."""
        return read_raw_table(self.spark, self.raw_path)

    def staging(self) -> DataFrame:
        """Staging is a view: recomputed from the raw table whenever read."""
        return staged_trips(self.raw())

    def build_dim_time_of_day(self) -> int:
        dim_time_of_day(self.spark).coalesce(1).write.mode("overwrite").parquet(self.dim_time_of_day_path)
        return self.read_dim_time_of_day().count()

    def build_dim_pickup_zones(self, zones: DataFrame) -> int:
        dim_pickup_zones(zones).coalesce(1).write.mode("overwrite").parquet(self.dim_pickup_zones_path)
        return self.read_dim_pickup_zones().count()

    def read_dim_time_of_day(self) -> DataFrame:
        return self.spark.read.parquet(self.dim_time_of_day_path)

    def read_dim_pickup_zones(self) -> DataFrame:
        return self.spark.read.parquet(self.dim_pickup_zones_path)

    def model_rows(self, model: str) -> int:
        if model == "fct_trips":
            return self.fact.count()
        if model == "dim_time_of_day":
            return self.read_dim_time_of_day().count()
        if model == "dim_pickup_zones":
            return self.read_dim_pickup_zones().count()
        raise ValueError(f"unknown model {model!r}")

