"""The daily job as a program for spark-submit; it exits with an error when a step or a data test fails.

    spark-submit --py-files meterflow.zip meterflow/daily.py WAREHOUSE TRIPS ZONES [--date YYYY-MM-DD]
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from meterflow.config import configure_session
from meterflow.plans.flow import daily_flow
from meterflow.plans.warehouse import Warehouse


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load one source month, rebuild the models and test them.")
    parser.add_argument("warehouse", help="shared folder that keeps the tables from day to day")
    parser.add_argument("trips", help="raw trips, Parquet")
    parser.add_argument("zones", help="zone list, Parquet")
    parser.add_argument("--date", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date())
    parser.add_argument("--pause", type=float, help="seconds before a failed step is tried again")
    given = parser.parse_args(arguments)
    spark = configure_session(SparkSession.builder.appName("meterflow-daily").getOrCreate())
    daily_flow(Warehouse(spark, given.warehouse), given.trips, given.zones, given.date, pause_seconds=given.pause)


if __name__ == "__main__":
    main()
