"""Loading one source month into the raw table, as a program for spark-submit.

    spark-submit --py-files meterflow.zip meterflow/load_month.py WAREHOUSE TRIPS [--year 2022] [--month 1] [--replace]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from meterflow.config import configure_session
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.ingest import ingest_month, replace_month


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load one source month into the raw table.")
    parser.add_argument("warehouse", help="shared folder that keeps the tables")
    parser.add_argument("trips", help="raw trips, Parquet")
    parser.add_argument("--year", type=int, default=2022)
    parser.add_argument("--month", type=int, default=1, choices=range(1, 13))
    parser.add_argument("--replace", action="store_true", help="replace what was loaded of this month before")
    given = parser.parse_args(arguments)
    spark = configure_session(SparkSession.builder.appName("meterflow-load-month").getOrCreate())
    raw_path = Warehouse(spark, given.warehouse).raw_path
    if given.replace:
        written = replace_month(spark, given.trips, raw_path, given.year, given.month)
    else:
        _, written = ingest_month(spark, given.trips, raw_path, given.year, given.month)
    print(f"{written} rows loaded for {given.year}-{given.month:02d}")


if __name__ == "__main__":
    main()
