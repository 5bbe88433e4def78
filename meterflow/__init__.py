"""Trip-record pipeline on Spark.

Raw metered trips are cleaned, de-duplicated, enriched and loaded into a
day-partitioned fact table with two small dimensions; every table is gated
by data-quality tests. All work is expressed with DataFrames so Catalyst
prunes, pushes down and distributes it.
"""

from meterflow.config import configure_session

__all__ = ["configure_session"]
