"""The trip fact: building, storing and loading it.

The fact is partitioned by ``pickup_date``, with rows clustered by
``time_of_day`` and ``payment_method`` inside every day. It changes by whole
finished writes (:mod:`meterflow.sources.parts`): a build, load or merge that
stops part way is never seen, its restart needs no cleanup, and earlier versions
stay readable and can be restored.

Parquet has no MERGE; the upsert is a rewrite of the days that hold
changed keys. A key can never move to another day, because ``pickup_at`` is
part of it and fixes ``pickup_date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.config import utc_time
from meterflow.functions.keys import surrogate_key
from meterflow.operators.enrich import ENRICHED_TRIPS_SQL, enrich
from meterflow.operators.staging import (
    STAGED_TRIPS_SQL,
    SURVIVOR_ORDER,
    keep_first_per_key,
    staged_by_time,
    staged_trips,
    survivor_order,
)
from meterflow.schemas import FACT_COLUMNS, FACT_SCHEMA, NATURAL_KEY
from meterflow.sources import storage
from meterflow.sources.parts import PartTable, day_of, part_of
from meterflow.sql_text import trip_key as trip_key_sql

CLUSTER_COLUMNS = ["time_of_day", "payment_method"]


def fact_rows(enriched: DataFrame, updated_at: Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns of enriched trips: surrogate key first, load time last.

    Columns named in ``carry`` are kept after the fact columns.
    """
    stamp = F.current_timestamp() if updated_at is None else updated_at
    return enriched.withColumns(
        {"trip_key": surrogate_key(enriched, NATURAL_KEY), "updated_at": stamp}
    ).select(*FACT_COLUMNS, *carry)


def build_fact(raw: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Fact rows from raw trips: staging, de-duplication, enrichment, key."""
    return fact_rows(enrich(staged_trips(raw)), updated_at)


def build_laid_out(staged: DataFrame, updated_at: Column) -> DataFrame:
    """Fact rows of staged trips, laid out for the day-partitioned write like those of :func:`clustered`.

    The trips are dealt and sorted before the columns that follow from them are
    added, so the key text and the labels never travel or spill.
    """
    return build_in_place(staged.hint("rebalance", "pickup_date"), updated_at)


def build_in_place(dealt: DataFrame, updated_at: Column) -> DataFrame:
    """Fact rows of staged trips that lie by day already (:func:`staged_by_time`), sorted for the write."""
    return fact_rows(enrich(dealt).sortWithinPartitions("pickup_date", *CLUSTER_COLUMNS), updated_at)


def run_stamp() -> dt.datetime:
    """One load time shared by every row a run writes."""
    return dt.datetime.now(dt.timezone.utc)


def clustered(df: DataFrame) -> DataFrame:
    """Lay rows out for the day-partitioned write.

    The rebalance lets AQE split a heavy day into several files instead of
    one task per day; sorting by day and the two cluster columns gives each
    file tight min/max ranges on them for row-group skipping.
    """
    return sorted_by_day(df.hint("rebalance", "pickup_date"))


def sorted_by_day(df: DataFrame) -> DataFrame:
    """Rows that lie by day already, sorted for the write."""
    return df.sortWithinPartitions("pickup_date", *CLUSTER_COLUMNS)


@dataclass
class FactTable:
    """The day-partitioned fact at ``path``; every finished write makes the next version."""

    spark: SparkSession
    path: str
    table: PartTable = field(init=False)

    def __post_init__(self) -> None:
        self.table = PartTable(self.spark, self.path, FACT_SCHEMA)

    # -- reads --------------------------------------------------------------
    def versions(self) -> list[int]:
        """The finished versions, oldest first; none before the first build."""
        return self.table.numbers()

    def read(self, version: int | None = None) -> DataFrame:
        """The fact as of its newest, or a given, version; an empty frame when nothing was built yet."""
        return self.table.read(version).select(*FACT_COLUMNS)

    def watermark(self) -> dt.date | None:
        """Latest pickup day in the fact, from the names of its partitions."""
        state = self.table.parts()
        days = [day_of(part) for part in (state.folders if state else {})]
        return max((dt.date.fromisoformat(day) for day in days if day), default=None)

    def count(self) -> int:
        return self.read().count()

    # -- writes -------------------------------------------------------------
    def replace_all(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of the whole fact."""
        self.table.replace_all(clustered(rows))

    def add_days(self, rows: DataFrame) -> int:
        """Add the days of ``rows``, or replace them if they are there; returns the rows written."""
        observed = Observation("fact_rows_added")
        self.overwrite_days(rows.observe(observed, F.count(F.lit(1)).alias("rows")))
        return storage.rows_observed(observed)

    def build_all(self, raw: DataFrame, updated_at: dt.datetime) -> None:
        """Put the fact of all ``raw`` trips in place of the whole fact."""
        self.table.replace_all(build_in_place(staged_by_time(raw), utc_time(updated_at)))

    def build_days(self, raw: DataFrame, updated_at: dt.datetime, days: Iterable[dt.date] = ()) -> int:
        """Replace the days of ``raw`` by their fact; those of ``days`` without trips end empty. Returns the rows written."""
        observed = Observation("fact_rows_built")
        staged = staged_by_time(raw).observe(observed, F.count(F.lit(1)).alias("rows"))
        self.table.replace(build_in_place(staged, utc_time(updated_at)), also=map(part_of, days))
        return storage.rows_observed(observed)

    def overwrite_days(self, rows: DataFrame, days: Iterable[dt.date] = ()) -> None:
        """Replace the day partitions present in ``rows``; those of ``days`` without rows end empty."""
        self.table.replace(clustered(rows), also=map(part_of, days))

    def copy_days(self, rows: DataFrame) -> None:
        """Replace the days of ``rows``, which lie by day already, as those read from a stored fact: nothing is shuffled."""
        self.table.replace(sorted_by_day(rows))

    def restore(self, version: int) -> None:
        """Make an earlier version the current fact again."""
        self.table.restore(version)


# -- load modes ---------------------------------------------------------------


def full_build(fact: FactTable, raw: DataFrame, updated_at: dt.datetime | None = None) -> int:
    """Build (or fully refresh) the fact from all raw trips; returns the row count."""
    fact.build_all(raw, updated_at or run_stamp())
    return fact.count()


@dataclass(frozen=True)
class LoadResult:
    watermark_before: dt.date | None
    rows_added: int
    updated_at: dt.datetime


def incremental_load(fact: FactTable, raw_table: DataFrame, updated_at: dt.datetime | None = None) -> LoadResult:
    """Strict high-water-mark load: adds the days after the latest one in the fact."""
    return load_after(fact, raw_table, fact.watermark(), updated_at)


def load_after(
    fact: FactTable, raw_table: DataFrame, mark: dt.date | None, updated_at: dt.datetime | None = None
) -> LoadResult:
    """Load the days after ``mark``, the latest day loaded before.

    The mark is a literal: the day filter then reaches the raw table as a partition filter, below
    the de-duplication, so only days after the mark are read. An empty fact
    takes everything. Existing rows never change; late rows of days at or
    before the mark are not loaded (see :func:`affected_days_load`).
    """
    stamp = updated_at or run_stamp()
    source = raw_table if mark is None else raw_table.where(F.col("pickup_date") > F.lit(mark))
    return LoadResult(mark, fact.build_days(source, stamp), stamp)


def touched_days(rows: DataFrame) -> DataFrame:
    """Distinct non-null pickup days of ``rows``: one row per calendar day."""
    return rows.where(F.col("pickup_date").isNotNull()).select("pickup_date").distinct()


def only_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``table`` on the given days.

    ``days`` holds one row per calendar day, so its size is bounded by the
    calendar (a few hundred rows per year of data), never by the trips:
    it is broadcast, and Spark turns the semi-join into dynamic partition
    pruning of ``table``'s day partitions instead of shuffling the table.
    """
    return table.join(F.broadcast(days), "pickup_date", "left_semi")


def affected_days_load(
    fact: FactTable, raw_table: DataFrame, batch: DataFrame, updated_at: dt.datetime | None = None
) -> None:
    """Rebuild every pickup day present in ``batch`` from all raw rows of that day.

    The batch's days restrict the raw table by partition pruning
    (:func:`only_days`): only those day folders are scanned. The rebuilt days then replace their partitions in the fact;
    other days are not rewritten. Late rows are never lost this way.
    """
    fact.build_days(only_days(raw_table, touched_days(batch)), updated_at or run_stamp())


def reload_days(
    fact: FactTable, raw_table: DataFrame, days: list[dt.date], updated_at: dt.datetime | None = None
) -> None:
    """Rebuild the named pickup days from all raw rows of those days.

    Used when the source repairs some days: only those day folders of the
    raw table are scanned (the day list is a literal ``IN`` filter on the
    partition column) and only those fact partitions are rewritten. Every
    other day keeps its files and load time. A named day without trips left
    ends empty.
    """
    day_rows = raw_table.where(F.col("pickup_date").isin([F.lit(d) for d in days]))
    fact.build_days(day_rows, updated_at or run_stamp(), days)


def days_reloaded(fact: DataFrame, updated_at: dt.datetime) -> DataFrame:
    """Per fact day: trips and whether every row of the day carries the load time ``updated_at``."""
    return fact.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.bool_and(F.col("updated_at") == utc_time(updated_at)).alias("reloaded"),
    )


def latest_per_key(revised: DataFrame) -> DataFrame:
    """Newest revision per trip key; ties broken by the survivor order.

    A missing vendor and the text 'NULL' have one key, so the key itself decides.
    """
    order = [F.col("revised_at").desc()] + survivor_order(SURVIVOR_ORDER)
    keyed = revised.withColumn("_key", surrogate_key(revised, NATURAL_KEY))
    return keep_first_per_key(keyed, ["_key", "pickup_date"], order).drop("_key")


def merged_days(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of the days touched by ``changes`` after replacing matched keys, dealt by pickup time.

    ``changes`` holds fact rows with one row per ``trip_key``. Existing rows
    of those days whose key is not changed stay; changed keys take the new
    row; new keys are inserted. A key fixes its pickup time, so old and new rows
    of a key meet in the stretch of time that the write needs together anyway:
    the stored days are shuffled once.
    """
    stored = only_days(current, touched_days(changes)).withColumn("_new", F.lit(False))
    rows = stored.unionByName(changes.select(*FACT_COLUMNS, F.lit(True).alias("_new")))
    same_trip = Window.partitionBy("pickup_at", "trip_key")
    changed = rows.repartitionByRange("pickup_at", "trip_key").withColumn("_changed", F.bool_or("_new").over(same_trip))
    return changed.where(F.col("_new") | ~F.col("_changed")).select(*FACT_COLUMNS)


def upsert(fact: FactTable, changes: DataFrame) -> None:
    """Merge fact rows by ``trip_key``: matched keys replaced, new keys inserted.

    Only the days holding changed keys are rewritten, next to the files they
    are read from.
    """
    fact.copy_days(merged_days(fact.read(), changes))


# Reference SQL (DuckDB) of the fact rows over a ``raw_trips`` view, every
# column but the load time.
FACT_ROWS_SQL = f"""
SELECT {trip_key_sql("vendor_id", "pickup_at", "dropoff_at", "trip_distance_miles", "total_amount")} AS trip_key,
  vendor_id, pickup_date, pickup_hour, time_of_day, day_type, trip_distance_category, payment_method,
  pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, passenger_count, trip_distance_miles,
  trip_duration_minutes, fare_amount, tip_amount, tolls_amount, total_amount, tip_pct, is_outlier
FROM ({ENRICHED_TRIPS_SQL}) AS enriched
"""

# Reference SQL (DuckDB): the surrogate key of each staged trip.
SURROGATE_KEY_SQL = f"""
SELECT vendor_id, pickup_at, dropoff_at, trip_distance_miles, total_amount,
  {trip_key_sql("vendor_id", "pickup_at", "dropoff_at", "trip_distance_miles", "total_amount")} AS trip_key
FROM ({STAGED_TRIPS_SQL}) AS staged
"""

# Reference SQL (DuckDB): fact days stored by a clustered read of March 2022,
# evening rush, card trips.
CLUSTERED_READ_SQL = f"""
SELECT * FROM ({FACT_ROWS_SQL}) AS fact
WHERE pickup_date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
  AND time_of_day = 'evening_rush' AND payment_method = 'credit_card'
"""

# Reference SQL (DuckDB): high-water mark of a fact built from file months 1..6.
MAX_WATERMARK_SQL = f"""
SELECT max(pickup_date) AS watermark
FROM ({FACT_ROWS_SQL.replace("FROM raw_trips", "FROM (SELECT * FROM raw_trips WHERE data_file_month BETWEEN 1 AND 6)")}) AS fact
"""


# Reference SQL (DuckDB): the full fact after merging the newest passing revision of each trip.
UPSERT_RESENDS_SQL = f"""
WITH revised AS ({FACT_ROWS_SQL.replace("FROM raw_trips", "FROM (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount ORDER BY revised_at DESC, fare_amount ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST, payment_type ASC NULLS FIRST, passenger_count ASC NULLS FIRST, pickup_location_id ASC NULLS FIRST, dropoff_location_id ASC NULLS FIRST) AS rk FROM trip_revisions WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_distance > 0 AND total_amount > 0 AND passenger_count > 0) WHERE rk = 1)")}),
fact AS ({FACT_ROWS_SQL})
SELECT * FROM fact WHERE trip_key NOT IN (SELECT trip_key FROM revised)
UNION ALL
SELECT * FROM revised
"""


# Reference SQL (DuckDB): trips per fact day after reloading 2022-03-15, and
# whether each day was the reloaded one.
DAY_RELOAD_SQL = f"""
SELECT pickup_date, count(*) AS trips, bool_or(pickup_date = DATE '2022-03-15') AS reloaded
FROM ({FACT_ROWS_SQL}) AS fact
GROUP BY pickup_date
"""
