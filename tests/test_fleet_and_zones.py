"""Laws of the trip history, the trips under way, the zone map and the demand forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow import jobs
from meterflow.operators import fleet, history
from meterflow.operators.forecast import zone_demand_forecast
from meterflow.plans.fact import build_fact
from meterflow.schemas import NATURAL_KEY
from meterflow.sources.tables import TripTables
from tests.compare import assert_same, normalized, spark_rows


def test_history_equals_its_reference_and_has_one_open_period(spark, small_dir, duck_small):
    rows = jobs.trip_version_history(spark, small_dir)
    assert_same(rows, duck_small, history.TRIP_VERSION_HISTORY_SQL)
    trips = rows.groupBy(*NATURAL_KEY).agg(
        F.count_if(F.col("valid_to").isNull()).alias("open"), F.max("version").alias("last"), F.count("*").alias("n")
    )
    assert trips.where("open <> 1 OR last <> n").isEmpty()
    assert rows.where("version > 1").count() > 0
    moment = dt.datetime(2022, 5, 1)
    known = rows.where("version = 1 AND (valid_from IS NULL OR valid_from <= TIMESTAMP'2022-05-01 00:00:00')").count()
    assert history.as_of(rows, moment).count() == known


def test_history_ignores_repeated_rows_and_versions_that_change_nothing(spark, small_dir):
    tables = TripTables(small_dir)
    raw, revisions = tables.raw_trips(spark), tables.revisions(spark)
    later = revisions.withColumn("revised_at", F.col("revised_at") + F.expr("INTERVAL 1 MICROSECOND"))
    once = history.trip_versions(raw, revisions)
    again = history.trip_versions(raw.union(raw), revisions.union(revisions).union(later))
    assert normalized(spark_rows(once)) == normalized(spark_rows(again))


def test_trips_under_way_equal_each_hour_counted_alone(spark, small_dir, duck_small):
    rows = jobs.trips_under_way(spark, small_dir)
    assert_same(rows, duck_small, fleet.TRIPS_UNDER_WAY_SQL)
    fact = build_fact(TripTables(small_dir).raw_trips(spark)).where("dropoff_at > pickup_at")
    hours = fact.agg(F.sum(F.unix_micros("dropoff_at") - F.unix_micros("pickup_at")) / 3.6e9).first()[0]
    assert rows.agg(F.sum("mean")).first()[0] == pytest.approx(hours)
    assert rows.where("peak < at_start OR peak < mean - 1e-9").isEmpty()


def test_a_trip_that_ends_as_another_begins_does_not_overlap_it(spark):
    times = [("10:00:00", "11:00:00"), ("11:00:00", "14:30:00"), ("11:30:00", "11:30:00"), ("11:40:00", "11:20:00")]
    table = spark.createDataFrame(times, "a string, b string").select(
        *[F.concat(F.lit("2022-01-01 "), c).cast("timestamp").alias(n) for c, n in (("a", "pickup_at"), ("b", "dropoff_at"))]
    )
    rows = [tuple(r) for r in fleet.trips_under_way(table).orderBy("hour_start").collect()]
    hours = [dt.datetime(2022, 1, 1, h) for h in range(10, 15)]
    assert rows == [(h, 1, 1, 0.5 if h.hour == 14 else 1.0) for h in hours]


SQUARE = ["-74 40", "-73 40", "-73 41", "-74 41"]


def outline(points: list[str], *holes: str) -> str:
    return f"POLYGON (({', '.join([*points, points[0]])}){''.join(f', ({h})' for h in holes)})"


def test_forecast_beats_the_week_before_and_ignores_later_trips(spark, medium_dir):
    start = dt.datetime(2022, 6, 24)
    fact = build_fact(TripTables(medium_dir).raw_trips(spark)).cache()
    rows = zone_demand_forecast(fact, start)
    error = {c: F.sum(F.pow(F.col(c) - F.col("actual"), 2)) for c in ("forecast", "week_before")}
    sums = rows.agg(*[e.alias(c) for c, e in error.items()], F.sum("actual"), F.sum("forecast"), F.min("forecast")).first()
    assert sums[0] < sums[1]
    assert abs(sums[3] - sums[2]) <= 0.1 * sums[2] + 50 and sums[4] >= 0
    zones = fact.where("pickup_at < TIMESTAMP'2022-06-24 00:00:00' AND pickup_location_id IS NOT NULL")
    assert rows.count() == 168 * zones.select("pickup_location_id").distinct().count()
    earlier = zone_demand_forecast(fact.where("pickup_at < TIMESTAMP'2022-06-24 00:00:00'"), start)
    columns = ["pickup_location_id", "hour_start", "week_before", "forecast"]
    assert normalized(spark_rows(rows, columns)) == normalized(spark_rows(earlier, columns))
    fact.unpersist()


def test_forecast_without_earlier_trips_is_empty_or_zero(spark, small_dir):
    fact = build_fact(TripTables(small_dir).raw_trips(spark))
    assert zone_demand_forecast(fact.limit(0), dt.datetime(2022, 6, 24)).isEmpty()
    late = zone_demand_forecast(fact.where("pickup_date > DATE'2022-01-01'"), dt.datetime(2040, 1, 1))
    assert late.agg(F.max("forecast")).first()[0] == 0
