"""Approximate summaries stay inside their error bounds against exact answers."""

from __future__ import annotations

import math

from meterflow import jobs
from meterflow.plans.fact import FACT_ROWS_SQL


def test_distinct_trips_per_day_within_five_percent(spark, medium_dir, duck_medium):
    exact = dict(
        duck_medium.sql(
            "SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS d, "
            "count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount)) "
            "FROM raw_trips GROUP BY 1"
        ).fetchall()
    )
    rows = jobs.approx_distinct_trips_per_day(spark, medium_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r["est_trips"] - exact[r["pickup_date"]]) <= 0.05 * exact[r["pickup_date"]]


def test_fare_quantiles_within_one_percent_of_rank(spark, medium_dir, duck_medium):
    fares = {}
    for band, fare in duck_medium.sql(f"SELECT time_of_day, CAST(fare_amount AS DOUBLE) FROM ({FACT_ROWS_SQL})").fetchall():
        fares.setdefault(band, []).append(fare)
    for r in jobs.approx_fare_quantiles(spark, medium_dir).collect():
        values = sorted(fares[r["time_of_day"]])
        n = len(values)
        assert r["trips"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            allowed = values[max(0, target - 1 - slack) : min(n, target + slack)]
            assert allowed[0] <= got <= allowed[-1]


def test_duration_median_within_one_percent_of_rank(spark, medium_dir, duck_medium):
    minutes = {}
    for zone, m in duck_medium.sql(f"SELECT pickup_location_id, trip_duration_minutes FROM ({FACT_ROWS_SQL})").fetchall():
        minutes.setdefault(zone, []).append(m)
    rows = jobs.approx_duration_median_by_zone(spark, medium_dir).collect()
    assert len(rows) == len(minutes)
    for r in rows:
        values = sorted(minutes[r["pickup_location_id"]])
        n = len(values)
        target = math.ceil(0.5 * n)
        slack = max(1, math.ceil(0.01 * n))
        allowed = values[max(0, target - 1 - slack) : min(n, target + slack)]
        assert r["trips"] == n and allowed[0] <= r["median_minutes"] <= allowed[-1]


def test_top_pickup_zones_cover_every_heavy_zone(spark, medium_dir, duck_medium):
    ((total,),) = duck_medium.sql("SELECT count(*) FROM raw_trips").fetchall()
    exact = dict(duck_medium.sql("SELECT pickup_location_id, count(*) FROM raw_trips GROUP BY 1").fetchall())
    got = {r["pickup_location_id"]: r["est_trips"] for r in jobs.approx_top_pickup_zones(spark, medium_dir).collect()}
    assert len(got) <= 10
    for zone, n in exact.items():
        if n >= 0.02 * total:
            assert zone in got
    for zone, est in got.items():
        assert abs(est - exact[zone]) <= 0.05 * exact[zone]
