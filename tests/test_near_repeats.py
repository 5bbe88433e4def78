"""Trips recorded again a few seconds off equal those of a comparison of all pairs. The trips are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from meterflow.operators.near_repeats import near_repeats

SCHEMA = (
    "vendor_id string, pickup_at timestamp, dropoff_at timestamp, trip_distance_miles decimal(38,9), "
    "total_amount decimal(38,9), pickup_location_id string, dropoff_location_id string"
)


def test_near_repeats_equal_all_pairs(spark):
    random, start = np.random.default_rng(1), dt.datetime(2022, 1, 1)
    rows = set()
    for _ in range(400):
        pickup = start + dt.timedelta(seconds=int(random.integers(600)))
        dropoff = pickup + dt.timedelta(seconds=600 + int(random.integers(-12, 12)))
        vendor, zone = ["1", None][random.integers(2)], ["7", None][random.integers(2)]
        rows.add((vendor, pickup, dropoff, Decimal(1), Decimal(5), zone, "9"))
    found = near_repeats(spark.createDataFrame(sorted(rows, key=str), SCHEMA)).collect()

    def near(a, b) -> bool:
        times = all(abs((a[i] - b[i]).total_seconds()) <= 5 for i in (1, 2))
        return times and (a[0], *a[3:]) == (b[0], *b[3:])

    expected, left = [], sorted(rows, key=lambda r: (r[1], r[2]))
    while left:
        group, waiting = [], [left[0]]
        while waiting:
            one = waiting.pop()
            if one in left:
                left.remove(one)
                group.append(one)
                waiting += [other for other in left if near(one, other)]
        first = min(group, key=lambda r: (r[1], r[2]))
        expected += [(*r[:5], first[1], first[2]) for r in group if r != first]
    assert len(expected) > 50
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_trips_have_no_repeats(spark):
    assert near_repeats(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_runs_of_trips_are_compared_many_at_a_time(spark):
    start = dt.datetime(2022, 1, 1)
    rows = [
        ("1", start + dt.timedelta(seconds=60 * i + off), start + dt.timedelta(seconds=60 * i + 600), Decimal(1), Decimal(5), "7", "9")
        for i in range(50) for off in (0, 3)
    ]
    found = near_repeats(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 50
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "FlatMapGroupsInPandas" not in plan
    assert plan.count("Exchange ") == 1
