"""Laws of the comparison of two fact builds."""

from __future__ import annotations

from meterflow.plans.comparison import COMPARED, build_changes, planned_build, planned_changes
from meterflow.plans.fact import build_fact
from meterflow.sources.tables import TripTables


def test_swapped_builds_swap_what_comes_and_goes(spark, small_dir):
    raw = TripTables(small_dir).raw_trips(spark)
    old, new = build_fact(raw), planned_build(raw)
    there, back = ({r["column_name"]: r for r in build_changes(*pair).collect()} for pair in ((old, new), (new, old)))
    assert set(there) == set(COMPARED)
    assert len({r["same"] + r["changed"] for r in there.values()}) == 1
    for name, row in there.items():
        other = back[name]
        assert (row["same"], row["changed"], row["added"], row["removed"]) == (
            other["same"], other["changed"], other["removed"], other["added"],
        )
    assert there["time_of_day"]["changed"] > 0 and there["pickup_at"]["added"] > 0 == there["passenger_count"]["added"]


def test_only_recorded_columns_are_shuffled_for_the_comparison(spark, small_dir):
    raw = TripTables(small_dir).raw_trips(spark)
    changes = planned_changes(raw)
    assert sorted(changes.collect()) == sorted(build_changes(build_fact(raw), planned_build(raw)).collect())
    _, joined = changes._jdf.queryExecution().optimizedPlan().toString().split("Join FullOuter")
    assert "payment_type" in joined
    assert not any(label in joined for label in ("weekend", "evening_rush", "credit_card", "very_long"))
