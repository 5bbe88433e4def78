"""What a changed rule would change in the fact, counted per column before it is released."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.enrich import enrich
from meterflow.operators.staging import SURVIVOR_ORDER, staged_trips, with_time_parts
from meterflow.plans.fact import FACT_ROWS_SQL, fact_rows
from meterflow.schemas import FACT_COLUMNS, NATURAL_KEY

COMPARED = [c for c in FACT_COLUMNS if c not in ("trip_key", "updated_at")]
# What staging records of a trip; all other fact columns follow from it.
RECORDED = [*NATURAL_KEY, "pickup_date", *SURVIVOR_ORDER]
# Fact rows of recorded trips, with further columns kept.
Rules = Callable[[DataFrame, tuple[str, ...]], DataFrame]


def build_changes(old: DataFrame, new: DataFrame, rules: tuple[Rules, Rules] | None = None) -> DataFrame:
    """Per fact column: values that stay, change, come or go between two builds.

    Trips match by their natural key, nulls being equal. ``same`` and
    ``changed`` count matched trips; ``added`` and ``removed`` count values,
    other than null, of trips that only one build has. Each build has one row
    per key, so no key is hot; both shuffle once, and one aggregate over the
    matched rows counts every column.

    With ``rules``, ``old`` and ``new`` are staged trips, of which the rules make
    fact rows after the join: columns that follow from others are not shuffled.
    """
    columns = RECORDED if rules else COMPARED
    left, right = (
        build.select(*[F.col(c).alias(f"{side}_{c}") for c in columns], F.lit(True).alias(f"in_{side}"))
        for side, build in (("old", old), ("new", new))
    )
    key = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in NATURAL_KEY]
    trips = left.join(right, key, "full")
    for side, rule in zip(("old", "new"), rules or ()):
        own = {f"{side}_{c}": c for c in columns}
        built = rule(trips.withColumnsRenamed(own), tuple(c for c in trips.columns if c not in own))
        trips = built.withColumnsRenamed({c: f"{side}_{c}" for c in FACT_COLUMNS})
    in_old, in_new = F.col("in_old").isNotNull(), F.col("in_new").isNotNull()

    def counts(column: str) -> Column:
        before, after = F.col(f"old_{column}"), F.col(f"new_{column}")
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(in_old & in_new & before.eqNullSafe(after)).alias("same"),
            F.count_if(in_old & in_new & ~before.eqNullSafe(after)).alias("changed"),
            F.count_if(~in_old & after.isNotNull()).alias("added"),
            F.count_if(~in_new & before.isNotNull()).alias("removed"),
        )

    return trips.agg(F.array(*[counts(c) for c in COMPARED]).alias("columns")).select(F.inline("columns"))


def current_rules(trips: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows as they are built now."""
    return fact_rows(enrich(with_time_parts(trips)), carry=carry)


def planned_rules(trips: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows under a planned rule: 15 h is evening rush."""
    afternoon = F.when(F.col("pickup_hour") == 15, "evening_rush").otherwise(F.col("time_of_day"))
    return current_rules(trips, carry).withColumn("time_of_day", afternoon)


def planned_build(raw: DataFrame) -> DataFrame:
    """The fact under all planned rules: besides :func:`planned_rules`, an unknown passenger count passes staging."""
    return planned_rules(staged_trips(raw, unknown_passengers=True))


def planned_changes(raw: DataFrame) -> DataFrame:
    """What :func:`planned_build` changes; both builds are computed, neither is stored."""
    return build_changes(staged_trips(raw), staged_trips(raw, unknown_passengers=True), (current_rules, planned_rules))


PLANNED_FACT_SQL = (
    FACT_ROWS_SQL.replace("passenger_count > 0", "(passenger_count > 0 OR passenger_count IS NULL)")
    .replace("BETWEEN 10 AND 15", "BETWEEN 10 AND 14")
    .replace("BETWEEN 16 AND 19", "BETWEEN 15 AND 19")
)
_COUNTS = """
SELECT '{0}' AS column_name,
       count(*) FILTER (o.trip_key IS NOT NULL AND n.trip_key IS NOT NULL AND o.{0} IS NOT DISTINCT FROM n.{0}) AS same,
       count(*) FILTER (o.trip_key IS NOT NULL AND n.trip_key IS NOT NULL AND o.{0} IS DISTINCT FROM n.{0}) AS changed,
       count(n.{0}) FILTER (o.trip_key IS NULL) AS added,
       count(o.{0}) FILTER (n.trip_key IS NULL) AS removed
FROM old_fact o FULL JOIN new_fact n
  ON coalesce('=' || o.vendor_id, '') = coalesce('=' || n.vendor_id, '') AND o.pickup_at = n.pickup_at
 AND o.dropoff_at = n.dropoff_at AND o.trip_distance_miles = n.trip_distance_miles AND o.total_amount = n.total_amount
"""
PLANNED_CHANGES_SQL = f"""
WITH old_fact AS MATERIALIZED ({FACT_ROWS_SQL}), new_fact AS MATERIALIZED ({PLANNED_FACT_SQL})
{"UNION ALL".join(_COUNTS.format(c) for c in COMPARED)}
"""
