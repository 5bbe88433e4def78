"""Trip revisions: reducing them to the newest per trip and auditing a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.keys import surrogate_key
from meterflow.functions.classify import payment_method
from meterflow.operators.enrich import enrich
from meterflow.operators.staging import TRIP_SURVIVOR_ORDER, clean_trips, first_per_key_counted, passes_staging
from meterflow.plans.fact import FACT_ROWS_SQL, fact_rows, latest_per_key
from meterflow.sql_text import trip_key as trip_key_sql
from meterflow.schemas import RAW_NATURAL_KEY, TRIP_COLUMNS

# Fact fields a revision may change, in report order.
REVISABLE_FIELDS = [
    "passenger_count",
    "payment_method",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "tip_pct",
    "pickup_location_id",
    "dropoff_location_id",
]


def latest_trip_revisions(revisions: DataFrame) -> DataFrame:
    """Newest revision per natural key, with the number of distinct revisions of the key.

    Exact repeats count once: the distinct step drops them inside each map
    task. Among differing rows issued at the same time the survivor order
    decides. Newest first is an ascending order on the negated time (a
    missing time sorts last).
    """
    distinct = revisions.select(*TRIP_COLUMNS, "revised_at").distinct()
    newest_first = [F.col("revised_at").isNull(), -F.unix_micros("revised_at")]
    order = newest_first + [F.col(c) for c in TRIP_SURVIVOR_ORDER]
    return first_per_key_counted(distinct, RAW_NATURAL_KEY, order, "revisions")


def revision_fact_rows(revisions: DataFrame, updated_at=None) -> DataFrame:
    """Fact rows of the revisions that pass staging, the newest per natural key."""
    clean = clean_trips(revisions, carry=("revised_at",))
    return fact_rows(enrich(latest_per_key(clean)), updated_at)


def resend_audit(revisions: DataFrame, fact: DataFrame) -> DataFrame:
    """What merging each newest revision would do: update, insert or rejected, and what changes."""
    latest = latest_trip_revisions(revisions)
    keyed = latest.withColumn("trip_key", surrogate_key(latest, RAW_NATURAL_KEY)).withColumn(
        "_passes", passes_staging()
    )
    staged = enrich(clean_trips(keyed, carry=("trip_key", "_passes")))
    rejected = keyed.where(~F.col("_passes")).select("trip_key")
    current = fact.select(
        "trip_key", F.lit(True).alias("_in_fact"), *[F.col(c).alias(f"_f_{c}") for c in REVISABLE_FIELDS]
    )
    compared = staged.join(current, "trip_key", "left")
    matched = F.col("_in_fact").isNotNull()
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_f_{c}")), F.lit(c)) for c in REVISABLE_FIELDS]),
        lambda x: x.isNotNull(),
    )
    empty = F.array().cast("array<string>")
    decided = compared.select(
        "trip_key",
        F.when(matched, "update").otherwise("insert").alias("action"),
        F.when(matched, changed).otherwise(empty).alias("changed"),
    )
    return decided.unionByName(rejected.select("trip_key", F.lit("rejected").alias("action"), empty.alias("changed")))


# Fact fields whose changes the lag report counts, as (report name, revision value, fact column).
LAG_REPORT_FIELDS = [
    ("fare_changed", "fare_amount", "fare_amount"),
    ("tip_changed", "tip_amount", "tip_amount"),
    ("passengers_changed", "passenger_count", "passenger_count"),
    ("payment_changed", "payment_method", "payment_method"),
]


def revision_lag_report(revisions: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month of issue: how long after pickup corrections arrive and what they change.

    Every distinct revision row counts (a trip revised twice counts twice;
    exact repeats once). ``matched_trips`` are revisions of a trip in the
    fact, ``new_trips`` the rest. The lag runs from pickup to issue, in
    whole minutes, reported in hours. The change counts compare each matched
    revision with its fact trip, nulls equal to nulls.

    The revisions meet the fact in one join on ``trip_key``, which is unique
    in the fact, and the result is grouped by month with map-side combining.
    """
    distinct = revisions.select(*TRIP_COLUMNS, "revised_at").distinct()
    keyed = distinct.select(
        surrogate_key(distinct, RAW_NATURAL_KEY).alias("trip_key"),
        F.trunc(F.to_date("revised_at"), "month").alias("revision_month"),
        F.timestamp_diff("MINUTE", F.col("pickup_datetime"), F.col("revised_at")).alias("lag_minutes"),
        "fare_amount",
        "tip_amount",
        "passenger_count",
        payment_method(F.col("payment_type")).alias("payment_method"),
    )
    current = fact.select(
        "trip_key", F.lit(True).alias("_in_fact"), *[F.col(c).alias(f"_f_{c}") for _, _, c in LAG_REPORT_FIELDS]
    )
    compared = keyed.join(current, "trip_key", "left")
    matched = F.col("_in_fact").isNotNull()
    changes = [
        F.count_if(matched & ~F.col(rev).eqNullSafe(F.col(f"_f_{col}"))).alias(name)
        for name, rev, col in LAG_REPORT_FIELDS
    ]
    return compared.groupBy("revision_month").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(matched).alias("matched_trips"),
        F.count_if(~matched).alias("new_trips"),
        (F.avg("lag_minutes") / 60).alias("avg_lag_hours"),
        (F.max("lag_minutes") / 60).alias("max_lag_hours"),
        *changes,
    )


# Reference SQL (DuckDB): newest revision per natural key over a ``trip_revisions`` view.
LATEST_TRIP_REVISIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *,
    count(*) OVER (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount)
      AS revisions,
    row_number() OVER (
      PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount
      ORDER BY revised_at DESC, fare_amount ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST,
               payment_type ASC NULLS FIRST, passenger_count ASC NULLS FIRST,
               pickup_location_id ASC NULLS FIRST, dropoff_location_id ASC NULLS FIRST,
               rate_code ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, extra ASC NULLS FIRST,
               mta_tax ASC NULLS FIRST, imp_surcharge ASC NULLS FIRST, airport_fee ASC NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * EXCLUDE (data_file_year, data_file_month) FROM trip_revisions)
) WHERE rn = 1
"""

# Reference SQL (DuckDB): what merging each newest revision would do.
RESEND_AUDIT_SQL = f"""
WITH latest AS ({LATEST_TRIP_REVISIONS_SQL}),
revised AS ({FACT_ROWS_SQL.replace("FROM raw_trips", "FROM latest")}),
fact AS ({FACT_ROWS_SQL}),
rejected AS (
  SELECT {trip_key_sql("vendor_id", "pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount")} AS trip_key
  FROM latest
  WHERE NOT (pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND coalesce(trip_distance > 0, false)
             AND coalesce(total_amount > 0, false) AND coalesce(passenger_count > 0, false))
)
SELECT r.trip_key, CASE WHEN f.trip_key IS NULL THEN 'insert' ELSE 'update' END AS action,
  CASE WHEN f.trip_key IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    CASE WHEN r.passenger_count IS DISTINCT FROM f.passenger_count THEN 'passenger_count' END,
    CASE WHEN r.payment_method IS DISTINCT FROM f.payment_method THEN 'payment_method' END,
    CASE WHEN r.fare_amount IS DISTINCT FROM f.fare_amount THEN 'fare_amount' END,
    CASE WHEN r.tip_amount IS DISTINCT FROM f.tip_amount THEN 'tip_amount' END,
    CASE WHEN r.tolls_amount IS DISTINCT FROM f.tolls_amount THEN 'tolls_amount' END,
    CASE WHEN r.tip_pct IS DISTINCT FROM f.tip_pct THEN 'tip_pct' END,
    CASE WHEN r.pickup_location_id IS DISTINCT FROM f.pickup_location_id THEN 'pickup_location_id' END,
    CASE WHEN r.dropoff_location_id IS DISTINCT FROM f.dropoff_location_id THEN 'dropoff_location_id' END
  ], lambda x: x IS NOT NULL) END AS changed
FROM revised r LEFT JOIN fact f ON f.trip_key = r.trip_key
UNION ALL
SELECT trip_key, 'rejected', CAST([] AS VARCHAR[]) FROM rejected
"""

# Reference SQL (DuckDB): revision lag and changed fields per month of issue.
REVISION_LAG_REPORT_SQL = f"""
WITH rev AS (SELECT DISTINCT * EXCLUDE (data_file_year, data_file_month) FROM trip_revisions),
keyed AS (
  SELECT {trip_key_sql("vendor_id", "pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount")} AS trip_key,
    CAST(date_trunc('month', timezone('UTC', revised_at)) AS DATE) AS revision_month,
    datesub('minute', timezone('UTC', pickup_datetime), timezone('UTC', revised_at)) AS lag_minutes,
    fare_amount, tip_amount, passenger_count,
    CASE payment_type WHEN '1' THEN 'credit_card' WHEN '2' THEN 'cash' WHEN '3' THEN 'no_charge'
         WHEN '4' THEN 'dispute' ELSE 'other' END AS payment_method
  FROM rev
),
fact AS ({FACT_ROWS_SQL})
SELECT k.revision_month, count(*) AS revisions, count(f.trip_key) AS matched_trips,
  count(*) - count(f.trip_key) AS new_trips,
  avg(k.lag_minutes) / 60 AS avg_lag_hours, max(k.lag_minutes) / 60 AS max_lag_hours,
  count(*) FILTER (WHERE f.trip_key IS NOT NULL AND k.fare_amount IS DISTINCT FROM f.fare_amount) AS fare_changed,
  count(*) FILTER (WHERE f.trip_key IS NOT NULL AND k.tip_amount IS DISTINCT FROM f.tip_amount) AS tip_changed,
  count(*) FILTER (WHERE f.trip_key IS NOT NULL AND k.passenger_count IS DISTINCT FROM f.passenger_count)
    AS passengers_changed,
  count(*) FILTER (WHERE f.trip_key IS NOT NULL AND k.payment_method IS DISTINCT FROM f.payment_method)
    AS payment_changed
FROM keyed k LEFT JOIN fact f ON f.trip_key = k.trip_key
GROUP BY k.revision_month
"""
