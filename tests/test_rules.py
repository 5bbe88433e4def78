"""Business rules on small hand-made rows, including nulls and edge values."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from meterflow.functions import classify
from meterflow.functions.keys import surrogate_key
from meterflow.operators.dims import dim_pickup_zones, dim_time_of_day
from meterflow.operators.quality import duplicate_values, freshness, null_counts, unaccepted_values
from meterflow.operators.staging import clean_trips, reject_reason, staged_trips
from meterflow.schemas import SOURCE_SCHEMA

D = decimal.Decimal
UTC = dt.timezone.utc


def _raw(spark, rows):
    """Raw trip rows from partial dicts; unspecified columns are valid defaults."""
    base = {
        "vendor_id": "1",
        "pickup_datetime": dt.datetime(2022, 3, 1, 10, 0, 0),
        "dropoff_datetime": dt.datetime(2022, 3, 1, 10, 10, 0),
        "passenger_count": 1,
        "trip_distance": D("2.5"),
        "pickup_location_id": "132",
        "dropoff_location_id": "7",
        "rate_code": "1",
        "store_and_fwd_flag": "N",
        "payment_type": "1",
        "fare_amount": D("10"),
        "extra": D("0"),
        "mta_tax": D("0.5"),
        "tip_amount": D("2"),
        "tolls_amount": D("0"),
        "imp_surcharge": D("0.3"),
        "airport_fee": D("0"),
        "total_amount": D("12.8"),
        "data_file_year": 2022,
        "data_file_month": 3,
    }
    full = [tuple({**base, **r}[f.name] for f in SOURCE_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, SOURCE_SCHEMA)


def _values(df, column):
    """Values of one column, by name or position, in row order."""
    return [r[column] for r in df.collect()]


def test_time_of_day_bands(spark):
    hours = [0, 5, 6, 9, 10, 15, 16, 19, 20, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = _values(df.select(classify.time_of_day(F.col("h"))), 0)
    assert got == [
        "overnight", "overnight", "morning_rush", "morning_rush", "midday", "midday",
        "evening_rush", "evening_rush", "evening", "evening", "overnight",
    ]


def test_day_type_and_distance_and_payment(spark):
    days = spark.createDataFrame([(d,) for d in [1, 2, 6, 7, None]], "d int")
    assert _values(days.select(classify.day_type(F.col("d"))), 0) == [
        "weekend", "weekday", "weekday", "weekend", "weekday"
    ]
    miles = spark.createDataFrame(
        [(D(x) if x else None,) for x in ["0.99", "1", "4.99", "5", "14.99", "15", None]], "m decimal(38,9)"
    )
    assert _values(miles.select(classify.distance_category(F.col("m"))), 0) == [
        "short", "medium", "medium", "long", "long", "very_long", "very_long"
    ]
    codes = spark.createDataFrame([(c,) for c in ["1", "2", "3", "4", "5", "6", "0", None, " 1"]], "p string")
    assert _values(codes.select(classify.payment_method(F.col("p"))), 0) == [
        "credit_card", "cash", "no_charge", "dispute", "other", "other", "other", "other", "other"
    ]


def test_tip_pct_rounds_half_away_from_zero_and_only_for_card(spark):
    rows = [
        ("1", "10", "2"), ("1", "0", "2"), ("1", "-5", "2"), ("2", "10", "2"),
        ("1", "3", "1"), (None, "10", "2"), ("1", "8", "0.21"), ("1", "8", "-0.21"),
    ]
    df = spark.createDataFrame(
        [(p, D(f), D(t)) for p, f, t in rows], "p string, fare decimal(38,9), tip decimal(38,9)"
    )
    got = _values(df.select(classify.tip_pct(F.col("p"), F.col("tip"), F.col("fare"))), 0)
    # 0.21 / 8 = 2.625 % exactly: the half goes away from zero.
    assert got == [D("20.00"), None, None, None, D("33.33"), None, D("2.63"), D("-2.63")]


def test_outlier_limits_are_strict_and_nulls_are_not_outliers(spark):
    rows = [
        (300, "1", "1"), (301, "1", "1"), (1, "100", "1"), (1, "100.01", "1"),
        (1, "1", "500"), (1, "1", "500.01"), (None, None, None),
    ]
    df = spark.createDataFrame(
        [(m, D(d) if d else None, D(t) if t else None) for m, d, t in rows],
        "m bigint, d decimal(38,9), t decimal(38,9)",
    )
    got = _values(df.select(classify.is_outlier(F.col("m"), F.col("d"), F.col("t"))), 0)
    assert got == [False, True, False, True, False, True, False]


def test_borough_region_exact_text(spark):
    names = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR", "Unknown", "queens ", None]
    df = spark.createDataFrame([(n,) for n in names], "b string")
    assert _values(df.select(classify.borough_region(F.col("b"))), 0) == [
        "core", "outer", "outer", "outer", "outer", "unknown", "unknown", "unknown", "unknown"
    ]


def test_staging_drops_each_bad_row_with_its_first_reason(spark):
    raw = _raw(
        spark,
        [
            {"pickup_datetime": None},
            {"dropoff_datetime": None},
            {"trip_distance": D("0")},
            {"trip_distance": None},
            {"total_amount": D("-1")},
            {"passenger_count": 0},
            {"passenger_count": None},
            {"pickup_datetime": None, "trip_distance": D("0")},
            {},
        ],
    )
    assert clean_trips(raw).count() == 1
    reasons = _values(raw.select(reject_reason()), 0)
    assert reasons == [
        "null_pickup", "null_dropoff", "distance_not_positive", "distance_not_positive",
        "total_not_positive", "passengers_not_positive", "passengers_not_positive", "null_pickup", None,
    ]


def test_dedup_keeps_one_row_per_key_by_survivor_order(spark):
    raw = _raw(
        spark,
        [
            {},
            {},  # exact copy
            {"fare_amount": D("9"), "tip_amount": D("3")},  # same key, smaller fare: survives
            {"vendor_id": None},
            {"vendor_id": None},
            {"vendor_id": "NULL"},
            {"vendor_id": " 1"},
        ],
    )
    staged = staged_trips(raw)
    assert staged.count() == 4
    kept = staged.where(F.col("vendor_id") == "1").select("fare_amount", "tip_amount").first()
    assert kept == (D("9.000000000"), D("3.000000000"))


def test_duration_is_whole_minutes_truncated_toward_zero(spark):
    start = dt.datetime(2022, 3, 13, 0, 0, 59)
    raw = _raw(
        spark,
        [
            {"pickup_datetime": start, "dropoff_datetime": dt.datetime(2022, 3, 13, 0, 1, 1)},
            {"pickup_datetime": dt.datetime(2022, 3, 13, 0, 5, 0), "dropoff_datetime": dt.datetime(2022, 3, 13, 0, 3, 30)},
            {"pickup_datetime": dt.datetime(2022, 3, 13, 1, 30), "dropoff_datetime": dt.datetime(2022, 3, 13, 3, 30)},
        ],
    )
    got = sorted(_values(clean_trips(raw), "trip_duration_minutes"))
    assert got == [-1, 0, 120]


def test_time_parts_are_utc(spark):
    raw = _raw(spark, [{"pickup_datetime": dt.datetime(2022, 1, 1, 23, 30), "dropoff_datetime": dt.datetime(2022, 1, 2, 0, 5)}])
    row = clean_trips(raw).select("pickup_date", "pickup_hour", "pickup_day_of_week").first()
    assert row == (dt.date(2022, 1, 1), 23, 7)


def test_surrogate_key_text_rules(spark):
    rows = [
        (None, dt.datetime(2022, 3, 1, 10, 0, 0), dt.datetime(2022, 3, 1, 10, 0, 0, 500000), D("1.5"), D("12")),
        ("NULL", dt.datetime(2022, 3, 1, 10, 0, 0), dt.datetime(2022, 3, 1, 10, 0, 0, 500000), D("1.5"), D("12")),
        ("1", dt.datetime(2022, 3, 1, 10, 0, 0), None, D("-3.25"), D("0")),
    ]
    df = spark.createDataFrame(
        rows,
        "vendor_id string, pickup_at timestamp, dropoff_at timestamp, "
        "trip_distance_miles decimal(38,9), total_amount decimal(38,9)",
    )
    keys = _values(df.select(surrogate_key(df, df.columns)), 0)
    import hashlib

    expected_first = hashlib.md5(
        "NULL|2022-03-01 10:00:00+00|2022-03-01 10:00:00.5+00|1.5|12".encode()
    ).hexdigest()
    expected_third = hashlib.md5("1|2022-03-01 10:00:00+00|NULL|-3.25|0".encode()).hexdigest()
    assert keys == [expected_first, expected_first, expected_third]


def test_freshness_limits(spark):
    newest = dt.datetime(2022, 6, 30, 0, 0, 0)
    df = spark.createDataFrame([(newest,)], "pickup_datetime timestamp")
    cases = [
        (dt.timedelta(hours=24), "pass"),
        (dt.timedelta(hours=24, seconds=1), "warn"),
        (dt.timedelta(hours=48), "warn"),
        (dt.timedelta(hours=48, seconds=1), "error"),
        (dt.timedelta(hours=-5), "pass"),
    ]
    for age, status in cases:
        row = freshness(df, "pickup_datetime", newest + age).first()
        assert row["status"] == status
        assert row["age_seconds"] == int(age.total_seconds())
    empty = spark.createDataFrame([], "pickup_datetime timestamp")
    assert freshness(empty, "pickup_datetime", newest).first()["status"] == "error"


def test_generic_tests_ignore_nulls_where_declared(spark):
    df = spark.createDataFrame([("7",), ("7",), (" 7",), (None,), (None,), ("9",)], "v string")
    assert duplicate_values(df, "v").collect() == [("7", 2)]
    stray = {r[0]: r[1] for r in unaccepted_values(df, "v", ["7", "9"]).collect()}
    assert stray == {" 7": 1}
    nulls = {r["column_name"]: r["failures"] for r in null_counts(df, ["v"]).collect()}
    assert nulls == {"v": 2}


def test_zone_dimension_keeps_one_row_per_id(spark):
    # Made-up zone list: one id listed twice with a differing name.
    zones = spark.createDataFrame(
        [("4", "Alphabet City", "Manhattan", None), ("4", "ALPHABET CITY ", "Manhattan", None),
         ("1", "Airport", "EWR", None), ("265", None, None, None)],
        "zone_id string, zone_name string, borough string, zone_geom string",
    )
    dim = {r["zone_id"]: (r["zone_name"], r["borough_region"]) for r in dim_pickup_zones(zones).collect()}
    assert dim == {"4": ("ALPHABET CITY ", "core"), "1": ("Airport", "unknown"), "265": (None, "unknown")}


def test_time_of_day_dimension(spark):
    rows = dim_time_of_day(spark).orderBy("sort_order").collect()
    assert [r["time_of_day"] for r in rows] == ["morning_rush", "midday", "evening_rush", "evening", "overnight"]
    assert dim_time_of_day(spark).schema["sort_order"].dataType.simpleString() == "int"


def test_declared_schema_mismatch_fails(spark, tmp_path_factory):
    from meterflow.sources.tables import SchemaMismatch, read_source

    folder = str(tmp_path_factory.mktemp("bad-source"))
    bad = _raw(spark, [{}]).withColumn("trip_distance", F.col("trip_distance").cast("string"))
    bad.write.mode("overwrite").parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_source(spark, folder)


def test_hot_key_keeps_one_survivor_and_counts_every_copy(spark):
    from meterflow.operators.revisions import latest_trip_revisions
    from meterflow.operators.staging import dedup_raw_by_key

    # One natural key repeated 6,000 times over eight partitions, some copies
    # differing in fare, next to a few ordinary trips.
    hot = [{"fare_amount": D("10")}] * 5000 + [{"fare_amount": D("9.5")}] * 1000
    other = [{"pickup_location_id": str(z), "total_amount": D(str(20 + z))} for z in range(5)]
    raw = _raw(spark, hot + other).repartition(8)
    deduped = dedup_raw_by_key(raw)
    rows = {r["total_amount"]: (r["copies"], r["fare_amount"]) for r in deduped.collect()}
    assert rows[D("12.8")] == (6000, D("9.5"))
    assert sorted(c for c, _ in rows.values()) == [1, 1, 1, 1, 1, 6000]
    assert staged_trips(raw).count() == 6
    stamped = raw.drop("data_file_year", "data_file_month").withColumns(
        {"revised_at": F.lit(dt.datetime(2022, 4, 1)).cast("timestamp"), "data_file_year": F.lit(2022).cast("bigint"),
         "data_file_month": F.lit(4).cast("bigint")}
    )
    latest = {r["total_amount"]: (r["revisions"], r["fare_amount"]) for r in latest_trip_revisions(stamped).collect()}
    assert latest[D("12.8")] == (2, D("9.5"))


def test_newest_revision_wins_over_survivor_order(spark):
    from meterflow.operators.revisions import latest_trip_revisions

    rows = _raw(spark, [{"fare_amount": D("9")}, {"fare_amount": D("11")}, {"fare_amount": D("11")}])
    stamps = F.when(F.col("fare_amount") == D("11"), F.lit(dt.datetime(2022, 5, 1))).otherwise(
        F.lit(dt.datetime(2022, 4, 1))
    )
    latest = latest_trip_revisions(rows.withColumn("revised_at", stamps.cast("timestamp"))).collect()
    assert [(r["fare_amount"], r["revisions"]) for r in latest] == [(D("11"), 2)]


def test_zone_pair_outliers_against_brute_force(spark):
    from meterflow.operators.analytics import zone_pair_outliers

    # (pickup, drop-off, band, trips, miles per trip, fare per trip)
    groups = [("1", str(z), "short", 10, "2", "10") for z in range(10, 20)]
    groups += [
        ("2", "3", "short", 10, "2", "50"),  # five times the band: listed
        ("4", "5", "short", 12, "2", "1"),  # far below the band: listed
        ("6", "7", "short", 9, "2", "50"),  # too few trips
        (None, "8", "short", 10, "2", "40"),  # unknown pickup zone, still a pair
        ("1", "10", "long", 10, "20", "60"),
    ]
    rows = [
        (pu, do, band, D(miles), D(fare))
        for pu, do, band, n, miles, fare in groups
        for _ in range(n)
    ]
    fact = spark.createDataFrame(
        rows,
        "pickup_location_id string, dropoff_location_id string, trip_distance_category string, "
        "trip_distance_miles decimal(38,9), fare_amount decimal(38,9)",
    )
    band_rate = {}
    for band in {g[2] for g in groups}:
        members = [g for g in groups if g[2] == band]
        band_rate[band] = sum(n * float(f) for *_, n, _, f in members) / sum(n * float(m) for *_, n, m, _ in members)
    def as_text(key):
        return tuple("" if v is None else v for v in key)

    expected = sorted(
        (
            (pu, do, band)
            for pu, do, band, n, miles, fare in groups
            if n >= 10 and not (0.5 < float(fare) / float(miles) / band_rate[band] < 2.0)
        ),
        key=as_text,
    )
    got = sorted(
        (
            (r["pickup_location_id"], r["dropoff_location_id"], r["trip_distance_category"])
            for r in zone_pair_outliers(fact).collect()
        ),
        key=as_text,
    )
    assert got == expected
    assert ("2", "3", "short") in got and ("4", "5", "short") in got and (None, "8", "short") in got
    assert ("6", "7", "short") not in got and ("1", "10", "short") not in got
