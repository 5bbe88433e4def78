"""Source files whose columns changed are converted without loss, or refused by name. The files are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.config import fresh_run_dir
from meterflow.sources.file_loads import load_files

DECLARED = "at timestamp, riders bigint, miles decimal(38,9), note string"


def load(spark, *files):
    folder = fresh_run_dir(spark, "source-files")
    paths = [f"{folder}/{i}" for i in range(len(files))]
    for path, rows in zip(paths, files):
        rows.write.parquet(path)
    written = []
    report = load_files(spark, paths, StructType.fromDDL(DECLARED), written.append)
    rows = written[0].collect() if written else []
    return [tuple(r) for r in rows], {paths.index(r["file"]): r.asDict() for r in report.collect()}


def test_changed_columns_are_matched_and_converted(spark):
    moment = dt.datetime(2022, 3, 1, 12, 30, 0, 123456)
    same = spark.createDataFrame([(moment, 2, Decimal("1.5"), "a")], DECLARED)
    other = same.select(
        F.lit(1).alias("EXTRA"), F.lit("12.340000000").alias("MILES"), F.lit("3").alias("Riders"),
        F.col("at").cast("timestamp_ntz").alias("AT"),
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows, report = load(spark, same, other)
    assert sorted(rows) == [(moment, 2, Decimal("1.5"), "a"), (moment, 3, Decimal("12.34"), None)]
    assert (report[0]["status"], report[0]["converted"], report[0]["missing"]) == ("loaded", [], [])
    assert (report[1]["missing"], report[1]["extra"]) == (["note"], ["EXTRA"])
    assert report[1]["converted"] == ["at", "riders", "miles"]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        written = []
        folder = fresh_run_dir(spark, "source-files")
        spark.sql("SELECT TIMESTAMP_NTZ'2022-03-01 12:30:00' AS at").write.parquet(folder)
        load_files(spark, [folder], StructType.fromDDL(DECLARED), written.append)
        assert written[0].select(F.unix_seconds("at")).first()[0] == 1646137800
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_files_that_would_lose_something_are_refused(spark):
    values = {"n/a": "miles", "1.0000000001": "miles", "1e3": "miles", "": "miles", "2.5": "riders", "99999999999999999999": "riders"}
    files = [spark.createDataFrame([(value,), (None,), ("7",)], f"{column} string") for value, column in values.items()]
    files.append(spark.createDataFrame([(0.1 + 0.2,)], "miles double"))
    files.append(spark.createDataFrame([("x",)], "at string"))
    files.append(spark.createDataFrame([(5, 1.25)], "riders int, miles double"))
    rows, report = load(spark, *files)
    columns = [*values.values(), "miles", "at"]
    assert [report[i]["faults"] for i in range(len(columns))] == [[column] for column in columns]
    assert {report[i]["status"] for i in range(len(columns))} == {"refused"}
    assert rows == [(None, 5, Decimal("1.25"), None)]
