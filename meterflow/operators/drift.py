"""How the values of each raw column move from one source file month to the next.

Fixed data tests let a changed meter or coding through as long as every value
is allowed. A shift of the values between two files shows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from meterflow.schemas import TRIP_FIELDS

FILE = ["data_file_year", "data_file_month"]


def _value(field: StructField) -> Column:
    """A column's name and value; the value is a text or a number."""
    text = isinstance(field.dataType, StringType)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        (F.col(field.name) if text else F.lit(None)).cast("string").alias("text"),
        (F.lit(None) if text else F.col(field.name)).cast("decimal(38,9)").alias("number"),
    )


def source_drift_report(raw: DataFrame) -> DataFrame:
    """Per source file month and trip column: rows, share of nulls, and shift against the file before.

    For texts, shift is the share of values that would have to change to turn
    one file's distribution into the other's. For numbers it is the largest
    difference between the shares of values up to some number. It is null for
    the first file, and where one of the two files has no value.

    Rows are counted per value before anything else, inside the map tasks too.
    So the sort of the running totals handles different values of a column,
    never rows. Each count is used twice, for its own file and as the past of the next one,
    which spares a join of neighbouring files.
    """
    later = F.lead(F.struct(*FILE)).over(Window.orderBy(*FILE))  # one row per file month
    files = raw.select(*FILE).distinct().select(*FILE, later.alias("later"))
    columns = [_value(f) for f in TRIP_FIELDS if not isinstance(f.dataType, TimestampType)]
    values = raw.select(*FILE, F.explode(F.array(*columns)).alias("value"))
    counts = values.groupBy(*FILE, "value.column_name", "value.text", "value.number").agg(F.count("*").alias("n"))

    none = F.lit(0).cast("bigint")
    here = F.struct(F.struct(*FILE).alias("file"), F.col("n").alias("now"), none.alias("before"))
    after = F.struct(F.col("later").alias("file"), none.alias("now"), F.col("n").alias("before"))
    uses = counts.join(F.broadcast(files), FILE).select(
        "column_name", "text", "number", F.explode(F.array(here, after)).alias("use")
    )
    pairs = (
        uses.where("use.file IS NOT NULL")
        .groupBy("use.file", "column_name", "text", "number")
        .agg(F.sum("use.now").alias("now"), F.sum("use.before").alias("before"))
    )

    known = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    all_values = Window.partitionBy("file", "column_name")
    up_to = all_values.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(count: str, window: Window | None = None) -> Column:
        own = F.when(known, F.col(count)).otherwise(0)
        part = own if window is None else F.sum(own).over(window)
        return part.cast("double") / F.nullif(F.sum(own).over(all_values), F.lit(0))

    moved = pairs.select(
        "file",
        "column_name",
        "now",
        F.when(~known, F.col("now")).otherwise(0).alias("nulls"),
        F.col("text").isNotNull().alias("is_text"),
        F.abs(share("now") - share("before")).alias("moved"),
        F.abs(share("now", up_to) - share("before", up_to)).alias("moved_up_to"),
    )
    return moved.groupBy("file", "column_name").agg(
        F.sum("now").alias("rows"),
        (F.sum("nulls") / F.sum("now")).alias("null_share"),
        F.when(F.bool_or("is_text"), F.sum("moved") / 2).otherwise(F.max("moved_up_to")).alias("shift"),
    ).select("file.*", "column_name", "rows", "null_share", "shift")


SOURCE_DRIFT_REPORT_SQL = """
WITH files AS (
    SELECT data_file_year, data_file_month, count(*) AS n,
           row_number() OVER (ORDER BY data_file_year, data_file_month) AS file
    FROM raw_trips GROUP BY data_file_year, data_file_month
),
trips AS (SELECT file, raw_trips.* FROM raw_trips JOIN files USING (data_file_year, data_file_month)),
texts AS (
    UNPIVOT (SELECT file, vendor_id, pickup_location_id, dropoff_location_id, rate_code, store_and_fwd_flag,
                    payment_type FROM trips)
    ON COLUMNS(* EXCLUDE file) INTO NAME column_name VALUE value
),
numbers AS (
    UNPIVOT (SELECT file, passenger_count::DECIMAL(38, 9) AS passenger_count, trip_distance, fare_amount, extra, mta_tax,
                    tip_amount, tolls_amount, imp_surcharge, airport_fee, total_amount FROM trips)
    ON COLUMNS(* EXCLUDE file) INTO NAME column_name VALUE value
),
filled AS (
    SELECT file, column_name, count(*) AS n FROM (
        SELECT file, column_name FROM texts UNION ALL SELECT file, column_name FROM numbers
    ) GROUP BY ALL
),
text_shares AS (
    SELECT file, column_name, value, count(*) / any_value(n) AS share
    FROM texts JOIN filled USING (file, column_name) GROUP BY ALL
),
number_shares AS (
    SELECT file, column_name, value, count(*) / any_value(n) AS share
    FROM numbers JOIN filled USING (file, column_name) GROUP BY ALL
),
text_shifts AS (
    SELECT file, column_name, sum(abs(change)) / 2 AS shift FROM (
        SELECT file, column_name, value, sum(share) AS change FROM (
            SELECT * FROM text_shares
            UNION ALL SELECT file + 1, column_name, value, -share FROM text_shares
        ) GROUP BY ALL
    ) GROUP BY ALL
),
points AS (
    SELECT DISTINCT file + later AS file, column_name, value FROM number_shares, (VALUES (0), (1)) AS t(later)
),
number_shifts AS (
    SELECT file, column_name, max(abs(change)) AS shift FROM (
        SELECT p.file, p.column_name, p.value, sum(CASE WHEN s.file = p.file THEN s.share ELSE -s.share END) AS change
        FROM points p JOIN number_shares s
          ON s.column_name = p.column_name AND s.file IN (p.file, p.file - 1) AND s.value <= p.value
        GROUP BY ALL
    ) GROUP BY ALL
),
names AS (
    SELECT unnest(['vendor_id', 'passenger_count', 'trip_distance', 'pickup_location_id', 'dropoff_location_id', 'rate_code',
                   'store_and_fwd_flag', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                   'imp_surcharge', 'airport_fee', 'total_amount']) AS column_name
)
SELECT f.data_file_year, f.data_file_month, c.column_name, f.n AS rows,
       (f.n - coalesce(now.n, 0)) / f.n AS null_share,
       CASE WHEN now.n > 0 AND before.n > 0 THEN coalesce(t.shift, s.shift) END AS shift
FROM files f CROSS JOIN names c
LEFT JOIN filled now ON now.file = f.file AND now.column_name = c.column_name
LEFT JOIN filled before ON before.file = f.file - 1 AND before.column_name = c.column_name
LEFT JOIN text_shifts t ON t.file = f.file AND t.column_name = c.column_name
LEFT JOIN number_shifts s ON s.file = f.file AND s.column_name = c.column_name
"""
