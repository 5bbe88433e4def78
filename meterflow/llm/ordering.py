"""Places of rows inside ordered groups, for groups that may hold any share of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import RunFolder

# Spark numbers the rows of a partition in the low 33 bits of its increasing ids.
ROW_BITS = 33


def placed(
    rows: DataFrame, folder: RunFolder, name: str, group: str, order: list[Column], keep: list[Column | str]
) -> DataFrame:
    """The columns `keep`, with each row's `position` (from 0) in its group and the group's `size`.

    Rows are sorted over all tasks by group and order, so a large group lies in
    many partitions. What precedes a row is the rows before it in its partition
    and the group's rows in earlier ones; only those sums, one per group and
    partition, are brought together. A null group is a group like any other.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = folder.store(ordered.select(group, *keep, F.monotonically_increasing_id().alias("_at")), name)
    ordered = ordered.withColumn("_task", F.shiftright("_at", ROW_BITS))
    runs = ordered.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_run")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("rows")
    )
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_group", "_run", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    joined = ordered.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_run")))
    return joined.withColumn("position", F.col("_at") + F.col("_shift")).drop("_group", "_run", "_task", "_at", "_shift")
