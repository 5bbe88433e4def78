"""Merging the small files that monthly loads and late rows leave in a day-partitioned table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources import storage
from meterflow.sources.parts import DAY, MERGED, PartTable, day_of

FILE_BYTES = 128 << 20


def data_files(table: PartTable) -> dict[str, tuple[int, int]]:
    """The number and total size of the data files of each partition."""
    state, found = table.parts(), {}
    for part, folders in (state.folders if state else {}).items():
        sizes = [s for name in folders for s in storage.data_file_sizes(table.spark, f"{table.path}/{name}/{part}")]
        found[part] = (len(sizes), sum(sizes))
    return found


def compact(table: PartTable, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite the partitions that have more files than their size needs; returns their names.

    Each day ends in one file, or in one per ``file_bytes`` of its data. Days
    that were merged before and got no rows since are left as they are. The
    merged files count from one note on (see :class:`PartTable`), so a job that
    stops anywhere leaves the table as it was, and the next run does the work.
    """
    state, pieces = table.parts(), {}
    for part, (files, size) in data_files(table).items():
        wanted = max(1, math.ceil(size / file_bytes))
        merged = len(state.folders[part]) == 1 and state.folders[part][0].startswith(f"v={MERGED}")
        if files > wanted and not merged:
            pieces[part] = wanted
    if pieces:
        rows = table.read_parts({part: state.folders[part] for part in pieces})
        table.replace(_in_files(rows, pieces), kind=MERGED)
    return sorted(pieces)


def _in_files(rows: DataFrame, pieces: dict[str, int]) -> DataFrame:
    """Deal rows so that as many tasks write a day as it needs files.

    Most days need one. The large ones are named in the expression; a hash of
    the row decides which of their files takes it.
    """
    piece = F.lit(0)
    for part, wanted in pieces.items():
        if wanted > 1:
            same = F.col(DAY).eqNullSafe(F.lit(day_of(part)).cast("date"))
            piece = F.when(same, F.pmod(F.xxhash64(*rows.columns), F.lit(wanted)).cast("int")).otherwise(piece)
    return rows.repartition(DAY, piece).sortWithinPartitions(DAY)


def compaction_report(table: PartTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact the table; rows and data files of each day before and after it.

    Both states are read after the work is done, since a finished state stays readable.
    """
    before, files_before = table.parts(), data_files(table)
    compact(table, file_bytes)
    files_after = data_files(table)
    files = [(day_of(part), held, files_after[part][0]) for part, (held, _) in files_before.items()]
    files = table.spark.createDataFrame(files, "day string, files_before bigint, files_after bigint")
    days = files.select(F.col("day").cast("date").alias("day"), "files_before", "files_after")
    rows = table.read(before.number if before else None).select(DAY, F.lit(1).alias("old"))
    rows = rows.unionByName(table.read().select(DAY, F.lit(0).alias("old")))
    counts = rows.groupBy(DAY).agg(F.count_if(F.col("old") == 1).alias("rows_before"), F.count_if(F.col("old") == 0).alias("rows_after"))
    joined = counts.join(F.broadcast(days), F.col(DAY).eqNullSafe(F.col("day")))  # one row per calendar day
    return joined.select(DAY, "rows_before", "rows_after", "files_before", "files_after")
