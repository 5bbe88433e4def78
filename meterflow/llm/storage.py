"""Tables and files that one run of an operator keeps in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import fresh_run_dir


DELETE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class RunFolder:
    """A new folder below the shared checkpoint folder; tables written here cut lineage.

    An executor that is lost costs only its running tasks, since every later
    step reads these tables and not the lost machine's shuffle files. A step's
    shuffle files are deleted once its table is written.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = fresh_run_dir(spark, label)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read back."""
        path, conf = f"{self.path}/{name}", self.spark.conf
        before = conf.get(DELETE_SHUFFLE_FILES, "false")
        conf.set(DELETE_SHUFFLE_FILES, "true")
        try:
            df.select("*").write.option("compression", "zstd").parquet(path)
        finally:
            conf.set(DELETE_SHUFFLE_FILES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Delete a table stored here that nothing reads any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that the table does not have yet."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(docs: DataFrame, folder: RunFolder, row: str) -> DataFrame:
    """The table with a stored number per row, so equal rows and repeated ids stay apart.

    The numbers are written with the rows; a task that runs again reads the same ones.
    """
    return folder.store(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")


def spread(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Deal few rows that each stand for much work over many tasks; Spark would merge so little data into one."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def filter_batches(
    rows: DataFrame, keep: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Pass the table through a function that leaves rows out; columns may have any names, as 'a.b'."""
    plain = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    return plain.mapInArrow(keep, plain.schema).toDF(*rows.columns)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder given as URI or absolute path."""
    if "://" not in path and path.startswith("file:"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)
