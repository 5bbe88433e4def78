"""Small file-system helpers over the cluster's Hadoop file system.

They work on any store Spark writes to (HDFS, object stores, local disk),
because they go through the same Hadoop ``FileSystem`` as Spark's writers.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def rows_observed(observed: Observation) -> int:
    """The observed number of rows; Spark reports no figures for a write that it knows to be empty."""
    try:
        return int(observed.get.get("rows", 0))
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return 0


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly below ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())


def data_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of each Parquet file directly below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return [s.getLen() for s in fs.listStatus(hpath) if s.getPath().getName().endswith(".parquet")]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, which appears whole or not at all."""
    fs, target = _fs_and_path(spark, path)
    _, unfinished = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(unfinished)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(unfinished, target):
        raise FileExistsError(f"{path} was written by another job")
