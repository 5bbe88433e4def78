"""Session settings the pipeline relies on and where it keeps its tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Calendar parts (date, hour, weekday) of a pickup are defined in UTC.
SESSION_TIME_ZONE = "UTC"
SPLIT_BYTES = 32 << 20
SHUFFLE_PIECES = 200


def configure_session(spark: SparkSession) -> SparkSession:
    """Evaluate dates and hours in UTC, whatever zone the cluster runs in, and casts by the ANSI rules.

    Surrogate keys are made of casts to text, which differ without those rules.

    Spark's map-side cut of ``row_number() = 1`` (the partial window group
    limit) stays on: one trip key may repeat a great many times (a file
    loaded over and over), and the cut turns those copies into one row per
    map task before the shuffle, so no single task receives the whole group.

    Trips take about twelve times as much memory as room in a file, and that cut sorts
    them where they are read. Small splits keep what one task sorts small. After a
    shuffle the same holds: it starts with many pieces, which Spark merges up to its
    advisory size, so a task does not take in more because the cluster has few cores.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    pieces = max(SHUFFLE_PIECES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", pieces)
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.ansi.enabled", "true")
    return spark


def utc_time(moment: dt.datetime) -> Column:
    """A timestamp literal; a time without a zone is in UTC, wherever the driver runs."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Intermediate and demonstration tables are written below it, so every
    executor sees them and no machine-local folder is ever used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured is None:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured is None:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        configured = current
    return configured.rstrip("/")


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/meterflow-{label}-{uuid.uuid4().hex[:12]}"
