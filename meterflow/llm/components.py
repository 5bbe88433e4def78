"""Connected components of a large graph, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import RunFolder


def components(edges: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """(id, component) of every id on an edge (a, b); component is its smallest reachable id.

    Each round links all larger neighbours of an id, then all smaller ones, to
    the smallest; after about log(size) rounds every component is a star. The
    edges are written after each round, so no round reads an earlier one's shuffle.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, before, turn = folder.store(edges, f"{name}-0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct()
        edges = folder.store(small, f"{name}-{turn}")
        folder.discard(f"{name}-{turn - 1}")
