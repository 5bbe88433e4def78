"""A Merkle tree over a table, which proves of every row that it is unchanged.

Every row is a leaf: the digest of its values. The leaves of one part (such as a
language) are ordered; runs of `FAN` digests become one, level by level, until
the part has one. The parts' digests then form a tree of the same kind.

Only every third level is stored. To prove a leaf, the levels between are
computed again from the stored nodes below them, one aligned subtree of at most
512 nodes at a time; the siblings on the leaf's way up are returned and the
computed levels forgotten. Subtrees are dealt over all tasks, so neither a large
part nor the whole tree ever meets in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.ordering import placed
from meterflow.llm.storage import RunFolder

FAN = 8
LEVELS_APART = 3
SUBTREE = FAN**LEVELS_APART
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The joined digests left and right of a node in its run, one pair per level from the leaf up.
STEPS = "array<struct<left: string, right: string>>"


def row_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Hex SHA-256 of a row: each value as its UTF-8 size, a colon and the value, or '-' if null."""
    values = [F.col(f"`{name}`").cast("string") for name in fields]
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*sized), 256)


def _levels(digests: list[str], width: int) -> list[list[str]]:
    """The digests of an aligned subtree, level by level; `width` is the size of its whole lowest level."""
    levels = [digests]
    while width > 1 and len(levels) <= LEVELS_APART:
        below = levels[-1]
        runs = ("".join(below[i : i + FAN]) for i in range(0, len(below), FAN))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
        width = -(-width // FAN)
    return levels


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each subtree, read from rows that are sorted by part and subtree."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, subtree in groupby(rows, key=lambda row: (row["part"], row["subtree"])):
        yield list(subtree)


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top digest of every subtree, and how many nodes the level of these tops has."""
    for nodes in _subtrees(batches):
        first, top = nodes[0], _levels([node["digest"] for node in nodes], nodes[0]["size"])[-1][0]
        columns = [[first["part"]], [first["subtree"]], [-(-first["size"] // SUBTREE)], [top]]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["part", "position", "size", "digest"])


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps from every node of a subtree to the root; the first row holds those of the subtree's top."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([field for field in first.schema if field.name != "subtree"])
    for top, *nodes in _subtrees(chain([first], batches)):
        steps = []
        for level in _levels([node["digest"] for node in nodes], nodes[0]["size"])[:-1]:
            runs = [(i % FAN, level[i - i % FAN : i - i % FAN + FAN]) for i in range(len(level))]
            steps.append([{"left": "".join(run[:i]), "right": "".join(run[i + 1 :])} for i, run in runs])
        for i, node in enumerate(nodes):
            node["steps"] = [step[i // FAN**height] for height, step in enumerate(steps)] + top["steps"]
            node["subroot"], node["root"] = top["subroot"], top["root"]
        yield pa.RecordBatch.from_pylist(nodes, schema)


def _by_subtree(nodes: DataFrame, tops: DataFrame | None = None) -> DataFrame:
    """Rows dealt and sorted by subtree, each subtree's own top first."""
    rows = nodes.withColumn("subtree", F.floor(F.col("position") / SUBTREE))
    if tops is not None:
        tops = tops.select("part", F.col("position").alias("subtree"), "steps", "subroot", "root")
        rows = rows.unionByName(tops, allowMissingColumns=True)
    return rows.repartition("part", "subtree").sortWithinPartitions("part", "subtree", F.col("position").asc_nulls_first())


@dataclass
class Manifest:
    """The stored levels of the parts' trees and of the tree above them, lowest first.

    Levels hold part, position, size (nodes of the part on that level) and digest;
    the lowest also `item`: the document's id, or the part's name in the upper tree.
    """

    levels: list[DataFrame]
    upper: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole table; null for an empty one."""
        top = self.upper[-1].first()
        return top and top["digest"]


def _grow(leaves: DataFrame, folder: RunFolder, name: str) -> list[DataFrame]:
    """Store the leaves and every third level above them, until each part has one node."""
    levels = [folder.store(leaves, f"{name}-0")]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        rows = _by_subtree(levels[-1].select("part", "position", "size", "digest"))
        tops = rows.mapInArrow(_tops, "part string, position long, size long, digest string")
        levels.append(folder.store(tops, f"{name}-{len(levels)}"))
    return levels


def build_manifest(
    spark: SparkSession, docs: DataFrame, part: str = "lang", doc_id: str = "doc_id", fields: tuple[str, ...] = FIELDS
) -> Manifest:
    """Store the tree over all rows; leaves are ordered by doc_id inside each part.

    Nulls come first, as an id and as a part of their own. Rows that share an id
    are ordered by their digests; equal rows are leaves of their own. An empty
    table has no root. Columns outside `fields` are not read.
    """
    folder = RunFolder(spark, "merkle-manifest")
    digests = docs.select(
        F.col(part).cast("string").alias("part"), F.col(doc_id).cast("long").alias("item"), row_digest(fields).alias("digest")
    )
    order = [F.col("item").asc_nulls_first(), F.col("digest")]
    leaves = placed(folder.store(digests, "digests"), folder, "ordered", "part", order, ["item", "digest"])
    levels = _grow(leaves, folder, "level")
    parts = levels[-1].select(F.lit("all").alias("part"), F.col("part").alias("item"), "digest")
    parts = placed(parts, folder, "parts", "part", [F.col("item").asc_nulls_first()], ["item", "digest"])
    return Manifest(levels, _grow(parts, folder, "upper"))


def _ways_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes with their steps to the root, given those of each part's top."""
    for level in reversed(levels[:-1]):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in level.schema)
        rows = _by_subtree(level, tops)
        tops = rows.mapInArrow(_ways, f"{columns}, steps {STEPS}, subroot string, root string")
    return tops


def proofs(manifest: Manifest) -> DataFrame:
    """Per leaf: part, item, digest, steps to the root, subroot (its part's digest) and root.

    Further columns of the manifest's lowest level are kept.
    """
    top = manifest.upper[-1].select(
        "*", F.array().cast(STEPS).alias("steps"), F.col("digest").alias("subroot"), F.col("digest").alias("root")
    )
    parts = _ways_down(manifest.upper, top).select(F.col("item").alias("name"), "steps", "root")
    tops = manifest.levels[-1].join(parts, F.col("part").eqNullSafe(F.col("name"))).drop("name")
    return _ways_down(manifest.levels, tops.withColumn("subroot", F.col("digest")))


def folded(digest: Column, steps: Column) -> Column:
    """The root that a digest leads to over the given steps; null for a null digest."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def check_documents(
    manifest: Manifest, docs: DataFrame, doc_id: str = "doc_id", fields: tuple[str, ...] = FIELDS
) -> DataFrame:
    """What `proofs` returns, and per leaf whether the given table still proves it.

    `found` is the leaf's own digest if the table holds that very row, else the
    least digest of the rows that have its id and match no leaf, or null if there
    is none. `folded_root` is the root it leads to; `verified` says whether this
    is the manifest's. Rows that were added since prove nothing and are left out.
    """
    given = docs.select(F.col(doc_id).cast("long").alias("id"), row_digest(fields).alias("found")).distinct()
    leaves = manifest.levels[0]
    same = F.col("item").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("found"))
    other = given.join(leaves, same, "left_anti").groupBy("id").agg(F.min("found").alias("other"))
    leaves = leaves.join(given, same, "left").drop("id")
    leaves = leaves.join(other, F.col("item").eqNullSafe(F.col("id")), "left")
    leaves = leaves.withColumn("found", F.coalesce("found", "other")).drop("id", "other")
    checked = proofs(replace(manifest, levels=[leaves, *manifest.levels[1:]]))
    checked = checked.withColumn("folded_root", folded(F.col("found"), F.col("steps")))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
