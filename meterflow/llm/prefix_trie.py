"""The trie of conversations that begin alike, with what sharing each prefix would save.

A node of depth d is a distinct sequence of d first turns. The trie is built as
in a van Emde Boas layout: sequences are cut at half their depth, the cut
prefixes get names, the upper trie and the forests below it are built side by
side in the same way, and the totals of the lower parts are then added to the
upper ones. Run from the smallest parts upward, that is one join per doubling
of the depth, over all parts of one height at once; parts of `BLOCK` turns need
none. So neither a long conversation nor a common opening meets in one task.

Totals of a subtree need no walk through the trie. Every node belongs to its
smallest conversation, which passes all ancestors of the node; each conversation
brings the values of its own nodes to every place on its path, and the sum over
a node's conversations is the total of its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.ordering import placed
from meterflow.llm.storage import RunFolder

BLOCK = 8
ROOT = b""


def _name(value: Column) -> Column:
    """128 bits of a cryptographic digest; equal for equal values only."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def ordered_turns(conversations: DataFrame, folder: RunFolder) -> DataFrame:
    """(conv_id, depth, length, turn, bytes): each turn's place from 1, a name for its role and text, its text's size.

    Turns are ordered by their number (null first), those with equal numbers by
    role and text. Null roles and texts count as empty. Rows without conv_id are
    left out. Other columns are not read.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    size = F.octet_length("text")
    turn = _name(F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = placed(turns, folder, "turns", "conv_id", order, [turn.alias("name"), size.cast("long").alias("bytes")])
    return rows.select(
        "conv_id", (F.col("position") + 1).alias("depth"), F.col("size").alias("length"), F.col("name").alias("turn"), "bytes"
    )


def _join_halves(
    rows: DataFrame, longest: int, block: int, folder: RunFolder, name: str,
    merge: Callable[[DataFrame, DataFrame, int], DataFrame],
) -> DataFrame:
    """Merge the upper and lower halves of ever taller parts, until a part covers the longest sequence."""
    finished, height = [], block
    while height < longest:
        finished.append(rows.filter(F.col("length") <= height))
        place = (F.col("depth") - 1) % (2 * height)
        tall = rows.filter(F.col("length") > height).withColumn("part", F.floor((F.col("depth") - 1) / (2 * height)))
        merged = merge(tall.filter(place < height), tall.filter(place >= height), height)
        rows = folder.store(merged.select(*rows.columns), f"{name}-{height}")
        height *= 2
    return reduce(DataFrame.unionByName, finished, rows)


def _under_cut(upper: DataFrame, lower: DataFrame, height: int) -> DataFrame:
    """Name the nodes of the lower forests by the cut prefix that they hang from."""
    cuts = upper.filter(F.col("depth") % (2 * height) == height).select("conv_id", "part", F.col("node").alias("cut"))
    below = lower.join(cuts, ["conv_id", "part"])
    return upper.unionByName(
        below.withColumns({
            "node": _name(F.concat("cut", "node")),
            "parent": F.coalesce(_name(F.concat("cut", "parent")), F.col("cut")),
        }).drop("cut")
    )


def _add_lower(upper: DataFrame, lower: DataFrame, height: int) -> DataFrame:
    """Add what a sequence brings to its lower half to every place of its upper half."""
    tops = lower.filter((F.col("depth") - 1) % (2 * height) == height)
    tops = tops.select("conv_id", "part", F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    above = upper.join(tops, ["conv_id", "part"], "left").fillna(0, ["more_leaves", "more_saved"])
    return lower.unionByName(
        above.withColumns({
            "leaves": F.col("leaves") + F.col("more_leaves"), "saved": F.col("saved") + F.col("more_saved")
        }).drop("more_leaves", "more_saved")
    )


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring ids of one node to pieces of text."""
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        found = [(node, [i for _, i in ids]) for node, ids in groupby(rows, key=lambda row: row[0])]
        if found:
            yield pa.RecordBatch.from_pydict(
                {"node": [n for n, _ in found], "first": [i[0] for _, i in found], "ids": [",".join(map(str, i)) for _, i in found]}
            )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every node's pieces in their order, read one after another."""
    pieces = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))
    for node, group in groupby(pieces, key=lambda row: row[0]):
        digest = hashlib.sha256(next(group)[1].encode())
        for _, ids in group:
            digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def ends_digest(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of each node's conversation ids, ascending and joined by commas.

    Ids travel as joined pieces, so a node where very many conversations end
    costs one task little more than the hashing itself.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.mapInArrow(_id_lists, "node binary, first long, ids string")
    pieces = pieces.repartition("node").sortWithinPartitions("node", "first")
    return pieces.mapInArrow(_digests, "node binary, ends_sha256 string")


def build_trie(turns: DataFrame, folder: RunFolder, without_turns: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """The nodes of the trie of sequences given as `ordered_turns` returns them; see `conversation_trie`.

    `without_turns` holds the conv_id of conversations that have no turn.
    """
    in_part = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / block))
    so_far = F.collect_list(F.hex("turn")).over(in_part.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0))
    paths = turns.withColumn("so_far", so_far).select(
        "conv_id", "depth", "length", "bytes", _name(F.concat_ws("", "so_far")).alias("node"),
        F.when(F.size("so_far") > 1, _name(F.concat_ws("", F.slice("so_far", 1, F.size("so_far") - 1)))).alias("parent"),
    )
    paths = folder.store(paths, "paths")
    longest = paths.agg(F.max("length")).first()[0] or 0
    paths = _join_halves(paths, longest, block, folder, "names", _under_cut)

    nodes = paths.groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.any_value("bytes").alias("bytes"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
    )
    nodes = folder.store(nodes, "nodes")
    children = nodes.filter("depth > 1").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = folder.store(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "parents")

    own = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    brought = paths.select("conv_id", "depth", "length", "node").join(own, ["conv_id", "depth"], "left").fillna(0)
    from_here = in_part.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    brought = brought.withColumns({c: F.sum(c).over(from_here) for c in ("leaves", "saved")})
    if longest > block:
        brought = _join_halves(folder.store(brought, "brought"), longest, block, folder, "totals", _add_lower)
    totals = brought.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    nodes = folder.store(nodes.join(totals, "node"), "totalled")

    ends = paths.filter("depth = length").select("node", "conv_id")
    starts = paths.filter("depth = 1").select("conv_id")
    if without_turns is not None:
        ends = ends.unionByName(without_turns.select(F.lit(ROOT).alias("node"), "conv_id"))
        starts = starts.unionByName(without_turns.select("conv_id"))
    first, members = starts.agg(F.min("conv_id"), F.count("*")).first()
    root = nodes.filter("depth = 1").agg(
        F.count("*").alias("n_children"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    root = root.filter(F.lit(members > 0)).select(
        F.lit(ROOT).alias("node"), F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(members).cast("long").alias("n_convs"),
        "n_children", "n_leaves", "saved_tokens",
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = nodes.filter("depth = 1").withColumn("parent_conv_id", F.lit(first).cast("long"))
    deeper = nodes.filter("depth > 1").join(parents, "parent")
    whole = root.unionByName(top.select(*root.columns)).unionByName(deeper.select(*root.columns))
    none = F.lit(hashlib.sha256().hexdigest())
    whole = whole.join(ends_digest(ends), "node", "left")
    return whole.withColumn("ends_sha256", F.coalesce("ends_sha256", none))


def conversation_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations (conv_id, turn, role, text).

    Columns: node (an opaque name), conv_id (the smallest that begins so), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes of the subtree), saved_tokens (bytes of text that need no second
    computation if the subtree's prefixes are shared), ends_sha256 (digest of the
    ids of the conversations that end here).

    `ordered_turns` says how nulls, ties and further columns are treated. Repeated
    rows are further turns. An empty table gives no rows.
    """
    folder = RunFolder(spark, "conversation-trie")
    return build_trie(ordered_turns(conversations, folder), folder)
