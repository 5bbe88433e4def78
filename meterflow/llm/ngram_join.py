"""Join of documents whose sets of word n-grams overlap, and the groups they form.

Two sets with a Jaccard similarity of at least t share some of the first n-grams
of each in any fixed order. The order here puts rare n-grams first. Where a
document's first n-grams are still common, its prefix is made longer, and a
pair must then share correspondingly more of them; the length is the one with
the least estimated cost. Pairs that share enough are candidates.

Candidates that hang together form a family. Each family's sets are compared
exactly, in blocks: a family of any size is spread over many tasks, each set
travels once per block and no pair of documents is ever written out. An n-gram
in the prefixes of very many documents links each of them to one of them
instead of forming pairs; that makes the family larger, but loses no link.
Equal sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import components
from meterflow.llm.storage import RunFolder, free_name, numbered
from meterflow.llm.words import distinct_sets, mix, shingles, split_words, text_slices

MAX_SHARED = 16  # n-grams that a pair may be asked to share
COMMON = 16  # documents from which on an n-gram counts as common
COMMON_GRAMS = 1 << 20  # common n-grams that the order tells apart; the others count as rare
PAIRED = 32  # longest list of documents that is paired directly
BLOCK = 512
SMALL_TABLE = 1_000_000  # rows of four numbers each that may be sent to every executor


def gram_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bounds, values): the sorted distinct n-grams of each text."""
    for first, offsets, data in text_slices(column):
        yield first, *distinct_sets(*shingles(*split_words(offsets, data), words))


def _first_grams(bounds: np.ndarray, values: np.ndarray, percent: int) -> np.ndarray:
    """The lowest n-grams of each set: its prefix if all were equally common, and a quarter more."""
    size = np.diff(bounds)
    first = np.minimum(size, (size * (100 - percent) * 5 // 400) + MAX_SHARED)
    return values[np.arange(len(values)) - np.repeat(bounds[:-1], size) < np.repeat(first, size)]


def _common_grams(rows: DataFrame, words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams, numbers of documents) of the commonest n-grams, sorted; at most COMMON_GRAMS of them.

    Equally rare n-grams are ordered by value, so only each set's lowest values
    can come into its prefix; those are counted over all documents. The numbers
    only steer the order of n-grams: any order gives the same result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_first_grams(bounds, v, percent) for _, bounds, v in gram_sets(batch.column(0), words)]
            if values:
                grams, counts = np.unique(np.concatenate(values), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    counts = rows.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    common = counts.filter(F.col("n") >= COMMON).orderBy(F.desc("n"), "gram").limit(COMMON_GRAMS).toArrow().to_pandas()
    grams, n = common["gram"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    order = np.argsort(grams)
    return grams[order], n[order]


def _prefix(values: np.ndarray, documents: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """(n-grams to share, prefix) of one set, given in how many documents each n-gram is known to occur."""
    size = len(values)
    order = np.lexsort((values, documents))
    needed = -(-percent * size // 100)  # a similar set shares at least so many
    share = np.arange(1, min(MAX_SHARED, needed) + 1)
    candidates = np.cumsum(documents[order] + 1)[size - needed + share - 1] / share  # even a rare one may have a partner
    best = int(np.argmin(candidates + share))
    return int(share[best]), values[order[: size - needed + share[best]]]


def _signatures(spark: SparkSession, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: size, identity (two numbers) and prefix of its set of n-grams."""
    common = spark.sparkContext.broadcast(_common_grams(rows, words, percent))  # at most COMMON_GRAMS entries

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_documents = common.value
        for batch in batches:
            for first, bounds, values in gram_sets(batch.column(1), words):
                documents = np.zeros(len(values), np.int64)
                if len(known) and len(values):
                    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                    documents = np.where(known[at] == values, known_documents[at], 0)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(c)))]) for c in (1, 2)]
                identity = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                found = [_prefix(values[a:b], documents[a:b], percent) if b > a else (0, values[:0]) for a, b in spans]
                lengths = np.cumsum([0, *(len(p) for _, p in found)]).astype(np.int32)
                prefixes = np.concatenate([p for _, p in found]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(found)),
                        pa.array(np.diff(bounds)),
                        pa.array(identity[0]),
                        pa.array(identity[1]),
                        pa.array([s for s, _ in found], pa.int32()),
                        pa.ListArray.from_arrays(pa.array(lengths), pa.array(prefixes)),
                    ],
                    ["row", "size", "set_a", "set_b", "share", "prefix"],
                )

    schema = "row long, size long, set_a long, set_b long, share int, prefix array<long>"
    return rows.select("row", "text").mapInArrow(sign, schema)


def _candidates(sets: DataFrame, folder: RunFolder, percent: int) -> DataFrame:
    """Edges (a, b) such that any two similar sets are connected by them.

    Similar sets share at least as many prefix n-grams as one of the two asks
    for. Those with long lists are not paired: a pair is credited with as many
    of them as both have. A pair that shares no others has at least as many of
    them as the least that any set in such a list asks for; only such sets are
    linked to the list's first one.
    """
    grams = sets.select("node", "share", F.explode("prefix").alias("gram"))
    lists = grams.groupBy("gram").agg(
        F.count("*").alias("length"), F.min("node").alias("hub"), F.min("share").alias("least_share")
    )
    shared = grams.select("node", "gram").join(lists.filter("length > 1"), "gram")
    common = F.count(F.when(F.col("length") > PAIRED, 1)).alias("common")
    shared = folder.store(shared, "shared-grams")
    known = sets.select("node", "size", "share").join(shared.groupBy("node").agg(common), "node")
    shared = shared.join(known, "node")
    short = shared.filter(F.col("length") <= PAIRED)
    columns = ("node", "size", "share", "common")
    one, two = (short.select("gram", *[F.col(c).alias(c + x) for c in columns]) for x in ("_a", "_b"))
    asked = F.least("share_a", "share_b") - F.least("common_a", "common_b")
    pairs = (
        one.join(two, "gram")
        .filter("node_a < node_b")
        .filter(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        .groupBy("node_a", "node_b")
        .agg(F.count("*").alias("both"), F.first(asked).alias("asked"))
        .filter("both >= asked")
    )
    long = shared.filter(F.col("length") > PAIRED).filter("common >= least_share")
    hubs = long.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).unionByName(hubs)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each two sets."""
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    repeated = np.bincount(at, minlength=len(values)) > 1
    place = (np.cumsum(repeated) - 1)[at]
    keep = repeated[at]
    owner, place = owner[keep], place[keep]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(repeated.sum()), width):
        a, b = np.searchsorted(place, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], place[a:b] - start] = 1
        both += held @ held.T
    return both


def _links_of(percent: int):
    """Compare two blocks of a family (or one with itself): who is connected to whom, and by how many links."""

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        order = np.argsort(nodes)
        nodes, part = nodes[order], table["part"].to_numpy()[order]
        copies = table["copies"].to_numpy()[order].astype(float)
        packed = table["grams"].to_pylist()
        sets = [np.frombuffer(packed[i], np.uint64) for i in order]
        size = np.array([len(s) for s in sets], np.float64)
        both = _overlaps(sets).astype(np.float64)
        linked = 100 * both >= percent * (size[:, None] + size - both)
        np.fill_diagonal(linked, False)
        if table["i"][0].as_py() != table["j"][0].as_py():
            linked &= part[:, None] != part
        label = np.arange(len(nodes))
        while True:
            lower = np.minimum(label, np.where(linked, label, len(nodes)).min(axis=1))
            if (lower == label).all():
                break
            label = lower[lower]
        any_link = linked.any(axis=1)
        links = (linked @ copies).astype(np.int64)
        columns = [nodes[any_link], nodes[label][any_link], links[any_link]]
        return pa.table(dict(zip(("a", "b", "links"), map(pa.array, columns))))

    return compare


def _links(
    rows: DataFrame, families: DataFrame, sets: DataFrame, folder: RunFolder, words: int, percent: int
) -> DataFrame:
    """(a, b, links): each set with links, connected to one of its component; links add up over its lines."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = sets.select("node", "copies").join(families, F.col("node") == F.col("id")).join(sizes, "component")
    members = folder.store(members.select("node", "copies", "component", "blocks"), "members")
    wanted = members.withColumnRenamed("node", "row")  # joined before the sets are made, so these travel once
    if wanted.count() <= SMALL_TABLE:
        wanted = F.broadcast(wanted)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, values in gram_sets(batch.column(1), words):
                packed = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                known = [batch.column(c).slice(first, len(packed)) for c in ("row", "copies", "component", "blocks")]
                names = ["node", "copies", "component", "blocks", "grams"]
                yield pa.RecordBatch.from_arrays([*known, pa.array(packed, pa.binary())], names)

    wanted_rows = rows.select("row", "text").join(wanted, "row").select("row", "text", "copies", "component", "blocks")
    grams = wanted_rows.mapInArrow(pack, "node long, copies long, component long, blocks int, grams binary")
    part = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (
        grams.withColumn("part", part)
        .withColumn("other", other)
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
        .select("component", "i", "j", "part", "node", "copies", "grams")
    )
    found = blocks.groupBy("component", "i", "j").applyInArrow(_links_of(percent), "a long, b long, links long")
    return folder.store(found, "links")


def _groups(
    spark: SparkSession, rows: DataFrame, folder: RunFolder, words: int, percent: int
) -> DataFrame:
    """(row, n_shingles, component, n_links) of a numbered table (row, text)."""
    signed = folder.store(_signatures(spark, rows, words, percent), "signatures")
    alike = signed.filter("size > 0").groupBy("set_a", "set_b")
    first = [F.first(c).alias(c) for c in ("size", "share", "prefix")]
    prefixes = folder.store(alike.agg(F.min("row").alias("node"), F.count("*").alias("copies"), *first), "prefixes")
    signed = folder.store(signed.drop("share", "prefix"), "identities")
    folder.discard("signatures")
    sets = folder.store(prefixes.drop("size", "share", "prefix"), "sets")
    families = folder.store(components(_candidates(prefixes, folder, percent), folder, "families"), "family-members")
    for used in ("shared-grams", "prefixes"):
        folder.discard(used)
    links = _links(rows, families, sets, folder, words, percent)
    joined = components(links.select("a", "b"), folder, "groups")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    nodes = (
        sets.select("set_a", "set_b", "copies", F.col("node").alias("id"))
        .join(joined, "id", "left")
        .join(counts, "id", "left")
        .select(
            "set_a", "set_b", F.coalesce("component", "id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    # Empty texts have no set: each stands alone.
    key = [F.when(F.col("size") > 0, F.col(c)).alias(c) for c in ("set_a", "set_b")]
    return signed.select("row", F.col("size").alias("n_shingles"), *key).join(nodes, ["set_a", "set_b"], "left").select(
        "row", "n_shingles", F.coalesce("component", "row").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_documents(
    spark: SparkSession,
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id, n_links.

    Two rows link when their sets of distinct runs of `words` words share at
    least `percent` per cent of their union; a text of fewer words is one run.
    component_id is the smallest doc_id reachable by links, n_links the number
    of rows linked directly. Null and empty texts have no runs and link with
    nothing. Rows may repeat (equal rows link) and ids may be null (they are
    passed over for component_id). Other columns are not read.
    """
    folder = RunFolder(spark, "similar-documents")
    rows = numbered(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), folder, "row")
    found = rows.select("row", "doc_id").join(_groups(spark, rows, folder, words, percent), "row")
    found = folder.store(found, "found")
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component").select("doc_id", "n_shingles", "component_id", "n_links")


def drop_similar(
    spark: SparkSession,
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The table with one row of each group of linked rows: that of the smallest doc_id (null ids last).

    All columns stay as they are; rows without words all stay.
    """
    folder = RunFolder(spark, "drop-similar")
    row = free_name(docs, "row_number_")
    rows = numbered(docs, folder, row)
    slim = rows.select(F.col(row).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = slim.select("row", "doc_id").join(_groups(spark, slim, folder, words, percent), "row")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = found.groupBy("component").agg(F.min(rank).alias("best")).select(F.col("best.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
