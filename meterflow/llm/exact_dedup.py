"""Exact de-duplication by naming text blocks with integers until each document has one name.

Texts are compared without white space. Each text is cut into blocks of a
fixed number of characters. The distinct blocks are sorted and numbered; then
adjacent numbers are paired and the distinct pairs numbered in turn, until one
number per document is left. Two documents share it exactly when their texts
are equal: numbers stand for contents, never for hashes.

Blocks travel once, as distinct values. Documents look their numbers up by a
128-bit key of the block, after a check that no two blocks share a key; if two
ever do, other keys are taken. So a third of all rows may hold one text: each
map task sends its blocks once, and the look-up joins integers only, which
Spark can split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import RunFolder, free_name, numbered

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_CHARS = 2048


def block_key(block: Column, seed: int) -> Column:
    """128 bits that stand for a block while its number is looked up."""
    return F.struct(
        F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b")
    )


def _numbered_values(values: DataFrame, number: str) -> DataFrame:
    """Distinct rows, sorted in their partitions, with a number that no other row has."""
    distinct = values.distinct()
    return distinct.sortWithinPartitions(*distinct.columns).withColumn(number, F.monotonically_increasing_id())


def _name_blocks(
    texts: DataFrame, folder: RunFolder, block_chars: int, key: Callable[[Column, int], Column]
) -> DataFrame:
    """(row, pos, cells, name): the number of every block of every text."""
    found = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = texts.select("row", F.when(F.length("text") == 0, F.array(F.lit(""))).otherwise(found).alias("blocks"))
    seed = 0
    while True:
        values = blocks.select(F.explode("blocks").alias("block"))
        named = _numbered_values(values, "name").select(key(F.col("block"), seed).alias("key"), "name")
        names = folder.store(named, f"blocks-{seed}")
        if names.groupBy("key").count().filter("count > 1").isEmpty():
            break
        seed += 1
    keys = F.transform("blocks", lambda block: key(block, seed))
    cells = blocks.select("row", F.size("blocks").alias("cells"), F.posexplode(keys).alias("pos", "key"))
    return folder.store(cells.join(names, "key").select("row", "pos", "cells", "name"), "names-0")


def _name_pairs(names: DataFrame, folder: RunFolder, level: int) -> DataFrame:
    """Halve each document's numbers: adjacent pairs get one number; a last odd one pairs with none."""
    even = F.col("pos") % 2 == 0
    pairs = names.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
        F.ceil(F.first("cells") / 2).cast("int").alias("cells"),
        F.max(F.when(even, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
    )
    pairs = folder.store(pairs, f"pairs-{level}")
    numbers = folder.store(_numbered_values(pairs.select("left", "right"), "name"), f"pair-names-{level}")
    return folder.store(pairs.join(numbers, ["left", "right"]).select("row", "pos", "cells", "name"), f"names-{level}")


def name_texts(
    texts: DataFrame,
    folder: RunFolder,
    block_chars: int = BLOCK_CHARS,
    key: Callable[[Column, int], Column] = block_key,
) -> DataFrame:
    """(row, level, name) per row of (row, text); level and name are equal exactly for equal texts."""
    names, level = _name_blocks(texts, folder, block_chars, key), 0
    longest = names.agg(F.max("cells")).first()[0] or 1
    done = names.filter("cells = 1").select("row", F.lit(0).alias("level"), "name")
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        names = _name_pairs(names.filter("cells > 1"), folder, level)
        done = done.unionByName(names.filter("cells = 1").select("row", F.lit(level).alias("level"), "name"))
    return done


def _decisions(docs: DataFrame, folder: RunFolder, row: str, doc_id: str, text: str) -> DataFrame:
    """One line per numbered row: its group's survivor and size."""
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(row).alias("row"), F.regexp_replace(whole, WHITE_SPACE, "").alias("text"))
    facts = docs.select(
        F.col(row).alias("row"), F.col(doc_id).alias("doc_id"), F.length(whole).alias("points"),
        F.sha2(F.regexp_replace(whole, WHITE_SPACE, ""), 256).alias("text_sha256"),
    )
    rows = folder.store(facts.join(name_texts(texts, folder), "row"), "identified")
    # The longest original stays, then the smallest doc_id (null ids last), then the first row.
    rank = F.struct(-F.col("points"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = rows.groupBy("level", "name").agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, ["level", "name"]).select(
        "row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
    )


def exact_copies(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept, text_sha256 (of the text without white space).

    Null texts count as empty, and all empty texts are equal. Rows may repeat:
    of rows alike in all respects one is kept. An empty table gives no rows.
    Other columns of the table are not read.
    """
    folder = RunFolder(spark, "exact-copies")
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _decisions(numbered(slim, folder, "row"), folder, "row", "doc_id", "text").drop("row")


def drop_copies(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The table without the rows whose text an earlier-ranked row holds; all columns stay as they are."""
    folder = RunFolder(spark, "drop-copies")
    row = free_name(docs, "row_number_")
    rows = numbered(docs, folder, row)
    kept = _decisions(rows, folder, row, doc_id, text).filter("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
