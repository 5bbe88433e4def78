"""The manifest equals a tree built in memory, and finds every changed row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from meterflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, part string, size long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and per lowest node what stands left and right of its way up."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, places):
            run, at = nodes[place - place % 8 : place - place % 8 + 8], place % 8
            way.append(("".join(run[:at]), "".join(run[at + 1 :])))
        places = [place // 8 for place in places]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def made_up_rows() -> list[tuple]:
    """One part of more than 512 rows, small ones, one of a single row, and one without a name."""
    rows = [(i, "s", "en", i, f"text {i} ü", "x", 1) for i in range(700)]
    rows += [(1000 + i, None, f"l{i % 11}", None, None, "x", 1) for i in range(60)] + [(2000, "s", "one", 1, "", "x", 1)]
    return rows + [(3000 + i, "s", None, 1, "t", "x", 1) for i in range(9)]


def test_proofs_equal_a_tree_built_in_memory(spark):
    rows = made_up_rows()
    checked = merkle.check_documents(
        merkle.build_manifest(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)),
        spark.createDataFrame([(*r[:4], "changed", *r[5:]) if r[0] % 7 == 0 else r for r in rows if r[0] != 5], SCHEMA),
    )
    parts = {}
    for row in sorted(rows):
        parts.setdefault(row[2], []).append(row)
    names = sorted(parts, key=lambda name: (name is not None, name or ""))
    trees = {name: tree([leaf(row) for row in parts[name]]) for name in names}
    root, upper = tree([trees[name][0] for name in names])
    expected = {
        row[0]: (leaf(row), trees[name][0], root, way + above)
        for name, above in zip(names, upper)
        for row, way in zip(parts[name], trees[name][1])
    }
    found = checked.collect()
    assert len(found) == len(rows)
    for row in found:
        steps = [(step["left"], step["right"]) for step in row["steps"]]
        assert (row["digest"], row["subroot"], row["root"], steps) == expected[row["item"]]
        assert row["verified"] == (row["item"] % 7 != 0 and row["item"] != 5)
        assert (row["folded_root"] is None) == (row["item"] == 5)


@pytest.mark.parametrize("rows", [[(None, None, None, None, None, None, None)], [(1, "s", "en", 1, "t", "x", 1)] * 20])
def test_repeated_and_null_rows_are_leaves(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle.build_manifest(spark, table)
    checked = merkle.check_documents(manifest, table)
    assert checked.count() == len(rows) == checked.filter("verified").count()
    assert manifest.root() == tree([leaf(row) for row in rows])[0]


def test_an_empty_table_has_no_root(spark):
    table = spark.createDataFrame([], SCHEMA)
    manifest = merkle.build_manifest(spark, table)
    assert manifest.root() is None
    assert merkle.check_documents(manifest, table).count() == 0


def test_long_texts_and_clashing_names(spark):
    table = spark.createDataFrame([(1, None, "en", 1, "ü" * 1_000_000, "x", 1)], SCHEMA).withColumn("a.b", F.lit(1))
    row = merkle.proofs(merkle.build_manifest(spark, table)).first()
    assert row["digest"] == row["root"] == leaf((1, None, "en", 1, "ü" * 1_000_000))
