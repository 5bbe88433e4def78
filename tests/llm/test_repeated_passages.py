"""Repeated passages against a comparison of all 50-word parts of all texts."""

from __future__ import annotations

from collections import defaultdict

from meterflow.llm.repeated_passages import repeated_passages
from tests.llm.made_up import documents, prose


def test_every_shared_passage_is_found_and_clean_texts_are_not(spark):
    passage, whole = prose(100, 60), prose(101, 90)
    edited = whole.split()
    edited[45] = "changed"
    texts = [(i, f"{prose(i, 70)} {passage.upper()} {prose(50 + i, 30)}") for i in range(5)]
    texts += [(10, whole), (11, whole), (11, " ".join(edited)), (None, whole)]
    texts += [(i, prose(i, 300)) for i in range(20, 30)]
    texts += [(40, None), (41, ""), (42, "a " * 30), (43, prose(100, 49))]
    places = defaultdict(set)
    for number, (_, text) in enumerate(texts):
        words = (text or "").lower().split()
        for i in range(len(words) - 49):
            places[tuple(words[i : i + 50])].add(number)
    expected = {texts[n][0] for rows in places.values() if len(rows) > 1 for n in rows}
    found = repeated_passages(spark, documents(spark, texts)).collect()
    assert {r["doc_id"] for r in found} == expected == {0, 1, 2, 3, 4, 10, 11, None}
    for row in found:
        if row["doc_id"] in range(5):
            assert abs(row["first_word"] - 70) <= 2 and abs(row["end_word"] - 130) <= 2
    assert sum(r["doc_id"] == r["source_id"] for r in found if r["doc_id"] in range(5)) == 1


def test_passages_made_of_frequent_lines_are_found(spark):
    """Earlier texts hold each line singly; only two texts hold a passage's three lines together."""
    lines = [[prose(1000 + 3 * i + j, 18) for j in range(3)] for i in range(20)]
    texts = [
        (-1, f"{prose(2000 + 100 * i + 10 * j + k, 40)} {line} {prose(9000 + 100 * i + 10 * j + k, 40)}")
        for i, passage in enumerate(lines) for j, line in enumerate(passage) for k in range(8)
    ]
    texts += [(i, f"{prose(5000 + 20 * n + i, 60)} {' '.join(lines[i])} {prose(7000 + 20 * n + i, 60)}") for n in range(2) for i in range(20)]
    docs = documents(spark, texts).coalesce(1).orderBy("doc_id")
    found = [r["doc_id"] for r in repeated_passages(spark, docs).collect()]
    assert sorted(found) == sorted([*range(20), *range(20)])


def test_empty_table(spark):
    assert repeated_passages(spark, documents(spark, [(1, "x")]).limit(0)).count() == 0
