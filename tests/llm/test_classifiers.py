"""Toxicity and quality on held-out made-up texts, and benchmark passages with edits."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import decontamination, quality, toxicity
from tests.llm.made_up import documents, prose

ODD = [(900, None), (901, ""), (902, "?!"), (None, "ba ko mi")]


@pytest.fixture(scope="module")
def labelled(spark):
    """Every third text holds invented insults; so does its label say."""
    texts = [(i, prose(i, 60) + (" you vile grumbol " * 4 if i % 3 == 0 else " ")) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id long, label int")
    return documents(spark, texts + ODD), labels


def accuracy(scores) -> float:
    rows = scores.filter("doc_id BETWEEN 160 AND 239").collect()
    return sum((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in rows) / len(rows)


def test_toxic_texts_are_told_from_others(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit(spark, docs, labels)
    scores = toxicity.score_toxicity(spark, docs, model)
    assert accuracy(scores) > 0.95
    assert scores.filter(F.col("score").between(0, 1)).count() == docs.count()
    kept = toxicity.drop_toxic(spark, docs, model)
    assert kept.columns == docs.columns and kept.filter("doc_id % 3 > 0").count() > 150
    assert toxicity.score_toxicity(spark, docs.limit(0), model).count() == 0


def test_a_toxic_word_that_always_follows_the_same_word_counts(spark):
    """The insult is invented."""
    texts = [(i, prose(i, 60) + (" the grumbol" * 3 if i % 3 == 0 else " the table" * 20)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id long, label int")
    docs = documents(spark, texts)
    assert accuracy(toxicity.score_toxicity(spark, docs, toxicity.fit(spark, docs, labels))) > 0.95


def test_quality_is_learned_from_labels(spark, labelled):
    docs, labels = labelled
    scores = quality.score_quality(spark, docs, quality.fit(docs, labels))
    assert accuracy(scores) > 0.95
    assert scores.filter(F.col("score").between(0, 1)).count() == docs.count()


def test_benchmark_passages_are_found_despite_edits(spark):
    item = prose(7, 30)
    edited = item[:50] + "x" + item[51:90] + item[92:]
    texts = [(1, f"{prose(1, 90)} {item} {prose(2, 9)}"), (2, f"{prose(3, 40)}\n{edited.upper()}"), (3, prose(4, 200))]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "ba"), (4, item)], "item_id long, text string")
    docs = documents(spark, texts + ODD)
    rows = decontamination.benchmark_leaks(spark, docs, benchmark).collect()
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in rows}
    assert found == {(1, 1): 0, (1, 4): 0, (2, 1): 3, (2, 4): 3}
    text = dict(texts)[1]
    exact = next(r for r in rows if r["doc_id"] == 1)
    assert text[exact["start"] : exact["end"]] == item
    kept = decontamination.drop_leaks(spark, docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert decontamination.benchmark_leaks(spark, docs, benchmark.limit(0)).count() == 0


def leaks(spark, texts: list[str], items: list[str]) -> set[tuple[int, int, bool]]:
    """(text, item, whole) by place in the lists."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.benchmark_leaks(spark, documents(spark, list(enumerate(texts))), benchmark).collect()
    return {(r["doc_id"], r["item_id"], r["whole"]) for r in rows}


def test_a_document_that_quotes_half_an_item_is_found(spark):
    item = prose(7, 60)
    half = len(item) // 2
    texts = [f"{prose(1, 90)} {item[:half]} {prose(2, 9)}", f"{prose(3, 9)} {item[half:]}", item[50:160].upper(), item[50:90]]
    assert leaks(spark, texts, [item, prose(8, 60)]) == {(0, 0, False), (1, 0, False), (2, 0, False)}


def test_a_short_item_is_found_as_whole_words_only(spark):
    item = "kolani peduba mirute"
    texts = [f"so, {item.title()}!", f"la{item} so", f"la {item}so", item, item.replace("e", "a"), f"la{item} {item}"]
    assert leaks(spark, texts, [item, "ba"]) == {(0, 0, True), (3, 0, True), (5, 0, True)}


def test_what_many_items_share_tells_none_of_them_and_costs_little(spark):
    opening = (prose(5, 40) + " ")[:150]
    items = [opening + prose(100 + i, 12) for i in range(2000)]
    (passages,) = decontamination._passages(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    text = np.frombuffer(f"{prose(1, 5)} {opening}".encode(), np.uint8)
    begin = time.perf_counter()
    assert list(passages.find(np.array([0, len(text)]), text)) == []
    assert time.perf_counter() - begin < 1
    assert leaks(spark, [opening, items[7]], items) == {(1, 7, True)}


def plain_edits(item: str, text: str) -> int:
    """Least edits that turn the item into some part of the text, by the full table."""
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(cost[j - 1] + (a != b), cost[j] + 1, new[-1] + 1))
        cost = new
    return min(cost)


def test_edits_equal_those_of_the_full_table(spark):
    random, items, texts = np.random.default_rng(3), [prose(20 + i, 12 + i) for i in range(8)], []
    for i in range(64):
        letters = list(items[i % 8])
        for _ in range(i // 8):
            at = int(random.integers(len(letters)))
            letters[at : at + 1] = [[], ["x"], [letters[at], "y"]][int(random.integers(3))]
        texts.append(f"{prose(200 + i, 10)} {''.join(letters)} {prose(300 + i, 10)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.benchmark_leaks(spark, documents(spark, list(enumerate(texts))), benchmark).filter("whole").collect()
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            edits = plain_edits(item, text)
            if edits <= min(len(item) * 8 // 100, (len(item) - 10) // 10):
                expected[i, j] = edits
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in rows} == expected and len(expected) > 30


def test_filters_accept_columns_of_any_name(spark, labelled):
    docs, labels = labelled
    docs = docs.withColumn("a.b", F.lit(1)).withColumn("c0", F.lit(None).cast("string"))
    benchmark = spark.createDataFrame([(1, prose(7, 30))], "item_id long, text string")
    for kept in (toxicity.drop_toxic(spark, docs, toxicity.fit(spark, docs, labels)), decontamination.drop_leaks(spark, docs, benchmark)):
        assert kept.columns == docs.columns and kept.count() > 0
