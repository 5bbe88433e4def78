"""Exact and near copies against plain comparisons of all texts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from meterflow.llm import exact_dedup, ngram_join
from meterflow.llm.storage import RunFolder
from tests.llm.made_up import documents, prose

TEXTS = [
    (5, "same text"), (3, "same  text\n"), (9, "sametext"), (4, "same text "), (None, "same text"), (1, None), (2, ""),
    (6, " \t"), (7, "other"), (7, "other"), (8, prose(1, 900)), (10, prose(1, 900)), (11, prose(1, 900) + " x"),
]


def test_exact_copies_equal_a_plain_grouping(spark):
    groups: dict[str, list] = {}
    for doc_id, text in TEXTS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    expected = []
    for bare, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r[1]), r[0] is None, r[0] or 0))[0]
        expected += [(str(i), best, len(rows), hashlib.sha256(bare.encode()).hexdigest()) for i, _ in rows]
    found = exact_dedup.exact_copies(spark, documents(spark, TEXTS)).collect()
    assert sorted((str(r[0]), r[1], r[2], r[5 - 1]) for r in [(*r[:3], r["kept"], r["text_sha256"]) for r in found]) == sorted(expected)
    assert sum(r["kept"] for r in found) == len(groups)


def test_names_stay_apart_when_block_keys_clash(spark):
    """The keys are made to clash here; other ones must then be taken."""
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["abcdef", "abcxyz", "abcdef", "", "abc"])], "row long, text string")

    def clashing(block, seed):
        return exact_dedup.block_key(block if seed else F.lit("one"), seed)

    named = exact_dedup.name_texts(texts, RunFolder(spark, "test"), 3, clashing)
    names = {r["row"]: (r["level"], r["name"]) for r in named.collect()}
    assert names[0] == names[2] and len(set(names.values())) == 4


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    base = prose(5, 80).split()
    texts = list(TEXTS)
    for i in range(20, 60):
        words = list(base)
        for place in range((i - 20) % 8):
            words[(place * 11 + i) % 80] = f"new{i}"
        texts.append((i, " ".join(words).upper() if i % 2 else " ".join(words)))

    def grams(text: str | None) -> frozenset:
        words = (text or "").lower().split()
        return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))

    sets = [grams(t) for _, t in texts]
    label = list(range(len(texts)))
    links = [0] * len(texts)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    least = {g: min((texts[i][0] for i in range(len(texts)) if label[i] == g and texts[i][0] is not None), default=None) for g in set(label)}
    expected = sorted((str(d), len(sets[i]), least[label[i]], links[i]) for i, (d, _) in enumerate(texts))
    docs = documents(spark, texts)
    found = ngram_join.similar_documents(spark, docs).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"], r["n_links"]) for r in found) == expected
    kept = ngram_join.drop_similar(spark, docs)
    assert kept.columns == docs.columns
    empty = sum(not s for s in sets)
    assert kept.count() == len({label[i] for i in range(len(texts)) if sets[i]}) + empty


def test_empty_tables(spark):
    docs = documents(spark, TEXTS).limit(0)
    for operator in (exact_dedup.exact_copies, exact_dedup.drop_copies, ngram_join.similar_documents, ngram_join.drop_similar):
        assert operator(spark, docs).count() == 0
