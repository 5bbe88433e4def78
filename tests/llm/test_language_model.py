"""The language model: exact counts, exact draws of tables, and texts it has not seen."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import language_model
from tests.llm.made_up import documents, prose


def test_drawn_tables_follow_their_exact_distribution():
    customers, discount, before, share, step = 6, 0.7, 3.0, 0.2, 0.05

    def seatings(tables: list[int]) -> dict[int, float]:
        """Weight of each number of tables, by seating one customer after another in every way."""
        if sum(tables) == customers:
            return {len(tables): 1.0}
        t, total = len(tables), Counter()
        ways = [(size - discount, [*tables[:i], size + 1, *tables[i + 1 :]]) for i, size in enumerate(tables)]
        ways.append(((before + discount * t) * (share + step * t), [*tables, 1]))
        for weight, seated in ways:
            for k, v in seatings(seated).items():
                total[k] += weight * v
        return total

    exact, n = seatings([1]), 40_000
    columns = (np.full(n, customers), discount, np.full(n, before), np.full(n, share), step, np.ones(n))
    drawn = np.bincount(language_model.draw_tables(*columns, np.random.default_rng(1)), minlength=customers + 1) / n
    for tables, weight in exact.items():
        assert drawn[tables] == pytest.approx(weight / sum(exact.values()), abs=0.01)


def test_many_customers_sit_at_about_as_many_tables_as_expected():
    customers, discount, opening, n = 200, 0.6, 12.0, 20_000
    log = np.full((customers + 1, customers + 2), -np.inf)
    log[1, 1] = 0
    with np.errstate(divide="ignore"):
        for c in range(1, customers):
            t = np.arange(1, customers + 1)
            log[c + 1, 1:-1] = np.logaddexp(log[c, :-2], log[c, 1:-1] + np.log(np.maximum(c - discount * t, 0)))
    t = np.arange(1, customers + 1)
    weight = log[customers, 1:-1] + (t - 1) * math.log(opening)
    chance = np.exp(weight - weight.max())
    expected = (chance * t).sum() / chance.sum()
    drawn = language_model.draw_tables(
        np.full(n, customers), discount, np.full(n, opening - discount), np.ones(n), 0.0, np.ones(n), np.random.default_rng(2)
    )
    assert drawn.mean() == pytest.approx(expected, rel=0.1)


def test_counts_and_single_word_scores_equal_a_plain_count(spark):
    texts = [(1, "The cat  THE dog\n"), (2, None), (3, ""), (None, "the cat"), (4, "the cat"), (4, prose(1, 300))]
    docs = documents(spark, texts)
    known = [t for i, t in texts if i != 3]
    words = [[w.lower() for w in (t or "").split()] + [None] for t in known]
    counts = Counter(w for text in words for w in text)
    total = sum(counts.values())
    model = language_model.fit(spark, docs.filter("doc_id IS NULL OR doc_id <> 3"))
    assert model.train_tokens == total
    rows = language_model.score_texts(spark, docs, model).collect()
    assert len(rows) == len(texts)
    expected = sorted(
        (len(text), sum(counts[w] > 0 for w in text), sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text))
        for text in [*words, [None]]
    )
    for row, (n, seen, base) in zip(sorted(rows, key=lambda r: (r["n_tokens"], r["n_known"], r["base_score"])), expected):
        assert (row["n_tokens"], row["n_known"]) == (n, seen)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0


def test_known_style_is_likelier_than_noise_and_an_empty_table_works(spark):
    docs = documents(spark, [(i, "the small cat sat on the old mat " * 5) for i in range(20)])
    model = language_model.fit(spark, docs)
    new = documents(spark, [(1, "the old cat sat on the small mat"), (2, "mat the on small old the sat cat")])
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark, new, model).collect()}
    assert scores[1] > scores[2]
    nothing = language_model.fit(spark, docs.limit(0))
    assert nothing.train_tokens == 0
    assert language_model.score_texts(spark, new, nothing).count() == 2
    assert language_model.score_texts(spark, docs.limit(0), model).count() == 0


def test_each_preceding_word_has_its_own_restaurant(spark):
    """Far more different words than 65,536, each always followed by the same one."""
    texts = [(i, " ".join(f"w{i}x{j} v{i}x{j}" for j in range(2000))) for i in range(80)]
    model = language_model.fit(spark, documents(spark, texts))
    customers = Counter()
    for row in model.seated.collect():
        names = language_model.unpack(row["restaurants"], np.uint64)
        sums = language_model.unpack(row["house"], np.int64).reshape(-1, len(names))
        customers.update(sums[0].tolist())
        assert (sums[1:] <= sums[0]).all()
    assert customers == {1: 2 * 80 * 2000, 80: 1}


def test_a_bucket_keeps_each_preceding_word_once(spark):
    """Two words that many others follow; their names would else be repeated for each pair."""
    texts = [(i, " ".join(f"the w{i}x{j} a v{i}x{j}" for j in range(500))) for i in range(4)]
    (row,) = language_model.fit(spark, documents(spark, texts)).seated.collect()
    names, pairs = language_model.unpack(row["contexts"], np.uint64), language_model.unpack(row["counts"], np.int64)
    assert (names[1:] > names[:-1]).all()
    assert (len(names), len(pairs)) == (4 * 1000 + 3, 4 * 2000 + 1)
