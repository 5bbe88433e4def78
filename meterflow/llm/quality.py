"""Quality of documents: a naive Bayes support vector machine on character n-grams.

A text is the set of its byte n-grams. Each n-gram's indicator is scaled by how
much likelier good texts hold it than bad ones (the log of both classes' count
ratio). A linear classifier with hinge loss is then fitted on these scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.labelled import fit_logistic, sample_labelled, sigmoid
from meterflow.llm.words import text_slices

GRAM = 3
BUCKETS = 1 << 20


def gram_sets(offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    """Per text the sorted distinct buckets of its byte n-grams, ends of the text included."""
    sets = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        code = np.zeros(b - a + GRAM - 1, np.uint32)
        text = np.concatenate([np.zeros(GRAM - 1, np.uint8), data[a:b], np.zeros(GRAM - 1, np.uint8)])
        for j in range(GRAM):
            code = code * np.uint32(256) + text[j : j + len(code)]
        bucket = np.sort((code * np.uint32(2654435761)) >> np.uint32(12))
        sets.append(bucket[np.concatenate([[True], bucket[1:] != bucket[:-1]])].astype(np.int32))
    return sets


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float, epochs: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss classifier, by dual coordinate descent.

    Row i holds value ratio[j] for each of its n-grams j, divided by the row's
    length; one dual variable per row is moved to its best value in turn.
    """
    weights, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    values = [ratio[r] for r in rows]
    values = [v / max(np.sqrt(v @ v), 1e-9) for v in values]
    random = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in random.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            slope = sign * (weights[row] @ value + bias) - 1
            new = min(max(alpha[i] - slope / 2, 0.0), cost)  # each row has length 1, and 1 more for the bias
            if new != alpha[i]:
                change = (new - alpha[i]) * sign
                weights[row] += change * value
                bias += change
                moved = max(moved, abs(change))
                alpha[i] = new
        if moved < 1e-3 * cost:
            break
    return weights, bias


@dataclass
class QualityModel:
    ratio: np.ndarray  # per bucket: log ratio of both classes' counts
    weights: np.ndarray  # per bucket
    bias: float
    scale: np.ndarray  # from margin to log odds

    def margins(self, sets: list[np.ndarray]) -> np.ndarray:
        out = np.empty(len(sets))
        for i, row in enumerate(sets):
            value = self.ratio[row]
            out[i] = self.weights[row] @ value / max(np.sqrt(value @ value), 1e-9) + self.bias
        return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for _, offsets, data in text_slices(batch.column("text")) for s in gram_sets(offsets, data)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label").cast(pa.float64()), pa.array(sets, pa.binary())],
            ["doc_id", "label", "grams"],
        )


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = 12_000, cost: float = 1.0, epochs: int = 20) -> QualityModel:
    """Fit on at most `max_docs` labelled documents; a fifth of them set the scale of the score.

    Spark tasks turn texts into n-gram sets; a set holds at most BUCKETS
    entries, so what reaches the driver is bounded by `max_docs`.
    """
    sample = sample_labelled(docs, labels, max_docs)
    frame = sample.mapInArrow(_rows, f"doc_id {sample.schema['doc_id'].dataType.simpleString()}, label double, grams binary")
    frame = frame.toArrow().to_pandas().sort_values("doc_id", kind="stable")
    rows = [np.frombuffer(g, np.int32) for g in frame["grams"]]
    good = frame["label"].to_numpy() > 0
    held = np.arange(len(rows)) % 5 == 0
    counts = np.ones((2, BUCKETS))
    for row, label, out in zip(rows, good, held):
        if not out:
            counts[int(label), row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    train = np.flatnonzero(~held)
    weights, bias = fit_hinge([rows[i] for i in train], np.where(good[train], 1.0, -1.0), ratio, cost, epochs)
    model = QualityModel(ratio.astype(np.float32), weights.astype(np.float32), bias, np.array([1.0, 0.0]))
    if held.any():
        margins = model.margins([rows[i] for i in np.flatnonzero(held)])
        model.scale = fit_logistic(margins[:, None], good[held].astype(float))
    return model


def score_quality(
    spark: SparkSession, docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: doc_id and score, the estimated probability that the whole text is of good quality.

    Null texts count as empty, and empty texts are scored like any other. Ids
    may be null or repeat; each row is scored. Other columns are not read.
    """
    shared = spark.sparkContext.broadcast(model)  # two arrays of BUCKETS numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            margins = [fitted.margins(gram_sets(o, d)) for _, o, d in text_slices(batch.column(1))]
            if margins:
                scores = sigmoid(np.concatenate(margins) * fitted.scale[0] + fitted.scale[1])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInArrow(score, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, score double")
