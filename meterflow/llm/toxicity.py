"""Toxicity of documents: two Kneser-Ney word models, one of toxic and one of ordinary text.

Each model predicts a word from the one before it. What a class has not seen
often falls back to its counts of how many contexts a word follows, and from
there to the same counts over both classes together. So a rare expression says
little for or against either class. The score compares both log-likelihoods per
word; differences at a word that lie within ordinary variation count as none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.labelled import fit_logistic, sample_labelled, sigmoid
from meterflow.llm.storage import RunFolder, filter_batches
from meterflow.llm.words import IS_BREAK, chain, split_words, text_slices

CLASSES = ("toxic", "ordinary")
DISCOUNT = 0.75
MIN_COUNT = 2
SHARED = 0.3  # part of each prediction that both classes have in common
MARGIN = 2.0  # ordinary words differ by less than a factor of e**2 between samples of the two classes
START = np.uint64(1)


def word_pairs(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bounds, context, word) hashes of the words of some texts; the first word of a text follows START."""
    bounds, words = split_words(offsets, data, IS_BREAK)
    context = np.empty_like(words)
    context[1:] = words[:-1]
    context[bounds[:-1][np.diff(bounds) > 0]] = START
    return bounds, context, words


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(context, word, toxic, ordinary) counts of each slice of labelled texts."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False) > 0
        for first, offsets, data in text_slices(batch.column("text")):
            bounds, context, words = word_pairs(offsets, data)
            toxic = np.repeat(labels[first : first + len(bounds) - 1], np.diff(bounds))
            order = np.lexsort((words, context))
            context, words, toxic = context[order], words[order], toxic[order]
            new = np.ones(len(words), bool)
            new[1:] = (context[1:] != context[:-1]) | (words[1:] != words[:-1])
            at = np.flatnonzero(new)
            if len(at):
                hits = np.add.reduceat(toxic.astype(np.int64), at)
                total = np.diff(np.append(at, len(words)))
                columns = [context[at].view(np.int64), words[at].view(np.int64), hits, total - hits]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "word", "toxic", "ordinary"])


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or the table's length where it is missing."""
    if len(table) == 0:
        return np.zeros(len(keys), np.int64)
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return np.where(table[at] == keys, at, len(table))


@dataclass
class ToxicityModel:
    """Sorted hashes of words and word pairs, each with the log of its toxic over its ordinary probability.

    Both tables end with a zero for what they do not hold.
    """

    words: np.ndarray
    word_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    weights: np.ndarray | None = None

    def features(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Per text: difference of the log-likelihoods per word, and per square root of the words."""
        bounds, context, words = word_pairs(offsets, data)
        distinct, at = np.unique(words, return_inverse=True)
        ratio = self.word_ratio[find(self.words, distinct)][at]
        pair_at = find(self.pairs, chain([context, words]))
        ratio = np.where(pair_at < len(self.pairs), self.pair_ratio[pair_at], ratio)
        ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - MARGIN, 0)
        sums = np.concatenate([[0.0], np.cumsum(ratio)])
        total, count = sums[bounds[1:]] - sums[bounds[:-1]], np.maximum(np.diff(bounds), 1)
        return np.stack([total / count, total / np.sqrt(count)], axis=1)

    def scores(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        return sigmoid(self.features(offsets, data) @ self.weights[:-1] + self.weights[-1])


def _shares(counts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Discounted counts as shares of their group's sum; 0 where the group has none."""
    left = np.maximum(counts - DISCOUNT, 0)
    return left / np.maximum(np.bincount(groups, left), 1e-9)[groups]


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_docs: int = 12_000) -> ToxicityModel:
    """Count words and pairs of at most `max_docs` labelled documents; a fifth of them set the scale of the score.

    Spark makes the counts; what reaches the driver is bounded by `max_docs`.
    """
    folder = RunFolder(spark, "toxicity")
    sample = folder.store(sample_labelled(docs, labels, max_docs), "sample")
    held = F.pmod(F.xxhash64(F.lit("scale"), F.col("doc_id")), F.lit(5)) == 0
    counts = sample.filter(~held).mapInArrow(_count_pairs, "context long, word long, toxic long, ordinary long")
    pairs = counts.groupBy("context", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    pairs = folder.store(pairs, "pairs")
    # The backoff level counts in how many contexts a word occurs, not how often.
    contexts = [F.sum((F.col(c) > 0).cast("long")).alias(c) for c in CLASSES]
    seen = F.sum(F.col("toxic") + F.col("ordinary")).alias("seen")  # a word of a fixed phrase has one context, however frequent
    words = pairs.groupBy("word").agg(*contexts, F.count("*").alias("either"), seen).filter(f"seen >= {MIN_COUNT}")
    words = words.drop("seen").toArrow().to_pandas()
    words["hash"] = words["word"].to_numpy(np.int64).view(np.uint64)
    words = words.sort_values("hash")
    known, one_group = words["hash"].to_numpy(), np.zeros(len(words), np.int64)
    shared = words["either"].to_numpy(float) / max(words["either"].sum(), 1)
    word_p = [(1 - SHARED) * _shares(words[c].to_numpy(float), one_group) + SHARED * shared for c in CLASSES]

    kept = pairs.filter(F.expr("toxic + ordinary") >= MIN_COUNT).toArrow().to_pandas()
    context, word = (kept[c].to_numpy(np.int64).view(np.uint64) for c in ("context", "word"))
    group = np.unique(context, return_inverse=True)[1]
    both = (kept["toxic"] + kept["ordinary"]).to_numpy(float)
    pooled = both / np.maximum(np.bincount(group, both), 1)[group]
    # A context that one class lacks cannot be compared; its words count without context.
    shares = [_shares(kept[c].to_numpy(float), group) for c in CLASSES]
    at = find(known, word)
    usable = (at < len(known)) & np.all([np.bincount(group, s)[group] > 0 for s in shares], axis=0)
    pair_p = [
        (1 - 2 * SHARED) * s[usable] + SHARED * pooled[usable] + SHARED * p[at[usable]] for s, p in zip(shares, word_p)
    ]
    hashes = chain([context[usable], word[usable]])
    order = np.argsort(hashes)
    ratios = [np.append(np.log(toxic) - np.log(ordinary), 0.0) for toxic, ordinary in (word_p, pair_p)]
    model = ToxicityModel(known, ratios[0], hashes[order], ratios[1][np.append(order, len(order))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(o, d) for _, o, d in text_slices(batch.column("text"))]
            if found:
                columns = [batch.column("label").cast(pa.float64()), *map(pa.array, np.concatenate(found).T)]
                yield pa.RecordBatch.from_arrays(columns, ["label", "mean", "root"])

    scale = sample.filter(held).select("text", "label").mapInArrow(measure, "label double, mean double, root double")
    scale = scale.toArrow().to_pandas()
    model.weights = fit_logistic(scale[["mean", "root"]].to_numpy(), (scale["label"] > 0).to_numpy(float))
    return model


def score_toxicity(
    spark: SparkSession, docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: doc_id and score, the estimated probability that the whole text is toxic.

    Null and empty texts get the score of a text that favours neither class.
    Ids may be null or repeat; each row is scored. Other columns are not read.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by the sample that it was fitted on

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            found = [fitted.scores(o, d) for _, o, d in text_slices(batch.column(1))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["doc_id", "score"])

    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInArrow(score, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(
    spark: SparkSession, docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """The table without the texts scored at `threshold` or more; all columns stay as they are.

    Null and empty texts are scored as in `score_toxicity`. Rows may repeat; each is judged alone.
    """
    shared, place = spark.sparkContext.broadcast(model), docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(o, d) for _, o, d in text_slices(batch.column(place))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < threshold))

    return filter_batches(docs, clean)
