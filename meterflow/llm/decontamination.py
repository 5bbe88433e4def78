"""Documents that hold benchmark items or parts of them, found although some characters were changed.

Besides each whole item, overlapping parts of it are searched for, so a document
that quotes a piece of a long item is found as well. All of them are passages. A passage of m characters within k edits still shares at least
m - q + 1 - k * q of its q-grams with the text, and they lie on diagonals
(place in the text minus place in the passage) at most k apart. So shared
q-grams are counted in overlapping bands of diagonals, and only bands with
enough of them are aligned, inside the band.

A part that several different items have, such as an instruction to the reader,
tells none of them and is not searched for. Short items must occur unchanged, as whole words.

Texts are compared in lower case (A-Z and accented Latin letters) with each run of white space as one
blank. The benchmark is searched for in blocks of bounded size, so only a block
is ever sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import filter_batches
from meterflow.llm.words import IS_BREAK, IS_SPACE, LOWER, mix, text_slices

Q = 10
EDITS_PER_HUNDRED = 8
MIN_CHARS = 16  # what is shorter, as a name or a number, occurs in ordinary sentences
EXACT_CHARS = 40  # shorter items must occur unchanged
PART, STEP = 72, 36  # bytes of a part, and from one part's beginning to the next's
BLOCK_BYTES = 8_000_000
ALIGNED_BYTES = 4_000_000  # text beside which passages are aligned at once
_PLAIN = np.where(IS_SPACE, np.uint8(32), LOWER)


def normal_bytes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes in lower case with single blanks, their places in `data`); texts begin at `starts`."""
    space = IS_SPACE[data]
    again = np.zeros(len(data), bool)
    again[1:] = space[1:] & space[:-1]
    again[starts[starts < len(data)]] = False
    place = np.flatnonzero(~again)
    plain = _PLAIN[data[place]]
    # Accented capitals are two bytes in UTF-8: 0xC3 and one of 0x80-0x9E (0x97 is a sign).
    capital = (plain[:-1] == 0xC3) & (plain[1:] >= 0x80) & (plain[1:] <= 0x9E) & (plain[1:] != 0x97)
    plain[1:][capital] += 32
    return plain, place


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes that begin at each place."""
    count = len(data) - Q + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    eight = np.empty(-(-len(data) // 8) * 8, np.uint64)
    for k in range(8):
        eight[k::8] = np.frombuffer(padded.data, "<u8", count=len(eight) // 8, offset=k)
    return mix(eight[:count] + mix(eight[Q - 8 : count + Q - 8]))


@dataclass
class Passages:
    """Passages to search for, with an index of their q-grams; `items` names the item of each, `whole` marks whole items."""

    items: np.ndarray
    texts: list[np.ndarray]
    whole: np.ndarray

    def __post_init__(self):
        self.size = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.where(self.size < EXACT_CHARS, 0, np.minimum(self.size * EDITS_PER_HUNDRED // 100, (self.size - Q) // Q))
        self.needed = self.size - Q + 1 - self.edits * Q
        self.data = np.concatenate(self.texts)
        self.start = np.cumsum(self.size) - self.size
        codes = np.concatenate([*map(grams, self.texts)])
        order = np.argsort(codes, kind="stable")
        self.passage = np.repeat(np.arange(len(self.texts)), self.size - Q + 1)[order]
        self.place = np.concatenate([np.arange(s - Q + 1) for s in self.size])[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.codes >> np.uint64(42)] = True

    def candidates(self, normal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, lowest diagonal) of the bands that share enough q-grams with a passage."""
        codes = grams(normal)
        at = np.flatnonzero(self.maybe[codes >> np.uint64(42)])
        code = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        exact = self.codes[code] == codes[at]
        at, code = at[exact], code[exact]
        count = self.count[code]
        entry = np.repeat(self.first[code] - np.cumsum(count) + count, count) + np.arange(count.sum())
        passage, diagonal = self.passage[entry], np.repeat(at, count) - self.place[entry]
        # Bands as wide as the edits allowed; two neighbours together hold every alignment.
        width = np.maximum(self.edits, 1)
        keys, shared = np.unique((passage << 40) + diagonal // width[passage] + (1 << 32), return_counts=True)
        passage, band = keys >> 40, (keys & ((1 << 40) - 1)) - (1 << 32)
        after = np.zeros_like(shared)
        after[:-1] = np.where(keys[1:] == keys[:-1] + 1, shared[1:], 0)
        enough = shared + after >= self.needed[passage]
        return passage[enough], (band * width[passage])[enough]

    def align(
        self, passage: np.ndarray, low: np.ndarray, begin: np.ndarray, end: np.ndarray, normal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """(least edits, end in `normal`) of each passage within its band and the text from begin to end.

        All passages advance together, one character a step; the longest come first, so those
        still unfinished are always the first ones.
        """
        size, width = self.size[passage], 2 * int(np.maximum(self.edits[passage], 1).max())
        steps = np.arange(int(size[0]) + width)
        at = low[:, None] + steps
        beside = normal[np.clip(at, 0, len(normal) - 1)]
        beside[(at < begin[:, None]) | (at >= end[:, None])] = 0xFF  # a byte that no text holds
        own = self.data[np.minimum(self.start[passage][:, None] + steps[: size[0]], len(self.data) - 1)]
        step, cost = np.arange(width), np.zeros((len(passage), width), np.int64)
        unfinished = np.searchsorted(-size, -steps[: size[0]], side="left")
        for i, n in enumerate(unfinished):
            new = cost[:n] + (beside[:n, i : i + width] != own[:n, i, None])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:n, 1:] + 1)
            cost[:n] = np.minimum.accumulate(new - step, axis=1) + step
        best = cost.argmin(axis=1)
        return cost[np.arange(len(cost)), best], low + size + best

    def find(self, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, passage, edits, first byte, end byte): each item found in each text, by its best passage and place."""
        normal, place = normal_bytes(data, offsets[:-1])
        passage, low = self.candidates(normal)
        if len(passage) == 0:
            return
        order = np.argsort(-self.size[passage], kind="stable")
        passage, low = passage[order], low[order]
        starts = np.searchsorted(place, offsets)
        middle = np.clip(low + np.maximum(self.edits[passage], 1) + self.size[passage] // 2, 0, len(normal) - 1)
        text = np.searchsorted(starts, middle, side="right") - 1
        edits, stop, done = np.empty_like(low), np.empty_like(low), 0
        while done < len(low):
            part = slice(done, done + max(1, ALIGNED_BYTES // (2 * int(self.size[passage[done]]))))
            bounds = starts[text[part]], starts[text[part] + 1]
            edits[part], stop[part] = self.align(passage[part], low[part], *bounds, normal)
            done = part.stop
        first, last = np.maximum(stop - self.size[passage], starts[text]), np.minimum(stop, starts[text + 1])
        # A short item within a longer word is another word.
        open_before = (first == starts[text]) | IS_BREAK[normal[first - 1]]
        open_after = (last == starts[text + 1]) | IS_BREAK[normal[np.minimum(last, len(normal) - 1)]]
        good = (edits <= self.edits[passage]) & ((self.size[passage] >= EXACT_CHARS) | (open_before & open_after))
        order = np.flatnonzero(good)
        order = order[np.lexsort([c[order] for c in (stop, edits, ~self.whole[passage], self.items[passage], text)])]
        seen = None
        for i in order:
            if seen != (text[i], self.items[passage[i]]):
                seen = text[i], self.items[passage[i]]
                yield int(text[i]), int(passage[i]), int(edits[i]), int(place[first[i]]), int(place[last[i] - 1]) + 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, passage, whole) of each text: itself and its parts, the last of which ends with it."""
    for batch in batches:
        rows = []
        for item, text in zip(*(c.to_pylist() for c in batch.columns)):
            whole = normal_bytes(np.frombuffer(text.encode(), np.uint8), np.zeros(1, np.int64))[0].tobytes()
            if len(whole) >= MIN_CHARS:
                rows.append((item, whole, True))
            if len(whole) > PART:
                begins = {*range(0, len(whole) - PART, STEP), len(whole) - PART}
                rows.extend((item, part, False) for part in {whole[b : b + PART] for b in begins})
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["item", "passage", "whole"])


PLAIN_TEXT = r"trim(regexp_replace(text, '[\\x20\\x09-\\x0D]+', ' '))"
ITEM = f"xxhash64(lower({PLAIN_TEXT}))"  # equal for items that differ in case and white space only


def _passages(benchmark: DataFrame) -> Iterator[Passages]:
    """The passages of all different items, in blocks of about BLOCK_BYTES."""
    items = benchmark.filter("text IS NOT NULL").groupBy(F.expr(ITEM).alias("item")).agg(F.min(F.expr(PLAIN_TEXT)).alias("text"))
    cut = items.mapInArrow(_cut, "item long, passage binary, whole boolean")
    holders = F.count("*").alias("holders")
    parts = cut.filter("NOT whole").groupBy("passage").agg(F.min("item").alias("item"), holders).filter("holders = 1")
    known = cut.filter("whole").unionByName(parts.select("item", "passage", F.lit(False).alias("whole")))
    blocks = -(-(known.agg(F.sum(F.octet_length("passage"))).first()[0] or 0) // BLOCK_BYTES)
    for block in range(blocks):
        rows = known.filter(F.pmod("item", F.lit(blocks)) == block).orderBy("item", F.desc("whole"), "passage").collect()
        if rows:
            item, passage, whole = zip(*rows)
            yield Passages(np.array(item), [np.frombuffer(p, np.uint8) for p in passage], np.array(whole))


def benchmark_leaks(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, item_id, whole, edits, start, end) for every benchmark item that a document holds, wholly or in part.

    start and end are places in the text, counted in characters. An item of
    EXACT_CHARS bytes or more counts when at most EDITS_PER_HUNDRED per cent of its
    characters were inserted, deleted or replaced. So does a part of PART bytes that
    no other item has; every quote of PART + STEP bytes holds one. whole tells which
    it was; of several places in one document the best is given. Shorter items
    must occur unchanged as whole words. Items of fewer than MIN_CHARS bytes, and null ones, are not
    searched for: ordinary sentences hold them. Null and empty documents hold
    nothing; rows and ids may repeat, ids may be null. Other columns are not read.
    """
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item long, whole boolean, edits long, start long, end long"
    found = spark.createDataFrame([], schema)
    for block in _passages(benchmark):
        shared = spark.sparkContext.broadcast(block)  # at most about BLOCK_BYTES

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            for batch in batches:
                for first, offsets, data in text_slices(batch.column(1)):
                    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    rows = [
                        {
                            "doc_id": batch.column(0)[first + row].as_py(),
                            "item": int(passages.items[passage]),
                            "whole": bool(passages.whole[passage]),
                            "edits": edits,
                            "start": int(letters[begin] - letters[offsets[row]]),
                            "end": int(letters[end] - letters[offsets[row]]),
                        }
                        for row, passage, edits, begin, end in passages.find(offsets, data)
                    ]
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows)

        found = found.unionByName(slim.mapInArrow(search, schema))
    named = benchmark.filter("text IS NOT NULL").select(F.expr(ITEM).alias("item"), "item_id")
    return found.join(named, "item").select("doc_id", "item_id", "whole", "edits", "start", "end")


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The table without the documents that hold a benchmark item or a part of one; all columns stay as they are.

    Null and empty texts hold none and stay. Rows may repeat; each is judged alone.
    """
    place = docs.columns.index(text)
    for block in _passages(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for first, offsets, data in text_slices(batch.column(place)):
                    found = [first + row for row, *_ in shared.value.find(offsets, data)]
                    keep[np.array(found, np.int64)] = False
                yield batch.filter(pa.array(keep))

        docs = filter_batches(docs, clean)
    return docs
