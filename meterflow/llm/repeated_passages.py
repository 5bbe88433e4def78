"""Passages that appear in several documents, word for word or nearly so.

A text is a sequence of word runs (shingles). Under one hash function, all its
passages whose least shingle is the one at place c form a compact window:
they begin in first..c and end in c..last. The windows are the nodes of the
Cartesian tree over the hashes; only those long enough for a passage are made.
Two documents that share a passage have windows with the same least shingle
under most hash functions, and these windows overlap there.

Windows with equal shingles are linked to one of them, first inside a task, then
among all tasks, so a passage that very many documents hold costs each of them
one link per window. Where the windows of enough hash functions overlap, the
two documents' shingles are compared.

A passage may consist of lines that other documents hold singly; its windows are
then linked to those. So passages whose least shingles all occur elsewhere are
linked once more, by the least shingles of several hash functions together and by
all their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.packed import pack, unpack
from meterflow.llm.storage import RunFolder, numbered
from meterflow.llm.words import chain, mix, shingles, split_words, text_slices, word_chunks

HASHES, NEEDED = 6, 3  # hash functions, and how many must agree before texts are compared
JOINT = (0, 1, 2), (3, 4, 5)  # hash functions whose least shingles also make a key together
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 6 << 20
HOT_SHINGLES = 20_000_000  # shingles compared with one document by one task
LARGEST_GAP = 12  # shingles between two shared ones of a passage
LINK = "row long, source long, hashes long, first long, last long, place long"  # hashes has a bit per hash function


def _nearest_less(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Per place, the nearest one before it with a smaller value in the same text, or -1."""
    found = np.arange(len(values)) - 1
    while True:
        larger = np.flatnonzero((found >= 0) & (text[found] == text) & (values[found] > values))
        if len(larger) == 0:
            return np.where((found >= 0) & (text[found] == text), found, -1)
        found[larger] = found[found[larger]]


def least_shingles(text_of: np.ndarray, grams: np.ndarray, width: int, seed: int) -> tuple[np.ndarray, ...]:
    """(hashes, values that order all shingles, place of the least of each `width` shingles that one text holds)."""
    hashes, bits = mix(grams + np.uint64(seed)), np.uint64(len(grams).bit_length())
    place_mask = (np.uint64(1) << bits) - np.uint64(1)
    order = (hashes & ~place_mask) | np.arange(len(grams), dtype=np.uint64)
    if len(grams) < width:
        return hashes, order, np.empty(0, np.int64)
    least, span = order, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    count = len(grams) - width + 1
    least = np.minimum(least[:count], least[width - span : width - span + count])
    return hashes, order, (least[text_of[:count] == text_of[width - 1 :]] & place_mask).astype(np.int64)


def compact_windows(
    bounds: np.ndarray, text_of: np.ndarray, grams: np.ndarray, width: int, seed: int
) -> tuple[np.ndarray, ...]:
    """(key, text, place, first, last) of the windows of `width` shingles or more; `text_of` names each shingle's text."""
    hashes, order, place = least_shingles(text_of, grams, width, seed)
    place = place[np.concatenate([[True], place[1:] != place[:-1]])] if len(place) else place
    text, value = text_of[place], order[place]
    # A smaller value beside a window is the least of a longer window, so looking at these places is enough.
    before, after = _nearest_less(value, text), _nearest_less(value[::-1], text[::-1])[::-1]
    first = np.where(before >= 0, place[before] + 1, bounds[text])
    last = np.where(after >= 0, place[::-1][after] - 1, bounds[text + 1] - 1)
    return hashes[place], text, place - bounds[text], first - bounds[text], last - bounds[text]


def joint_windows(
    bounds: np.ndarray, text_of: np.ndarray, grams: np.ndarray, width: int, common: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, text, hashes, place, first, last) of runs of passages of `width` shingles with equal least shingles.

    `common` has a bit per hash function at the shingles that other texts'
    windows have as least one too; passages without them have no partner. Where
    all least shingles are common, each passage also has a key of all its shingles.
    """
    if len(grams) < width:
        return
    starts = np.flatnonzero(text_of[: len(grams) - width + 1] == text_of[width - 1 :])
    values, shared = [], np.zeros(len(starts), np.int64)
    for number in range(HASHES):
        hashes, _, place = least_shingles(text_of, grams, width, number + 1)
        values.append(hashes[place])
        shared |= common[place] & (1 << number)
    whole, span = grams, 1
    while 2 * span <= width:
        whole, span = chain([whole[:-span], whole[span:]]), 2 * span
    keys = [(numbers, chain([values[n] for n in numbers])) for numbers in JOINT]
    keys.append((range(HASHES), chain([whole[starts], whole[starts + width - span]])))
    for numbers, key in keys:
        bits = sum(1 << n for n in numbers)
        at = np.flatnonzero(shared & bits == bits)
        if len(at):
            first, key = starts[at], key[at]
            new = np.append(True, (key[1:] != key[:-1]) | (first[1:] != first[:-1] + 1))
            last = first[np.append(new[1:], True)] + width - 1
            first, key = first[new], key[new]
            text = text_of[first]
            first, last = first - bounds[text], last - bounds[text]
            yield key, text, np.full(len(key), bits), first, first, last


def _link(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(one window per key, links of the others to it); windows are columns of key, row, hashes, place, first, last.

    A window that others are linked to gets a link to its own row.
    """
    windows = windows[:, np.lexsort((windows[1], windows[0].view(np.uint64)))]
    new = np.ones(windows.shape[1], bool)
    new[1:] = windows[0, 1:] != windows[0, :-1]
    group = np.cumsum(new) - 1
    source = windows[:, np.flatnonzero(new)[group]] if len(new) else windows
    other = source[1] != windows[1]
    linked = windows[:, new][:, np.bincount(group, other, new.sum()) > 0]
    own, source = (np.concatenate([part[:, other], linked], axis=1) for part in (windows, source))
    # Only what both windows hold around the common shingle can be shared.
    first = own[3] - np.minimum(own[3] - own[4], source[3] - source[4])
    last = own[3] + np.minimum(own[5] - own[3], source[5] - source[3])
    return windows[:, new], np.stack([own[1], source[1], own[2], first, last, own[3]])


def _deal(windows: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Link a chunk's windows; what is left of them goes to the buckets of their keys."""
    windows, links = _link(windows)
    of_key = ((windows[0].view(np.uint64) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    found, first = np.unique(of_key, return_index=True)
    packed = [pack(part.ravel()) for part in np.split(windows, first[1:], axis=1)][: len(found)]
    columns = [pa.array(found.astype(np.int64)), pa.array(packed, pa.binary())]
    carrier = TaskContext.get().partitionId() % max(len(found), 1)  # any bucket may pass the links on
    columns.append(pa.array([pack(links.ravel()) if i == carrier else None for i in range(len(found))], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["bucket", "windows", "links"])


def _window_maker(words: int, width: int, buckets: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for start, bounds, hashes in word_chunks(batch.column(1), CHUNK_BYTES):
                bounds, grams = shingles(bounds, hashes, words)
                parts, text_of = [], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for number in range(HASHES):
                    key, text, *places = compact_windows(bounds, text_of, grams, width, number + 1)
                    parts.append(np.stack([key.view(np.int64), numbers[start + text], np.full(len(key), 1 << number), *places]))
                yield _deal(np.concatenate(parts, axis=1), buckets)

    return make


def _joint_maker(words: int, width: int, buckets: int):
    """The same for joint windows; `common` lists each text's common least shingles as place and hash function."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, listed = batch.column(0).to_numpy(), batch.column(2)
            for start, bounds, hashes in word_chunks(batch.column(1), CHUNK_BYTES):
                bounds, grams = shingles(bounds, hashes, words)
                text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                own = listed.slice(start, len(bounds) - 1)
                marks, text = own.flatten().to_numpy(), np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                # A shingle that a text repeats is listed at one place only.
                distinct, same = np.unique(chain([grams, text_of.astype(np.uint64)]), return_inverse=True)
                common = np.zeros(len(distinct), np.int64)
                np.bitwise_or.at(common, same[bounds[text] + (marks >> HASHES)], marks & ((1 << HASHES) - 1))
                parts = [
                    np.stack([key.view(np.int64), numbers[start + text], *places])
                    for key, text, *places in joint_windows(bounds, text_of, grams, width, common[same])
                ]
                if parts:
                    yield _deal(np.concatenate(parts, axis=1), buckets)

    return make


def _link_chunks(table: pa.Table) -> pa.Table:
    """The links that tasks found by themselves, and those between their windows."""
    windows = [unpack(x, np.int64).reshape(6, -1) for x in table["windows"].to_pylist()]
    links = [unpack(x, np.int64).reshape(6, -1) for x in table["links"].drop_null().to_pylist()]
    columns = np.concatenate([_link(np.concatenate(windows, axis=1))[1], *links], axis=1)
    return pa.table(dict(zip(LINK.split()[::2], columns)))


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Number the groups of spans (first, last) that overlap, per key, in a new column `group`."""
    ordered = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", (F.col("first") > F.coalesce(reached, F.lit(-1))).cast("int"))
    return spans.withColumn("group", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("new")


def _gram_sender(words: int):
    """Shingles of each wanted span, as 32-bit numbers: two texts hold too few for them to clash often."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, wanted = batch.column(0).to_pylist(), batch.column(2)
            for start, offsets, data in text_slices(batch.column(1)):
                bounds, grams = shingles(*split_words(offsets, data), words)
                grams, rows = (grams >> np.uint64(32)).astype(np.uint32), []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    for span in wanted[start + i].as_py():
                        own = grams[a:b] if span["first"] is None else grams[a + span["first"] : a + span["last"] + 1]
                        row = {"source": span["source"], "part": span["part"], "row": numbers[start + i]}
                        rows.append(row | {"first": span["first"], "grams": own.tobytes()})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _SENT)

    return send


_SENT = pa.schema([(c, pa.int64()) for c in ("source", "part", "row", "first")] + [("grams", pa.binary())])


def alike_parts(shared: np.ndarray, width: int, percent: int) -> Iterator[tuple[int, int]]:
    """(first, end) of the longest part in which `percent` of the shingles are shared, per run of shared shingles."""
    places = np.flatnonzero(shared)
    for run in np.split(places, np.flatnonzero(np.diff(places) > LARGEST_GAP + 1) + 1):
        if len(run) * 100 < width * percent:
            continue
        balance = np.concatenate([[0], np.cumsum(100 * shared[run[0] : run[-1] + 1] - percent)])
        begin = np.searchsorted(-np.minimum.accumulate(balance), -balance)
        end = int(np.argmax(np.arange(len(balance)) - begin))
        own = run[(run >= run[0] + begin[end]) & (run < run[0] + end)]
        if len(own) and own[-1] - own[0] + 1 >= width:
            yield int(own[0]), int(own[-1]) + 1


def _comparer(words: int, width: int, percent: int):
    """Compare each source document with the spans that follow it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = places = np.empty(0, np.int64)
        for batch in batches:
            found = []
            for source, row, first, packed in zip(*(batch.column(c).to_pylist() for c in ("source", "row", "first", "grams"))):
                own = np.frombuffer(packed, np.uint32)
                if first is None:
                    places = np.argsort(own, kind="stable")
                    grams = own[places]
                    continue
                at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                shared = grams[at] == own
                for a, b in alike_parts(shared, width, percent):
                    there = np.sort(places[at[a:b][shared[a:b]]])
                    there = there[np.abs(there - there[len(there) // 2]) <= b - a]  # without shingles repeated elsewhere
                    found.append((row, source, first + a, first + b + words - 1))
                    found.append((source, source, int(there.min()), int(there.max()) + words))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["row", "source", "first", "last"])

    return compare


def repeated_passages(
    spark: SparkSession,
    docs: DataFrame,
    min_words: int = 50,
    percent: int = 80,
    words: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, first_word, end_word, source_id) per passage of `min_words` words or more that another row holds too.

    At least `percent` per cent of the passage's runs of `words` words occur in
    the row with id source_id. That row may have a source in turn; the last one is
    its own, so keeping the passages with doc_id = source_id keeps one of each.
    Overlapping passages of a row are one. Identical passages are always found,
    nearly identical ones when NEEDED of HASHES hash functions lead to the same
    row, or all of one group in JOINT to a row that holds the passage. Null, empty
    and shorter texts hold no passage. Rows may repeat and ids may be null. Other
    columns are not read.
    """
    folder, width = RunFolder(spark, "repeated-passages"), min_words - words + 1
    rows = numbered(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), folder, "row")
    buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    packed = "bucket long, windows binary, links binary"
    windows = rows.select("row", "text").mapInArrow(_window_maker(words, width, buckets), packed)
    links = folder.store(windows.groupBy("bucket").applyInArrow(_link_chunks, LINK), "links")
    marks = F.collect_list(F.shiftleft("place", HASHES) + F.col("hashes")).alias("common")
    common = links.groupBy("row").agg(marks, F.bit_or("hashes").alias("hashes")).filter(F.bit_count("hashes") >= NEEDED)
    windows = rows.select("row", "text").join(common.drop("hashes"), "row").select("row", "text", "common").mapInArrow(
        _joint_maker(words, width, buckets), packed
    )
    joint = folder.store(windows.groupBy("bucket").applyInArrow(_link_chunks, LINK).filter("row <> source"), "joint")
    links = links.filter("row <> source").unionByName(joint).drop("place")
    pairs = merge_spans(links, ["row", "source"]).groupBy("row", "source", "group").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.bit_or("hashes").alias("hashes")
    )
    pairs = folder.store(pairs.filter(F.bit_count("hashes") >= NEEDED).drop("group", "hashes"), "pairs")

    # Every source goes to as many tasks as its partners need.
    shingles_of = F.sum(F.col("last") - F.col("first") + 1)
    parts = pairs.groupBy("source").agg(F.ceil(shingles_of / HOT_SHINGLES).alias("parts"))
    whole = parts.select(
        F.col("source").alias("row"), "source", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"),
    )
    part = F.pmod(F.xxhash64("row"), F.col("parts")).alias("part")
    spans = pairs.join(parts, "source").select("row", "source", part, "first", "last").unionByName(whole)
    wanted = spans.groupBy("row").agg(F.collect_list(F.struct("source", "part", "first", "last")).alias("wanted"))
    sent = rows.select("row", "text").join(wanted, "row").select("row", "text", "wanted").mapInArrow(
        _gram_sender(words), "source long, part long, row long, first long, grams binary"
    )
    together = sent.repartition("source", "part").sortWithinPartitions("source", "part", F.col("first").asc_nulls_first())
    found = together.mapInArrow(_comparer(words, width, percent), "row long, source long, first long, last long").distinct()
    found = folder.store(found, "found")

    passages = merge_spans(found, ["row"]).groupBy("row", "group").agg(
        F.min("first").alias("first_word"), F.max("last").alias("end_word"), F.min("source").alias("source")
    )
    ids = rows.select("row", "doc_id")
    return (
        passages.join(ids, "row")
        .join(ids.select(F.col("row").alias("source"), F.col("doc_id").alias("source_id")), "source")
        .select("doc_id", "first_word", "end_word", "source_id")
    )
