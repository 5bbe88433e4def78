"""Word probabilities from a hierarchical Pitman-Yor model of the whole corpus.

Each preceding word has its own restaurant, in which the words that follow it sit
as customers. Tables serve one word each. Opening a table sends one customer to the main restaurant that
all others share, so a word is likely after any word if it follows many.

How many tables a word has somewhere is sampled by Gibbs: all its customers
there are seated anew, given all other tables. A sweep does so for every word in
every restaurant; the tables that others hold are those of the sweep before.
Probabilities are averaged over the last sweeps.

Words are dealt into buckets by their hash. A bucket holds every count of its
words and is one row. After a sweep, the tables of each restaurant are added up
over all buckets, and each bucket gets the sums that it needs for the next. To
score texts, their words go to the buckets; what these know of each word, as a
word and as a restaurant, comes back and is put together per text. That takes
several times the room of the texts, so it is done for one part of them after another.

A row with many pairs of words holds each preceding word once, in order, and for
each pair its place among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.packed import pack, unpack
from meterflow.llm.storage import RunFolder
from meterflow.llm.words import word_chunks

CONCENTRATION = 1.0
SWEEPS, KEPT = 4, 2
CHUNK_BYTES = 4 << 20  # text that a task counts before it sends anything
BUCKET_BYTES = 8 << 20  # text per bucket of words
MERGED_BYTES = 2 << 30  # text whose counts one task merges at first
FAN_IN = 128
HOT_TOKENS = 8_000_000  # a bucket with more tokens than this is scored by several tasks
PASSES = 2  # parts in which texts are scored; the room for what travels is that of one
SMALL = 32  # customers up to which the number of tables is drawn from its exact distribution
END = np.uint64(0x5E17)  # the token after the last word; the first word of a text follows it too

COUNTS = "bucket long, part long, words binary, sizes binary, contexts binary, places binary, counts binary"
SEATED = (
    "bucket long, words binary, sizes binary, contexts binary, places binary, counts binary, tables binary, kept binary, main binary, "
    "n_words long, n_tokens long, n_tables long, main_tables long, once long, twice long, words_once long, words_twice long"
)


def pairs_of(bounds: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, row, word, context) of every word of some texts and of the end of each; the last two are places in `words`."""
    count = np.diff(bounds) + 1
    row = np.repeat(np.arange(len(count)), count)
    tokens = np.full(len(row), END)
    word = np.ones(len(row), bool)
    word[np.cumsum(count) - 1] = False
    tokens[word] = hashes
    words, at = np.unique(tokens, return_inverse=True)
    return words, row, at, np.roll(at, 1)  # the last token is an end, which the first word follows


def _pack_places(places: np.ndarray) -> bytes:
    """Places that mostly ascend, as their differences."""
    return pack(np.diff(places, prepend=0).astype(np.int32))


def _places(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.int32), dtype=np.int64)


def _by_bucket(words: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """(bucket, its part) of sorted words."""
    of_word = ((words >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    found, first = np.unique(of_word, return_index=True)
    for bucket, a, b in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(words)]):
        yield bucket, slice(a, b)


def _counter(buckets: int, parts: int):
    """Count pairs of context and word in chunks of texts; one row for each bucket that a chunk has words of."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() % parts
        for batch in batches:
            for _, bounds, hashes in word_chunks(batch.column(0), CHUNK_BYTES):
                words, _, at, before = pairs_of(bounds, hashes)
                cells, counts = np.unique(at * len(words) + before, return_counts=True)
                sizes = np.bincount(cells // len(words), minlength=len(words))
                starts = np.concatenate([[0], np.cumsum(sizes)])
                before, rows = cells % len(words), []
                for bucket, own in _by_bucket(words, buckets):
                    inside = slice(starts[own.start], starts[own.stop])
                    contexts, places = np.unique(before[inside], return_inverse=True)
                    packed = map(pack, (words[own], sizes[own], words[contexts]))
                    rows.append((bucket, part, *packed, _pack_places(places), pack(counts[inside])))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=COUNTS.split()[::2])

    return count


def _merge(table: pa.Table) -> pa.Table:
    """One row with the summed counts of several."""
    columns = {c: [unpack(x, t) for x in table[c].to_pylist()] for c, t in _TYPES.items() if c in table.column_names}
    words, at = np.unique(np.concatenate(columns["words"]), return_inverse=True)
    contexts, before = np.unique(np.concatenate(columns["contexts"]), return_inverse=True)
    starts = np.cumsum([0, *map(len, columns["contexts"])])
    before = before[np.concatenate([_places(x) + start for x, start in zip(table["places"].to_pylist(), starts)])]
    cells = np.repeat(at, np.concatenate(columns["sizes"])) * len(contexts) + before
    order = np.argsort(cells)
    cells, counts = cells[order], np.concatenate(columns["counts"])[order]
    first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    cells, counts = cells[first], np.add.reduceat(counts, first)
    sizes = np.bincount(cells // len(contexts), minlength=len(words))
    packed = [*map(pack, (words, sizes, contexts)), _pack_places(cells % len(contexts)), pack(counts)]
    row = [table["bucket"][0].as_py(), table["part"][0].as_py(), *packed]
    return pa.table([pa.array([x]) for x in row], COUNTS.split()[::2])


_TYPES = {"words": np.uint64, "sizes": np.int64, "contexts": np.uint64, "counts": np.int64}
_TYPES |= {"tables": np.int64, "kept": np.int64, "main": np.int64}


@dataclass
class Sums:
    """Figures of one sweep over all words."""

    n_tokens: int
    n_tables: int  # in all restaurants but the main one
    n_words: int
    main_tables: int
    discount: float = 0.8
    main_discount: float = 0.8

    def main_share(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability, in the main restaurant, of a word with so many customers and tables there."""
        new = (CONCENTRATION + self.main_discount * self.main_tables) / (self.n_words + 1)
        return (customers - self.main_discount * tables + new) / (CONCENTRATION + self.n_tables)


def log_seatings(discount: float) -> np.ndarray:
    """[c, t]: log weight of all ways to seat c customers at t tables, c up to SMALL."""
    log = np.full((SMALL + 1, SMALL + 1), -np.inf)
    log[1, 1] = 0
    tables = np.arange(1, SMALL + 1)
    for c in range(1, SMALL):
        with np.errstate(divide="ignore"):
            stay = log[c, 1:] + np.log(np.maximum(c - discount * tables, 0))
        log[c + 1, 1:] = np.logaddexp(log[c, :-1], stay)
    return log


def draw_tables(
    customers: np.ndarray, discount: float, before: np.ndarray, share: np.ndarray, step: float, now: np.ndarray, random
) -> np.ndarray:
    """Draw the number of tables of each word in a restaurant, given all others.

    With t tables of its own, a word opens another with weight
    (before + discount * t) * (share + step * t). Up to SMALL customers the draw
    is exact. For more, it is Poisson around the expected number for many
    customers; `now` is the present number of tables.
    """
    tables, log = np.ones(len(customers), np.int64), log_seatings(discount)
    for c in range(2, SMALL + 1):
        own = np.flatnonzero(customers == c)
        if len(own):
            t = np.arange(1, c)
            opened = np.log((before[own, None] + discount * t) * (share[own, None] + step * t))
            weight = np.tile(log[c, 1 : c + 1], (len(own), 1))
            weight[:, 1:] += np.cumsum(opened, axis=1)
            chance = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[own] += (chance < random.random((len(own), 1)) * chance[:, -1:]).sum(axis=1)
    own = np.flatnonzero(customers > SMALL)
    if len(own):
        c, t = customers[own], now[own]
        opening = (before[own] + discount * t) * (share[own] + step * t)
        # Table sizes follow a power law cut off by z**size, with z such that they add up to c.
        low, high = np.full(len(own), -700.0), np.zeros(len(own))
        for _ in range(40):
            middle = (low + high) / 2
            many = np.log(-np.expm1(middle)) + (discount - 1) * middle > np.log(c / opening)
            low, high = np.where(many, middle, low), np.where(many, high, middle)
        expected = opening * -np.expm1(discount * low) / discount
        tables[own] = np.minimum(c, 1 + random.poisson(expected))
    return tables


def _seat(row: dict, sums: Sums | None, sweep: int, total: np.ndarray) -> dict:
    """Seat all customers of a bucket's words anew; without `sums`, every word gets one table.

    `total` has the tables of each restaurant that the bucket wants, in order.
    """
    sizes, counts = unpack(row["sizes"], np.int64), unpack(row["counts"], np.int64)
    word, random = np.repeat(np.arange(len(sizes)), sizes), np.random.default_rng([row["bucket"], sweep])
    if sums is None:
        tables, main = np.ones(len(counts), np.int64), np.ones(len(sizes), np.int64)
        kept, seats = np.empty(0, np.int64), np.empty(0, np.int64)
    else:
        context = _places(row["places"])
        tables_of = np.zeros(context.max(initial=-1) + 1, np.int64)
        tables_of[_wanted(context, counts)] = total
        tables, kept, seats = (unpack(row[c], np.int64) for c in ("tables", "kept", "main"))
        guests = np.bincount(word, tables).astype(np.int64)
        several = np.flatnonzero(counts > 1)
        own, others = tables[several], (guests[word] - tables)[several]
        before = CONCENTRATION + sums.discount * (tables_of[context[several]] - own)
        share = sums.main_share(others, np.ones(len(several)))
        step = 1 / (CONCENTRATION + sums.n_tables)
        tables[several] = draw_tables(counts[several], sums.discount, before, share, step, own, random)
        guests = np.bincount(word, tables).astype(np.int64)
        tables_before = np.full(len(guests), CONCENTRATION + sums.main_discount * (sums.main_tables - 1.0))
        chance = np.full(len(guests), 1 / (sums.n_words + 1))
        main = draw_tables(guests, sums.main_discount, tables_before, chance, 0.0, np.ones(len(guests)), random)
        if sweep > SWEEPS - KEPT:
            kept, seats = np.concatenate([kept, tables]), np.concatenate([seats, guests, main])
    per_word = np.bincount(word, tables)
    packed = {"tables": pack(tables), "kept": pack(kept), "main": pack(seats)}
    figures = {
        "n_words": len(sizes),
        "n_tokens": counts.sum(),
        "n_tables": tables.sum(),
        "main_tables": main.sum(),
        "once": (counts == 1).sum(),
        "twice": (counts == 2).sum(),
        "words_once": (per_word == 1).sum(),
        "words_twice": (per_word == 2).sum(),
    }
    return row | packed | {k: int(v) for k, v in figures.items()}


def _wanted(places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which restaurants of a bucket have a word that may change its number of tables."""
    return np.bincount(places, counts > 1) > 0


def _first_seats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            (row,) = batch.slice(i, 1).to_pylist()
            yield from _as_table(_seat(row, None, 0, np.empty(0, np.int64))).to_batches()


def _as_table(row: dict) -> pa.Table:
    names = SEATED.split()[::2]
    return pa.table([pa.array([row[c]]) for c in names], names)


def _seater(sums: Sums, sweep: int):
    def seat(seated: pa.Table, totals: pa.Table) -> pa.Table:
        (row,) = seated.to_pylist()
        totals = totals.sort_by("home")  # the order of the restaurants' names
        total = [np.empty(0, np.int64), *(unpack(x, np.int64) for x in totals["sums"].to_pylist())]
        return _as_table(_seat(row, sums, sweep, np.concatenate(total)))

    return seat


DEALT = "home long, bucket long, names binary, sums binary, wanted binary"


def _dealer(buckets: int, customers: bool):
    """Send what a bucket's words have in each restaurant to the home of the restaurant: the bucket of its own word.

    These are the tables or, with `customers`, the customers and the tables of
    each kept sweep. `wanted` marks restaurants whose tables the bucket needs
    to know.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            counts, figures = unpack(row["counts"], np.int64), unpack(row["figures"], np.int64)
            names, at = unpack(row["contexts"], np.uint64), _places(row["places"])
            columns = [counts, *figures.reshape(KEPT, -1)] if customers else [figures]
            sums = np.array([np.bincount(at, c, len(names)) for c in columns]).astype(np.int64)
            wanted, rows = _wanted(at, counts), []
            for home, own in _by_bucket(names, buckets):
                rows.append((home, row["bucket"], *map(pack, (names[own], sums[:, own].ravel(), wanted[own]))))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], DEALT.split()[::2])

    return deal


def _at_home(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The restaurants of a home, what all buckets have in each, and each bucket's places among them."""
    names = [unpack(x, np.uint64) for x in table["names"].to_pylist()]
    sums = [unpack(x, np.int64).reshape(-1, len(n)) for x, n in zip(table["sums"].to_pylist(), names)]
    every, at = np.unique(np.concatenate(names), return_inverse=True)
    total = np.array([np.bincount(at, c, len(every)) for c in np.concatenate(sums, axis=1)]).astype(np.int64)
    return every, total, np.split(at, np.cumsum([len(n) for n in names])[:-1])


def _answer(table: pa.Table) -> pa.Table:
    """Send each bucket the tables of the restaurants that it wants."""
    _, (total,), places = _at_home(table)
    sums = [pack(total[at[unpack(x, np.bool_)]]) for at, x in zip(places, table["wanted"].to_pylist())]
    return pa.table([table["bucket"], table["home"], pa.array(sums)], ["bucket", "home", "sums"])


def _house(table: pa.Table) -> pa.Table:
    every, total, _ = _at_home(table)
    return pa.table({"bucket": table["home"][:1], "restaurants": [pack(every)], "house": [pack(total.ravel())]})


def _dealt(seated: DataFrame, buckets: int, figures: str):
    sent = seated.select("bucket", "contexts", "places", "counts", F.col(figures).alias("figures")).mapInArrow(
        _dealer(buckets, figures == "kept"), DEALT
    )
    return sent.groupBy("home")


def _totals(seated: DataFrame, buckets: int) -> DataFrame:
    """Per bucket and home: the tables in each restaurant that the bucket needs, packed."""
    return _dealt(seated, buckets, "tables").applyInArrow(_answer, "bucket long, home long, sums binary")


def _by_restaurant(seated: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket with the sums of the restaurants that its words have as preceding words."""
    return _dealt(seated, buckets, "kept").applyInArrow(_house, "bucket long, restaurants binary, house binary")


def _sums(seated: DataFrame, previous: Sums | None) -> Sums:
    """Add up a sweep; the discounts are set once, from how many words were seen once and twice."""
    names = ("n_tokens", "n_tables", "n_words", "main_tables", "once", "twice", "words_once", "words_twice")
    figures = seated.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]).first()
    sums = Sums(*(figures[c] for c in names[:4]))
    if previous is None:
        pairs = (("once", "twice"), ("words_once", "words_twice"))
        shares = [figures[a] / max(figures[a] + 2 * figures[b], 1) for a, b in pairs]
        sums.discount, sums.main_discount = (float(np.clip(s, 0.1, 0.95)) for s in shares)
    else:
        sums.discount, sums.main_discount = previous.discount, previous.main_discount
    return sums


@dataclass
class LanguageModel:
    seated: DataFrame  # one row per bucket, with the restaurants of its words
    buckets: int
    kept: list[Sums]  # of the sweeps over which probabilities are averaged

    @property
    def train_tokens(self) -> int:
        return self.kept[-1].n_tokens


def fit(spark: SparkSession, docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count all words of all texts after the word before each, and sample where they sit.

    Null texts count as empty: they hold one token, the end. An empty table
    gives a model that knows no word. Other columns are not read.
    """
    folder = RunFolder(spark, "language-model")
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, parts = 1 + size // BUCKET_BYTES, 1 + size // MERGED_BYTES
    counts = texts.mapInArrow(_counter(buckets, parts), COUNTS).groupBy("bucket", "part").applyInArrow(_merge, COUNTS)
    while parts > 1:
        parts = -(-parts // FAN_IN)
        counts = counts.withColumn("part", F.col("part") % parts).groupBy("bucket", "part").applyInArrow(_merge, COUNTS)
    seated = folder.store(counts.drop("part").mapInArrow(_first_seats, SEATED), "sweep-0")
    sums, kept = _sums(seated, None), []
    for sweep in range(1, SWEEPS + 1):
        together = seated.groupBy("bucket").cogroup(_totals(seated, buckets).groupBy("bucket"))
        seated = folder.store(together.applyInArrow(_seater(sums, sweep), SEATED), f"sweep-{sweep}")
        folder.discard(f"sweep-{sweep - 1}")
        sums = _sums(seated, sums)
        if sweep > SWEEPS - KEPT:
            kept.append(sums)
    slim = seated.select("bucket", "n_tokens", "words", "sizes", "contexts", "places", "counts", "kept", "main")
    model = folder.store(slim.join(_by_restaurant(seated, buckets), "bucket", "left"), "model")
    folder.discard(f"sweep-{SWEEPS}")
    return LanguageModel(model, buckets, kept)


# Per chunk and bucket. `names` are the preceding words, `homes` their places among the chunk's words, `places` each token's among them.
SENT = ["bucket", "part", "chunk", "words", "sizes", "names", "homes", "places", "rows"]
FOUND = ["sizes", "homes", "places", "seen", "figures", "rows"]
SENT_BITS = np.uint64(24)  # low bits of a preceding word's hash that do not travel; 40 tell the contexts of one word apart


def _sender(buckets: int, hot: dict[int, int]):
    """Deal the tokens of chunks of texts out to the buckets; one row of a chunk also carries its ids."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, bounds, hashes in word_chunks(batch.column(1), CHUNK_BYTES):
                chunk += 1
                words, row, at, before = pairs_of(bounds, hashes)
                texts = len(bounds) - 1
                order = np.argsort(at * len(words) + before)
                row, before = row[order].astype(np.int32), before[order]
                sizes = np.bincount(at, minlength=len(words))
                starts = np.concatenate([[0], np.cumsum(sizes)])
                ids, rows = batch.column(0).slice(first, texts), []
                for bucket, own in _by_bucket(words, buckets):
                    inside = slice(starts[own.start], starts[own.stop])
                    homes, places = np.unique(before[inside], return_inverse=True)
                    packed = map(pack, (words[own], sizes[own], words[homes] >> SENT_BITS))
                    placed = map(_pack_places, (homes, places))
                    rows.append((bucket, chunk % hot.get(bucket, 1), chunk, *packed, *placed, pack(row[inside])))
                columns = [pa.array(c) for c in zip(*rows)]
                carrier = (chunk + (chunk >> 32)) % len(rows)
                lengths = pa.array([0] * (carrier + 1) + [texts] * (len(rows) - carrier), pa.int32())
                others = pa.array([i != carrier for i in range(len(rows))])
                columns.append(pa.ListArray.from_arrays(lengths, ids, mask=others))
                yield pa.RecordBatch.from_arrays(columns, [*SENT, "ids"])

    return send


def _scorer(samples: int):
    """Per chunk and bucket: what the bucket knows of each word, and of each pair of words.

    All of it are whole numbers, most of them small, so they travel in little space:
    per pair its customers and its tables in all samples; per word its customers, its guests and
    tables in the main restaurant for each sample, and the sums of its own restaurant.
    """

    def score(sent: pa.Table, seated: pa.Table) -> pa.Table:
        words, restaurants, names = (np.empty(0, np.uint64) for _ in range(3))
        counts, cells, tables = (np.empty(0, np.int64) for _ in range(3))
        known, house = np.zeros((1 + 2 * samples, 1), np.int64), np.zeros((1 + samples, 1), np.int64)
        if seated.num_rows:
            row = {c: unpack(seated[c][0].as_py(), t) for c, t in _TYPES.items() if c != "tables"}
            words, counts, tables = row["words"], row["counts"], row["kept"].reshape(samples, -1).sum(axis=0)
            word = np.repeat(np.arange(len(words)), row["sizes"])
            names = row["contexts"] >> SENT_BITS
            cells = word * (len(names) + 1) + _places(seated["places"][0].as_py())
            per_word = np.bincount(word, counts).astype(np.int64)
            known = np.concatenate([np.vstack([per_word, row["main"].reshape(2 * samples, -1)]), known], axis=1)
            if seated["house"][0].is_valid:
                restaurants = unpack(seated["restaurants"][0].as_py(), np.uint64)
                house = np.concatenate([unpack(seated["house"][0].as_py(), np.int64).reshape(1 + samples, -1), house], axis=1)
        pairs = np.append(np.stack([counts, tables]), np.zeros((2, 1), np.int64), axis=1)
        out = []
        for packed in zip(*(sent[c].to_pylist() for c in ("words", "sizes", "names", "places"))):
            own, sizes, context = (unpack(x, t) for x, t in zip(packed, (np.uint64, np.int64, np.uint64)))
            word, context = _find(words, own), _find(names, context)[_places(packed[3])]
            cell = _find(cells, np.repeat(word, sizes) * (len(names) + 1) + context)
            figures = np.concatenate([known[:, word], house[:, _find(restaurants, own)]])
            out.append((pack(pairs[:, cell].ravel()), pack(figures.ravel())))
        found = dict(zip(("seen", "figures"), (pa.array(c, pa.binary()) for c in (zip(*out) if out else ([], [])))))
        names = ["bucket", "chunk", "ids", *FOUND]
        return pa.table([found[c] if c in found else sent[c] for c in names], names)

    return score


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or the table's length where it is missing."""
    at = np.searchsorted(table, keys)
    if len(table):
        at[table[np.minimum(at, len(table) - 1)] != keys] = len(table)
    return at


def _adder(kept: list[Sums]):
    """Per text of a chunk: its id and the sums over its tokens."""
    last = kept[-1]
    all_tokens = last.n_tokens + last.n_words + 1

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")  # the order of a chunk's words
        ids = table["ids"].combine_chunks().drop_null().flatten()
        sizes, row = (np.concatenate([unpack(x, t) for x in table[c].to_pylist()]) for c, t in (("sizes", np.int64), ("rows", np.int32)))
        before = np.concatenate([_places(x)[_places(y)] for x, y in zip(*(table[c].to_pylist() for c in ("homes", "places")))])
        pairs = [unpack(x, np.int64).reshape(2, -1) for x in table["seen"].to_pylist()]
        seen = np.concatenate([counts - last.discount / len(kept) * tables for counts, tables in pairs])
        figures = [unpack(x, np.int64).reshape(2 + 3 * len(kept), -1) for x in table["figures"].to_pylist()]
        count, *others = np.concatenate(figures, axis=1)
        seats, (customers, *tables) = others[: 2 * len(kept)], others[2 * len(kept) :]
        main = [s.main_share(*seat) for s, seat in zip(kept, zip(seats[::2], seats[1::2]))]
        word = np.repeat(np.arange(len(sizes)), sizes)
        # Per sample: weight of the main restaurant's probability, times that probability.
        shared = sum((CONCENTRATION + s.discount * t[before]) * m[word] for s, t, m in zip(kept, tables, main)) / len(kept)
        chance = (seen + shared) / (CONCENTRATION + customers[before])
        sums = {
            "n_tokens": np.bincount(row, minlength=len(ids)),
            "n_known": np.bincount(row, count[word] > 0, len(ids)).astype(np.int64),
            "base_score": np.bincount(row, np.log10((count[word] + 1) / all_tokens), len(ids)),
            "score": np.bincount(row, np.log10(chance), len(ids)),
        }
        return pa.table({"doc_id": ids} | sums)

    return add_up


def score_texts(
    spark: SparkSession, docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, base_score, score.

    score is the model's log10 probability of the whole text, its end included;
    10 ** (-score / n_tokens) is its perplexity. base_score is the same with
    single words counted once more than seen. Tokens that the model never saw
    share one unknown word's probability. Null texts count as empty; ids may be
    null or repeat. Other columns are not read. The table is read once for each
    part of its texts, so it must give the same rows each time.
    """
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    hot = model.seated.filter(F.col("n_tokens") > HOT_TOKENS).select("bucket", "n_tokens").collect()  # few: see HOT_TOKENS
    hot = {r["bucket"]: -(-r["n_tokens"] // HOT_TOKENS) for r in hot}
    sent = ", ".join([*(f"{c} long" for c in SENT[:3]), *(f"{c} binary" for c in SENT[3:]), f"ids array<{kind}>"])
    found = f"bucket long, chunk long, ids array<{kind}>, " + ", ".join(f"{c} binary" for c in FOUND)
    tasks = F.greatest(F.ceil(F.col("n_tokens") / HOT_TOKENS), F.lit(1))
    seated = model.seated.withColumn("part", F.explode(F.sequence(F.lit(0), tasks - 1))).select(
        "bucket", F.col("part").cast("long").alias("part"), "words", "sizes", "contexts", "places", "counts", "kept", "main",
        "restaurants", "house",
    )
    folder, scored = RunFolder(spark, "text-scores"), []
    for number in range(PASSES):
        part = slim.filter(F.pmod(F.xxhash64("text"), F.lit(PASSES)) == number)
        pieces = (
            part.mapInArrow(_sender(model.buckets, hot), sent)
            .groupBy("bucket", "part")
            .cogroup(seated.groupBy("bucket", "part"))
            .applyInArrow(_scorer(len(model.kept)), found)
        )
        scores = pieces.groupBy("chunk").applyInArrow(
            _adder(model.kept), f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
        )
        scored.append(folder.store(scores, f"part-{number}"))
    return reduce(DataFrame.unionByName, scored)
