"""Byte-level BPE: texts to token ids and back, exactly as the tokenizer file says.

A text is split into words; each distinct word is encoded once per worker. A
word's parts lie in one short array beside the merge ranks of neighbouring
parts. The lowest rank is found by a scan, the boundary between its two parts
is deleted, and only the ranks beside it are looked up again. New words go
through these steps together, one row of a matrix each. For the few "words" of
hundreds of bytes a heap replaces the scan, with the same result.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern of byte-level BPE tokenizers.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NEVER = 1 << 40
WIDTHS = (8, 16, 32, 128)  # words are encoded beside others of about their length
CACHED_WORDS = 700_000
BATCH_CHARS = 4 << 20
SPACE_AFTER_SPACE = re.compile(r"\s ")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Known(dict):
    """Token ids of texts as little-endian 32-bit integers, encoded when first met, within a bound."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[text] = self.encode(text)
        return ids


class ByteBpe:
    """A byte-level BPE tokenizer read from its JSON description."""

    def __init__(self, description: str):
        spec = json.loads(description)
        alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
        self.tokens = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items()}
        self.byte_ids = {b: vocab[c] for c, b in alphabet.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: content.encode() for content, i in self.special.items()}
        # (left id, right id) -> (rank, id of both together)
        self.merges: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.setdefault((vocab[left], vocab[right]), rank)
            self.merged.append(vocab[left + right])
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        pairs = np.array([a * (1 << 32) + b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        self.pair_keys, self.pair_ranks = pairs[order], np.array([*self.merges.values()], np.int64)[order]
        self.merged_table = np.array(self.merged, np.int64)
        self.byte_table = np.array([self.byte_ids[b] for b in range(256)], np.int64)
        self.known_words = Known(lambda word: self.encode_words([word])[0])
        self.known_runs = Known(self._encode_words)
        self.known_spaced = Known(lambda run: self._encode_words(" " + run))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, NEVER where they do not merge."""
        keys = left * (1 << 32) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        texts, out = [w.encode() for w in words], [b""] * len(words)
        sizes = np.array([len(t) for t in texts], np.int64)
        for low, width in zip((0, *WIDTHS), WIDTHS):
            chosen = np.flatnonzero((sizes > low) & (sizes <= width))
            if len(chosen):
                ids, counts = self._merge_rows(b"".join([texts[i] for i in chosen]), sizes[chosen], width)
                ends = 4 * np.cumsum(counts)
                for i, begin, end in zip(chosen.tolist(), (ends - 4 * counts).tolist(), ends.tolist()):
                    out[i] = ids[begin:end]
        for i in np.flatnonzero(sizes > WIDTHS[-1]):
            out[i] = array("I", self._encode_long([self.byte_ids[b] for b in texts[i]])).tobytes()
        return out

    def _merge_rows(self, text: bytes, sizes: np.ndarray, width: int) -> tuple[bytes, np.ndarray]:
        """(ids of all words, number of ids per word) for words of at most `width` bytes, one after the other."""
        parts = np.full((len(sizes), width + 1), -1, np.int64)
        parts[np.arange(width + 1) < sizes[:, None]] = self.byte_table[np.frombuffer(text, np.uint8)]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        done, rows, column = parts.copy(), np.arange(len(sizes)), np.arange(width)
        while len(rows):
            lowest = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), lowest]
            live = rank < NEVER
            done[rows[~live]] = parts[~live]
            rows, parts, ranks, lowest, rank = rows[live], parts[live], ranks[live], lowest[live], rank[live]
            at = np.arange(len(rows))
            parts[at, lowest] = self.merged_table[rank]
            # Delete the boundary: what lies right of it moves one place to the left.
            moved = column + (column > lowest[:, None])
            parts[:, :-1] = np.take_along_axis(parts, moved, axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(column + (column >= lowest[:, None]), width - 1), axis=1)
            ranks[at, lowest] = self._ranks(parts[at, lowest], parts[at, lowest + 1])
            inner = np.flatnonzero(lowest > 0)
            before = lowest[inner] - 1
            ranks[inner, before] = self._ranks(parts[inner, before], parts[inner, before + 1])
        return done[done >= 0].astype("<u4").tobytes(), (done >= 0).sum(axis=1)

    def _encode_long(self, parts: list[int | None]) -> list[int]:
        """The same merges in the same order (lowest rank, then leftmost), from a heap."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(r, i, p) for i, p in enumerate(zip(parts, parts[1:])) if (r := self.merges.get(p, NEVER)) < NEVER]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    new = (parts[left], parts[after[left]])
                    if (r := self.merges.get(new, NEVER)) < NEVER:
                        heapq.heappush(heap, (r, left, new))
        return [p for p in parts if p is not None]

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self.known_words.__getitem__, self.words.findall(text)))

    def _encode_runs(self, runs: list[str]) -> None:
        """Encode new runs, each after a blank, all at once."""
        split = [[" " + run] if run.isalpha() else self.words.findall(" " + run) for run in runs]
        words = [w for w in {w for found in split for w in found} if w not in self.known_words]
        for known, more in ((self.known_words, words), (self.known_spaced, runs)):
            if len(known) + len(more) > CACHED_WORDS:
                known.clear()
        self.known_words.update(zip(words, self.encode_words(words)))
        for run, found in zip(runs, split):
            self.known_spaced[run] = b"".join(map(self.known_words.__getitem__, found))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers; special tokens written out in the text get their own id."""
        return self.encode_texts([text])[0]

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.

        A blank after a visible character always begins a word, so the runs
        between such blanks are encoded, and remembered, one by one.
        """
        runs, out, gaps = [], [], []
        for number, text in enumerate(texts):
            if SPACE_AFTER_SPACE.search(text) or any(s in text for s in self.special):
                runs.append(None)
                out.append(self._encode_irregular(text))
                continue
            runs.append(text.split(" "))
            out.append(list(map(self.known_spaced.get, runs[-1])))
            out[-1][0] = self.known_runs[runs[-1][0]]  # no blank before the first
            if None in out[-1]:
                gaps += [(number, i) for i, ids in enumerate(out[-1]) if ids is None]
        self._encode_runs(list({runs[n][i] for n, i in gaps}))
        for n, i in gaps:
            out[n][i] = self.known_spaced[runs[n][i]]
        return [ids if isinstance(ids, bytes) else b"".join(ids) for ids in out]

    def _encode_irregular(self, text: str) -> bytes:
        ids, at = [], 0
        for found in self.specials.finditer(text) if self.specials else ():
            ids += [self._encode_words(text[at : found.start()]), self.special[found[0]].to_bytes(4, "little")]
            at = found.end()
        return b"".join([*ids, self._encode_words(text[at:])])

    def decode(self, ids: bytes) -> str:
        tokens = map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(tokens).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _tokenizer(description: str) -> ByteBpe:
    return ByteBpe(description)


def encode_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: doc_id, ids (little-endian 32-bit integers), decoded (the text that the ids stand for).

    `tokenizer` is the path of a byte-level BPE description (JSON). Null and
    empty texts give no ids and an empty decoded text; rows may repeat and ids
    may be null. Other columns of the table are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = spark.sparkContext.broadcast(file.read())  # a vocabulary: about 1.5 MB, whatever the corpus

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(description.value)
        for batch in batches:
            texts = [value or "" for value in batch.column(1).to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            first = 0
            while first < len(texts):
                read = ends[first] - len(texts[first])
                last = max(first + 1, int(np.searchsorted(ends, read + BATCH_CHARS, side="right")))
                ids = bpe.encode_texts(texts[first:last])
                columns = [pa.array(ids, pa.binary()), pa.array([bpe.decode(i) for i in ids], pa.string())]
                keys = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays([keys, *columns], ["doc_id", "ids", "decoded"])
                first = last

    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")
