"""Words and word n-grams of whole Arrow text columns as 64-bit hashes, without a loop per word.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Blanks and ASCII punctuation, for uses where "word" and "word," are one.
IS_BREAK = IS_SPACE.copy()
IS_BREAK[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_STEP = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_S33, _S29 = np.uint64(33), np.uint64(29)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> _S33)) * _M1
    x = (x ^ (x >> _S33)) * _M2
    return x ^ (x >> _S33)


_CODES = mix(LOWER.astype(np.uint64) + np.uint64(1))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, at least n of each."""
    if len(_powers["up"]) < n:
        size = 1 << max(20, (n - 1).bit_length())
        for key, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets, bytes) of runs of rows holding about `limit` bytes; texts are never cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def split_words(
    offsets: np.ndarray, data: np.ndarray, breaks: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the words of text i are hashes[bounds[i]:bounds[i + 1]], in order."""
    n = len(data)
    if n == 0:
        return np.zeros(len(offsets), np.int64), np.empty(0, np.uint64)
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    begins, stops = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begins], last[stops] = inside[begins], inside[stops]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return np.searchsorted(starts, offsets), hashes


def chain(parts: list[np.ndarray]) -> np.ndarray:
    """One hash per position for the sequence of hashes in `parts`."""
    acc = parts[0] * _M2 + np.uint64(len(parts))
    for part in parts[1:]:
        acc = (acc ^ (acc >> _S29)) * _M1 + part
    return mix(acc)


def shingles(bounds: np.ndarray, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes) of the runs of k words of each text; a text of fewer words is one run."""
    words = np.diff(bounds)
    counts = np.maximum(words - k + 1, words > 0)
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(out_bounds[-1], np.uint64)
    if len(hashes) >= k:
        runs = chain([hashes[j : len(hashes) - k + 1 + j] for j in range(k)])
        text = np.repeat(np.arange(len(words)), words)[: len(runs)]
        at = np.arange(len(runs))
        whole = at + k <= bounds[text + 1]
        at, text = at[whole], text[whole]
        out[out_bounds[text] + at - bounds[text]] = runs[whole]
    for length in range(1, k):
        short = np.flatnonzero(words == length)
        out[out_bounds[short]] = chain([hashes[bounds[short] + j] for j in range(length)])
    return out_bounds, out


def distinct_sets(bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, values) with each text's values sorted and without repeats."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.concatenate([np.sort(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]) if len(values) else values
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    return np.concatenate([[0], np.cumsum(np.bincount(text[keep], minlength=len(bounds) - 1))]).astype(np.int64), out[keep]


def word_chunks(column: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bounds, hashes) of the words of runs of rows that hold about `limit` bytes of text."""
    first, texts, words, size = 0, [np.zeros(1, np.int64)], [], 0
    for start, offsets, data in text_slices(column):
        if size and size + len(data) > limit:
            yield first, np.concatenate(texts), np.concatenate(words)
            first, texts, words, size = start, [np.zeros(1, np.int64)], [], 0
        bounds, hashes = split_words(offsets, data)
        texts.append(bounds[1:] + texts[-1][-1])
        words.append(hashes)
        size += len(data)
    if words:
        yield first, np.concatenate(texts), np.concatenate(words)
