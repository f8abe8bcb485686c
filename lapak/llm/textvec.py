"""Whole texts as numpy arrays: word positions, 64-bit codes and window fingerprints.

Tasks get their texts as Arrow columns.  The helpers here view the UTF-8 bytes
of many texts at once, without a Python object for each word, and never let a
word or a window cross from one text into the next.  Texts are taken in blocks
of a few megabytes, so that memory does not depend on the size of a partition;
a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
"""A block of texts ends with the text that brings it to this size."""

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit codes evenly, so that their order says nothing about the text."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + (1 << 20))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_codes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of ``symbols[start:end]`` for each span; equal spans have equal codes."""
    up, down = _power_table(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[: len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Block:
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Block:
        """The same texts with A to Z in lower case."""
        return Block(self.first, _LOWER[self.data], self.offsets)

    def byte_codes(self) -> np.ndarray:
        return _BYTE_CODES[self.data]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word starts and ends in ``data``, and for each text the index of its first word (one more at the end).

        A word is a longest run of bytes other than space and 0x09 to 0x0D.
        """
        ink = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.ones(len(ink), bool)
        before[1:] = ~ink[:-1]
        after = np.ones(len(ink), bool)
        after[:-1] = ~ink[1:]
        starts = np.flatnonzero(ink & (before | edge[:-1]))
        ends = np.flatnonzero(ink & (after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_codes(self) -> tuple[np.ndarray, np.ndarray]:
        """A code for each word, and the word offsets of the texts."""
        starts, ends, offsets = self.words()
        return span_codes(self.byte_codes(), starts, ends), offsets


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column in blocks; null counts as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    if not len(texts):
        return
    texts = texts.fill_null("").cast(pa.large_binary())
    _, where, what = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit)))
        last = min(last, len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def anchor_runs(symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Group the windows of each text by their anchor, the first least gram in the window.

    Equal windows have equal anchor codes wherever they stand.  Returns for each
    run of neighbouring windows that share one anchor place: text index, start
    of the first window in that text, number of windows, anchor code.  The
    windows of one run all differ, as the anchor stands elsewhere in each.
    """
    if not len(symbols) or np.diff(offsets).max() < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    at = np.arange(len(symbols) - gram + 1)
    grams = span_codes(symbols, at, at + gram)
    least = sliding_min(grams, window - gram + 1)
    inside = np.zeros(len(symbols) + 1, np.int8)
    full = np.diff(offsets) >= window
    inside[offsets[:-1][full]] += 1
    inside[offsets[1:][full] - window + 1] -= 1
    valid = np.cumsum(inside[: len(least)], dtype=np.int8).astype(bool)
    cut = np.ones(len(least) + 1, bool)
    cut[1:-1] = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1]) | (valid[1:] != valid[:-1])
    cut[offsets[offsets < len(least)]] = True
    starts = np.flatnonzero(cut[:-1] & valid)
    stops = np.flatnonzero(cut[1:] & valid) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    return text, starts - offsets[text], stops - starts, least[starts]
