"""Removing byte strings that already stood earlier in the corpus, with suffix arrays.

Passages that may repeat are dealt into shards, so that all equal strings are
in one shard.  A shard's passages are joined and their suffixes sorted in two
stages: only suffixes smaller than their successor are compared directly; the
others follow from them by one scan over the buckets of first bytes.
Neighbours in that order with a long common prefix are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm.passages import Unit, covered, repeated_ranges
from lapak.llm.rows import ROW, numbered


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``data`` (bytes), sorted by their first ``depth`` bytes at least.

    The end of the data sorts as if zeros followed.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    step = np.diff(padded[: n + 1].astype(np.int16))
    differs = np.where(step != 0, np.arange(n), n)
    differs = np.minimum.accumulate(differs[::-1])[::-1]
    direct = np.append(step, 1)[differs] > 0

    small = np.flatnonzero(direct)
    keys = np.ascontiguousarray(as_strided(padded, (n, depth), (1, 1))[small]).view(f"S{depth}").ravel()
    small = small[np.argsort(keys, kind="stable")]
    ends = np.searchsorted(data[small], np.arange(257))

    placed: list[np.ndarray] = []
    waiting: dict[int, list[np.ndarray]] = {}
    if n and not direct[-1]:
        waiting[int(data[-1])] = [np.array([n - 1])]
    for c in np.unique(data).tolist():
        bucket, wave = [], np.concatenate(waiting.pop(c, [small[:0]]))
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[~direct[before] & (data[before] == c)]
        bucket.append(small[ends[c] : ends[c + 1]])
        row = np.concatenate(bucket)
        placed.append(row)
        before = row[row > 0] - 1
        before = before[~direct[before] & (data[before] > c)]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        chars, many = np.unique(first, return_counts=True)
        for char, part in zip(chars.tolist(), np.split(before, np.cumsum(many)[:-1])):
            waiting.setdefault(char, []).append(part)
    return np.concatenate(placed) if placed else np.zeros(0, np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, ``limit`` at most, each suffix in ``order`` shares with the one before it (the first: 0)."""
    padded = np.concatenate([data, np.zeros(limit + 16, np.uint8)])
    eight = np.ascontiguousarray(as_strided(padded, (len(padded) - 7, 8), (1, 1))).view(">u8").ravel().astype(np.uint64)
    shared = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for k in range(0, limit, 8):
        apart = eight[order[open_] + k] ^ eight[order[open_ - 1] + k]
        shared[open_] += sum((apart < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        open_ = open_[apart == 0]
    return np.minimum(shared, limit)


def match_bytes(window: int):
    """A matcher that finds repeated windows of bytes with one suffix array for each shard."""

    def matcher(passages: list[bytes], n: np.ndarray) -> np.ndarray:
        data = np.frombuffer(b"".join(passages), np.uint8)
        sizes = n.astype(np.int64) + window - 1
        begins = np.cumsum(sizes) - sizes
        starts = np.zeros(len(data) + 1, np.int32)
        starts[begins] += 1
        starts[begins + n] -= 1
        order = suffix_order(data, window)
        order = order[np.cumsum(starts)[order] > 0]
        group = np.flatnonzero(common_prefixes(data, order, window) < window)
        first = np.repeat(np.minimum.reduceat(order, group), np.diff(np.append(group, len(order))))
        again = np.sort(order[order > first])
        passage = np.searchsorted(begins, again, side="right") - 1
        new = np.ones(len(again), bool)
        new[1:] = (np.diff(again) != 1) | (np.diff(passage) != 0)
        head = np.flatnonzero(new)
        return np.column_stack([passage[head], again[head] - begins[passage[head]], np.diff(np.append(head, len(again)))])

    return matcher


def drop_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``docs`` with the bytes that no repeated string covers, and counts.

    A byte is removed if a string of ``min_bytes`` bytes covers it that also
    starts earlier: under a smaller ``doc_id``, or further up in the text.
    Strings are judged on the texts as given and never cross texts.  Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    other bytes; binary, as a cut may part a character); columns of these names
    are replaced.  Null counts as the empty text.  Rows with a null ``doc_id``
    come last; of equal rows all but one lose their strings.
    """
    added = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
    unit = Unit(window=min_bytes, gram=max(1, min_bytes // 4), words=False)
    docs = numbered(docs.drop(*added, "ranges"))
    joined = docs.join(repeated_ranges(docs, unit, match_bytes(min_bytes)), ROW, "left").drop(ROW)
    names = [c for c in joined.columns if c != "ranges"]

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                out = []
                for text, ranges in zip(part["text"].to_pylist(), part["ranges"].to_pylist()):
                    data = (text or "").encode()
                    if not ranges:
                        out.append((len(data), 0, 0, data))
                        continue
                    gone = covered(ranges, min_bytes, len(data))
                    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                    out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), added.values())]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), *columns], [*names, *added])

    schema = joined.select(*names, *(F.lit(None).cast("binary" if c == "kept" else "bigint").alias(c) for c in added)).schema
    for field in schema.fields:
        field.nullable = True
    return joined.mapInArrow(drop, schema)


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeated, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
