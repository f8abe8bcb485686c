"""Removing word passages that already stood earlier in the corpus, with suffix automata.

Passages that may repeat are dealt into shards, so that all equal windows are
in one shard.  A shard's passages enter one suffix automaton in the order of
their places.  With each word, the automaton tells the longest run of words up
to here that it has met before; where that reaches the window, the window
repeats.  An automaton of the whole reference would grow with the corpus, so
passages travel to their shard's automaton instead of it being sent to all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm.passages import Unit, covered, repeated_ranges
from lapak.llm.rows import ROW, numbered


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self._next: list[dict] = [{}]
        self._link = [-1]
        self._length = [0]

    def _state(self, length: int, link: int, edges: dict) -> int:
        self._next.append(edges)
        self._link.append(link)
        self._length.append(length)
        return len(self._length) - 1

    def _split(self, p: int, symbol, q: int) -> int:
        """The state for the longest string that ends in p's followed by ``symbol``, apart from longer ones."""
        if self._length[q] == self._length[p] + 1:
            return q
        clone = self._state(self._length[p] + 1, self._link[q], dict(self._next[q]))
        self._link[q] = clone
        while p >= 0 and self._next[p].get(symbol) == q:
            self._next[p][symbol] = clone
            p = self._link[p]
        return clone

    def add(self, sequence: Sequence) -> list[int]:
        """Add a sequence.  Returns, for each symbol, how many symbols up to it stood together before."""
        last, known = 0, []
        edges, link, length = self._next, self._link, self._length
        for symbol in sequence:
            q = edges[last].get(symbol)
            if q is not None:
                last = self._split(last, symbol, q)
                known.append(length[last])
                continue
            state = self._state(length[last] + 1, 0, {})
            p = last
            while p >= 0 and symbol not in edges[p]:
                edges[p][symbol] = state
                p = link[p]
            if p >= 0:
                link[state] = self._split(p, symbol, edges[p][symbol])
            last = state
            known.append(length[link[state]])
        return known


def match_words(window: int):
    """A matcher that finds repeated windows of words with one automaton for each shard."""

    def matcher(passages: list[bytes], n: np.ndarray) -> list[tuple[int, int, int]]:
        automaton, found = SuffixAutomaton(), []
        for i, passage in enumerate(passages):
            known = automaton.add(passage.split())
            repeated = [k >= window for k in known[window - 1 :]]
            if all(repeated):
                found.append((i, 0, len(repeated)))
            else:
                found += [(i, j, 1) for j, x in enumerate(repeated) if x]
        return found

    return matcher


def drop_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with the words that no repeated passage covers, and counts.

    A word is removed if a window of ``min_words`` consecutive words covers it
    whose words also start earlier: under a smaller ``doc_id``, or further up in
    the text.  Windows are judged on the texts as given.  Adds ``n_words``,
    ``n_removed`` and ``kept_text`` (kept words joined by one space); columns of
    these names are replaced.  Null texts have no words.  Rows with a null
    ``doc_id`` come last; of equal rows all but one lose their passages.
    """
    unit = Unit(window=min_words, gram=max(1, min_words // 3), words=True)
    docs = numbered(docs.drop("n_words", "n_removed", "kept_text", "ranges"))
    joined = docs.join(repeated_ranges(docs, unit, match_words(min_words)), ROW, "left").drop(ROW)
    names = [c for c in joined.columns if c != "ranges"]

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                total, removed, kept = [], [], []
                for text, ranges in zip(part["text"].to_pylist(), part["ranges"].to_pylist()):
                    words = (text or "").encode().split()
                    total.append(len(words))
                    if ranges:
                        gone = covered(ranges, min_words, len(words))
                        words = [words[i] for i in np.flatnonzero(~gone)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in names), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    [*names, "n_words", "n_removed", "kept_text"],
                )

    schema = joined.select(*names, F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"), F.lit("").alias("kept_text")).schema
    for field in schema.fields:
        field.nullable = True
    return joined.mapInArrow(drop, schema)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeated, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
