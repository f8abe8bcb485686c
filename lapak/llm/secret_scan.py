"""Finding secrets in texts: by three fixed patterns, and by how random a string looks.

The patterns know secrets by their surroundings or form: values assigned to names
like ``password``, access keys, long hexadecimal runs.  Other secrets are told from
ordinary identifiers by their letters.  Two Markov models say how likely each
character follows the one before it, one in random strings and one in ordinary
identifiers, both learnt from labelled samples.  A string whose log-likelihood
ratio outweighs how rare secrets are counts as one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
"""Kinds of spans in the order in which equal starts are listed."""
SAMPLED_TEXTS = 20_000
"""Texts from which labelled samples are taken, at most (about)."""
MADE_STRINGS = 2_000
"""Random strings of each alphabet among the samples, so that kinds of secrets the texts lack are known too."""
ORDINARY_PER_SECRET = 1e6
"""How many ordinary strings stand against one secret, before looking at their letters."""

_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_ALPHABETS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)

Span = tuple[int, int, int]
"""Start, place of the kind in ``KINDS``, end (exclusive), in code points."""


def pattern_spans(text: str) -> list[Span]:
    """The places of the three fixed patterns, by start and kind; those of one kind never overlap."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def other_strings(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Strings of 16 letters, digits and signs or more that none of the (sorted) spans touches."""
    taken: list[tuple[int, int]] = []
    for start, _, end in spans:
        if taken and start <= taken[-1][1]:
            taken[-1] = taken[-1][0], max(taken[-1][1], end)
        else:
            taken.append((start, end))
    at = 0
    for match in _STRING.finditer(text):
        while at < len(taken) and taken[at][1] <= match.start():
            at += 1
        if at == len(taken) or taken[at][0] >= match.end():
            yield match


@dataclass
class RandomnessModel:
    """``ratio[a, b]``: log of how much likelier ``b`` follows ``a`` in a random string than in an identifier."""

    ratio: np.ndarray

    @classmethod
    def fit(cls, random: np.ndarray, ordinary: np.ndarray) -> RandomnessModel:
        """From counts of neighbouring characters (128 x 128) in both kinds of samples."""

        def chances(counts: np.ndarray) -> np.ndarray:
            # Rare neighbours lean on how often the second character occurs at all.
            overall = (counts.sum(axis=0) + 0.5) / (counts.sum() + 64)
            return (counts + 20 * overall) / (counts.sum(axis=1, keepdims=True) + 20)

        return cls(np.log(chances(random)) - np.log(chances(ordinary)))

    def score(self, string: str) -> float:
        """The log-likelihood ratio of an ASCII string; above 0 it looks random."""
        codes = np.frombuffer(string.encode(), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].sum())

    def is_secret(self, string: str) -> bool:
        return self.score(string) > math.log(ORDINARY_PER_SECRET)


def neighbour_counts(strings: list[str]) -> np.ndarray:
    """How often each ASCII character follows each other one within the strings."""
    codes = np.frombuffer("\0".join(strings).encode(), np.uint8).astype(np.int64)
    pairs = codes[:-1] * 128 + codes[1:]
    return np.bincount(pairs[(codes[:-1] > 0) & (codes[1:] > 0)], minlength=128 * 128).reshape(128, 128)


def made_strings() -> list[str]:
    """Random strings of 20 to 40 characters of each alphabet, always the same ones."""
    dice = np.random.default_rng(7)
    return ["".join(dice.choice(list(letters), dice.integers(20, 41))) for letters in _ALPHABETS for _ in range(MADE_STRINGS)]


def learn_randomness(docs: DataFrame) -> RandomnessModel:
    """The model, from samples that the patterns label: their finds are secrets, all other long strings are ordinary.

    Each task adds up its counts, so the samples themselves stay where they are.
    """
    n = docs.count()
    texts = docs.select("text").sample(min(1.0, SAMPLED_TEXTS / n), seed=17) if n > SAMPLED_TEXTS else docs.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 128, 128), np.int64)
        for batch in batches:
            for value in batch["text"]:
                text = value.as_py() or ""
                spans = pattern_spans(text)
                secrets = [text[a:b] if kind else _ASSIGN.match(text, a)[2] for a, kind, b in spans]
                seen[0] += neighbour_counts(secrets)
                seen[1] += neighbour_counts([m[0] for m in other_strings(text, spans)])
        label, first, second = np.nonzero(seen)
        columns = [label, first * 128 + second, seen[label, first, second]]
        yield pa.record_batch([pa.array(c) for c in columns], ["label", "pair", "n"])

    counts = np.zeros((2, 128 * 128))
    for row in texts.mapInArrow(count, "label bigint, pair bigint, n bigint").groupBy("label", "pair").agg(F.sum("n").alias("n")).collect():
        counts[row.label, row.pair] = row.n
    random, ordinary = counts.reshape(2, 128, 128)
    return RandomnessModel.fit(random + neighbour_counts(made_strings()), ordinary)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """One row for each text of ``docs`` (``doc_id``, ``text``) with its secrets.

    ``spans`` lists kind, start and end (code points, end exclusive) by start and
    kind; ``random`` are the strings that only the model finds, outside all others.
    A null or empty text has none.  Repeated rows each give their own row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch["text"]:
                text = value.as_py() or ""
                spans = pattern_spans(text)
                spans += [(m.start(), 3, m.end()) for m in other_strings(text, spans) if model.is_secret(m[0])]
                found.append([{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(spans)])
            yield pa.record_batch([batch["doc_id"], pa.array(found, _SPANS)], ["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, schema)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each pattern it holds, a digest of their places, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_secrets(docs, learn_randomness(docs))
    return found.selectExpr(
        "doc_id",
        *[f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint) as n_{kind}" for kind in KINDS[:3]],
        f"sha2({_listed('filter(spans, s -> s.kind != \"random\")')}, 256) as base_sha256",
        f"{_listed('spans')} as spans",
    )
