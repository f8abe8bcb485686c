"""Grading how toxic texts are, by cumulative-link ordinal regression.

Grades are 0 (clean), 1, 2 and so on.  Every text has one score, the sum of the
weights of the words it holds.  The same weights serve all grades: the chance
of a grade above k is a logistic function of the score less the k-th threshold,
and thresholds rise.  The expected severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm.textvec import Block, blocks

SAMPLED_TEXTS = 15_000
"""Labelled texts on which the model is fitted, at most (about)."""
FEATURES = 3_000
"""Words with a weight: those that tell most about the grade."""
STEPS = 300

_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)


def _held_words(block: Block, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text index and code of each distinct word a text holds (only those ``among``), case and punctuation aside."""
    codes, offsets = Block(block.first, _LETTERS[block.data], block.offsets).word_codes()
    text = np.repeat(np.arange(len(block)), np.diff(offsets))
    if among is not None:
        at = np.minimum(np.searchsorted(among, codes), len(among) - 1) if len(among) else np.zeros(len(codes), np.int64)
        found = among[at] == codes if len(among) else np.zeros(len(codes), bool)
        text, codes = text[found], codes[found]
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (codes[1:] != codes[:-1])
    return text[new], codes[new]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, text: np.ndarray, codes: np.ndarray, grades: np.ndarray) -> OrdinalModel:
        """From pairs (text index, word code) and the grade of each text."""
        top = int(grades.max(initial=0))
        words, at, n = np.unique(codes, return_inverse=True, return_counts=True)
        excess = np.bincount(at, (grades - grades.mean())[text], minlength=len(words)) if len(words) else np.zeros(0)
        chosen = np.sort(np.argsort(-np.where(n >= 3, np.abs(excess) / np.sqrt(n), 0), kind="stable")[:FEATURES])
        place = np.full(len(words), -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[at] >= 0 if len(words) else np.zeros(0, bool)
        text, feature = text[kept], place[at][kept] if len(words) else at
        share = [np.clip((grades > k).mean(), 1e-3, 1 - 1e-3) if len(grades) else 1e-3 for k in range(max(1, top))]
        values = np.concatenate([np.zeros(len(chosen)), [np.log(1 / s - 1) for s in share]])
        mean, square, size = np.zeros_like(values), np.zeros_like(values), len(chosen)
        for step in range(1, STEPS + 1 if top else 1):
            score = np.bincount(text, values[feature], minlength=len(grades))
            edges = np.concatenate([[-np.inf], values[size:], [np.inf]])
            high, low = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
            gap = np.maximum(high - low, 1e-9)
            slope = 1 - high - low
            rise = np.bincount(grades, -high * (1 - high) / gap, minlength=top + 1)[:top] + np.bincount(grades, low * (1 - low) / gap, minlength=top + 1)[1:]
            gradient = np.concatenate([-np.bincount(feature, -slope[text], minlength=size) + 0.05 * values[:size], rise]) / len(grades)
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            values[size:] = np.maximum.accumulate(values[size:])
        return cls(words[chosen], values[:size], values[size:])

    def severity(self, block: Block) -> np.ndarray:
        """The expected grade of each text."""
        text, codes = _held_words(block, self.words)
        score = np.bincount(text, self.weights[np.searchsorted(self.words, codes)], minlength=len(block))
        return _logistic(score[:, None] - self.thresholds).sum(axis=1)


def grade_toxicity(docs: DataFrame, labels: DataFrame, grade: str = "toxic") -> DataFrame:
    """``severity`` (expected grade) and ``toxic`` (severity of 0.5 or more) of each text in ``docs``.

    ``labels`` has ``doc_id`` and the column ``grade`` (0, 1, 2, ...); null or
    negative grades are passed over.  Null texts hold no words.  Without labels
    all texts are clean.
    """
    known = labels.select("doc_id", F.col(grade).cast("int").alias("grade")).where("doc_id is not null and grade >= 0")
    n = known.count()
    known = known.sample(min(1.0, SAMPLED_TEXTS / n), seed=17) if n > SAMPLED_TEXTS else known

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = batch["grade"].to_numpy(zero_copy_only=False)
            for block in blocks(batch["text"]):
                text, codes = _held_words(block)
                ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.view(np.int64)))
                yield pa.record_batch([pa.array(grades[block.first : block.first + len(block)], pa.int32()), words], ["grade", "words"])

    # The sample is bounded, so it can travel to the texts.
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("grade", "text").mapInArrow(hold, "grade int, words array<bigint>").toArrow().combine_chunks()
    words = sample["words"].combine_chunks() if len(sample) else pa.array([], pa.list_(pa.int64()))
    text = np.repeat(np.arange(len(sample)), words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)) if len(sample) else np.zeros(0, np.int64)
    model = OrdinalModel.fit(text, words.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), sample["grade"].to_numpy().astype(np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                severity = model.severity(block)
                yield pa.record_batch([batch["doc_id"].slice(block.first, len(block)), pa.array(severity), pa.array(severity >= 0.5)], ["doc_id", "severity", "toxic"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, severity double, toxic boolean")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The expected severity of every document, and whether it counts as toxic."""
    return grade_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
