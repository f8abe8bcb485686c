"""Rejecting low-quality texts with cutoffs whose false rejections are bounded.

Two fixed rules come first: too few words, and too much of the text in repeated
passages.  Further cutoffs on simple signals are chosen from labelled texts.
For each stratum (a band of text lengths, or neighbouring bands together where
one has too few good labels for the test) and signal, a cutoff is admissible
only if an exact binomial test shows that it rejects less than the allowed
share of good texts.  The tests share one error probability (Bonferroni over
strata and signals; along the cutoffs of one signal they run from the mildest
on and stop at the first failure, which needs no correction).  Of the admissible
cutoffs the one that parts bad from good texts best is taken, or none.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm.textvec import Block, blocks, mix, span_codes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
BANDS = (100, 400, 1600)
"""Texts of fewer words than each of these, and all longer ones, form the strata."""
STEPS = 200
"""Cutoffs tried for each signal, from 1 / STEPS to 1."""

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def signals() -> dict[str, Column]:
    """Shares between 0 and 1; the higher, the worse."""
    share = lambda part, whole: F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
    }


def _twice(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes stand at least twice in their text; which have stood in it before."""
    own = mix(codes ^ mix(text.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    before, twice = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    before[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, before


def count_block(block: Block) -> np.ndarray:
    """The ``COUNTS`` of each text, as columns."""
    symbol = np.isin(np.arange(256), list(b"#*$%&|<>"))
    data, bounds = block.data, block.offsets
    within = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
    starts, ends, offsets = block.words()
    codes = block.byte_codes()
    n_words = np.diff(offsets)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    ink = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)

    ink_before = np.concatenate([[0], np.cumsum(ink)])
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(breaks + 1, bounds[:-1])
    line_starts = line_starts[line_starts < len(data)]
    text_ends = bounds[np.searchsorted(bounds, line_starts, side="right")]
    stop = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], text_ends)
    full = ink_before[stop] > ink_before[line_starts]
    line_starts, stop = line_starts[full], stop[full]
    line_text = np.searchsorted(bounds, line_starts, side="right") - 1
    _, dup = _twice(span_codes(codes, line_starts, stop), line_text) if len(stop) else (None, np.zeros(0, bool))
    n_lines = np.bincount(line_text, minlength=len(block))
    n_dup = np.bincount(line_text[dup], minlength=len(block))

    repeated = np.zeros(len(starts) + 1, np.int32)
    if len(starts) >= REPEAT_WINDOW:
        words = span_codes(codes, starts, ends)
        at = np.arange(len(words) - REPEAT_WINDOW + 1)
        word_text = np.repeat(np.arange(len(block)), n_words)
        at = at[word_text[at] == word_text[at + REPEAT_WINDOW - 1]]
        twice, _ = _twice(span_codes(words, at, at + REPEAT_WINDOW), word_text[at]) if len(at) else (np.zeros(0, bool), None)
        repeated[at[twice]] += 1
        repeated[at[twice] + REPEAT_WINDOW] -= 1
    in_repeat = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])
    n_repeat = in_repeat[offsets[1:]] - in_repeat[offsets[:-1]]
    return np.column_stack([n_words, within(ink & ((data & 0xC0) != 0x80)), within(symbol[data]), n_dup, n_repeat, n_lines]).astype(np.int64)


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``COUNTS`` of their whole texts; a null text counts as empty."""
    docs = docs.drop(*COUNTS)
    names = docs.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_block(b) for b in blocks(batch["text"])]
            table = np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c) for c in table.T)], [*names, *COUNTS])

    schema = docs.select("*", *(F.lit(None).cast("bigint").alias(c) for c in COUNTS)).schema
    return docs.mapInArrow(count, schema)


def few_rejected(rejected: int, good: int, allowed: float, risk: float) -> bool:
    """Exact test: would so few of the good texts be rejected with probability under ``risk``, if the true share was ``allowed``?"""
    if not good:
        return False
    logs = [
        math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(allowed) + (good - k) * math.log1p(-allowed)
        for k in range(rejected + 1)
    ]
    top = max(logs)
    return top + math.log(sum(math.exp(x - top) for x in logs)) <= math.log(risk)


def _stratum() -> Column:
    return sum(((F.col("n_words") >= b).cast("int") for b in BANDS), F.lit(0))


def joined_bands(good: list[int], enough: Callable[[int], bool]) -> list[list[int]]:
    """Neighbouring bands together, so that each group has ``enough`` good texts, or all bands if they have too few."""
    groups: list[list[int]] = [[]]
    for band in range(len(good)):
        if enough(sum(good[b] for b in groups[-1])):
            groups.append([])
        groups[-1].append(band)
    if len(groups) > 1 and not enough(sum(good[b] for b in groups[-1])):
        groups[-2:] = [groups[-2] + groups[-1]]
    return groups


def choose_cutoffs(labelled: DataFrame, allowed: float, risk: float) -> dict[tuple[int, str], float]:
    """Cutoffs by length band and signal, from rows with the ``COUNTS`` and ``quality`` (1 good, 0 bad).

    A text is rejected if a signal is above its cutoff.  The counts by stratum,
    signal and step that reach the driver are as many for any number of rows.
    """
    by_name = signals()
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("signal"), F.ceil(v * STEPS).cast("int").alias("step")) for k, v in by_name.items())))
    hist: dict = defaultdict(lambda: np.zeros((2, STEPS + 1), np.int64))
    kept = labelled.where("quality in (0, 1)").where((F.col("n_words") >= MIN_WORDS) & ~_repetitive())
    for r in kept.select(_stratum().alias("stratum"), "quality", each.alias("x")).groupBy("stratum", "x.signal", "x.step", "quality").count().collect():
        hist[r.stratum, r.signal][r.quality, r.step] += r["count"]
    tests = (len(BANDS) + 1) * len(by_name)
    bands = range(len(BANDS) + 1)
    some = next(iter(by_name))  # every text counts once for each signal
    enough = lambda good: few_rejected(0, good, allowed / len(by_name), risk / tests)
    groups = joined_bands([int(hist[b, some][1].sum()) for b in bands], enough)
    cutoffs = {}
    for group, signal in ((g, k) for g in groups for k in by_name):
        counts = sum(hist[b, signal] for b in group)
        bad, good = (counts[q].sum() - np.cumsum(counts[q]) for q in (0, 1))  # rejected if the cutoff is this step
        best = 0.0
        for step in range(STEPS - 1, 0, -1):
            if not few_rejected(int(good[step]), int(counts[1].sum()), allowed / len(by_name), risk / tests):
                break
            gain = bad[step] / max(1, counts[0].sum()) - good[step] / counts[1].sum()
            if gain > best + 1e-12:
                best = gain
                cutoffs.update({(b, signal): step / STEPS for b in group})
    return cutoffs


def _repetitive() -> Column:
    return 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")


def judge_quality(docs: DataFrame, labels: DataFrame, allowed: float = 0.01, risk: float = 0.05) -> DataFrame:
    """``docs`` with the ``COUNTS``, ``base_failed`` and ``kept``; columns of these names are replaced.

    ``base_failed``: under 20 words, or over 30 % of them in 8-word windows that
    the text holds twice.  ``kept``: not base_failed, and no signal above its
    cutoff.  With probability 1 - ``risk``, the cutoffs reject less than
    ``allowed`` of the good texts of each stratum.  Labels that are null or belong
    to no text are passed over; with too few labels there are no cutoffs.
    """
    counted = with_counts(docs.drop("base_failed", "kept"))
    known = with_counts(docs.select("doc_id", "text")).drop("text").join(labels.select("doc_id", "quality"), "doc_id")
    cutoffs = choose_cutoffs(known, allowed, risk)
    above = F.lit(False)
    for (stratum, signal), cutoff in cutoffs.items():
        above = above | ((_stratum() == stratum) & (F.ceil(signals()[signal] * STEPS) > round(cutoff * STEPS)))
    failed = (F.col("n_words") < MIN_WORDS) | _repetitive()
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & ~above)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its counts, whether a fixed rule fails it, and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    judged = judge_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
