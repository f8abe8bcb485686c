"""Scoring whole texts with a recurrent language model.

The probability of a token is that of its class, which a gated recurrent network
predicts from all that stands before it in the text, times the token's share of
its class, which is counted over all training texts.  So the output layer is as
small as the number of classes while any number of words can be told apart.

Words with a notable share of all tokens travel to every task in a table; the
share bounds its size.  Rare words stay in a distributed table and are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm.gru import Network
from lapak.llm.rows import checkpoint_root
from lapak.llm.textvec import blocks, mix

COMMON_SHARE = 1 / 2_000_000
"""Words with this share of all tokens are common: two million at most."""
ALONE = 40
"""As many of the most common words are classes of their own."""
CLUSTERS = 22
ROUNDS = (0.1, 1.0)
"""Shares of the training texts in each round of training."""
LOT_TOKENS = 1_000_000

END = int(mix(np.array([1], np.uint64)).view(np.int64)[0])
"""Stands for the end of a text."""


def is_held_out(key: Column) -> Column:
    """One text in five, by its id; never one without an id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]]:
    """Batches with their texts' token codes (each text's words, then an end) and lengths, many at a time."""
    held, codes, lengths, size = [], [], [], 0
    for batch in batches:
        held.append(batch)
        for block in blocks(batch["text"]):
            words, offsets = block.lower().word_codes()
            ends = np.insert(words.view(np.int64), offsets[1:], END)
            codes.append(ends)
            lengths.append(np.diff(offsets) + 1)
            size += len(ends)
        if size >= LOT_TOKENS:
            yield held, np.concatenate(codes), np.concatenate(lengths)
            held, codes, lengths, size = [], [], [], 0
    if codes:
        yield held, np.concatenate(codes), np.concatenate(lengths)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``code`` and ``n`` of every token in ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, _ in _lots(batches):
            found, n = np.unique(codes, return_counts=True)
            for low in range(0, len(found), 100_000):
                yield pa.record_batch({"code": found[low : low + 100_000], "n": n[low : low + 100_000]})

    return texts.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Common words by code, with their counts and classes.  The last class is for all rare and unknown words."""

    codes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int

    @property
    def mass(self) -> float:
        """What all counts add up to, with half a token more for each word and for the unknown."""
        return self.total + 0.5 * (self.distinct + 1)

    def class_mass(self) -> np.ndarray:
        known = np.bincount(self.classes, self.counts + 0.5, minlength=ALONE + CLUSTERS + 1)
        known[-1] = max(self.mass - known[:-1].sum(), 0.5)
        return np.maximum(known, 1e-3)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The index of each code, or -1."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, -1)

    def classes_of(self, found: np.ndarray) -> np.ndarray:
        return np.where(found >= 0, np.append(self.classes, 0)[found], ALONE + CLUSTERS).astype(np.int16)


def most_common(counts: np.ndarray) -> np.ndarray:
    """The words that are classes of their own."""
    return np.argsort(-counts, kind="stable")[:ALONE]


def sum_company(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """A row for each word: the shares that the most common words have among themselves in its texts, summed over all ``texts``."""
    common = most_common(vocabulary.counts)
    names = [f"beside{i}" for i in range(ALONE)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(len(vocabulary.codes), -1)
        place[common] = np.arange(len(common))
        company = np.zeros((len(place), ALONE), np.float32)
        for _, codes, lengths in _lots(batches):
            for text in np.split(vocabulary.find(codes), np.cumsum(lengths)[:-1]):
                text = text[text >= 0]
                at = place[text]
                beside = np.bincount(at[at >= 0], minlength=ALONE)
                company[np.unique(text)] += (beside / max(1, beside.sum())).astype(np.float32)
        words = np.flatnonzero(company.any(axis=1))
        for low in range(0, len(words), 10_000):
            some = words[low : low + 10_000]
            yield pa.record_batch([pa.array(some), *map(pa.array, company[some].T.copy())], ["word", *names])

    parts = texts.select("text").mapInArrow(add_up, ", ".join(["word bigint", *(f"{c} float" for c in names)]))
    sums = parts.groupBy("word").agg(*(F.sum(c).cast("float").alias(c) for c in names)).toArrow()
    company = np.zeros((len(vocabulary.codes), ALONE), np.float32)
    for i, c in enumerate(names):
        company[sums["word"].to_numpy(), i] = sums[c].to_numpy()
    return company


def group_words(counts: np.ndarray, company: np.ndarray) -> np.ndarray:
    """A class for each word: the most common alone, the others by which of the common words their texts hold."""
    classes = np.full(len(counts), ALONE + CLUSTERS)
    common = most_common(counts)
    place = np.full(len(counts), -1)
    place[common] = np.arange(len(common))
    seen = np.flatnonzero((company.sum(axis=1) > 0) & (place < 0))
    if len(seen) > CLUSTERS:
        rows = np.sqrt(company[seen] / company[seen].sum(axis=1, keepdims=True))
        weight = np.sqrt(counts[seen])
        r = np.random.default_rng(5)
        centres = rows[r.choice(len(seen), CLUSTERS, replace=False, p=weight / weight.sum())]
        for _ in range(12):
            cell = np.argmax(rows @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
            sums = np.column_stack([np.bincount(cell, column * weight, minlength=CLUSTERS) for column in rows.T])
            size = np.bincount(cell, weight, minlength=CLUSTERS)
            centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-9)[:, None], centres).astype(np.float32)
        classes[seen] = ALONE + cell
    classes[common] = np.arange(len(common))
    return classes


def learn_vocabulary(counts: DataFrame, texts: DataFrame) -> Vocabulary:
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    common = counts.where(F.col("n") >= max(2.0, total * COMMON_SHARE)).toArrow().sort_by("code")
    vocabulary = Vocabulary(common["code"].to_numpy(), common["n"].to_numpy(), np.zeros(len(common), np.int64), total, distinct)
    vocabulary.classes = group_words(vocabulary.counts, sum_company(texts, vocabulary))
    return vocabulary


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """Each task trains on its own texts; the mean of the tasks' parameters starts the next round.

    ``texts`` has ``doc_id`` and ``text``.
    """
    mass = vocabulary.class_mass()
    network = Network.fresh(mass / mass.sum())
    for share in ROUNDS:
        start = network

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = start, 0
            for _, codes, lengths in _lots(batches):
                own = own.train(vocabulary.classes_of(vocabulary.find(codes)), lengths)
                seen += len(codes)
            if seen:
                values = own.flat().astype(np.float64)
                yield pa.record_batch({"i": np.arange(len(values)), "value": values * seen, "seen": np.full(len(values), float(seen))})

        part = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(1000)) < int(1000 * share)).select("text")
        mean = part.mapInArrow(train, "i bigint, value double, seen double").groupBy("i").agg((F.sum("value") / F.sum("seen")).alias("value"))
        values = mean.toArrow().sort_by("i")["value"].to_numpy()
        network = network.with_flat(values) if len(values) else network
    return network


def score_texts(docs: DataFrame) -> DataFrame:
    """How likely each text of ``docs`` (``doc_id``, ``text``) is, under a model trained on four fifths of them.

    Adds to ``doc_id``: ``held_out`` (not trained on), ``n_tokens`` (words and an
    end), ``n_known`` (those that training texts hold), ``train_tokens``,
    ``base_score`` (log10 probability by counts alone) and ``score`` (by the
    network).  A null text is empty.  Rows with a null ``doc_id`` are trained on.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    training = docs.where(~is_held_out(F.col("doc_id")))
    counts = count_tokens(training).checkpoint()
    vocabulary = learn_vocabulary(counts, training)
    network = train_network(training, vocabulary)
    mass, log_mass = vocabulary.mass, np.log(vocabulary.class_mass() / vocabulary.mass)
    logs = np.append(np.log10((vocabulary.counts + 0.5) / mass), 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, codes, lengths in _lots(batches):
            found = vocabulary.find(codes)
            classes = vocabulary.classes_of(found)
            gain = (network.log_shares(classes, lengths) - log_mass[classes]) / np.log(10)
            ends = np.cumsum(lengths)
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.float64)])[np.concatenate([[0], ends])])
            rare = found < 0
            offsets = np.concatenate([[0], np.cumsum(rare)[ends - 1]]).astype(np.int32)
            rows = pa.Table.from_batches(held)
            columns = [lengths, total(~rare).round().astype(np.int64), total(logs[found]), total(gain)]
            rare_codes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[rare]))
            table = pa.table([rows["doc_id"], *map(pa.array, columns), rare_codes], ["doc_id", "n_tokens", "n_common", "common_score", "gain", "rare"])
            yield from table.to_batches(max_chunksize=2_000)

    schema = "doc_id bigint, n_tokens bigint, n_common bigint, common_score double, gain double, rare array<bigint>"
    scored = docs.withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("_row", F.explode("rare").alias("code")).join(counts, "code", "left")
    rare = rare.groupBy("_row").agg(F.count("n").alias("n_rare"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(mass))).alias("rare_score"))
    base = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare").join(rare, "_row", "left").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The language-model score of every document."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))
