"""Near duplicates by order MinHash, verified by banded alignment.

The k-mers of a text are its runs of five words, each labelled with how often
it has occurred before.  A sketch takes the few k-mers with the least hash
values and keeps them in text order, so texts share a sketch if they have the
same k-mers in the same order.  Each text has several sketches under different
hash functions.  All texts that share a sketch are compared, unless they are already
in one class: first each with the first and the last one, which joins most
copies at little cost, then all others that are still in different classes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapak.llm.components import components
from lapak.llm.rows import ROW, numbered
from lapak.llm.textvec import blocks, mix, span_codes

KMER = 5
SAMPLED = 3
"""k-mers in a sketch."""
SKETCHES = 16
"""Texts with similarity 0.8 share a sketch with probability 0.5, so all sixteen miss one in 90,000 such pairs."""
SIMILARITY = 0.8
LOT = 500
"""About as many texts are compared with one copy of a leader's text."""
LOT_SIZE = 1_000_000
"""Texts that are compared all with all come in lots of about this size: their words, and TEXT_SIZE for each text."""
TEXT_SIZE = 1_000
MARKS = 1024
"""Bits that tell most dissimilar texts apart without a look at their k-mers."""

_FACTORS = np.random.default_rng(41).integers(1, 1 << 62, (SKETCHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def kmers(words: np.ndarray) -> np.ndarray:
    """A code for each run of five words; a shorter text is one run."""
    size = min(KMER, len(words))
    at = np.arange(len(words) - size + 1 if size else 0)
    return span_codes(words, at, at + size)


def sketches(words: np.ndarray) -> np.ndarray:
    """The order MinHash sketches of one text, from its word codes."""
    codes = kmers(words)
    if not len(codes):
        return np.zeros(SKETCHES, np.uint64)
    order = np.argsort(codes, kind="stable")
    new = np.append(True, codes[order[1:]] != codes[order[:-1]])
    occurrence = np.empty(len(codes), np.uint64)
    occurrence[order] = np.arange(len(codes)) - np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
    codes = mix(codes + occurrence * np.uint64(0x9E3779B97F4A7C15))
    values = codes[None, :] * _FACTORS
    few = min(SAMPLED, len(codes))
    least = np.argpartition(values, few - 1, axis=1)[:, :few] if few < len(codes) else np.tile(np.arange(few), (SKETCHES, 1))
    out = np.arange(SKETCHES, dtype=np.uint64)
    for column in np.sort(least, axis=1).T:
        out = mix(out * np.uint64(31) + codes[column])
    return out


def _sketch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, sizes = [], [np.zeros(0, np.int64)]
        for block in blocks(batch["text"]):
            codes, offsets = block.word_codes()
            sizes.append(np.diff(offsets).astype(np.int64) + TEXT_SIZE)
            rows += [sketches(codes[a:b]).view(np.int64) for a, b in zip(offsets[:-1], offsets[1:])]
        flat = pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * SKETCHES), flat)
        yield pa.record_batch([batch[ROW], batch["digest"], lists, pa.array(np.concatenate(sizes))], [ROW, "digest", "sketches", "size"])


def aligned_words(a: Sequence, b: Sequence, band: int) -> int:
    """Most words that ``a`` and ``b`` have in common in the same order, at places no more than ``band`` apart.

    One bit for each word of ``a``, as in bit-parallel alignment.
    """
    size = min(len(a), len(b))
    head = next((i for i in range(size) if a[i] != b[i]), size)
    a, b = a[head:], b[head:]
    where: dict = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full, near = (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    state = full
    for j, word in enumerate(b):
        same = where.get(word, 0)
        if same:
            same &= near << (j - band) if j >= band else near >> (band - j)
            met = state & same
            state = ((state + met) | (state - met)) & full
    return head + len(a) - state.bit_count()


def similar(a: np.ndarray, b: np.ndarray, kmers_a: np.ndarray, kmers_b: np.ndarray) -> bool:
    """Whether two texts (word codes, sorted distinct k-mer codes) share enough k-mers, and most words in order."""
    if min(len(kmers_a), len(kmers_b)) < SIMILARITY * max(len(kmers_a), len(kmers_b)):
        return False
    shared = len(np.intersect1d(kmers_a, kmers_b, assume_unique=True))
    if shared < SIMILARITY * (len(kmers_a) + len(kmers_b) - shared):
        return False
    shorter, longer = sorted((len(a), len(b)))
    return aligned_words(a.tolist(), b.tolist(), max(64, longer // 2)) >= SIMILARITY * shorter


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (leader, lot, member, text), with the leader's own text first in each lot: the confirmed pairs."""
    current, own = None, None
    for batch in batches:
        pairs = []
        leaders, lots, members = (batch[c].to_pylist() for c in ("leader", "lot", "member"))
        for block in blocks(batch["text"]):
            codes, offsets = block.word_codes()
            for i in range(len(block)):
                words = codes[offsets[i] : offsets[i + 1]]
                text = (words, np.unique(kmers(words)))
                leader, lot, member = (x[block.first + i] for x in (leaders, lots, members))
                if (leader, lot) != current:
                    current, own = (leader, lot), text
                elif similar(own[0], words, own[1], text[1]):
                    pairs.append((leader, member))
        yield pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (leader, member) that are near duplicates, as ``a`` and ``b``."""
    # The members of one leader may be a large share of all texts: they go to many tasks, each with a copy of its text.
    lots = pairs.groupBy("leader").agg((F.count(F.lit(1)) / LOT + 1).cast("int").alias("lots"))
    dealt = pairs.join(lots, "leader").select("leader", F.pmod(F.xxhash64("member"), "lots").alias("lot"), "member")
    wanted = dealt.union(dealt.select("leader", "lot", F.col("leader").alias("member")).distinct())
    rows = wanted.join(texts.withColumnRenamed(ROW, "member"), "member").select("leader", "lot", "member", "text")
    sorted_ = rows.repartition("leader", "lot").sortWithinPartitions("leader", "lot", F.col("member") != F.col("leader"))
    return sorted_.mapInArrow(_verify, "a bigint, b bigint")


def _marks(codes: np.ndarray) -> np.ndarray:
    """Bits, each the parity of the number of ``codes`` that fall on it: two sets differ in at least as many codes as bits."""
    return np.packbits(np.bincount((codes % np.uint64(MARKS)).astype(np.int64), minlength=MARKS) & 1).view(np.uint64)


def joining_pairs(texts: Sequence[tuple[np.ndarray, np.ndarray]], classes: Sequence[int]) -> list[tuple[int, int]]:
    """Near duplicates among ``texts`` (word codes, sorted distinct k-mer codes), enough to join all ``classes`` that any pair joins."""
    sizes, marks = np.array([len(k) for _, k in texts]), np.stack([_marks(k) for _, k in texts])
    now, pairs = np.array(classes), []
    for i in range(len(texts)):
        others = i + 1 + np.flatnonzero(now[i + 1 :] != now[i])
        differ = np.bitwise_count(marks[others] ^ marks[i]).sum(axis=1, dtype=np.int64)
        most = (1 - SIMILARITY) / (1 + SIMILARITY) * (sizes[others] + sizes[i])
        for j in others[differ <= most + 1e-6].tolist():
            if now[j] != now[i] and similar(texts[i][0], texts[j][0], texts[i][1], texts[j][1]):
                pairs.append((i, j))
                now[now == now[j]] = now[i]
    return pairs


def _compare_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (sketch, left, right, member, root, text), those with the same first three together: pairs that join their classes."""
    current, members, roots, texts = None, [], [], []

    def found() -> pa.RecordBatch:
        pairs = joining_pairs(texts, roots) if texts else []
        return pa.record_batch([pa.array([members[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in ("sketch", "left", "right"))))
        ids, classes = batch["member"].to_pylist(), batch["root"].to_pylist()
        for block in blocks(batch["text"]):
            codes, offsets = block.word_codes()
            for i in range(len(block)):
                at = block.first + i
                if keys[at] != current:
                    yield found()
                    current, members, roots, texts = keys[at], [], [], []
                words = codes[offsets[i] : offsets[i + 1]].copy()
                members.append(ids[at])
                roots.append(classes[at])
                texts.append((words, np.unique(kmers(words))))
    yield found()


def _across_classes(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Near duplicates, as ``a`` and ``b``, that join classes within each sketch of ``groups`` (sketch, member, size, root).

    All pairs of members with different roots are compared.  The largest class of
    a sketch has lots of its own, which meet only the lots of the others.
    """
    classes = groups.groupBy("sketch", "root").agg(F.sum("size").alias("size"))
    largest = classes.groupBy("sketch").agg(F.max(F.struct("size", "root")).alias("largest"), F.sum("size").alias("whole")).where("largest.size < whole")
    lots = lambda size: (size / LOT_SIZE + 1).cast("int")
    counts = largest.select(
        "sketch", F.col("largest.root").alias("main"), lots(F.col("largest.size")).alias("own"), lots(F.col("whole") - F.col("largest.size")).alias("others")
    )
    in_main, number = F.col("root") == F.col("main"), F.xxhash64("member")
    dealt = (
        groups.join(counts, "sketch")
        .withColumn("lot", F.when(in_main, F.col("others") + F.pmod(number, "own")).otherwise(F.pmod(number, "others")))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("own")))))
        .where("met != lot")
        .select("sketch", F.least("lot", "met").alias("left"), F.greatest("lot", "met").alias("right"), "member", "root")
    )
    key = ["sketch", "left", "right"]
    rows = dealt.join(texts.withColumnRenamed(ROW, "member"), "member").select(*key, "member", "root", "text")
    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare_lots, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``_row`` and ``root`` for each row of ``docs``: rows with one root are near duplicates, directly or by way of others.

    ``docs`` has ``_row`` (unique, never null) and ``text``.  The root is the
    least ``_row`` of the class.  Null counts as the empty text; all empty texts
    are one class.  Texts under five words are near duplicates only if they have
    the same words.
    """
    texts = docs.select(ROW, F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.md5("text"))
    known = texts.withColumn("digest", digest).mapInArrow(_sketch_all, f"{ROW} bigint, digest binary, sketches array<bigint>, size bigint").checkpoint()
    copies = known.groupBy("digest").agg(F.min(F.struct(ROW, "sketches", "size")).alias("first"))
    firsts = copies.select("first.*")

    each = firsts.select(F.col(ROW).alias("member"), "size", F.explode("sketches").alias("sketch"))
    ends = each.groupBy("sketch").agg(F.min("member").alias("low"), F.max("member").alias("high"), F.count(F.lit(1)).alias("members")).where("low < high")
    pairs = each.join(ends, "sketch").select(F.explode(F.array("low", "high")).alias("leader"), "member").where("leader != member")
    pairs = pairs.groupBy("leader", "member").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    involved = pairs.select(F.explode(F.array("leader", "member")).alias(ROW)).distinct()
    compared = texts.join(involved, ROW).checkpoint()

    best = Window.partitionBy("member").orderBy(F.desc("n"), "leader")
    first_pass = pairs.withColumn("nth", F.row_number().over(best)).where("nth = 1").select("leader", "member")
    links = _confirmed(first_pass, compared).checkpoint()
    roots = components(links)
    root_of = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
    rest = (
        pairs.join(first_pass, ["leader", "member"], "left_anti")
        .join(root_of("leader"), "leader", "left")
        .join(root_of("member"), "member", "left")
        .where(F.coalesce("leader_root", "leader") != F.coalesce("member_root", "member"))
        .select("leader", "member")
    )
    more = _confirmed(rest, compared).checkpoint()
    if not more.isEmpty():
        links = links.union(more)
        roots = components(links)
    between = each.join(ends.where("members > 3"), "sketch").where("low < member and member < high").join(root_of("member"), "member", "left")
    groups = between.select("sketch", "member", "size", F.coalesce("member_root", "member").alias("root")).checkpoint()
    last = _across_classes(groups, compared).checkpoint()
    if not last.isEmpty():
        roots = components(links.union(last))
    by_text = copies.select("digest", F.col(f"first.{ROW}").alias("node")).join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
    return known.select(ROW, "digest").join(by_text, "digest").select(ROW, "root")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first row of each class of near duplicates, by ``doc_id``."""
    rows = numbered(docs)
    kept = near_duplicate_classes(rows).where(F.col(ROW) == F.col("root")).select(ROW)
    return rows.join(kept, ROW, "left_semi").drop(ROW)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the class of near duplicates it belongs to, named by the least ``doc_id`` in it."""
    docs = numbered(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    classes = near_duplicate_classes(docs)
    names = docs.select(F.col(ROW).alias("root"), F.col("doc_id").alias("class_id"))
    return docs.select(ROW, "doc_id").join(classes, ROW).join(names, "root").select("doc_id", "class_id")
