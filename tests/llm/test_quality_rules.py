"""Counts against a plain count of each text; cutoffs against their guarantee."""

import numpy as np
import pyarrow as pa
import pytest

from lapak.llm import quality_rules as q
from lapak.llm.textvec import blocks

SPACE = " \t\n\r\x0b\x0c"

# Texts made up for the test: empty, repeated lines, symbols, other scripts, a phrase that comes twice.
TEXTS = [
    None,
    "",
    " \n\t\n",
    "one",
    "a b\na b\n a b\na b\n\na b",
    "\n\nx\nx",
    "#*$ é<> ß&|%  　 z\x1c",
    " ".join(f"w{i % 11}" for i in range(40)),
    "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 x",
    "no " * 50,
]


def plain_counts(text):
    text = text or ""
    words = text.encode().split()
    lines, seen, dup = [x for x in text.split("\n") if x.encode().split()], set(), 0
    for x in lines:
        dup += x in seen
        seen.add(x)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return [len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), dup, len(inside), len(lines)]


@pytest.mark.parametrize("limit", [1, 60, 1 << 20])
def test_counts_equal_a_plain_count(limit):
    found = np.concatenate([q.count_block(b) for b in blocks(pa.array(TEXTS, pa.string()), limit)])
    assert found.tolist() == [plain_counts(t) for t in TEXTS]


def test_exact_binomial_test():
    assert not q.few_rejected(0, 10, 0.01, 0.05)
    assert q.few_rejected(0, 300, 0.01, 0.05)  # 0.99 ** 300 = 0.049
    assert not q.few_rejected(0, 298, 0.01, 0.05)
    assert not q.few_rejected(0, 0, 0.01, 0.05)


def test_cutoffs_part_symbol_junk_from_prose(spark):
    good = [(i, " ".join(f"w{i}x{j}" for j in range(50)), 1) for i in range(3000)]
    junk = [(10_000 + i, " ".join(f"w{i}y{j}###***" for j in range(50)), 0) for i in range(100)]
    odd = [(None, None, None), (20_000, "", 1), (20_001, "short text", 0)]
    rows = spark.createDataFrame(good + junk + odd, "doc_id long, text string, quality int").withColumnRenamed("quality", "q")
    labels = rows.selectExpr("doc_id", "q as quality")
    judged = q.judge_quality(rows.selectExpr("doc_id", "text", "'x' as kept", "doc_id as n_words"), labels).collect()
    assert len(judged) == len(good + junk + odd)
    kept = {r.doc_id for r in judged if r.kept}
    assert kept == {g[0] for g in good}
    assert sum(r.base_failed for r in judged) == 3


def test_bands_with_few_labels_join_their_neighbours(spark):
    enough = lambda n: n >= 10
    assert q.joined_bands([12, 3, 8, 4], enough) == [[0], [1, 2, 3]]
    assert q.joined_bands([3, 12, 30, 4], enough) == [[0, 1], [2, 3]]
    assert q.joined_bands([1, 2, 3, 0], enough) == [[0, 1, 2, 3]]
    lengths = "element_at(array(50L, 200L, 800L, 3000L), int(id % 4) + 1) as n_words"
    rest = ["200L as word_chars", "0L as n_dup_lines", "0L as n_repeat_words", "1L as n_lines"]
    good = spark.range(2000).selectExpr(lengths, *rest, "0L as n_symbols", "1 as quality")
    bad = spark.range(100).selectExpr(lengths, *rest, "100L as n_symbols", "0 as quality")
    cutoffs = q.choose_cutoffs(good.union(bad), 0.01, 0.05)
    assert {band for band, signal in cutoffs if signal == "symbols"} == {0, 1, 2, 3}


def test_no_labels_no_cutoffs(spark):
    docs = spark.createDataFrame([(1, "a " * 5), (2, " ".join(map(str, range(30))))], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in q.judge_quality(docs, none).collect()} == {1: False, 2: True}
    assert q.judge_quality(docs.limit(0), none).count() == 0
