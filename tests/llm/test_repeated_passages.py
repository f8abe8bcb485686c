"""Removed passages against windows compared one by one; texts are random words made up for the test."""

import random

import numpy as np
import pytest

from lapak.llm import suffix_dedup
from lapak.llm.substring_dedup import SuffixAutomaton, drop_repeated_passages


def repeated(sequences, window):
    """For each sequence, which symbols a window covers that also starts earlier."""
    seen, out = set(), []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - window + 1):
            w = tuple(s[i : i + window])
            if w in seen:
                gone[i : i + window] = [True] * window
            seen.add(w)
        out.append(gone)
    return out


def texts_with_copies():
    """Copied passages of all lengths, a text that repeats itself, one line in many texts, exact copies."""
    r = random.Random(11)
    word = lambda: r.choice(["é", "ab", "c", "日本", "de"]) + str(r.randrange(400))
    texts = [[word() for _ in range(r.choice([0, 1, 19, 20, 21, 60, 400]))] for _ in range(80)]
    line = [word() for _ in range(24)]
    for t in texts:
        source = r.choice(texts)
        if len(source) > 30:
            at = r.randrange(len(source) - 20)
            t[len(t) // 2 : len(t) // 2] = source[at : at + r.randrange(15, 60)]
        if r.random() < 0.4:
            t += line
    texts += [["x"] * 70, ["x", "y"] * 40, ["x"] * 25, *texts[:10]]
    return [r.choice([" ", "\n", " \t "]).join(t) for t in texts]


@pytest.mark.parametrize("window", [3, 20])
def test_words(spark, window):
    texts = texts_with_copies()
    rows = [(i * 3, t, "mine") for i, t in enumerate(texts)] + [(9001, None, None), (9002, "", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    got = {r.doc_id: r for r in drop_repeated_passages(docs, window).collect()}
    words = [(t or "").split() for _, t, _ in rows]
    assert len(got) == len(rows)
    for (key, _, _), all_, gone in zip(rows, words, repeated(words, window)):
        kept = " ".join(w for w, g in zip(all_, gone) if not g)
        assert (got[key].n_words, got[key].n_removed, got[key].kept_text) == (len(all_), sum(gone), kept)


@pytest.mark.parametrize("window", [9, 100])
def test_bytes(spark, window):
    texts = texts_with_copies()
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(9001, None), (9002, ""), (9003, "\0" * 150), (9004, "a" + "\0" * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in suffix_dedup.drop_repeated_bytes(docs, window).collect()}
    data = [(t or "").encode() for _, t in rows]
    assert len(got) == len(rows)
    for (key, _), all_, gone in zip(rows, data, repeated(data, window)):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(all_, gone) if not g)
        assert (got[key].n_bytes, got[key].n_removed, got[key].n_spans, bytes(got[key].kept)) == (len(all_), sum(gone), spans, kept)


def test_null_and_repeated_ids(spark):
    line = " ".join(f"w{i}" for i in range(30))
    rows = [(None, line), (4, line), (4, line), (2, line + " end")]
    out = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in out) == [(0, 30), (2, 0), (4, 30), (4, 30)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(none).count() == suffix_dedup.drop_repeated_bytes(none).count() == 0


def test_automaton_knows_the_longest_earlier_run():
    r = random.Random(2)
    for _ in range(100):
        automaton, before = SuffixAutomaton(), []
        for _ in range(4):
            s = [r.randrange(3) for _ in range(r.randrange(1, 12))]
            known = automaton.add(s)
            for i in range(len(s)):
                runs = [k for k in range(1, i + 2) if any(b[j : j + k] == s[i - k + 1 : i + 1] for b in [*before, s[:i]] for j in range(len(b) - k + 1))]
                assert known[i] == max(runs, default=0)
            before.append(s)


def test_suffix_order():
    r = np.random.default_rng(4)
    for size in (0, 1, 2, 50, 300):
        data = r.integers(1, 4, size).astype(np.uint8)
        text = data.tobytes()
        assert suffix_dedup.suffix_order(data, 400).tolist() == sorted(range(size), key=lambda i: text[i:])
        order = suffix_dedup.suffix_order(data, 400)
        shared = suffix_dedup.common_prefixes(data, order, 10).tolist()
        for a, b, n in zip(order[:-1], order[1:], shared[1:]):
            x, y = (text[i : i + 10].ljust(10, b"\0") for i in (a, b))
            assert n == next((k for k in range(10) if x[k] != y[k]), 10)
