"""Classes against all pairs compared one by one; alignment against a table."""

import random

import numpy as np
import pytest

from lapak.llm import near_dedup as nd
from lapak.llm.components import components
from lapak.llm.rows import numbered


def longest_common(a, b, band):
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + 1 if a[i] == b[j] and abs(i - j) <= band else 0)
    return best[-1, -1]


def test_alignment():
    r = random.Random(3)
    for _ in range(200):
        a, b = ([r.randrange(4) for _ in range(r.randrange(12))] for _ in range(2))
        assert nd.aligned_words(a, b, 20) == longest_common(a, b, 20)


def plain_similarity(a, b):
    runs = lambda t: {tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} if t else {()}
    return len(runs(a) & runs(b)) / len(runs(a) | runs(b))


def test_components(spark):
    r = random.Random(5)
    edges = [(i, i + 1) for i in range(0, 60)] + [(r.randrange(100, 400), r.randrange(100, 400)) for _ in range(150)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {n: found.get(n, n) for n in root} == root


def test_classes_equal_all_pairs(spark):
    r = random.Random(1)
    word = lambda: f"w{r.randrange(3000)}"
    texts = [[word() for _ in range(r.choice([3, 30, 200, 900]))] for _ in range(60)]
    for t in list(texts):
        for _ in range(r.randrange(5)):
            copy = list(t)
            for _ in range(r.randrange(1 + len(t) // 70)):
                copy[r.randrange(len(copy))] = word()
            texts.append(copy)
    r.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(5000, None), (5001, ""), (None, "x y"), (5002, "x y"), (5002, "x  y")]
    texts += [[], [], ["x", "y"], ["x", "y"], ["x", "y"]]
    docs = numbered(spark.createDataFrame(rows, "doc_id long, text string"))
    order = {(x.doc_id, x.text): x._row for x in docs.collect()}
    ids = [order[r] for r in rows]
    root = dict(zip(ids, ids))
    pairs = [(ids[i], ids[j]) for i in range(len(rows)) for j in range(i) if plain_similarity(texts[i], texts[j]) >= 0.8]
    for _ in range(10):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    assert {x._row: x.root for x in nd.near_duplicate_classes(docs).collect()} == root
    kept = nd.drop_near_duplicates(docs.drop("_row").selectExpr("*", "'mine' as root"))
    assert kept.columns == ["doc_id", "text", "root"] and kept.count() == len(set(root.values()))


@pytest.mark.parametrize("lot_size", [nd.LOT_SIZE, 60_000])
def test_copies_are_joined_by_a_text_between_them(spark, monkeypatch, lot_size):
    """Copies are too far from one another, but all are near the text they were made from."""
    monkeypatch.setattr(nd, "LOT_SIZE", lot_size)
    r = random.Random(2)
    texts = []
    for name in "ab":
        whole = [f"{name}{i}" for i in range(400)]
        copies = [[f"{name}{k}x{i}" if i in changed else w for i, w in enumerate(whole)] for k in range(150) for changed in [set(r.sample(range(400), 7))]]
        texts += [*copies[:75], whole, *copies[75:]]
    docs = numbered(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    near = [[plain_similarity(texts[m], t) >= 0.8 for t in texts] for m in (75, 226)]
    assert sum(map(sum, near)) == len(texts)
    assert {x._row: x.root for x in nd.near_duplicate_classes(docs).collect()} == {i: i // 151 * 151 for i in range(len(texts))}


def test_pairs_found_join_what_all_pairs_join():
    r = np.random.default_rng(4)
    base = r.integers(0, 1 << 62, (6, 300), dtype=np.uint64)
    texts = []
    for k in range(80):
        words = base[k % 6].copy()
        words[r.choice(300, k % 9, replace=False)] = r.integers(0, 1 << 62, k % 9, dtype=np.uint64)
        texts.append((words, np.unique(nd.kmers(words))))

    def joined(pairs):
        now = list(range(len(texts)))
        for a, b in pairs:
            now = [now[a] if c == now[b] else c for c in now]
        return [now.index(c) for c in now]

    every = [(i, j) for i in range(80) for j in range(i) if nd.similar(texts[i][0], texts[j][0], texts[i][1], texts[j][1])]
    assert joined(nd.joining_pairs(texts, range(80))) == joined(every)


def test_empty_table(spark):
    assert nd.drop_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
