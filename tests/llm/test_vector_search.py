"""Results against a comparison of all vectors."""

import numpy as np
from pyspark.sql import functions as F

from lapak.llm import vector_search
from lapak.llm.vector_search import nearest_neighbours


def compare_all(vectors, k=20):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], np.float32).astype(float)
    out = {}
    for i in ids[ids % 20 == 0]:
        score = (matrix * matrix[ids == i][0]).sum(axis=1)
        out[int(i)] = [(int(ids[j]), score[j]) for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
    return out


def test_recall_and_scores(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 16))
    vectors = {i: centres[i % 40] + 0.4 * r.normal(size=16) for i in range(6000)}
    vectors |= {i: vectors[7] for i in range(6000, 8000)}  # a large group of equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    rows += [(20_000, None), (20_020, [0.0] * 16), (20_040, [float("nan")] * 16), (20_060, [None] * 16), (20_080, [1.0]), (20_100, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("leaf", F.lit("mine"))
    found = {}
    for x in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
        assert x.rank == len(found[x.query_id])
    truth = compare_all(vectors)
    assert found.keys() == truth.keys()
    assert all(len(f) == 20 and f == sorted(f, key=lambda x: (-x[1], x[0])) for f in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) for q in truth)
    assert hits >= 0.9 * 20 * len(truth)
    scores = {(q, i): s for q, f in truth.items() for i, s in f}
    assert all(abs(scores[q, i] - s) < 1e-12 for q, f in found.items() for i, s in f if (q, i) in scores)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (3, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(x) for x in nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 1, 2.0), (0, 2, 3, -1.0)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_many_blocks_and_slices_find_the_same(spark, monkeypatch):
    r = np.random.default_rng(4)
    rows = [(i, [float(x) for x in r.normal(size=8)]) for i in range(2000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    find = lambda: sorted(tuple(x) for x in nearest_neighbours(table, F.col("vec_id") % 20 == 0, recall=1.0).collect())
    one = find()
    monkeypatch.setattr(vector_search, "BLOCK", 9)
    monkeypatch.setattr(vector_search, "SLICE_ROWS", 300)
    assert find() == one
    assert len(one) == 2000
