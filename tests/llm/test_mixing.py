"""Targets against a loop that reshares the excess; taken words against the targets."""

from collections import defaultdict

from lapak.llm.mixing import mix_sources, queue_documents


def reshared(sizes, weights, budget, most):
    """Hand out the budget by weight; fix sources at their limit and share again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, fixed = budget * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def test_sources_come_near_their_targets(spark):
    rows = [(i, f"s{i % 7}" if i % 7 else None, "w " * (i % 40 + (i * i) % 13)) for i in range(3000) if i % 7 != 3 or i < 300]
    rows += [(None, "s1", None), (5, "s1", "a b c"), (5, "s1", "a b c"), (9000, "empty", ""), (9001, "z", "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'mine' as target")
    out = queue_documents(docs).collect()
    assert len(out) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert r.size == len((r.text or "").encode().split()) and r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    want = reshared(sizes, (5, 2, 1), 1.5, 2)
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - target[s]) <= 53
    assert sorted(map(str, out)) == sorted(map(str, queue_documents(docs.repartition(5)).collect()))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(taken.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert queue_documents(docs).count() == 0 and mix_sources(docs).count() == 0
