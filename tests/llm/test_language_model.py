"""Counts against a plain count, gradients against differences, and a better score on texts held out."""

import math
import random
import zlib
from collections import Counter

import numpy as np

from lapak.llm import gru
from lapak.llm.language_model import ALONE, CLUSTERS, count_tokens, learn_vocabulary, score_texts


def test_gradients():
    r = np.random.default_rng(0)
    lengths = np.array([5, 1, 0, 7, 3])
    classes = r.integers(0, 4, lengths.sum()).astype(np.int16)
    net = gru.Network.fresh(np.full(4, 0.25))
    net = net.with_flat(net.flat() + r.normal(size=len(net.flat())) * 0.2)
    net = gru.Network({k: v.astype(np.float64) for k, v in net.p.items()})
    steps = gru.lay_out(classes, lengths, 4, 2)

    def loss():
        (low, high, states, saved), = net._windows(steps, 99, True)
        value = -net._log_shares(states)[np.arange(len(states)), steps.now].mean()
        return value, net._gradients(steps, low, high, states, saved)

    _, grads = loss()
    for name, values in net.p.items():
        for _ in range(12):
            i = tuple(r.integers(0, n) for n in values.shape)
            old, ends = values[i], []
            for step in (1e-4, -1e-4):
                values[i] = old + step
                ends.append(loss()[0])
            values[i] = old
            assert abs((ends[0] - ends[1]) / 2e-4 - grads[name][i]) < 1e-4, name


def test_lanes_do_not_matter():
    r = np.random.default_rng(1)
    lengths = np.array([1, 40, 3, 170, 9, 2])
    classes = r.integers(0, 4, lengths.sum()).astype(np.int16)
    net = gru.Network.fresh(np.full(4, 0.25)).train(classes, lengths)
    together = net.log_shares(classes, lengths)
    alone = np.concatenate([net.log_shares(c, np.array([len(c)])) for c in np.split(classes, np.cumsum(lengths)[:-1])])
    assert np.allclose(together, alone, atol=1e-4)


def test_every_common_word_is_grouped(spark):
    texts = spark.range(6000).selectExpr("concat('v', id % 3000, ' w', id % 3000) as text")
    vocabulary = learn_vocabulary(count_tokens(texts), texts)
    assert len(vocabulary.codes) == 6001 and vocabulary.classes.max() < ALONE + CLUSTERS


def test_scores(spark):
    r = random.Random(0)
    tongues = [[f"{t}{i}" for i in range(300)] for t in "abcd"]  # made-up languages that share no word
    rows = [(i, " ".join(r.choice(tongues[i % 4][: r.choice([5, 300])]) for _ in range(r.randrange(200)))) for i in range(1500)]
    rows += [(9001, None), (9002, ""), (None, "A0 A1"), (9003, "neverseen A0"), (7, "a1 a1"), (7, "a1 a1")]
    out = score_texts(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as rare")).collect()
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 5 == 1
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for d, t in rows if not held(d) for w in tokens(t))
    total = sum(counts.values())
    mass = total + 0.5 * (len(counts) + 1)
    want = sorted((d or -1, held(d), len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(sum(math.log10((counts[w] + 0.5) / mass) for w in tokens(t)), 6)) for d, t in rows)
    assert sorted((x.doc_id or -1, x.held_out, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 6)) for x in out) == want
    gain = sum(x.score - x.base_score for x in out if x.held_out) / sum(x.n_tokens for x in out if x.held_out)
    assert gain > 0.2
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
