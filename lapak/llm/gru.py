"""A small gated recurrent network that predicts the class of the next token, in numpy.

Texts run in lanes: each lane is a sequence of whole texts, one after another,
and one step advances all lanes by a token.  The hidden state is carried across
the windows of a text and cleared between texts, so a text is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HIDDEN = 16
LANES = 256
WINDOW = 16
"""Steps through which training carries gradients back."""


def lanes(lengths: np.ndarray, count: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """For texts laid end to end: the lane and the first step of each.  Lane 0 is the longest, and so on."""
    order = np.argsort(-lengths, kind="stable")
    count = max(1, min(count, len(lengths)))
    load, lane, start = np.zeros(count, np.int64), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for low in range(0, len(order), count):
        some = order[low : low + count]
        free = np.argsort(load, kind="stable")[: len(some)]
        lane[some], start[some] = free, load[free]
        load[free] += lengths[some]
    rank = np.empty(count, np.int64)
    rank[np.argsort(-load, kind="stable")] = np.arange(count)
    return rank[lane], start


@dataclass
class Steps:
    """Tokens by step: ``now[a:b]`` are the classes at step t, with a, b = ``bounds[t : t + 2]``, for lanes 0 to b - a."""

    now: np.ndarray
    before: np.ndarray
    place: np.ndarray
    bounds: np.ndarray


def lay_out(classes: np.ndarray, lengths: np.ndarray, start_class: int, count: int = LANES) -> Steps:
    """``place`` is the index in ``classes`` of each token; ``before`` the class that precedes it, or ``start_class``."""
    lane, start = lanes(lengths, count)
    first = np.cumsum(lengths) - lengths
    step = np.arange(len(classes)) + np.repeat(start - first, lengths)
    order = np.lexsort((np.repeat(lane, lengths), step))
    before = np.empty(len(classes), classes.dtype)
    before[1:] = classes[:-1]
    before[first[lengths > 0]] = start_class
    return Steps(classes[order], before[order], order, np.concatenate([[0], np.cumsum(np.bincount(step))]))


class Network:
    """Parameters: gate inputs by class ``x``, recurrent weights ``u``, and an output layer ``o``, ``bias``."""

    def __init__(self, parameters: dict[str, np.ndarray]) -> None:
        self.p = parameters

    @classmethod
    def fresh(cls, shares: np.ndarray, seed: int = 0) -> Network:
        """One that knows nothing but how common each class is."""
        r, n = np.random.default_rng(seed), len(shares)
        draw = lambda *shape: (r.normal(size=shape) * 0.3).astype(np.float32)
        return cls({"x": draw(n + 1, 3 * HIDDEN), "u": draw(HIDDEN, 3 * HIDDEN), "o": np.zeros((HIDDEN, n), np.float32), "bias": np.log(shares).astype(np.float32)})

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def with_flat(self, values: np.ndarray) -> Network:
        parts = np.split(values.astype(np.float32), np.cumsum([v.size for v in self.p.values()])[:-1])
        return Network({k: part.reshape(v.shape) for (k, v), part in zip(self.p.items(), parts)})

    def _windows(self, steps: Steps, size: int, keep: bool) -> Iterator[tuple]:
        """Runs the steps.  Yields for each window its first and last step, the hidden states, and what training needs."""
        h, start = np.zeros((0, HIDDEN), np.float32), len(self.p["x"]) - 1
        x, u, two = self.p["x"], self.p["u"], 2 * HIDDEN
        bounds = steps.bounds.tolist()
        h = np.zeros((bounds[1] if len(bounds) > 1 else 0, HIDDEN), np.float32)
        for low in range(0, len(bounds) - 1, size):
            high, states, saved = min(low + size, len(bounds) - 1), [], []
            for t in range(low, high):
                before = steps.before[bounds[t] : bounds[t + 1]]
                h = np.where((before == start)[:, None], np.float32(0), h[: len(before)])
                own = x[before]
                gates = 1 / (1 + np.exp(-(own[:, :two] + h @ u[:, :two])))
                reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
                fresh = np.tanh(own[:, two:] + (reset * h) @ u[:, two:])
                if keep:
                    saved.append((before, h, reset, update, fresh))
                h = h + update * (fresh - h)
                states.append(h)
            yield low, high, np.concatenate(states), saved

    def _log_shares(self, states: np.ndarray) -> np.ndarray:
        out = states @ self.p["o"] + self.p["bias"]
        return out - np.log(np.exp(out).sum(axis=1, keepdims=True))

    def log_shares(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log of the share that the network gave each token's class, from all that stood before it in its text."""
        found = np.zeros(len(classes), np.float32)
        if len(classes):
            steps = lay_out(classes, lengths, len(self.p["x"]) - 1)
            for low, high, states, _ in self._windows(steps, 64, False):
                part = slice(steps.bounds[low], steps.bounds[high])
                found[steps.place[part]] = self._log_shares(states)[np.arange(len(states)), steps.now[part]]
        return found

    def train(self, classes: np.ndarray, lengths: np.ndarray, rate: float = 0.01) -> Network:
        """A copy trained on these texts: truncated backpropagation through time, with Adam."""
        net = Network({k: v.copy() for k, v in self.p.items()})
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        if not len(classes):
            return net
        steps = lay_out(classes, lengths, len(self.p["x"]) - 1)
        for turn, (low, high, states, saved) in enumerate(net._windows(steps, WINDOW, True), 1):
            grads = net._gradients(steps, low, high, states, saved)
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net.p[k] -= rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-6)
        return net

    def _gradients(self, steps: Steps, low: int, high: int, states: np.ndarray, saved: list) -> dict[str, np.ndarray]:
        """Of the mean loss over a window."""
        start, two = len(self.p["x"]) - 1, 2 * HIDDEN
        now = steps.now[steps.bounds[low] : steps.bounds[high]]
        out = np.exp(self._log_shares(states))
        out[np.arange(len(now)), now] -= 1
        out /= len(now)
        grads = {"x": np.zeros_like(self.p["x"]), "u": np.zeros_like(self.p["u"]), "o": states.T @ out, "bias": out.sum(axis=0)}
        back, u = out @ self.p["o"].T, self.p["u"]
        carried, end, inputs = np.zeros((0, HIDDEN), np.float32), len(now), []
        for before, h, reset, update, fresh in reversed(saved):
            d = back[end - len(before) : end].copy()
            end -= len(before)
            d[: len(carried)] += carried
            d_fresh = d * update * (1 - fresh**2)
            d_reset_h = d_fresh @ u[:, two:].T
            d_gates = np.concatenate([d_reset_h * h * reset * (1 - reset), d * (fresh - h) * update * (1 - update)], axis=1)
            grads["u"][:, two:] += (reset * h).T @ d_fresh
            grads["u"][:, :two] += h.T @ d_gates
            carried = d * (1 - update) + d_reset_h * reset + d_gates @ u[:, :two].T
            carried[before == start] = 0
            inputs.append(np.concatenate([d_gates, d_fresh], axis=1))
        flat = np.concatenate([s[0] for s in saved])
        onehot = np.zeros((len(flat), start + 1), np.float32)
        onehot[np.arange(len(flat)), flat] = 1
        grads["x"] = onehot.T @ np.concatenate(inputs[::-1])
        return grads
