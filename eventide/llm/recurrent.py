"""A small gated recurrent language model in numpy, with a class-factored softmax.

Many texts are read side by side, one per lane. They are read in windows of a few
steps; each lane's state is carried from window to window until its text ends, so
a text's likelihood covers all of it. Training backpropagates within a window.

Tokens are numbered by falling frequency. The softmax first picks a class of
``CLASS_SIZE`` neighbouring tokens, then the token in it, so a step looks at two
short lists instead of the whole vocabulary. The two last tokens, any rarer word
and the end of a text, are classes of their own.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN, CLASS_SIZE, LANES, WINDOW = 16, 64, 256, 32
LEAST_WINDOWS = 128  # a model that has seen fewer reads its texts again


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _chosen(x: np.ndarray, at: np.ndarray, slopes: bool) -> np.ndarray:
    """Log softmax of row ``at[i]`` in each column i of ``x``; with ``slopes``, ``x`` then holds the slopes of its negative."""
    columns = np.arange(x.shape[1])
    x -= x.max(axis=0, initial=-np.inf)
    own = x[at, columns]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    if slopes:
        x /= total
        x[at, columns] -= 1
    return own - np.log(total)


class GatedModel:
    """Weights and the passes over them. ``counts`` are the frequencies of the tokens, rare and end last."""

    NAMES = ("inputs", "gates", "classes", "class_bias", "words", "word_bias")
    # the biases hold the counts of the whole corpus, which no share of it would better
    TRAINED = ("inputs", "gates", "classes", "words")

    def __init__(self, counts: np.ndarray):
        random = np.random.default_rng(5)
        self.tokens = len(counts)
        n_classes = -(-(self.tokens - 2) // CLASS_SIZE)
        inner = np.full((n_classes, CLASS_SIZE), -30.0)
        inner.flat[:self.tokens - 2] = np.log(counts[:-2] + 0.5)
        mass = np.concatenate([np.exp(inner).sum(axis=1), counts[-2:] + 0.5])

        def normal(*shape: int) -> np.ndarray:
            return random.normal(0, 0.1, shape).astype(np.float32)
        self.inputs = normal(self.tokens, 3 * HIDDEN)
        self.gates = normal(HIDDEN, 3 * HIDDEN)
        self.classes, self.class_bias = normal(HIDDEN, n_classes + 2), np.log(mass / mass.sum()).astype(np.float32)
        self.words, self.word_bias = 0 * normal(n_classes, HIDDEN, CLASS_SIZE), _log_softmax(inner).astype(np.float32)
        self.past: dict[str, np.ndarray] = {}
        self.windows = 0

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, n).ravel() for n in self.NAMES])

    def load(self, flat: np.ndarray) -> GatedModel:
        at = 0
        for n in self.NAMES:
            old = getattr(self, n)
            setattr(self, n, flat[at:at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size
        return self

    def _class_of(self, tokens: np.ndarray) -> np.ndarray:
        special = tokens - (self.tokens - 2)
        return np.where(special >= 0, len(self.words) + special, tokens // CLASS_SIZE)

    def _read(self, state: np.ndarray, before: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """States after each step of a window, and what the backward pass needs; lanes come last, so that gates are whole rows."""
        steps, lanes, both = *before.shape, 2 * HIDDEN
        given, gates = np.ascontiguousarray(self.inputs[before].transpose(0, 2, 1)), self.gates.T.copy()
        # the logistic function of x is 0.5 + 0.5 * tanh(0.5 * x)
        given[:, :both] *= 0.5
        gates[:both] *= 0.5
        own, zr = np.empty((steps, 3 * HIDDEN, lanes), np.float32), np.empty((steps, both, lanes), np.float32)
        states, news = (np.empty((steps, HIDDEN, lanes), np.float32) for _ in range(2))
        first, goes_on = state, keep.all(axis=1).tolist()
        for t in range(steps):
            old, o, g, new = state if goes_on[t] else state * keep[t], own[t], zr[t], news[t]
            gates.dot(old, o)
            np.add(given[t, :both], o[:both], out=g)
            np.tanh(g, out=g)
            g *= 0.5
            g += 0.5
            np.multiply(g[HIDDEN:], o[both:], out=new)
            new += given[t, both:]
            np.tanh(new, out=new)
            state = np.subtract(old, new, out=states[t])
            state *= g[:HIDDEN]
            state += new
        olds = np.concatenate([first[None], states[:-1]]) * keep[:, None]
        return states, (olds, zr[:, :HIDDEN], zr[:, HIDDEN:], news, own[:, both:])

    def _predict(self, states: np.ndarray, tokens: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log chance of each token given its state; with ``grads``, also the slope by state."""
        cls = self._class_of(tokens)
        order = np.argsort(cls.astype(np.uint16), kind="stable")
        cls = cls[order]
        borders = np.searchsorted(cls, np.arange(len(self.words) + 1)).tolist()
        # one column per token, those of a class side by side; the row of ones brings in the biases
        columns = np.ones((HIDDEN + 1, len(tokens)), np.float32)
        columns[:HIDDEN] = states[order].T
        outer = np.vstack([self.classes, self.class_bias]).T @ columns
        weights = np.concatenate([self.words, self.word_bias[:, None]], axis=1)
        used = [(c, a, b) for c, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)) if a < b]
        # whole rows are written for each class, then turned into columns at once
        rows, given = np.empty((borders[-1], CLASS_SIZE), np.float32), columns.T
        for c, a, b in used:
            given[a:b].dot(weights[c], rows[a:b])
        inner = np.ascontiguousarray(rows.T)
        logs = _chosen(outer, cls, grads is not None)
        logs[:borders[-1]] += _chosen(inner, tokens[order[:borders[-1]]] % CLASS_SIZE, grads is not None)
        found, slope = np.empty_like(logs), None
        found[order] = logs
        if grads is not None:
            grads["classes"] = columns[:HIDDEN] @ outer.T
            grads["words"] = np.zeros_like(self.words)
            down, by_word = (self.classes @ outer).T, np.empty((borders[-1], HIDDEN), np.float32)
            for c, a, b in used:
                own = inner[:, a:b].T
                columns[:HIDDEN, a:b].dot(own, grads["words"][c])
                own.dot(self.words[c].T, by_word[a:b])
            down[:borders[-1]] += by_word
            slope = np.empty_like(states)
            slope[order] = down
        return found, slope

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log likelihood of each token sequence, from a fresh state on."""
        total = np.zeros(len(texts))
        for before, tokens, keep, text, state in _windows(texts, LANES):
            states, _ = self._read(state[0], before, keep)
            state[0] = states[-1]
            real = text >= 0
            found, _ = self._predict(states.transpose(0, 2, 1)[real], tokens[real])
            total += np.bincount(text[real], found, len(texts))
        return total

    def train(self, texts: list[np.ndarray], rate: float = 0.08) -> GatedModel:
        """Truncated backpropagation with Adagrad steps, which go on shrinking from call to call."""
        self._pass(texts, rate)
        while texts and self.windows < LEAST_WINDOWS:
            self._pass(texts, rate)
        return self

    def _pass(self, texts: list[np.ndarray], rate: float) -> None:
        past = self.past = self.past or {n: np.full(getattr(self, n).shape, 1e-2, np.float32) for n in self.TRAINED}
        lanes = LANES // 8
        # a text longer than a lane's fair share goes on in other lanes, so that it never fills whole windows alone
        for before, tokens, keep, text, state in _windows(texts, lanes, max(WINDOW, -(-sum(map(len, texts)) // lanes))):
            self.windows += 1
            grads: dict[str, np.ndarray] = {}
            states, (old, z, r, new, own) = self._read(state[0], before, keep)
            state[0] = states[-1]
            real = text >= 0
            slope = np.zeros((*text.shape, HIDDEN), np.float32)
            _, slope[real] = self._predict(states.transpose(0, 2, 1)[real], tokens[real], grads)
            slope = np.ascontiguousarray(slope.transpose(0, 2, 1))
            # each slope of a step is the slope of its state times a factor known beforehand; the last one leads past the gates
            by_new = (1 - z) * (1 - new * new)
            factors = np.empty((len(text), 4, *state[0].shape), np.float32)
            np.multiply((old - new) * z, 1 - z, out=factors[:, 0])
            np.multiply(by_new, r, out=factors[:, 2])
            np.multiply(factors[:, 2] * own, 1 - r, out=factors[:, 1])
            factors[:, 3] = z
            slopes, back = np.empty_like(factors), np.zeros_like(state[0])
            flat, up = slopes.reshape(len(slopes), 4 * HIDDEN, -1), np.hstack([self.gates, np.eye(HIDDEN, dtype=np.float32)])
            goes_on = keep.all(axis=1).tolist()
            for t in range(len(before) - 1, -1, -1):
                d = slope[t]
                d += back
                np.multiply(d, factors[t], out=slopes[t])
                up.dot(flat[t], back)
                if not goes_on[t]:
                    back *= keep[t]
            grads["gates"] = _by_token(old).T @ _by_token(flat[:, :3 * HIDDEN])
            np.multiply(slope, by_new, out=slopes[:, 2])
            # tokens that the window lacks have no slope, so their rows stay as they are
            read, grads["inputs"] = _sum_by_token(before.ravel(), _by_token(flat[:, :3 * HIDDEN]))
            for n, g in grads.items():
                rows = read if n == "inputs" else ...
                g /= np.float32(real.size / 8)
                total = past[n][rows]
                total += g * g
                g *= np.float32(rate)
                g /= np.sqrt(total)
                getattr(self, n)[rows] -= g
                past[n][rows] = total


def _by_token(x: np.ndarray) -> np.ndarray:
    """Values by step, unit and lane as one row per step and lane."""
    return x.transpose(0, 2, 1).reshape(-1, x.shape[1])


def _sum_by_token(tokens: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens, and the sum of the rows of each."""
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    return tokens[starts], np.add.reduceat(slopes[order], starts, axis=0)


def _windows(texts: list[np.ndarray], lanes: int, longest: int | None = None):
    """Deal texts to lanes of about equal length and cut the lanes into windows.

    With ``longest``, longer texts are dealt in pieces of so many tokens, each read from a fresh state.

    Yields the token before each step (the end token at a text's start), the
    token itself, 0 where a text or piece starts and else 1, the text's number (-1 for
    padding), and a one-item list that holds the state between windows.
    """
    pieces = [(i, at, min(at + (longest or len(t)), len(t))) for i, t in enumerate(texts) for at in range(0, len(t), longest or len(t))]
    lanes = max(1, min(lanes, len(pieces)))
    load = [(0, lane) for lane in range(lanes)]
    dealt: list[list[tuple[int, int, int]]] = [[] for _ in range(lanes)]
    for piece in sorted(pieces, key=lambda p: p[1] - p[2]):
        filled, lane = heapq.heappop(load)
        dealt[lane].append(piece)
        heapq.heappush(load, (filled + piece[2] - piece[1], lane))
    steps = -(-max((n for n, _ in load), default=0) // WINDOW) * WINDOW
    tokens, text = np.zeros((steps, lanes), np.int32), np.full((steps, lanes), -1, np.int32)
    before, keep = np.zeros_like(tokens), np.ones((steps, lanes), np.float32)
    for lane, own in enumerate(dealt):
        at = 0
        for i, start, stop in own:
            end = at + stop - start
            tokens[at:end, lane], text[at:end, lane] = texts[i][start:stop], i
            before[at + 1:end, lane] = texts[i][start:stop - 1]
            before[at, lane], keep[at, lane] = texts[i][start - 1], 0  # texts end with the end token
            at = end
    state = [np.zeros((HIDDEN, lanes), np.float32)]
    for at in range(0, steps, WINDOW):
        part = slice(at, at + WINDOW)
        yield before[part], tokens[part], keep[part], text[part], state
