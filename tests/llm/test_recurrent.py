"""The recurrent model's training steps."""

import numpy as np

from eventide.llm.recurrent import GatedModel, _windows

COUNTS = np.arange(200, 68, -1.0)  # 130 words, rarer words and the end


def _texts(seed: int) -> list[np.ndarray]:
    random = np.random.default_rng(seed)
    return [np.append(random.integers(0, 90, n), len(COUNTS) - 1).astype(np.int32) for n in (5, 40, 12, 0, 70)]


def test_a_step_follows_the_slope_of_the_likelihood():
    model, texts = GatedModel(COUNTS), [t[-32:] for t in _texts(1)]
    model.words += np.random.default_rng(2).normal(0, 0.1, model.words.shape).astype(np.float32)
    start = {n: getattr(model, n).copy() for n in model.TRAINED}
    past = {n: np.full(a.shape, 1e12, np.float32) for n, a in start.items()}  # so large that steps are in proportion to slopes
    model.past = past
    model._pass(texts, 1e9)
    size = next(_windows(texts, 32, 32))[3].size / 8
    for name, before in start.items():
        slopes = (before - getattr(model, name)) * 1e-3 * size
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        sums = []
        for change in (0.01, -0.01):
            moved = GatedModel(COUNTS)
            for n, a in start.items():
                setattr(moved, n, a.copy())
            getattr(moved, name)[at] += change
            sums.append(-moved.score(texts).sum())
        assert np.isclose(slopes[at], (sums[0] - sums[1]) / 0.02, rtol=0.02), name


def test_a_step_changes_only_the_rows_of_words_it_read():
    model = GatedModel(COUNTS)
    inputs, start = model.inputs, model.inputs.copy()
    model.train(_texts(3))
    assert model.inputs is inputs
    assert (inputs[90:-1] == start[90:-1]).all() and (inputs[-1] != start[-1]).any()
