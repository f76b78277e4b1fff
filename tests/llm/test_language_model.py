"""Expected counts of the hidden Markov model against a sum over all state paths."""

import itertools

import numpy as np
import pytest

from postsieve.llm import language_model as lm


@pytest.mark.parametrize("chunk", [1, 2, 3, 100])
def test_expected_counts_sum_over_all_paths_of_whole_texts(monkeypatch, chunk):
    monkeypatch.setattr(lm, "CLASSES", 5)
    monkeypatch.setattr(lm, "CHUNK", chunk)
    rng, k = np.random.default_rng(1), 3
    start, moves, emits = rng.random(k), rng.random((k, k)), rng.random((5, k))
    model = lm.StateModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    texts = [rng.integers(0, 5, n) for n in (1, 2, 3, 5, 6, 7)]
    expected = np.zeros(k + k * k + 5 * k)
    for text in texts:
        total, counts = 0.0, np.zeros(len(expected))
        for path in itertools.product(range(k), repeat=len(text)):
            steps = list(zip(path, path[1:]))
            p = model.start[path[0]] * np.prod([model.moves[s] for s in steps])
            p *= np.prod([model.emits[c, s] for c, s in zip(text, path)])
            total += p
            counts[path[0]] += p
            np.add.at(counts, [k + a * k + b for a, b in steps], p)
            np.add.at(counts, [k + k * k + c * k + s for c, s in zip(text, path)], p)
        expected += counts / total
    assert np.allclose(lm.expected_counts(model, texts), expected)
    assert not lm.expected_counts(model, []).any()
