"""Gaussian naive Bayes on dense NumPy rows, and the samples that experiments draw, in plain Python."""

from __future__ import annotations

import hashlib
import math

import numpy as np

SEED = 42


def dense_scores(x_train, y, x_test):
    out = []
    classes = sorted(set(y))
    stats = {}
    for c in classes:
        rows = x_train[y == c]
        n = len(rows)
        mean = rows.mean(axis=0)
        var = rows.var(axis=0, ddof=1) if n > 1 else np.zeros(rows.shape[1])
        sd = np.where((var > 0) & (n > 1), np.sqrt(np.maximum(var, 0)), 0.03)
        stats[c] = (math.log(n / len(y)), mean, sd)
    for x in x_test:
        row = []
        for c in classes:
            lp, mean, sd = stats[c]
            z = (x - mean) / sd
            g = np.where(np.abs(z) > 38.57, math.log(0.03), -np.log(sd) - 0.5 * math.log(2 * math.pi) - z * z / 2)
            row.append(lp + g.sum())
        out.append(row)
    return np.array(out)


def predict(cells: dict, labels: dict, tried: list) -> dict:
    """The class of each post in ``tried`` from the labelled posts; ``cells`` maps posts to their term weights."""
    place = {t: i for i, t in enumerate(sorted({t for d in labels for t in cells.get(d, ())}))}

    def rows(docs):
        x = np.zeros((len(docs), len(place)))
        for i, d in enumerate(docs):
            for t, w in cells.get(d, {}).items():
                if t in place:
                    x[i, place[t]] = w
        return x

    scores = dense_scores(rows(list(labels)), np.array(list(labels.values())), rows(tried))
    return {d: int(s1 > s0) for d, (s0, s1) in zip(tried, scores)}


def split(ids: list) -> tuple[list, list]:
    """Training and test ids: the first three fifths in the order of a seeded MD5, and the rest."""
    order = sorted(ids, key=lambda d: (hashlib.md5(f"{SEED}:{d}".encode()).hexdigest(), d))
    return order[: len(ids) * 3 // 5], order[len(ids) * 3 // 5 :]


def balanced(labels: dict) -> dict:
    """All relevant posts and 2.6 times as many others, those with the lowest ids."""
    relevant = [d for d, c in labels.items() if c == 1]
    others = sorted(d for d, c in labels.items() if c == 0)[: len(relevant) * 13 // 5]
    return {d: labels[d] for d in relevant + others}


def report(actual: dict, predicted: dict) -> dict:
    """``class: (n_actual, n_predicted, tp)``."""
    names = {0: "Not Relevant", 1: "Relevant"}
    pairs = [(actual[d], predicted[d]) for d in actual]
    return {
        name: (sum(a == c for a, _ in pairs), sum(p == c for _, p in pairs), sum(a == p == c for a, p in pairs))
        for c, name in names.items()
    }
