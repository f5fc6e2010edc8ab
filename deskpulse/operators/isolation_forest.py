"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) for one small matrix.

This is the per-group body of ``anomalies.isolation_scores``: Spark groups the
rows by team and each group (one row per day, so a few hundred rows at most)
is scored here with NumPy.

- ``trees`` trees, each grown on ``psi = min(256, n)`` rows drawn without
  replacement, depth limit ``ceil(log2 psi)``;
- a split takes a random feature that is not constant in the node and a cut
  drawn uniformly between its minimum and maximum;
- path length = depth + c(leaf size); score = 2 ** (-mean path / c(psi)).
"""

from __future__ import annotations

import math

import numpy as np

EULER_GAMMA = 0.5772156649


def average_path(m: int) -> float:
    """c(m): mean path length of an unsuccessful search in a binary search tree."""
    if m > 2:
        return 2.0 * (math.log(m - 1) + EULER_GAMMA) - 2.0 * (m - 1) / m
    if m == 2:
        return 1.0
    return 0.0


def _grow_and_score(x: np.ndarray, sample: np.ndarray, rows: np.ndarray, depth: int,
                    limit: int, rng: np.random.Generator, out: np.ndarray) -> None:
    """Split ``sample`` recursively and add each scored row's path length to ``out``.

    ``rows`` are the indices of all rows (not only sampled ones) that reach
    this node; they follow the same cuts, so scoring needs no second pass.
    """
    if depth >= limit or len(sample) <= 1:
        out[rows] += depth + average_path(len(sample))
        return
    part = x[sample]
    lo = part.min(axis=0)
    hi = part.max(axis=0)
    candidates = np.flatnonzero(hi > lo)
    if candidates.size == 0:
        out[rows] += depth + average_path(len(sample))
        return
    f = candidates[rng.integers(candidates.size)]
    cut = rng.uniform(lo[f], hi[f])
    left_s = sample[x[sample, f] < cut]
    right_s = sample[x[sample, f] >= cut]
    go_left = x[rows, f] < cut
    _grow_and_score(x, left_s, rows[go_left], depth + 1, limit, rng, out)
    _grow_and_score(x, right_s, rows[~go_left], depth + 1, limit, rng, out)


def isolation_scores(x: np.ndarray, trees: int = 100, max_samples: int = 256,
                     seed: tuple[int, ...] = (42,)) -> np.ndarray:
    """Anomaly score in (0, 1] for every row of ``x``; higher is more unusual."""
    n = x.shape[0]
    if n == 0:
        return np.zeros(0)
    rng = np.random.default_rng(list(seed))
    psi = min(max_samples, n)
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    total = np.zeros(n)
    rows = np.arange(n)
    for _ in range(trees):
        sample = rng.choice(n, size=psi, replace=False)
        _grow_and_score(x, sample, rows, 0, limit, rng, total)
    norm = average_path(psi)
    if norm == 0:
        return np.ones(n)
    return np.power(2.0, -(total / trees) / norm)
