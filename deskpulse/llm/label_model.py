"""Learning from labellers that are sometimes wrong.

Each labeller votes 1 or -1 on a text, or 0 where it has no opinion.  A
generative model estimates how each votes on either class, without knowing the
classes; labellers that err alike share their weight.  Its posteriors are soft
labels for a linear scorer over hashed features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def posterior(votes: np.ndarray, start: np.ndarray, trust: float = 1.0, rounds: int = 30) -> np.ndarray:
    """The probability of class 1 for each row of ``votes``, by expectation-maximisation from ``start``.

    A vote of 1 is taken to be at least ``trust`` times as frequent on class 1
    as on the other.  Where labellers each know one kind of text, this keeps
    the model from splitting the texts along one labeller.
    """
    p = start.astype(float)
    kinds = np.stack([votes == kind for kind in (-1, 0, 1)]).astype(float)  # kind, text, labeller
    for _ in range(rounds):
        weights = np.stack([1 - p, p])
        rates = np.einsum("ct,ktl->ckl", weights, kinds) + 0.5
        rates /= rates.sum(axis=1, keepdims=True)  # class, kind, labeller
        if trust > 1:
            rates[0, 2] = np.minimum(rates[0, 2], rates[1, 2] / trust)
        expected = weights.T @ (rates[:, 2] - rates[:, 0])
        left = votes - expected  # what the class doesn't explain
        spread = np.sqrt((left ** 2).mean(axis=0)) + 1e-9
        alike = left.T @ left / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(alike, 0)
        share = 1 / (1 + np.where(alike > 0.3, alike, 0).sum(axis=1))
        log_ratio = np.log(rates[1] / rates[0]) * share
        prior = np.log((p.mean() + 1e-3) / (1 - p.mean() + 1e-3))
        new = sigmoid(prior + np.einsum("ktl,kl->t", kinds, log_ratio))
        if np.abs(new - p).max() < 1e-4:
            return new
        p = new
    return p


@dataclass(frozen=True)
class LinearModel:
    """Weights of hashed features and a bias; the score is a probability."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray, values: np.ndarray | float = 1.0) -> float:
        return float(sigmoid(self.bias + np.sum(self.weights[features] * values)))


def fit_linear(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, size: int, rounds: int = 400,
               rate: float = 0.1, penalty: float = 1e-6) -> LinearModel:
    """Logistic regression on ``(features, values)`` rows with soft targets, by Adam steps over all rows at once."""
    used, features = np.unique(np.concatenate([f for f, _ in rows]), return_inverse=True)
    values = np.concatenate([v for _, v in rows]).astype(float)
    owner = np.repeat(np.arange(len(rows)), [len(f) for f, _ in rows])
    weights = np.zeros(len(used) + 1)  # the last is the bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        error = (sigmoid(weights[-1] + np.bincount(owner, weights[features] * values, len(rows))) - target) / len(rows)
        slope = np.append(np.bincount(features, error[owner] * values, len(used)) + penalty * weights[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    out = np.zeros(size)
    out[used] = weights[:-1]
    return LinearModel(out, float(weights[-1]))
