"""A linear-chain conditional random field with two labels, on numpy arrays.

Sequences lie one after the other in flat arrays. As there are two labels, every message of the
forward-backward recursion is one number, the log-odds of label 1, so a step over all sequences of
a block is a few vector operations and never overflows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Weights of the emission features and log-potentials of the four label changes."""

    weights: np.ndarray
    moves: np.ndarray  # moves[i, j]: from label i to label j


class _Steps:
    """Positions of all sequences, step by step, longest sequences first."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[order]
        self.sizes = lengths[order]
        longest = int(self.sizes[0]) if len(self.sizes) else 0
        # active[t]: how many sequences have more than t positions
        self.active = np.searchsorted(-self.sizes, -np.arange(longest), side="left")


def _pass_on(odds: np.ndarray, to_one: np.ndarray, to_zero: np.ndarray) -> np.ndarray:
    """Log-odds of the next label given the log-odds of this one; moves are log-potentials."""
    return np.logaddexp(to_one[0], to_one[1] + odds) - np.logaddexp(to_zero[0], to_zero[1] + odds)


def messages(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward log-odds (own score included) and backward log-odds (own score excluded)."""
    steps = _Steps(lengths)
    forward, backward = scores.astype(np.float64), np.zeros(len(scores))
    for t in range(1, len(steps.active)):
        at = steps.starts[: steps.active[t]] + t
        forward[at] += _pass_on(forward[at - 1], moves[:, 1], moves[:, 0])
    for t in range(len(steps.active) - 1, 0, -1):
        at = steps.starts[: steps.active[t]] + t
        backward[at - 1] = _pass_on(scores[at] + backward[at], moves[1], moves[0])
    return forward, backward


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log-odds that each position has label 1, given its whole sequence."""
    forward, backward = messages(scores, lengths, moves)
    return forward + backward


def viterbi(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The most likely label sequence; label 0 wins ties."""
    steps = _Steps(lengths)
    best = scores.astype(np.float64)  # lead of label 1 over label 0 on the best paths so far
    came_zero, came_one = np.zeros(len(scores), np.int8), np.zeros(len(scores), np.int8)
    for t in range(1, len(steps.active)):
        at = steps.starts[: steps.active[t]] + t
        lead = best[at - 1]
        one, zero = lead + moves[1, 1] > moves[0, 1], lead + moves[1, 0] > moves[0, 0]
        came_one[at], came_zero[at] = one, zero
        best[at] += np.where(one, lead + moves[1, 1], moves[0, 1]) - np.where(zero, lead + moves[1, 0], moves[0, 0])
    labels = np.zeros(len(scores), np.int8)
    full = steps.sizes > 0
    last = steps.starts[full] + steps.sizes[full] - 1
    labels[last] = best[last] > 0
    for t in range(len(steps.active) - 1, 0, -1):
        at = steps.starts[: steps.active[t]] + t
        labels[at - 1] = np.where(labels[at] == 1, came_one[at], came_zero[at])
    return labels


def stretches(lengths: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of the same positions cut into sequences of at most `limit`, to fit in fewer steps."""
    pieces = -(-lengths // limit)
    out = np.full(int(pieces.sum()), limit, dtype=np.int64)
    full = pieces > 0
    out[np.cumsum(pieces)[full] - 1] = (lengths - (pieces - 1) * limit)[full]
    return out


def fit(design, labels: np.ndarray, lengths: np.ndarray, rounds: int = 60, ridge: float = 1e-4, rate: float = 0.3) -> Chain:
    """Maximize the penalized conditional likelihood by full-batch gradient steps (Adam).

    `design` gives scores by ``design @ weights`` and sums a gradient by ``design.T @ errors``.
    """
    n = max(len(labels), 1)
    weights, moves = np.zeros(design.shape[1]), np.zeros((2, 2))
    first = np.zeros(len(labels), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    later = np.flatnonzero(~first)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[later - 1], labels[later]), 1)
    state = [np.zeros(len(weights) + 4) for _ in range(2)]
    for step in range(1, rounds + 1):
        scores = design @ weights
        forward, backward = messages(scores, lengths, moves)
        errors = labels - 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        left, right = forward[later - 1], scores[later] + backward[later]
        pairs = np.stack([moves[0, 0] + 0 * left, moves[0, 1] + right, moves[1, 0] + left, moves[1, 1] + left + right])
        pairs = np.exp(pairs - pairs.max(axis=0)) if len(later) else pairs
        expected = (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2) if len(later) else seen
        slope = np.concatenate([design.T @ errors / n - ridge * weights, ((seen - expected) / n - ridge * moves).ravel()])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        change = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return Chain(weights, moves)
