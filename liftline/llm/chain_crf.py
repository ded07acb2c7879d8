"""A binary linear-chain conditional random field (CRF) over hashed token features.

A path's score is the sum of the feature weights of all tokens tagged 1, plus ``coupling`` for each adjacent pair
tagged 1. With tag 0 before and after each text, any two-tag transition matrix can be expressed in this form.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

from liftline.llm.arrays import iter_batch_slices

_MAX_SCORE, _MIN_STEPS = 30.0, 80


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` for all ``t``, starting from ``x[-1] = 0``.

    Two such steps compose into one of the same form, so the chain is halved recursively. The result is exact and takes
    O(log n) array operations, regardless of the length of individual texts.
    """
    if len(a) <= 1:
        return b
    (a1, b1, c1), (a2, b2, c2) = (
        [coeffs[half] for coeffs in (a, b, c)] for half in (np.s_[:-1:2], np.s_[1::2])
    )
    scale, x = 1 / (c2 * b1 + 1), b.copy()
    x[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x_prev = x[1:-1:2]
    x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x


def forward_backward(
    scores: np.ndarray, coupling: float, has_prev: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token, and each adjacent pair of tokens, is tagged 1.

    ``has_prev`` is false for the first token of each text. Messages are represented as the odds of tag 1.
    """
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
    pair_potential = np.exp(coupling)

    def pass_messages(odds: np.ndarray, is_linked: np.ndarray) -> np.ndarray:
        return _solve_recurrence(
            odds * pair_potential * is_linked, odds, is_linked.astype(np.float64)
        )

    forward = pass_messages(odds, has_prev)
    backward = pass_messages(odds[::-1], np.roll(has_prev, -1)[::-1])[::-1]
    pairwise = pair_potential * forward[:-1] * backward[1:]
    unary = forward * backward
    return unary / (unary + odds), has_prev[1:] * pairwise / (
        1 + forward[:-1] + backward[1:] + pairwise
    )


class TokenFeatures(NamedTuple):
    """Feature buckets with shape (slot, token), and a mask that is false for the first token of each text."""

    features: np.ndarray
    continues: np.ndarray

    def take(self, indices: np.ndarray | slice) -> TokenFeatures:
        return TokenFeatures(self.features[:, indices], self.continues[indices])


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``weights`` holds one weight per feature bucket, followed by the bias and the coupling."""

    weights: np.ndarray

    def marginals(self, tokens: TokenFeatures) -> tuple[np.ndarray, np.ndarray]:
        bias, coupling = self.weights[-2:]
        return forward_backward(
            self.weights[tokens.features].sum(axis=0) + bias,
            float(coupling),
            tokens.continues,
        )

    @classmethod
    def train(
        cls,
        tokens: TokenFeatures,
        tags: np.ndarray,
        n_buckets: int,
        epochs: int = 4,
        lr: float = 0.7,
        batch_size: int = 10_000,
    ) -> ChainCrf:
        """Maximise the likelihood of ``tags`` with AdaGrad, cycling over text batches of about ``batch_size`` tokens.

        The squared-gradient accumulators start at one, so small gradients produce only small weight updates.
        """
        model = cls(np.zeros(n_buckets + 2, np.float32))
        grad_sq_sums = np.ones(n_buckets + 2)
        model.weights[-2] = np.log((tags.sum() + 0.001) / (len(tags) - tags.sum() + 1))
        offsets = np.append(np.flatnonzero(~tokens.continues), len(tags))
        batches = []
        for text_slice in iter_batch_slices(np.diff(offsets), batch_size, batch_size):
            rows = slice(offsets[text_slice.start], offsets[text_slice.stop])
            buckets, inverse = np.unique(tokens.features[:, rows], return_inverse=True)
            batches.append(
                (
                    tokens.take(rows),
                    tags[rows],
                    np.append(buckets, [-2, -1]),
                    inverse.ravel(),
                )
            )
        for batch, labels, weight_idx, inverse in islice(
            cycle(batches), max(epochs * len(batches), _MIN_STEPS)
        ):
            token_probs, pair_probs = model.marginals(batch)
            errors = token_probs - labels
            pair_errors = pair_probs - (labels[:-1] & labels[1:] & batch.continues[1:])
            bucket_grads = np.bincount(inverse, np.tile(errors, len(batch.features)))
            gradient = np.append(bucket_grads, [errors.sum(), pair_errors.sum()])
            grad_sq_sums[weight_idx] += gradient**2
            model.weights[weight_idx] -= (
                lr * gradient / np.sqrt(grad_sq_sums[weight_idx])
            )
        return model
