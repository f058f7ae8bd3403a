"""A linear-chain conditional random field (CRF) over a batch of concatenated sequences.

Each token has one feature id per template. Label 0 is the start state of every sequence.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Decoding uses fixed-point arithmetic so that a sequence's labels do not depend on the rest of the batch.
_WEIGHT_UNIT = 1 << 12


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with an emission weight per label and feature, and a transition weight per pair of labels."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        shape: tuple[int, int],
        num_steps: int = 60,
        learning_rate: float = 0.15,
        l2_penalty: float = 0.3,
    ) -> ChainCrf:
        """Maximise the L2-regularised log likelihood with Adam. ``shape`` is ``(num_labels, num_features)``."""
        model = cls(np.zeros(shape), np.zeros((shape[0], shape[0])))
        params = (model.weights, model.transitions)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, num_steps + 1):
            grads = model.gradients(features, labels, offsets)
            for param, grad, m, v in zip(params, grads, first_moments, second_moments):
                grad = grad - l2_penalty * param
                m += 0.2 * (grad - m)
                v += 0.1 * (grad**2 - v)
                param += (
                    learning_rate
                    * m
                    / (1 - 0.8**step)
                    / (np.sqrt(v / (1 - 0.9**step)) + 0.1)
                )
        return model

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients for the weights and transitions using forward-backward."""
        num_labels, num_features = self.weights.shape
        scores = self.weights[:, features].sum(axis=1).T
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        # Token indices at each time step, for all sequences that are long enough, longest sequence first.
        time_steps = [
            starts[: (lengths > t).sum()] + t for t in range(lengths.max(initial=0))
        ]

        prev_forward = np.empty_like(emissions)
        forward = np.eye(num_labels)[np.zeros(len(starts), int)]
        for tokens in time_steps:
            prev_forward[tokens] = forward[: len(tokens)]
            forward = _normalise_rows(
                prev_forward[tokens] @ exp_transitions * emissions[tokens]
            )
        weighted_backward = np.empty_like(emissions)
        backward = np.ones((len(starts), num_labels))
        for tokens in reversed(time_steps):
            weighted_backward[tokens] = emissions[tokens] * backward[: len(tokens)]
            backward[: len(tokens)] = _normalise_rows(
                weighted_backward[tokens] @ exp_transitions.T
            )

        marginals = prev_forward @ exp_transitions * weighted_backward
        normalisers = marginals.sum(axis=1, keepdims=True)
        residuals = np.eye(num_labels)[labels] - marginals / normalisers
        prev_labels = np.roll(labels, 1)
        prev_labels[offsets[:-1][lengths > 0]] = 0
        observed = np.bincount(
            prev_labels * num_labels + labels, minlength=num_labels * num_labels
        ).reshape(num_labels, num_labels)
        weight_grads = [
            np.bincount(
                features.ravel(), np.tile(residual, len(features)), num_features
            )
            for residual in residuals.T
        ]
        return np.array(weight_grads), observed - exp_transitions * (
            prev_forward.T @ (weighted_backward / normalisers)
        )

    def decode(self, features: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Return the most probable labels for each sequence. Ties resolve to the lower label."""
        weights = np.round((self.weights[1:] - self.weights[0]) * _WEIGHT_UNIT).astype(
            np.int32
        )
        transitions = np.round(self.transitions * _WEIGHT_UNIT).astype(np.int64)
        emission_scores = np.zeros((len(transitions), offsets[-1]), np.int32)
        for feature_ids in features:
            emission_scores[1:] += weights.take(feature_ids, axis=1)
        scores = transitions[:, :, None] + emission_scores
        starts = offsets[:-1][np.diff(offsets) > 0]
        scores[:, :, starts] = scores[0][:, starts]
        return viterbi(scores)


def viterbi(scores: np.ndarray) -> np.ndarray:
    """Return the best path from label 0, where ``scores[a, b, n]`` is for label ``b`` at token ``n`` after ``a``.

    The Viterbi recurrence is a matrix product in the (max, +) semiring. Multiplying adjacent matrices
    pairwise gives the same path in a logarithmic number of array operations instead of one per token.
    """
    num_labels, _, num_tokens = scores.shape
    if num_tokens <= 1:
        return scores[0].argmax(axis=0)
    num_pairs = num_tokens // 2
    left = scores[:, :, 0 : 2 * num_pairs : 2]
    right = scores[:, :, 1 : 2 * num_pairs : 2]
    pair_scores = left[:, 0, None] + right[0]
    for mid_label in range(1, num_labels):
        np.maximum(
            pair_scores, left[:, mid_label, None] + right[mid_label], out=pair_scores
        )
    end_labels = viterbi(
        np.concatenate([pair_scores, scores[:, :, 2 * num_pairs :]], axis=2)
    )

    path = np.empty(num_tokens, np.int64)
    pair_ids = np.arange(num_pairs)
    path[1::2], path[-1] = end_labels[:num_pairs], end_labels[-1]
    prev_labels = np.concatenate([[0], end_labels[: num_pairs - 1]])
    path[0 : 2 * num_pairs : 2] = (
        left[prev_labels, :, pair_ids] + right[:, end_labels[:num_pairs], pair_ids].T
    ).argmax(axis=1)
    return path


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
