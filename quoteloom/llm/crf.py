"""A linear-chain conditional random field that tags each token as outside (0) or inside (1) a span.

Tokens from multiple sequences are concatenated into one array. ``features`` has one row per feature template and one
column per token, and ``is_first`` marks the first token of each sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quoteloom.functions.descent import minimise

NUM_FEATURES = 2**20

_START_STATE = 2
_SCORE_LIMIT = 50.0
_TOLERANCE = 0.02


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute the normalised prefix products of 2 x 2 matrices. The first matrix must have identical rows.

    Multiplying adjacent pairs halves the chain, so the number of vectorized steps is logarithmic in its length.
    """
    messages = np.empty(potentials.shape[1:])
    messages[:, :1] = potentials[0, :, :1]
    if potentials.shape[2] > 1:
        pair_products = np.einsum(
            "ijn,jkn->ikn", potentials[..., :-1:2], potentials[..., 1::2]
        )
        messages[:, 1::2] = _compute_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        messages[:, 2::2] = np.einsum(
            "in,ijn->jn", messages[:, 1:-1:2], potentials[..., 2::2]
        )
    return messages / messages.sum(axis=0)


@dataclass(frozen=True)
class Crf:
    """CRF parameters: per-feature ``weights`` for tag 1, and ``transitions`` from tag 0, tag 1 and the start state."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return (
            self.weights[features]
            .sum(axis=0, dtype=float)
            .clip(-_SCORE_LIMIT, _SCORE_LIMIT)
        )

    def forward_backward(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's potentials by previous and current tag, and its forward and backward messages by tag."""
        transition_potentials = np.exp(self.transitions)
        potentials = np.where(
            is_first,
            transition_potentials[_START_STATE][None, :, None],
            transition_potentials[:_START_STATE, :, None],
        )
        potentials[:, 1] *= np.exp(self.scores(features))
        reversed_potentials = np.ones_like(potentials)
        reversed_potentials[..., 1:] = potentials.transpose(1, 0, 2)[..., :0:-1]
        return (
            potentials,
            _compute_messages(potentials),
            _compute_messages(reversed_potentials)[:, ::-1],
        )

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        _, forward, backward = self.forward_backward(features, is_first)
        outside, inside = forward * backward
        return inside / (outside + inside)


def fit_crf(
    features: np.ndarray,
    is_first: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float = 0.1,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised conditional likelihood. If no tag is 1, it always predicts 0."""
    weights = np.zeros(NUM_FEATURES, np.float32)
    if not tags.any():
        return Crf(weights, np.tile([0.0, -_SCORE_LIMIT], (3, 1)))
    active_features = np.flatnonzero(
        np.bincount(features.ravel(), minlength=NUM_FEATURES)
    )
    features = np.searchsorted(active_features, np.arange(NUM_FEATURES))[features]
    observed_transitions = np.bincount(
        2 * np.where(is_first, _START_STATE, np.roll(tags, 1)) + tags, minlength=6
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = Crf(
            parameters[6:],
            parameters[:6].reshape(3, 2).clip(-_SCORE_LIMIT, _SCORE_LIMIT),
        )
        potentials, forward, backward = model.forward_backward(features, is_first)
        path_weights = np.roll(forward, 1, axis=1)[:, None] * potentials
        pair_marginals = path_weights * backward
        pair_marginals /= pair_marginals.sum(axis=(0, 1))
        start_counts = pair_marginals[..., is_first].sum(axis=2)
        expected_transitions = np.vstack(
            [pair_marginals.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
        )
        residuals = pair_marginals[:, 1].sum(axis=0) - tags
        feature_gradient = sum(
            np.bincount(row, residuals, len(active_features)) for row in features
        )
        gold_score = (
            model.scores(features) @ tags
            + model.transitions.ravel() @ observed_transitions
        )
        loss = (
            np.log(path_weights.sum(axis=(0, 1))).sum()
            - gold_score
            + l2_penalty / 2 * parameters @ parameters
        )
        return (
            loss,
            np.append(
                expected_transitions.ravel() - observed_transitions, feature_gradient
            )
            + l2_penalty * parameters,
        )

    fitted = minimise(loss_and_gradient, np.zeros(6 + len(active_features)), _TOLERANCE)
    weights[active_features] = fitted[6:]
    return Crf(weights, fitted[:6].reshape(3, 2))
