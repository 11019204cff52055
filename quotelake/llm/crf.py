"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated into one array, and ``lengths`` gives the number of items in each.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from quotelake.llm.arrays import concat_ranges
from quotelake.llm.supervision import sigmoid

# Probabilities saturate beyond these log-odds; clipping keeps products of potentials in range.
_MAX_LOG_ODDS = 100.0


@dataclass(frozen=True)
class ChainField:
    weights: np.ndarray  # feature weights; positive values favour label 1
    transitions: np.ndarray  # transition scores, indexed by [from_label, to_label]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 1.0,
    ) -> "ChainField":
        """Fit by maximising the conditional log-likelihood of the labels with an L2 ``penalty``."""

        def build_model(params: np.ndarray) -> "ChainField":
            return cls(params[4:], params[:4].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).loss(features, labels, lengths)
            return loss + penalty * params @ params / 2, gradient + penalty * params

        return build_model(_minimise_lbfgs(objective, np.zeros(4 + features.shape[1])))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        emissions, forward, backward = self._messages(features, lengths)
        return sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (transitions first, then weights)."""
        emissions, forward, backward = self._messages(features, lengths)
        pair_ends = np.flatnonzero(concat_ranges(0, lengths))
        alpha = _to_label_probabilities(forward[pair_ends - 1])
        beta = _to_label_probabilities(backward[pair_ends])
        pair_potentials = alpha[:, None] * np.exp(self.transitions)[..., None] * beta
        expected = (pair_potentials / pair_potentials.sum(axis=(0, 1))).sum(axis=2)
        observed = np.bincount(
            2 * labels[pair_ends - 1] + labels[pair_ends], minlength=4
        ).reshape(2, 2)
        # Each item scales the partition function by (label 0 mass) / (label 0 forward probability).
        label_zero_mass = np.exp(self.transitions[:, 0]) @ alpha
        log_partition = np.logaddexp(0.0, forward).sum() + np.log(label_zero_mass).sum()
        loss = log_partition - emissions @ labels - (observed * self.transitions).sum()
        errors = sigmoid(forward + backward - emissions) - labels
        return loss, np.append(expected - observed, errors @ features)

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return emission, forward and backward log-odds. Both messages include the emission."""
        emissions = np.clip(
            np.einsum("ij,j", features, self.weights), -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        backward = _forward_pass(emissions[::-1], self.transitions.T, lengths[::-1])[
            ::-1
        ]
        return emissions, _forward_pass(emissions, self.transitions, lengths), backward


def _to_label_probabilities(log_odds: np.ndarray) -> np.ndarray:
    return np.stack([sigmoid(-log_odds), sigmoid(log_odds)])


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the forward recursion as a prefix product of 2 x 2 potential matrices.

    Each iteration doubles the span of a product, so a million-item sequence takes 20 iterations.
    """
    position = concat_ranges(0, lengths)
    products = np.where(position > 0, np.exp(transitions)[..., None], 1.0)
    products[:, 1] *= np.exp(emissions)
    step, active_idx = 1, np.arange(len(emissions))
    while len(active_idx := active_idx[position[active_idx] >= step]):
        left = products.take(active_idx - step, axis=2)
        right = products.take(active_idx, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[..., active_idx] = combined / combined.sum(axis=(0, 1))
        step *= 2
    return np.log(products[0, 1] / products[0, 0])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = gradient.copy(), []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1.0)
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step
        while (expected_decrease := gradient @ direction) > 1e-5 * (1 + value):
            new_value, new_gradient = objective(params - direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            return params
        history.append((-direction, new_gradient - gradient))
        params = params - direction
        value = new_value
        gradient = new_gradient
    return params
