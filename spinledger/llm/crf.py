"""A linear-chain conditional random field (CRF) with binary labels: bad (0) and good (1).

Sequences are concatenated and processed as one batch. `start_mask` marks the first item of each.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class ChainModel:
    """A CRF with feature `weights` for the good label and 2 x 2 [from, to] label `transitions`."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, log_odds: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of being good, given its sequence's scores."""
        return self.forward_backward(log_odds, start_mask)[0][:, 1].sum(axis=0)

    def forward_backward(
        self, log_odds: np.ndarray, start_mask: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the pairwise marginals and the log partition function.

        The marginals are indexed by [previous label, label, item].
        """
        shift = np.maximum(log_odds, 0)
        emission = np.exp(np.maximum([-shift, log_odds - shift], -_MAX_LOG_ODDS))
        # Ignore transition scores at sequence starts, so that sequences stay independent.
        potentials = (
            np.where(start_mask, 1.0, np.exp(self.transitions)[:, :, None]) * emission
        )
        max_length = np.diff(np.flatnonzero(np.r_[start_mask, True])).max(initial=0)

        alpha, beta = np.full((2, 2, len(start_mask)), 0.5)
        alpha[:, 1:] = _compute_prefix_products(potentials, max_length)[:, :-1]
        reversed_potentials = potentials.transpose(1, 0, 2)[:, :, ::-1]
        beta[:, :-1] = _compute_prefix_products(reversed_potentials, max_length)[
            :, ::-1
        ][:, 1:]
        forward_scores = alpha[:, None] * potentials
        pair_scores = forward_scores * beta
        log_partition = np.log(forward_scores.sum(axis=(0, 1))).sum() + shift.sum()
        return pair_scores / pair_scores.sum(axis=(0, 1)), log_partition

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        start_mask: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> "ChainModel":
        """Maximize the conditional log-likelihood, with an L2 `penalty` on all parameters."""
        transition_ids = (2 * labels[:-1] + labels[1:])[~start_mask[1:]]
        observed = np.r_[labels @ features, np.bincount(transition_ids, minlength=4)]

        def build_model(parameters: np.ndarray) -> ChainModel:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            model = build_model(parameters)
            pair_marginals, log_partition = model.forward_backward(
                features @ model.weights, start_mask
            )
            expected = np.r_[
                pair_marginals[:, 1].sum(axis=0) @ features,
                (pair_marginals @ ~start_mask).ravel(),
            ]
            loss = (
                log_partition
                - parameters @ observed
                + penalty * parameters @ parameters / 2
            )
            return loss, expected - observed + penalty * parameters

        # Approximate the Hessian of the loss at zero by treating the items as independent.
        hessian = np.diag(
            np.r_[np.zeros(features.shape[1]), [len(labels) / 4] * 4] + penalty
        )
        hessian[:-4, :-4] += features.T @ features / 4
        return build_model(
            _minimize_bfgs(compute_loss_and_gradient, np.linalg.inv(hessian))
        )


def _compute_prefix_products(matrices: np.ndarray, max_length: int) -> np.ndarray:
    """Return the normalized column sums of the prefix products of `matrices`.

    The scan doubles its stride on each pass until it covers `max_length` matrices, so it takes a
    logarithmic number of array operations.
    """
    products, stride = matrices.copy(), 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    sums = products.sum(axis=0)
    return sums / sums.sum(axis=0)


def _minimize_bfgs(
    objective: Callable, inv_hessian: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize a convex function with BFGS, starting at zero with the given inverse Hessian."""
    x = np.zeros(len(inv_hessian))
    loss, grad = objective(x)
    while grad @ inv_hessian @ grad > tolerance:
        step = -inv_hessian @ grad
        step /= max(1.0, np.abs(step).max() / 4)
        while (trial := objective(x + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        if loss - trial[0] <= tolerance * 1e-3:
            break
        grad_delta = trial[1] - grad
        update = np.eye(len(x)) - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = inv_hessian * max(
            1.0, step @ grad_delta / (grad_delta @ inv_hessian @ grad_delta)
        )
        inv_hessian = update @ inv_hessian @ update.T + np.outer(step, step) / (
            step @ grad_delta
        )
        x, (loss, grad) = x + step, trial
    return x
