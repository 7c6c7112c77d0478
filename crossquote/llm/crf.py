"""A binary linear-chain conditional random field (CRF), vectorised over a batch of chains.

A labelling's score is the sum of the ``emissions`` of items labelled 1, plus ``coupling`` for each
adjacent pair with the same label. Its probability is proportional to the exponential of that score.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from crossquote.llm.arrays import parent_indices_and_positions

# An emission score of this magnitude effectively clamps an item's label.
_MAX_LOG_ODDS = 500.0

ScanSteps = list[tuple[int, np.ndarray, np.ndarray]]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _build_scan_steps(positions: np.ndarray, direction: int) -> ScanSteps:
    """Build the prefix scan schedule, with one step per span size (1, 2, 4, ...).

    Each step holds the offset to the previous span and the indices that end even- and odd-numbered spans.
    Spans are numbered from the start of each chain. The first has no predecessor and is omitted.
    """
    steps = []
    indices = np.arange(len(positions))
    span = 1
    while len(indices):
        span_numbers = (positions[indices] + 1) // span
        indices, odd = (
            indices[span_numbers % 2 == 0],
            indices[(span_numbers % 2 == 1) & (span_numbers > 1)],
        )
        steps.append((direction * span, indices, odd))
        span *= 2
    return steps


def _scan_log_odds(
    emissions: np.ndarray, couplings: np.ndarray, steps: ScanSteps
) -> np.ndarray:
    """Compute each item's log odds given its chain prefix, in O(n) work and O(log n) NumPy steps.

    A span is summarised by three values: the log odds of its last item when the item before the span is
    labelled 0 (``given_0``) or 1 (``given_1``), and how much a 1 there favours ending in 0 (``bias``).
    The up-sweep merges adjacent spans, and the down-sweep propagates log odds to the remaining items.
    """
    given_0 = emissions - couplings
    given_1 = emissions + couplings
    bias = -couplings

    def propagate(
        span_ends: np.ndarray, incoming: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        biased = incoming + bias[span_ends]
        log_norm = np.logaddexp(biased, 0)
        return (
            np.logaddexp(biased + given_1[span_ends], given_0[span_ends]) - log_norm,
            log_norm,
        )

    for offset, even, _ in steps:
        (merged_0, log_norm_0), (merged_1, log_norm_1) = propagate(
            even, given_0[even + offset]
        ), propagate(even, given_1[even + offset])
        given_0[even], given_1[even], bias[even] = (
            merged_0,
            merged_1,
            bias[even + offset] + log_norm_1 - log_norm_0,
        )
    for offset, _, odd in reversed(steps):
        given_0[odd] = propagate(odd, given_0[odd + offset])[0]
    return given_0


class Chains:
    """A batch of concatenated chains with the given lengths. Each chain must have at least one item."""

    def __init__(self, lengths: np.ndarray):
        chain_idx, positions = parent_indices_and_positions(lengths)
        reverse_positions = lengths[chain_idx] - 1 - positions
        self.is_first = positions == 0
        self.is_last = reverse_positions == 0
        self._sweeps = (self.is_first, _build_scan_steps(positions, -1)), (
            self.is_last,
            _build_scan_steps(reverse_positions, 1),
        )

    def _forward_backward(
        self, emissions: np.ndarray, coupling: float
    ) -> list[np.ndarray]:
        """Return each item's forward and backward log odds, both including its own emission score."""
        return [
            _scan_log_odds(emissions, np.where(is_start, 0.0, coupling), steps)
            for is_start, steps in self._sweeps
        ]

    def marginals(self, emissions: np.ndarray, coupling: float) -> np.ndarray:
        """Return the marginal probability that each item's label is 1."""
        forward, backward = self._forward_backward(emissions, coupling)
        return _sigmoid(forward + backward - emissions)

    def log_partition(
        self, emissions: np.ndarray, coupling: float
    ) -> tuple[float, np.ndarray, float]:
        """Return the log partition function and its gradients with respect to ``emissions`` and ``coupling``."""
        forward, backward = self._forward_backward(emissions, coupling)
        left = forward[~self.is_last]
        right = backward[~self.is_first]
        same_label_probs = _sigmoid(
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        log_z = np.logaddexp(forward, np.where(self.is_last, 0, coupling)).sum()
        return log_z, _sigmoid(forward + backward - emissions), same_label_probs.sum()


def fit(
    chains: Chains, features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and coupling by maximising the likelihood of the observed ``labels``.

    Labels are 1, 0, or NaN if missing; missing labels are marginalised out. ``l2_penalty`` is
    the L2 regularisation strength.
    """
    clamp = _MAX_LOG_ODDS * np.nan_to_num(2 * labels - 1)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ params[:-1]
        coupling = params[-1]
        log_z, marginals, coupling_grad = chains.log_partition(emissions, coupling)
        clamped_log_z, clamped_marginals, clamped_coupling_grad = chains.log_partition(
            emissions + clamp, coupling
        )
        loss = (
            log_z
            - clamped_log_z
            + np.maximum(clamp, 0).sum()
            + l2_penalty / 2 * params @ params
        )
        return (
            loss,
            np.append(
                (marginals - clamped_marginals) @ features,
                coupling_grad - clamped_coupling_grad,
            )
            + l2_penalty * params,
        )

    best_params = _minimise_lbfgs(loss_and_gradient, np.zeros(features.shape[1] + 1))
    return best_params[:-1], float(best_params[-1])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history = deque(maxlen=20)
    scale = 1 / max(np.linalg.norm(grad), 1.0)
    for _ in range(200):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while True:
            if -grad @ direction < 1e-4 * (1 + loss):
                return params
            next_loss, next_grad = objective(params + direction)
            if next_loss <= loss + 1e-4 * grad @ direction:
                break
            direction /= 2
        grad_diff = next_grad - grad
        if direction @ grad_diff > 0:
            history.append((direction, grad_diff))
            scale = direction @ grad_diff / (grad_diff @ grad_diff)
        params = params + direction
        loss = next_loss
        grad = next_grad
    return params
