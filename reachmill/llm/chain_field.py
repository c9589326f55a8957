"""Forward-backward inference and training for a binary linear-chain conditional random field (CRF).

See Lafferty, McCallum and Pereira (2001). A label sequence's score is the sum of the *emission
scores* at positions with label 1, plus ``transitions[a, b]`` wherever label b follows a.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 20


def chain_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each position's index within its chain, for concatenated chains of these lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class Posterior:
    """The posterior over label sequences for a batch of concatenated, non-empty chains."""

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ):
        self._own = np.column_stack([np.zeros(len(emissions)), emissions])
        self._transitions = transitions
        self._places = chain_positions(lengths)
        self._forward = _forward_pass(self._own, transitions, self._places)
        self._backward = _forward_pass(
            self._own[::-1], transitions.T, chain_positions(lengths[::-1])
        )[::-1]
        self.log_totals = np.logaddexp.reduce(
            self._forward[np.cumsum(lengths) - 1], axis=1
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        scores = self._forward + self._backward - self._own
        return (1 + np.tanh((scores[:, 1] - scores[:, 0]) / 2)) / 2

    def pair_marginals(self) -> np.ndarray:
        """Return the joint (previous, current) label probabilities at each non-initial position."""
        indices = np.flatnonzero(self._places)
        scores = (
            self._forward[indices - 1, :, None]
            + self._transitions
            + self._backward[indices, None]
        )
        exp_scores = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
        return exp_scores / exp_scores.sum(axis=(1, 2), keepdims=True)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    evaluations: int,
) -> np.ndarray:
    """Run L-BFGS from the zero vector on a convex objective that returns its value and gradient."""
    params = np.zeros(num_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    step = -grad / max(np.linalg.norm(grad), 1)
    for _ in range(evaluations - 1):
        if -(grad @ step) < 1e-6 * loss:
            break
        new_loss, new_grad = objective(params + step)
        if new_loss > loss + 1e-4 * (grad @ step):
            step = step / 3
            continue
        history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad
        step = -_apply_inverse_hessian(grad, history)
    return params


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the log-sum-exp of all path scores from a chain's start to each position and label.

    Uses a prefix scan over 2 x 2 matrices, doubling the stride on each pass. A chain of a million
    lines therefore needs twenty vectorized passes instead of a million.
    """
    products = emissions[:, None, :] + transitions * (positions > 0)[:, None, None]
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products[indices - stride]
        right = products[indices]
        products[indices] = np.logaddexp(
            left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:]
        )
        stride *= 2
    return products[:, 0]


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + step * (alpha - grad_diff @ grad / (step @ grad_diff))
    return grad
