"""A binary linear-chain conditional random field (Lafferty et al., 2001).

Sequences are batched by concatenating them into one array. The boolean mask ``starts`` marks
the first position of each sequence.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Clip log odds to prevent underflow. Larger magnitudes have a negligible effect on the marginals.
_MAX_LOG_ODDS = 30.0

_POSITIONS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class ChainModel:
    """Parameters and inference for a linear-chain CRF.

    ``features @ weights`` gives the log odds of label 1, and ``transitions[i, j]`` scores the
    transition from label i to label j.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given its full sequence."""
        return self.marginals_from_odds(features @ self.weights, starts)

    def marginals_from_odds(
        self, log_odds: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`marginals` from precomputed log odds (``features @ weights``)."""
        unary = _compute_unary_potentials(log_odds)
        pairwise = np.exp(self.transitions)
        _, predicted, backward = _forward_backward(unary, pairwise, starts)
        return _normalise(predicted * backward)[:, 1]

    def forward_backward(
        self, features: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, expected transition counts and log partition function."""
        unary = _compute_unary_potentials(features @ self.weights)
        pairwise = np.exp(self.transitions)
        prev_forward, predicted, backward = _forward_backward(unary, pairwise, starts)
        pair_scores = (prev_forward[:, :, None] * pairwise * backward[:, None, :])[
            ~starts
        ]
        return (
            _normalise(predicted * backward),
            _normalise(pair_scores).sum(axis=0),
            np.log((predicted * unary).sum(axis=1)).sum(),
        )


def fit_chain_model(
    features: np.ndarray,
    starts: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainModel:
    """Fit a CRF to 0/1 labels by maximising the L2-regularised conditional log-likelihood.

    This reduces to logistic regression when every sequence has length 1.
    """
    labels = labels.astype(int)
    observed = np.bincount((2 * np.roll(labels, 1) + labels)[~starts], minlength=4)

    def build_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, expected, log_partition = build_model(params).forward_backward(
            features, starts
        )
        log_odds = np.clip(features @ params[:-4], -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        loss = log_partition - log_odds @ labels - observed @ params[-4:]
        grad = np.concatenate(
            [(marginals[:, 1] - labels) @ features, expected.ravel() - observed]
        )
        return loss + l2_penalty * params @ params / 2, grad + l2_penalty * params

    return build_model(_minimise(loss_and_grad, np.zeros(features.shape[1] + 4)))


def _compute_unary_potentials(log_odds: np.ndarray) -> np.ndarray:
    odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    return np.column_stack([np.ones_like(odds), odds])


def _forward_backward(
    unary: np.ndarray, pairwise: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the forward and backward messages at each position.

    Returns scores for the previous label and the current label given earlier positions, and for
    the current label given the remaining positions (including the current one).
    """
    prev_forward = np.roll(_forward_filter(unary, pairwise, starts), 1, axis=0)
    backward = _forward_filter(unary[::-1], pairwise.T, np.roll(starts, -1)[::-1])[::-1]
    return (
        prev_forward,
        np.where(starts[:, None], 1.0, prev_forward @ pairwise),
        backward,
    )


def _forward_filter(
    unary: np.ndarray, pairwise: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute each position's label distribution given its sequence up to and including it.

    The recursion is a prefix product of 2x2 matrices, computed in chunks. A sequence that crosses
    a chunk boundary carries its last distribution into the next chunk.
    """
    filtered = np.empty(unary.shape)
    for offset in range(0, len(starts), _POSITIONS_AT_ONCE):
        chunk = slice(offset, offset + _POSITIONS_AT_ONCE)
        incoming = np.where(starts[chunk, None, None], 1.0, pairwise)
        if offset and not starts[offset]:
            incoming[0] = filtered[offset - 1] @ pairwise
        factors = incoming * unary[chunk, None, :]
        filtered[chunk] = _compute_prefix_products(factors, starts[chunk]).sum(axis=1)
    return filtered


def _compute_prefix_products(factors: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute normalised prefix products within each sequence by recursive doubling."""
    products = _normalise(factors)
    positions = np.arange(len(starts))
    seq_offsets = positions - np.maximum.accumulate(np.where(starts, positions, 0))
    stride = 1
    while len(active := np.flatnonzero(seq_offsets >= stride)):
        products[active] = _normalise(products[active - stride] @ products[active])
        stride *= 2
    return products


def _normalise(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(axis=tuple(range(1, scores.ndim)), keepdims=True)


def _minimise(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run BFGS with backtracking line search until relative improvement is within ``tolerance``."""
    loss, grad = loss_and_grad(params)
    identity = np.eye(len(params))
    inv_hessian = identity
    while True:
        step = -inv_hessian @ grad
        step /= max(np.linalg.norm(step), 1.0)
        new_loss, new_grad = loss_and_grad(params + step)
        while new_loss > loss + 1e-4 * grad @ step and np.linalg.norm(step) > 1e-9:
            step /= 3
            new_loss, new_grad = loss_and_grad(params + step)
        if loss - new_loss <= tolerance * max(loss, 1.0):
            return params + step
        grad_diff = new_grad - grad
        if step @ grad_diff > 0:
            proj = identity - np.outer(step, grad_diff) / (step @ grad_diff)
            inv_hessian = proj @ inv_hessian @ proj.T + np.outer(step, step) / (
                step @ grad_diff
            )
        params = params + step
        loss = new_loss
        grad = new_grad
