"""A linear-chain conditional random field (CRF) with two labels: boilerplate (0) and content (1)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class LineCrf(NamedTuple):
    """CRF parameters: ``features @ weights`` scores a content line, and ``transitions[a, b]`` scores label a to b."""

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(scores: Sequence[float], transitions: np.ndarray) -> list[bool]:
    """Return the most likely label sequence given each line's content score. Ties resolve to content."""
    if not scores:
        return []
    (trans_00, trans_01), (trans_10, trans_11) = transitions.tolist()
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score in scores[1:]:
        backpointers.append(
            (
                best_1 + trans_10 >= best_0 + trans_00,
                best_1 + trans_11 >= best_0 + trans_01,
            )
        )
        best_0, best_1 = (
            max(best_0 + trans_00, best_1 + trans_10),
            max(best_0 + trans_01, best_1 + trans_11) + score,
        )
    labels = [best_1 >= best_0]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def likelihood_gradient(
    model: LineCrf, features: np.ndarray, labels: np.ndarray
) -> LineCrf:
    """Compute the log-likelihood gradient (observed minus expected counts) for equal-length chains.

    ``features`` has shape (lines, chains, features) and ``labels`` has shape (lines, chains).
    """
    scores = features @ model.weights
    emissions = np.exp(
        np.stack([np.zeros_like(scores), scores], -1) - np.maximum(scores, 0)[..., None]
    )
    exp_trans = np.exp(model.transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for line in range(1, len(labels)):
        forward[line] = _normalize(forward[line - 1] @ exp_trans * emissions[line], -1)
        backward[-line - 1] = _normalize(
            (backward[-line] * emissions[-line]) @ exp_trans.T, -1
        )
    content_probs = _normalize(forward * backward, -1)[..., 1]
    pair_probs = _normalize(
        forward[:-1, :, :, None] * exp_trans * (emissions * backward)[1:, :, None, :],
        (-2, -1),
    )
    observed = np.bincount((2 * labels[:-1] + labels[1:]).ravel(), minlength=4).reshape(
        2, 2
    )
    return LineCrf(
        np.einsum("lc,lcf->f", labels - content_probs, features),
        observed - pair_probs.sum((0, 1)),
    )


def _normalize(weights: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return weights / weights.sum(axis, keepdims=True)


def fit_crf(
    prior: LineCrf, features: np.ndarray, labels: np.ndarray, num_iterations: int = 150
) -> LineCrf:
    """Fit the MAP estimate under a unit-variance Gaussian centred on ``prior``, using Rprop gradient ascent.

    Each parameter has its own step size, which grows while its gradient keeps its sign and shrinks when it flips.
    """

    def flatten(model: LineCrf) -> np.ndarray:
        return np.concatenate([model.weights, model.transitions.ravel()])

    model, step_size, prev_sign = prior, 0.1, 0.0
    for _ in range(num_iterations):
        grad_sign = np.sign(
            flatten(likelihood_gradient(model, features, labels))
            - (flatten(model) - flatten(prior))
        )
        step_size = np.minimum(
            step_size * np.where(grad_sign * prev_sign < 0, 0.5, 1.2), 1.0
        )
        params = flatten(model) + grad_sign * step_size
        prev_sign = grad_sign
        model = LineCrf(params[:-4], params[-4:].reshape(2, 2))
    return model
