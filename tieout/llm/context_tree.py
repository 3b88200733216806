"""Count-based context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions, and each of the 255 possible decisions has its own
context tree over the preceding bytes. Each node uses the Krichevsky-Trofimov (KT) estimator, and
its weighted probability is the mean of that estimate and the product over its children. Both depend
only on counts, not on order, so subtrees can be weighted independently and merged at the root.

An n-gram packs a byte and its context into one integer: the byte in the lowest bits, then the
context from oldest to most recent byte. Truncating the context thus keeps sorted n-grams grouped.
"""

import math
from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import run_offsets

BIT_POSITIONS = range(8)
LOG_GAMMA_HALF_TABLE = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 256))]
)


class NodeLevel(NamedTuple):
    """The bit counts and weighted log probabilities (natural log) of the nodes at one depth."""

    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


class Mixture(NamedTuple):
    """Mixture coefficients: P(bit = 1) is `own` plus `rest` times the child node's prediction."""

    own: np.ndarray
    rest: np.ndarray

    def over(
        self, index: np.ndarray | tuple, child_prob: np.ndarray | float
    ) -> np.ndarray:
        return self.own[index] + self.rest[index] * child_prob


def decision(ngrams: np.ndarray, bit: int) -> np.ndarray:
    """Return each n-gram's decision index (1-255) for `bit`: a leading 1, then the earlier bits."""
    return (ngrams & 0xFF | 0x100) >> 8 - bit


def outcome(ngrams: np.ndarray, bit: int) -> np.ndarray:
    return ngrams >> 7 - bit & 1


def compute_node_weights(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
) -> tuple[NodeLevel, Mixture]:
    """Compute node weights from bit counts and the children's log product (None for leaves)."""
    log_kt_estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    ) - math.log(math.pi)
    kt_prob = (ones + 0.5) / (zeros + ones + 1.0)
    if log_children is None:
        return NodeLevel(zeros, ones, log_kt_estimate), Mixture(
            kt_prob, np.zeros_like(kt_prob)
        )
    log_sum = np.logaddexp(log_kt_estimate, log_children)
    mixture = Mixture(
        np.exp(log_kt_estimate - log_sum) * kt_prob, np.exp(log_children - log_sum)
    )
    return NodeLevel(zeros, ones, log_sum - math.log(2)), mixture


def compute_subtree_weights(
    ngrams: np.ndarray, counts: np.ndarray, bit: int, n_levels: int
) -> tuple[np.ndarray, np.ndarray, NodeLevel]:
    """Compute the weights of the deepest `n_levels` of the trees for one bit position.

    Returns each n-gram's P(bit = 1) according to its subtree, a representative n-gram for each
    subtree, and the subtree roots.
    """
    ones = counts * outcome(ngrams, bit)
    nodes, representatives = NodeLevel(counts - ones, ones, None), ngrams
    node_indices = np.arange(len(ngrams))
    prob_one = 0.0
    for level in range(n_levels):
        keys = representatives >> 8 * (level + 1) << 8 | decision(representatives, bit)
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        parents = np.empty(len(keys), np.int64)
        parents[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        nodes, mixture = compute_node_weights(
            *(None if field is None else np.bincount(parents, field) for field in nodes)
        )
        node_indices = parents[node_indices]
        representatives = representatives[order[offsets[:-1]]]
        prob_one = mixture.over(node_indices, prob_one)
    return prob_one, representatives, nodes


def compute_top_mixture(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> Mixture:
    """Combine depths 0 and 1 into one mixture. Arrays are indexed by [previous byte, decision]."""
    nodes, depth_one = compute_node_weights(zeros, ones, log_children)
    _, root = compute_node_weights(*(field.sum(axis=0) for field in nodes))
    return Mixture(root.own + root.rest * depth_one.own, root.rest * depth_one.rest)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma of positive multiples of 0.5 by lookup, or Stirling's series if large."""
    index = np.minimum(2 * values, len(LOG_GAMMA_HALF_TABLE)).astype(np.int64)
    result = np.append(LOG_GAMMA_HALF_TABLE, 0.0)[index]
    is_large = index == len(LOG_GAMMA_HALF_TABLE)
    x = values[is_large]
    series = 1 / (12 * x) - 1 / (360 * x**3)
    result[is_large] = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + series
    return result
