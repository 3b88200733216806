"""A character-level CNN that classifies candidates as credentials or false positives.

Characters pass through an embedding and a convolution. The feature maps are max-pooled separately
over the left context, the candidate and the right context, and mean-pooled over the candidate. The
pooled features and the candidate's length feed one hidden layer, followed by an output logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import sizes_to_offsets
from tieout.llm.secrets.candidates import Finding

# ASCII plus one out-of-vocabulary symbol for all other characters.
N_SYMBOLS = 129
EMBEDDING = 12
WIDTH = 5
N_FILTERS = 48
N_HIDDEN = 32
N_POOLS = len(Finding._fields) + 1
PART_SEPARATOR = "\x01"

BATCH_SIZE = 64
SCORING_BATCH_SIZE = 512
LEARNING_RATE = 0.01
MOMENTUM = 0.9
SQUARE_MOMENTUM = 0.999


class Weights(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _ForwardPass(NamedTuple):
    """Activations cached for backpropagation. The last axis indexes positions or findings."""

    symbols: np.ndarray
    sizes: np.ndarray
    patches: np.ndarray
    maps: np.ndarray
    peaks: np.ndarray
    features: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class CharacterNetwork:
    weights: Weights

    @classmethod
    def untrained(cls, seed: int = 0, dtype: type = np.float32) -> "CharacterNetwork":
        rng = np.random.default_rng(seed)

        def init_layer(n_out: int, n_in: int) -> tuple[np.ndarray, np.ndarray]:
            return rng.normal(0, n_in**-0.5, (n_out, n_in)), np.zeros((n_out, 1))

        params = (
            rng.normal(0, 0.3, (EMBEDDING, N_SYMBOLS)),
            *init_layer(N_FILTERS, WIDTH * EMBEDDING),
            *init_layer(N_HIDDEN, N_POOLS * N_FILTERS + 1),
            *init_layer(1, N_HIDDEN),
        )
        return cls(Weights(*(param.astype(dtype) for param in params)))

    @classmethod
    def trained(
        cls,
        findings: Sequence[Finding],
        labels: np.ndarray,
        n_steps: int,
        seed: int = 0,
    ) -> "CharacterNetwork":
        """Train a network on cross-entropy loss with Adam and linear learning rate decay."""
        network = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network.weights] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(len(findings), size=BATCH_SIZE)
            grads = network.gradients(
                [findings[i] for i in batch_indices], labels[batch_indices]
            )
            bias_correction = (1 - SQUARE_MOMENTUM**step) ** 0.5 / (1 - MOMENTUM**step)
            step_size = LEARNING_RATE * (1 - (step - 1) / n_steps) * bias_correction
            for param, grad, m, v in zip(
                network.weights, grads, first_moments, second_moments
            ):
                m += (1 - MOMENTUM) * (grad - m)
                v += (1 - SQUARE_MOMENTUM) * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return network

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the uncalibrated log odds that each finding is a secret."""
        starts = range(0, len(findings), SCORING_BATCH_SIZE)
        batch_logits = [
            self._forward(findings[start : start + SCORING_BATCH_SIZE]).logits
            for start in starts
        ]
        return np.concatenate([np.zeros(0), *batch_logits])

    def gradients(self, findings: Sequence[Finding], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        cache = self._forward(findings)
        grad_logits = ((sigmoid(cache.logits) - labels) / len(labels)).astype(
            cache.logits.dtype
        )[None]
        grad_hidden = weights.output.T * grad_logits * (cache.hidden > 0)
        grad_pools = (weights.hidden.T @ grad_hidden)[:-1].reshape(
            N_POOLS, N_FILTERS, -1
        )

        sizes = cache.sizes.ravel()
        grad_max = grad_pools[:-1].transpose(1, 2, 0).reshape(N_FILTERS, -1)
        is_max = cache.maps == np.repeat(cache.peaks, sizes, axis=1)
        n_maxima = np.add.reduceat(
            is_max, sizes_to_offsets(sizes)[:-1], axis=1, dtype=grad_max.dtype
        )
        grad_sum = np.zeros_like(grad_max)
        grad_sum[:, 1::3] = grad_pools[-1] / cache.sizes[:, 1]
        grad_maps = np.repeat(grad_max / n_maxima, sizes, axis=1) * is_max
        grad_maps += np.repeat(grad_sum, sizes, axis=1)
        grad_maps *= cache.maps > 0

        grad_patches = (weights.filters.T @ grad_maps).reshape(WIDTH, EMBEDDING, -1)
        grad_embedded = np.zeros((EMBEDDING, len(cache.symbols)), grad_patches.dtype)
        for offset in range(WIDTH):
            grad_embedded[:, offset : offset + grad_maps.shape[1]] += grad_patches[
                offset
            ]
        return Weights(
            np.stack(
                [np.bincount(cache.symbols, row, N_SYMBOLS) for row in grad_embedded]
            ),
            grad_maps @ cache.patches.T,
            grad_maps.sum(axis=1, keepdims=True),
            grad_hidden @ cache.features.T,
            grad_hidden.sum(axis=1, keepdims=True),
            grad_logits @ cache.hidden.T,
            grad_logits.sum(axis=1, keepdims=True),
        )

    def _forward(self, findings: Sequence[Finding]) -> _ForwardPass:
        weights = self.weights
        symbols, sizes = _encode_findings(findings)
        n_positions = sizes.sum()
        starts = sizes_to_offsets(sizes.ravel())[:-1]
        embedded = weights.embedding.take(symbols, axis=1)
        patches = np.concatenate(
            [embedded[:, offset : offset + n_positions] for offset in range(WIDTH)]
        )
        feature_maps = np.maximum(weights.filters @ patches + weights.filter_bias, 0)

        max_pooled = np.maximum.reduceat(feature_maps, starts, axis=1)
        lengths = sizes[:, 1].astype(feature_maps.dtype)
        mean_pooled = np.add.reduceat(feature_maps, starts, axis=1)[:, 1::3] / lengths
        max_by_part = [max_pooled[:, part::3] for part in range(3)]
        features = np.concatenate(
            [*max_by_part, mean_pooled, np.log(lengths)[None] - 3]
        )
        hidden = np.maximum(weights.hidden @ features + weights.hidden_bias, 0)
        logits = (weights.output @ hidden + weights.output_bias)[0]
        return _ForwardPass(
            symbols, sizes, patches, feature_maps, max_pooled, features, hidden, logits
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _encode_findings(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return the findings as one flat symbol array, plus the sizes of each one's three parts.

    The convolution is causal: each window ends at its output position. Padding after each finding
    keeps it out of the next finding's receptive field.
    """
    padding = PART_SEPARATOR * (WIDTH - 1)
    parts = [
        (
            PART_SEPARATOR + before,
            PART_SEPARATOR + value,
            PART_SEPARATOR + after + padding,
        )
        for before, value, after in findings
    ]
    text = padding + "".join(map("".join, parts))
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    sizes = np.array([[len(part) for part in finding_parts] for finding_parts in parts])
    return np.minimum(code_points, N_SYMBOLS - 1).astype(np.intp), sizes
