"""MinHash LSH banding, tuned for the probability that two similar sets collide in some band."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import GOLDEN_RATIO_64, mix64


class Banding(NamedTuple):
    n_bands: int
    band_size: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the largest band size that still achieves `recall`, minimizing false positives."""
        for band_size in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // band_size + 1):
                if cls(n_bands, band_size).collision_chance(threshold) >= recall:
                    return cls(n_bands, band_size)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.band_size) ** self.n_bands

    def keys(
        self, shingles: np.ndarray, min_per_set: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield one array per band, holding the LSH bucket key of each set.

        `min_per_set` reduces one value per shingle to the minimum for each set.
        """
        values = (shingles >> 32).astype(np.uint32)
        multipliers = (
            mix64(np.arange(math.prod(self))).astype(np.uint32).reshape(self) | 1
        )
        for band, band_multipliers in enumerate(multipliers):
            hashes = mix64(np.array([band]))
            for multiplier in band_multipliers:
                hashes = hashes * GOLDEN_RATIO_64 + min_per_set(values * multiplier)
            yield mix64(hashes)
