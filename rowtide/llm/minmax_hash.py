"""Shingle sets and their min-max hash signatures.

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard
similarity, and likewise for the maximum. Keeping both halves the permutations a signature needs.
The estimate stays unbiased and has slightly lower variance, as the two collisions are negatively
correlated. See Ji et al., "Min-Max Hash for Jaccard Similarity", 2013.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash

# Permute a long document's shingles in chunks of this size so that they fit in the CPU cache.
_CHUNK_SHINGLES = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if the Jaccard similarity of their word shingles reaches ``min_percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than
    ``shingle_words`` is a single shingle. Signatures are split into LSH bands of ``band_values``
    values, with enough bands that a pair at the similarity threshold has a false negative
    probability of at most ``miss_rate``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_values: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_values) < 1
            or not 0 < self.min_percent < 100
        ):
            raise ValueError("sizes must be positive and min_percent between 1 and 99")

    @property
    def bands(self) -> int:
        """The number of LSH bands. Always even: half hold minima and half hold maxima."""
        collision_prob = (self.min_percent / 100) ** self.band_values
        return 2 * ceil(log(self.miss_rate) / log(1 - collision_prob) / 2)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes, or an empty array for null."""
        for text in texts.cast(pa.large_binary()):
            words = (text.as_py() or b"").lower().split()
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
            )
            width = max(1, min(self.shingle_words, len(words)))
            shingles = hashes[: len(words) - width + 1]
            for offset in range(1, width):
                shingles = (
                    shingles * _HASH_MULTIPLIER
                    + hashes[offset : offset + len(shingles)]
                )
            shingles = np.sort(shingles)
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minima of a non-empty set under all permutations, followed by its maxima."""
        multipliers = _permutations(self.bands * self.band_values // 2)
        hashes = ((shingles * _HASH_MULTIPLIER) >> np.uint64(32)).astype(np.uint32)
        minima = np.full_like(multipliers, 2**32 - 1)
        maxima = np.zeros_like(multipliers)
        for start in range(0, len(hashes), _CHUNK_SHINGLES):
            permuted = hashes[start : start + _CHUNK_SHINGLES, None] * multipliers
            np.minimum(minima, permuted.min(axis=0), out=minima)
            np.maximum(maxima, permuted.max(axis=0), out=maxima)
        return np.concatenate([minima, maxima])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per band. A band's values come from different permutations."""
        bands = self.signature(shingles).reshape(self.bands, self.band_values)
        return (
            (bands * _generate_odd_multipliers(bands.size, 1).reshape(bands.shape))
            .sum(axis=1)
            .view(np.int64)
        )


@cache
def _generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd integers that are deterministic across machines."""
    multipliers = [xxhash.xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)]
    return np.array(multipliers, np.uint64)


@cache
def _permutations(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the 32-bit integers."""
    return _generate_odd_multipliers(count, 0).astype(np.uint32)
