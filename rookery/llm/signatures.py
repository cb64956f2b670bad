"""Word shingles and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from rookery.llm.batches import find_run_starts, scrambled

# Number of parts per group of the shingle hash space. Each signature of a group omits one part,
# so two sets that differ by at most one shingle in that group share a signature.
NUM_PARTS = 3
_FIRST_BAND, _BAND_GROWTH = 8, 1.6
# Use more groups than the guarantee requires, so a set can drop its most frequent signatures.
_GROUP_COUNT_FACTOR = 1.2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(data: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word shingles.

    A text with at least one but fewer than `shingle_size` words forms a single shingle.
    """
    tokens = data.lower().split()
    token_hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    shingles = token_hashes
    for offset in range(1, min(shingle_size, len(tokens))):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + token_hashes[offset:]
    shingles = np.sort(scrambled(shingles))
    return shingles[find_run_starts(shingles)]


class SizeBand(NamedTuple):
    """A range of set sizes used to find candidate pairs, identified by its upper bound `top`.

    A set differs from its matches in this band by at most `allowance` shingles. It takes two
    differences to change all signatures of a group, and `groups` exceeds `allowance / 2`, so at
    least one signature is shared.
    """

    top: int
    groups: int
    allowance: int


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which sets with Jaccard similarity >= `threshold` share a signature."""

    threshold: Fraction

    def bands(self, size: int) -> list[SizeBand]:
        """Return the size bands in which a set of `size` shingles can have matches.

        A pair is matched in the band of its smaller set. The list is empty if only an identical
        set can reach the threshold.
        """
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator

        def max_hamming_distance(size_a: int, size_b: int) -> int:
            return (
                (size_a + size_b)
                * (denominator - numerator)
                // (denominator + numerator)
            )

        size_bands, lower, upper = [], 0, _FIRST_BAND
        while lower < size:
            max_match_size = size * denominator // numerator if size <= upper else upper
            if upper * denominator >= size * numerator and (
                max_distance := max_hamming_distance(size, max_match_size)
            ):
                min_groups = (
                    max_hamming_distance(upper, upper * denominator // numerator) // 2
                    + 1
                )
                size_bands.append(
                    SizeBand(
                        upper, math.ceil(_GROUP_COUNT_FACTOR * min_groups), max_distance
                    )
                )
            lower, upper = upper, int(upper * _BAND_GROWTH)
        return size_bands

    def fewest_shared(self, size: int) -> int | None:
        """Return the minimum number of signatures shared with any similar, non-identical set."""
        return min(
            (2 * band.groups - band.allowance for band in self.bands(size)),
            default=None,
        )

    @staticmethod
    def signatures(shingles: np.ndarray, band: SizeBand) -> np.ndarray:
        """Return `NUM_PARTS` signatures per group, in group order. Each part is a hash range."""
        part_indices = np.arange(band.groups * NUM_PARTS + 1, dtype=np.uint64)
        bounds = shingles.searchsorted(
            part_indices * np.uint64((2**64 - 1) // (len(part_indices) - 1))
        )
        bounds[-1] = len(shingles)
        prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(shingles, out=prefix_sums[1:])
        boundary_sums = prefix_sums[bounds]
        part_sums = (boundary_sums[1:] - boundary_sums[:-1]).reshape(-1, NUM_PARTS)
        subset_sums = part_sums.sum(axis=1, keepdims=True) - part_sums
        return (
            subset_sums.ravel()
            + (part_indices[1:] + np.uint64(band.top << 32)) * _HASH_MULTIPLIER
        )
