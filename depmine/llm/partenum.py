"""PartEnum signatures for sets under Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so they are matched in the size band of the larger one, where they differ in at most k
features. The band divides the feature domain into more than k / 2 partitions, so in at least one of them the sets
differ by at most one feature. Each partition has three parts, and each pair of parts gives a signature: a hash of the
set's features in them. The pair that excludes the differing part gives the same signature for both sets.

Signatures with few features would produce false positives. Each set therefore uses only its largest signatures, just
enough that k differences cannot invalidate them all. All sets rank signatures in the same order, so both sets select
their first common signatures and there are no false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

import numpy as np

from depmine.llm.arrays import mix64

PARTS = 3
CHOICES = np.array(list(combinations(range(PARTS), PARTS - 1)))


def signatures(features: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Compute signatures for a set of uniformly distributed 64-bit features, in every band that could hold a match.

    Band b covers the set sizes with bit length b.
    """
    size = len(features)
    if not size:
        return features
    max_match_size = size * threshold.denominator // threshold.numerator
    band_signatures = []
    for band in range(size.bit_length(), max_match_size.bit_length() + 1):
        band_max = (1 << band) - 1
        n_partitions = (
            _max_symmetric_difference(band_max, band_max, threshold)
            + _min_shared_signatures(band_max)
        ) // 2 + 2
        n_differences = _max_symmetric_difference(
            size, min(band_max, max_match_size), threshold
        ) + _min_shared_signatures(size)
        band_signatures.append(
            _select_largest_signatures(
                *_enumerate_signatures(features, band, n_partitions), n_differences
            )
        )
    return np.concatenate(band_signatures)


def count_spare_signatures(size: int, threshold: Fraction) -> int:
    """Return how many signatures a set of this size can drop and still share one with every similar set."""
    return (
        _min_shared_signatures(size * threshold.numerator // threshold.denominator) - 1
    )


def _min_shared_signatures(size: int) -> int:
    """Return how many signatures similar sets of at least this size must share. Fewer indicates a false positive."""
    return 1 + math.isqrt(size) // 3


def _max_symmetric_difference(size: int, other_size: int, threshold: Fraction) -> int:
    """Return the maximum size of the symmetric difference of two sets that meet the threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (size + other_size) * (denominator - numerator) // (denominator + numerator)


def _enumerate_signatures(
    features: np.ndarray, band: int, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature hashes and their feature counts, indexed by partition and combination of parts."""
    n_parts = n_partitions * PARTS
    part_ids = (((features >> 32) * n_parts) >> 32).view(np.int64)
    sums = mix64(np.arange(band << 40, (band << 40) + n_parts))
    np.add.at(sums, part_ids, features)
    sizes = np.bincount(part_ids, minlength=n_parts)
    hashes, sizes = (
        sum(values.reshape(-1, PARTS)[:, parts] for parts in CHOICES.T)
        for values in (sums, sizes)
    )
    return hashes, sizes


def _select_largest_signatures(
    hashes: np.ndarray, sizes: np.ndarray, n_differences: int
) -> np.ndarray:
    """Select the shortest prefix of signatures, largest first, that takes `n_differences` differences to invalidate.

    One difference can invalidate all but one signature of a partition; a second is needed to invalidate the last.
    """
    ranks = np.arange(sizes.size).reshape(sizes.shape) - sizes * sizes.size
    cutoff_ranks = np.concatenate(
        [np.minimum.reduce(list(ranks.T)), np.maximum.reduce(list(ranks.T))]
    )
    return hashes[
        ranks <= np.partition(cutoff_ranks, n_differences - 1)[n_differences - 1]
    ]
