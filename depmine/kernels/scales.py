"""Exact conflict detection for the values of an RHS column."""

from __future__ import annotations

from decimal import Context, Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depmine.functions.numbers import DOUBLE_EPSILON
from depmine.kernels.buckets import Groups

IGNORED_RANK = -1

# Enough digits for the exact difference of any two doubles.
DECIMAL_PRECISION = 700


class Comparison(NamedTuple):
    """Conflict rule: values conflict if they differ and their distance exceeds any `limit` (or equals it if `strict`)."""

    ignore_nulls: bool
    limit: Decimal | None = None
    strict: bool = False

    def admits_equals(self) -> bool:
        """Return whether a distance of 0 is within the limit."""
        return self.limit is None or (
            self.limit > 0 if self.strict else self.limit >= 0
        )


class RankEncoding:
    """An RHS column encoded as `ranks`: one per distinct value, ordered if there is a limit, IGNORED_RANK if ignored."""

    def __init__(self, values: pa.ChunkedArray, comparison: Comparison) -> None:
        self._comparison = comparison
        if comparison.limit is not None and pa.types.is_floating(values.type):
            values = pc.if_else(pc.is_finite(values), values, None)
        elif pa.types.is_timestamp(values.type):
            values = values.cast(pa.int64())
        encoded = values.combine_chunks().dictionary_encode(
            "mask" if comparison.ignore_nulls else "encode"
        )
        ranks = encoded.indices
        if comparison.limit is not None:
            order = pc.sort_indices(encoded.dictionary)
            ranks = pc.sort_indices(order).cast(pa.int32()).take(ranks)
            self._values = encoded.dictionary.take(order)
            self._doubles = self._values.cast(pa.float64(), safe=False).to_numpy()
        self.ranks = ranks.fill_null(IGNORED_RANK).to_numpy()

    def extremes(self, groups: Groups) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum rank per group, excluding ignored values."""
        ranks = self.ranks[groups.rows]
        min_ranks = groups.reduce(
            np.minimum, np.where(ranks == IGNORED_RANK, len(self.ranks), ranks)
        )
        return min_ranks, groups.reduce(np.maximum, ranks)

    def conflict(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a mask of the rank pairs whose values conflict."""
        is_conflict = (low != IGNORED_RANK) & (low < high)
        if self._comparison.limit is not None:
            differing = np.flatnonzero(is_conflict)
            is_conflict[differing] = self.too_far(
                low[differing], high[differing], self._comparison
            )
        return is_conflict

    def too_far(
        self, low: np.ndarray, high: np.ndarray, comparison: Comparison
    ) -> np.ndarray:
        """Flag the rank pairs that exceed the limit, comparing as doubles and rechecking borderline cases as decimals."""
        _, limit, strict = comparison
        distances, error_bounds = self._rough_gaps(low, high)
        exceeds_limit = distances >= float(limit)
        if not (strict and pa.types.is_floating(self._values.type)):
            borderline = np.flatnonzero(
                np.abs(distances - float(limit)) <= error_bounds
            )
            exceeds_limit[borderline] = [
                distance >= limit if strict else distance > limit
                for distance in self._gaps(low[borderline], high[borderline])
            ]
        return exceeds_limit

    def widest(self, low: np.ndarray, high: np.ndarray) -> float:
        """Return the maximum decimal distance over the rank pairs, or 0 if there are none."""
        distances, error_bounds = self._rough_gaps(low, high)
        near_max = np.flatnonzero(
            distances + error_bounds >= (distances - error_bounds).max(initial=0)
        )
        return float(max(self._gaps(low[near_max], high[near_max]), default=0))

    def _rough_gaps(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start = self._doubles[low]
        end = self._doubles[high]
        with np.errstate(over="ignore"):
            return (
                end - start,
                np.abs(start) * DOUBLE_EPSILON + np.abs(end) * DOUBLE_EPSILON,
            )

    def _gaps(self, low: np.ndarray, high: np.ndarray) -> list[Decimal]:
        if not len(low):
            return []
        starts, ends = (
            [Decimal(str(value)) for value in self._values.take(ranks).to_pylist()]
            for ranks in (low, high)
        )
        return list(map(Context(DECIMAL_PRECISION).subtract, ends, starts))
