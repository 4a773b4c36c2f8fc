"""Group a bucket's rows by many left-hand sides (LHS). Buckets are size-bounded and contain only complete groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# The TAG column holds each row's multiplicity, id or timestamp. SCOPE distinguishes tables that are checked together.
TAG = "tag"
SCOPE = "scope"


class Check(NamedTuple):
    """A numbered candidate dependency and the child candidates that extend its LHS by one column."""

    number: int
    rhs: str
    wider: dict[str, Check]


# Checks keyed by LHS.
Checks = Mapping[tuple[str, ...], Sequence[Check]]


class Groups(NamedTuple):
    """A subset of a bucket's rows in `n` groups, stored as parallel arrays of row indices and group ids."""

    rows: np.ndarray
    ids: np.ndarray
    n: int

    def split(self, codes: np.ndarray) -> Groups:
        """Refine the groups by one additional column."""
        ids, uniques = pd.factorize(self.ids * len(codes) + codes[self.rows])
        return Groups(self.rows, ids, len(uniques))

    def only(self, mask: np.ndarray) -> Groups:
        """Filter to the groups where `mask` is true."""
        if mask.all():
            return self
        indices = np.flatnonzero(mask[self.ids])
        return Groups(
            self.rows[indices],
            (np.cumsum(mask) - 1)[self.ids[indices]],
            np.count_nonzero(mask),
        )

    def shared(self) -> Groups:
        """Drop singleton groups, which cannot violate a dependency."""
        return self.only(np.bincount(self.ids) > 1)

    def one_of(self, values: np.ndarray) -> np.ndarray:
        """Return the value of an arbitrary row in each group."""
        result = np.empty(self.n, values.dtype)
        result[self.ids] = values
        return result

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate the values of each group by sum, minimum or maximum."""
        result = (
            np.zeros(self.n, values.dtype) if ufunc is np.add else self.one_of(values)
        )
        ufunc.at(result, self.ids, values)
        return result


class Bucket:
    """Rows whose columns are lazily dictionary-encoded so that grouping works the same for all types.

    Nulls compare equal unless `lone_nulls` is set, in which case each row with a null forms a singleton group.
    """

    def __init__(self, table: pa.Table, lone_nulls: bool = False) -> None:
        self.table = table
        self.tags = table[TAG].cast(pa.int64()).to_numpy()
        self._lone_nulls = lone_nulls
        self._codes: dict[str, np.ndarray] = {}

    def codes(self, name: str) -> np.ndarray:
        """Return each row's dictionary code for a column. Codes are always less than the row count."""
        if name not in self._codes:
            encoded = self.table[name].combine_chunks().dictionary_encode()
            codes = encoded.indices.fill_null(len(encoded.dictionary)).to_numpy(
                zero_copy_only=False, writable=True
            )
            if self._lone_nulls and name != SCOPE:
                codes[codes == len(encoded.dictionary)] += np.arange(encoded.null_count)
            self._codes[name] = codes
        return self._codes[name]

    def n_groups(self, non_singletons: Groups) -> int:
        """Count all groups of an LHS, including singletons."""
        return non_singletons.n + len(self.tags) - len(non_singletons.rows)

    def is_mixed(self, groups: Groups, name: str) -> np.ndarray:
        """Return a mask of the groups with more than one distinct value in a column."""
        values = self.codes(name)[groups.rows]
        mask = np.zeros(groups.n, bool)
        mask[groups.ids[values != groups.one_of(values)[groups.ids]]] = True
        return mask

    def by_scope(self, groups: Groups) -> Groups:
        """Take one representative row per group and group those rows by scope."""
        representatives = Groups(
            groups.one_of(groups.rows), np.zeros(groups.n, np.int64), 1
        )
        return (
            representatives.split(self.codes(SCOPE))
            if SCOPE in self.table.column_names
            else representatives
        )

    def shared_groups(
        self, lhs_sets: Iterable[tuple[str, ...]]
    ) -> Iterator[tuple[tuple[str, ...], Groups]]:
        """Yield each LHS with its non-singleton groups, reusing the groupings of common prefixes."""
        stack = [
            (
                (),
                Groups(
                    np.arange(len(self.tags)), np.zeros(len(self.tags), np.int64), 1
                ),
            )
        ]
        for lhs in sorted(lhs_sets):
            stack = [
                (prefix, groups)
                for prefix, groups in stack
                if prefix == lhs[: len(prefix)]
            ]
            while len(stack) <= len(lhs):
                prefix = lhs[: len(stack)]
                stack.append(
                    (prefix, stack[-1][1].split(self.codes(prefix[-1])).shared())
                )
            yield stack[-1]

    def faulty_groups(
        self, checks: Checks, is_violating: Callable[[Groups, str], np.ndarray]
    ) -> Iterator[tuple[Check, Groups]]:
        """Yield each failed check with its violating groups. Child checks scan only their parent's violating groups."""

        def traverse(check: Check, groups: Groups) -> Iterator[tuple[Check, Groups]]:
            if (
                groups.n
                and (violating := groups.only(is_violating(groups, check.rhs))).n
            ):
                yield check, violating
                for name, child in check.wider.items():
                    yield from traverse(
                        child, violating.split(self.codes(name)).shared()
                    )

        for lhs, groups in self.shared_groups(checks):
            for check in checks[lhs]:
                yield from traverse(check, groups)
