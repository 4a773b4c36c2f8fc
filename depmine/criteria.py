"""Criteria for the three kinds of dependency: exact, soft and delta.

A criterion is `monotone` if a dependency that holds still holds when columns are added to its left-hand side (LHS).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame

from depmine.functions.gauges import RangeMetric, range_metric_for

DEFAULT_SHARE = 0.8
DEFAULT_TOLERANCE = 0.1

# Ordered from strictest to most lenient.
NULL_POLICIES = ("value", "ignore", "complete")


@dataclass(frozen=True)
class Exact:
    """Exact functional dependency: rows with the same LHS values have the same RHS value.

    `nulls` sets the null policy: 'value' treats null as a regular value, 'ignore' skips rows with a null RHS, and
    'complete' skips rows with a null on either side.
    """

    nulls: str = "value"

    kind: ClassVar[str] = "exact"
    monotone: ClassVar[bool] = True

    def __post_init__(self) -> None:
        if self.nulls not in NULL_POLICIES:
            raise ValueError(
                f"nulls must be one of {NULL_POLICIES}, not {self.nulls!r}"
            )


@dataclass(frozen=True)
class Soft:
    """Soft dependency: in every LHS group, the most frequent RHS value covers at least `share` of the rows.

    If `weighted`, the groups' most frequent values must together cover that share of all rows, so individual groups
    may fall below it. For a share below 1, only the weighted form is monotone.
    """

    share: float = DEFAULT_SHARE
    weighted: bool = False

    kind: ClassVar[str] = "soft"

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1:
            raise ValueError(f"share must be above 0 and at most 1, not {self.share}")

    @property
    def monotone(self) -> bool:
        """True if weighted or the share is 1. Otherwise, splitting a passing group can produce a failing subgroup."""
        return self.weighted or self.share == 1


@dataclass(frozen=True)
class Delta:
    """Delta dependency: each LHS group's RHS range is within a tolerance, ignoring null and non-finite values.

    Numbers are subtracted using their decimal representation, and the tolerance is inclusive. If `strict`, they are
    subtracted in their native type and it is exclusive. For times, it is in minutes and always exclusive.

    Per-column tolerances restrict the RHS to those columns. A string column can be an RHS if `text_kinds`
    maps it to 'number' or 'time'; values that cannot be parsed are ignored.
    """

    tolerance: float | Mapping[str, float] = DEFAULT_TOLERANCE
    strict: bool = False
    text_kinds: Mapping[str, str] = field(default_factory=dict)

    kind: ClassVar[str] = "delta"
    monotone: ClassVar[bool] = True

    def __post_init__(self) -> None:
        limits = (
            self.tolerance.values()
            if isinstance(self.tolerance, Mapping)
            else [self.tolerance]
        )
        if not all(0 <= limit < math.inf for limit in limits):
            raise ValueError(
                f"a tolerance must be finite and not negative: {self.tolerance}"
            )

    def gauges(self, df: DataFrame) -> dict[str, RangeMetric]:
        """Return the RangeMetric for each eligible RHS column, keyed by column name."""
        per_column = isinstance(self.tolerance, Mapping)
        tolerances = (
            self.tolerance if per_column else dict.fromkeys(df.columns, self.tolerance)
        )
        metrics = {}
        for name, tolerance in tolerances.items():
            if metric := range_metric_for(
                df.schema[name],
                tolerance,
                self.strict,
                self.text_kinds.get(name, "text"),
            ):
                metrics[name] = metric
            elif per_column:
                raise ValueError(
                    f"only numbers and times can have a tolerance, not {name!r}"
                )
        return metrics


Criterion = Exact | Soft | Delta

KINDS = (Exact.kind, Soft.kind, Delta.kind)


def criterion_for(
    kind: str, share: float = DEFAULT_SHARE, tolerance: float = DEFAULT_TOLERANCE
) -> Criterion:
    """Create the criterion for `kind` with the given share or tolerance and defaults for all other options."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    return {Exact.kind: Exact(), Soft.kind: Soft(share), Delta.kind: Delta(tolerance)}[
        kind
    ]
