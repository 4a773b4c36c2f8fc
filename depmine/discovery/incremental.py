"""Incremental maintenance of the minimal exact dependencies of an append-only table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from depmine.criteria import Exact
from depmine.discovery.search import (
    DEPENDENCY_SCHEMA,
    collect_dependencies,
    dependencies_to_df,
    find_dependencies,
    search,
)
from depmine.discovery.testers import ConflictTester
from depmine.functions.columns import quoted
from depmine.plans.candidates import DEFAULT_MAX_LHS, Dependency
from depmine.plans.frontier import Frontier
from depmine.session import run_concurrently
from depmine.sources.fingerprints import Fingerprint
from depmine.sources.store import StoredTable
from depmine.sources.tables import create_literal_table


def update_dependencies(
    known_deps: Sequence[Dependency],
    existing_df: DataFrame,
    batch_df: DataFrame,
    max_lhs: int = DEFAULT_MAX_LHS,
) -> list[Dependency]:
    """Return the minimal dependencies after appending `batch_df`, given those of `existing_df`.

    New rows can only invalidate dependencies, so the search starts from the known ones. New conflicts can only occur
    in a known dependency's LHS groups that receive rows from the batch, so all other existing rows can be skipped.
    """
    if not known_deps:
        return []
    tester = ConflictTester(
        existing_df.unionByName(batch_df), existing_df.columns, Exact(), news=batch_df
    )
    return search(tester, Frontier(existing_df.columns, known_deps), max_lhs)


class DependencyStore:
    """Persistent store for an append-only table's minimal exact dependencies and their changes in the latest batch.

    Results are keyed by a fingerprint of the input rows. This prevents stale results when the table or a batch
    changes, and avoids repeating the search when a batch is replayed.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_lhs: int = DEFAULT_MAX_LHS
    ) -> None:
        self._spark = spark
        self._path = path
        self._changes = StoredTable(spark, f"{path}/changes")
        self._max_lhs = max_lhs

    def append(self, existing_df: DataFrame, batch_df: DataFrame) -> None:
        """Update the store for an appended batch, searching `existing_df` first if it has no stored results."""
        batch_df = batch_df.select(*map(quoted, existing_df.columns))
        existing_fp, batch_fp = run_concurrently(
            self._spark, [partial(Fingerprint.of, df) for df in (existing_df, batch_df)]
        )
        before = self._findings(
            existing_fp, lambda: find_dependencies(existing_df, max_lhs=self._max_lhs)
        )
        after = self._findings(
            existing_fp.plus(batch_fp),
            lambda: update_dependencies(before, existing_df, batch_df, self._max_lhs),
        )
        status = dict.fromkeys(before, "lost") | {
            dependency: "kept" if dependency in before else "new"
            for dependency in after
        }
        rows = [(*dependency, status[dependency]) for dependency in sorted(status)]
        self._changes.replace(
            create_literal_table(
                self._spark, rows, f"{DEPENDENCY_SCHEMA}, status string"
            ).coalesce(1)
        )

    def changes(self) -> DataFrame:
        """Return the latest batch's dependency changes (lhs, rhs, status), with status 'kept', 'lost' or 'new'."""
        return self._changes.read()

    def current(self) -> DataFrame:
        """Return the minimal dependencies (lhs, rhs) as of the latest batch."""
        return self.changes().where("status != 'lost'").drop("status")

    def _findings(
        self, fingerprint: Fingerprint, compute: Callable[[], list[Dependency]]
    ) -> list[Dependency]:
        table = StoredTable(
            self._spark, f"{self._path}/findings/{fingerprint.digest(self._max_lhs)}"
        )
        if table.exists():
            return collect_dependencies(table.read())
        dependencies = compute()
        table.replace(dependencies_to_df(self._spark, dependencies).coalesce(1))
        return dependencies
