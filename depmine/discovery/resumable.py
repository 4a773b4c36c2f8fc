"""Checkpointed discovery of multiple dependency kinds that can resume after an interruption."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from depmine.criteria import (
    DEFAULT_SHARE,
    DEFAULT_TOLERANCE,
    KINDS,
    Criterion,
    criterion_for,
)
from depmine.discovery.search import (
    resolve_max_lhs,
    collect_dependencies,
    dependencies_to_df,
    resolve_columns,
)
from depmine.discovery.testers import tester_for
from depmine.functions.columns import quoted
from depmine.plans.candidates import DEFAULT_MAX_LHS, candidates
from depmine.plans.frontier import Frontier
from depmine.session import run_concurrently
from depmine.sources.fingerprints import Fingerprint
from depmine.sources.folders import Folder
from depmine.sources.reports import write_report
from depmine.sources.store import StoredTable
from depmine.sources.tables import Source, read_source, create_literal_table


def discover_resumably(
    spark: SparkSession,
    table: Source,
    folder: str,
    *,
    kinds: Sequence[str] = KINDS,
    share: float = DEFAULT_SHARE,
    delta: float = DEFAULT_TOLERANCE,
    max_lhs: int | None = DEFAULT_MAX_LHS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Find the minimal dependencies of each kind (kind, lhs, rhs), resuming from any existing checkpoints.

    Results for each kind and LHS size are checkpointed to `folder`/findings on completion, so later calls skip that
    work. Checkpoints are keyed by a digest of the table's content and the criterion's parameters, so a different
    search never reuses them. Each call writes a numbered report to `folder`/reports.
    """
    criteria = [criterion_for(kind, share, delta) for kind in dict.fromkeys(kinds)]
    source_df = read_source(spark, table, infer=True)
    df = source_df.select(*map(quoted, resolve_columns(source_df, exclude)))
    fingerprint = Fingerprint.of(df)
    max_lhs = resolve_max_lhs(max_lhs, df.columns)

    tasks = []
    for criterion in criteria:
        findings = StoredTable(
            spark, f"{folder}/findings/{criterion.kind}-{fingerprint.digest(criterion)}"
        )
        tasks.append(
            partial(_search_remaining_levels, df, criterion, max_lhs, findings)
        )
    dependencies_df = reduce(DataFrame.union, run_concurrently(spark, tasks))
    report_path = (
        f"{folder}/reports/{len(Folder(spark, folder).names('reports')) + 1:04d}"
    )
    write_report(
        dependencies_df,
        report_path,
        create_literal_table(
            spark, [[criterion.kind] for criterion in criteria], "kind string"
        ),
    )
    return dependencies_df


def _search_remaining_levels(
    df: DataFrame, criterion: Criterion, max_lhs: int, findings: StoredTable
) -> DataFrame:
    """Search and checkpoint the remaining LHS sizes, then return the results for all sizes up to `max_lhs`."""
    columns = df.columns
    if pending_sizes := [
        size for size in range(1, max_lhs + 1) if not findings.has(f"size-{size}")
    ]:
        known_deps = collect_dependencies(findings.read()) if findings.exists() else []
        tester = tester_for(df, columns, criterion)
        frontier = Frontier(
            columns,
            [
                *known_deps,
                *candidates(
                    columns, pending_sizes[0], tester.targets, min_lhs=pending_sizes[0]
                ),
            ],
        )
        frontier.confirmed.update(known_deps)
        for size in pending_sizes:
            # Batch untested candidates with a larger LHS into the passes required for this size.
            while frontier.untested(size):
                tester.advance([frontier], frontier.untested(max_lhs), max_lhs)
            level_deps = [
                dependency
                for dependency in frontier.narrowest(size)
                if len(dependency.lhs) == size
            ]
            findings.append(
                dependencies_to_df(df.sparkSession, level_deps).coalesce(1),
                f"size-{size}",
            )
    return (
        findings.read()
        .where(F.size("lhs") <= max_lhs)
        .select(lit(criterion.kind).alias("kind"), "lhs", "rhs")
    )
