"""Check user-defined rules (rule_id, table_name, kind, lhs, rhs, threshold) against their tables.

Rules are validated as a DataFrame, so there can be any number of them. Queries are built per batch of distinct rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nanvl,
    size,
    when,
)

from depmine.criteria import DEFAULT_SHARE, DEFAULT_TOLERANCE, KINDS, Delta, Exact, Soft
from depmine.functions.columns import nested_literal, literal_at
from depmine.functions.gauges import RangeMetric, range_metric_for
from depmine.functions.names import is_subset, name_set
from depmine.kernels import checks
from depmine.kernels.buckets import TAG
from depmine.kernels.scales import Comparison
from depmine.operators.grouping_sets import group_by_candidates, group_by_sets
from depmine.operators.partitions import is_small
from depmine.operators.passes import CheckPass
from depmine.operators.prepared import PreparedTable
from depmine.plans.candidates import Dependency, referenced_columns
from depmine.session import run_concurrently
from depmine.sources.tables import create_literal_table
from depmine.sources.workspace import materialise

RULES_PER_BATCH = 500

NAMES_BY_TABLE = "map<string, array<string>>"
RULE_SCHEMA = (
    "table_name string, kind string, lhs array<string>, rhs string, threshold double"
)
RULE = [field.split()[0] for field in RULE_SCHEMA.split(", ")]


class Rule(NamedTuple):
    """A rule that is valid for its table. The threshold is a tolerance (delta), a minimum share (soft) or 1 (exact)."""

    table: str
    kind: str
    dependency: Dependency
    threshold: float


# Takes a table and a batch of its rules (all delta or all non-delta) and returns zero or more results per rule.
RuleEvaluator = Callable[[DataFrame, Sequence[Rule]], list[tuple[Rule, tuple]]]


def validate_rules(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Normalise each rule and add `is_valid`, which requires a known kind and suitable columns of a known table."""
    columns = {name: df.columns for name, df in tables.items()}
    measurable = {name: list(Delta().gauges(df)) for name, df in tables.items()}
    kind = col("kind")
    threshold = col("threshold")
    table_cols, delta_cols = (
        nested_literal(names, NAMES_BY_TABLE)[col("table_name")]
        for names in (columns, measurable)
    )
    is_valid_rhs = array_contains(
        when(kind == Delta.kind, delta_cols).otherwise(table_cols), col("rhs")
    )
    is_valid = (
        kind.isin(*KINDS)
        & (size("lhs") > 0)
        & is_subset("lhs", table_cols)
        & is_valid_rhs
    )

    # Treat NaN as greater than any number, matching SQL ordering.
    default = when(kind == Soft.kind, DEFAULT_SHARE).otherwise(DEFAULT_TOLERANCE)
    resolved_threshold = coalesce(nanvl(threshold, lit(math.inf)), default)
    normalised = {
        "lhs": name_set("lhs"),
        "threshold": when(kind == Exact.kind, 1.0).otherwise(resolved_threshold),
    }
    return rules_df.select("rule_id", *RULE).withColumns(
        normalised | {"is_valid": is_valid.eqNullSafe(True)}
    )


def iter_distinct_rules(validated_df: DataFrame) -> Iterator[Rule]:
    """Yield the distinct valid rules, fetched one partition at a time and sorted to keep equal LHSs adjacent."""
    for row in (
        validated_df.where("is_valid")
        .select(RULE)
        .distinct()
        .orderBy("table_name", "lhs")
        .toLocalIterator()
    ):
        yield Rule(
            row.table_name, row.kind, Dependency.of(row.lhs, row.rhs), row.threshold
        )


def evaluate_rules(
    validated_df: DataFrame,
    tables: Mapping[str, DataFrame],
    evaluator: RuleEvaluator,
    ddl: str,
) -> DataFrame:
    """Evaluate all distinct valid rules in batches, returning the RULE columns followed by those in `ddl`."""
    spark = validated_df.sparkSession
    schema = f"{RULE_SCHEMA}, {ddl}"
    batch_dfs = [create_literal_table(spark, [], schema)]
    for batch in batched(iter_distinct_rules(validated_df), RULES_PER_BATCH):
        rule_groups: dict[tuple[str, bool], list[Rule]] = {}
        for rule in batch:
            rule_groups.setdefault((rule.table, rule.kind == Delta.kind), []).append(
                rule
            )
        results = run_concurrently(
            spark,
            [
                partial(evaluator, tables[table], rules)
                for (table, _), rules in rule_groups.items()
            ],
        )
        rows = [
            (*rule[:2], *rule.dependency, rule.threshold, *result)
            for group in results
            for rule, result in group
        ]
        batch_dfs.append(
            materialise(create_literal_table(spark, rows, schema).coalesce(1))
        )
    return reduce(DataFrame.union, batch_dfs)


def check_rules(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check each rule against its table and return (rule_id, status, n_groups, n_violating).

    The status is 'holds', 'fails' or 'invalid' (with null counts). Within a batch, a table's exact and soft rules
    share one pass, and its delta rules share another.
    """
    validated_df = validate_rules(rules_df, tables)
    counts_df = evaluate_rules(
        validated_df, tables, count_violations, "n_groups bigint, n_violating bigint"
    )
    status = "CASE WHEN NOT is_valid THEN 'invalid' WHEN n_violating > 0 THEN 'fails' ELSE 'holds' END AS status"
    return validated_df.join(counts_df, RULE, "left").selectExpr(
        "rule_id", status, "n_groups", "n_violating"
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule]
) -> list[tuple[Rule, tuple[int, int]]]:
    """Count the total and violating LHS groups for each rule. Implements RuleEvaluator."""
    is_delta = rules[0].kind == Delta.kind
    metrics = [
        range_metric_for(df.schema[rule.dependency.rhs], rule.threshold)
        for rule in rules
        if is_delta
    ]
    dependencies = [rule.dependency for rule in rules]
    table = PreparedTable(
        df,
        referenced_columns(dependencies),
        gauges={metric.name: metric for metric in metrics},
    )
    rule_indices: dict[Dependency, list[int]] = {}
    for idx, dependency in enumerate(dependencies):
        rule_indices.setdefault(table.plain(dependency), []).append(idx)

    check_pass = CheckPass(table, dependencies, direct=is_small(df))
    by_candidate = [
        rule_indices[table.plain(candidate)] for candidate in check_pass.candidates
    ]
    if is_delta:
        limits = [
            {i: Comparison(True, metrics[i].limit, metrics[i].strict) for i in indices}
            for indices in by_candidate
        ]
        kernel, flag_violations = partial(checks.wide_groups, limits=limits), partial(
            _flag_range_violations, gauges=metrics
        )
    else:
        min_shares = [
            {i: rules[i].threshold for i in indices} for indices in by_candidate
        ]
        kernel, flag_violations = partial(
            checks.weak_groups, needs=min_shares
        ), partial(_flag_share_violations, rules=rules)

    def aggregate_groups(
        rows: DataFrame, candidates: Sequence[Dependency]
    ) -> DataFrame:
        groups = flag_violations(
            rows, {candidate: rule_indices[candidate] for candidate in candidates}
        )
        return groups.selectExpr(
            "0 AS candidate",
            "rule",
            "1L AS n_groups",
            "if(violates, 1L, 0L) AS n_violating",
        )

    partial_counts = check_pass.run(
        kernel,
        aggregate_groups,
        "rule int, n_groups bigint, n_violating bigint",
        nested=False,
    )
    totals = partial_counts.groupBy("rule").agg(F.sum("n_groups"), F.sum("n_violating"))
    counts = {
        idx: (n_groups, n_violating) for idx, n_groups, n_violating in totals.collect()
    }
    return [(rule, counts.get(idx, (0, 0))) for idx, rule in enumerate(rules)]


def _flag_share_violations(
    rows: DataFrame, numbers: Mapping[Dependency, Sequence[int]], rules: Sequence[Rule]
) -> DataFrame:
    """For each rule index in `numbers`, flag groups whose top RHS share is below the threshold (rule, violates)."""
    groups = group_by_candidates(rows, list(numbers), {"n": F.sum(TAG)})
    shares = groups.agg(expr("max(n) / sum(n) AS share"))
    by_rule = shares.withColumn(
        "rule", explode(literal_at(numbers.values(), "array<int>", "candidate"))
    )
    min_share = literal_at(
        [min(max(rule.threshold, 0), 2) for rule in rules], "double", "rule"
    )
    return by_rule.select("rule", (col("share") < min_share).alias("violates"))


def _flag_range_violations(
    rows: DataFrame,
    numbers: Mapping[Dependency, Sequence[int]],
    gauges: Sequence[RangeMetric],
) -> DataFrame:
    """For each rule index in `numbers`, flag groups whose RHS range is out of tolerance (rule, violates)."""
    dependency_by_rule = {
        idx: dependency for dependency, indices in numbers.items() for idx in indices
    }
    lhs_sets = sorted({lhs for lhs, _ in numbers})
    min_max_exprs = []
    for rhs, metric in {
        rhs: gauges[idx] for idx, (_, rhs) in dependency_by_rule.items()
    }.items():
        value = metric.usable(col(rhs))
        min_max_exprs += [
            F.min(value).alias(f"low_{rhs}"),
            F.max(value).alias(f"high_{rhs}"),
        ]
    groups = group_by_sets(rows, lhs_sets).agg(*min_max_exprs)

    by_lhs = [
        [idx for idx, (lhs, _) in dependency_by_rule.items() if lhs == lhs_set]
        for lhs_set in lhs_sets
    ]
    violates = when(lit(False), False)
    for idx, (_, rhs) in dependency_by_rule.items():
        exceeds_tolerance = gauges[idx].violates(col(f"low_{rhs}"), col(f"high_{rhs}"))
        violates = violates.when(col("rule") == idx, exceeds_tolerance)
    return groups.withColumn(
        "rule", explode(literal_at(by_lhs, "array<int>", "side"))
    ).withColumn("violates", violates)
