"""Find additional LHS columns that would make a failing rule hold."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from depmine.checking.rules import (
    RULE,
    Rule,
    count_violations,
    evaluate_rules,
    validate_rules,
)
from depmine.criteria import Criterion, Delta, Exact, Soft
from depmine.discovery.testers import ShareTester, tester_for
from depmine.functions.gauges import range_metric_for
from depmine.plans.candidates import DEFAULT_MAX_LHS, referenced_columns
from depmine.plans.frontier import Frontier
from depmine.session import run_concurrently


def refine_rules(
    rules_df: DataFrame,
    tables: Mapping[str, DataFrame],
    most_added: int = DEFAULT_MAX_LHS,
) -> DataFrame:
    """Return every minimal set of extra LHS columns that makes a valid but failing rule hold (rule_id, added).

    A table's first column is assumed to be its index and is never added. A rule with no such set gets one empty set.
    """
    validated_df = validate_rules(rules_df, tables)
    refinements_df = evaluate_rules(
        validated_df,
        tables,
        partial(_refine_table_rules, most_added=most_added),
        "added array<string>",
    )
    return validated_df.join(refinements_df, RULE).select("rule_id", "added")


def _refine_table_rules(
    df: DataFrame, rules: Sequence[Rule], most_added: int
) -> list[tuple[Rule, tuple]]:
    failing = [
        rule for rule, (_, n_violating) in count_violations(df, rules) if n_violating
    ]
    unrefinable, batches = [], []
    for rule in failing:
        if not _is_refinable(df, rule):
            unrefinable.append((rule, ([],)))
        elif batch := next(
            (
                batch
                for batch in batches
                if all(_can_share_pass(rule, other) for other in batch)
            ),
            None,
        ):
            batch.append(rule)
        else:
            batches.append([rule])
    results = run_concurrently(
        df.sparkSession,
        [partial(_search_lhs_extensions, df, batch, most_added) for batch in batches],
    )
    return unrefinable + [
        result for batch_results in results for result in batch_results
    ]


def _can_share_pass(rule: Rule, other: Rule) -> bool:
    """Return whether both rules fit in one pass, which supports any number of shares but one tolerance per RHS."""
    if rule.kind == Delta.kind:
        return (
            rule.dependency.rhs != other.dependency.rhs
            or rule.threshold == other.threshold
        )
    return (rule.threshold == 1) == (other.threshold == 1)


def _is_refinable(df: DataFrame, rule: Rule) -> bool:
    """Return whether a single-row group satisfies the rule. If not, splitting groups further cannot help."""
    if rule.kind != Delta.kind:
        return rule.threshold <= 1
    is_strict = range_metric_for(df.schema[rule.dependency.rhs], rule.threshold).strict
    return 0 < rule.threshold < math.inf or (rule.threshold == 0 and not is_strict)


def _criterion(rules: Sequence[Rule]) -> Criterion:
    if rules[0].kind == Delta.kind:
        return Delta({rule.dependency.rhs: rule.threshold for rule in rules})
    return Exact() if rules[0].threshold == 1 else Soft(rules[0].threshold)


def _search_lhs_extensions(
    df: DataFrame, rules: Sequence[Rule], most_added: int
) -> list[tuple[Rule, tuple]]:
    """Find the minimal LHS extensions for a batch of rules that can share every pass."""
    seeds = [rule.dependency for rule in rules]
    criterion = _criterion(rules)
    tester = tester_for(
        df, sorted({*df.columns[1:], *referenced_columns(seeds)}), criterion
    )
    searches = [
        (Frontier([*df.columns[1:], *seed.lhs], [seed]), len(seed.lhs) + most_added)
        for seed in seeds
    ]
    frontiers = [frontier for frontier, _ in searches]
    max_lhs = max(size for _, size in searches)
    while pending := {
        candidate
        for frontier, size in searches
        for candidate in frontier.untested(size)
    }:
        if isinstance(tester, ShareTester):
            tester.examine(sorted(pending), max_lhs)
            for rule, frontier in zip(rules, frontiers):
                tester.judge(frontier, rule.threshold)
        else:
            tester.advance(frontiers, sorted(pending), max_lhs)

    results = []
    for rule, (frontier, size) in zip(rules, searches):
        additions = [
            sorted(set(refined.lhs) - set(rule.dependency.lhs))
            for refined in frontier.narrowest(size)
        ]
        results += [(rule, (added,)) for added in additions or [[]]]
    return results
