"""Estimate each cell's error probability from its dependency violations, without labels.

Each dependency is a noisy signal: sensors get relocated and the weather changes. However, an erroneous cell tends to
violate all dependencies on its column at once, while a clean cell violates them independently and by chance. A two-class
naive Bayes model fitted by expectation-maximisation (Dawid and Skene, 1979) uses this to learn each signal's reliability.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    collect_set,
    exp,
    lit,
    posexplode,
    when,
)

from depmine.functions.columns import quoted
from depmine.learning.clues import ErrorSignal, find_signal_violations
from depmine.session import run_concurrently
from depmine.sources.workspace import materialise

# Priors that initialise the fit and dominate when data is sparse: the fraction of erroneous cells, and the violation
# rates of erroneous and clean cells. They carry the weight of PRIOR_PSEUDOCOUNT cells.
PRIOR_ERROR_RATE = 0.01
PRIOR_VIOLATION_RATES = (0.8, 0.01)
PRIOR_PSEUDOCOUNT = 20
ITERATIONS = 200


def score_cells(
    df: DataFrame, row_id: str, signals: Sequence[ErrorSignal]
) -> DataFrame:
    """Return each row's error probability for every RHS column of the signals (<row_id>, <column>_error, ...).

    A cell's pattern is the set of signals on its column that it violates. Spark counts the cells per observed pattern,
    and the model is fitted on that small aggregate alone.
    """
    signal_ids_by_column: dict[str, list[int]] = {}
    for signal_id, signal in enumerate(signals):
        signal_ids_by_column.setdefault(signal.dependency.rhs, []).append(signal_id)
    violated_signals = collect_set("clue").alias("broken")
    violations_df = materialise(
        find_signal_violations(df, row_id, signals)
        .groupBy(quoted(row_id))
        .agg(violated_signals)
    )
    patterns = array(
        *[
            array_intersect(lit(signal_ids), "broken")
            for signal_ids in signal_ids_by_column.values()
        ]
    )
    pattern_counts_df = (
        violations_df.select(posexplode(patterns))
        .where("size(col) > 0")
        .groupBy("pos", "col")
        .count()
    )
    n_rows, pattern_counts = run_concurrently(
        df.sparkSession, [df.count, pattern_counts_df.collect]
    )

    scores = []
    for position, (name, signal_ids) in enumerate(signal_ids_by_column.items()):
        counts = {
            tuple(pattern): count
            for column_index, pattern, count in sorted(pattern_counts)
            if column_index == position
        }
        counts[()] = n_rows - sum(counts.values())
        violations = np.array([np.isin(signal_ids, pattern) for pattern in counts])
        intercept, weights = fit_error_model(
            violations, np.array(list(counts.values()))
        )
        log_odds_terms = [
            when(array_contains("broken", i), weight).otherwise(0.0)
            for i, weight in zip(signal_ids, weights)
        ]
        scores.append(
            (1 / (1 + exp(-sum(log_odds_terms, lit(intercept))))).alias(f"{name}_error")
        )
    return (
        df.select(quoted(row_id))
        .join(violations_df.hint("merge"), row_id, "left")
        .select(quoted(row_id), *scores)
    )


def fit_error_model(
    violations: np.ndarray, counts: np.ndarray
) -> tuple[float, list[float]]:
    """Fit the log odds of a cell error from violation patterns and their cell counts.

    Returns the intercept (the log odds of a cell with no violations) and the weight that each violated signal adds.
    """
    prior_class_probs = np.array([PRIOR_ERROR_RATE, 1 - PRIOR_ERROR_RATE])
    prior_rates = np.array(PRIOR_VIOLATION_RATES)[:, None]
    class_probs = prior_class_probs
    rates = np.tile(prior_rates, violations.shape[1])
    for _ in range(ITERATIONS):
        intercepts = np.log(class_probs) + np.log1p(-rates).sum(axis=1)
        weights = np.log(rates) - np.log1p(-rates)
        log_joint = intercepts[:, None] + weights @ violations.T
        expected_counts = np.exp(log_joint - np.logaddexp(*log_joint)) * counts
        class_probs = (
            expected_counts.sum(axis=1) + PRIOR_PSEUDOCOUNT * prior_class_probs
        ) / (counts.sum() + PRIOR_PSEUDOCOUNT)
        rates = (expected_counts @ violations + PRIOR_PSEUDOCOUNT * prior_rates) / (
            expected_counts.sum(axis=1, keepdims=True) + PRIOR_PSEUDOCOUNT
        )
        # A violation must never lower a cell's error probability.
        rates[0] = rates.max(axis=0)
    return float(intercepts[0] - intercepts[1]), (weights[0] - weights[1]).tolist()
