"""Learn to rank meaningful dependencies above spurious ones from the `accepted` labels of the dependency log."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from depmine.catalog.entries import is_valid_entry
from depmine.session import run_concurrently
from depmine.sources.tables import create_literal_table, write_table

# Groups per row: near 1 the LHS is almost a unique key, so almost any dependency on it holds by chance.
GROUP_RATIO = "coalesce(try_divide(n_groups, n_rows), 1)"

FEATURES = {
    "group_ratio": f"ln(greatest({GROUP_RATIO}, 1e-12))",
    "ratio_unknown": "try_divide(n_groups, n_rows) IS NULL",
    "table_size": "ln(greatest(n_rows, 1))",
    "left_size": "array_size(array_distinct(lhs))",
    "is_soft": "kind = 'soft'",
    "is_delta": "kind = 'delta'",
    "names_share_a_word": "arrays_overlap(split(lower(array_join(lhs, '_')), '_'), split(lower(rhs), '_'))",
}

REGULARISATION = 0.01

# Sums of doubles depend on the order in which tasks finish. Rounding keeps that noise out of the scores.
SCORE_DECIMALS = 6


def rank_entries(log_df: DataFrame, is_held_out: Column, output_dir: str) -> DataFrame:
    """Add held_out and a score between 0 and 1, training on the labelled entries that are not held out.

    Saves the model to `output_dir`/model, and its holdout AUC with that of the group ratio baseline to
    `output_dir`/quality. If the training set lacks either label, no model is fitted and the baseline score is used.
    """
    entries_df = log_df.withColumn("held_out", is_held_out)
    labelled_df = entries_df.where("accepted IS NOT NULL").withColumn(
        "label", col("accepted").cast("double")
    )
    label_counts = {
        (held_out, accepted): n
        for held_out, accepted, n in labelled_df.groupBy("held_out", "accepted")
        .count()
        .collect()
    }
    can_train, can_test = (
        {(held_out, True), (held_out, False)} <= label_counts.keys()
        for held_out in (False, True)
    )

    model = train(labelled_df.where("NOT held_out")) if can_train else None
    eval_jobs = [
        partial(_area_under_roc, score(labelled_df.where("held_out"), scorer), can_test)
        for scorer in (model, None)
    ]
    save_jobs = [partial(model.save, f"{output_dir}/model")] if model else []
    aucs = run_concurrently(log_df.sparkSession, eval_jobs + save_jobs)[:2]
    metrics = [
        (label_counts.get((True, True), 0), label_counts.get((True, False), 0), *aucs)
    ]
    schema = (
        "n_accepted bigint, n_rejected bigint, model_auc double, baseline_auc double"
    )
    write_table(
        create_literal_table(log_df.sparkSession, metrics, schema),
        f"{output_dir}/quality",
    )
    return score(entries_df, model)


def train(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of `label` on the FEATURES."""
    return LogisticRegression(regParam=REGULARISATION).fit(_with_features(labelled_df))


def score(entries_df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add `score`: each entry's probability of acceptance, or 1 minus its group ratio if there is no model."""
    if model is None:
        return entries_df.withColumn(
            "score", expr(f"1 - least(greatest({GROUP_RATIO}, 0), 1)")
        )
    probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    return model.transform(_with_features(entries_df)).select(
        *entries_df.columns, probability.alias("score")
    )


def _with_features(entries_df: DataFrame) -> DataFrame:
    feature_columns = [expr(f"coalesce(double({sql}), 0)") for sql in FEATURES.values()]
    return entries_df.withColumn(
        "features",
        array_to_vector(array(*feature_columns, is_valid_entry().cast("double"))),
    )


def _area_under_roc(scored: DataFrame, has_both_labels: bool) -> float | None:
    return (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
        if has_both_labels
        else None
    )
