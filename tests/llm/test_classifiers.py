"""Tests for the quality and toxicity classifiers on held-out texts."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit

from depmine.llm.fitting import collect_labelled_texts
from depmine.llm.quality import drop_low_quality, score_quality, train_quality_model
from depmine.llm.toxicity import score_toxicity, train_toxicity_model
from depmine.sources.tables import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, prose

# The insults, their misspellings and the garbled texts below are synthetic test data.
INSULTS = ["blockhead", "nincompoop", "scoundrel"]
MISSPELT_INSULTS = ["blockheaad", "nincomp00p", "sc0undrels"]


def garbled(random: Random, n_words: int) -> str:
    text = prose(random, n_words)
    return random.choice(
        [
            text.upper().replace(" ", "!! "),
            text.replace(" ", "#$% "),
            f"{text.split()[0]} " * n_words,
        ]
    )


def make_toxic_text(random: Random, n_words: int, insults: list[str]) -> str:
    words = prose(random, n_words).split() + random.choices(
        insults, k=2 + n_words // 40
    )
    return " ".join(random.sample(words, len(words)))


def make_labels_df(spark, labels: list):
    return create_literal_table(
        spark, [*enumerate(labels), (None, 1)], "doc_id long, label int"
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    random = Random(0)
    texts = [
        (prose if i % 4 else garbled)(random, random.randint(5, 150))
        for i in range(240)
    ]
    labels = [int(i % 4 > 0) for i in range(240)] + [None, 7] + [0] * 2
    return train_quality_model(
        documents(spark, texts + EDGE_CASE_TEXTS), make_labels_df(spark, labels)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    random = Random(0)
    sizes = [random.randint(10, 200) for _ in range(300)]
    texts = [make_toxic_text(random, size, INSULTS) for size in sizes[:50]] + [
        prose(random, size) for size in sizes[50:]
    ]
    return train_toxicity_model(
        documents(spark, texts + EDGE_CASE_TEXTS),
        make_labels_df(spark, [1] * 50 + [0] * 253 + [None]),
    )


def test_quality_filter_drops_unseen_garbled_texts(spark, quality_model):
    random = Random(1)
    texts = [
        make_text(random, n_words)
        for make_text in (prose, garbled)
        for n_words in [*range(10, 200, 5), 30_000]
    ]
    docs = documents(spark, texts).withColumn("score", lit("own"))
    actual = collect_ordered(
        drop_low_quality(docs, quality_model, 0.3), "text", "score"
    )
    assert actual == [(text, "own") for text in texts[: len(texts) // 2]]


def test_quality_score_is_byte_weighted_mean_of_line_scores(spark, quality_model):
    lines = [prose(Random(seed), 40).replace("\n", " ") for seed in range(8)]
    lines[5:] = [line.replace(" ", "#$% ") for line in lines[5:]]
    [row] = score_quality(
        documents(spark, ["\n\n".join(lines)]), quality_model
    ).collect()
    sizes = [len(line.encode()) for line in lines]
    assert [score > 0.5 for score in row.line_scores] == [True] * 5 + [False] * 3
    assert row.score == pytest.approx(
        sum(score * size for score, size in zip(row.line_scores, sizes)) / sum(sizes)
    )


def test_toxicity_model_generalises_to_unseen_texts_and_misspellings(
    spark, toxicity_model
):
    random = Random(1)
    sizes = [*range(10, 200, 10), 40_000]
    toxic_texts = [make_toxic_text(random, size, INSULTS) for size in sizes] + [
        make_toxic_text(random, 20, [word]) for word in MISSPELT_INSULTS
    ]
    text_with_toxic_suffix = prose(random, 25_000) + " scoundrel" * 1_500
    docs = documents(
        spark,
        [
            *toxic_texts,
            text_with_toxic_suffix,
            *[prose(random, size) for size in sizes],
        ],
    )
    scores = collect_ordered(score_toxicity(docs, toxicity_model), "score")
    assert [score >= 0.5 for score in scores] == [True] * (len(toxic_texts) + 1) + [
        False
    ] * len(sizes)


def test_edge_case_rows_get_valid_scores(spark, quality_model, toxicity_model):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
    ).withColumn("score", lit("old"))
    quality = collect_ordered(score_quality(docs, quality_model), "score")
    toxicity = collect_ordered(score_toxicity(docs, toxicity_model), "score")
    assert quality[:3] == [0, 0, 0] and max(toxicity) < 0.5
    for scores in (quality, toxicity):
        assert all(0 <= score <= 1 for score in scores) and scores == pytest.approx(
            scores[: len(EDGE_CASE_TEXTS)] * 2
        )


def test_models_trained_without_labels_return_constant_scores(spark):
    docs = documents(spark, ["Some words.", "MORE!!"])
    labels = make_labels_df(spark, [])
    assert collect_ordered(
        score_quality(docs, train_quality_model(docs, labels)), "score"
    ) == [0.5, 0.5]
    [score] = set(
        collect_ordered(
            score_toxicity(docs, train_toxicity_model(docs, labels)), "score"
        )
    )
    assert score < 0.5


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    texts = [f"{i:010}" for i in range(300)]
    docs = documents(spark, texts, [min(i, 200) for i in range(300)])
    labels = make_labels_df(spark, [0, 1] * 101)
    for max_rows, max_bytes, expected in [(40, 10**6, 40), (10**6, 200, 20)]:
        samples = [
            collect_labelled_texts(df, labels, max_rows, max_bytes)
            for df in (docs, docs.repartition(7))
        ]
        assert len(samples[0][0]) == 2 * samples[0][1].sum() == expected and samples[0][
            0
        ].equals(samples[1][0])
