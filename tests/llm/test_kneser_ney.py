"""Tests for the Kneser-Ney language model against a recursive reference implementation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from depmine.llm import hash_arrays
from depmine.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, tokenize


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["begin"] * (order - 1) + tokenize(text) + ["end"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceKneserNey:
    def __init__(self, texts: list, order: int) -> None:
        counts, self.levels = (
            Counter(ngram for text in texts for ngram in ngrams(text, order)),
            {},
        )
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            discounts = (
                0,
                *estimate_discounts(
                    [counts_of_counts[count] for count in (1, 2, 3, 4)]
                ),
            )
            context_totals = defaultdict(lambda: np.zeros(2))
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count, discounts[min(count, 3)]
            self.levels[n] = counts, discounts, context_totals
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.levels[1][0]) + 1)
        counts, discounts, context_totals = self.levels[len(ngram)]
        (total, backoff_mass), lower_prob = context_totals[ngram[:-1]], self.chance(
            ngram[1:]
        )
        return (
            (
                counts[ngram]
                - discounts[min(counts[ngram], 3)]
                + backoff_mass * lower_prob
            )
            / total
            if total
            else lower_prob
        )


def zipf_text(rng: Random, n_words: int) -> str:
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.6))}" for _ in range(n_words)
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([10, 1, 90, 1])
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(hash_arrays, "FILE_ROWS", 2_000)
    rng = Random(order)
    training = [
        *EDGE_CASE_TEXTS * 2,
        zipf_text(rng, 20_000),
        *[zipf_text(rng, 30) for _ in range(40)],
    ]
    texts = [*training, "never seen", *[zipf_text(rng, 30) for _ in range(20)]]
    reference = ReferenceKneserNey(training, order)
    unigram_counts = Counter(ngram for text in training for ngram in ngrams(text, 1))
    model = train_language_model(documents(spark, training), order)
    assert (model.n_tokens, model.n_types) == (
        unigram_counts.total(),
        len(unigram_counts),
    )

    docs = documents(spark, texts).withColumns({"score": lit("old"), "key": lit(1)})
    actual = collect_ordered(
        score_texts(docs, model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "perplexity",
        "key",
    )
    for text, row in zip(texts, actual, strict=True):
        counts = [unigram_counts[token] for token in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / (unigram_counts.total() + len(unigram_counts) + 1))
            for count in counts
        )
        score = sum(
            math.log10(reference.chance(ngram)) for ngram in ngrams(text, order)
        )
        assert row == pytest.approx(
            (
                len(counts),
                sum(map(bool, counts)),
                base_score,
                score,
                10 ** (-score / len(counts)),
                1,
            )
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey([zipf_text(Random(0), 3_000)], 3)
    tokens = [token for [token] in reference.levels[1][0]] + [b"unknown"]
    for context in [("begin", "begin"), (b"w1", b"w2"), (b"unknown", b"w1")]:
        assert sum(
            reference.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_model_trained_on_empty_input_scores_zero(spark):
    model = train_language_model(documents(spark, []))
    assert collect_ordered(
        score_texts(documents(spark, ["a b", None]), model), "n_tokens", "score"
    ) == [(3, 0), (1, 0)]


def test_hash_arrays_are_sorted_and_memory_mapped_without_copying(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "FILE_ROWS", 20_000)
    df = spark.range(50_000).select(
        xxhash64("id").alias("key"), (col("id") + 1).alias("value")
    )
    mapped = hash_arrays.MappedArrays(
        hash_arrays.write_hash_arrays(df, 50_000, str(tmp_path), "table")
    )
    table = df.toArrow()
    keys = np.append(table["key"].to_numpy(), [0, -1, 2**63 - 1]).view(np.uint64)
    bytes_before = pa.total_allocated_bytes()
    assert mapped.find(keys)["value"].tolist() == [*table["value"].to_pylist(), 0, 0, 0]
    assert (
        pa.total_allocated_bytes() - bytes_before < 10_000
        and len(list(tmp_path.iterdir())) == 4
    )
