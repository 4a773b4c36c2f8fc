"""Tests for substring deduplication against a brute-force reference, and for the underlying suffix sort."""

from __future__ import annotations

from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from depmine.llm import suffix_dedup
from depmine.llm.suffix_dedup import remove_duplicate_substrings
from depmine.llm.suffix_sort import multikey_quicksort
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_ordered,
    prose,
)


def brute_force_suffix_dedup(texts: list, ids: list, length: int) -> list[tuple]:
    """Return the original byte size, number of removed spans and retained bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    min_id_by_window = {}
    for doc_id, data in zip(ids, encoded_texts):
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            window = data[start : start + length]
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    results = []
    for doc_id, data in zip(ids, encoded_texts):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        n_runs = sum(removed for removed, _ in groupby(removed_mask.tolist()))
        results.append(
            (len(data), n_runs, np.frombuffer(data, np.uint8)[~removed_mask].tobytes())
        )
    return results


def outcome(deduplicated_df) -> list[tuple]:
    return collect_ordered(
        deduplicated_df.withColumn("n_runs", size("removed")),
        "n_bytes",
        "n_runs",
        "kept",
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\x00" * 5, b"\x00\x00\x00\x00\x01", b"\xff" * 5]),
            min_size=4,
            max_size=4,
        )
    )
)
def test_multikey_quicksort_matches_builtin_sort(fragment_lists):
    strings = [b"".join(fragments) for fragments in fragment_lists]
    order = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 20)
    )
    assert sorted(order) == list(range(len(strings))) and [
        strings[row] for row in order
    ] == sorted(strings)


@pytest.mark.parametrize("as_if_large", [False, True])
def test_deduplication_matches_brute_force(spark, monkeypatch, as_if_large):
    if as_if_large:
        limits = {
            "BUCKET_SUFFIXES": 600,
            "SAMPLE_STRIDE": 1_000,
            "SPLITTERS_PER_PASS": 12,
        }
        limits |= {"SCAN_BYTES": 700, "HELD_SUFFIXES": 2_000}
        for name, value in limits.items():
            monkeypatch.setattr(suffix_dedup, name, value)
    rng = Random(0)
    long_text = prose(rng, 12_000)
    passage = prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(rng, long_text, 300),
        "ab " * 400,
        "b a" * 30,
        "a" * 49,
        "a" * 50,
    ]
    texts += [f"{prose(rng, 9)} {passage} {prose(rng, 5)}" for _ in range(80)]
    texts += [
        f"<{long_text[start : start + rng.randint(40, 55)]}>"
        for start in range(0, 6_000, 100)
    ]
    rng.shuffle(texts)
    assert outcome(
        remove_duplicate_substrings(documents(spark, texts))
    ) == brute_force_suffix_dedup(texts, range(len(texts)), 50)


@pytest.mark.parametrize(("length", "leading"), [(12, 3), (9, 16)])
def test_custom_lengths_with_null_negative_and_duplicate_ids(
    spark, monkeypatch, length, leading
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_SUFFIXES", 100)
    monkeypatch.setattr(suffix_dedup, "SAMPLE_STRIDE", 200)
    rng = Random(length)
    texts = ["".join(rng.choices("a\x00", k=rng.randrange(90))) for _ in range(50)] * 2
    ids = [rng.choice([None, -(2**63), 2**63 - 1, *range(-5, 15)]) for _ in texts]
    actual = remove_duplicate_substrings(documents(spark, texts, ids), length, leading)
    assert outcome(actual) == brute_force_suffix_dedup(texts, ids, length)


def test_duplicates_and_long_character_run_do_not_overflow_buckets(spark, monkeypatch):
    search_bucket = suffix_dedup._search_bucket
    rng = Random(0)

    def search_with_size_limit(suffixes, shape):
        if len(suffixes.position) > 10_000:
            raise MemoryError
        return search_bucket(suffixes, shape)

    for name, value in {
        "BUCKET_SUFFIXES": 5_000,
        "SAMPLE_STRIDE": 1_000,
        "_search_bucket": search_with_size_limit,
    }.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    texts = (
        [prose(rng, 12)[:55]] * 15_000 + [prose(rng, 12)[:55]] * 15_000 + ["z" * 40_000]
    )
    ids = [*range(15_000), *[-1] * 15_000, -2]
    assert outcome(
        remove_duplicate_substrings(documents(spark, texts, ids))
    ) == brute_force_suffix_dedup(texts, ids, 50)


def test_split_multibyte_characters_yield_valid_text_and_other_columns_are_preserved(
    spark,
):
    docs = documents(spark, ["ä1234é", "xĤ1234èy"]).withColumns(
        {"variant": lit("own"), "kept": lit(0)}
    )
    actual = collect_ordered(
        remove_duplicate_substrings(docs, 5), "text", "kept", "removed", "variant"
    )
    assert actual[1] == ("xy", b"x\xc4\xa8y", [{"start": 2, "stop": 8}], "own")
