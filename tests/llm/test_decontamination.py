"""Tests for benchmark contamination detection against a full-matrix edit distance reference."""

from __future__ import annotations

import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from depmine.llm import decontamination
from depmine.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    least_distance,
)
from depmine.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_ordered,
    prose,
)


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, items):
    return create_literal_table(spark, items, "item_id long, text string")


def collect_leaks(df) -> list[list[tuple]]:
    return [
        [tuple(leak.values()) for leak in leaks]
        for leaks in collect_ordered(df, "leaks")
    ]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert least_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_detected_leaks_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    random = Random(0)
    items = [prose(random, n_words) for n_words in (5, 9, 15, 20, 33, 80)] + [
        "la la la la la la"
    ]
    items += [" ".join(random.choices("abc", k=12)) for _ in range(3)]
    texts = [" ".join(random.choices("abc", k=60)) for _ in range(20)] + [
        "la " * 500,
        "la la la",
        "la la",
    ]
    for item in items[1:] * 8:
        passage = apply_random_edits(
            random, item, random.randrange(2 + len(item.split()) // 3)
        )
        texts.append(
            " ".join(
                [
                    prose(random, random.choice([0, 20])),
                    passage,
                    prose(random, random.choice([0, 20])),
                ]
            )
        )

    patterns = [re.findall(r"\w+", item.lower()) for item in items]
    distances = [
        [
            reference_edit_distance(pattern, re.findall(r"\w+", text.lower()))
            for pattern in patterns
        ]
        for text in texts
    ]
    expected = [
        [pair for pair in enumerate(row) if pair[1] <= len(patterns[pair[0]]) // 5]
        for row in distances
    ]
    assert (
        collect_leaks(
            find_contamination(
                documents(spark, texts), benchmark(spark, enumerate(items))
            )
        )
        == expected
    )
    assert [] in expected and any(
        distance > 5 for leaks in expected for _, distance in leaks
    )


def test_ignores_case_and_punctuation_and_handles_edge_case_rows(spark):
    item = "Wie groß ist die Straße, die nach Köln führt?"
    cjk_item = "日本の首都はどこですか"
    items = [
        (1, item),
        (1, item),
        (1, item + " Weit."),
        (None, cjk_item),
        (3, None),
        (4, ""),
        (5, "x"),
    ]
    contaminated_texts = [
        item.upper().replace(" ", " — "),
        f"{prose(Random(0), 30_000)}\n“{item}”",
        f"問題：{cjk_item}。",
    ]
    docs = documents(
        spark,
        [*contaminated_texts, *EDGE_CASE_TEXTS],
        [None] * (3 + len(EDGE_CASE_TEXTS)),
    ).withColumn("leaks", lit("own"))
    actual = collect_leaks(find_contamination(docs, benchmark(spark, items)))
    assert actual == [[(1, 0)], [(1, 0)], [(None, 0)]] + [[]] * len(EDGE_CASE_TEXTS)
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert collect_ordered(clean_df, "text", "leaks") == [
        (text, "own") for text in EDGE_CASE_TEXTS
    ]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()
