"""Tests for token counting against the tokenizer libraries, and for the token count cache."""

from __future__ import annotations

import os
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from depmine.llm.token_counts import Vocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, prose

WORD_BPE, BYTE_BPE, PIECES = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
)
EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\x85\xa0́'sİΣ!",
    "'ll",
    "12",
    "<|endoftext|>",
    "<s>",
]


def reference_token_counts(path: str, texts: list) -> list[int]:
    if path == PIECES:
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=path).encode(
                    [text or "" for text in texts]
                ),
            )
        )
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


@pytest.fixture(scope="module")
def both_ways():
    return Vocabulary(WORD_BPE, by_word=True), Vocabulary(WORD_BPE)


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_counts_match_full_text_counts(both_ways, texts):
    per_word_counts, full_text_counts = (
        list(vocabulary.count(pa.array(texts))) for vocabulary in both_ways
    )
    assert per_word_counts == full_text_counts


@pytest.mark.parametrize(
    ("path", "by_word"), [(WORD_BPE, True), (BYTE_BPE, False), (PIECES, False)]
)
def test_counts_match_tokenizer_library(spark, path, by_word):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        prose(rng, 20_000),
        *["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12)) for _ in range(200)],
    ]
    docs = documents(spark, texts, [None] * len(texts)).withColumns(
        {"digest": lit(1), "n_tokens": lit("old")}
    )
    actual = collect_ordered(
        count_tokens(docs, Vocabulary(path, by_word)), "n_tokens", "digest"
    )
    assert actual == [(count, 1) for count in reference_token_counts(path, texts)]


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch, either_size
):
    vocabulary = Vocabulary(WORD_BPE, by_word=True)
    cache_dir = str(tmp_path)
    count_tokens(
        documents(spark, ["one two", " one\ttwo\n", "one two", "three"]),
        vocabulary,
        cache_dir,
    )
    assert spark.read.parquet(cache_dir).count() == 2

    with monkeypatch.context() as patch:
        patch.setattr(Vocabulary, "count", lambda self, texts: [-1] * len(texts))
        second_run = count_tokens(
            documents(spark, ["one  two", "new", "new"]), vocabulary, cache_dir
        )
    assert (
        collect_ordered(second_run, "n_tokens") == [2, -1, -1]
        and spark.read.parquet(cache_dir).count() == 3
    )
    assert collect_ordered(
        count_tokens(documents(spark, ["new"]), Vocabulary(BYTE_BPE), cache_dir),
        "n_tokens",
    ) == [1]


@pytest.mark.parametrize("path", [BYTE_BPE, PIECES, "vocabulary.txt"])
def test_per_word_counting_rejects_unsupported_tokenizers(path):
    with pytest.raises(ValueError):
        Vocabulary(path, by_word=True)
