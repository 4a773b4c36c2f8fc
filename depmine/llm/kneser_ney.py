"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for scoring texts by perplexity.

Spark counts the highest-order n-grams and derives each lower order from the one above it, without pruning. Every order
is stored as sorted hash arrays that the workers memory-map, so scoring needs no shuffle.

Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from depmine.llm.arrays import segment_bounds, segment_ids, segment_sums, mix64
from depmine.llm.frames import add_computed_columns, batch_slices, text_bytes_column
from depmine.llm.hash_arrays import (
    HashArrays,
    MappedArrays,
    distribute_files,
    write_hash_arrays,
)
from depmine.llm.staging import open_scratch, eager_shuffle_cleanup
from depmine.llm.words import hash_words
from depmine.operators.partitions import spread
from depmine.sources.workspace import output_folder

BEGIN, END = mix64(np.array([1, 2]))

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# An n-gram's key is its context's key, rotated left by this many bits and XORed with the hash of its last word.
ROTATION = 7

# Large batches let each part of the arrays be searched for many keys at once.
SCORING_BATCH_BYTES = 3 << 20

SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


class LanguageModel(NamedTuple):
    """Hash arrays per order (unigrams first), the token count, the vocabulary size and the empty context's masses.

    Each n-gram stores its discounted count in `kept`. As a context, it stores the summed count of its continuations in
    `total` and the sum of their discounts in `freed`. Unigrams also store their `raw` count.
    """

    orders: list[HashArrays]
    n_tokens: int
    n_types: int
    total: float
    freed: float


def train_language_model(
    docs: DataFrame, order: int = 2, output_dir: str | None = None
) -> LanguageModel:
    """Train on the `text` column. Null text is treated as empty, duplicates all count, and empty input gives 0 tokens.

    Arrays are written to `output_dir`, which all executors must be able to access. It defaults to a new directory
    under spark.checkpoint.dir.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    spark = docs.sparkSession
    word_columns = [f"word_{i}" for i in range(order)]
    output_dir = output_folder(spark, output_dir, "language-model")
    orders = []
    texts = spread(docs.select(text_bytes_column("text").alias("text")))
    ngrams = texts.mapInArrow(
        lambda batches: _extract_ngrams(batches, word_columns),
        ", ".join(f"{name} long" for name in word_columns),
    )

    with open_scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        # Sort by the first word so that its column compresses to almost nothing on disk.
        counts = scratch.stage(
            ngrams.groupBy(*word_columns).count().sortWithinPartitions(word_columns[0])
        )
        counts = counts.withColumn("raw", col("count"))
        for n in range(order, 0, -1):
            summary = _summarize_counts(counts)
            discounts = estimate_discounts(summary.with_count)
            discount = lit([0.0, *discounts])[least("count", lit(3)).cast("int")]
            orders.insert(
                0,
                write_hash_arrays(
                    _build_model_entries(counts, word_columns[:n], discount),
                    summary.n_rows,
                    output_dir,
                    f"order{n}",
                ),
            )
            if n > 1:
                counts = scratch.stage(
                    _lower_order_counts(counts, word_columns[:n], discount)
                )

    distribute_files(spark, output_dir)
    n_singletons, n_doubletons = summary.with_count[:2]
    discount_mass = float(
        np.dot(
            discounts,
            [n_singletons, n_doubletons, summary.n_seen - n_singletons - n_doubletons],
        )
    )
    return LanguageModel(
        orders, summary.n_tokens, summary.n_seen, float(summary.total), discount_mass
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language model scores for each row's `text`, replacing any columns with the same names.

    - n_tokens: token count; n_known: in-vocabulary token count;
    - score: log10 probability of the text, with unknown words sharing one extra type; perplexity: per-token perplexity;
    - base_score: baseline log10 probability under a unigram model with add-one smoothing.
    A null or empty text has only the end token. A model trained on no tokens scores every text as 0.
    """
    tables = [MappedArrays(arrays) for arrays in model.orders]
    return add_computed_columns(
        docs,
        [text_bytes_column("text")],
        lambda texts: _compute_scores(texts, model, tables),
        SCORES_SCHEMA,
        SCORING_BATCH_BYTES,
    )


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        count
        - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class _CountSummary(NamedTuple):
    n_rows: int
    n_seen: int
    with_count: list[int]
    total: int
    n_tokens: int


def _summarize_counts(counts: DataFrame) -> _CountSummary:
    count_of_counts = array(
        *[count_if(col("count") == count) for count in (1, 2, 3, 4)]
    )
    sums = [coalesce(F.sum(name), lit(0)) for name in ("count", "raw")]
    return _CountSummary(
        *counts.agg(
            F.count("*"), count_if(col("count") > 0), count_of_counts, *sums
        ).first()
    )


def _lower_order_counts(
    counts: DataFrame, word_columns: Sequence[str], discount: Column
) -> DataFrame:
    """Derive the next lower order. An n-gram adds 1 to its suffix's count and its count and discount to its context."""

    def build_contribution(key_columns: Sequence[str], **overrides: Column) -> Column:
        masses = {
            "count": lit(0),
            "raw": lit(0),
            "total": lit(0),
            "freed": lit(0.0),
        } | overrides
        fields = dict(zip(word_columns, map(col, key_columns))) | masses
        return struct(*[field.alias(name) for name, field in fields.items()])

    suffix = build_contribution(word_columns[1:], count=lit(1), raw=col("raw"))
    context = build_contribution(word_columns[:-1], total=col("count"), freed=discount)
    contributions = counts.where("count > 0").select(inline(array(suffix, context)))
    return contributions.groupBy(*word_columns[:-1]).agg(
        *[F.sum(name).alias(name) for name in ("count", "raw", "total", "freed")]
    )


def _build_model_entries(
    counts: DataFrame, word_columns: Sequence[str], discount: Column
) -> DataFrame:
    """Build the hash keys and values to store for one n-gram order."""

    def extend_key(key: Column, word: Column) -> Column:
        return (
            shiftleft(key, ROTATION)
            .bitwiseOR(shiftrightunsigned(key, 64 - ROTATION))
            .bitwiseXOR(word)
        )

    key = reduce(extend_key, map(col, word_columns))
    discounted_count = (col("count") - discount).cast("float")
    context_columns = [
        col(name).cast("float") for name in ("total", "freed") if name in counts.columns
    ]
    unigram_columns = ["raw"] if len(word_columns) == 1 else []
    return counts.select(
        key.alias("key"),
        discounted_count.alias("kept"),
        *context_columns,
        *unigram_columns,
    )


def _token_stream(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token stream with BEGIN padding before each text, the token positions and per-text token counts."""
    words = hash_words(texts.to_pylist())
    n_tokens = np.diff(words.bounds) + 1
    positions = np.arange(n_tokens.sum()) + (segment_ids(n_tokens) + 1) * (order - 1)
    stream = np.full(positions[-1] + 1, BEGIN)
    stream[positions] = np.insert(words.hashes, words.bounds[1:], END)
    return stream, positions, n_tokens


def _extract_ngrams(
    batches: Iterable[pa.RecordBatch], word_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in batch_slices(batch["text"]):
            stream, positions, _ = _token_stream(
                batch["text"][batch_slice], len(word_columns)
            )
            columns = [
                stream[positions - lag].view(np.int64)
                for lag in reversed(range(len(word_columns)))
            ]
            yield pa.record_batch(columns, word_columns)


def _compute_scores(
    texts: pa.Array, model: LanguageModel, tables: Sequence[MappedArrays]
) -> dict[str, np.ndarray]:
    stream, positions, n_tokens = _token_stream(texts, len(tables))
    keys, entries = stream, tables[0].find(stream)
    raw_counts = entries["raw"][positions]

    probs = np.full(len(positions), 1 / (model.n_types + 1))
    if model.total:
        probs = (entries["kept"][positions] + model.freed * probs) / model.total
    for table in tables[1:]:
        total = entries["total"][positions - 1]
        discount_mass = entries["freed"][positions - 1]
        keys = np.roll((keys << ROTATION) | (keys >> (64 - ROTATION)), 1) ^ stream
        entries = table.find(keys)
        np.divide(
            entries["kept"][positions] + discount_mass * probs,
            total,
            out=probs,
            where=total > 0,
        )

    bounds = segment_bounds(n_tokens)
    score = segment_sums(np.log10(probs), bounds)
    return {
        "n_tokens": n_tokens,
        "n_known": segment_sums(raw_counts > 0, bounds),
        "base_score": segment_sums(
            np.log10((raw_counts + 1) / (model.n_tokens + model.n_types + 1)), bounds
        ),
        "score": score,
        "perplexity": 10 ** (-score / n_tokens),
    }
