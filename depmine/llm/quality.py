"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's label depends on its own features, the features of adjacent lines and, through the chain, their labels. A
document's quality score is the expected fraction of its bytes that are in good lines.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from depmine.llm.arrays import (
    segment_bounds,
    segment_ids,
    segment_positions,
    segment_sums,
    mix64,
)
from depmine.llm.crf import TreeCRF, chains, fit_crf
from depmine.llm.fitting import collect_labelled_texts
from depmine.llm.frames import add_computed_columns, batch_slices, text_bytes_column
from depmine.llm.words import HashedWords, hash_words

BAD, GOOD = 0, 1

# Character classes whose proportions are used as line features. All other ASCII falls into class 0 (symbols).
CHARACTER_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:?'\"()-",
    b"!",
)
BYTE_TO_CLASS = bytes(
    max(
        class_id * (byte in chars)
        for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
    )
    for byte in range(256)
)
N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 1
SENTENCE_ENDS = (b".", b"?", b'"')

TRAINING_CHAIN_LINES = 24
L2_PENALTY = 1.0
TRAINING_STEPS = 80


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 12 << 20,
    max_lines: int = 100_000,
) -> TreeCRF:
    """Fit the CRF to a sample of `docs` (doc_id, text) with `labels` (doc_id, label), where 1 is good and 0 is bad.

    The sample is limited by `max_rows`, `max_bytes` and `max_lines`. Each line inherits its document's label.
    Training chains span the boundaries of the shuffled documents, so the CRF also sees label transitions. Without
    labels, every line is good with probability 0.5.
    """
    texts, doc_labels = collect_labelled_texts(docs, labels, max_rows, max_bytes)
    features = [extract_line_features(texts[:0])[0]]
    states = [doc_labels[:0]]
    for batch_slice in batch_slices(texts):
        if sum(map(len, states)) < max_lines:
            batch_features, _, n_lines = extract_line_features(texts[batch_slice])
            features.append(batch_features)
            states.append(np.repeat(doc_labels[batch_slice], n_lines))
    features = np.vstack(features)[:max_lines]
    states = np.concatenate(states)[:max_lines]
    chain_lengths = np.bincount(np.arange(len(states)) // TRAINING_CHAIN_LINES)
    return fit_crf(
        chains(features, chain_lengths), states, 2, L2_PENALTY, TRAINING_STEPS
    )


def score_quality(docs: DataFrame, model: TreeCRF) -> DataFrame:
    """Add a quality `score` from 0 to 1 for each row's `text`, and `line_scores` for its non-blank lines.

    A null, empty or blank text has no good lines and scores 0. The two columns replace any with the same names.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        features, n_bytes, n_lines = extract_line_features(texts)
        line_scores = (
            model.infer(chains(features, n_lines)).marginals[:, GOOD].clip(0, 1)
        )
        bounds = segment_bounds(n_lines)
        return {
            "score": segment_sums(line_scores * n_bytes, bounds)
            / np.maximum(segment_sums(n_bytes, bounds), 1),
            "line_scores": pa.ListArray.from_arrays(
                bounds.astype(np.int32), line_scores
            ),
        }

    return add_computed_columns(
        docs,
        [text_bytes_column("text")],
        score_batch,
        "score double, line_scores array<double>",
    )


def drop_low_quality(docs: DataFrame, model: TreeCRF, min_score: float) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("score") >= min_score).select("row.*")


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and byte length of each non-blank line, and the number of such lines per text."""
    lines_by_text = [
        list(filter(None, map(bytes.strip, text.splitlines())))
        for text in texts.cast("binary").to_pylist()
    ]
    lines = [line for text_lines in lines_by_text for line in text_lines]
    n_lines = np.array(list(map(len, lines_by_text)), np.int64)
    n_bytes = np.array(list(map(len, lines)), np.int64)
    words = hash_words(lines)
    n_words = np.diff(words.bounds)

    class_ids = np.frombuffer(b"".join(lines).translate(BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(
        segment_ids(n_bytes) * N_CHARACTER_CLASSES + class_ids,
        minlength=len(lines) * N_CHARACTER_CLASSES,
    )
    ratios = np.column_stack(
        [
            np.sqrt(class_counts.reshape(-1, N_CHARACTER_CLASSES) / n_bytes[:, None]),
            np.minimum(n_bytes / n_words, 20) / 10,
            _count_repetitions(words, segment_ids(n_lines)) / n_words[:, None],
            np.ones(len(lines)),
        ]
    )
    # Ratios are less informative for short lines, so also include a copy weighted by line length.
    boundary_flags = np.array(
        [(line[:1].islower(), line.endswith(SENTENCE_ENDS)) for line in lines]
    ).reshape(-1, 2)
    features = np.hstack(
        [ratios, ratios * (n_words / (n_words + 10))[:, None], boundary_flags]
    )

    # The first and last lines of a text use their own features in place of the missing neighbour's.
    positions = segment_positions(n_lines)
    line_idx = np.arange(len(lines))
    prev_idx = line_idx - (positions > 0)
    next_idx = line_idx + (positions < np.repeat(n_lines, n_lines) - 1)
    return (
        np.hstack([features, features[prev_idx], features[next_idx]]),
        n_bytes,
        n_lines,
    )


def _count_repetitions(words: HashedWords, line_text_ids: np.ndarray) -> np.ndarray:
    """Count, per line, the consecutive duplicate words and the bigrams that occur more than once in the same text."""
    n_words = np.diff(words.bounds)
    prev_hashes = np.roll(words.hashes, 1)
    has_prev = segment_positions(n_words) > 0
    bigram_hashes = (
        mix64(prev_hashes + np.repeat(line_text_ids, n_words).view(np.uint64))
        ^ words.hashes
    )
    _, bigram_ids, bigram_counts = np.unique(
        bigram_hashes, return_inverse=True, return_counts=True
    )
    masks = has_prev & (words.hashes == prev_hashes), has_prev & (
        bigram_counts[bigram_ids] > 1
    )
    return np.column_stack([segment_sums(mask, words.bounds) for mask in masks])
