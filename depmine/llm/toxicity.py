"""Bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

The character n-grams of each word are hashed into buckets, each with an embedding. A text is represented by the mean of
its n-gram embeddings and classified by a linear softmax layer, trained jointly with the embeddings. An unseen
obfuscated spelling still shares most of its n-grams, and therefore most embeddings, with the original word.

A few words can make a long text toxic, so noise from the other words must stay low. The prior therefore scales each
embedding by how significantly its bucket is associated with one class, and fixes all other embeddings at zero.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depmine.llm.arrays import segment_bounds, segment_ids, segment_sums
from depmine.llm.fitting import collect_labelled_texts, minimise, softmax
from depmine.llm.frames import add_computed_columns, batch_slices, text_column

HARMLESS, TOXIC = 0, 1

# N-gram length range. The space on either side of a word counts as a character.
SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 20
DIMENSIONS = 8

# Word delimiters. Digits and symbols such as @, $ and * are excluded because they are used as letter substitutes.
SEPARATORS = (string.whitespace + '.,;:?!"()[]{}<>|/').encode()
SEPARATORS_TO_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))

HASH_MULTIPLIER = np.uint32(0x9E3779B1)
HASH_CHUNK_CHARS = 1 << 17

# A bucket's class log ratio is shrunk by this many standard errors. PRIOR_SCALE converts the rest to a prior scale.
CONFIDENCE_Z_SCORE = 2.0
PRIOR_SCALE = 300.0
TRAINING_STEPS = 80


class ToxicityModel(NamedTuple):
    """Model parameters: the buckets with nonzero embeddings, their embeddings, and the softmax weights and biases."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, max_bytes: int = 16 << 20
) -> ToxicityModel:
    """Train on at most `max_rows` texts and `max_bytes` of `docs` (doc_id, text), using `labels` (doc_id, label).

    Label 1 is toxic and 0 is harmless. If there are no labels, the model gives every text the same score, below 0.5.
    """
    return fit_toxicity(*collect_labelled_texts(docs, labels, max_rows, max_bytes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite a `score` column with the probability that the full `text` is toxic.

    Null text and text without words map to the zero vector, and score the same as text with no informative n-grams.
    """
    return add_computed_columns(
        docs,
        [text_column("text")],
        lambda texts: {"score": predict_toxicity(texts, model)},
        "score double",
    )


def fit_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit a maximum a posteriori model with balanced class weights, adding the empty text as a harmless example."""
    texts, labels = pa.concat_arrays([texts, pa.array([""], texts.type)]), np.append(
        labels, HARMLESS
    )
    prior_scales = _estimate_prior_scales(texts, labels)
    buckets = np.flatnonzero(prior_scales)
    feature_batches = [
        [column[prior_scales[batch[1]] > 0] for column in batch]
        for batch in _ngram_frequencies(texts)
    ]
    text_idx, bucket_ids, frequencies = map(np.concatenate, zip(*feature_batches))
    feature_idx = np.searchsorted(buckets, bucket_ids)
    feature_values = frequencies * prior_scales[bucket_ids]
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    targets = np.eye(2)[labels]
    sample_weights = (len(labels) / 2 / np.bincount(labels)[labels])[:, None]

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, weights, biases = np.split(params, [-2 * DIMENSIONS - 2, -2])
        return (
            embeddings.reshape(-1, DIMENSIONS),
            weights.reshape(DIMENSIONS, 2),
            biases,
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        embeddings, weights, biases = unpack_params(params)
        logits = (
            segment_sums(
                (embeddings @ weights).take(feature_idx, axis=0)
                * feature_values[:, None],
                bounds,
            )
            + biases
        )
        probs, log_normalizers = softmax(logits)
        errors = (probs - targets) * sample_weights
        bucket_errors = np.column_stack(
            [
                np.bincount(feature_idx, error[text_idx] * feature_values, len(buckets))
                for error in errors.T
            ]
        )
        gradients = (
            bucket_errors @ weights.T,
            embeddings.T @ bucket_errors,
            errors.sum(axis=0),
        )
        loss = (
            (log_normalizers[:, None] - logits) * targets * sample_weights
        ).sum() + params @ params / 2
        return (
            loss,
            np.concatenate([gradient.ravel() for gradient in gradients]) + params,
        )

    initial_params = np.zeros((len(buckets) + 2) * DIMENSIONS + 2)
    unpack_params(initial_params)[1][:] = np.random.default_rng(0).standard_normal(
        (DIMENSIONS, 2)
    )
    embeddings, weights, biases = unpack_params(
        minimise(objective, initial_params, TRAINING_STEPS)
    )
    return ToxicityModel(
        buckets,
        (embeddings * prior_scales[buckets, None]).astype(np.float32),
        weights,
        biases,
    )


def predict_toxicity(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return each text's toxicity probability. The output layer is linear, so it is applied before mean pooling."""
    margins = np.zeros(1 << BUCKET_BITS, np.float32)
    margins[model.buckets] = model.vectors @ (
        model.weights[:, TOXIC] - model.weights[:, HARMLESS]
    )
    sums, counts = np.zeros((2, len(texts)))
    for text_idx, buckets in _hash_char_ngrams(texts):
        bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        sums += segment_sums(margins.take(buckets), bounds)
        counts += np.diff(bounds)
    logits = (
        np.column_stack([np.zeros(len(texts)), sums / np.maximum(counts, 1)])
        + model.offsets
    )
    return softmax(logits)[0][:, TOXIC]


def _hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text index, hash bucket) arrays for all character n-grams, one chunk and n-gram length at a time."""
    casefolded = [f" {text.casefold()} " for text in texts.to_pylist()]
    bounds = segment_bounds(list(map(len, casefolded)))
    code_points = np.frombuffer(
        "".join(casefolded)
        .encode()
        .translate(SEPARATORS_TO_SPACES)
        .decode()
        .encode("utf-32-le"),
        np.uint32,
    )
    for start in range(0, len(code_points), HASH_CHUNK_CHARS):
        text_idx = segment_ids(np.diff(bounds.clip(start, start + HASH_CHUNK_CHARS)))
        chunk = np.pad(
            code_points[start : start + len(text_idx) + LONGEST],
            (0, LONGEST),
            constant_values=ord(" "),
        )
        hashes = np.zeros(len(text_idx), np.uint32)
        within_word = np.ones(len(text_idx), bool)
        for length in range(1, LONGEST + 1):
            last_chars = chunk[length - 1 :][: len(text_idx)]
            hashes = (hashes ^ (hashes >> 15) ^ last_chars) * HASH_MULTIPLIER
            if length >= SHORTEST:
                positions = np.flatnonzero(within_word)
                yield text_idx[positions], hashes[positions] >> (32 - BUCKET_BITS)
            if length > 1:
                within_word &= last_chars != ord(" ")


def _ngram_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text index, bucket, relative frequency within the text) arrays for each batch of texts."""
    for batch_slice in batch_slices(texts, HASH_CHUNK_CHARS):
        keys = np.concatenate(
            [
                (text_idx << BUCKET_BITS) + buckets
                for text_idx, buckets in _hash_char_ngrams(texts[batch_slice])
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        text_idx = keys >> BUCKET_BITS
        yield text_idx + batch_slice.start, keys - (
            text_idx << BUCKET_BITS
        ), counts / np.bincount(text_idx, counts)[text_idx]


def _estimate_prior_scales(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Estimate each bucket's prior scale from a lower confidence bound on the absolute log ratio of its class rates."""
    doc_counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for text_idx, buckets, _ in _ngram_frequencies(texts):
        np.add.at(
            doc_counts.ravel(),
            (labels[text_idx] << BUCKET_BITS) + buckets,
            np.float32(1),
        )
    rates = (doc_counts + 0.5) / (doc_counts.sum(axis=1, keepdims=True) + 1)
    std_error = np.sqrt((1 / (doc_counts + 0.5)).sum(axis=0))
    lower_bound = (
        np.abs(np.log(rates[TOXIC] / rates[HARMLESS])) - CONFIDENCE_Z_SCORE * std_error
    )
    return PRIOR_SCALE * lower_bound.clip(0) * doc_counts.any(axis=0)
