"""Exact self-join of documents on the Jaccard similarity of their word shingles, using PartEnum signatures."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from depmine.llm import partenum
from depmine.llm.arrays import sorted_unique
from depmine.llm.frames import (
    to_list_array,
    text_bytes_column,
    content_digest,
    flattened,
    temp_column_name,
)
from depmine.llm.linking import link_rows
from depmine.llm.tiles import count_intersections
from depmine.llm.words import hash_ngrams, hash_words


class ShingleSimilarity(NamedTuple):
    """Matches texts whose shingle sets have a Jaccard similarity of at least `threshold`."""

    shingle_words: int
    threshold: Fraction

    feature_type = "array<long>"

    def sign(self, texts: pa.Array) -> dict[str, Iterable]:
        """Compute the PartEnum signatures of each text."""
        shingle_sets = self._shingles(texts)
        return {
            "size": [len(shingles) for shingles in shingle_sets],
            "n_spare": [
                partenum.count_spare_signatures(len(shingles), self.threshold)
                for shingles in shingle_sets
            ],
            "signatures": to_list_array(
                [
                    partenum.signatures(shingles, self.threshold)
                    for shingles in shingle_sets
                ],
                np.int64,
            ),
        }

    def features(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingles of each text as 64-bit hashes."""
        return to_list_array(self._shingles(texts), np.int64)

    def similar(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean matrix of matching pairs. Integer arithmetic ensures pairs exactly at the threshold pass."""
        (left_shingles, left_sizes), (right_shingles, right_sizes) = flattened(
            left
        ), flattened(right)
        intersection_sizes = count_intersections(
            left_shingles, left_sizes, right_shingles, right_sizes
        )
        union_sizes = left_sizes[:, None] + right_sizes - intersection_sizes
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def halved(self) -> ShingleSimilarity:
        """Return a copy that allows half the Jaccard distance (1 - similarity, which is a metric)."""
        return self._replace(threshold=(1 + self.threshold) / 2)

    def _shingles(self, texts: pa.Array) -> list[np.ndarray]:
        words = hash_words(texts.to_pylist())
        n = self.shingle_words
        shingles = hash_ngrams(words.hashes, n)
        return [
            (
                sorted_unique(shingles[start : stop - n + 1])
                if stop - start >= n
                else hash_ngrams(words.hashes[start:stop], max(stop - start, 1))
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link all rows (doc_id, text) whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle; null or blank text has none and is never linked. Returns every row with n_shingles, n_links,
    component_id and kept, replacing any columns with these names. See link_rows for null and duplicate ids.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and the threshold above 0 and at most 1"
        )
    similarity = ShingleSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    return link_rows(
        docs,
        "doc_id",
        content_digest(text_bytes_column("text")),
        [text_bytes_column("text")],
        similarity,
        size_as="n_shingles",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id in each connected component of jaccard_join, dropping duplicate rows."""
    key_col = temp_column_name()
    join_key = struct(
        "doc_id", content_digest(text_bytes_column("text")).alias("digest")
    ).alias(key_col)
    retained_keys = (
        jaccard_join(docs.select("doc_id", "text"), shingle_words, threshold)
        .where("kept")
        .select(join_key)
    )
    return (
        docs.select("*", join_key)
        .dropDuplicates([key_col])
        .join(retained_keys, key_col, "left_semi")
        .drop(key_col)
    )
