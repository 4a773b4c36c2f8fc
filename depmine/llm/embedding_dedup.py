"""Near-duplicate detection for embeddings, using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Each hash table buckets a vector by the signs of its projections on a few random directions. Two vectors at angle t
agree on one sign bit with probability 1 - t / pi. The number of bits grows with the logarithm of the number of vectors,
which keeps random collisions rare, and the number of tables is chosen to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from depmine.llm.arrays import segment_bounds, mix64
from depmine.llm.frames import to_list_array, content_digest, flattened
from depmine.llm.linking import link_rows

# Each hash table has about 2 ** EXTRA_BITS times as many buckets as there are vectors to compare.
EXTRA_BITS = 6

# Number of vectors projected per batch.
PROJECTION_BATCH_ROWS = 1_024


class CosineSimilarity(NamedTuple):
    """Matches vectors with the same scope and dimension whose cosine similarity is at least `threshold`."""

    threshold: float
    n_bits: int
    n_tables: int
    seed: int

    feature_type = "struct<direction: array<double>, scope: string>"

    def sign(self, vectors: pa.Array, scopes: pa.Array) -> dict[str, Iterable]:
        """Compute each vector's LSH signatures: one bucket id per hash table."""
        signatures = [np.zeros(0, np.uint64)] * len(vectors)
        salts = np.array(
            [
                xxhash.xxh3_64_intdigest((scope or "").encode())
                for scope in scopes.to_pylist()
            ],
            np.uint64,
        )
        for rows, unit_vectors in _unit_vector_batches(vectors, scopes):
            n_dims = unit_vectors.shape[1]
            planes = np.random.default_rng([self.seed, n_dims]).standard_normal(
                (n_dims, self.n_tables * self.n_bits)
            )
            sign_bits = (unit_vectors @ planes > 0).reshape(
                len(rows), self.n_tables, self.n_bits
            )
            table_salts = mix64(
                salts[rows, None] + mix64(np.arange(self.n_tables) + (n_dims << 32))
            )
            for row, buckets in zip(
                rows, table_salts ^ mix64(sign_bits @ (1 << np.arange(self.n_bits)))
            ):
                signatures[row] = buckets
        _, lengths = flattened(vectors)
        return {
            "size": lengths,
            "n_spare": [0] * len(vectors),
            "signatures": to_list_array(signatures, np.int64),
        }

    def features(self, vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        """Return each L2-normalised vector with its scope."""
        normalised = [np.zeros(0)] * len(vectors)
        for rows, unit_vectors in _unit_vector_batches(vectors, scopes):
            for row, unit_vector in zip(rows, unit_vectors):
                normalised[row] = unit_vector
        return pa.StructArray.from_arrays(
            [to_list_array(normalised, np.float64), scopes], ["direction", "scope"]
        )

    def similar(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean matrix of matching pairs, computing cosine similarity in double precision."""
        (left_values, left_lengths), (right_values, right_lengths) = (
            flattened(side.field("direction")) for side in (left, right)
        )
        width = max(left_lengths.max(), right_lengths.max())
        cosines = (
            _pad_vectors(left_values, left_lengths, width)
            @ _pad_vectors(right_values, right_lengths, width).T
        )
        left_scopes, right_scopes = (
            side.field("scope").to_numpy(zero_copy_only=False) for side in (left, right)
        )
        comparable = (left_lengths[:, None] == right_lengths) & (
            left_scopes[:, None] == right_scopes
        )
        return comparable & (cosines >= self.threshold)

    def halved(self) -> CosineSimilarity:
        """Return a copy that allows half the angular distance (a metric), less a small margin for rounding error."""
        return self._replace(threshold=math.cos(math.acos(self.threshold) / 2) + 1e-9)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Link rows (vec_id, embedding) with cosine similarity of at least `threshold` and equal values in column `within`.

    A pair exactly at the threshold is found with probability `recall`, and closer pairs with higher probability. Pairs
    below it are never linked. A vector is left unlinked if it is null, empty or zero, has a null or non-finite
    component, or has null in `within`. Vectors of different dimensions never link. Returns every row with n_dimensions,
    n_links, component_id and kept, replacing any columns with these names. See link_rows for null and duplicate ids.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1:
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vector = col("embedding").cast("array<double>")
    scope = col(within).cast("string") if within else lit("")
    max_scope_size = (
        embeddings.groupBy(scope.alias("scope")).count().agg(F.max("count")).first()[0]
        or 0
    )
    n_bits = max_scope_size.bit_length() + EXTRA_BITS
    similarity = CosineSimilarity(
        threshold, n_bits, required_table_count(threshold, n_bits, recall), seed
    )
    digest = content_digest(
        to_json(struct(col("embedding").alias("vector"), scope.alias("scope")))
    )
    return link_rows(
        embeddings,
        "vec_id",
        digest,
        [vector, scope],
        similarity,
        size_as="n_dimensions",
    )


def required_table_count(threshold: float, n_bits: int, recall: float) -> int:
    """Return the number of hash tables needed for a pair at `threshold` to collide with probability `recall`."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _unit_vector_batches(
    vectors: pa.Array, scopes: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, unit vectors) in batches of equal dimension, skipping invalid vectors and null scopes."""
    components, lengths = flattened(vectors)
    offsets = segment_bounds(lengths)
    has_scope = scopes.is_valid().to_numpy(zero_copy_only=False)
    for n_dims in np.unique(lengths[lengths > 0]):
        matching_rows = np.flatnonzero((lengths == n_dims) & has_scope)
        for rows in np.split(
            matching_rows,
            range(PROJECTION_BATCH_ROWS, len(matching_rows), PROJECTION_BATCH_ROWS),
        ):
            matrix = components[offsets[rows, None] + np.arange(n_dims)]
            max_abs = np.abs(matrix).max(axis=1)
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            scaled = matrix[is_valid] / max_abs[is_valid, None]
            yield rows[is_valid], scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pad_vectors(components: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = components
    return matrix
