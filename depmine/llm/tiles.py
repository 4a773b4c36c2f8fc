"""Executor-side pairwise comparison. A tile is two blocks of nodes whose pairs are all compared in one batch."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa

from depmine.llm.arrays import segment_bounds, segment_ids, segment_sums, sorted_unique
from depmine.llm.frames import flattened

TILE = ["hub", "low", "high"]

# Maximum number of cells in the indicator matrices that are multiplied to count set intersections.
MATRIX_CELLS = 1 << 21


class Similarity(Protocol):
    """A content similarity measure. Methods run on executors and take one Arrow array per content column."""

    feature_type: str

    def sign(self, *content: pa.Array) -> Mapping[str, Iterable]:
        """Return each value's `size` (feature count), `signatures` (empty if it cannot match) and `n_spare`.

        Similar values share more than `n_spare` signatures, so that many can be dropped without missing a match.
        """

    def features(self, *content: pa.Array) -> pa.Array:
        """Extract the features of each value for use in `similar`."""

    def similar(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking which (left, right) pairs match."""

    def halved(self) -> Similarity:
        """Return this measure with half the distance threshold. Two values that close to a third match each other."""


def count_intersections(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the intersection size of every (left, right) pair of sets, given as flattened elements and set sizes."""
    counts = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    common = np.intersect1d(
        sorted_unique(left), sorted_unique(right), assume_unique=True
    )
    if not len(common):
        return counts
    width = min(len(common), max(1, MATRIX_CELLS // max(counts.shape)))

    def iter_indicator_chunks(
        elements: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        columns = np.searchsorted(common, elements) % len(common)
        is_shared = common[columns] == elements
        rows, (chunk_ids, columns) = segment_ids(sizes)[is_shared], np.divmod(
            columns[is_shared], width
        )
        for chunk_id in range(math.ceil(len(common) / width)):
            matrix = np.zeros((len(sizes), width), np.float32)
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            yield matrix

    for left_chunk, right_chunk in zip(
        iter_indicator_chunks(left, left_sizes),
        iter_indicator_chunks(right, right_sizes),
    ):
        counts += (left_chunk @ right_chunk.T).astype(np.int64)
    return counts


def describe_members(*columns: pa.Array, similarity: Similarity) -> dict[str, Iterable]:
    """Compute `features` and `is_core` per node. `columns` holds the node content, home node content, then home ids."""
    *contents, home_ids = columns
    node_content = contents[: len(contents) // 2]
    home_content = contents[len(contents) // 2 :]
    features = similarity.features(*node_content)
    is_core = np.zeros(len(home_ids), bool)
    group_bounds = np.flatnonzero(np.diff(home_ids.to_numpy(), prepend=-1, append=-1))
    has_home_content = (
        home_content[0].is_valid().to_numpy(zero_copy_only=False)[group_bounds[:-1]]
    )
    starts = group_bounds[:-1][has_home_content].tolist()
    stops = group_bounds[1:][has_home_content].tolist()
    if starts:
        home_features = similarity.features(
            *[column.take(starts) for column in home_content]
        )
        core_similarity = similarity.halved()
        for i, (start, stop) in enumerate(zip(starts, stops)):
            is_core[start:stop] = core_similarity.similar(
                features[start:stop], home_features[i : i + 1]
            )[:, 0]
    return {"features": features, "is_core": is_core}


def compare_tiles(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's matched nodes, with their matching row counts and connected component roots in that tile."""
    for (hub, low, high), parts in groupby(_split_by_tile(batches), itemgetter(0)):
        tile = pa.concat_batches([part for _, part in parts])
        n_left = int(np.searchsorted(tile["block"].to_numpy(), low, "right"))
        left = slice(0, n_left)
        right = slice(0 if low == high else n_left, len(tile))
        if len(tile) == 1 or left.start == left.stop or right.start == right.stop:
            continue
        matches = similarity.similar(tile["features"][left], tile["features"][right])
        matches = np.triu(matches, 1) if low == high else matches
        if matches.any():
            left_idx, right_idx = np.nonzero(
                matches
                & ~_shares_smaller_hub(tile["hubs"][left], tile["hubs"][right], hub)
            )
            yield _findings(tile, left_idx, right_idx + right.start)


def _split_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in TILE])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield keys[start].tolist(), batch[start:stop]


def _shares_smaller_hub(left: pa.Array, right: pa.Array, hub: int) -> np.ndarray:
    """Return a mask of the pairs that also share a hub with an id smaller than `hub`."""
    smaller_hub_sets = []
    for hubs, sizes in map(flattened, (left, right)):
        smaller_hub_sets += [
            hubs[hubs < hub],
            segment_sums(hubs < hub, segment_bounds(sizes)),
        ]
    return count_intersections(*smaller_hub_sets) > 0


def _findings(
    tile: pa.RecordBatch, left_idx: np.ndarray, right_idx: np.ndarray
) -> pa.RecordBatch:
    """Compute each matched node's weighted degree and component root, using min-root hooking and pointer jumping."""
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    src = np.concatenate([left_idx, right_idx])
    dst = np.concatenate([right_idx, left_idx])
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(n_links, src, weights[dst])
    while (roots[left_idx] != roots[right_idx]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    has_links = n_links > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "n_links": n_links[has_links],
            "root": nodes[roots[has_links]],
        }
    )
