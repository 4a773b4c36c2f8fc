"""Local graph algorithms, used once the remaining edges (a, b) fit in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node in its connected component, using union-find."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted([find_root(a), find_root(b)])
            parent[high] = low
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )


def match_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a greedy bipartite matching in input order, keeping each edge whose a and b are both unmatched."""
    matched_a, matched_b = set(), set()
    for batch in batches:
        mask = []
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            mask.append(a not in matched_a and b not in matched_b)
            if mask[-1]:
                matched_a.add(a)
                matched_b.add(b)
        yield batch.filter(pa.array(mask, pa.bool_()))
