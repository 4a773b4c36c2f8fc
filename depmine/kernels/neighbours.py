"""Sample row pairs that invalidate many candidates at once (based on Papenbrock and Naumann, 2016).

Two rows that agree on some columns (their agree set) and conflict on another invalidate every dependency from a subset
of the agree set to that column. Sorting by each rotation of the columns makes rows with large agree sets adjacent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import compress, islice

import numpy as np
import pandas as pd
import pyarrow as pa

from depmine.kernels.buckets import Bucket
from depmine.kernels.scales import Comparison, RankEncoding

# Maximum agree sets per RHS column and batch. Full validation catches the candidates that the rest would invalidate.
MOST_AGREEMENTS = 256


def agreements(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    comparisons: Mapping[str, Comparison],
    lone_nulls: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal agree sets of conflicting adjacent rows, with both row tags (rhs, agree, row_a, row_b)."""
    for batch in batches:
        if len(batch) < 2:
            continue
        bucket, records = Bucket(pa.Table.from_batches([batch]), lone_nulls), []
        rows_a, rows_b, agree_mask = _compare_neighbours(
            np.array(
                [bucket.codes(name) for name in columns], np.min_scalar_type(len(batch))
            )
        )
        # A fingerprint collision is harmless: it only loses the pruning from one of the two agree sets.
        fingerprints = np.einsum(
            "i,ij->j", np.random.default_rng(0).random(len(columns)), agree_mask
        )
        pattern_ids, unique_fingerprints = pd.factorize(fingerprints)
        for rhs, comparison in comparisons.items():
            encoding = RankEncoding(bucket.table[rhs], comparison)
            ranks_a = encoding.ranks[rows_a]
            ranks_b = encoding.ranks[rows_b]
            conflicting = np.flatnonzero(
                encoding.conflict(
                    np.minimum(ranks_a, ranks_b), np.maximum(ranks_a, ranks_b)
                )
            )
            example_pairs = np.full(len(unique_fingerprints), -1)
            example_pairs[pattern_ids[conflicting]] = conflicting
            for pair in islice(
                _iter_maximal_pairs(agree_mask, example_pairs[example_pairs >= 0]),
                MOST_AGREEMENTS,
            ):
                agree_set = ",".join(compress(columns, agree_mask[:, pair]))
                records.append(
                    {
                        "rhs": rhs,
                        "agree": agree_set,
                        "row_a": bucket.tags[rows_a[pair]],
                        "row_b": bucket.tags[rows_b[pair]],
                    }
                )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _compare_neighbours(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices of each adjacent pair, and a per-column equality mask."""
    order = np.lexsort(codes)
    rows_a = []
    rows_b = []
    agree_masks = []
    for column in codes:
        order = order[np.argsort(column[order], kind="stable")]
        sorted_codes = codes.take(order, axis=1)
        rows_a.append(order[:-1])
        rows_b.append(order[1:])
        agree_masks.append(sorted_codes[:, :-1] == sorted_codes[:, 1:])
    return np.concatenate(rows_a), np.concatenate(rows_b), np.hstack(agree_masks)


def _iter_maximal_pairs(agree_mask: np.ndarray, pairs: np.ndarray) -> Iterator[int]:
    """Yield the pairs whose agree set is not a subset of another pair's."""
    pairs = pairs[np.argsort(-agree_mask[:, pairs].sum(axis=0), kind="stable")]
    patterns = agree_mask[:, pairs]
    while len(pairs):
        yield pairs[0]
        not_subset = patterns[~patterns[:, 0]].any(axis=0)
        pairs = pairs[not_subset]
        patterns = patterns[:, not_subset]
