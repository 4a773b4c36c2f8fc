"""Validate a chunk of candidate dependencies against the cells of one small file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from depmine.kernels.buckets import Groups
from depmine.kernels.scales import Comparison, RankEncoding


def verdicts(
    batches: Iterable[pa.RecordBatch],
    test: Comparison | float,
    weighted: bool = False,
    lone_nulls: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Validate each candidate in (upload_id, width, cells, candidates); yield (upload_id, width, n_cells, lhs, rhs, holds).

    Cells are in row-major order. An optional `values` column of the same shape replaces them on the RHS. `test` is the
    conflict rule for RHS values, or the minimum share of the most frequent one: per group, or overall if `weighted`.
    """
    for batch in batches:
        chunks, holds = batch["candidates"], []
        rhs_values = batch["values" if "values" in batch.column_names else "cells"]
        for width, cells, values, chunk in zip(
            batch["width"].to_pylist(), batch["cells"], rhs_values, chunks
        ):
            groups, candidate_ids = _group_rhs_cells(
                cells.values, width, *chunk.values.flatten(), lone_nulls
            )
            if isinstance(test, Comparison):
                encoding = RankEncoding(pa.chunked_array([values.values]), test)
                is_violation = encoding.conflict(*encoding.extremes(groups))
            else:
                mode_counts, group_sizes = _top_counts(
                    groups, values.values
                ), np.bincount(groups.ids)
                if weighted:
                    mode_counts, group_sizes = (
                        np.bincount(candidate_ids, counts)[candidate_ids]
                        for counts in (mode_counts, group_sizes)
                    )
                is_violation = mode_counts / group_sizes < test
            holds.append(
                np.bincount(candidate_ids[is_violation], minlength=len(chunk)) == 0
            )
        lhs, rhs = chunks.flatten().flatten()
        upload_metadata = {
            "upload_id": batch["upload_id"],
            "width": batch["width"],
            "n_cells": batch["cells"].value_lengths(),
        }
        candidate_metadata = {
            name: column.take(chunks.value_parent_indices())
            for name, column in upload_metadata.items()
        }
        yield pa.record_batch(
            {
                **candidate_metadata,
                "lhs": lhs,
                "rhs": rhs,
                "holds": np.concatenate(holds),
            }
        )


def _group_rhs_cells(
    cells: pa.Array, width: int, lhs: pa.Array, rhs: pa.Array, lone_nulls: bool
) -> tuple[Groups, np.ndarray]:
    """Group each candidate's RHS cells by LHS value, and return the groups with their candidate indices."""
    row_offsets = np.arange(0, len(cells), width)
    codes = _codes(cells)
    if lone_nulls:
        codes = np.where(cells.is_null(), len(cells) + np.arange(len(cells)), codes)
    group_ids = candidate_ids = np.repeat(np.arange(len(rhs)), len(row_offsets))
    for columns in lhs.flatten().to_numpy().reshape(len(rhs), -1).T:
        group_ids, unique_keys = pd.factorize(
            group_ids * 2 * len(cells)
            + codes[np.add.outer(columns, row_offsets).ravel()]
        )
    groups = Groups(
        np.add.outer(rhs.to_numpy(), row_offsets).ravel(), group_ids, len(unique_keys)
    )
    return groups, groups.one_of(candidate_ids)


def _top_counts(groups: Groups, values: pa.Array) -> np.ndarray:
    """Return the row count of the most frequent RHS value in each group."""
    by_value = groups.split(_codes(values))
    mode_counts = np.zeros(groups.n, np.int64)
    np.maximum.at(mode_counts, by_value.one_of(groups.ids), np.bincount(by_value.ids))
    return mode_counts


def _codes(cells: pa.Array) -> np.ndarray:
    return cells.dictionary_encode("encode").indices.to_numpy()
