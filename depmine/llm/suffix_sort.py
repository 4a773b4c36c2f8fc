"""Executor-side routines that select, sort and compare suffixes in one partition of a sparse suffix array.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position of its lowest-hashing byte
n-gram (a minimizer; Roberts et al., 2004). Equal windows have the same anchor offset, so only the suffixes that start
at anchors need sorting, and adjacent windows usually share an anchor. Each suffix stores the bytes of all its windows.
A window is identified by its *lead*, the offset in bytes from the start of the window to the anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from depmine.llm.arrays import (
    GOLDEN_GAMMA,
    segment_bounds,
    uint64_windows,
    segment_positions,
)

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class WindowShape(NamedTuple):
    """Window size and bucketing prefix length in bytes. A window extends at least `leading` bytes from its anchor."""

    window: int
    leading: int

    @property
    def reach(self) -> int:
        """The maximum lead (anchor offset within a window)."""
        return self.window - self.leading


class Segment(NamedTuple):
    """A slice of text that begins at byte offset `start` and is at least one window long."""

    doc_id: int
    variant: int
    start: int
    data: bytes


class Suffixes(NamedTuple):
    """A columnar batch of suffixes. Each `context` row is anchored at column `reach` and zeroed outside its windows."""

    doc_id: np.ndarray
    variant: np.ndarray
    position: np.ndarray
    least_lead: np.ndarray
    most_lead: np.ndarray
    context: np.ndarray

    def take(self, indices: np.ndarray) -> Suffixes:
        """Return the suffixes at the given indices, in that order."""
        return Suffixes(*[column.take(indices, axis=0) for column in self])


def concat_suffixes(batches: Sequence[Suffixes]) -> Suffixes:
    """Concatenate batches of suffixes."""
    return Suffixes(*map(np.concatenate, zip(*batches)))


def context_mask(
    min_lead: np.ndarray, max_lead: np.ndarray, shape: WindowShape
) -> np.ndarray:
    """Return a mask of the bytes in each context that are covered by one of its windows."""
    offsets = np.arange(-shape.reach, shape.window)
    leads = np.arange(shape.reach + 1)[:, None]
    return (offsets >= -leads).take(max_lead, axis=0) & (
        offsets < shape.window - leads
    ).take(min_lead, axis=0)


def build_anchored_suffixes(
    segments: Sequence[Segment], shape: WindowShape
) -> Suffixes:
    """Build anchored suffixes that together cover every window of the segments exactly once."""
    *metadata, texts = zip(*segments)
    doc_ids, variants, starts = np.array(metadata, np.int64)
    bounds = segment_bounds([len(text) for text in texts])
    data = b"".join([bytes(shape.reach), *texts, bytes(shape.window + 8)])

    anchors = _find_anchors(data[shape.reach :], shape)[: bounds[-1]]
    anchors[bounds[1:, None] - np.arange(1, shape.window)] = -1
    run_bounds = np.flatnonzero(np.diff(anchors, prepend=-2, append=-2))
    is_valid = anchors[run_bounds[:-1]] >= 0
    first_window = run_bounds[:-1][is_valid]
    last_window = run_bounds[1:][is_valid] - 1
    anchors = anchors[first_window]

    segment_idx = np.searchsorted(bounds, anchors, "right") - 1
    leads = anchors - last_window, anchors - first_window
    context = sliding_window_view(
        np.frombuffer(data, np.uint8), shape.reach + shape.window
    )[anchors]
    context *= context_mask(*leads, shape)
    return Suffixes(
        doc_ids[segment_idx],
        variants[segment_idx],
        starts[segment_idx] + anchors - bounds[segment_idx],
        *leads,
        context,
    )


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, using 8-byte keys (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a random pivot, and only the rows equal to the pivot advance to their
    next key. All unsorted partitions are split in one vectorized step.
    """
    keys = (
        np.pad(strings, [(0, 0), (0, 8 - strings.shape[1] % 8)])
        .view(">u8")
        .astype(np.uint64)
    )
    (n_rows, n_keys), rng = keys.shape, np.random.default_rng(0)
    order, rows = np.arange(n_rows), np.arange(n_rows)
    start, size, depth = np.array([[0], [n_rows], [0]])
    while len(rows):
        offsets = segment_bounds(size)[:-1]
        values = keys.take(rows * n_keys + np.repeat(depth, size))
        pivots = np.repeat(values[offsets + rng.integers(size)], size)
        masks = values < pivots, values == pivots, values > pivots
        n_less, n_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )

        rows = np.concatenate([rows.compress(mask) for mask in masks])
        start = np.concatenate([start, start + n_less, start + n_less + n_equal])
        size = np.concatenate([n_less, n_equal, size - n_less - n_equal])
        depth = np.concatenate([depth, depth + 1, depth])

        partition_done = (size <= 1) | (depth == n_keys)
        row_done = np.repeat(partition_done, size)
        order[
            np.repeat(start[partition_done], size[partition_done])
            + segment_positions(size[partition_done])
        ] = rows.compress(row_done)
        rows = rows.compress(~row_done)
        start, size, depth = (
            column.compress(~partition_done) for column in (start, size, depth)
        )
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or -1 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    lcp = mismatches.argmax(axis=1)
    lcp[:1] = -1
    return lcp


def find_duplicate_windows(
    suffixes: Suffixes, lcp: np.ndarray, shape: WindowShape
) -> np.ndarray:
    """Return a (sorted suffix, lead) mask of the windows that also occur in a document with a smaller id.

    Two windows with the same lead are equal if their suffixes fall in the same run of sufficiently long LCPs, and the
    same holds for the reversed bytes before their anchors, once sorted.
    """
    is_duplicate = np.zeros((len(lcp), shape.reach + 1), bool)
    min_lead = np.maximum(suffixes.least_lead, shape.window - _longest_match(lcp))
    rows = np.flatnonzero(min_lead <= suffixes.most_lead)
    candidates = suffixes.take(rows)
    min_lead = min_lead[rows]

    forward_lcp = common_prefix_lengths(candidates.context[:, shape.reach :])
    backward_context = candidates.context[:, : shape.reach][:, ::-1]
    backward_order = multikey_quicksort(backward_context)
    backward_lcp = common_prefix_lengths(backward_context[backward_order])
    backward_rank = np.argsort(backward_order)
    max_lead = np.minimum(
        candidates.most_lead, _longest_match(backward_lcp)[backward_rank]
    )

    for lead in range(shape.reach + 1):
        candidate_idx = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        forward_run = np.cumsum(forward_lcp < shape.window - lead)[candidate_idx]
        backward_run = np.cumsum(backward_lcp < lead)[backward_rank[candidate_idx]]
        unique_keys, window_ids = np.unique(
            forward_run * (len(rows) + 1) + backward_run, return_inverse=True
        )
        min_doc_id = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, window_ids, candidates.doc_id[candidate_idx])
        is_duplicate[rows[candidate_idx], lead] = (
            candidates.doc_id[candidate_idx] > min_doc_id[window_ids]
        )
    return is_duplicate


def _longest_match(lcp: np.ndarray) -> np.ndarray:
    """Return each sorted row's maximum LCP with any other row. The best match is always an adjacent row."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _find_anchors(data: bytes, shape: WindowShape) -> np.ndarray:
    """Return the anchor position of the window starting at each offset. Hash ties go to the leftmost position."""
    ranks = uint64_windows(data) << 8 * max(8 - shape.leading, 0)
    ranks *= GOLDEN_GAMMA
    ranks &= ~LOW_32_BITS_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    width = 1
    while width <= shape.reach:
        step = min(width, shape.reach + 1 - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width += step
    return (ranks & LOW_32_BITS_MASK).view(np.int64)
