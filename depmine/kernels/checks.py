"""Per-bucket kernels for the counts, ranges and conflicts operators, yielding records of scalars or arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from depmine.kernels.buckets import SCOPE, TAG, Bucket, Check, Checks, Groups
from depmine.kernels.scales import IGNORED_RANK, Comparison, RankEncoding

Kernel = Callable[[Bucket, Checks], Iterator[dict]]


def measures(
    bucket: Bucket, checks: Checks, thresholds: Sequence[float]
) -> Iterator[dict]:
    """Compute all measures for each candidate."""
    n_rows = bucket.tags.sum()
    for lhs, groups in bucket.shared_groups(checks):
        for check in checks[lhs]:
            values, counts = _count_rhs_values(
                bucket, groups.only(bucket.is_mixed(groups, check.rhs)), check.rhs
            )
            sizes, mode_counts = values.reduce(np.add, counts), values.reduce(
                np.maximum, counts
            )
            yield {
                "candidate": check.number,
                "n_rows": n_rows,
                "n_groups": bucket.n_groups(groups),
                "n_violating": values.n,
                "rows_involved": sizes.sum(),
                "rows_to_remove": sizes.sum() - mode_counts.sum(),
                "violating_pairs": (sizes @ sizes - counts @ counts) // 2,
                "max_values": np.bincount(values.ids).max(initial=1),
                "min_share": (mode_counts / sizes).min(initial=1.0),
                **{
                    f"n_weak_{i}": np.count_nonzero(mode_counts / sizes < share)
                    for i, share in enumerate(thresholds)
                },
            }


def value_numbers(bucket: Bucket, checks: Checks) -> Iterator[dict]:
    """Compute each candidate's maximum number of distinct non-null RHS values in any group."""
    get_non_null_mask = cache(lambda rhs: bucket.table[rhs].is_valid().to_numpy())
    for lhs, groups in bucket.shared_groups(checks):
        for check in checks[lhs]:
            values, _ = _count_rhs_values(
                bucket, groups.only(bucket.is_mixed(groups, check.rhs)), check.rhs
            )
            non_null = get_non_null_mask(check.rhs)
            max_distinct = np.bincount(values.ids[non_null[values.rows]]).max(
                initial=int(non_null.any())
            )
            yield {"candidate": check.number, "n_values": max_distinct}


def shares(bucket: Bucket, checks: Checks) -> Iterator[dict]:
    """Compute the minimum mode share and the number of non-mode rows per candidate and scope with violations."""
    for check, groups in bucket.faulty_groups(checks, bucket.is_mixed):
        values, counts = _count_rhs_values(bucket, groups, check.rhs)
        sizes = values.reduce(np.add, counts)
        mode_counts = values.reduce(np.maximum, counts)
        scopes = bucket.by_scope(groups)
        yield {
            "candidate": check.number,
            SCOPE: scopes.one_of(scopes.rows),
            "min_share": scopes.reduce(np.minimum, mode_counts / sizes),
            "rows_to_remove": scopes.reduce(np.add, sizes - mode_counts),
        }


def ranges(
    bucket: Bucket, checks: Checks, limits: Mapping[str, Sequence[Comparison]]
) -> Iterator[dict]:
    """Compute each candidate's maximum range and its group counts: total, with a range, and over each limit."""
    get_encoding = _make_rank_encoder(
        bucket, {rhs: comparisons[0] for rhs, comparisons in limits.items()}
    )
    for lhs, groups in bucket.shared_groups(checks):
        for check in checks[lhs]:
            encoding = get_encoding(check.rhs)
            n_ranges, low, high = _compute_rank_bounds(bucket, groups, encoding)
            n_over = [
                encoding.too_far(low, high, x).sum() if x.admits_equals() else n_ranges
                for x in limits[check.rhs]
            ]
            yield {
                "candidate": check.number,
                "n_groups": bucket.n_groups(groups),
                "n_ranges": n_ranges,
                "max_range": encoding.widest(low, high),
                **{f"n_over_{i}": count for i, count in enumerate(n_over)},
            }


def weak_groups(
    bucket: Bucket, checks: Checks, needs: Sequence[Mapping[int, float]]
) -> Iterator[dict]:
    """Count total and violating groups per rule. `needs` maps each candidate's rule ids to their minimum shares."""
    for lhs, groups in bucket.shared_groups(checks):
        n_groups = bucket.n_groups(groups)
        for check in checks[lhs]:
            values, counts = _count_rhs_values(
                bucket, groups.only(bucket.is_mixed(groups, check.rhs)), check.rhs
            )
            mode_shares = values.reduce(np.maximum, counts) / values.reduce(
                np.add, counts
            )
            for rule, min_share in needs[check.number].items():
                n_violating = (
                    n_groups
                    if min_share > 1
                    else np.count_nonzero(mode_shares < min_share)
                )
                yield {
                    "candidate": check.number,
                    "rule": rule,
                    "n_groups": n_groups,
                    "n_violating": n_violating,
                }


def wide_groups(
    bucket: Bucket, checks: Checks, limits: Sequence[Mapping[int, Comparison]]
) -> Iterator[dict]:
    """Count total and violating groups per rule. `limits` maps each candidate's rule ids to their range limits."""
    comparisons = {
        check.rhs: x
        for lhs_checks in checks.values()
        for check in lhs_checks
        for x in limits[check.number].values()
    }
    get_encoding = _make_rank_encoder(bucket, comparisons)
    for lhs, groups in bucket.shared_groups(checks):
        n_groups = bucket.n_groups(groups)
        for check in checks[lhs]:
            encoding = get_encoding(check.rhs)
            n_ranges, low, high = _compute_rank_bounds(bucket, groups, encoding)
            for rule, comparison in limits[check.number].items():
                n_violating = n_ranges
                if comparison.admits_equals():
                    n_violating = (
                        encoding.too_far(low, high, comparison).sum()
                        if comparison.limit.is_finite()
                        else 0
                    )
                yield {
                    "candidate": check.number,
                    "rule": rule,
                    "n_groups": n_groups,
                    "n_violating": n_violating,
                }


def failures(
    bucket: Bucket,
    checks: Checks,
    comparisons: Mapping[str, Comparison],
    lone_nulls: bool,
) -> Iterator[dict]:
    """Yield the scopes in which each candidate has a conflict."""
    bucket = Bucket(bucket.table, lone_nulls)
    for check, groups, _ in _iter_conflicts(bucket, checks, comparisons):
        scopes = bucket.by_scope(groups)
        yield {"candidate": check.number, SCOPE: scopes.one_of(scopes.rows)}


def refutations(
    bucket: Bucket,
    checks: Checks,
    comparisons: Mapping[str, Comparison],
    lone_nulls: bool,
) -> Iterator[dict]:
    """Yield a counterexample per violated candidate: two conflicting rows' tags and the columns they agree on."""
    bucket = Bucket(bucket.table, lone_nulls)
    columns = [name for name in bucket.table.column_names if name != TAG]
    for check, groups, encoding in _iter_conflicts(bucket, checks, comparisons):
        group = groups.only(np.arange(groups.n) == 0)
        a, b = (
            group.rows[encoding.ranks[group.rows] == rank][0]
            for rank in encoding.extremes(group)
        )
        agree_set = ",".join(
            name for name in columns if bucket.codes(name)[a] == bucket.codes(name)[b]
        )
        yield {
            "candidate": check.number,
            "agree": agree_set,
            "row_a": bucket.tags[a],
            "row_b": bucket.tags[b],
        }


def breaks(bucket: Bucket, checks: Checks) -> Iterator[dict]:
    """For each violated candidate, yield the lowest tag of any row that conflicts with the first row of its group."""
    for check, groups in bucket.faulty_groups(checks, bucket.is_mixed):
        times = bucket.tags[groups.rows]
        values = bucket.codes(check.rhs)[groups.rows]
        is_first = times == groups.reduce(np.minimum, times)[groups.ids]
        first_values = groups.reduce(np.maximum, np.where(is_first, values, -1))
        yield {
            "candidate": check.number,
            "time": times[values != first_values[groups.ids]].min(),
        }


def top_hits(table: pa.Table, targets: Sequence[Mapping[int, int]]) -> pa.Table:
    """Aggregate the (side, hits, group, values) rows of complete groups into (candidate, top_hits, hits).

    top_hits weights each group's hits by the share of its most frequent value. For each LHS, `targets` maps candidate
    ids to the position of their RHS value.
    """
    lhs_ids, hits, keys = (table[name].to_numpy() for name in ("side", "hits", "group"))
    rhs_values = (
        table["values"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    records = []
    for lhs_id in np.unique(lhs_ids):
        indices = np.flatnonzero(lhs_ids == lhs_id)
        unique_keys, ids = np.unique(keys[indices], return_inverse=True)
        weights = Groups(indices, ids, len(unique_keys)).one_of(hits[indices])
        sizes = np.bincount(ids)
        for candidate, position in targets[lhs_id].items():
            pairs, counts = np.unique(
                ids << 32 | rhs_values[indices, position].view(np.uint32),
                return_counts=True,
            )
            mode_counts = np.zeros(len(unique_keys), np.int64)
            np.maximum.at(mode_counts, pairs >> 32, counts)
            records.append(
                {
                    "candidate": candidate,
                    "top_hits": (weights * mode_counts / sizes).sum(),
                    "hits": weights.sum(),
                }
            )
    return pa.Table.from_pylist(
        records,
        pa.schema({"candidate": "int32", "top_hits": "double", "hits": "int64"}),
    )


def tabulate(records: Iterable[dict], bucket: Bucket, schema: pa.Schema) -> pa.Table:
    """Convert records to an Arrow table, resolving each scope from the index of one of its rows."""
    names = schema.names
    chunks = [
        np.broadcast_arrays(*[np.atleast_1d(record[name]) for name in names])
        for record in records
    ]
    if not chunks:
        return schema.empty_table()
    columns = dict(zip(names, map(np.concatenate, zip(*chunks))))
    if SCOPE in columns:
        columns[SCOPE] = bucket.table[SCOPE].take(columns[SCOPE])
    return pa.table(columns).cast(schema)


def _compute_rank_bounds(
    bucket: Bucket, groups: Groups, encoding: RankEncoding
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the number of groups with a non-ignored value, and the min and max ranks of those with several."""
    low, high = encoding.extremes(groups)
    ignored = encoding.ranks == IGNORED_RANK
    n_empty = (
        ignored.sum()
        - ignored[groups.rows].sum()
        + np.count_nonzero(high == IGNORED_RANK)
    )
    return bucket.n_groups(groups) - n_empty, low[low < high], high[low < high]


def _count_rhs_values(
    bucket: Bucket, groups: Groups, rhs: str
) -> tuple[Groups, np.ndarray]:
    """Return the groups deduplicated by RHS value, and the number of source rows each remaining row represents."""
    values = groups.split(bucket.codes(rhs))
    counts = values.reduce(np.add, bucket.tags[values.rows])
    return (
        Groups(values.one_of(groups.rows), values.one_of(groups.ids), groups.n),
        counts,
    )


def _iter_conflicts(
    bucket: Bucket, checks: Checks, comparisons: Mapping[str, Comparison]
) -> Iterator[tuple[Check, Groups, RankEncoding]]:
    get_encoding = _make_rank_encoder(bucket, comparisons)

    def has_conflict(groups: Groups, rhs: str) -> np.ndarray:
        return get_encoding(rhs).conflict(*get_encoding(rhs).extremes(groups))

    for check, groups in bucket.faulty_groups(checks, has_conflict):
        yield check, groups, get_encoding(check.rhs)


def _make_rank_encoder(
    bucket: Bucket, comparisons: Mapping[str, Comparison]
) -> Callable[[str], RankEncoding]:
    return cache(lambda rhs: RankEncoding(bucket.table[rhs], comparisons[rhs]))
