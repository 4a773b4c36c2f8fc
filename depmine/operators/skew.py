"""Estimate table size and detect hot keys, which have too many rows for a single task.

Estimation errors only shift work between exact methods and never affect results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import desc, expr, isnull, row_number

from depmine.functions.columns import quoted, estimate_row_bytes
from depmine.plans.pivots import Key

SAMPLE_FRACTION = 1 / 256

# A value is hot if its rows take more memory than this.
HOT_BYTES = 32 << 20

# Maximum number of hot values listed per column. If a column has more, all its values are treated as hot.
MOST_LISTED = 1_000


class ColumnSkew(NamedTuple):
    """A column's estimated value distribution. If hot_share is 1, all values are treated as hot, listed or not."""

    n_sampled_values: int = 0
    top_share: float = 0.0
    hot_share: float = 0.0
    hot_hashes: tuple[int, ...] = ()
    n_values: float = 0.0


class TableSkew(NamedTuple):
    """Estimated table size and per-column skew."""

    n_rows: int
    n_bytes: int
    columns: dict[str, ColumnSkew]

    def is_repetitive(self, columns: Sequence[str]) -> bool:
        """Return whether duplicate rows are likely: each column averages over two sampled rows per distinct value."""
        return all(
            2 * self.columns[name].n_sampled_values < self.n_rows * SAMPLE_FRACTION
            for name in columns
        )


def key_hash(key: Key) -> str:
    """Return the SQL hash expression used to partition by a key and to identify its hot values."""
    return f"xxhash64({', '.join(map(quoted, key))})"


def estimate_skew(df: DataFrame, columns: Sequence[str]) -> TableSkew:
    """Estimate table size and per-column skew from a single sample."""
    n_rows, n_bytes, skews = _estimate_from_sample(df, [(name,) for name in columns])
    return TableSkew(n_rows, n_bytes, dict(zip(columns, skews)))


def estimate_key_skews(df: DataFrame, keys: Sequence[Key]) -> dict[Key, ColumnSkew]:
    """Estimate the skew of each composite key from a single sample."""
    _, _, skews = _estimate_from_sample(df, keys)
    return dict(zip(keys, skews))


def _estimate_from_sample(
    df: DataFrame, keys: Sequence[Key]
) -> tuple[int, int, list[ColumnSkew]]:
    # The trailing constant puts all rows in one group, which yields the totals.
    hashes = ", ".join([*map(key_hash, keys), "0L"])
    hashes_df = df.sample(fraction=SAMPLE_FRACTION, seed=0).select(
        estimate_row_bytes(df.schema).alias("size"),
        expr(f"posexplode(array({hashes})) AS (position, hash)"),
    )
    counts_df = hashes_df.groupBy("position", "hash").agg(
        expr("count(*) AS n"), expr("sum(size) AS size")
    )

    # Aggregate to one row per hot value, plus one row for the column's remaining values.
    hot_hash = expr(f"if(size > {HOT_BYTES * SAMPLE_FRACTION}, hash, NULL) AS hot_hash")
    agg_exprs = [
        "count(*) AS n_values",
        "sum(n) AS n",
        "max(n) AS top",
        "sum(size) AS size",
    ]
    agg_exprs += ["count_if(n = 1) AS n_once", "count_if(n = 2) AS n_twice"]
    stats_df = counts_df.groupBy("position", hot_hash).agg(*map(expr, agg_exprs))
    rank = row_number().over(
        Window.partitionBy("position", isnull("hot_hash")).orderBy(desc("n"))
    )
    stats_by_key: list[list[Row]] = [[] for _ in range(len(keys) + 1)]
    for row in (
        stats_df.withColumn("place", rank).where(f"place <= {MOST_LISTED}").collect()
    ):
        stats_by_key[row.position].append(row)

    if not stats_by_key[-1]:
        return 0, 0, [ColumnSkew()] * len(keys)
    [totals] = stats_by_key[-1]
    skews = [_column_skew(stats, totals.n) for stats in stats_by_key[:-1]]
    return (
        round(totals.n / SAMPLE_FRACTION),
        round(totals.size / SAMPLE_FRACTION),
        skews,
    )


def _column_skew(stats: Sequence[Row], n_sampled: int) -> ColumnSkew:
    all_listed = sum(row.n for row in stats) == n_sampled
    hot_stats = [row for row in stats if row.hot_hash is not None]
    n_seen, n_once, n_twice = (
        sum(row[name] for row in stats) for name in ("n_values", "n_once", "n_twice")
    )
    # Estimate the distinct values missed by sampling without replacement, following Chao and Lin (2012).
    unsampled_share = 1 - SAMPLE_FRACTION
    n_unseen = (
        n_once**2
        * unsampled_share
        / (2 * n_twice * unsampled_share + n_once * SAMPLE_FRACTION)
        if n_once
        else 0
    )
    return ColumnSkew(
        n_sampled_values=n_seen,
        n_values=n_seen + n_unseen,
        top_share=max(row.top for row in stats) / n_sampled,
        hot_share=sum(row.n for row in hot_stats) / n_sampled if all_listed else 1.0,
        hot_hashes=tuple(row.hot_hash for row in hot_stats),
    )
