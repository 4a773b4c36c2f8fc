"""Approximate statistics that need one or two scans and minimal shuffling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    rand,
    when,
    xxhash64,
)

from depmine.functions.columns import named, literal_at, quoted
from depmine.functions.numbers import finite_or_null
from depmine.kernels.checks import top_hits
from depmine.operators.buckets import bucket_count, group_by_bucket
from depmine.operators.grouping_sets import label_candidates
from depmine.operators.partitions import spread
from depmine.plans.candidates import Dependency, referenced_columns
from depmine.session import core_count
from depmine.sources.tables import create_literal_table
from depmine.sources.workspace import materialise

# 2**14 registers give a standard error of 0.8%.
HLL_BITS = 14

# A frequent-items sketch of this size has an error below 0.1% of the row count.
TRACKED_VALUES = 4_000

SKETCHES_PER_MERGE = 256

# Percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# These sample sizes give a row share a standard error of at most 0.005 and an upward bias of at most about 0.01.
PROBES = 10_000
ROWS_PER_PROBE = 2_500


def estimate_group_counts(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each column set with HyperLogLog sketches. Returns (columns, n_groups)."""
    names = sorted({name for names in column_sets for name in names})
    # Hash each column separately first, so that the combined hash depends on which column is null.
    hashed_df = spread(
        df.selectExpr(
            *[f"xxhash64({quoted(name)}) AS {quoted(name)}" for name in names]
        )
    )
    set_hashes_df = hashed_df.selectExpr(
        *[
            f"xxhash64({', '.join(map(quoted, cols))}) AS h{i}"
            for i, cols in enumerate(column_sets)
        ]
    )
    sketches = ", ".join(
        f"hll_sketch_agg(h{i}, {HLL_BITS})" for i in range(len(column_sets))
    )
    partial_df = set_hashes_df.groupBy(_sketch_merge_key()).agg(
        expr(f"array({sketches}) AS sketches")
    )
    grouped = partial_df.select(posexplode("sketches").alias("set", "sketch")).groupBy(
        "set"
    )
    counts_df = grouped.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_groups")
    )
    sets_df = create_literal_table(
        df.sparkSession, enumerate(column_sets), "set int, columns array<string>"
    )
    return sets_df.join(broadcast(counts_df), "set", "left").drop("set").fillna(0)


def estimate_frequent_values(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the values that make up at least `share` of their column. Returns (column_name, cell_value, n_rows).

    Values are cast to string, and null counts as a value. Values down to 75% of the threshold may also be returned.
    """
    cutoff = 0.75 * share
    strings_df = df.select(
        *[named(name).cast("string").alias(name) for name in df.columns]
    )
    unpivoted_df = spread(strings_df).unpivot(
        [], list(map(quoted, df.columns)), "column_name", "text"
    )
    k = math.ceil(1 / cutoff) + 1
    n_tracked = max(TRACKED_VALUES, 30 * k)
    # Prefix every value in the sketch, so that the empty string can represent null.
    sketch = expr(
        f"approx_top_k_accumulate(coalesce('=' || text, ''), {n_tracked}) AS sketch"
    )
    partial_df = unpivoted_df.groupBy("column_name", _sketch_merge_key()).agg(
        sketch, count("*").alias("total")
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {k}) AS top"
    )
    top_k_df = (
        partial_df.groupBy("column_name")
        .agg(top_k, F.sum("total").alias("total"))
        .select("*", inline("top"))
    )
    frequent_df = top_k_df.where(col("count") >= col("total") * cutoff)
    return frequent_df.selectExpr(
        "column_name", "substr(nullif(item, ''), 2) AS cell_value", "count AS n_rows"
    )


def estimate_range_percentiles(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    measures: Sequence[str],
    percents: Sequence[int],
) -> DataFrame:
    """Estimate percentiles of each measure's per-group range, over groups with at least two finite values.

    Columns: measure_name, pct, n_groups, range_value.
    """
    ranges = []
    for name in measures:
        value = finite_or_null(named(name))
        ranges.append(when(count(value) >= 2, F.max(value) - F.min(value)).alias(name))
    ranges_df = (
        df.groupBy(*group_cols)
        .agg(*ranges)
        .unpivot([], list(map(quoted, measures)), "measure_name", "spread")
    )
    percentiles = percentile_approx(
        "spread", [percent / 100 for percent in percents], RANK_ACCURACY
    )
    grouped = ranges_df.where("spread IS NOT NULL").groupBy("measure_name")
    summary_df = grouped.agg(
        count("*").alias("n_groups"), percentiles.alias("percentiles")
    )
    exploded_df = summary_df.select(
        "*", posexplode("percentiles").alias("position", "range_value")
    )
    return exploded_df.select(
        "measure_name",
        literal_at(percents, "int", "position").alias("pct"),
        "n_groups",
        "range_value",
    )


def estimate_row_shares(
    df: DataFrame, candidates: Sequence[Dependency], seed: int = 0
) -> DataFrame:
    """Estimate the fraction of rows that have their group's most frequent RHS value. Returns (lhs, rhs, row_share).

    This equals the mean, over all rows, of that value's share in the row's group. It is therefore enough to sample
    PROBES rows and measure only their groups, each downsampled to about ROWS_PER_PROBE rows. Unlike a simple row
    sample, this keeps small groups intact, and the work after the scans does not grow with the table. Every row is
    sampled if the table has at most PROBES rows.
    """
    fraction = min(1.0, PROBES / max(df.count(), 1))
    names = referenced_columns(candidates)
    lhs_sets = sorted({candidate.lhs for candidate in candidates})
    hashed_df = spread(
        df.select(array(*[xxhash64(quoted(name)) for name in names]).alias("codes"))
    )
    hashes = [
        f"xxhash64({i}, {', '.join(f'codes[{names.index(x)}]' for x in lhs)})"
        for i, lhs in enumerate(lhs_sets)
    ]
    group_keys = posexplode(expr(f"array({', '.join(hashes)})")).alias("side", "group")

    sample_df = hashed_df.sample(fraction=fraction, seed=seed)
    probes_df = (
        sample_df.select(group_keys).groupBy("group").agg(count("*").alias("hits"))
    )
    sizes_df = materialise(
        hashed_df.select(group_keys)
        .join(broadcast(probes_df), "group")
        .groupBy("group", "hits")
        .count()
    )
    matched_df = (
        hashed_df.withColumn("lot", rand(seed + 1))
        .select("*", group_keys)
        .join(broadcast(sizes_df), "group")
    )
    downsampled_df = matched_df.where(col("lot") * col("count") < ROWS_PER_PROBE)

    # Shuffle each row once per LHS, not per candidate. 32-bit hashes suffice to distinguish values in groups this small.
    values = [
        expr(f"int(shiftright(codes[{position}], 32))")
        for position in range(len(names))
    ]
    packed_df = downsampled_df.select(
        "side", "hits", "group", array(*values).alias("values")
    )
    targets = [
        {i: names.index(rhs) for i, (lhs, rhs) in enumerate(candidates) if lhs == cols}
        for cols in lhs_sets
    ]
    [[n_rows]] = sizes_df.agg(F.sum(least("count", lit(ROWS_PER_PROBE)))).collect()
    n_buckets = bucket_count(
        (n_rows or 0) * (64 + 4 * len(names)), core_count(df.sparkSession)
    )
    grouped = group_by_bucket(
        packed_df, pmod("group", lit(n_buckets)).cast("int"), n_buckets
    )
    partial_df = grouped.applyInArrow(
        lambda bucket: top_hits(bucket, targets),
        "candidate int, top_hits double, hits bigint",
    )
    shares_df = partial_df.groupBy("candidate").agg(
        expr("sum(top_hits) / sum(hits) AS row_share")
    )
    return label_candidates(candidates, shares_df).fillna(1.0)


def _sketch_merge_key() -> Column:
    """Return the grouping key for the first merge stage, since one task cannot merge every partition's sketches."""
    return expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}")
