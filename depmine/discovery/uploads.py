"""Batch dependency discovery across many small files with different schemas.

The open candidates of all uploads are held in one DataFrame, which is validated and pruned level by level. Columns are
identified by index. A wide or long file only adds cost for its own candidates, which are distributed across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from depmine.criteria import DEFAULT_TOLERANCE, Delta, Exact, Soft
from depmine.discovery.search import resolve_max_lhs
from depmine.functions.gauges import TimeRangeMetric
from depmine.functions.text import PARSED_DECIMAL, plain_number
from depmine.ingest.casting import find_columns_of_type
from depmine.kernels.scales import Comparison
from depmine.kernels.uploads import verdicts
from depmine.plans.candidates import DEFAULT_MAX_LHS
from depmine.session import run_concurrently, max_shuffle_partitions
from depmine.sources.uploads import upload_cells, upload_headers
from depmine.sources.workspace import materialise

# Approximate workload (candidates * rows) that a task processes per chunk.
CHUNK_CELLS = 1_000_000

# Column kinds that support delta checks, mapped to (inferred type, type used for comparison).
MEASURED_KINDS = {
    "number": ("double", PARSED_DECIMAL),
    "time": ("timestamp", "timestamp_ntz"),
}

TESTED = (
    "upload_id bigint, width int, n_cells int, lhs array<int>, rhs int, holds boolean"
)


def discover_in_uploads(
    uploads: DataFrame,
    criterion: Exact | Soft = Exact(),
    *,
    infer_types: bool = False,
    max_lhs: int = DEFAULT_MAX_LHS,
) -> DataFrame:
    """Return the minimal dependencies (upload_id, lhs, rhs) of each readable upload that has data rows.

    Fields are compared as strings. With `infer_types`, all-numeric columns are compared by value.
    """
    files = _files(uploads)
    if infer_types:
        files = _with_targets(files, "number").withColumn(
            "cells", _convert_cells(plain_number, lambda cell: cell)
        )
    # Materialise the numeric column indices too. If used only once, Catalyst would inline and recompute them per cell.
    files = materialise(files).withColumn("targets", expr("sequence(0, width - 1)"))
    if isinstance(criterion, Soft):
        test = partial(verdicts, test=criterion.share, weighted=criterion.weighted)
    else:
        test = partial(
            verdicts,
            test=Comparison(criterion.nulls != "value"),
            lone_nulls=criterion.nulls == "complete",
        )
    return _with_column_names(
        _search_minimal_dependencies(files, test, max_lhs), upload_headers(uploads)
    )


def discover_deltas_in_uploads(
    uploads: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
    *,
    max_lhs: int = DEFAULT_MAX_LHS,
) -> DataFrame:
    """Return the minimal delta dependencies (upload_id, lhs, rhs, kind) of each readable upload.

    An RHS column must contain only numbers or only timestamps. LHS values are compared as strings.
    """
    limit = Decimal(repr(Delta(tolerance).tolerance))
    if not limit:
        raise ValueError("no range of times is below a tolerance of 0")
    comparisons = {
        "number": Comparison(True, limit),
        "time": Comparison(True, limit * TimeRangeMetric.unit, strict=True),
    }

    def discover_for_kind(kind: str) -> DataFrame:
        values = _convert_cells(
            lambda cell: cell.try_cast(MEASURED_KINDS[kind][1]), lambda _: None
        )
        # Serialise the cells as one string, which is much smaller than the array plus its parsed values.
        # This is lossless because no cell is an empty string or contains a comma.
        files = _with_targets(_files(uploads), kind).withColumn(
            "cells", array_join("cells", ",", "")
        )
        cells = transform(split("cells", ","), lambda cell: when(cell != "", cell))

        def deserialise(df: DataFrame) -> DataFrame:
            return df.withColumn("cells", cells).withColumn("values", values)

        eligible_files = materialise(files).where("size(targets) > 0")
        test = partial(verdicts, test=comparisons[kind])
        return _search_minimal_dependencies(
            eligible_files, test, max_lhs, deserialise
        ).withColumn("kind", lit(kind))

    results = run_concurrently(
        uploads.sparkSession,
        [partial(discover_for_kind, kind) for kind in MEASURED_KINDS],
    )
    return _with_column_names(reduce(DataFrame.union, results), upload_headers(uploads))


def _files(uploads: DataFrame) -> DataFrame:
    return upload_cells(uploads).withColumn("n_cells", size("cells"))


def _with_targets(files: DataFrame, kind: str) -> DataFrame:
    return files.withColumn(
        "targets",
        find_columns_of_type(col("cells"), col("width"), MEASURED_KINDS[kind][0]),
    )


def _convert_cells(
    target_fn: Callable[[Column], Column], default_fn: Callable[[Column], Column | None]
) -> Column:
    def convert_cell(cell: Column, index: Column) -> Column:
        return when(
            array_contains("targets", index % col("width")), target_fn(cell)
        ).otherwise(default_fn(cell))

    return transform("cells", convert_cell)


def _search_minimal_dependencies(
    files: DataFrame,
    test: Callable,
    max_lhs: int,
    deserialise: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Find each file's minimal dependencies by column index, restricting the RHS to its `targets`.

    A candidate is tested only if every LHS subset with one column removed was tested and failed. `deserialise` runs
    after the final shuffle to convert the files to the format that `test` expects.
    """
    n_partitions = max_shuffle_partitions(files.sparkSession)
    targets_df = files.selectExpr(
        "upload_id", "width", "n_cells", "explode(targets) AS rhs"
    )
    failed = targets_df.where("n_cells > 0").withColumn(
        "lhs", array().cast("array<int>")
    )
    results = []
    for lhs_size in range(1, resolve_max_lhs(max_lhs, ()) + 1):
        extra_column = explode(
            expr("array_except(sequence(0, width - 1), array_append(lhs, rhs))")
        )
        expanded = failed.withColumn("further", extra_column)
        expanded = expanded.withColumn(
            "lhs", expr("sort_array(array_append(lhs, further))")
        )
        n_chunks = ceil(
            F.pow("width", lhs_size)
            / math.factorial(lhs_size)
            * col("n_cells")
            / CHUNK_CELLS
        )
        bucketed = expanded.select(
            "upload_id",
            pmod(xxhash64("lhs", "rhs"), n_chunks).alias("chunk"),
            "lhs",
            "rhs",
        )
        by_candidate = bucketed.repartition(n_partitions, "upload_id", "chunk").groupBy(
            bucketed.columns
        )
        by_chunk = (
            by_candidate.count()
            .where(col("count") == lhs_size)
            .groupBy("upload_id", "chunk")
        )
        chunks = by_chunk.agg(
            collect_list(struct("lhs", "rhs")).alias("candidates")
        ).join(files, "upload_id")

        repartitioned = chunks.repartition(n_partitions, "upload_id", "chunk")
        tested = materialise(deserialise(repartitioned).mapInArrow(test, TESTED))
        results.append(tested.where("holds").select("upload_id", "lhs", "rhs"))
        failed = tested.where("NOT holds").drop("holds")
    return reduce(DataFrame.union, results)


def _with_column_names(dependencies_df: DataFrame, headers: DataFrame) -> DataFrame:
    """Replace column indices with the names from each file's header."""
    name_exprs = {
        "lhs": expr("sort_array(transform(lhs, position -> names[position]))"),
        "rhs": expr("names[rhs]"),
    }
    return (
        dependencies_df.join(headers.hint("merge"), "upload_id")
        .withColumns(name_exprs)
        .drop("names")
    )
