"""Column expressions for texts, and running numpy code on rows in batches of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_SIZE = 1 << 20


def text_column(name: str) -> Column:
    """A text column as valid UTF-8, in which null is the empty text."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def text_bytes_column(name: str) -> Column:
    """The bytes of a text column, in which null is the empty text."""
    return coalesce(col(name).cast("binary"), lit(b""))


def content_digest(content: Column) -> Column:
    """The SHA-256 of a text, which stands for it wherever equal texts are to meet."""
    return unhex(sha2(content, 256))


def temp_column_name() -> str:
    """A name for a working column that cannot clash with a column of the caller."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, struct: str) -> DataFrame:
    """Replace a struct column by its fields. They take the place of any columns with the same names."""
    return df.withColumns(
        {name: col(struct)[name] for name in df.schema[struct].dataType.names}
    ).drop(struct)


def batch_slices(values: pa.Array, size: int = BATCH_SIZE) -> Iterator[slice]:
    """Consecutive slices with about `size` bytes of text, or elements of lists. A value is never cut."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(measure(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def add_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Mapping[str, Iterable]],
    ddl: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Every row with the columns of `ddl` added, in place of any with the same names. Nothing is shuffled.

    `compute` gets an Arrow array per input, cut to `batch_size` of the first, and returns the new columns by name.
    All other columns stay in the JVM.
    """
    struct = StructType.fromDDL(ddl)
    schema = to_arrow_schema(struct)

    def in_batches(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*[column[part] for column in columns])
            for part in batch_slices(columns[0], batch_size)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(result), schema).to_struct_array()
                for result in results
            ]
        )

    # Catalyst would copy a deterministic call into a filter on its result, and so compute it twice.
    function = arrow_udf(in_batches, struct).asNondeterministic()
    name = temp_column_name()
    return flatten_struct(df.withColumn(name, function(*inputs)), name)


def to_list_array(runs: Sequence[np.ndarray], kind: type) -> pa.Array:
    """One Arrow list for each array, with its bits read as numbers of this kind."""
    return pa.array(
        [run.view(kind) for run in runs], pa.list_(pa.from_numpy_dtype(kind))
    )


def flattened(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists, and the length of each list; a null list is empty."""
    elements = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return elements, pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )
