"""Skew-aware joins against lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from depmine.functions.columns import quoted, estimate_row_bytes
from depmine.session import max_shuffle_partitions
from depmine.sources.workspace import materialise

BROADCAST_BYTES = 32 << 20

# Rows sampled per task to detect hot keys. A key is hot if it has more than half the average row count per task.
SAMPLED_PER_TASK = 100


class Lookup:
    """A materialised lookup table with a size estimate and at most one row per join key.

    Small lookups are broadcast. Larger ones use a shuffle join in which each hot key is salted across a number of
    tasks proportional to its row count, and only the lookup entries for hot keys are replicated.
    """

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> None:
        self.keys = list(join_keys)
        self.entries = materialise(lookup_df)
        self.n_bytes = (
            self.entries.agg(F.sum(estimate_row_bytes(lookup_df.schema))).collect()[0][
                0
            ]
            or 0
        )

    def is_empty(self) -> bool:
        """Return whether the lookup table is empty."""
        return self.n_bytes == 0

    def is_small(self) -> bool:
        """Return whether the lookup table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Run a null-safe inner, left, semi or anti join on the keys. NaN also matches NaN."""
        aliases = {key: f"_key_{i}" for i, key in enumerate(self.keys)}
        join_on = [expr(f"{quoted(key)} <=> {alias}") for key, alias in aliases.items()]
        if self.is_small():
            return df.join(
                broadcast(self.entries.withColumnsRenamed(aliases)), join_on, how
            ).drop(*aliases.values())

        hot_df = broadcast(self._hot_keys(df))
        n_salts = coalesce("_n_salts", lit(1))
        salted_df = self._marked(df, hot_df, "_salt", spark_partition_id() % n_salts)
        replicated_df = self._marked(
            self.entries, hot_df, "_copy", explode(sequence(lit(0), n_salts - 1))
        )
        join_on.append(col("_salt") == col("_copy"))
        joined_df = salted_df.join(
            replicated_df.withColumnsRenamed(aliases).hint("merge"), join_on, how
        )
        return joined_df.drop("_salt", "_copy", *aliases.values())

    def _hash(self) -> Column:
        return xxhash64(*map(quoted, self.keys))

    def _marked(
        self, df: DataFrame, hot_df: DataFrame, name: str, salt: Column
    ) -> DataFrame:
        return (
            df.join(hot_df, self._hash() == col("_hot"), "left")
            .withColumn(name, salt)
            .drop("_hot", "_n_salts")
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the hash and salt count of each hot key. There are at most about two hot keys per task."""
        n_tasks = max_shuffle_partitions(df.sparkSession)
        hashes_df = df.select(self._hash().alias("_hot"))
        n_rows = max(hashes_df.count(), 1)
        fraction = min(1.0, SAMPLED_PER_TASK * n_tasks / n_rows)
        load = col("count") / (n_rows * fraction / n_tasks)
        counts_df = hashes_df.sample(fraction=fraction, seed=0).groupBy("_hot").count()
        return materialise(
            counts_df.where(load > 0.5).select(
                "_hot", ceil(2 * load).cast("int").alias("_n_salts")
            )
        )


def attach(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per join key. See Lookup."""
    return Lookup(lookup_df, join_keys).join(df, how)
