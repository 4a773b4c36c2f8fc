"""A readings table keyed by sensor and timestamp, updated by upserts from the live feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, month, when, year

from depmine.functions.columns import all_not_null
from depmine.operators.joins import Lookup
from depmine.session import run_concurrently
from depmine.sources.schemas import ATTRIBUTES
from depmine.sources.store import StoredTable

KEY_COLUMNS = ("sensor_id", "ts")
VALUE_COLUMNS = tuple(name for name in ATTRIBUTES if name not in KEY_COLUMNS)

# Batch-loaded readings have a null received_at, which sorts first and so has the lowest precedence.
PRECEDENCE_EXPR = "struct(received_at, source_id)"


class KeyedReadings:
    """One row per sensor and timestamp, partitioned by measurement month so merges rewrite only affected partitions.

    Feed records take precedence over batch-loaded readings; ties go to the later arrival time, then the higher id.
    Both are stored with each row, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._table = StoredTable(
            spark, f"{base_path}/readings", ("month", _month_partition("ts"))
        )
        arrival_partition = coalesce(_month_partition("received_at"), lit("load"))
        self._keyless = StoredTable(
            spark, f"{base_path}/without_key", ("arrival", arrival_partition)
        )

    def load(self, readings: DataFrame) -> None:
        """Upsert readings from the monthly files."""
        metadata_exprs = [
            "cast(NULL AS timestamp_ntz) AS received_at",
            "reading_id AS source_id",
            "true AS loaded",
        ]
        self._merge(readings.selectExpr(*ATTRIBUTES, *metadata_exprs), rank="source_id")

    def deliver(self, deliveries: DataFrame) -> None:
        """Upsert records from the live feed."""
        metadata_exprs = ["received_at", "delivery_id AS source_id", "false AS loaded"]
        self._merge(
            deliveries.selectExpr(*ATTRIBUTES, *metadata_exprs), PRECEDENCE_EXPR
        )

    def read(self) -> DataFrame:
        """Return the current row for each key, with the feed's outcome: 'kept', 'updated' or 'inserted'."""
        outcome = (
            when(col("received_at").isNull(), "kept")
            .when(col("loaded"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            *KEY_COLUMNS, *VALUE_COLUMNS, outcome.alias("outcome")
        )

    def without_key(self) -> DataFrame:
        """Return the rows quarantined for a null sensor id or timestamp."""
        return self._keyless.read()

    def _merge(self, df: DataFrame, rank: str) -> None:
        merge_keyed = partial(
            self._table.merge,
            _deduplicate_by_key(df.where(all_not_null(KEY_COLUMNS)), rank),
            _upsert_changes,
        )
        merge_keyless = partial(
            self._keyless.merge,
            df.where(~all_not_null(KEY_COLUMNS)).distinct(),
            _union_distinct,
        )
        run_concurrently(self._spark, [merge_keyed, merge_keyless])


def _month_partition(timestamp_column: str) -> Column:
    return (year(timestamp_column) * 100 + month(timestamp_column)).cast("string")


def _union_distinct(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return stored.unionByName(changes).distinct()


def _upsert_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into `stored`. If the changed keys can be broadcast, unmatched rows avoid a shuffle."""
    changed_keys = Lookup(changes.select(*KEY_COLUMNS), KEY_COLUMNS)
    if not changed_keys.is_small():
        return _deduplicate_by_key(stored.unionByName(changes))
    affected = changed_keys.join(stored, "left_semi").unionByName(changes)
    return changed_keys.join(stored, "left_anti").unionByName(
        _deduplicate_by_key(affected)
    )


def _deduplicate_by_key(df: DataFrame, rank: str = PRECEDENCE_EXPR) -> DataFrame:
    """Keep the highest-ranked row per key, marked as loaded if any row for the key was. Tied rows are duplicates."""
    agg_exprs = [
        expr(f"max_by({name}, {rank}) AS {name}")
        for name in (*VALUE_COLUMNS, "received_at", "source_id")
    ]
    return df.groupBy(*KEY_COLUMNS).agg(*agg_exprs, bool_or("loaded").alias("loaded"))
