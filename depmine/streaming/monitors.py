"""Streaming monitors for individual dependencies.

Results are independent of micro-batch boundaries, processing order and duplicate deliveries.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, window

from depmine.checking.violations import get_top_values, count_rhs_values
from depmine.criteria import DEFAULT_SHARE, DEFAULT_TOLERANCE
from depmine.functions.columns import all_not_null
from depmine.functions.numbers import finite_or_null, range_exceeds
from depmine.operators.joins import attach
from depmine.plans.candidates import Dependency
from depmine.session import run_concurrently
from depmine.sources.store import StoredTable, hash_partitioning
from depmine.streaming.runner import DEFAULT_SHARDS, StreamJob, deduplicate_deliveries


class PairMonitor(StreamJob):
    """Maintains a streaming aggregate per key-value pair and a derived table of results per key.

    Each micro-batch contains only the updated pairs. Both tables are hash-partitioned by key into `n_shards` shards,
    and a batch reads and rewrites only the shards containing its keys. `n_shards` must not change for a job's folder.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        keys: Sequence[str],
        n_shards: int,
    ) -> None:
        super().__init__(spark, folder)
        self._pairs = StoredTable(
            spark, f"{folder}/pairs", hash_partitioning(*keys, n_shards=n_shards)
        )
        self._results = StoredTable(spark, f"{folder}/{table}", self._pairs.partition)

    @abstractmethod
    def conclude(self, pairs_df: DataFrame) -> DataFrame:
        """Compute the results for a set of keys from all their pairs. The aggregate is the last input column."""

    def store(self, batch_df: DataFrame, label: str) -> None:
        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            join_conditions = [
                existing_df[name].eqNullSafe(updates_df[name])
                for name in updates_df.columns[:-1]
            ]
            return existing_df.join(
                updates_df, join_conditions, "left_anti"
            ).unionByName(updates_df)

        self._pairs.merge(batch_df, upsert, label)
        affected_partitions = self._pairs.partitions_of(batch_df)
        self._results.replace(
            self.conclude(self._pairs.read(affected_partitions)),
            label,
            affected_partitions,
        )

    def results(self) -> DataFrame:
        return self._results.read()


class ViolationAlerts(PairMonitor):
    """Emits one alert for each distinct value of a key after the first, ordered by arrival time and delivery ID.

    Output columns: <key>, <value>, first_<value>, delivery_id and received_at.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        value: str,
        n_shards: int = DEFAULT_SHARDS,
    ) -> None:
        super().__init__(spark, folder, "alerts", [key], n_shards)
        self._key = key
        self._value = value

    def transform(self, stream_df: DataFrame) -> DataFrame:
        grouped_pairs = stream_df.where(all_not_null([self._key, self._value])).groupBy(
            self._key, self._value
        )
        return grouped_pairs.agg(
            F.min(struct("received_at", "delivery_id")).alias("first")
        )

    def conclude(self, pairs_df: DataFrame) -> DataFrame:
        # An out-of-order delivery may be the earliest for its key, so alerts are recomputed rather than appended.
        key = self._key
        value = self._value
        first_value_col = f"first_{self._value}"
        keys_df = pairs_df.groupBy(key).agg(
            min_by(value, "first").alias(first_value_col), count("*").alias("n_values")
        )
        alerts_df = attach(pairs_df, keys_df.where("n_values > 1"), [key]).where(
            col(value) != col(first_value_col)
        )
        return alerts_df.select(
            key, value, first_value_col, "first.delivery_id", "first.received_at"
        )


class SoftMonitor(PairMonitor):
    """Tracks the most frequent RHS value of each LHS group and whether it meets the minimum share.

    Output columns: <lhs>, n_rows, n_values, top_value, top_share and passes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: Dependency,
        share: float = DEFAULT_SHARE,
        n_shards: int = DEFAULT_SHARDS,
    ) -> None:
        super().__init__(spark, folder, "shares", rule.lhs, n_shards)
        self._rule = rule
        self._share = share

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_rhs_values(deduplicate_deliveries(stream_df), *self._rule)

    def conclude(self, pairs_df: DataFrame) -> DataFrame:
        return get_top_values(pairs_df, self._rule.lhs).withColumn(
            "passes", col("top_share") >= self._share
        )


class DeltaWindows(StreamJob):
    """Checks that the range of a measure stays within a tolerance for each sensor and event-time window.

    Lateness is computed from each delivery's event time and arrival time, because a watermark would depend on batch
    boundaries. Late deliveries are appended to the `late` table. The rest are merged into the results, which are
    partitioned by day, so the windows need no streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        measure: str,
        tolerance: float = DEFAULT_TOLERANCE,
        window_duration: str = "10 minutes",
        allowed_lateness: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        self._measure = col(measure)
        self._tolerance = tolerance
        self._window = window_duration
        self._lateness = allowed_lateness
        self._verdicts = StoredTable(
            spark, f"{folder}/verdicts", ("day", expr("string(date(window_start))"))
        )
        self.late = StoredTable(spark, f"{folder}/late")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(
            all_not_null(["sensor_id", "ts"])
            & finite_or_null(self._measure).isNotNull()
        )
        return deduplicate_deliveries(valid_df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        is_late = col("received_at") - col("ts") > lit(self._lateness)
        row_stats_df = batch_df.where(~is_late).select(
            "sensor_id",
            window("ts", self._window)["start"].alias("window_start"),
            lit(1).alias("n_rows"),
            self._measure.alias("low"),
            self._measure.alias("high"),
            lit(True).alias("passes"),
        )
        write_tasks = [
            partial(self.late.append, batch_df.where(is_late), label),
            partial(
                self._verdicts.merge, self._judge(row_stats_df), self._judge, label
            ),
        ]
        run_concurrently(self.spark, write_tasks)

    def results(self) -> DataFrame:
        """Return one row per sensor and window (sensor_id, window_start, n_rows, low, high, passes)."""
        return self._verdicts.read()

    def _judge(self, *stats_dfs: DataFrame) -> DataFrame:
        window_stats_df = (
            reduce(DataFrame.unionByName, stats_dfs)
            .groupBy("sensor_id", "window_start")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )
        )
        return window_stats_df.withColumn(
            "passes", ~range_exceeds(col("low"), col("high"), self._tolerance)
        )
