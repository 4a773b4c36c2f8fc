"""Validate deliveries against historical readings and quarantine those that conflict."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from depmine.operators.joins import Lookup
from depmine.session import run_concurrently
from depmine.sources.store import StoredTable
from depmine.streaming.runner import StreamJob, deduplicate_deliveries


class HistoryValidator(StreamJob):
    """Validates a numeric column of each delivery against `history`, for keys with exactly one historical value.

    Conflicting deliveries go to `quarantine` and all others to `accepted`. The lookup table is persisted on first use,
    so a resumed job validates against the same snapshot even if the history has grown.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        history: DataFrame,
        key: str,
        value: str,
    ) -> None:
        super().__init__(spark, output_dir)
        self._key = key
        self._value = value
        self._expected = f"expected_{value}"
        self.accepted = StoredTable(spark, f"{output_dir}/accepted")
        self.quarantine = StoredTable(spark, f"{output_dir}/quarantine")

        unique_value = when(F.min(value) == F.max(value), F.min(value))
        lookup_table = StoredTable(spark, f"{output_dir}/mapping")
        expected_df = (
            history.dropna(subset=[key, value])
            .groupBy(key)
            .agg(unique_value.alias(self._expected))
        )
        lookup_table.replace(expected_df.dropna(), "history")
        self._mapping = Lookup(lookup_table.read(), [key])

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_deliveries(stream)

    def store(self, batch: DataFrame, label: str) -> None:
        actual = col(self._value)
        expected = col(self._expected)
        status = (
            when(
                col(self._key).isNull() | actual.isNull() | actual.isNaN(), "incomplete"
            )
            .when(expected.isNull(), "unknown")
            .when(actual == expected, "ok")
            .otherwise("conflict")
        )
        validated_df = self._mapping.join(batch, "left").withColumn("verdict", status)
        writes = [
            partial(
                self.accepted.append, validated_df.where("verdict != 'conflict'"), label
            ),
            partial(
                self.quarantine.append,
                validated_df.where("verdict = 'conflict'"),
                label,
            ),
        ]
        run_concurrently(self.spark, writes)

    def results(self) -> DataFrame:
        """Return all deliveries with expected_<value> and verdict ('incomplete', 'unknown', 'ok' or 'conflict')."""
        return self.accepted.read().union(self.quarantine.read())
