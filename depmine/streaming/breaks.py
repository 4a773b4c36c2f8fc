"""Monitor exact dependency candidates on the live feed and record when each was first violated."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, row_number, transform

from depmine.functions.columns import nested_literal, literal_at
from depmine.kernels.buckets import TAG
from depmine.operators.counts import first_violation_times
from depmine.operators.partitions import spread
from depmine.operators.passes import CheckPass
from depmine.operators.prepared import PreparedTable
from depmine.plans.candidates import Dependency, referenced_columns
from depmine.sources.store import StoredTable, hash_partitioning
from depmine.sources.tables import create_literal_table
from depmine.sources.workspace import materialise
from depmine.streaming.runner import DEFAULT_SHARDS, StreamJob

OBSERVATION_COLUMNS = ["candidate", "left", "right"]
DEADLINES_TYPE = "array<struct<candidate: int, deadline: timestamp_ntz>>"


class ExactMonitor(StreamJob):
    """Records each exact candidate's first violation: the earliest received_at by which two deliveries conflicted.

    Each batch is first checked in isolation. Only deliveries received before a candidate's known violation can move it
    earlier, so only those are aggregated into observations: the first-seen time of each RHS value per LHS group.
    Observations are hash-partitioned by their first LHS value into `n_shards` shards, and a batch is compared only
    with the stored observations of its own groups.
    """

    stateful = False

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        candidates: Sequence[Dependency],
        n_shards: int = DEFAULT_SHARDS,
    ) -> None:
        super().__init__(spark, output_dir)
        self._watched = sorted(set(candidates))
        self._sightings = StoredTable(
            spark,
            f"{output_dir}/sightings",
            hash_partitioning(col("left")[0], n_shards=n_shards),
        )
        self._verdicts = StoredTable(spark, f"{output_dir}/verdicts")

    def store(self, batch: DataFrame, label: str) -> None:
        if self._verdicts.has(label):
            return
        known_violations = (
            self.results().where("NOT holds").collect()
            if self._verdicts.exists()
            else []
        )
        table = PreparedTable(
            batch, referenced_columns(self._watched), tag="received_at"
        )
        check_pass = CheckPass(table, self._watched)
        violated_at = {
            Dependency.of(row.lhs, row.rhs): row.broken_at for row in known_violations
        }
        _record_first_violations(
            violated_at,
            check_pass.candidates,
            first_violation_times(check_pass).collect(),
        )

        updates = self._first_sightings(table, violated_at)
        if self._sightings.exists():
            updates = materialise(updates)
            existing = self._sightings.read(
                self._sightings.partitions_of(updates)
            ).join(updates, OBSERVATION_COLUMNS[:2], "left_semi")
            combined = existing.withColumn("stored", col("time")).unionByName(
                updates, allowMissingColumns=True
            )
            first_seen = materialise(
                combined.groupBy(OBSERVATION_COLUMNS).agg(
                    *[F.min(name).alias(name) for name in ("time", "stored")]
                )
            )
            row_num = row_number().over(
                Window.partitionBy(OBSERVATION_COLUMNS[:2]).orderBy("time")
            )
            violations = first_seen.withColumn("place", row_num).where("place = 2")
            _record_first_violations(
                violated_at,
                self._watched,
                violations.groupBy("candidate").agg(F.min("time")).collect(),
            )
            updates = first_seen.where("NOT time <=> stored").drop("stored")
        self._sightings.append(updates, label)

        result_rows = [
            (*candidate, candidate not in violated_at, violated_at.get(candidate))
            for candidate in self._watched
        ]
        schema = "lhs array<string>, rhs string, holds boolean, broken_at timestamp_ntz"
        self._verdicts.replace(
            create_literal_table(self.spark, result_rows, schema).coalesce(1), label
        )

    def results(self) -> DataFrame:
        """Return one row per candidate (lhs, rhs, holds, broken_at)."""
        return self._verdicts.read()

    def _first_sightings(
        self, table: PreparedTable, violated_at: dict[Dependency, datetime]
    ) -> DataFrame:
        """Return the first-seen time of each RHS value per candidate and LHS group (candidate, left, right, time).

        Only rows received before the candidate's first violation are included. Values are cast to strings so that all
        candidates can share one table.
        """
        names = list(table.left)
        cutoffs = [
            {
                "candidate": index,
                "deadline": violated_at.get(candidate, datetime.max).isoformat(),
            }
            for index, candidate in enumerate(self._watched)
        ]
        cells = array(
            *[col(col_name).cast("string") for col_name in table.left.values()]
        )
        cells_df = spread(
            table.rows.select(col(TAG).alias("time"), cells.alias("cells"))
        )
        exploded_df = cells_df.select(
            "*", inline(nested_literal(cutoffs, DEADLINES_TYPE))
        )

        def get_cell(position: Column) -> Column:
            return get("cells", position)

        lhs_positions = [list(map(names.index, lhs)) for lhs, _ in self._watched]
        lhs_values = transform(
            literal_at(lhs_positions, "array<int>", "candidate"), get_cell
        )
        rhs_value = get_cell(
            literal_at(
                [names.index(rhs) for _, rhs in self._watched], "int", "candidate"
            )
        )
        grouped = exploded_df.where("time < deadline").groupBy(
            "candidate", lhs_values.alias("left"), rhs_value.alias("right")
        )
        return grouped.agg(F.min("time").alias("time"))


def _record_first_violations(
    violated_at: dict[Dependency, datetime],
    candidates: Sequence[Dependency],
    violations: Iterable[tuple[int, datetime]],
) -> None:
    for index, timestamp in violations:
        violated_at[candidates[index]] = min(
            timestamp, violated_at.get(candidates[index], timestamp)
        )
