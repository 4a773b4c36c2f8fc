"""The log of reported dependencies (dataset_id, run_no, kind, lhs, rhs) and the catalog that aggregates it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    forall,
    lit,
    size,
    sort_array,
    struct,
)

from depmine.functions.names import name_set, join_names
from depmine.operators.joins import attach
from depmine.sources.store import StoredTable, hash_partitioning

RUN_KEY = ("dataset_id", "run_no")
DEPENDENCY_COLUMNS = ("kind", "lhs", "rhs")


def is_valid_entry() -> Column:
    """Return a predicate that matches entries with a complete, non-trivial dependency."""
    all_names_valid = forall(
        "lhs", lambda name: coalesce(name != col("rhs"), lit(False))
    )
    return coalesce((size("lhs") > 0) & all_names_valid, lit(False))


def filter_valid_entries(log: DataFrame) -> DataFrame:
    """Return the valid entries, with lhs deduplicated and sorted."""
    return log.where(is_valid_entry()).withColumn("lhs", name_set("lhs"))


def get_latest_exact_dependencies(entries: DataFrame) -> DataFrame:
    """Return the distinct exact dependencies (dataset_id, lhs, rhs) of each dataset's latest run that reported any."""
    exact = entries.where("kind = 'exact'")
    latest_runs = exact.groupBy("dataset_id").agg(F.max("run_no").alias("run_no"))
    return (
        attach(exact, latest_runs, RUN_KEY, "left_semi")
        .select("dataset_id", "lhs", "rhs")
        .distinct()
    )


def group_by_rhs(entries: DataFrame) -> DataFrame:
    """Collect the formatted lhs values in order of size (lhs_list) and their count (n_lhs) per run, kind and rhs."""
    sorted_lhs = sort_array(
        collect_list(struct(size("lhs"), join_names("lhs").alias("text")))
    )
    distinct = entries.select(*RUN_KEY, *DEPENDENCY_COLUMNS).distinct()
    grouped = distinct.groupBy(*RUN_KEY, "kind", "rhs").agg(
        sorted_lhs["text"].alias("lhs_list")
    )
    return grouped.withColumn("n_lhs", size("lhs_list"))


class Catalog:
    """A persistent catalog of all reported dependencies, each stored with the set of runs that reported it.

    Storing a set makes merges idempotent and order-independent, and allows partial runs. Datasets are hash-partitioned
    into `n_shards` directories. That count must stay fixed for a path, and a merge rewrites only the affected shards.
    """

    def __init__(self, spark: SparkSession, path: str, n_shards: int = 8) -> None:
        self._table = StoredTable(
            spark, path, hash_partitioning("dataset_id", n_shards=n_shards)
        )

    def merge(self, entries: DataFrame) -> None:
        """Upsert already validated entries from any runs."""
        self._table.merge(_aggregate_runs(entries), _merge_runs)

    def read(self) -> DataFrame:
        """Return each dependency with first_run, last_run, n_runs and active (present in its dataset's latest run)."""
        run_stats = [
            "array_min(runs) AS first_run",
            "array_max(runs) AS last_run",
            "size(runs) AS n_runs",
        ]
        stored = self._table.read().selectExpr(
            "dataset_id", *DEPENDENCY_COLUMNS, *run_stats
        )
        latest = stored.groupBy("dataset_id").agg(F.max("last_run").alias("latest"))
        return (
            attach(stored, latest, ["dataset_id"])
            .withColumn("active", expr("last_run = latest"))
            .drop("latest")
        )


def _aggregate_runs(entries: DataFrame) -> DataFrame:
    return entries.groupBy("dataset_id", *DEPENDENCY_COLUMNS).agg(
        sort_array(collect_set("run_no")).alias("runs")
    )


def _merge_runs(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _aggregate_runs(
        stored.unionByName(changes).withColumn("run_no", explode("runs"))
    )
