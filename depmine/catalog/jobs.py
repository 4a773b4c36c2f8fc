"""Jobs that process the log of dependencies reported by earlier runs on external datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, size, sort_array

from depmine.catalog.entries import (
    Catalog,
    group_by_rhs,
    get_latest_exact_dependencies,
    filter_valid_entries,
)
from depmine.catalog.implication import (
    find_candidate_keys,
    closures,
    compute_minimal_cover,
    decompose_to_3nf,
)
from depmine.catalog.subsets import (
    compare_runs,
    filter_minimal_entries,
    find_untested_candidates,
)
from depmine.functions.names import with_formatted_lhs, join_names, format_dependency
from depmine.sources.tables import load
from depmine.sources.workspace import materialise, output_folder


def dependencies_by_rhs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's dependencies by the column they determine."""
    return group_by_rhs(_load_valid_entries(spark, data_dir))


def minimality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each run's dependencies to the minimal ones."""
    return with_formatted_lhs(
        filter_minimal_entries(_load_valid_entries(spark, data_dir))
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dependencies each run gained or lost compared with the previous run."""
    return with_formatted_lhs(compare_runs(_load_valid_entries(spark, data_dir)))


def open_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's candidates that are not covered by a known exact dependency and still need testing."""
    untested = find_untested_candidates(
        get_latest_exact_dependencies(_load_valid_entries(spark, data_dir))
    )
    return with_formatted_lhs(untested.withColumn("lhs_size", size("lhs")))


def dependency_catalog_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a catalog of all reported dependencies by merging each dataset's first run, then its later runs."""
    entries = _load_valid_entries(spark, data_dir)
    catalog = Catalog(spark, output_folder(spark, output, "catalog"))
    catalog.merge(entries.where("run_no <= 1"))
    catalog.merge(entries.where("run_no > 1"))
    return with_formatted_lhs(catalog.read())


def attribute_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attribute closure of each lhs under the exact dependencies and flag superkeys."""
    lhs_closures = with_formatted_lhs(
        closures(get_latest_exact_dependencies(_load_valid_entries(spark, data_dir)))
    )
    closure_columns = join_names("closure").alias("closure"), size("closure").alias(
        "closure_size"
    )
    return lhs_closures.select("dataset_id", "lhs", *closure_columns, "is_superkey")


def canonical_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each dataset's exact dependencies to an equivalent list with no redundant dependency or column."""
    dependencies = materialise(
        get_latest_exact_dependencies(_load_valid_entries(spark, data_dir))
    )
    cover_agg = collect_list(format_dependency("lhs", "rhs")).alias("cover")
    counts = dependencies.groupBy("dataset_id").agg(
        count("*").cast("int").alias("n_used")
    )
    return counts.join(
        compute_minimal_cover(dependencies).groupBy("dataset_id").agg(cover_agg),
        "dataset_id",
    )


def keys_from_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every candidate key of each dataset from its exact dependencies."""
    keys = find_candidate_keys(
        get_latest_exact_dependencies(_load_valid_entries(spark, data_dir))
    )
    return keys.select(
        "dataset_id",
        join_names("key").alias("key_columns"),
        size("key").alias("key_size"),
    )


def third_normal_form_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a lossless, dependency-preserving decomposition of each dataset into third normal form."""
    tables = decompose_to_3nf(
        get_latest_exact_dependencies(_load_valid_entries(spark, data_dir))
    )
    return tables.groupBy("dataset_id").agg(
        sort_array(collect_list(join_names("names"))).alias("table_sets")
    )


def _load_valid_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_entries(load(spark, data_dir, "dependency_log"))
