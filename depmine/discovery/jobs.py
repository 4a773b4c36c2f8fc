"""Discovery jobs for the sensor network tables. The LHS is limited to three columns unless stated otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from depmine.criteria import (
    DEFAULT_SHARE,
    DEFAULT_TOLERANCE,
    Criterion,
    Delta,
    Exact,
    Soft,
)
from depmine.discovery.comparison import (
    compare_versions,
    rank_by_redundancy,
    verify_sample,
)
from depmine.discovery.conditional import discover_conditional, mine_value_rules
from depmine.discovery.custom import make_max_distinct_check, discover_with
from depmine.discovery.inclusions import discover_inclusions
from depmine.discovery.incremental import DependencyStore
from depmine.discovery.reporting import (
    report_dependencies_by_file,
    report_dependencies_by_month,
    report_dependencies_across_months,
    report_table_dependencies,
    report_text_deltas,
)
from depmine.discovery.resumable import discover_resumably
from depmine.discovery.scoped import detect_drift, compute_support
from depmine.discovery.search import (
    discover,
    discover_keys,
    find_dependencies,
    sweep_soft_thresholds,
)
from depmine.discovery.uploads import discover_deltas_in_uploads, discover_in_uploads
from depmine.functions.names import (
    reorder_names,
    with_formatted_lhs,
    join_names,
    format_dependency,
)
from depmine.ingest.cleaning import clean_readings
from depmine.plans.candidates import candidates
from depmine.profiling.sampling import first_rows_by_index
from depmine.sources.reports import write_report
from depmine.sources.schemas import (
    ATTRIBUTE_TYPES,
    ATTRIBUTES,
    CLEANED_COLUMNS,
    INSPECTION_CATEGORIES,
    LOAD_COLUMNS,
)
from depmine.sources.tables import load, table_path
from depmine.sources.uploads import upload_headers
from depmine.sources.workspace import materialise, output_folder

READINGS_VIEW = "stored_readings"

# Units: degrees (lat, lon), pascals, degrees Celsius, percent and minutes.
UNIT_TOLERANCES = {
    "lat": 0.001,
    "lon": 0.001,
    "pressure": 50,
    "temperature": 0.1,
    "humidity": 2,
    "ts": 1,
}

SWEPT_PERCENTS = (50, 60, 70, 80, 90, 100)

CONDITION_COLUMNS = ("area", "device_model", "mount", "power_source", "test_type")
ADDRESS_COLUMNS = ("postcode", "district", "area")
DEVICE_COLUMNS = (
    "device_model",
    "maker",
    "firmware",
    "mount",
    "power_source",
    "service_class",
    "test_type",
)

ORDER_VIEW_COLUMNS = (
    *("o_orderstatus", "o_orderpriority"),
    *("c_custkey", "c_name", "c_mktsegment"),
    *("n_nationkey", "n_name", "n_regionkey", "r_name"),
)

ID_COLUMNS = {
    "readings": ("sensor_id", "location_id"),
    "reading_feed": ("sensor_id", "location_id"),
    "readings_text": ("sensor_id", "location_id"),
    "inspections": ("sensor_id", "location_id", "visit_id"),
}


def catalog_exact_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the minimal exact dependencies of the stored readings."""
    return _report_readings_dependencies(spark, data_dir, output, Exact())


def catalog_soft_discovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Report the minimal soft dependencies of the stored readings."""
    return _report_readings_dependencies(spark, data_dir, output, Soft(share))


def text_exact_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the minimal exact dependencies of the text export as raw strings, ignoring null RHS values."""
    return _report_export_dependencies(spark, data_dir, output, Exact(nulls="ignore"))


def typed_exact_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast the text export to typed columns, then report its minimal exact dependencies."""
    return _report_export_dependencies(
        spark, data_dir, output, Exact(), ATTRIBUTE_TYPES
    )


def typed_delta_discovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delta: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Cast the text export, then report the minimal delta dependencies with ranges strictly below `delta`."""
    return _report_export_dependencies(
        spark, data_dir, output, Delta(delta, strict=True), ATTRIBUTE_TYPES
    )


def text_delta_discovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delta: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Detect the numeric and temporal columns of the text export, and report its minimal delta dependencies."""
    export_path = table_path(data_dir, "readings_text")
    report_path = output_folder(spark, output, "report")
    return with_formatted_lhs(
        report_text_deltas(spark, export_path, report_path, delta, exclude=["row_id"])
    )


def wide_table_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the minimal exact dependencies among all twenty inspection columns, ignoring null RHS values."""
    source_path = table_path(data_dir, "inspections")
    report_path = output_folder(spark, output, "report")
    return with_formatted_lhs(
        report_table_dependencies(
            spark,
            source_path,
            report_path,
            Exact(nulls="ignore"),
            exclude=["inspection_id"],
        )
    )


def custom_check_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the readings' minimal dependencies using a custom check: at most two distinct RHS values per group."""
    dependencies_df = discover_with(
        load(spark, data_dir, "readings"),
        make_max_distinct_check(2),
        exclude=LOAD_COLUMNS,
    )
    write_report(dependencies_df, output_folder(spark, output, "report"))
    return with_formatted_lhs(dependencies_df)


def monthly_all_dependencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the monthly files and report all exact dependencies per month, including non-minimal ones."""
    source_path = table_path(data_dir, "reading_lines")
    reports_dir = output_folder(spark, output, "reports")
    dependency = format_dependency(reorder_names("lhs", CLEANED_COLUMNS), "rhs")
    return report_dependencies_by_month(spark, source_path, None, reports_dir).select(
        "file_month", dependency.alias("dependency")
    )


def monthly_soft_discovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Clean the monthly files and report the minimal soft dependencies per month."""
    source_path = table_path(data_dir, "reading_lines")
    reports_dir = output_folder(spark, output, "reports")
    return with_formatted_lhs(
        report_dependencies_by_month(
            spark, source_path, None, reports_dir, Soft(share), minimal=True
        )
    )


def year_exact_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean all monthly files and report the minimal exact dependencies for the full year."""
    source_path = table_path(data_dir, "reading_lines")
    report_path = output_folder(spark, output, "report")
    return with_formatted_lhs(
        report_dependencies_across_months(spark, source_path, None, report_path)
    )


def file_soft_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the minimal soft dependencies of each raw monthly file."""
    source_path = table_path(data_dir, "reading_lines")
    report_path = output_folder(spark, output, "report")
    return with_formatted_lhs(
        report_dependencies_by_file(spark, source_path, report_path)
    )


def upload_exact_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal exact dependencies of every uploaded file, comparing fields as strings."""
    return with_formatted_lhs(discover_in_uploads(load(spark, data_dir, "uploads")))


def upload_soft_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer the column types of every uploaded file and report its minimal soft dependencies."""
    uploads_df = load(spark, data_dir, "uploads")
    dependencies_df = materialise(
        discover_in_uploads(uploads_df, Soft(), infer_types=True)
    )
    write_report(
        dependencies_df,
        output_folder(spark, output, "report"),
        upload_headers(uploads_df).select("upload_id"),
    )
    return with_formatted_lhs(dependencies_df)


def upload_delta_discovery(
    spark: SparkSession, data_dir: str, delta: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Detect the numeric and temporal columns of every uploaded file and find its minimal delta dependencies."""
    return with_formatted_lhs(
        discover_deltas_in_uploads(load(spark, data_dir, "uploads"), delta)
    )


def resumable_full_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the mixed samples' exact, soft and delta dependencies. Rerun with the same `output` to resume."""
    source_path = table_path(data_dir, "mixed_samples")
    output_dir = output_folder(spark, output, "full-discovery")
    return with_formatted_lhs(
        discover_resumably(spark, source_path, output_dir, exclude=["sample_id"])
    )


def incremental_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the minimal exact dependencies of the readings, append the feed, and return the changes."""
    readings_df, feed_df = (
        load(spark, data_dir, name).select(*ATTRIBUTES)
        for name in ("readings", "reading_feed")
    )
    store = DependencyStore(spark, output_folder(spark, output, "findings"))
    store.append(readings_df, feed_df)
    return with_formatted_lhs(store.changes())


def row_weighted_soft_discovery(
    spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Find the minimal dependencies that hold for most rows of the mixed samples, even if small groups violate them."""
    dependencies_df = sweep_soft_thresholds(
        load(spark, data_dir, "mixed_samples"),
        [share],
        weighted=True,
        exclude=["sample_id"],
    )
    return with_formatted_lhs(dependencies_df).selectExpr(
        "lhs", "rhs", "share AS row_share"
    )


def soft_threshold_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = SWEPT_PERCENTS
) -> DataFrame:
    """Find the minimal soft dependencies of the readings at several thresholds, for threshold tuning."""
    thresholds = [percent / 100 for percent in percents]
    dependencies_df = with_formatted_lhs(
        sweep_soft_thresholds(
            load(spark, data_dir, "readings"), thresholds, exclude=LOAD_COLUMNS
        )
    )
    return dependencies_df.selectExpr(
        "int(round(threshold * 100)) AS tau_percent", "lhs", "rhs", "share AS min_share"
    )


def per_column_delta_discovery(
    spark: SparkSession,
    data_dir: str,
    tolerances: Mapping[str, float] = UNIT_TOLERANCES,
) -> DataFrame:
    """Find the minimal delta dependencies of the readings, with a unit-specific tolerance for each column."""
    return with_formatted_lhs(
        discover(
            load(spark, data_dir, "readings"), Delta(tolerances), exclude=LOAD_COLUMNS
        )
    )


def unbounded_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal exact dependencies among the categorical inspection columns, with no limit on LHS size."""
    # Categorical columns have few distinct combinations at any row count, so one scan yields a small table to search.
    distinct_df = materialise(
        load(spark, data_dir, "inspections").select(*INSPECTION_CATEGORIES).distinct()
    )
    dependencies_df = discover(distinct_df, max_lhs=None)
    return with_formatted_lhs(dependencies_df.withColumn("lhs_size", size("lhs")))


def joined_tables_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal exact dependencies of orders joined to their customer, nation and region."""
    # Duplicates do not affect exact dependencies. Deduplicating leaves only a few rows per join key, even skewed ones.
    orders_df = (
        load(spark, data_dir, "orders")
        .select("o_custkey", "o_orderstatus", "o_orderpriority")
        .distinct()
    )
    customers_df = load(spark, data_dir, "customer").select(
        "c_custkey", "c_name", "c_mktsegment", "c_nationkey"
    )
    joined_df = (
        orders_df.join(customers_df, expr("o_custkey = c_custkey"))
        .join(load(spark, data_dir, "nation"), expr("c_nationkey = n_nationkey"))
        .join(load(spark, data_dir, "region"), expr("n_regionkey = r_regionkey"))
    )
    return with_formatted_lhs(
        discover(materialise(joined_df.select(*ORDER_VIEW_COLUMNS)))
    )


def minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that uniquely identify each distinct line item."""
    keys_df = discover_keys(load(spark, data_dir, "lineitem"))
    return keys_df.select(
        join_names("key").alias("key_columns"), size("key").alias("key_size")
    )


def conditional_discovery(
    spark: SparkSession, data_dir: str, min_rows: int = 20
) -> DataFrame:
    """Find inspection dependencies that are conditional on area, model, mount, power source or test type."""
    inspections_df = load(spark, data_dir, "inspections")
    return discover_conditional(
        inspections_df, INSPECTION_CATEGORIES, CONDITION_COLUMNS, min_rows
    )


def value_rules(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Mine association rules between individual inspection values, such as 'model X implies maker Y'."""
    return mine_value_rules(
        load(spark, data_dir, "inspections"), ADDRESS_COLUMNS + DEVICE_COLUMNS, min_rows
    )


def dependency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dependency with one or two LHS columns per month and over the full year."""
    drift_df = detect_drift(
        load(spark, data_dir, "readings"), "file_month", list(candidates(ATTRIBUTES, 2))
    )
    return with_formatted_lhs(drift_df).withColumnsRenamed(
        {"n_held": "months_held", "failed": "failed_months"}
    )


def sensor_dependency_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensors satisfying each dependency (up to two LHS columns), to separate general rules from faults."""
    candidate_deps = list(
        candidates([name for name in ATTRIBUTES if name != "sensor_id"], 2)
    )
    return with_formatted_lhs(
        compute_support(load(spark, data_dir, "readings"), "sensor_id", candidate_deps)
    )


def foreign_key_discovery(
    spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Find ID columns whose values mostly occur in another table's ID column, and count the orphaned values."""
    tables = {
        name: load(spark, data_dir, name).select(*columns)
        for name, columns in ID_COLUMNS.items()
    }
    return discover_inclusions(tables, share)


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the minimal exact dependencies of the readings before and after cleaning."""
    readings_df = load(spark, data_dir, "readings").select(*ATTRIBUTES)
    return with_formatted_lhs(
        compare_versions(raw=readings_df, clean=clean_readings(readings_df))
    )


def sample_findings_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover dependencies on the first 10,000 readings, and flag those that fail on the full table."""
    readings_df = load(spark, data_dir, "readings")
    return with_formatted_lhs(
        verify_sample(
            first_rows_by_index(readings_df, "reading_id").select(*ATTRIBUTES),
            readings_df,
        )
    )


def redundancy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the inspections' minimal dependencies with one or two LHS columns by the redundant values they explain."""
    inspections_df = load(spark, data_dir, "inspections").drop("inspection_id")
    return with_formatted_lhs(
        rank_by_redundancy(inspections_df, find_dependencies(inspections_df, max_lhs=2))
    )


def _report_readings_dependencies(
    spark: SparkSession, data_dir: str, output: str | None, criterion: Criterion
) -> DataFrame:
    load(spark, data_dir, "readings").createOrReplaceTempView(READINGS_VIEW)
    report_path = output_folder(spark, output, "report")
    return with_formatted_lhs(
        report_table_dependencies(
            spark, READINGS_VIEW, report_path, criterion, exclude=LOAD_COLUMNS
        )
    )


def _report_export_dependencies(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    criterion: Criterion,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    export_path = table_path(data_dir, "readings_text")
    report_path = output_folder(spark, output, "report")
    return with_formatted_lhs(
        report_table_dependencies(
            spark, export_path, report_path, criterion, exclude=["row_id"], types=types
        )
    )
