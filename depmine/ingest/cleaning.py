"""Cast and clean records from the monthly files, and report why lines are rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    isnotnull,
    size,
    when,
)

from depmine.functions.columns import named
from depmine.functions.numbers import format_fixed_point, round_half_even
from depmine.functions.text import (
    PATTERNS,
    PARSED_DECIMAL,
    is_parseable,
    matches,
    parse,
)
from depmine.sources.schemas import ATTRIBUTE_TYPES, ATTRIBUTES, COORDINATES, FILE_TYPES
from depmine.sources.sensor_files import file_month, line_fields, read_records
from depmine.sources.store import StoredTable

# Three decimal places is about 100 m, which absorbs jitter in a sensor's reported position.
COORDINATE_DECIMALS = 3


def clean_months(
    spark: SparkSession, source: str, months: Sequence[str] | None, output: str
) -> DataFrame:
    """Clean the files for the given months (or all months), write them to `output`, and return the full table.

    Existing partitions for those months are overwritten; other partitions are left unchanged.
    """
    table = get_cleaned_table(spark, output)
    table.replace(
        clean_records(read_records(spark, source, months)), partitions=months or ()
    )
    return table.read()


def get_cleaned_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of cleaned readings, partitioned by month."""
    return StoredTable(spark, path, ("month", col("file_month")))


def clean_records(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Filter to records whose fields are all valid, cast them, add file_month and drop the index.

    Coordinates are rounded and formatted as strings. Extra columns are kept only if listed in `also`.
    """
    valid = records.where(_is_complete(array(*FILE_TYPES)))
    casts = [
        named(name).try_cast(data_type)
        for name, data_type in ATTRIBUTE_TYPES.items()
        if name not in COORDINATES
    ]
    coordinates = [
        format_fixed_point(
            named(name).try_cast(PARSED_DECIMAL), COORDINATE_DECIMALS
        ).alias(name)
        for name in COORDINATES
    ]
    return valid.select(*casts, file_month().alias("file_month"), *coordinates, *also)


def cast_records(records: DataFrame) -> DataFrame:
    """Cast all records without cleaning them, keeping file_name and the index. Invalid fields become null."""
    return records.withColumns(
        {name: parse(named(name), data_type) for name, data_type in FILE_TYPES.items()}
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Clean already typed readings: drop rows with null or NaN attributes and round the coordinates."""
    valid = readings.dropna(subset=list(ATTRIBUTES))
    return valid.withColumns(
        {
            name: round_half_even(named(name), COORDINATE_DECIMALS)
            for name in COORDINATES
        }
    )


def explain_rejections(lines: DataFrame) -> DataFrame:
    """Return the lines after the header that cleaning rejects, with the reason and the first bad_column, if any."""
    split_lines = lines.where("line_no > 1").withColumn("fields", line_fields())
    rejected = split_lines.where(~_is_complete(col("fields")))

    fields = {name: get("fields", i) for i, name in enumerate(FILE_TYPES)}
    malformed = [
        when((text != "") & ~is_parseable(text, FILE_TYPES[name]), name)
        for name, text in fields.items()
    ]
    missing = [when(text == "", name) for name, text in fields.items()]
    errors = rejected.withColumns(
        {"malformed": coalesce(*malformed), "missing": coalesce(*missing)}
    )
    reason = (
        when(expr("fields = array('')"), "blank")
        .when(size("fields") != len(fields), "field_count")
        .when(fields["sensor_id"] == "sensor_id", "header")
        .when(isnotnull("malformed"), "malformed")
        .otherwise("missing")
    )
    bad_column = "CASE reason WHEN 'malformed' THEN malformed WHEN 'missing' THEN missing END AS bad_column"
    return errors.withColumn("reason", reason).selectExpr(
        *lines.columns, "reason", bad_column
    )


def _is_complete(fields: Column) -> Column:
    """Check whether all fields are present and valid. One regex per line is much faster than one per field."""
    line_pattern = ",".join(PATTERNS[data_type] for data_type in FILE_TYPES.values())
    timestamp = get(fields, list(FILE_TYPES).index("ts")).try_cast("timestamp_ntz")
    return matches(concat_ws(",", fields), line_pattern) & timestamp.isNotNull()
