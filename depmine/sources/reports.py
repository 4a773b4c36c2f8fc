"""Write text reports of discovered dependencies, one per line, under a header with their count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, expr, format_string, lit, size

from depmine.functions.columns import named, quoted
from depmine.functions.names import reorder_names, format_dependency

SUMMARY_LINE_SQL = "CASE _n WHEN 0 THEN 'No dependencies' WHEN 1 THEN '1 dependency' ELSE _n || ' dependencies' END || ' found'"


def write_report(
    dependencies: DataFrame,
    path: str,
    sections: DataFrame | None = None,
    folder_per_section: bool = False,
    column_order: Sequence[str] | None = None,
) -> None:
    """Write dependencies (lhs, rhs) as text to a new folder.

    `sections` lists the values of one column of `dependencies`, such as the months that were searched.
    Each section gets a header, even if it has no dependencies. With `folder_per_section`, the output is
    partitioned by section. LHS column names follow `column_order` if it is given.
    """
    section_columns = [] if sections is None else sections.columns
    keys = list(map(quoted, section_columns))
    lhs = reorder_names("lhs", column_order) if column_order else "lhs"
    entries = dependencies.select(
        *keys, size("lhs").alias("_width"), format_dependency(lhs, "rhs").alias("_line")
    )
    with_sections = (
        entries
        if sections is None
        else entries.unionByName(sections, allowMissingColumns=True)
    )

    header_prefixes = [
        format_string("[%s %s] ", lit(name), named(name).cast("string"))
        for name in section_columns
    ]
    counts = with_sections.groupBy(*keys).agg(count("_line").alias("_n"))
    lines = entries.union(
        counts.select(*keys, lit(-1), concat(*header_prefixes, expr(SUMMARY_LINE_SQL)))
    )
    sorted_lines = (
        lines.repartition(*keys) if keys else lines.coalesce(1)
    ).sortWithinPartitions(*keys, "_width", "_line")
    if folder_per_section:
        sorted_lines.drop("_width").write.partitionBy(*section_columns).text(path)
    else:
        sorted_lines.select("_line").write.text(path)
