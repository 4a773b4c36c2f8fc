"""DuckDB reference queries for the checks that have a unique expected result."""

from itertools import permutations

from depmine.sources.schemas import (
    ATTRIBUTES,
    INSPECTION_ATTRIBUTES,
    INSPECTION_CATEGORIES,
    MEASURES,
    SAMPLE_ATTRIBUTES,
)
from depmine.sql_parts import GROUPS_CTES, candidate_cells_ctes, decimal, double, union

SINGLE_DEPENDENCY_CHECK = """
WITH groups AS (SELECT count(*) AS n, count(DISTINCT [lon]) AS n_values FROM readings GROUP BY lat)
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_groups, count(*) FILTER (n_values > 1) AS n_violating,
    coalesce(max(n_values), 0) AS max_values, n_violating = 0 AS holds
FROM groups
"""

VIOLATING_GROUPS = """
SELECT sensor_id, count(*) AS n_rows, count(DISTINCT location_id) AS n_values,
    list_sort(list_distinct(list(location_id))) AS location_ids
FROM readings GROUP BY sensor_id HAVING n_values > 1
"""

SOFT_WEAK_GROUPS = """
WITH counts AS (SELECT s1, s2, count(*) AS n FROM mixed_samples GROUP BY ALL)
SELECT s1, sum(n)::BIGINT AS n_rows, count(*) AS n_values, first(s2 ORDER BY n DESC, s2 NULLS LAST) AS top_value,
    max(n) / sum(n) AS top_share
FROM counts GROUP BY s1 HAVING 5 * max(n) < 4 * sum(n)
"""

DELTA_VIOLATING_GROUPS = f"""
SELECT i1, i2, count(*) AS n_rows, min(n2) AS low, max(n2) AS high,
    first(sample_id ORDER BY n2, sample_id) AS low_sample, first(sample_id ORDER BY n2 DESC, sample_id) AS high_sample
FROM mixed_samples WHERE isfinite(n2) GROUP BY i1, i2 HAVING {decimal("max(n2)")} - {decimal("min(n2)")} > 0.1
"""

EXACT_LEVEL_CHECK = f"""
WITH {candidate_cells_ctes("readings", ATTRIBUTES, 2)}, {GROUPS_CTES}
SELECT lhs, rhs, count(grp) AS n_groups, count(*) FILTER (n_values > 1) AS n_violating,
    coalesce(max(n_values), 0) AS max_values, n_violating = 0 AS holds
FROM candidates LEFT JOIN groups USING (mask, target) WHERE bit_count(mask) = 2 GROUP BY lhs, rhs
"""

DEPENDENCY_ERROR_MEASURES = f"""
WITH {candidate_cells_ctes("readings", ATTRIBUTES, 1)}, {GROUPS_CTES}
SELECT lhs, rhs, coalesce(sum(n_rows * n_rows - squares) // 2, 0)::BIGINT AS violating_pairs,
    coalesce(sum(n_rows) FILTER (n_values > 1), 0)::BIGINT AS rows_involved,
    coalesce(sum(n_rows - top), 0)::BIGINT AS rows_to_remove
FROM candidates LEFT JOIN groups USING (mask, target) GROUP BY lhs, rhs
"""

SOFT_CANDIDATE_SCORES = f"""
WITH {candidate_cells_ctes("mixed_samples", SAMPLE_ATTRIBUTES)}, {GROUPS_CTES}
SELECT lhs, rhs, count(grp) AS n_groups, count(*) FILTER (5 * top < 4 * n_rows) AS n_weak,
    coalesce(min(top / n_rows), 1) AS min_share, coalesce(sum(top) / sum(n_rows), 1) AS row_share, n_weak = 0 AS holds
FROM candidates LEFT JOIN groups USING (mask, target) GROUP BY lhs, rhs
"""

DELTA_NUMBER_CHECK = f"""
WITH {candidate_cells_ctes("mixed_samples", SAMPLE_ATTRIBUTES, values={"n1": "n1", "n2": "n2"})},
ranges AS (
    SELECT mask, target, {decimal("max(value)")} - {decimal("min(value)")} AS exact, max(value) - min(value) AS rough
    FROM cells WHERE isfinite(value) GROUP BY mask, target, grp
)
SELECT lhs, rhs, {double("max(exact)")} AS max_range, count(*) FILTER (exact > 0.1) AS n_over_decimal,
    count(*) FILTER (rough >= 0.1::DOUBLE) AS n_over_double,
    n_over_decimal = 0 AS holds_inclusive, n_over_double = 0 AS holds_strict
FROM candidates LEFT JOIN ranges USING (mask, target) GROUP BY lhs, rhs
"""

DELTA_TIME_CHECK = f"""
WITH {candidate_cells_ctes("inspections", INSPECTION_ATTRIBUTES, 2, {"checked_at": "epoch_us(checked_at)"})},
spans AS (SELECT mask, target, max(value) - min(value) AS micros FROM cells GROUP BY mask, target, grp)
SELECT lhs, count(micros) AS n_groups, count(*) FILTER (micros >= 6000000) AS n_violating,
    max(micros) / 60000000 AS max_minutes, n_violating = 0 AS holds
FROM candidates LEFT JOIN spans USING (mask, target) GROUP BY lhs
"""

LEAST_TOLERANCES = f"""
WITH {candidate_cells_ctes("readings", ATTRIBUTES, 2, {name: decimal(name) for name in MEASURES})},
ranges AS (SELECT mask, target, max(value) - min(value) AS width FROM cells GROUP BY mask, target, grp)
SELECT lhs, rhs, count(width) AS n_groups, {double("max(width)")} AS least_delta
FROM candidates LEFT JOIN ranges USING (mask, target) GROUP BY lhs, rhs
"""

NULL_POLICY_COMPARISON = f"""
WITH texts AS (SELECT inspection_id, COLUMNS(* EXCLUDE (inspection_id))::VARCHAR FROM inspections),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(INSPECTION_ATTRIBUTES)}))),
groups AS (
    SELECT a.name AS lhs, b.name AS rhs, a.value,
        count(DISTINCT [b.value]) AS n_all, count(DISTINCT b.value) AS n_present
    FROM cells a JOIN cells b USING (inspection_id) WHERE a.name != b.name GROUP BY ALL
),
names AS (SELECT unnest({list(INSPECTION_ATTRIBUTES)}) AS name)
SELECT lhs, rhs, count(*) FILTER (n_all > 1) = 0 AS holds_null_as_value,
    count(*) FILTER (n_present > 1) = 0 AS holds_rhs_ignored,
    count(value) FILTER (n_present > 1) = 0 AS holds_complete_only
FROM (SELECT a.name AS lhs, b.name AS rhs FROM names a JOIN names b ON a.name != b.name)
LEFT JOIN groups USING (lhs, rhs) GROUP BY lhs, rhs
"""

_PAIR_COUNTS = [
    f"SELECT '{a}' AS lhs, '{b}' AS rhs, {a}::VARCHAR AS lhs_value, {b}::VARCHAR AS rhs_value, count(*) AS n_rows"
    " FROM mixed_samples GROUP BY 3, 4"
    for a, b in permutations(["i1", "i2", "s1", "s2"], 2)
]
PAIR_VALUE_FREQUENCIES = f"""
SELECT *, (sum(n_rows) OVER (PARTITION BY lhs, rhs, lhs_value))::BIGINT AS group_rows, n_rows / group_rows AS share
FROM ({union(_PAIR_COUNTS)})
"""

DEPENDENCY_INFORMATION_SCORES = f"""
WITH {candidate_cells_ctes("inspections", INSPECTION_CATEGORIES, 2)}, {GROUPS_CTES},
shares AS (
    SELECT mask, target, n / sum(n) OVER (PARTITION BY mask, target) AS weight,
        sum(n) OVER (PARTITION BY mask, target) / sum(n) OVER (PARTITION BY mask, target, value) AS odds,
        sum(n) OVER (PARTITION BY mask, target, grp) / n AS odds_in_group
    FROM counts
)
SELECT lhs, rhs, coalesce(fsum(weight * log2(odds)), 0) AS rhs_entropy,
    coalesce(fsum(weight * log2(odds_in_group)), 0) AS conditional_entropy
FROM candidates LEFT JOIN shares USING (mask, target) GROUP BY lhs, rhs
"""


def _rows_as_maps_sql(
    table: str, numeric_cols: str, time_cols: str, other_cols: str
) -> str:
    """Build a query that returns each row as three maps keyed by column name: ranks, decimals and microseconds."""
    maps = {
        "ranks": {
            name: f"dense_rank() OVER (ORDER BY {name})"
            for name in f"{numeric_cols} {time_cols} {other_cols}".split()
        },
        "numbers": {name: decimal(name) for name in numeric_cols.split()},
        "times": {name: f"epoch_us({name})" for name in time_cols.split()},
    }
    columns = [
        f"map({list(sql)}::VARCHAR[], [{', '.join(sql.values())}]) AS {name}"
        for name, sql in maps.items()
    ]
    return f"SELECT '{table}' AS table_name, {', '.join(columns)} FROM {table}"


# Table name -> (numeric columns, timestamp columns, other columns).
_RULE_TABLE_COLUMNS = {
    "readings": (
        "reading_id sensor_id location_id lat lon pressure temperature humidity",
        "ts",
        "file_month",
    ),
    "mixed_samples": ("sample_id i1 i2 n1 n2", "", "s1 s2"),
    "inspections": (
        "inspection_id visit_id sensor_id location_id interval_s fee height_m",
        "checked_at",
        "postcode district area device_model maker firmware mount power_source indoor service_class test_type urgent"
        " remark",
    ),
}
_SCHEMAS = [
    f"SELECT '{table}' AS table_name, {' '.join(names).split()} AS names, {' '.join(names[:2]).split()} AS gauged"
    for table, names in _RULE_TABLE_COLUMNS.items()
]
DECLARED_RULES_CHECK = f"""
WITH sound AS (
    SELECT rule_id, table_name, kind, lhs, rhs, coalesce(threshold, if(kind = 'soft', 0.8, 0.1)) AS bound
    FROM declared_rules JOIN ({union(_SCHEMAS)}) USING (table_name)
    WHERE kind IN ('exact', 'soft', 'delta') AND len(lhs) > 0 AND list_count(lhs) = len(lhs)
        AND list_has_all(names, lhs) AND list_contains(if(kind = 'delta', gauged, names), rhs)
),
counts AS (
    SELECT rule_id, kind, bound, list_transform(lhs, lambda name: ranks[name]) AS grp, ranks[rhs] AS value,
        count(*) AS n, min(numbers[rhs]) AS number, min(times[rhs]) AS micros
    FROM sound JOIN ({union([_rows_as_maps_sql(table, *names) for table, names in _RULE_TABLE_COLUMNS.items()])}) USING (table_name)
    GROUP BY 1, 2, 3, 4, 5
),
groups AS (
    SELECT rule_id, CASE kind WHEN 'exact' THEN count(*) > 1 WHEN 'soft' THEN max(n) / sum(n) < bound ELSE coalesce(
        max(number) - min(number) > {decimal("bound")},
        max(micros) - min(micros) >= 60000000 * {decimal("bound")},
        false
    ) END AS violates
    FROM counts GROUP BY rule_id, kind, bound, grp
),
totals AS (
    SELECT rule_id, count(violates) AS n_groups, count(*) FILTER (violates) AS n_violating
    FROM sound LEFT JOIN groups USING (rule_id) GROUP BY rule_id
)
SELECT rule_id, CASE WHEN n_groups IS NULL THEN 'invalid' WHEN n_violating = 0 THEN 'holds' ELSE 'fails' END AS status,
    n_groups, n_violating
FROM declared_rules LEFT JOIN totals USING (rule_id)
"""
