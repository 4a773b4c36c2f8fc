"""DuckDB reference queries that define the expected output of the discovery jobs."""

from collections.abc import Sequence
from itertools import product

from depmine.ingest.sql import (
    RECORDS_CTE,
    TYPED_EXPORT_CTE,
    UPLOAD_FIELDS_CTE,
    UPLOAD_SCHEMA_INFERENCE,
)
from depmine.profiling.sql import COLUMN_KIND_PROFILE, HEAD_SAMPLE
from depmine.sources.schemas import (
    ATTRIBUTES,
    COORDINATES,
    FILE_TYPES,
    INSPECTION_ATTRIBUTES,
    INSPECTION_CATEGORIES,
    MEASURES,
    SAMPLE_ATTRIBUTES,
)
from depmine.sql_parts import (
    FAILING_EXACT,
    FAILING_SOFT,
    GROUPS_CTES,
    MINIMAL_PER_SCOPE,
    candidate_cells_ctes,
    decimal,
    failing_cte,
    round_half_even,
    is_nan,
    minimal,
    try_parse_sql,
    union,
)

_ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
_CLEANED_COLUMNS = [
    "sensor_id",
    "location_id",
    "ts",
    "pressure",
    "temperature",
    "humidity",
    "file_month",
    "lat",
    "lon",
]


def _discovery_sql(cells_sql: str, failing_sql: str = FAILING_EXACT) -> str:
    return f"WITH {cells_sql}, {failing_sql}, {minimal()}\nSELECT lhs, rhs FROM minimal"


def _non_null_ranks(columns: Sequence[str]) -> dict[str, str]:
    return {
        name: f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name}))"
        for name in columns
    }


def _target_index(name: str) -> int:
    return sorted(ATTRIBUTES).index(name) + 1


CATALOG_EXACT_DISCOVERY = _discovery_sql(candidate_cells_ctes("readings", ATTRIBUTES))

CATALOG_SOFT_DISCOVERY = _discovery_sql(
    candidate_cells_ctes("readings", ATTRIBUTES), FAILING_SOFT
)

TEXT_EXACT_DISCOVERY = _discovery_sql(
    candidate_cells_ctes(
        "readings_text", ATTRIBUTES, values=_non_null_ranks(ATTRIBUTES)
    )
)

CUSTOM_CHECK_DISCOVERY = _discovery_sql(
    candidate_cells_ctes("readings", ATTRIBUTES, values=_non_null_ranks(ATTRIBUTES)),
    failing_cte("count(DISTINCT value) > 2"),
)

TYPED_EXACT_DISCOVERY = _discovery_sql(
    f"{TYPED_EXPORT_CTE}, {candidate_cells_ctes('typed', ATTRIBUTES)}"
)

# Two integers differ by less than 0.1 if and only if their ranks do. Timestamps are in seconds.
_TYPED_VALUES = (
    {name: name for name in ATTRIBUTES}
    | _non_null_ranks(["sensor_id", "location_id"])
    | {"ts": "epoch(ts)"}
)
TYPED_DELTA_DISCOVERY = _discovery_sql(
    f"{TYPED_EXPORT_CTE}, {candidate_cells_ctes('typed', ATTRIBUTES, values=_TYPED_VALUES)}",
    failing_cte(
        f"max(value) - min(value) >= if(target = {_target_index('ts')}, 6, 0.1::DOUBLE)"
    ),
)

_TEXT_VALUES = {
    name: f"""CASE (SELECT kind FROM kinds WHERE column_name = '{name}')
        WHEN 'time' THEN epoch({try_parse_sql(name, "timestamp_ntz")})::BIGINT ELSE {try_parse_sql(name, "DECIMAL(37, 18)")} END"""
    for name in ATTRIBUTES
}
TEXT_DELTA_DISCOVERY = f"""
WITH kinds AS (SELECT *, row_number() OVER (ORDER BY column_name) AS target FROM ({COLUMN_KIND_PROFILE})),
{candidate_cells_ctes("readings_text", ATTRIBUTES, values=_TEXT_VALUES)},
failing AS (
    SELECT scope, mask, target FROM cells JOIN kinds USING (target) GROUP BY scope, mask, target, grp, kind
    HAVING if(kind = 'time', max(value) - min(value) >= 6, max(value) - min(value) > 0.1)
),
{minimal()}
SELECT lhs, rhs, kind FROM minimal JOIN kinds USING (target) WHERE kind != 'text'
"""

WIDE_TABLE_DISCOVERY = _discovery_sql(
    candidate_cells_ctes(
        "inspections",
        INSPECTION_ATTRIBUTES,
        values=_non_null_ranks(INSPECTION_ATTRIBUTES),
    )
)

MONTHLY_ALL_DEPENDENCIES = f"""
WITH {RECORDS_CTE}, {candidate_cells_ctes("cleaned", _CLEANED_COLUMNS, scope="file_month")}, {FAILING_EXACT}, {MINIMAL_PER_SCOPE}
SELECT scope AS file_month,
    array_to_string(list_filter({_CLEANED_COLUMNS}, lambda name: name IN string_split(lhs, ',')), ',') || ' -> ' || rhs
    AS dependency
FROM held
"""

MONTHLY_SOFT_DISCOVERY = f"""
WITH {RECORDS_CTE}, {candidate_cells_ctes("cleaned", _CLEANED_COLUMNS, scope="file_month")}, {FAILING_SOFT}, {MINIMAL_PER_SCOPE}
SELECT scope AS file_month, lhs, rhs FROM minimal
"""

YEAR_EXACT_DISCOVERY = _discovery_sql(
    f"{RECORDS_CTE}, {candidate_cells_ctes('cleaned', _CLEANED_COLUMNS)}"
)

FILE_SOFT_DISCOVERY = f"""
WITH {RECORDS_CTE}, {candidate_cells_ctes("records", list(FILE_TYPES), scope="file_name")}, {FAILING_SOFT}, {MINIMAL_PER_SCOPE}
SELECT scope AS file_name, lhs, rhs FROM minimal
"""


def _upload_discovery_sql(value_sql: str, passes: str) -> str:
    """Build the upload query. `passes` is a per-group predicate over RHS values `cell` and their row counts `n`."""
    return f"""
WITH {UPLOAD_FIELDS_CTE},
spelt AS (SELECT *, {value_sql} AS value FROM fields),
data_rows AS (SELECT upload_id, list(value ORDER BY column_no) AS cells FROM spelt GROUP BY upload_id, line_no),
sides AS (
    SELECT upload_id, names, list_sort(list_distinct([a, b, c])) AS positions
    FROM headers, unnest(range(1, len(names) + 1)) first_name(a), unnest(range(a, len(names) + 1)) second_name(b),
        unnest(range(b, len(names) + 1)) third_name(c)
    GROUP BY ALL
),
counts AS (
    SELECT upload_id, positions, target, list_select(cells, positions) AS grp, cells[target] AS cell, count(*) AS n
    FROM (SELECT *, generate_subscripts(names, 1) AS target FROM sides) JOIN data_rows USING (upload_id)
    WHERE NOT list_contains(positions, target) GROUP BY ALL
),
groups AS (SELECT upload_id, positions, target, grp, {passes} AS passes FROM counts GROUP BY ALL),
held AS (SELECT upload_id, positions, target FROM groups GROUP BY ALL HAVING bool_and(passes)),
minimal AS (
    SELECT * FROM held ANTI JOIN held narrow ON narrow.upload_id = held.upload_id AND narrow.target = held.target
        AND narrow.positions != held.positions AND list_has_all(held.positions, narrow.positions)
)
SELECT upload_id, array_to_string(list_sort(list_select(names, positions)), ',') AS lhs, names[target] AS rhs
FROM minimal JOIN headers USING (upload_id)
"""


UPLOAD_EXACT_DISCOVERY = _upload_discovery_sql("text", "count(*) = 1")

_AS_NUMBER = try_parse_sql("text", "DECIMAL(37, 18)")
_ALL_NUMBERS = f"bool_and(text IS NULL OR {_AS_NUMBER} IS NOT NULL) OVER (PARTITION BY upload_id, column_no)"
UPLOAD_SOFT_DISCOVERY = _upload_discovery_sql(
    f"if({_ALL_NUMBERS}, ({_AS_NUMBER})::VARCHAR, text)", "5 * max(n) >= 4 * sum(n)"
)

_NUMBER = try_parse_sql("cell", "DECIMAL(37, 18)")
_SECONDS = f"epoch({try_parse_sql('cell', 'timestamp_ntz')})"
_WITHIN_TOLERANCE = f"coalesce(max({_NUMBER}) - min({_NUMBER}) <= 0.1, max({_SECONDS}) - min({_SECONDS}) < 6, true)"
UPLOAD_DELTA_DISCOVERY = f"""
SELECT upload_id, lhs, rhs, if(inferred_type = 'timestamp', 'time', 'number') AS kind
FROM ({_upload_discovery_sql("text", _WITHIN_TOLERANCE)}) JOIN ({UPLOAD_SCHEMA_INFERENCE}) USING (upload_id)
WHERE column_name = rhs AND inferred_type != 'string'
"""

_SAMPLE_CELLS = candidate_cells_ctes("mixed_samples", SAMPLE_ATTRIBUTES)
_SAMPLE_NUMBERS = {name: decimal(name) for name in ("i1", "i2", "n1", "n2")}
_SAMPLE_DELTAS = _discovery_sql(
    candidate_cells_ctes("mixed_samples", SAMPLE_ATTRIBUTES, values=_SAMPLE_NUMBERS),
    failing_cte("max(value) - min(value) > 0.1"),
)
RESUMABLE_FULL_DISCOVERY = f"""
SELECT 'exact' AS kind, * FROM ({_discovery_sql(_SAMPLE_CELLS)})
UNION ALL SELECT 'soft', * FROM ({_discovery_sql(_SAMPLE_CELLS, FAILING_SOFT)})
UNION ALL SELECT 'delta', * FROM ({_SAMPLE_DELTAS})
"""

INCREMENTAL_DISCOVERY = f"""
WITH versions AS (
    SELECT unnest(['before', 'after']) AS version, {_ATTRIBUTE_LIST} FROM readings
    UNION ALL SELECT 'after', {_ATTRIBUTE_LIST} FROM reading_feed
),
{candidate_cells_ctes("versions", ATTRIBUTES, scope="version")}, {FAILING_EXACT},
{minimal("SELECT unnest(['before', 'after']) AS scope")}
SELECT lhs, rhs, CASE WHEN count(*) = 2 THEN 'kept' WHEN min(scope) = 'before' THEN 'lost' ELSE 'new' END AS status
FROM minimal GROUP BY lhs, rhs
"""

ROW_WEIGHTED_SOFT_DISCOVERY = f"""
WITH {_SAMPLE_CELLS}, {GROUPS_CTES},
totals AS (SELECT scope, mask, target, sum(top) AS agreeing, sum(n_rows) AS n_rows FROM groups GROUP BY ALL),
failing AS (SELECT * FROM totals WHERE 5 * agreeing < 4 * n_rows),
{minimal()}
SELECT lhs, rhs, coalesce(agreeing / n_rows, 1) AS row_share FROM minimal LEFT JOIN totals USING (mask, target)
"""

SOFT_THRESHOLD_SWEEP = f"""
WITH {candidate_cells_ctes("readings", ATTRIBUTES)}, {GROUPS_CTES},
percents AS (SELECT unnest([50, 60, 70, 80, 90, 100]) AS scope),
worst AS (
    SELECT mask, target, min(top / n_rows) AS share, min(100 * top // n_rows) AS reached FROM groups GROUP BY ALL
),
failing AS (SELECT scope, mask, target FROM worst JOIN percents ON reached < scope),
{minimal("FROM percents")}
SELECT scope AS tau_percent, lhs, rhs, coalesce(share, 1) AS min_share FROM minimal LEFT JOIN worst USING (mask, target)
"""

# Timestamps are in microseconds, so "less than one minute" becomes "at most 59,999,999".
_TOLERANCES = {
    "lat": 0.001,
    "lon": 0.001,
    "pressure": 50,
    "temperature": 0.1,
    "humidity": 2,
    "ts": 59_999_999,
}
_DELTA_VALUES = {name: decimal(name) for name in COORDINATES + MEASURES} | {
    "ts": "epoch_us(ts)"
}
PER_COLUMN_DELTA_DISCOVERY = _discovery_sql(
    candidate_cells_ctes("readings", ATTRIBUTES, values=_DELTA_VALUES),
    failing_cte(
        f"max(value) - min(value) > {[_TOLERANCES.get(name, 0) for name in sorted(ATTRIBUTES)]}[target]"
    ),
)

UNBOUNDED_DISCOVERY = f"""
WITH {candidate_cells_ctes("inspections", INSPECTION_CATEGORIES, 11)}, {FAILING_EXACT}, {minimal()}
SELECT lhs, rhs, bit_count(mask)::INT AS lhs_size FROM minimal
"""

JOINED_TABLES_DISCOVERY = _discovery_sql(
    candidate_cells_ctes(
        """orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
        JOIN region ON n_regionkey = r_regionkey""",
        "o_orderstatus o_orderpriority c_custkey c_name c_mktsegment n_nationkey n_name n_regionkey r_name".split(),
    )
)

_LINE_ITEM_COLUMNS = sorted(
    """l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax l_returnflag
    l_linestatus l_shipdate""".split()
)
MINIMAL_KEYS = f"""
WITH {candidate_cells_ctes("(SELECT DISTINCT * FROM lineitem)", _LINE_ITEM_COLUMNS)},
superkeys AS (FROM sides ANTI JOIN (SELECT mask FROM grouped GROUP BY mask, grp HAVING count(*) > 1) USING (mask))
SELECT array_to_string(list_select({_LINE_ITEM_COLUMNS}, positions), ',') AS key_columns, len(positions)::INT AS key_size
FROM superkeys wide ANTI JOIN superkeys narrow ON narrow.mask < wide.mask AND narrow.mask & wide.mask = narrow.mask
"""

_CONDITIONS = ", ".join(
    f"['{name}', {name}]"
    for name in ("area", "device_model", "mount", "power_source", "test_type")
)
CONDITIONAL_DISCOVERY = f"""
WITH parts AS (SELECT *, unnest([['', 'all rows'], {_CONDITIONS}]) AS part FROM inspections),
{candidate_cells_ctes("parts WHERE part[2] IS NOT NULL", INSPECTION_CATEGORIES, 1, scope="part")},
verdicts AS (
    SELECT scope, mask, target, count(*) AS n_rows, count(DISTINCT value) AS n_values,
        count(DISTINCT grp) = count(DISTINCT (grp, value)) AS holds
    FROM cells GROUP BY ALL
)
SELECT scope[1] AS condition_column, scope[2] AS condition_value, lhs, rhs, n_rows
FROM verdicts JOIN candidates USING (mask, target)
ANTI JOIN (SELECT mask, target FROM verdicts WHERE scope[1] = '' AND holds) USING (mask, target)
WHERE holds AND n_rows >= 20 AND n_values > 1 AND scope[1] NOT IN (lhs, rhs)
"""

_RULE_COLUMNS = "postcode district area device_model maker firmware mount power_source service_class test_type".split()
VALUE_RULES = f"""
WITH cells AS (FROM inspections UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(_RULE_COLUMNS)}))),
counts AS (
    SELECT a.name AS lhs, a.value AS lhs_value, b.name AS rhs, b.value AS rhs_value, count(*) AS n
    FROM cells a JOIN cells b USING (inspection_id) WHERE a.name != b.name AND a.value IS NOT NULL GROUP BY ALL
),
sized AS (SELECT *, (sum(n) OVER (PARTITION BY lhs, lhs_value, rhs))::BIGINT AS n_rows FROM counts)
SELECT * EXCLUDE (n), n / n_rows AS share FROM sized
WHERE rhs_value IS NOT NULL AND n_rows >= 10 AND 5 * n >= 4 * n_rows
"""

DEPENDENCY_DRIFT = f"""
WITH {candidate_cells_ctes("readings", ATTRIBUTES, 2, scope="file_month")}, {FAILING_EXACT}, {MINIMAL_PER_SCOPE},
failed AS (SELECT mask, target, list(scope ORDER BY scope) AS months FROM failing GROUP BY ALL),
refuted AS (
    SELECT DISTINCT mask, target, true AS fails FROM cells GROUP BY mask, target, grp HAVING min(value) < max(value)
)
SELECT lhs, rhs, count(*)::INT AS months_held, coalesce(months, []) AS failed_months, fails IS NULL AS holds_overall
FROM held LEFT JOIN failed USING (mask, target) LEFT JOIN refuted USING (mask, target) GROUP BY ALL
"""

SENSOR_DEPENDENCY_SUPPORT = f"""
WITH {candidate_cells_ctes("readings", ATTRIBUTES[1:], 2, scope="sensor_id")},
groups AS (SELECT scope, mask, target, grp, min(value) = max(value) AS passes FROM cells GROUP BY ALL),
verdicts AS (SELECT scope, mask, target, bool_and(passes) AS holds FROM groups GROUP BY ALL)
SELECT lhs, rhs, count(*) FILTER (holds) AS n_held, count(*) FILTER (NOT holds) AS n_failed
FROM verdicts JOIN candidates USING (mask, target) GROUP BY lhs, rhs
"""

_ID_COLUMNS = [
    *product(
        ["readings", "reading_feed", "readings_text", "inspections"],
        ["sensor_id", "location_id"],
    ),
    ("inspections", "visit_id"),
]
_ID_QUERIES = [
    f"SELECT DISTINCT '{table}', '{name}', {name}::VARCHAR FROM {table}"
    for table, name in _ID_COLUMNS
]
FOREIGN_KEY_DISCOVERY = f"""
WITH ids (table_name, column_name, value) AS ({union(_ID_QUERIES)}),
sized AS (SELECT *, count(value) OVER (PARTITION BY table_name, column_name) AS n_values FROM ids)
SELECT child.table_name, child.column_name, parent.table_name AS parent_table, parent.column_name AS parent_column,
    n_values, n_values - count(*) AS n_missing
FROM sized child JOIN ids parent ON child.value = parent.value AND child.table_name != parent.table_name
GROUP BY 1, 2, 3, 4, 5 HAVING 5 * count(*) >= 4 * n_values
"""


def _rounded_coordinate(name: str) -> str:
    return f"if(isfinite({name}), ({round_half_even(decimal(name), 3)})::DOUBLE, {name}) AS {name}"


def _status(version: str) -> str:
    template = f"EXISTS (FROM {{}} other WHERE scope = '{version}' AND (other.lhs, other.rhs) = (found.lhs, found.rhs))"
    is_minimal = template.format("minimal")
    holds = template.format("held")
    return f"CASE WHEN {is_minimal} THEN 'minimal' WHEN {holds} THEN 'implied' ELSE 'fails' END"


CLEANING_EFFECT = f"""
WITH versions AS (
    SELECT 'raw' AS version, * FROM readings
    UNION ALL SELECT 'clean', * REPLACE ({_rounded_coordinate("lat")}, {_rounded_coordinate("lon")}) FROM readings
    WHERE NOT ({" OR ".join(is_nan(f"readings.{name}") for name in ATTRIBUTES)})
),
{candidate_cells_ctes("versions", ATTRIBUTES, scope="version")}, {FAILING_EXACT},
{minimal("SELECT unnest(['raw', 'clean']) AS scope")}
SELECT lhs, rhs, {_status("raw")} AS raw_status, {_status("clean")} AS clean_status
FROM (SELECT DISTINCT lhs, rhs FROM minimal) found
"""

SAMPLE_FINDINGS_VERIFIED = f"""
WITH found AS ({_discovery_sql(candidate_cells_ctes(f"({HEAD_SAMPLE})", ATTRIBUTES))}),
{candidate_cells_ctes("readings", ATTRIBUTES)},
violating AS (SELECT mask, target, grp FROM cells GROUP BY ALL HAVING min(value) < max(value))
SELECT lhs, rhs, count(grp) AS n_violating, count(grp) = 0 AS confirmed
FROM found JOIN candidates USING (lhs, rhs) LEFT JOIN violating USING (mask, target) GROUP BY lhs, rhs
"""

REDUNDANCY_RANKING = f"""
WITH found AS ({_discovery_sql(candidate_cells_ctes("inspections", INSPECTION_ATTRIBUTES, 2))}),
{candidate_cells_ctes("inspections", INSPECTION_ATTRIBUTES, 2, _non_null_ranks(INSPECTION_ATTRIBUTES))},
saved AS (SELECT mask, target, count(*) - count(DISTINCT grp) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT lhs, rhs, coalesce(n, 0) AS redundant_values, (rank() OVER (ORDER BY coalesce(n, 0) DESC))::INT AS place
FROM found JOIN candidates USING (lhs, rhs) LEFT JOIN saved USING (mask, target)
"""
