"""DuckDB reference queries that define the expected output of the ingestion jobs."""

from depmine.sources.schemas import ATTRIBUTE_TYPES, ATTRIBUTES, FILE_TYPES
from depmine.sql_parts import round_half_even, try_parse_sql

_FIELDS = {name: f"fields[{i}]" for i, name in enumerate(FILE_TYPES, 1)}
_VALUES = {
    name: try_parse_sql(_FIELDS[name], data_type)
    for name, data_type in FILE_TYPES.items()
}

_SPLIT_LINES_CTE = r"""
split_lines AS (
    SELECT *, string_split(regexp_replace(raw_line, '\r$', ''), ',') AS fields FROM reading_lines WHERE line_no > 1
)"""

# Defines the CTEs `records` (typed but not cleaned) and `cleaned` (with coordinates as rounded decimals).
RECORDS_CTE = f"""{_SPLIT_LINES_CTE},
records AS (
    SELECT file_name, fields, {", ".join(f"{value} AS {name}" for name, value in _VALUES.items())}
    FROM split_lines WHERE len(fields) = 9
),
cleaned AS (
    SELECT file_name, sensor_id, location_id, ts, pressure, temperature, humidity,
        substr(file_name, 6, 2) AS file_month,
        {round_half_even("fields[4]::DECIMAL(37, 18)", 3)} AS lat, {round_half_even("fields[5]::DECIMAL(37, 18)", 3)} AS lon
    FROM records WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FILE_TYPES)}
)"""

_CASTS = [
    f"{try_parse_sql(f'trim({name}, chr(32))', data_type)} AS {name}"
    for name, data_type in ATTRIBUTE_TYPES.items()
]

# Defines the CTE `typed`: the text export cast to its column types.
TYPED_EXPORT_CTE = f"""
typed AS (
    SELECT row_id, {", ".join(_CASTS)}
    FROM readings_text
)"""

# Defines the CTEs `headers` (upload_id, names) and `fields` (upload_id, line_no, column_no, text) for valid uploads.
UPLOAD_FIELDS_CTE = r"""
texts AS (SELECT upload_id, regexp_replace(body, '^\x{FEFF}', '') AS text FROM uploads),
files AS (SELECT upload_id, regexp_split_to_array(text, '\r?\n') AS lines FROM texts WHERE text != ''),
headers AS (SELECT *, string_split(lines[1], ',') AS names FROM files WHERE list_unique(names) = len(names)),
numbered AS (
    SELECT upload_id, len(names) AS width, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM headers
),
data_lines AS (
    SELECT upload_id, line_no, string_split(line, ',') AS parts FROM numbered
    WHERE line_no > 1 AND line != '' AND len(parts) = width
),
fields AS (
    SELECT upload_id, line_no, column_no, nullif(parts[column_no], '') AS text
    FROM (SELECT *, generate_subscripts(parts, 1) AS column_no FROM data_lines)
)"""


def _format_thousands(number: str) -> str:
    return f"if({number} < 0, '-', '') || format('{{:,}}', trunc(abs({number}))::BIGINT) || right({number}::VARCHAR, 4)"


CLEAN_MONTHLY_FILES = f"""
WITH {RECORDS_CTE}
SELECT * EXCLUDE (file_name) REPLACE ({_format_thousands("lat")} AS lat, {_format_thousands("lon")} AS lon) FROM cleaned
"""

REJECTED_LINES = f"""
WITH {_SPLIT_LINES_CTE},
faults AS (
    SELECT *,
        CASE {" ".join(f"WHEN {_FIELDS[name]} != '' AND {_VALUES[name]} IS NULL THEN '{name}'" for name in _FIELDS)}
        END AS malformed,
        CASE {" ".join(f"WHEN {_FIELDS[name]} = '' THEN '{name}'" for name in _FIELDS)} END AS missing,
        CASE WHEN fields = [''] THEN 'blank' WHEN len(fields) != 9 THEN 'field_count'
            WHEN fields[2] = 'sensor_id' THEN 'header' WHEN malformed IS NOT NULL THEN 'malformed'
            WHEN missing IS NOT NULL THEN 'missing' END AS reason
    FROM split_lines
)
SELECT line_id, file_name, line_no, reason,
    CASE reason WHEN 'malformed' THEN malformed WHEN 'missing' THEN missing END AS bad_column
FROM faults WHERE reason IS NOT NULL
"""

CAST_TEXT_COLUMNS = f"""
WITH {TYPED_EXPORT_CTE}
SELECT typed.*, list_where(
    {list(ATTRIBUTES)}, [{", ".join(f"raw.{name} IS NOT NULL AND typed.{name} IS NULL" for name in ATTRIBUTES)}]
) AS failed_columns
FROM typed JOIN readings_text raw USING (row_id)
"""

UPLOAD_SCHEMA_INFERENCE = f"""
WITH {UPLOAD_FIELDS_CTE},
named AS (SELECT upload_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers)
SELECT upload_id, named.column_no, column_name,
    CASE count(text) WHEN 0 THEN 'string'
        WHEN count({try_parse_sql("text", "bigint")}) THEN 'bigint'
        WHEN count({try_parse_sql("text", "double")}) THEN 'double'
        WHEN count({try_parse_sql("text", "timestamp_ntz")}) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(line_no) AS n_rows, count(line_no) - count(text) AS n_null
FROM named LEFT JOIN fields USING (upload_id, column_no) GROUP BY 1, 2, 3
"""

FEED_UPSERT = f"""
WITH offers AS (
    SELECT {", ".join(ATTRIBUTES)}, false AS fed, NULL AS received_at, reading_id AS id FROM readings
    UNION ALL SELECT {", ".join(ATTRIBUTES)}, true, received_at, delivery_id FROM reading_feed
)
SELECT sensor_id, ts, location_id, lat, lon, pressure, temperature, humidity,
    CASE WHEN NOT fed THEN 'kept' WHEN bool_and(fed) OVER same THEN 'inserted' ELSE 'updated' END AS outcome
FROM offers WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
WINDOW same AS (PARTITION BY sensor_id, ts)
QUALIFY row_number() OVER (same ORDER BY fed DESC, received_at DESC, id DESC) = 1
"""
