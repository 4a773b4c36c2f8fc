"""DuckDB reference queries for the exact profiling jobs."""

from depmine.sources.schemas import ATTRIBUTES, INSPECTION_ATTRIBUTES
from depmine.sql_parts import decimal, round_half_even, try_parse_sql, union


def _column_profile_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    count(value) AS n_distinct, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    count(*) <= 1 AS is_constant, coalesce(max(n), 0) <= 1 AS is_unique
FROM (SELECT {name} AS value, count(*) AS n FROM inspections GROUP BY ALL)"""


def _kind_counts_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
    count({try_parse_sql(name, "timestamp_ntz")}) AS n_time, count({try_parse_sql(name, "bigint")}) AS n_integer,
    count({try_parse_sql(name, "double")}) - n_integer AS n_decimal, count({name}) - n_time - n_integer - n_decimal AS n_other,
    CASE WHEN 2 * n_time > count({name}) THEN 'time' WHEN 2 * (n_integer + n_decimal) > count({name}) THEN 'number'
        ELSE 'text' END AS kind
FROM readings_text"""


def _precision_sql(decimals: int) -> str:
    return f"""
SELECT {decimals} AS decimals, count(DISTINCT location_id) AS n_locations, count(DISTINCT spot) AS n_positions,
    count(DISTINCT location_id) FILTER (spots > 1) AS split_locations,
    count(DISTINCT spot) FILTER (locations > 1) AS shared_positions
FROM (
    SELECT *, count(*) OVER (PARTITION BY location_id) AS spots, count(*) OVER (PARTITION BY spot) AS locations
    FROM (SELECT DISTINCT location_id, [{round_half_even("y", decimals)}, {round_half_even("x", decimals)}] AS spot FROM located)
)"""


COLUMN_PROFILE = union(
    [_column_profile_sql(name) for name in ("inspection_id", *INSPECTION_ATTRIBUTES)]
)

COLUMN_KIND_PROFILE = union([_kind_counts_sql(name) for name in ATTRIBUTES])

COORDINATE_PRECISION_SWEEP = f"""
WITH located AS (
    SELECT location_id, {decimal("lat")} AS y, {decimal("lon")} AS x
    FROM (SELECT DISTINCT location_id, lat, lon FROM readings)
    WHERE location_id IS NOT NULL AND isfinite(lat) AND isfinite(lon)
)
{union([_precision_sql(decimals) for decimals in range(6)])}
"""

HEAD_SAMPLE = (
    "SELECT * EXCLUDE (file_month) FROM readings ORDER BY reading_id LIMIT 10000"
)
