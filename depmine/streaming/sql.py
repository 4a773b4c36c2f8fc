"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from depmine.ingest.sql import RECORDS_CTE
from depmine.sources.schemas import ATTRIBUTES
from depmine.sql_parts import candidate_cells_ctes, decimal, is_nan

_DELIVERIES = "deliveries AS (SELECT DISTINCT ON (delivery_id) * FROM reading_feed)"

STREAM_CLEAN_FILES = f"""
WITH {RECORDS_CTE},
kept AS (SELECT file_name, count(*) AS n_kept, min(ts) AS first_ts, max(ts) AS last_ts FROM cleaned GROUP BY ALL)
SELECT file_name, substr(file_name, 6, 2) AS file_month, n_lines, coalesce(n_kept, 0) AS n_kept, first_ts, last_ts
FROM (SELECT file_name, count(*) FILTER (line_no > 1) AS n_lines FROM reading_lines GROUP BY ALL)
LEFT JOIN kept USING (file_name)
"""

STREAM_EXACT_MONITOR = f"""
WITH {candidate_cells_ctes("reading_feed", ATTRIBUTES, 2, extra="received_at")},
arrivals AS (SELECT mask, target, grp, min(extra) AS arrival FROM cells GROUP BY mask, target, grp, value),
breaks AS (FROM arrivals QUALIFY row_number() OVER (PARTITION BY mask, target, grp ORDER BY arrival) = 2)
SELECT lhs, rhs, min(arrival) IS NULL AS holds, min(arrival) AS broken_at
FROM candidates LEFT JOIN breaks USING (mask, target) GROUP BY lhs, rhs
"""

STREAM_VIOLATION_ALERTS = """
SELECT sensor_id, location_id,
    first_value(location_id) OVER (PARTITION BY sensor_id ORDER BY received_at, delivery_id) AS first_location_id,
    delivery_id, received_at
FROM reading_feed WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL
QUALIFY location_id != first_location_id
    AND row_number() OVER (PARTITION BY sensor_id, location_id ORDER BY received_at, delivery_id) = 1
"""

STREAM_SOFT_MONITOR = f"""
WITH {_DELIVERIES}, counts AS (SELECT sensor_id, location_id, count(*) AS n FROM deliveries GROUP BY ALL)
SELECT sensor_id, sum(n)::BIGINT AS n_rows,
    first(location_id ORDER BY n DESC, location_id NULLS LAST) AS top_location_id,
    max(n) / sum(n) AS top_share, 5 * max(n) >= 4 * sum(n) AS passes
FROM counts GROUP BY sensor_id
"""

STREAM_DELTA_WINDOWS = f"""
WITH {_DELIVERIES}
SELECT sensor_id, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, count(*) AS n_rows,
    min(temperature) AS low, max(temperature) AS high, {decimal("high")} - {decimal("low")} <= 0.1 AS passes
FROM deliveries WHERE sensor_id IS NOT NULL AND isfinite(temperature) AND received_at <= ts + INTERVAL 24 HOURS
GROUP BY 1, 2
"""

STREAM_HISTORY_GATE = f"""
WITH {_DELIVERIES},
mapping AS (
    SELECT location_id, min(lon) AS expected_lon FROM readings WHERE NOT {is_nan("lon")}
    GROUP BY location_id HAVING count(DISTINCT lon) = 1
)
SELECT delivery_id, expected_lon,
    CASE WHEN location_id IS NULL OR lon IS NULL OR {is_nan("lon")} THEN 'incomplete'
        WHEN expected_lon IS NULL THEN 'unknown' WHEN lon = expected_lon THEN 'ok' ELSE 'conflict' END AS verdict
FROM deliveries LEFT JOIN mapping USING (location_id)
"""
