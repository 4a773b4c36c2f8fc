"""DuckDB reference queries for the repair jobs that have a unique correct result."""

from depmine.sql_parts import decimal, union


def _minority_rows_sql(lhs: str, rhs: str) -> str:
    return f"""
SELECT reading_id, '{lhs}' AS lhs, '{rhs}' AS rhs, dominant_share
FROM readings JOIN (
    SELECT {lhs}, {rhs} AS dominant, count(*) / sum(count(*)) OVER (PARTITION BY {lhs}) AS dominant_share
    FROM readings GROUP BY 1, 2 QUALIFY 5 * count(*) >= 4 * sum(count(*)) OVER (PARTITION BY {lhs})
) USING ({lhs})
WHERE {rhs} IS DISTINCT FROM dominant"""


QUARANTINE_MINORITY_ROWS = union(
    [
        _minority_rows_sql("sensor_id", "location_id"),
        _minority_rows_sql("location_id", "lat"),
        _minority_rows_sql("location_id", "lon"),
    ]
)

MAJORITY_REPAIR = """
WITH dominant AS (
    SELECT device_model, maker AS winner FROM inspections WHERE maker IS NOT NULL GROUP BY 1, 2
    QUALIFY 5 * count(*) >= 4 * sum(count(*)) OVER (PARTITION BY device_model)
)
SELECT inspection_id, coalesce(winner, own.maker) AS maker, own.maker AS old_maker,
    CASE WHEN winner IS NULL OR winner = own.maker THEN 'unchanged' WHEN own.maker IS NULL THEN 'filled'
        ELSE 'replaced' END AS outcome
FROM inspections own LEFT JOIN dominant USING (device_model)
"""


def _fill_pass_sql(source: str) -> str:
    rules = [
        ("location_id", "postcode"),
        ("postcode", "district"),
        ("district", "area"),
    ]
    fill_exprs = [
        f"""coalesce(t.{rhs}, CASE WHEN t.{lhs} IS NOT NULL AND count(DISTINCT t.{rhs}) OVER (PARTITION BY t.{lhs}) = 1
            THEN min(t.{rhs}) OVER (PARTITION BY t.{lhs}) END) AS {rhs}"""
        for lhs, rhs in rules
    ]
    return (
        f"(SELECT inspection_id, location_id, {', '.join(fill_exprs)} FROM {source} t)"
    )


# A chain of three rules reaches a fixed point within three passes.
FILL_NULLS_BY_DEPENDENCIES = f"""
SELECT inspection_id, final.postcode, final.district, final.area,
    (list_count([final.postcode, final.district, final.area]) - list_count([own.postcode, own.district, own.area]))::INT
    AS n_filled
FROM {_fill_pass_sql(_fill_pass_sql(_fill_pass_sql("inspections")))} final JOIN inspections own USING (inspection_id)
"""

DELTA_REPAIR_RANGES = f"""
WITH usable AS (
    SELECT sensor_id, date_trunc('hour', ts) AS hour_start, temperature, {decimal("temperature")} AS exact
    FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature)
),
ranges AS (
    SELECT sensor_id, hour_start, min(temperature) FILTER (inside) AS low, max(temperature) FILTER (inside) AS high,
        count(*) FILTER (inside) AS n_kept, count(*) FILTER (NOT inside) AS n_dropped
    FROM (
        SELECT *, exact BETWEEN start AND start + 0.1 AS inside
        FROM usable
        JOIN (SELECT DISTINCT sensor_id, hour_start, exact AS start FROM usable) USING (sensor_id, hour_start)
    )
    GROUP BY sensor_id, hour_start, start
)
FROM ranges
QUALIFY row_number() OVER (PARTITION BY sensor_id, hour_start ORDER BY n_kept DESC, low) = 1 AND n_dropped > 0
"""

SENSOR_LOCATION_PERIODS = """
WITH marked AS (
    SELECT *, location_id IS DISTINCT FROM lag(location_id) OVER history AS starts,
        row_number() OVER history AS position
    FROM readings WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL AND ts IS NOT NULL
    WINDOW history AS (PARTITION BY sensor_id ORDER BY ts, location_id, reading_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY position) AS period_no FROM marked
)
SELECT sensor_id, period_no, location_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows
FROM numbered GROUP BY ALL
"""

CONFLICT_CLUSTERS = """
WITH RECURSIVE pairs AS (
    SELECT sensor_id, location_id, count(*) AS n_rows FROM readings
    WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL GROUP BY ALL
),
links AS (SELECT DISTINCT a.sensor_id, b.sensor_id AS other FROM pairs a JOIN pairs b USING (location_id)),
reach AS (FROM links UNION SELECT reach.sensor_id, links.other FROM reach JOIN links ON links.sensor_id = reach.other)
SELECT sensor_id, location_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_pairs, n_rows
FROM pairs JOIN (SELECT sensor_id, min(other) AS cluster_id FROM reach GROUP BY ALL) USING (sensor_id)
QUALIFY cluster_pairs > 1
"""
