"""DuckDB reference queries for the learning jobs that have an exact expected result."""

from depmine.sources.schemas import INSPECTION_CATEGORIES
from depmine.sql_parts import candidate_cells_ctes, decimal, double

_TRAINING_P95 = "list_sort(list(spread) FILTER (trains))[(95 * count(*) FILTER (trains) + 99) // 100]"

LEARNED_DELTA_THRESHOLDS = f"""
WITH ranges AS (
    SELECT sensor_id, date_trunc('hour', ts) < TIMESTAMP '2018-10-01' AS trains,
        {decimal("max(temperature)")} - {decimal("min(temperature)")} AS spread
    FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature)
    GROUP BY sensor_id, date_trunc('hour', ts) HAVING count(*) >= 2
),
learned AS (
    SELECT sensor_id, count(*) FILTER (trains) AS n_train,
        if(count(*) FILTER (trains) >= 20, {_TRAINING_P95}, (SELECT {_TRAINING_P95} FROM ranges)) AS delta
    FROM ranges GROUP BY sensor_id
)
SELECT sensor_id, n_train, {double("delta")} AS learned_delta, count(*) FILTER (NOT trains) AS n_test,
    count(*) FILTER (NOT trains AND spread > delta) AS n_over
FROM ranges JOIN learned USING (sensor_id) GROUP BY 1, 2, 3
"""

LEARNED_LOOKUP_HOLDOUT = f"""
WITH {candidate_cells_ctes("inspections", INSPECTION_CATEGORIES, 2, extra="checked_at < TIMESTAMP '2018-10-01'")},
lookups AS (
    SELECT mask, target, grp, value AS prediction FROM cells WHERE extra GROUP BY mask, target, grp, value
    QUALIFY 5 * count(*) >= 4 * sum(count(*)) OVER (PARTITION BY mask, target, grp)
),
sizes AS (SELECT mask, target, count(*) AS n_entries FROM lookups GROUP BY ALL)
SELECT lhs, rhs, coalesce(max(n_entries), 0) AS n_entries, count(value) AS n_test, count(prediction) AS n_covered,
    count(*) FILTER (prediction = value) AS n_correct
FROM candidates LEFT JOIN sizes USING (mask, target) LEFT JOIN (FROM cells WHERE NOT extra) USING (mask, target)
LEFT JOIN lookups USING (mask, target, grp) GROUP BY lhs, rhs
"""
