"""DuckDB reference queries for the catalog jobs that have a unique correct result."""

_ENTRIES_CTE = """
entries AS (
    SELECT entry_id, dataset_id, run_no, kind, rhs, list_sort(list_distinct(lhs)) AS names,
        array_to_string(names, ',') AS side
    FROM dependency_log WHERE len(lhs) > 0 AND list_count(lhs) = len(lhs) AND NOT list_contains(lhs, rhs)
)"""

_LATEST_EXACT_CTE = f"""{_ENTRIES_CTE},
used AS (
    SELECT DISTINCT dataset_id, names, side, rhs
    FROM (FROM entries WHERE kind = 'exact' QUALIFY run_no = max(run_no) OVER (PARTITION BY dataset_id))
),
columns AS (SELECT DISTINCT dataset_id, unnest(list_append(names, rhs)) AS name FROM used)"""

DEPENDENCIES_BY_RHS = f"""
WITH {_ENTRIES_CTE}
SELECT dataset_id, run_no, kind, rhs, list(side ORDER BY len(names), side) AS lhs_list, count(*)::INT AS n_lhs
FROM (SELECT DISTINCT * EXCLUDE (entry_id) FROM entries) GROUP BY ALL
"""

MINIMALITY_FILTER = f"""
WITH {_ENTRIES_CTE}
SELECT dataset_id, run_no, kind, side AS lhs, rhs, min(entry_id) AS entry_id
FROM entries wide ANTI JOIN entries narrow
    ON narrow.dataset_id = wide.dataset_id AND narrow.run_no = wide.run_no AND narrow.kind = wide.kind
    AND narrow.rhs = wide.rhs AND narrow.names != wide.names AND list_has_all(wide.names, narrow.names)
GROUP BY ALL
"""

RUN_COMPARISON = f"""
WITH {_ENTRIES_CTE},
pairs AS (
    SELECT *, lag(run_no) OVER (PARTITION BY dataset_id ORDER BY run_no) AS previous_run
    FROM (SELECT DISTINCT dataset_id, run_no FROM entries) QUALIFY previous_run IS NOT NULL
),
compared AS (
    SELECT pairs.*, kind, names, side, rhs, if(entries.run_no = previous_run, pairs.run_no, previous_run) AS other_run
    FROM pairs JOIN entries ON entries.dataset_id = pairs.dataset_id AND entries.run_no IN (pairs.run_no, previous_run)
)
SELECT DISTINCT dataset_id, run_no, previous_run, kind, side AS lhs, rhs,
    if(other_run = previous_run, 'gained', 'lost') AS difference
FROM compared ANTI JOIN entries other ON other.dataset_id = compared.dataset_id AND other.run_no = other_run
    AND other.kind = compared.kind AND other.rhs = compared.rhs AND list_has_all(compared.names, other.names)
"""

OPEN_CANDIDATES = f"""
WITH {_LATEST_EXACT_CTE},
candidates AS (
    SELECT DISTINCT dataset_id, list_sort(list_distinct([a.name, b.name, c.name])) AS names, target.name AS rhs
    FROM columns a JOIN columns b USING (dataset_id) JOIN columns c USING (dataset_id)
        JOIN columns target USING (dataset_id)
    WHERE a.name <= b.name AND b.name <= c.name AND target.name NOT IN (a.name, b.name, c.name)
)
SELECT dataset_id, array_to_string(names, ',') AS lhs, rhs, len(names)::INT AS lhs_size
FROM candidates ANTI JOIN used ON used.dataset_id = candidates.dataset_id AND used.rhs = candidates.rhs
    AND list_has_all(candidates.names, used.names)
"""

DEPENDENCY_CATALOG_MERGE = f"""
WITH {_ENTRIES_CTE},
merged AS (
    SELECT dataset_id, kind, side AS lhs, rhs, min(run_no) AS first_run, max(run_no) AS last_run,
        count(DISTINCT run_no)::INT AS n_runs
    FROM entries GROUP BY ALL
)
SELECT *, last_run = max(last_run) OVER (PARTITION BY dataset_id) AS active FROM merged
"""

ATTRIBUTE_CLOSURES = f"""
WITH RECURSIVE {_LATEST_EXACT_CTE},
steps AS (
    SELECT DISTINCT dataset_id, side, names AS reached FROM used
    UNION ALL
    SELECT steps.dataset_id, steps.side, list_sort(list_distinct(reached || list(rhs)))
    FROM steps JOIN used
        ON used.dataset_id = steps.dataset_id AND list_has_all(reached, names) AND NOT list_contains(reached, rhs)
    GROUP BY steps.dataset_id, steps.side, reached
)
SELECT dataset_id, side AS lhs, array_to_string(reached, ',') AS closure, len(reached)::INT AS closure_size,
    len(reached) = width AS is_superkey
FROM steps JOIN (SELECT dataset_id, count(*) AS width FROM columns GROUP BY ALL) USING (dataset_id)
QUALIFY len(reached) = max(len(reached)) OVER (PARTITION BY dataset_id, side)
"""
