"""Shared pieces of the DuckDB SQL that states, in each package's sql.py, what its jobs must return.

That SQL exists to test the jobs. It is brute force on purpose, and shares no logic with them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

INTEGER_PATTERN = "[-+]?[0-9]{1,18}"
NUMBER_PATTERN = r"[-+]?[0-9]{1,18}(\.[0-9]{1,18})?"
TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def try_parse_sql(text: str, data_type: str) -> str:
    """The text as a bigint, a timestamp_ntz or a number of another type; null if it does not fit."""
    if data_type == "timestamp_ntz":
        shaped = (
            f"regexp_full_match({text}, '{TIMESTAMP_PATTERN}') AND {text} >= '0001'"
        )
        return f"CASE WHEN {shaped} THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S') END"
    pattern = INTEGER_PATTERN if data_type == "bigint" else NUMBER_PATTERN
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN CAST({text} AS {data_type}) END"


def decimal(number: str) -> str:
    """A finite number in its shortest decimal form; else null."""
    return f"CASE WHEN isfinite({number}) THEN CAST(CAST({number} AS VARCHAR) AS DECIMAL(37, 18)) END"


def is_nan(number: str) -> str:
    """DuckDB may fold its own isnan to false, trusting Parquet statistics that leave NaN out."""
    return f"({number}::VARCHAR LIKE '%nan')"


def double(number: str) -> str:
    """The double nearest to a decimal."""
    return f"CAST(CAST({number} AS VARCHAR) AS DOUBLE)"


def round_half_even(number: str, decimals: int) -> str:
    """A decimal rounded half-even."""
    half = f"{0.5 / 10**decimals:.{decimals + 1}f}"
    two = f"{2 / 10**decimals:.{decimals}f}"
    return f"round({number} - if(abs({number}) % {two} = {half}, sign({number}) * {half}, 0), {decimals})"


def union(selects: Sequence[str]) -> str:
    """All rows of the queries."""
    return "\nUNION ALL ".join(selects)


def candidate_cells_ctes(
    source: str,
    columns: Sequence[str],
    max_lhs: int = 3,
    values: Mapping[str, str] | None = None,
    scope: str = "0",
    extra: str = "NULL",
) -> str:
    """The CTEs `candidates` (mask, target, lhs, rhs) and `cells` (scope, mask, target, grp, value, extra).

    A mask has a bit for each left column. `cells` has every row once per candidate, with the number of its left-hand
    group and the rank of its right value. `values` names the right columns and what to take from them instead.
    """
    names = sorted(columns)
    ranks = [f"dense_rank() OVER (ORDER BY {name})" for name in names]
    rights = ranks if values is None else [values.get(name, "NULL") for name in names]
    targets = [
        number
        for number, name in enumerate(names, 1)
        if values is None or name in values
    ]
    return f"""
sides AS (
    SELECT mask, list_filter(range(1, {len(names) + 1}), lambda i: (mask >> (i - 1)) & 1 = 1) AS positions
    FROM range(1, {2 ** len(names)}) masks(mask) WHERE bit_count(mask) <= {max_lhs}
),
candidates AS (
    SELECT mask, target, array_to_string(list_select({names}, positions), ',') AS lhs, {names}[target] AS rhs
    FROM (SELECT *, unnest({targets}) AS target FROM sides) WHERE NOT list_contains(positions, target)
),
ranked AS (
    SELECT {scope} AS scope, {extra} AS extra, [{", ".join(ranks)}] AS ranks, [{", ".join(rights)}] AS rights
    FROM {source}
),
grouped AS (SELECT *, dense_rank() OVER (ORDER BY list_select(ranks, positions)) AS grp FROM ranked, sides),
cells AS (SELECT scope, mask, target, grp, rights[target] AS value, extra FROM grouped JOIN candidates USING (mask))"""


# Follows candidate_cells: each left-hand group with its rows, its right values and the rows of the commonest one.
GROUPS_CTES = """
counts AS (SELECT scope, mask, target, grp, value, count(*) AS n FROM cells GROUP BY ALL),
groups AS (
    SELECT scope, mask, target, grp, sum(n) AS n_rows, count(*) AS n_values, max(n) AS top, sum(n * n) AS squares
    FROM counts GROUP BY ALL
)"""


def failing_cte(condition: str) -> str:
    """The CTE `failing`: the scopes and candidates with a group of cells that meets the condition."""
    return f"""
failing AS (SELECT DISTINCT scope, mask, target FROM cells GROUP BY scope, mask, target, grp HAVING {condition})"""


FAILING_EXACT = failing_cte("min(value) < max(value)")
FAILING_SOFT = f"{GROUPS_CTES},\nfailing AS (SELECT DISTINCT scope, mask, target FROM groups WHERE 5 * top < 4 * n_rows)"


def minimal(scopes: str = "SELECT 0 AS scope") -> str:
    """The CTEs `held` and `minimal`: per scope, the candidates that are not `failing`, and the narrowest of them."""
    return f"""
held AS (SELECT * FROM (SELECT * FROM ({scopes}), candidates) ANTI JOIN failing USING (scope, mask, target)),
minimal AS (
    SELECT * FROM held ANTI JOIN held narrow ON narrow.scope = held.scope AND narrow.target = held.target
        AND narrow.mask < held.mask AND narrow.mask & held.mask = narrow.mask
)"""


MINIMAL_PER_SCOPE = minimal("SELECT DISTINCT scope FROM ranked")
