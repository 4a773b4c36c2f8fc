"""Check that every job with reference SQL in its package returns the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from depmine.cli import JOBS
from tests.support import diff_results, connect_duckdb, shrink_limits

# Case name -> (data directory fixture, whether to treat its tables as large).
CASES = {
    "sensor tables": ("small_data", False),
    "odd rows": ("odd_data", False),
    "odd rows as if large": ("odd_data", True),
    "no rows": ("empty_data", False),
}


def get_reference_sql(name: str) -> str | None:
    return getattr(
        import_module(JOBS[name].__module__.replace(".jobs", ".sql")),
        name.upper(),
        None,
    )


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark):
    """Run the selected jobs concurrently, since each spends most of its time waiting on inputs this small."""
    fixture_name, simulate_large = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare_with_sql(name: str) -> str:
        return diff_results(
            JOBS[name](spark, data_dir).toArrow(),
            connect_duckdb(data_dir).sql(get_reference_sql(name)).to_arrow_table(),
        )

    with pytest.MonkeyPatch.context() as monkeypatch:
        if simulate_large:
            shrink_limits(monkeypatch)
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() == ""
