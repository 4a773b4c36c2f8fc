"""Tests for executor-side kernels, run on generated input without Spark."""

from __future__ import annotations

import subprocess
import sys
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from depmine.kernels import checks, neighbours, uploads
from depmine.kernels.buckets import Bucket, Check, Groups
from depmine.kernels.scales import Comparison, RankEncoding
from tests import brute_force

cells = st.sampled_from([None, 0, 1, 2])
tables = st.lists(
    st.fixed_dictionaries(
        {"a": cells, "b": cells, "c": cells, "tag": st.integers(1, 5)}
    ),
    min_size=1,
)
tenths = st.integers(-30, 30).map(lambda number: number / 10)
NUMBERS = {
    pa.float64(): st.one_of(
        tenths, tenths.map(lambda number: float(np.nextafter(number, 9))), st.floats()
    ),
    pa.int64(): st.sampled_from([-(2**63), 0, 1, 2, 2**63 - 3, 2**63 - 2, 2**63 - 1]),
    pa.decimal128(36, 18): st.sampled_from(
        ["0", "0.1", "0.100000000000000001", "1", "1e17"]
    ).map(Decimal),
}


@pytest.mark.parametrize("data_type", NUMBERS, ids=str)
@given(st.data(), st.sampled_from([0.1, 0.3, 1.0]), st.booleans())
def test_ranges_are_compared_exactly(data_type, data, tolerance, strict):
    values = data.draw(st.lists(st.none() | NUMBERS[data_type], min_size=1, max_size=3))
    encoding = RankEncoding(
        pa.chunked_array([values], data_type),
        Comparison(True, Decimal(repr(tolerance)), strict),
    )
    single_group = Groups(np.arange(len(values)), np.zeros(len(values), np.int64), 1)
    assert encoding.conflict(*encoding.extremes(single_group))[
        0
    ] == brute_force.exceeds_tolerance(values, tolerance, strict)


@given(tables)
def test_measures_weight_rows_by_tag(rows):
    [metrics] = checks.measures(
        Bucket(pa.Table.from_pylist(rows)), {("a", "b"): [Check(0, "c", {})]}, [0.8]
    )
    groups = brute_force.value_counts(
        [row for row in rows for _ in range(row["tag"])], "ab", "c"
    )
    assert metrics["n_groups"] == len(groups)
    assert metrics["n_weak_0"] == sum(
        5 * max(counts) < 4 * sum(counts) for counts in groups
    )
    assert metrics["rows_to_remove"] == sum(
        sum(counts) - max(counts) for counts in groups
    )
    assert (
        metrics["violating_pairs"]
        == sum(n * (sum(counts) - n) for counts in groups for n in counts) // 2
    )


@given(tables)
def test_nested_checks_on_violating_parent_groups_match_brute_force(rows):
    nested_checks = {("a",): [Check(0, "c", {"b": Check(1, "c", {})})]}
    results = checks.shares(Bucket(pa.Table.from_pylist(rows)), nested_checks)
    min_shares = {result["candidate"]: result["min_share"][0] for result in results}
    for candidate_id, lhs in enumerate(["a", "ab"]):
        groups = brute_force.value_counts(
            [row for row in rows for _ in range(row["tag"])], lhs, "c"
        )
        assert min_shares.get(candidate_id, 1) == min(
            max(counts) / sum(counts) for counts in groups
        )


@given(tables)
def test_agree_sets_come_from_violating_row_pairs(rows):
    rows = [row | {"tag": row_id} for row_id, row in enumerate(rows)]
    batch = pa.RecordBatch.from_pylist(
        rows, pa.schema(dict.fromkeys(rows[0], pa.int64()))
    )
    for result_batch in neighbours.agreements(
        [batch], "abc", {"c": Comparison(ignore_nulls=False)}, lone_nulls=False
    ):
        for pair in result_batch.to_pylist():
            a, b = rows[pair["row_a"]], rows[pair["row_b"]]
            assert a["c"] != b["c"]
            assert pair["agree"] == ",".join(
                name for name in "abc" if a[name] == b[name]
            )


def test_kernels_unpickle_without_package_installed(tmp_path):
    kernels = [
        checks.refutations,
        checks.ranges,
        checks.tabulate,
        neighbours.agreements,
        uploads.verdicts,
    ]
    script = "import pickle, sys; sys.modules['depmine'] = None; pickle.loads(sys.stdin.buffer.read())"
    pickled = cloudpickle.dumps(kernels)
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
