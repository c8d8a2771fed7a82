"""Blocked prefix scans give the same answers as a plain running window."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fareflow.operators import expanding
from fareflow.operators.ordering import positions, rank_by_count, running_aggregates


def test_running_aggregates_many_blocks(spark):
    rng = np.random.default_rng(3)
    n = 2000
    pdf = pd.DataFrame({"k": rng.permutation(n) * 7, "g": rng.choice(["hot", "a", None], n, p=[0.6, 0.3, 0.1]),
                        "v": rng.normal(size=n)})
    df = spark.createDataFrame(pdf)
    out = running_aggregates(df, "k", {"mx": ("max", "v"), "sm": ("sum", "v"), "ct": ("count", "v")},
                             within=["g"], inclusive=False, rows_per_block=50, min_blocks=8).toPandas()
    for g, sub in pdf.groupby("g", dropna=False):
        sub = sub.sort_values("k")
        got = out[(out.g == g) if g == g else out.g.isna()].sort_values("k")
        exp_max = sub.v.cummax().shift(1)
        exp_sum = sub.v.cumsum().shift(1)
        assert np.allclose(got.mx.to_numpy(dtype=float), exp_max.to_numpy(), equal_nan=True)
        assert np.allclose(got.sm.to_numpy(dtype=float), exp_sum.to_numpy(), equal_nan=True)
        assert list(got.ct) == list(range(len(sub)))


def test_positions_dense(spark):
    df = spark.createDataFrame([(int(x),) for x in np.random.default_rng(1).permutation(500) * 3], "k long")
    got = positions(df, "k", rows_per_block=40, min_blocks=5).toPandas().sort_values("k")
    assert list(got.position) == list(range(500))


def test_rank_by_count_ties_by_value(spark):
    counts = spark.createDataFrame([("c", "b", 2), ("c", "a", 2), ("c", "z", 5), ("c", "9", 1), ("c", "10", 1),
                                    ("d", "x", 1)], "col string, value string, n long")
    got = {(r.col, r.value): r.code for r in rank_by_count(counts, "col", "value", "n").collect()}
    assert got == {("c", "z"): 0, ("c", "a"): 1, ("c", "b"): 2, ("c", "10"): 3, ("c", "9"): 4, ("d", "x"): 0}


def test_rank_by_count_sorted_path_matches_window(spark):
    rng = np.random.default_rng(5)
    vals = [f"v{i:04d}" for i in range(400)]
    rows = [("c", v, int(rng.integers(1, 4))) for v in vals] + [("d", v, 1) for v in vals[:50]]
    counts = spark.createDataFrame(rows, "col string, value string, n long")
    a = {(r.col, r.value): r.code for r in rank_by_count(counts, "col", "value", "n").collect()}
    b = {(r.col, r.value): r.code for r in rank_by_count(counts, "col", "value", "n", max_tie_group=10).collect()}
    assert a == b
    exp = sorted([r for r in rows if r[0] == "c"], key=lambda r: (-r[2], r[1]))
    assert [a[("c", r[1])] for r in exp] == list(range(400))


@pytest.mark.parametrize("include_current", [True, False])
def test_replay_equals_refits(include_current):
    """Columns that vary late, never, or almost with another one; the history starts before the rows."""
    rng = np.random.default_rng(3)
    z = np.c_[rng.integers(0, 5, (700, 3)), np.arange(700) // 300, np.full(700, 2), np.zeros((700, 2))].astype(float)
    z[:, 5] = z[:, 0] + np.where(np.arange(700) > 500, rng.normal(0, 1e-3, 700), 0)
    z[:, 6] = 4000 + z[:, :3] @ [300, -80, 20] + rng.normal(0, 200, 700)
    found, _ = expanding.replay(z[40:], expanding.block_state(z[:40]), include_current)
    for row in range(40, 700, 11):
        past = z[:row + include_current]
        x, y = past[:, :-1] - past[:, :-1].mean(axis=0), past[:, -1] - past[:, -1].mean()
        beta = np.linalg.lstsq(x, y, rcond=1e-10)[0]
        expected = past[:, -1].mean() + (z[row, :-1] - past[:, :-1].mean(axis=0)) @ beta
        assert found[row - 40] == pytest.approx(expected, rel=1e-6)
