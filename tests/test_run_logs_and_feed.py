"""Run-log analysis against SQL and numpy; feed draws for uniformity and repeatability."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from fareflow.plans import feed as FD
from fareflow.plans import run_logs as R
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("name", ["run_log_parse", "run_log_means", "run_log_flag_effect",
                                  "run_density_curves"])
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(R, name)(spark, sf001), duck(sf001), getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["run_log_parse", "run_log_means"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(R, name)(spark, odd), duck(odd), getattr(R, name.upper() + "_SQL"))


def test_small_log_case(spark, tmp_path):
    # Log lines made up for the test, including a line without RAM and a non-log file.
    (tmp_path / "a.txt").write_text("Time: 1.5 seconds, RAM: 10.0 Mb.\nTime: 2.5 seconds, RAM: 30.0 Mb.\n"
                                    "Time: 3.0 seconds, RAM: 5.0 Mb.\nTime: 9.0 seconds\n")
    (tmp_path / "b.txt").write_text("Time: 4.0 seconds, RAM: 8.0 Mb.\n")
    (tmp_path / "c.md").write_text("Time: 7.0 seconds, RAM: 7.0 Mb.\n")
    lines = R.read_log_folder(spark, str(tmp_path), glob="*")
    got = {r.experiment: r for r in R.means(R.parse_lines(lines)).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].mean_time == pytest.approx(7 / 3) and got["a"].mean_ram == pytest.approx(15.0)
    assert got["b"].runs == 1 and got["b"].sd_time is None


def test_density_matches_numpy(spark, sf001):
    parsed = R.run_log_parse(spark, sf001).toPandas()
    curves = R.run_density_curves(spark, sf001).toPandas()
    for (exp, metric), sub in curves.groupby(["experiment", "metric"]):
        v = parsed.loc[parsed.experiment == exp, metric].to_numpy()
        h = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).mean(1) / (h * np.sqrt(2 * np.pi))
        sub = sub.sort_values("point")
        assert np.allclose(sub.x, x) and np.allclose(sub.density, dens, rtol=1e-9)


def test_pivot_has_metric_rows(spark, sf001):
    p = R.run_log_means_pivot(spark, sf001).toPandas().set_index("metric")
    m = R.run_log_means(spark, sf001).toPandas().set_index("experiment")
    assert set(p.index) == {"Time", "RAM"}
    for exp in m.index:
        assert p.loc["Time", exp] == pytest.approx(m.loc[exp, "mean_time"])


def test_resample_uniform_and_repeatable(spark, sf0001):
    a = FD.fare_resample(spark, sf0001, n=20000, seed=3).toPandas()
    b = FD.fare_resample(spark.newSession(), sf0001, n=20000, seed=3).toPandas()
    assert sorted(a.draw) == list(range(20000))
    pd.testing.assert_frame_equal(a.sort_values("draw").reset_index(drop=True),
                                  b.sort_values("draw").reset_index(drop=True))
    fares = pd.read_parquet(f"{sf0001}/fares.parquet")
    n_rows = len(fares)
    per_id = a.groupby("row_id").size()
    copies = fares.groupby("row_id").size()
    expected = copies / n_rows * len(a)
    obs = per_id.reindex(expected.index, fill_value=0)
    chi2 = float(((obs - expected) ** 2 / expected).sum())
    dof = len(expected) - 1
    # Wilson-Hilferty bound for the 0.999 quantile of chi-square.
    z = 3.09
    bound = dof * (1 - 2 / (9 * dof) + z * np.sqrt(2 / (9 * dof))) ** 3
    assert chi2 < bound


def test_message_feed(spark, sf0001, tmp_path):
    msgs = FD.message_feed(spark, sf0001, n=500, seed=9, topic_path=str(tmp_path / "topic")).toPandas()
    assert len(msgs) == 500 and set(msgs.msg_key) <= {"1", "2", "3"}
    fares = pd.read_parquet(f"{sf0001}/fares.parquet")
    ids = set(fares.row_id)
    for v in msgs.value:
        obj = json.loads(v)
        assert len(obj) == 12 and obj["Unnamed: 0"] in ids
