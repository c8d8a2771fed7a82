"""Stream scorer (batch form) and monitor summaries against brute-force numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fareflow.operators.expanding import expanding_least_squares
from fareflow.plans import scoring as S
from fareflow.spec import FARES


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    enc = S.eligible(S.stream_encode_messages(spark, sf0001)).toPandas().sort_values("msg_offset")
    res = S.scored_results(spark, sf0001).toPandas().sort_values("msg_offset")
    return enc.reset_index(drop=True), res.reset_index(drop=True)


def naive_in_sample(X, y, i):
    A = np.column_stack([np.ones(i + 1), X[: i + 1]])
    sol, *_ = np.linalg.lstsq(A, y[: i + 1], rcond=None)
    return float(np.r_[1.0, X[i]] @ sol)


def test_in_sample_scores_match_naive_refit(scored):
    enc, res = scored
    X = enc[S.STREAM_FEATURES].to_numpy(float)
    y = enc.price.to_numpy(float)
    assert list(res.msg_offset) == list(enc.msg_offset)
    for i in range(len(y)):
        assert res.predicted_value[i] == pytest.approx(naive_in_sample(X, y, i), abs=1e-6 * abs(y[i]) + 1e-6)
    assert res.predicted_value[0] == pytest.approx(y[0])


def test_out_of_sample_matches_min_norm(spark, sf0001, scored):
    enc, _ = scored
    oos = S.out_of_sample_batch(spark, sf0001).toPandas().sort_values("msg_offset").reset_index(drop=True)
    X = enc[S.STREAM_FEATURES].to_numpy(float)
    y = enc.price.to_numpy(float)
    assert np.isnan(oos.predicted_value[0]) or oos.predicted_value[0] is None
    for i in range(1, len(y)):
        xm, ym = X[:i].mean(0), y[:i].mean()
        beta = np.linalg.pinv(X[:i] - xm, rcond=1e-10) @ (y[:i] - ym)
        assert oos.predicted_value[i] == pytest.approx(ym + (X[i] - xm) @ beta, abs=1e-6 * abs(y[i]) + 1e-6)


def test_blocks_do_not_change_results(spark):
    rng = np.random.default_rng(7)
    n = 600
    pdf = pd.DataFrame({"k": np.arange(n) * 3, "g": rng.choice(["a", "b", None], n),
                        "x1": rng.normal(size=n), "x2": rng.integers(0, 3, n).astype(float),
                        "c": np.ones(n)})
    pdf["y"] = 2 * pdf.x1 - pdf.x2 + rng.normal(size=n)
    df = spark.createDataFrame(pdf)
    one, _ = expanding_least_squares(df, ["x1", "x2", "c"], "y", "k", within=["g"], min_blocks=1,
                                     rows_per_block=10**9)
    many, _ = expanding_least_squares(df, ["x1", "x2", "c"], "y", "k", within=["g"], min_blocks=16,
                                      rows_per_block=20)
    a = one.toPandas().sort_values("k").prediction.to_numpy()
    b = many.toPandas().sort_values("k").prediction.to_numpy()
    assert np.allclose(a, b, rtol=1e-9, atol=1e-9)
    for g, sub in pdf.groupby("g", dropna=False):
        sub = sub.sort_values("k")
        X, yy = sub[["x1", "x2", "c"]].to_numpy(), sub.y.to_numpy()
        got = many.toPandas().set_index("k").loc[sub.k, "prediction"].to_numpy()
        exp = [naive_in_sample(X, yy, i) for i in range(len(yy))]
        assert np.allclose(got, exp, rtol=1e-8, atol=1e-8)


def test_expanding_price_fit_golden(spark):
    # Six small rows built for the test, with a null duration row dropped by the caller.
    rows = [(0, 2.0, 100.0), (1, 4.0, 200.0), (2, 6.0, 900.0), (3, 8.0, 200.0), (4, 10.0, 1600.0),
            (5, 12.0, 100.0)]
    df = spark.createDataFrame(rows, "seq long, duration double, price double")
    out, final = expanding_least_squares(df, ["duration"], "price", "seq")
    got = [r.prediction for r in out.orderBy("seq").collect()]
    assert got == pytest.approx([100, 200, 800, 500, 1200, 766.6666667], rel=1e-9)
    f = final.collect()[0]
    assert f["n"] == 6


def test_monitor_summaries(spark, sf0001, scored):
    _, res = scored
    hist = S.true_price_histogram(spark, sf0001).toPandas().sort_values("bin")
    counts, edges = np.histogram(res.true_value, bins=15)
    assert list(hist.n) == list(counts)
    assert hist.lower.iloc[0] == pytest.approx(edges[0]) and hist.upper.iloc[-1] == pytest.approx(edges[-1])
    last = S.latest_predictions(spark, sf0001).toPandas().sort_values("position")
    assert list(last.msg_offset) == list(res.msg_offset.tail(5))
    ser = S.prediction_series(spark, sf0001).toPandas().sort_values("position")
    assert list(ser.position) == list(range(len(res)))
    run = S.running_error_series(spark, sf0001).toPandas().sort_values("msg_offset")
    se = (res.true_value - res.predicted_value) ** 2
    assert np.allclose(run.running_mse, np.cumsum(se) / np.arange(1, len(se) + 1), rtol=1e-9)
    air = S.airline_prediction_counts(spark, sf0001).toPandas()
    assert air.n.sum() == res.airline.notna().sum()
    fan = S.score_fanout_messages(spark, sf0001).toPandas()
    assert len(fan) == 2 * len(res)
    back = S.valid_scored_results(spark, sf0001).toPandas()
    assert len(back) == len(res)


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(1, 5.0, 5.0), (2, 5.0, 4.0)], "msg_offset long, true_value double, predicted_value double")
    h = S.price_histogram(df).toPandas().sort_values("bin")
    assert len(h) == 15 and h.n.sum() == 2
    assert h.lower.iloc[0] == pytest.approx(4.5) and h.upper.iloc[-1] == pytest.approx(5.5)


def test_warm_start_model(spark, sf0001):
    seed = pd.read_parquet(f"{sf0001}/seed_fares.parquet")
    X = seed[S.SEED_FEATURES].to_numpy(float)
    y = seed.price.to_numpy(float)
    xm = X.mean(0)
    beta = np.linalg.pinv(X - xm, rcond=1e-10) @ (y - y.mean())
    got = {r.term: r.coefficient for r in S.warm_start_model(spark, sf0001).collect()}
    for name, b in zip(S.SEED_FEATURES, beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-9)
    assert got["intercept"] == pytest.approx(y.mean() - xm @ beta, rel=1e-6)


def test_first_seen_encode_fares_matches_sql(spark, sf001):
    from tests.conftest import assert_same, duck
    assert_same(S.first_seen_encode_fares(spark, sf001), duck(sf001), S.FIRST_SEEN_ENCODE_FARES_SQL)


def test_envelope_and_vectors(spark, sf0001):
    import json
    from fareflow.operators.features import assemble_features, vector_element
    from fareflow.plans import messages as M
    enc = S.stream_encode_messages(spark, sf0001)
    env = M.envelope_json(enc).limit(20).collect()
    for r in env:
        obj = json.loads(r.value)
        assert set(obj) == {"not_transformed", "transformed"}
        assert obj["not_transformed"]["Unnamed: 0"] == obj["transformed"]["Unnamed: 0"]
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "a double, b double")
    v = assemble_features(df, ["a", "b"], as_vector=True).select(vector_element("features", 1).alias("x"))
    assert [r.x for r in v.collect()] == [2.0, None]


def test_hourly_error_matches_pandas(spark, sf0001, scored):
    _, res = scored
    raw = pd.read_parquet(f"{sf0001}/raw_messages.parquet")[["msg_offset", "sent_at"]]
    m = res.merge(raw, on="msg_offset")
    m["hour"] = pd.to_datetime(m.sent_at).dt.tz_localize(None).dt.floor("h")
    m["se"] = (m.true_value - m.predicted_value) ** 2
    exp = m.groupby("hour").agg(scored=("se", "size"), mse=("se", "mean"))
    got = S.stream_hourly_error(spark, sf0001).toPandas().set_index("window_start").sort_index()
    assert list(got.scored) == list(exp.scored)
    assert np.allclose(got.mse.to_numpy(), exp.mse.to_numpy(), rtol=1e-9)


def test_final_state_does_not_summarise_the_rows_again(spark, capsys):
    rows = spark.createDataFrame([(i, float(i % 3), 2.0 * (i % 3) + 1) for i in range(6)], "i long, x double, y double")
    _, final = expanding_least_squares(rows, ["x"], "y", "i")
    final.explain()
    assert "InPandas" not in capsys.readouterr().out
    assert final.first()["n"] == 6
