"""Price models against a brute-force pandas and numpy version."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from fareflow.plans import price_model as PM
from fareflow.spec import FARES


def load(root):
    return pd.read_parquet(f"{root}/fares.parquet")


def freq_codes(s: pd.Series) -> pd.Series:
    counts = s.dropna().value_counts()
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    mapping = {v: i for i, (v, _) in enumerate(order)}
    return s.map(lambda v: mapping.get(v, len(mapping)) if v is not None and v == v else len(mapping)).astype(float)


def hash32(i) -> int:
    return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)


def model_frame(root, scale=True):
    df = load(root)
    df = df[df.duration.notna() & df.days_left.notna() & df.price.notna()].copy()
    for c in FARES.categorical:
        df[c + "_x"] = freq_codes(df[c])
    for c in FARES.numeric:
        sd = df[c].astype(float).std(ddof=1)
        df[c + "_x"] = df[c].astype(float) / sd if scale and sd > 0 else (0.0 if scale else df[c].astype(float))
    feats = [c + "_x" for c in (*FARES.categorical, *FARES.numeric)]
    df["h"] = df.row_id.map(hash32)
    return df, feats


def lstsq(X, y):
    A = np.column_stack([np.ones(len(X)), X])
    sol, *_ = np.linalg.lstsq(A, y, rcond=None)
    return sol


def test_batch_price_model(spark, sf001):
    df, feats = model_frame(sf001)
    df["label"] = freq_codes(df.price.astype(str))
    train = df[df.h < 0.75 * 2**32]
    test = df[df.h >= 0.75 * 2**32]
    sol = lstsq(train[feats].to_numpy(float), train.label.to_numpy(float))
    pred = sol[0] + test[feats].to_numpy(float) @ sol[1:]
    err = test.label.to_numpy() - pred
    got = PM.batch_price_model(spark, sf001).collect()[0]
    assert got["n_train"] == len(train) and got["n_test"] == len(test)
    assert got["mse"] == pytest.approx(np.mean(err ** 2), rel=1e-8)
    assert got["mae"] == pytest.approx(np.mean(np.abs(err)), rel=1e-8)


def test_fit_coefficients(spark, sf001):
    df, feats = model_frame(sf001, scale=False)
    sol = lstsq(df[feats].to_numpy(float), df.price.to_numpy(float))
    got = {r["term"]: r for r in PM.fit_coefficients(spark, sf001).collect()}
    names = ["intercept", *FARES.categorical, *FARES.numeric]
    for name, b in zip(names, sol):
        assert got[name]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-6)
    resid = df.price - (sol[0] + df[feats].to_numpy(float) @ sol[1:])
    r2 = 1 - (resid ** 2).sum() / ((df.price - df.price.mean()) ** 2).sum()
    assert got["intercept"]["r2"] == pytest.approx(r2, rel=1e-9)


def test_holdout_and_segments(spark, sf001, tmp_path):
    df, feats = model_frame(sf001)
    train = df[df.h < 0.75 * 2**32]
    test = df[df.h >= 0.75 * 2**32].copy()
    sol = lstsq(train[feats].to_numpy(float), train.price.to_numpy(float))
    test["pred"] = sol[0] + test[feats].to_numpy(float) @ sol[1:]
    got = PM.holdout_predictions(spark, sf001, str(tmp_path / "model")).toPandas()
    assert len(got) == len(test)
    m = got.groupby("row_id").prediction.first()
    e = test.groupby("row_id").pred.first()
    assert np.allclose(m.sort_index().to_numpy(), e.sort_index().to_numpy(), rtol=1e-8)
    seg = PM.holdout_error_by_segment(spark, sf001).toPandas()
    assert seg.n.sum() == len(test)


def test_kfold(spark, sf001):
    df, feats = model_frame(sf001, scale=False)
    df["fold"] = df.h % 5
    got = {r["fold"]: r for r in PM.kfold_price_error(spark, sf001).collect()}
    errs = []
    for k in range(5):
        tr, te = df[df.fold != k], df[df.fold == k]
        sol = lstsq(tr[feats].to_numpy(float), tr.price.to_numpy(float))
        e = te.price.to_numpy() - (sol[0] + te[feats].to_numpy(float) @ sol[1:])
        errs.append(e)
        assert got[k]["n_train"] == len(tr) and got[k]["n_test"] == len(te)
        assert got[k]["mse"] == pytest.approx(np.mean(e ** 2), rel=1e-8)
        assert got[k]["mae"] == pytest.approx(np.mean(np.abs(e)), rel=1e-8)
    allerr = np.concatenate(errs)
    assert got[-1]["n_test"] == len(df)
    assert got[-1]["mse"] == pytest.approx(np.mean(allerr ** 2), rel=1e-8)


def test_model_by_class(spark, sf001):
    df, feats = model_frame(sf001, scale=False)
    df = df[df["class"].notna()]
    for c in FARES.categorical:
        df[c + "_x"] = freq_codes(df[c])
    got = {r["class"]: r for r in PM.price_model_by_class(spark, sf001).collect()}
    for cls, g in df.groupby("class"):
        tr, te = g[g.h < 0.75 * 2**32], g[g.h >= 0.75 * 2**32]
        assert got[cls]["n_train"] == len(tr) and got[cls]["n_test"] == len(te)
        if len(tr) == 0 or len(te) == 0:
            assert got[cls]["mse"] is None
            continue
        X = tr[feats].to_numpy(float)
        xm, ym = X.mean(0), tr.price.mean()
        beta = np.linalg.pinv(X - xm, rcond=1e-10) @ (tr.price.to_numpy(float) - ym)
        pred = ym + (te[feats].to_numpy(float) - xm) @ beta
        e = te.price.to_numpy() - pred
        assert got[cls]["mse"] == pytest.approx(np.mean(e ** 2), rel=1e-6), cls


def test_cached_job_matches_and_logs(spark, sf0001, tmp_path):
    from fareflow.sources.tables import write_csv
    csv = str(tmp_path / "fares_csv")
    fares = spark.read.parquet(f"{sf0001}/fares.parquet")
    write_csv(fares.withColumnRenamed("row_id", "_c0"), csv)
    log = str(tmp_path / "logs" / "run.txt")
    plain, _ = PM.run_batch_job(spark, csv, log, cache=False)
    cached, _ = PM.run_batch_job(spark, csv, log, cache=True)
    a, b = plain.collect()[0], cached.collect()[0]
    assert a["n_train"] == b["n_train"] and a["n_test"] == b["n_test"]
    assert a["mse"] == pytest.approx(b["mse"], rel=1e-9)
    ref = PM.batch_price_model(spark, sf0001).collect()[0]
    assert ref["mse"] == pytest.approx(a["mse"], rel=1e-9)
    lines = open(log).read().splitlines()
    assert len(lines) == 2 and all(l.startswith("Time: ") and " RAM: " in l for l in lines)
