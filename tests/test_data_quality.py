"""Category spellings, the feed audit, the gold profile and the stored price model."""

from __future__ import annotations

import numpy as np
import pytest

from fareflow.functions.hashing import is_train
from fareflow.plans import data_quality as Q
from fareflow.plans import lakehouse as L
from fareflow.plans.fares import fares, model_rows
from fareflow.plans.price_model import stored_prediction
from fareflow.sources.layers import read_layer
from fareflow.spec import FARES
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_category_cleanup(spark, folder, request, tmp_path):
    root = request.getfixturevalue(folder)
    out = str(tmp_path / "clean")
    assert_same(Q.category_cleanup(spark, root, out), duck(root), Q.CATEGORY_CLEANUP_SQL)
    clean = spark.read.parquet(out)
    assert clean.count() == fares(spark, root).count()
    # Cleaning again changes nothing.
    assert Q.category_spellings(clean).where("value != canonical").count() == 0


def test_field_issues(spark):
    # Fares and messages made up for the test.
    kinds = ["row_id long", *[f"{c} string" for c in FARES.categorical], "duration double", "days_left int", "price int"]
    fare = [1, *"abcdefgh", 2.5, 3, 100]
    other = [2, None, *"bcdefgh", 2.5, 3, None]
    export = spark.createDataFrame([fare, other], ", ".join(kinds))
    sent = [[10, *fare], [11, 1, "A", *fare[2:]], [12, *fare[:-1], None], [13, 2, "x", *other[2:]],
            [14, None, *fare[1:]], [15, 9, *fare[1:]], [16, *other]]
    messages = spark.createDataFrame(sent, ", ".join(["msg_offset long", *kinds]))
    first = FARES.categorical[0]
    assert sorted(map(tuple, Q.field_issues(messages, export).drop("row_id").collect())) == [
        (11, first, "different"), (12, "price", "missing"), (13, first, "extra"), (14, "row_id", "missing"),
        (15, "row_id", "unknown")]


def test_feed_audit_knows_every_message(spark, sf0001):
    issues = Q.feed_export_audit(spark, sf0001).toPandas()
    assert not issues.duplicated(["msg_offset", "column_name"]).any()
    assert set(issues.issue) <= {"missing", "extra", "different", "unknown"}


def test_gold_profile(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    got = L.gold_layer_profile(spark, sf0001, root).toPandas().set_index("column_name")
    gold = spark.read.parquet(L.LayerPaths(root).gold).toPandas()
    assert len(got) == 12 and (got.nulls == 0).all() and (got["rows"] == len(gold)).all()
    for c in got.index:
        own = gold[c].astype(float)
        assert got.distinct_values[c] == own.nunique()
        exp = [own.min(), own.max(), own.mean(), own.std()]
        assert np.allclose(got.loc[c, ["min_value", "max_value", "mean_value", "sd_value"]].astype(float), exp)
    L.record_gold_profile(spark, L.LayerPaths(root))
    assert spark.read.parquet(L.LayerPaths(root).profiles).select("run").distinct().count() == 2


def test_stored_model_prices_landed_fares(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    got = L.score_landed_fares(spark, sf0001, path).toPandas()
    train = model_rows(fares(spark, sf0001)).toPandas()
    landed = L.cast_fare_text(L.landed(spark, sf0001), "double").where(
        "duration is not null and days_left is not null")
    new = landed.toPandas()
    x, z = [], []
    for c in FARES.categorical:
        n = train[c].dropna().value_counts()
        order = sorted(n.index, key=lambda v: (-n[v], v.encode()))
        code = {v: i for i, v in enumerate(order)}
        x.append([code.get(v, len(code)) for v in train[c]])
        z.append([code.get(v, len(code)) for v in new[c]])
    for c in FARES.numeric:
        x.append(train[c] / train[c].std())
        z.append(new[c] / train[c].std())
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(train)), *x]), train.price.to_numpy(float), rcond=None)
    exp = np.column_stack([np.ones(len(new)), *z]) @ beta
    assert np.allclose(np.sort(got.prediction), np.sort(exp), rtol=1e-6, atol=1e-4)
    assert got.difference.isna().sum() == got.price.isna().sum() == new.price.isna().sum()
    # Another session reads the stored copy, and one row alone gets the same price.
    fresh = spark.newSession()
    alone = stored_prediction(fresh.createDataFrame(landed.limit(1).collect(), landed.schema), path).first()
    assert np.isclose(alone.prediction, exp, rtol=1e-6, atol=1e-4).any()


def test_profile_of_a_table_without_rows(spark):
    empty = spark.createDataFrame([], "price int, label int")
    got = {tuple(r) for r in L.numeric_profile(empty, ["price", "label"]).collect()}
    assert got == {(c, 0, 0, 0, None, None, None, None) for c in ("price", "label")}


def test_lakehouse_run_keeps_a_profile_and_reports_plain_errors(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    report, = L.lakehouse_job(spark, sf0001, root).collect()
    paths = L.LayerPaths(root)
    kept = spark.read.parquet(paths.profiles)
    assert kept.count() == len(L.PROFILED_GOLD) and kept.select("run").distinct().count() == 1
    gold = read_layer(spark, paths.gold).withColumn("train", is_train("row_id", FARES.train_fraction, FARES.seed)).toPandas()
    train, test = gold[gold["train"]], gold[~gold["train"]]
    x, y = train[list(L.GOLD_FEATURES)].to_numpy(float), train["price"].to_numpy(float)
    beta = np.linalg.pinv(x - x.mean(0), rcond=1e-10) @ (y - y.mean())
    predicted = y.mean() + (test[list(L.GOLD_FEATURES)].to_numpy(float) - x.mean(0)) @ beta
    assert (report["gold_rows"], report["n_train"], report["n_test"]) == (len(gold), len(train), len(test))
    assert report["mse"] == pytest.approx(np.mean((test["price"] - predicted) ** 2), rel=1e-6)
    assert report["mae"] == pytest.approx(np.mean(np.abs(test["label"] - predicted)), rel=1e-6)
