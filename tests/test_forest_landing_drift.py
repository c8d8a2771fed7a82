"""The price forest, the landing loader and the drift report."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.operators import expanding
from fareflow.plans import drift, forest_model
from fareflow.plans.price_model import holdout_predictions
from fareflow.sources.landing import TEXT_COLUMNS, load_new_files
from fareflow.spec import FARES


def test_forest_beats_the_linear_model(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    found = forest_model.accurate_price_model(spark, sf001, path)
    error = F.avg(F.abs(F.col("price") - F.col("prediction")))
    linear = holdout_predictions(spark, sf001)
    assert found.agg(error).first()[0] <= 0.7 * linear.agg(error).first()[0]
    assert found.count() == linear.count() and found.where("prediction is null").count() == 0
    # Features alone decide: without id and price, alone or with categories never seen, a stored model still answers.
    rows = spark.read.parquet(f"{sf001}/fares.parquet").where("duration is not null and days_left is not null").limit(40)
    model = forest_model.PriceForest.load(spark, path)
    whole = {r.row_id: r.prediction for r in model.transform(rows).collect()}
    one = rows.where(F.col("row_id") == min(whole)).drop("price")
    assert {r.prediction for r in model.transform(one).collect()} == {whole[min(whole)]}
    new = rows.withColumns({c: F.lit("never seen") for c in FARES.categorical})
    assert model.transform(new).where("prediction is null").count() == 0


def csv(path, rows, columns=TEXT_COLUMNS):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(",".join(["", *columns[1:]]) + "\n" + "".join(",".join(map(quoted, r)) + "\n" for r in rows))


def test_landing_files_load_once(spark, tmp_path):
    # Made-up fares whose texts hold what CSV finds hard.
    odd = ['a "b" c', "x,y", " lead and trail\t", "two\nlines", "cr\r\nlf", "São", "São", "\\", '"', "NA", None]
    rows = [(str(i), *odd[:11]) for i in range(3)] + [("9", *odd[::-1])]
    folder, bronze = str(tmp_path / "root dir"), str(tmp_path / "bronze")
    csv(f"{folder}/landing/2026-03-02/a+b 1.csv", rows)
    csv(f"{folder}/landing/2026-03-02/empty.csv", [])

    def loaded():
        return sorted(map(tuple, load_new_files(spark, folder, bronze).collect()), key=str)

    want = [(*r, "landing/2026-03-02/a+b 1.csv") for r in rows]
    assert loaded() == sorted(want, key=str) == loaded()
    later = [("5", *[""] * 11), rows[0]]
    path = f"{folder}/landing/2026-03-03/late.csv"
    csv(path, later)
    # An old file that arrives late is loaded all the same.
    os.utime(path, (1_000_000_000, 1_000_000_000))
    want += [("5", *[None] * 11, "landing/2026-03-03/late.csv"), (*rows[0], "landing/2026-03-03/late.csv")]
    assert loaded() == sorted(want, key=str)


def test_a_broken_load_leaves_nothing_behind(spark, tmp_path):
    folder, bronze = str(tmp_path / "files"), str(tmp_path / "bronze")
    csv(f"{folder}/one.csv", [(str(i), *["x"] * 11) for i in range(5)])
    os.makedirs(bronze)
    # What a batch leaves that broke off before its end: a data file that no finished batch names.
    spark.range(3).selectExpr("'half' AS _c0").coalesce(1).write.parquet(str(tmp_path / "half"))
    [part] = [f for f in os.listdir(tmp_path / "half") if f.endswith(".parquet")]
    os.rename(tmp_path / "half" / part, os.path.join(bronze, part))
    for _ in range(2):
        assert [r._c0 for r in load_new_files(spark, folder, bronze).orderBy("_c0").collect()] == list("01234")


def test_drift_report_equals_numpy(spark, odd):
    found = {r.column_name: r for r in drift.landing_drift_report(spark, odd).collect()}
    export = spark.read.parquet(f"{odd}/fares.parquet").toPandas()
    batch = spark.read.parquet(f"{odd}/landed_fares.parquet").toPandas()
    assert set(found) == set(FARES.model_columns)
    for c in FARES.model_columns:
        a, b = export[c], batch[c]
        if c in (*FARES.numeric, "price"):
            text = b.where(b.str.fullmatch(r"[ \t]*[+-]?[0-9]+(\.[0-9]+)?[ \t]*", na=False))
            b = text.astype(float) if c == "duration" else np.trunc(text.astype(float))
        x, y = a.dropna(), b.dropna()
        both = sorted(set(x) | set(y))
        p, q = (s.value_counts(normalize=True).reindex(both, fill_value=0).to_numpy() for s in (x, y))
        want = np.abs(np.cumsum(p) - np.cumsum(q)).max() if c in (*FARES.numeric, "price") else np.abs(p - q).sum() / 2
        r = found[c]
        assert r.distance == pytest.approx(want) and r.new_values == len(set(y) - set(x)), c
        assert (r.export_nulls, r.landed_nulls) == pytest.approx((a.isna().mean(), b.isna().mean()))


def test_drift_of_empty_tables(spark, odd):
    rows = spark.read.parquet(f"{odd}/fares.parquet")
    for a, b in ((rows, rows.limit(0)), (rows.limit(0), rows.limit(0))):
        found = drift.drift_report(a, b).collect()
        assert len(found) == 11 and all(r.distance is None and r.landed_nulls is None and r.new_values == 0 for r in found)


def test_large_ids_stay_on_the_fast_path():
    rng = np.random.default_rng(1)
    z = np.column_stack([rng.integers(0, 26_000_000, 400), rng.integers(0, 7, 400), rng.random(400) * 20, rng.random(400) * 9e4])
    start = expanding.block_state(z[:50])
    fast = expanding._all_at_once(z[50:], start, True)
    assert fast is not None
    for i in (50, 200, 399):
        x = np.column_stack([np.ones(i + 1), z[:i + 1, :3] / z[:i + 1, :3].max(axis=0)])
        assert fast[i - 50] == pytest.approx(x[i] @ np.linalg.lstsq(x, z[:i + 1, 3], rcond=None)[0], rel=1e-8)


def test_more_training_rows_make_more_partitions(spark, tmp_path, monkeypatch):
    parts, plain = [], forest_model.with_features
    monkeypatch.setattr(forest_model, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(forest_model, "with_features",
                        lambda df, means: parts.append(df.rdd.getNumPartitions()) or plain(df, means))
    rows = spark.range(400).coalesce(1).select(
        *[F.concat(F.lit("c"), F.col("id") % 3).alias(c) for c in FARES.categorical],
        *[(F.col("id") % 7).cast("double").alias(c) for c in FARES.numeric], F.col("id").cast("int").alias(FARES.target))
    forest_model.fit_price_forest(rows, str(tmp_path), trees=1, depth=2)
    assert parts == [10]
