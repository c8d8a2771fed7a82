"""Lakehouse layers, casts, validation and upserts against SQL, plus layer behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareflow.plans import lakehouse as L
from fareflow.sources.layers import read_layer, write_layer
from fareflow.sources.tracking import RunTracker
from tests.conftest import assert_same, duck

CHECKED = ["bronze_fares", "silver_fares", "cast_landed_fares", "landed_fares_quarantine",
           "landed_validation_report", "gold_fares", "silver_upsert_landed"]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(L, name)(spark, sf001), duck(sf001), getattr(L, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["cast_landed_fares", "landed_validation_report", "gold_fares"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(L, name)(spark, odd), duck(odd), getattr(L, name.upper() + "_SQL"))


def test_strict_number_rules(spark):
    # Numeric text made up for the test, covering each rule.
    rows = [("13.5",), (" 7\t",), ("7,512",), ("NA",), ("",), (None,), ("-2.9",), ("+4",),
            (".5",), ("x12",), ("99999999999",), ("13210.30",)]
    df = spark.createDataFrame(rows, "v string")
    from fareflow.functions.numbers import to_float, to_int
    got = [(r[0], r[1]) for r in df.select(to_int("v"), to_float("v")).collect()]
    assert got == [(13, 13.5), (7, 7.0), (None, None), (None, None), (None, None), (None, None),
                   (-2, pytest.approx(-2.9)), (4, 4.0), (None, None), (None, None),
                   (None, pytest.approx(1e11)), (13210, pytest.approx(13210.3))]


def test_layer_overwrite_widens_schema(spark, tmp_path):
    path = str(tmp_path / "layer")
    write_layer(spark.createDataFrame([(1, 2)], "a int, b int"), path)
    write_layer(spark.createDataFrame([(3, 4)], "a int, c int"), path)
    rows = read_layer(spark, path).collect()
    assert [tuple(r) for r in rows] == [(3, None, 4)]
    assert read_layer(spark, path).columns == ["a", "b", "c"]


def test_quarantine_and_gold_partition_the_batch(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    L.run_lakehouse(spark, L.landed(spark, sf001), root)
    paths = L.LayerPaths(root)
    gold = read_layer(spark, paths.gold)
    quarantine = read_layer(spark, paths.quarantine)
    assert gold.count() + quarantine.count() == L.landed(spark, sf001).count()
    assert gold.join(quarantine, gold.row_id == quarantine._c0, "inner").count() == 0


def test_rerun_replaces_layers_and_adds_run(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    first = L.run_lakehouse(spark, L.landed(spark, sf0001), root).collect()[0]
    second = L.run_lakehouse(spark, L.landed(spark, sf0001), root).collect()[0]
    assert first == second
    runs = RunTracker(spark, f"{root}/runs").runs().collect()
    assert len(runs) == 2 and {r["experiment"] for r in runs} == {"Price_prediction"}
    assert set(runs[0]["metrics"]) == {"MSE", "MAE"}


def test_model_round_trip(spark, sf0001, tmp_path):
    from fareflow.operators.regression import LinearModel
    root = str(tmp_path / "lake")
    L.run_lakehouse(spark, L.landed(spark, sf0001), root)
    paths = L.LayerPaths(root)
    gold = read_layer(spark, paths.gold)
    model = LinearModel.load(spark, f"{paths.models}/Price_prediction")
    again = LinearModel.load(spark, f"{paths.models}/Price_prediction")
    a = model.transform(gold).select("prediction").collect()
    b = again.transform(gold).select("prediction").collect()
    assert a == b and len(model.coefficients) == 10


def test_upsert_is_idempotent(spark, sf0001, tmp_path):
    path = str(tmp_path / "table")
    first = L.silver_upsert_landed(spark, sf0001, path)
    n1 = first.count()
    again = L.silver_upsert_landed(spark, sf0001, path)
    assert again.count() == n1
    assert again.exceptAll(first).count() == 0
    assert again.select("row_id").distinct().count() == n1


def test_bronze_from_csv_keeps_text(spark, sf0001, tmp_path):
    from fareflow.sources.tables import write_csv
    csv = str(tmp_path / "landing")
    src = L.landed(spark, sf0001)
    write_csv(src, csv)
    out = L.run_lakehouse_csv(spark, csv, str(tmp_path / "lake")).collect()[0]
    assert out["bronze_rows"] == src.count()
    bronze = read_layer(spark, str(tmp_path / "lake" / "bronze"))
    # CSV cannot tell an empty field from a missing one: both read back as null.
    expected = src.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                            for c in src.columns])
    assert bronze.exceptAll(expected).count() == 0 and expected.exceptAll(bronze).count() == 0


def test_landed_price_changes_matches_sql(spark, sf001):
    assert_same(L.landed_price_changes(spark, sf001), duck(sf001), L.LANDED_PRICE_CHANGES_SQL)
