"""Price ranges: how many prices they hold, how wide they are, and the stored model."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareflow.plans.price_model import holdout_predictions
from fareflow.plans.price_ranges import PriceRanges, fare_price_ranges
from fareflow.spec import FARES


def test_ranges_hold_nine_prices_in_ten(spark, sf001, tmp_path):
    path = str(tmp_path / "ranges")
    found = fare_price_ranges(spark, sf001, path).cache()
    linear = holdout_predictions(spark, sf001)
    assert found.count() == linear.count()
    assert found.where("low is null or high is null or low > high").count() == 0

    test_rows = spark.read.parquet(f"{sf001}/fares.parquet").select("row_id", "class").distinct()
    held = F.avg((F.col("price").between(F.col("low"), F.col("high"))).cast("int"))
    assert 0.85 <= found.agg(held).first()[0] <= 0.95
    by_class = found.join(test_rows, "row_id").groupBy("class").agg(held.alias("held"), F.count("*").alias("n")).collect()
    large = [r for r in by_class if r["class"] and r.n >= 1000]
    assert large and all(0.85 <= r.held <= 0.95 for r in large)

    low, high = linear.select((F.col("price") - F.col("prediction")).alias("off")).agg(
        F.percentile("off", F.array(F.lit(0.05), F.lit(0.95)))).first()[0]
    assert found.agg(F.avg(F.col("high") - F.col("low"))).first()[0] <= 0.6 * (high - low)

    # The stored model answers from the features alone, and gives the same ranges.
    model = PriceRanges.load(spark, path)
    rows = spark.read.parquet(f"{sf001}/fares.parquet").drop("price").join(found.select("row_id").limit(50).distinct(), "row_id")
    expected = {(r.row_id, r.low, r.high) for r in found.collect()}
    assert {(r.row_id, r.low, r.high) for r in model.transform(rows.where("duration is not null")).collect()} <= expected
    unseen = rows.withColumns({c: F.lit("never seen") for c in FARES.categorical}).where("duration is not null")
    assert model.transform(unseen).where("low is null or high is null").count() == 0
