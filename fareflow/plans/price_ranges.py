"""Price ranges: how sure a predicted fare is.

A price forest learns from four fifths of the training rows.  The others show
how far its predictions are off, as a ratio, in each travel class.  The range
between the 5th and the 95th percentile of that ratio then holds nine of ten
prices, whatever the errors' shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.hashing import is_train
from fareflow.plans.fares import fares, model_rows
from fareflow.plans.forest_model import PriceForest, fit_price_forest
from fareflow.session import work_dir
from fareflow.spec import FARES

GROUP = "class"
SHARE = 0.9
LEARN = 0.8
# Classes with fewer held-back rows take the ratios of all rows.
ENOUGH_ROWS = 300
SPREADS = "group string, low_ratio double, high_ratio double"


@dataclass
class PriceRanges:
    """A price forest, and by class how far prices lie below and above its predictions (null: any class)."""

    forest: PriceForest
    spreads: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceRanges:
        return cls(PriceForest.load(spark, f"{path}/forest"), spark.read.schema(SPREADS).parquet(f"{path}/spreads"))

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``low`` and ``high``; a rare, missing or unknown class has the range of all classes."""
        usual = self.spreads.where("group is null").first()
        known = self.spreads.where("group is not null")
        joined = self.forest.transform(df).join(known, F.col(GROUP) == known["group"], "left")
        return joined.select(*df.columns, *[
            F.expm1(F.log1p("prediction") + F.coalesce(f"{side}_ratio", F.lit(usual[f"{side}_ratio"]))).alias(side)
            for side in ("low", "high")])


def fit_price_ranges(rows: DataFrame, path: str, share: float = SHARE) -> PriceRanges:
    """Learn ranges that hold ``share`` of the prices, store them under ``path`` and return the stored ones."""
    # Another seed than the train-test split's, so that the two are independent.
    learn = is_train(FARES.key, LEARN, FARES.seed + 1)
    forest = fit_price_forest(rows.where(learn), f"{path}/forest")
    price = F.greatest(F.col(FARES.target), F.lit(0))
    ratios = forest.transform(rows.where(~learn)).select(
        F.col(GROUP).alias("group"), (F.log1p(price) - F.log1p("prediction")).alias("ratio"))
    tail = (1 - share) / 2
    ends = [F.percentile_approx("ratio", q).alias(name) for name, q in (("low_ratio", tail), ("high_ratio", 1 - tail))]
    by_class = (ratios.where("group is not null").groupBy("group").agg(*ends, F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= ENOUGH_ROWS).drop("n"))
    spreads = by_class.unionByName(ratios.agg(*ends).select(F.lit(None).cast("string").alias("group"), "*"))
    spreads.write.mode("overwrite").parquet(f"{path}/spreads")
    return PriceRanges.load(rows.sparkSession, path)


def fare_price_ranges(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """A price range for each held-out fare, learned from the others, that holds its price nine times in ten."""
    rows = model_rows(fares(spark, root))
    train = is_train(FARES.key, FARES.train_fraction, FARES.seed)
    model = fit_price_ranges(rows.where(train), model_path or work_dir(spark, "price_ranges"))
    return model.transform(rows.where(~train)).select(FARES.key, FARES.target, "low", "high")
