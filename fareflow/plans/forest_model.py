"""A price model that follows interactions and curves: regression trees on fare features.

Each category is replaced by its mean log price in the training rows, drawn
towards the overall mean where a category is rare.  Trees can then part cheap
categories from dear ones in one cut, however many there are.  The forest is
fitted on log prices, as fares differ by factors rather than by amounts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.hashing import is_train
from fareflow.operators.encoding import long_values, lookup_codes, table_sizes
from fareflow.plans.fares import fares, model_rows
from fareflow.session import default_parallelism, work_dir
from fareflow.spec import FARES

TREES = 20
DEPTH = 10
# Most training rows in a partition, about 250 bytes each while trees grow.
ROWS_PER_TASK = 500_000
# A category's own mean counts in full only with many more rows than this.
RARE = 20
# Stands for a missing category, which may well say something about the price.
MISSING = "\u0000missing"
OVERALL = "\u0000overall"
MEAN = "_mean_price"


def _log_price() -> F.Column:
    return F.log1p(F.greatest(F.col(FARES.target), F.lit(0)).cast("double"))


@dataclass
class PriceForest:
    """Mean log prices by category (``column_name``, ``value``, ``code``), and the trees."""

    means: DataFrame
    trees: RandomForestRegressionModel

    def save(self, path: str) -> None:
        self.means.write.mode("overwrite").parquet(f"{path}/means")
        self.trees.write().overwrite().save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceForest:
        return cls(spark.read.parquet(f"{path}/means"), RandomForestRegressionModel.load(f"{path}/trees"))

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction``; a category that training never saw counts as an average one."""
        scored = self.trees.transform(with_features(df, self.means))
        return scored.select(*df.columns, F.expm1("prediction").alias("prediction"))


def category_means(rows: DataFrame) -> DataFrame:
    """Mean log price of every category value, in one aggregate, and of all rows."""
    logs = _filled(rows).withColumn("__y", _log_price())
    overall = logs.agg(F.avg("__y")).first()[0]
    code = (F.sum("__y") + RARE * overall) / (F.count(F.lit(1)) + RARE)
    means = long_values(logs, FARES.categorical, ["__y"]).groupBy("column_name", "value").agg(code.alias("code"))
    return means.unionByName(rows.sparkSession.createDataFrame(
        [(OVERALL, OVERALL, overall)], "column_name string, value string, code double"))


def _filled(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.coalesce(c, F.lit(MISSING)) for c in FARES.categorical})


def with_features(df: DataFrame, means: DataFrame) -> DataFrame:
    """``df`` with the vector ``features`` of category means, duration and days left."""
    overall = means.where(F.col("column_name") == OVERALL).first()["code"]
    keys = {c: f"__{c}" for c in FARES.categorical}
    coded = df.withColumns({k: F.coalesce(c, F.lit(MISSING)) for c, k in keys.items()})
    table = means.withColumn("column_name", F.concat(F.lit("__"), "column_name"))
    coded = lookup_codes(coded, table, list(keys.values()), MEAN, table_sizes(table))
    names = [k + MEAN for k in keys.values()]
    coded = coded.withColumns({c: F.coalesce(c, F.lit(overall)) for c in names})
    return VectorAssembler(inputCols=[*names, *FARES.numeric], outputCol="features").transform(coded)


def fit_price_forest(rows: DataFrame, path: str, trees: int = TREES, depth: int = DEPTH) -> PriceForest:
    """Fit on ``rows``, store the model under ``path`` and return the stored one.

    Spark grows all trees together, one level in each pass, from histograms
    that partitions send instead of rows.  Each pass reads whole partitions
    again, so more rows make more of them, not larger ones.
    """
    spark = rows.sparkSession
    parts = math.ceil(rows.count() / ROWS_PER_TASK)
    if parts > default_parallelism(spark):
        rows = rows.repartition(parts)
    means = category_means(rows)
    means.write.mode("overwrite").parquet(f"{path}/means")
    means = spark.read.parquet(f"{path}/means")
    data = with_features(rows, means).select("features", _log_price().alias("label")).persist()
    try:
        learner = RandomForestRegressor(numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7,
                                        featureSubsetStrategy="0.6", seed=FARES.seed)
        learner.fit(data).write().overwrite().save(f"{path}/trees")
    finally:
        data.unpersist()
    return PriceForest.load(spark, path)


def accurate_price_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Prices of held-out fares from a forest that was trained on the others, stored and loaded again."""
    rows = model_rows(fares(spark, root))
    train = is_train(FARES.key, FARES.train_fraction, FARES.seed)
    model = fit_price_forest(rows.where(train), model_path or work_dir(spark, "price_forest"))
    return model.transform(rows.where(~train)).select(FARES.key, FARES.target, "prediction")
