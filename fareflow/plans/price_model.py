"""Fare price models: feature preparation, fits, held-out and cross-validated error.

Feature preparation (all fitted on the rows the model may use):

* the 8 category columns as frequency codes (one aggregate, one join each);
* duration and days_left divided by their sample standard deviation;
* optionally the price-rank label: the frequency code of price as text.

The split is a hash of the row id, so it is the same on any cluster layout and
copies of a row fall on one side.  Fits are least squares with an intercept
from one moment aggregate (see ``operators.regression``).
"""

from __future__ import annotations

import os
import resource
import time
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.hashing import fold_of, is_train
from fareflow.functions.logfields import format_log_line
from fareflow.operators.encoding import FrequencyCodes, fit_frequency_codes, table_sizes
from fareflow.operators.regression import (
    LinearModel, error_metrics, fit_least_squares, fit_least_squares_by,
    grouped_prediction, merge_summary, moment_summaries, solve_comoments, summary_arrays)
from fareflow.operators.scaling import StdScaler, fit_std_scaler
from fareflow.plans.fares import fares, model_rows
from fareflow.session import checkpointed, work_dir
from fareflow.sources.tables import read_csv_inferred
from fareflow.spec import FARES, FareSpec

CODE_SUFFIX = "_indexed"


@dataclass
class FarePreparation:
    """Fitted feature preparation: category codes, scaler, optional label codes."""

    codes: FrequencyCodes
    scaler: StdScaler | None
    label_codes: FrequencyCodes | None
    spec: FareSpec = FARES

    @property
    def features(self) -> list[str]:
        cats = [c + CODE_SUFFIX for c in self.spec.categorical]
        nums = [c + "_scaled" for c in self.spec.numeric] if self.scaler else list(self.spec.numeric)
        return cats + nums

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.codes.transform(df, suffix=CODE_SUFFIX)
        if self.scaler:
            out = self.scaler.transform(out)
        if self.label_codes:
            t = self.spec.target
            out = (self.label_codes.transform(out.withColumn("__label_text", F.col(t).cast("string")),
                                              suffix="")
                   .withColumnRenamed("__label_text", "label"))
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the code tables and scale factors under ``path``, replacing what is there."""
        self.codes.table.write.mode("overwrite").parquet(f"{path}/codes")
        scaler = self.scaler or StdScaler((), 0, {})
        scaler.stats(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/scales")

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: FareSpec = FARES) -> FarePreparation:
        """A stored preparation, ready to transform rows it has never seen."""
        table = spark.read.parquet(f"{path}/codes")
        sizes = table_sizes(table.where(F.col("value").isNotNull()))
        scales = {r["column_name"]: r for r in spark.read.parquet(f"{path}/scales").collect()}
        columns = tuple(c for c in spec.numeric if c in scales)
        scaler = StdScaler(columns, scales[columns[0]]["n"], {c: scales[c]["sd"] for c in columns}) if columns else None
        label = FrequencyCodes(table, sizes, ("__label_text",)) if "__label_text" in sizes else None
        return cls(FrequencyCodes(table, sizes, tuple(spec.categorical)), scaler, label, spec)


def fit_preparation(df: DataFrame, scale: bool = True, label: bool = False,
                    spec: FareSpec = FARES) -> FarePreparation:
    """Fit codes (and scaler, label codes) over ``df``.

    Category and label codes share one aggregate over the long form of the
    rows when both are wanted.
    """
    cols = list(spec.categorical)
    src = df
    if label:
        src = df.withColumn("__label_text", F.col(spec.target).cast("string"))
        cols = cols + ["__label_text"]
    fitted = fit_frequency_codes(src, cols)
    cat = FrequencyCodes(fitted.table, fitted.sizes, tuple(spec.categorical))
    lab = FrequencyCodes(fitted.table, fitted.sizes, ("__label_text",)) if label else None
    scaler = fit_std_scaler(df, spec.numeric) if scale else None
    return FarePreparation(codes=cat, scaler=scaler, label_codes=lab, spec=spec)


def price_model_metrics(rows: DataFrame, label: str = "label", spec: FareSpec = FARES,
                        cache: bool = False, partitions: int | None = None) -> DataFrame:
    """The benchmark job's core: prepare, split, fit ``label``, score held-out rows.

    Returns one row: n_train, n_test, mse, mae (of ``label`` against the
    prediction over test rows).  ``cache`` persists the prepared rows, which
    are read by the fit and the evaluation; it never changes the result.
    """
    rows = model_rows(rows)
    prep = fit_preparation(rows, scale=True, label=(label == "label"), spec=spec)
    data = prep.transform(rows).withColumn("__train", is_train(spec.key, spec.train_fraction, spec.seed))
    if partitions:
        data = data.repartition(partitions)
    if cache:
        data = data.persist()
    try:
        model = fit_least_squares(data.where(F.col("__train")), prep.features, label)
        scored = model.transform(data.where(~F.col("__train")))
        err = F.col(label).cast("double") - F.col("prediction")
        out = scored.agg(F.count(F.lit(1)).alias("n_test"),
                         F.avg(err * err).alias("mse"),
                         F.avg(F.abs(err)).alias("mae"))
        out = out.select(F.lit(model.n).cast("long").alias("n_train"), "n_test", "mse", "mae")
        if cache:
            # Materialise before the cached rows are released.
            out = checkpointed(out)
        return out
    finally:
        if cache:
            data.unpersist()


def batch_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark batch job over the fare table: price-rank label, held-out MSE/MAE."""
    return price_model_metrics(fares(spark, root), label="label")


def run_batch_job(spark: SparkSession, csv_path: str, log_path: str | None = None,
                  cache: bool = False) -> tuple[DataFrame, float]:
    """The benchmark job as deployed: read the headered CSV export, run, log.

    The export's blank first header becomes ``_c0`` and is the row id.  The
    job appends ``Time: <s> seconds, RAM: <MB> Mb.`` to ``log_path``: the
    wall time from the read to the metrics, and the peak resident memory of
    this Python process.  ``cache`` switches persisting on or off and never
    changes the metrics.
    """
    start = time.time()
    raw = read_csv_inferred(spark, csv_path)
    first = raw.columns[0]
    rows = raw.withColumnRenamed(first, FARES.key) if first != FARES.key else raw
    result = price_model_metrics(rows, label="label", cache=cache)
    result = checkpointed(result)
    elapsed = time.time() - start
    ram = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024.0
    if log_path:
        os.makedirs(os.path.dirname(log_path) or ".", exist_ok=True)
        with open(log_path, "a", encoding="utf-8") as fh:
            fh.write(format_log_line(elapsed, ram))
    return result, elapsed


def _prepared_model_rows(spark: SparkSession, root: str, scale: bool) -> tuple[DataFrame, FarePreparation]:
    rows = model_rows(fares(spark, root))
    prep = fit_preparation(rows, scale=scale, label=False)
    return prep.transform(rows), prep


def fit_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients on the 10 unscaled features over all model rows, with R^2."""
    data, prep = _prepared_model_rows(spark, root, scale=False)
    model = fit_least_squares(data, prep.features, FARES.target)
    names = list(FARES.categorical) + list(FARES.numeric)
    rows = [("intercept", model.intercept, model.r2)] + [
        (n, b, model.r2) for n, b in zip(names, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double, r2 double")


def holdout_predictions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on the hash split, store the model, reload it and predict held-out fares."""
    return scored_holdout(spark, root, model_path).select("row_id", "price", "prediction", "residual")


def scored_holdout(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Held-out rows with prediction and residual, keeping airline and class for segments."""
    data, prep = _prepared_model_rows(spark, root, scale=True)
    train = is_train(FARES.key, FARES.train_fraction, FARES.seed)
    model = fit_least_squares(data.where(train), prep.features, FARES.target)
    path = model_path or work_dir(spark, "holdout_model")
    model.save(spark, path)
    reloaded = LinearModel.load(spark, path)
    return (reloaded.transform(data.where(~train))
            .select("row_id", "price", "prediction",
                    (F.col("price") - F.col("prediction")).alias("residual"),
                    "airline", "class"))


def holdout_error_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of the price model per airline and class."""
    pred = scored_holdout(spark, root)
    return (pred.groupBy("airline", "class")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.col("residual") * F.col("residual")).alias("mse"),
                 F.avg(F.abs("residual")).alias("mae"),
                 F.avg("residual").alias("mean_residual")))


def store_price_model(rows: DataFrame, path: str) -> None:
    """Fit price on the prepared features of ``rows`` and store model and preparation together."""
    spark = rows.sparkSession
    rows = model_rows(rows)
    prep = fit_preparation(rows)
    prep.save(spark, f"{path}/preparation")
    fit_least_squares(prep.transform(rows), prep.features, FARES.target).save(spark, f"{path}/model")


def store_price_model_csv(spark: SparkSession, csv_path: str, path: str) -> None:
    """``store_price_model`` from a headered CSV export whose first column is the row id."""
    store_price_model(read_csv_inferred(spark, csv_path), path)


def stored_prediction(df: DataFrame, path: str) -> DataFrame:
    """``df`` with the ``prediction`` of the model stored at ``path``.

    Needs the category columns, duration and days_left.  Text that the model
    never saw counts like null, and no row's prediction depends on other rows.
    """
    spark = df.sparkSession
    prepared = FarePreparation.load(spark, f"{path}/preparation").transform(df)
    return LinearModel.load(spark, f"{path}/model").transform(prepared).select(*df.columns, "prediction")


def merge_comoments(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge several (n, mean, co-moment) summaries."""
    p = len(parts[0][1]) if parts else 0
    tot = (0, np.zeros(p), np.zeros((p, p)))
    for part in parts:
        tot = merge_summary(tot, part)
    return tot


def kfold_price_error(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated error, folds fixed by an id hash.

    One aggregate gives the moments of every fold; each fold's training
    moments are the merge of the other folds', so all models come from a
    single pass.  A second pass scores every row with its fold's model.
    """
    data, prep = _prepared_model_rows(spark, root, scale=False)
    feats = prep.features
    p = len(feats) + 1
    data = data.withColumn("fold", fold_of(FARES.key, folds, FARES.seed))
    per_fold = {r["fold"]: summary_arrays(r, p)
                for r in moment_summaries(data, [*feats, FARES.target], ["fold"]).collect()}
    models = []
    for k in range(folds):
        n, mean, com = merge_comoments([v for f, v in per_fold.items() if f != k])
        beta, icpt, _ = solve_comoments(n, mean, com)
        models.append((k, n, icpt, *[float(b) for b in beta]))
    coef_schema = "fold int, n_train bigint, intercept double, " + ", ".join(
        f"`coef_{f}` double" for f in feats)
    coefs = spark.createDataFrame(models, coef_schema)
    scored = (data.join(F.broadcast(coefs), "fold")
              .withColumn("prediction", grouped_prediction(feats)))
    per = (error_metrics(scored, FARES.target, group=["fold", "n_train"])
           .select("fold", "n_train", F.col("n").alias("n_test"), "mse", "mae"))
    pooled = error_metrics(scored, FARES.target).select(
        F.lit(-1).alias("fold"), F.lit(None).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"), "mse", "mae")
    return per.unionByName(pooled).withColumn("fold", F.col("fold").cast("int"))


def price_model_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Separate price models per travel class, trained on the hash split.

    Per-class moments come from one grouped aggregate over the training rows;
    each class's system is solved as the minimum-norm solution (the class
    code is constant within a class, so the systems are rank deficient).
    """
    rows = model_rows(fares(spark, root)).where(F.col("class").isNotNull())
    prep = fit_preparation(rows, scale=False, label=False)
    data = prep.transform(rows).withColumn(
        "__train", is_train(FARES.key, FARES.train_fraction, FARES.seed))
    feats = prep.features
    models = fit_least_squares_by(data.where(F.col("__train")), ["class"], feats, FARES.target)
    counts = data.groupBy("class").agg(
        F.sum(F.col("__train").cast("long")).alias("n_train"),
        F.sum((~F.col("__train")).cast("long")).alias("n_test"))
    test = data.where(~F.col("__train")).join(models.drop("n", "r2"), "class", "inner")
    metrics = error_metrics(test.withColumn("prediction", grouped_prediction(feats)),
                            FARES.target, group=["class"]).drop("n")
    return (counts.join(metrics, "class", "left")
            .select("class", "n_train", "n_test",
                    F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), F.col("mse")).alias("mse"),
                    F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), F.col("mae")).alias("mae")))
