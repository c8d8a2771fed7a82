"""Which fare columns a price model needs, and which landed fares it has already seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.hashing import is_train
from fareflow.functions.numbers import to_bigint_id, to_double, to_int
from fareflow.operators.regression import moment_summaries, solve_comoments, summary_arrays
from fareflow.plans.fares import fares, model_rows
from fareflow.plans.lakehouse import landed
from fareflow.plans.price_model import fit_preparation, merge_comoments
from fareflow.session import work_dir
from fareflow.sources.tracking import RunTracker
from fareflow.spec import FARES

ALL = "none"


def price_drivers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Held-out error of the linear price model without each of its columns, and of the whole model.

    All fits come from the same moments of the training rows, so leaving a
    column out costs no further pass; one more pass scores all models.  A
    tracked run under ``path`` holds every fit's errors.
    """
    rows = model_rows(fares(spark, root))
    prep = fit_preparation(rows)
    data = prep.transform(rows)
    train = is_train(FARES.key, FARES.train_fraction, FARES.seed)
    names, width = (*FARES.categorical, *FARES.numeric), len(prep.features) + 1
    n, mean, moments = merge_comoments([summary_arrays(r, width) for r in moment_summaries(
        data.where(train), [*prep.features, FARES.target]).collect()])
    errors = []
    for i, left_out in enumerate((*names, ALL)):
        keep = [k for k in range(width) if k != i or left_out == ALL]
        beta, intercept, _ = solve_comoments(n, mean[keep], moments[keep][:, keep])
        prediction = F.lit(float(intercept))
        for k, b in zip(keep, beta):
            prediction = prediction + F.col(prep.features[k]).cast("double") * float(b)
        miss = F.col(FARES.target) - prediction
        errors += [F.avg(miss * miss), F.avg(F.abs(miss))]
    found = data.where(~train).agg(*errors).first()
    whole = found[2 * len(names)]
    fits = [(c, found[2 * i], found[2 * i + 1], found[2 * i] / whole if whole else None)
            for i, c in enumerate((*names, ALL))]
    RunTracker(spark, path or work_dir(spark, "price_drivers")).log_run(
        "price_drivers", {f"{m}_{f[0]}": f[k] for f in fits for k, m in ((1, "mse"), (2, "mae")) if f[k] is not None})
    return spark.createDataFrame(fits, "left_out string, mse double, mae double, mse_ratio double")


def known_content(batch: DataFrame, export: DataFrame) -> DataFrame:
    """Rows of ``batch`` with an id that ``export`` lacks, but with the content of one of its fares.

    Both have typed fare columns; ``batch`` also has ``landed_id``.  Contents
    are counted first, so that copies and popular fares join once.
    """
    content = list(FARES.model_columns)
    known = export.groupBy(*content).agg(F.min(FARES.key).alias("known_row_id"), F.count_distinct(FARES.key).alias("known_ids"))
    new = (batch.select("landed_id", FARES.key, *content).distinct()
           .join(export.select(FARES.key).distinct(), FARES.key, "left_anti").drop(FARES.key).alias("new"))
    same = F.lit(True)
    for c in content:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}"))
    return (new.join(known.alias("known"), same).groupBy("landed_id")
            .agg(F.min("known_row_id").alias("known_row_id"), F.sum("known_ids").alias("known_ids")))


def relisted_fares(spark: SparkSession, root: str) -> DataFrame:
    """Landed fares that are a known fare under a new id, so that no model is tested on what it was trained on."""
    batch = landed(spark, root).select(
        F.col("_c0").alias("landed_id"), to_bigint_id("_c0").alias(FARES.key), *FARES.categorical,
        to_double("duration").alias("duration"), *[to_int(c).alias(c) for c in ("days_left", FARES.target)])
    return known_content(batch, fares(spark, root))
