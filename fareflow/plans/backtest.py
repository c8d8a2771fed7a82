"""Backtest over landing days: train on all earlier days, predict the next.

Refitting from scratch for every day would read the early rows again and
again.  Instead one aggregate counts how often two category values meet in a
row, by day.  Those counts add up over days, and with any day's codes they
give the sums that least squares needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.numbers import to_float, to_int
from fareflow.operators.encoding import lookup_codes
from fareflow.operators.ordering import rank_by_count
from fareflow.operators.regression import error_metrics, grouped_prediction, solve_comoments
from fareflow.plans.lakehouse import landed, silver_filter
from fareflow.session import checkpointed, work_dir
from fareflow.sources.tracking import RunTracker
from fareflow.spec import FARES

NUMBERS = (*FARES.numeric, FARES.target)
FEATURES = (*FARES.categorical, *FARES.numeric)
DAY_FOLDER = r"/(\d{4}-\d{2}-\d{2})/"
# Keys of values carry a letter, so that a missing value has a key of its own.
MISSING = "n"


def dated_rows(text: DataFrame) -> DataFrame:
    """Complete landed rows with ``day``, value keys of the categories, and numbers."""
    keys = {c: F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit(MISSING)) for c in FARES.categorical}
    rows = silver_filter(text).select(
        F.regexp_extract("source_file", DAY_FOLDER, 1).try_cast("date").alias("day"),
        *[k.alias(c) for c, k in keys.items()], to_float("duration").cast("double").alias("duration"),
        *[to_int(c).cast("double").alias(c) for c in ("days_left", FARES.target)])
    return rows.dropna(subset=["day", *NUMBERS])


def meeting_counts(rows: DataFrame) -> DataFrame:
    """By day: rows in which value ``v`` of column ``a`` meets ``w`` of column ``b``, and their sums of numbers.

    A column also meets itself, which gives the plain counts of its values.
    """
    cat = FARES.categorical
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.col(a).alias("v"), F.lit(b).alias("b"), F.col(b).alias("w"))
                      for i, a in enumerate(cat) for b in cat[i:]])
    return (rows.select("day", *NUMBERS, F.inline(pairs)).groupBy("day", "a", "v", "b", "w")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in NUMBERS]))


def day_codes(seen: DataFrame) -> DataFrame:
    """Frequency codes (``day``, ``a``, ``v``, ``code``) from each day's counts of earlier rows.

    Missing values get the number of distinct ones.
    """
    own = seen.where(F.col("a") == F.col("b")).select("day", "a", "v", "n", F.concat("day", "a").alias("group"))
    ranked = rank_by_count(own.where(F.col("v") != MISSING), "group", "v", "n")
    none = own.groupBy("day", "a").agg(F.lit(MISSING).alias("v"), F.count_if(F.col("v") != MISSING).alias("code"))
    return ranked.select("day", "a", "v", "code").unionByName(none)


def fits(seen: DataFrame, codes: DataFrame, totals: dict) -> list[tuple]:
    """Each day's model: day, n, intercept and coefficients; only sums by day and pair of columns are collected."""
    left = codes.select("day", "a", "v", F.col("code").cast("double").alias("x"))
    right = codes.select("day", F.col("a").alias("b"), F.col("v").alias("w"), F.col("code").cast("double").alias("y"))
    sums = (seen.join(left, ["day", "a", "v"]).join(right, ["day", "b", "w"]).groupBy("day", "a", "b")
            .agg(F.sum(F.col("n") * F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("n") * F.col("x")).alias("x"),
                 *[F.sum(F.col(c) * F.col("x")).alias(c) for c in NUMBERS]).collect())
    place = {c: i for i, c in enumerate((*FEATURES, FARES.target))}
    models = []
    for day, (n, total, square) in totals.items():
        total, square = total.copy(), square.copy()
        for r in (r for r in sums if r["day"] == day):
            i, j = place[r["a"]], place[r["b"]]
            square[i, j] = square[j, i] = r["xy"]
            if i == j:
                total[i] = r["x"]
                for c in NUMBERS:
                    square[i, place[c]] = square[place[c], i] = r[c]
        mean = total / n
        beta, intercept, _ = solve_comoments(n, mean, square - n * np.outer(mean, mean))
        models.append((day, n, float(intercept), *map(float, beta)))
    return models


def earlier_totals(rows: DataFrame) -> dict:
    """For every day but the first: count, sums and products of the numbers over all earlier days."""
    products = [F.sum(F.col(a) * F.col(b)) for a in NUMBERS for b in NUMBERS]
    by_day = rows.groupBy("day").agg(F.count(F.lit(1)), *[F.sum(c) for c in NUMBERS], *products).orderBy("day").collect()
    k, width = len(NUMBERS), len(FEATURES) + 1
    found, n, total, square = {}, 0, np.zeros(width), np.zeros((width, width))
    for day, count, *sums in by_day:
        if n:
            found[day] = (n, total.copy(), square.copy())
        n += count
        total[-k:] += sums[:k]
        square[-k:, -k:] += np.reshape(sums[k:], (k, k))
    return found


def backtest(text: DataFrame, path: str) -> DataFrame:
    """``day``, ``n_train``, ``n_test``, ``mse`` and ``mae`` for each landing day but the first.

    Models and codes are stored under ``path``, and a tracked run holds each
    day's errors.  Rows that land later never change an earlier day's row.
    """
    spark = text.sparkSession
    rows = dated_rows(text)
    totals = earlier_totals(rows)
    if not totals:
        return spark.createDataFrame([], "day date, n_train bigint, n_test bigint, mse double, mae double")
    days = F.array(*map(F.lit, totals))
    counts = checkpointed(meeting_counts(rows))
    later = F.explode(F.filter(days, lambda d: d > F.col("past")))
    seen = checkpointed(counts.withColumnRenamed("day", "past").withColumn("day", later).groupBy("day", "a", "v", "b", "w")
                        .agg(*[F.sum(c).alias(c) for c in ("n", *NUMBERS)]))
    day_codes(seen).write.parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    names = [f"coef_{c}_code" for c in FARES.categorical] + [f"coef_{c}" for c in FARES.numeric]
    spark.createDataFrame(fits(seen, codes, totals), "day date, n_train bigint, intercept double, "
                          + ", ".join(f"{c} double" for c in names)).coalesce(1).write.parquet(f"{path}/models")
    models = spark.read.parquet(f"{path}/models")

    # Codes of all days in one table, found by day and value.
    table = codes.select(F.col("a").alias("column_name"), F.concat_ws("|", "day", "v").alias("value"), "code")
    sizes = {r["a"]: r["n"] for r in codes.groupBy("a").agg(F.count(F.lit(1)).alias("n")).collect()}
    unseen = (codes.where(F.col("v") == MISSING).groupBy("day")
              .pivot("a", list(FARES.categorical)).agg(F.first("code")).withColumnsRenamed({c: f"{c}_new" for c in FARES.categorical}))
    keyed = rows.withColumns({c: F.concat_ws("|", "day", c) for c in FARES.categorical})
    # One row for each day.
    scored = (lookup_codes(keyed, table, FARES.categorical, "_code", sizes)
              .join(F.broadcast(models.join(unseen, "day")), "day"))
    scored = scored.withColumns({f"{c}_code": F.coalesce(f"{c}_code", f"{c}_new") for c in FARES.categorical})
    features = [f"{c}_code" for c in FARES.categorical] + list(FARES.numeric)
    result = checkpointed(error_metrics(scored.withColumn("prediction", grouped_prediction(features)), FARES.target,
                                        group=["day", "n_train"])
                          .select("day", "n_train", F.col("n").alias("n_test"), "mse", "mae"))
    RunTracker(spark, f"{path}/tracking").log_run(
        "landing_day_backtest", {f"{m}_{r['day']}": r[m] for r in result.collect() for m in ("mse", "mae")}, f"{path}/models")
    return result


def landing_day_backtest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The price model retrained after each landing day and tested on the next."""
    return backtest(landed(spark, root), path or work_dir(spark, "backtest"))
