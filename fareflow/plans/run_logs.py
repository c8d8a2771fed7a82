"""Benchmark run logs: parsing, means, pivot, density curves, flag effect.

A benchmark run appends ``Time: <s> seconds, RAM: <MB> Mb.`` to the log file
of its experiment (for example ``nodes_3_opt_True.txt``).  Only ``.txt``
files count; the experiment is the file name without folders and extension.
A line counts when it has both readings written as digits.digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.logfields import ram_reading, time_reading, txt_stem
from fareflow.sources.tables import read_table

METRICS = ("time", "ram")
KDE_POINTS = 200
# Experiment names of the caching comparison: nodes_<N>_opt_<flag>.
FLAG_EXPERIMENT = r"^nodes_([0-9]+)_opt_(True|False)$"


def run_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log_lines")


def parse_lines(lines: DataFrame, path: str = "file_path", text: str = "line") -> DataFrame:
    """line_id, experiment, time, ram for every usable line of a .txt log."""
    return (lines.select("line_id", txt_stem(path).alias("experiment"),
                         time_reading(text).alias("time"), ram_reading(text).alias("ram"))
            .where(F.col("experiment").isNotNull() & F.col("time").isNotNull()
                   & F.col("ram").isNotNull()))


def read_log_folder(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Lines of the log files in a folder, as (line_id, file_path, line)."""
    df = spark.read.option("pathGlobFilter", glob).text(folder)
    return df.select(F.monotonically_increasing_id().alias("line_id"),
                     F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def run_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark log lines parsed into experiment, time and memory."""
    return parse_lines(run_log_lines(spark, root))


def means(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("time").alias("mean_time"),
        F.avg("ram").alias("mean_ram"), F.stddev_samp("time").alias("sd_time"),
        F.stddev_samp("ram").alias("sd_ram"))


def run_log_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean run time and memory per experiment, with sample standard deviations."""
    return means(run_log_parse(spark, root))


def long_metrics(parsed: DataFrame) -> DataFrame:
    return parsed.unpivot(["line_id", "experiment"], list(METRICS), "metric", "value")


def means_pivot(parsed: DataFrame) -> DataFrame:
    """Means with metrics Time and RAM as rows and one column per experiment."""
    label = F.when(F.col("metric") == "time", F.lit("Time")).otherwise(F.lit("RAM"))
    return (long_metrics(parsed).withColumn("metric", label)
            .groupBy("metric").pivot("experiment").avg("value"))


def run_log_means_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Means table: metrics as rows, experiments as columns."""
    return means_pivot(run_log_parse(spark, root))


def kernel_sums(batches: Iterator[pd.DataFrame], points: int) -> Iterator[pd.DataFrame]:
    """Kernel sums of some values at the grid points of their curve, ``points`` numbers for each curve."""
    sums: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for curve, own in batch.groupby(["experiment", "metric", "n", "h", "start", "step"]):
            x = curve[4] + np.arange(points) * curve[5]
            total = sums.setdefault(curve, np.zeros(points))
            for some in np.array_split(own["value"].to_numpy(float), len(own) // 5000 + 1):
                total += np.exp(-0.5 * ((x[:, None] - some) / curve[3]) ** 2).sum(axis=1)
    for (experiment, metric, n, h, start, step), total in sums.items():
        point = np.arange(points)
        yield pd.DataFrame({"experiment": experiment, "metric": metric, "point": point, "x": start + point * step,
                            "density": total / (n * h * math.sqrt(2 * math.pi))})


def density_curves(parsed: DataFrame, points: int = KDE_POINTS) -> DataFrame:
    """Gaussian kernel density of time and memory per experiment.

    Bandwidth h = sd * n^(-1/5) (Scott's rule); ``points`` equally spaced x
    from min - 3h to max + 3h.  A task adds the kernels of its values in one
    array for each curve, so a large experiment is spread over many tasks and
    only ``points`` rows of each leave a task.
    """
    vals = long_metrics(parsed)
    stats = (vals.groupBy("experiment", "metric")
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
                  F.min("value").alias("lo"), F.max("value").alias("hi"))
             .where((F.col("n") >= 2) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .select("experiment", "metric", "n", "h", (F.col("lo") - 3 * F.col("h")).alias("start"),
                     ((F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1)).alias("step")))
    return (vals.join(stats, ["experiment", "metric"])
            .mapInPandas(lambda batches: kernel_sums(batches, points),
                         "experiment string, metric string, point int, x double, density double")
            .groupBy("experiment", "metric", "point").agg(F.first("x").alias("x"), F.sum("density").alias("density")))


def run_density_curves(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density curves of run time and memory per experiment."""
    return density_curves(run_log_parse(spark, root))


def flag_effect(parsed: DataFrame) -> DataFrame:
    """Mean time and memory with the caching flag on and off, per node count."""
    m = (parsed.withColumn("nodes", F.regexp_extract("experiment", FLAG_EXPERIMENT, 1))
         .withColumn("flag", F.regexp_extract("experiment", FLAG_EXPERIMENT, 2))
         .where(F.col("flag") != "")
         .groupBy(F.col("nodes").cast("int").alias("nodes"))
         .agg(*[F.avg(F.when(F.col("flag") == f, F.col(c))).alias(f"mean_{c}_{f.lower()}")
                for c in METRICS for f in ("True", "False")],
              F.countDistinct("flag").alias("__flags")))
    return (m.where(F.col("__flags") == 2)
            .select("nodes", "mean_time_true", "mean_time_false",
                    (F.col("mean_time_true") - F.col("mean_time_false")).alias("time_diff"),
                    "mean_ram_true", "mean_ram_false",
                    (F.col("mean_ram_true") - F.col("mean_ram_false")).alias("ram_diff")))


def run_log_flag_effect(spark: SparkSession, root: str) -> DataFrame:
    """Effect of the caching flag on mean time and memory for each node count."""
    return flag_effect(run_log_parse(spark, root))


def report(parsed: DataFrame) -> DataFrame:
    """The benchmark report as one long table.

    section 'means' holds the means table (one row per experiment and metric);
    section 'density' holds the two density figures, one row per curve
    point.  stat names the value: mean, sd, runs, or the curve's x with the
    density in value2.
    """
    m = means(parsed)
    rows = []
    for metric in METRICS:
        rows.append(m.select(F.lit("means").alias("section"), "experiment", F.lit(metric).alias("metric"),
                             F.lit("mean").alias("stat"), F.col(f"mean_{metric}").alias("value"),
                             F.col("runs").cast("double").alias("value2")))
        rows.append(m.select(F.lit("means").alias("section"), "experiment", F.lit(metric).alias("metric"),
                             F.lit("sd").alias("stat"), F.col(f"sd_{metric}").alias("value"),
                             F.col("runs").cast("double").alias("value2")))
    curves = density_curves(parsed).select(
        F.lit("density").alias("section"), "experiment", "metric",
        F.concat(F.lit("x"), F.col("point").cast("string")).alias("stat"),
        F.col("x").alias("value"), F.col("density").alias("value2"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.unionByName(curves)


def run_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark report: means table and density figures of every run log."""
    return report(run_log_parse(spark, root))


_TXT = r"regexp_matches(file_path, '\.txt$')"
_EXP = r"regexp_extract(file_path, '([^/]*)\.txt$', 1)"
_PARSED_SQL = rf"""
SELECT line_id, {_EXP} AS experiment,
       CAST(NULLIF(regexp_extract(line, 'Time: (\d+\.\d+)', 1), '') AS DOUBLE) AS time,
       CAST(NULLIF(regexp_extract(line, 'RAM: (\d+\.\d+)', 1), '') AS DOUBLE) AS ram
FROM run_log_lines WHERE {_TXT}
"""

RUN_LOG_PARSE_SQL = f"SELECT * FROM ({_PARSED_SQL}) WHERE time IS NOT NULL AND ram IS NOT NULL"

RUN_LOG_MEANS_SQL = f"""
SELECT experiment, count(*) AS runs, avg(time) AS mean_time, avg(ram) AS mean_ram,
       stddev_samp(time) AS sd_time, stddev_samp(ram) AS sd_ram
FROM ({RUN_LOG_PARSE_SQL}) GROUP BY experiment
"""

RUN_LOG_FLAG_EFFECT_SQL = rf"""
WITH p AS (SELECT *, CAST(regexp_extract(experiment, '^nodes_([0-9]+)_opt_(True|False)$', 1) AS INTEGER) AS nodes,
                  regexp_extract(experiment, '^nodes_([0-9]+)_opt_(True|False)$', 2) AS flag
           FROM ({RUN_LOG_PARSE_SQL}))
SELECT nodes, avg(time) FILTER (WHERE flag = 'True') AS mean_time_true,
       avg(time) FILTER (WHERE flag = 'False') AS mean_time_false,
       avg(time) FILTER (WHERE flag = 'True') - avg(time) FILTER (WHERE flag = 'False') AS time_diff,
       avg(ram) FILTER (WHERE flag = 'True') AS mean_ram_true,
       avg(ram) FILTER (WHERE flag = 'False') AS mean_ram_false,
       avg(ram) FILTER (WHERE flag = 'True') - avg(ram) FILTER (WHERE flag = 'False') AS ram_diff
FROM p WHERE flag <> '' GROUP BY nodes HAVING count(DISTINCT flag) = 2
"""

RUN_DENSITY_CURVES_SQL = f"""
WITH v AS (SELECT experiment, 'time' AS metric, time AS value FROM ({RUN_LOG_PARSE_SQL})
           UNION ALL SELECT experiment, 'ram', ram FROM ({RUN_LOG_PARSE_SQL})),
s AS (SELECT experiment, metric, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
      FROM v GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
p AS (SELECT experiment, metric, n, h, CAST(i AS INTEGER) AS point,
             lo - 3 * h + i * (hi - lo + 6 * h) / {KDE_POINTS - 1} AS x
      FROM g, range({KDE_POINTS}) t(i))
SELECT p.experiment, p.metric, p.point, p.x,
       sum(exp(-0.5 * pow((p.x - v.value) / p.h, 2)) / (p.h * sqrt(2 * pi()))) / any_value(p.n) AS density
FROM p JOIN v USING (experiment, metric) GROUP BY 1, 2, 3, 4
"""
