"""Named Parquet tables under one folder, and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.session import default_parallelism

# Inputs at least this large are spread when their scan is narrower than
# the session's parallelism.
SPREAD_MIN_BYTES = 1 << 20
# Larger tables have enough splits of their own, and a shuffle of them would cost more than it gains.
SPREAD_MAX_BYTES = 1 << 30


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def read_table(spark: SparkSession, root: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    A large table stored as one file with few row groups scans in one or two
    tasks, and all per-row work after it (JSON parsing, joins, numpy
    summaries) would stay that narrow.  With ``spread`` such a scan is
    rebalanced round-robin to the session's parallelism.  A table already
    split into at least that many partitions, the normal case on a cluster,
    is returned as is, with no extra shuffle.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    if spread:
        target = default_parallelism(spark)
        if df.rdd.getNumPartitions() < target and SPREAD_MIN_BYTES <= input_bytes(spark, path) <= SPREAD_MAX_BYTES:
            df = df.repartition(target)
    return df


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with inferred column types.

    A blank first header cell becomes ``_c0`` and an empty field is null.
    Inference costs one extra pass over the file; production jobs with a
    known layout should pass a schema instead.
    """
    return spark.read.csv(path, header=True, inferSchema=True,
                          ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with every column kept as text, white space intact."""
    return spark.read.csv(path, header=True, inferSchema=False,
                          ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headered CSV that reads back to the same values.

    White space is kept, and empty strings stay distinguishable from nulls.
    """
    (df.write.mode(mode)
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
