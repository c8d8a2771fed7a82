"""Reading input tables, and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared checkpoint folder, and read back.

    Later steps read the files, so a lost executor never repeats the work
    before this point and every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """Partitions of a shuffle, as the session sets them for the size of its data."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
