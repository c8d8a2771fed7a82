"""Layered tables (bronze, silver, gold) stored as fully replaced tables.

A layer write replaces the stored contents and widens the schema: columns the
stored table had but the new batch lacks remain as all-null columns, and new
columns are added, so readers never lose a column they relied on.  Parquet is
the default format; ``fmt='delta'`` passes ``mergeSchema`` to a Delta Lake
writer when that connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet"):
    """Schema of the stored layer, or None when nothing is stored yet."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def widen_to(df: DataFrame, old_schema) -> DataFrame:
    """Add the stored table's missing columns as typed nulls; keep new ones."""
    if old_schema is None:
        return df
    have = set(df.columns)
    cols = [F.col(f"`{f.name}`") if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in old_schema.fields]
    old = {f.name for f in old_schema.fields}
    cols += [F.col(f"`{c}`") for c in df.columns if c not in old]
    return df.select(*cols)


def write_layer(df: DataFrame, path: str, fmt: str = "parquet", partitions: int | None = None,
                merge_schema: bool = True) -> None:
    """Fully replace the layer at ``path`` with ``df``.

    ``partitions`` rebalances the rows into that many files first (one
    shuffle); leave it unset to keep the upstream partitioning.
    """
    spark = df.sparkSession
    out = df
    if merge_schema and fmt == "parquet":
        out = widen_to(df, stored_schema(spark, path, fmt))
    if partitions:
        out = out.repartition(partitions)
    writer = out.write.format(fmt).mode("overwrite")
    if merge_schema and fmt != "parquet":
        writer = writer.option("mergeSchema", "true")
    writer.save(path)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
