"""Scaling by the sample standard deviation, without centring.

This is MLlib ``StandardScaler(withMean=False, withStd=True)``: each value is
divided by the column's sample standard deviation, and a constant column (or
one with fewer than two values) scales to 0.  The fit is one aggregate for all
columns; the transform is a projection with literal factors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class StdScaler:
    columns: tuple[str, ...]
    n: int
    sd: dict[str, float | None]

    @property
    def factors(self) -> dict[str, float]:
        return {c: (1.0 / s if s not in (None, 0.0) else 0.0) for c, s in self.sd.items()}

    def transform(self, df: DataFrame, suffix: str = "_scaled") -> DataFrame:
        f = self.factors
        return df.withColumns({c + suffix: F.col(c).cast("double") * F.lit(f[c])
                               for c in self.columns})

    def stats(self, spark: SparkSession) -> DataFrame:
        """The fitted state: column_name, n, sd, factor."""
        rows = [(c, self.n, self.sd[c], self.factors[c]) for c in self.columns]
        return spark.createDataFrame(rows, "column_name string, n bigint, sd double, factor double")


def fit_std_scaler(df: DataFrame, cols: Sequence[str]) -> StdScaler:
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
    sd = {}
    for c in cols:
        v = row[c]
        sd[c] = None if v is None or v != v else float(v)
    return StdScaler(columns=tuple(cols), n=int(row["__n"]), sd=sd)


def scaling_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The scaler's fitted state as a distributed aggregate, one row per column."""
    parts = [df.agg(F.lit(c).alias("column_name"),
                    F.count(F.lit(1)).alias("n"),
                    F.stddev_samp(F.col(c).cast("double")).alias("sd")) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("factor", F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(0.0))
                          .otherwise(F.lit(1.0) / F.col("sd")))
