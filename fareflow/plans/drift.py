"""Whether a landing batch still looks like the fares that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.numbers import to_double, to_int
from fareflow.operators.ordering import running_aggregates
from fareflow.plans.fares import fares
from fareflow.plans.lakehouse import landed
from fareflow.session import checkpointed
from fareflow.spec import FARES


def value_counts(export: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of either table by column and value: ``export`` and ``landed``; numbers stand in ``number``."""
    def long(df: DataFrame, export: int) -> DataFrame:
        none = F.lit(None)
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), none.cast("double").alias("number"))
                 for c in FARES.categorical]
        cells += [F.struct(F.lit(c).alias("column_name"), none.cast("string").alias("text"), F.col(c).cast("double").alias("number"))
                  for c in (*FARES.numeric, FARES.target)]
        return df.select(F.inline(F.array(*cells))).withColumn("export", F.lit(export))

    return (long(export, 1).unionByName(long(batch, 0)).groupBy("column_name", "text", "number")
            .agg(F.sum("export").alias("export"), F.sum(1 - F.col("export")).alias("landed")))


def drift_report(export: DataFrame, batch: DataFrame) -> DataFrame:
    """One row for each of the 11 fare columns, from typed tables.

    ``export_nulls`` and ``landed_nulls`` are shares of rows; ``new_values``
    counts values that only the batch has.  ``distance`` goes from 0 (same
    distribution) to 1 (nothing in common): half the sum of differences
    between the categories' shares, or for numbers the largest gap between
    the two cumulative distributions.  It is null if a side has no values, and
    a share is null if its table is empty.

    Both tables are counted in one aggregate, and all else works on distinct
    values.  The cumulative counts run in blocks, so no column is sorted in
    one task.
    """
    counts = checkpointed(value_counts(export, batch))
    null = F.col("text").isNull() & F.col("number").isNull()
    totals = counts.groupBy("column_name").agg(
        *[F.sum(F.when(~null, F.col(s))).alias(f"{s}_n") for s in ("export", "landed")],
        *[F.try_divide(F.sum(F.when(null, F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_nulls") for s in ("export", "landed")],
        F.count_if(~null & (F.col("export") == 0)).alias("new_values"))
    n = F.broadcast(totals.select("column_name", "export_n", "landed_n"))
    gap = F.abs(F.try_divide(F.col("landed"), F.col("landed_n")) - F.try_divide(F.col("export"), F.col("export_n")))
    texts = (counts.where(F.col("text").isNotNull()).join(n, "column_name")
             .groupBy("column_name").agg((F.sum(gap) / 2).alias("distance")))
    below = running_aggregates(counts.where(F.col("number").isNotNull()), "number",
                               {"export_below": ("sum", "export"), "landed_below": ("sum", "landed")}, within=["column_name"])
    numbers = (below.select("column_name", F.col("export_below").alias("export"), F.col("landed_below").alias("landed"))
               .join(n, "column_name").groupBy("column_name").agg(F.max(gap).alias("distance")))
    names = export.sparkSession.createDataFrame([(c,) for c in FARES.model_columns], "column_name string")
    return (names.join(totals, "column_name", "left").join(texts.unionByName(numbers), "column_name", "left")
            .select("column_name", "export_nulls", "landed_nulls", F.coalesce("new_values", F.lit(0)).alias("new_values"),
                    "distance"))


def landing_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """The landing batch against the fare export; text that isn't a number counts as null."""
    batch = landed(spark, root).select(*FARES.categorical, to_double("duration").alias("duration"),
                                       *[to_int(c).alias(c) for c in ("days_left", FARES.target)])
    return drift_report(fares(spark, root), batch)
