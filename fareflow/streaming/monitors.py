"""Streaming monitor tables over published results.

Each batch of results leaves three small summaries (results per airline,
results per price, and its latest rows) and its part of the prediction and
error series.  A batch that is published again, after a crash, has all of
these replaced, so every result counts once.  The monitor's panels are built
from the summaries of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.operators.ordering import running_aggregates
from fareflow.plans.scoring import airline_counts, latest_rows, price_histogram, valid_results
from fareflow.streaming.fare_stream import FareStreamTables

RESULT_ROW_SCHEMA = ("msg_offset bigint, true_value double, predicted_value double, "
                     "squared_error double, airline string, batch_id int")
LATEST = 5
SERIES = "series_by_batch"


def batch_summaries(results: DataFrame) -> dict[str, DataFrame]:
    """What the panels need of one batch, whatever its size."""
    valid = valid_results(results)
    return {"airline_counts": airline_counts(valid),
            "price_histogram": valid.groupBy("true_value").agg(F.count(F.lit(1)).alias("n")),
            "latest_predictions": valid.orderBy(F.desc("msg_offset")).limit(LATEST)
            .select("msg_offset", "true_value", "predicted_value")}


def batch_series(results: DataFrame) -> DataFrame:
    """A batch's valid results with the count and the sums of errors up to each, from the batch's start."""
    error = valid_results(results).withColumn("__ae", F.abs(F.col("true_value") - F.col("predicted_value")))
    return running_aggregates(error, "msg_offset", {
        "n": ("count", "msg_offset"), "se": ("sum", "squared_error"), "ae": ("sum", "__ae")}).select(
        "msg_offset", "true_value", "predicted_value", "squared_error", "n", "se", "ae")


def live_series(spark: SparkSession, tables: FareStreamTables) -> DataFrame:
    """The prediction and error series over all batches so far.

    Counts and sums carry on from the batches before, so nothing is sorted or
    added up again, however long the series is.  One row for each batch is
    enough to carry them.
    """
    parts = spark.read.option("basePath", tables.path(SERIES)).parquet(tables.path(SERIES))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parts.groupBy("batch_id").agg(*[F.max_by(c, "n").alias(c) for c in ("n", "se", "ae")])
               .select("batch_id", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__{c}") for c in ("n", "se", "ae")]))
    n = F.col("n") + F.col("__n")
    return (parts.join(F.broadcast(carried), "batch_id")
            .select((n - 1).cast("long").alias("position"), "msg_offset", "true_value", "predicted_value", "squared_error",
                    ((F.col("se") + F.col("__se")) / n).alias("running_mse"),
                    ((F.col("ae") + F.col("__ae")) / n).alias("running_mae")))


def panels(summaries: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The monitor's tables from the summaries of all batches."""
    return {"airline_counts": summaries["airline_counts"].groupBy("airline").agg(F.sum("n").alias("n")),
            "price_histogram": price_histogram(summaries["price_histogram"], weight="n"),
            "latest_predictions": latest_rows(summaries["latest_predictions"], LATEST)}


def start_monitor(spark: SparkSession, tables: FareStreamTables, available_now: bool = True):
    """Stream the results and keep the monitor's tables up to date."""
    results = (spark.readStream.schema(RESULT_ROW_SCHEMA)
               .option("basePath", tables.path("model_results_rows"))
               .parquet(tables.path("model_results_rows")))

    def replace(df: DataFrame, _: int) -> None:
        summaries = {}
        for row in df.select("batch_id").distinct().collect():
            # All results of the batch as they stand now, whichever of its files are new.
            now = spark.read.parquet(tables.batch_path("model_results_rows", row["batch_id"]))
            for name, summary in batch_summaries(now).items():
                summary.write.mode("overwrite").parquet(tables.batch_path(f"{name}_by_batch", row["batch_id"]))
                summaries[name] = summary.schema
            batch_series(now).write.mode("overwrite").parquet(tables.batch_path(SERIES, row["batch_id"]))
        stored = {name: spark.read.schema(schema).parquet(tables.path(f"{name}_by_batch"))
                  for name, schema in summaries.items()}
        for name, panel in (panels(stored) if stored else {}).items():
            panel.write.mode("overwrite").parquet(tables.path(name))

    writer = (results.writeStream.foreachBatch(replace)
              .option("checkpointLocation", tables.path("_checkpoint_monitor")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_monitor(spark: SparkSession, tables: FareStreamTables) -> dict[str, DataFrame]:
    """Bring the monitor's tables up to date with all published results, and read them."""
    q = start_monitor(spark, tables)
    q.awaitTermination()
    return {name: spark.read.parquet(tables.path(name))
            for name in ("airline_counts", "price_histogram", "latest_predictions")} | {"series": live_series(spark, tables)}
