"""Micro-batches by offset range, for a topic stored as a table.

A file stream takes files in the order of their modification times, which says
nothing about the offsets inside.  Here the stream's source is a plan instead:
a small table of consecutive offset ranges.  Structured Streaming reads each
new line of the plan exactly once, and the batch function fetches the records
of that range, whichever files hold them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.streaming.fare_stream import FareStreamTables, process_batch

RANGES = "number bigint, first bigint, past bigint"
# Each batch runs some 45 Spark jobs, however small it is, so large ones score a long topic in half the time.
OFFSETS_PER_BATCH = 4_000_000
# Number of the plan's first line, which only says where the topic starts.
START = -1


def plan_ranges(messages: DataFrame, folder: str, start: str = "earliest", size: int = OFFSETS_PER_BATCH) -> None:
    """Append ranges of about ``size`` offsets for the messages behind the last planned one.

    The first plan starts at the ``earliest`` message, or behind the
    ``latest`` one.  Offsets grow along a topic, so no later message falls in
    a planned range.  One line for each range reaches the driver.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"a topic starts at its earliest or latest message, not {start!r}")
    spark = messages.sparkSession

    def append(rows: list[tuple]) -> None:
        spark.createDataFrame(rows, RANGES).coalesce(1).write.mode("append").parquet(folder)

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        last = messages.agg(F.max("msg_offset")).first()[0] if start == "latest" else None
        append([(START, None, None if last is None else last + 1)])
    done = spark.read.schema(RANGES).parquet(folder).agg(F.max("number"), F.max("past")).first()
    number, past = done[0] + 1, done[1]
    new = messages if past is None else messages.where(F.col("msg_offset") >= past)
    ends = (new.groupBy(F.floor(F.col("msg_offset") / size).alias("part"))
            .agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")).orderBy("part").collect())
    if ends:
        append([(number + i, r["first"], r["last"] + 1) for i, r in enumerate(ends)])


def follow_topic(spark: SparkSession, topic: Callable[[], DataFrame], tables: FareStreamTables,
                 process: Callable[[DataFrame, int], None], start: str = "earliest", size: int = OFFSETS_PER_BATCH) -> None:
    """Call ``process(messages, number)`` for each range beyond the last run's end, in offset order.

    ``topic`` reads the messages as they stand now (``msg_offset``,
    ``producer_key``, ``sent_at``, ``payload``).  After a stop a range may run
    again with the same number, so ``process`` should replace what it wrote.
    """
    plan = tables.path("offset_ranges")
    plan_ranges(topic(), plan, start, size)

    def batch(ranges: DataFrame, _: int) -> None:
        messages = topic()
        for r in ranges.where(F.col("number") > START).orderBy("number").collect():
            process(messages.where((F.col("msg_offset") >= r["first"]) & (F.col("msg_offset") < r["past"])), r["number"])

    query = (spark.readStream.schema(RANGES).parquet(plan).writeStream.foreachBatch(batch)
             .option("checkpointLocation", tables.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_topic(spark: SparkSession, topic: Callable[[], DataFrame], out_root: str,
              scorers: tuple[str, ...] = ("in_sample",), seed_state: DataFrame | None = None,
              start: str = "earliest", size: int = OFFSETS_PER_BATCH) -> FareStreamTables:
    """Score everything that the topic holds beyond the last run's end (see ``follow_topic``)."""
    tables = FareStreamTables(out_root)
    follow_topic(spark, topic, tables,
                 lambda messages, number: process_batch(spark, tables, messages, number, tuple(scorers), seed_state),
                 start, size)
    return tables
