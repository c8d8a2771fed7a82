"""The latest known values of every fare, kept from the message feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.plans.messages import decode_messages, raw_messages
from fareflow.session import work_dir
from fareflow.spec import FARES
from fareflow.streaming.fare_stream import FareStreamTables
from fareflow.streaming.offset_ranges import OFFSETS_PER_BATCH, follow_topic

LATEST = "latest_values"


def latest_values(decoded: DataFrame) -> DataFrame:
    """For each fare and column the last value sent, with its place in time; a missing value replaces none.

    Of values sent at the same moment, the one at the lowest offset counts.
    """
    def last(c: str) -> F.Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct("sent_at", (-F.col("msg_offset")).alias("place"),
                                                           F.col(c).alias("value")))).alias(c)

    return (decoded.where(F.col(FARES.key).isNotNull()).groupBy(FARES.key)
            .agg(*[last(c) for c in FARES.model_columns], F.max("sent_at").alias("last_sent")))


def update_fare_table(spark: SparkSession, topic: Callable[[], DataFrame], out_root: str,
                      size: int = OFFSETS_PER_BATCH) -> DataFrame:
    """Take in the messages behind the last run's end, and return the fare table.

    Each batch leaves the latest values among its own messages, replaced if
    it runs again.  The later of two values does not depend on the order in
    which they are compared, so late and repeated messages change nothing.
    """
    tables = FareStreamTables(out_root)

    def store(messages: DataFrame, number: int) -> None:
        latest_values(decode_messages(messages)).write.mode("overwrite").parquet(tables.batch_path(LATEST, number))

    follow_topic(spark, topic, tables, store, size=size)
    parts = tables.read(spark, LATEST)
    if parts is None:
        parts = latest_values(decode_messages(topic()))
    return (parts.groupBy(FARES.key).agg(*[F.max(c).alias(c) for c in (*FARES.model_columns, "last_sent")])
            .select(FARES.key, *[F.col(c)["value"].alias(c) for c in FARES.model_columns], "last_sent"))


def feed_fare_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One row for each fare of the feed, ready for training."""
    return update_fare_table(spark, lambda: raw_messages(spark, root), out_root or work_dir(spark, "fare_table"))
