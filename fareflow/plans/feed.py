"""The feed producer's data step: uniform draws of fares published as messages.

Draw ``d`` picks row ``xxhash64(seed, d) mod N`` of the fares table indexed
0..N-1 in (row_id, columns) order.  The draw depends only on the seed, the
draw number and the table, never on partitioning, so the same n and seed
give the same messages on any cluster; copies of a row are separate rows and
each is as likely as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.ordering import positions
from fareflow.plans.fares import fare_json_fields, fares
from fareflow.functions.json_codec import to_json_object
from fareflow.session import checkpointed, work_dir
from fareflow.sources.topics import Topic
from fareflow.spec import FARES

PRODUCERS = 3


def indexed_rows(df: DataFrame, key: str = FARES.key) -> DataFrame:
    """Rows numbered 0..N-1 by key; rows sharing a key are identical copies."""
    return positions(df, key, name="__idx")


def resample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """n uniform draws with replacement: draw, then the drawn row's columns."""
    spark = df.sparkSession
    idx = checkpointed(indexed_rows(df))
    total = idx.select(F.count(F.lit(1))).scalar()
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), total).alias("__idx"))
    return draws.join(idx, "__idx", "inner").drop("__idx").select("draw", *df.columns)


def fare_resample(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Uniform resample of the fare rows with replacement (n defaults to the row count)."""
    src = fares(spark, root)
    return resample(src, n if n is not None else src.count(), seed)


def feed_messages(df: DataFrame, n: int, seed: int = 42, producers: int = PRODUCERS) -> DataFrame:
    """n keyed JSON messages of uniformly drawn fares; the key is the producer id."""
    drawn = resample(df, n, seed)
    key = (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("draw")), producers) + 1).cast("string")
    return drawn.select("draw", key.alias("msg_key"), to_json_object(fare_json_fields()).alias("value"))


def message_feed(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                 topic_path: str | None = None) -> DataFrame:
    """Publish n drawn fares to the raw fare topic and return the published messages."""
    src = fares(spark, root)
    msgs = feed_messages(src, n if n is not None else src.count(), seed)
    topic = Topic(topic_path or work_dir(spark, "raw_topic"))
    topic.publish(msgs.select(F.col("msg_key").alias("key"), "value", "draw"))
    return topic.read(spark).select(F.col("key").alias("msg_key"), "value")
