"""Topics: keyed messages, file-backed by default, Kafka when available.

A file-backed topic is a folder of Parquet files with ``key`` and ``value``
text columns plus any extra columns (offset, producer, send time).  Batch
jobs append to it; Structured Streaming reads it with the file source, which
tracks processed files in its checkpoint, so a restarted consumer resumes
where it stopped.  With ``fmt='kafka'`` the same calls go to Apache Kafka
through Spark's Kafka connector when that package is on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fare_messages(records: DataFrame, partitions: int = 1) -> DataFrame:
    """Kafka's own columns as the raw fare messages that the streaming jobs read.

    A Kafka offset is unique in its partition only; with the topic's number
    of ``partitions`` it becomes a position that is unique in the whole topic.
    """
    return records.select(
        (F.col("offset") * partitions + F.col("partition")).cast("long").alias("msg_offset"),
        F.col("key").cast("string").alias("producer_key"), F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"))


@dataclass
class Topic:
    path: str
    fmt: str = "parquet"
    kafka_options: dict | None = None

    def publish(self, df: DataFrame, mode: str = "append") -> None:
        """Append messages (``key``, ``value`` and extra columns)."""
        if self.fmt == "kafka":
            (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
               .write.format("kafka").options(**(self.kafka_options or {}))
               .option("topic", self.path).save())
            return
        df.write.mode(mode).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.fmt == "kafka":
            return (spark.read.format("kafka").options(**(self.kafka_options or {}))
                    .option("subscribe", self.path).option("startingOffsets", "earliest").load()
                    .selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value",
                                "offset AS msg_offset"))
        return spark.read.parquet(self.path)

    def read_stream(self, spark: SparkSession, schema: T.StructType,
                    max_files_per_trigger: int | None = None, glob: str | None = None,
                    start: str = "earliest") -> DataFrame:
        """Subscribe from the ``earliest`` or, on Kafka, the ``latest`` message; the checkpoint keeps the position.

        Kafka gives its own columns; ``fare_messages`` turns them into fare messages.
        """
        if self.fmt == "kafka":
            return (spark.readStream.format("kafka").options(**(self.kafka_options or {}))
                    .option("subscribe", self.path).option("startingOffsets", start).load())
        if start != "earliest":
            raise ValueError("a topic of files is read from its earliest message")
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        return reader.parquet(self.path)
