"""Streaming decode, quarantine and redelivery removal over the raw fare topic.

* Decoding is a stateless projection, so it streams straight into a Parquet
  file sink: the sink's commit log and the query checkpoint give
  exactly-once output, and a restarted query resumes after the last
  committed batch with no message lost or repeated.
* Quarantine is the complementary filter into its own sink, so a malformed
  message never stops the stream.
* Redelivery removal keeps the set of sends already seen as durable state:
  each micro-batch keeps the lowest offset of every send it holds, drops
  sends an earlier batch already delivered, and stores its new sends under
  its batch id (replaced if the batch runs again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.plans.messages import decode_messages, dedupe_redeliveries, quarantine_messages
from fareflow.streaming.fare_stream import BATCH, FareStreamTables

SEND_KEY = ["producer_key", "sent_at", "payload"]


def start_decode_stream(source: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append decoded messages of the raw stream to a Parquet table."""
    writer = (decode_messages(source).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_quarantine_stream(source: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append malformed raw messages to a quarantine table and keep consuming."""
    writer = (quarantine_messages(source).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def first_deliveries(spark: SparkSession, tables: FareStreamTables, raw: DataFrame, batch_id: int) -> None:
    """Store this batch's first deliveries of sends no earlier batch delivered."""
    fresh = dedupe_redeliveries(raw)
    seen = tables.read(spark, "sends", before=batch_id)
    if seen is not None:
        fresh = fresh.join(seen.select(*SEND_KEY), SEND_KEY, "left_anti")
    fresh.write.mode("overwrite").parquet(tables.batch_path("sends", batch_id))


def start_dedupe_stream(spark: SparkSession, source: DataFrame, out_root: str, available_now: bool = True):
    """Keep the first delivery of each send across the whole stream, durably."""
    tables = FareStreamTables(out_root)
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: first_deliveries(spark, tables, df, bid))
              .option("checkpointLocation", tables.path("_checkpoint_sends")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def deduped(spark: SparkSession, out_root: str) -> DataFrame | None:
    """First deliveries stored so far (msg_offset, producer_key, sent_at, payload)."""
    df = FareStreamTables(out_root).read(spark, "sends")
    return None if df is None else df.drop(BATCH)


def run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
