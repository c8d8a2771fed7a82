"""Structured Streaming job: decode, encode, score and publish fare messages.

One streaming query reads the raw fare topic from its earliest message and,
for each micro-batch, in ``foreachBatch``:

1. decodes well-formed messages and sets the rest aside in quarantine;
2. grows the first-seen category dictionary: values not seen in earlier
   batches get the next codes of their field, in offset order, and codes
   never change once given;
3. publishes the encoded messages, flat and as JSON envelopes holding the
   original record next to its encoded copy (the processing topic);
4. scores every eligible message with a least-squares fit over all history
   including it, starting from the model state the previous batch stored;
5. publishes each score twice, as a full result and as an error metric, and
   stores the new model state.

Everything a batch writes (dictionary entries, encoded messages, results,
metrics, model state, quarantine) is stored under its batch id and replaced
if the batch runs again, and each batch reads only what earlier batches
stored.  With the query checkpoint this gives exactly-once output across
restarts: a stopped query resumes with no message skipped or scored twice.
The fused stages keep the dictionary and model state consistent with the
outputs without a transactional topic between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.encoding import apply_codes, long_values, table_sizes
from fareflow.operators.ordering import positions
from fareflow.plans.messages import envelope_json, sorted_out, with_parsed
from fareflow.plans.scoring import fanout, score_by_airline, score_encoded
from fareflow.session import default_parallelism
from fareflow.spec import FARES

RAW_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("producer_key", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
BATCH = "batch_id"


def _list_batches(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith(f"{BATCH}=") and name.split("=", 1)[1].isdigit():
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


@dataclass
class FareStreamTables:
    """Where the job keeps its state and publishes its topics."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    def batch_path(self, name: str, batch_id: int) -> str:
        return f"{self.path(name)}/{BATCH}={batch_id}"

    def read(self, spark: SparkSession, name: str, before: int | None = None) -> DataFrame | None:
        batches = _list_batches(spark, self.path(name))
        if before is not None:
            batches = [b for b in batches if b < before]
        if not batches:
            return None
        df = spark.read.option("basePath", self.path(name)).parquet(
            *[self.batch_path(name, b) for b in batches])
        return df

    def results(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "model_results_rows")


def new_dictionary_entries(decoded: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Values first seen in this batch, coded after the values already known."""
    first = (long_values(decoded, FARES.categorical, extra=["msg_offset"])
             .where(F.col("value").isNotNull())
             .groupBy("column_name", "value").agg(F.min("msg_offset").alias("first")))
    base = F.lit(0).cast("long")
    if existing is not None:
        first = first.join(existing.select("column_name", "value"), ["column_name", "value"], "left_anti")
        known = existing.groupBy("column_name").agg(F.count(F.lit(1)).alias("__known"))
        first = first.join(F.broadcast(known), "column_name", "left")
        base = F.coalesce(F.col("__known"), F.lit(0)).cast("long")
    else:
        first = first.withColumn("__known", F.lit(0).cast("long"))
    ranked = positions(first, "first", name="__rank", within=["column_name"])
    return ranked.select("column_name", "value", (base + F.col("__rank")).cast("int").alias("code"),
                         "first")


# Scorers the job can run; each keeps its own durable state table.
SCORERS = ("in_sample", "out_of_sample", "by_airline")


# Every this many batches the dictionary is also stored whole, so a batch
# reads one snapshot and the few entry folders after it.
SNAPSHOT_EVERY = 50


def read_dictionary(spark: SparkSession, tables: FareStreamTables, before: int) -> DataFrame | None:
    """All dictionary entries stored by batches before ``before``."""
    snaps = [b for b in _list_batches(spark, tables.path("dictionary_snapshot")) if b < before]
    start = max(snaps) if snaps else -1
    parts = []
    if snaps:
        parts.append(spark.read.parquet(tables.batch_path("dictionary_snapshot", start)))
    later = [b for b in _list_batches(spark, tables.path("dictionary")) if start < b < before]
    if later:
        parts.append(spark.read.option("basePath", tables.path("dictionary")).parquet(
            *[tables.batch_path("dictionary", b) for b in later]).drop(BATCH))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _prior_state(spark: SparkSession, tables: FareStreamTables, name: str, batch_id: int):
    """The state stored by the latest earlier batch (one folder read, found by listing)."""
    earlier = [b for b in _list_batches(spark, tables.path(name)) if b < batch_id]
    if not earlier:
        return None
    return spark.read.parquet(tables.batch_path(name, max(earlier)))


def process_batch(spark: SparkSession, tables: FareStreamTables, raw: DataFrame, batch_id: int,
                  scorers: tuple[str, ...] = ("in_sample",), seed_state: DataFrame | None = None) -> None:
    """Everything one micro-batch does; safe to run again for the same batch.

    ``seed_state`` (a warm-start state) is the in-sample model's history
    before the first batch; without it the first message starts the history.
    """
    # Consecutive messages stand in one or two files, which would be parsed in as many tasks.  Kept once
    # decoded, no message is parsed again for each later step and field.
    messages = sorted_out(with_parsed(raw.repartition(default_parallelism(spark), "msg_offset"))).persist()
    try:
        (messages.where(~F.col("well_formed")).select("msg_offset", "producer_key", "payload")
         .write.mode("overwrite").parquet(tables.batch_path("quarantine", batch_id)))
        decoded = messages.where("well_formed").drop("well_formed", "payload")
        existing = read_dictionary(spark, tables, before=batch_id)
        fresh = new_dictionary_entries(decoded, existing)
        fresh.write.mode("overwrite").parquet(tables.batch_path("dictionary", batch_id))
        dictionary = read_dictionary(spark, tables, before=batch_id + 1)
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            dictionary.write.mode("overwrite").parquet(tables.batch_path("dictionary_snapshot", batch_id))
            dictionary = spark.read.parquet(tables.batch_path("dictionary_snapshot", batch_id))
        encoded = apply_codes(decoded, dictionary, FARES.categorical, suffix="_code",
                              sizes=table_sizes(dictionary))
        encoded.write.mode("overwrite").parquet(tables.batch_path("encoded", batch_id))
        encoded = spark.read.parquet(tables.batch_path("encoded", batch_id))
        envelope_json(encoded).write.mode("overwrite").parquet(tables.batch_path("processing", batch_id))

        if "in_sample" in scorers:
            prior = _prior_state(spark, tables, "model_state", batch_id)
            if prior is None:
                prior = seed_state
            results, final = score_encoded(encoded, initial_state=prior)
            results.write.mode("overwrite").parquet(tables.batch_path("model_results_rows", batch_id))
            results = spark.read.parquet(tables.batch_path("model_results_rows", batch_id))
            published = fanout(results)
            for topic in ("model_results", "metrics"):
                (published.where(F.col("topic") == topic).drop("topic")
                 .write.mode("overwrite").parquet(tables.batch_path(topic, batch_id)))
            final.write.mode("overwrite").parquet(tables.batch_path("model_state", batch_id))
        if "out_of_sample" in scorers:
            prior = _prior_state(spark, tables, "oos_state", batch_id)
            results, final = score_encoded(encoded, include_current=False, initial_state=prior)
            results.write.mode("overwrite").parquet(tables.batch_path("oos_results", batch_id))
            final.write.mode("overwrite").parquet(tables.batch_path("oos_state", batch_id))
        if "by_airline" in scorers:
            prior = _prior_state(spark, tables, "airline_state", batch_id)
            results, final = score_by_airline(encoded, initial_state=prior)
            results.write.mode("overwrite").parquet(tables.batch_path("airline_results", batch_id))
            final.write.mode("overwrite").parquet(tables.batch_path("airline_state", batch_id))
    finally:
        messages.unpersist()


def start_fare_stream(spark: SparkSession, source: DataFrame, out_root: str,
                      available_now: bool = True, processing_time: str | None = None,
                      scorers: tuple[str, ...] = ("in_sample",), seed_state: DataFrame | None = None):
    """Start the streaming job over a streaming DataFrame of raw messages.

    ``scorers`` picks the models kept up to date: ``in_sample`` (refit on all
    history including each message, published to the result and metric
    topics), ``out_of_sample`` (fit on earlier messages only) and
    ``by_airline`` (one model per airline).  ``seed_state`` (see
    ``plans.scoring.warm_start_state``) counts seed rows as history of the
    in-sample model.
    """
    unknown = set(scorers) - set(SCORERS)
    if unknown:
        raise ValueError(f"unknown scorers: {sorted(unknown)}")
    tables = FareStreamTables(out_root)
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: process_batch(spark, tables, df, bid, tuple(scorers),
                                                          seed_state))
              .option("checkpointLocation", tables.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def raw_topic_stream(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw fare topic (a folder of Parquet files) as a stream from the earliest message."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(spark: SparkSession, source: DataFrame, out_root: str,
               scorers: tuple[str, ...] = ("in_sample",),
               seed_state: DataFrame | None = None) -> FareStreamTables:
    """Process everything available now, then stop."""
    q = start_fare_stream(spark, source, out_root, available_now=True, scorers=scorers,
                          seed_state=seed_state)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return FareStreamTables(out_root)
