"""Streaming entry points over the raw fare topic.

Each job runs the Structured Streaming scorer over the topic from its
earliest message to the end of what is there, in offset order, and returns
the published results.  The batch functions of ``plans.scoring`` compute the
same results without a stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.session import work_dir
from fareflow.sources.tables import read_table
from fareflow.sources.topics import fare_messages
from fareflow.streaming.fare_stream import FareStreamTables
from fareflow.streaming.monitors import run_monitor
from fareflow.streaming.offset_ranges import OFFSETS_PER_BATCH, run_topic


def _scored(spark: SparkSession, root: str, out_root: str | None, scorer: str = "in_sample") -> FareStreamTables:
    """The raw message table, one file or a folder of them, scored as a stream."""
    return run_topic(spark, lambda: read_table(spark, root, "raw_messages", spread=False),
                     out_root or work_dir(spark, "fare_stream"), scorers=(scorer,))


def stream_score_messages(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Score the raw topic as a stream; one result per eligible message."""
    results = _scored(spark, root, out_root).results(spark)
    if results is None:
        return spark.createDataFrame([], "msg_offset bigint, true_value double, predicted_value double, "
                                         "squared_error double, airline string")
    return results.select("msg_offset", "true_value", "predicted_value", "squared_error", "airline")


def live_airline_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Score the topic as a stream and keep the per-airline count table updated as results arrive."""
    return run_monitor(spark, _scored(spark, root, out_root))["airline_counts"]


def out_of_sample_stream_score(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Score the topic as a stream, each message from a fit on strictly earlier messages."""
    res = _scored(spark, root, out_root, "out_of_sample").read(spark, "oos_results")
    return res.select("msg_offset", "true_value", "predicted_value", "squared_error")


def stream_score_by_airline(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Score the topic as a stream with one durable model per airline."""
    res = _scored(spark, root, out_root, "by_airline").read(spark, "airline_results")
    return res.select("msg_offset", "airline", "true_value", "predicted_value", "squared_error")


OUTCOMES = "msg_offset bigint, kind string, error double"


def stream_report(spark: SparkSession, tables: FareStreamTables) -> DataFrame:
    """One row on all messages of a stream so far: how many, what became of them, and the errors.

    ``messages`` are ``malformed`` (set aside), ``incomplete`` (no field may be
    missing) or ``scored``.  Without scored messages ``mse`` and ``mae`` are null.
    """
    outcomes = spark.createDataFrame([], OUTCOMES)
    none = F.lit(None).cast("double")
    error = F.col("true_value") - F.col("predicted_value")
    for table, kind, value in (("quarantine", "malformed", none), ("encoded", "decoded", none),
                               ("model_results_rows", "scored", error)):
        rows = tables.read(spark, table)
        if rows is not None:
            outcomes = outcomes.unionByName(rows.select("msg_offset", F.lit(kind).alias("kind"), value.alias("error")))
    n = {kind: F.count_if(F.col("kind") == kind) for kind in ("malformed", "decoded", "scored")}
    return outcomes.agg(
        (n["malformed"] + n["decoded"]).alias("messages"), n["malformed"].alias("malformed"),
        (n["decoded"] - n["scored"]).alias("incomplete"), n["scored"].alias("scored"),
        F.max("msg_offset").alias("last_offset"), F.avg(F.col("error") * F.col("error")).alias("mse"),
        F.avg(F.abs("error")).alias("mae"))


def streaming_job(spark: SparkSession, records: Callable[[], DataFrame], out_root: str, start: str = "earliest",
                  size: int = OFFSETS_PER_BATCH) -> DataFrame:
    """The whole streaming service for the records that a one-partition topic holds now; returns its report.

    ``records`` reads the topic: ``key``, ``value``, ``offset``, ``partition``
    and ``timestamp``, as Kafka gives them.  Bad records are set aside; the
    rest are encoded, scored by a model refitted with each of them, and
    published; then the monitor's tables are brought up to date.  Run again
    with the same ``out_root``, it goes on behind the last record it has read.
    """
    tables = run_topic(spark, lambda: fare_messages(records()), out_root, start=start, size=size)
    if tables.results(spark) is not None:
        run_monitor(spark, tables)
    return stream_report(spark, tables)
