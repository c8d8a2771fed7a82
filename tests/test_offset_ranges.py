"""Streams in offset order: files in any order, several batches, restarts and replays equal the batch scorer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fareflow.functions.json_codec import is_object, parse_object
from fareflow.plans import scoring, stream_jobs
from fareflow.plans.messages import decode_messages, quarantine_messages
from fareflow.streaming import offset_ranges
from fareflow.streaming.fare_stream import FareStreamTables
from fareflow.streaming.monitors import run_monitor


@pytest.fixture(scope="module")
def reversed_files(spark, sf0001, tmp_path_factory):
    """The raw messages in three files, of which the oldest holds the last offsets."""
    folder = tmp_path_factory.mktemp("tables") / "raw_messages.parquet"
    spark.read.parquet(f"{sf0001}/raw_messages.parquet").repartitionByRange(3, "msg_offset").write.parquet(str(folder))
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for age, name in enumerate(files):
        os.utime(folder / name, (1_700_000_000 - age, 1_700_000_000 - age))
    return str(folder.parent)


def rows(df, *columns):
    return sorted(tuple(None if v is None else round(v, 3) if isinstance(v, float) else v for v in r)
                  for r in df.select(*columns).collect())


def test_scorers_follow_offsets(spark, sf0001, reversed_files, monkeypatch):
    monkeypatch.setattr(offset_ranges.run_topic, "__defaults__", (("in_sample",), None, "earliest", 300))
    for job, batch in ((stream_jobs.stream_score_messages, scoring.scored_results),
                       (stream_jobs.out_of_sample_stream_score, scoring.out_of_sample_batch),
                       (stream_jobs.stream_score_by_airline, scoring.score_by_airline_batch)):
        assert rows(job(spark, reversed_files), "msg_offset", "predicted_value") == rows(
            batch(spark, sf0001), "msg_offset", "predicted_value"), job.__name__


def records(spark, folder):
    return spark.read.parquet(f"{folder}/raw_messages.parquet").select(
        F.encode("producer_key", "UTF-8").alias("key"), F.encode("payload", "UTF-8").alias("value"),
        F.lit(0).alias("partition"), F.col("msg_offset").alias("offset"), F.col("sent_at").alias("timestamp"))


def test_streaming_job_over_a_restart(spark, sf0001, reversed_files, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/raw_messages.parquet")
    n, results = raw.count(), scoring.scored_results(spark, sf0001)
    error = F.col("true_value") - F.col("predicted_value")
    scored, mse, mae = results.agg(F.count("*"), F.avg(error * error), F.avg(F.abs(error))).first()
    malformed = quarantine_messages(raw).count()
    want = (n, malformed, n - malformed - scored, scored, raw.agg(F.max("msg_offset")).first()[0])

    whole = stream_jobs.streaming_job(spark, lambda: records(spark, sf0001), str(tmp_path / "one")).first()
    assert tuple(whole)[:5] == want and whole.mse == pytest.approx(mse, rel=1e-6) and whole.mae == pytest.approx(mae, rel=1e-6)

    # Two thirds of the topic first, in several batches; then all of it; then nothing new.
    out = str(tmp_path / "parts")
    stream_jobs.streaming_job(spark, lambda: records(spark, reversed_files).where(F.col("offset") < 2 * n // 3), out, size=300)
    for _ in range(2):
        parts = stream_jobs.streaming_job(spark, lambda: records(spark, reversed_files), out, size=300).first()
        assert tuple(parts) == pytest.approx(tuple(whole), rel=1e-6)

    tables = FareStreamTables(out)
    for again in (False, True):
        if again:
            # A batch that is published again replaces its part of the series.
            path = tables.batch_path("model_results_rows", 1)
            spark.createDataFrame(spark.read.parquet(path).collect(), spark.read.parquet(path).schema).write.mode(
                "overwrite").parquet(path)
        live = run_monitor(spark, tables)["series"]
        assert rows(live, "position", "msg_offset", "true_value", "predicted_value") == rows(
            scoring.series(scoring.valid_results(results)), "position", "msg_offset", "true_value", "predicted_value")
        running = {r.msg_offset: r for r in scoring.running_errors(results).collect()}
        for r in live.collect():
            assert r.position + 1 == running[r.msg_offset].n
            assert r.running_mse == pytest.approx(running[r.msg_offset].running_mse, rel=1e-6, abs=1e-6)
            assert r.running_mae == pytest.approx(running[r.msg_offset].running_mae, rel=1e-6, abs=1e-6)


def test_a_run_from_the_latest_record_reads_only_later_ones(spark, sf0001, tmp_path):
    out, upto = str(tmp_path / "out"), {"n": 200}
    topic = lambda: records(spark, sf0001).where(F.col("offset") < upto["n"])
    first = stream_jobs.streaming_job(spark, topic, out, start="latest").first()
    assert tuple(first) == (0, 0, 0, 0, None, None, None)
    upto["n"] = 260
    later = stream_jobs.streaming_job(spark, topic, out, start="latest").first()
    assert later.messages == 60 and later.last_offset == 259
    with pytest.raises(ValueError):
        stream_jobs.streaming_job(spark, topic, str(tmp_path / "other"), start="middle")


def test_only_one_whole_object_passes(spark):
    """Payloads made up for the test: several break off, or go on after their object."""
    good = ['{"airline":"X"}', ' {"airline":"X"}\n', '{"airline":"X","price":NaN}', "{}", '{"airline":"]"}']
    bad = ['{"airline":"X"}] trailing', '{"airline":"X"}][', '{"airline":"X"},{"airline":"Y"}', '{"airline":"X"}{}', "", " ",
           "null", "[]", "42", '{"airline"', '""', "OK", '{"airline":"X"},{"\\u0001end":"1"}] x', '[{"airline":"X"}]',
           '{"airline":"X"} x', None]
    df = spark.createDataFrame([(i, "1", None, p) for i, p in enumerate(good + bad)],
                               "msg_offset bigint, producer_key string, sent_at timestamp, payload string")
    found = df.where(is_object(parse_object("payload", ["airline"]))).select("msg_offset").collect()
    assert sorted(r[0] for r in found) == list(range(len(good)))
    assert decode_messages(df).count() == len(good) and quarantine_messages(df).count() == len(bad)


def test_a_long_topic_takes_few_batches(spark, tmp_path):
    """Every batch has a fixed cost, so three million messages in a row are one."""
    messages = spark.range(0, 3_000_000, 250_000).withColumnRenamed("id", "msg_offset")
    offset_ranges.plan_ranges(messages, str(tmp_path / "plan"))
    planned = spark.read.parquet(str(tmp_path / "plan")).where("number >= 0").collect()
    assert [(r["first"], r["past"]) for r in planned] == [(0, 2_750_001)]
