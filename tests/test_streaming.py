"""The streaming job equals the batch scorer, across micro-batches and a restart."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from fareflow.plans import scoring as S
from fareflow.streaming import fare_stream
from fareflow.streaming.fare_stream import raw_topic_stream, run_to_end


def _write_part(spark, raw, lo, hi, folder, i):
    path = os.path.join(folder, f"part_{i}")
    raw.where((raw.msg_offset >= lo) & (raw.msg_offset < hi)).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return path


def test_stream_equals_batch_after_restart(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/raw_messages.parquet")
    n = raw.count()
    topic = str(tmp_path / "raw_topic")
    os.makedirs(topic)
    cuts = [0, n // 3, 2 * n // 3, n + 1]
    _write_part(spark, raw, cuts[0], cuts[1], topic, 0)
    _write_part(spark, raw, cuts[1], cuts[2], topic, 1)
    out = str(tmp_path / "stream_out")
    src = lambda: raw_topic_stream(spark, topic + "/*", max_files_per_trigger=1)
    run_to_end(spark, src(), out)
    _write_part(spark, raw, cuts[2], cuts[3], topic, 2)
    tables = run_to_end(spark, src(), out)

    got = tables.results(spark).toPandas().sort_values("msg_offset").reset_index(drop=True)
    exp = S.scored_results(spark, sf0001).toPandas().sort_values("msg_offset").reset_index(drop=True)
    assert list(got.msg_offset) == list(exp.msg_offset)
    assert np.allclose(got.predicted_value, exp.predicted_value, rtol=1e-6, atol=1e-6)
    assert sorted(got.batch_id.unique()) == [0, 1, 2]

    dic = tables.read(spark, "dictionary").toPandas()
    batch_dic = S.first_seen_table_for(spark, sf0001).toPandas()
    m = dic.merge(batch_dic, on=["column_name", "value"], suffixes=("_s", "_b"))
    assert len(m) == len(batch_dic) == len(dic)
    assert (m.code_s == m.code_b).all()
    q = tables.read(spark, "quarantine").count()
    assert q + tables.read(spark, "encoded").count() == n


def test_live_airline_counts_follow_results(spark, sf0001, tmp_path):
    from fareflow.plans.stream_jobs import live_airline_counts
    counts = live_airline_counts(spark, sf0001, str(tmp_path / "out")).toPandas()
    exp = S.airline_prediction_counts(spark, sf0001).toPandas()
    assert dict(zip(counts.airline, counts.n)) == dict(zip(exp.airline, exp.n))


def test_live_tables_stay_exact_when_a_batch_is_published_again(spark, sf0001, tmp_path):
    from fareflow.plans.stream_jobs import live_airline_counts
    from fareflow.streaming.fare_stream import FareStreamTables
    from fareflow.streaming.monitors import run_monitor
    out = str(tmp_path / "out")
    live_airline_counts(spark, sf0001, out)
    tables = FareStreamTables(out)
    path = tables.batch_path("model_results_rows", 0)
    again = spark.createDataFrame(spark.read.parquet(path).toPandas(), spark.read.parquet(path).schema)
    again.write.mode("overwrite").parquet(path)
    live = run_monitor(spark, tables)
    results = S.valid_results(tables.results(spark))
    for name, batch in (("airline_counts", S.airline_counts(results)), ("price_histogram", S.price_histogram(results)),
                        ("latest_predictions", S.latest_rows(results))):
        assert sorted(map(tuple, live[name].collect())) == sorted(map(tuple, batch.collect())), name


def test_kafka_records_become_fare_messages(spark):
    from fareflow.sources.topics import fare_messages
    # Two records made up for the test, with the columns that Kafka gives.
    rows = [(bytearray(b"1"), bytearray(b"{}"), "fares", p, 7, 0) for p in (0, 1)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestampType int"
    ).selectExpr("*", "timestamp'2024-01-01 00:00:00' AS timestamp")
    got = fare_messages(records, partitions=2)
    assert got.columns == ["msg_offset", "producer_key", "sent_at", "payload"]
    assert sorted((r.msg_offset, r.producer_key, r.payload) for r in got.collect()) == [(14, "1", "{}"), (15, "1", "{}")]


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    from fareflow.plans.stream_jobs import out_of_sample_stream_score, stream_score_messages
    folder = str(tmp_path / "tables")
    (spark.read.parquet(f"{sf0001}/raw_messages.parquet").repartitionByRange(3, "msg_offset")
     .write.parquet(f"{folder}/raw_messages.parquet"))
    for job in (stream_score_messages, out_of_sample_stream_score):
        one, many = (job(spark, root).select("msg_offset").collect() for root in (sf0001, folder))
        assert sorted(one) == sorted(many) and one
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_score_messages(spark, str(tmp_path / "missing"))


def test_decode_quarantine_and_dedupe_streams_resume(spark, sf0001, tmp_path):
    from fareflow.plans import messages as M
    from fareflow.streaming import decode as D

    raw = spark.read.parquet(f"{sf0001}/raw_messages.parquet")
    n = raw.count()
    topic = str(tmp_path / "raw_topic")
    os.makedirs(topic)
    cuts = [0, n // 2, n + 1]
    out = str(tmp_path / "out")
    src = lambda: raw_topic_stream(spark, topic + "/*", max_files_per_trigger=1)

    def run_all():
        D.run(D.start_decode_stream(src(), out + "/decoded", out + "/_ck_decoded"))
        D.run(D.start_quarantine_stream(src(), out + "/quarantine", out + "/_ck_quarantine"))
        D.run(D.start_dedupe_stream(spark, src(), out))

    _write_part(spark, raw, cuts[0], cuts[1], topic, 0)
    run_all()
    _write_part(spark, raw, cuts[1], cuts[2], topic, 1)
    run_all()

    decoded = spark.read.parquet(out + "/decoded")
    assert decoded.count() == M.decode_messages(raw).count()
    assert decoded.exceptAll(M.decode_messages(raw)).count() == 0
    assert spark.read.parquet(out + "/quarantine").count() == M.quarantine_messages(raw).count()
    got = D.deduped(spark, out)
    exp = M.dedupe_redeliveries(raw)
    assert got.count() == exp.count() and got.exceptAll(exp).count() == 0


def test_out_of_sample_and_airline_streams_equal_batch(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/raw_messages.parquet")
    n = raw.count()
    topic = str(tmp_path / "raw_topic")
    os.makedirs(topic)
    cuts = [0, n // 3, 2 * n // 3, n + 1]
    out = str(tmp_path / "stream_out")
    scorers = ("out_of_sample", "by_airline")
    src = lambda: raw_topic_stream(spark, topic + "/*", max_files_per_trigger=1)
    _write_part(spark, raw, cuts[0], cuts[1], topic, 0)
    _write_part(spark, raw, cuts[1], cuts[2], topic, 1)
    run_to_end(spark, src(), out, scorers=scorers)
    _write_part(spark, raw, cuts[2], cuts[3], topic, 2)
    tables = run_to_end(spark, src(), out, scorers=scorers)

    oos = tables.read(spark, "oos_results").toPandas().sort_values("msg_offset").reset_index(drop=True)
    exp = S.out_of_sample_batch(spark, sf0001).toPandas().sort_values("msg_offset").reset_index(drop=True)
    assert list(oos.msg_offset) == list(exp.msg_offset)
    assert np.allclose(oos.predicted_value, exp.predicted_value, rtol=1e-6, atol=1e-6, equal_nan=True)

    air = tables.read(spark, "airline_results").toPandas().sort_values("msg_offset").reset_index(drop=True)
    exp = S.score_by_airline_batch(spark, sf0001).toPandas().sort_values("msg_offset").reset_index(drop=True)
    assert list(air.msg_offset) == list(exp.msg_offset)
    assert np.allclose(air.predicted_value, exp.predicted_value, rtol=1e-6, atol=1e-6)
    assert air.airline.isna().sum() == exp.airline.isna().sum()


def test_warm_start_counts_as_history(spark, sf0001, tmp_path):
    seed = spark.read.parquet(f"{sf0001}/seed_fares.parquet")
    state = S.warm_start_state(seed)
    assert state.collect()[0]["n"] == seed.count()
    topic = str(tmp_path / "raw_topic")
    os.makedirs(topic)
    raw = spark.read.parquet(f"{sf0001}/raw_messages.parquet")
    _write_part(spark, raw, 0, raw.count() + 1, topic, 0)
    tables = run_to_end(spark, raw_topic_stream(spark, topic + "/*"), str(tmp_path / "out"),
                        seed_state=state)
    got = tables.results(spark).toPandas().sort_values("msg_offset").reset_index(drop=True)
    seed_pdf = S.seed_rows(seed).toPandas().sort_values("row_id")
    enc = S.eligible(S.stream_encode_messages(spark, sf0001)).toPandas().sort_values("msg_offset")
    X = np.vstack([seed_pdf[S.STREAM_FEATURES].to_numpy(float), enc[S.STREAM_FEATURES].to_numpy(float)])
    y = np.concatenate([seed_pdf.price.to_numpy(float), enc.price.to_numpy(float)])
    k = len(seed_pdf)
    for i in (0, 1, 5, 50, len(enc) - 1):
        A = np.column_stack([np.ones(k + i + 1), X[: k + i + 1]])
        sol, *_ = np.linalg.lstsq(A, y[: k + i + 1], rcond=None)
        exp = float(np.r_[1.0, X[k + i]] @ sol)
        assert abs(got.predicted_value[i] - exp) <= 1e-6 * abs(y[k + i]) + 1e-6


def test_dictionary_snapshots_keep_codes(spark, sf0001, tmp_path, monkeypatch):
    from fareflow.streaming import fare_stream as FS
    monkeypatch.setattr(FS, "SNAPSHOT_EVERY", 2)
    raw = spark.read.parquet(f"{sf0001}/raw_messages.parquet")
    n = raw.count()
    topic = str(tmp_path / "raw_topic")
    os.makedirs(topic)
    cuts = [0, n // 4, n // 2, 3 * n // 4, n + 1]
    for i in range(4):
        _write_part(spark, raw, cuts[i], cuts[i + 1], topic, i)
    tables = run_to_end(spark, raw_topic_stream(spark, topic + "/*", max_files_per_trigger=1),
                        str(tmp_path / "out"), scorers=())
    assert FS._list_batches(spark, tables.path("dictionary_snapshot")) == [1, 3]
    dic = FS.read_dictionary(spark, tables, before=4).toPandas()
    exp = S.first_seen_table_for(spark, sf0001).toPandas()
    m = dic.merge(exp, on=["column_name", "value"], suffixes=("_s", "_b"))
    assert len(m) == len(exp) == len(dic) and (m.code_s == m.code_b).all()


def test_a_batch_from_one_file_is_parsed_by_all_cores(spark, tmp_path, monkeypatch):
    parts, plain = [], fare_stream.with_parsed
    monkeypatch.setattr(fare_stream, "with_parsed", lambda df: parts.append(df.rdd.getNumPartitions()) or plain(df))
    # Messages made up for this test; one of them is cut off.
    raw = spark.createDataFrame([(0, "p", None, '{"price": 5.0}'), (1, "p", None, '{"price": ')],
                                fare_stream.RAW_SCHEMA).coalesce(1)
    tables = fare_stream.FareStreamTables(str(tmp_path))
    fare_stream.process_batch(spark, tables, raw, 0)
    assert parts == [spark.sparkContext.defaultParallelism]
    assert [r.price for r in tables.read(spark, "encoded").collect()] == [5]
    assert [r.msg_offset for r in tables.read(spark, "quarantine").collect()] == [1]
