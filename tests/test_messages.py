"""Message feed jobs against their SQL statements, run in DuckDB."""

from __future__ import annotations

import math
import re

import pytest

from fareflow.plans import messages as M
from tests.conftest import assert_same, duck

CHECKED = ["message_decode", "message_quarantine", "message_redelivery_dedupe", "late_messages",
           "producer_health", "producer_sessions", "feed_rate_per_minute",
           "hourly_stream_price_window", "first_seen_codes"]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(M, name)(spark, sf001), duck(sf001), getattr(M, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["message_decode", "late_messages", "producer_sessions",
                                  "first_seen_codes"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(M, name)(spark, odd), duck(odd), getattr(M, name.upper() + "_SQL"))


def test_decode_and_quarantine_cover_every_message(spark, sf001):
    raw = M.raw_messages(spark, sf001)
    ok = M.message_decode(spark, sf001).select("msg_offset")
    bad = M.message_quarantine(spark, sf001).select("msg_offset")
    assert ok.count() + bad.count() == raw.count()
    assert ok.union(bad).distinct().count() == raw.count()


def test_odd_payloads(spark):
    # Payloads made up for the test: valid, NaN, non-objects and broken text.
    rows = [(0, "1", '{"Unnamed: 0": 5, "airline": "A\\u00e9", "price": 31.0, "days_left": NaN}'),
            (1, "1", "null"), (2, "2", "[]"), (3, "2", "42"), (4, "3", "{bad"), (5, "3", '""'),
            (6, "1", '{"Unnamed: 0": 6, "airline": NaN, "note": "x", "trace_id": 7}'),
            (7, "1", '{"Unnamed: 0": 7, "airline": "B"')]
    raw = spark.createDataFrame(rows, "msg_offset long, producer_key string, payload string") \
        .selectExpr("msg_offset", "producer_key", "timestamp'2026-03-02 00:00:00' AS sent_at", "payload")
    dec = {r["msg_offset"]: r for r in M.decode_messages(raw).collect()}
    assert set(dec) == {0, 6}
    assert dec[0]["airline"] == "Aé" and dec[0]["price"] == 31 and dec[0]["days_left"] is None
    assert dec[6]["airline"] is None and dec[6]["row_id"] == 6
    bad = sorted(r["msg_offset"] for r in M.quarantine_messages(raw).collect())
    assert bad == [1, 2, 3, 4, 5, 7]


def test_quantiles_and_distinct(spark, sf001):
    con = duck(sf001)
    prices = [r[0] for r in con.execute(
        f"SELECT price FROM ({M.MESSAGE_DECODE_SQL}) WHERE price IS NOT NULL ORDER BY price").fetchall()]
    n = len(prices)
    for r in M.stream_price_quantiles_approx(spark, sf001).collect():
        t = math.ceil(r["q"] * n)
        lo, hi = max(1, math.floor(t - 0.01 * n)), min(n, math.ceil(t + 0.01 * n))
        assert r["price"] in prices[lo - 1:hi]
    exact = con.execute(f"SELECT count(DISTINCT flight) FROM ({M.MESSAGE_DECODE_SQL})").fetchall()[0][0]
    got = M.stream_distinct_flights_approx(spark, sf001).collect()[0][0]
    assert abs(got - exact) <= 0.02 * exact


def test_only_one_whole_object_is_a_message(spark):
    # Payloads made up for this test.
    good = ['{"airline":"X"}', ' {"airline":"X","duration":NaN} ', '{}']
    bad = ["{'airline': 'X'}", '{"airline":"X"} trailing', '{"airline":"X"}{"a":1}', '{"airline":"X"},{"a":1}',
           "[]", "null", "42", "", "NaN", '{"airline":', None]
    raw = spark.createDataFrame([(i, "1", None, p) for i, p in enumerate(good + bad)],
                                "msg_offset bigint, producer_key string, sent_at timestamp, payload string")
    assert {r.msg_offset for r in M.decode_messages(raw).collect()} == set(range(len(good)))
    assert {r.msg_offset for r in M.quarantine_messages(raw).collect()} == set(range(len(good), len(good + bad)))


def test_decoding_is_small_enough_to_be_compiled(spark, capsys):
    # A message made up for this test.
    raw = spark.createDataFrame([(0, "p", None, '{"price": 5.0}')],
                                "msg_offset long, producer_key string, sent_at timestamp, payload string")
    parsed = M.with_parsed(raw).persist()
    M.well_formed(parsed).explain("codegen")
    parsed.unpersist()
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java compiles no method of more than 8,000 bytes; it interprets each step of it for every row.
    assert sizes and max(sizes) < 8000
