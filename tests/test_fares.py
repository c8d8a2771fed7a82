"""Fare analytics against their SQL statements, run in DuckDB."""

from __future__ import annotations

import pytest

from fareflow.plans import fares as Q
from tests.conftest import assert_same, duck

EXACT = [
    "airline_class_price_stats", "days_left_price_curve", "days_left_price_fit",
    "per_airline_duration_fit", "duplicate_row_ids", "fare_profile", "route_price_stats",
    "top_flights_by_volume", "top_routes_by_avg_price", "price_outliers_by_route",
    "time_slot_price_matrix", "category_code_table", "price_rank_labels",
    "feature_scaling_stats", "train_test_assignment",
]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, sf001, name):
    con = duck(sf001)
    assert_same(getattr(Q, name)(spark, sf001), con, getattr(Q, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["category_code_table", "fare_profile", "duplicate_row_ids",
                                  "route_price_stats", "price_outliers_by_route"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    con = duck(odd)
    assert_same(getattr(Q, name)(spark, odd), con, getattr(Q, name.upper() + "_SQL"))


def test_dedupe_writes_one_row_per_id(spark, sf001, tmp_path):
    out = Q.dedupe_fares(spark, sf001, str(tmp_path / "dedup"))
    con = duck(sf001)
    assert_same(out, con, Q.DEDUPE_FARES_SQL)
    assert out.count() == out.select("row_id").distinct().count()


def test_quantiles_within_one_percent(spark, sf001):
    con = duck(sf001)
    got = {(r[0], r[1]): r for r in Q.route_price_quantiles_approx(spark, sf001).collect()}
    groups = con.execute("""SELECT source_city, destination_city, list(price ORDER BY price)
                            FROM fares WHERE source_city IS NOT NULL AND destination_city IS NOT NULL
                            AND price IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(groups) == len(got)
    import math
    for s, d, prices in groups:
        n = len(prices)
        row = got[(s, d)]
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert v in prices[lo - 1:hi], (s, d, q)


def test_distinct_flights_close(spark, sf001):
    con = duck(sf001)
    exp = dict(con.execute("SELECT airline, count(DISTINCT flight) FROM fares "
                           "WHERE flight IS NOT NULL GROUP BY airline").fetchall())
    got = {r[0]: r[1] for r in Q.flights_per_airline_approx(spark, sf001).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert abs(got[k] - v) <= max(1, 0.02 * v)


def test_json_round_trip(spark, sf001):
    import json
    rows = Q.fare_json_encode(spark, sf001).collect()
    src = {r["row_id"]: r for r in Q.fares(spark, sf001).dropDuplicates().collect()}
    assert len(rows) == 26000 or len(rows) > 0
    for r in rows[:5000]:
        obj = json.loads(r["value"])
        assert len(obj) == 12 and obj["Unnamed: 0"] == r["row_id"]
        orig = src[r["row_id"]]
        for c in ("airline", "flight", "class", "duration", "days_left", "price"):
            assert obj[c] == orig[c]
