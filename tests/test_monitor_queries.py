"""The monitor's queries as a whole, over a few scored results made up for the test."""

from __future__ import annotations

import pytest

from fareflow.plans import scoring

# Offset, true and predicted price, squared error, airline.
RESULTS = [(30, 100.0, 90.0, 100.0, "A"), (10, 50.0, 53.0, 9.0, "B"), (20, 80.0, None, None, "A"),
           (40, None, 10.0, None, "B"), (50, 70.0, 70.0, 0.0, None), (60, 10.0, 14.0, 16.0, "A")]


@pytest.fixture(autouse=True)
def results(spark, monkeypatch):
    table = spark.createDataFrame(RESULTS, "msg_offset long, true_value double, predicted_value double, "
                                           "squared_error double, airline string")
    monkeypatch.setattr(scoring, "scored_results", lambda *_: table)


def test_squared_errors_in_order_of_arrival(spark):
    got = scoring.squared_error_series(spark, "").orderBy("position").collect()
    assert [tuple(r) for r in got] == [(0, 10, 9.0), (1, 30, 100.0), (2, 50, 0.0), (3, 60, 16.0)]


def test_error_of_each_airline(spark):
    got = {tuple(r) for r in scoring.stream_error_by_airline(spark, "").collect()}
    assert got == {("A", 2, 58.0, 7.0), ("B", 1, 9.0, 3.0), (None, 1, 0.0, 0.0)}


def test_dashboard_has_every_panel(spark):
    rows = scoring.stream_dashboard(spark, "").collect()
    panels = {r["panel"]: sorted((x for x in rows if x["panel"] == r["panel"]), key=lambda x: (x["position"] or 0, x["label"] or ""))
              for r in rows}
    assert len(panels) == 5
    assert [(r["value"], r["value2"]) for r in panels["prediction_lines"]] == [(50, 53), (100, 90), (70, 70), (10, 14)]
    assert [r["label"] for r in panels["latest"]] == ["10", "30", "50", "60"]
    assert len(panels["price_histogram"]) == 15 and sum(r["value2"] for r in panels["price_histogram"]) == 4
