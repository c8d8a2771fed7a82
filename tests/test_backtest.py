"""The day-by-day backtest equals plain refits with pandas and numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareflow.plans.backtest import backtest, dated_rows
from fareflow.sources.tracking import RunTracker
from fareflow.spec import FARES


def plain(rows: pd.DataFrame) -> dict:
    found = {}
    for day in sorted(rows.day.unique())[1:]:
        train, test = rows[rows.day < day], rows[rows.day == day]

        def features(part):
            columns = [np.ones(len(part))]
            for c in FARES.categorical:
                n = train[c][train[c] != "n"].value_counts()
                rank = {v: i for i, v in enumerate(sorted(n.index, key=lambda v: (-n[v], v)))}
                columns.append(part[c].map(lambda v: rank.get(v, len(rank))).to_numpy(float))
            return np.column_stack([*columns, part.duration, part.days_left])

        x = features(train)
        scale = np.abs(x).max(axis=0)
        beta = np.linalg.lstsq(x / scale, train.price, rcond=None)[0] / scale
        miss = test.price - features(test) @ beta
        found[day] = (len(train), len(test), (miss ** 2).mean(), miss.abs().mean())
    return found


def test_backtest_equals_refits(spark, sf001, tmp_path):
    text = spark.read.parquet(f"{sf001}/landed_fares.parquet")
    found = {r.day: tuple(r)[1:] for r in backtest(text, str(tmp_path / "all")).collect()}
    want = plain(dated_rows(text).toPandas())
    assert list(sorted(found)) == list(want) and len(want) == 6
    for day, row in want.items():
        assert found[day] == pytest.approx(row, rel=1e-6), day
    [run] = RunTracker(spark, str(tmp_path / "all" / "tracking")).runs().collect()
    assert run.metrics[f"mae_{max(want)}"] == found[max(want)][3]

    # Without the last day's files, every earlier row stays as it is.
    first = text.where(~F.col("source_file").contains(str(max(want))))
    assert {r.day: pytest.approx(tuple(r)[1:], rel=1e-9) for r in backtest(first, str(tmp_path / "first")).collect()} == {
        d: r for d, r in found.items() if d != max(want)}
    assert backtest(text.limit(0), str(tmp_path / "none")).count() == 0
