"""Left-out columns, relisted fares and the fare table against pandas and numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.functions.hashing import is_train
from fareflow.plans import drivers, fare_table
from fareflow.plans.fares import model_rows
from fareflow.plans.messages import message_decode, raw_messages
from fareflow.plans.price_model import fit_preparation, holdout_predictions
from fareflow.sources.tracking import RunTracker
from fareflow.spec import FARES


def test_price_drivers_equal_plain_fits(spark, sf0001, tmp_path):
    found = {r.left_out: r for r in drivers.price_drivers(spark, sf0001, str(tmp_path)).collect()}
    rows = model_rows(spark.read.parquet(f"{sf0001}/fares.parquet"))
    prep = fit_preparation(rows)
    data = prep.transform(rows).withColumn("train", is_train(FARES.key, FARES.train_fraction, FARES.seed)).toPandas()
    train, test = data[data.train], data[~data.train]
    whole = found["none"].mse
    for i, c in enumerate((*FARES.categorical, *FARES.numeric, "none")):
        keep = [f for k, f in enumerate(prep.features) if k != i]
        x, t = (np.column_stack([np.ones(len(p)), p[keep]]).astype(float) for p in (train, test))
        miss = test.price - t @ np.linalg.lstsq(x, train.price, rcond=None)[0]
        r = found[c]
        assert (r.mse, r.mae, r.mse_ratio) == pytest.approx(((miss ** 2).mean(), miss.abs().mean(), r.mse / whole), rel=1e-6)
    assert whole == pytest.approx(holdout_predictions(spark, sf0001).agg(F.avg(F.col("residual") ** 2)).first()[0])
    [run] = RunTracker(spark, str(tmp_path)).runs().collect()
    assert len(run.metrics) == 22


def content(row):
    return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_relisted_fares(spark, folder, request):
    root = request.getfixturevalue(folder)
    export = spark.read.parquet(f"{root}/fares.parquet")
    # Half of the fares are listed again: some under new ids, made up here, some under their own.
    batch = export.where("row_id % 2 = 0").withColumn(
        "row_id", F.when(F.col("row_id") % 3 == 0, F.col("row_id")).otherwise(F.col("row_id") + 10 ** 12))
    batch = batch.withColumn("landed_id", F.concat(F.lit("id "), "row_id"))
    columns, known, want = list(FARES.model_columns), {}, {}
    for r in export.toPandas()[["row_id", *columns]].itertuples(index=False):
        known.setdefault(content(r[1:]), set()).add(r[0])
    for r in batch.toPandas()[["landed_id", "row_id", *columns]].itertuples(index=False):
        if r[1] >= 10 ** 12:
            want.setdefault(r[0], {})[content(r[2:])] = known[content(r[2:])]
    found = {r.landed_id: (r.known_row_id, r.known_ids) for r in drivers.known_content(batch, export).collect()}
    assert found == {i: (min(map(min, c.values())), sum(map(len, c.values()))) for i, c in want.items()} and found
    assert drivers.relisted_fares(spark, root).columns == ["landed_id", "known_row_id", "known_ids"]


def test_fare_table_equals_a_replay(spark, sf0001, tmp_path):
    want = {}
    rows = message_decode(spark, sf0001).where("row_id is not null").collect()
    for r in sorted(rows, key=lambda r: (r.sent_at, -r.msg_offset)):
        fare = want.setdefault(r.row_id, dict.fromkeys(FARES.model_columns))
        fare.update({c: r[c] for c in FARES.model_columns if r[c] is not None}, last_sent=r.sent_at)
    n = raw_messages(spark, sf0001).count()
    out = str(tmp_path / "table")
    # Half of the feed, then the rest in batches, then nothing new.
    for upto in (n // 2, n, n):
        topic = lambda: raw_messages(spark, sf0001).where(F.col("msg_offset") < upto)
        found = fare_table.update_fare_table(spark, topic, out, size=400)
    assert found.columns == ["row_id", *FARES.model_columns, "last_sent"]
    assert {r.row_id: {k: v for k, v in r.asDict().items() if k != "row_id"} for r in found.collect()} == want
