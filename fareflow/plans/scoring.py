"""Stream scoring in batch form, and the monitor's summaries of scored results.

The scorer reads decoded, first-seen-encoded messages in offset order.  A
message is eligible when its row id, 8 codes, duration, days_left and price
are all present; redeliveries count again.  For each eligible message it
refits least squares on all eligible history including the message and
predicts its price, so the first message predicts itself.  The same
functions score a micro-batch in the streaming job (``streaming.scoring``)
from the state left by earlier batches, so batch and stream agree.

Monitor summaries (counts per airline, price histogram, last results,
series, running and per-airline errors) are plain aggregates and blocked
prefix scans over the scored results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.json_codec import to_json_object
from fareflow.operators.expanding import expanding_least_squares, fit_state
from fareflow.operators.ordering import positions, running_aggregates
from fareflow.operators.regression import fit_least_squares
from fareflow.plans.fares import dedupe_rows, fares
from fareflow.operators.encoding import apply_codes, first_seen_table, table_sizes
from fareflow.plans.messages import message_decode, stream_encode_messages
from fareflow.session import checkpointed
from fareflow.sources.tables import read_table
from fareflow.spec import FARES

CODES = [c + "_code" for c in FARES.categorical]
STREAM_FEATURES = [FARES.key, *CODES, *FARES.numeric]


def eligible(encoded: DataFrame, features=STREAM_FEATURES) -> DataFrame:
    cond = F.col(FARES.target).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return encoded.where(cond)


def score_encoded(encoded: DataFrame, include_current: bool = True, initial_state: DataFrame | None = None,
                  **kw) -> tuple[DataFrame, DataFrame]:
    """Score encoded messages with an expanding fit; returns (results, final state)."""
    scored, final = expanding_least_squares(
        eligible(encoded), STREAM_FEATURES, FARES.target, "msg_offset", keep=["airline"],
        include_current=include_current, initial_state=initial_state, **kw)
    return as_results(scored), final


def as_results(scored: DataFrame) -> DataFrame:
    err = F.col(FARES.target) - F.col("prediction")
    return scored.select("msg_offset", F.col(FARES.target).alias("true_value"),
                         F.col("prediction").alias("predicted_value"),
                         (err * err).alias("squared_error"), "airline")


def first_seen_table_for(spark: SparkSession, root: str) -> DataFrame:
    """The feed's first-seen dictionary (column_name, value, code, first)."""
    return first_seen_table(message_decode(spark, root), FARES.categorical, "msg_offset")


def scored_results(spark: SparkSession, root: str) -> DataFrame:
    """Scored results of the whole feed (batch form of the stream scorer).

    The results are checkpointed: like a results topic, they are computed
    once and then read by every monitor summary.
    """
    return checkpointed(score_encoded(stream_encode_messages(spark, root))[0])


AIRLINE_FEATURES = [FARES.key, *[c for c in CODES if c != "airline_code"], *FARES.numeric]


def score_by_airline(encoded: DataFrame, initial_state: DataFrame | None = None,
                     **kw) -> tuple[DataFrame, DataFrame]:
    """Per-airline expanding fits (airline text exact, null its own group)."""
    rows = eligible(encoded, STREAM_FEATURES)
    scored, final = expanding_least_squares(rows, AIRLINE_FEATURES, FARES.target, "msg_offset",
                                            within=["airline"], initial_state=initial_state, **kw)
    err = F.col(FARES.target) - F.col("prediction")
    return scored.select("msg_offset", "airline", F.col(FARES.target).alias("true_value"),
                         F.col("prediction").alias("predicted_value"),
                         (err * err).alias("squared_error")), final


def score_by_airline_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-airline models refitted on that airline's history including each message."""
    return score_by_airline(stream_encode_messages(spark, root))[0]


def out_of_sample_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of out-of-sample scoring (a fit on strictly earlier messages only)."""
    res, _ = score_encoded(stream_encode_messages(spark, root), include_current=False)
    return res.select("msg_offset", "true_value", "predicted_value", "squared_error")


def expanding_price_fit(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the scorer over the fare export, in row_id order, on duration and days_left."""
    rows = dedupe_rows(fares(spark, root)).where(
        F.col("duration").isNotNull() & F.col("days_left").isNotNull() & F.col("price").isNotNull())
    scored, _ = expanding_least_squares(rows, list(FARES.numeric), FARES.target, FARES.key)
    err = F.col(FARES.target) - F.col("prediction")
    return scored.select(FARES.key, F.col(FARES.target).cast("int").alias("price"), "prediction",
                         (err * err).alias("squared_error"))


def first_seen_encode_fares(spark: SparkSession, root: str) -> DataFrame:
    """First-appearance codes of the fare export's category columns in row_id order.

    Exact repeated rows count once; a value's code is the number of distinct
    values of its column first seen at a lower row_id; null stays null.
    """
    rows = dedupe_rows(fares(spark, root))
    table = checkpointed(first_seen_table(rows, FARES.categorical, FARES.key))
    coded = apply_codes(rows, table, FARES.categorical, suffix="_code", sizes=table_sizes(table))
    return coded.select(FARES.key, *[F.col(c + "_code").cast("int").alias(c + "_code") for c in FARES.categorical],
                        *FARES.numeric, FARES.target)


FIRST_SEEN_ENCODE_FARES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM fares), "
    + ", ".join(
        f"f_{c} AS (SELECT {c} AS v, CAST(row_number() OVER (ORDER BY min(row_id)) - 1 AS INTEGER) AS code "
        f"FROM d WHERE {c} IS NOT NULL GROUP BY {c})" for c in FARES.categorical)
    + " SELECT d.row_id, "
    + ", ".join(f"f_{c}.code AS {c}_code" for c in FARES.categorical)
    + ", d.duration, d.days_left, d.price FROM d "
    + " ".join(f"LEFT JOIN f_{c} ON d.{c} = f_{c}.v" for c in FARES.categorical))


SEED_FEATURES = [FARES.key, *FARES.categorical, *FARES.numeric]


def seed_rows(seed: DataFrame) -> DataFrame:
    """Pre-encoded seed rows under the scorer's feature names (codes as ``<column>_code``)."""
    return seed.select(FARES.key, *[F.col(c).alias(c + "_code") for c in FARES.categorical],
                       *FARES.numeric, FARES.target)


def warm_start_state(seed: DataFrame) -> DataFrame:
    """The scorer's state after the seed rows: pass as ``initial_state`` to count them as history."""
    return fit_state(seed_rows(seed), STREAM_FEATURES, FARES.target, FARES.key)


def warm_start_model(spark: SparkSession, root: str) -> DataFrame:
    """The seed model fitted on the pre-encoded seed rows before the first message."""
    seed = read_table(spark, root, "seed_fares")
    model = fit_least_squares(seed, SEED_FEATURES, FARES.target)
    return model.terms(spark)


# Monitor summaries over scored results (msg_offset, true_value, predicted_value,
# squared_error, airline).

def airline_counts(results: DataFrame) -> DataFrame:
    return (results.where(F.col("airline").isNotNull()).groupBy("airline")
            .agg(F.count(F.lit(1)).alias("n")))


def airline_prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scored results per airline, for the monitor's bar chart."""
    return airline_counts(valid_results(scored_results(spark, root)))


def price_histogram(results: DataFrame, bins: int = 15, col: str = "true_value",
                    weight: str | None = None) -> DataFrame:
    """Equal-width histogram between the smallest and largest value; empty bins are 0.

    With ``weight`` a row stands for that many equal ones.
    """
    spark = results.sparkSession
    rng = results.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n"))
    lo = F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo"))
    hi = F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi"))
    # One scalar subquery gives both edges of the range.
    edges = rng.select(F.struct(lo.alias("lo"), ((hi - lo) / bins).alias("w"))).scalar()
    lo_s = edges.getField("lo")
    w_s = edges.getField("w")
    binned = (results.where(F.col(col).isNotNull())
              .select(F.least(F.floor((F.col(col) - lo_s) / w_s), F.lit(bins - 1)).cast("int").alias("bin"),
                      (F.col(weight) if weight else F.lit(1)).alias("n"))
              .groupBy("bin").agg(F.sum("n").alias("n")))
    # The bin index range is fixed by the requested number of bins.
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(binned, "bin", "left")
            .select("bin", (lo_s + F.col("bin") * w_s).alias("lower"),
                    (lo_s + (F.col("bin") + 1) * w_s).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .where(lo_s.isNotNull()))


def true_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of true prices of scored results in 15 equal-width bins."""
    return price_histogram(valid_results(scored_results(spark, root)))


def latest_rows(results: DataFrame, n: int = 5) -> DataFrame:
    """The n most recent results, oldest first, with positions 0..n-1."""
    last = results.orderBy(F.col("msg_offset").desc()).limit(n)
    return last.select(
        (F.row_number().over(Window.orderBy("msg_offset")) - 1).cast("int").alias("position"),
        "msg_offset", "true_value", "predicted_value")


def latest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The five most recent scored results, oldest first."""
    return latest_rows(valid_results(scored_results(spark, root)))


def series(results: DataFrame) -> DataFrame:
    """Results with their dense 0-based arrival position."""
    return positions(results, "msg_offset")


def prediction_series(spark: SparkSession, root: str) -> DataFrame:
    """True and predicted price by arrival position."""
    s = series(valid_results(scored_results(spark, root)))
    return s.select("position", "msg_offset", "true_value", "predicted_value",
                    (F.col("true_value") - F.col("predicted_value")).alias("error"))


def squared_error_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-message squared error by arrival position."""
    s = series(valid_results(scored_results(spark, root)))
    return s.select("position", "msg_offset", "squared_error")


def running_errors(results: DataFrame) -> DataFrame:
    base = results.withColumn("__ae", F.abs(F.col("true_value") - F.col("predicted_value")))
    run = running_aggregates(base, "msg_offset", {"n": ("count", "msg_offset"),
                                                  "__se": ("sum", "squared_error"),
                                                  "__sae": ("sum", "__ae")})
    return run.select("msg_offset", F.col("n").cast("long").alias("n"),
                      (F.col("__se") / F.col("n")).alias("running_mse"),
                      (F.col("__sae") / F.col("n")).alias("running_mae"))


def running_error_series(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative MSE and MAE of the scorer after each scored message."""
    return running_errors(valid_results(scored_results(spark, root)))


def errors_by_airline(results: DataFrame) -> DataFrame:
    err = F.col("true_value") - F.col("predicted_value")
    return results.groupBy("airline").agg(F.count(F.lit(1)).alias("n"),
                                          F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))


def stream_error_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Error of the stream scorer per airline (null airline is its own group)."""
    return errors_by_airline(valid_results(scored_results(spark, root)))


def hourly_errors(results: DataFrame, decoded: DataFrame) -> DataFrame:
    """Scorer error per hour of send time: scored messages, MSE and MAE."""
    sent = decoded.select("msg_offset", "sent_at")
    err = F.col("true_value") - F.col("predicted_value")
    return (valid_results(results).join(sent, "msg_offset", "inner")
            .groupBy(F.window("sent_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("scored"), F.avg(err * err).alias("mse"),
                 F.avg(F.abs(err)).alias("mae"))
            .select(F.col("w.start").alias("window_start"), "scored", "mse", "mae"))


def stream_hourly_error(spark: SparkSession, root: str) -> DataFrame:
    """Error of the stream scorer per hour of send time, to watch the model drift."""
    return hourly_errors(scored_results(spark, root), message_decode(spark, root))


RESULT_TOPIC = "model_results"
METRIC_TOPIC = "metrics"


def fanout(results: DataFrame) -> DataFrame:
    """Each score as two messages: a full result and an error-only metric."""
    full = results.select(
        F.lit(RESULT_TOPIC).alias("topic"), "msg_offset", F.lit("1").alias("msg_key"),
        to_json_object([("true_value", "true_value"), ("predicted_value", "predicted_value"),
                        ("metric_rmse", "squared_error"), ("airline", "airline")]).alias("value"))
    metric = results.select(
        F.lit(METRIC_TOPIC).alias("topic"), "msg_offset", F.lit("1").alias("msg_key"),
        to_json_object([("MSE", "squared_error")]).alias("value"))
    return full.unionByName(metric)


def score_fanout_messages(spark: SparkSession, root: str) -> DataFrame:
    """Result and metric messages for every scored message."""
    return fanout(scored_results(spark, root))


RESULT_MESSAGE_SCHEMA = "true_value double, predicted_value double, metric_rmse double, airline string"


def read_results(messages: DataFrame) -> DataFrame:
    """Scored results read back from result messages (topic, msg_offset, value)."""
    parsed = F.from_json("value", RESULT_MESSAGE_SCHEMA)
    return (messages.where(F.col("topic") == RESULT_TOPIC)
            .select("msg_offset", parsed.alias("m"))
            .select("msg_offset", "m.true_value", "m.predicted_value",
                    F.col("m.metric_rmse").alias("squared_error"), "m.airline"))


def valid_results(results: DataFrame) -> DataFrame:
    """Results carrying both a true and a predicted value."""
    return results.where(F.col("true_value").isNotNull() & F.col("predicted_value").isNotNull())


def valid_scored_results(spark: SparkSession, root: str) -> DataFrame:
    """Published results read back from the results topic, both values present."""
    back = read_results(fanout(scored_results(spark, root)))
    return valid_results(back).select("msg_offset", "true_value", "predicted_value", "airline")


def dashboard(results: DataFrame) -> DataFrame:
    """One snapshot of every monitor panel in long form.

    panel, position, label, value, value2: the prediction lines (true and
    predicted by position), the last five rows, the price histogram (bin
    lower edge and count), the airline counts and the squared-error series.
    """
    valid = valid_results(results)
    s = series(valid)
    lines = s.select(F.lit("prediction_lines").alias("panel"), "position", F.lit(None).cast("string").alias("label"),
                     F.col("true_value").alias("value"), F.col("predicted_value").alias("value2"))
    last = latest_rows(valid).select(F.lit("latest").alias("panel"), F.col("position").cast("long"),
                                     F.col("msg_offset").cast("string").alias("label"),
                                     F.col("true_value").alias("value"), F.col("predicted_value").alias("value2"))
    hist = price_histogram(valid).select(F.lit("price_histogram").alias("panel"), F.col("bin").cast("long").alias("position"),
                                         F.lit(None).cast("string").alias("label"),
                                         F.col("lower").alias("value"), F.col("n").cast("double").alias("value2"))
    counts = airline_counts(valid).select(F.lit("airline_counts").alias("panel"), F.lit(None).cast("long").alias("position"),
                                          F.col("airline").alias("label"), F.col("n").cast("double").alias("value"),
                                          F.lit(None).cast("double").alias("value2"))
    errs = s.select(F.lit("squared_error").alias("panel"), "position", F.lit(None).cast("string").alias("label"),
                    F.col("squared_error").alias("value"), F.lit(None).cast("double").alias("value2"))
    return lines.unionByName(last).unionByName(hist).unionByName(counts).unionByName(errs)


def stream_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Live monitoring page over scored results, as one long table of panels."""
    return dashboard(scored_results(spark, root))
