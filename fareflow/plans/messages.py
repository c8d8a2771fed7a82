"""The raw fare topic: decoding, quarantine, feed health and live summaries.

A message is one fare as a JSON object, with its offset (arrival order),
producer key and send time.  Decoding keeps every message whose payload is a
JSON object; the rest go to quarantine, so together they account for every
message exactly once.  Order-dependent measures (late messages, sessions)
use the blocked prefix scans of ``operators.ordering`` so that neither the
whole feed nor one busy producer is ever processed in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.json_codec import (is_object, json_double, json_integral, json_text,
                                           parse_object)
from fareflow.operators.encoding import apply_codes, first_seen_table, table_sizes
from fareflow.operators.ordering import running_aggregates
from fareflow.session import checkpointed
from fareflow.sources.tables import read_table
from fareflow.spec import FARES

# Keys of a fare message, in the order producers write them.
MESSAGE_KEYS = (FARES.message_id_key, *FARES.categorical, *FARES.numeric, FARES.target)
MESSAGE_COLUMNS = ("msg_offset", "producer_key", "sent_at")


def raw_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_messages")


def with_parsed(df: DataFrame, payload: str = "payload") -> DataFrame:
    return df.withColumn("__msg", parse_object(payload, MESSAGE_KEYS))


def decode_fields(parsed: str = "__msg") -> list[F.Column]:
    """Typed fare fields from a parsed message struct."""
    p = F.col(parsed)
    out = [json_integral(p.getField(FARES.message_id_key), "bigint").alias(FARES.key)]
    out += [json_text(p.getField(c)).alias(c) for c in FARES.categorical]
    out += [json_double(p.getField("duration")).alias("duration"),
            json_integral(p.getField("days_left")).alias("days_left"),
            json_integral(p.getField(FARES.target)).alias(FARES.target)]
    return out


def decode_messages(raw: DataFrame) -> DataFrame:
    """Messages whose payload is a JSON object, as typed fare rows.

    A missing key, JSON null or NaN gives null; extra keys are ignored.
    """
    return well_formed(with_parsed(raw))


def well_formed(parsed: DataFrame) -> DataFrame:
    """Typed fare rows of the messages in ``parsed`` (see ``with_parsed``) that are JSON objects."""
    return parsed.where(is_object(F.col("__msg"))).select(*MESSAGE_COLUMNS, *decode_fields())


def quarantine_messages(raw: DataFrame) -> DataFrame:
    """Messages whose payload is not a JSON object, unchanged."""
    return malformed(with_parsed(raw))


def sorted_out(parsed: DataFrame) -> DataFrame:
    """All messages in ``parsed`` as typed fare rows, with ``well_formed``: whether each is a JSON object.

    ``payload`` stays only where it is none, so a batch that is kept takes far
    less room than with its payloads and their parsed texts.
    """
    good = is_object(F.col("__msg"))
    return parsed.select(*MESSAGE_COLUMNS, *decode_fields(), good.alias("well_formed"),
                         F.when(~good, F.col("payload")).alias("payload"))


def malformed(parsed: DataFrame) -> DataFrame:
    """The other messages in ``parsed``, unchanged."""
    return parsed.where(~is_object(F.col("__msg")) | F.col("__msg").isNull()).select(
        "msg_offset", "producer_key", "payload")


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every well-formed raw message."""
    return decode_messages(raw_messages(spark, root))


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages set aside because their payload is not a JSON object."""
    return quarantine_messages(raw_messages(spark, root))


def dedupe_redeliveries(raw: DataFrame) -> DataFrame:
    """First delivery of each send (producer, send time, payload)."""
    return (raw.groupBy("producer_key", "sent_at", "payload")
            .agg(F.min("msg_offset").alias("msg_offset"))
            .select("msg_offset", "producer_key", "sent_at", "payload"))


def message_redelivery_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Drop redelivered messages, keeping the first delivery of each send."""
    return dedupe_redeliveries(raw_messages(spark, root))


def late_message_rows(raw: DataFrame, tolerance_seconds: float = 60.0) -> DataFrame:
    """Messages sent more than ``tolerance_seconds`` before the latest earlier send."""
    scanned = running_aggregates(raw.select("msg_offset", "producer_key", "sent_at"), "msg_offset",
                                 {"__m": ("max", "sent_at")}, inclusive=False)
    lateness = (F.unix_micros(F.col("__m")) - F.unix_micros(F.col("sent_at"))) / F.lit(1e6)
    return (scanned.where(F.col("__m").isNotNull() & (lateness > tolerance_seconds))
            .select("msg_offset", "producer_key", "sent_at", lateness.alias("lateness_seconds")))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages arriving more than a minute behind the latest send time already seen."""
    return late_message_rows(raw_messages(spark, root))


def producer_health_report(raw: DataFrame) -> DataFrame:
    """Per producer: messages, malformed, redelivered, late, first and last send."""
    parsed = with_parsed(raw).withColumn("__bad", (~is_object(F.col("__msg"))
                                                   | F.col("__msg").isNull()).cast("long"))
    base = parsed.groupBy("producer_key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("__bad").alias("malformed"),
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
    redelivered = (raw.groupBy("producer_key", "sent_at", "payload")
                   .agg((F.count(F.lit(1)) - 1).alias("__extra"))
                   .groupBy("producer_key").agg(F.sum("__extra").alias("redelivered")))
    late = (running_aggregates(raw.select("msg_offset", "producer_key", "sent_at"), "msg_offset",
                               {"__m": ("max", "sent_at")}, within=["producer_key"], inclusive=False)
            .groupBy("producer_key")
            .agg(F.sum((F.col("sent_at") < F.col("__m")).cast("long")).alias("late")))
    return (base.join(redelivered, "producer_key", "left").join(late, "producer_key", "left")
            .select("producer_key", "messages",
                    F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"),
                    F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered"),
                    F.coalesce("late", F.lit(0)).cast("long").alias("late"),
                    "first_sent", "last_sent"))


def producer_health(spark: SparkSession, root: str) -> DataFrame:
    """Feed health per producer."""
    return producer_health_report(raw_messages(spark, root))


def sessionize(raw: DataFrame, gap_seconds: float = 30.0) -> DataFrame:
    """Activity sessions per producer: runs of sends with no gap over ``gap_seconds``.

    Messages are first counted per (producer, send time), so repeated times
    collapse before any shuffle; the gaps and the running session number are
    blocked prefix scans over send time, so a busy producer is split.
    """
    times = (raw.groupBy("producer_key", "sent_at").agg(F.count(F.lit(1)).alias("__n"))
             .withColumn("__t", F.unix_micros("sent_at")))
    prev = running_aggregates(times, "__t", {"__prev": ("max", "__t")},
                              within=["producer_key"], inclusive=False)
    flagged = prev.withColumn("__new", (F.col("__prev").isNull()
                                        | ((F.col("__t") - F.col("__prev")) > int(gap_seconds * 1e6)))
                              .cast("long"))
    numbered = running_aggregates(flagged, "__t", {"__session": ("sum", "__new")},
                                  within=["producer_key"], inclusive=True)
    return (numbered.groupBy("producer_key", "__session")
            .agg(F.min("sent_at").alias("session_start"), F.max("sent_at").alias("session_end"),
                 F.sum("__n").cast("long").alias("messages"))
            .drop("__session"))


def producer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per producer."""
    return sessionize(raw_messages(spark, root))


def feed_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages per producer per minute of send time."""
    return (raw_messages(spark, root)
            .groupBy("producer_key", F.date_trunc("minute", "sent_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages")))


def hourly_price_windows(decoded: DataFrame) -> DataFrame:
    """Hourly tumbling windows of send time over priced messages."""
    return (decoded.where(F.col("price").isNotNull())
            .groupBy(F.window("sent_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("price").alias("avg_price"),
                 F.max("price").alias("max_price"))
            .select(F.col("w.start").alias("window_start"), "messages", "avg_price", "max_price"))


def hourly_stream_price_window(spark: SparkSession, root: str) -> DataFrame:
    """Hourly windows of the message feed: priced message count, average and maximum price."""
    return hourly_price_windows(message_decode(spark, root))


def stream_distinct_flights_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct flight codes on the feed (HyperLogLog++)."""
    return (message_decode(spark, root).where(F.col("flight").isNotNull())
            .agg(F.approx_count_distinct("flight", rsd).cast("long").alias("distinct_flights")))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def stream_price_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of message prices, one row per quantile."""
    q = (message_decode(spark, root).where(F.col("price").isNotNull())
         .agg(F.percentile_approx("price", list(QUANTILES), accuracy).alias("__q")))
    return q.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("__q").alias("price"))).alias("e")
    ).select(F.col("e.q").alias("q"), F.col("e.price").cast("int").alias("price"))


def first_seen_codes(spark: SparkSession, root: str) -> DataFrame:
    """Category dictionary of the feed: each value with its first-appearance code."""
    table = first_seen_table(message_decode(spark, root), FARES.categorical, "msg_offset")
    return table.select("column_name", "value", "code", F.col("first").alias("first_offset"))


def encode_messages(decoded: DataFrame, table: DataFrame) -> DataFrame:
    """Decoded messages with first-seen codes (``<column>_code``) for the 8 fields.

    One join per field against that field's dictionary.  The dictionary is
    checkpointed (it is the encoder's state) and its per-field sizes counted;
    fields with a dictionary under the broadcast bound are broadcast, larger
    ones are joined with a shuffle.
    """
    table = checkpointed(table)
    return apply_codes(decoded, table, FARES.categorical, suffix="_code", sizes=table_sizes(table))


def stream_encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages with their first-seen category codes."""
    decoded = message_decode(spark, root)
    table = first_seen_table(decoded, FARES.categorical, "msg_offset")
    return encode_messages(decoded, table)


# SQL statements of the results above, over a view named raw_messages.
# DuckDB's JSON reader rejects NaN, so the statements first read NaN as null.
_PARSED = (r"SELECT *, CASE WHEN json_valid(x) THEN x END AS j FROM "
           r"(SELECT *, regexp_replace(payload, ':\s*-?NaN', ': null', 'g') AS x FROM raw_messages)")
_IS_OBJECT = "coalesce(json_type(j) = 'OBJECT', false)"


def _sql_integral(key: str, kind: str) -> str:
    d = f"TRY_CAST(json_extract_string(j, '$.\"{key}\"') AS DOUBLE)"
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS {kind}) END"


_DECODED = (f"SELECT msg_offset, producer_key, sent_at, "
            f"{_sql_integral(FARES.message_id_key, 'BIGINT')} AS row_id, "
            + ", ".join(f"json_extract_string(j, '$.{c}') AS {c}" for c in FARES.categorical)
            + ", TRY_CAST(json_extract_string(j, '$.duration') AS DOUBLE) AS duration, "
            f"{_sql_integral('days_left', 'INTEGER')} AS days_left, "
            f"{_sql_integral('price', 'INTEGER')} AS price "
            f"FROM ({_PARSED}) WHERE {_IS_OBJECT}")

MESSAGE_DECODE_SQL = _DECODED

MESSAGE_QUARANTINE_SQL = (f"SELECT msg_offset, producer_key, payload FROM ({_PARSED}) "
                          f"WHERE NOT {_IS_OBJECT}")

MESSAGE_REDELIVERY_DEDUPE_SQL = """
SELECT min(msg_offset) AS msg_offset, producer_key, sent_at, payload
FROM raw_messages GROUP BY producer_key, sent_at, payload
"""

LATE_MESSAGES_SQL = """
SELECT msg_offset, producer_key, sent_at, (epoch_us(m) - epoch_us(sent_at)) / 1e6 AS lateness_seconds
FROM (SELECT *, max(sent_at) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM raw_messages)
WHERE m IS NOT NULL AND (epoch_us(m) - epoch_us(sent_at)) / 1e6 > 60
"""

PRODUCER_HEALTH_SQL = f"""
WITH p AS ({_PARSED}),
r AS (SELECT producer_key, sum(c - 1) AS redelivered
      FROM (SELECT producer_key, count(*) AS c FROM raw_messages GROUP BY producer_key, sent_at, payload)
      GROUP BY producer_key),
l AS (SELECT producer_key, count(*) FILTER (WHERE sent_at < m) AS late
      FROM (SELECT producer_key, sent_at, max(sent_at) OVER (PARTITION BY producer_key ORDER BY msg_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM raw_messages)
      GROUP BY producer_key)
SELECT producer_key, count(*) AS messages, count(*) FILTER (WHERE NOT {_IS_OBJECT}) AS malformed,
       any_value(r.redelivered) AS redelivered, any_value(l.late) AS late,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM p JOIN r USING (producer_key) JOIN l USING (producer_key)
GROUP BY producer_key
"""

PRODUCER_SESSIONS_SQL = """
WITH t AS (SELECT producer_key, sent_at, count(*) AS n FROM raw_messages GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN lag(sent_at) OVER w IS NULL
                       OR epoch_us(sent_at) - epoch_us(lag(sent_at) OVER w) > 30000000 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY producer_key ORDER BY sent_at)),
g AS (SELECT *, sum(s) OVER (PARTITION BY producer_key ORDER BY sent_at) AS sid FROM f)
SELECT producer_key, min(sent_at) AS session_start, max(sent_at) AS session_end, sum(n) AS messages
FROM g GROUP BY producer_key, sid
"""

FEED_RATE_PER_MINUTE_SQL = """
SELECT producer_key, date_trunc('minute', sent_at) AS minute, count(*) AS messages
FROM raw_messages GROUP BY 1, 2
"""

HOURLY_STREAM_PRICE_WINDOW_SQL = f"""
SELECT date_trunc('hour', sent_at) AS window_start, count(*) AS messages, avg(price) AS avg_price,
       max(price) AS max_price
FROM ({_DECODED}) WHERE price IS NOT NULL GROUP BY 1
"""

FIRST_SEEN_CODES_SQL = f"""
WITH d AS ({_DECODED}),
l AS (UNPIVOT (SELECT msg_offset, {", ".join(FARES.categorical)} FROM d)
      ON {", ".join(FARES.categorical)} INTO NAME column_name VALUE value),
f AS (SELECT column_name, value, min(msg_offset) AS first_offset FROM l
      WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_offset) - 1 AS INTEGER) AS code,
       first_offset
FROM f
"""


def envelope(encoded: DataFrame) -> DataFrame:
    """Each message with its original record and its encoded copy nested side by side.

    not_transformed holds the decoded fields as received; transformed holds
    the same record with category values replaced by their codes.
    """
    original = F.struct(F.col(FARES.key).alias(FARES.message_id_key),
                        *[F.col(c) for c in FARES.categorical],
                        *[F.col(c) for c in FARES.numeric], F.col(FARES.target))
    coded = F.struct(F.col(FARES.key).alias(FARES.message_id_key),
                     *[F.col(c + "_code").alias(c) for c in FARES.categorical],
                     *[F.col(c) for c in FARES.numeric], F.col(FARES.target))
    return encoded.select("msg_offset", original.alias("not_transformed"), coded.alias("transformed"))


def envelope_json(encoded: DataFrame) -> DataFrame:
    """The envelope as keyed JSON messages for the processing topic."""
    env = envelope(encoded)
    return env.select("msg_offset", F.lit("1").alias("key"),
                      F.to_json(F.struct("not_transformed", "transformed"),
                                {"ignoreNullFields": "false"}).alias("value"))
