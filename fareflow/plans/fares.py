"""Descriptive analytics over the fare export.

Each job takes the session and the folder holding the ``fares`` table and
returns a DataFrame.  Groups compare text exactly (case, white space and
Unicode form matter) and treat null as a group of its own unless a job says
otherwise.  Every aggregate runs with map-side partial aggregation, so a hot
flight or route is combined before the shuffle.

Where a job's result can be stated in SQL, the statement is kept here as a
constant over a view named ``fares``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.hashing import split_label
from fareflow.functions.json_codec import to_json_object
from fareflow.operators.encoding import fit_frequency_codes, long_values
from fareflow.operators.scaling import scaling_stats
from fareflow.session import work_dir
from fareflow.sources.tables import read_table
from fareflow.spec import FARES


def fares(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fares")


def model_rows(df: DataFrame) -> DataFrame:
    """Rows a price model can use: duration, days_left and price present."""
    return df.where(F.col("duration").isNotNull() & F.col("days_left").isNotNull()
                    & F.col("price").isNotNull())


AIRLINE_CLASS_PRICE_STATS_SQL = """
SELECT airline, class, count(*) AS n, avg(price) AS avg_price,
       avg(duration) AS avg_duration, avg(days_left) AS avg_days_left
FROM fares GROUP BY airline, class
"""


def airline_class_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average price, duration and lead time per airline and class."""
    return (fares(spark, root).groupBy("airline", "class")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("price").alias("avg_price"),
                 F.avg("duration").alias("avg_duration"),
                 F.avg("days_left").alias("avg_days_left")))


DAYS_LEFT_PRICE_CURVE_SQL = """
SELECT class, days_left, count(*) AS n, avg(price) AS avg_price
FROM fares WHERE days_left IS NOT NULL AND price IS NOT NULL
GROUP BY class, days_left
"""


def days_left_price_curve(spark: SparkSession, root: str) -> DataFrame:
    """Average price by days left before departure, per class."""
    return (fares(spark, root)
            .where(F.col("days_left").isNotNull() & F.col("price").isNotNull())
            .groupBy("class", "days_left")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price")))


DAYS_LEFT_PRICE_FIT_SQL = """
SELECT count(*) AS n, regr_slope(price, days_left) AS slope,
       regr_intercept(price, days_left) AS intercept,
       power(corr(price, days_left), 2) AS r2
FROM fares WHERE days_left IS NOT NULL AND price IS NOT NULL
"""


def days_left_price_fit(spark: SparkSession, root: str) -> DataFrame:
    """One least-squares line of price on days_left, with R^2."""
    return (fares(spark, root)
            .where(F.col("days_left").isNotNull() & F.col("price").isNotNull())
            .agg(F.count(F.lit(1)).alias("n"),
                 F.regr_slope("price", "days_left").alias("slope"),
                 F.regr_intercept("price", "days_left").alias("intercept"),
                 F.pow(F.corr("price", "days_left"), 2).alias("r2")))


PER_AIRLINE_DURATION_FIT_SQL = """
SELECT airline, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(duration) > 0 THEN regr_slope(price, duration) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(duration) > 0 THEN regr_intercept(price, duration) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(duration) > 0 THEN power(corr(price, duration), 2) END AS r2
FROM fares WHERE airline IS NOT NULL AND duration IS NOT NULL AND price IS NOT NULL
GROUP BY airline
"""


def per_airline_duration_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-airline simple regression of price on duration."""
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop("duration") > 0)
    return (fares(spark, root)
            .where(F.col("airline").isNotNull() & F.col("duration").isNotNull()
                   & F.col("price").isNotNull())
            .groupBy("airline")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.when(ok, F.regr_slope("price", "duration")).alias("slope"),
                 F.when(ok, F.regr_intercept("price", "duration")).alias("intercept"),
                 F.when(ok, F.pow(F.corr("price", "duration"), 2)).alias("r2")))


DUPLICATE_ROW_IDS_SQL = """
SELECT row_id, count(*) AS copies FROM fares GROUP BY row_id HAVING count(*) > 1
"""


def duplicate_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fare ids exported more than once, with their number of rows."""
    return (fares(spark, root).groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DEDUPE_FARES_SQL = "SELECT DISTINCT * FROM fares"


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal to nulls."""
    return df.dropDuplicates()


def dedupe_fares(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Remove exact re-exported copies and write the deduplicated table."""
    path = out_path or work_dir(spark, "dedupe_fares")
    dedupe_rows(fares(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column.

    Values are counted in long form, (column, value) pairs aggregated with
    partial aggregation, instead of one exact distinct count per column.
    """
    cols = df.columns
    counts = (long_values(df, cols).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    return (counts.groupBy("column_name")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
                  .cast("long").alias("nulls"),
                 F.count("value").alias("distinct_values")))


FARE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM fares"
    for c in FARES.columns)


def fare_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the fare export."""
    return profile_columns(fares(spark, root))


ROUTE_PRICE_STATS_SQL = """
SELECT source_city, destination_city, class, count(*) AS n, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, stddev_samp(price) AS sd_price
FROM fares WHERE price IS NOT NULL GROUP BY source_city, destination_city, class
"""


def route_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Price statistics per route and class."""
    return (fares(spark, root).where(F.col("price").isNotNull())
            .groupBy("source_city", "destination_city", "class")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.stddev_samp("price").alias("sd_price")))


def route_price_quantiles_approx(spark: SparkSession, root: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of price per route.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost does
    not grow with group size; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (fares(spark, root)
            .where(F.col("source_city").isNotNull() & F.col("destination_city").isNotNull()
                   & F.col("price").isNotNull())
            .groupBy("source_city", "destination_city")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("source_city", "destination_city", "n",
                    F.col("__q")[0].cast("int").alias("p50"),
                    F.col("__q")[1].cast("int").alias("p90")))


def flights_per_airline_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct flight codes per airline (HyperLogLog++)."""
    return (fares(spark, root).where(F.col("flight").isNotNull())
            .groupBy("airline")
            .agg(F.approx_count_distinct("flight", rsd).cast("long").alias("flights")))


TOP_FLIGHTS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, flight) AS INTEGER) AS rank, flight, n,
       n / (SELECT count(*) FROM fares) AS share
FROM (SELECT flight, count(*) AS n FROM fares WHERE flight IS NOT NULL GROUP BY flight)
ORDER BY n DESC, flight LIMIT 10
"""


def top_flights_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k flight codes with the most fares and their share of all rows."""
    df = fares(spark, root)
    total = df.select(F.count(F.lit(1))).scalar()
    top = (df.where(F.col("flight").isNotNull()).groupBy("flight")
           .agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("flight")).limit(k))
    w = Window.orderBy(F.col("n").desc(), F.col("flight"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "flight", "n",
                      (F.col("n") / total).alias("share"))


TOP_ROUTES_BY_AVG_PRICE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, source_city, destination_city) AS INTEGER) AS rank,
       source_city, destination_city, n, avg_price
FROM (SELECT source_city, destination_city, count(*) AS n, avg(price) AS avg_price
      FROM fares WHERE source_city IS NOT NULL AND destination_city IS NOT NULL AND price IS NOT NULL
      GROUP BY source_city, destination_city)
ORDER BY avg_price DESC, source_city, destination_city LIMIT 10
"""


def top_routes_by_avg_price(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k routes with the highest average price."""
    order = [F.col("avg_price").desc(), F.col("source_city"), F.col("destination_city")]
    top = (fares(spark, root)
           .where(F.col("source_city").isNotNull() & F.col("destination_city").isNotNull()
                  & F.col("price").isNotNull())
           .groupBy("source_city", "destination_city")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "source_city", "destination_city", "n", "avg_price")


PRICE_OUTLIERS_BY_ROUTE_SQL = """
WITH r AS (SELECT * FROM fares WHERE source_city IS NOT NULL AND destination_city IS NOT NULL
                                AND class IS NOT NULL AND price IS NOT NULL),
g AS (SELECT source_city, destination_city, class, avg(price) AS m, stddev_samp(price) AS s, count(*) AS c
      FROM r GROUP BY source_city, destination_city, class)
SELECT r.row_id, r.source_city, r.destination_city, r.class, r.price, (r.price - g.m) / g.s AS z
FROM r JOIN g USING (source_city, destination_city, class)
WHERE g.c >= 2 AND g.s > 0 AND abs(r.price - g.m) > 3 * g.s
"""


def price_outliers_by_route(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Fares priced more than k standard deviations from their route-and-class mean.

    Group statistics are a partial aggregate joined back to the rows, rather
    than a window per group, so a hot route is never sorted in one task.
    """
    keys = ["source_city", "destination_city", "class"]
    rows = (fares(spark, root)
            .where(F.col("source_city").isNotNull() & F.col("destination_city").isNotNull()
                   & F.col("class").isNotNull() & F.col("price").isNotNull()))
    stats = (rows.groupBy(*keys)
             .agg(F.avg("price").alias("__m"), F.stddev_samp("price").alias("__s"),
                  F.count(F.lit(1)).alias("__c"))
             .where((F.col("__c") >= 2) & (F.col("__s") > 0)))
    return (rows.join(stats, keys, "inner")
            .where(F.abs(F.col("price") - F.col("__m")) > F.lit(k) * F.col("__s"))
            .select("row_id", *keys, "price",
                    ((F.col("price") - F.col("__m")) / F.col("__s")).alias("z")))


TIME_SLOT_PRICE_MATRIX_SQL = """
SELECT departure_time, arrival_time, count(*) AS n, avg(price) AS avg_price
FROM fares WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL AND price IS NOT NULL
GROUP BY departure_time, arrival_time
"""


def time_slot_price_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Average price for each pair of departure and arrival day-parts."""
    return (fares(spark, root)
            .where(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()
                   & F.col("price").isNotNull())
            .groupBy("departure_time", "arrival_time")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price")))


CATEGORY_CODE_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, value, n,
       CAST(CASE WHEN value IS NULL THEN (SELECT count(DISTINCT {c}) FROM fares)
            ELSE row_number() OVER (PARTITION BY value IS NULL ORDER BY n DESC, value) - 1 END AS DOUBLE) AS code
FROM (SELECT CAST({c} AS VARCHAR) AS value, count(*) AS n FROM fares GROUP BY 1)"""
    for c in FARES.categorical)


def category_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Fitted state of the frequency encoder over all fare rows."""
    return fit_frequency_codes(fares(spark, root), FARES.categorical).table


PRICE_RANK_LABELS_SQL = """
SELECT price, n, CAST(row_number() OVER (ORDER BY n DESC, CAST(price AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM (SELECT price, count(*) AS n FROM fares WHERE price IS NOT NULL GROUP BY price)
"""


def price_rank_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each price with its frequency rank, ties ordered as decimal text."""
    rows = fares(spark, root).where(F.col("price").isNotNull())
    codes = fit_frequency_codes(rows, ["price"]).table
    return codes.where(F.col("value").isNotNull()).select(
        F.col("value").cast("int").alias("price"), "n", F.col("code").alias("label"))


FEATURE_SCALING_STATS_SQL = """
SELECT 'duration' AS column_name, count(*) AS n, stddev_samp(duration) AS sd,
       CASE WHEN stddev_samp(duration) > 0 THEN 1 / stddev_samp(duration) ELSE 0 END AS factor
FROM fares WHERE duration IS NOT NULL AND days_left IS NOT NULL AND price IS NOT NULL
UNION ALL
SELECT 'days_left', count(*), stddev_samp(days_left),
       CASE WHEN stddev_samp(days_left) > 0 THEN 1 / stddev_samp(days_left) ELSE 0 END
FROM fares WHERE duration IS NOT NULL AND days_left IS NOT NULL AND price IS NOT NULL
"""


def feature_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation and scale factor of duration and days_left."""
    return scaling_stats(model_rows(fares(spark, root)), FARES.numeric)


TRAIN_TEST_ASSIGNMENT_SQL = """
SELECT row_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT
                         < 3221225472 THEN 'train' ELSE 'test' END AS split
FROM fares
"""


def train_test_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 75/25 split of the fare rows by a hash of the id."""
    return fares(spark, root).select(
        "row_id", split_label("row_id", FARES.train_fraction, FARES.seed).alias("split"))


def fare_json_fields() -> list[tuple[str, str]]:
    """Message keys of a fare row: the export's id key, then the 11 columns."""
    return [(FARES.message_id_key, FARES.key)] + [(c, c) for c in FARES.model_columns]


def fare_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each fare row as a JSON message body with the export's key names."""
    return fares(spark, root).select(
        "row_id", to_json_object(fare_json_fields()).alias("value"))
