"""Lakehouse jobs over a text landing batch: bronze, silver, gold, training.

* bronze   the landed rows unchanged, every column text;
* silver   bronze rows whose days_left, destination_city and flight are
           present (only null counts as missing);
* gold     silver rows with numeric duration, days_left and price (strict
           text rules, see ``functions.numbers``), frequency-coded, scaled,
           with the feature array and the price-rank label;
* training split gold by a hash of the id, fit price on the 10 features,
           record the run and store the model.

Each layer is written as a full replacement and the next layer reads the
stored one.  Rows failing the silver or cast rules are set aside with the
reason in a quarantine table, so every landed row is either in gold or in
quarantine.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.hashing import is_train
from fareflow.functions.numbers import is_numeric_text, to_bigint_id, to_double, to_float, to_int
from fareflow.operators.regression import LinearModel, fit_least_squares
from fareflow.plans.fares import dedupe_rows, fares
from fareflow.plans.price_model import CODE_SUFFIX, fit_preparation, store_price_model, stored_prediction
from fareflow.session import work_dir
from fareflow.sources.layers import read_layer, write_layer
from fareflow.sources.tables import read_csv_text, read_table
from fareflow.sources.tracking import RunTracker
from fareflow.spec import FARES

EXPERIMENT = "Price_prediction"
LANDED_COLUMNS = ("_c0", *FARES.model_columns, "source_file")


def landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_fares")


def silver_filter(df: DataFrame) -> DataFrame:
    """Rows whose required columns are all non-null."""
    cond = None
    for c in FARES.required:
        x = F.col(c).isNotNull()
        cond = x if cond is None else cond & x
    return df.where(cond)


def cast_fare_text(df: DataFrame, duration_type: str = "float") -> DataFrame:
    """Typed numbers from text: duration FLOAT (or DOUBLE), days_left and price INT."""
    dur = to_float("duration") if duration_type == "float" else to_double("duration")
    return df.withColumns({"duration": dur, "days_left": to_int("days_left"),
                           "price": to_int("price")})


def cast_landed_fares(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of the landing batch; malformed numbers become null."""
    src = landed(spark, root)
    typed = cast_fare_text(src)
    return typed.select(to_bigint_id("_c0").alias("row_id"), *FARES.categorical,
                        "duration", "days_left", "price")


def numbers_ok(df: DataFrame) -> F.Column:
    return (to_float("duration").isNotNull() & to_int("days_left").isNotNull()
            & to_int("price").isNotNull())


def rejection_reason() -> F.Column:
    """The first rule a landed row fails, or null when it reaches gold."""
    missing = None
    for c in FARES.required:
        x = F.col(c).isNull()
        missing = x if missing is None else missing | x
    bad = ~(to_float("duration").isNotNull() & to_int("days_left").isNotNull()
            & to_int("price").isNotNull())
    return (F.when(missing, F.lit("missing_required"))
            .when(bad, F.lit("bad_number")))


def landed_fares_quarantine(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Landed rows failing the silver or cast rules, with the reason; written to a table."""
    rejected = (landed(spark, root).withColumn("reason", rejection_reason())
                .where(F.col("reason").isNotNull()).select("_c0", "source_file", "reason"))
    path = out_path or work_dir(spark, "landed_quarantine")
    write_layer(rejected, path)
    return read_layer(spark, path)


def validation_report(df: DataFrame, numeric: tuple[str, ...] = ("duration", "days_left", "price"),
                      key: str = "_c0") -> DataFrame:
    """Data-quality counts: nulls, blanks, malformed numbers and repeated rows.

    One grouping of identical rows gives both the distinct-row count and,
    weighted by each group's size, every per-column count, so the report is
    a single shuffle whatever the number of checks.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__c"))
    w = F.col("__c")
    aggs = [F.sum(w).alias("__rows"), F.count(F.lit(1)).alias("__distinct")]
    checks = []
    for c in cols:
        aggs.append(F.sum(F.when(F.col(c).isNull(), w).otherwise(0)).alias(f"null|{c}"))
        checks.append(("null", c))
    for c in cols:
        if c == key:
            continue
        aggs.append(F.sum(F.when(F.col(c).rlike(r"^\s*$"), w).otherwise(0)).alias(f"blank|{c}"))
        checks.append(("blank", c))
    for c in numeric:
        bad = F.col(c).isNotNull() & ~is_numeric_text(c)
        aggs.append(F.sum(F.when(bad, w).otherwise(0)).alias(f"not_numeric|{c}"))
        checks.append(("not_numeric", c))
    totals = grouped.agg(*aggs)
    entries = [F.struct(F.lit(k).alias("check"), F.lit(c).alias("column_name"),
                        F.coalesce(F.col(f"`{k}|{c}`"), F.lit(0)).cast("long").alias("failed"))
               for k, c in checks]
    entries.append(F.struct(F.lit("repeated").alias("check"), F.lit("*").alias("column_name"),
                            (F.coalesce(F.col("__rows"), F.lit(0))
                             - F.col("__distinct")).cast("long").alias("failed")))
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def landed_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts for the landing batch."""
    return validation_report(landed(spark, root))


@dataclass
class LayerPaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def profiles(self) -> str:
        return f"{self.root}/profiles"


def build_bronze(batch: DataFrame, paths: LayerPaths, partitions: int | None = None) -> DataFrame:
    """Land the text batch unchanged as the bronze table."""
    write_layer(batch, paths.bronze, partitions=partitions)
    return read_layer(batch.sparkSession, paths.bronze)


def build_silver(spark: SparkSession, paths: LayerPaths, partitions: int | None = None) -> DataFrame:
    """Silver from the stored bronze table: required columns present."""
    write_layer(silver_filter(read_layer(spark, paths.bronze)), paths.silver, partitions=partitions)
    return read_layer(spark, paths.silver)


GOLD_INDEXED = [c + CODE_SUFFIX for c in FARES.categorical]


def gold_rows(silver: DataFrame) -> DataFrame:
    """Typed, coded and scaled gold rows from silver rows."""
    typed = cast_fare_text(silver.withColumn("row_id", F.col("_c0")))
    kept = typed.where(F.col("duration").isNotNull() & F.col("days_left").isNotNull()
                       & F.col("price").isNotNull())
    prep = fit_preparation(kept, scale=True, label=True)
    data = prep.transform(kept)
    vector = [c + CODE_SUFFIX for c in FARES.vector_order] + [c + "_scaled" for c in FARES.numeric]
    return data.select(
        F.col("row_id").cast("string").alias("row_id"), "price", *GOLD_INDEXED,
        *[c + "_scaled" for c in FARES.numeric],
        F.array(*[F.col(c) for c in vector]).alias("features"), "label")


def build_gold(spark: SparkSession, paths: LayerPaths, partitions: int | None = None) -> DataFrame:
    """Gold from the stored silver table."""
    write_layer(gold_rows(read_layer(spark, paths.silver)), paths.gold, partitions=partitions)
    return read_layer(spark, paths.gold)


GOLD_FEATURES = [c + CODE_SUFFIX for c in FARES.vector_order] + [c + "_scaled" for c in FARES.numeric]


def train_gold(spark: SparkSession, paths: LayerPaths, experiment: str = EXPERIMENT) -> DataFrame:
    """Train price on the stored gold table, record the run and store the model.

    MSE compares the prediction with price; MAE compares it with the
    price-rank label.  That mixed pairing is kept on purpose so the recorded
    runs stay comparable with the job's earlier runs.
    """
    gold = read_layer(spark, paths.gold)
    train = is_train("row_id", FARES.train_fraction, FARES.seed)
    model = fit_least_squares(gold.where(train), GOLD_FEATURES, "price")
    model_path = f"{paths.models}/{experiment}"
    model.save(spark, model_path)
    reloaded = LinearModel.load(spark, model_path)
    scored = reloaded.transform(gold.where(~train))
    m = scored.agg(F.count(F.lit(1)).alias("n_test"),
                   F.avg(F.pow(F.col("price") - F.col("prediction"), 2)).alias("mse"),
                   F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae")).first()
    tracker = RunTracker(spark, paths.runs)
    tracker.log_run(experiment, {"MSE": m["mse"] if m["mse"] is not None else float("nan"),
                                 "MAE": m["mae"] if m["mae"] is not None else float("nan")},
                    model_path)
    return spark.createDataFrame(
        [(experiment, model.n, m["n_test"], m["mse"], m["mae"])],
        "experiment string, n_train bigint, n_test bigint, mse double, mae double")


def run_lakehouse(spark: SparkSession, batch: DataFrame, layer_root: str,
                  partitions: int | None = None) -> DataFrame:
    """Build all three layers from a landed batch, train, profile gold, and report sizes and metrics."""
    paths = LayerPaths(layer_root)
    bronze = build_bronze(batch, paths, partitions)
    silver = build_silver(spark, paths, partitions)
    gold = build_gold(spark, paths, partitions)
    rejected = (bronze.withColumn("reason", rejection_reason())
                .where(F.col("reason").isNotNull()).select("_c0", "source_file", "reason"))
    write_layer(rejected, paths.quarantine)
    metrics = train_gold(spark, paths).first()
    record_gold_profile(spark, paths)
    sizes = (bronze.select(F.count(F.lit(1)).alias("b"))
             .first()["b"], silver.count(), gold.count())
    return spark.createDataFrame(
        [(sizes[0], sizes[1], sizes[2], metrics["n_train"], metrics["n_test"],
          metrics["mse"], metrics["mae"])],
        "bronze_rows bigint, silver_rows bigint, gold_rows bigint, n_train bigint, "
        "n_test bigint, mse double, mae double")


def run_lakehouse_csv(spark: SparkSession, csv_path: str, layer_root: str,
                      partitions: int | None = None) -> DataFrame:
    """The deployed entry point: land a headered CSV read as text, build, train and profile the gold layer."""
    return run_lakehouse(spark, read_csv_text(spark, csv_path), layer_root, partitions)


PROFILED_GOLD = ("price", *GOLD_INDEXED, *[c + "_scaled" for c in FARES.numeric], "label")


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, nulls, distinct values, range, mean and sample deviation of number columns.

    Columns are aggregated in long form, so each value crosses the shuffle at
    most once for each task, however many columns there are.  A table without
    rows still has a line for each column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    long = df.select(F.explode(pairs).alias("p")).select("p.*")
    distinct = (long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("column_name").agg(F.count("v").alias("distinct_values")))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), (F.count(F.lit(1)) - F.count("v")).alias("nulls"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"), F.avg("v").alias("mean_value"),
        F.stddev_samp("v").alias("sd_value"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    found = F.broadcast(names).join(stats.join(distinct, "column_name"), "column_name", "left")
    return found.fillna(0, ["rows", "nulls", "distinct_values"]).select(
        "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value", "mean_value", "sd_value")


def record_gold_profile(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Profile the stored gold layer and keep the profile beside those of earlier runs."""
    path = f"{paths.profiles}/run={uuid.uuid4().hex}"
    numeric_profile(read_layer(spark, paths.gold), PROFILED_GOLD).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def gold_layer_profile(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """Build the layers from the landing batch and profile gold, to spot a broken code or scale."""
    paths = LayerPaths(layer_root or work_dir(spark, "lakehouse"))
    gold_fares(spark, root, paths.root)
    return record_gold_profile(spark, paths)


def score_landed_fares(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Price the landing batch with a model of the fare export, read back from where it was stored.

    Landed rows need a numeric duration and days_left; repeats are kept.
    """
    path = model_path or work_dir(spark, "price_model")
    store_price_model(fares(spark, root), path)
    typed = cast_fare_text(landed(spark, root), "double").withColumn("row_id", to_bigint_id("_c0"))
    ready = typed.where(F.col("duration").isNotNull() & F.col("days_left").isNotNull())
    return stored_prediction(ready, path).select(
        "row_id", "price", "prediction", (F.col("price") - F.col("prediction")).alias("difference"))


def bronze_fares(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """Bronze layer of the landing batch (written twice gives the same table)."""
    paths = LayerPaths(layer_root or work_dir(spark, "lakehouse"))
    return build_bronze(landed(spark, root), paths)


def silver_fares(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """Silver layer, read from the stored bronze layer."""
    paths = LayerPaths(layer_root or work_dir(spark, "lakehouse"))
    build_bronze(landed(spark, root), paths)
    return build_silver(spark, paths)


def gold_fares(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """Gold layer, read from the stored silver layer."""
    paths = LayerPaths(layer_root or work_dir(spark, "lakehouse"))
    build_bronze(landed(spark, root), paths)
    build_silver(spark, paths)
    return build_gold(spark, paths)


def lakehouse_price_model(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """Train on the stored gold layer and record the run."""
    paths = LayerPaths(layer_root or work_dir(spark, "lakehouse"))
    build_bronze(landed(spark, root), paths)
    build_silver(spark, paths)
    build_gold(spark, paths)
    return train_gold(spark, paths)


def lakehouse_job(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """All layers from the landing batch, training and a tracked run."""
    return run_lakehouse(spark, landed(spark, root), layer_root or work_dir(spark, "lakehouse"))


def upsert_source(batch: DataFrame) -> DataFrame:
    """Landed rows fit for the typed fare table, cast, one per distinct row."""
    ok = silver_filter(batch).where(numbers_ok(batch))
    typed = cast_fare_text(ok, duration_type="double")
    return dedupe_rows(typed.select(to_bigint_id("_c0").alias("row_id"), *FARES.categorical,
                                    "duration", "days_left", "price")
                       .where(F.col("row_id").isNotNull()))


def merge_by_key(target: DataFrame, source: DataFrame, key: str = "row_id") -> DataFrame:
    """Source rows replace same-key target rows; other target rows stay."""
    return target.join(source.select(key), key, "left_anti").unionByName(source)


def upsert_table(spark: SparkSession, table_path: str, source: DataFrame, key: str = "row_id") -> str:
    """Upsert ``source`` into the versioned table at ``table_path``; returns the new version path.

    Each merge writes a new version folder, so the table being read is never
    overwritten in place, and rerunning a merge gives the same rows.
    """
    version = _latest_version(spark, table_path)
    current = spark.read.parquet(f"{table_path}/v={version}")
    merged = merge_by_key(current, source, key)
    out = f"{table_path}/v={version + 1}"
    merged.write.mode("overwrite").parquet(out)
    return out


def _latest_version(spark: SparkSession, table_path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return -1
    best = -1
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            best = max(best, int(name[2:]))
    return best


def price_changes(target: DataFrame, source: DataFrame, key: str = "row_id") -> DataFrame:
    """Ids present in both tables with their old and new price and the change."""
    old = target.select(key, F.col("price").alias("export_price"))
    new = source.select(key, F.col("price").alias("landed_price"))
    change = F.col("landed_price") - F.col("export_price")
    return (old.join(new, key, "inner")
            .select(key, "export_price", "landed_price", change.alias("change"),
                    F.when(F.col("export_price") != 0, change / F.col("export_price")).alias("relative_change")))


def landed_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Re-landed fare ids and how their price changed against the fare export.

    The export side is deduplicated (copies share an id), and the landed
    side holds the rows an upsert would apply, so this previews what a merge
    changes.  Both sides are keyed by row_id and joined once.
    """
    return price_changes(dedupe_rows(fares(spark, root)), upsert_source(landed(spark, root)))


def silver_upsert_landed(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge the landing batch into the typed fare table by id (idempotent)."""
    path = table_path or work_dir(spark, "fare_table")
    if _latest_version(spark, path) < 0:
        dedupe_rows(fares(spark, root)).write.mode("overwrite").parquet(f"{path}/v=0")
    out = upsert_table(spark, path, upsert_source(landed(spark, root)))
    return spark.read.parquet(out)


# SQL statements of the results above, over a view named after each table.
# Numeric text, as DuckDB regular expressions and casts.
_NUM = r"regexp_matches({c}, '^[ \t]*[+-]?[0-9]+(\.[0-9]+)?[ \t]*$')"
_TRIM = "trim({c}, ' ' || chr(9))"


def _sql_float(c: str, kind: str = "FLOAT") -> str:
    return f"CASE WHEN {_NUM.format(c=c)} THEN TRY_CAST({_TRIM.format(c=c)} AS {kind}) END"


def _sql_int(c: str) -> str:
    return (f"CASE WHEN {_NUM.format(c=c)} THEN TRY_CAST(regexp_extract({c}, "
            f"'^[ \\t]*([+-]?[0-9]+)', 1) AS INTEGER) END")


def _sql_id(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[ \\t]*[0-9]+[ \\t]*$') "
            f"THEN TRY_CAST({_TRIM.format(c=c)} AS BIGINT) END")


_CATS = ", ".join(FARES.categorical)
_REQUIRED = " AND ".join(f"{c} IS NOT NULL" for c in FARES.required)

BRONZE_FARES_SQL = "SELECT * FROM landed_fares"

SILVER_FARES_SQL = f"SELECT * FROM landed_fares WHERE {_REQUIRED}"

CAST_LANDED_FARES_SQL = f"""
SELECT {_sql_id('_c0')} AS row_id, {_CATS}, {_sql_float('duration')} AS duration,
       {_sql_int('days_left')} AS days_left, {_sql_int('price')} AS price
FROM landed_fares
"""

LANDED_FARES_QUARANTINE_SQL = f"""
SELECT _c0, source_file, reason FROM (
  SELECT _c0, source_file,
         CASE WHEN NOT ({_REQUIRED}) THEN 'missing_required'
              WHEN {_sql_float('duration')} IS NULL OR {_sql_int('days_left')} IS NULL
                   OR {_sql_int('price')} IS NULL THEN 'bad_number' END AS reason
  FROM landed_fares)
WHERE reason IS NOT NULL
"""

LANDED_VALIDATION_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT 'null' AS \"check\", '{c}' AS column_name, count(*) - count({c}) AS failed FROM landed_fares"
     for c in LANDED_COLUMNS]
    + [f"SELECT 'blank', '{c}', count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$')) FROM landed_fares"
       for c in LANDED_COLUMNS if c != "_c0"]
    + [f"SELECT 'not_numeric', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_NUM.format(c=c)}) "
       f"FROM landed_fares" for c in ("duration", "days_left", "price")]
    + ["SELECT 'repeated', '*', (SELECT count(*) FROM landed_fares) - "
       "(SELECT count(*) FROM (SELECT DISTINCT * FROM landed_fares))"])


def _gold_sql() -> str:
    typed = (f"SELECT _c0 AS row_id, {_CATS}, {_sql_float('duration')} AS duration, "
             f"{_sql_int('days_left')} AS days_left, {_sql_int('price')} AS price "
             f"FROM landed_fares WHERE {_REQUIRED}")
    parts = [f"t AS ({typed})",
             "k AS (SELECT * FROM t WHERE duration IS NOT NULL AND days_left IS NOT NULL "
             "AND price IS NOT NULL)"]
    coded = [*FARES.categorical, "price"]
    for c in coded:
        v = f"CAST({c} AS VARCHAR)"
        parts.append(f"c_{c} AS (SELECT {v} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {v}) - 1 "
                     f"AS DOUBLE) AS code FROM k WHERE {c} IS NOT NULL GROUP BY {v})")
        parts.append(f"n_{c} AS (SELECT CAST(count(DISTINCT {v}) AS DOUBLE) AS k FROM k)")
    parts.append("s AS (SELECT stddev_samp(CAST(duration AS DOUBLE)) AS sd_d, "
                 "stddev_samp(CAST(days_left AS DOUBLE)) AS sd_l FROM k)")
    joins = " ".join(f"LEFT JOIN c_{c} ON CAST(k.{c} AS VARCHAR) = c_{c}.v CROSS JOIN n_{c}"
                     for c in coded)
    code = {c: f"coalesce(c_{c}.code, n_{c}.k)" for c in coded}
    dur = "CASE WHEN s.sd_d > 0 THEN CAST(k.duration AS DOUBLE) / s.sd_d ELSE 0.0 END"
    days = "CASE WHEN s.sd_l > 0 THEN CAST(k.days_left AS DOUBLE) / s.sd_l ELSE 0.0 END"
    vec = ", ".join([code[c] for c in FARES.vector_order] + [dur, days])
    select = (f"SELECT k.row_id, k.price, "
              + ", ".join(f"{code[c]} AS {c}_indexed" for c in FARES.categorical)
              + f", {dur} AS duration_scaled, {days} AS days_left_scaled, [{vec}] AS features, "
              f"{code['price']} AS label FROM k {joins} CROSS JOIN s")
    return "WITH " + ", ".join(parts) + " " + select


GOLD_FARES_SQL = _gold_sql()

SILVER_UPSERT_LANDED_SQL = f"""
WITH src AS (
  SELECT DISTINCT {_sql_id('_c0')} AS row_id, {_CATS}, {_sql_float('duration', 'DOUBLE')} AS duration,
         {_sql_int('days_left')} AS days_left, {_sql_int('price')} AS price
  FROM landed_fares
  WHERE {_REQUIRED} AND {_sql_float('duration')} IS NOT NULL AND {_sql_int('days_left')} IS NOT NULL
    AND {_sql_int('price')} IS NOT NULL AND {_sql_id('_c0')} IS NOT NULL),
tgt AS (SELECT DISTINCT * FROM fares)
SELECT * FROM src
UNION ALL
SELECT * FROM tgt WHERE row_id NOT IN (SELECT row_id FROM src)
"""

LANDED_PRICE_CHANGES_SQL = f"""
WITH src AS (
  SELECT DISTINCT {_sql_id('_c0')} AS row_id, {_CATS}, {_sql_float('duration', 'DOUBLE')} AS duration,
         {_sql_int('days_left')} AS days_left, {_sql_int('price')} AS price
  FROM landed_fares
  WHERE {_REQUIRED} AND {_sql_float('duration')} IS NOT NULL AND {_sql_int('days_left')} IS NOT NULL
    AND {_sql_int('price')} IS NOT NULL AND {_sql_id('_c0')} IS NOT NULL),
tgt AS (SELECT DISTINCT * FROM fares)
SELECT t.row_id, t.price AS export_price, s.price AS landed_price, s.price - t.price AS change,
       CASE WHEN t.price <> 0 THEN (s.price - t.price) / t.price END AS relative_change
FROM tgt t JOIN src s USING (row_id)
"""
