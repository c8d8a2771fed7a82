"""Checks of the fare data itself: category spellings, and the message feed against its source."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.operators.encoding import long_values, lookup_codes, table_sizes
from fareflow.plans.fares import dedupe_rows, fares
from fareflow.plans.messages import message_decode
from fareflow.session import checkpointed, work_dir
from fareflow.spec import FARES


def category_key(values: pd.Series) -> pd.Series:
    """What spellings of one category share: composed Unicode, no outer white space, lower case."""
    return values.map(lambda v: unicodedata.normalize("NFC", v).strip(" \t\r\n").lower())


def category_spellings(df: DataFrame, cols=FARES.categorical) -> DataFrame:
    """Every value of ``cols`` with its row count and the most frequent spelling of its category.

    Rows are counted first, so only distinct values reach the Python function
    and the window.
    """
    counts = (long_values(df, cols).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    spellings = Window.partitionBy("column_name", "key").orderBy(F.desc("n"), "value")
    return counts.withColumn("key", F.pandas_udf(category_key, "string")("value")).select(
        "column_name", "value", "n", F.first("value").over(spellings).alias("canonical"))


def with_usual_spellings(df: DataFrame, spellings: DataFrame, cols=FARES.categorical) -> DataFrame:
    """``df`` with each category value in its usual spelling; all else stays as it is."""
    other = spellings.where("value != canonical").select("column_name", "value", F.col("canonical").alias("code"))
    found = lookup_codes(df, other, cols, "__usual", sizes=table_sizes(other))
    return found.select(*[F.coalesce(c + "__usual", c).alias(c) if c in cols else F.col(c) for c in df.columns])


def category_cleanup(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """List the spellings of every fare category and write the fares with the usual ones."""
    rows = fares(spark, root)
    spellings = checkpointed(category_spellings(rows))
    with_usual_spellings(rows, spellings).write.mode("overwrite").parquet(out_path or work_dir(spark, "clean_fares"))
    return spellings


CATEGORY_CLEANUP_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM fares WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in FARES.categorical)
    + ") SELECT column_name, value, n, first_value(value) OVER (PARTITION BY column_name, "
      "lower(trim(nfc_normalize(value), ' ' || chr(9) || chr(10) || chr(13))) ORDER BY n DESC, value) AS canonical FROM v")


def field_issues(messages: DataFrame, export: DataFrame) -> DataFrame:
    """Fields that a message lost or changed against the exported fare with its row id.

    A message without a known row id gives one row, a faithful message none.
    """
    fields = [c for c in FARES.columns if c != FARES.key]
    known = export.select(F.col(FARES.key).alias("__id"), *[F.col(c).alias(f"__{c}") for c in fields])
    joined = messages.join(known, messages[FARES.key] == known["__id"], "left")

    def issue(c: str):
        sent, own = F.col(c), F.col(f"__{c}")
        kind = (F.when(sent.isNull() & own.isNotNull(), "missing").when(sent.isNotNull() & own.isNull(), "extra")
                .when(sent != own, "different"))
        return F.struct(F.lit(c).alias("column_name"), kind.alias("issue"))

    no_fare = F.when(F.col(FARES.key).isNull(), "missing").otherwise("unknown")
    issues = F.when(F.col("__id").isNull(), F.array(F.struct(F.lit(FARES.key).alias("column_name"), no_fare.alias("issue")))
                    ).otherwise(F.filter(F.array(*map(issue, fields)), lambda x: x["issue"].isNotNull()))
    return joined.select("msg_offset", F.col(FARES.key), F.explode(issues).alias("i")).select(
        "msg_offset", FARES.key, "i.column_name", "i.issue")


def feed_export_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit the decoded message feed against the fare export it is drawn from."""
    return field_issues(message_decode(spark, root), dedupe_rows(fares(spark, root)))
