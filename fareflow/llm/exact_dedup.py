"""Exact deduplication by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.store import read


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> Column:
    """128-bit hash of the UTF-8 bytes."""
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the copy that stays.

    Returns ``doc_id``, ``keep_id`` (smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts group by ``digest`` and then by their bytes, so texts whose digests
    collide stay apart.  The grouping combines copies before the shuffle: a
    text repeated in a third of the rows sends one row per input task.

    Null ids come last: such a row stays only when no equal text has an id.
    Of repeated rows with the same id and text, exactly one is ``kept``.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id"), one_space(F.col("text")).alias("body"))
    texts = texts.withColumn("digest", digest(F.col("body")))
    sha = F.unhex(F.sha2("body", 256)).alias("sha")
    groups = (texts.groupBy("digest", "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("digest", sha, "keep_id", "group_size"))
    # Numbered before the join: here copies spread over tasks by their ids.
    repeat = F.row_number().over(Window.partitionBy("digest", "sha", "doc_id").orderBy(F.lit(1)))
    rows = texts.select("doc_id", "digest", sha).withColumn("repeat", repeat)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return (rows.join(groups, ["digest", "sha"])
            .select("doc_id", "keep_id", "group_size", kept.alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Nulls, empty texts, repeated rows and empty tables count as in
    ``exact_copies``.  The choice is made on narrow rows; then the documents
    move once, to the keys that stay, and repeated rows fall away right there.
    """
    def key(doc_id: Column, sha: Column) -> Column:
        return F.unhex(F.sha2(F.concat_ws(":", doc_id.cast("string"), sha), 256))

    keep = exact_copies(docs).filter("kept").select(key(F.col("doc_id"), F.col("text_sha256")).alias("__key"))
    keyed = docs.withColumn("__key", key(F.col("doc_id"), F.sha2(one_space(F.col("text")), 256)))
    return keyed.join(keep, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among ``documents``: which row stays for every row."""
    return exact_copies(read(spark, folder, "documents"))
