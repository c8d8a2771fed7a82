"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.store import stored


# Tasks that the links of one node are spread over.
SPREAD = 16


def _larger_first(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Links with ``m``, the smallest node around ``a``; a hub's links go to several tasks."""
    copies = least.withColumn("slot", F.explode(F.array(*map(F.lit, range(SPREAD)))))
    slot = F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int")
    return links.withColumn("slot", slot).join(copies, ["a", "slot"])


def _large_star(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return _with_least(both.filter("b > a"), least).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    near = _with_least(links, least).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.unionByName(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()


def _fingerprint(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every linked node.

    ``links`` has long columns ``a`` and ``b``.  Alternating star contractions
    shrink every component to a star; links stay a distributed table all
    along.  Each round is stored, so lineage does not grow.  Nodes without a
    link to another node are not returned.
    """
    now = stored(_larger_first(links).distinct(), "links")
    seen = _fingerprint(now)
    while seen[0]:
        now = stored(_small_star(_large_star(now)), "links")
        last, seen = seen, _fingerprint(now)
        if last == seen:
            break
    return (now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
