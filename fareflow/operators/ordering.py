"""Order-dependent computations without a single-task window.

A window such as ``max(x) OVER (ORDER BY offset)`` with no partition moves a
whole table into one task, and one partitioned by a hot key (a producer or an
airline that holds a third of the rows) does the same for that key.  The
operators here cut the order key into balanced ranges ("blocks") instead:

1. quantile boundaries of the key: a row count fixes the number of blocks,
   then one approximate-percentile aggregate returns the split points;
2. each row's block, found by binary search (``Bucketizer``) on the JVM;
3. one small aggregate per (group, block), combined in block order by a
   window over at most ``max_blocks`` rows per group (the carry);
4. the carry joined back and a window per (group, block) for the rest.

Blocks depend only on the key value, so recomputation after a lost executor
gives the same blocks, and equal keys always share a block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.session import checkpointed, default_parallelism

BLOCK = "_block"
DEFAULT_ROWS_PER_BLOCK = 200_000
DEFAULT_MAX_BLOCKS = 65536
# Carry tables at most this long are broadcast; longer ones are shuffled.
BROADCAST_MAX_ROWS = 1_000_000


def block_boundaries(df: DataFrame, key: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                     max_blocks: int = DEFAULT_MAX_BLOCKS, min_blocks: int = 1) -> list[float]:
    """Increasing split points that cut ``key`` into about equal-count ranges.

    The row count fixes the number of blocks (about ``rows_per_block`` rows
    each, at least ``min_blocks``, at most ``max_blocks``); one approximate
    percentile aggregate then returns just those split points, so the list
    sent back is bounded by ``max_blocks``.  A single block needs no split
    points and no second pass.
    """
    n = df.count()
    blocks = min(max_blocks, max(min_blocks, math.ceil(n / rows_per_block)))
    if n == 0 or blocks <= 1:
        return []
    probs = [i / blocks for i in range(1, blocks)]
    q = df.agg(F.percentile_approx(F.col(key).cast("double"), probs,
                                   max(10000, 4 * blocks)).alias("q")).first()["q"]
    out: list[float] = []
    for v in q or []:
        if v is not None and (not out or v > out[-1]):
            out.append(float(v))
    return out


def with_blocks(df: DataFrame, key: str, boundaries: Sequence[float], out: str = BLOCK) -> DataFrame:
    """Add the block number of each row: the count of boundaries <= key."""
    if not boundaries:
        return df.withColumn(out, F.lit(0).cast("int"))
    tmp = f"{out}_key"
    splits = [-math.inf, *boundaries, math.inf]
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    keyed = df.withColumn(tmp, F.col(key).cast("double"))
    return b.transform(keyed).withColumn(out, F.col(out).cast("int")).drop(tmp)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                   right_rows_bound: int | None = None) -> DataFrame:
    """Join on keys where null matches null; broadcast a side of bounded size."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    if right_rows_bound is not None and right_rows_bound <= BROADCAST_MAX_ROWS:
        r = F.broadcast(r)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


_COMBINE = {
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
    "max": (F.max, F.max),
    "min": (F.min, F.min),
}


def running_aggregates(df: DataFrame, order: str, aggs: dict[str, tuple[str, str]],
                       within: Sequence[str] = (), inclusive: bool = True,
                       rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                       max_blocks: int = DEFAULT_MAX_BLOCKS,
                       min_blocks: int = 1) -> DataFrame:
    """Running aggregates in ``order`` (per ``within`` group), as new columns.

    ``aggs`` maps an output name to (function, column) with function one of
    sum, count, max, min.  ``inclusive`` includes the row itself; otherwise
    only rows strictly before it count (count is then 0, the others null for
    the first row).  ``order`` must be numeric (exact below 2^53) and ties in
    it must not matter to the caller.
    """
    within = list(within)
    bounds = block_boundaries(df, order, rows_per_block, max_blocks, min_blocks)
    blocked = with_blocks(df, order, bounds)
    totals = blocked.groupBy(*within, BLOCK).agg(
        *[_COMBINE[fn][0](F.col(c)).alias(f"__t_{name}") for name, (fn, c) in aggs.items()])
    before = Window.partitionBy(*within).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*within, BLOCK, *[
        _COMBINE[fn][1](F.col(f"__t_{name}")).over(before).alias(f"__c_{name}")
        for name, (fn, _) in aggs.items()])
    # Without groups the carry has one row per block, a proven small bound.
    bound = len(bounds) + 1 if not within else None
    joined = null_safe_join(blocked, carry, [*within, BLOCK], "left", right_rows_bound=bound)
    frame = Window.partitionBy(*within, BLOCK).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    out = joined
    for name, (fn, c) in aggs.items():
        local = _COMBINE[fn][0](F.col(c)).over(frame)
        prev = F.col(f"__c_{name}")
        if fn in ("sum", "count"):
            val = F.coalesce(prev, F.lit(0)) + F.coalesce(local, F.lit(0))
            if fn == "sum":
                val = F.when(prev.isNull() & local.isNull(), F.lit(None)).otherwise(val)
        elif fn == "max":
            val = F.greatest(prev, local)
        else:
            val = F.least(prev, local)
        out = out.withColumn(name, val)
    return out.drop(BLOCK, *[f"__c_{name}" for name in aggs])


def positions(df: DataFrame, order: str, name: str = "position",
              within: Sequence[str] = (), **kw) -> DataFrame:
    """Dense 0-based position of each row by a unique numeric ``order``."""
    out = running_aggregates(df, order, {name: ("count", order)}, within=within,
                             inclusive=False, **kw)
    return out.withColumn(name, F.col(name).cast("long"))


def sorted_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """0-based position of each row in a total order of any column types.

    Rows are range-partitioned and sorted by ``order`` (Spark samples the
    bounds, so every partition holds about the same number of rows whatever
    the key distribution), numbered inside their partition, and shifted by
    the row counts of the partitions before them.  The numbered rows are
    checkpointed so the counts and the numbering come from the same layout.
    """
    spark = df.sparkSession
    parts = partitions or 4 * default_parallelism(spark)
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("__rid", F.monotonically_increasing_id()))
    ranged = checkpointed(ranged)
    part = F.shiftright(F.col("__rid"), 33)
    local = F.col("__rid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ranged.groupBy(part.alias("__p")).agg(F.count(F.lit(1)).alias("__c"))
    # At most ``parts`` rows: one per range partition.
    offsets = counts.select("__p", F.coalesce(F.sum("__c").over(
        Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    return (ranged.withColumn("__p", part).join(F.broadcast(offsets), "__p")
            .withColumn(name, F.col("__off") + local).drop("__p", "__off", "__rid"))


# Ties of one count within one group larger than this are ranked by a
# range-partitioned sort instead of one window task.
MAX_TIE_GROUP = 1_000_000


def rank_by_count(counts: DataFrame, group: str, value: str, n: str, out: str = "code",
                  max_tie_group: int = MAX_TIE_GROUP, largest_tie: int | None = None) -> DataFrame:
    """Rank values by descending ``n`` then ascending ``value``, from 0, per group.

    rank = (values with a larger count) + (position among values of equal
    count).  The first term comes from the histogram of counts, which has at
    most about sqrt(2 * rows) entries per group.  The second is a window per
    (group, count) when every such tie group is below ``max_tie_group``
    (checked on the histogram, or passed in as ``largest_tie``); otherwise
    all values are ranked by a range-partitioned global sort, so a long tail
    of values sharing one count is still spread over many tasks.
    """
    hist = counts.groupBy(group, n).agg(F.count(F.lit(1)).alias("__m"))
    largest = largest_tie if largest_tie is not None else (hist.agg(F.max("__m")).first()[0] or 0)
    if largest > max_tie_group:
        pos = sorted_positions(counts, [F.col(group), F.col(n).desc(), F.col(value)], "__pos")
        starts = pos.groupBy(group).agg(F.min("__pos").alias("__start"))
        return (pos.join(starts, group).withColumn(out, F.col("__pos") - F.col("__start"))
                .drop("__pos", "__start"))
    larger = Window.partitionBy(group).orderBy(F.col(n).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    hist = hist.select(group, n, F.coalesce(F.sum("__m").over(larger), F.lit(0)).alias("__before"))
    tie = Window.partitionBy(group, n).orderBy(F.col(value))
    return (counts.join(hist, [group, n], "inner")
            .withColumn(out, F.col("__before") + F.row_number().over(tie) - 1)
            .drop("__before"))


def as_double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")
