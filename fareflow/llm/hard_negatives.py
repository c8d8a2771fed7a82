"""Hard negatives for contrastive training, found on candidate lists shared by clusters of anchors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.store import shuffle_width, stored
from fareflow.llm.vectors import matrix, packed, products, unpacked
from fareflow.session import default_parallelism

POSITIVES = 5
NEGATIVES = 3
# Bounds of a negative's score, in hundredths of the positive's.
BAND = (50, 95)
PIVOTS = 64
CLUSTER_ANCHORS = 256
LIST_ROWS = 16384
STEP = 1024
BLOCK = "n int, ids binary, labels binary, v binary, low binary, high binary"
FOUND = "anchor_id long, range int, vec_id long, score long"
FAR = 1 << 62


def blocks(rows: DataFrame, width: int, ranges: int, size: int) -> DataFrame:
    """Rows (``vec_id``, ``label``, ``v``, ``low``, ``high``) packed as they stand, ``size`` at most in one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.num_rows], pa.int32()),
                     *[pa.array([packed(part.column(c).to_numpy(zero_copy_only=False))], pa.binary())
                       for c in ("vec_id", "label")],
                     *[pa.array([packed(matrix(part.column(c), w))], pa.binary())
                       for c, w in (("v", width), ("low", ranges), ("high", ranges))]],
                    ["n", "ids", "labels", "v", "low", "high"])

    return rows.select("vec_id", "label", "v", "low", "high").mapInArrow(run, BLOCK)


def anchor_clusters(anchors: DataFrame, width: int, ranges: int, pivots: int = PIVOTS) -> DataFrame:
    """Anchors in clusters of ``CLUSTER_ANCHORS`` at most, those of like direction together.

    Anchors stand in order of their nearest pivot and the angle to it.  Pivots
    are a fixed number of anchors chosen by hash; they only decide how tight
    the clusters are, never what is found.
    """
    chosen = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").collect()
    centres = directions(np.array([r["v"] for r in chosen], np.float64).reshape(-1, width))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = directions(matrix(batch.column("v"), width).astype(np.float64)) @ centres.T
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.argmax(axis=1)), pa.array(-near.max(axis=1))],
                    [*batch.schema.names, "pivot", "away"])

    schema = "vec_id long, label long, v array<long>, low array<long>, high array<long>, pivot long, away double"
    order = ["pivot", "away", "vec_id"]
    placed = (anchors.select("vec_id", "label", "v", "low", "high").mapInArrow(place, schema)
              .repartitionByRange(shuffle_width(anchors.sparkSession), *order).sortWithinPartitions(*order))
    return blocks(placed, width, ranges, CLUSTER_ANCHORS)


def directions(v: np.ndarray) -> np.ndarray:
    """Rows at length 1; zero rows stay zero."""
    length = np.sqrt((v ** 2).sum(axis=1, keepdims=True))
    return v / np.where(length > 0, length, 1)


def shared_list(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``rows`` for a cluster of anchors, and the bound each place sets.

    An anchor u lies within the cluster's widest angle of its middle c.  So
    u.x <= |u| |x| cos(angle(x, c) - widest), which does not depend on u but
    for its length.  The list goes by that bound; equal ones by id.
    """
    middle = directions(directions(anchors).mean(axis=0, keepdims=True))[0]
    length = np.sqrt((rows ** 2).sum(axis=1))
    # A zero middle or row has a cosine of 0 to everything, which says nothing: its angle is free.
    widest = np.arccos(np.clip(directions(anchors) @ middle, -1, 1)).max() if middle.any() else np.pi
    angle = np.arccos(np.clip(directions(rows) @ middle, -1, 1))
    # Rounding moves an arc cosine by less than 1e-7.
    bound = length * (np.cos(np.maximum(0, angle - widest - 1e-7)) + 1e-9)
    order = np.lexsort((ids, -bound))
    return order, bound[order]


def first_of(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` best of each owner: highest score, then smallest id."""
    order = np.lexsort((ids, -score, owner))
    own = owner[order]
    first = np.r_[True, own[1:] != own[:-1]] if len(own) else np.zeros(0, bool)
    rank = np.arange(len(own)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return order[rank < top]


def walk(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` best rows in each range of each anchor: owner (anchor * ranges + range), id and score.

    Every anchor walks the cluster's list in steps.  It leaves when the bound
    there is below the lowest score that could still enter one of its ranges:
    the rest of the list can't hold a better row.
    """
    u, (m, ranges) = anchors["v"], anchors["low"].shape
    order, bound = shared_list(u.astype(np.float64), rows["v"].astype(np.float64), rows["ids"])
    length = np.sqrt((u.astype(np.float64) ** 2).sum(axis=1))
    need = anchors["low"].copy()
    last = np.full((m, ranges), FAR)
    need[anchors["low"] > anchors["high"]] = FAR
    pool = [np.zeros(0, np.int64)] * 3
    for at in range(0, len(order), STEP):
        live = np.flatnonzero(length * bound[at] + 1 >= need.min(axis=1))
        if not len(live):
            break
        chunk = order[at:at + STEP]
        score, ids = products(u[live], rows["v"][chunk]), rows["ids"][chunk]
        allowed = (anchors["labels"][live, None] == rows["labels"][chunk]) == same
        allowed &= anchors["ids"][live, None] != ids
        for r in range(ranges):
            low, high = need[live, r, None], anchors["high"][live, r, None]
            # A score equal to the last one kept only enters with a smaller id.
            enters = allowed & (score <= high) & ((score > low) | (score == low) & (ids < last[live, r, None]))
            if len(chunk) > top:
                # Rows below the step's own best ones can't stay either.
                enters &= score >= np.partition(np.where(enters, score, -FAR), -top, axis=1)[:, -top, None]
            i, j = np.nonzero(enters)
            if not len(i):
                continue
            pool = [np.r_[a, b] for a, b in zip(pool, (live[i] * ranges + r, ids[j], score[i, j]))]
        keep = first_of(pool[0], pool[2], pool[1], top)
        pool = [x[keep] for x in pool]
        full, count = np.unique(pool[0], return_counts=True)
        ends = np.cumsum(count)[count == top] - 1
        full = full[count == top]
        need.flat[full], last.flat[full] = pool[2][ends], pool[1][ends]
    return tuple(pool)


def slot_count(spark: SparkSession) -> int:
    """Slots for candidate blocks: enough for all cores, however many rows there are, as each gets all anchors."""
    return min(shuffle_width(spark), 4 * default_parallelism(spark))


def best_in_ranges(clusters: DataFrame, lists: DataFrame, width: int, ranges: int, same: bool, top: int) -> DataFrame:
    """``anchor_id``, ``range``, ``vec_id`` and ``score``: the ``top`` best rows of each anchor and range.

    Clusters (a small share of all rows) go to every slot of candidate blocks,
    and each pair of blocks is walked on its own.  A block leaves ``top`` rows
    for an anchor's range, whatever it holds.  The copies for the slots are
    many times what Spark takes the clusters' size for, so they are shuffled:
    broadcast, all of them would stand in the driver's memory.
    """
    spark = lists.sparkSession
    parts = shuffle_width(spark)
    own = [F.col(c).alias(f"a_{c}") for c in ("n", "ids", "labels", "v", "low", "high")]
    copies = clusters.select(F.explode(F.sequence(F.lit(0), F.lit(slot_count(spark) - 1))).alias("slot"), *own)
    pairs = (lists.select("slot", "n", "ids", "labels", "v").repartition(parts, "slot")
             .join(copies.repartition(parts, "slot").hint("merge"), "slot"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                anchors = {c: unpacked(row[f"a_{c}"], row["a_n"], w)
                           for c, w in (("ids", 1), ("labels", 1), ("v", width), ("low", ranges), ("high", ranges))}
                rows = {c: unpacked(row[c], row["n"], w) for c, w in (("ids", 1), ("labels", 1), ("v", width))}
                for side in (anchors, rows):
                    side["ids"], side["labels"] = side["ids"].ravel(), side["labels"].ravel()
                owner, ids, score = walk(anchors, rows, same, top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors["ids"][owner // ranges]), pa.array((owner % ranges).astype(np.int32)),
                     pa.array(ids), pa.array(score)], ["anchor_id", "range", "vec_id", "score"])

    place = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id"))
    return pairs.drop("slot").mapInArrow(run, FOUND).withColumn("rank", place).filter(F.col("rank") <= top)


def hundredth(x: Column) -> Column:
    """floor(x / 100) of whole numbers."""
    return ((x - F.pmod(x, F.lit(100))) / 100).cast("long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND) -> DataFrame:
    """Rows of other labels that score close below an anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` and ``v`` (whole numbers).  Scores
    are inner products; the higher comes first, then the smaller id.  An
    anchor's positives are its ``positives`` best other rows of its label.  For
    each, the ``negatives`` best rows of other labels count whose score is
    within ``band`` hundredths of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, a label or
    a vector take no part.  Shorter vectors count as filled up with zeros.
    Repeated rows are candidates each, and one anchor; different anchors with
    the same id share their places.
    A positive without such rows, also one with a score below zero, gives none.
    """
    spark = vectors.sparkSession
    result = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    vectors = vectors.filter("vec_id is not null and label is not null and v is not null")
    width = vectors.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return spark.createDataFrame([], result)
    v = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), v.alias("v"),
                          is_anchor.alias("anchor"))
    none = F.array().cast("array<long>")
    slot = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(slot_count(spark))).cast("int")
    lists = stored(blocks(rows.withColumns({"low": none, "high": none}), width, 0, LIST_ROWS)
                   .select("n", "ids", "labels", "v", slot.alias("slot")), "candidate-lists")

    anchors = stored(rows.filter("anchor").drop("anchor").distinct(), "anchors")
    whole = {"low": F.array(F.lit(-FAR)), "high": F.array(F.lit(FAR))}
    near = best_in_ranges(anchor_clusters(anchors.withColumns(whole), width, 1), lists, width, 1, True, positives)
    near = stored(near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), "positives")

    # An anchor with fewer positives has empty ranges in the places left.
    score = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda p: F.element_at("scores", p.cast("int")))
    asked = (near.groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
             .select("vec_id", score.alias("scores")))
    low, high = band
    bounds = {"low": F.transform("scores", lambda s: F.coalesce(-hundredth(-s * low), F.lit(1))),
              "high": F.transform("scores", lambda s: F.coalesce(hundredth(s * high), F.lit(0)))}
    clusters = anchor_clusters(anchors.join(asked, "vec_id").withColumns(bounds), width, positives)
    found = best_in_ranges(clusters, lists, width, positives, False, negatives)
    return (found.withColumn("place", F.col("range") + 1).join(near, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
