"""Exact top-k inner-product search as a Voronoi join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.store import read, shuffle_width, stored

SCALE = 64
TOP = 20
PIVOTS = 24
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
BLOCK = "cell int, query boolean, n int, ids binary, vectors binary, reach double, longest double, near array<double>"


def whole_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``: components as floor(scale * x); rows with null or non-finite ones are left out."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return (table.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v")))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def cells_of(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Every vector with the nearest pivot's number as ``cell``."""
    half = (pivots ** 2).sum(axis=1) / 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("v"))
                cell = (v @ pivots.T - half).argmax(axis=1).astype(np.int32)
                away = np.sqrt(((v - pivots[cell]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)],
                                                 [*batch.schema.names, "cell", "away"])

    return vectors.mapInArrow(run, "vec_id long, v array<double>, query boolean, cell int, away double")


def blocks_of(placed: DataFrame, top: int) -> DataFrame:
    """Blocks of at most ``BLOCK_ROWS`` vectors of one cell, with a summary of each.

    Rows are dealt out by ranges of cell, distance and id, so a cell, or one
    vector that holds a third of all rows, spreads over tasks.  Queries have
    blocks of their own.  The summary has the farthest distance to the pivot,
    the greatest length, and the nearest ``top + 1`` distances.
    """
    def block(part: dict[str, np.ndarray]) -> tuple:
        length = np.sqrt((part["v"] ** 2).sum(axis=1)).max()
        return (int(part["cell"][0]), bool(part["query"][0]), len(part["v"]), part["vec_id"].astype("<i8").tobytes(),
                part["v"].astype("<f8").tobytes(), float(part["away"].max()), float(length),
                np.sort(part["away"])[:top + 1].tolist())

    kinds = [pa.int32(), pa.bool_(), pa.int32(), pa.binary(), pa.binary(), pa.float64(), pa.float64(),
             pa.list_(pa.float64())]
    names = ["cell", "query", "n", "ids", "vectors", "reach", "longest", "near"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in ("vec_id", "query", "cell", "away")}
            rows["v"] = _matrix(batch.column("v"))
            kind = rows["cell"] * 2 + rows["query"]
            edge = np.r_[0, np.flatnonzero(np.diff(kind)) + 1, len(kind)]
            out = []
            for a, b in zip(edge, edge[1:]):
                size = QUERY_ROWS if rows["query"][a] else BLOCK_ROWS
                out += [block({k: x[i:min(b, i + size)] for k, x in rows.items()}) for i in range(a, b, size)]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)

    n = shuffle_width(placed.sparkSession)
    return (placed.repartitionByRange(n, "query", "cell", "away", "vec_id")
            .sortWithinPartitions("query", "cell", "away", "vec_id").mapInArrow(run, BLOCK))


def needed_cells(summary: list, pivots: np.ndarray, top: int) -> list[tuple[int, int]]:
    """Pairs of query cell and data cell that may hold one of the ``top`` best.

    With x = p + d, an inner product q.x lies within |q||d| of q.p.  The
    nearest distances of all cells give ``top + 1`` vectors (one may be the
    query itself) that any query of the cell scores at least ``least`` with;
    a cell whose best possible score is lower is not needed.
    """
    data = [s for s in summary if not s["query"]]
    pairs = []
    for q in (s for s in summary if s["query"]):
        middle = pivots[q["cell"]]
        floor, ceiling = [], []
        for s in data:
            p = pivots[s["cell"]]
            spread = q["reach"] * np.sqrt((p ** 2).sum())
            floor += [middle @ p - spread - q["longest"] * d for d in s["near"]]
            ceiling.append(middle @ p + spread + q["longest"] * s["reach"])
        least = sorted(floor)[-top - 1] if len(floor) > top else -np.inf
        pairs += [(q["cell"], s["cell"]) for s, most in zip(data, ceiling) if most >= least - 1e-6]
    return pairs


def top_inner_products(vectors: DataFrame, is_query: Column, top: int = TOP, pivots: int = PIVOTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``top`` best rows.

    ``vectors`` has ``vec_id`` and ``v`` (whole numbers).  Vectors shorter than
    the longest one count as having zeros at their end, which changes no inner
    product.  The query's own id is no candidate; ties go to the smaller id.
    Repeated rows are candidates each.  No vectors give an empty result.

    Pivots are a fixed number of rows chosen by hash, so only they and one
    summary per cell reach the driver.  Data blocks go only to the query cells
    whose bounds need them.  A pair of blocks is solved in one product and
    leaves ``top`` rows a query.
    """
    spark = vectors.sparkSession
    longest = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("v"))
    vectors = vectors.withColumn("v", F.when(F.size("v") == longest, F.col("v")).otherwise(F.concat("v", zeros)))
    vectors = vectors.withColumn("query", F.lit(False)).unionByName(
        vectors.filter(is_query).withColumn("query", F.lit(True)))
    chosen = vectors.filter("not query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    answer = "query_id long, vec_id long, score long"
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = np.unique(np.array([r["v"] for r in chosen]), axis=0)
    blocks = stored(blocks_of(cells_of(vectors, centres), top), "vector-blocks")
    near = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, top + 1)
    # Blocks of a cell reduce in levels: the list never holds more than its blocks' nearest.
    summary = (blocks.groupBy("cell", "query", F.spark_partition_id())
               .agg(F.max("reach").alias("reach"), F.max("longest").alias("longest"), near.alias("near"))
               .groupBy("cell", "query")
               .agg(F.max("reach").alias("reach"), F.max("longest").alias("longest"), near.alias("near")).collect())
    plan = spark.createDataFrame(needed_cells(summary, centres, top) or [(-1, -1)], "query_cell int, cell int")
    queries = blocks.filter("query").select(F.col("cell").alias("query_cell"), F.col("ids").alias("query_ids"),
                                            F.col("vectors").alias("query_vectors"))
    width = len(centres[0])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                qid, ids = (np.frombuffer(row[k], "<i8") for k in ("query_ids", "ids"))
                q, v = (np.frombuffer(row[k], "<f8").reshape(-1, width).astype(np.float64)
                        for k in ("query_vectors", "vectors"))
                order = np.argsort(ids, kind="stable")
                score = q @ v[order].T
                score[qid[:, None] == ids[order][None, :]] = -np.inf
                keep = min(top, len(ids))
                cut = -np.partition(-score, keep - 1, axis=1)[:, keep - 1:keep]
                i, j = np.nonzero((score >= cut) & (score > -np.inf))
                # Ties at the cut stand in order of id; the first of them fill the places left.
                better = (score > cut).sum(axis=1)
                tie = score[i, j] == cut[i, 0]
                start = np.searchsorted(i, np.arange(len(qid)))
                seen = np.cumsum(tie) - tie
                place = seen - seen[np.minimum(start, max(len(i) - 1, 0))][i] if len(i) else seen
                ok = ~tie | (place < keep - better[i])
                i, j = i[ok], j[ok]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(qid[i]), pa.array(ids[order][j]), pa.array(score[i, j].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    pairs = (blocks.filter("not query").select("cell", "ids", "vectors")
             .join(F.broadcast(plan), "cell").join(queries, "query_cell")
             .select("query_ids", "query_vectors", "ids", "vectors"))
    found = pairs.repartition(shuffle_width(spark)).mapInArrow(solve, answer)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", best).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best neighbours of every twentieth vector of ``embeddings``."""
    vectors = whole_vectors(read(spark, folder, "embeddings"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)
