"""Centroid clustering of wide vectors: Lloyd's rounds over shards of columns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.store import read, stored
from fareflow.llm.vectors import matrix, packed, products, unpacked, whole_components

SHARD_COLUMNS = 32
BLOCK_ROWS = 4096
SHARDS = "block long, shard int, n int, ids binary, v binary"
NEAREST = "block long, n int, ids binary, cluster binary, distance binary"


def column_shards(vectors: DataFrame, width: int, columns: int = SHARD_COLUMNS) -> DataFrame:
    """``vectors`` (``vec_id``, ``v``) cut in blocks of rows and shards of columns.

    Each row of the result holds one shard of one block; shard 0 also carries
    the ids.  Rows without an id keep their place, marked as absent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                v, ids = matrix(part.column("v"), width), part.column("vec_id")
                named = np.stack([ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)], axis=1)
                for shard, first in enumerate(range(0, width, columns)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([shard], pa.int32()), pa.array([len(v)], pa.int32()),
                         pa.array([None if shard else packed(named)], pa.binary()),
                         pa.array([packed(v[:, first:first + columns])], pa.binary())],
                        ["block", "shard", "n", "ids", "v"])
                block += 1

    return vectors.select(F.col("vec_id").cast("long"), "v").mapInArrow(run, SHARDS)


def nearest(shards: DataFrame, centroids: np.ndarray, columns: int = SHARD_COLUMNS) -> DataFrame:
    """Nearest centroid (ties: the smaller number) and squared distance for every block of rows.

    A task only uses its shard's slice of the centroids.  Partial distances of
    a block's shards meet by the block's key, and are added there.
    """
    k = len(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = centroids[:, row["shard"] * columns:][:, :columns]
                v = unpacked(row["v"], row["n"], own.shape[1])
                away = (v ** 2).sum(axis=1)[:, None] + (own ** 2).sum(axis=1) - 2 * products(v, own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), pa.array([row["n"]], pa.int32()), pa.array([row["ids"]], pa.binary()),
                     pa.array([packed(away)], pa.binary())], ["block", "n", "ids", "away"])

    def add(_: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, ids = 0, None
        for part in parts:
            for row in part.to_pylist():
                total = total + unpacked(row["away"], row["n"], k)
                ids, block = ids or row["ids"], row["block"]
        cluster = total.argmin(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([len(total)], pa.int32()), pa.array([ids], pa.binary()),
             pa.array([packed(cluster)], pa.binary()), pa.array([packed(total.min(axis=1))], pa.binary())],
            ["block", "n", "ids", "cluster", "distance"])

    return (shards.mapInArrow(partial, "block long, n int, ids binary, away binary")
            .groupBy("block").applyInArrow(add, NEAREST))


def moved(shards: DataFrame, centroids: np.ndarray, columns: int = SHARD_COLUMNS) -> np.ndarray:
    """Centroids after one round: floor(sum / count) of their vectors; empty ones stay.

    Every task sums its shard's columns by cluster.  Only k x width sums,
    whatever the number of vectors, reach the driver.
    """
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, width), np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                own = slice(row["shard"] * columns, min(width, (row["shard"] + 1) * columns))
                v = unpacked(row["v"], row["n"], own.stop - own.start)
                cluster = unpacked(row["cluster"], row["n"]).ravel()
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                total[found, own] += np.add.reduceat(v[order], first)
                count[found, own] += np.diff(np.r_[first, len(v)])[:, None]
        c, d = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(d), pa.array(total[c, d]), pa.array(count[c, d])],
                                         ["c", "d", "total", "count"])

    placed = nearest(shards, centroids, columns).select("block", "cluster")
    after = centroids.copy()
    for c, d, total, count in (shards.select("block", "shard", "n", "v").join(placed, "block")
                               .mapInArrow(sums, "c long, d long, total long, count long")
                               .groupBy("c", "d").agg(F.sum("total"), F.sum("count")).collect()):
        after[c, d] = total // count
    return after


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ``seed:vec_id`` has the smallest SHA-256; fewer, if there are fewer."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.select(key.alias("key"), "v").filter("key is not null").orderBy("key", "v").limit(k).collect()
    return np.array([r["v"] for r in first], np.int64)


def cluster_vectors(vectors: DataFrame, width: int, k: int, rounds: int, seed: int = 0,
                    columns: int = SHARD_COLUMNS) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``v``, whole numbers; rows of another
    length than ``width`` are left out.  After ``rounds`` rounds each vector is
    assigned once more.  Distances are squared and exact.  The digest is that
    of the centroid's components, joined by commas.

    Repeated rows count each.  Rows without an id are assigned, but never
    start a centroid.  Without a vector that can start one, the result is
    empty.  Sums beyond 64 bits are given as the largest number of that size.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
              "centroid_sha256 string")
    vectors = vectors.filter(F.size("v") == width).select("vec_id", "v")
    centroids = starting_centroids(vectors, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], schema)
    shards = stored(column_shards(vectors, width, columns), "vector-shards")
    for _ in range(rounds):
        centroids = moved(shards, centroids, columns)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpacked(row["ids"], row["n"], 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[:, 0], mask=ids[:, 1] == 0),
                     pa.array(unpacked(row["cluster"], row["n"]).ravel().astype(np.int32)),
                     pa.array(unpacked(row["distance"], row["n"]).ravel())], ["vec_id", "cluster", "distance"])

    placed = stored(nearest(shards, centroids, columns).mapInArrow(rows, "vec_id long, cluster int, distance long"),
                    "vector-clusters")
    sums = dict(placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    most = (1 << 63) - 1
    facts = [(c, min(int(own), most), min(int(sum(sums.values())), most),
              hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, own in sums.items()]
    # One row for each of the k centroids.
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                             "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """``embeddings`` of 64 components in 40 clusters, after 5 rounds."""
    vectors = whole_components(read(spark, folder, "embeddings"), 256)
    return cluster_vectors(vectors, width=64, k=40, rounds=5, seed=2)
