"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.store import read
from fareflow.llm.text import utf8

TRAIN_DOCUMENTS = 4000
HOLD_OUT_FOLDS = 5
GOOD_FROM = 0.3

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
# ASCII without letters, digits and white space.
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Upper edges of the ranges that a line's feature falls in.
EDGES = np.array([0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8, 0.95])
FEATURES = 7
CELLS = FEATURES * (len(EDGES) + 1)


def line_features(line: bytes) -> tuple[float, ...]:
    """Shares, from 0 to 1, that describe one line whatever its language."""
    n = len(line) or 1
    tokens = line.split()
    count = len(tokens) or 1
    marks = n - len(line.translate(None, MARKS))
    return ((n - len(line.translate(None, UPPER))) / n,
            (n - len(line.translate(None, DIGITS))) / n,
            marks / n,
            len(set(tokens)) / count,
            min(1.0, len(tokens) / 100),
            min(1.0, n / count / 20),
            1.0 if line[-1:] in (b".", b"!", b"?", b":") else 0.0)


def line_cells(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the active weight of each feature of it and of its neighbours; and its length.

    The edges of a text count as neighbours of their own kind.
    """
    lines = text.split(b"\n")
    shares = np.array([line_features(x) for x in lines])
    cells = np.searchsorted(EDGES, shares, "right") + np.arange(FEATURES) * (len(EDGES) + 1)
    around = np.full((len(lines) + 2, FEATURES), 3 * CELLS)
    around[1:-1] = cells
    before = np.where(around[:-2] < 3 * CELLS, around[:-2] + CELLS, 3 * CELLS)
    after = np.where(around[2:] < 3 * CELLS, around[2:] + 2 * CELLS, 3 * CELLS + 1)
    return np.hstack([cells, before, after]), np.fromiter(map(len, lines), np.float64, len(lines)) + 1


def _logaddexp_pair(a: np.ndarray, step: np.ndarray) -> np.ndarray:
    """log sum over the state before, for two states."""
    return np.logaddexp(a[:, :1] + step[0], a[:, 1:] + step[1])


def marginals(unary: np.ndarray, sizes: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over chains laid end to end.

    ``unary`` is each line's score for "good", ``sizes`` the lines of each
    chain, ``step`` the 2 x 2 transition scores.  Returns the log-probability
    of "good" and "bad" for each line, each chain's log-partition, and the
    expected transitions.  All chains advance together, longest first.
    """
    first = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    live = np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), "right")
    own = np.stack([np.zeros(len(unary)), unary], axis=1)
    ahead, back = own.copy(), np.zeros_like(own)
    for t in range(1, len(live)):
        at = first[order[:live[t]]] + t
        ahead[at] += _logaddexp_pair(ahead[at - 1], step)
    total = np.logaddexp(*ahead[first + sizes - 1].T)
    moves = np.zeros((2, 2))
    for t in range(len(live) - 1, 0, -1):
        chain = order[:live[t]]
        at = first[chain] + t
        right = own[at] + back[at]
        back[at - 1] = _logaddexp_pair(right, step.T)
        pair = ahead[at - 1][:, :, None] + step + right[:, None, :] - total[chain][:, None, None]
        moves += np.exp(pair).sum(axis=0)
    return ahead + back - np.repeat(total, sizes)[:, None], total, moves


def fit(cells: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rounds: int = 150,
        rate: float = 0.3, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions of greatest penalised likelihood, by adaptive gradient steps.

    Each line of a training document carries the document's label.
    """
    weights, step = np.zeros(3 * CELLS + 2), np.zeros((2, 2))
    sums = [np.full_like(weights, 1e-8), np.full_like(step, 1e-8)]
    line_label = np.repeat(labels, sizes)
    seen = np.zeros((2, 2))
    for y in (0, 1):
        seen[y, y] = (sizes[labels == y] - 1).sum()
    # A document counts once, however many lines it has.
    for _ in range(rounds):
        log_p, _, moves = marginals(weights[cells].sum(axis=1), sizes, step)
        miss = line_label - np.exp(log_p[:, 1])
        up = np.bincount(cells.ravel(), np.repeat(miss, cells.shape[1]), len(weights)) / len(sizes)
        for value, gradient, total in ((weights, up - penalty * weights, sums[0]),
                                       (step, (seen - moves) / len(sizes) - penalty * step, sums[1])):
            total += gradient ** 2
            value += rate * gradient / np.sqrt(total)
    return weights, step


def held_out(doc_id: Column, folds: int = HOLD_OUT_FOLDS) -> Column:
    """Whether labels of this document are kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most ``limit`` labelled documents, chosen by a hash of their ids.

    Only line features of that bounded sample reach the driver.  Rows without
    an id or a label, and held-out ids, take no part.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [line_cells(t)[0].astype("<i2").tobytes() for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(cells, pa.binary())],
                                             ["quality", "cells"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(run, "quality int, cells binary").collect())
    if not rows:
        return np.zeros(3 * CELLS + 2), np.zeros((2, 2))
    parts = [np.frombuffer(r["cells"], "<i2").reshape(-1, 3 * FEATURES) for r in rows]
    return fit(np.concatenate(parts).astype(np.int64), np.array([len(p) for p in parts]),
               np.array([r["quality"] for r in rows]))


def text_scores(texts: Iterator[bytes], model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Share of each text (by length) that stands in good lines, from 0 to 1."""
    weights, step = model
    out = [np.zeros(0)]
    for some in batched(texts, 500):
        cells, lengths = zip(*map(line_cells, some))
        sizes = np.array([len(x) for x in lengths])
        unary = np.concatenate([weights[c].sum(axis=1) for c in cells])
        good = np.exp(marginals(unary, sizes, step)[0][:, 1])
        length, first = np.concatenate(lengths), np.cumsum(sizes) - sizes
        out.append(np.add.reduceat(good * length, first) / np.add.reduceat(length, first))
    return np.clip(np.concatenate(out), 0, 1)


def scored(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every row; other columns are ignored.

    Null and empty texts are one empty line and get its score.  Without any
    training labels every score is 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text_scores(utf8(batch.column("text")), model))],
                ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, with all their columns.

    The score is computed next to each row, so nothing is shuffled.  Null and
    empty texts are one empty line and get its score; repeated rows stay or go
    together, and an empty table stays empty.
    """
    model = train(docs, labels)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(text_scores(utf8(texts), model), pa.float64())

    return docs.filter(F.arrow_udf(score, "double")(F.col("text")) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    docs = read(spark, folder, "documents")
    scores = scored(docs, train(docs, read(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
