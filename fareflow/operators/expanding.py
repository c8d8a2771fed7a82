"""Expanding least squares: refit on all history and score every row.

For row i (in ``order``, optionally within a group) the model is the least
squares fit with an intercept over rows 1..i (``include_current=True``, the
stream scorer's behaviour: the first row predicts its own target) or over
rows 1..i-1 (honest out-of-sample scoring; the first row has no prediction).

Refitting from scratch per row is quadratic.  Instead the fit state is kept
as (n, mean, R): the row count, the mean of z = [x, y] and the upper
triangular factor R of the centred data, so R'R is the co-moment matrix.
Adding a row is a square-root Welford step,

    mean' = mean + (z - mean) / (n + 1)
    R'    = qr([R; sqrt(n / (n + 1)) * (z - mean)])

and two states merge with the pairwise (Chan et al.) update in the same form.
Working on R rather than R'R keeps the singular values of the centred data,
so the minimum-norm solution and its cut-off (singular values below ``rcond``
times the largest) are computed without squaring the condition number.

Distribution is a blocked prefix scan: the order key is cut into balanced
ranges; each (group, block) is summarised on its own; one small task per
group merges the block summaries into each block's starting state; each
(group, block) then replays its rows from that start.  A hot group is split
across many blocks, and no task holds more than one block of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.ordering import BLOCK, block_boundaries, with_blocks
from fareflow.session import checkpointed, default_parallelism

RCOND = 1e-10
FINAL_BLOCK = 2**31 - 1
INITIAL_BLOCK = -1
# Largest loss of accuracy (as a ratio) that co-moments may have.
MAX_LOSS = 1e-6
_FIRST_CHUNK = 32
_CHUNK = 4096


def empty_state(p: int):
    return 0, np.zeros(p), np.zeros((p, p))


def block_state(z: np.ndarray):
    """(n, mean, R) of the rows of ``z``."""
    n, p = z.shape
    if n == 0:
        return empty_state(p)
    m = z.mean(axis=0)
    r = np.linalg.qr(z - m, mode="r")
    out = np.zeros((p, p))
    out[: r.shape[0]] = r
    return n, m, out


def merge_states(a, b):
    """Pairwise merge of two (n, mean, R) states."""
    na, ma, ra = a
    nb, mb, rb = b
    if nb == 0:
        return a
    if na == 0:
        return b
    n = na + nb
    delta = mb - ma
    r = np.linalg.qr(np.vstack([ra, rb, np.sqrt(na * nb / n) * delta]), mode="r")
    return n, ma + delta * (nb / n), r[: ra.shape[0]]


def _predict(means: np.ndarray, rs: np.ndarray, xs: np.ndarray, d: int, scaled: bool,
             rcond: float) -> np.ndarray:
    """Fitted values at ``xs`` for a stack of states (one per row)."""
    rxx = rs[:, :d, :d]
    rxy = rs[:, :d, d]
    if scaled:
        norms = np.linalg.norm(rxx, axis=1)
        inv = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
        pinv = np.linalg.pinv(rxx * inv[:, None, :], rcond=rcond)
        beta = inv * np.einsum("mij,mj->mi", pinv, rxy)
    else:
        pinv = np.linalg.pinv(rxx, rcond=rcond)
        beta = np.einsum("mij,mj->mi", pinv, rxy)
    return means[:, d] + np.einsum("mi,mi->m", xs - means[:, :d], beta)


def _row_by_row(z: np.ndarray, start, include_current: bool, rcond: float) -> np.ndarray:
    """Predictions for rows ``z`` from a QR factor updated at every row."""
    m, p = z.shape
    n, mean, r = start
    means, rs = np.empty((m, p)), np.empty((m, p, p))
    valid = np.ones(m, dtype=bool)
    for k, row in enumerate(z):
        if not include_current:
            means[k], rs[k], valid[k] = mean, r, n > 0
        n += 1
        delta = row - mean
        mean = mean + delta / n
        if n > 1:
            r = np.linalg.qr(np.vstack([r, np.sqrt((n - 1) / n) * delta]), mode="r")[:p]
        if include_current:
            means[k], rs[k] = mean, r
    out = _predict(means, rs, z[:, :p - 1], p - 1, include_current, rcond)
    out[~valid] = np.nan
    return out


def _all_at_once(z: np.ndarray, start, include_current: bool) -> np.ndarray | None:
    """Predictions for rows ``z`` from cumulative co-moments.

    None if any row's fit is too close to singular for them: co-moments square
    the condition number.  Features that are constant so far get no weight.
    """
    n0, mean, r = start
    if n0 == 0:
        return None
    m, p = z.shape
    d = p - 1
    w = z - mean
    total, square = np.zeros((m + 1, p)), np.zeros((m + 1, p, p))
    np.cumsum(w, axis=0, out=total[1:])
    np.cumsum(w[:, :, None] * w[:, None, :], axis=0, out=square[1:])
    rows = slice(1, None) if include_current else slice(0, m)
    n, total, square = (n0 + np.arange(m + 1.0))[rows, None], total[rows], square[rows] + r.T @ r
    moments = square - total[:, :, None] * (total / n)[:, None, :]
    spread = np.einsum("mii->mi", moments)[:, :d]
    before = np.einsum("mii->mi", square)[:, :d]
    varies = before > 0
    if (spread[varies] <= MAX_LOSS * before[varies]).any():
        return None
    norm = np.sqrt(np.where(varies, spread, 1.0))
    uneven = (np.where(varies, norm, 0).max(axis=1) * MAX_LOSS > np.where(varies, norm, np.inf).min(axis=1)).any()
    # Only fits without the current row depend on the columns' scales.
    if uneven and not include_current:
        return None
    scaled = moments[:, :d, :d] / (norm[:, :, None] * norm[:, None, :]) + np.eye(d) * ~varies[:, None, :]
    try:
        inverse = np.linalg.inv(scaled)
    except np.linalg.LinAlgError:
        return None
    if not np.abs(inverse).max() * MAX_LOSS < 1:
        return None
    beta = np.einsum("mij,mj->mi", inverse, moments[:, :d, d] / norm) / norm
    at = mean + total / n
    return at[:, d] + np.einsum("mi,mi->m", z[:, :d] - at[:, :d], beta)


def replay(z: np.ndarray, start, include_current: bool, rcond: float = RCOND) -> tuple[np.ndarray, tuple]:
    """Predictions for rows ``z`` (ordered) from ``start``; returns (predictions, end state).

    Rows are scored in chunks, from cumulative co-moments where the fits are
    well conditioned and row by row elsewhere, mostly in the first few rows.

    With ``include_current`` the fitted value at a training row is the same
    for every least-squares solution, so columns are rescaled to unit norm
    before the pseudo-inverse for accuracy; otherwise the minimum-norm
    solution is taken in the original scale, as stated.
    """
    state, preds = start, [np.zeros(0)]
    lo, size = 0, _FIRST_CHUNK
    while lo < len(z):
        part = z[lo:lo + size]
        out = _all_at_once(part, state, include_current)
        if out is None:
            out = _row_by_row(part, state, include_current, rcond)
        else:
            size = min(2 * size, _CHUNK)
        preds.append(out)
        state = merge_states(state, block_state(part))
        lo += len(part)
    return np.concatenate(preds), state


def _state_from(row, p: int):
    n = int(row["n"])
    if n == 0:
        return empty_state(p)
    return n, np.asarray(row["mean"], dtype=float), np.asarray(row["r"], dtype=float).reshape(p, p)


def _schema_of(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols]


def expanding_least_squares(df: DataFrame, features: Sequence[str], label: str, order: str,
                            within: Sequence[str] = (), keep: Sequence[str] = (),
                            include_current: bool = True, initial_state: DataFrame | None = None,
                            rows_per_block: int = 50_000, max_blocks: int = 65536,
                            min_blocks: int | None = None,
                            rcond: float = RCOND) -> tuple[DataFrame, DataFrame]:
    """Score every row of ``df`` with a least-squares fit over its history.

    Rows must have non-null ``features`` and ``label`` and a unique numeric
    ``order`` (per group).  Returns ``(scored, final)``: scored has
    ``within``, ``order``, ``keep``, ``label`` and ``prediction``; final has
    one state per group (``within``, n, mean, r) to carry into a later batch
    through ``initial_state``.
    """
    within = list(within)
    feats = list(features)
    d = len(feats)
    p = d + 1
    spark = df.sparkSession
    group = within if within else ["__all"]
    base = df if within else df.withColumn("__all", F.lit(0))
    rows = base.select(*group, order, *keep,
                       *[F.col(f).cast("double").alias(f"__x{i}") for i, f in enumerate(feats)],
                       F.col(label).cast("double").alias("__y"))
    xcols = [f"__x{i}" for i in range(d)]
    # The rows are read twice (block boundaries, then the scan itself), so
    # they are checkpointed once instead of recomputing their lineage.
    rows = checkpointed(rows)
    bounds = block_boundaries(rows, order, rows_per_block, max_blocks,
                              min_blocks or default_parallelism(spark))
    # One task per block: an explicit partition count keeps adaptive
    # execution from merging the (small) block shuffles into one task, and
    # the summary and scoring stages reuse this partitioning.
    parts = 2 * max(len(bounds) + 1, default_parallelism(spark))
    rows = with_blocks(rows, order, bounds).repartition(parts, *group, BLOCK)

    gtypes = _schema_of(base, group)
    state_schema = ", ".join(gtypes + [f"`{BLOCK}` int", "n bigint", "mean array<double>",
                                       "r array<double>"])

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        z = pdf[xcols + ["__y"]].to_numpy(dtype=float)
        n, m, r = block_state(z)
        out = pdf.iloc[:1][group + [BLOCK]].copy()
        out["n"] = n
        out["mean"] = [m.tolist()]
        out["r"] = [r.ravel().tolist()]
        return out

    summaries = rows.groupBy(*group, BLOCK).applyInPandas(summarize, state_schema)
    if initial_state is not None:
        init = initial_state if within else initial_state.withColumn("__all", F.lit(0))
        summaries = summaries.unionByName(
            init.select(*group, F.lit(INITIAL_BLOCK).alias(BLOCK), "n", "mean", "r"))

    def prefix(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLOCK)
        state = empty_state(p)
        recs = []
        key = [pdf.iloc[0][g] for g in group]
        for _, row in pdf.iterrows():
            b = int(row[BLOCK])
            if b != INITIAL_BLOCK:
                recs.append(key + [b, state[0], state[1].tolist(), state[2].ravel().tolist()])
            state = merge_states(state, _state_from(row, p))
        recs.append(key + [FINAL_BLOCK, state[0], state[1].tolist(), state[2].ravel().tolist()])
        return pd.DataFrame(recs, columns=group + [BLOCK, "n", "mean", "r"])

    # One small state a block, which the scores and the final state both need: the blocks are summarised once.
    starts = checkpointed(summaries.groupBy(*group).applyInPandas(prefix, state_schema))

    keep_types = _schema_of(base, keep)
    out_schema = ", ".join(gtypes + _schema_of(base, [order]) + keep_types
                           + ["__y double", "prediction double"])

    def score(rows_pdf: pd.DataFrame, start_pdf: pd.DataFrame) -> pd.DataFrame:
        if rows_pdf.empty:
            return pd.DataFrame(columns=group + [order, *keep, "__y", "prediction"])
        rows_pdf = rows_pdf.sort_values(order, kind="mergesort")
        start = _state_from(start_pdf.iloc[0], p) if not start_pdf.empty else empty_state(p)
        z = rows_pdf[xcols + ["__y"]].to_numpy(dtype=float)
        preds, _ = replay(z, start, include_current, rcond)
        out = rows_pdf[group + [order, *keep, "__y"]].copy()
        out["prediction"] = preds
        return out

    block_starts = starts.where(F.col(BLOCK) != FINAL_BLOCK).repartition(parts, *group, BLOCK)
    scored = (rows.groupBy(*group, BLOCK)
              .cogroup(block_starts.groupBy(*group, BLOCK))
              .applyInPandas(score, out_schema))
    scored = (scored.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))
              .withColumnRenamed("__y", label))
    final = starts.where(F.col(BLOCK) == FINAL_BLOCK).drop(BLOCK)
    if not within:
        scored = scored.drop("__all")
        final = final.drop("__all")
    return scored, final


def state_coefficients(n: int, mean: np.ndarray, r: np.ndarray, rcond: float = RCOND):
    """Minimum-norm coefficients and intercept of a state."""
    d = len(mean) - 1
    if n == 0:
        return np.zeros(d), float("nan")
    beta = np.linalg.pinv(r[:d, :d], rcond=rcond) @ r[:d, d]
    return beta, float(mean[d] - mean[:d] @ beta)


def fit_state(df: DataFrame, features: Sequence[str], label: str, order: str,
              within: Sequence[str] = ()) -> DataFrame:
    """The (n, mean, R) state of all rows of ``df`` per group, ready to seed a later scan."""
    _, final = expanding_least_squares(df, features, label, order, within=within)
    return checkpointed(final)
