"""Vectors of whole numbers: cleaning, exact products, and packing for shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.columns import squeezed, unsqueezed

# Components stay within this, so that distances and products of a vector fit 64 bits.
LARGEST = 1 << 27


def whole_components(table: DataFrame, scale: int) -> DataFrame:
    """``table`` with ``v``: the components of ``embedding`` as floor(scale * x), in 64 bits.

    Rows without a vector, or with a null or non-finite component, are left
    out.  Results beyond ``LARGEST`` in size count as that.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    top = F.lit(float(LARGEST))
    return (table.filter(F.col("embedding").isNotNull() & finite)
            .withColumn("v", F.transform(x, lambda c: F.floor(F.greatest(F.least(c * scale, top), -top)))))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow list column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices.

    Doubles are far quicker and hold every sum below 2^53; larger ones are
    added in 64-bit integers.
    """
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def packed(numbers: np.ndarray) -> bytes:
    return squeezed(np.ascontiguousarray(numbers, "<i8").ravel())


def unpacked(data: bytes, rows: int, width: int = 1) -> np.ndarray:
    """The ``rows`` x ``width`` matrix that ``packed`` took."""
    return unsqueezed(data, rows * width, "<i8").reshape(rows, width)
