"""Number columns as small bytes, for rows that carry whole arrays through a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers by byte planes, compressed; high bytes that are alike cost almost nothing."""
    planes = np.ascontiguousarray(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueezed(data: bytes, n: int, kind: str) -> np.ndarray:
    """The ``n`` numbers of dtype ``kind`` again."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * n, "zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
