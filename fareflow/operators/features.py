"""Feature vectors: packing ordered numeric columns and reading elements back.

Vectors are kept as ``ARRAY<DOUBLE>`` in tables (portable, readable by SQL
engines) and converted to MLlib vectors only where an MLlib stage needs
them.  Both directions are JVM functions, so no Python worker is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features",
                      as_vector: bool = False) -> DataFrame:
    """Pack ``cols`` in order into one array (or MLlib vector) column.

    A null in any input gives a null vector rather than a silent gap.
    """
    present = None
    for c in cols:
        x = F.col(c).isNotNull()
        present = x if present is None else present & x
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    packed = array_to_vector(arr) if as_vector else arr
    return df.withColumn(out, F.when(present, packed))


def vector_element(col: str | Column, i: int = 0) -> Column:
    """Element ``i`` of a vector or array column as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), vector_to_array(c)[i])


def array_element(col: str | Column, i: int = 0) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c[i].cast("double")
