"""Category encoders.

Frequency codes
    Distinct non-null values of a column ranked by descending row count, ties
    by ascending value (code-point order), from 0.  Null, and any value the
    encoder never saw, gets the number of distinct values.  Values compare
    exactly: case, white space and Unicode form all matter.  This is the
    ordering of MLlib's ``StringIndexer(stringOrderType='frequencyDesc',
    handleInvalid='keep')``, fitted for all columns in one aggregate.

First-seen codes
    Values coded 0, 1, 2, ... in order of first appearance along an order
    column; a code never changes once given.  This is the batch form of the
    dictionary a stream grows as messages arrive.

The fitted state of both is a table ``(column_name, value, n|first, code)``,
not a driver-side map, so it scales with the number of distinct values.
Applying it is one hash join per column, broadcast when the column's
dictionary is below a checked size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.ordering import positions, rank_by_count

# Dictionaries of columns with at most this many values are broadcast.
BROADCAST_MAX_VALUES = 1_000_000


def long_values(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column): column_name, value as text."""
    packed = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(*extra, F.explode(packed).alias("__kv")).select(*extra, "__kv.*")


@dataclass
class FrequencyCodes:
    """Fitted frequency encoder: the code table and per-column value counts."""

    table: DataFrame          # column_name, value, n, code (includes the null row)
    sizes: dict[str, int]     # distinct non-null values per column = code of null/unseen
    columns: tuple[str, ...]
    _counts: DataFrame | None = None   # value counts the table was ranked from, kept until released

    def release(self) -> None:
        """Free the cached value counts and code table."""
        if self._counts is not None:
            self._counts.unpersist()
        self.table.unpersist()

    def transform(self, df: DataFrame, suffix: str = "_indexed",
                  as_double: bool = True) -> DataFrame:
        out = lookup_codes(df, self.table.where(F.col("value").isNotNull()), self.columns, suffix,
                           sizes=self.sizes)
        for c in self.columns:
            out = out.withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(self.sizes.get(c, 0)))
                                 .cast("double" if as_double else "int"))
        return out


def lookup_codes(df: DataFrame, table: DataFrame, cols: Sequence[str], suffix: str,
                 sizes: dict[str, int] | None = None) -> DataFrame:
    """Add ``<col><suffix>`` codes from a ``(column_name, value, code)`` table.

    Every column joins its own part of the table.  Columns with at most
    ``BROADCAST_MAX_VALUES`` values in ``sizes`` are broadcast; a column with
    more leaves the others as they are.  Values missing from the table get null.
    """
    d = table.select(F.col("column_name").alias("__c"), F.col("value").alias("__v"),
                     F.col("code").alias("__code"))
    out = df
    for i, c in enumerate(cols):
        own = d.where(F.col("__c") == c)
        if sizes is not None and sizes.get(c, 0) <= BROADCAST_MAX_VALUES:
            own = F.broadcast(own)
        side = own.alias(f"__d{i}")
        out = (out.join(side, (F.col(f"__d{i}.__c") == F.lit(c))
                        & (out[c].cast("string") == F.col(f"__d{i}.__v")), "left")
                  .withColumn(c + suffix, F.col(f"__d{i}.__code"))
                  .drop(F.col(f"__d{i}.__c")).drop(F.col(f"__d{i}.__v")).drop(F.col(f"__d{i}.__code")))
    return out


def fit_frequency_codes(df: DataFrame, cols: Sequence[str]) -> FrequencyCodes:
    """Fit frequency codes for ``cols`` in one pass over ``df``.

    The value counts use partial aggregation, so a hot value is counted on
    the map side and never gathered.  The code table is persisted: it is
    the encoder's fitted state, read by one join per column, and is small
    (one row per distinct value).
    """
    # One row per distinct value: small next to the rows, and read twice
    # (the tie-size check and the ranking), so it is kept.
    counts = (long_values(df, cols)
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))).persist()
    nonnull = counts.where(F.col("value").isNotNull())
    # One small action: distinct values per column and the largest group of
    # values sharing one count (which picks the ranking method).
    per_column = (nonnull.groupBy("column_name", "n").agg(F.count(F.lit(1)).alias("__m"))
                  .groupBy("column_name").agg(F.sum("__m").alias("k"), F.max("__m").alias("tie"))
                  .collect())
    sizes = {r["column_name"]: int(r["k"]) for r in per_column}
    largest = max((int(r["tie"]) for r in per_column), default=0)
    ranked = rank_by_count(nonnull, "column_name", "value", "n", "code", largest_tie=largest)
    null_rows = counts.where(F.col("value").isNull()).select("column_name", "value", "n")
    null_codes = F.coalesce(F.element_at(F.create_map(*[x for c, k in sizes.items()
                                                         for x in (F.lit(c), F.lit(k))]),
                                         F.col("column_name")), F.lit(0)) if sizes else F.lit(0)
    nulls = null_rows.withColumn("code", null_codes.cast("long"))
    table = (ranked.select("column_name", "value", "n", F.col("code").cast("long"))
             .unionByName(nulls)
             .withColumn("code", F.col("code").cast("double"))
             .persist())
    return FrequencyCodes(table=table, sizes=sizes, columns=tuple(cols), _counts=counts)


def first_seen_table(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """First-appearance codes: column_name, value, code INT, first_<order>.

    ``first`` is the lowest ``order`` at which a value occurs; its code is the
    number of values of that column first seen earlier.  Two values of one
    column never share a first position, because a row holds one value per
    column, so the code is unique and dense per column.
    """
    first = (long_values(df, cols, extra=[order])
             .where(F.col("value").isNotNull())
             .groupBy("column_name", "value").agg(F.min(order).alias("first")))
    coded = positions(first, "first", name="code", within=["column_name"])
    return coded.select("column_name", "value", F.col("code").cast("int"), "first")


def apply_codes(df: DataFrame, table: DataFrame, cols: Sequence[str], suffix: str = "_code",
                sizes: dict[str, int] | None = None) -> DataFrame:
    """Replace values by codes from a ``(column_name, value, code)`` table.

    Nulls and values missing from the table get a null code.  The table is
    broadcast for each column whose checked size allows.
    """
    return lookup_codes(df, table, cols, suffix, sizes=sizes)


def table_sizes(table: DataFrame) -> dict[str, int]:
    """Values per column of a code table (one small aggregate)."""
    return {r[0]: int(r[1]) for r in
            table.groupBy("column_name").agg(F.count(F.lit(1))).collect()}
