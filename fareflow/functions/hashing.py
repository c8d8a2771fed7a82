"""Repeatable, layout-independent row assignment by a hash of the key.

``randomSplit`` changes with partitioning even when seeded; a hash of the key
does not, so the same rows land in train on any cluster and every copy of a
row lands on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296


def key_hash32(key, seed: int = 42) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of md5('<seed>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_train(key, fraction: float = 0.75, seed: int = 42) -> Column:
    """True when the key hashes below ``fraction`` of 2^32."""
    return key_hash32(key, seed) < F.lit(int(fraction * TWO_32))


def split_label(key, fraction: float = 0.75, seed: int = 42) -> Column:
    return F.when(is_train(key, fraction, seed), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key, folds: int = 5, seed: int = 42) -> Column:
    """Fold number 0..folds-1 of a key."""
    return F.pmod(key_hash32(key, seed), F.lit(folds)).cast("int")
