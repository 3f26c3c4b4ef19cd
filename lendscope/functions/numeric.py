"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(x: Column) -> Column:
    """Round to two decimals, halves to even: rint(x * 100) / 100."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def sigmoid(z: Column) -> Column:
    """Logistic function 1 / (1 + exp(-z))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def unit_hash(*cols: Column, seed: int = 42) -> Column:
    """A uniform double in [0, 1) derived from the given columns and a seed.

    It depends only on the values, never on partitioning or row order, so retries
    and re-runs agree and adding rows leaves earlier rows' draws unchanged.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def uniform_key_hash(key: str | Column, seed: int = 42, salt: str = "") -> Column:
    """``unit_hash`` of one key column, with an optional salt for independent draws."""
    key_col = F.col(key) if isinstance(key, str) else key
    if salt:
        return unit_hash(key_col, F.lit(salt), seed=seed)
    return unit_hash(key_col, seed=seed)
