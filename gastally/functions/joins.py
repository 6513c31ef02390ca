"""Join helpers for nullable and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a standard inner, left, semi or anti join in a form eligible for AQE skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    no downstream operator relies on the partitioning. A plain join does not qualify when one side is an
    aggregate on the same keys, because Spark reuses its partitioning. Null-safe keys are hashed
    differently, which forces a separate shuffle on each side.
    """
    return null_safe_join(left, right.dropna(subset=list(keys)), keys, how)
