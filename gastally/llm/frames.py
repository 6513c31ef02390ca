"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gastally.functions.joins import join_skewed
from gastally.storage import ScratchSpace


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(
    df: DataFrame, key: str, tiebreaker: Column, *columns: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``tiebreaker`` for each non-null ``key``. If given, only ``columns`` are shuffled.

    Spark also drops duplicates before the shuffle, so heavily skewed keys are safe.
    """
    order_col = unique_column_name(df, "choice")
    projected_df = df.where(F.col(key).isNotNull()).select(
        *(columns or ["*"]), tiebreaker.alias(order_col)
    )
    ranked_df = projected_df.withColumn(
        order_col, F.row_number().over(Window.partitionBy(key).orderBy(order_col))
    )
    return ranked_df.where(F.col(order_col) == 1).drop(order_col)


def deduplicate_wide_rows(df: DataFrame, key: str, tiebreaker: Column) -> DataFrame:
    """Like ``deduplicate_by_key``, but for wide rows: find the duplicate keys first and rank only their rows."""
    df = df.where(F.col(key).isNotNull())
    duplicate_keys_df = ScratchSpace(df.sparkSession).stage(
        df.groupBy(key).count().where("count > 1").select(key), "repeated"
    )
    if duplicate_keys_df.isEmpty():
        return df
    unique_df, duplicates_df = (
        join_skewed(df, duplicate_keys_df, [key], how) for how in ("anti", "semi")
    )
    return unique_df.union(deduplicate_by_key(duplicates_df, key, tiebreaker))


def num_partitions_for(count: int, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed for ``count`` items, with a minimum of one."""
    return max(1, -(-count // partition_size))


def hash_range_bucket(hash_col: Column, num_rows: int) -> Column:
    """Assign a 64-bit hash to one of roughly ``sqrt(num_rows)`` range buckets.

    The buckets preserve the hash order, so the number of buckets does not affect results.
    """
    return F.shiftright(hash_col, 63 - num_rows.bit_length() // 2)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
