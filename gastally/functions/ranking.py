"""Running sums and row numbers for groups that may be too large for a single task.

A plain window function sorts an entire group in one task. These helpers split the sort order into *blocks*:
each block is sorted independently, and only one subtotal per block goes through the group-level window.
The input DataFrame is read twice, so it should be materialized or cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gastally.functions.exact import zero_if_null
from gastally.functions.joins import null_safe_join


def running_sums_by_blocks(
    df: DataFrame,
    group: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Replace ``values`` with their running sums within each group, ordered by ``block``, then ``order``."""
    preceding_blocks_window = (
        Window.partitionBy(*group)
        .orderBy(*block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*group, *block)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_cols = {name: f"_before_{name}" for name in values}
    offsets_df = (
        df.groupBy(*group, *block)
        .agg(*[F.sum(name).alias(name) for name in values])
        .select(
            *group,
            *block,
            *[
                F.sum(name).over(preceding_blocks_window).alias(offset)
                for name, offset in offset_cols.items()
            ],
        )
    )
    local_sums_df = df.withColumns(
        {name: F.sum(name).over(running_window) for name in values}
    )
    return (
        null_safe_join(local_sums_df, offsets_df, [*group, *block])
        .withColumns(
            {
                name: zero_if_null(name) + zero_if_null(offset)
                for name, offset in offset_cols.items()
            }
        )
        .drop(*offset_cols.values())
    )


def row_number_by_blocks(
    df: DataFrame,
    group: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a 1-based row number within each group as column ``name``, ordered by ``block``, then ``order``."""
    return running_sums_by_blocks(
        df.withColumn(name, F.lit(1)), group, block, order, [name]
    )
