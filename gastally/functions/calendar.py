"""Date expressions for gas days and months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def month_key(day: Column | str) -> Column:
    """Format the month as ``yyyy-MM``, the format used to key and store results."""
    return F.date_format(day, "yyyy-MM")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increments by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def days_in_month(day: Column | str) -> Column:
    return F.dayofmonth(F.last_day(day))


def explode_days_to_month_end(first_day: Column | str) -> Column:
    """Generate one row per day from ``first_day`` to the end of its month."""
    return F.explode(F.sequence(first_day, F.last_day(first_day)))


def count_distinct_days_in_month(day: Column | str) -> Column:
    """Count the distinct days per group. Each group must fall within a single month.

    A bitmap with one bit per day allows map-side aggregation, avoiding the extra shuffle of a distinct count.
    """
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)
    return F.coalesce(F.bit_count(F.bit_or(day_bit)), F.lit(0)).cast("long")


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *monthly_aggs: Column,
) -> DataFrame:
    """Densify each group to one row per day of its month, with null ``value_cols`` on the added days.

    ``daily_df`` must have at most one row per group and ``gas_day``, and each group must fall within one month,
    which bounds a group at 31 rows. The ``monthly_aggs`` results are repeated on every daily row.
    """
    map_entry = F.struct("gas_day", F.struct(*value_cols))
    monthly_df = daily_df.groupBy(*keys).agg(
        month_start(F.min("gas_day")).alias("_month"),
        F.map_from_entries(F.collect_list(map_entry)).alias("_days"),
        *monthly_aggs,
    )
    return (
        monthly_df.withColumn("gas_day", explode_days_to_month_end("_month"))
        .withColumn("_day", F.try_element_at("_days", "gas_day"))
        .select("*", "_day.*")
        .drop("_month", "_days", "_day")
    )
