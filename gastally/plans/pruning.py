"""Prune each account's internal records to those that the bills in a run may need.

A monthly run audits one month out of years of records, and an on-demand run audits one account out of
all of them. The joins would drop the other rows anyway. Literal range predicates let the scans skip most of
that data, and semi-joins on each account's months and dates drop the remaining unneeded rows before processing.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.functions.calendar import month_start
from gastally.operators.deal_book import BookDateRanges
from gastally.sources.invoice_xml import BILL
from gastally.sources.tables import Inputs


@dataclass(frozen=True)
class ScanBounds:
    """Bounds on the internal records needed to audit a set of bills."""

    inputs: Inputs
    """The inputs with range filters on dispatch, the trade feed, the mapping and the deals."""
    months: DataFrame
    """The (``billed_account``, ``billed_month``) pairs billed for settlement, fees or energy."""
    book_dates: BookDateRanges
    """The deal profile date ranges that each account's bills can cover."""

    def billed(self, days: DataFrame) -> DataFrame:
        """Filter daily totals to each account's billed months.

        Spark pushes the semi-join below the aggregate only when the months are small enough to broadcast,
        so the join never shuffles hourly rows.
        """
        join_condition = (F.col("account_id") == F.col("billed_account")) & (
            month_start("gas_day") == F.col("billed_month")
        )
        return days.join(self.months, join_condition, "left_semi")


def periods_of_files(files: DataFrame) -> DataFrame:
    """Return the periods that all four checks need for the bills in a subset of the file log."""
    stack_args = "trunc(settle_start, 'month'), NULL, fee_month, NULL, energy_month, NULL, invoice_month, book_start"
    return files.where(F.col("folder") == BILL).selectExpr(
        "account_id", f"stack(4, {stack_args}) AS (month, book_start)"
    )


def periods_of_days(days: DataFrame) -> DataFrame:
    """Return the periods needed for the billed gas days: their full months, with no deals."""
    return days.selectExpr(
        "account_id", "trunc(gas_day, 'month') AS month", "date(NULL) AS book_start"
    ).distinct()


def periods_of_capacity(capacity_periods: DataFrame) -> DataFrame:
    """Return the periods needed for the capacity check, which reads only deals."""
    return capacity_periods.selectExpr(
        "account_id", "invoice_month AS month", "scan_start AS book_start"
    )


def compute_scan_bounds(inputs: Inputs, periods: DataFrame) -> ScanBounds:
    """Compute scan bounds for ``periods``, derived from a stored table by a ``periods_of_*`` function.

    A period with a ``book_start`` needs the deals from that day to the end of its ``month``. A period without
    one needs that month's dispatch and trades.
    """
    periods = periods.dropna(subset=["account_id", "month"])
    is_book_period = F.isnotnull("book_start")
    # At most two rows per calendar month, so an old invoice line adds only one month of its account to the scan.
    monthly_bounds = periods.groupBy("month", is_book_period).agg(
        F.min("account_id").alias("low"),
        F.max("account_id").alias("high"),
        F.min("book_start").alias("book_start"),
    )
    ranges = monthly_bounds.selectExpr(
        "string(month) AS start",
        "string(add_months(month, 1)) AS stop",
        "low",
        "high",
        "unix_date(book_start) AS first_day",
        "unix_date(last_day(month)) AS last_day",
    ).collect()

    def in_billed_months(col_name: str, data_type: str) -> Column:
        return _build_or_predicate(
            f"account_id >= {min_account} AND account_id <= {max_account} "
            f"AND {col_name} >= {data_type} '{start}' AND {col_name} < {data_type} '{stop}'"
            for start, stop, min_account, max_account, first_day, _ in ranges
            if first_day is None
        )

    account_ids = [account_id for row in ranges for account_id in (row.low, row.high)]
    account_filter = F.col("account_id").between(
        min(account_ids, default=None), max(account_ids, default=None)
    )
    pruned_inputs = inputs.where(
        deals=account_filter,
        shipper_mapping=account_filter,
        dispatch=in_billed_months("gas_day", "DATE"),
        trade_feed=in_billed_months("delivery_time", "TIMESTAMP_NTZ"),
    )
    book_date_filter = _build_or_predicate(
        f"start_date >= date_from_unix_date({start}) AND end_date <= date_from_unix_date({end})"
        for start, end in _merge_intervals(
            (row.first_day, row.last_day) for row in ranges if row.first_day is not None
        )
    )
    grouped_book_periods = periods.where(is_book_period).groupBy(
        "account_id", F.last_day("month").alias("last_day")
    )
    billed_months = periods.where(~is_book_period).selectExpr(
        "account_id AS billed_account", "month AS billed_month"
    )
    return ScanBounds(
        pruned_inputs,
        billed_months,
        BookDateRanges(
            book_date_filter,
            grouped_book_periods.agg(F.min("book_start").alias("first_day")),
        ),
    )


def _build_or_predicate(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(sorted(conditions)) or "false")


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent day intervals."""
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
