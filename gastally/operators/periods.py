"""Derive billing periods from invoice lines, since bills do not state them explicitly.

A bill covers several periods: capacity is billed for the invoice month, short-term capacity for a window
around it, and fees, energy and settlement several months in arrears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.functions.calendar import month_key, month_start
from gastally.operators.lines import (
    BILL_KEY,
    ENERGY,
    FEE,
    SEASON,
    classify_arrears_charge,
    fee_and_energy_lines,
    in_capacity_scope,
    is_capacity_line,
    is_complete_charge,
    is_entry_or_exit,
    is_settlement_line,
)
from gastally.sources.invoice_xml import BILL

# Short-term capacity is billed in a cycle that runs from the 10th of one month to the 9th of the next.
_CYCLE_FIRST_DAY = 10


def build_period_aggregates() -> list[Column]:
    """Build the aggregate expressions that derive a file's billing periods from its items.

    The invoice month is the latest capacity month, and the arrears month is the earliest fee or energy
    month. ``fee_month`` and ``energy_month`` equal the arrears month if that charge occurs in it.
    Deal profiles that start before ``book_start`` cannot affect the bill.

    The settlement period starts at the first dated settlement line, even if it has no quantity. If
    that date is invalid the period is null, because a later line may be a correction for another month.
    """
    is_capacity = F.isnotnull("line_ord") & is_capacity_line()
    billing_month = F.when(is_capacity, month_start("billing_start"))
    first_capacity_day = F.min(F.when(is_capacity, F.col("gas_day")))
    charge = F.when(
        is_complete_charge(), classify_arrears_charge("line_group", "line_name")
    )
    is_dated_settlement = is_settlement_line() & F.col("has_billing_start")

    def first_month_where(condition: Column) -> Column:
        return month_start(F.min(F.when(condition, F.col("gas_day"))))

    arrears_month = first_month_where(charge.isNotNull())
    has_fee = first_month_where((charge == FEE) & is_entry_or_exit()) == arrears_month
    has_energy = first_month_where(charge == ENERGY) == arrears_month
    return [
        F.size(F.collect_set(billing_month)).cast("long").alias("billing_months"),
        F.max(billing_month).alias("invoice_month"),
        F.min(billing_month).alias("earliest_month"),
        F.least(
            F.min(billing_month),
            F.add_months(F.max(billing_month), -1),
            first_capacity_day,
        ).alias("book_start"),
        F.coalesce(arrears_month, F.max(billing_month)).alias("arrears_start"),
        F.when(has_fee, arrears_month).alias("fee_month"),
        F.when(has_energy, arrears_month).alias("energy_month"),
        F.min_by("billing_start", F.when(is_dated_settlement, F.col("line_no"))).alias(
            "settle_start"
        ),
    ]


def invoice_periods(files: DataFrame) -> DataFrame:
    """Return each readable bill's invoice month and the arrears month covered by its fees and energy."""
    return files.where((F.col("folder") == BILL) & (F.col("status") == "read")).select(
        *BILL_KEY,
        "billing_months",
        "invoice_month",
        "earliest_month",
        F.last_day("invoice_month").alias("month_end"),
        "arrears_start",
        F.last_day("arrears_start").alias("arrears_end"),
    )


def with_arrears_start(charges: DataFrame) -> DataFrame:
    """Return fee and energy lines with ``arrears_start``, the start of the bill's earliest fee or energy month."""
    earliest_day = F.min("gas_day").over(Window.partitionBy("invoice_id"))
    return fee_and_energy_lines(charges).withColumn(
        "arrears_start", month_start(earliest_day)
    )


def arrears_lines(charges: DataFrame) -> DataFrame:
    """Return the fee and energy lines that fall in their bill's arrears month."""
    lines = with_arrears_start(charges).where(
        month_start("gas_day") == F.col("arrears_start")
    )
    return lines.select(
        *BILL_KEY,
        "line_ord",
        "charge",
        month_key("arrears_start").alias("check_month"),
        "gas_day",
        "category",
        "direction",
        "qty",
        "up",
        "amount",
    )


def settlement_periods(files: DataFrame) -> DataFrame:
    """Return each readable document's settlement period, from ``settle_start`` to the end of that month."""
    return files.where(F.col("status") == "read").select(
        *BILL_KEY,
        "folder",
        "settle_start",
        F.last_day("settle_start").alias("settle_end"),
        month_key("settle_start").alias("check_month"),
    )


def capacity_periods(capacity_lines: DataFrame) -> DataFrame:
    """Derive the deal book date ranges to reconcile for each bill that has an invoice month.

    ``window_start`` and ``window_end`` bound the short-term capacity days billed in the regular
    cycle, ``correction_days`` lists those billed outside it, and ``scan_start`` is the earliest day
    relevant to the bill. Each array holds only the distinct dates of a single document.
    """
    is_season = in_capacity_scope() & (F.col("service_rate_type") == SEASON)
    bills = capacity_lines.groupBy(*BILL_KEY).agg(
        F.sort_array(F.collect_set(month_start("billing_start"))).alias(
            "billing_months"
        ),
        month_start(F.max("billing_start")).alias("invoice_month"),
        F.collect_set(F.when(is_season, F.col("gas_day"))).alias("season_days"),
    )
    previous_month = F.add_months("invoice_month", -1)
    next_month = F.add_months("invoice_month", 1)
    regular_days = F.filter(
        "season_days", lambda day: day.between(previous_month, next_month)
    )
    window_start = F.coalesce(
        F.array_min(regular_days), F.date_add(previous_month, _CYCLE_FIRST_DAY - 1)
    )
    window_end = F.coalesce(
        F.array_max(regular_days), F.date_add("invoice_month", _CYCLE_FIRST_DAY - 2)
    )
    season_start = F.when(
        F.size("season_days") > 0, F.least(window_start, F.array_min("season_days"))
    )
    return bills.where(F.isnotnull("invoice_month")).select(
        *BILL_KEY,
        "invoice_month",
        "billing_months",
        window_start.alias("window_start"),
        window_end.alias("window_end"),
        F.sort_array(F.array_except("season_days", regular_days)).alias(
            "correction_days"
        ),
        F.least(F.array_min("billing_months"), season_start).alias("scan_start"),
    )


def seasonal_window(periods: DataFrame) -> DataFrame:
    """Select the short-term columns of ``capacity_periods``, with correction days as a comma-separated string."""
    correction_days = F.array_join(F.col("correction_days").cast("array<string>"), ",")
    return periods.select(
        *BILL_KEY,
        "window_start",
        "window_end",
        correction_days.alias("correction_days"),
        "scan_start",
    )
