"""Reconcile the hub's per-MWh trading fee against the account's net sales.

The hub charges each net sale twice, once as an exit and once as an entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.config import Rates, Tolerances
from gastally.functions.calendar import fill_missing_days, month_key
from gastally.functions.exact import (
    MONEY_TOTAL_TYPE,
    QUANTITY_TOTAL_TYPE,
    SPOT_PRICE_TYPE,
    THOUSANDTH,
    is_below_percent,
    to_high_precision,
    zero_if_null,
    percent,
    rounded_percent,
    total,
    energy_value_eur,
)
from gastally.functions.joins import join_skewed
from gastally.operators.dispatch import ACCOUNT_DAY_KEY
from gastally.operators.hub import summarize_unmapped_contracts
from gastally.operators.lines import BILL_KEY, FEE, FEE_CATEGORY, is_entry_or_exit
from gastally.operators.verdicts import (
    BILL_MONTH_KEY,
    EXCEPTION_COLUMNS,
    is_flagged,
    verdict,
)

LINE_TYPE = "Variable Trading Fee"

_DAILY_SUM_COLUMNS = (
    "entry_qty_mwh",
    "exit_qty_mwh",
    "entry_amount_eur",
    "exit_amount_eur",
    "total_amount_eur",
)


def filter_fee_lines(arrears_lines: DataFrame) -> DataFrame:
    return arrears_lines.where((F.col("charge") == FEE) & is_entry_or_exit())


def fee_daily(arrears_lines: DataFrame) -> DataFrame:
    """Pivot entry and exit fees to one row per bill and day. The total is null if either side is missing."""
    is_entry = F.col("direction") == "Entry"
    is_exit = F.col("direction") == "Exit"
    qty, amount = F.col("qty"), F.col("amount")
    daily_fees = (
        filter_fee_lines(arrears_lines)
        .groupBy(*BILL_MONTH_KEY, "gas_day")
        .agg(
            F.sum(F.when(is_entry, qty))
            .cast(QUANTITY_TOTAL_TYPE)
            .alias("entry_qty_mwh"),
            F.min_by("up", F.when(is_entry, F.col("line_ord"))).alias("up_eur_mwh"),
            F.sum(F.when(is_entry, amount))
            .cast(MONEY_TOTAL_TYPE)
            .alias("entry_amount_eur"),
            F.sum(F.when(is_exit, qty)).cast(QUANTITY_TOTAL_TYPE).alias("exit_qty_mwh"),
            F.sum(F.when(is_exit, amount))
            .cast(MONEY_TOTAL_TYPE)
            .alias("exit_amount_eur"),
        )
    )
    return daily_fees.withColumn(
        "total_amount_eur", F.col("entry_amount_eur") + F.col("exit_amount_eur")
    )


def _first_billed_rate() -> Column:
    """Return an aggregate expression for the earliest day's entry price, even if it is null."""
    return F.min_by("up_eur_mwh", "gas_day").alias("rate_eur_mwh")


def fee_monthly(daily_fees: DataFrame) -> DataFrame:
    """Aggregate daily fees into monthly totals per bill, with the billed rate."""
    sum_exprs = [
        zero_if_null(F.sum(col_name)).alias(col_name) for col_name in _DAILY_SUM_COLUMNS
    ]
    return daily_fees.groupBy(*BILL_MONTH_KEY).agg(_first_billed_rate(), *sum_exprs)


def fee_grid(daily_fees: DataFrame, net_sales: DataFrame) -> DataFrame:
    """Join invoiced fees to net sales for every day of each bill's arrears month, filling gaps with 0.

    ``has_positions`` is true if the account has at least one hub position in that month.
    """
    all_days = fill_missing_days(
        daily_fees, BILL_MONTH_KEY, _DAILY_SUM_COLUMNS, _first_billed_rate()
    )
    has_positions = F.count("sell_kwh").over(Window.partitionBy("invoice_id")) > 0
    one_sided_amount = F.when(
        F.isnull("total_amount_eur"), F.coalesce("entry_amount_eur", "exit_amount_eur")
    )
    return join_skewed(all_days, net_sales, ACCOUNT_DAY_KEY, "left").select(
        *BILL_MONTH_KEY,
        "gas_day",
        *[
            zero_if_null(col_name).alias(col_name)
            for col_name in (*_DAILY_SUM_COLUMNS, "sell_kwh")
        ],
        one_sided_amount.alias("one_sided_eur"),
        "rate_eur_mwh",
        has_positions.alias("has_positions"),
    )


def fee_compare(daily_grid: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Compare invoiced and expected exit volume and cost per day, for bills that have hub data."""
    sold_kwh = F.col("sell_kwh").cast("decimal(22,6)")
    invoiced_mwh = F.col("exit_qty_mwh")
    expected_mwh = to_high_precision(sold_kwh * THOUSANDTH)
    expected_cost = energy_value_eur(sold_kwh, F.col("rate_eur_mwh") * THOUSANDTH)
    return (
        daily_grid.where("has_positions")
        .withColumn(
            "diff_mwh",
            to_high_precision(expected_mwh - to_high_precision(invoiced_mwh)),
        )
        .withColumn("diff_pct", rounded_percent(F.col("diff_mwh"), invoiced_mwh, 2))
        .select(
            *BILL_MONTH_KEY,
            "gas_day",
            "entry_qty_mwh",
            "exit_qty_mwh",
            "exit_amount_eur",
            "total_amount_eur",
            "rate_eur_mwh",
            expected_mwh.alias("expected_mwh"),
            "diff_mwh",
            "diff_pct",
            expected_cost.alias("expected_cost_eur"),
            to_high_precision(
                expected_cost - to_high_precision("exit_amount_eur")
            ).alias("cost_diff_eur"),
            F.when(F.abs("diff_pct") > float(tolerances.fee_volume_pct), "EXIT")
            .otherwise("")
            .alias("flag"),
        )
    )


def fee_results(daily_comparison: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Return one verdict per bill, based on the monthly exit volume. The billed rate is not validated."""
    entry_matches_exit = (
        F.abs(F.col("entry_qty_mwh") - F.col("exit_qty_mwh"))
        < tolerances.fee_entry_exit_mwh
    )
    monthly_totals = daily_comparison.groupBy(*BILL_MONTH_KEY).agg(
        F.sum("exit_qty_mwh").alias("invoice_qty"),
        to_high_precision(F.sum("expected_mwh")).alias("expected_qty"),
        F.sum("total_amount_eur").alias("invoice_eur"),
        to_high_precision(zero_if_null(F.sum("expected_cost_eur"))).alias("exit_eur"),
        F.count_if(is_flagged()).alias("days_flagged"),
        F.bool_and(entry_matches_exit).alias("double_charge_confirmed"),
    )
    invoiced_qty = F.col("invoice_qty")
    # The percentage is undefined for a month with no invoiced volume, so it passes; see find_fee_blind_spots.
    qty_diff = F.when(
        invoiced_qty != 0, F.col("expected_qty") - to_high_precision(invoiced_qty)
    )
    expected_eur = to_high_precision(F.col("exit_eur") + F.col("exit_eur"))
    return monthly_totals.select(
        *BILL_MONTH_KEY,
        F.lit(FEE_CATEGORY).alias("category"),
        F.lit(LINE_TYPE).alias("line_type"),
        "invoice_qty",
        "expected_qty",
        zero_if_null(percent(qty_diff, invoiced_qty)).alias("qty_diff_pct"),
        "invoice_eur",
        expected_eur.alias("expected_eur"),
        to_high_precision(expected_eur - to_high_precision("invoice_eur")).alias(
            "eur_diff"
        ),
        "days_flagged",
        F.lit(True).alias("price_match"),
        "double_charge_confirmed",
        verdict(
            qty_diff.isNull()
            | is_below_percent(qty_diff, invoiced_qty, tolerances.fee_volume_pct)
        ),
    )


def fee_flags(daily_comparison: DataFrame) -> DataFrame:
    """Return the flagged days in the exception schema shared with the energy check."""
    rate = F.col("rate_eur_mwh")
    column_renames = {
        "exit_qty_mwh": "inv_qty",
        "expected_mwh": "expected_qty",
        "diff_mwh": "qty_diff",
        "diff_pct": "qty_diff_pct",
    }
    extra_columns = {
        "category": F.lit(FEE_CATEGORY),
        "line_type": F.lit(LINE_TYPE),
        "inv_up": rate,
        "expected_price": rate.cast(SPOT_PRICE_TYPE),
        "price_match": F.lit(True),
    }
    flagged_days = daily_comparison.where(is_flagged()).withColumnsRenamed(
        column_renames
    )
    return flagged_days.withColumns(extra_columns).select(*EXCEPTION_COLUMNS)


def find_fee_blind_spots(daily_grid: DataFrame, rates: Rates) -> DataFrame:
    """Report issues the verdict misses: unbilled sales, one-sided days, and a rate that differs from the config."""
    unbilled_kwh = F.when(
        (F.col("exit_qty_mwh") == 0) & (F.col("sell_kwh") > 0), F.col("sell_kwh")
    )
    rate = F.max("rate_eur_mwh")
    return (
        daily_grid.where("has_positions")
        .groupBy(*BILL_KEY)
        .agg(
            F.count(unbilled_kwh).alias("uninvoiced_days"),
            to_high_precision(total(unbilled_kwh, "decimal(28,6)") * THOUSANDTH).alias(
                "uninvoiced_mwh"
            ),
            F.count("one_sided_eur").alias("one_sided_days"),
            total("one_sided_eur", MONEY_TOTAL_TYPE).alias("one_sided_eur"),
            rate.alias("rate_eur_mwh"),
            rate.eqNullSafe(rates.trading_fee_eur_mwh).alias("rate_matches_config"),
        )
    )


def fee_unmapped_contracts(
    daily_grid: DataFrame, mapping_problems: DataFrame
) -> DataFrame:
    """Return the hub contracts whose volume the mapping drops or double-counts in each bill's month."""
    monthly_unmapped = summarize_unmapped_contracts(
        mapping_problems, month_key("gas_day").alias("check_month")
    )
    return join_skewed(
        daily_grid.select(*BILL_MONTH_KEY).distinct(),
        monthly_unmapped,
        ["account_id", "check_month"],
    )


def get_billed_positions(daily_grid: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the account's net positions for each bill's fee month."""
    positions_with_month = positions.withColumn("check_month", month_key("gas_day"))
    return join_skewed(
        daily_grid.select(*BILL_MONTH_KEY).distinct(),
        positions_with_month,
        ["account_id", "check_month"],
    )
