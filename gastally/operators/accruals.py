"""Accruals: charges expected from an account's own records that have not been billed yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.config import Rates
from gastally.functions.calendar import month_key
from gastally.functions.exact import (
    MONEY_TOTAL_TYPE,
    THOUSANDTH,
    zero_if_null,
    energy_value_eur,
)
from gastally.operators.dispatch import ACCOUNT_DAY_KEY
from gastally.operators.lines import ENERGY, FEE, classify_arrears_charge
from gastally.operators.readiness import price_days
from gastally.sources.invoice_xml import BILL


def compute_daily_accruals(
    settlement: DataFrame,
    net_sales: DataFrame,
    flows: DataFrame,
    spot: DataFrame,
    rates: Rates,
) -> DataFrame:
    """Compute the amount due per account, gas day and check, for days with a nonzero quantity.

    ``due_eur`` is negative for gas sold, and null if the day's price is missing or conflicting.
    Settlement is accrued only for days that have final data.
    """
    prices = (
        price_days(spot)
        .where("lowest = highest")
        .selectExpr("gas_day", "lowest AS price")
    )

    def compute_amount_due(
        daily_df: DataFrame, check_name: str, kwh: Column, price: Column
    ) -> DataFrame:
        return daily_df.where(kwh != 0).select(
            *ACCOUNT_DAY_KEY,
            F.lit(check_name).alias("check_name"),
            energy_value_eur(kwh, price).alias("due_eur"),
        )

    net_purchase_kwh = F.col("expected_purchase_kwh") - F.col("expected_sale_kwh")
    gross_flow_kwh = (
        F.abs("domestic_kwh") + F.abs("entry_ic_kwh") + F.abs("exit_ic_kwh")
    ).cast("decimal(22,6)")
    return (
        compute_amount_due(
            settlement.where("has_final").join(prices, "gas_day", "left"),
            "settlement",
            net_purchase_kwh,
            F.col("price"),
        )
        .union(
            compute_amount_due(
                net_sales,
                "trading_fee",
                F.col("sell_kwh"),
                F.lit(2 * rates.trading_fee_eur_mwh * THOUSANDTH),
            )
        )
        .union(
            compute_amount_due(
                flows.join(prices, "gas_day", "left"),
                "energy",
                gross_flow_kwh * rates.energy_share,
                F.col("price"),
            )
        )
    )


def get_billed_days(quantities: DataFrame) -> DataFrame:
    """Return each distinct account, gas day and check that a sequenced line charges or credits.

    Lines that fall outside their document's check period or fail validation are included,
    because the day has still been billed.
    """
    charge_type = F.when(
        F.col("folder") == BILL, classify_arrears_charge("line_group", "line_name")
    )
    check_names = F.array(
        F.when(F.col("is_settlement"), "settlement"),
        F.when(charge_type == FEE, "trading_fee").when(charge_type == ENERGY, "energy"),
    )
    return (
        quantities.where("sequenced")
        .select(*ACCOUNT_DAY_KEY, F.explode(check_names).alias("check_name"))
        .dropna()
        .distinct()
    )


def summarize_unbilled_months(accruals: DataFrame, billed_days: DataFrame) -> DataFrame:
    """Count unbilled days and sum their accruals, rounded to cents, per account, check and month."""
    unbilled = accruals.join(billed_days, billed_days.columns, "left_anti")
    return unbilled.groupBy(
        "account_id", "check_name", month_key("gas_day").alias("check_month")
    ).agg(
        F.count("*").alias("days"),
        F.count_if(F.isnull("due_eur")).alias("unpriced_days"),
        F.bround(zero_if_null(F.sum("due_eur")), 2)
        .cast(MONEY_TOTAL_TYPE)
        .alias("accrued_eur"),
    )
