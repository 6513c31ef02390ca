"""The energy-in-cash check: the operator bills a fixed share of the gas it transports, at the spot price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.config import Rates, Tolerances
from gastally.functions.calendar import (
    explode_days_to_month_end,
    fill_missing_days,
    month_start,
)
from gastally.functions.exact import (
    MONEY_TOTAL_TYPE,
    QUANTITY_TOTAL_TYPE,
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
from gastally.operators.lines import BILL_KEY, ENERGY, ENERGY_LINE
from gastally.operators.verdicts import (
    BILL_MONTH_KEY,
    EXCEPTION_COLUMNS,
    NO_COMPARISON,
    is_flagged,
    verdict,
)

# Maps each billed category to the daily_flows column that its charge is based on.
CATEGORY_FLOW_COLUMNS = {
    "Entry at Interconnection Point": "entry_ic_kwh",
    "Exit at Interconnection Point": "exit_ic_kwh",
    "Exit at Domestic Point": "domestic_kwh",
}


def energy_lines(arrears: DataFrame) -> DataFrame:
    return arrears.where(F.col("charge") == ENERGY)


def is_known_category(column_name: str = "category") -> Column:
    return F.col(column_name).isin(*CATEGORY_FLOW_COLUMNS)


def _with_expected_values(
    daily_rows: DataFrame, flows: DataFrame, spot_prices: DataFrame, rates: Rates
) -> DataFrame:
    """Add flow, expected quantity and price to rows keyed by account, day and category. Missing prices stay null."""
    category = F.col("category")
    flow = F.coalesce(
        *[
            F.when(category == c, F.col(flow_column))
            for c, flow_column in CATEGORY_FLOW_COLUMNS.items()
        ]
    )
    expected_qty = F.abs("flow_kwh").cast("decimal(22,6)") * rates.energy_share
    return (
        join_skewed(daily_rows, flows, ACCOUNT_DAY_KEY, "left")
        .join(
            spot_prices.withColumnRenamed("spot_eur_kwh", "expected_price"),
            "gas_day",
            "left",
        )
        .withColumn("flow_kwh", zero_if_null(flow))
        .withColumn("expected_qty", to_high_precision(expected_qty))
    )


def energy_expected(
    lines: DataFrame, flows: DataFrame, spot_prices: DataFrame, rates: Rates
) -> DataFrame:
    """Compute the expected daily values for each bill with energy lines, in all categories, billed or not."""
    daily_rows = (
        lines.groupBy(*BILL_KEY)
        .agg(month_start(F.min("gas_day")).alias("month"))
        .withColumn("gas_day", explode_days_to_month_end("month"))
        .withColumn("category", F.explode(F.lit(list(CATEGORY_FLOW_COLUMNS))))
    )
    return _with_expected_values(daily_rows, flows, spot_prices, rates).select(
        *BILL_KEY, "gas_day", "category", "flow_kwh", "expected_qty", "expected_price"
    )


def compute_energy_coverage(expected: DataFrame) -> DataFrame:
    """Count the days with a spot price in each bill's month and sum the flow per category."""
    category = F.col("category")
    is_first_category = category == next(iter(CATEGORY_FLOW_COLUMNS))
    return expected.groupBy(*BILL_KEY).agg(
        F.count_if(is_first_category).alias("days"),
        F.count_if(is_first_category & (F.col("expected_price") > 0)).alias(
            "priced_days"
        ),
        *[
            F.sum(F.when(category == c, F.col("flow_kwh"))).alias(flow_column)
            for c, flow_column in CATEGORY_FLOW_COLUMNS.items()
        ],
    )


def build_energy_grid(
    lines: DataFrame, flows: DataFrame, spot_prices: DataFrame, rates: Rates
) -> DataFrame:
    """Return invoiced and expected energy for every day of each category that a bill charges.

    A day appears once per spot price row. ``invoice_qty`` and ``invoice_eur`` are the category's
    monthly totals, computed before the price join can duplicate a day.
    """
    group_keys = (*BILL_MONTH_KEY, "category")
    invoiced = (
        lines.where(F.isnotnull("category"))
        .groupBy(*group_keys, "gas_day")
        .agg(
            total("qty", QUANTITY_TOTAL_TYPE).alias("inv_qty"),
            F.min_by("up", "line_ord").alias("inv_up"),
            total("amount", MONEY_TOTAL_TYPE).alias("inv_amount"),
        )
    )
    daily_rows = fill_missing_days(
        invoiced,
        group_keys,
        ["inv_qty", "inv_up", "inv_amount"],
        F.sum("inv_qty").alias("invoice_qty"),
        F.sum("inv_amount").alias("invoice_eur"),
    )
    return _with_expected_values(daily_rows, flows, spot_prices, rates).select(
        *BILL_MONTH_KEY,
        "gas_day",
        "category",
        "invoice_qty",
        "invoice_eur",
        "inv_qty",
        "inv_up",
        "inv_amount",
        "expected_qty",
        "expected_price",
    )


def energy_differences(grid: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Add each day's differences and its flag: 'QTY', 'PRICE', 'QTY PRICE' or ''."""
    invoiced_qty = F.col("inv_qty")
    expected_qty = F.col("expected_qty")
    expected_price = F.col("expected_price")
    expected_amount = energy_value_eur(expected_qty, expected_price)
    differences = grid.withColumn(
        "qty_diff", to_high_precision(expected_qty - to_high_precision(invoiced_qty))
    ).withColumns(
        {
            "qty_diff_pct": rounded_percent(F.col("qty_diff"), invoiced_qty, 2),
            "price_match": (
                F.abs(F.col("inv_up") - expected_price) < tolerances.energy_price
            ).eqNullSafe(True),
            "expected_amount": expected_amount,
            "amount_diff": to_high_precision(
                expected_amount - to_high_precision("inv_amount")
            ),
        }
    )
    is_billed_as_zero = (invoiced_qty == 0) & (expected_qty != 0)
    is_qty_mismatch = (
        F.abs("qty_diff_pct") > float(tolerances.energy_qty_pct)
    ) | is_billed_as_zero
    flag = F.concat_ws(
        " ", F.when(is_qty_mismatch, "QTY"), F.when(~F.col("price_match"), "PRICE")
    )
    is_idle = invoiced_qty.isNull() & (expected_qty < tolerances.energy_idle_qty)
    return differences.withColumn("flag", F.when(is_idle, "").otherwise(flag))


def energy_compare(differences: DataFrame) -> DataFrame:
    """Return the daily rows of categories that map to a flow. Other categories cannot be compared."""
    return differences.where(is_known_category())


def _eur_diff() -> Column:
    return to_high_precision(F.col("expected_eur") - to_high_precision("invoice_eur"))


def _compute_verdict(tolerances: Tolerances) -> Column:
    is_within_tolerance = is_below_percent(
        _eur_diff(), F.col("invoice_eur"), tolerances.energy_total_pct
    )
    return verdict(F.col("price_match") & is_within_tolerance)


def energy_summary(comparison: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Return one verdict per bill and category. Any day without an invoiced price fails the price check."""
    monthly_totals = comparison.groupBy(
        *BILL_MONTH_KEY, "category", "invoice_qty", "invoice_eur"
    ).agg(
        to_high_precision(F.sum("expected_qty")).alias("expected_qty"),
        to_high_precision(zero_if_null(F.sum("expected_amount"))).alias("expected_eur"),
        F.count_if(is_flagged()).alias("days_flagged"),
        F.bool_and("price_match").alias("price_match"),
    )
    invoiced_qty = F.col("invoice_qty")
    return monthly_totals.select(
        *BILL_MONTH_KEY,
        "category",
        F.lit(ENERGY_LINE).alias("line_type"),
        "invoice_qty",
        "expected_qty",
        percent(
            F.col("expected_qty") - to_high_precision(invoiced_qty), invoiced_qty
        ).alias("qty_diff_pct"),
        "invoice_eur",
        "expected_eur",
        _eur_diff().alias("eur_diff"),
        "days_flagged",
        "price_match",
        _compute_verdict(tolerances),
    )


def energy_results(summary: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the verdicts, plus the invoiced totals of bills that have no comparable category."""
    has_known_category = F.bool_or(is_known_category()).over(
        Window.partitionBy("invoice_id")
    )
    uncompared_totals = (
        grid.select(*BILL_MONTH_KEY, "category", "invoice_qty", "invoice_eur")
        .distinct()
        .withColumns(
            {
                "line_type": F.lit(ENERGY_LINE),
                "verdict": F.when(~has_known_category, NO_COMPARISON),
            }
        )
        .where(F.isnotnull("verdict"))
    )
    return summary.unionByName(uncompared_totals, allowMissingColumns=True)


def energy_verdict(summary: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Return one verdict per bill across its categories. Opposite differences may offset each other."""
    bill_totals = summary.groupBy(*BILL_KEY).agg(
        F.sum("invoice_eur").alias("invoice_eur"),
        to_high_precision(F.sum("expected_eur")).alias("expected_eur"),
        F.sum("days_flagged").alias("days_flagged"),
        F.bool_and("price_match").alias("price_match"),
    )
    return bill_totals.select(
        *BILL_KEY,
        "invoice_eur",
        "expected_eur",
        _eur_diff().alias("eur_diff"),
        percent(_eur_diff(), F.col("invoice_eur")).alias("diff_pct"),
        "days_flagged",
        "price_match",
        _compute_verdict(tolerances),
    )


def energy_flags(comparison: DataFrame) -> DataFrame:
    """Return the flagged days, in the schema shared with the trading fee check."""
    flagged = comparison.where(is_flagged()).withColumn("line_type", F.lit(ENERGY_LINE))
    return flagged.select(*EXCEPTION_COLUMNS)
