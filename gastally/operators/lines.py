"""Filter the billed quantities to the lines relevant to each check."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.functions.calendar import count_distinct_days_in_month, month_start
from gastally.functions.exact import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    PRICE,
    QUANTITY_TYPE,
    QUANTITY_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    total,
)
from gastally.functions.text import contains_any, null_if_empty, strip
from gastally.sources.invoice_xml import BILL

BILL_KEY = ("invoice_id", "account_id")

# Product, line group and charge names used by the grid operator.
TARIFF_PRODUCTS = (
    "Entry at Interconnection Point (Firm)",
    "Entry at Interconnection Point (Interruptible)",
    "Exit at Interconnection Point (Firm)",
    "Exit at Interconnection Point (Interruptible)",
)
PREMIUM_KEYWORDS = ("Auction", "Premium")
CAPACITY_GROUPS = (
    "Entry at Interconnection Point - Firm",
    "Entry at Interconnection Point - Interruptible",
    "Exit at Interconnection Point - Firm",
    "Exit at Interconnection Point - Interruptible",
    "Auction Premium on Entry at Interconnection Point - Firm",
    "Auction Premium on Exit at Interconnection Point - Firm",
)
LONG_TERM = "LongTerm"
SEASON = "Season"
FEE_CATEGORY = "ZTP Trading"
FEE_LINE = "Variable Fee"
ENERGY_LINE = "Energy in Cash"

FEE = "fee"
ENERGY = "energy"


def is_capacity_product(product_name: Column) -> Column:
    """Check whether a product is a premium or a tariff. Tariff names may have a suffix such as the gas quality."""
    return reduce(
        or_,
        [
            *map(strip(product_name).startswith, TARIFF_PRODUCTS),
            *map(product_name.contains, PREMIUM_KEYWORDS),
        ],
    )


def is_settlement_product(product_name: Column, folder: Column) -> Column:
    """Check whether a product settles end-user allocations, excluding transmission and imbalances."""
    # Self-bills abbreviate the product name.
    is_allocation_settlement = F.when(
        folder == BILL, contains_any(product_name, "allocation settlement")
    ).otherwise(contains_any(product_name, "allocation settl"))
    return is_allocation_settlement & ~contains_any(product_name, "transm", "imbal")


def is_capacity_line() -> Column:
    """Whether a quantity is a usable capacity tariff or auction premium on a bill."""
    return F.col("is_capacity") & (F.col("folder") == BILL) & ~F.col("malformed")


def is_complete_charge() -> Column:
    """Check whether a quantity belongs to a numbered bill line and passed validation."""
    return (F.col("folder") == BILL) & F.col("sequenced") & F.isnull("reason")


def is_settlement_line() -> Column:
    """Check whether an item belongs to a numbered line of a settlement product."""
    return F.col("is_settlement") & F.col("sequenced")


def is_entry_or_exit() -> Column:
    return F.col("direction").isin("Entry", "Exit")


def classify_arrears_charge(
    category_col: str = "category", line_type_col: str = "line_type"
) -> Column:
    """Return 'fee' or 'energy' for the two charges billed months in arrears, and null otherwise."""
    line_type = F.col(line_type_col)
    is_fee = (line_type == FEE_LINE) & (F.col(category_col) == FEE_CATEGORY)
    return F.when(is_fee, FEE).when(line_type == ENERGY_LINE, ENERGY)


def compute_service_hours(start_hour: Column, end_hour: Column) -> Column:
    """Compute service hours in a gas day, defaulting to 24 unless both bounds are set. The range may wrap around."""
    span = end_hour.cast("long") - start_hour + 1
    hours = F.when(span > 0, span).otherwise(span + 24)
    return F.when((start_hour > 0) & (end_hour > 0), hours).otherwise(24).cast("int")


def capacity_lines(quantities: DataFrame) -> DataFrame:
    """Capacity tariffs and auction premiums, with their hours of service and volume.

    Memo lines count too. A measure that is present but has no value is 0; an absent one stays null.
    """
    qty = F.when(F.col("has_qty"), zero_if_null("qty")).cast(QUANTITY_TYPE)
    hours = compute_service_hours(F.col("start_hour"), F.col("end_hour"))
    is_interruptible = F.col("product_name").contains("Interruptible")
    label_columns = {
        "invoice_line_group": "line_group",
        "location": "line_name",
        "detail": "detail",
    }
    return quantities.where(is_capacity_line()).select(
        *BILL_KEY,
        "line_ord",
        F.when(is_interruptible, "Interruptible")
        .otherwise("Firm")
        .alias("capacity_type"),
        *[
            F.coalesce(strip(source_col), F.lit("")).alias(target_col)
            for target_col, source_col in label_columns.items()
        ],
        "billing_start",
        "gas_day",
        "direction",
        "service_rate_type",
        "contract_ref",
        zero_if_null("amount").cast(MONEY_TYPE).alias("billed_amount"),
        qty.alias("qty"),
        hours.alias("service_hours"),
        zero_if_null(qty * hours).cast(QUANTITY_TOTAL_TYPE).alias("volume_kwh"),
        F.when(F.col("has_up"), zero_if_null("up")).cast(PRICE).alias("up"),
        "up_unit",
    )


def in_capacity_scope() -> Column:
    """Check whether a capacity line is in an interconnection point line group, excluding similarly named products."""
    return F.col("invoice_line_group").isin(*CAPACITY_GROUPS)


def capacity_scope(lines: DataFrame) -> DataFrame:
    """Return the capacity lines in audit scope, using ``detail`` to distinguish premiums from tariffs."""
    return lines.where(in_capacity_scope()).select(
        *BILL_KEY,
        "line_ord",
        month_start("billing_start").alias("billing_month"),
        contains_any("detail", *PREMIUM_KEYWORDS).alias("is_auction"),
        "capacity_type",
        "direction",
        "location",
        "detail",
        "service_rate_type",
        "contract_ref",
        "gas_day",
        "billed_amount",
        "qty",
        "volume_kwh",
        "up",
        "up_unit",
    )


def charge_lines(quantities: DataFrame) -> DataFrame:
    """Return all complete bill charges for any product, leaving non-empty text unchanged."""
    return quantities.where(is_complete_charge()).select(
        *BILL_KEY,
        "line_ord",
        "gas_day",
        null_if_empty("line_group").alias("category"),
        null_if_empty("line_name").alias("line_type"),
        "qty",
        null_if_empty("qty_unit").alias("qty_unit"),
        "up",
        null_if_empty("up_unit").alias("up_unit"),
        "amount",
        null_if_empty("product_name").alias("product_name"),
        null_if_empty("direction").alias("direction"),
    )


def fee_and_energy_lines(charges: DataFrame) -> DataFrame:
    """Return the charges billed in arrears, with their type in the ``charge`` column."""
    return charges.withColumn("charge", classify_arrears_charge()).where(
        F.isnotnull("charge")
    )


def summarize_charges(arrears: DataFrame) -> DataFrame:
    """Compute day counts, totals and the unweighted mean price per bill, charge, category and direction."""
    group_cols = [*BILL_KEY, "charge", "category", "direction"]
    return (
        arrears.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            count_distinct_days_in_month("gas_day").alias("days"),
            total("qty", QUANTITY_TOTAL_TYPE).alias("total_qty"),
            total("amount", MONEY_TOTAL_TYPE).alias("total_eur"),
            safe_divide(F.sum("up"), F.count("up")).alias("avg_price"),
        )
    )


def settlement_lines(quantities: DataFrame) -> DataFrame:
    """Return the gas purchases (bills) and sales (self-bills) that settle allocation changes."""
    is_valid = ~F.col("malformed") & F.col("has_formula")
    has_day_and_amount = F.isnotnull("gas_day") & F.isnotnull("amount")
    return quantities.where(
        is_settlement_line() & is_valid & has_day_and_amount
    ).select(
        *BILL_KEY,
        "folder",
        "line_ord",
        "gas_day",
        zero_if_null("qty").cast(QUANTITY_TYPE).alias("qty_kwh"),
        zero_if_null("up").cast(PRICE).alias("up_eur_kwh"),
        F.col("amount").alias("amount_eur"),
    )
