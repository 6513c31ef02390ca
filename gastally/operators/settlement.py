"""Settlement check: reconcile gas purchases and sales with the change from preliminary to final allocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.config import Tolerances
from gastally.functions.calendar import (
    explode_days_to_month_end,
    month_key,
    month_start,
)
from gastally.functions.exact import (
    MONEY_TOTAL_TYPE,
    PRICE,
    QUANTITY_TOTAL_TYPE,
    SPOT_PRICE_TYPE,
    to_high_precision,
    zero_if_null,
    total,
    energy_value_eur,
)
from gastally.functions.joins import join_skewed
from gastally.operators.dispatch import ACCOUNT_DAY_KEY
from gastally.operators.lines import BILL_KEY

PURCHASES = "Purchases"
SALES = "Sales"

_GRID_NUMERIC_TYPES = {
    "bill_qty_kwh": QUANTITY_TOTAL_TYPE,
    "bill_up": PRICE,
    "bill_eur": MONEY_TOTAL_TYPE,
    "sb_qty_kwh": QUANTITY_TOTAL_TYPE,
    "sb_up": PRICE,
    "sb_eur": MONEY_TOTAL_TYPE,
    "spot_eur_kwh": SPOT_PRICE_TYPE,
    "expected_purchase_kwh": QUANTITY_TOTAL_TYPE,
    "expected_sale_kwh": QUANTITY_TOTAL_TYPE,
}


def settlement_sides(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into a purchases row and a sales row, each with its source ``document_id``."""
    document_by_side = F.create_map(
        F.lit(PURCHASES), "invoice_id", F.lit(SALES), "selfbill_id"
    )
    return pairs.select(
        *BILL_KEY,
        "settle_start",
        F.explode(document_by_side).alias("side", "document_id"),
    )


def aggregate_document_days(lines: DataFrame) -> DataFrame:
    """Aggregate settlement lines per document and day across all sites, taking the price from the day's first line."""
    return lines.groupBy(F.col("invoice_id").alias("document_id"), "gas_day").agg(
        total("qty_kwh", QUANTITY_TOTAL_TYPE).alias("qty_kwh"),
        F.min_by("up_eur_kwh", "line_ord").alias("up_eur_kwh"),
        total("amount_eur", MONEY_TOTAL_TYPE).alias("amount_eur"),
        F.count("*").alias("line_count"),
    )


def settlement_daily(pairs: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Return daily purchases and sales per bill, including days outside its settlement period."""
    joined = join_skewed(settlement_sides(pairs), daily_totals, ["document_id"])
    return joined.select(
        *BILL_KEY, "side", "gas_day", "qty_kwh", "up_eur_kwh", "amount_eur"
    )


def summarize_settlement(
    pairs: DataFrame, daily_totals: DataFrame, files: DataFrame
) -> DataFrame:
    """Return total purchases and sales per bill, each with its source file."""
    totals = daily_totals.groupBy("document_id").agg(
        F.count("*").alias("days"),
        F.sum("qty_kwh").alias("total_kwh"),
        F.sum("amount_eur").alias("total_eur"),
    )
    file_names = files.selectExpr(
        "invoice_id AS document_id", "file_name AS source_file"
    )
    joined = join_skewed(
        settlement_sides(pairs), totals.join(file_names, "document_id"), ["document_id"]
    )
    return joined.select(
        *BILL_KEY, "side", "source_file", "days", "total_kwh", "total_eur"
    )


def settlement_grid(
    pairs: DataFrame,
    daily_totals: DataFrame,
    expected: DataFrame,
    spot_prices: DataFrame,
) -> DataFrame:
    """Join bill and self-bill totals, spot prices and expected quantities onto every day of each bill's period.

    Missing values default to 0. ``has_final`` is true for the whole bill if any day has final allocations.
    """

    def select_side(id_col: str, prefix: str) -> DataFrame:
        return daily_totals.select(
            F.col("document_id").alias(id_col),
            "gas_day",
            F.col("qty_kwh").alias(f"{prefix}_qty_kwh"),
            F.col("up_eur_kwh").alias(f"{prefix}_up"),
            F.col("amount_eur").alias(f"{prefix}_eur"),
        )

    grid = (
        pairs.withColumn("gas_day", explode_days_to_month_end("settle_start"))
        .join(select_side("invoice_id", "bill"), ["invoice_id", "gas_day"], "left")
        .transform(
            join_skewed,
            select_side("selfbill_id", "sb"),
            ["selfbill_id", "gas_day"],
            "left",
        )
        .transform(join_skewed, expected, ACCOUNT_DAY_KEY, "left")
        .join(spot_prices, "gas_day", "left")
    )
    has_final = (
        F.bool_or("has_final").over(Window.partitionBy("invoice_id")).eqNullSafe(True)
    )
    return grid.select(
        *BILL_KEY,
        "gas_day",
        *[
            zero_if_null(name).cast(data_type).alias(name)
            for name, data_type in _GRID_NUMERIC_TYPES.items()
        ],
        has_final.alias("has_final"),
    )


def settlement_compare(grid: DataFrame) -> DataFrame:
    """Add the daily differences: invoiced minus spot price, and expected minus invoiced net sale."""
    spot_price = F.col("spot_eur_kwh")
    purchase_kwh = F.col("expected_purchase_kwh")
    sale_kwh = F.col("expected_sale_kwh")

    def price_diff(prefix: str) -> Column:
        return F.when(
            F.col(f"{prefix}_qty_kwh") > 0,
            to_high_precision(F.bround(F.col(f"{prefix}_up") - spot_price, 6)),
        )

    invoiced_kwh = F.col("sb_qty_kwh") - F.col("bill_qty_kwh")
    invoiced_eur = to_high_precision(F.col("sb_eur") - F.col("bill_eur"))
    return grid.withColumns(
        {
            "bill_price_diff": price_diff("bill"),
            "sb_price_diff": price_diff("sb"),
            "expected_purchase_eur": energy_value_eur(purchase_kwh, spot_price),
            "expected_sale_eur": energy_value_eur(sale_kwh, spot_price),
            "qty_diff_kwh": sale_kwh - purchase_kwh - invoiced_kwh,
            "eur_diff": to_high_precision(
                energy_value_eur(sale_kwh - purchase_kwh, spot_price) - invoiced_eur
            ),
        }
    )


def _price_exceeds_tolerance(prefix: str, tolerances: Tolerances) -> Column:
    return F.abs(f"{prefix}_price_diff") > tolerances.settlement_price


def flag_settlement(compared: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Add each day's highest-priority ``flag``, or '' if none. Without final allocations, only prices are checked."""
    has_final = F.col("has_final")
    tolerance_kwh = tolerances.settlement_kwh
    invoiced_purchase = F.col("bill_qty_kwh")
    expected_purchase = F.col("expected_purchase_kwh")
    invoiced_sale = F.col("sb_qty_kwh")
    expected_sale = F.col("expected_sale_kwh")
    rules_by_priority = {
        "Dispatch sale, no self-bill entry": has_final
        & (expected_sale > tolerance_kwh)
        & (invoiced_sale == 0),
        "Self-bill entry, no dispatch sale": has_final
        & (invoiced_sale > 0)
        & (expected_sale == 0),
        "Dispatch purchase, no bill entry": has_final
        & (expected_purchase > tolerance_kwh)
        & (invoiced_purchase == 0),
        "Bill entry, no dispatch purchase": has_final
        & (invoiced_purchase > 0)
        & (expected_purchase == 0),
        "Price mismatch (self-bill)": _price_exceeds_tolerance("sb", tolerances),
        "Price mismatch (bill)": _price_exceeds_tolerance("bill", tolerances),
        "Qty mismatch": has_final & (F.abs("qty_diff_kwh") > tolerance_kwh),
        "EUR mismatch": has_final & (F.abs("eur_diff") > tolerances.settlement_eur),
    }
    flags = [F.when(condition, flag) for flag, condition in rules_by_priority.items()]
    return compared.withColumn("flag", F.coalesce(*flags, F.lit("")))


def settlement_flags(flagged: DataFrame) -> DataFrame:
    """Return the days with a non-empty flag."""
    return flagged.where(F.col("flag") != "").select(
        *BILL_KEY,
        "gas_day",
        "flag",
        "bill_qty_kwh",
        "sb_qty_kwh",
        "expected_purchase_kwh",
        "expected_sale_kwh",
        "spot_eur_kwh",
        "bill_price_diff",
        "sb_price_diff",
        "qty_diff_kwh",
        "eur_diff",
    )


def settlement_summary(compared: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Return four summary rows per bill: purchases, sales, net and the price check result."""
    # Map each output metric to its daily (purchase, sale) source columns.
    metric_sources = {
        "invoice_kwh": ("bill_qty_kwh", "sb_qty_kwh"),
        "invoice_eur": ("bill_eur", "sb_eur"),
        "expected_kwh": ("expected_purchase_kwh", "expected_sale_kwh"),
        "expected_eur": ("expected_purchase_eur", "expected_sale_eur"),
    }
    daily_cols = [
        name for source_cols in metric_sources.values() for name in source_cols
    ]
    dtypes = dict(compared.dtypes)
    has_price_mismatch = _price_exceeds_tolerance(
        "bill", tolerances
    ) | _price_exceeds_tolerance("sb", tolerances)
    totals = compared.groupBy(
        *BILL_KEY, "has_final", month_start("gas_day").alias("month")
    ).agg(
        *[F.sum(name).cast(dtypes[name]).alias(name) for name in daily_cols],
        F.bool_or(has_price_mismatch).alias("price_is_off"),
    )

    line = F.col("line")
    has_final = F.col("has_final")
    price_check_label = "ZTP Price Check"
    lines = totals.withColumn(
        "line", F.explode(F.lit([PURCHASES, SALES, "Net", price_check_label]))
    )
    lines = lines.withColumns(
        {
            name: F.when(line == PURCHASES, F.col(purchase_col))
            .when(line == SALES, F.col(sale_col))
            .when(line == "Net", F.col(sale_col) - F.col(purchase_col))
            .cast(dtypes[purchase_col])
            for name, (purchase_col, sale_col) in metric_sources.items()
        }
    )
    diff_eur = to_high_precision(
        F.col("expected_eur") - to_high_precision("invoice_eur")
    )
    status = (
        F.when((line == price_check_label) & F.col("price_is_off"), "Mismatch found")
        .when(line == price_check_label, "All match")
        .when(~has_final, "Awaiting final alloc")
        .when(F.abs(diff_eur) < tolerances.settlement_eur, "OK")
        .otherwise(_format_difference(diff_eur))
    )
    return lines.select(
        *BILL_KEY,
        month_key("month").alias("check_month"),
        # Allocations are settled on the invoice three months later.
        F.date_format(F.add_months("month", 3), "MMMM yyyy").alias("invoice_month"),
        "line",
        "invoice_kwh",
        "invoice_eur",
        F.when(has_final, F.col("expected_kwh")).alias("expected_kwh"),
        F.when(has_final, F.col("expected_eur")).alias("expected_eur"),
        F.when(has_final, diff_eur).alias("diff_eur"),
        status.alias("status"),
    )


def _format_difference(diff_eur: Column) -> Column:
    sign = F.when(diff_eur < 0, "-").otherwise("+")
    return F.format_string(
        "Δ %s%s EUR", sign, F.format_number(F.bround(F.abs(diff_eur), 2), 2)
    )
