"""The capacity check: tariffs and auction premiums against the deal book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.config import Tolerances
from gastally.functions.calendar import days_in_month, month_key
from gastally.functions.exact import (
    to_money_decimal,
    near_rounding_tie_sql,
    percent,
    rounded_percent,
)
from gastally.operators.bookings import (
    BOOKING_KEY,
    LONGTERM,
    SEASONAL,
    prorate_monthly_charge,
    with_expected_values,
)
from gastally.operators.close_calls import DECIMAL_PLACES, round_metrics_exactly
from gastally.operators.lines import BILL_KEY, LONG_TERM, SEASON
from gastally.operators.tariffs import GROUP_KEY, is_long_term

FLAG_ORDER = ("invoice_id", "flag_type", "direction", "location", "gas_day", "note")

_AMOUNT_COLUMNS = ("invoice_eur", "expected_eur", "gap_eur")
_COMPARISON_COLUMNS = (
    "detail",
    "invoice_kwh_h",
    "expected_kwh_h",
    *_AMOUNT_COLUMNS,
    "invoice_price",
    "expected_price",
    "price_gap",
    "price_gap_pct",
    "price_unit",
    "tariff",
    "tariff_unit",
)
_PREMIUM_LABEL = "Auction Premium"
_GAP_OPERANDS = {
    "gap_eur": ("expected_eur", "invoice_eur"),
    "price_gap": ("expected_price", "invoice_price"),
    "premium_gap_eur": ("premium_expected_eur", "premium_invoice_eur"),
}
_AMOUNT_PLACES, _PERCENT_PLACES = 2, 3


def reconcile_capacity(groups: DataFrame, booked: DataFrame) -> DataFrame:
    """Reconcile tariff groups, including their premiums, against the booked capacity.

    The other public functions in this module each make a single pass over the result, which has three structs:
    ``compared`` for each tariff group, ``premium`` for groups with a premium, and ``uninvoiced``
    for booked capacity with no matching group on the bill.
    """
    joined = with_expected_values(groups.join(booked, list(BOOKING_KEY), "full"))
    invoice_price = F.col("invoice_price")
    has_premium = F.col("premium_eur") > 0
    base_tariff = F.when(
        is_long_term(), prorate_monthly_charge(F.col("invoice_kwh_h"), invoice_price)
    ).when(invoice_price.isNotNull(), F.col("tariff_eur").cast("double"))
    # The book price of an auctioned long-term deal includes the premium. Its tariff is therefore
    # accepted as billed, and any difference from the book is attributed to the premium instead.
    use_billed_tariff = is_long_term() & has_premium
    joined = joined.withColumns(
        {
            "invoice_eur": F.col("tariff_eur").cast("double"),
            "expected_eur": F.when(use_billed_tariff, base_tariff).otherwise(
                F.col("book_eur")
            ),
            "expected_price": F.when(use_billed_tariff, invoice_price).otherwise(
                F.col("expected_price")
            ),
            "premium_invoice_eur": F.when(
                has_premium, F.col("premium_eur").cast("double")
            ),
            "premium_expected_eur": F.when(
                has_premium, F.col("book_eur") - base_tariff
            ),
        }
    )
    metrics = {name: F.col(f"rounded.{name}") for name in DECIMAL_PLACES}
    metrics["price_gap_pct"] = F.when(
        use_billed_tariff & invoice_price.isNotNull(), 0.0
    ).otherwise(metrics["price_gap_pct"])
    comparison = F.struct(
        *[
            metrics[name].alias(name) if name in metrics else name
            for name in _COMPARISON_COLUMNS
        ]
    )
    premium = F.struct(
        *[metrics[f"premium_{name}"].alias(name) for name in _AMOUNT_COLUMNS]
    )
    is_invoiced = F.isnotnull("service_rate_type")
    return _with_rounded_metrics(joined).select(
        *GROUP_KEY,
        F.when(is_invoiced, comparison).alias("compared"),
        F.when(has_premium, premium).alias("premium"),
        F.when(~is_invoiced, _build_uninvoiced_comparison()).alias("uninvoiced"),
    )


def _with_rounded_metrics(df: DataFrame) -> DataFrame:
    """Add a ``rounded`` struct of metrics rounded half to even, using exact arithmetic near ties and doubles otherwise."""
    metric_exprs = {name: (name, f"abs({name})") for name in DECIMAL_PLACES}
    for name, (expected, invoiced) in _GAP_OPERANDS.items():
        metric_exprs[name] = (
            f"({expected} - {invoiced})",
            f"(abs({expected}) + abs({invoiced}))",
        )
    metric_exprs["price_gap_pct"] = tuple(
        f"try_divide({expr} * 100, invoice_price)" for expr in metric_exprs["price_gap"]
    )

    float_rounding_exprs = [
        f"rint({value} * 1e{DECIMAL_PLACES[name]}) / 1e{DECIMAL_PLACES[name]} + 0D AS {name}"
        for name, (value, _) in metric_exprs.items()
    ]
    near_tie_sql = " OR ".join(
        near_rounding_tie_sql(value, DECIMAL_PLACES[name], magnitude)
        for name, (value, magnitude) in metric_exprs.items()
    )
    pool = F.when(is_long_term(), LONGTERM).otherwise(SEASONAL)
    exact_inputs = F.struct(
        is_long_term().alias("is_long_term"),
        days_in_month("billing_month").alias("month_days"),
        "tariff",
        "tariff_eur",
        "premium_eur",
        "total_qty",
        "num_days",
        "volume_kwh",
        "booked_days",
        F.filter("bookings", lambda booking: booking["pool"] == pool).alias("bookings"),
    )
    exact_metrics = round_metrics_exactly(
        F.when(F.isnotnull("service_rate_type") & F.expr(near_tie_sql), exact_inputs)
    )
    return df.withColumn(
        "rounded",
        F.coalesce(exact_metrics, F.expr(f"struct({', '.join(float_rounding_exprs)})")),
    )


def _build_uninvoiced_comparison() -> Column:
    """Build the ``uninvoiced`` struct. The route type selects the pool, since there is no billed rate type."""

    def build_pool_struct(flag_type: str, pool: str) -> Column:
        kwh_h = F.col(f"{pool}.expected_kwh_h")
        return F.when(kwh_h > 0, F.struct(F.lit(flag_type).alias("flag_type"), kwh_h))

    # Long-term capacity for earlier months was due on earlier bills.
    return F.when(
        F.col("route_type") != LONGTERM, build_pool_struct(SEASON, SEASONAL)
    ).when(
        F.col("billing_month") == F.col("invoice_month"),
        build_pool_struct(LONG_TERM, LONGTERM),
    )


def capacity_compare(reconciled: DataFrame) -> DataFrame:
    """Return invoiced versus booked capacity, amount and price for each tariff group."""
    return reconciled.where(F.isnotnull("compared")).select(*GROUP_KEY, "compared.*")


def premium_compare(reconciled: DataFrame) -> DataFrame:
    """Compare each billed premium with the deal cost in excess of the base tariff."""
    return reconciled.where(F.isnotnull("premium")).select(*GROUP_KEY, "premium.*")


def uninvoiced_routes(reconciled: DataFrame) -> DataFrame:
    """Return booked capacity that is missing from the bill that should charge for it."""
    return reconciled.where(F.isnotnull("uninvoiced")).select(
        *BOOKING_KEY, "uninvoiced.*"
    )


def capacity_results(reconciled: DataFrame, periods: DataFrame) -> DataFrame:
    """A 'Tariff' row for each group, and an 'Auction Premium' row for each that carries one."""
    line_types = F.array(
        F.lit("Tariff"), F.when(F.isnotnull("premium"), _PREMIUM_LABEL)
    )
    premium_columns = {"detail": F.lit(_PREMIUM_LABEL)} | {
        name: F.col(f"premium.{name}") for name in _AMOUNT_COLUMNS
    }
    is_tariff = F.col("line_type") == "Tariff"
    is_current = F.col("billing_month") == F.col("invoice_month")
    return (
        reconciled.where(F.isnotnull("compared"))
        .join(periods.select("invoice_id", "invoice_month"), "invoice_id")
        .withColumn("line_type", F.explode(F.array_compact(line_types)))
        .select(
            *GROUP_KEY,
            "line_type",
            month_key("invoice_month").alias("check_month"),
            F.when(is_current, "Capacity M")
            .otherwise("Capacity M-1")
            .alias("period_label"),
            *[
                F.when(is_tariff, F.col(f"compared.{name}"))
                .otherwise(premium_columns.get(name))
                .alias(name)
                for name in _COMPARISON_COLUMNS
            ],
        )
    )


def capacity_flags(reconciled: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Return one row per discrepancy. Tolerances apply to the rounded values, since those are the ones reported."""
    compared = F.col("compared")
    premium = F.col("premium")
    uninvoiced = F.col("uninvoiced")
    rate_type = F.col("service_rate_type")
    capacity_unit = F.lit("kWh/h")
    invoiced = compared["invoice_kwh_h"]
    expected = compared["expected_kwh_h"]
    kwh_h_gap = F.coalesce(
        (to_money_decimal(expected) - to_money_decimal(invoiced)).cast("double"),
        expected - invoiced,
    )
    gaps = _with_gap_percent(
        reconciled.withColumn("kwh_h_gap", kwh_h_gap),
        "kwh_h_pct",
        F.col("kwh_h_gap"),
        invoiced,
    )
    gaps = _with_gap_percent(
        gaps, "premium_pct", premium["gap_eur"], premium["invoice_eur"]
    )
    kwh_h_pct = F.col("kwh_h_pct")
    premium_pct = F.col("premium_pct")
    tolerance_pct = float(tolerances.capacity_pct)
    flag_structs = [
        F.when(
            compared.isNotNull() & expected.isNull(),
            _build_flag_struct(
                "NO BOOK MATCH [%s]", rate_type, capacity_unit, invoiced
            ),
        ),
        F.when(
            F.abs(kwh_h_pct) > tolerance_pct,
            _build_flag_struct(
                "capacity rate mismatch [%s]",
                rate_type,
                capacity_unit,
                invoiced,
                expected,
                F.col("kwh_h_gap"),
                kwh_h_pct,
            ),
        ),
        F.when(
            expected.isNotNull() & (F.abs(compared["price_gap_pct"]) > tolerance_pct),
            _build_flag_struct(
                "price mismatch [%s]",
                rate_type,
                compared["price_unit"],
                compared["invoice_price"],
                compared["expected_price"],
                compared["price_gap"],
                compared["price_gap_pct"],
            ),
        ),
        F.when(
            F.abs(premium_pct) > tolerance_pct,
            _build_flag_struct(
                "auction premium EUR mismatch [%s]",
                F.lit("AuctionPremium"),
                F.lit("EUR"),
                premium["invoice_eur"],
                premium["expected_eur"],
                premium["gap_eur"],
                premium_pct,
            ),
        ),
        F.when(
            uninvoiced.isNotNull(),
            _build_flag_struct(
                "BOOK ONLY [%s] (not invoiced)",
                uninvoiced["flag_type"],
                capacity_unit,
                expected=uninvoiced["expected_kwh_h"],
            ),
        ),
    ]
    flags = gaps.select(*GROUP_KEY, F.inline(F.array(*flag_structs))).where(
        F.isnotnull("note")
    )
    return flags.select(
        *BILL_KEY,
        "flag_type",
        "capacity_type",
        F.col("billing_month").alias("gas_day"),
        "direction",
        "location",
        "invoice_value",
        "expected_value",
        "gap",
        "gap_pct",
        "unit",
        "note",
    )


def _with_gap_percent(
    df: DataFrame, name: str, gap: Column, invoiced: Column
) -> DataFrame:
    """Add ``gap`` as a percentage of ``invoiced``, computed exactly for values rounded to two decimal places.

    Values that overflow the decimal type have no cent precision left, and fall back to doubles so they are still flagged.
    """
    exact_pct = rounded_percent(F.col("part"), F.col("whole"), _PERCENT_PLACES)
    with_decimals = df.withColumns(
        {"part": to_money_decimal(gap), "whole": to_money_decimal(invoiced)}
    )
    return with_decimals.withColumn(
        name, F.coalesce(exact_pct, F.bround(percent(gap, invoiced), _PERCENT_PLACES))
    )


def _build_flag_struct(
    note_template: str,
    flag_type: Column,
    unit: Column,
    invoiced: Column | None = None,
    expected: Column | None = None,
    gap: Column | None = None,
    gap_pct: Column | None = None,
) -> Column:
    numeric_fields = {
        "invoice_value": invoiced,
        "expected_value": expected,
        "gap": gap,
        "gap_pct": gap_pct,
    }
    return F.struct(
        flag_type.alias("flag_type"),
        *[
            F.lit(value).cast("double").alias(name)
            for name, value in numeric_fields.items()
        ],
        unit.alias("unit"),
        F.format_string(note_template, "capacity_type").alias("note"),
    )
