"""Round tariff group metrics using exact fractions when doubles are too close to a rounding tie.

A long-term cost is a product of two quotients of sums, which exceeds Spark's 38-digit decimal precision.
Only the few groups near a tie are passed their inputs; all others pass through as nulls.
"""

from __future__ import annotations

import sys
from fractions import Fraction
from operator import mul, sub, truediv

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS_PER_YEAR = 365

# Number of decimal places for each capacity check metric.
DECIMAL_PLACES = {
    **dict.fromkeys(
        ["invoice_kwh_h", "expected_kwh_h", "invoice_eur", "expected_eur", "gap_eur"], 2
    ),
    **dict.fromkeys(["invoice_price", "expected_price", "price_gap"], 9),
    "price_gap_pct": 3,
    **dict.fromkeys(
        ["premium_invoice_eur", "premium_expected_eur", "premium_gap_eur"], 2
    ),
}
_METRICS_TYPE = pa.struct([(name, pa.float64()) for name in DECIMAL_PLACES])


def round_metrics_exactly(inputs: Column) -> Column:
    """Return a struct of the metrics in ``DECIMAL_PLACES``, or null if ``inputs`` is null.

    ``inputs`` is a struct whose fields are the arguments of ``_compute_exact_metrics``.
    """

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def round_metrics_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            [group and _compute_exact_metrics(**group) for group in groups.to_pylist()],
            _METRICS_TYPE,
        )

    return round_metrics_udf(inputs)


def _apply_null_safe(operation, left, right) -> Fraction | None:
    """Apply ``operation`` with SQL null semantics: return None for a null operand or division by zero."""
    if left is None or right is None or (operation is truediv and not right):
        return None
    return operation(Fraction(left), Fraction(right))


def _sum_bookings(
    bookings: list[dict], field_name: str, per_hour: bool = False
) -> Fraction | None:
    terms = [
        _apply_null_safe(
            truediv, booking[field_name], booking["hours"] if per_hour else 1
        )
        for booking in bookings
    ]
    non_null_terms = [term for term in terms if term is not None]
    return sum(non_null_terms) if non_null_terms else None


def _compute_exact_metrics(
    is_long_term,
    month_days,
    tariff,
    tariff_eur,
    premium_eur,
    total_qty,
    num_days,
    volume_kwh,
    booked_days,
    bookings,
) -> dict[str, float]:
    bookings = bookings or []
    year_fraction = Fraction(month_days, DAYS_PER_YEAR)
    invoice_kwh_h = _apply_null_safe(truediv, total_qty, num_days)
    gross_kwh_h = _sum_bookings(bookings, "gross_kwh", per_hour=True)
    if is_long_term:
        invoice_price = tariff
        base_eur = _apply_null_safe(
            mul, invoice_kwh_h, _apply_null_safe(mul, tariff, year_fraction)
        )
        booked_kwh_h = (
            abs(_sum_bookings(bookings, "net_kwh", per_hour=True) or 0) or None
        )
        annual_eur = _apply_null_safe(
            mul,
            _sum_bookings(bookings, "priced_kwh", per_hour=True),
            24 * DAYS_PER_YEAR,
        )
        book_price = booked_kwh_h and _apply_null_safe(truediv, annual_eur, gross_kwh_h)
        book_eur = _apply_null_safe(
            mul, booked_kwh_h, _apply_null_safe(mul, book_price, year_fraction)
        )
    else:
        invoice_price = _apply_null_safe(truediv, tariff_eur, volume_kwh)
        base_eur = _apply_null_safe(mul, volume_kwh, invoice_price)
        booked_kwh_h = _apply_null_safe(truediv, gross_kwh_h, booked_days)
        book_eur = _sum_bookings(bookings, "gross_eur")
        book_price = _apply_null_safe(
            truediv, book_eur, _sum_bookings(bookings, "gross_kwh")
        )
    expected_eur, expected_price = (
        (base_eur, invoice_price)
        if is_long_term and premium_eur > 0
        else (book_eur, book_price)
    )
    price_gap = _apply_null_safe(sub, expected_price, invoice_price)
    expected_premium = _apply_null_safe(sub, book_eur, base_eur)
    values = [
        *(
            invoice_kwh_h,
            booked_kwh_h,
            tariff_eur,
            expected_eur,
            _apply_null_safe(sub, expected_eur, tariff_eur),
        ),
        *(
            invoice_price,
            expected_price,
            price_gap,
            _apply_null_safe(
                truediv, _apply_null_safe(mul, price_gap, 100), invoice_price
            ),
        ),
        *(
            premium_eur,
            expected_premium,
            _apply_null_safe(sub, expected_premium, premium_eur),
        ),
    ]
    return {
        name: float(round(Fraction(value), DECIMAL_PLACES[name]))
        for name, value in zip(DECIMAL_PLACES, values)
        if value is not None
    }
