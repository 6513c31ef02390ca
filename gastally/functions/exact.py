"""Monetary arithmetic: decimal types, precision-preserving multiplication and unbiased rounding.

Audit checks use thresholds such as "more than 1 EUR", so equal amounts must differ by exactly 0 and
results must not depend on the order in which partitions are aggregated. Sums, products and threshold
comparisons therefore use decimals. Doubles are used only for ratios and final reported values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTITY_TYPE = "decimal(18,6)"
MONEY_TYPE = "decimal(18,4)"
PRICE = "decimal(18,9)"
SPOT_PRICE_TYPE = "decimal(21,12)"
QUANTITY_TOTAL_TYPE = "decimal(38,6)"
MONEY_TOTAL_TYPE = "decimal(38,4)"

# Spark reduces the scale when a result's precision would exceed 38. Two digits of headroom let
# a difference of differences keep all 15 decimal places.
HIGH_PRECISION_TYPE = "decimal(36,15)"

THOUSANDTH = Decimal("0.001")

# Upper bound on the relative error accumulated by a dozen double-precision operations.
_DOUBLE_REL_TOLERANCE = 2.0**-49


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, data_type: str) -> Column:
    """Sum ``value`` and cast to ``data_type``, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value)).cast(data_type)


def bulk_quantity_sum(df: DataFrame, col_name: str) -> Column:
    """Return the exact sum of a quantity column in a very large table, or null if there are no non-null values.

    Spark sums decimals with precision above 8 as ``BigDecimal`` objects, which costs as much as the scan.
    Summed separately, the integer and fractional parts each fit in a long for up to 10^11 rows per group.
    """
    quantity = F.col(col_name)
    integer_part = quantity.cast("long")
    fractional_part = (quantity - integer_part.cast(dict(df.dtypes)[col_name])).cast(
        "decimal(7,6)"
    )
    return (F.sum(integer_part) + F.sum(fractional_part)).cast(QUANTITY_TOTAL_TYPE)


def to_high_precision(value: Column | str) -> Column:
    """Cast ``value`` to the high-precision decimal type used for derived quantities and amounts."""
    return (F.col(value) if isinstance(value, str) else value).cast(HIGH_PRECISION_TYPE)


def energy_value_eur(kwh: Column, eur_per_kwh: Column) -> Column:
    """Multiply energy by price to 15 decimal places. Supports up to 10^16 kWh and prices below 10^6 EUR/kWh."""
    return to_high_precision(
        kwh.cast("decimal(26,10)") * eur_per_kwh.cast("decimal(18,12)")
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    return safe_divide(numerator, denominator) * 100


def is_below_percent(
    difference: Column, base: Column, threshold_pct: Decimal
) -> Column:
    """Return whether ``abs(difference)`` is less than ``threshold_pct`` percent of ``abs(base)``."""
    return F.abs(difference) < F.abs(base).cast("decimal(26,6)") * F.lit(
        threshold_pct / 100
    )


def rounded_percent(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0.

    Rounds half to even using exact division with remainder. Both inputs are decimals with up to 21 integer
    digits; ``numerator`` may have up to 15 decimal places and ``denominator`` up to 9.
    """
    # Amount equal to one unit in the result's last place. Scaling up ``numerator`` instead would overflow 38 digits.
    unit = to_high_precision(
        F.when(denominator != 0, F.abs(denominator)).cast("decimal(30,9)")
        * Decimal(10) ** -(scale + 2)
    )
    # Round down to an even number of units, then add 0, 1 or 2 depending on the remainder.
    magnitude = to_high_precision(F.abs(numerator))
    remainder = magnitude % (unit + unit)
    increment = (
        F.when(remainder <= unit - remainder, 0)
        .when(remainder - unit < unit + unit - remainder, 1)
        .otherwise(2)
    )
    rounded_units = F.rint(safe_divide(magnitude - remainder, unit)) + increment
    # Adding zero normalizes -0.0 to 0.0.
    return F.signum(numerator) * F.signum(denominator) * rounded_units / 10**scale + 0.0


def to_money_decimal(rounded_value: Column) -> Column:
    """Cast a double already rounded to two places to a decimal, returning null if it exceeds 20 integer digits."""
    return rounded_value.try_cast("decimal(22,2)")


def near_rounding_tie_sql(value: str, scale: int, magnitude: str) -> str:
    """Build a SQL predicate for whether a double is too close to a rounding tie to be rounded reliably.

    ``magnitude`` is the size of the operands from which ``value`` was computed.
    """
    scaled = f"abs({value}) * 1e{scale}"
    return f"abs({scaled} % 1 - 0.5) <= abs({magnitude}) * {10**scale * 32 * _DOUBLE_REL_TOLERANCE:e} + 1e-6"


def cast_high_precision_to_double(df: DataFrame) -> DataFrame:
    """Cast all high-precision decimal columns to double. Apply only after all threshold comparisons."""
    high_precision_cols = [
        name for name, data_type in df.dtypes if data_type == HIGH_PRECISION_TYPE
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in high_precision_cols}
    )
