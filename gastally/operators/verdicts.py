"""Output columns and verdict labels shared by the trading fee and energy checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gastally.operators.lines import BILL_KEY

VERIFIED = "VERIFIED"
REVIEW_REQUIRED = "REVIEW REQUIRED"
NO_COMPARISON = "No comparison"

BILL_MONTH_KEY = (*BILL_KEY, "check_month")
EXCEPTION_COLUMNS = (
    *BILL_MONTH_KEY,
    "gas_day",
    "category",
    "line_type",
    "inv_qty",
    "expected_qty",
    "qty_diff",
    "qty_diff_pct",
    "inv_up",
    "expected_price",
    "price_match",
    "flag",
)


def verdict(is_accepted: Column) -> Column:
    return F.when(is_accepted, VERIFIED).otherwise(REVIEW_REQUIRED).alias("verdict")


def is_flagged() -> Column:
    return F.col("flag") != ""
