"""Attribute every billed amount to the check that covers it, or to the reason it is not checked.

The ``get_compared_*`` functions reuse the checks' own transformations to keep the ledger consistent with them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastally.functions.exact import MONEY_TOTAL_TYPE, total
from gastally.operators.energy import energy_lines, is_known_category
from gastally.operators.lines import BILL_KEY
from gastally.operators.settlement import settlement_sides
from gastally.operators.tariffs import (
    POINT_KEY,
    count_premium_usage,
    filter_tariff_lines,
)
from gastally.operators.trading_fee import filter_fee_lines


def get_compared_capacity_lines(
    scoped_lines: DataFrame, premium_links: DataFrame
) -> DataFrame:
    compared_premiums = count_premium_usage(premium_links).where("compared_groups > 0")
    return filter_tariff_lines(scoped_lines).unionByName(
        scoped_lines.where("is_auction").join(
            compared_premiums, list(POINT_KEY), "left_semi"
        )
    )


def get_compared_settlement_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the settlement lines that fall within a compared period.

    A self-bill can be paired with several bills, whose periods all end in the same month.
    """
    by_document = settlement_sides(pairs).groupBy(
        F.col("document_id").alias("invoice_id")
    )
    period_starts = by_document.agg(F.min("settle_start").alias("start"))
    return lines.join(period_starts, "invoice_id").where(
        "gas_day BETWEEN start AND last_day(start)"
    )


def get_compared_fee_lines(arrears: DataFrame, grid: DataFrame) -> DataFrame:
    compared_days = grid.where("has_positions AND one_sided_eur IS NULL")
    return filter_fee_lines(arrears).join(
        compared_days, ["invoice_id", "gas_day"], "left_semi"
    )


def get_compared_energy_lines(arrears: DataFrame) -> DataFrame:
    return energy_lines(arrears).where(is_known_category())


def build_billed_euro_ledger(
    quantities: DataFrame, lines_by_outcome: Mapping[str, list[DataFrame]]
) -> DataFrame:
    """Count quantities and sum their amounts per file and first matching outcome, defaulting to 'no check'."""
    outcome_names = [*lines_by_outcome, "no check"]
    prioritized_dfs = [
        lines.select(*BILL_KEY, "line_ord", F.lit(priority).alias("place"))
        for priority, line_dfs in enumerate(lines_by_outcome.values())
        for lines in line_dfs
    ]
    all_lines = quantities.select(
        *BILL_KEY,
        "line_ord",
        F.lit(len(lines_by_outcome)).alias("place"),
        "folder",
        "amount",
    )
    classified_lines = (
        all_lines.unionByName(
            reduce(DataFrame.union, prioritized_dfs), allowMissingColumns=True
        )
        .groupBy(*BILL_KEY, "line_ord")
        .agg(*[F.min(name).alias(name) for name in ("place", "folder", "amount")])
    )
    return classified_lines.groupBy(
        *BILL_KEY, "folder", F.get(F.lit(outcome_names), "place").alias("outcome")
    ).agg(
        F.count("*").alias("quantities"),
        total("amount", MONEY_TOTAL_TYPE).alias("amount_eur"),
    )
