"""The allocation settlement check, step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastally.functions.exact import cast_high_precision_to_double
from gastally.operators import settlement
from gastally.plans.steps import AuditSteps
from gastally.queries.common import Source, build_steps
from gastally.sources.invoice_xml import SELFBILL


def _materialize_settlement_items(steps: AuditSteps) -> AuditSteps:
    """Materialize only the settlement items of bills, plus all self-bill items.

    Every self-bill is retained because it may supersede another copy during deduplication.
    """
    steps.items = steps.items.where(
        F.col("is_settlement") | (F.col("folder") == SELFBILL)
    )
    return steps.keep("items")


def _build_reconciliation_steps(spark: SparkSession, source: Source) -> AuditSteps:
    return _materialize_settlement_items(build_steps(spark, source)).only_billed()


def spot_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the day-ahead index as a price per kWh for each gas day."""
    return build_steps(spark, source).spot_prices


def site_allocations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the preliminary and final allocations per end-user site and day, with the delta to be settled."""
    return build_steps(spark, source).site_allocations


def settlement_expected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the expected gas purchases and sales per account and day."""
    return build_steps(spark, source).settlement_expected


def settlement_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the settlement purchases on bills and the sales on self-bills."""
    return build_steps(spark, source).settlement_lines


def settlement_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total purchases on each bill and the total sales on its self-bill."""
    steps = _materialize_settlement_items(build_steps(spark, source))
    return settlement.summarize_settlement(
        steps.selfbill_pairs, steps.settled_days, steps.inputs["invoice_files"]
    )


def settlement_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily purchases on each bill and the daily sales on its self-bill."""
    steps = _materialize_settlement_items(build_steps(spark, source))
    return settlement.settlement_daily(steps.selfbill_pairs, steps.settled_days)


def settlement_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Join bill, self-bill, spot price and expected quantities for every day of each settlement period."""
    return _build_reconciliation_steps(spark, source).settlement_grid


def settlement_compare(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily differences in price, quantity and amount."""
    return cast_high_precision_to_double(
        _build_reconciliation_steps(spark, source).settlement_days.drop("flag")
    )


def settlement_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which the settlement does not match the allocations or the spot price, with the reason."""
    return cast_high_precision_to_double(
        _build_reconciliation_steps(spark, source).settlement_flags
    )


def settlement_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each bill's monthly purchases, sales, net total and price check, without saving results."""
    return cast_high_precision_to_double(
        _build_reconciliation_steps(spark, source).settlement_summary
    )
