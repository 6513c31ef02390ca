"""Queries for each step of the trading fee reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gastally.functions.exact import cast_high_precision_to_double
from gastally.operators import hub, revisions, trading_fee
from gastally.plans.steps import AuditSteps
from gastally.queries.common import Source, build_steps


def _build_reconciliation_steps(spark: SparkSession, source: Source) -> AuditSteps:
    return build_steps(spark, source).only_billed("fee_daily")


def hub_mapping_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the hub entries in each account's contract-to-shipper mapping."""
    return hub.summarize_hub_mapping(build_steps(spark, source).hub_mapping)


def hub_nominations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily hub volume for each trading contract."""
    return build_steps(spark, source).hub_nominations


def map_shippers(spark: SparkSession, source: Source) -> DataFrame:
    """Join each contract's daily hub volume to the shipper it is mapped to on that day."""
    steps = build_steps(spark, source)
    return hub.map_shippers(steps.hub_nominations, steps.hub_mapping)


def unmapped_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Return hub contracts whose volume is dropped or double-counted due to mapping gaps or overlaps."""
    return hub.summarize_unmapped_contracts(build_steps(spark, source).mapping_problems)


def latest_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each hourly hub trade record."""
    return build_steps(spark, source).latest_feed


def net_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return net hub volume per account, day and shipper, combining dispatch and the trade feed."""
    return build_steps(spark, source).net_positions


def net_sell_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily net sell volume subject to the trading fee."""
    return build_steps(spark, source).net_sell_volume


def fee_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return the entry and exit fees per invoice and day."""
    return build_steps(spark, source).fee_daily.drop("check_month")


def fee_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fee totals and billed rate for each invoice."""
    return trading_fee.fee_monthly(build_steps(spark, source).fee_daily)


def fee_compare(spark: SparkSession, source: Source) -> DataFrame:
    """Compare invoiced and expected exit volume and cost for each day of the arrears month."""
    return cast_high_precision_to_double(
        _build_reconciliation_steps(spark, source).fee_compare.drop("check_month")
    )


def fee_verdict(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trading fee verdict for each invoice without saving it."""
    return cast_high_precision_to_double(
        _build_reconciliation_steps(spark, source).fee_results
    )


def fee_blind_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Find issues the fee verdict does not detect: unbilled sales, one-sided days and rate mismatches."""
    steps = _build_reconciliation_steps(spark, source)
    return cast_high_precision_to_double(
        trading_fee.find_fee_blind_spots(steps.fee_grid, steps.rates)
    )


def feed_revisions_after_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize how feed revisions received after an invoice changed each shipper's volume in the billed month."""
    steps = build_steps(spark, source)
    bills_df = steps.stage(
        revisions.get_fee_bills(steps.fee_daily, steps.inputs["invoice_files"])
    )
    deltas_df = steps.stage(
        revisions.compute_revision_deltas(steps.hub_trades, bills_df)
    )
    return revisions.summarize_revisions_after_billing(deltas_df, bills_df)
