"""Queries for each step of the energy-in-cash check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gastally.functions.exact import cast_high_precision_to_double
from gastally.operators import energy
from gastally.plans.steps import AuditSteps
from gastally.queries.common import Source, build_steps


def _build_reconciliation_steps(spark: SparkSession, source: Source) -> AuditSteps:
    return build_steps(spark, source).only_billed("energy_lines")


def dispatch_days(spark: SparkSession, source: Source) -> DataFrame:
    """Sum nominations and allocations in the audited country by contract, location and day."""
    return build_steps(spark, source).dispatch_days


def daily_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's daily flow to domestic sites and through interconnection points."""
    return build_steps(spark, source).daily_flows


def energy_expected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the expected daily energy quantity and price per bill and flow category."""
    return cast_high_precision_to_double(
        _build_reconciliation_steps(spark, source).energy_expected
    )


def energy_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of days with a price and the total gas flow in each bill's energy month."""
    return energy.compute_energy_coverage(
        _build_reconciliation_steps(spark, source).energy_expected
    )


def energy_compare(spark: SparkSession, source: Source) -> DataFrame:
    """Compare invoiced and expected energy quantity, price and amount per category and day."""
    comparison_df = _build_reconciliation_steps(spark, source).energy_compare
    return cast_high_precision_to_double(
        comparison_df.drop("check_month", "invoice_qty", "invoice_eur")
    )


def energy_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bill's energy verdict per compared category, without saving results."""
    return cast_high_precision_to_double(
        _build_reconciliation_steps(spark, source).energy_summary
    )


def energy_verdict(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bill's overall energy verdict across its categories."""
    return cast_high_precision_to_double(
        _build_reconciliation_steps(spark, source).energy_verdict
    )
