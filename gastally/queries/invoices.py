"""Queries on the contents of the invoice files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gastally.operators import documents, lines, periods, selfbills
from gastally.queries.common import Source, build_steps


def billed_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per billed quantity in each parseable file, numbered in document order."""
    return documents.billed_quantities(build_steps(spark, source).quantities)


def rejected_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Return malformed or incomplete quantities so that they are not silently dropped."""
    return documents.rejected_quantities(build_steps(spark, source).quantities)


def charge_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the complete charge lines of all bills."""
    return build_steps(spark, source).charge_lines


def invoice_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bill's invoice month and arrears month."""
    return periods.invoice_periods(build_steps(spark, source).bills)


def arrears_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trading fee and energy lines within each bill's arrears month."""
    return build_steps(spark, source).arrears_lines


def charge_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bill's trading fee and energy totals by category and direction."""
    return lines.summarize_charges(build_steps(spark, source).arrears_lines)


def settlement_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the settlement period of each bill and self-bill."""
    return periods.settlement_periods(build_steps(spark, source).files)


def dedupe_selfbills(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate self-bills to one file per document, with the number of copies."""
    return selfbills.dedupe_selfbills(
        build_steps(spark, source).inputs["invoice_files"]
    )


def pair_selfbills(spark: SparkSession, source: Source) -> DataFrame:
    """Match each bill to the self-bill for the same settlement month."""
    return build_steps(spark, source).keep("files").selfbill_pairs.drop("settle_start")


def unused_selfbills(spark: SparkSession, source: Source) -> DataFrame:
    """Find self-bills that no settlement check uses, with the reason. These may include reissued documents."""
    steps = build_steps(spark, source).keep("files")
    return selfbills.find_unused_selfbills(steps.files, steps.selfbill_pairs)
