"""Aggregate the findings of each check into one status per bill.

The ``get_*_outcomes`` functions return ``invoice_id``, ``outcome`` and ``issues`` for bills with findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.functions.calendar import month_key
from gastally.functions.exact import zero_if_null
from gastally.operators.lines import BILL_KEY
from gastally.operators.verdicts import REVIEW_REQUIRED, VERIFIED, is_flagged
from gastally.sources.invoice_xml import BILL

PASS = "PASS"
FLAGGED = "FLAGGED"

STATUS_COLUMNS = (
    *BILL_KEY,
    "invoice_file",
    "check_name",
    "check_month",
    "status",
    "issues",
    "rejected",
)


def get_capacity_outcomes(flags: DataFrame) -> DataFrame:
    return flags.groupBy("invoice_id").agg(
        F.lit(FLAGGED).alias("outcome"), F.count("*").alias("issues")
    )


def get_settlement_outcomes(flagged_days: DataFrame) -> DataFrame:
    issue_count = F.count_if(is_flagged())
    outcome = (
        F.when(~F.bool_or("has_final"), "AWAITING FINALS")
        .when(issue_count > 0, FLAGGED)
        .otherwise(PASS)
    )
    return flagged_days.groupBy("invoice_id").agg(
        outcome.alias("outcome"), issue_count.alias("issues")
    )


def get_verdict_outcomes(verdicts: DataFrame) -> DataFrame:
    outcome = F.when(F.col("verdict") == VERIFIED, PASS).otherwise(REVIEW_REQUIRED)
    return verdicts.select(
        "invoice_id", outcome.alias("outcome"), F.col("days_flagged").alias("issues")
    )


def build_check_status(
    files: DataFrame,
    outcomes: DataFrame,
    check_name: str,
    month: str,
    without_findings: str,
) -> DataFrame:
    """Return the status of one check for every bill file that is not ignored.

    ``month`` names the column of ``files`` that holds the checked month. Readable bills where it is null
    have no data for this check and are marked as skipped.
    """
    bills = files.where((F.col("folder") == BILL) & (F.col("status") != "ignored"))
    unchecked_status = F.when(F.col("status") == "unreadable", "UNREADABLE").when(
        F.isnull(month), "SKIPPED"
    )
    return bills.join(outcomes, "invoice_id", "left").select(
        *BILL_KEY,
        F.col("file_name").alias("invoice_file"),
        F.lit(check_name).alias("check_name"),
        month_key(month).alias("check_month"),
        F.coalesce(unchecked_status, "outcome", F.lit(without_findings)).alias(
            "status"
        ),
        zero_if_null("issues").alias("issues"),
        "rejected",
        "received_at",
    )


def get_checked_bills(files: DataFrame, month: str) -> DataFrame:
    """Return each bill's file name and check month, taken from the column named by ``month``."""
    return files.where(F.col("folder") == BILL).select(
        *BILL_KEY,
        F.col("file_name").alias("invoice_file"),
        month_key(month).alias("check_month"),
    )


def with_run_metadata(rows: DataFrame, bills: DataFrame, run_time: Column) -> DataFrame:
    """Add the run timestamp, plus the file name and check month from ``get_checked_bills``, to a check's rows."""
    result_cols = [name for name in rows.columns if name != "check_month"]
    insert_index = (
        rows.columns.index("check_month")
        if "check_month" in rows.columns
        else len(BILL_KEY)
    )
    return (
        rows.drop("check_month")
        .join(bills.drop("account_id"), "invoice_id")
        .selectExpr(
            *result_cols[:insert_index],
            "invoice_file",
            "check_month",
            *result_cols[insert_index:],
        )
        .withColumn("run_timestamp", run_time)
    )
