"""Match each bill to its self-bill, the document for gas sold by the account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.functions.calendar import month_key
from gastally.functions.exact import zero_if_null
from gastally.functions.joins import join_skewed
from gastally.operators.lines import BILL_KEY
from gastally.sources.invoice_xml import BILL, SELFBILL, is_invoice_file


def extract_document_number() -> Column:
    """Extract the ten-digit number shared by duplicate files from the file name, falling back to the full name."""
    return F.coalesce(F.regexp_substr("file_name", F.lit("[0-9]{10}")), "file_name")


def dedupe_selfbills(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate self-bills by account and document number, keeping the first by file name.

    File contents are not used, so ``files`` need not be parsed. ``extra_cols`` come from the retained file.
    """
    selfbills = files.where((F.col("folder") == SELFBILL) & is_invoice_file())
    documents = selfbills.groupBy(
        "account_id", extract_document_number().alias("document_number")
    ).agg(
        F.min(F.struct("file_name", "invoice_id", *extra_cols)).alias("kept"),
        F.count("*").alias("copies"),
    )
    retained_cols = [
        f"kept.{name}" for name in ("invoice_id", "file_name", *extra_cols)
    ]
    return documents.select("account_id", "document_number", *retained_cols, "copies")


def pair_selfbills(files: DataFrame) -> DataFrame:
    """Pair each bill that has a settlement period with the first self-bill by file name for that account and month."""
    check_month = month_key("settle_start").alias("check_month")
    candidates = (
        dedupe_selfbills(files, "settle_start")
        .groupBy("account_id", check_month)
        .agg(
            F.min(F.struct("file_name", "invoice_id")).alias("first"),
            F.count("*").alias("found"),
        )
    )
    bills = files.where((F.col("folder") == BILL) & F.isnotnull("settle_start"))
    return (
        bills.select(*BILL_KEY, "settle_start", check_month)
        .transform(join_skewed, candidates, ["account_id", "check_month"], "left")
        .select(
            *BILL_KEY,
            "check_month",
            F.col("first.invoice_id").alias("selfbill_id"),
            F.col("first.file_name").alias("selfbill_file"),
            zero_if_null("found").alias("candidates"),
            "settle_start",
        )
    )


def find_unused_selfbills(files: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the self-bill files not used in any settlement check, each with the reason."""
    deduplicated = dedupe_selfbills(files).select("invoice_id", "copies")
    paired_selfbills = pairs.select(
        "account_id", "check_month", "selfbill_id"
    ).distinct()
    reason = (
        F.when(F.isnull("copies"), "copy")
        .when(F.col("status") == "unreadable", "unreadable")
        .when(F.isnull("check_month"), "no period")
        .when(F.isnull("selfbill_id"), "no bill")
        .when(F.col("selfbill_id") != F.col("invoice_id"), "second for its month")
    )
    return (
        files.where((F.col("folder") == SELFBILL) & is_invoice_file())
        .withColumn("check_month", month_key("settle_start"))
        .join(deduplicated, "invoice_id", "left")
        .transform(join_skewed, paired_selfbills, ["account_id", "check_month"], "left")
        .select(*BILL_KEY, "file_name", "check_month", reason.alias("reason"))
        .where(F.isnotnull("reason"))
    )
