"""Ingest and audit invoice files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gastally.config import AuditConfig
from gastally.functions.calendar import month_start
from gastally.functions.joins import join_skewed
from gastally.operators.selfbills import extract_document_number
from gastally.plans.audit import AuditRun, Replacing
from gastally.plans.checks import CHECKS, SETTLEMENT
from gastally.plans.ingest import InvoiceLoader, use_landed_data
from gastally.plans.steps import AuditSteps
from gastally.sinks.store import Store
from gastally.sources.invoice_folders import is_from_folder_listing, record_retries
from gastally.sources.invoice_xml import BILL, SELFBILL
from gastally.sources.tables import Inputs
from gastally.storage import ScratchSpace
from gastally.streaming.runner import start_stream


def get_retries_path(store: Store) -> str:
    """Return the path where an account folder stream records files to retry. Pass it to ``start_folder_listing``."""
    return f"{store.path}/_progress/retries"


def start_invoice_ingest(
    invoice_files: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that loads each file, or file version, exactly once into the ``ingest_invoices`` tables."""

    def ingest_batch(batch: DataFrame, _batch_id: int, scratch: ScratchSpace) -> None:
        _land_batch(batch, store, scratch)

    return start_stream(
        "invoice_ingest",
        _drop_file_contents(invoice_files),
        store,
        ingest_batch,
        trigger_interval,
    )


def start_invoice_audit(
    invoice_files: DataFrame,
    inputs: Inputs,
    store: Store,
    config: AuditConfig | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Audit bills as they arrive, and recompute the settlement of bills affected by a new self-bill.

    After each micro-batch, the result and status tables match a batch audit of all files received so
    far. No file is parsed twice: earlier documents are read back from the landed quantities.
    A new version of a file from account folders replaces the previous version in all tables.
    """

    def audit_batch(batch: DataFrame, _batch_id: int, scratch: ScratchSpace) -> None:
        batch_log, previous_log = _land_batch(batch, store, scratch)
        log_table = store.table("ingest_log")
        buckets = log_table.buckets_of(batch_log)
        bucket_log = log_table.read_partitions(log_table.partitions_in(buckets))
        files = scratch.stage(
            _select_files_to_check(bucket_log, batch_log, previous_log), "files"
        )

        def build_steps(condition: str) -> AuditSteps:
            selected = files.where(condition)
            return use_landed_data(
                AuditSteps(inputs, config, scratch),
                store,
                selected,
                selected.where("needed"),
            )

        steps_by_check = dict.fromkeys(CHECKS, build_steps("arrived")) | {
            SETTLEMENT: build_steps("true")
        }
        replace_mode = (
            Replacing.OWN_ROWS_IN_PLACE
            if previous_log.isEmpty()
            else Replacing.OWN_ROWS
        )
        AuditRun(store, replace_mode, buckets).check_and_save(steps_by_check)

    return start_stream(
        "invoice_audit",
        _drop_file_contents(invoice_files),
        store,
        audit_batch,
        trigger_interval,
    )


def _drop_file_contents(invoice_files: DataFrame) -> DataFrame:
    """Defer reading listed files to the loader, since Spark recomputes all columns of a micro-batch on every use."""
    return (
        invoice_files.drop("xml_text")
        if is_from_folder_listing(invoice_files)
        else invoice_files
    )


def _land_batch(
    batch: DataFrame, store: Store, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Load a batch and return its files' new and previous log rows, which are much cheaper to reuse than the batch."""
    loader = InvoiceLoader(batch, store, scratch)
    batch_log = loader.files
    loader.commit()
    if is_from_folder_listing(batch):
        record_retries(batch, batch_log, get_retries_path(store))
    return batch_log, loader.seen_before


def _select_files_to_check(
    log: DataFrame, batch_log: DataFrame, previous_log: DataFrame
) -> DataFrame:
    """Return the bills that ``arrived`` in the batch or are affected by it, plus their accounts' self-bills.

    A new self-bill affects the month it settles, and also the months of files with the same document
    number, since it may supersede them during deduplication. Pairing uses the file names of all
    self-bills, but quantities are ``needed`` only from those that settle one of the bills' months.

    A re-ingested self-bill (one in ``previous_log``) affects all months of its account. It may previously have
    settled a different month, which the log no longer shows if this batch is replayed after a failure.
    """
    join_keys = ["account_id", "settle_month"]
    files = (
        log.where(F.col("status") != "ignored")
        .transform(
            join_skewed,
            batch_log.select("account_id").distinct(),
            ["account_id"],
            "left_semi",
        )
        .join(
            batch_log.select("invoice_id", F.lit(True).alias("arrived")).distinct(),
            "invoice_id",
            "left",
        )
        .withColumns(
            {
                "document_number": extract_document_number(),
                "settle_month": month_start("settle_start"),
            }
        )
    )

    def flag_matching_months(
        df: DataFrame, flag_col: str, other: DataFrame
    ) -> DataFrame:
        return join_skewed(
            df,
            other.select(*join_keys, F.lit(True).alias(flag_col)).distinct(),
            join_keys,
            "left",
        )

    selfbills = files.where(F.col("folder") == SELFBILL)
    new_documents = (
        selfbills.where("arrived").select("account_id", "document_number").distinct()
    )
    document_versions = join_skewed(
        selfbills, new_documents, new_documents.columns, "left_semi"
    )
    revised_accounts = (
        previous_log.where(F.col("folder") == SELFBILL)
        .select("account_id", F.lit(True).alias("revised"))
        .distinct()
    )
    bills = flag_matching_months(
        files.where(F.col("folder") == BILL), "affected", other=document_versions
    )
    bills = join_skewed(bills, revised_accounts, ["account_id"], "left").where(
        "arrived OR affected OR revised"
    )
    return bills.selectExpr(*log.columns, "arrived", "true AS needed").union(
        flag_matching_months(selfbills, "needed", other=bills).selectExpr(
            *log.columns, "arrived", "needed"
        )
    )
