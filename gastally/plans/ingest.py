"""Incremental ingest job: parse each invoice file once and load its contents into tables."""

from __future__ import annotations

from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.errors import NoBillsError
from gastally.operators import documents
from gastally.plans.steps import AuditSteps
from gastally.session import run_concurrently
from gastally.sinks.period_table import PeriodTable
from gastally.sinks.store import (
    ITEM_KIND,
    ITEM_TABLES,
    RECEIVED_MONTH,
    Store,
    with_period,
)
from gastally.sources.invoice_folders import is_from_folder_listing, read_file_contents
from gastally.sources.invoice_xml import decode_invoices
from gastally.storage import Folder, ScratchSpace

_INCOMPLETE_LANDING_MARKER = "_unfinished_landing"


def require_bills(invoice_files: DataFrame) -> None:
    if documents.filter_bill_files(invoice_files).isEmpty():
        raise NoBillsError("No XML file was found in any account's bill folder")


def ingest_invoices(invoice_files: DataFrame, store: Store) -> DataFrame:
    """Ingest the files that are not yet in ``store`` and return the full ingest log.

    If a file from an account folder has changed since it was ingested, its existing rows are replaced.
    The output tables are ``billed_quantities``, ``quarantine`` (unreadable files and rejected quantities,
    with the reason) and ``ingest_log`` (one row per file, with its counts and periods).
    """
    require_bills(invoice_files)
    with ScratchSpace(store.spark) as scratch:
        InvoiceLoader(invoice_files, store, scratch).commit()
    return store.read("ingest_log")


def use_landed_data(
    steps: AuditSteps, store: Store, files: DataFrame, selected_files: DataFrame | None
) -> AuditSteps:
    """Initialize ``steps`` from ingest log rows, reading only the records that those bills need.

    Stored quantities are filtered to ``selected_files``. If it is None, rows from other files in the same
    partitions are retained, which avoids joining all quantities; results are still only saved for ``files``.
    """

    def read_quantities() -> None:
        table = store.table("billed_quantities")
        stored_rows = table.read_partitions(
            table.partitions_of(files if selected_files is None else selected_files)
        )
        selected_rows = (
            stored_rows
            if selected_files is None
            else stored_rows.join(selected_files, "invoice_id", "left_semi")
        )
        steps.start_from(
            quantities=documents.extract_quantities(
                documents.from_storage_format(selected_rows)
            )
        )

    run_concurrently([steps.start_from(files=files).only_billed, read_quantities])
    return steps


class InvoiceLoader:
    """Parses new and changed invoice files and writes their items to the store once.

    Files listed from account folders have a ``version``, which is compared with the ingest log to detect changes.
    Table rows are matched by ID or, with ``compare_texts``, by content hash, which requires reading every row.

    Files count as ingested only after ``commit``. If a run stops before then, the next load first deletes
    the rows of all files that have no valid log entry.
    """

    def __init__(
        self,
        invoice_files: DataFrame,
        store: Store,
        scratch: ScratchSpace,
        compare_texts: bool = False,
    ) -> None:
        self._store = store
        self._scratch = scratch
        log = store.table("ingest_log")
        tables = [store.table(name) for name in ITEM_TABLES]
        self._folder = Folder(store.spark, store.path)
        if self._folder.has_flag(_INCOMPLETE_LANDING_MARKER):
            _delete_orphaned_rows(store, scratch)
        self._folder.set_flag(_INCOMPLETE_LANDING_MARKER, True)
        invoice_files = _with_versions(invoice_files, compare_texts and log.exists())
        file_status = _join_ingest_log(
            invoice_files,
            log,
            from_any_account=compare_texts
            and not is_from_folder_listing(invoice_files),
        )
        # An empty store has no rows to replace and will contain only new rows, so no partition filter is needed.
        self._partitions = None
        if any(table.exists() for table in tables):
            file_status = scratch.stage(file_status, "given")
            self._partitions = log.partitions_of(
                _get_affected_partitions(file_status.where("is_new"))
            )
        self._given = file_status
        self._new_ids = file_status.where("is_new").select("invoice_id")
        if log.exists():
            invalidate_log_entries(log, file_status.where("is_new").select("logged.*"))

        new_files = _with_fingerprints(
            _select_files_to_parse(invoice_files, file_status), tables[0]
        )
        items = with_period(
            documents.to_storage_format(
                documents.flatten_invoices(decode_invoices(new_files))
            ),
            RECEIVED_MONTH,
        )
        run_concurrently(
            partial(table.make_room, items, self._new_ids, self._partitions)
            for table in tables
        )
        item_kind = F.when(F.isnotnull("line_ord"), ITEM_TABLES[0]).otherwise(
            ITEM_TABLES[1]
        )
        batch_label = tables[0].append_to_siblings(
            items.withColumn(ITEM_KIND, item_kind)
        )

        appended_dfs = run_concurrently(
            partial(table.read_appended, batch_label, self._partitions)
            for table in tables
        )
        self._items = reduce(DataFrame.union, appended_dfs)

    @property
    def files(self) -> DataFrame:
        """The log rows of all input files, both existing and new. Must be accessed before ``commit`` starts."""
        return self._new_log.unionByName(self._logged("NOT is_new"))

    @property
    def seen_before(self) -> DataFrame:
        """The log rows that existed for the input files before this load, whether or not the files changed."""
        return self._logged("logged IS NOT NULL")

    def commit(self) -> None:
        """Write the quarantine table, then the ingest log, which must be written last."""
        quarantine = with_period(documents.quarantine(self._items), RECEIVED_MONTH)
        log_entries, _ = run_concurrently(
            [lambda: self._new_log, partial(self._save, "quarantine", quarantine)]
        )
        self._save("ingest_log", log_entries)
        self._folder.set_flag(_INCOMPLETE_LANDING_MARKER, False)

    @cached_property
    def _new_log(self) -> DataFrame:
        return self._scratch.stage(
            with_period(documents.files_of(self._items, "fingerprint"), RECEIVED_MONTH),
            "log",
        )

    def _logged(self, condition: str) -> DataFrame:
        if "logged" not in self._given.columns:
            return self._new_log.limit(0)
        return self._given.where(condition).select("logged.*")

    def _save(self, table_name: str, df: DataFrame) -> None:
        self._store.table(table_name).replace(
            df, self._new_ids, within=self._partitions
        )


def invalidate_log_entries(log: PeriodTable, log_entries: DataFrame) -> None:
    """Clear the fingerprints of ``log_entries`` (staged log rows) before their ingested data is modified.

    This ensures that a file is re-ingested after an interrupted run, even if it reverts to its logged version.
    """
    valid_entries = log_entries.where(F.isnotnull("fingerprint"))
    if partitions := log.partitions_of(valid_entries):
        log.rewrite(
            partitions,
            valid_entries.drop("fingerprint"),
            valid_entries.select("invoice_id"),
        )


def _delete_orphaned_rows(store: Store, scratch: ScratchSpace) -> None:
    """Delete rows left by an interrupted run, scanning all months because the files may have changed again."""
    log = store.table("ingest_log")
    log.recover()

    def delete_orphans(table: PeriodTable) -> None:
        table.recover()
        orphan_ids = table.read().select("invoice_id").distinct()
        if log.exists():
            orphan_ids = orphan_ids.join(
                log.read().where(F.isnotnull("fingerprint")), "invoice_id", "left_anti"
            )
        table.delete(scratch.stage(orphan_ids, "unlogged"))

    run_concurrently(
        partial(delete_orphans, table)
        for table in map(store.table, (*ITEM_TABLES, "quarantine"))
        if table.exists()
    )


def _get_affected_partitions(new_files: DataFrame) -> DataFrame:
    partition_cols = ("account_id", RECEIVED_MONTH)
    return (
        new_files.select(*partition_cols).union(
            new_files.select("logged.*").select(*partition_cols)
        )
        if "logged" in new_files.columns
        else new_files
    )


def _compute_content_hash() -> Column:
    return F.xxhash64(*documents.FILE_COLUMNS, "xml_text")


def _with_versions(files: DataFrame, compare_texts: bool) -> DataFrame:
    """Return each file with a ``version`` to compare with its logged fingerprint, or null to match by ID only."""
    if is_from_folder_listing(files):
        return files.select(*documents.FILE_COLUMNS, "listed", "version")
    version = F.when(F.lit(compare_texts), _compute_content_hash())
    return files.select(*documents.FILE_COLUMNS, "xml_text", version.alias("version"))


def _with_fingerprints(files: DataFrame, target_table: PeriodTable) -> DataFrame:
    """Return each file with its XML text and the ``fingerprint`` to record in the ingest log."""
    fingerprint = _compute_content_hash()
    if is_from_folder_listing(files):
        # Each task writes one file per partition it has rows for, so cluster by partition to limit small files.
        files = read_file_contents(
            with_period(files, RECEIVED_MONTH), *target_table.placement()
        )
        # Use the content hash if a file changed between listing and reading, so that no later listing matches it.
        fingerprint = F.when(F.col("as_listed"), F.col("version")).otherwise(
            fingerprint
        )
    return files.select(
        *documents.FILE_COLUMNS, "xml_text", fingerprint.alias("fingerprint")
    )


def _join_ingest_log(
    files: DataFrame, log: PeriodTable, from_any_account: bool
) -> DataFrame:
    """Return each file's partition columns, ``copies`` count, ``is_new`` flag and, if the log exists, ``logged`` row."""
    metadata_aggs = [
        F.min(col_name).alias(col_name) for col_name in ("account_id", "received_at")
    ]
    duplicate_aggs = F.count("*").alias("copies"), F.collect_set("version").alias(
        "versions"
    )
    unique_files = with_period(
        files.groupBy("invoice_id").agg(*metadata_aggs, *duplicate_aggs), RECEIVED_MONTH
    )
    if not log.exists():
        return unique_files.withColumn("is_new", F.lit(True))
    log.recover()
    log_rows = log.read() if from_any_account else log.read_accounts(files)
    logged_fingerprint = F.col("logged.fingerprint")
    is_ingested = F.when(
        F.size("versions") > 0, F.array_contains("versions", logged_fingerprint)
    ).otherwise(logged_fingerprint.isNotNull())
    log_entries = log_rows.select("invoice_id", F.struct("*").alias("logged"))
    return unique_files.join(log_entries, "invoice_id", "left").withColumn(
        "is_new", ~is_ingested.eqNullSafe(True)
    )


def _select_files_to_parse(files: DataFrame, file_status: DataFrame) -> DataFrame:
    """Return the new files, deduplicated by invoice ID.

    The scan skips everything received before the earliest new file. The XML payload is joined only if some
    files must be excluded, and only files that actually have duplicates are shuffled for deduplication.
    """
    min_received_at, duplicate_count, existing_count = file_status.selectExpr(
        "string(min(received_at) FILTER (WHERE is_new))",
        "count_if(is_new AND copies > 1)",
        "count_if(NOT is_new)",
    ).first()
    files = files.where(
        F.col("received_at") >= F.lit(min_received_at).cast("timestamp_ntz")
    )

    def filter_files(condition: str) -> DataFrame:
        return files.join(
            file_status.where(condition), ["invoice_id", "received_at"], "left_semi"
        )

    unique_files = (
        filter_files("is_new AND copies = 1")
        if duplicate_count or existing_count
        else files
    )
    return (
        unique_files.unionByName(
            filter_files("is_new AND copies > 1").dropDuplicates(["invoice_id"])
        )
        if duplicate_count
        else unique_files
    )
