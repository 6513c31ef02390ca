"""Assertions on persisted tables, and fault injection for store writes."""

from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import product
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

from gastally.operators.documents import billed_quantities, build_ingest_report
from gastally.operators.status import STATUS_COLUMNS
from tests.compare import assert_rows_match


def assert_audit_tables_match(store, expected):
    for name, expected_rows in expected.result_tables.items():
        saved_df = store.read(name)
        assert dict(saved_df.dtypes)["run_timestamp"] == "timestamp_ntz"
        assert_rows_match(saved_df.drop("run_timestamp"), expected_rows)
    assert_rows_match(
        store.read("fee_unmapped_contracts").drop("run_timestamp"),
        expected.fee_unmapped_contracts,
    )
    assert_rows_match(
        store.read("invoice_status").select(*STATUS_COLUMNS), expected.invoice_audit
    )
    assert_quarantine_matches(store, expected)


def assert_ingested_tables_match(store, expected):
    assert_rows_match(
        build_ingest_report(store.read("ingest_log")), expected.invoice_ingest
    )
    ingested_df = store.read("billed_quantities")
    assert_rows_match(
        ingested_df.select(billed_quantities(ingested_df).columns),
        expected.billed_quantities,
    )
    assert_quarantine_matches(store, expected)


def assert_quarantine_matches(store, expected):
    unreadable_files = [
        file.plus(line_ord=None, reason=file.status)
        for file in expected.documents
        if file.status == "unreadable"
    ]
    assert_rows_match(
        store.read("quarantine").select("invoice_id", "line_ord", "reason"),
        expected.rejected_quantities + unreadable_files,
    )


@contextmanager
def failing_saves(store, *names, after_writing=False):
    """Make writes to the named tables raise ``OSError``, either before or after the data is written."""

    def fail_write(original_write, *args, **kwargs):
        if after_writing:
            original_write(*args, **kwargs)
        raise OSError("storage went away")

    with ExitStack() as patches:
        for table, method in product(
            map(store.table, names), ("replace", "rewrite", "append_to_siblings")
        ):
            patches.enter_context(
                patch.object(table, method, partial(fail_write, getattr(table, method)))
            )
        yield


@contextmanager
def changed_partitions(folder):
    """Yield a set, populated on exit, of the period/bucket partitions where files were added or removed."""
    partitions = set()
    files_before = set(Path(folder).rglob("*.parquet"))
    yield partitions
    partitions.update(
        "/".join(file.parts[-3:-1])
        for file in files_before ^ set(Path(folder).rglob("*.parquet"))
    )


def get_output_options(store):
    return f"--output={store.path}", f"--account-buckets={store.account_buckets}"


def get_bucket_partition_dir(spark, account_id, num_buckets):
    return f"bucket_of_{num_buckets}={spark.sql(f'SELECT xxhash64({account_id}L)').first()[0] % num_buckets}"


@contextmanager
def spark_jobs(spark):
    """Yield a list, populated on exit, of the IDs of the Spark jobs started inside the block."""
    job_ids = []
    job_group = uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
