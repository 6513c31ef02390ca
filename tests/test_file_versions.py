"""Tests for invoice files that are partially written, corrected or deleted. Some XML is deliberately truncated."""

import os
import time
from datetime import datetime
from pathlib import Path
from threading import Timer

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import StreamingQueryException

from gastally import ingest_invoices, read_invoice_folders
from gastally.cli import main
from gastally.operators import documents
from gastally.sources import invoice_folders
from gastally.sources.invoice_folders import start_folder_listing, watch_invoice_folders
from gastally.streaming.invoices import start_invoice_audit, start_invoice_ingest
from tests.builders import make_constant_prices, quantity, make_settlement_file
from tests.compare import to_sorted_tuples
from tests.saved_tables import (
    changed_partitions,
    failing_saves,
    get_output_options,
)

OVERPRICED_BILL_XML = make_settlement_file(
    0, "bill", quantity("2024-01-05", 20, 500, "0.04")
)["xml_text"]
EMPTY_BILL_XML = make_settlement_file(0, "bill")["xml_text"]
SELFBILL_XML = make_settlement_file(
    0, "selfbill", quantity("2024-01-05", 6, 200, "0.03")
)["xml_text"]
SALE_ALLOCATION = {
    "gas_day": "2024-01-05",
    "location_id": "MILL",
    "preliminary_allocation": -900,
    "final_allocation": -700,
}
BATCH = ["ingest", "--invoice-folders"]
STREAM = ["watch", "ingest", "--xml", "--inbox"]


@pytest.fixture
def root(tmp_path):
    return tmp_path / "accounts"


@pytest.fixture
def put(root):
    def write_file(name, text, modified_at="2024-05-15"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
        os.utime(root / name, (datetime.fromisoformat(modified_at).timestamp(),) * 2)

    return write_file


@pytest.fixture
def listed(spark, inputs_from, root):
    """Return a factory that builds inputs from the current folder contents. Accounts 1 and 2 each sold 200 kWh."""
    sales = [SALE_ALLOCATION | {"account_id": account} for account in (1, 2)]
    base_inputs = inputs_from(
        dispatch=sales, sites=[{"site_code": "MILL"}], prices=make_constant_prices(30)
    )
    return lambda: base_inputs.with_tables(
        invoice_files=read_invoice_folders(spark, str(root))
    )


@pytest.mark.parametrize("jobs", [(STREAM, BATCH, STREAM), (BATCH, STREAM, BATCH)])
def test_partially_written_file_is_ingested_once_after_completion(
    root, put, store, jobs
):
    first_args, second_args, third_args = (
        [*job, str(root), *get_output_options(store)] for job in jobs
    )
    put("1/bill/a.xml", OVERPRICED_BILL_XML[:200], "2024-06-15")
    main(first_args)
    assert to_sorted_tuples(store.read("quarantine"), "reason") == [("unreadable",)]

    # The copy tool restores the source file's modification time when it finishes.
    put("1/bill/a.xml", OVERPRICED_BILL_XML, "2024-05-15")
    main(second_args)
    with changed_partitions(store.path) as changed:
        main(third_args)
    assert not any("received_month" in partition for partition in changed)
    assert to_sorted_tuples(
        store.read("ingest_log"), "status quantities received_month"
    ) == [("read", 1, "2024-05")]
    assert to_sorted_tuples(store.read("billed_quantities"), "amount") == [(20,)]
    assert store.read("quarantine").isEmpty()
    assert store.read("other_items").isEmpty()


def test_stream_opens_each_file_once(spark, root, put, store, tmp_path, monkeypatch):
    original_read = invoice_folders._content
    access_log = tmp_path / "opened"

    def read_and_log(file_system, base, path):
        with access_log.open("a") as log_file:
            print(path, file=log_file)
        return original_read(file_system, base, path)

    monkeypatch.setattr(invoice_folders, "_content", read_and_log)
    put("1/bill/a.xml", OVERPRICED_BILL_XML)
    main([*STREAM, str(root), *get_output_options(store)])
    assert access_log.read_text().split() == ["1/bill/a.xml"]


def test_file_missing_at_read_time_is_ingested_once_restored(listed, root, put, store):
    put("1/bill/a.xml", OVERPRICED_BILL_XML)
    files_df = listed()["invoice_files"]
    (root / "1/bill/a.xml").unlink()
    assert to_sorted_tuples(ingest_invoices(files_df, store), "status") == [
        ("unreadable",)
    ]
    put("1/bill/a.xml", OVERPRICED_BILL_XML)
    assert to_sorted_tuples(
        ingest_invoices(listed()["invoice_files"], store), "status"
    ) == [("read",)]


def test_stream_retries_files_that_were_being_overwritten(spark, root, put, store):
    source_paths = str(root), f"{store.path}/_progress/manifest"
    for name in ("steady", "copied", "away"):
        put(f"1/bill/{name}.xml", OVERPRICED_BILL_XML)
    start_folder_listing(spark, *source_paths, files_per_batch=10)
    # The copy tool preallocates the full file size, then restores the source's modification time when it finishes.
    put(
        "1/bill/copied.xml",
        OVERPRICED_BILL_XML[:200].ljust(len(OVERPRICED_BILL_XML.encode()), "\0"),
        "2024-06-15",
    )
    (root / "1/bill/away.xml").unlink()
    start_invoice_ingest(
        watch_invoice_folders(spark, *source_paths), store
    ).awaitTermination()
    assert to_sorted_tuples(store.read("quarantine"), "file_name") == [
        ("away.xml",),
        ("copied.xml",),
    ]

    for name in ("copied", "away"):
        put(f"1/bill/{name}.xml", OVERPRICED_BILL_XML)
    for _ in range(2):
        main([*STREAM, str(root), *get_output_options(store)])
    assert to_sorted_tuples(store.read("billed_quantities"), "file_name") == [
        ("away.xml",),
        ("copied.xml",),
        ("steady.xml",),
    ]
    assert store.read("quarantine").isEmpty()
    retried_df = spark.read.parquet(source_paths[1]).where("revision > 0")
    assert to_sorted_tuples(retried_df, "path revision") == [
        ("1/bill/away.xml", 1),
        ("1/bill/copied.xml", 1),
    ]


@pytest.mark.parametrize(
    ("text", "changed", "as_listed"),
    [
        ("<a/>", "2024-05-15", True),
        ("<b/>", "2024-05-16", False),
        ("<a", "2024-05-15", False),
    ],
)
def test_read_file_checks_size_and_mtime_against_listing(
    root, put, text, changed, as_listed
):
    put("a.xml", text, changed)
    file_entry = {
        "path": "a.xml",
        "size": 4,
        "second": int(datetime(2024, 5, 15).timestamp()),
    }
    assert invoice_folders._read_file(LocalFileSystem(), str(root), file_entry) == (
        text.encode(),
        as_listed,
    )


def test_read_file_picks_up_write_within_same_mtime_second(root, put):
    epoch_second = int(time.time())
    now = datetime.fromtimestamp(epoch_second).isoformat()
    put("a.xml", "<a\0\0", now)
    Timer(0.2, put, ("a.xml", "<a/>", now)).start()
    file_entry = {"path": "a.xml", "size": 4, "second": epoch_second}
    assert invoice_folders._read_file(LocalFileSystem(), str(root), file_entry) == (
        b"<a/>",
        True,
    )


def test_change_reverted_after_failed_run_leaves_no_stale_rows(listed, put, store):
    put("1/bill/a.xml", OVERPRICED_BILL_XML)
    ingest_invoices(listed()["invoice_files"], store)
    put("1/bill/a.xml", SELFBILL_XML, "2024-08-15")
    with failing_saves(store, "quarantine"), pytest.raises(OSError):
        ingest_invoices(listed()["invoice_files"], store)
    put("1/bill/a.xml", OVERPRICED_BILL_XML)
    ingest_invoices(listed()["invoice_files"], store)
    assert to_sorted_tuples(store.read("billed_quantities"), "amount") == [(20,)]


def test_manifest_records_one_revision_per_change(spark, root, put, tmp_path):
    manifest_path = str(tmp_path / "manifest")
    for text in ("<a", "<a", "<a/>", None, None, "<a/>", "<a"):
        (
            put("1/bill/a.xml", text)
            if text
            else (root / "1/bill/a.xml").unlink(missing_ok=True)
        )
        start_folder_listing(spark, str(root), manifest_path, files_per_batch=10)
    assert to_sorted_tuples(spark.read.parquet(manifest_path), "revision size") == list(
        enumerate([2, 4, None, 4, 2])
    )


def test_streaming_audit_reprocesses_completed_and_corrected_files(
    spark, listed, root, put, store, tmp_path
):
    def run_audit():
        source_paths = str(root), str(tmp_path / "manifest")
        start_folder_listing(spark, *source_paths, files_per_batch=10)
        start_invoice_audit(
            watch_invoice_folders(spark, *source_paths), listed(), store
        ).awaitTermination()
        return to_sorted_tuples(
            store.read("invoice_status").where("check_name = 'settlement'"),
            "status received_month",
        )

    put("1/bill/a.xml", EMPTY_BILL_XML[:50])
    put("1/selfbill/s.xml", SELFBILL_XML)
    assert run_audit() == [("UNREADABLE", "2024-05")]
    put("1/bill/a.xml", EMPTY_BILL_XML, "2024-06-15")
    assert run_audit() == [("PASS", "2024-06")]
    assert store.read("quarantine").isEmpty()

    put("1/selfbill/s.xml", SELFBILL_XML.replace("2024-01", "2024-02"), "2024-07-15")
    with failing_saves(store, "settlement_days"), pytest.raises(
        StreamingQueryException, match="went away"
    ):
        run_audit()
    assert run_audit() == [("FLAGGED", "2024-06")]


def test_listing_can_be_filtered_by_account(spark, root, put, store, capsys):
    for name in (
        "1/bill/a.xml",
        "01/selfbill/s.xml",
        "2/bill/a.xml",
        "notes/bill/a.xml",
        "stray.xml",
    ):
        put(name, OVERPRICED_BILL_XML)
    assert to_sorted_tuples(
        read_invoice_folders(spark, str(root), [1, 3]), "account_id folder"
    ) == [(1, "bill"), (1, "selfbill")]
    with pytest.raises(SystemExit):
        main(
            [
                "audit",
                "--invoice-folders",
                str(root),
                "--bill",
                "3=a.xml",
                *get_output_options(store),
            ]
        )
    assert "not XML bills of their accounts: {3: 'a.xml'}" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("files_per_batch", "sizes"), [(100, [24]), (12, [12, 12]), (1, [1] * 24)]
)
def test_listing_writes_minimum_number_of_batches(
    spark, root, put, tmp_path, files_per_batch, sizes
):
    session = spark.newSession()
    manifest_path = tmp_path / "manifest"
    # Simulate a listing that is too large for AQE to coalesce its partitions.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for i in range(24):
        put(f"1/bill/{i}.xml", OVERPRICED_BILL_XML)
    start_folder_listing(session, str(root), str(manifest_path), files_per_batch)
    batch_sizes_df = (
        session.read.parquet(str(manifest_path)).groupBy("_metadata.file_name").count()
    )
    assert [size for (size,) in to_sorted_tuples(batch_sizes_df, "count")] == sizes


def test_ingest_does_not_reaggregate_previously_ingested_files(
    listed, put, store, monkeypatch
):
    put("1/bill/a.xml", OVERPRICED_BILL_XML)
    ingest_invoices(listed()["invoice_files"], store)
    put("1/bill/b.xml", OVERPRICED_BILL_XML)
    original_files_of = documents.files_of
    aggregated_files = []

    def spy_files_of(items_df, *extra_columns):
        aggregated_files.extend(to_sorted_tuples(items_df, "file_name"))
        return original_files_of(items_df, *extra_columns)

    monkeypatch.setattr(documents, "files_of", spy_files_of)
    ingest_log_df = ingest_invoices(listed()["invoice_files"], store)
    assert to_sorted_tuples(ingest_log_df, "file_name quantities") == [
        ("a.xml", 1),
        ("b.xml", 1),
    ]
    assert aggregated_files == [("b.xml",)]


def test_output_file_count_is_bounded_by_tasks_plus_partitions(
    spark, listed, put, store
):
    months = range(1, 5)
    for account in range(24):
        for month in months:
            put(
                f"{account}/bill/{month}.xml",
                OVERPRICED_BILL_XML,
                f"2024-{month:02}-15",
            )
    ingest_invoices(listed()["invoice_files"], store)
    ingested_df = store.read("billed_quantities")
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ingested_df.count() == 24 * len(months)
    data_files = [
        name for name in ingested_df.inputFiles() if "received_month=2024" in name
    ]
    assert (
        len(months) <= len(data_files) < num_tasks + len(months) * store.account_buckets
    )
