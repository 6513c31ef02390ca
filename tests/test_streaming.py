"""Streaming results must match the batch queries regardless of micro-batching, failures and restarts."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from gastally.sources.invoice_folders import start_folder_listing, watch_invoice_folders
from gastally.sources.tables import watch_table
from gastally.streaming.invoices import start_invoice_audit, start_invoice_ingest
from tests.builders import (
    make_constant_prices,
    quantity,
    make_settlement_file,
    write_table,
)
from tests.compare import to_sorted_tuples
from tests.saved_tables import failing_saves


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory for callables that write batches of rows and run the stream until it has caught up."""

    def make_batch_runner(table, start_query):
        file_counter = count()

        def run_batches(*batches):
            for rows in batches:
                write_table(
                    tmp_path / "inbox" / f"{next(file_counter)}.parquet", table, rows
                )
            start_query(
                watch_table(spark, table, str(tmp_path / "inbox"), files_per_batch=1)
            ).awaitTermination()

        return run_batches

    return make_batch_runner


def deliver_with_injected_failure(run_batches, rows, store, table):
    """Process ``rows`` in two batches, failing the second just after it saves ``table``, then restart the stream."""
    run_batches(rows[::2])
    with failing_saves(store, table, after_writing=True), pytest.raises(
        StreamingQueryException, match="went away"
    ):
        run_batches(rows[1::2])
    run_batches()


def test_late_selfbill_clears_flag_until_superseded(inbox, inputs_from, store):
    sale = {
        "gas_day": "2024-01-05",
        "location_id": "MILL",
        "preliminary_allocation": -900,
        "final_allocation": -700,
    }
    inputs = inputs_from(
        dispatch=[sale], sites=[{"site_code": "MILL"}], prices=make_constant_prices(30)
    )
    run_batches = inbox(
        "invoice_files", lambda files_df: start_invoice_audit(files_df, inputs, store)
    )
    late_selfbill = make_settlement_file(
        2, "selfbill", quantity("2024-01-05", 6, 200, "0.03"), received_at="2025-01-01"
    )
    unreadable_copy = late_selfbill | {
        "invoice_id": 3,
        "file_name": f"COPY_{late_selfbill['file_name']}",
        "xml_text": None,
    }

    for invoice_file, expected_status in (
        (make_settlement_file(1, "bill"), "FLAGGED"),
        (late_selfbill, "PASS"),
        (unreadable_copy, "FLAGGED"),
    ):
        run_batches([invoice_file])
        assert (
            to_sorted_tuples(store.read("invoice_status"), "status")
            == [(expected_status,)] + [("SKIPPED",)] * 3
        )
        assert store.read("settlement_flags").count() == (expected_status == "FLAGGED")


def test_ingests_xml_files_from_account_folders(spark, tmp_path, store):
    for account_id in (1, 2):
        folder = tmp_path / "accounts" / str(account_id) / "bill"
        folder.mkdir(parents=True)
        (folder / "a.xml").write_text(
            make_settlement_file(0, "bill", quantity("2024-01-05", 1, 1, 1))["xml_text"]
        )
        paths = str(tmp_path / "accounts"), str(tmp_path / "manifest")
        start_folder_listing(spark, *paths, files_per_batch=10)
        start_invoice_ingest(
            watch_invoice_folders(spark, *paths), store
        ).awaitTermination()
    assert to_sorted_tuples(
        store.read("ingest_log"), "account_id status quantities"
    ) == [(1, "read", 1), (2, "read", 1)]


def test_running_listing_adds_new_files_to_manifest_once(spark, tmp_path):
    root = tmp_path / "accounts"
    manifest_path = str(tmp_path / "manifest")
    root.mkdir()
    listing_query = start_folder_listing(
        spark, str(root), manifest_path, 10, every="1 second"
    )
    (root / "late.xml").touch()
    while len(listing_query.recentProgress) < 2:
        assert not listing_query.awaitTermination(1)
    listing_query.stop()
    assert to_sorted_tuples(spark.read.parquet(manifest_path), "path") == [
        ("late.xml",)
    ]
