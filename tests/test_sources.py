"""Tests for reading input tables from each source type. File contents are synthetic, some deliberately corrupt."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from gastally import AuditInputError, AuditSteps, Inputs, read_invoice_folders
from gastally.cli import main
from tests.builders import line, xml_node, product_xml, quantity
from tests.compare import assert_rows_match, to_sorted_tuples
from tests.saved_tables import get_output_options

INVOICE_XML = xml_node(
    "Invoice", product_xml("Débit", line(quantity("2024-01-02", 1, 1, 1)))
)


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_read_invoice_folders_handles_mixed_encodings(spark, tmp_path):
    contents = {
        "7/bill/utf8 é+1 100%.XML": INVOICE_XML.encode("utf-8-sig"),
        "7/bill/latin.xml": (
            '<?xml version="1.0" encoding="iso-8859-1"?>' + INVOICE_XML
        ).encode("latin-1"),
        "7/selfbill/utf16.xml": INVOICE_XML.encode("utf-16"),
        "8/bill/cut.xml": INVOICE_XML.encode("utf-16")[:-1],
        "8/bill/empty é+1 100%.xml": b"",
        "8/bill/scan.pdf": b"%PDF\xff\xfe",
        "notes.xml": INVOICE_XML.encode(),
    }
    files_df = read_invoice_folders(spark, write_files(tmp_path, contents))
    steps = AuditSteps(Inputs(spark, places={"invoice_files": files_df})).keep("items")
    assert to_sorted_tuples(steps.files, "account_id folder file_name status") == [
        (None, "./", "notes.xml", "ignored"),
        (7, "bill", "latin.xml", "read"),
        (7, "bill", "utf8 é+1 100%.XML", "read"),
        (7, "selfbill", "utf16.xml", "read"),
        (8, "bill", "cut.xml", "unreadable"),
        (8, "bill", "empty é+1 100%.xml", "unreadable"),
        (8, "bill", "scan.pdf", "ignored"),
    ]
    assert to_sorted_tuples(steps.quantities, "product_name") == [("Débit",)] * 3


@pytest.mark.parametrize(
    "job", [["ingest", "--invoice-folders"], ["watch", "ingest", "--xml", "--inbox"]]
)
def test_batch_and_streaming_ingest_log_every_file(store, tmp_path, job):
    readable = [
        "7/bill/a.xml",
        "7/bill/_b.xml",
        "7/bill/.c.xml",
        "-7/bill/a.xml",
        f"{2**63 - 1}/selfbill/a:[1].xml",
    ]
    misplaced = [
        "7/a.xml",
        "7/bill/old/a.xml",
        f"{2**63}/bill/a.xml",
        "_seven/bill/a.xml",
        "bill/a.xml",
    ]
    contents = dict.fromkeys(readable + misplaced, INVOICE_XML.encode()) | {
        "7/bill/empty.xml": b""
    }
    main(
        [
            *job,
            write_files(tmp_path / "the é+ 100% accounts", contents),
            *get_output_options(store),
        ]
    )

    def collect_paths(df):
        path_parts = to_sorted_tuples(df, "account_id folder file_name")
        return sorted(
            f"{account}/{folder}/{name}" if account else f"{folder[2:]}/{name}"
            for account, folder, name in path_parts
        )

    assert collect_paths(store.read("ingest_log")) == sorted(contents)
    assert collect_paths(store.read("ingest_log").where("quantities = 1")) == sorted(
        readable
    )
    assert (
        collect_paths(store.read("quarantine").where("reason = 'misplaced'"))
        == misplaced
    )
    assert collect_paths(store.read("quarantine").where("reason = 'unreadable'")) == [
        "7/bill/empty.xml"
    ]


def test_missing_root_raises_error_with_path(spark, tmp_path):
    with pytest.raises(AuditInputError, match="nowhere"):
        read_invoice_folders(spark, str(tmp_path / "nowhere"))


def test_invoice_id_is_independent_of_root_path(spark, tmp_path):
    contents = {
        "7/bill/a.xml": b"<a/>",
        "7/selfbill/a.xml": b"<a/>",
        "8/bill/a.xml": b"",
    }
    original_ids, moved_ids = (
        to_sorted_tuples(
            read_invoice_folders(spark, write_files(tmp_path / root, contents)),
            "invoice_id",
        )
        for root in "xy"
    )
    assert original_ids == moved_ids
    assert len(set(original_ids)) == 3


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    csv_path = tmp_path / "mapping.csv"
    header = "SHIPPER_CODE,Remark,VALID_TO,VALID_FROM,NODE_ID_DELIVERY,CONTRACT_GROUP_ID,ACCOUNT_ID\n"
    csv_path.write_text(
        header + 'S1,"new, ""urgent""",,2024-01-02 06:00:00,ZTPH,C1,7\n'
    )
    inputs = Inputs(spark, places={"shipper_mapping": csv_path})
    assert inputs["shipper_mapping"].collect() == [
        (7, "C1", "S1", "ZTPH", datetime(2024, 1, 2, 6), None)
    ]

    csv_path.write_text(header + "S1,,end of May,,ZTPH,C1,7\n")
    with pytest.raises(PySparkException, match="end of May"):
        inputs["shipper_mapping"].collect()


@pytest.mark.parametrize("kind", ["json", "orc", "catalog"])
def test_schema_and_rows_match_across_source_types(spark, sample_dir, tmp_path, kind):
    mapping_df = Inputs(spark, sample_dir)["shipper_mapping"]
    if kind == "catalog":
        location = "table:kept_mapping"
        mapping_df.select(*reversed(mapping_df.columns)).createOrReplaceTempView(
            "kept_mapping"
        )
    else:
        location = f"{tmp_path}/mapping.{kind}"
        mapping_df.write.save(location, format=kind)
    reloaded_df = Inputs(spark, places={"shipper_mapping": location})["shipper_mapping"]
    assert reloaded_df.dtypes == mapping_df.dtypes
    assert_rows_match(reloaded_df, mapping_df.collect())


def test_site_codes_can_replace_the_sites_table(spark):
    assert to_sorted_tuples(
        Inputs(spark).with_sites(["MILL", "MILL"], ["LINK"])["sites"],
        "site_code site_kind",
    ) == [
        ("LINK", "hub_internal"),
        ("MILL", "domestic"),
    ]
    assert Inputs(spark).with_sites([])["sites"].isEmpty()


def test_unknown_or_unconfigured_table_raises_error_with_name(spark):
    with pytest.raises(AuditInputError, match="despatch"):
        Inputs(spark, places={"despatch": "somewhere"})
    with pytest.raises(AuditInputError, match="dispatch"):
        Inputs(spark)["dispatch"]
