"""Tests for invoice XML parsing. All documents are synthetic, and some are deliberately malformed."""

import tracemalloc
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gastally import AuditSteps
from gastally.operators import documents, lines
from gastally.sources import invoice_xml
from tests.builders import invoice_file, xml_leaf, line, xml_node, product_xml, quantity
from tests.compare import to_sorted_tuples

VALID_XML = xml_node(
    "Invoice", product_xml("Gas", line(quantity("2024-01-02", "3.5", 7, "0.5")))
)
ENTITY_BOMB = (
    '<!DOCTYPE Invoice [<!ENTITY e0 "boom">'
    + "".join(f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(9))
    + "]><Invoice>&e9;</Invoice>"
)


def test_only_well_formed_xml_files_are_read(steps_from):
    cases = [
        ({"xml_text": VALID_XML, "file_name": "a.XmL"}, "read", 1),
        (
            {"xml_text": '﻿<?xml version="1.0" encoding="UTF-16"?>' + VALID_XML},
            "read",
            1,
        ),
        ({"xml_text": "<Invoice/>"}, "read", 0),
        ({"xml_text": VALID_XML.removesuffix("</Invoice>")}, "unreadable", 0),
        ({"xml_text": VALID_XML + VALID_XML}, "unreadable", 0),
        ({"xml_text": VALID_XML.replace("Gas", "Gas & Oil")}, "unreadable", 0),
        ({"xml_text": ENTITY_BOMB}, "unreadable", 0),
        (
            {
                "xml_text": '<!DOCTYPE a [<!ENTITY e SYSTEM "file:///etc/hosts">]><a>&e;</a>'
            },
            "unreadable",
            0,
        ),
        ({"xml_text": ""}, "unreadable", 0),
        ({"xml_text": None}, "unreadable", 0),
        ({"xml_text": VALID_XML, "file_name": "a.xml.bak"}, "ignored", 0),
        ({"xml_text": VALID_XML, "file_name": "a.xml\n"}, "ignored", 0),
        ({"xml_text": VALID_XML, "folder": "Bill"}, "ignored", 0),
    ]
    steps = steps_from(
        invoice_files=[
            invoice_file(invoice_id, **case[0]) for invoice_id, case in enumerate(cases)
        ]
    )
    assert to_sorted_tuples(steps.files, "invoice_id status quantities") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_invalid_utf8_marks_file_unreadable(inputs_from):
    inputs = inputs_from(invoice_files=[invoice_file(1)])
    corrupt_df = inputs["invoice_files"].withColumn(
        "xml_text", F.lit(b"<a>\xff</a>").cast("string")
    )
    assert (
        AuditSteps(inputs.with_tables(invoice_files=corrupt_df)).files.first().status
        == "unreadable"
    )


def test_quantities_are_found_at_any_depth_and_numbered_in_document_order(steps_from):
    def make_quantity(amount):
        return quantity("2024-01-01", amount, 1, 1)

    deeply_nested = "<W>" * 2000 + make_quantity(2) + "</W>" * 2000
    first_product = product_xml(
        "A",
        line(make_quantity(1), deeply_nested, make_quantity(3)),
        line(),
        line(make_quantity(3), sequence=None),
    )
    product_without_lines = xml_node("CustomerProduct", make_quantity(9))
    steps = steps_from(
        invoice_files=[
            invoice_file(
                1,
                xml_node("X", xml_node("Y", first_product)),
                product_without_lines,
                make_quantity(9),
            )
        ]
    )
    assert to_sorted_tuples(steps.quantities, "line_ord amount sequenced") == [
        (1, 1, True),
        (2, 2, True),
        (3, 3, True),
        (4, 3, False),
    ]
    assert to_sorted_tuples(
        steps.files, "products invoice_lines empty_lines quantities"
    ) == [(2, 3, 1, 4)]


def test_text_is_preserved_and_read_from_first_direct_child(steps_from):
    nested_period = xml_node(
        "Period",
        xml_leaf("BillingStartDate", "2020-01-01"),
        quantity("2024-01-01", 1, 1, 1, direction=" "),
    )
    invoice_line = xml_node(
        "InvoiceLine",
        "<InvoiceLineGroup>\tA &amp; <!-- note -->B&#233;<![CDATA[<c>]]> </InvoiceLineGroup>",
        xml_leaf("InvoiceLineGroup", "second"),
        "<InvoiceLine/>",
        nested_period,
    )
    steps = steps_from(invoice_files=[invoice_file(1, product_xml("", invoice_line))])
    actual = to_sorted_tuples(
        documents.billed_quantities(steps.quantities),
        "product_name line_group line_name billing_start direction",
    )
    assert actual == [(None, "\tA & Bé<c> ", None, None, " ")]


@pytest.mark.parametrize(
    ("column", "cases"),
    [
        (
            "gas_day",
            {
                "2024-02-29": date(2024, 2, 29),
                "\n 2024-03-31T23:30:00-05:00 ": date(2024, 3, 31),
                "2023-02-29": "malformed",
                "2024-2-3": "malformed",
                "03/02/2024": "malformed",
                "0000-01-01": "malformed",
                " ": "incomplete",
                None: "incomplete",
            },
        ),
        (
            "amount",
            {
                " -12.5\t": Decimal("-12.5"),
                "12,5": "malformed",
                "1 200": "malformed",
                "NaN": "malformed",
                "1" + "0" * 14: "malformed",
                "": "incomplete",
            },
        ),
    ],
)
def test_values_are_cast_or_rejected(steps_from, column, cases):
    quantities = [
        (
            quantity(text, 1, 1, 1)
            if column == "gas_day"
            else quantity("2024-01-01", text, 1, 1)
        )
        for text in cases
    ]
    steps = steps_from(
        invoice_files=[invoice_file(1, product_xml("Gas", line(*quantities)))]
    )
    actual = to_sorted_tuples(steps.quantities, f"line_ord {column} reason")
    assert [value or reason for _, value, reason in actual] == list(cases.values())


def test_capacity_lines_distinguish_missing_from_empty_values(steps_from):
    quantities = [
        quantity("2024-01-01", None, None, None),
        quantity("2024-01-01", "", "", "", direction="", up_unit=None),
    ]
    steps = steps_from(
        invoice_files=[
            invoice_file(1, product_xml("Auction Premium", line(*quantities)))
        ]
    )
    assert to_sorted_tuples(
        steps.capacity_lines,
        "line_ord billed_amount qty up up_unit direction volume_kwh",
    ) == [
        (1, 0, None, None, None, None, 0),
        (2, 0, 0, 0, "", "", 0),
    ]


def test_service_hours_wrap_around_the_gas_day(spark):
    cases = [
        (1, 24, 24),
        (7, 12, 6),
        (22, 3, 6),
        (5, 4, 24),
        (0, 5, 24),
        (None, 5, 24),
        (1, 2**31 - 1, 2**31 - 1),
    ]
    hours_df = spark.createDataFrame(cases, "first int, last int, expected int")
    assert hours_df.where(
        ~lines.compute_service_hours(hours_df["first"], hours_df["last"]).eqNullSafe(
            hours_df.expected
        )
    ).isEmpty()


def test_nested_products_are_numbered_in_document_order(steps_from):
    first, second, third, fourth = (
        quantity("2024-01-02", amount, 1, 1) for amount in (1, 2, 3, 4)
    )
    outer_lines = xml_node(
        "InvoiceLines", line(second, product_xml("Within", line(third)), fourth)
    )
    outer_product = xml_node(
        "CustomerProduct",
        xml_leaf("ProductName", "Outer"),
        product_xml("Before", line(first)),
        outer_lines,
    )
    assert to_sorted_tuples(
        steps_from(invoice_files=[invoice_file(1, outer_product)]).quantities,
        "line_ord amount product_name",
    ) == [
        (1, 1, "Before"),
        (2, 2, "Outer"),
        (3, 3, "Within"),
        (4, 4, "Outer"),
    ]


def test_decoding_peak_memory_does_not_scale_with_file_count():
    large_xml = xml_node(
        "Invoice",
        product_xml("Gas", line(*[quantity("2024-01-02", "3.5", 7, "0.5")] * 200)),
    )

    def measure_peak_bytes(repeats):
        payloads = [large_xml.encode(), None, VALID_XML.encode(), b"<cut"] * repeats
        batch = pa.record_batch(
            {"invoice_id": range(len(payloads)), "xml_text": payloads}
        )
        tracemalloc.start()
        try:
            decoded = pa.Table.from_batches(invoice_xml._decode_batches(iter([batch])))
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        quantity_counts = [
            products and len(products[0]["lines"][0]["quantities"])
            for products in decoded["products"].to_pylist()
        ]
        assert decoded["invoice_id"].to_pylist() == list(range(len(payloads)))
        assert quantity_counts == [200, None, 1, None] * repeats
        return peak_bytes

    assert 1.5 * measure_peak_bytes(30) > measure_peak_bytes(120)


@pytest.mark.parametrize(("chosen", "megabytes"), [(None, 4), ("1m", 1), ("8m", 8)])
def test_arrow_batches_are_small_unless_overridden_by_session_config(
    spark, monkeypatch, chosen, megabytes
):
    def record_batch_sizes(batches):
        for batch in batches:
            batch_with_size = batch.set_column(
                0, "size", pa.array([batch.nbytes] * len(batch))
            )
            yield batch_with_size.drop_columns("xml_text").append_column(
                "products", pa.nulls(len(batch), products_type)
            )

    session = spark.newSession()
    products_type = invoice_xml._PRODUCTS_TYPE
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    monkeypatch.setattr(invoice_xml, "_decode_batches", record_batch_sizes)
    files_df = session.range(200, numPartitions=1).selectExpr(
        "id AS size",
        "'bill' AS folder",
        "'a.xml' AS file_name",
        "rpad(string(id), 100000) AS xml_text",
    )
    row_count, max_batch_bytes = (
        invoice_xml.decode_invoices(files_df)
        .selectExpr("count(*)", "max(size)")
        .first()
    )
    assert (row_count, max_batch_bytes >> 20) == (200, megabytes)
