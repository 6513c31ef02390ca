"""Decode invoice XML into a nested column with a declared schema.

Products and billed quantities may be nested under any number of wrapper elements, and a malformed
file must produce no data. Spark's ``from_xml`` requires fixed paths and silently skips elements
outside them, so this step runs a conforming XML parser over Arrow batches on the executors. It only
extracts text: flattening, casting and validation are done with Spark expressions.

In the decoded column, null means that an element is missing and '' means that it is empty.
"""

from __future__ import annotations

import gc
import itertools
import sys
from collections.abc import Iterator
from xml.etree.ElementTree import Element, ParseError, XMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from gastally.session import limit_arrow_batches

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BILL = "bill"
SELFBILL = "selfbill"

# Map each output column to the XML tag it is read from.
_LINE_TAGS = {
    "line_group": "InvoiceLineGroup",
    "line_name": "InvoiceLine",
    "detail": "InvoiceLineDetail",
    "billing_start": "BillingStartDate",
}
_QUANTITY_TAGS = {"gas_day": "EconomicStartDate", "amount": "BilledQuantityAmount"}
_SERVICE_TAGS = {
    "direction": "Direction",
    "service_rate_type": "ServiceRateType",
    "contract_ref": "ContractReference",
    "start_hour": "ServiceStartGasHour",
    "end_hour": "ServiceEndGasHour",
}
_FORMULA_COLUMNS = ("qty", "qty_unit", "up", "up_unit")


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


_QUANTITY_TYPE = pa.struct(
    [
        ("line_ord", pa.int64()),
        ("has_formula", pa.bool_()),
        *_string_fields(*_QUANTITY_TAGS, *_FORMULA_COLUMNS, *_SERVICE_TAGS),
    ]
)
_LINE_TYPE = pa.struct(
    [
        ("line_no", pa.int64()),
        ("sequenced", pa.bool_()),
        *_string_fields(*_LINE_TAGS),
        ("quantities", pa.list_(_QUANTITY_TYPE)),
    ]
)
_PRODUCTS_TYPE = pa.list_(
    pa.struct([*_string_fields("product_name"), ("lines", pa.list_(_LINE_TYPE))])
)

_MISSING_ELEMENT = Element("absent")
# Keep batches small: the parsed Python objects use several times as much memory as the raw XML.
_TARGET_BATCH_BYTES = 1 << 20


def is_invoice_file() -> Column:
    """Return a predicate that matches ``.xml`` files in a bill or self-bill folder."""
    return F.col("folder").isin(BILL, SELFBILL) & F.col("file_name").rlike(
        r"(?i)\.xml\z"
    )


def decode_invoices(invoice_files: DataFrame) -> DataFrame:
    """Replace ``xml_text`` with ``products``, which is null unless the file is a parseable invoice.

    Task memory usage depends on the largest file, not the number of files. To ensure this, an Arrow batch size
    limit (in bytes) is set on the session if it doesn't already have one.
    """
    limit_arrow_batches(invoice_files.sparkSession)
    files = invoice_files.withColumn(
        "xml_text", F.when(is_invoice_file(), F.col("xml_text").cast("binary"))
    )
    passthrough_fields = [field for field in files.schema if field.name != "xml_text"]
    schema = StructType(
        [*passthrough_fields, StructField("products", from_arrow_type(_PRODUCTS_TYPE))]
    )
    return files.mapInArrow(_decode_batches, schema)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in itertools.chain.from_iterable(map(_split_batch, batches)):
        # Element trees have no reference cycles, and cyclic GC would otherwise take a quarter of the runtime.
        gc.disable()
        try:
            products = pa.array(
                [_parse_document(text.as_py()) for text in batch["xml_text"]],
                _PRODUCTS_TYPE,
            )
        finally:
            gc.enable()
        yield batch.drop_columns("xml_text").append_column("products", products)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of whole files, ending each slice once it reaches ``_TARGET_BATCH_BYTES``."""
    start = slice_bytes = 0
    for stop, size in enumerate(pc.binary_length(batch["xml_text"]).to_pylist(), 1):
        slice_bytes += size or 0
        if slice_bytes >= _TARGET_BATCH_BYTES or stop == batch.num_rows:
            yield batch.slice(start, stop - start)
            start, slice_bytes = stop, 0


def _parse_document(document: bytes | None) -> list[tuple] | None:
    # Spark stores all strings as UTF-8, regardless of the encoding in the XML declaration.
    parser = XMLParser(encoding="utf-8")
    try:
        parser.feed(document or b"")
        root = parser.close()
    except ParseError:
        return None
    products = {
        product: product.findall("InvoiceLines/InvoiceLine")
        for product in root.iter("CustomerProduct")
    }
    quantities = {line: [] for lines in products.values() for line in lines}
    # Products can be nested, so number in document order and assign each quantity to its innermost enclosing line.
    line_numbers = dict(
        zip(
            filter(quantities.__contains__, root.iter("InvoiceLine")),
            itertools.count(1),
        )
    )
    line_by_quantity = {
        element: line
        for line in line_numbers
        for element in line.iter("BilledQuantity")
    }
    for ordinal, (element, parent_line) in enumerate(line_by_quantity.items(), 1):
        quantities[parent_line].append(_parse_quantity(element, ordinal))

    def parse_line(element: Element) -> tuple:
        has_sequence = "InvoiceLineSequence" in element.attrib
        return (
            line_numbers[element],
            has_sequence,
            *map(element.findtext, _LINE_TAGS.values()),
            quantities[element],
        )

    return [
        (product.findtext("ProductName"), list(map(parse_line, lines)))
        for product, lines in products.items()
    ]


def _parse_quantity(element: Element, ordinal: int) -> tuple:
    formula = _find_child(element, "PriceFormulaInformation")
    return (
        ordinal,
        formula is not _MISSING_ELEMENT,
        *map(element.findtext, _QUANTITY_TAGS.values()),
        *_parse_measure(formula, "QTY", "QTYUnit"),
        *_parse_measure(formula, "UP", "UPUnit"),
        *map(
            _find_child(element, "AdditionalInformation").findtext,
            _SERVICE_TAGS.values(),
        ),
    )


def _find_child(parent: Element, tag: str) -> Element:
    child = parent.find(tag)
    return _MISSING_ELEMENT if child is None else child


def _parse_measure(
    formula: Element, tag: str, unit: str
) -> tuple[str | None, str | None]:
    """Return the value and unit attributes of a measure. The value attribute has the same name as the tag."""
    measure = formula.find(tag)
    return (
        (None, None)
        if measure is None
        else (measure.get(tag, ""), measure.get(unit, ""))
    )
