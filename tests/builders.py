"""Build invoices and input tables for tests. All names and values are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gastally.sources.tables import SCHEMAS

# Default column values for each table. Tests can override them per row.
DEFAULTS = {
    "invoice_files": {"account_id": 1, "folder": "bill", "received_at": "2024-05-05"},
    "dispatch": {
        "account_id": 1,
        "gas_hour": 1,
        "country": "BE",
        "balancing_country": "BE",
        "contract_id": "C1",
        "contract_type": "Flow",
        "quantity_unit": "kWh",
    },
    "trade_feed": {
        "account_id": 1,
        "location_name": "ZTPH Hub (H-Zone)",
        "counterparty": "P1",
        "shippercode": "S1",
        "quantity_unit": "kWh",
    },
    "shipper_mapping": {
        "account_id": 1,
        "contract_group_id": "C1",
        "shipper_code": "S1",
        "node_id_delivery": "ZTPH",
    },
    "deals": {
        "account_id": 1,
        "deal_reference": "PRI-A-1",
        "instrument_type_name": "COMM-CAP-EXIT",
        "buy_sell_name": "Buy",
        "service_type": "Firm",
        "tran_status": "Validated",
        "deal_start_date": "2024-01-01",
        "deal_end_date": "2024-12-31",
    },
    "deal_profiles": {"location_id": 1, "settlement_type_id": 1},
    "location_countries": {"country_code": "BE"},
    "prices": {
        "series_keys": "ZTP,Day",
        "publisher_column_name": "Index",
        "data_package": "GasSpotIndex",
    },
    "sites": {"site_kind": "domestic"},
}


def xml_leaf(tag, text):
    """Return an XML element containing ``text``, or an empty string if ``text`` is None."""
    return "" if text is None else f"<{tag}>{escape(str(text))}</{tag}>"


def xml_node(tag, *children, **attributes):
    attributes_xml = "".join(
        f" {name}={quoteattr(str(value))}"
        for name, value in attributes.items()
        if value is not None
    )
    return f"<{tag}{attributes_xml}>{''.join(children)}</{tag}>"


def quantity(
    day,
    amount,
    qty,
    up,
    *,
    direction=None,
    rate_type=None,
    contract=None,
    hours=(None, None),
    up_unit="EUR",
):
    measures = (
        "" if qty is None else xml_node("QTY", QTY=qty, QTYUnit="kWh"),
        "" if up is None else xml_node("UP", UP=up, UPUnit=up_unit),
    )
    return xml_node(
        "BilledQuantity",
        xml_leaf("EconomicStartDate", day),
        xml_leaf("BilledQuantityAmount", amount),
        xml_node("PriceFormulaInformation", *measures) if any(measures) else "",
        xml_node(
            "AdditionalInformation",
            xml_leaf("Direction", direction),
            xml_leaf("ServiceRateType", rate_type),
            xml_leaf("ContractReference", contract),
            xml_leaf("ServiceStartGasHour", hours[0]),
            xml_leaf("ServiceEndGasHour", hours[1]),
        ),
    )


def line(*quantities, group=None, name=None, detail=None, start=None, sequence=1):
    return xml_node(
        "InvoiceLine",
        xml_leaf("InvoiceLineGroup", group),
        xml_leaf("InvoiceLine", name),
        xml_leaf("InvoiceLineDetail", detail),
        xml_leaf("BillingStartDate", start),
        *quantities,
        InvoiceLineSequence=sequence,
    )


def product_xml(name, *lines):
    return xml_node(
        "CustomerProduct",
        xml_leaf("ProductName", name),
        xml_node("InvoiceLines", *lines),
    )


def invoice_file(invoice_id, *products, **columns):
    identifiers = {"invoice_id": invoice_id, "file_name": f"DOC_{invoice_id:010}.xml"}
    return identifiers | {"xml_text": xml_node("Invoice", *products)} | columns


def make_settlement_file(
    invoice_id, folder, *quantities, start="2024-01-01", **columns
):
    settlement_product = product_xml(
        "Allocation Settlement", line(*quantities, start=start)
    )
    return invoice_file(invoice_id, settlement_product, folder=folder, **columns)


def make_constant_prices(eur_mwh):
    """Return price rows with the same spot price for every gas day of January 2024."""
    publication_dates = (date(2023, 12, 31) + timedelta(offset) for offset in range(31))
    return [
        {"publication_date": day, "publisher_column_value": eur_mwh}
        for day in publication_dates
    ]


def _coerce_value(value, data_type):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    return (
        datetime.fromisoformat(str(value))
        if pa.types.is_timestamp(data_type)
        else value
    )


def write_table(path, name, rows):
    """Write rows of the input table ``name`` to Parquet. Dates and decimals may be passed as strings."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    rows_with_defaults = [DEFAULTS.get(name, {}) | row for row in rows]
    typed_rows = [
        {
            key: _coerce_value(value, schema.field(key).type)
            for key, value in row.items()
        }
        for row in rows_with_defaults
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)
