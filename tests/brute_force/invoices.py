"""Brute-force reference for extracting invoice lines and billing periods with a DOM parser."""

import re
from datetime import date
from fractions import Fraction
from functools import cached_property
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.rows import (
    BILL_KEY,
    Row,
    index_by_invoice,
    distinct,
    first,
    groups,
    index,
    month_end,
    month_start,
    format_month,
    total,
    values,
)

REQUIRED_FIELDS = ("gas_day", "amount", "qty", "up")


def children(node, tag):
    return [child for child in node.childNodes if child.nodeName == tag] if node else []


def get_text(node, tag):
    element = first(children(node, tag))
    if element is None:
        return None
    return "".join(
        child.data for child in element.childNodes if isinstance(child, minidom.Text)
    )


def get_attribute(node, tag, name):
    element = first(children(node, tag))
    return element and element.getAttribute(name)


def read_date(text):
    return date.fromisoformat(text[:10] if text[4:5] == "-" else "")


FIELD_PARSERS = {
    "billing_start": read_date,
    "gas_day": read_date,
    "amount": Fraction,
    "qty": Fraction,
    "up": Fraction,
    "start_hour": int,
    "end_hour": int,
}


def parse_field(name, text):
    if name not in FIELD_PARSERS:
        return text or None
    try:
        return FIELD_PARSERS[name]((text or "").strip())
    except ValueError:
        return None


def parse_quantity(line, element):
    formula = first(children(element, "PriceFormulaInformation"))
    additional_info = first(children(element, "AdditionalInformation"))
    raw_fields = line.written.plus(
        gas_day=get_text(element, "EconomicStartDate"),
        amount=get_text(element, "BilledQuantityAmount"),
        qty=get_attribute(formula, "QTY", "QTY"),
        qty_unit=get_attribute(formula, "QTY", "QTYUnit"),
        up=get_attribute(formula, "UP", "UP"),
        up_unit=get_attribute(formula, "UP", "UPUnit"),
        direction=get_text(additional_info, "Direction"),
        service_rate_type=get_text(additional_info, "ServiceRateType"),
        contract_ref=get_text(additional_info, "ContractReference"),
        start_hour=get_text(additional_info, "ServiceStartGasHour"),
        end_hour=get_text(additional_info, "ServiceEndGasHour"),
    )
    row = Row({name: parse_field(name, text) for name, text in raw_fields.items()})
    is_malformed = any(
        (raw_fields[name] or "").strip() and row[name] is None for name in FIELD_PARSERS
    )
    return row.plus(
        written=raw_fields,
        sequenced=line.sequenced,
        malformed=is_malformed,
        priced=bool(formula),
    )


def parse_line(product, element):
    raw_fields = Row(
        product_name=get_text(product, "ProductName"),
        line_group=get_text(element, "InvoiceLineGroup"),
        line_name=get_text(element, "InvoiceLine"),
        detail=get_text(element, "InvoiceLineDetail"),
        billing_start=get_text(element, "BillingStartDate"),
    )
    line = Row(
        written=raw_fields, sequenced=element.hasAttribute("InvoiceLineSequence")
    )
    return line.plus(
        billed=[
            parse_quantity(line, q)
            for q in element.getElementsByTagName("BilledQuantity")
        ]
    )


def is_xml_in(file, *folders):
    return file.folder in folders and file.file_name.lower().endswith(".xml")


def parse_document(file):
    status, products = "ignored", []
    if is_xml_in(file, "bill", "selfbill"):
        try:
            products = minidom.parseString(file.xml_text or "").getElementsByTagName(
                "CustomerProduct"
            )
            status = "read"
        except ExpatError:
            status = "unreadable"
    lines = [
        parse_line(product, line)
        for product in products
        for container in children(product, "InvoiceLines")
        for line in children(container, "InvoiceLine")
    ]
    return file.plus(status=status, products=len(products), lines=lines)


def is_settlement_product(folder, product_name):
    name = (product_name or "").lower()
    keyword = "allocation settlement" if folder == "bill" else "allocation settl"
    return keyword in name and not re.search("transm|imbal", name)


def get_rejection_reason(quantity):
    if quantity.malformed:
        return "malformed"
    is_incomplete = quantity.sequenced and any(
        quantity[name] is None for name in REQUIRED_FIELDS
    )
    return "incomplete" if is_incomplete else None


def classify_charge(line):
    if (line.line_type, line.category) == ("Variable Fee", "ZTP Trading"):
        return "fee"
    return "energy" if line.line_type == "Energy in Cash" else None


def extract_document_number(file):
    return first(re.findall("[0-9]{10}", file.file_name)) or file.file_name


class Invoices:
    @cached_property
    def documents(self):
        return [parse_document(file) for file in self.table("invoice_files")]

    @cached_property
    def billed_quantities(self):
        return [
            document.pick(f"{BILL_KEY} folder", line_ord=ordinal, **quantity)
            for document in self.documents
            for ordinal, quantity in enumerate(
                (q for line in document.lines for q in line.billed), 1
            )
        ]

    @cached_property
    def rejected_quantities(self):
        return [
            q.plus(
                reason=get_rejection_reason(q),
                null_fields=",".join(
                    name for name in REQUIRED_FIELDS if q[name] is None
                ),
            )
            for q in self.billed_quantities
            if get_rejection_reason(q)
        ]

    @cached_property
    def invoice_ingest(self):
        return [
            document.plus(
                invoice_lines=len(document.lines),
                empty_lines=sum(not line.billed for line in document.lines),
                quantities=sum(len(line.billed) for line in document.lines),
                rejected=sum(
                    bool(get_rejection_reason(q))
                    for line in document.lines
                    for q in line.billed
                ),
            )
            for document in self.documents
        ]

    @cached_property
    def charge_lines(self):
        return [
            q.plus(category=q.line_group, line_type=q.line_name)
            for q in self.billed_quantities
            if q.folder == "bill" and q.sequenced and not get_rejection_reason(q)
        ]

    @cached_property
    def fee_and_energy_lines(self):
        return [
            line.plus(charge=classify_charge(line))
            for line in self.charge_lines
            if classify_charge(line)
        ]

    @cached_property
    def settlement_lines(self):
        return [
            q.plus(qty_kwh=q.qty or 0, up_eur_kwh=q.up or 0, amount_eur=q.amount)
            for q in self.billed_quantities
            if is_settlement_product(q.folder, q.product_name)
            and q.sequenced
            and q.priced
            and not q.malformed
            if q.gas_day and q.amount is not None
        ]

    @cached_property
    def invoice_periods(self):
        capacity_by_bill = index(self.capacity_lines, BILL_KEY)
        arrears_by_bill = index(self.fee_and_energy_lines, BILL_KEY)
        rows = []
        for bill in self.documents:
            if (bill.folder, bill.status) == ("bill", "read"):
                months = set(
                    map(
                        month_start,
                        values(capacity_by_bill[bill.key(BILL_KEY)], "billing_start"),
                    )
                )
                latest_month = max(months, default=None)
                start = month_start(
                    min(
                        values(arrears_by_bill[bill.key(BILL_KEY)], "gas_day"),
                        default=latest_month,
                    )
                )
                rows.append(
                    bill.plus(
                        months=months,
                        billing_months=len(months),
                        invoice_month=latest_month,
                        earliest_month=min(months, default=None),
                        month_end=month_end(latest_month),
                        arrears_start=start,
                        arrears_end=month_end(start),
                    )
                )
        return rows

    @cached_property
    def bills(self):
        return index_by_invoice(self.invoice_periods)

    @cached_property
    def arrears_lines(self):
        return [
            line.plus(check_month=format_month(bill.arrears_start))
            for line in self.fee_and_energy_lines
            for bill in [self.bills[line.invoice_id]]
            if bill.arrears_start <= line.gas_day <= bill.arrears_end
        ]

    @cached_property
    def charge_overview(self):
        return [
            key.plus(
                days=distinct(lines, "gas_day"),
                total_qty=total(lines, "qty"),
                total_eur=total(lines, "amount"),
                avg_price=total(lines, "up") / len(lines),
            )
            for key, lines in groups(
                self.arrears_lines, f"{BILL_KEY} charge category direction"
            )
            if None not in key.values()
        ]

    @cached_property
    def settlement_periods(self):
        rows = []
        for document in self.documents:
            raw_start = first(
                line.written.billing_start
                for line in document.lines
                if line.sequenced and line.written.billing_start is not None
                if is_settlement_product(document.folder, line.written.product_name)
            )
            start = parse_field("billing_start", raw_start)
            if document.status == "read":
                rows.append(
                    document.plus(
                        settle_start=start,
                        settle_end=month_end(start),
                        check_month=format_month(start),
                    )
                )
        return rows

    @cached_property
    def dedupe_selfbills(self):
        files = [
            f.plus(document_number=extract_document_number(f))
            for f in self.documents
            if is_xml_in(f, "selfbill")
        ]
        return [
            min(duplicates, key=lambda file: file.key("file_name invoice_id")).plus(
                copies=len(duplicates)
            )
            for _, duplicates in groups(files, "account_id document_number")
        ]

    @cached_property
    def pair_selfbills(self):
        month_by_invoice = {
            period.invoice_id: period.check_month for period in self.settlement_periods
        }
        rows = []
        for bill in self.settlement_periods:
            if bill.folder == "bill" and bill.settle_start:
                candidates = [
                    file.key("file_name invoice_id")
                    for file in self.dedupe_selfbills
                    if (file.account_id, month_by_invoice.get(file.invoice_id))
                    == bill.key("account_id check_month")
                ]
                file_name, selfbill_id = min(candidates, default=(None, None))
                rows.append(
                    bill.plus(
                        selfbill_id=selfbill_id,
                        selfbill_file=file_name,
                        candidates=len(candidates),
                    )
                )
        return rows
