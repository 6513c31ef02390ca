"""Flatten decoded invoice files into typed, validated billed quantities."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.functions.exact import MONEY_TYPE, PRICE, QUANTITY_TYPE
from gastally.functions.text import null_if_empty, strip
from gastally.operators.lines import is_capacity_product, is_settlement_product
from gastally.operators.periods import build_period_aggregates
from gastally.sources.invoice_xml import BILL, is_invoice_file

FILE_COLUMNS = ("invoice_id", "account_id", "folder", "file_name", "received_at")
INGEST_COUNT_COLUMNS = (
    "products",
    "invoice_lines",
    "empty_lines",
    "quantities",
    "rejected",
)

_VALUE_TYPES = {
    "billing_start": "date",
    "gas_day": "date",
    "amount": MONEY_TYPE,
    "qty": QUANTITY_TYPE,
    "up": PRICE,
    "start_hour": "int",
    "end_hour": "int",
}
_TEXT_COLUMNS = (
    "product_name",
    "line_group",
    "line_name",
    "detail",
    "qty_unit",
    "up_unit",
    "direction",
    "service_rate_type",
    "contract_ref",
)
_REQUIRED_COLUMNS = ("gas_day", "amount", "qty", "up")
_BILLED_QUANTITY_COLUMNS = (
    "invoice_id",
    "account_id",
    "folder",
    "line_ord",
    "product_name",
    "sequenced",
    "line_group",
    "line_name",
    "detail",
    "billing_start",
    "gas_day",
    "amount",
    "qty",
    "qty_unit",
    "up",
    "up_unit",
    "direction",
    "service_rate_type",
    "contract_ref",
    "start_hour",
    "end_hour",
    "malformed",
)


def filter_bill_files(files: DataFrame) -> DataFrame:
    """Return the files whose folder and name identify them as bills, including unreadable ones."""
    return files.where((F.col("folder") == BILL) & is_invoice_file())


def flatten_invoices(decoded_files: DataFrame) -> DataFrame:
    """Flatten each file's nested products, lines and billed quantities into one typed *item* per leaf.

    Most items are billed quantities. A line without quantities, a product without lines and a file
    without products also produce an item, with a null ``line_ord``, so that one table fully describes
    every file and the XML is parsed only once.
    """
    status = (
        F.when(F.col("products").isNotNull(), "read")
        .when(is_invoice_file(), "unreadable")
        .otherwise("ignored")
    )
    items = decoded_files.withColumns(
        {
            "status": status,
            "product_count": F.array_size("products"),
            "products": F.transform("products", _classify_product),
        }
    )
    for array_column in ("products", "lines", "quantities"):
        items = items.select("*", F.inline_outer(array_column)).drop(array_column)
    return _validate_items(_cast_items(items))


def _classify_product(product: Column) -> Column:
    """Flag which checks apply to a product based on its name, once per product rather than per quantity."""
    name = product["product_name"]
    return product.withField("is_capacity", is_capacity_product(name)).withField(
        "is_settlement", is_settlement_product(name, F.col("folder"))
    )


def _cast_items(items: DataFrame) -> DataFrame:
    raw_column_names = {name: f"{name}_text" for name in _VALUE_TYPES}
    raw_values = {name: F.col(raw_name) for name, raw_name in raw_column_names.items()}
    parse_failures = [
        (raw_values[name] != "") & F.isnull(name) for name in _VALUE_TYPES
    ]
    return (
        items.withColumns(
            {raw_name: strip(name) for name, raw_name in raw_column_names.items()}
        )
        .withColumns(
            {
                name: _parse_value(raw_values[name], data_type)
                for name, data_type in _VALUE_TYPES.items()
            }
        )
        .withColumns(
            {
                f"has_{name}": raw_values[name].isNotNull()
                for name in ("billing_start", "qty", "up")
            }
            | {"unreadable_value": reduce(or_, parse_failures).eqNullSafe(True)}
        )
        .drop(*raw_column_names.values())
    )


def _parse_value(text: Column, data_type: str) -> Column:
    if data_type == "date":
        # Parse only the date part, so that a trailing time or zone offset cannot shift the day.
        text = F.regexp_substr(text, F.lit("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    return text.try_cast(data_type)


def _validate_items(items: DataFrame) -> DataFrame:
    is_incomplete = F.col("sequenced") & reduce(or_, map(F.isnull, _REQUIRED_COLUMNS))
    is_malformed = F.col("unreadable_value")
    reason = F.when(is_malformed, "malformed").when(is_incomplete, "incomplete")
    validation_result = F.struct(
        is_malformed.alias("malformed"),
        F.when(F.isnotnull("line_ord"), reason).alias("reason"),
    )
    # The single-row generator blocks predicate pushdown. Without it, later filters on the validation
    # result would be pushed below the casts, and Spark would re-evaluate every cast for each filter.
    return items.select("*", F.inline(F.array(validation_result))).drop(
        "unreadable_value"
    )


def extract_quantities(items: DataFrame, *carried: str) -> DataFrame:
    """Return the items that are billed quantities, in the input schema shared by all checks.

    This schema still distinguishes an empty element ('') from a missing one (null, or a false ``has_*``),
    because the checks apply different defaults to each. ``reason`` is set on rejected rows.
    """
    return items.where(F.isnotnull("line_ord")).select(
        *_BILLED_QUANTITY_COLUMNS,
        "reason",
        "is_capacity",
        "is_settlement",
        "has_formula",
        "has_qty",
        "has_up",
        *carried,
    )


def files_of(items: DataFrame, *carried: str) -> DataFrame:
    """Aggregate items to one row per file, with its status, record counts and the periods it covers."""
    return items.groupBy(*FILE_COLUMNS, "status", *carried).agg(
        F.coalesce(F.max("product_count"), F.lit(0)).cast("long").alias("products"),
        F.coalesce(F.max("line_no"), F.lit(0)).alias("invoice_lines"),
        F.count_if(F.isnotnull("line_no") & F.isnull("line_ord")).alias("empty_lines"),
        F.count("line_ord").alias("quantities"),
        F.count("reason").alias("rejected"),
        *build_period_aggregates(),
    )


def build_ingest_report(files: DataFrame) -> DataFrame:
    """Return the ingestion status and record counts for each file."""
    return files.select(
        "invoice_id",
        "account_id",
        "folder",
        "file_name",
        "status",
        *INGEST_COUNT_COLUMNS,
    )


def billed_quantities(quantities: DataFrame) -> DataFrame:
    """Return the billed quantities for general use, with both missing and empty values as null."""
    return quantities.select(
        [
            null_if_empty(name).alias(name) if name in _TEXT_COLUMNS else name
            for name in _BILLED_QUANTITY_COLUMNS
        ]
    )


def to_storage_format(items: DataFrame) -> DataFrame:
    """Convert items to the landing schema.

    The ``billed_quantities`` columns come first, then the remaining columns, then ``empty_texts``,
    which lists the text columns that held an empty string.
    """
    empty_markers_sql = ", ".join(
        f"if({name} = '', '{name}', NULL)" for name in _TEXT_COLUMNS
    )
    return items.selectExpr(
        *[
            f"nullif({name}, '') AS {name}" if name in _TEXT_COLUMNS else name
            for name in _BILLED_QUANTITY_COLUMNS
        ],
        *[name for name in items.columns if name not in _BILLED_QUANTITY_COLUMNS],
        f"concat_ws(',', {empty_markers_sql}) AS empty_texts",
    )


def from_storage_format(stored_items: DataFrame) -> DataFrame:
    """Restore the empty strings that ``to_storage_format`` replaced with nulls."""
    restored_columns = {
        name: F.expr(
            f"coalesce({name}, if(find_in_set({name!r}, empty_texts) > 0, '', NULL))"
        )
        for name in _TEXT_COLUMNS
    }
    return stored_items.withColumns(restored_columns).drop("empty_texts")


def rejected_quantities(quantities: DataFrame, *carried: str) -> DataFrame:
    """Return the quantities that fail validation, with the reason and any missing required fields."""
    missing_fields = [F.when(F.isnull(name), name) for name in _REQUIRED_COLUMNS]
    return quantities.where(F.isnotnull("reason")).select(
        "invoice_id",
        "account_id",
        "folder",
        "line_ord",
        null_if_empty("product_name").alias("product_name"),
        "reason",
        F.concat_ws(",", *missing_fields).alias("null_fields"),
        *carried,
    )


def quarantine(items: DataFrame) -> DataFrame:
    """Return all quarantined records: rejected quantities, plus unreadable and misplaced files (null ``line_ord``)."""
    file_reason = F.when(F.isnull("account_id"), "misplaced").when(
        F.col("status") == "unreadable", "unreadable"
    )
    items_with_reasons = items.withColumn("reason", F.coalesce(file_reason, "reason"))
    quarantined = rejected_quantities(items_with_reasons, "file_name", "received_at")
    return quarantined.withColumn(
        "null_fields", F.when(F.isnotnull("line_ord"), F.col("null_fields"))
    )
