"""Access to the tables stored under an output directory."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastally.errors import AuditInputError
from gastally.functions.calendar import month_key
from gastally.operators.capacity import FLAG_ORDER
from gastally.session import run_concurrently
from gastally.sinks.period_table import PeriodTable, get_stored_bucket_count
from gastally.storage import Folder

CHECK_MONTH = "check_month"
RECEIVED_MONTH = "received_month"
DELIVERY_DAY = "delivery_day"

# The nine result tables, mapped to their sort columns within each account.
RESULT_TABLES = {
    "capacity_results": ("invoice_id", "billing_month", "direction", "location"),
    "capacity_flags": FLAG_ORDER,
    "settlement_days": ("invoice_id", "gas_day"),
    "settlement_summary": ("invoice_id",),
    "settlement_flags": ("invoice_id", "gas_day"),
    "fee_results": ("invoice_id",),
    "fee_flags": ("invoice_id", "gas_day"),
    "energy_results": ("invoice_id", "category"),
    "energy_flags": ("invoice_id", "category", "gas_day"),
}

# Ingested items: one table for quantities, and one for lines, products and files without quantities.
# They are two partitions of the same directory, so a single pass over the XML writes both.
ITEM_TABLES = ("billed_quantities", "other_items")
ITEM_KIND = "items"

PAYMENT_TABLES = ("payment_disputes", "payment_proposal")

# Files that could not be read or checked have no check month, so these tables are partitioned by received month.
_RECEIPT_PARTITIONED_TABLES = (
    "ingest_log",
    *ITEM_TABLES,
    "quarantine",
    "invoice_status",
    "audit_changes",
    "file_changes",
    *PAYMENT_TABLES,
)
WORKPAPERS = "workpapers"

_PUBLISHED_TABLES = (*RESULT_TABLES, "invoice_status", "quarantine", *PAYMENT_TABLES)


def with_period(df: DataFrame, period_column: str) -> DataFrame:
    """Add the partition column ``period_column``, derived from ``received_at`` or ``gas_day``."""
    if period_column == DELIVERY_DAY:
        return df.withColumn(period_column, F.col("gas_day").cast("string"))
    day = (
        F.col("received_at").cast("date")
        if period_column == RECEIVED_MONTH
        else F.col("gas_day")
    )
    return df.withColumn(period_column, month_key(day))


class Store:
    """An output directory that stores each table as a ``PeriodTable`` in a subdirectory of the same name.

    A write rewrites every partition in which it replaces rows, so choose ``account_buckets`` such that one month
    of one bucket is cheap to rewrite. The bucket count is fixed when the store is created and defaults to half the
    square root of ``spark.sql.shuffle.partitions``. For a large trade feed, set ``feed_by_day`` so that a late
    revision rewrites one day of ``latest_feed`` instead of a whole month.

    If ``schema`` is set, the result, status, quarantine and payment tables are also registered by name in that
    schema of the session catalog. The schema is created if it does not exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed_by_day: bool = False,
        account_buckets: int | None = None,
        schema: str | None = None,
    ) -> None:
        self.account_buckets = _resolve_bucket_count(
            Folder(spark, path), account_buckets
        )
        if schema is not None:
            if not all(map(str.isidentifier, schema.split("."))):
                raise AuditInputError(f"{schema!r} is not a plain schema name")
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._period_columns = dict.fromkeys(
            [*_RECEIPT_PARTITIONED_TABLES, WORKPAPERS], RECEIVED_MONTH
        )
        if feed_by_day:
            self._period_columns["latest_feed"] = DELIVERY_DAY
        self._tables: dict[str, PeriodTable] = {}

    def table(self, name: str) -> PeriodTable:
        if name not in self._tables:
            self._tables[name] = PeriodTable(
                self.spark,
                (
                    f"{self.path}/landed/{ITEM_KIND}={name}"
                    if name in ITEM_TABLES
                    else f"{self.path}/{name}"
                ),
                self.account_buckets,
                self._period_columns.get(name.partition("/")[0], CHECK_MONTH),
                # The item tables are too large to shuffle just to improve the file layout.
                (
                    ()
                    if name in ITEM_TABLES
                    else ("account_id", *RESULT_TABLES.get(name, ()))
                ),
                (
                    f"{self.schema}.{name}"
                    if self.schema and name in _PUBLISHED_TABLES
                    else None
                ),
            )
        return self._tables[name]

    def read(self, name: str, periods: Collection[str] | None = None) -> DataFrame:
        return self.table(name).read(periods)

    def publish(self) -> None:
        """Register existing tables in the catalog, e.g. in a new session or after writing without ``schema``."""
        run_concurrently(
            table.register
            for table in map(self.table, _PUBLISHED_TABLES)
            if table.exists()
        )

    def result_counts(self) -> DataFrame:
        """Count rows and distinct invoices per account and month in each of the nine result tables."""
        group_keys = ("table_name", "account_id", CHECK_MONTH)

        def read_keys(name: str) -> DataFrame:
            return (
                self.read(name)
                .withColumn("table_name", F.lit(name))
                .select(*group_keys, "invoice_id")
            )

        keys_df = reduce(
            DataFrame.union,
            run_concurrently(partial(read_keys, name) for name in RESULT_TABLES),
        )
        return keys_df.groupBy(*group_keys).agg(
            F.count("*").alias("saved_rows"),
            F.count_distinct("invoice_id").alias("bills"),
        )


def _resolve_bucket_count(folder: Folder, requested_count: int | None) -> int:
    stored_count = get_stored_bucket_count(folder)
    if requested_count is None:
        return (
            stored_count
            or isqrt(int(folder.spark.conf.get("spark.sql.shuffle.partitions"))) // 2
            or 1
        )
    if requested_count < 1:
        raise AuditInputError("There must be at least one bucket of accounts")
    if stored_count not in (None, requested_count):
        raise AuditInputError(
            f"{folder.path} was created with {stored_count} buckets of accounts, not {requested_count}"
        )
    return requested_count
