"""Schemas and readers for the audit's input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gastally.errors import AuditInputError

SCHEMAS = {
    "invoice_files": """
        invoice_id bigint, account_id bigint, folder string, file_name string,
        received_at timestamp_ntz, xml_text string""",
    "dispatch": """
        account_id bigint, gas_day date, gas_hour int, country string, balancing_country string,
        location_id string, contract_id string, contract_type string, quantity_unit string,
        nomination decimal(18,6), preliminary_allocation decimal(18,6),
        final_allocation decimal(18,6)""",
    "trade_feed": """
        account_id bigint, location_name string, counterparty string, shippercode string,
        delivery_time timestamp_ntz, enqueued_time timestamp_ntz, quantity_unit string,
        quantity decimal(18,6)""",
    "shipper_mapping": """
        account_id bigint, contract_group_id string, shipper_code string, node_id_delivery string,
        valid_from timestamp_ntz, valid_to timestamp_ntz""",
    "deals": """
        deal_number bigint, account_id bigint, deal_reference string, instrument_type_name string,
        buy_sell_name string, service_type string, tran_status string, deal_start_date date,
        deal_end_date date""",
    "deal_profiles": """
        deal_number bigint, location_id bigint, start_date date, end_date date,
        calculated_profile_volume_kwh decimal(18,6), price decimal(18,9), settlement_type_id int""",
    "locations": "location_id bigint, location_name string",
    "location_countries": "location_id bigint, country_code string",
    "prices": """
        publication_date date, series_keys string, publisher_column_name string,
        data_package string, publisher_column_value decimal(18,9)""",
    "routes": """
        direction string, invoice_location string, book_locations array<string>,
        route_type string""",
    "sites": "site_code string, site_kind string",
}

ACCOUNT_TABLES = tuple(
    name for name, columns in SCHEMAS.items() if "account_id" in columns
)

CATALOG_PREFIX = "table:"


def read_table(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Read the input table ``name`` from a path, or from the catalog if ``source`` is ``table:...``.

    A path is read as Parquet unless it ends in ``.csv``, ``.json`` or ``.orc``. CSV is intended for
    manually maintained sheets: columns are matched by header, regardless of order and case, and a
    value that cannot be cast to its type fails the job instead of becoming null.
    """
    schema = SCHEMAS[name]
    if source.startswith(CATALOG_PREFIX):
        return _conform_to_schema(
            spark.table(source.removeprefix(CATALOG_PREFIX)), schema
        )
    extension = source.rstrip("/").rpartition(".")[2].lower()
    if extension == "csv":
        return _conform_to_schema(
            spark.read.csv(source, header=True, escape='"'), schema
        )
    if extension == "json":
        return spark.read.json(source, schema=schema, mode="FAILFAST")
    return spark.read.schema(schema).load(
        source, format="orc" if extension == "orc" else "parquet"
    )


def watch_table(
    spark: SparkSession, name: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Read the input table ``name`` as a stream of the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema)
    return df.select([F.col(c.name).cast(c.dataType).alias(c.name) for c in columns])


@dataclass(frozen=True)
class Inputs:
    """Registry of input table sources. ``inputs["dispatch"]`` returns that table as a lazy DataFrame.

    A table is read from ``<folder>/<name>.parquet`` unless ``places`` overrides it with another path,
    a catalog table or a DataFrame. Only the tables that a job uses need to exist.
    """

    spark: SparkSession
    folder: str | None = None
    places: Mapping[str, str | DataFrame] = field(default_factory=dict)
    filters: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted({*self.places, *self.filters} - set(SCHEMAS)):
            raise AuditInputError(
                f"Unknown input tables {unknown}; known are {sorted(SCHEMAS)}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.places and self.folder is None:
            raise AuditInputError(f"No place was given for the input table {name!r}")
        source = self.places.get(name, f"{self.folder}/{name}.parquet")
        df = (
            source
            if isinstance(source, DataFrame)
            else read_table(self.spark, name, str(source))
        )
        return df.where(self.filters[name]) if name in self.filters else df

    def where(self, **conditions: Column) -> Inputs:
        """Return a copy with additional row filters on the given tables."""
        combined = {
            name: self.filters.get(name, True) & condition
            for name, condition in conditions.items()
        }
        return replace(self, filters={**self.filters, **combined})

    def of_accounts(self, accounts: Iterable[int]) -> Inputs:
        """Return a copy with all account-scoped tables filtered to the given accounts."""
        return self.where(
            **dict.fromkeys(ACCOUNT_TABLES, F.col("account_id").isin(list(accounts)))
        )

    def with_tables(self, **overrides: str | DataFrame) -> Inputs:
        """Return a copy with the sources of the given tables overridden."""
        return replace(self, places={**self.places, **overrides})

    def with_sites(
        self, domestic: Iterable[str], hub_internal: Iterable[str] = ()
    ) -> Inputs:
        """Return a copy whose ``sites`` table is built from the given site codes."""
        kind_by_site = dict.fromkeys(hub_internal, "hub_internal") | dict.fromkeys(
            domestic, "domestic"
        )
        sites = F.map_from_arrays(
            F.lit(list(kind_by_site)).cast("array<string>"),
            F.lit(list(kind_by_site.values())).cast("array<string>"),
        )
        # Use literals because Spark has no size estimate for the result of createDataFrame.
        return self.with_tables(
            sites=self.spark.tvf.explode(sites).toDF("site_code", "site_kind")
        )
