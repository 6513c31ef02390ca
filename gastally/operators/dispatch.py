"""Daily aggregates of dispatch, the hourly record of nominated and allocated gas.

Dispatch is the largest table. Every query on it filters at the scan and aggregates per day on the
map side, so hourly rows are never shuffled and a large account only contributes its daily totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.config import Market, Tolerances
from gastally.functions.exact import (
    QUANTITY_TOTAL_TYPE,
    bulk_quantity_sum,
    zero_if_null,
    total,
)
from gastally.functions.text import contains_any

DOMESTIC = "domestic"
HUB_INTERNAL = "hub_internal"

ACCOUNT_DAY_KEY = ("account_id", "gas_day")
SITE_DAY_KEY = (*ACCOUNT_DAY_KEY, "location_id")
NOMINATION_KEY = (*ACCOUNT_DAY_KEY, "contract_id", "contract_type", "quantity_unit")


def home_dispatch(dispatch: DataFrame, market: Market) -> DataFrame:
    """Return the rows that have a gas day and both flow and are balanced in the audited country."""
    is_home_country = (F.col("country") == market.country) & (
        F.col("balancing_country") == market.country
    )
    return dispatch.where(is_home_country & F.isnotnull("gas_day"))


def dispatch_days(home: DataFrame) -> DataFrame:
    """Sum each contract's hourly volumes per day. The result can be passed as ``home`` to the functions below."""
    volume_columns = ("nomination", "preliminary_allocation", "final_allocation")
    aggregates = [bulk_quantity_sum(home, name).alias(name) for name in volume_columns]
    return home.groupBy(*NOMINATION_KEY, "location_id").agg(*aggregates)


def site_kinds(sites: DataFrame, *kinds: str) -> DataFrame:
    """Return the sites of the given kinds, keyed by ``location_id`` for joining to dispatch."""
    matching_sites = sites.where(F.col("site_kind").isin(*kinds))
    return matching_sites.select(F.col("site_code").alias("location_id"), "site_kind")


def is_final(final_kwh: Column | str) -> Column:
    """Check whether a final allocation has been received. Pending ones are stored as null or 0."""
    return zero_if_null(final_kwh) != 0


def site_totals(home: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum preliminary and final allocations per end-user site and day. Totals without any value are null."""
    totals = home.groupBy(*SITE_DAY_KEY).agg(
        bulk_quantity_sum(home, "preliminary_allocation").alias("prelim_kwh"),
        bulk_quantity_sum(home, "final_allocation").alias("final_kwh"),
    )
    # Spark pushes this join below the aggregate if and only if the sites are small enough to broadcast.
    return totals.join(site_kinds(sites, DOMESTIC), "location_id", "left_semi")


def site_allocations(totals: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Add the delta to be settled to the output of ``site_totals``. Deltas inside the dead band become 0."""
    raw_delta = zero_if_null("final_kwh") - zero_if_null("prelim_kwh")
    delta = F.when(
        F.abs(raw_delta) >= tolerances.allocation_dead_band_kwh, raw_delta
    ).otherwise(0)
    return totals.select(
        *SITE_DAY_KEY,
        "prelim_kwh",
        "final_kwh",
        is_final("final_kwh").alias("has_final"),
        delta.cast(QUANTITY_TOTAL_TYPE).alias("delta_kwh"),
    )


def settlement_expected(allocations: DataFrame) -> DataFrame:
    """Compute the expected purchase and sale volumes per account and day, without netting across sites."""
    delta = F.col("delta_kwh")
    return allocations.groupBy(*ACCOUNT_DAY_KEY).agg(
        total(F.when(delta < 0, F.abs(delta)), QUANTITY_TOTAL_TYPE).alias(
            "expected_purchase_kwh"
        ),
        total(F.when(delta > 0, delta), QUANTITY_TOTAL_TYPE).alias("expected_sale_kwh"),
        F.bool_or("has_final").alias("has_final"),
    )


def hub_nominations(home: DataFrame, market: Market) -> DataFrame:
    """Return each trading contract's signed daily volume at the hub.

    Optimization and balancing contracts are free of charge, so they are excluded.
    """
    hub_trades = home.where(
        (F.col("location_id") == market.hub_code)
        & F.isnotnull("nomination")
        & ~contains_any("contract_type", "optimize", "balance")
    )
    return hub_trades.groupBy(*NOMINATION_KEY).agg(
        bulk_quantity_sum(home, "nomination").alias("volume_kwh")
    )


def daily_flows(home: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each account's daily flow to domestic sites, and into and out of interconnection points.

    Flow contracts are netted per point first; the sign of the net flow determines entry or exit.
    """
    site_kind = F.col("site_kind")
    is_flow = F.col("is_flow")
    kwh = F.col("kwh")
    location_totals = (
        home.groupBy(
            *SITE_DAY_KEY, F.col("contract_type").eqNullSafe("Flow").alias("is_flow")
        )
        .agg(bulk_quantity_sum(home, "preliminary_allocation").alias("kwh"))
        .where(F.isnotnull("location_id"))
        .join(site_kinds(sites, DOMESTIC, HUB_INTERNAL), "location_id", "left")
    )
    is_domestic = site_kind == DOMESTIC
    is_interconnection = site_kind.isNull() & is_flow
    return (
        location_totals.where(is_domestic | is_interconnection)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            total(F.when(is_domestic, kwh), QUANTITY_TOTAL_TYPE).alias("domestic_kwh"),
            total(
                F.when(is_interconnection & (kwh > 0), kwh), QUANTITY_TOTAL_TYPE
            ).alias("entry_ic_kwh"),
            total(
                F.when(is_interconnection & (kwh < 0), kwh), QUANTITY_TOTAL_TYPE
            ).alias("exit_ic_kwh"),
        )
    )
