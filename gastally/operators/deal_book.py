"""Select the deal book volumes that the grid operator may bill as capacity and compute their measures.

Nothing here depends on an individual bill, so the deal book is processed once for all audited bills.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.functions.calendar import month_start
from gastally.functions.exact import THOUSANDTH
from gastally.functions.joins import join_skewed
from gastally.functions.text import contains_any

# Deal book codes that identify invoiced capacity.
ENTRY_INSTRUMENT = "COMM-CAP-ENTRY"
EXIT_INSTRUMENT = "COMM-CAP-EXIT"
CAPACITY_TYPES = ("Firm", "Interruptible")
VALID_STATUS = "Validated"
INVOICED_SETTLEMENT_TYPE = 1

# Minimum number of days between a deal's start and end dates for each booking tenor.
TENOR_MIN_DAYS = {"Yearly": 360, "Quarterly": 85, "Monthly": 27}
DAILY = "Daily"

HOURS_PER_YEAR = 8760
# The deal book does not record price units. Prices of at least this magnitude are per MWh, not per kWh.
MIN_PRICE_PER_MWH = Decimal("0.01")

_PROFILE_COLUMNS = (
    "account_id",
    "deal_number",
    "deal_reference",
    "instrument_type_name",
    "buy_sell_name",
    "service_type",
    "deal_start_date",
    "deal_end_date",
    "location_id",
    "location_name",
    "start_date",
    "end_date",
    "volume_kwh",
    "price",
)
_MEASURE_COLUMNS = ("capacity_kwh_h", "value_eur", "annual_price")


class BookDateRanges(NamedTuple):
    """Date ranges of the deal book that a set of bills can cover."""

    of_any_bill: Column
    """Predicate on profile dates. It does not depend on the account, so it can be pushed down to the scan."""
    spans: DataFrame
    """Date ranges as ``account_id``, ``first_day`` and ``last_day``, with at most one row per account and month."""

    def of_own_bills(self, profiles: DataFrame) -> DataFrame:
        """Return the profiles that fall within one of their account's date ranges."""
        # As in join_skewed, a null-safe join key lets Spark split a large account's skewed partition.
        join_condition = F.expr(
            "account_id <=> billed_account AND start_date >= first_day AND end_date <= last_day"
        )
        return profiles.join(
            self.spans.withColumnRenamed("account_id", "billed_account"),
            join_condition,
            "left_semi",
        )


def _capacity_profiles(deals: DataFrame, profiles: DataFrame) -> DataFrame:
    capacity_deals = deals.where(
        F.col("instrument_type_name").isin(ENTRY_INSTRUMENT, EXIT_INSTRUMENT)
        & F.col("service_type").isin(*CAPACITY_TYPES)
        & (F.col("tran_status") == VALID_STATUS)
    )
    return (
        profiles.where(F.col("settlement_type_id") == INVOICED_SETTLEMENT_TYPE)
        .withColumnRenamed("calculated_profile_volume_kwh", "volume_kwh")
        .transform(join_skewed, capacity_deals, ["deal_number"])
    )


def _is_sale() -> Column:
    return F.col("buy_sell_name") == "Sell"


def net_billed_locations(deals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the locations where each account has resold capacity at a positive price, excluding conversions."""
    is_priced_resale = (
        _is_sale()
        & (F.col("price") > 0)
        & ~contains_any("deal_reference", "conversion")
    )
    sales = _capacity_profiles(deals, profiles).where(
        is_priced_resale & F.isnotnull("location_id")
    )
    return sales.select("account_id", "location_id").distinct()


def get_domestic_locations(
    locations: DataFrame, location_countries: DataFrame, country: str
) -> DataFrame:
    """Return the deal book locations in ``country``. Duplicates in ``location_countries`` do not duplicate rows."""
    country_locations = location_countries.where(F.col("country_code") == country)
    return locations.join(country_locations, "location_id", "left_semi")


def eligible_profiles(
    deals: DataFrame,
    profiles: DataFrame,
    locations: DataFrame,
    date_ranges: BookDateRanges | None = None,
) -> DataFrame:
    """Return the capacity profiles at ``locations`` that affect a bill, optionally limited to ``date_ranges``.

    These are the priced profiles and, at net-billed locations, free resales on the secondary market,
    since they reduce the billed capacity. A priced resale on any date makes a location net-billed.
    """
    filtered_profiles = (
        profiles.where(date_ranges.of_any_bill) if date_ranges else profiles
    )
    is_priced = (F.col("price") != 0).eqNullSafe(True)
    # The underscores are intentional LIKE wildcards: trading desks use both PRI_SEC_1 and PRI-SEC-1.
    is_secondary = F.col("deal_reference").like("PRI_SEC_%")
    candidates = _capacity_profiles(deals, filtered_profiles).where(
        is_priced | (_is_sale() & is_secondary)
    )
    if date_ranges:
        candidates = date_ranges.of_own_bills(candidates)
    net_billed = net_billed_locations(deals, profiles).withColumn(
        "is_net_billed", F.lit(True)
    )
    return (
        join_skewed(candidates, locations, ["location_id"])
        .transform(join_skewed, net_billed, ["account_id", "location_id"], "left")
        .where(is_priced | F.col("is_net_billed"))
        .select(*_PROFILE_COLUMNS)
    )


def classify_tenor(deal_start: Column, deal_end: Column) -> Column:
    days = F.datediff(deal_end, deal_start)
    return F.coalesce(
        *[
            F.when(days >= min_days, tenor)
            for tenor, min_days in TENOR_MIN_DAYS.items()
        ],
        F.lit(DAILY),
    )


def to_price_per_kwh(price: Column) -> Column:
    """Return the absolute price per kWh, whether it was entered per kWh or per MWh."""
    abs_price = F.abs(price)
    return (
        F.when(abs_price >= MIN_PRICE_PER_MWH, abs_price * THOUSANDTH)
        .otherwise(abs_price)
        .cast("decimal(18,12)")
    )


def annualize_price(price: Column) -> Column:
    """Return the price of 1 kWh/h of capacity for a 365-day year."""
    return (to_price_per_kwh(price) * HOURS_PER_YEAR).cast("decimal(21,11)")


def with_measures(profiles: DataFrame) -> DataFrame:
    """Add each profile's direction, month, tenor, hourly capacity, value and annual price.

    The three measures are decimals, and capacity has a scale of 20. Every day counts as 24 hours.
    """
    volume = F.col("volume_kwh")
    price = F.col("price")
    reference = F.col("deal_reference")
    hours = (F.datediff("end_date", "start_date") + 1) * 24
    is_entry = F.col("instrument_type_name") == ENTRY_INSTRUMENT
    return profiles.withColumns(
        {
            "direction": F.when(is_entry, "Entry").otherwise("Exit"),
            "capacity_type": F.col("service_type"),
            "allocation_id": F.when(
                reference.startswith("PRI-"), F.get(F.split(reference, "-"), 2)
            ),
            "billing_month": month_start("start_date"),
            "hours": hours,
            "capacity_kwh_h": F.try_divide(volume.cast("decimal(32,20)"), hours).cast(
                "decimal(31,20)"
            ),
            "value_eur": volume * price,
            "booking_type": classify_tenor(
                F.col("deal_start_date"), F.col("deal_end_date")
            ),
            "annual_price": annualize_price(price),
        }
    )


def cast_measures_to_double(profiles: DataFrame) -> DataFrame:
    """Cast the decimal measures added by ``with_measures`` to double."""
    measure_columns = [name for name in _MEASURE_COLUMNS if name in profiles.columns]
    return profiles.withColumns(
        {name: F.col(name).cast("double") for name in measure_columns}
    )


def deal_measures(profiles: DataFrame) -> DataFrame:
    """Return each eligible profile with its measures."""
    return cast_measures_to_double(with_measures(profiles)).select(
        "account_id",
        "deal_number",
        "location_id",
        "location_name",
        "start_date",
        "end_date",
        "volume_kwh",
        "price",
        "direction",
        "capacity_type",
        "allocation_id",
        "billing_month",
        "capacity_kwh_h",
        "value_eur",
        "booking_type",
        "annual_price",
    )


def select_top_priced_profiles(profiles: DataFrame) -> DataFrame:
    """Return the top-priced eligible profiles per deal and start date, with the invoice months they apply to.

    A bill uses the highest-priced profile among those that have ended by the end of its invoice
    month, so the top profile can change from month to month. To avoid re-ranking the deal book for
    each bill, every profile gets a validity interval: from ``from_month`` (inclusive), in which it
    ends, to ``until_month`` (exclusive), in which a higher-ranked one ends (null if there is none).
    """
    sort_order = (
        F.desc("price"),
        F.desc("volume_kwh"),
        F.desc("end_date"),
        F.asc("location_id"),
    )
    end_month_window = Window.partitionBy(
        "deal_number", "start_date", "from_month"
    ).orderBy(*sort_order)
    higher_ranked_window = (
        Window.partitionBy("deal_number", "start_date")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Spark also applies the top-1 filter before the shuffle, so heavily duplicated keys do not skew
    # a single task, and the second window sees at most one row per calendar month.
    return (
        profiles.dropna(subset=["start_date", "end_date"])
        .withColumn("from_month", month_start("end_date"))
        .withColumn("place", F.row_number().over(end_month_window))
        .where("place = 1")
        .withColumn("until_month", F.min("from_month").over(higher_ranked_window))
        .where("until_month IS NULL OR from_month < until_month")
        .drop("place")
    )
