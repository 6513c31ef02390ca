"""Expected values for the capacity check: the booked volumes that each bill should cover.

Throughout, ``book`` is the output of ``build_bookings`` and ``periods`` is the output of ``capacity_periods``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.functions.calendar import (
    days_in_month,
    count_distinct_days_in_month,
    month_index,
)
from gastally.functions.exact import zero_if_null, safe_divide, total
from gastally.functions.joins import join_skewed
from gastally.functions.ranking import row_number_by_blocks
from gastally.operators import deal_book
from gastally.operators.close_calls import DAYS_PER_YEAR
from gastally.operators.lines import BILL_KEY
from gastally.operators.tariffs import GROUP_KEY, POINT_KEY, is_long_term

LONGTERM = "longterm"
SEASONAL = "seasonal"

BOOKING_KEY = (*POINT_KEY, "capacity_type")

# Book columns that determine whether a bill covers a profile.
_COVERAGE_COLUMNS = (
    "account_id",
    "pool",
    "billing_month",
    "start_date",
    "from_month",
    "until_month",
)
_CAPACITY_RESOLUTION = Decimal("1e-20")
_ANY_MONTH = -1
_DEALS_PER_BLOCK_BITS = 16


def build_bookings(eligible_profiles: DataFrame) -> DataFrame:
    """Select the profiles that can apply to a bill, and add their measures and pool."""
    book = deal_book.with_measures(
        deal_book.select_top_priced_profiles(eligible_profiles)
    )
    is_daily = F.col("booking_type") == deal_book.DAILY
    return book.withColumn("pool", F.when(is_daily, SEASONAL).otherwise(LONGTERM))


def _bill_covers_profile() -> Column:
    month = F.col("invoice_month")
    start = F.col("start_date")
    is_effective = (F.col("from_month") <= month) & (
        F.isnull("until_month") | (month < F.col("until_month"))
    )
    in_window = start.between(F.col("window_start"), F.col("window_end"))
    is_due = (
        (F.col("pool") == LONGTERM)
        | in_window
        | F.array_contains("correction_days", start)
    )
    return is_effective & (start >= F.col("scan_start")) & is_due


def _deduplicate_periods(periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each account's distinct periods keyed by ``period_key``, and a mapping from bill to key.

    Bills with identical periods cover the same bookings. Aggregating once per key avoids repeating
    that work in one skewed task when an account has many bills or many duplicates of one bill.
    """
    period_columns = periods.drop("invoice_id").columns
    keyed = periods.withColumn(
        "period_key", F.sha2(F.to_json(F.struct(*period_columns)), 256)
    )
    return keyed.drop("invoice_id").distinct(), keyed.select(*BILL_KEY, "period_key")


def join_bookings_to_periods(
    book: DataFrame, periods: DataFrame, key: str = "invoice_id"
) -> DataFrame:
    """Join each bill, or other ``key`` of ``periods``, to the book rows it covers.

    Joining on account and month avoids matching a bill against its account's full history. A profile that
    ends in a month before it starts can belong to any bill, so it gets a sentinel month that all bills join on.
    """
    ends_before_start = F.col("from_month") < F.col("billing_month")
    join_month = F.when(ends_before_start, _ANY_MONTH).otherwise(
        month_index("billing_month")
    )
    scanned_months = F.sequence(month_index("scan_start"), month_index("invoice_month"))
    bills = periods.withColumn(
        "slot", F.explode(F.array_append(scanned_months, _ANY_MONTH))
    )
    candidates = book.withColumn("slot", join_month).join(bills, ["account_id", "slot"])
    return candidates.where(_bill_covers_profile()).select(key, *book.columns)


def deal_pools(bill_bookings: DataFrame) -> DataFrame:
    """Return the long-term and seasonal volumes each bill covers, one row per deal and start date."""
    return deal_book.cast_measures_to_double(bill_bookings).select(
        *BILL_KEY,
        "deal_number",
        "start_date",
        "pool",
        "billing_month",
        "booking_type",
        "capacity_type",
        "direction",
        "location_name",
        "volume_kwh",
        "price",
        "capacity_kwh_h",
        "value_eur",
        "annual_price",
    )


def count_deals(book: DataFrame, periods: DataFrame) -> DataFrame:
    """Count each pool's profiles per bill and billing month, plus a total row per bill with a null month."""
    is_longterm_pool = F.col("pool") == LONGTERM
    conditions = {
        "longterm_profiles": is_longterm_pool,
        "longterm_firm": is_longterm_pool & (F.col("capacity_type") == "Firm"),
        "longterm_interruptible": is_longterm_pool
        & (F.col("capacity_type") == "Interruptible"),
        "seasonal_profiles": ~is_longterm_pool,
    }
    null_month = F.lit(None).cast("date")
    distinct_periods, bill_period_keys = _deduplicate_periods(periods)
    matched_counts = join_bookings_to_periods(
        book.groupBy(*_COVERAGE_COLUMNS, "capacity_type").count(),
        distinct_periods,
        "period_key",
    ).withColumn("billing_month", F.explode(F.array("billing_month", null_month)))
    required_months = distinct_periods.select(
        "period_key",
        F.explode(F.array_append("billing_months", null_month)).alias("billing_month"),
        F.lit(True).alias("wanted"),
    )
    counts = [
        total(F.when(condition, F.col("count")), "long").alias(name)
        for name, condition in conditions.items()
    ]
    return (
        matched_counts.unionByName(required_months, allowMissingColumns=True)
        .groupBy("period_key", "billing_month")
        .agg(*counts, F.bool_or("wanted").alias("wanted"))
        .where("wanted")
        .join(bill_period_keys, "period_key")
        .select(*BILL_KEY, "billing_month", *conditions)
    )


def list_deals(bill_bookings: DataFrame, seasonal_rows: int = 20) -> DataFrame:
    """List all of each bill's long-term volumes and its first ``seasonal_rows`` seasonal ones, for display."""
    longterm = row_number_by_blocks(
        bill_bookings.where(F.col("pool") == LONGTERM).withColumn(
            "deal_block", F.shiftright("deal_number", _DEALS_PER_BLOCK_BITS)
        ),
        group=["invoice_id"],
        block=["billing_month", "direction", "location_name", "deal_block"],
        order=["deal_number", "start_date"],
        name="list_order",
    )
    seasonal_window = Window.partitionBy("invoice_id").orderBy(
        "start_date", "direction", "location_name", "deal_number"
    )
    seasonal = (
        bill_bookings.where(F.col("pool") == SEASONAL)
        .withColumn("list_order", F.row_number().over(seasonal_window))
        .where(F.col("list_order") <= seasonal_rows)
    )
    combined = longterm.drop("deal_block").unionByName(seasonal)
    return deal_book.cast_measures_to_double(combined).select(
        *BILL_KEY,
        "pool",
        "list_order",
        "deal_number",
        "deal_reference",
        "direction",
        "location_name",
        "billing_month",
        "start_date",
        "booking_type",
        "capacity_type",
        "volume_kwh",
        "price",
        "capacity_kwh_h",
        "value_eur",
    )


def _explode_route_points(routes: DataFrame) -> DataFrame:
    return routes.select(
        "direction",
        F.col("invoice_location").alias("location"),
        "route_type",
        F.explode(F.array_distinct("book_locations")).alias("location_name"),
    )


def match_routes(
    groups: DataFrame, book: DataFrame, periods: DataFrame, routes: DataFrame
) -> DataFrame:
    """Join each tariff group to its matching booked volumes.

    Matching is by route, since one point in the book can serve both an entry and an exit. The deal's
    own direction is reported but is not a join key.
    """
    group_points = (
        groups.select(
            *GROUP_KEY,
            F.when(is_long_term(), LONGTERM).otherwise(SEASONAL).alias("pool"),
        )
        .join(_explode_route_points(routes), ["direction", "location"])
        .join(periods, list(BILL_KEY))
    )
    matches = book.withColumnRenamed("direction", "deal_direction").join(
        group_points,
        ["account_id", "billing_month", "capacity_type", "pool", "location_name"],
    )
    return deal_book.cast_measures_to_double(
        matches.where(_bill_covers_profile())
    ).select(
        *GROUP_KEY,
        "deal_number",
        "start_date",
        "deal_direction",
        "location_name",
        "capacity_kwh_h",
    )


def daily_bookings(book: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate the book by account, point, start date and duration, as the basis for all expected values.

    The row count is bounded by the number of dates and points, however many deals an account has.
    The kWh sums are exact, and give exact capacities when divided by ``hours``.
    """
    capacity = F.col("capacity_kwh_h")
    kwh = F.col("volume_kwh")
    measures = {
        "profiles": F.lit(1),
        "net_kwh_h": capacity,
        "gross_kwh_h": F.abs(capacity),
        "yearly_eur": F.abs(capacity) * F.col("annual_price"),
        "net_kwh": F.when(F.col("hours") < 0, -kwh).otherwise(kwh),
        "gross_kwh": F.abs(kwh),
        "priced_kwh": F.abs(kwh) * deal_book.to_price_per_kwh(F.col("price")),
        "gross_eur": F.abs("value_eur"),
    }
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return book.groupBy(
        *_COVERAGE_COLUMNS,
        "capacity_type",
        "location_name",
        F.abs("hours").alias("hours"),
        *extra_keys,
    ).agg(*sums)


def compute_capacity_commitments(book: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute the cost of all bookings, billed or not, per account, month, point and pool.

    ``months_ahead`` is relative to the account's latest invoice month, and is null if it has none.
    """
    group_keys = (
        "account_id",
        "billing_month",
        "location_name",
        "direction",
        "capacity_type",
        "pool",
    )
    # A null until_month marks the profile that is never superseded: the top-ranked one for its deal and start date.
    pool_totals = (
        daily_bookings(book.where(F.isnull("until_month")), "direction")
        .groupBy(*group_keys)
        .agg(
            F.when(F.col("pool") == LONGTERM, _aggregate_longterm_expected())
            .otherwise(_aggregate_seasonal_expected())
            .alias("booked")
        )
    )
    latest_months = bills.groupBy("account_id").agg(
        F.max("invoice_month").alias("invoice_month")
    )
    return join_skewed(pool_totals, latest_months, ["account_id"], "left").select(
        *group_keys,
        "booked.profiles",
        "booked.expected_kwh_h",
        "booked.book_eur",
        (month_index("billing_month") - month_index("invoice_month")).alias(
            "months_ahead"
        ),
    )


def booked_capacity(
    daily_totals: DataFrame, periods: DataFrame, routes: DataFrame
) -> DataFrame:
    """Aggregate the output of ``daily_bookings`` per bill, billing month, route and capacity type.

    The ``longterm`` and ``seasonal`` structs hold each pool's ``profiles``, ``booked_days``,
    ``expected_kwh_h``, ``expected_price`` and ``book_eur``. The ``bookings`` array holds the month's exact daily sums.
    """
    daily_by_route = daily_totals.join(_explode_route_points(routes), "location_name")
    distinct_periods, bill_period_keys = _deduplicate_periods(periods)
    months = distinct_periods.withColumn("billing_month", F.explode("billing_months"))
    covered = months.join(daily_by_route, ["account_id", "billing_month"]).where(
        _bill_covers_profile()
    )
    route_keys = ("direction", "location", "route_type")
    daily_sums = F.struct(
        "pool", "hours", "net_kwh", "gross_kwh", "priced_kwh", "gross_eur"
    )
    totals = covered.groupBy(
        "period_key", "invoice_month", "billing_month", *route_keys, "capacity_type"
    ).agg(
        _aggregate_longterm_expected().alias(LONGTERM),
        _aggregate_seasonal_expected().alias(SEASONAL),
        F.collect_list(daily_sums).alias("bookings"),
    )
    return bill_period_keys.join(totals, "period_key").drop("period_key")


def _value_if_in_pool(pool: str, name: str) -> Column:
    return F.when(F.col("pool") == pool, F.col(name))


def _build_expected_struct(
    pool: str, kwh_h: Column, price: Column, eur: Column
) -> Column:
    return F.struct(
        F.sum(_value_if_in_pool(pool, "profiles")).alias("profiles"),
        count_distinct_days_in_month(_value_if_in_pool(pool, "start_date")).alias(
            "booked_days"
        ),
        kwh_h.alias("expected_kwh_h"),
        price.alias("expected_price"),
        eur.alias("book_eur"),
    )


def _aggregate_longterm_expected() -> Column:
    """Net sales against purchases, and price the net capacity at the capacity-weighted annual price."""
    profiles, net_kwh_h, gross_kwh_h, yearly_eur = (
        F.sum(_value_if_in_pool(LONGTERM, name))
        for name in ("profiles", "net_kwh_h", "gross_kwh_h", "yearly_eur")
    )
    # Each profile's capacity is limited to 20 decimal places, so treat a net within the accumulated error as zero.
    has_net_capacity = (
        F.abs(net_kwh_h) > profiles.cast("decimal(16,0)") * _CAPACITY_RESOLUTION
    )
    kwh_h = F.when(has_net_capacity, F.abs(net_kwh_h).cast("double"))
    price = F.when(has_net_capacity, safe_divide(yearly_eur, gross_kwh_h))
    return _build_expected_struct(
        LONGTERM, kwh_h, price, prorate_monthly_charge(kwh_h, price)
    )


def _aggregate_seasonal_expected() -> Column:
    """Sum daily purchases and sales without netting, and average the capacity over the booked days."""
    gross_kwh_h, kwh, eur = (
        F.sum(_value_if_in_pool(SEASONAL, name))
        for name in ("gross_kwh_h", "gross_kwh", "gross_eur")
    )
    booked_days = count_distinct_days_in_month(
        _value_if_in_pool(SEASONAL, "start_date")
    )
    return _build_expected_struct(
        SEASONAL,
        safe_divide(gross_kwh_h, booked_days),
        safe_divide(eur, kwh),
        eur.cast("double"),
    )


def prorate_monthly_charge(kwh_h: Column, yearly_price: Column) -> Column:
    """Prorate a yearly charge to the billing month, using a 365-day year even in leap years."""
    return kwh_h * yearly_price * days_in_month("billing_month") / DAYS_PER_YEAR


def with_expected_values(groups_and_booked: DataFrame) -> DataFrame:
    """Add expected values to tariff groups joined to ``booked_capacity``, choosing the pool by rate type."""
    pool_values = F.when(is_long_term(), F.col(LONGTERM)).otherwise(F.col(SEASONAL))
    return groups_and_booked.withColumns(
        {name: zero_if_null(pool_values[name]) for name in ("profiles", "booked_days")}
        | {
            name: pool_values[name]
            for name in ("expected_kwh_h", "expected_price", "book_eur")
        }
    )


def compute_expected_capacity(groups: DataFrame, booked: DataFrame) -> DataFrame:
    """Return each tariff group's expected capacity, price and cost according to the deal book."""
    return with_expected_values(groups.join(booked, list(BOOKING_KEY), "left")).select(
        *GROUP_KEY,
        "profiles",
        "booked_days",
        "expected_kwh_h",
        "expected_price",
        "book_eur",
    )
