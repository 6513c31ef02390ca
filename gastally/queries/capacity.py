"""Queries for each step of the capacity check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gastally.operators import bookings, capacity, deal_book, peers, periods, tariffs
from gastally.plans.steps import AuditSteps
from gastally.queries.common import Source, build_steps


def _build_pruned_steps(spark: SparkSession, source: Source, *kept: str) -> AuditSteps:
    """Build steps with ``kept`` materialized and each account's deal book pruned to its billed dates."""
    return build_steps(spark, source).keep(*kept).only_billed("capacity_periods")


def _build_reconciliation_steps(spark: SparkSession, source: Source) -> AuditSteps:
    return _build_pruned_steps(spark, source, "capacity_lines").keep("daily_bookings")


def capacity_lines(spark: SparkSession, source: Source) -> DataFrame:
    """The tariff and auction premium quantities on bills, with hours of service and volume."""
    return build_steps(spark, source).capacity_lines


def capacity_scope(spark: SparkSession, source: Source) -> DataFrame:
    """Return the capacity lines at interconnection points, classified as tariff or premium."""
    return build_steps(spark, source).capacity_scope


def seasonal_window(spark: SparkSession, source: Source) -> DataFrame:
    """Return the regular and correction date ranges of short-term capacity on each bill."""
    return periods.seasonal_window(build_steps(spark, source).capacity_periods)


def tariff_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each bill's tariffs by month, point, type and detail."""
    return tariffs.tariff_summary(build_steps(spark, source).capacity_scope)


def auction_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Each bill's auction premiums by month, direction and point."""
    return tariffs.auction_summary(build_steps(spark, source).capacity_scope)


def tariff_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate invoiced capacity, amount and price to the grain used for reconciliation with the deal book."""
    return build_steps(spark, source).tariff_groups


def attach_premiums(spark: SparkSession, source: Source) -> DataFrame:
    """Return the premiums matched to each tariff group by shared auction references."""
    groups = build_steps(spark, source).keep("capacity_lines").groups_with_premiums
    return groups.select(*tariffs.GROUP_KEY, "auction_groups", "premium_eur")


def capacity_line_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return control totals per bill: capacity lines read, lines dropped and resulting groups."""
    return tariffs.count_capacity_lines(build_steps(spark, source).capacity_scope)


def net_billed_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the points where an account's resales are netted against its purchases."""
    inputs = build_steps(spark, source).inputs
    return deal_book.net_billed_locations(inputs["deals"], inputs["deal_profiles"])


def eligible_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deal profiles that the grid operator may bill as capacity."""
    return build_steps(spark, source).eligible_profiles


def billed_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billable deal profiles within each account's billed dates, the only ones an audit uses."""
    return _build_pruned_steps(spark, source).eligible_profiles


def deal_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the direction, hourly capacity, value, tenor and annual price of each billable deal profile."""
    return deal_book.deal_measures(build_steps(spark, source).eligible_profiles)


def deal_pools(spark: SparkSession, source: Source) -> DataFrame:
    """Return the long-term and seasonal deal profiles that each bill should cover."""
    return bookings.deal_pools(_build_pruned_steps(spark, source).pooled_bookings)


def deal_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return control totals for each bill's deal profiles, by billing month and overall."""
    steps = _build_pruned_steps(spark, source)
    return bookings.count_deals(steps.book, steps.capacity_periods)


def deal_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return a numbered list per bill of all long-term deal profiles and the first 20 seasonal ones."""
    return bookings.list_deals(
        _build_pruned_steps(spark, source).keep("pooled_bookings").pooled_bookings
    )


def match_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Match booked deal profiles to each invoiced tariff group."""
    steps = _build_pruned_steps(spark, source, "capacity_lines")
    return bookings.match_routes(
        steps.tariff_groups, steps.book, steps.capacity_periods, steps.inputs["routes"]
    )


def _compute_expected_capacity(spark: SparkSession, source: Source) -> DataFrame:
    steps = _build_reconciliation_steps(spark, source)
    return bookings.compute_expected_capacity(
        steps.tariff_groups, steps.booked_capacity
    )


def longterm_expected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the net capacity, annual price and monthly cost of each long-term group from the deal book."""
    return (
        _compute_expected_capacity(spark, source)
        .where(tariffs.is_long_term())
        .drop("booked_days")
    )


def seasonal_expected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean capacity, price per kWh and cost of each short-term group from the deal book."""
    return _compute_expected_capacity(spark, source).where(~tariffs.is_long_term())


def capacity_compare(spark: SparkSession, source: Source) -> DataFrame:
    """Compare invoiced and booked capacity, amount and price for each tariff group."""
    return capacity.capacity_compare(
        _build_reconciliation_steps(spark, source).reconciled_capacity
    )


def premium_compare(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each billed premium with the deal cost in excess of the base tariff."""
    return capacity.premium_compare(
        _build_reconciliation_steps(spark, source).reconciled_capacity
    )


def uninvoiced_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Find booked capacity that a bill does not charge for."""
    return capacity.uninvoiced_routes(
        _build_reconciliation_steps(spark, source).reconciled_capacity
    )


def capacity_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return all capacity flags, sorted in report order within each bill."""
    flags = _build_reconciliation_steps(spark, source).capacity_flags
    return flags.repartition("invoice_id").sortWithinPartitions(*capacity.FLAG_ORDER)


def top_priced_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Select the highest-priced profile per deal and start day, with the invoice months in which it applies."""
    return deal_book.select_top_priced_profiles(
        build_steps(spark, source).eligible_profiles
    )


def misattributed_premiums(spark: SparkSession, source: Source) -> DataFrame:
    """Find billed premiums that the capacity check omits or counts more than once, with the reason."""
    steps = build_steps(spark, source).keep("capacity_lines")
    return tariffs.find_misattributed_premiums(
        steps.capacity_scope, steps.premium_links
    )


def tariff_peer_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each long-term tariff, with or without a premium, to the price most accounts pay at that point."""
    steps = build_steps(spark, source).keep("capacity_lines", "groups_with_premiums")
    return peers.compare_tariffs_to_peers(steps.groups_with_premiums, steps.tolerances)


def capacity_commitments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost of booked capacity per month and point, including months not yet billed."""
    steps = build_steps(spark, source)
    return bookings.compute_capacity_commitments(steps.book, steps.bills)
