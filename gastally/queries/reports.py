"""Reports that span multiple checks, bills or months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gastally.functions.components import connected_components
from gastally.functions.exact import cast_high_precision_to_double
from gastally.operators import (
    accruals,
    anomalies,
    auctions,
    documents,
    estimates,
    gaps,
    ledger,
    lines,
    readiness,
    stray_charges,
)
from gastally.operators.status import STATUS_COLUMNS
from gastally.plans.checks import CHECKS, Check, run_checks
from gastally.plans.steps import AuditSteps
from gastally.queries.common import Source, build_steps


def invoice_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bill's status in the four checks. This is a dry run of the audit and saves no results."""

    def compute_check_status(check: Check, steps: AuditSteps) -> DataFrame:
        return steps.stage(check.status(steps).select(*STATUS_COLUMNS))

    steps = build_steps(spark, source).keep("items").only_billed()
    return reduce(
        DataFrame.union, run_checks(dict.fromkeys(CHECKS, steps), compute_check_status)
    )


def charge_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """Union the flagged trading fee and energy days under a common schema."""
    steps = build_steps(spark, source).keep_together(
        "arrears_lines", "net_sell_volume", "daily_flows"
    )
    return cast_high_precision_to_double(
        steps.fee_flags.unionByName(steps.energy_flags)
    )


def _compute_bill_gaps(steps: AuditSteps) -> DataFrame:
    def compute_check_gaps(check: Check, steps: AuditSteps) -> DataFrame:
        return steps.stage(check.gaps(getattr(steps, check.tables[0])))

    return reduce(
        DataFrame.union,
        run_checks(
            dict.fromkeys(CHECKS, steps.keep("items").only_billed()), compute_check_gaps
        ),
    )


def bill_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the verified, unverified and overcharged amounts in EUR per bill and check."""
    return _compute_bill_gaps(build_steps(spark, source))


def audit_gap_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up invoiced, expected and overcharged amounts in EUR by check, month and account, with subtotals."""
    return gaps.roll_up_gaps(bill_gaps(spark, source))


def top_overcharges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's five largest overcharges, to prioritize disputes."""
    steps = build_steps(spark, source)
    return gaps.get_top_overcharges(_compute_bill_gaps(steps), steps.tolerances)


def recurring_capacity_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Find capacity flags that recur month after month, which indicates a systematic error."""
    steps = (
        build_steps(spark, source)
        .keep("capacity_lines")
        .only_billed("capacity_periods")
        .keep("daily_bookings")
    )
    return gaps.find_recurring_capacity_flags(
        steps.capacity_flags, steps.capacity_periods
    )


def out_of_period_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find billed amounts that the checks skip because their dates fall outside the checked period."""
    steps = build_steps(spark, source).keep("items")
    return stray_charges.out_of_period_lines(
        steps.charge_lines, steps.selfbill_pairs, steps.settled_days
    )


def back_billed_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Find capacity charged for past periods, and indicate whether an earlier bill already charged it."""
    steps = build_steps(spark, source).keep("capacity_lines")
    return stray_charges.back_billed_capacity(
        steps.capacity_scope, steps.capacity_periods
    )


def double_billed_days(spark: SparkSession, source: Source) -> DataFrame:
    """Find trading fee and energy days charged to the same account on more than one bill."""
    steps = build_steps(spark, source)
    return stray_charges.double_billed_days(
        steps.charge_lines, steps.inputs["invoice_files"]
    )


def duplicate_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Find bills that duplicate an earlier file and are therefore double-counted in every total."""
    steps = build_steps(spark, source)
    digests = stray_charges.text_digests(
        documents.filter_bill_files(steps.inputs["invoice_files"])
    )
    return stray_charges.duplicate_bills(steps.stage(digests))


def unchecked_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bill's charges that no check covers, by charge type and reason."""
    return stray_charges.unchecked_charges(build_steps(spark, source).bill_quantities)


def billed_euro_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute every bill and self-bill amount to the check that covers it, or to the reason it is unchecked."""
    steps = (
        build_steps(spark, source)
        .keep_together("items", "net_sell_volume")
        .keep("arrears_lines")
    )
    quantities = steps.quantities
    scope = steps.capacity_scope
    arrears = steps.arrears_lines
    lines_by_outcome = {
        "capacity": [ledger.get_compared_capacity_lines(scope, steps.premium_links)],
        "settlement": [
            ledger.get_compared_settlement_lines(
                steps.settlement_lines, steps.selfbill_pairs
            )
        ],
        "trading_fee": [ledger.get_compared_fee_lines(arrears, steps.fee_grid)],
        "energy": [ledger.get_compared_energy_lines(arrears)],
        "rejected": [quantities.where("reason IS NOT NULL")],
        "dropped": [
            scope,
            steps.settlement_lines,
            lines.fee_and_energy_lines(steps.charge_lines),
        ],
        "memo": [quantities.where("NOT sequenced")],
    }
    return ledger.build_billed_euro_ledger(quantities, lines_by_outcome)


def unbilled_months(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly accruals for the settlement, fees and energy due on unbilled days."""
    steps = build_steps(spark, source).keep_together("dispatch_days", "traded_volumes")
    daily_accruals = accruals.compute_daily_accruals(
        steps.settlement_expected,
        steps.net_sell_volume,
        steps.daily_flows,
        steps.spot_prices,
        steps.rates,
    )
    return accruals.summarize_unbilled_months(
        daily_accruals, steps.stage(accruals.get_billed_days(steps.quantities))
    )


def price_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the days on which a bill is checked against a missing, duplicate or conflicting spot price."""
    steps = build_steps(spark, source)
    return readiness.price_gaps(steps.bills, steps.spot_prices)


def audit_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether dispatch data, final allocations and prices are complete for each account and month."""
    steps = build_steps(spark, source)
    return readiness.audit_readiness(
        steps.home_dispatch, steps.settlement_sites, steps.spot_prices
    )


def auction_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group contracts into connected components by shared auctions, with each component's tariffs and premiums."""
    steps = build_steps(spark, source)
    contracts = steps.stage(auctions.get_auctioned_contracts(steps.capacity_scope))
    components = connected_components(
        auctions.build_auction_edges(contracts), "account_id", steps.stage
    )
    return auctions.summarize_auction_families(contracts, components)


def approx_delta_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the daily allocation deltas at each site, for tuning the settlement threshold."""
    steps = build_steps(spark, source)
    return estimates.estimate_delta_quantiles(steps.site_allocations, steps.tolerances)


def approx_active_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of active contracts at each location, per month and overall."""
    return estimates.estimate_active_contracts(build_steps(spark, source).home_dispatch)


def estimate_pending_finals(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate pending final allocations per site and day, so that their settlement can be accrued."""
    return estimates.estimate_pending_finals(
        build_steps(spark, source).keep("site_totals").site_allocations
    )


def charge_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each charge with its anomaly score, the reason, and its rank within the account."""
    steps = build_steps(spark, source)
    features = steps.stage(anomalies.extract_charge_features(steps.charge_lines))
    baselines = steps.stage(anomalies.fit_charge_baselines(features))
    return anomalies.rank_charges(
        steps.stage(anomalies.score_charges(features, baselines))
    )
