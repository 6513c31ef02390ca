"""Dependency graph of the audit operators, from the input tables to the reconciliation results."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastally.config import AuditConfig
from gastally.operators import (
    bookings,
    capacity,
    deal_book,
    dispatch,
    documents,
    energy,
    hub,
    lines,
    periods,
    prices,
    selfbills,
    settlement,
    tariffs,
    trading_fee,
)
from gastally.plans.pruning import (
    ScanBounds,
    periods_of_capacity,
    periods_of_days,
    periods_of_files,
    compute_scan_bounds,
)
from gastally.session import run_concurrently
from gastally.sources.invoice_xml import BILL, decode_invoices
from gastally.sources.tables import Inputs
from gastally.storage import ScratchSpace

# Steps that provide scan bounds for the internal records: "files" covers all checks, the others one check each.
_PERIOD_EXTRACTORS = {
    "files": periods_of_files,
    "capacity_periods": periods_of_capacity,
    "fee_daily": periods_of_days,
    "energy_lines": periods_of_days,
}


class AuditSteps:
    """The intermediate results of an audit, exposed as lazy DataFrames that are built on first access.

    Each step reads only the tables it needs, and nothing runs until an action or ``keep`` triggers it.
    """

    def __init__(
        self,
        inputs: Inputs,
        config: AuditConfig | None = None,
        scratch: ScratchSpace | None = None,
    ) -> None:
        config = config or AuditConfig()
        self.inputs = inputs
        self.market = config.market
        self.rates = config.rates
        self.tolerances = config.tolerances
        self.sites = config.sites
        self._scratch = scratch
        self._reach: ScanBounds | None = None
        self._kept: set[str] = set()
        self._locks: dict[str, Lock] = {}

    def stage(self, df: DataFrame, name: str = "step") -> DataFrame:
        """Eagerly materialize ``df`` in the scratch space."""
        self._scratch = self._scratch or ScratchSpace(self.inputs.spark)
        return self._scratch.stage(df, name)

    def keep(self, *step_names: str) -> AuditSteps:
        """Materialize the named steps in order. Steps built afterwards read the materialized results.

        Spark recomputes a DataFrame for each branch that uses it, so materialize an expensive step
        before requesting a result that depends on it through several paths. Each step is computed
        only once, even if several threads request it.
        """
        for name in step_names:
            with self._locks.setdefault(name, Lock()):
                if name not in self._kept:
                    setattr(self, name, self.stage(getattr(self, name), name))
                    self._kept.add(name)
        return self

    def keep_together(self, *step_names: str) -> AuditSteps:
        """Materialize the named steps concurrently. They must not depend on each other."""
        run_concurrently(partial(self.keep, name) for name in step_names)
        return self

    def start_from(self, **materialized_steps: DataFrame) -> AuditSteps:
        """Use already materialized DataFrames as the results of the named steps."""
        vars(self).update(materialized_steps)
        self._kept.update(materialized_steps)
        return self

    def only_billed(self, step_name: str = "files") -> AuditSteps:
        """Materialize ``step_name`` and prune internal records to its accounts and months in steps built afterwards."""
        self._reach = compute_scan_bounds(
            self.inputs,
            _PERIOD_EXTRACTORS[step_name](getattr(self.keep(step_name), step_name)),
        )
        self.inputs = self._reach.inputs
        return self

    def with_dispatch_of(self, other: AuditSteps) -> AuditSteps:
        """Reuse the daily dispatch totals of ``other``, which must have the same inputs and a superset of the bills."""
        return self.start_from(
            dispatch_days=self._billed(other.keep("dispatch_days").dispatch_days)
        )

    def _billed(self, daily_df: DataFrame) -> DataFrame:
        return self._reach.billed(daily_df) if self._reach else daily_df

    # Invoices

    @cached_property
    def items(self) -> DataFrame:
        return documents.flatten_invoices(decode_invoices(self.inputs["invoice_files"]))

    @cached_property
    def files(self) -> DataFrame:
        return documents.files_of(self.items)

    @cached_property
    def quantities(self) -> DataFrame:
        return documents.extract_quantities(self.items)

    @cached_property
    def bill_items(self) -> DataFrame:
        """Items for steps that do not need self-bills. Reuses ``items`` if materialized, else parses only bills."""
        if "items" in self._kept:
            return self.items
        return documents.flatten_invoices(
            decode_invoices(self.inputs["invoice_files"].where(F.col("folder") == BILL))
        )

    @cached_property
    def bill_quantities(self) -> DataFrame:
        return (
            self.quantities
            if "quantities" in self._kept
            else documents.extract_quantities(self.bill_items)
        )

    @cached_property
    def bills(self) -> DataFrame:
        return documents.filter_bill_files(
            self.files if "files" in self._kept else documents.files_of(self.bill_items)
        )

    @cached_property
    def charge_lines(self) -> DataFrame:
        return lines.charge_lines(self.bill_quantities)

    @cached_property
    def arrears_lines(self) -> DataFrame:
        return periods.arrears_lines(self.charge_lines)

    # Internal records shared by several checks

    @cached_property
    def home_dispatch(self) -> DataFrame:
        return dispatch.home_dispatch(self.inputs["dispatch"], self.market)

    @cached_property
    def dispatch_days(self) -> DataFrame:
        return self._billed(dispatch.dispatch_days(self.home_dispatch))

    def _from_dispatch(
        self, aggregate_fn: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        """Apply ``aggregate_fn`` to the daily dispatch totals if materialized, else to the dispatch records.

        A narrow scan is cheaper for a single consumer, while several benefit from sharing the daily totals.
        """
        if "dispatch_days" in self._kept:
            return aggregate_fn(self.dispatch_days, *args)
        return self._billed(aggregate_fn(self.home_dispatch, *args))

    def _sites_with(self, domestic_sites: tuple[str, ...] | None) -> DataFrame:
        """Return the sites table, replacing its end-user sites with a check-specific list if one is given."""
        if domestic_sites is None:
            return self.inputs["sites"]
        is_other_site = (F.col("site_kind") != dispatch.DOMESTIC) & ~F.col(
            "site_code"
        ).isin(*domestic_sites)
        return (
            self.inputs["sites"]
            .where(is_other_site)
            .union(self.inputs.with_sites(domestic_sites)["sites"])
        )

    @cached_property
    def spot_prices(self) -> DataFrame:
        return prices.spot_prices(self.inputs["prices"], self.market)

    # Capacity

    @cached_property
    def capacity_lines(self) -> DataFrame:
        return lines.capacity_lines(self.bill_quantities)

    @cached_property
    def capacity_scope(self) -> DataFrame:
        return lines.capacity_scope(self.capacity_lines)

    @cached_property
    def capacity_periods(self) -> DataFrame:
        return periods.capacity_periods(self.capacity_lines)

    @cached_property
    def tariff_groups(self) -> DataFrame:
        return tariffs.tariff_groups(self.capacity_scope)

    @cached_property
    def premium_links(self) -> DataFrame:
        return tariffs.premium_links(self.capacity_scope)

    @cached_property
    def groups_with_premiums(self) -> DataFrame:
        return tariffs.attach_premiums(self.tariff_groups, self.premium_links)

    @cached_property
    def eligible_profiles(self) -> DataFrame:
        tables = self.inputs
        domestic_locations = deal_book.get_domestic_locations(
            tables["locations"], tables["location_countries"], self.market.country
        )
        date_bounds = self._reach.book_dates if self._reach else None
        return deal_book.eligible_profiles(
            tables["deals"], tables["deal_profiles"], domestic_locations, date_bounds
        )

    @cached_property
    def book(self) -> DataFrame:
        return bookings.build_bookings(self.eligible_profiles)

    @cached_property
    def pooled_bookings(self) -> DataFrame:
        return bookings.join_bookings_to_periods(self.book, self.capacity_periods)

    @cached_property
    def daily_bookings(self) -> DataFrame:
        return bookings.daily_bookings(self.book)

    @cached_property
    def booked_capacity(self) -> DataFrame:
        return bookings.booked_capacity(
            self.daily_bookings, self.capacity_periods, self.inputs["routes"]
        )

    @cached_property
    def reconciled_capacity(self) -> DataFrame:
        return capacity.reconcile_capacity(
            self.groups_with_premiums, self.booked_capacity
        )

    @cached_property
    def capacity_results(self) -> DataFrame:
        return capacity.capacity_results(self.reconciled_capacity, self.bills)

    @cached_property
    def capacity_flags(self) -> DataFrame:
        return capacity.capacity_flags(self.reconciled_capacity, self.tolerances)

    # Settlement

    @cached_property
    def selfbill_pairs(self) -> DataFrame:
        return selfbills.pair_selfbills(self.files)

    @cached_property
    def settlement_lines(self) -> DataFrame:
        return lines.settlement_lines(self.quantities)

    @cached_property
    def settled_days(self) -> DataFrame:
        return settlement.aggregate_document_days(self.settlement_lines)

    @cached_property
    def settlement_sites(self) -> DataFrame:
        sites = self._sites_with(self.sites.settlement_sites)
        for pattern in self.sites.settlement_omits:
            sites = sites.where(~F.col("site_code").like(pattern))
        return sites

    @cached_property
    def site_totals(self) -> DataFrame:
        return self._from_dispatch(dispatch.site_totals, self.settlement_sites)

    @cached_property
    def site_allocations(self) -> DataFrame:
        return dispatch.site_allocations(self.site_totals, self.tolerances)

    @cached_property
    def settlement_expected(self) -> DataFrame:
        return dispatch.settlement_expected(self.site_allocations)

    @cached_property
    def settlement_grid(self) -> DataFrame:
        return settlement.settlement_grid(
            self.selfbill_pairs,
            self.settled_days,
            self.settlement_expected,
            self.spot_prices,
        )

    @cached_property
    def settlement_days(self) -> DataFrame:
        comparison_df = settlement.settlement_compare(self.settlement_grid)
        return settlement.flag_settlement(comparison_df, self.tolerances)

    @cached_property
    def settlement_summary(self) -> DataFrame:
        return settlement.settlement_summary(self.settlement_days, self.tolerances)

    @cached_property
    def settlement_flags(self) -> DataFrame:
        return settlement.settlement_flags(self.settlement_days)

    # Trading fee

    @cached_property
    def hub_mapping(self) -> DataFrame:
        return hub.hub_mapping(self.inputs["shipper_mapping"], self.market)

    @cached_property
    def hub_nominations(self) -> DataFrame:
        return self._from_dispatch(dispatch.hub_nominations, self.market)

    @cached_property
    def mapping_problems(self) -> DataFrame:
        return hub.mapping_problems(self.hub_nominations, self.hub_mapping)

    @cached_property
    def dispatched_volumes(self) -> DataFrame:
        return hub.dispatched_volumes(self.hub_nominations, self.hub_mapping)

    @cached_property
    def hub_trades(self) -> DataFrame:
        return hub.hub_trades(self.inputs["trade_feed"], self.market)

    @cached_property
    def latest_feed(self) -> DataFrame:
        return hub.latest_feed(self.hub_trades)

    @cached_property
    def traded_volumes(self) -> DataFrame:
        return self._billed(hub.traded_volumes(self.latest_feed))

    @cached_property
    def net_positions(self) -> DataFrame:
        return hub.net_positions(self.dispatched_volumes, self.traded_volumes)

    @cached_property
    def net_sell_volume(self) -> DataFrame:
        return hub.net_sell_volume(self.net_positions)

    @cached_property
    def fee_daily(self) -> DataFrame:
        return trading_fee.fee_daily(self.arrears_lines)

    @cached_property
    def fee_grid(self) -> DataFrame:
        return trading_fee.fee_grid(self.fee_daily, self.net_sell_volume)

    @cached_property
    def fee_compare(self) -> DataFrame:
        return trading_fee.fee_compare(self.fee_grid, self.tolerances)

    @cached_property
    def fee_results(self) -> DataFrame:
        return trading_fee.fee_results(self.fee_compare, self.tolerances)

    @cached_property
    def fee_flags(self) -> DataFrame:
        return trading_fee.fee_flags(self.fee_compare)

    @cached_property
    def fee_unmapped_contracts(self) -> DataFrame:
        return trading_fee.fee_unmapped_contracts(self.fee_grid, self.mapping_problems)

    # Energy in cash

    @cached_property
    def daily_flows(self) -> DataFrame:
        return self._from_dispatch(
            dispatch.daily_flows, self._sites_with(self.sites.energy_sites)
        )

    @cached_property
    def energy_lines(self) -> DataFrame:
        return energy.energy_lines(self.arrears_lines)

    @cached_property
    def energy_expected(self) -> DataFrame:
        return energy.energy_expected(
            self.energy_lines, self.daily_flows, self.spot_prices, self.rates
        )

    @cached_property
    def energy_differences(self) -> DataFrame:
        grid = energy.build_energy_grid(
            self.energy_lines, self.daily_flows, self.spot_prices, self.rates
        )
        return energy.energy_differences(grid, self.tolerances)

    @cached_property
    def energy_compare(self) -> DataFrame:
        return energy.energy_compare(self.energy_differences)

    @cached_property
    def energy_summary(self) -> DataFrame:
        return energy.energy_summary(self.energy_compare, self.tolerances)

    @cached_property
    def energy_results(self) -> DataFrame:
        return energy.energy_results(self.energy_summary, self.energy_differences)

    @cached_property
    def energy_verdict(self) -> DataFrame:
        return energy.energy_verdict(self.energy_summary, self.tolerances)

    @cached_property
    def energy_flags(self) -> DataFrame:
        return energy.energy_flags(self.energy_compare)
