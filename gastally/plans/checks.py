"""Define the four checks and run them concurrently, computing shared steps only once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from gastally.operators import gaps, status
from gastally.plans.steps import AuditSteps
from gastally.session import run_concurrently

T = TypeVar("T")


@dataclass(frozen=True)
class Check:
    """A check definition that refers to its ``AuditSteps`` steps by name.

    Attributes:
        name: Name of the check in the status table.
        month: File log column that holds the month being checked.
        sources: Expensive upstream steps that may be shared with other checks.
        prepared: Independent chains of check-specific steps, computed concurrently up front.
        comparison: Step that compares invoiced and expected values. All downstream steps derive from it.
        tables: Steps saved as output tables. The first holds the invoiced and expected amounts.
        outcomes: Returns the outcome of each bill that has findings.
        payable: Selects the amounts in the first table that add up to the account's payable total.
        without_findings: Status of a bill that was checked but has no findings.
    """

    name: str
    month: str
    sources: tuple[str, ...]
    prepared: tuple[tuple[str, ...], ...]
    comparison: str
    tables: tuple[str, ...]
    outcomes: Callable[[AuditSteps], DataFrame]
    payable: Callable[[DataFrame], DataFrame] | None = None
    without_findings: str = status.PASS

    def gaps(self, results: DataFrame) -> DataFrame:
        """Compute the monetary discrepancy per bill from rows of the first output table."""
        return gaps.compute_bill_gaps(
            self.payable(results) if self.payable else results, self.name
        )

    def status(self, steps: AuditSteps) -> DataFrame:
        return status.build_check_status(
            steps.files,
            self.outcomes(steps),
            self.name,
            self.month,
            self.without_findings,
        )


CAPACITY = Check(
    name="capacity",
    month="invoice_month",
    sources=(),
    prepared=(("capacity_lines", "groups_with_premiums"), ("daily_bookings",)),
    comparison="reconciled_capacity",
    tables=("capacity_results", "capacity_flags"),
    outcomes=lambda steps: status.get_capacity_outcomes(steps.capacity_flags),
)
SETTLEMENT = Check(
    name="settlement",
    month="settle_start",
    sources=("dispatch_days",),
    prepared=(),
    comparison="settlement_days",
    tables=("settlement_summary", "settlement_days", "settlement_flags"),
    outcomes=lambda steps: status.get_settlement_outcomes(steps.settlement_days),
    payable=gaps.settlement_payable,
)
TRADING_FEE = Check(
    name="trading_fee",
    month="fee_month",
    sources=("dispatch_days", "arrears_lines"),
    prepared=(("fee_daily",), ("hub_nominations",), ("traded_volumes",)),
    comparison="fee_grid",
    tables=("fee_results", "fee_flags", "fee_unmapped_contracts"),
    outcomes=lambda steps: status.get_verdict_outcomes(steps.fee_results),
    without_findings="NO HUB DATA",
)
ENERGY = Check(
    name="energy",
    month="energy_month",
    sources=("arrears_lines", "dispatch_days"),
    prepared=(),
    comparison="energy_differences",
    tables=("energy_results", "energy_flags"),
    outcomes=lambda steps: status.get_verdict_outcomes(steps.energy_verdict),
    without_findings="NO COMPARISON",
)

CHECKS = (CAPACITY, SETTLEMENT, TRADING_FEE, ENERGY)


def run_checks(
    steps_by_check: Mapping[Check, AuditSteps],
    finalize: Callable[[Check, AuditSteps], T],
) -> list[T]:
    """Run the checks concurrently, materializing shared sources and prepared steps before calling ``finalize``."""
    usage_counts = Counter(
        (steps, source)
        for check, steps in steps_by_check.items()
        for source in check.sources
    )

    def run_check(check: Check, steps: AuditSteps) -> T:
        shared_sources = [
            name for name in check.sources if usage_counts[steps, name] > 1
        ]
        steps.keep(*shared_sources)
        run_concurrently(partial(steps.keep, *chain) for chain in check.prepared)
        return finalize(check, steps)

    return run_concurrently(
        partial(run_check, check, steps) for check, steps in steps_by_check.items()
    )
