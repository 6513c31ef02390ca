"""Save the intermediate tables for selected bills as supporting evidence for a dispute."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastally.config import AuditConfig
from gastally.functions.exact import cast_high_precision_to_double
from gastally.operators import bookings, settlement, tariffs, trading_fee
from gastally.operators.lines import BILL_KEY
from gastally.plans.checks import (
    CAPACITY,
    CHECKS,
    ENERGY,
    SETTLEMENT,
    TRADING_FEE,
    Check,
    run_checks,
)
from gastally.plans.ingest import require_bills
from gastally.plans.selection import select_bills
from gastally.plans.steps import AuditSteps
from gastally.session import run_concurrently
from gastally.sinks.store import RECEIVED_MONTH, WORKPAPERS, Store, with_period
from gastally.sources.tables import Inputs
from gastally.storage import ScratchSpace


class Sheet(NamedTuple):
    check: Check
    control: str
    """The column summed for the control total, used to verify that a copy of the sheet is complete."""
    rows: Callable[[AuditSteps], DataFrame]


SHEETS = {
    "tariff_summary": Sheet(
        CAPACITY,
        "tariff_eur",
        lambda steps: tariffs.tariff_summary(steps.capacity_scope),
    ),
    "auction_summary": Sheet(
        CAPACITY,
        "auction_eur",
        lambda steps: tariffs.auction_summary(steps.capacity_scope),
    ),
    "deal_listing": Sheet(
        CAPACITY,
        "volume_kwh",
        lambda steps: bookings.list_deals(steps.stage(steps.pooled_bookings)),
    ),
    "capacity_check": Sheet(
        CAPACITY, "expected_eur", lambda steps: steps.capacity_results
    ),
    "capacity_flags": Sheet(
        CAPACITY, "expected_value", lambda steps: steps.capacity_flags
    ),
    "settlement_daily": Sheet(
        SETTLEMENT,
        "amount_eur",
        lambda steps: settlement.settlement_daily(
            steps.selfbill_pairs, steps.settled_days
        ),
    ),
    "settlement_compare": Sheet(
        SETTLEMENT, "qty_diff_kwh", lambda steps: steps.settlement_days.drop("flag")
    ),
    "settlement_flags": Sheet(
        SETTLEMENT, "eur_diff", lambda steps: steps.settlement_flags
    ),
    "fee_daily": Sheet(TRADING_FEE, "total_amount_eur", lambda steps: steps.fee_daily),
    "net_positions": Sheet(
        TRADING_FEE,
        "net_kwh",
        lambda steps: trading_fee.get_billed_positions(
            steps.fee_grid, steps.net_positions
        ),
    ),
    "fee_compare": Sheet(TRADING_FEE, "expected_mwh", lambda steps: steps.fee_compare),
    "energy_compare": Sheet(
        ENERGY,
        "expected_amount",
        lambda steps: steps.energy_compare.drop("invoice_qty", "invoice_eur"),
    ),
}


def save_workpapers(
    inputs: Inputs,
    store: Store,
    file_names: Mapping[int, str] | None = None,
    config: AuditConfig | None = None,
) -> DataFrame:
    """Save the sheets of one bill per account as ``workpapers/<sheet>``, and return their control totals.

    ``file_names`` selects the bills as in ``audit_selected``. Existing sheets for those bills are overwritten;
    the sheets of other bills and the audit result tables are left unchanged.
    """
    with ScratchSpace(inputs.spark) as scratch:
        selected_inputs = select_bills(inputs, file_names, scratch)
        require_bills(inputs["invoice_files"])
        steps = AuditSteps(selected_inputs, config, scratch).keep("items").only_billed()
        bills = with_period(steps.bills, RECEIVED_MONTH).selectExpr(
            *BILL_KEY, "file_name AS invoice_file", RECEIVED_MONTH
        )
        bills = ScratchSpace(inputs.spark).stage(bills, "bills")

        def save_sheet(name: str) -> None:
            sheet_df = cast_high_precision_to_double(SHEETS[name].rows(steps)).join(
                bills, list(BILL_KEY)
            )
            store.table(f"{WORKPAPERS}/{name}").replace(
                sheet_df, bills.select("invoice_id")
            )

        def save_check_sheets(check: Check, _steps: AuditSteps) -> None:
            steps.keep(check.comparison)
            run_concurrently(
                partial(save_sheet, name)
                for name, sheet in SHEETS.items()
                if sheet.check is check
            )

        run_checks(dict.fromkeys(CHECKS, steps), save_check_sheets)
    return _compute_control_totals(store, bills)


def _compute_control_totals(store: Store, bills: DataFrame) -> DataFrame:
    """Return the row count, flagged row count and sum of absolute control values per bill and saved sheet."""

    def read_control_values(name: str) -> DataFrame:
        sheet_df = store.read(f"{WORKPAPERS}/{name}")
        remark = F.concat_ws(
            "", *[column for column in ("flag", "note") if column in sheet_df.columns]
        )
        control = F.abs(SHEETS[name].control).cast("double")
        return sheet_df.select(
            "invoice_id",
            F.lit(name).alias("sheet"),
            remark.alias("remark"),
            control.alias("control"),
        )

    totals = reduce(
        DataFrame.union,
        run_concurrently(partial(read_control_values, name) for name in SHEETS),
    )
    totals = totals.groupBy("invoice_id", "sheet").agg(
        F.count("*").alias("saved_rows"),
        F.count_if(F.col("remark") != "").alias("flagged_rows"),
        F.sum("control").alias("control_total"),
    )
    bill_sheets = bills.select(*BILL_KEY, F.explode(F.lit(list(SHEETS))).alias("sheet"))
    return (
        bill_sheets.join(totals, ["invoice_id", "sheet"], "left")
        .fillna(0)
        .select(*bill_sheets.columns, *totals.columns[2:])
    )
