"""Trading fee tests with hand-calculated results. Each account sells 2,000 MWh net on 5 January 2024."""

from datetime import date
from enum import IntEnum, auto

import pytest

from gastally.functions.exact import cast_high_precision_to_double
from gastally.operators import hub, trading_fee
from gastally.queries.trading_fee import feed_revisions_after_billing
from tests.builders import invoice_file, line, product_xml, quantity
from tests.compare import group_by_account, to_sorted_tuples

GAS_DAY = "2024-01-05"


class Case(IntEnum):
    CORRECT = auto()
    ONE_PERCENT_OFF = auto()
    NOTHING_INVOICED = auto()
    EXIT_ONLY = auto()
    OTHER_MONTH = auto()


def make_trading_fees(mwh, eur, ways=("Entry", "Exit"), day=GAS_DAY):
    billed_quantities = [
        quantity(day, eur, mwh, "0.00195", direction=direction) for direction in ways
    ]
    return product_xml(
        "Hub Services",
        line(*billed_quantities, group="ZTP Trading", name="Variable Fee"),
    )


def trade(kwh, enqueued_time, **overrides):
    return {
        "delivery_time": f"{GAS_DAY} 23:00",
        "enqueued_time": enqueued_time,
        "quantity": kwh,
    } | overrides


@pytest.fixture(scope="module")
def steps(steps_from):
    fees_by_case = {
        Case.CORRECT: make_trading_fees(2000, "3.90"),
        Case.ONE_PERCENT_OFF: make_trading_fees(2000, "3.90"),
        Case.NOTHING_INVOICED: make_trading_fees(0, 0),
        Case.EXIT_ONLY: make_trading_fees(2500, "4.875", ["Exit"]),
        Case.OTHER_MONTH: make_trading_fees(2000, "3.90", day="2024-02-05"),
    }
    trades = [
        trade(1_000_000, "2024-02-01"),
        trade(5, "2024-01-06"),
        trade(500_000, None, shippercode="S2"),
    ]
    extra_sale = trade(-20_000, None, shippercode="S3", account_id=Case.ONE_PERCENT_OFF)
    return steps_from(
        invoice_files=[
            invoice_file(case, fees_xml, account_id=case)
            for case, fees_xml in fees_by_case.items()
        ],
        dispatch=[
            {
                "account_id": case,
                "gas_day": GAS_DAY,
                "location_id": "ZTPH",
                "nomination": -3_000_000,
            }
            for case in Case
        ],
        shipper_mapping=[{"account_id": case} for case in Case],
        trade_feed=[row | {"account_id": case} for case in Case for row in trades]
        + [extra_sale],
    ).keep("fee_grid")


def test_verdicts(steps):
    columns = "account_id qty_diff_pct expected_eur eur_diff days_flagged double_charge_confirmed verdict"
    assert to_sorted_tuples(
        cast_high_precision_to_double(steps.fee_results), columns
    ) == [
        (Case.CORRECT, 0, 7.8, 0, 0, True, "VERIFIED"),
        (Case.ONE_PERCENT_OFF, 1, 7.878, 0.078, 0, True, "REVIEW REQUIRED"),
        (Case.NOTHING_INVOICED, 0, 7.8, 7.8, 0, True, "VERIFIED"),
        (Case.EXIT_ONLY, -20, 0, 0, 1, False, "REVIEW REQUIRED"),
    ]


def test_blind_spots_report_uninvoiced_volume_and_one_sided_fees(steps):
    blind_spots_by_account = group_by_account(
        cast_high_precision_to_double(
            trading_fee.find_fee_blind_spots(steps.fee_grid, steps.rates)
        )
    )
    columns = "uninvoiced_mwh one_sided_eur rate_matches_config"
    assert to_sorted_tuples(blind_spots_by_account[Case.NOTHING_INVOICED], columns) == [
        (2000, 0, True)
    ]
    assert to_sorted_tuples(blind_spots_by_account[Case.EXIT_ONLY], columns) == [
        (0, 4.875, False)
    ]


def test_shipper_mapping_must_be_valid_at_start_of_calendar_day(steps_from):
    steps = steps_from(
        dispatch=[
            {"gas_day": date(2024, 1, day), "location_id": "ZTPH", "nomination": day}
            for day in (1, 2, 3, 4)
        ],
        shipper_mapping=[
            {"valid_from": "2024-01-01 06:00", "valid_to": "2024-01-03"},
            {"valid_from": "2024-01-03", "valid_to": "2024-01-03 06:00"},
            {"valid_from": "2024-01-04", "shipper_code": None},
        ],
    )
    assert to_sorted_tuples(steps.net_positions, "gas_day net_kwh") == [
        (date(2024, 1, 2), 2),
        (date(2024, 1, 3), 6),
    ]
    problems_df = hub.summarize_unmapped_contracts(steps.mapping_problems)
    assert to_sorted_tuples(problems_df, "problem volume_kwh") == [
        ("out_of_range", 1),
        ("overlap", 3),
        ("unmapped", 4),
    ]


def test_revisions_use_trade_feed_as_of_invoice_receipt(spark, inputs_from):
    receipt_times = [
        "2024-01-31",
        "2024-02-01",
        "2024-03-01 08:00",
        "2024-03-01 10:00",
        "2024-06-01",
    ]
    inputs = inputs_from(
        invoice_files=[
            invoice_file(invoice_id, make_trading_fees(1, 1), received_at=received_at)
            for invoice_id, received_at in enumerate(receipt_times)
        ],
        trade_feed=[
            trade(10, "2024-02-01"),
            trade(20, "2024-03-01 09:00"),
            trade(10, "2024-04-01"),
        ],
    )
    revisions_df = feed_revisions_after_billing(spark, inputs.folder)
    assert to_sorted_tuples(
        revisions_df, "invoice_id revised_hours known_kwh current_kwh"
    ) == [(0, 1, 0, 10), (3, 1, 20, 10)]
