"""Energy-in-cash tests with hand-calculated expected values, for January 2024 at a spot price of 30 EUR/MWh."""

from datetime import date
from enum import IntEnum, auto

import pytest

from gastally.functions.exact import cast_high_precision_to_double
from tests.builders import (
    make_constant_prices,
    invoice_file,
    line,
    product_xml,
    quantity,
)
from tests.compare import to_sorted_tuples

JANUARY_DAYS = [date(2024, 1, day) for day in range(1, 32)]
ENTRY_CATEGORY = "Entry at Interconnection Point"


class Case(IntEnum):
    """Billing scenario for the first day of the month; all other days are billed correctly."""

    CORRECT = auto()
    NOT_BILLED = auto()
    NEITHER_FLOW_NOR_LINE = auto()
    BILLED_AS_ZERO = auto()
    PRICE_ON_THE_LIMIT = auto()
    ALL_WRONG = auto()
    UNKNOWN_CATEGORY = auto()


def make_energy_product(category, *quantities):
    return product_xml(
        "Energy", line(*quantities, group=category, name="Energy in Cash")
    )


def make_flow(location_id, kwh, day=JANUARY_DAYS[0], **overrides):
    return {
        "gas_day": day,
        "location_id": location_id,
        "preliminary_allocation": kwh,
    } | overrides


@pytest.fixture(scope="module")
def steps(steps_from):
    correct_values = (24, 800, "0.03")
    first_day_values = {
        Case.CORRECT: correct_values,
        Case.BILLED_AS_ZERO: (0, 0, "0.03"),
        Case.PRICE_ON_THE_LIMIT: (24, 800, "0.030001"),
        Case.ALL_WRONG: (40, 1000, "0.04"),
    }

    def make_bill(case):
        quantities = [quantity(day, *correct_values) for day in JANUARY_DAYS[1:]]
        quantities += (
            [quantity(JANUARY_DAYS[0], *first_day_values[case])]
            if case in first_day_values
            else []
        )
        return invoice_file(
            case,
            make_energy_product(
                "Storage" if case is Case.UNKNOWN_CATEGORY else ENTRY_CATEGORY,
                *quantities,
            ),
            account_id=case,
        )

    flows = [
        make_flow("EAST", 1_000_000, day, account_id=case)
        for case in Case
        for day in (
            JANUARY_DAYS[1:] if case is Case.NEITHER_FLOW_NOR_LINE else JANUARY_DAYS
        )
    ]
    return steps_from(
        invoice_files=list(map(make_bill, Case)),
        dispatch=flows,
        prices=make_constant_prices(30),
    ).keep("energy_differences")


def test_flags(steps):
    assert to_sorted_tuples(steps.energy_flags, "account_id flag qty_diff_pct") == [
        (Case.NOT_BILLED, "PRICE", None),
        (Case.BILLED_AS_ZERO, "QTY", None),
        (Case.PRICE_ON_THE_LIMIT, "PRICE", 0),
        (Case.ALL_WRONG, "QTY PRICE", -20),
    ]


def test_verdicts(steps):
    assert to_sorted_tuples(
        cast_high_precision_to_double(steps.energy_results),
        "account_id eur_diff price_match verdict",
    ) == [
        (Case.CORRECT, 0, True, "VERIFIED"),
        (Case.NOT_BILLED, 24, False, "REVIEW REQUIRED"),
        (Case.NEITHER_FLOW_NOR_LINE, 0, False, "REVIEW REQUIRED"),
        (Case.BILLED_AS_ZERO, 24, True, "REVIEW REQUIRED"),
        (Case.PRICE_ON_THE_LIMIT, 0, False, "REVIEW REQUIRED"),
        (Case.ALL_WRONG, -16, False, "REVIEW REQUIRED"),
        (Case.UNKNOWN_CATEGORY, None, None, "No comparison"),
    ]


def test_flows_are_netted_per_location_before_entry_exit_classification(steps_from):
    steps = steps_from(
        invoice_files=[
            invoice_file(
                1,
                make_energy_product(ENTRY_CATEGORY, quantity(JANUARY_DAYS[0], 1, 1, 1)),
            )
        ],
        sites=[
            {"site_code": "MILL"},
            {"site_code": "LINK", "site_kind": "hub_internal"},
        ],
        dispatch=[
            make_flow("EAST", 1_200_000),
            make_flow("EAST", -200_000, contract_id="C2"),
            make_flow("WEST", -250_000),
            make_flow("WEST", 900_000, contract_type="Swap"),
            make_flow("MILL", -500_000, contract_type=None),
            make_flow("LINK", 700_000),
            make_flow("EAST", 700_000, balancing_country="LU"),
        ],
    )
    assert to_sorted_tuples(
        steps.energy_expected.where("flow_kwh != 0"),
        "category expected_qty expected_price",
    ) == [
        (ENTRY_CATEGORY, 800, None),
        ("Exit at Domestic Point", 400, None),
        ("Exit at Interconnection Point", 200, None),
    ]
