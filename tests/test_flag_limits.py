"""Tests for percentages just below, at and just above the rounding midpoint that triggers a flag.

Each case uses its own account.
"""

from decimal import Decimal

from gastally import Tolerances
from gastally.operators.capacity import capacity_flags
from tests.builders import make_constant_prices, invoice_file, quantity
from tests.compare import to_sorted_tuples
from tests.test_capacity import GATE, make_premium, profile, make_tariff
from tests.test_energy import ENTRY_CATEGORY, make_energy_product, make_flow
from tests.test_trading_fee import GAS_DAY, make_trading_fees, trade

EPSILON = Decimal("0.000001")


def make_boundary_cases(kwh):
    return [("3000000", kwh - EPSILON), ("3000000", kwh), ("3000000", kwh + EPSILON)]


def test_energy_day_is_flagged_only_when_rounded_pct_exceeds_tolerance(steps_from):
    cases = [
        *make_boundary_cases(3_787_687_500),
        *make_boundary_cases(3_712_312_500),
        ("3000000.000007", "3787687500.008838"),
    ]
    steps = steps_from(
        invoice_files=[
            invoice_file(
                n,
                make_energy_product(
                    ENTRY_CATEGORY, quantity("2024-01-01", 1, billed_qty, "0.03")
                ),
                account_id=n,
            )
            for n, (billed_qty, _) in enumerate(cases)
        ],
        dispatch=[
            make_flow("BORDER", kwh, account_id=n) for n, (_, kwh) in enumerate(cases)
        ],
        prices=make_constant_prices(30),
    )
    rows = to_sorted_tuples(
        steps.energy_compare.where("inv_qty IS NOT NULL"),
        "account_id qty_diff_pct flag",
    )
    assert [row[1:] for row in rows] == [
        (1, ""),
        (1, ""),
        (1.01, "QTY"),
        (-1.01, "QTY"),
        (-1, ""),
        (-1, ""),
        (1.01, "QTY"),
    ]


def test_fee_day_is_flagged_only_when_rounded_pct_exceeds_tolerance(steps_from):
    cases = [
        *make_boundary_cases(3_030_150_000),
        *make_boundary_cases(2_969_850_000),
        ("3000000.000019", "3030150000.019191"),
    ]
    steps = steps_from(
        invoice_files=[
            invoice_file(n, make_trading_fees(billed_qty, 1), account_id=n)
            for n, (billed_qty, _) in enumerate(cases)
        ],
        trade_feed=[
            trade(f"-{kwh}", None, account_id=n) for n, (_, kwh) in enumerate(cases)
        ],
    )
    rows = to_sorted_tuples(
        steps.fee_compare.where(f"gas_day = '{GAS_DAY}'"), "account_id diff_pct flag"
    )
    assert [row[1:] for row in rows] == [
        (1, ""),
        (1, ""),
        (1.01, "EXIT"),
        (-1.01, "EXIT"),
        (-1, ""),
        (-1, ""),
        (1.01, "EXIT"),
    ]


def test_capacity_and_premiums_are_flagged_only_when_rounded_pct_exceeds_tolerance(
    steps_from,
):
    pairs = [
        ("30000000", f"30300{suffix}") for suffix in ("149.99", "150", "150.01")
    ] + [("30000019.99", "30300170.19")]
    cases = [(billed, 0, 720 * Decimal(booked), "0.0001") for billed, booked in pairs]
    cases += [(0, billed, 1000 * Decimal(booked), "0.001") for billed, booked in pairs]

    def make_bill(account_id, kwh_h, premium_eur):
        billed_quantity = quantity(
            "2024-04-01",
            1,
            kwh_h,
            "0.876",
            direction="Exit",
            rate_type="LongTerm",
            contract="AUC-1",
        )
        return invoice_file(
            account_id,
            make_tariff([billed_quantity]),
            make_premium(premium_eur),
            account_id=account_id,
        )

    steps = steps_from(
        invoice_files=[make_bill(n, *case[:2]) for n, case in enumerate(cases)],
        deals=[{"account_id": n, "deal_number": n} for n in range(len(cases))],
        deal_profiles=[
            profile(*case[2:]) | {"deal_number": n} for n, case in enumerate(cases)
        ],
        **GATE,
    ).keep("reconciled_capacity")
    assert to_sorted_tuples(steps.capacity_flags, "account_id gap gap_pct note") == [
        (2, 300150.01, 1.001, "capacity rate mismatch [Firm]"),
        (3, 300150.2, 1.001, "capacity rate mismatch [Firm]"),
        (6, 300150.01, 1.001, "auction premium EUR mismatch [Firm]"),
        (7, 300150.2, 1.001, "auction premium EUR mismatch [Firm]"),
    ]
    strict_flags_df = capacity_flags(
        steps.reconciled_capacity, Tolerances(capacity_pct="0.999")
    )
    assert to_sorted_tuples(strict_flags_df.where("gap_pct = 1"), "account_id") == [
        (0,),
        (1,),
        (4,),
        (5,),
    ]
