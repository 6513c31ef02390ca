"""Tests for capacity values just below, at and just above a rounding midpoint, which doubles cannot distinguish."""

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gastally.functions.exact import rounded_percent
from gastally.operators import capacity
from tests.builders import invoice_file, quantity
from tests.compare import group_by_account
from tests.test_capacity import GATE, make_premium, profile, make_tariff

# Volumes in kWh: a tiny perturbation, and a base volume of 1,000,000 kWh/h over the 720 hours of April.
HAIR, BULK = "0.000001", 720_000_000


def make_rounding_boundary_cases(*profiles):
    """Return three variants of the profiles: perturbed at a lower price, unchanged, and perturbed at a higher price."""
    perturbations = [
        [profile(HAIR, price), profile(f"-{HAIR}", price)]
        for price in ("0.00009", "0.00012")
    ]
    return [
        [*profiles, *perturbations[0]],
        list(profiles),
        [*profiles, *perturbations[1]],
    ]


# Profile sets and expected results per column. The unrounded midpoints are 0.8760005475, 72000.045 and 0.0025.
CASES = {
    "expected_price": (
        make_rounding_boundary_cases(
            profile(15 * BULK, "0.0001"), profile(BULK, "0.000100001")
        ),
        [0.876000547, 0.876000548, 0.876000548],
    ),
    "expected_eur": (
        make_rounding_boundary_cases(
            profile(BULK * 15 // 16, "0.0001"), profile(BULK // 16, "0.000100001")
        ),
        [72000.04, 72000.04, 72000.05],
    ),
    "price_gap_pct": (
        make_rounding_boundary_cases(
            profile(BULK, "0.0001"), profile(BULK, "0.000100005")
        ),
        [0.002, 0.002, 0.003],
    ),
}
UNEVEN_PROFILES = [
    profile(369_439 * 720, "0.000912347"),
    profile(381_516 * 720, "0.001034561"),
]
PROFILE_SETS = [
    *(
        profile_set
        for profile_sets, _ in CASES.values()
        for profile_set in profile_sets
    ),
    UNEVEN_PROFILES,
    *CASES["expected_eur"][0],
]
WITH_PREMIUM = range(len(PROFILE_SETS) - 3, len(PROFILE_SETS))


@pytest.fixture(scope="module")
def steps(steps_from):
    tariff = make_tariff(
        [
            quantity(
                "2024-04-01",
                72,
                1000,
                "0.876",
                direction="Exit",
                rate_type="LongTerm",
                contract="AUC-1",
            )
        ]
    )
    deals = [
        (account, 10 * account + i, row)
        for account, profile_set in enumerate(PROFILE_SETS)
        for i, row in enumerate(profile_set)
    ]
    return steps_from(
        invoice_files=[
            invoice_file(
                n, tariff, make_premium(1) if n in WITH_PREMIUM else "", account_id=n
            )
            for n in range(len(PROFILE_SETS))
        ],
        deals=[
            {"account_id": account, "deal_number": deal_number}
            for account, deal_number, _ in deals
        ],
        deal_profiles=[
            row | {"deal_number": deal_number} for _, deal_number, row in deals
        ],
        **GATE,
    ).keep("reconciled_capacity")


def test_prices_amounts_and_percentages_are_rounded_from_exact_values(steps):
    rows_by_account = group_by_account(
        capacity.capacity_compare(steps.reconciled_capacity)
    )
    for case_index, (column, (_, expected)) in enumerate(CASES.items()):
        assert [
            rows_by_account[3 * case_index + offset][0][column] for offset in range(3)
        ] == expected
    assert (
        rows_by_account[PROFILE_SETS.index(UNEVEN_PROFILES)][0].expected_price
        == 8.536065793
    )


def test_premiums_are_rounded_from_exact_values(steps):
    rows_by_account = group_by_account(
        capacity.premium_compare(steps.reconciled_capacity)
    )
    assert [rows_by_account[account][0].expected_eur for account in WITH_PREMIUM] == [
        71928.04,
        71928.04,
        71928.05,
    ]


def test_rounded_percent_is_exact_for_decimals(spark):
    pairs = [
        (Decimal(midpoint) + offset * Decimal("1e-9"), Decimal(denominator))
        for midpoint in (4500, -13500)
        for offset in (-1, 0, 1)
        for denominator in (9e8, -9e8)
    ]
    pairs += [(Decimal("999999999"), Decimal("1e-9")), (Decimal(0), Decimal(-3))]
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), Decimal(0))], "part decimal(19,9), whole decimal(18,9)"
    )
    actual = [
        value
        for (value,) in df.select(
            rounded_percent(F.col("part"), F.col("whole"), 3)
        ).collect()
    ]
    assert actual[:-1] == pytest.approx(
        [float(round(100 * Fraction(a) / Fraction(b), 3)) for a, b in pairs], rel=1e-15
    )
    assert actual[-1] is None
