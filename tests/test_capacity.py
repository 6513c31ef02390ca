"""Capacity tests with hand-calculated expected values. Each case is an account with one bill for April 2024."""

from datetime import date
from enum import IntEnum, auto

import pytest
from pyspark.sql import functions as F

from gastally import Tolerances
from gastally.operators import capacity, deal_book, periods
from tests.builders import invoice_file, line, product_xml, quantity
from tests.compare import group_by_account, to_sorted_tuples


class Case(IntEnum):
    CORRECT = auto()
    ON_THE_LIMIT = auto()
    OVER_THE_LIMIT = auto()
    WRONG_PRICE = auto()
    WITH_PREMIUM = auto()
    WRONG_PREMIUM = auto()
    SOLD_IN_THIRDS = auto()
    SEASONAL = auto()
    NOT_INVOICED = auto()


def make_tariff(quantities, direction="Exit", start="2024-04-01"):
    group = f"{direction} at Interconnection Point"
    return product_xml(
        f"{group} (Firm)",
        line(
            *quantities,
            group=f"{group} - Firm",
            name="Gate",
            detail="Term",
            start=start,
        ),
    )


def make_april_tariff():
    service_fields = {
        "direction": "Exit",
        "rate_type": "LongTerm",
        "contract": "AUC-1+AUC-2",
    }
    return make_tariff(
        [
            quantity(date(2024, 4, day), "2.40", 1000, "0.876", **service_fields)
            for day in range(1, 31)
        ]
    )


def make_monthly_tariff(month):
    billed_quantity = quantity(
        f"{month}-01", 72, 1000, "0.876", direction="Exit", rate_type="LongTerm"
    )
    return make_tariff([billed_quantity], start=f"{month}-01")


def make_premium(amount):
    billed_quantity = quantity(
        "2024-04-01", amount, 1, 1, direction="Exit", contract="AUC-2/AUC-1"
    )
    group = "Auction Premium on Exit at Interconnection Point - Firm"
    return product_xml(
        "Auction Premium",
        line(
            billed_quantity,
            group=group,
            name="Elsewhere",
            detail="PREMIUM",
            start="2024-04-01",
        ),
    )


def make_seasonal_quantity(day, amount=1, qty=1):
    return quantity(day, amount, qty, "0.0048", direction="Entry", rate_type="Season")


def profile(volume, price, start="2024-04-01", end="2024-04-30"):
    return {
        "calculated_profile_volume_kwh": volume,
        "price": price,
        "start_date": start,
        "end_date": end,
    }


def make_monthly_profile(month, volume=672_000):
    return profile(volume, "0.0001", f"{month}-01", f"{month}-28")


def make_daily_profile(day, volume):
    return profile(volume, "0.0002", day, day)


CASES = {
    Case.CORRECT: ([make_april_tariff()], [profile(720_000, "0.0001")]),
    Case.ON_THE_LIMIT: ([make_april_tariff()], [profile(727_200, "0.1")]),
    Case.OVER_THE_LIMIT: ([make_april_tariff()], [profile(734_400, "0.0001")]),
    Case.WRONG_PRICE: ([make_april_tariff()], [profile(720_000, "0.00011")]),
    Case.WITH_PREMIUM: (
        [make_april_tariff(), make_premium(36)],
        [profile(720_000, "0.00015")],
    ),
    Case.WRONG_PREMIUM: (
        [make_april_tariff(), make_premium(40)],
        [profile(720_000, "0.00015")],
    ),
    Case.SOLD_IN_THIRDS: (
        [make_april_tariff()],
        [profile(720, "0.0001")] + [profile(-240, "0.0001")] * 3,
    ),
    Case.SEASONAL: (
        [
            make_tariff(
                [
                    make_seasonal_quantity("2024-04-02", "4.80", 1000),
                    make_seasonal_quantity("2024-04-03", "9.60", 2000),
                ],
                "Entry",
            )
        ],
        [
            make_daily_profile("2024-04-02", 24_000),
            make_daily_profile("2024-04-03", -48_000),
            make_daily_profile("2024-04-04", 24_000),
        ],
    ),
    Case.NOT_INVOICED: (
        [make_april_tariff()],
        [
            profile(720_000, "0.0001"),
            make_daily_profile("2024-04-09", 12),
            make_daily_profile("2024-04-10", 99),
        ],
    ),
}
GATE = {
    "locations": [{"location_id": 1, "location_name": "GATE"}],
    "location_countries": [{"location_id": 1}],
    "routes": [
        {
            "direction": direction,
            "invoice_location": "Gate",
            "book_locations": ["GATE"],
            "route_type": route_type,
        }
        for direction, route_type in (("Exit", "longterm"), ("Entry", "seasonal"))
    ],
}


@pytest.fixture(scope="module")
def steps(steps_from):
    case_profiles = [(case, row) for case, (_, rows) in CASES.items() for row in rows]
    deals = [
        {
            "deal_number": deal_number,
            "account_id": case,
            "deal_start_date": row["start_date"],
            "deal_end_date": row["end_date"],
        }
        for deal_number, (case, row) in enumerate(case_profiles)
    ]
    return steps_from(
        **GATE,
        invoice_files=[
            invoice_file(case, *products, account_id=case)
            for case, (products, _) in CASES.items()
        ],
        deals=deals,
        deal_profiles=[
            row | {"deal_number": deal_number}
            for deal_number, (_, row) in enumerate(case_profiles)
        ],
    ).keep("items", "reconciled_capacity")


@pytest.fixture(scope="module")
def results(steps):
    return group_by_account(steps.capacity_results)


@pytest.fixture(scope="module")
def flags(steps):
    return group_by_account(steps.capacity_flags)


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        (Case.CORRECT, [("Tariff", 1000, 0.876, 72, 0)]),
        (Case.ON_THE_LIMIT, [("Tariff", 1010, 0.876, 72.72, 0.72)]),
        (
            Case.WITH_PREMIUM,
            [("Auction Premium", None, None, 36, 0), ("Tariff", 1000, 0.876, 72, 0)],
        ),
        (Case.SOLD_IN_THIRDS, [("Tariff", None, None, None, None)]),
        (Case.SEASONAL, [("Tariff", 1500, 0.0002, 14.4, 0)]),
    ],
)
def test_expected_values(results, case, expected):
    assert (
        to_sorted_tuples(
            results[case],
            "line_type expected_kwh_h expected_price expected_eur gap_eur",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        (Case.CORRECT, []),
        (Case.ON_THE_LIMIT, []),
        (Case.WITH_PREMIUM, []),
        (Case.SEASONAL, []),
        (Case.OVER_THE_LIMIT, [("capacity rate mismatch [Firm]", 1000, 1020, 2)]),
        (Case.WRONG_PRICE, [("price mismatch [Firm]", 0.876, 0.9636, 10)]),
        (Case.WRONG_PREMIUM, [("auction premium EUR mismatch [Firm]", 40, 36, -10)]),
        (Case.SOLD_IN_THIRDS, [("NO BOOK MATCH [Firm]", 1000, None, None)]),
        (Case.NOT_INVOICED, [("BOOK ONLY [Firm] (not invoiced)", None, 0.5, None)]),
    ],
)
def test_flags(flags, case, expected):
    assert (
        to_sorted_tuples(flags[case], "note invoice_value expected_value gap_pct")
        == expected
    )


def test_higher_tolerance_flags_fewer_mismatches(steps):
    flags = group_by_account(
        capacity.capacity_flags(steps.reconciled_capacity, Tolerances(capacity_pct=2))
    )
    assert Case.OVER_THE_LIMIT not in flags
    assert Case.WRONG_PRICE in flags


def test_seasonal_days_far_from_invoice_month_are_corrections(steps_from):
    bills = [
        invoice_file(
            1,
            make_tariff(
                [
                    make_seasonal_quantity("2024-01-15"),
                    make_seasonal_quantity("2024-03-12"),
                    make_seasonal_quantity("2024-04-08"),
                ],
                "Entry",
            ),
        ),
        invoice_file(2, make_tariff([make_seasonal_quantity("2024-05-02")], "Entry")),
        invoice_file(3, make_april_tariff()),
    ]
    windows_df = periods.seasonal_window(
        steps_from(invoice_files=bills).capacity_periods
    )
    assert to_sorted_tuples(
        windows_df, "invoice_id window_start window_end correction_days scan_start"
    ) == [
        (1, date(2024, 3, 12), date(2024, 4, 8), "2024-01-15", date(2024, 1, 15)),
        (2, date(2024, 3, 10), date(2024, 4, 9), "2024-05-02", date(2024, 3, 10)),
        (3, date(2024, 3, 10), date(2024, 4, 9), "", date(2024, 4, 1)),
    ]


def test_higher_priced_profile_is_selected_only_from_its_end_month(steps_from):
    may_tariff = make_tariff([quantity("2024-05-01", 1, 1, 1)], start="2024-05-01")
    candidate_profiles = [
        profile(1, "0.1"),
        profile(1, "0.1"),
        profile(2, "0.2", end="2024-05-31"),
        profile(3, "0.05"),
    ]
    steps = steps_from(
        **GATE,
        invoice_files=[
            invoice_file(4, make_april_tariff()),
            invoice_file(5, make_april_tariff(), may_tariff),
        ],
        deals=[{"deal_number": 1}],
        deal_profiles=[row | {"deal_number": 1} for row in candidate_profiles],
    )
    assert to_sorted_tuples(steps.pooled_bookings, "invoice_id volume_kwh") == [
        (4, 1),
        (5, 2),
    ]


def test_tenor_and_annualized_price_boundaries(spark):
    start = F.lit(date(2024, 1, 1))
    expected_tenors = {
        360: "Yearly",
        359: "Quarterly",
        85: "Quarterly",
        84: "Monthly",
        27: "Monthly",
        26: "Daily",
    }
    actual_tenors = (
        spark.range(1)
        .select(
            [deal_book.classify_tenor(start, start + days) for days in expected_tenors]
        )
        .first()
    )
    assert list(actual_tenors) == list(expected_tenors.values())

    expected_prices = {"0.1": 0.876, "-0.0001": 0.876, "0.01": 0.0876, "0.009": 78.84}
    annualized_cols = [
        deal_book.annualize_price(F.lit(price).cast("decimal(18,9)")).cast("double")
        for price in expected_prices
    ]
    assert list(spark.range(1).select(annualized_cols).first()) == list(
        expected_prices.values()
    )


def test_top_priced_profile_is_valid_from_end_month_until_superseded(steps_from):
    prices_and_end_dates = [
        ("0.1", "2024-04-30"),
        ("0.2", "2024-04-10"),
        ("0.2", "2024-04-10"),
        ("0.15", "2024-05-31"),
        ("0.3", "2024-06-30"),
        ("0.9", None),
    ]
    profiles = [
        profile(1, price, end=end) | {"deal_number": 1}
        for price, end in prices_and_end_dates
    ]
    steps = steps_from(deals=[{"deal_number": 1}], deal_profiles=profiles, **GATE)
    assert to_sorted_tuples(
        deal_book.select_top_priced_profiles(steps.eligible_profiles),
        "end_date from_month until_month",
    ) == [
        (date(2024, 4, 10), date(2024, 4, 1), date(2024, 6, 1)),
        (date(2024, 6, 30), date(2024, 6, 1), None),
    ]
