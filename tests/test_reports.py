"""Tests for reports on gaps in check coverage. Expected values are calculated by hand from each report's intent."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from gastally.operators import hub, revisions
from gastally.queries import capacity, energy, reports, trading_fee
from tests.builders import (
    make_constant_prices,
    invoice_file,
    line,
    product_xml,
    quantity,
    make_settlement_file,
)
from tests.compare import to_sorted_tuples

JANUARY_DAYS = [date(2024, 1, day) for day in range(1, 32)]


def make_trading_fees(*days, ways=("Entry", "Exit")):
    quantities = [
        quantity(day, "1.95", 1000, "0.00195", direction=direction)
        for day in days
        for direction in ways
    ]
    return product_xml(
        "Hub", line(*quantities, group="ZTP Trading", name="Variable Fee")
    )


def make_energy_charge(category, amount):
    return product_xml(
        "Energy",
        line(
            quantity("2024-01-05", amount, 1, 1), group=category, name="Energy in Cash"
        ),
    )


def make_capacity_charge(
    point, amount, contract=None, detail="Term", up=1, direction="Exit"
):
    billed_quantity = quantity(
        "2024-04-01",
        amount,
        1,
        up,
        direction=direction,
        rate_type="LongTerm",
        contract=contract,
    )
    group = "Exit at Interconnection Point"
    return product_xml(
        f"{group} (Firm)",
        line(
            billed_quantity,
            group=f"{group} - Firm",
            name=point,
            detail=detail,
            start="2024-04-01",
        ),
    )


def make_premium(point, amount, contract, **kwargs):
    return make_capacity_charge(point, amount, contract, "Premium", **kwargs)


def make_hub_sales(*days):
    sales = [
        {"gas_day": day, "location_id": "ZTPH", "nomination": -1_000_000}
        for day in days
    ]
    return {"dispatch": sales, "shipper_mapping": [{}]}


def test_prior_month_line_does_not_mark_billed_month_as_unbilled(spark, inputs_from):
    bill = invoice_file(1, make_trading_fees("2023-12-31", *JANUARY_DAYS))
    inputs = inputs_from(
        invoice_files=[bill],
        **make_hub_sales(
            "2023-12-30", "2023-12-31", *JANUARY_DAYS, "2024-02-01", "2024-02-02"
        ),
    )
    assert to_sorted_tuples(
        reports.unbilled_months(spark, inputs.folder),
        "check_name check_month days accrued_eur",
    ) == [
        ("trading_fee", "2023-12", 1, Decimal("3.90")),
        ("trading_fee", "2024-02", 2, Decimal("7.80")),
    ]


def test_selfbilled_sale_is_excluded_from_accruals(spark, inputs_from):
    allocations = [
        {
            "gas_day": day,
            "location_id": "MILL",
            "preliminary_allocation": -900,
            "final_allocation": -700,
        }
        for day in JANUARY_DAYS[:2]
    ]
    selfbill = make_settlement_file(
        1, "selfbill", quantity(JANUARY_DAYS[0], 6, 200, "0.03"), start="2024-03-01"
    )
    inputs = inputs_from(
        invoice_files=[selfbill],
        dispatch=allocations,
        sites=[{"site_code": "MILL"}],
        prices=make_constant_prices(30),
    )
    accruals_df = reports.unbilled_months(spark, inputs.folder).where(
        "check_name = 'settlement'"
    )
    assert to_sorted_tuples(accruals_df, "days accrued_eur") == [(1, -6)]


def test_premiums_not_compared_exactly_once_are_reported(spark, inputs_from):
    tariffs = [
        make_capacity_charge(point, 1, contract)
        for point, contract in zip("ABCD", ["AUC-1", "AUC-2", "AUC-3", "AUC-3"])
    ]
    premiums = [
        make_premium("A", 10, "AUC-1"),
        make_premium("A", 20, "AUC-1", direction=None),
        make_premium("B", -30, "AUC-2"),
        make_premium("C", 40, "AUC-3"),
        make_premium("E", 50, "AUC-9"),
    ]
    folder = inputs_from(invoice_files=[invoice_file(1, *tariffs, *premiums)]).folder
    assert to_sorted_tuples(
        capacity.misattributed_premiums(spark, folder),
        "auction_eur tariff_groups reason",
    ) == [
        (-30, 1, "not positive"),
        (20, 0, "no key"),
        (40, 2, "several groups"),
        (50, 0, "no group"),
    ]


def test_every_billed_amount_is_compared_or_reported(spark, inputs_from):
    checked_charges = [
        make_capacity_charge("A", 1, "AUC-1"),
        make_premium("A", 2, "AUC-1"),
        make_energy_charge("Exit at Domestic Point", 4),
        make_trading_fees(JANUARY_DAYS[4]),
    ]
    unchecked_charges = [
        make_energy_charge("Exit at Storage Point", 8),
        make_energy_charge(" Exit at Domestic Point", 16),
        make_trading_fees(JANUARY_DAYS[5], ways=[None]),
        make_capacity_charge("B", 32, direction=None),
        product_xml("Metering", line(quantity(JANUARY_DAYS[0], 64, 1, 64))),
        make_premium("B", 128, "AUC-9"),
        make_trading_fees(JANUARY_DAYS[6], ways=["Exit"]),
        make_trading_fees("2024-02-01"),
    ]
    folder = inputs_from(
        invoice_files=[invoice_file(1, *checked_charges, *unchecked_charges)],
        **make_hub_sales(JANUARY_DAYS[4]),
    ).folder

    def sum_eur(query, column):
        return sum(
            Decimal(str(value))
            for (value,) in query(spark, folder).select(column).collect()
        )

    assert to_sorted_tuples(
        reports.unchecked_charges(spark, folder), "amount_eur category reason"
    ) == [
        (Decimal("1.95"), "ZTP Trading", "no direction"),
        (8, "Exit at Storage Point", "unknown category"),
        (16, " Exit at Domestic Point", "unknown category"),
        (32, "Exit at Interconnection Point - Firm", "no key"),
        (64, None, "no check"),
    ]
    check_queries = (
        capacity.capacity_compare,
        capacity.premium_compare,
        trading_fee.fee_verdict,
        energy.energy_summary,
    )
    report_columns = [
        (reports.unchecked_charges, "amount_eur"),
        (reports.out_of_period_lines, "amount_eur"),
        (capacity.misattributed_premiums, "auction_eur"),
        (trading_fee.fee_blind_spots, "one_sided_eur"),
    ]
    ledger = dict(
        to_sorted_tuples(
            reports.billed_euro_ledger(spark, folder), "outcome amount_eur"
        )
    )
    assert ledger == {
        "capacity": 3,
        "energy": 4,
        "trading_fee": Decimal("3.9"),
        "dropped": Decimal("191.8"),
        "no check": 64,
    }
    assert sum(sum_eur(query, "invoice_eur") for query in check_queries) == Decimal(
        "10.9"
    )
    assert (
        sum(sum_eur(*report) for report in report_columns)
        == ledger["dropped"] + ledger["no check"]
    )


def test_usual_tariff_is_most_common_across_distinct_accounts(spark, inputs_from):
    billed_tariffs = [
        (1, "A", 2),
        (2, "A", 2),
        *[(3, "A", "2.1")] * 3,
        (4, "A", "2.01"),
        (5, "A", 0),
        (6, "A", "25.6"),
        (1, "B", 5),
        (2, "B", 4),
    ]
    bills = [
        invoice_file(
            i, make_capacity_charge(point, 1, up=unit_price), account_id=account
        )
        for i, (account, point, unit_price) in enumerate(billed_tariffs)
    ]
    peer_check_df = capacity.tariff_peer_check(
        spark, inputs_from(invoice_files=bills).folder
    )
    assert to_sorted_tuples(
        peer_check_df, "location account_id accounts usual_tariff gap_pct status"
    ) == [
        ("A", 1, 6, 2, 0, "OK"),
        ("A", 2, 6, 2, 0, "OK"),
        *[("A", 3, 6, 2, -4.762, "MISMATCH")] * 3,
        ("A", 4, 6, 2, -0.498, "OK"),
        ("A", 5, 6, 2, None, "MISMATCH"),
        ("A", 6, 6, 2, -92.188, "MISMATCH"),
        ("B", 1, 2, 4, -20, "NO REFERENCE"),
        ("B", 2, 2, 4, 0, "NO REFERENCE"),
    ]


def test_anomalies_rank_by_magnitude_even_for_rare_charge_types_and_include_sign_errors(
    spark, inputs_from
):
    def make_charge_line(name, *values):
        return line(
            *[
                quantity(JANUARY_DAYS[0], amount, qty, unit_price)
                for amount, qty, unit_price in values
            ],
            name=name,
        )

    normal_charge = (30, 1000, "0.03")
    lines_by_account = {
        1: [
            make_charge_line(
                "Meter",
                (3 * 10**9, 1000, 3_000_000),
                (3 * 10**6, 1000, 3000),
                (3000, 1000, 3),
                (30, -1000, "0.03"),
                *[normal_charge] * 60,
            )
        ],
        2: [
            make_charge_line("Once", (10**7, 10**4, 1000)),
            make_charge_line("Once too", (900, 10**4, "0.09")),
            make_charge_line("Once more", normal_charge),
        ],
        3: [
            make_charge_line("Few", (30_000, 1000, 30), normal_charge, normal_charge),
            make_charge_line(
                "Few too", (90, 1000, "0.09"), normal_charge, normal_charge
            ),
        ],
        4: [
            make_charge_line(
                "Cents", ("0.60", 10, "0.0304"), *[("0.30", 10, "0.0304")] * 30
            )
        ],
    }
    bills = [
        invoice_file(account, product_xml("Services", *lines), account_id=account)
        for account, lines in lines_by_account.items()
    ]
    scores_df = reports.charge_anomaly_scores(
        spark, inputs_from(invoice_files=bills).folder
    )
    assert to_sorted_tuples(
        scores_df.where("is_unusual"), "account_id anomaly_rank line_ord"
    ) == [
        *[(1, rank, rank) for rank in (1, 2, 3, 4)],
        *[(2, rank, rank) for rank in (1, 2, 3)],
        *[(3, 1, 1), (3, 2, 4), (4, 1, 1)],
    ]
    assert to_sorted_tuples(scores_df.where("qty < 0"), "reason") == [("sign",)]


def test_skewed_delivery_hour_versions_are_pruned_before_sorting(spark, steps_from):
    start = datetime(2024, 5, 1)
    received_times = [
        start + timedelta(seconds=seconds) for seconds in (10, 70.5, 71, 200)
    ]
    bills = [
        invoice_file(
            invoice_id, make_trading_fees(JANUARY_DAYS[4]), received_at=received_at
        )
        for invoice_id, received_at in enumerate(received_times)
    ]
    versions = [
        {
            "delivery_time": "2024-01-05 10:00",
            "enqueued_time": start + timedelta(milliseconds=10 * i),
            "quantity": i,
        }
        for i in range(30_001)
    ]
    steps = steps_from(invoice_files=bills, trade_feed=versions)
    revisions_df = trading_fee.feed_revisions_after_billing(spark, steps.inputs.folder)
    assert to_sorted_tuples(revisions_df, "known_kwh current_kwh") == [
        (known_kwh, 30_000) for known_kwh in (1000, 7050, 7100, 20_000)
    ]
    fee_bills_df = revisions.get_fee_bills(
        steps.fee_daily, steps.inputs["invoice_files"]
    )
    assert (
        revisions.compute_revision_deltas(steps.hub_trades, fee_bills_df).count() < 10
    )


def test_monthly_join_limits_fan_out_for_contract_with_many_mappings(steps_from):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(730)]
    mapping = [
        {"valid_from": day, "valid_to": day, "shipper_code": str(day)}
        for day in days[:-40]
    ]
    steps = steps_from(**make_hub_sales(*days) | {"shipper_mapping": mapping})
    assert to_sorted_tuples(steps.dispatched_volumes, "gas_day shipper_code") == [
        (day, str(day)) for day in days[:-40]
    ]
    assert to_sorted_tuples(steps.mapping_problems, "gas_day problem") == [
        (day, "out_of_range") for day in days[-40:]
    ]
    assert hub._join_by_month(
        steps.hub_nominations, steps.hub_mapping, "left"
    ).count() <= 32 * len(days)


def test_dispatch_days_aggregate_hourly_rows_for_home_country(steps_from):
    base_row = {
        "gas_day": JANUARY_DAYS[0],
        "location_id": "MILL",
        "nomination": "-1.75",
        "preliminary_allocation": "0.000001",
    }
    overrides = [
        {"gas_hour": 2, "nomination": "0.5"},
        {"contract_id": None},
        {"country": "NL"},
        {"balancing_country": None},
        {"gas_day": None},
    ]
    daily_df = steps_from(
        dispatch=[base_row, base_row, *[base_row | override for override in overrides]]
    ).dispatch_days
    assert to_sorted_tuples(
        daily_df, "contract_id nomination preliminary_allocation final_allocation"
    ) == [
        (None, Decimal("-1.75"), Decimal("0.000001"), None),
        ("C1", -3, Decimal("0.000003"), None),
    ]
