"""Reference implementation of the two charges billed in arrears: the trading fee and energy in cash."""

from datetime import datetime, time
from fractions import Fraction
from functools import cached_property

from tests.brute_force.rows import (
    BILL_KEY,
    distinct,
    exceeds_tolerance,
    first,
    groups,
    index,
    subtract_or_none,
    nulls_first_key,
    pct,
    remaining_days_in_month,
    round_or_none,
    times,
    total,
    sum_or_none,
    values,
)
from tests.brute_force.settlement import DAY_KEY

TRADE_HOUR_KEY = "account_id counterparty shippercode delivery_time"
BILL_MONTH_KEY = f"{BILL_KEY} check_month"
FEE_SUM_COLUMNS = (
    "entry_qty_mwh",
    "exit_qty_mwh",
    "entry_amount_eur",
    "exit_amount_eur",
    "total_amount_eur",
)
FEE_LABELS = {
    "category": "ZTP Trading",
    "line_type": "Variable Trading Fee",
    "price_match": True,
}
CATEGORY_FLOW_COLUMNS = {
    "Entry at Interconnection Point": "entry_ic_kwh",
    "Exit at Interconnection Point": "exit_ic_kwh",
    "Exit at Domestic Point": "domestic_kwh",
}


def get_latest_version(versions):
    return max(
        versions,
        key=lambda v: nulls_first_key(v.enqueued_time, v.quantity, v.quantity_unit),
    )


def verdict(accepted):
    return "VERIFIED" if accepted else "REVIEW REQUIRED"


def compute_energy_outcome(invoice_eur, expected_eur, price_match):
    diff = expected_eur - invoice_eur
    return {
        "invoice_eur": invoice_eur,
        "expected_eur": expected_eur,
        "eur_diff": diff,
        "diff_pct": pct(diff, invoice_eur),
        "price_match": price_match,
        "verdict": verdict(price_match and abs(diff) < abs(invoice_eur) / 1000),
    }


def summarize_mapping_problems(problems, group_cols):
    return [
        key.plus(
            days=distinct(rows, "gas_day"),
            first_day=min(values(rows, "gas_day")),
            last_day=max(values(rows, "gas_day")),
            volume_kwh=total(rows, "volume_kwh"),
        )
        for key, rows in groups(problems, group_cols)
    ]


class Arrears:
    fee_limit_pct = 1

    @cached_property
    def _hub_mapping(self):
        return [
            row
            for row in self.table("shipper_mapping")
            if row.node_id_delivery == "ZTPH"
        ]

    @cached_property
    def hub_mapping_summary(self):
        return [
            key.plus(
                mapping_rows=len(rows),
                shippers=distinct(rows, "shipper_code"),
                contracts=distinct(rows, "contract_group_id"),
                open_ended=sum(r.valid_to is None for r in rows),
            )
            for key, rows in groups(self._hub_mapping, "account_id")
        ]

    @cached_property
    def hub_nominations(self):
        trade_rows = [
            row
            for row in self.home_rows
            if row.location_id == "ZTPH"
            and row.nomination is not None
            and row.contract_type is not None
            if not any(
                keyword in row.contract_type.lower()
                for keyword in ("optimize", "balance")
            )
        ]
        return [
            key.plus(volume_kwh=total(hours, "nomination"))
            for key, hours in groups(
                trade_rows, f"{DAY_KEY} contract_id contract_type quantity_unit"
            )
        ]

    @cached_property
    def _nominations_with_shippers(self):
        mappings_by_contract = index(
            (m for m in self._hub_mapping if m.contract_group_id is not None),
            "account_id contract_group_id",
        )
        results = []
        for nomination in self.hub_nominations:
            mappings = mappings_by_contract[nomination.key("account_id contract_id")]
            as_of = datetime.combine(nomination.gas_day, time.min)
            valid_codes = [
                m.shipper_code
                for m in mappings
                if (m.valid_from or as_of) <= as_of <= (m.valid_to or as_of)
            ]
            results.append((nomination, valid_codes if mappings else [None]))
        return results

    @cached_property
    def map_shippers(self):
        return [
            row.plus(shipper_code=code)
            for row, codes in self._nominations_with_shippers
            for code in codes
        ]

    @cached_property
    def mapping_problems(self):
        return [
            row.plus(problem=problem)
            for row, codes in self._nominations_with_shippers
            for problem, applies in (
                ("unmapped", None in codes),
                ("out_of_range", not codes),
                ("overlap", len(codes) - codes.count(None) > 1),
            )
            if applies
        ]

    @cached_property
    def unmapped_contracts(self):
        return summarize_mapping_problems(
            self.mapping_problems, "account_id contract_id problem"
        )

    @cached_property
    def latest_feed(self):
        trades = [
            t
            for t in self.table("trade_feed")
            if t.location_name == "ZTPH Hub (H-Zone)" and t.delivery_time
        ]
        return [
            get_latest_version(rows).plus(
                gas_day=key.delivery_time.date(), versions=rows
            )
            for key, rows in groups(trades, TRADE_HOUR_KEY)
        ]

    @cached_property
    def net_positions(self):
        volumes = [m.plus(feed_kwh=0) for m in self.map_shippers] + [
            t.pick(
                DAY_KEY, shipper_code=t.shippercode, volume_kwh=0, feed_kwh=t.quantity
            )
            for t in self.latest_feed
            if t.quantity_unit is not None
        ]
        rows = []
        for key, group in groups(
            (v for v in volumes if v.shipper_code is not None),
            f"{DAY_KEY} shipper_code",
        ):
            dispatch_kwh = total(group, "volume_kwh")
            feed_kwh = total(group, "feed_kwh")
            net = dispatch_kwh + feed_kwh
            position = "FLAT" if net == 0 else "NET SELL" if net < 0 else "NET BUY"
            rows.append(
                key.plus(
                    dispatch_kwh=dispatch_kwh,
                    feed_kwh=feed_kwh,
                    net_kwh=net,
                    net_position=position,
                )
            )
        return rows

    @cached_property
    def net_sell_volume(self):
        return [
            key.plus(
                shippers=len(positions),
                selling_shippers=sum(p.net_kwh < 0 for p in positions),
                sell_kwh=sum(max(-p.net_kwh, 0) for p in positions),
            )
            for key, positions in groups(self.net_positions, DAY_KEY)
        ]

    @cached_property
    def fee_daily(self):
        fees = [
            line
            for line in self.arrears_lines
            if line.charge == "fee" and line.direction in ("Entry", "Exit")
        ]
        rows = []
        for key, lines in groups(fees, f"{BILL_MONTH_KEY} gas_day"):
            entries, exits = (
                [line for line in lines if line.direction == direction]
                for direction in ("Entry", "Exit")
            )
            rows.append(
                key.plus(
                    entry_qty_mwh=sum_or_none(entries, "qty"),
                    exit_qty_mwh=sum_or_none(exits, "qty"),
                    entry_amount_eur=sum_or_none(entries, "amount"),
                    exit_amount_eur=sum_or_none(exits, "amount"),
                    up_eur_mwh=first(values(entries, "up")),
                    total_amount_eur=(
                        total(lines, "amount") if entries and exits else None
                    ),
                )
            )
        return rows

    @cached_property
    def fee_monthly(self):
        return [
            key.plus(
                rate_eur_mwh=min(days, key=lambda day: day.gas_day).up_eur_mwh,
                **{name: total(days, name) for name in FEE_SUM_COLUMNS},
            )
            for key, days in groups(self.fee_daily, BILL_MONTH_KEY)
        ]

    def _arrears_days(self, bill):
        return remaining_days_in_month(self.bills[bill.invoice_id].arrears_start)

    @cached_property
    def fee_compare(self):
        sales = index(self.net_sell_volume, DAY_KEY)
        invoiced = index(self.fee_daily, "invoice_id gas_day")
        rows = []
        for bill in self.fee_monthly:
            days = self._arrears_days(bill)
            for day in days if any(sales[bill.account_id, day] for day in days) else []:
                row = bill.plus(
                    gas_day=day,
                    **{
                        name: total(invoiced[bill.invoice_id, day], name)
                        for name in FEE_SUM_COLUMNS
                    },
                )
                mwh = total(sales[bill.account_id, day], "sell_kwh") / 1000
                cost = times(mwh, row.rate_eur_mwh)
                diff_pct = round_or_none(
                    pct(mwh - row.exit_qty_mwh, row.exit_qty_mwh), 2
                )
                rows.append(
                    row.plus(
                        expected_mwh=mwh,
                        diff_mwh=mwh - row.exit_qty_mwh,
                        diff_pct=diff_pct,
                        expected_cost_eur=cost,
                        cost_diff_eur=subtract_or_none(cost, row.exit_amount_eur),
                        flag=(
                            "EXIT"
                            if exceeds_tolerance(diff_pct, self.fee_limit_pct)
                            else ""
                        ),
                    )
                )
        return rows

    @cached_property
    def trading_fee_check(self):
        rows = []
        for key, days in groups(self.fee_compare, BILL_MONTH_KEY):
            invoice_qty = total(days, "exit_qty_mwh")
            expected_qty = total(days, "expected_mwh")
            invoice_eur = total(days, "total_amount_eur")
            expected_eur = 2 * total(days, "expected_cost_eur")
            diff_pct = pct(expected_qty - invoice_qty, invoice_qty) or 0
            rows.append(
                key.plus(
                    **FEE_LABELS,
                    invoice_file=self.bills[key.invoice_id].file_name,
                    invoice_qty=invoice_qty,
                    expected_qty=expected_qty,
                    qty_diff_pct=diff_pct,
                    invoice_eur=invoice_eur,
                    expected_eur=expected_eur,
                    eur_diff=expected_eur - invoice_eur,
                    days_flagged=sum(bool(day.flag) for day in days),
                    double_charge_confirmed=all(
                        abs(d.entry_qty_mwh - d.exit_qty_mwh) * 100 < 1 for d in days
                    ),
                    verdict=verdict(abs(diff_pct) < 1),
                )
            )
        return rows

    @cached_property
    def fee_blind_spots(self):
        one_sided_by_bill = index(
            (day for day in self.fee_daily if day.total_amount_eur is None), BILL_KEY
        )
        rows = []
        for key, days in groups(self.fee_compare, f"{BILL_KEY} rate_eur_mwh"):
            uninvoiced = [
                day for day in days if day.exit_qty_mwh == 0 and day.expected_mwh > 0
            ]
            one_sided = one_sided_by_bill[key.key(BILL_KEY)]
            rows.append(
                key.plus(
                    uninvoiced_days=len(uninvoiced),
                    uninvoiced_mwh=total(uninvoiced, "expected_mwh"),
                    one_sided_days=len(one_sided),
                    one_sided_eur=total(one_sided, "entry_amount_eur")
                    + total(one_sided, "exit_amount_eur"),
                    rate_matches_config=key.rate_eur_mwh == Fraction("0.00195"),
                )
            )
        return rows

    @cached_property
    def feed_revisions_after_billing(self):
        feed = index(self.latest_feed, DAY_KEY)
        rows = []
        for bill in self.fee_monthly:
            received_at = self.bills[bill.invoice_id].received_at
            hours = []
            for hour in (
                hour
                for day in self._arrears_days(bill)
                for hour in feed[bill.account_id, day]
            ):
                known_versions = [
                    v
                    for v in hour.versions
                    if (v.enqueued_time or received_at) <= received_at
                ]
                hours.append(
                    hour.plus(
                        then=(
                            known_versions
                            and get_latest_version(known_versions).quantity
                        )
                        or 0,
                        now=hour.quantity or 0,
                    )
                )
            for key, shipper_hours in groups(hours, "shippercode"):
                if revised_hours := sum(
                    hour.then != hour.now for hour in shipper_hours
                ):
                    known_kwh = total(shipper_hours, "then")
                    current_kwh = total(shipper_hours, "now")
                    rows.append(
                        bill.plus(
                            **key,
                            revised_hours=revised_hours,
                            known_kwh=known_kwh,
                            current_kwh=current_kwh,
                            change_kwh=current_kwh - known_kwh,
                        )
                    )
        return rows

    @cached_property
    def daily_flows(self):
        rows = []
        for key, hours in groups(
            (r for r in self.home_rows if r.location_id is not None), DAY_KEY
        ):
            kinds = [self.site_kinds.get(hour.location_id) for hour in hours]
            domestic = [hour for hour, kind in zip(hours, kinds) if kind == "domestic"]
            interconnection = [
                h
                for h, kind in zip(hours, kinds)
                if h.contract_type == "Flow"
                and kind not in ("domestic", "hub_internal")
            ]
            net_flows = [
                total(group, "preliminary_allocation")
                for _, group in groups(interconnection, "location_id")
            ]
            if domestic or interconnection:
                rows.append(
                    key.plus(
                        domestic_kwh=total(domestic, "preliminary_allocation"),
                        entry_ic_kwh=sum(net for net in net_flows if net > 0),
                        exit_ic_kwh=sum(net for net in net_flows if net < 0),
                    )
                )
        return rows

    @cached_property
    def energy_lines(self):
        return [line for line in self.arrears_lines if line.charge == "energy"]

    @cached_property
    def energy_expected(self):
        flows = index(self.daily_flows, DAY_KEY)
        return [
            bill.plus(
                gas_day=day,
                category=category,
                flow_kwh=kwh,
                expected_qty=abs(kwh) * Fraction("0.0008"),
                expected_price=price,
            )
            for bill, _ in groups(self.energy_lines, BILL_MONTH_KEY)
            for day in self._arrears_days(bill)
            for category, column in CATEGORY_FLOW_COLUMNS.items()
            for kwh in [total(flows[bill.account_id, day], column)]
            for price in self.prices_on(day) or [None]
        ]

    @cached_property
    def energy_coverage(self):
        return [
            key.plus(
                days=len(rows) // len(CATEGORY_FLOW_COLUMNS),
                priced_days=sum((row.expected_price or 0) > 0 for row in rows)
                // len(CATEGORY_FLOW_COLUMNS),
                **{
                    name: total([r for r in rows if r.category == c], "flow_kwh")
                    for c, name in CATEGORY_FLOW_COLUMNS.items()
                },
            )
            for key, rows in groups(self.energy_expected, BILL_KEY)
        ]

    @cached_property
    def energy_compare(self):
        invoiced = index(self.energy_lines, "invoice_id category")
        rows = []
        for expected in (
            row
            for row in self.energy_expected
            if row.key("invoice_id category") in invoiced
        ):
            lines = [
                line
                for line in invoiced[expected.key("invoice_id category")]
                if line.gas_day == expected.gas_day
            ]
            qty = sum_or_none(lines, "qty")
            amount = sum_or_none(lines, "amount")
            unit_price = first(values(lines, "up"))
            qty_diff = subtract_or_none(expected.expected_qty, qty)
            price_diff = subtract_or_none(unit_price, expected.expected_price)
            diff_pct = round_or_none(pct(qty_diff, qty), 2)
            expected_eur = times(expected.expected_qty, expected.expected_price)
            price_match = price_diff is not None and abs(price_diff) < Fraction(
                "0.000001"
            )
            mismatches = {
                "QTY": exceeds_tolerance(diff_pct, 1) or (qty == 0 and qty_diff != 0),
                "PRICE": not price_match,
            }
            has_activity = lines or expected.expected_qty >= Fraction("0.0001")
            rows.append(
                expected.plus(
                    inv_qty=qty,
                    inv_up=unit_price,
                    inv_amount=amount,
                    qty_diff=qty_diff,
                    qty_diff_pct=diff_pct,
                    price_match=price_match,
                    expected_amount=expected_eur,
                    amount_diff=subtract_or_none(expected_eur, amount),
                    flag=" ".join(
                        name
                        for name, applies in mismatches.items()
                        if applies and has_activity
                    ),
                )
            )
        return rows

    @cached_property
    def energy_check(self):
        comparisons = index(self.energy_compare, "invoice_id category")
        compared_invoice_ids = set(values(self.energy_compare, "invoice_id"))
        null_fields = dict.fromkeys(
            "expected_qty qty_diff_pct expected_eur eur_diff days_flagged price_match".split()
        )
        rows = []
        for key, lines in groups(self.energy_lines, f"{BILL_MONTH_KEY} category"):
            qty = total(lines, "qty")
            eur = total(lines, "amount")
            row = key.plus(
                invoice_file=self.bills[key.invoice_id].file_name,
                line_type="Energy in Cash",
                invoice_qty=qty,
            )
            if days := comparisons[key.key("invoice_id category")]:
                expected_qty = total(days, "expected_qty")
                rows.append(
                    row.plus(
                        **compute_energy_outcome(
                            eur,
                            total(days, "expected_amount"),
                            all(values(days, "price_match")),
                        ),
                        expected_qty=expected_qty,
                        qty_diff_pct=pct(expected_qty - qty, qty),
                        days_flagged=sum(bool(d.flag) for d in days),
                    )
                )
            elif (
                key.invoice_id not in compared_invoice_ids and key.category is not None
            ):
                rows.append(
                    row.plus(**null_fields, invoice_eur=eur, verdict="No comparison")
                )
        return rows

    @cached_property
    def energy_verdict(self):
        return [
            key.plus(
                **compute_energy_outcome(
                    total(rows, "invoice_eur"),
                    total(rows, "expected_eur"),
                    all(values(rows, "price_match")),
                ),
                days_flagged=total(rows, "days_flagged"),
            )
            for key, rows in groups(
                (r for r in self.energy_check if r.verdict != "No comparison"), BILL_KEY
            )
        ]

    @cached_property
    def fee_flags(self):
        return [
            day.plus(
                **FEE_LABELS,
                inv_qty=day.exit_qty_mwh,
                expected_qty=day.expected_mwh,
                qty_diff=day.diff_mwh,
                qty_diff_pct=day.diff_pct,
                inv_up=day.rate_eur_mwh,
                expected_price=day.rate_eur_mwh,
            )
            for day in self.fee_compare
            if day.flag
        ]

    @cached_property
    def energy_flags(self):
        return [
            day.plus(line_type="Energy in Cash")
            for day in self.energy_compare
            if day.flag
        ]

    @cached_property
    def charge_exceptions(self):
        return self.fee_flags + self.energy_flags

    @cached_property
    def fee_unmapped_contracts(self):
        problems_by_day = index(self.mapping_problems, DAY_KEY)
        bill_problems = [
            problem.plus(
                **bill.pick(BILL_MONTH_KEY),
                invoice_file=self.bills[bill.invoice_id].file_name,
            )
            for bill in self.fee_monthly
            for day in self._arrears_days(bill)
            for problem in problems_by_day[bill.account_id, day]
        ]
        return summarize_mapping_problems(
            bill_problems, f"{BILL_MONTH_KEY} invoice_file contract_id problem"
        )
