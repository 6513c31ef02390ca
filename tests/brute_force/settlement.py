"""Brute-force reference for the settlement check, computed per gas day."""

from datetime import timedelta
from fractions import Fraction
from functools import cached_property

from tests.brute_force.rows import (
    BILL_KEY,
    Row,
    index_by_invoice,
    distinct,
    exceeds_tolerance,
    first,
    groups,
    index,
    month_start,
    over,
    remaining_days_in_month,
    round_or_none,
    total,
    sum_or_none,
    values,
)

DAY_KEY = "account_id gas_day"
MEASURE_COLUMNS = ("invoice_kwh", "invoice_eur", "expected_kwh", "expected_eur")


def get_settlement_flag(row):
    if row.has_final:
        if row.expected_sale_kwh > 10 and row.sb_qty_kwh == 0:
            return "Dispatch sale, no self-bill entry"
        if row.sb_qty_kwh > 0 and row.expected_sale_kwh == 0:
            return "Self-bill entry, no dispatch sale"
        if row.expected_purchase_kwh > 10 and row.bill_qty_kwh == 0:
            return "Dispatch purchase, no bill entry"
        if row.bill_qty_kwh > 0 and row.expected_purchase_kwh == 0:
            return "Bill entry, no dispatch purchase"
    if exceeds_tolerance(row.sb_price_diff, "0.0001"):
        return "Price mismatch (self-bill)"
    if exceeds_tolerance(row.bill_price_diff, "0.0001"):
        return "Price mismatch (bill)"
    if row.has_final and exceeds_tolerance(row.qty_diff_kwh, 10):
        return "Qty mismatch"
    return (
        "EUR mismatch" if row.has_final and exceeds_tolerance(row.eur_diff, 1) else ""
    )


def build_summary_line(measures, has_final):
    line = Row(zip(MEASURE_COLUMNS, measures))
    if not has_final:
        return line.plus(
            expected_kwh=None,
            expected_eur=None,
            diff_eur=None,
            status="Awaiting final alloc",
        )
    diff = line.expected_eur - line.invoice_eur
    euros, cents = divmod(round(abs(diff) * 100), 100)
    diff_label = f"Δ {'-' if diff < 0 else '+'}{euros:,}.{cents:02} EUR"
    return line.plus(diff_eur=diff, status="OK" if abs(diff) < 1 else diff_label)


class Settlement:
    @cached_property
    def home_rows(self):
        return [
            r
            for r in self.table("dispatch")
            if r.gas_day and r.country == r.balancing_country == "BE"
        ]

    @cached_property
    def site_kinds(self):
        return {site.site_code: site.site_kind for site in self.table("sites")}

    @cached_property
    def spot_prices(self):
        series = ("ZTP,Day", "Index", "GasSpotIndex")
        return [
            Row(
                gas_day=p.publication_date + timedelta(days=1),
                spot_eur_kwh=over(p.publisher_column_value, 1000),
            )
            for p in self.table("prices")
            if p.publication_date
            and p.key("series_keys publisher_column_name data_package") == series
        ]

    @cached_property
    def _prices_by_day(self):
        return index(self.spot_prices, "gas_day")

    def prices_on(self, day):
        return [price.spot_eur_kwh for price in self._prices_by_day[(day,)]]

    @cached_property
    def site_allocations(self):
        domestic_rows = [
            r
            for r in self.home_rows
            if self.site_kinds.get(r.location_id) == "domestic"
        ]
        rows = []
        for key, hourly_rows in groups(domestic_rows, f"{DAY_KEY} location_id"):
            prelim = sum_or_none(hourly_rows, "preliminary_allocation")
            final = sum_or_none(hourly_rows, "final_allocation")
            raw_delta = (final or 0) - (prelim or 0)
            delta = raw_delta if abs(raw_delta) >= 10 else 0
            rows.append(
                key.plus(
                    prelim_kwh=prelim,
                    final_kwh=final,
                    has_final=bool(final),
                    delta_kwh=delta,
                )
            )
        return rows

    @cached_property
    def settlement_expected(self):
        return [
            key.plus(
                expected_purchase_kwh=sum(max(-site.delta_kwh, 0) for site in sites),
                expected_sale_kwh=sum(max(site.delta_kwh, 0) for site in sites),
                has_final=any(site.has_final for site in sites),
            )
            for key, sites in groups(self.site_allocations, DAY_KEY)
        ]

    @cached_property
    def settlement_sides(self):
        lines_by_invoice = index(self.settlement_lines, "invoice_id")
        return [
            line.plus(
                **bill.pick("invoice_id settle_start settle_end"),
                side=side,
                source_file=file_name,
            )
            for bill in self.pair_selfbills
            for side, source_id, file_name in (
                ("Purchases", bill.invoice_id, bill.file_name),
                ("Sales", bill.selfbill_id, bill.selfbill_file),
            )
            for line in lines_by_invoice[(source_id,)]
        ]

    @cached_property
    def settlement_overview(self):
        return [
            key.plus(
                days=distinct(lines, "gas_day"),
                total_kwh=total(lines, "qty_kwh"),
                total_eur=total(lines, "amount_eur"),
            )
            for key, lines in groups(
                self.settlement_sides, f"{BILL_KEY} side source_file"
            )
        ]

    @cached_property
    def settlement_daily(self):
        return [
            key.plus(
                qty_kwh=total(lines, "qty_kwh"),
                up_eur_kwh=lines[0].up_eur_kwh,
                amount_eur=total(lines, "amount_eur"),
            )
            for key, lines in groups(self.settlement_sides, f"{BILL_KEY} side gas_day")
        ]

    @cached_property
    def settlement_grid(self):
        invoiced = index(self.settlement_daily, "invoice_id side gas_day")
        expected = index(self.settlement_expected, DAY_KEY)
        rows = []
        for bill in self.pair_selfbills:
            days = remaining_days_in_month(bill.settle_start)
            has_final = any(
                expected_row.has_final
                for day in days
                for expected_row in expected[bill.account_id, day]
            )
            for day in days:
                row = bill.pick(BILL_KEY, gas_day=day, has_final=has_final)
                for prefix, side in (("bill", "Purchases"), ("sb", "Sales")):
                    matches = invoiced[bill.invoice_id, side, day]
                    row[f"{prefix}_qty_kwh"] = total(matches, "qty_kwh")
                    row[f"{prefix}_up"] = first(
                        values(matches, "up_eur_kwh")
                    ) or Fraction(0)
                    row[f"{prefix}_eur"] = total(matches, "amount_eur")
                for column in ("expected_purchase_kwh", "expected_sale_kwh"):
                    row[column] = total(expected[bill.account_id, day], column)
                rows += [
                    row.plus(spot_eur_kwh=price or 0)
                    for price in self.prices_on(day) or [0]
                ]
        return rows

    @cached_property
    def settlement_compare(self):
        rows = []
        for row in self.settlement_grid:
            spot_price = row.spot_eur_kwh
            net_kwh = row.expected_sale_kwh - row.expected_purchase_kwh
            comparison = row.plus(
                bill_price_diff=(
                    round_or_none(row.bill_up - spot_price, 6)
                    if row.bill_qty_kwh > 0
                    else None
                ),
                sb_price_diff=(
                    round_or_none(row.sb_up - spot_price, 6)
                    if row.sb_qty_kwh > 0
                    else None
                ),
                expected_purchase_eur=row.expected_purchase_kwh * spot_price,
                expected_sale_eur=row.expected_sale_kwh * spot_price,
                qty_diff_kwh=net_kwh + row.bill_qty_kwh - row.sb_qty_kwh,
                eur_diff=net_kwh * spot_price + row.bill_eur - row.sb_eur,
            )
            rows.append(comparison.plus(flag=get_settlement_flag(comparison)))
        return rows

    @cached_property
    def settlement_flags(self):
        return [row for row in self.settlement_compare if row.flag]

    @cached_property
    def settlement_check(self):
        bills = index_by_invoice(self.pair_selfbills)
        rows = []
        for key, daily_rows in groups(self.settlement_compare, "invoice_id has_final"):
            bill = bills[key.invoice_id]
            purchase_totals = [
                total(daily_rows, col)
                for col in "bill_qty_kwh bill_eur expected_purchase_kwh expected_purchase_eur".split()
            ]
            sale_totals = [
                total(daily_rows, col)
                for col in "sb_qty_kwh sb_eur expected_sale_kwh expected_sale_eur".split()
            ]
            has_mismatch = any(
                exceeds_tolerance(diff, "0.0001")
                for row in daily_rows
                for diff in row.key("bill_price_diff sb_price_diff")
            )
            lines = {
                "Purchases": build_summary_line(purchase_totals, key.has_final),
                "Sales": build_summary_line(sale_totals, key.has_final),
                "Net": build_summary_line(
                    [s - p for s, p in zip(sale_totals, purchase_totals)], key.has_final
                ),
                "ZTP Price Check": Row(
                    dict.fromkeys(MEASURE_COLUMNS),
                    diff_eur=None,
                    status="Mismatch found" if has_mismatch else "All match",
                ),
            }
            metadata = {
                "invoice_file": bill.file_name,
                "invoice_month": f"{month_start(bill.settle_start, 3):%B %Y}",
            }
            rows += [
                bill.plus(**metadata, **line, line=name) for name, line in lines.items()
            ]
        return rows
