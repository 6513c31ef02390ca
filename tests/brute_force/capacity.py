"""Brute-force reference for the capacity check. Deal profiles are ranked and deduplicated per bill."""

import re
from fractions import Fraction
from functools import cached_property
from itertools import product

from tests.brute_force.rows import (
    BILL_KEY,
    index_by_invoice,
    distinct,
    exceeds_tolerance,
    first,
    groups,
    index,
    subtract_or_none,
    month_end,
    month_start,
    format_month,
    nulls_first_key,
    over,
    pct,
    round_or_none,
    times,
    total,
    sum_or_none,
    values,
)

POINT_KEY = f"{BILL_KEY} billing_month direction location"
GROUP_KEY = f"{POINT_KEY} service_rate_type capacity_type"
CAPACITY_TYPES = ("Firm", "Interruptible")

# The operator's names for capacity products and for their line groups.
TARIFF_PRODUCTS = (
    "Entry at Interconnection Point (Firm)",
    "Entry at Interconnection Point (Interruptible)",
    "Exit at Interconnection Point (Firm)",
    "Exit at Interconnection Point (Interruptible)",
)
LINE_GROUPS = (
    "Entry at Interconnection Point - Firm",
    "Entry at Interconnection Point - Interruptible",
    "Exit at Interconnection Point - Firm",
    "Exit at Interconnection Point - Interruptible",
    "Auction Premium on Entry at Interconnection Point - Firm",
    "Auction Premium on Exit at Interconnection Point - Firm",
)


def extract_auction_ids(text):
    return set(re.findall("AUC-([0-9]+)", text or ""))


def join_distinct_values(rows, column, separator):
    return separator.join(sorted({row[column] for row in rows if row[column]}))


def build_capacity_line(quantity):
    hours = (
        quantity.end_hour - quantity.start_hour + 1
        if min(quantity.start_hour or 0, quantity.end_hour or 0) > 0
        else 24
    )
    hours += 24 * (hours <= 0)
    return quantity.plus(
        **quantity.written.pick("direction service_rate_type contract_ref up_unit"),
        capacity_type=CAPACITY_TYPES["Interruptible" in quantity.product_name],
        invoice_line_group=(quantity.line_group or "").strip(),
        location=(quantity.line_name or "").strip(),
        detail=(quantity.detail or "").strip(),
        billed_amount=quantity.amount or 0,
        qty=None if quantity.written.qty is None else quantity.qty or 0,
        up=None if quantity.written.up is None else quantity.up or 0,
        service_hours=hours,
        volume_kwh=(quantity.qty or 0) * hours,
    )


def aggregate_tariffs(key, lines):
    return key.plus(
        tariff_eur=total(lines, "billed_amount"),
        total_qty=total(lines, "qty"),
        volume_kwh=total(lines, "volume_kwh"),
        num_days=distinct(lines, "gas_day"),
        capacity_kwh_h=over(total(lines, "qty"), distinct(lines, "gas_day")),
        up=first(values(lines, "up")),
        up_unit=first(values(lines, "up_unit")),
        detail=join_distinct_values(lines, "detail", " | "),
        contracts=join_distinct_values(lines, "contract_ref", ", "),
    )


def measured(profile):
    profile_duration = subtract_or_none(profile.end_date, profile.start_date)
    deal_duration = subtract_or_none(profile.deal_end_date, profile.deal_start_date)
    tenors = (("Yearly", 360), ("Quarterly", 85), ("Monthly", 27))
    reference_parts = (profile.deal_reference or "").split("-")
    price = profile.price and abs(profile.price)
    return profile.plus(
        direction=(
            "Entry" if profile.instrument_type_name == "COMM-CAP-ENTRY" else "Exit"
        ),
        capacity_type=profile.service_type,
        allocation_id=(
            first(reference_parts[2:]) if reference_parts[0] == "PRI" else None
        ),
        billing_month=month_start(profile.start_date),
        capacity_kwh_h=(
            None
            if profile_duration is None
            else over(profile.volume_kwh, 24 * (profile_duration.days + 1))
        ),
        value_eur=times(profile.volume_kwh, profile.price),
        booking_type=first(
            name
            for name, min_days in tenors
            if deal_duration and deal_duration.days >= min_days
        )
        or "Daily",
        annual_price=price
        and price * Fraction("8.76" if price >= Fraction("0.01") else "8760"),
    )


def month_fraction_of_year(group):
    return Fraction(month_end(group.billing_month).day, 365)


def compute_rounded_amounts(invoiced, expected):
    amounts = {
        "invoice_eur": invoiced,
        "expected_eur": expected,
        "gap_eur": subtract_or_none(expected, invoiced),
    }
    return {column: round_or_none(value, 2) for column, value in amounts.items()}


def flag(row, flag_type, note_template, unit, *metrics):
    metric_columns = ("invoice_value", "expected_value", "gap", "gap_pct")
    return row.pick(
        f"{BILL_KEY} capacity_type direction location",
        flag_type=flag_type,
        gas_day=row.billing_month,
        unit=unit,
        note=note_template.format(row.capacity_type),
        **dict.fromkeys(metric_columns) | dict(zip(metric_columns, metrics)),
    )


class Capacity:
    @cached_property
    def capacity_lines(self):
        return [
            build_capacity_line(q)
            for q in self.billed_quantities
            if q.folder == "bill" and not q.malformed and q.product_name
            if q.product_name.strip().startswith(TARIFF_PRODUCTS)
            or re.search("Auction|Premium", q.product_name)
        ]

    @cached_property
    def capacity_scope(self):
        return [
            line.plus(
                billing_month=month_start(line.billing_start),
                is_auction=bool(re.search("auction|premium", line.detail.lower())),
            )
            for line in self.capacity_lines
            if line.invoice_line_group in LINE_GROUPS
        ]

    def _complete_groups(self, key_columns, is_auction):
        lines = [line for line in self.capacity_scope if line.is_auction == is_auction]
        return [
            (key, rows)
            for key, rows in groups(lines, key_columns)
            if None not in key.values()
        ]

    @cached_property
    def tariff_summary(self):
        return [
            aggregate_tariffs(*group)
            for group in self._complete_groups(f"{GROUP_KEY} detail", False)
        ]

    @cached_property
    def tariff_groups(self):
        rows = []
        for key, lines in self._complete_groups(GROUP_KEY, False):
            group = aggregate_tariffs(key, lines)
            is_long_term = key.service_rate_type == "LongTerm"
            rows.append(
                group.plus(
                    long_term=is_long_term,
                    invoice_kwh_h=group.capacity_kwh_h,
                    tariff=group.up,
                    tariff_unit=group.up_unit,
                    invoice_price=(
                        group.up
                        if is_long_term
                        else over(group.tariff_eur, group.volume_kwh)
                    ),
                    price_unit=group.up_unit if is_long_term else "EUR/kWh",
                )
            )
        return rows

    @cached_property
    def auction_summary(self):
        return [
            key.plus(
                auction_eur=total(lines, "billed_amount"),
                contracts=join_distinct_values(lines, "contract_ref", ", "),
            )
            for key, lines in self._complete_groups(POINT_KEY, True)
        ]

    @cached_property
    def attach_premiums(self):
        join_key = f"{BILL_KEY} billing_month direction"
        candidates = index(self.auction_summary, join_key)
        rows = []
        for group in self.tariff_groups:
            auction_ids = extract_auction_ids(group.contracts)
            matches = [
                p
                for p in candidates[group.key(join_key)]
                if auction_ids & extract_auction_ids(p.contracts)
            ]
            rows.append(
                group.plus(
                    premiums=matches,
                    auction_groups=len(matches),
                    premium_eur=total(matches, "auction_eur"),
                )
            )
        return rows

    @cached_property
    def capacity_line_counts(self):
        key_columns = f"{BILL_KEY} billing_month capacity_type"
        summaries = index(self.tariff_summary, f"{key_columns} service_rate_type")
        return [
            key.plus(
                tariff_lines=sum(not line.is_auction for line in lines),
                auction_lines=sum(line.is_auction for line in lines),
                dropped_lines=sum(
                    None in line.key(POINT_KEY if line.is_auction else GROUP_KEY)
                    for line in lines
                ),
                longterm_groups=len(summaries[(*key.values(), "LongTerm")]),
                season_groups=len(summaries[(*key.values(), "Season")]),
            )
            for key, lines in groups(self.capacity_scope, key_columns)
        ]

    @cached_property
    def seasonal_window(self):
        lines_by_key = index(self.capacity_scope, "invoice_id service_rate_type")
        rows = []
        for bill in self.invoice_periods:
            if month := bill.invoice_month:
                days = set(values(lines_by_key[bill.invoice_id, "Season"], "gas_day"))
                window_days = {
                    day
                    for day in days
                    if month_start(month, -1) <= day <= month_start(month, 1)
                }
                start = min(window_days, default=month_start(month, -1).replace(day=10))
                rows.append(
                    bill.plus(
                        window_start=start,
                        window_end=max(window_days, default=month.replace(day=9)),
                        correction_days=",".join(sorted(map(str, days - window_days))),
                        scan_start=(
                            min(bill.earliest_month, start, *days - window_days)
                            if days
                            else bill.earliest_month
                        ),
                    )
                )
        return rows

    @cached_property
    def _capacity_profiles(self):
        deals = index(self.table("deals"), "deal_number")
        return [
            profile.plus(**deal, volume_kwh=profile.calculated_profile_volume_kwh)
            for profile in self.table("deal_profiles")
            for deal in deals[profile.key("deal_number")]
            if deal.instrument_type_name in ("COMM-CAP-ENTRY", "COMM-CAP-EXIT")
            and deal.service_type in CAPACITY_TYPES
            if deal.tran_status == "Validated" and profile.settlement_type_id == 1
        ]

    @cached_property
    def net_billed_locations(self):
        sales = [
            p
            for p in self._capacity_profiles
            if p.buy_sell_name == "Sell"
            and (p.price or 0) > 0
            and p.location_id is not None
            if p.deal_reference is not None
            and "conversion" not in p.deal_reference.lower()
        ]
        return [key for key, _ in groups(sales, "account_id location_id")]

    @cached_property
    def billed_profiles(self):
        bills = index(self.seasonal_window, "account_id")
        return [
            row
            for row in self.eligible_profiles
            if row.start_date and row.end_date
            if any(
                bill.scan_start <= row.start_date
                and row.end_date <= month_end(bill.invoice_month)
                for bill in bills[row.key("account_id")]
            )
        ]

    @cached_property
    def eligible_profiles(self):
        belgian_ids = {
            row.location_id
            for row in self.table("location_countries")
            if row.country_code == "BE"
        }
        location_names = {
            row.location_id: row.location_name
            for row in self.table("locations")
            if row.location_id in belgian_ids
        }
        net_billed = index(self.net_billed_locations, "account_id location_id")

        def is_net_billed_resale(profile):
            is_secondary = re.match("PRI.SEC.", profile.deal_reference or "", re.DOTALL)
            return (
                profile.buy_sell_name == "Sell"
                and is_secondary
                and profile.key("account_id location_id") in net_billed
            )

        return [
            p.plus(location_name=location_names[p.location_id])
            for p in self._capacity_profiles
            if p.location_id in location_names and (p.price or is_net_billed_resale(p))
        ]

    @cached_property
    def deal_measures(self):
        return list(map(measured, self.eligible_profiles))

    @cached_property
    def deal_pools(self):
        profiles_by_account = index(
            (p for p in self.deal_measures if p.start_date and p.end_date), "account_id"
        )
        rows = []
        for bill in self.seasonal_window:
            account_profiles = profiles_by_account[bill.key("account_id")]
            in_range = [
                p
                for p in account_profiles
                if p.start_date >= bill.scan_start and p.end_date <= bill.month_end
            ]
            for _, duplicates in groups(in_range, "deal_number start_date"):
                top_ranked = max(
                    duplicates,
                    key=lambda p: nulls_first_key(
                        p.price, p.volume_kwh, p.end_date, -p.location_id
                    ),
                )
                day = top_ranked.start_date
                if top_ranked.booking_type != "Daily":
                    rows.append(
                        top_ranked.plus(invoice_id=bill.invoice_id, pool="longterm")
                    )
                elif (
                    bill.window_start <= day <= bill.window_end
                    or str(day) in bill.correction_days
                ):
                    rows.append(
                        top_ranked.plus(invoice_id=bill.invoice_id, pool="seasonal")
                    )
        return rows

    @cached_property
    def deal_counts(self):
        pools = index(self.deal_pools, BILL_KEY)
        rows = []
        for bill in self.seasonal_window:
            for month in (*bill.months, None):
                profiles = [
                    p
                    for p in pools[bill.key(BILL_KEY)]
                    if month in (None, p.billing_month)
                ]
                types = [p.capacity_type for p in profiles if p.pool == "longterm"]
                rows.append(
                    bill.plus(
                        billing_month=month,
                        longterm_profiles=len(types),
                        longterm_firm=types.count("Firm"),
                        longterm_interruptible=types.count("Interruptible"),
                        seasonal_profiles=len(profiles) - len(types),
                    )
                )
        return rows

    @cached_property
    def deal_listing(self):
        sort_specs = {
            "longterm": (
                "billing_month direction location_name deal_number start_date",
                None,
            ),
            "seasonal": ("start_date direction location_name deal_number", 20),
        }
        rows = []
        for key, pool in groups(self.deal_pools, "invoice_id pool"):
            sort_columns, limit = sort_specs[key.pool]
            ranked = sorted((nulls_first_key(*p.key(sort_columns)), p) for p in pool)[
                :limit
            ]
            rows += [
                p.plus(list_order=row_number)
                for row_number, (_, p) in enumerate(ranked, 1)
            ]
        return rows

    @cached_property
    def _pools(self):
        return index(self.deal_pools, "invoice_id billing_month capacity_type pool")

    def _on_route(self, route, *pool_key):
        return [
            p
            for p in self._pools[pool_key]
            if p.location_name is not None and p.location_name in route.book_locations
        ]

    def _support(self, group):
        pool = "longterm" if group.long_term else "seasonal"
        return [
            profile
            for route in self.table("routes")
            if route.key("direction invoice_location")
            == group.key("direction location")
            for profile in self._on_route(
                route, *group.key("invoice_id billing_month capacity_type"), pool
            )
        ]

    @cached_property
    def match_routes(self):
        return [
            p.plus(**group.pick(GROUP_KEY), deal_direction=p.direction)
            for group in self.tariff_groups
            for p in self._support(group)
        ]

    @cached_property
    def longterm_expected(self):
        rows = []
        for group in (g for g in self.attach_premiums if g.long_term):
            profiles = self._support(group)
            weighted = [
                p.plus(cost=times(abs(p.capacity_kwh_h), p.annual_price))
                for p in profiles
                if p.capacity_kwh_h is not None
            ]
            net_kwh_h = abs(total(profiles, "capacity_kwh_h")) or None
            price = net_kwh_h and over(
                sum_or_none(weighted, "cost"),
                sum_or_none(profiles, "capacity_kwh_h", abs),
            )
            cost = times(net_kwh_h, price, month_fraction_of_year(group))
            rows.append(
                group.plus(
                    profiles=len(profiles),
                    expected_kwh_h=net_kwh_h,
                    expected_price=price,
                    book_eur=cost,
                )
            )
        return rows

    @cached_property
    def seasonal_expected(self):
        rows = []
        for group in (g for g in self.attach_premiums if not g.long_term):
            profiles = self._support(group)
            num_days = distinct(profiles, "start_date")
            cost = sum_or_none(profiles, "value_eur", abs)
            rows.append(
                group.plus(
                    profiles=len(profiles),
                    booked_days=num_days,
                    book_eur=cost,
                    expected_kwh_h=over(
                        sum_or_none(profiles, "capacity_kwh_h", abs), num_days
                    ),
                    expected_price=over(cost, sum_or_none(profiles, "volume_kwh", abs)),
                )
            )
        return rows

    @cached_property
    def _groups_with_base(self):
        return [
            g.plus(
                base=times(g.invoice_kwh_h, g.invoice_price, month_fraction_of_year(g))
            )
            for g in self.longterm_expected
        ] + [
            g.plus(base=times(g.volume_kwh, g.invoice_price))
            for g in self.seasonal_expected
        ]

    @cached_property
    def capacity_compare(self):
        rows = []
        for group in self._groups_with_base:
            expected_eur = group.book_eur
            price = group.expected_price
            gap_pct = pct(
                subtract_or_none(price, group.invoice_price), group.invoice_price
            )
            if group.long_term and group.premium_eur > 0:
                expected_eur = group.base
                price = group.invoice_price
                gap_pct = times(group.invoice_price, 0)
            rows.append(
                group.plus(
                    **compute_rounded_amounts(group.tariff_eur, expected_eur),
                    invoice_kwh_h=round_or_none(group.invoice_kwh_h, 2),
                    expected_kwh_h=round_or_none(group.expected_kwh_h, 2),
                    invoice_price=round_or_none(group.invoice_price, 9),
                    expected_price=round_or_none(price, 9),
                    price_gap=round_or_none(
                        subtract_or_none(price, group.invoice_price), 9
                    ),
                    price_gap_pct=round_or_none(gap_pct, 3),
                )
            )
        return rows

    @cached_property
    def premium_compare(self):
        return [
            group.pick(
                GROUP_KEY,
                **compute_rounded_amounts(
                    group.premium_eur, subtract_or_none(group.book_eur, group.base)
                ),
            )
            for group in self._groups_with_base
            if group.premium_eur > 0
        ]

    @cached_property
    def uninvoiced_routes(self):
        invoiced = index(self.tariff_groups, f"{POINT_KEY} capacity_type")
        rows = []
        for bill in self.seasonal_window:
            for month, route, capacity_type in product(
                bill.months, self.table("routes"), CAPACITY_TYPES
            ):
                row = bill.pick(
                    BILL_KEY,
                    billing_month=month,
                    direction=route.direction,
                    location=route.invoice_location,
                    capacity_type=capacity_type,
                )
                if route.route_type == "longterm":
                    profiles = (
                        self._on_route(
                            route, bill.invoice_id, month, capacity_type, "longterm"
                        )
                        if month == bill.invoice_month
                        else []
                    )
                    flag_type = "LongTerm"
                    kwh_h = abs(total(profiles, "capacity_kwh_h"))
                else:
                    profiles = self._on_route(
                        route, bill.invoice_id, month, capacity_type, "seasonal"
                    )
                    flag_type = "Season"
                    kwh_h = over(
                        sum_or_none(profiles, "capacity_kwh_h", abs),
                        distinct(profiles, "start_date"),
                    )
                if kwh_h and tuple(row.values()) not in invoiced:
                    rows.append(row.plus(flag_type=flag_type, expected_kwh_h=kwh_h))
        return rows

    @cached_property
    def capacity_flags(self):
        rows = [
            flag(
                r,
                r.flag_type,
                "BOOK ONLY [{}] (not invoiced)",
                "kWh/h",
                None,
                r.expected_kwh_h,
            )
            for r in self.uninvoiced_routes
        ]
        candidates = [
            flag(
                p,
                "AuctionPremium",
                "auction premium EUR mismatch [{}]",
                "EUR",
                *p.key("invoice_eur expected_eur gap_eur"),
                round_or_none(pct(p.gap_eur, p.invoice_eur), 3),
            )
            for p in self.premium_compare
        ]
        for g in self.capacity_compare:
            if g.expected_kwh_h is None:
                rows.append(
                    flag(
                        g,
                        g.service_rate_type,
                        "NO BOOK MATCH [{}]",
                        "kWh/h",
                        g.invoice_kwh_h,
                    )
                )
                continue
            gap = subtract_or_none(g.expected_kwh_h, g.invoice_kwh_h)
            rate_metrics = (
                g.invoice_kwh_h,
                g.expected_kwh_h,
                gap,
                round_or_none(pct(gap, g.invoice_kwh_h), 3),
            )
            price_metrics = g.key(
                "invoice_price expected_price price_gap price_gap_pct"
            )
            candidates.append(
                flag(
                    g,
                    g.service_rate_type,
                    "capacity rate mismatch [{}]",
                    "kWh/h",
                    *rate_metrics,
                )
            )
            candidates.append(
                flag(
                    g,
                    g.service_rate_type,
                    "price mismatch [{}]",
                    g.price_unit,
                    *price_metrics,
                )
            )
        return rows + [
            candidate
            for candidate in candidates
            if exceeds_tolerance(candidate.gap_pct, 1)
        ]

    @cached_property
    def capacity_check(self):
        bills = index_by_invoice(self.seasonal_window)
        rows = [row.plus(line_type="Tariff") for row in self.capacity_compare]
        for premium in self.premium_compare:
            null_columns = dict.fromkeys(rows[0].keys() - premium.keys())
            rows.append(
                premium.plus(**null_columns).plus(
                    line_type="Auction Premium", detail="Auction Premium"
                )
            )
        return [
            row.plus(
                invoice_file=bill.file_name,
                check_month=format_month(bill.invoice_month),
                period_label=(
                    "Capacity M"
                    if row.billing_month == bill.invoice_month
                    else "Capacity M-1"
                ),
            )
            for row in rows
            for bill in [bills[row.invoice_id]]
        ]
