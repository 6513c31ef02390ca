"""Seeded generator for small input tables with far more data quality issues than real data.

All data is synthetic, and the malformed values and truncated files are deliberate. Values are drawn
from short lists so that ties, rounding midpoints, zero net totals and boundary values occur often.
"""

import random
from datetime import date, datetime, timedelta

from tests.brute_force.rows import month_end, month_start
from tests.builders import invoice_file, line, xml_node, product_xml, quantity

MONTHS = [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]
ENERGY_CATEGORIES = [
    "Entry at Interconnection Point",
    "Exit at Interconnection Point",
    "Exit at Domestic Point",
]
SPOT_PRICES = ["30", "30", "30", "31.25", "29.9995"]


class MessyDataGenerator:
    def __init__(self, seed, accounts=5):
        self.random = random.Random(seed)
        # Repeat the first account to skew the data towards it.
        self.accounts = [1] * (accounts // 2) + list(range(1, accounts + 1))

    def one(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases):
        return self.one(*edge_cases) if self.random.random() < 0.08 else default

    def some(self, max_count, factory, *args):
        return [factory(*args) for _ in range(self.random.randint(0, max_count))]

    def rows(self, rows_per_account, factory):
        records = [
            factory(account_id)
            for account_id in self.accounts
            for _ in range(rows_per_account)
        ]
        records += self.random.sample(records, len(records) // 10)
        return self.random.sample(records, len(records))

    def day(self, month):
        return self.one(
            *(month.replace(day=day) for day in (1, 2, 3, 9, 10)), month_end(month)
        )

    def any_day(self):
        return self.day(self.one(*MONTHS))

    def written_day(self, day):
        return self.mostly(
            self.one(day, f"{day}T23:30:00-05:00"),
            None,
            "",
            f"\n {day} ",
            "2024-02-30",
            "2024-2-3",
        )

    def written_number(self, *choices):
        return self.mostly(
            self.one(*choices), None, "", "1,5", " 7\t", "0", "-3", "n/a"
        )

    def billed(self, month, amounts, quantities, prices, **service_fields):
        day = self.mostly(self.day(month), self.any_day())
        numbers = (
            self.written_number(*choices) for choices in (amounts, quantities, prices)
        )
        element = quantity(self.written_day(day), *numbers, **service_fields)
        return self.one(element, xml_node("Period", xml_node("Quantities", element)))

    def line(self, quantities, start, **line_fields):
        return line(
            *quantities,
            start=self.written_day(start),
            sequence=self.mostly(10, None, ""),
            **line_fields,
        )

    def capacity_quantity(self, month, direction, rate_type):
        auction_ids = "+".join(
            f"AUC-{self.random.randint(1, 12)}" for _ in range(self.one(0, 1, 1, 2))
        )
        return self.billed(
            month,
            ("2.40", "0.125", "36.005", "-1.5"),
            ("1000", "1010", "0.125", "500.005"),
            ("0.876", "0.8", "1.752"),
            direction=self.mostly(direction, None, "", f"{direction} "),
            rate_type=self.mostly(rate_type, None, "", "Daily"),
            contract=self.mostly(f"CT/{auction_ids}", None, "", "auc-1", "AUC-01"),
            hours=self.one(
                (None, None),
                (1, 24),
                (7, 12),
                (22, 3),
                (0, 5),
                ("", 4),
                self.mostly((5, 4), ("1.5", 2)),
            ),
            up_unit=self.mostly("EUR/kWh/h/y", None, ""),
        )

    def capacity_product(self, invoice_month):
        direction = self.one("Entry", "Exit")
        service_type = self.mostly("Firm", "Interruptible")
        name, group = (
            f"{direction} at Interconnection Point ({service_type})",
            f"{direction} at Interconnection Point - {service_type}",
        )
        details = ("Term", "Day", " Term ", None)
        if self.one(True, False, False):
            name, group, details = (
                "Auction Premium",
                f"Auction Premium on {group}",
                ("AUCTION fee", "premium"),
            )
        month = self.one(invoice_month, invoice_month, month_start(invoice_month, -1))

        def make_capacity_line():
            return self.line(
                self.some(
                    5,
                    self.capacity_quantity,
                    month,
                    direction,
                    self.one("LongTerm", "Season"),
                ),
                self.day(month),
                group=self.mostly(group, f"{group}\n\t", "Other", None),
                name=self.mostly(
                    self.one("Nørd & Co", "South"), " South ", "Nowhere", None
                ),
                detail=self.one(*details),
            )

        return product_xml(
            self.mostly(name, f"\t{name} H-gas", name.upper(), None),
            *self.some(3, make_capacity_line),
        )

    def settlement_product(self, month, name):
        def make_settlement_quantity():
            prices = ("0.03", "0.03", "0.0301", "0.0301005", "0.0301015", "0.03125")
            return self.billed(
                month,
                ("15", "16", "0.3", "1234.565"),
                ("500", "510", "10", "20"),
                prices,
            )

        lines = [
            self.line(
                self.some(6, make_settlement_quantity),
                self.mostly(month, self.day(month)),
            )
            for _ in range(2)
        ]
        return product_xml(
            self.mostly(
                name, name.upper(), f"{name} Transmission", "Allocation Settl.", None
            ),
            *lines,
        )

    def arrears_product(self, month):
        def make_fee_quantity():
            direction = self.mostly(self.one("Entry", "Exit"), None, "exit")
            return self.billed(
                month,
                ("3.9", "0.01"),
                ("1", "2", "2.01", "0.8"),
                ("0.00195", "0.002"),
                direction=direction,
            )

        def make_energy_quantity():
            prices = ("0.03", "0.03", "0.030001", "0.0299995")
            return self.billed(
                month,
                ("0.024", "12"),
                ("0.8", "0.4", "0.792", "0.64"),
                prices,
                direction=self.mostly("Exit", None),
            )

        fee_lines = [
            self.line(
                self.some(14, make_fee_quantity),
                month,
                group=self.mostly("ZTP Trading", "ZTP Trading "),
                name="Variable Fee",
            )
        ]
        categories = self.one(
            ENERGY_CATEGORIES,
            ENERGY_CATEGORIES[1:] + ["Storage"],
            ["Storage", None],
            [],
        )
        return product_xml(
            "Services",
            *fee_lines,
            *(
                self.line(
                    self.some(6, make_energy_quantity),
                    month,
                    group=c,
                    name="Energy in Cash",
                )
                for c in categories
            ),
        )

    def document(self, account_id, folder):
        invoice_month = self.one(*MONTHS)
        arrears_month = self.mostly(self.one(*MONTHS), date(2023, 6, 1))
        products = [
            self.settlement_product(arrears_month, "Allocation Settl. End User")
        ]
        if folder == "bill":
            products = self.some(7, self.capacity_product, invoice_month)
            products += [
                self.settlement_product(arrears_month, "Allocation Settlement"),
                self.arrears_product(arrears_month),
            ]
        xml_text = xml_node(
            "Invoice",
            "<!-- <CustomerProduct/> -->",
            xml_node(self.one("A", "Products"), *products),
        )
        invoice_number = self.random.randint(4000000001, 4000000009)
        return {
            "account_id": account_id,
            "folder": self.mostly(folder, folder, "archive"),
            "file_name": self.mostly(
                f"{self.one('A', 'b', 'É')}_{invoice_number}{self.one('', '7', ' (1)')}",
                "Relevé",
            )
            + self.mostly(".xml", ".XML", ".xml.bak"),
            "received_at": self.moment(),
            "xml_text": self.mostly(
                xml_text,
                None,
                "",
                xml_text[: len(xml_text) // 2],
                xml_text + "x",
                "<Invoice/>",
            ),
        }

    def moment(self):
        return datetime(2024, self.one(4, 5), self.one(1, 2, 3), self.one(0, 12))

    def dispatch(self, account_id):
        prelim = self.one(1000, -1000, -500, 990, "0.125", "-123.456789")
        final_choices = (
            (None, 0)
            if account_id % 4 == 3
            else (prelim, prelim, -1500, -1010, -990, -991, 0, None)
        )
        return {
            "account_id": account_id,
            "gas_day": self.mostly(self.any_day(), None),
            "country": self.mostly("BE", "NL", "be", None),
            "balancing_country": self.mostly("BE", "LU", None),
            "location_id": self.one(
                "ZTPH",
                "ZTPH",
                "MILL",
                "KILN",
                "EAST",
                "WEST",
                self.one("LINK", "DEPOT", None),
            ),
            "contract_id": self.mostly(self.one("C1", "C2", "C3"), None, "C1 ", "C9"),
            "contract_type": self.mostly(
                "Flow", "Trade", "flow", "OPTIMIZE", "Rebalance", None
            ),
            "quantity_unit": self.mostly("kWh", "MWh", None),
            "nomination": self.mostly(self.one(-1000, -1000, 1000, -10, "-0.04"), None),
            "preliminary_allocation": self.mostly(prelim, None),
            "final_allocation": self.one(*final_choices),
        }

    def trade(self, account_id):
        return {
            "account_id": account_id,
            "location_name": self.mostly("ZTPH Hub (H-Zone)", "Other Hub", None),
            "counterparty": self.mostly("P1", "P2", None),
            "shippercode": self.one("S1", "S1", "S2", None),
            "delivery_time": self.mostly(
                f"{self.any_day()} {self.one('00', '23')}:00", None
            ),
            "enqueued_time": self.mostly(self.moment(), None),
            "quantity_unit": self.mostly("kWh", "MWh", None),
            "quantity": self.mostly(self.one(-1000, 1000, 0, "-0.05"), None),
        }

    def mapping(self, account_id):
        return {
            "account_id": account_id,
            "contract_group_id": self.mostly(self.one("C1", "C2", "C3"), None),
            "shipper_code": self.mostly(self.one("S1", "S2"), None, " S1"),
            "node_id_delivery": self.mostly("ZTPH", "ZTPL", None),
            "valid_from": self.one(None, "2024-01-02", "2024-01-02 06:00"),
            "valid_to": self.one(None, "2024-01-09", "2024-02-02 06:00"),
        }

    def deal(self, deal_index, account_id):
        start = date(2023, 12, 1)
        return {
            "deal_number": deal_index * 40_000,
            "account_id": account_id,
            "deal_reference": self.one(
                "PRI-A-7",
                "PRI-A-",
                "PRI-",
                "PRI_SEC_1",
                "PRI-SEC-1",
                "PRI_SEC",
                "a CONVERSION",
                "",
                None,
            ),
            "instrument_type_name": self.mostly(
                self.one("COMM-CAP-ENTRY", "COMM-CAP-EXIT"), "COMM-PHYS", None
            ),
            "buy_sell_name": self.mostly(self.one("Buy", "Sell"), "sell", None),
            "service_type": self.mostly(
                "Firm", "Interruptible", "Interruptible", "Backhaul", None
            ),
            "tran_status": self.mostly("Validated", "Cancelled", None),
            "deal_start_date": self.mostly(start, None),
            "deal_end_date": self.mostly(
                start + timedelta(self.one(0, 0, 0, 26, 27, 84, 85, 359, 360)), None
            ),
        }

    def profile(self, deal, start):
        end = self.one(
            start,
            month_end(start),
            start + timedelta(self.one(2, 40)),
            self.mostly(start, start - timedelta(1), self.any_day()),
        )
        hours = 24 * ((end - start).days + 1)
        return {
            "deal_number": self.mostly(deal["deal_number"], 1),
            "location_id": self.mostly(self.one(1, 2, 3), 4, 5, 6, 7, None),
            "start_date": self.mostly(start, None),
            "end_date": self.mostly(end, None),
            "calculated_profile_volume_kwh": self.mostly(
                self.one(1000 * hours, -1000 * hours, 1000, -1000, 3, 0), None
            ),
            "price": self.mostly(
                self.one("0.0001", "0.0001", "0.1", "0.01", "0.000000125", "0"),
                None,
                "-0.0001",
            ),
            "settlement_type_id": self.mostly(1, 2, None),
        }

    def price(self, day):
        return {
            "publication_date": self.mostly(day, None, day - timedelta(1)),
            "series_keys": self.mostly("ZTP,Day", "ZTP, Day"),
            "publisher_column_value": self.mostly(
                self.one(*SPOT_PRICES), None, 0, "-1.123456789"
            ),
        }

    def tables(self):
        documents = self.rows(
            5, lambda account_id: self.document(account_id, "bill")
        ) + self.rows(5, lambda account_id: self.document(account_id, "selfbill"))
        invoice_only_account_id = max(self.accounts) + 1
        documents += [self.document(invoice_only_account_id, "bill") for _ in range(4)]
        deals = [
            self.deal(deal_index, account_id)
            for deal_index, account_id in enumerate(self.accounts * 40, 1)
        ]
        profile_args = [(deal, self.any_day()) for deal in deals for _ in range(2)]
        countries = [
            (1, "BE"),
            (1, "BE"),
            (2, "BE"),
            (2, "DE"),
            (3, "BE"),
            (4, "BE"),
            (5, "be"),
            (6, None),
            (7, "BE"),
        ]
        routes = [
            ("Entry", "Nørd & Co", ["NORTH-A", "NORTH-B", "NORTH-A", None], "seasonal"),
            ("Exit", "Nørd & Co", ["NORTH-A"], "longterm"),
            ("Exit", "South", ["SOUTH"], "longterm"),
            ("Entry", "Unused", [], "daily"),
        ]
        sites = {
            "MILL": "domestic",
            "KILN": "domestic",
            "LINK": "hub_internal",
            "DEPOT": "storage",
        }
        return {
            "invoice_files": [
                invoice_file(invoice_id, **document)
                for invoice_id, document in enumerate(documents, 1)
            ],
            "dispatch": self.rows(350, self.dispatch),
            "trade_feed": self.rows(200, self.trade),
            "shipper_mapping": self.rows(4, self.mapping),
            "deals": deals,
            "deal_profiles": [
                row
                for args in profile_args
                for row in self.some(4, self.profile, *args)
            ],
            "locations": [
                {"location_id": location_id, "location_name": name}
                for location_id, name in enumerate(
                    ["NORTH-A", "NORTH-B", "SOUTH", None, "South", "SOUTH"], 1
                )
            ],
            "location_countries": [
                {"location_id": location_id, "country_code": code}
                for location_id, code in countries
            ],
            "prices": [
                self.price(date(2023, 11, 25) + timedelta(day_offset))
                for day_offset in range(130)
            ],
            "routes": [
                dict(
                    zip(
                        (
                            "direction",
                            "invoice_location",
                            "book_locations",
                            "route_type",
                        ),
                        r,
                    )
                )
                for r in routes
            ],
            "sites": [
                {"site_code": code, "site_kind": kind} for code, kind in sites.items()
            ],
        }
