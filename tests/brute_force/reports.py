"""Brute-force helpers for check statuses and for reports spanning checks, bills and months."""

from tests.brute_force.capacity import extract_auction_ids
from tests.brute_force.rows import (
    distinct,
    groups,
    index,
    over,
    times,
    total,
    values,
)

LINE_KEY = "invoice_id line_ord"
ENERGY_CATEGORIES = (
    "Entry at Interconnection Point",
    "Exit at Interconnection Point",
    "Exit at Domestic Point",
)


def status_from_issues(issues):
    return "FLAGGED" if issues else "PASS"


def get_verdict_summary(bill, result, default_status):
    if result is None:
        return bill.arrears_start, default_status, 0
    return (
        bill.arrears_start,
        "PASS" if result.verdict == "VERIFIED" else result.verdict,
        result.days_flagged,
    )


def find_connected_components(references):
    components = []
    for reference in references:
        connected = [
            c
            for c in components
            if any(
                extract_auction_ids(reference) & extract_auction_ids(other)
                for other in c
            )
        ]
        components = [c for c in components if c not in connected] + [
            {reference}.union(*connected)
        ]
    return components
