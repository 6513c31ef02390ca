"""Row, grouping and null-aware arithmetic helpers for the brute-force reference implementation."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from math import prod

import pyarrow.parquet as pq

BILL_KEY = "invoice_id account_id"


class Row(dict):
    """A dict with attribute access. Column lists are passed as space-separated strings."""

    __getattr__ = dict.__getitem__

    def key(self, columns):
        return tuple(self[column] for column in columns.split())

    def pick(self, columns, /, **extra_columns):
        return Row(
            {column: self[column] for column in columns.split()}, **extra_columns
        )

    def plus(self, **extra_columns):
        return Row(self, **extra_columns)


class Tables:
    def __init__(self, folder):
        self._folder = folder
        self._tables = {}

    def table(self, name):
        if name not in self._tables:
            self._tables[name] = [
                Row(
                    {
                        k: Fraction(v) if isinstance(v, Decimal) else v
                        for k, v in row.items()
                    }
                )
                for row in pq.read_table(f"{self._folder}/{name}.parquet").to_pylist()
            ]
        return self._tables[name]


def index(rows, key_columns):
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row.key(key_columns)].append(row)
    return rows_by_key


def groups(rows, key_columns):
    return [
        (group_rows[0].pick(key_columns), group_rows)
        for group_rows in index(rows, key_columns).values()
    ]


def index_by_invoice(rows):
    return {row.invoice_id: row for row in rows}


def values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def total(rows, column):
    return sum(values(rows, column), Fraction(0))


def sum_or_none(rows, column, transform=Fraction):
    non_null_values = values(rows, column)
    return sum(map(transform, non_null_values)) if non_null_values else None


def distinct(rows, column):
    return len(set(values(rows, column)))


def first(items):
    return next(iter(items), None)


def nulls_first_key(*sort_values):
    return tuple((0,) if value is None else (1, value) for value in sort_values)


def subtract_or_none(left, right):
    return None if left is None or right is None else left - right


def times(*factors):
    return None if None in factors else prod(factors)


def over(numerator, denominator):
    return (
        None
        if numerator is None or not denominator
        else Fraction(numerator) / denominator
    )


def pct(numerator, denominator):
    return times(100, over(numerator, denominator))


def round_or_none(value, scale):
    return None if value is None else round(Fraction(value), scale)


def exceeds_tolerance(value, tolerance):
    return value is not None and abs(value) > Fraction(tolerance)


def month_index(day):
    return day.year * 12 + day.month - 1


def month_start(day, shift=0):
    if day is None:
        return None
    year, month = divmod(month_index(day) + shift, 12)
    return date(year, month + 1, 1)


def month_end(day):
    return day and month_start(day, 1) - timedelta(days=1)


def format_month(day):
    return day and day.isoformat()[:7]


def remaining_days_in_month(day):
    return [
        day.replace(day=day_of_month)
        for day_of_month in range(day.day, month_end(day).day + 1)
    ]
