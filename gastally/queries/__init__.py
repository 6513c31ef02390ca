"""Ready-made queries.

Each takes a session and a source, and returns a DataFrame. The source is a folder that holds the input
tables as ``<name>.parquet``, or a ``Subject`` with other places, settings or chosen bills.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gastally.queries import (
    capacity,
    energy,
    invoices,
    reports,
    settlement,
    trading_fee,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All ready-made queries by name."""
    return {
        name: function
        for module in (invoices, capacity, settlement, trading_fee, energy, reports)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
