"""Spot prices used to value settlement and energy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastally.config import Market
from gastally.functions.exact import SPOT_PRICE_TYPE, THOUSANDTH


def spot_prices(prices: DataFrame, market: Market) -> DataFrame:
    """Return the day-ahead index in EUR/kWh, assigned to the gas day after its publication date.

    Missing days are not filled and duplicates are not removed, so that the audit surfaces them.
    """
    index_prices = prices.where(
        (F.col("series_keys") == market.price_series_keys)
        & (F.col("publisher_column_name") == market.price_column)
        & (F.col("data_package") == market.price_package)
        & F.isnotnull("publication_date")
    )
    return index_prices.select(
        F.date_add("publication_date", 1).alias("gas_day"),
        (F.col("publisher_column_value") * THOUSANDTH)
        .cast(SPOT_PRICE_TYPE)
        .alias("spot_eur_kwh"),
    )
