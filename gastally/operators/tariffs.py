"""The invoiced side of the capacity check: tariffs and auction premiums, grouped per bill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.functions.exact import (
    MONEY_TOTAL_TYPE,
    QUANTITY_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    total,
)
from gastally.functions.text import extract_auction_ids, concat_distinct
from gastally.operators.lines import BILL_KEY, LONG_TERM, SEASON

POINT_KEY = (*BILL_KEY, "billing_month", "direction", "location")
GROUP_KEY = (*POINT_KEY, "service_rate_type", "capacity_type")


def is_long_term() -> Column:
    return F.col("service_rate_type") == LONG_TERM


def filter_tariff_lines(capacity_lines: DataFrame) -> DataFrame:
    """Return the non-auction lines that have no nulls in the grouping key."""
    return capacity_lines.where(~F.col("is_auction")).dropna(subset=list(GROUP_KEY))


def _first_non_null(col_name: str) -> Column:
    """Return an aggregate expression for the first non-null value in document order."""
    return F.min_by(col_name, F.when(F.isnotnull(col_name), F.col("line_ord")))


def _aggregate_tariffs(
    capacity_lines: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return (
        filter_tariff_lines(capacity_lines)
        .groupBy(*group_cols)
        .agg(
            total("billed_amount", MONEY_TOTAL_TYPE).alias("tariff_eur"),
            total("qty", QUANTITY_TOTAL_TYPE).alias("total_qty"),
            total("volume_kwh", QUANTITY_TOTAL_TYPE).alias("volume_kwh"),
            F.size(F.collect_set("gas_day")).cast("long").alias("num_days"),
            safe_divide(
                zero_if_null(F.sum("qty")), F.size(F.collect_set("gas_day"))
            ).alias("capacity_kwh_h"),
            _first_non_null("up").alias("up"),
            _first_non_null("up_unit").alias("up_unit"),
            *extra_aggs,
            concat_distinct("contract_ref", ", ").alias("contracts"),
        )
    )


def tariff_summary(capacity_lines: DataFrame) -> DataFrame:
    """Aggregate tariffs by bill, month, point, type and detail, including the mean capacity per billed day."""
    return _aggregate_tariffs(capacity_lines, (*GROUP_KEY, "detail"))


def tariff_groups(capacity_lines: DataFrame) -> DataFrame:
    """Aggregate tariffs to the grain of the deal book comparison and add each group's invoiced price.

    Long-term capacity has one yearly tariff. Short-term tariffs vary from day to day, so their
    price is the mean per kWh.
    """
    groups = _aggregate_tariffs(
        capacity_lines, GROUP_KEY, concat_distinct("detail", " | ").alias("detail")
    )
    mean_price = safe_divide(F.col("tariff_eur"), F.col("volume_kwh"))
    return groups.withColumns(
        {
            "invoice_price": F.when(
                is_long_term(), F.col("up").cast("double")
            ).otherwise(mean_price),
            "price_unit": F.when(is_long_term(), F.col("up_unit")).otherwise("EUR/kWh"),
        }
    ).withColumnsRenamed(
        {"capacity_kwh_h": "invoice_kwh_h", "up": "tariff", "up_unit": "tariff_unit"}
    )


def _aggregate_premiums(capacity_lines: DataFrame) -> DataFrame:
    return (
        capacity_lines.where("is_auction")
        .groupBy(*POINT_KEY)
        .agg(
            total("billed_amount", MONEY_TOTAL_TYPE).alias("auction_eur"),
            concat_distinct("contract_ref", ", ").alias("contracts"),
        )
    )


def auction_summary(capacity_lines: DataFrame) -> DataFrame:
    """Aggregate auction premiums by bill, month, direction and point."""
    return _aggregate_premiums(capacity_lines.dropna(subset=list(POINT_KEY)))


def premium_links(capacity_lines: DataFrame) -> DataFrame:
    """Join tariff groups to premium totals on bill, month, direction and auction ID.

    The auction ID is part of the join key, so the join only produces matching pairs. Pairs that
    share several auctions are deduplicated.
    """
    tariff_auctions = filter_tariff_lines(capacity_lines).select(
        *GROUP_KEY, F.explode(extract_auction_ids("contract_ref")).alias("auction_id")
    )
    premiums = auction_summary(capacity_lines).select(
        *BILL_KEY,
        "billing_month",
        "direction",
        F.col("location").alias("auction_location"),
        "auction_eur",
        F.explode(extract_auction_ids("contracts")).alias("auction_id"),
    )
    links = tariff_auctions.distinct().join(
        premiums, [*BILL_KEY, "billing_month", "direction", "auction_id"]
    )
    return links.select(*GROUP_KEY, "auction_location", "auction_eur").distinct()


def attach_premiums(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Add the count and sum of linked premium totals to each tariff group."""
    premiums = links.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("auction_groups"), F.sum("auction_eur").alias("premium_eur")
    )
    return groups.join(premiums, list(GROUP_KEY), "left").withColumns(
        {
            col_name: zero_if_null(col_name)
            for col_name in ("auction_groups", "premium_eur")
        }
    )


def count_capacity_lines(capacity_lines: DataFrame) -> DataFrame:
    """Compute control totals: input lines, lines dropped for null grouping keys, and summary rows."""
    is_auction = F.col("is_auction")
    is_dropped = (
        F.isnull("billing_month")
        | F.isnull("direction")
        | (~is_auction & F.isnull("service_rate_type"))
    )
    is_summarised = ~is_auction & ~is_dropped

    def count_lines_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")), "long")

    line_counts = capacity_lines.groupBy(*GROUP_KEY, "detail", "is_auction").count()
    return line_counts.groupBy(*BILL_KEY, "billing_month", "capacity_type").agg(
        count_lines_where(~is_auction).alias("tariff_lines"),
        count_lines_where(is_auction).alias("auction_lines"),
        count_lines_where(is_dropped).alias("dropped_lines"),
        F.count_if(is_summarised & is_long_term()).alias("longterm_groups"),
        F.count_if(is_summarised & (F.col("service_rate_type") == SEASON)).alias(
            "season_groups"
        ),
    )


def count_premium_usage(links: DataFrame) -> DataFrame:
    """Count the ``tariff_groups`` linked to each premium total, and the ``compared_groups`` among them.

    A group's premiums are compared only if their sum is positive.
    """
    is_compared = F.sum("auction_eur").over(Window.partitionBy(*GROUP_KEY)) > 0
    point_key = (
        *BILL_KEY,
        "billing_month",
        "direction",
        F.col("auction_location").alias("location"),
    )
    return (
        links.withColumn("is_compared", is_compared)
        .groupBy(*point_key)
        .agg(
            F.count("*").alias("tariff_groups"),
            F.count_if("is_compared").alias("compared_groups"),
        )
    )


def find_misattributed_premiums(
    capacity_lines: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the billed premiums that are not compared exactly once, with a ``reason`` column."""
    reason = (
        F.when(F.isnull("billing_month") | F.isnull("direction"), "no key")
        .when(F.col("tariff_groups") == 0, "no group")
        .when(F.col("compared_groups") == 0, "not positive")
        .when(F.col("tariff_groups") > 1, "several groups")
    )
    premiums = _aggregate_premiums(capacity_lines).join(
        count_premium_usage(links), list(POINT_KEY), "left"
    )
    premiums = premiums.fillna(0, ["tariff_groups"]).withColumn("reason", reason)
    return premiums.where(F.isnotnull("reason")).drop("compared_groups")
