"""Compute net positions at the trading hub from dispatch nominations and the versioned trade feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.config import Market
from gastally.functions.calendar import month_index
from gastally.functions.exact import (
    QUANTITY_TOTAL_TYPE,
    bulk_quantity_sum,
    zero_if_null,
    total,
)
from gastally.functions.joins import join_skewed
from gastally.operators.dispatch import ACCOUNT_DAY_KEY, NOMINATION_KEY

CONTRACT_KEY = ("account_id", "contract_id")
TRADE_HOUR_KEY = ("account_id", "counterparty", "shippercode", "delivery_time")
POSITION_KEY = (*ACCOUNT_DAY_KEY, "shipper_code")

# Sort order for versions of a traded hour. The quantity columns break timestamp ties deterministically.
VERSION_COLUMNS = ("enqueued_time", "quantity", "quantity_unit")

_MONTH_BUCKETS = 24


def hub_mapping(shipper_mapping: DataFrame, market: Market) -> DataFrame:
    """Filter the contract-to-shipper mapping to rows delivered at the hub."""
    hub_rows = shipper_mapping.where(F.col("node_id_delivery") == market.hub_code)
    return hub_rows.withColumnRenamed("contract_group_id", "contract_id").drop(
        "node_id_delivery"
    )


def summarize_hub_mapping(mapping: DataFrame) -> DataFrame:
    """Count mapping rows, shippers, contracts and open-ended rows per account."""
    return mapping.groupBy("account_id").agg(
        F.count("*").alias("mapping_rows"),
        F.count_distinct("shipper_code").alias("shippers"),
        F.count_distinct("contract_id").alias("contracts"),
        F.count_if(F.isnull("valid_to")).alias("open_ended"),
    )


def _mapping_is_valid() -> Column:
    """Check whether the validity range includes 00:00 on the gas day. Null bounds are open-ended."""
    midnight = F.col("gas_day").cast("timestamp_ntz")
    return F.isnull("is_marker") & midnight.between(
        F.coalesce("valid_from", midnight), F.coalesce("valid_to", midnight)
    )


def _join_by_month(nominations: DataFrame, mapping: DataFrame, how: str) -> DataFrame:
    """Join on contract and month bucket to spread each contract's rows across tasks.

    Months are bucketed modulo 24, which limits replication of open-ended mapping rows. For outer joins, each
    mapped contract also gets a never-valid marker row in every bucket to distinguish it from unmapped contracts.
    """
    first_month = month_index("valid_from")
    last_month = month_index("valid_to")
    all_buckets = F.sequence(F.lit(0), F.lit(_MONTH_BUCKETS - 1))
    months = F.when(
        F.abs(last_month - first_month) < _MONTH_BUCKETS,
        F.sequence(first_month, last_month),
    ).otherwise(all_buckets)
    markers = (
        mapping.select(*CONTRACT_KEY, F.lit(True).alias("is_marker"))
        .distinct()
        .where(F.lit(how != "inner"))
    )
    exploded_mapping = mapping.unionByName(
        markers, allowMissingColumns=True
    ).withColumn("slot", F.explode(months))
    return join_skewed(
        nominations.withColumn("slot", month_index("gas_day") % _MONTH_BUCKETS),
        exploded_mapping.withColumn("slot", F.col("slot") % _MONTH_BUCKETS),
        [*CONTRACT_KEY, "slot"],
        how,
    )


def _deduplicate_with_counts(mapping: DataFrame) -> DataFrame:
    """Deduplicate rows with the same contract, shipper and gas days, storing the row count in ``copies``.

    Each duplicate adds the volume again. Using the count as a weight preserves this without join fan-out.
    """

    def to_midnight(timestamp: Column, offset_days: int) -> Column:
        return F.date_add(timestamp.cast("date"), offset_days).cast("timestamp_ntz")

    valid_from = to_midnight(
        F.col("valid_from") - F.expr("INTERVAL 1 MICROSECOND"), 1
    ).alias("valid_from")
    valid_to = to_midnight(F.col("valid_to"), 0).alias("valid_to")
    return mapping.groupBy(*CONTRACT_KEY, "shipper_code", valid_from, valid_to).agg(
        F.count("*").alias("copies")
    )


def map_shippers(nominations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return one row per nomination and mapping row valid on its gas day.

    Nominations whose contract is missing from the mapping are kept with a null shipper.
    """
    mapped = _join_by_month(nominations, mapping, "left").where(_mapping_is_valid())
    return mapped.select(*NOMINATION_KEY, "volume_kwh", "shipper_code")


def mapping_problems(nominations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return nominations whose volume the mapping drops or double-counts, with one row per ``problem``."""
    is_valid = _mapping_is_valid()
    has_shipper = F.isnotnull("shipper_code")
    problems = F.array(
        F.when(F.bool_or(is_valid & ~has_shipper), "unmapped"),
        F.when(~F.bool_or(is_valid), "out_of_range"),
        F.when(F.sum(F.when(is_valid & has_shipper, F.col("copies"))) > 1, "overlap"),
    )
    return (
        _join_by_month(nominations, _deduplicate_with_counts(mapping), "left")
        .groupBy(*NOMINATION_KEY, "volume_kwh")
        .agg(problems.alias("problems"))
        .select(*NOMINATION_KEY, "volume_kwh", F.explode("problems").alias("problem"))
        .where(F.isnotnull("problem"))
    )


def summarize_unmapped_contracts(
    problems: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Aggregate the affected days and volume by contract, problem and any extra ``group_cols``."""
    return problems.groupBy(*CONTRACT_KEY, "problem", *group_cols).agg(
        F.count_distinct("gas_day").alias("days"),
        F.min("gas_day").alias("first_day"),
        F.max("gas_day").alias("last_day"),
        F.sum("volume_kwh").alias("volume_kwh"),
    )


def _gas_day() -> Column:
    """Derive ``gas_day`` from the calendar date of delivery, without applying the gas day's start offset."""
    return F.col("delivery_time").cast("date").alias("gas_day")


def hub_trades(trade_feed: DataFrame, market: Market) -> DataFrame:
    """Return all versions of the hours traded at the hub."""
    is_hub_trade = (F.col("location_name") == market.hub_feed_name) & F.isnotnull(
        "delivery_time"
    )
    return trade_feed.where(is_hub_trade).select(
        *TRADE_HOUR_KEY, _gas_day(), *VERSION_COLUMNS
    )


def latest_feed(versions: DataFrame) -> DataFrame:
    """Return the latest version of each traded hour.

    Uses ``max`` instead of a ranking window to allow map-side aggregation. It also works incrementally:
    applying it to a previous result plus new versions is equivalent to a full recompute.
    """
    latest = versions.groupBy(*TRADE_HOUR_KEY).agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("newest")
    )
    return latest.select(
        *TRADE_HOUR_KEY,
        _gas_day(),
        "newest.enqueued_time",
        "newest.quantity_unit",
        "newest.quantity",
    )


def dispatched_volumes(nominations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the nominated volumes that map to a shipper, as ``dispatch_kwh``."""
    shipper_mapping = _deduplicate_with_counts(
        mapping.where(F.isnotnull("shipper_code"))
    )
    mapped = _join_by_month(nominations, shipper_mapping, "inner").where(
        _mapping_is_valid()
    )
    return mapped.select(
        *POSITION_KEY, (F.col("volume_kwh") * F.col("copies")).alias("dispatch_kwh")
    )


def traded_volumes(latest_trades: DataFrame) -> DataFrame:
    """Sum feed volumes per account, day and shipper as ``feed_kwh``, dropping rows with no shipper or unit."""
    valid_trades = latest_trades.dropna(
        subset=["shippercode", "quantity_unit"]
    ).withColumnRenamed("shippercode", "shipper_code")
    return valid_trades.groupBy(*POSITION_KEY).agg(
        bulk_quantity_sum(latest_trades, "quantity").alias("feed_kwh")
    )


def net_positions(dispatched: DataFrame, traded: DataFrame) -> DataFrame:
    """Compute the net volume per account, day and shipper across both sources. Units are not converted."""
    positions = (
        dispatched.unionByName(traded, allowMissingColumns=True)
        .groupBy(*POSITION_KEY)
        .agg(
            *[
                total(name, QUANTITY_TOTAL_TYPE).alias(name)
                for name in ("dispatch_kwh", "feed_kwh")
            ]
        )
    )
    net_kwh = F.col("dispatch_kwh") + F.col("feed_kwh")
    position = (
        F.when(net_kwh > 0, "NET BUY").when(net_kwh < 0, "NET SELL").otherwise("FLAT")
    )
    return positions.withColumns({"net_kwh": net_kwh, "net_position": position})


def net_sell_volume(positions: DataFrame) -> DataFrame:
    """Sum the daily net sales subject to the fee. Purchases from other shippers do not offset them."""
    sell_kwh = F.when(F.col("net_kwh") < 0, F.abs("net_kwh"))
    return positions.groupBy(*ACCOUNT_DAY_KEY).agg(
        F.count("*").alias("shippers"),
        F.count(sell_kwh).alias("selling_shippers"),
        zero_if_null(F.sum(sell_kwh)).alias("sell_kwh"),
    )
