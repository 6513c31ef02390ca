"""Group contracts into families: the connected components formed by shared auctions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastally.functions.exact import MONEY_TOTAL_TYPE, total
from gastally.functions.joins import join_skewed
from gastally.functions.text import extract_auction_ids


def get_auctioned_contracts(scoped_lines: DataFrame) -> DataFrame:
    """Return each account's contracts that reference an auction, with their billed tariff and premium totals."""
    amount = F.col("billed_amount")
    is_auction = F.col("is_auction")
    contracts = scoped_lines.groupBy("account_id", "contract_ref").agg(
        total(F.when(~is_auction, amount), MONEY_TOTAL_TYPE).alias("tariff_eur"),
        total(F.when(is_auction, amount), MONEY_TOTAL_TYPE).alias("premium_eur"),
    )
    return contracts.withColumn("auctions", extract_auction_ids("contract_ref")).where(
        F.size("auctions") > 0
    )


def build_auction_edges(contracts: DataFrame) -> DataFrame:
    """Build edges from each contract's auctions to its minimum auction id.

    The nodes are auctions rather than contracts, so sharing an auction adds no edges,
    however many contracts reference it.
    """
    with_min_auction = contracts.select(
        "account_id", "auctions", F.array_min("auctions").alias("lower")
    )
    return with_min_auction.select(
        "account_id", F.explode("auctions").alias("node"), "lower"
    ).where("lower < node")


def summarize_auction_families(
    contracts: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each contract with its family's minimum contract reference, size and billed totals."""
    members = (
        contracts.withColumn("node", F.array_min("auctions"))
        .transform(join_skewed, components, ["account_id", "node"], "left")
        .withColumn("family", F.coalesce("lower", "node"))
    )
    families = members.groupBy("account_id", "family").agg(
        F.min("contract_ref").alias("family_ref"),
        F.count("*").alias("family_size"),
        F.sum("tariff_eur").alias("family_tariff_eur"),
        F.sum("premium_eur").alias("family_premium_eur"),
    )
    member_keys = members.select("account_id", "contract_ref", "family")
    return join_skewed(member_keys, families, ["account_id", "family"]).drop("family")
