"""Compare each long-term tariff with the most common tariff across accounts for the same service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastally.config import Tolerances
from gastally.functions.exact import PRICE, rounded_percent
from gastally.functions.joins import null_safe_join
from gastally.operators.lines import BILL_KEY
from gastally.operators.tariffs import is_long_term

_SERVICE_KEY = ("billing_month", "direction", "location", "capacity_type")
_MIN_PEER_ACCOUNTS = 2


def compare_tariffs_to_peers(
    tariff_groups: DataFrame, tolerances: Tolerances
) -> DataFrame:
    """Return each long-term tariff with its peer reference tariff and a comparison status.

    ``tariff_groups`` must already have premiums attached. The reference is the tariff billed to the most
    distinct accounts, so duplicate bills add no weight. Ties resolve to the lowest tariff.
    """
    peer_key = (*_SERVICE_KEY, "tariff_unit")
    long_term_tariffs = tariff_groups.where(is_long_term() & F.isnotnull("tariff"))
    # Subtotal rows have a null tariff and count distinct accounts across all tariffs.
    account_counts = long_term_tariffs.groupingSets(
        [peer_key, (*peer_key, "tariff")], *peer_key, "tariff"
    ).agg(F.count_distinct("account_id").alias("accounts"))
    most_common = F.max(
        F.when(
            F.isnotnull("tariff"),
            F.struct("accounts", (-F.col("tariff")).alias("negated")),
        )
    )
    reference_tariffs = account_counts.groupBy(*peer_key).agg(
        F.max("accounts").alias("accounts"),
        most_common["accounts"].alias("usual_accounts"),
        (-most_common["negated"]).cast(PRICE).alias("usual_tariff"),
    )
    tariff_diff = F.col("usual_tariff") - F.col("tariff")
    is_mismatch = F.coalesce(
        F.abs("gap_pct") > float(tolerances.capacity_pct), tariff_diff != 0
    )
    status = (
        F.when(F.col("usual_accounts") < _MIN_PEER_ACCOUNTS, "NO REFERENCE")
        .when(is_mismatch, "MISMATCH")
        .otherwise("OK")
    )
    compared = null_safe_join(long_term_tariffs, reference_tariffs, peer_key).select(
        *BILL_KEY,
        *_SERVICE_KEY,
        "tariff",
        "tariff_unit",
        (F.col("premium_eur") > 0).alias("has_premium"),
        "accounts",
        "usual_accounts",
        "usual_tariff",
        rounded_percent(tariff_diff, F.col("tariff"), 3).alias("gap_pct"),
    )
    return compared.withColumn("status", status)
