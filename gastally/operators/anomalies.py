"""Compute an anomaly score for each charge, including kinds of charge that no check covers.

Charges span orders of magnitude, so they are compared on a log scale. Baselines use the median
and an IQR-based spread, which are robust to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.functions.joins import join_skewed
from gastally.functions.ranking import running_sums_by_blocks
from gastally.functions.text import strip
from gastally.operators.lines import BILL_KEY

# Minimum spread per feature. Tariffs are often constant, and without a floor any deviation
# would get an infinite score. 'formula' is the amount relative to quantity times price, and 'sign'
# is 1 where the two have opposite signs.
_MIN_SPREAD = {
    "quantity": 0.25,
    "amount": 0.25,
    "price": 0.01,
    "formula": 0.02,
    "sign": 0.1,
}
# Volumes depend on account size, whereas tariffs are the same for all accounts.
_PER_ACCOUNT_FEATURES = ("quantity", "amount")

_BIN_WIDTH = 0.005
_NORMAL_IQR = 1.349
_HALF_CENT = 0.005


def extract_charge_features(charges: DataFrame) -> DataFrame:
    """Return each charge with its ``kind`` and a ``features`` struct."""

    def log_magnitude(name: str, resolution: float) -> Column:
        return F.log(F.greatest(F.abs(name).cast("double"), F.lit(resolution)))

    quantity = log_magnitude("qty", 1e-6)
    price = log_magnitude("up", 1e-9)
    amount = log_magnitude("amount", 1e-2)
    expected_amount = F.col("qty").cast("double") * F.col("up").cast("double")
    # Treat up to half a cent of the difference as rounding error, however small the amount.
    difference = F.abs("amount").cast("double") - F.abs(expected_amount)
    residual = F.signum(difference) * F.greatest(
        F.abs(difference) - _HALF_CENT, F.lit(0)
    )
    formula = F.log(
        (F.greatest(F.abs(expected_amount) + residual, F.lit(0)) + _HALF_CENT)
        / (F.abs(expected_amount) + _HALF_CENT)
    )
    sign = (F.signum("amount") * F.signum(expected_amount) < 0).cast("double")
    features = {
        "quantity": quantity,
        "amount": amount,
        "price": price,
        "formula": formula,
        "sign": sign,
    }
    entry_type = F.when(F.col("amount") < 0, "credit").otherwise("charge")
    kind = F.concat_ws(
        " / ", strip("category"), strip("line_type"), "up_unit", entry_type
    )
    return charges.select(
        *BILL_KEY,
        "line_ord",
        "gas_day",
        kind.alias("kind"),
        "qty",
        "up",
        "amount",
        F.struct(*[value.alias(name) for name, value in features.items()]).alias(
            "features"
        ),
    )


def fit_charge_baselines(features_df: DataFrame) -> DataFrame:
    """Compute the line count (``lines``) and each feature's median and spread (``usual``) at three levels.

    The levels are per account and kind, per kind (null account), and global (null kind).
    Quartiles come from a histogram, which allows map-side aggregation, bounds the size of every window,
    and makes the model independent of how the input is partitioned.
    """
    group_keys = ("account_id", "kind", "feature")
    feature_values = features_df.select("account_id", "kind", "features.*").unpivot(
        group_keys[:2], list(_MIN_SPREAD), "feature", "value"
    )
    account_bins = feature_values.groupBy(
        *group_keys, (F.rint(F.col("value") / _BIN_WIDTH) * _BIN_WIDTH).alias("bin")
    ).count()
    bins = account_bins.groupingSets(
        [(*group_keys[level:], "bin") for level in range(3)], *group_keys, "bin"
    ).agg(F.sum("count").alias("count"))
    running_window = Window.partitionBy(*group_keys).orderBy("bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = bins.withColumns(
        {
            "seen": F.sum("count").over(running_window),
            "lines": F.sum("count").over(full_window),
        }
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("seen") >= rank, F.col("bin")))

    # Round quartile ranks toward the median, so one outlier cannot inflate the spread even with only three lines.
    line_count = F.col("lines")
    q1_rank = F.ceil((line_count + 3) / 4)
    spread = (
        F.abs(value_at_rank(line_count + 1 - q1_rank) - value_at_rank(q1_rank))
        / _NORMAL_IQR
    )
    baseline_columns = [
        F.first(
            F.when(F.col("feature") == feature, F.col("norm")), ignorenulls=True
        ).alias(feature)
        for feature in _MIN_SPREAD
    ]
    return (
        cumulative.groupBy(*group_keys, "lines")
        .agg(
            F.struct(
                value_at_rank(line_count / 2).alias("median"), spread.alias("spread")
            ).alias("norm")
        )
        .groupBy("account_id", "kind", "lines")
        .agg(F.struct(*baseline_columns).alias("usual"))
    )


def score_charges(
    features_df: DataFrame, model: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Score each charge by its largest robust z-score across features.

    Account baselines are shrunk toward the kind baseline, and kind baselines toward the global one. A group
    with one line is scored entirely against the broader baseline, whose weight halves with each additional
    line. Rare kinds get a penalty of that same weight times ``threshold``, the score at which a line is flagged.
    """
    account = F.col("account_id")
    global_baseline = model.where(F.isnull("kind")).first()
    account_baselines = model.where(account.isNotNull()).selectExpr(
        "account_id", "kind", "usual AS own", "pow(0.5, lines - 1) AS own_doubt"
    )
    kind_baselines = model.where(account.isNull()).selectExpr(
        "kind", "usual", "pow(0.5, lines - 1) AS doubt"
    )
    joined = join_skewed(
        join_skewed(features_df, account_baselines, ["account_id", "kind"]),
        kind_baselines,
        ["kind"],
    )

    def baseline_sql(feature: str, stat: str) -> str:
        kind_sql = f"(doubt * {global_baseline.usual[feature][stat] if global_baseline else 0:e} + (1 - doubt) * usual.{feature}.{stat})"
        return (
            f"(own_doubt * {kind_sql} + (1 - own_doubt) * own.{feature}.{stat})"
            if feature in _PER_ACCOUNT_FEATURES
            else kind_sql
        )

    def robust_z_score(feature: str) -> Column:
        distance = F.abs(
            F.col("features")[feature] - F.expr(baseline_sql(feature, "median"))
        )
        return distance / F.greatest(
            F.expr(baseline_sql(feature, "spread")), F.lit(_MIN_SPREAD[feature])
        )

    deviations = {
        f"{feature}_deviation": robust_z_score(feature) for feature in _MIN_SPREAD
    }
    rarity_penalty = F.col("doubt") * threshold
    max_deviation = F.greatest(*deviations)
    score = F.round(rarity_penalty + max_deviation, 4)
    reasons = [
        F.when(F.col(column) == max_deviation, feature)
        for feature, column in zip(_MIN_SPREAD, deviations)
    ]
    return joined.withColumns(deviations).select(
        *features_df.drop("features").columns,
        score.alias("score"),
        F.coalesce(F.when(rarity_penalty > max_deviation, "rare kind"), *reasons).alias(
            "reason"
        ),
        (score >= threshold).alias("is_unusual"),
    )


def rank_charges(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_rank``, each line's rank within its account by descending score. Ties share a rank.

    Ranks come from blockwise running sums of the line count per score, so no account is sorted in a single task.
    """
    counts = (
        scored.groupBy("account_id", "score")
        .count()
        .selectExpr(
            "*",
            "count AS so_far",
            "-score AS place",
            "floor(-100 * log1p(score)) AS block",
        )
    )
    running_counts = running_sums_by_blocks(
        counts, ["account_id"], ["block"], ["place"], ["so_far"]
    )
    ranks = running_counts.selectExpr(
        "account_id", "score", "so_far - count + 1 AS anomaly_rank"
    )
    return join_skewed(scored, ranks, ["account_id", "score"])
