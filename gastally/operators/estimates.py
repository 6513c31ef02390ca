"""Estimates from dispatch: approximate aggregates for sizing and thresholds, and a forecast of final allocations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.config import Tolerances
from gastally.functions.calendar import month_key, month_start
from gastally.functions.exact import zero_if_null
from gastally.operators.dispatch import SITE_DAY_KEY

_QUANTILES = {"p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}


def estimate_delta_quantiles(
    allocations: DataFrame, tolerances: Tolerances, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of the absolute daily delta per site, with a rank error of at most 1 / ``accuracy``."""
    abs_delta = F.abs(F.col("final_kwh") - zero_if_null("prelim_kwh"))
    quantiles = F.percentile_approx(
        abs_delta.cast("double"), list(_QUANTILES.values()), accuracy
    )
    return (
        allocations.where("has_final")
        .groupBy("location_id")
        .agg(
            F.count("*").alias("site_days"),
            F.count_if(abs_delta < tolerances.allocation_dead_band_kwh).alias(
                "below_threshold"
            ),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def estimate_active_contracts(dispatch: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct active contracts at each location, per month and overall ('ALL').

    The overall count merges the monthly HyperLogLog sketches, so dispatch is scanned once. A sketch
    has 2^``precision`` registers; the default gives a standard error of 0.8%.
    """
    contract_hash = F.xxhash64("account_id", "contract_id")
    monthly_sketches = (
        dispatch.dropna(subset=["location_id", "contract_id"])
        .groupBy("location_id", month_start("gas_day").alias("month"))
        .agg(
            F.count("*").alias("hours"),
            F.hll_sketch_agg(contract_hash, precision).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "check_month", F.explode(F.array(month_key("month"), F.lit("ALL")))
        )
        .groupBy("location_id", "check_month")
        .agg(
            F.sum("hours").alias("dispatch_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contracts"),
        )
    )


def estimate_pending_finals(
    allocations: DataFrame, min_training_days: int = 10
) -> DataFrame:
    """Estimate missing final allocations by linear regression on the preliminary allocation.

    The slope is a least-squares fit through the origin on the account's own history at the site,
    given at least ``min_training_days`` days. It falls back to a fit on all accounts at the site, then to 1.
    """
    prelim = F.col("prelim_kwh").cast("double")
    final = F.col("final_kwh").cast("double")
    moments = (
        allocations.where(F.col("has_final") & (F.col("prelim_kwh") != 0))
        .groupBy("account_id", "location_id")
        .agg(
            F.count("*").alias("days"),
            F.sum(prelim * final).alias("xy"),
            F.sum(prelim * prelim).alias("xx"),
        )
    )

    def build_fit_struct(basis: str, training_days: Column, slope: Column) -> Column:
        return F.struct(
            F.lit(basis).alias("basis"),
            training_days.cast("long").alias("training_days"),
            slope.alias("slope"),
        ).alias(f"{basis}_fit")

    account_fits = moments.where(F.col("days") >= min_training_days).select(
        "account_id",
        "location_id",
        build_fit_struct("account", F.col("days"), F.col("xy") / F.col("xx")),
    )
    site_fits = moments.groupBy("location_id").agg(
        build_fit_struct("site", F.sum("days"), F.sum("xy") / F.sum("xx"))
    )
    return (
        allocations.where(~F.col("has_final") & F.isnotnull("prelim_kwh"))
        .join(account_fits, ["account_id", "location_id"], "left")
        .join(site_fits, "location_id", "left")
        .withColumn(
            "fit",
            F.coalesce(
                "account_fit",
                "site_fit",
                build_fit_struct("none", F.lit(0), F.lit(1.0)),
            ),
        )
        .select(
            *SITE_DAY_KEY,
            "prelim_kwh",
            "fit.*",
            (F.col("fit.slope") * prelim).alias("estimated_final_kwh"),
        )
    )
