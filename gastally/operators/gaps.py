"""Aggregate billing discrepancies across all checks, for dashboards and disputes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.config import Tolerances
from gastally.functions.calendar import month_index
from gastally.functions.exact import MONEY_TOTAL_TYPE, zero_if_null, safe_divide, total
from gastally.operators.lines import BILL_KEY


def settlement_payable(summary: DataFrame) -> DataFrame:
    """Return the net settlement, signed like the other charges: positive when the account pays."""
    net_rows = summary.where(F.col("line") == "Net")
    return net_rows.withColumns(
        {name: -F.col(name) for name in ("invoice_eur", "expected_eur")}
    )


def compute_bill_gaps(results: DataFrame, check_name: str) -> DataFrame:
    """Compute the verified, unverified and overcharged amounts per bill from one check's results.

    An invoiced amount with a null expected amount counts as unverified rather than overcharged.
    """

    def sum_and_round(amount: Column) -> Column:
        return F.bround(zero_if_null(F.sum(amount)), 2).cast(MONEY_TOTAL_TYPE)

    # Amounts stored as doubles are already rounded to cents. All amounts are summed as decimals.
    invoiced, expected = (
        (
            F.col(name).cast(MONEY_TOTAL_TYPE)
            if (name, "double") in results.dtypes
            else F.col(name)
        )
        for name in ("invoice_eur", "expected_eur")
    )
    totals = results.groupBy(
        *BILL_KEY, F.lit(check_name).alias("check_name"), "check_month"
    ).agg(
        sum_and_round(F.when(expected.isNotNull(), invoiced)).alias("invoice_eur"),
        sum_and_round(expected).alias("expected_eur"),
        sum_and_round(F.when(expected.isNull(), invoiced)).alias("unverified_eur"),
    )
    return totals.withColumn(
        "overcharge_eur", F.col("invoice_eur") - F.col("expected_eur")
    )


def roll_up_gaps(gaps: DataFrame) -> DataFrame:
    """Roll up totals by check, month and account. ``rollup_level`` is the number of keys a row is grouped by."""
    group_keys = ("check_name", "check_month", "account_id")
    overcharge = F.col("overcharge_eur")
    totals = gaps.rollup(*group_keys).agg(
        (len(group_keys) - F.bit_count(F.grouping_id())).alias("rollup_level"),
        F.count_distinct("invoice_id").alias("bills"),
        *[
            F.sum(name).alias(name)
            for name in ("invoice_eur", "expected_eur", "unverified_eur")
        ],
        total(F.when(overcharge > 0, overcharge), MONEY_TOTAL_TYPE).alias(
            "overcharged_eur"
        ),
        total(F.when(overcharge < 0, -overcharge), MONEY_TOTAL_TYPE).alias(
            "undercharged_eur"
        ),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def get_top_overcharges(
    gaps: DataFrame, tolerances: Tolerances, top_n: int = 5
) -> DataFrame:
    """Return each account's ``top_n`` largest overcharges, with their share of its total disputable amount."""
    overcharge = F.col("overcharge_eur")
    disputable = gaps.where(overcharge > tolerances.dispute_eur)
    rank_window = Window.partitionBy("account_id").orderBy(
        overcharge.desc(), "invoice_id", "check_name"
    )
    # Aggregate the totals separately: computing them in the same window would prevent Spark from
    # applying the top-N limit to each partition before the shuffle.
    account_totals = disputable.groupBy("account_id").agg(
        F.sum(overcharge).alias("account_eur")
    )
    return (
        disputable.withColumn("dispute_rank", F.row_number().over(rank_window))
        .where(F.col("dispute_rank") <= top_n)
        .join(account_totals, "account_id")
        .select(
            "account_id",
            "dispute_rank",
            "invoice_id",
            "check_name",
            "check_month",
            "overcharge_eur",
            safe_divide(overcharge, F.col("account_eur")).alias("share"),
        )
    )


def find_recurring_capacity_flags(flags: DataFrame, periods: DataFrame) -> DataFrame:
    """Find capacity issues that recur in two or more consecutive invoice months, with one row per streak."""
    issue_keys = ("account_id", "flag_type", "direction", "location", "note")
    flags_with_month = flags.join(
        periods.select("invoice_id", "invoice_month"), "invoice_id"
    )
    monthly_counts = flags_with_month.groupBy(*issue_keys, "invoice_month").count()
    # Gaps and islands: month index and row number both grow by one within a streak, so their difference identifies it.
    row_number = F.row_number().over(
        Window.partitionBy(*issue_keys).orderBy("invoice_month")
    )
    return (
        monthly_counts.withColumn("run", month_index("invoice_month") - row_number)
        .groupBy(*issue_keys, "run")
        .agg(
            F.min("invoice_month").alias("first_month"),
            F.max("invoice_month").alias("last_month"),
            F.count("*").alias("months"),
            F.sum("count").alias("flags"),
        )
        .where("months > 1")
        .drop("run")
    )
