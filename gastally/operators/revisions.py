"""Detect trade feed revisions that arrived after the volumes were billed.

Replaying the feed for each bill would cost O(bills * versions). Instead, each version is converted to a
delta on its shipper's timeline, and each bill looks up the running totals as of its receipt time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.functions.calendar import month_start
from gastally.functions.exact import QUANTITY_TOTAL_TYPE, zero_if_null, total
from gastally.functions.joins import join_skewed
from gastally.functions.ranking import running_sums_by_blocks
from gastally.operators.hub import TRADE_HOUR_KEY, VERSION_COLUMNS
from gastally.operators.lines import BILL_KEY

_ACCOUNT_MONTH_KEY = ["account_id", "month"]
_TIMELINE_KEY = (*_ACCOUNT_MONTH_KEY, "shippercode")


def get_fee_bills(fee_daily: DataFrame, files: DataFrame) -> DataFrame:
    """Return the bills that charge a trading fee, with the billed ``month`` and their receipt time."""
    billed_months = fee_daily.select(
        *BILL_KEY, month_start("gas_day").alias("month")
    ).distinct()
    return billed_months.join(files.select("invoice_id", "received_at"), "invoice_id")


def _truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a timestamp to the minute, avoiding the session time zone conversion in ``date_trunc``."""
    return timestamp - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), timestamp))


def compute_revision_deltas(trades: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute deltas in kWh and in the count of hours at their final quantity, per shipper, billed month and time."""
    receipt_bounds = bills.groupBy(*_ACCOUNT_MONTH_KEY).agg(
        F.min("received_at").alias("first_receipt"),
        F.max("received_at").alias("last_receipt"),
    )
    receipts_by_minute = bills.groupBy(
        *_ACCOUNT_MONTH_KEY, _truncate_to_minute(F.col("received_at")).alias("minute")
    ).agg(F.collect_set("received_at").alias("receipts"))
    # Only the latest version before each receipt affects a bill, so bucket each version to the next receipt in
    # its minute, or else to the end of the minute. Versions before the first bill share one bucket, as do those
    # after the last. This bounds the sort size by the number of minutes and bills, regardless of version count.
    enqueued_time = F.col("enqueued_time")
    next_receipt = F.array_min(
        F.filter("receipts", lambda receipt: receipt >= enqueued_time)
    )
    minute_end = _truncate_to_minute(F.least(enqueued_time, "last_receipt")) + F.expr(
        "INTERVAL 1 MINUTE"
    )
    bucket_time = F.when(
        enqueued_time > F.col("first_receipt"), F.coalesce(next_receipt, minute_end)
    )
    versions = (
        trades.withColumns(
            {
                "month": month_start("gas_day"),
                "minute": _truncate_to_minute(enqueued_time),
            }
        )
        .transform(join_skewed, receipt_bounds, _ACCOUNT_MONTH_KEY)
        .transform(
            join_skewed, receipts_by_minute, [*_ACCOUNT_MONTH_KEY, "minute"], "left"
        )
        .groupBy(*TRADE_HOUR_KEY, "month", bucket_time.alias("moment"))
        .agg(zero_if_null(F.max(F.struct(*VERSION_COLUMNS))["quantity"]).alias("kwh"))
    )
    version_window = Window.partitionBy(*TRADE_HOUR_KEY).orderBy("moment")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kwh = F.col("kwh")
    previous_kwh = F.col("before")
    final_kwh = F.col("final")
    return (
        versions.withColumns(
            {
                "before": zero_if_null(F.lag(kwh).over(version_window)),
                "final": F.last(kwh).over(unbounded_window),
            }
        )
        .groupBy(*_TIMELINE_KEY, "moment")
        .agg(
            total(kwh - previous_kwh, QUANTITY_TOTAL_TYPE).alias("kwh"),
            (
                F.count_if(kwh == final_kwh) - F.count_if(previous_kwh == final_kwh)
            ).alias("settled_hours"),
        )
    )


def summarize_revisions_after_billing(deltas: DataFrame, bills: DataFrame) -> DataFrame:
    """Compare the monthly volume as of receipt with the current volume, per bill and shipper with revised hours."""
    current_totals = deltas.groupBy(*_TIMELINE_KEY).agg(
        F.sum("kwh").alias("current_kwh"), F.sum("settled_hours").alias("hours")
    )
    receipt_events = join_skewed(
        bills.withColumnRenamed("received_at", "moment"),
        current_totals,
        _ACCOUNT_MONTH_KEY,
    )
    timeline = deltas.unionByName(receipt_events, allowMissingColumns=True)
    # Deltas have a null invoice_id and sort first, so a bill's totals include versions with the same timestamp.
    running_totals = running_sums_by_blocks(
        timeline.withColumn("day", F.col("moment").cast("date")),
        group=_TIMELINE_KEY,
        block=["day"],
        order=["moment", "invoice_id"],
        values=["kwh", "settled_hours"],
    )
    return running_totals.where(F.col("hours") > F.col("settled_hours")).select(
        *BILL_KEY,
        "shippercode",
        (F.col("hours") - F.col("settled_hours")).alias("revised_hours"),
        F.col("kwh").alias("known_kwh"),
        "current_kwh",
        (F.col("current_kwh") - F.col("kwh")).alias("change_kwh"),
    )
