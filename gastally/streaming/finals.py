"""Track which account months have final allocations and are ready for settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gastally.config import AuditConfig
from gastally.operators.dispatch import SITE_DAY_KEY, home_dispatch, site_totals
from gastally.operators.readiness import final_allocation_status
from gastally.plans.steps import AuditSteps
from gastally.sinks.store import CHECK_MONTH, Store, with_period
from gastally.sources.tables import Inputs
from gastally.storage import ScratchSpace
from gastally.streaming.runner import start_stream


def start_final_allocations(
    dispatch: DataFrame,
    inputs: Inputs,
    store: Store,
    config: AuditConfig | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``final_allocations`` for the months affected by each micro-batch.

    Running totals would double-count a replayed batch. To stay idempotent, partial sums per site and
    day are stored in ``site_day_parts``, keyed by batch ID, and the totals are aggregated from there.
    """
    # Filter and select here: predicate pushdown and column pruning don't reach the scan from inside a micro-batch.
    home_rows = home_dispatch(dispatch, (config or AuditConfig()).market)
    allocations = home_rows.select(
        *SITE_DAY_KEY, "preliminary_allocation", "final_allocation"
    )

    def process_batch(batch: DataFrame, batch_id: int, scratch: ScratchSpace) -> None:
        batch_totals = with_period(
            site_totals(batch, AuditSteps(inputs, config).settlement_sites), CHECK_MONTH
        )
        partial_sums = scratch.stage(
            batch_totals.withColumn("batch_id", F.lit(batch_id).cast("long")), "parts"
        )
        partitions = store.table("site_day_parts").partitions_of(partial_sums)
        store.table("site_day_parts").replace(
            partial_sums, partial_sums.select("batch_id"), within=partitions
        )

        affected_keys = partial_sums.select("account_id", CHECK_MONTH).distinct()
        site_days = (
            store.table("site_day_parts")
            .read_partitions(partitions)
            .join(affected_keys, affected_keys.columns, "left_semi")
            .groupBy(*SITE_DAY_KEY)
            .agg(*[F.sum(name).alias(name) for name in ("prelim_kwh", "final_kwh")])
        )
        store.table("final_allocations").rewrite(
            partitions, final_allocation_status(site_days), affected_keys
        )

    return start_stream(
        "final_allocations", allocations, store, process_batch, trigger_interval
    )
