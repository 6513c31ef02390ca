"""Balance shards with longest-processing-time (LPT) scheduling, keeping groups of rows together.

Groups are sorted by descending size, and a min-heap assigns each to the least-loaded shard (Graham,
"Bounds on Multiprocessing Timing Anomalies", 1969). A single heap does not scale to a large corpus, so
groups are split into tiers of similar size, and a large tier is hash-partitioned into lanes that are
scheduled in parallel, each starting from its proportional share of the current loads. The next tier starts
from the actual loads and corrects any imbalance. If every tier fits in one lane, the result matches a single heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastally.functions.joins import join_skewed
from gastally.functions.ranking import row_number_by_blocks
from gastally.llm.frames import (
    hash_range_bucket,
    num_partitions_for,
    unique_column_name,
)
from gastally.storage import ScratchSpace


def text_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text (0 for null), plus one for the end-of-document marker."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text, treating null as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group_key: Column,
    size: Column,
    member_key: Column,
    lane_groups: int = 50_000,
    task_copies: int = 4_096,
) -> DataFrame:
    """Return ``df`` with a zero-based ``shard`` and a ``slot`` (zero-based and contiguous within each shard).

    Rows with the same ``group_key``, a short value such as an id or a digest, go to the same shard, and the
    total ``size`` per shard is balanced as far as the groups allow. Ties in group size are broken by key, so
    the result is deterministic. ``member_key`` identifies a row within its group. Slots are ordered by a hash
    of that key and the row's index among its duplicates, so a data loader does not read duplicates consecutively.

    Null keys form one group, and a null or negative size counts as 0. Duplicate rows are retained and get
    distinct slots, in batches of at most ``task_copies``. Existing shard or slot columns are replaced and all
    other columns are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    scratch = ScratchSpace(df.sparkSession)
    # A struct is never null, so the null group needs no special case in the joins.
    group_key, member_key = F.struct(group_key.alias("key")), F.xxhash64(
        member_key, group_key
    )
    size = F.greatest(size.cast("bigint"), F.lit(0))
    members = df.select(
        group_key.alias("group"), member_key.alias("member"), size.alias("size")
    ).groupBy("group", "member")
    members = scratch.stage(
        members.agg(F.sum("size").alias("size"), F.count("*").alias("copies")),
        "members",
    )
    groups = scratch.stage(
        members.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )

    sharded_members = join_skewed(
        members,
        _assign_groups_to_shards(groups, num_shards, lane_groups, scratch),
        ["group"],
    )
    member_slots = _assign_member_slots(
        sharded_members,
        members.agg(F.sum("copies")).first()[0] or 0,
        task_copies,
        scratch,
    )

    join_keys = [unique_column_name(df, "member"), unique_column_name(df, "group")]
    key_exprs = f"member AS {join_keys[0]}", f"`group` AS {join_keys[1]}"
    member_slots = member_slots.selectExpr(
        *key_exprs,
        f"batch AS {unique_column_name(df, 'batch')}",
        "shard",
        "slots AS slot",
    )
    keyed_df = df.withColumns(dict(zip(join_keys, (member_key, group_key)))).drop(
        "shard", "slot"
    )
    skewed_keys = members.where(F.col("copies") > task_copies).selectExpr(*key_exprs)
    if skewed_keys.isEmpty():
        return _assign_copy_slots(keyed_df, member_slots, join_keys)
    skewed_keys = scratch.stage(skewed_keys, "crowded")
    unskewed_df = _assign_copy_slots(
        join_skewed(keyed_df, skewed_keys, join_keys, "anti"), member_slots, join_keys
    )
    return unskewed_df.union(
        _assign_skewed_copy_slots(
            join_skewed(keyed_df, skewed_keys, join_keys, "semi"),
            member_slots,
            join_keys,
            task_copies,
            scratch,
        )
    )


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Shard ``docs`` (doc_id, text) with ``assign_shards``, balancing bytes and co-locating identical texts."""
    text = F.col("text")
    return assign_shards(
        docs, num_shards, text_digest(text), text_size(text), F.col("doc_id")
    )


def _assign_member_slots(
    sharded_members: DataFrame, num_rows: int, task_copies: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each member's ``shard`` and its copies' ``slots``, one row per ``batch`` of up to ``task_copies`` copies."""
    batches = sharded_members.withColumn(
        "batch", F.explode(F.expr(f"sequence(0, (copies - 1) DIV {task_copies})"))
    )
    copy_indices = F.expr(
        f"sequence(batch * {task_copies}, least((batch + 1) * {task_copies}, copies) - 1)"
    )
    copies = batches.repartition("member", "batch").withColumn(
        "copy", F.explode(copy_indices)
    )
    copies = copies.select(
        "group", "member", "batch", "shard", F.xxhash64("member", "copy").alias("draw")
    )
    copies = scratch.stage(copies, "seats").withColumn(
        "run", hash_range_bucket(F.col("draw"), num_rows)
    )
    numbered = row_number_by_blocks(
        copies, ["shard"], ["run"], ["draw", "member", "group", "batch"], "number"
    )
    slots = F.sort_array(F.collect_list(F.col("number") - 1)).alias("slots")
    return numbered.groupBy("member", "group", "batch", "shard").agg(slots)


def _assign_copy_slots(
    df: DataFrame, member_slots: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Assign each copy of a member one of its slots, within the task that performs the join."""
    copy_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(F.lit(0)))
    return (
        df.join(member_slots, join_keys)
        .withColumn("slot", F.element_at("slot", copy_number))
        .drop(*member_slots.columns[:-2])
    )


def _assign_skewed_copy_slots(
    df: DataFrame,
    member_slots: DataFrame,
    join_keys: list[str],
    task_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign slots to the copies of members that have too many copies for one task.

    Copies can only be distinguished by row position, which is not stable until it is materialized.
    """
    position_col, block_col, copy_col, batch_col = (
        unique_column_name(df, name) for name in ("position", "run", "copy", "batch")
    )
    df = scratch.stage(
        df.withColumn(position_col, F.monotonically_increasing_id()), "copies"
    )
    df = df.withColumn(block_col, F.expr(f"{position_col} DIV {task_copies}"))
    df = row_number_by_blocks(df, join_keys, [block_col], [position_col], copy_col)
    joined = join_skewed(
        df.withColumn(batch_col, F.expr(f"({copy_col} - 1) DIV {task_copies}")),
        member_slots,
        [*join_keys, batch_col],
    )
    slot = F.expr(f"slot[int(({copy_col} - 1) % {task_copies})]")
    return joined.withColumn("slot", slot).drop(
        *join_keys, position_col, block_col, copy_col, batch_col
    )


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, lane_groups: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the shard assigned to each group."""
    groups = groups.withColumn("magnitude", F.length(F.hex("size")))
    magnitude_stats = (
        groups.groupBy("magnitude").agg(F.count("*"), F.sum("size")).collect()
    )
    loads = np.zeros(num_shards)
    assignments = [groups.select("group", F.lit(0).alias("shard")).limit(0)]
    for min_magnitude, max_magnitude, num_groups, total_size in _plan_size_tiers(
        sorted(magnitude_stats, reverse=True), lane_groups
    ):
        tier = groups.where(F.col("magnitude").between(min_magnitude, max_magnitude))
        tier = scratch.stage(
            _schedule_tier(
                tier, num_partitions_for(num_groups, lane_groups), total_size, loads
            ),
            "wave",
        )
        for shard, size in tier.groupBy("shard").sum("size").collect():
            loads[shard] += size
        assignments.append(tier.select("group", "shard"))
    return reduce(DataFrame.unionByName, assignments)


def _plan_size_tiers(
    magnitude_stats: list[tuple[int, int, int]], lane_groups: int
) -> Iterator[tuple[int, int, int, int]]:
    """Merge adjacent magnitudes (at most 16) while they fit in one lane, yielding (min, max, group count, total size)."""
    while magnitude_stats:
        fits_in_lane = (
            np.cumsum([count for _, count, _ in magnitude_stats]) <= lane_groups
        )
        num_merged = max(1, int(fits_in_lane.sum()))
        magnitudes, counts, sizes = zip(*magnitude_stats[:num_merged])
        yield magnitudes[-1], magnitudes[0], sum(counts), sum(sizes)
        magnitude_stats = magnitude_stats[num_merged:]


def _schedule_tier(
    tier: DataFrame, num_lanes: int, total_size: int, loads: np.ndarray
) -> DataFrame:
    def schedule_lane(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by([("size", "descending"), ("tie", "ascending")])
        sizes = groups["size"].to_pylist()
        lane = groups["lane"][0].as_py()
        lane_fraction = sum(sizes) / total_size if total_size else 1
        # Rotate the tie-break order per lane so that remainders do not accumulate on the same shards.
        heap = [
            (load * lane_fraction, (shard - lane) % len(loads), shard)
            for shard, load in enumerate(loads.tolist())
        ]
        heapq.heapify(heap)
        assigned_shards = []
        for size in sizes:
            load, tiebreaker, shard = heap[0]
            heapq.heapreplace(heap, (load + size, tiebreaker, shard))
            assigned_shards.append(shard)
        return groups.select(["group", "size"]).append_column(
            "shard", pa.array(assigned_shards, pa.int32())
        )

    schema = tier.select("group", "size", F.lit(0).alias("shard")).schema.toNullable()
    with_lanes = tier.withColumns(
        {
            "lane": F.pmod(F.xxhash64("group"), F.lit(num_lanes)),
            "tie": F.col("group.key"),
        }
    )
    return with_lanes.groupBy("lane").applyInArrow(schedule_lane, schema)
