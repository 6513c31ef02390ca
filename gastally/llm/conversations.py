"""Repair conversations into an optional system message followed by complete user/assistant exchanges.

Each message is assigned the first fault that applies: *blank*, *duplicate* (same role and text as an earlier
message) or *truncated* (does not end in one of ``.!?``). Keeping a message costs 0, changing its role 2,
inserting an empty message 2 and deleting a message 3. Blank and duplicate messages must be deleted, and
retaining a truncated message costs an extra 1. ``edit_tables`` computes the minimum-cost edit sequence.

A typical conversation is a single segment, and its texts are shuffled once. Larger ones are split into segments
that are summarised and traced in parallel; only the summaries, a few hundred bytes each, are sent to one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gastally.functions.joins import null_safe_join
from gastally.llm.edit_tables import (
    DELETE,
    EDIT_COSTS,
    END_VECTOR,
    SKIP_SYMBOL,
    START,
    TRACE_SCHEMA,
    EditTables,
    resolve_segment_boundaries,
)
from gastally.llm.text import WHITESPACE
from gastally.storage import ScratchSpace

FAULTS = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_SORT_COLUMNS = ("turn", "role", "text")
_SEGMENT_KEYS = ("conv_id", "segment")


@dataclass(frozen=True)
class RepairResult:
    """The edits for all conversations, with one row per segment."""

    whole: DataFrame
    """Conversations that fit in a single segment."""
    split: DataFrame
    """Segments of the conversations that were split."""

    def edits(self) -> DataFrame:
        """Return every edit with its message's turn, fault, role and text; ``segment`` and ``step`` give the order.

        The role is the value after the edit. One row may represent deleting several exact duplicates, counted in ``times``.
        """
        steps = self.whole.union(self.split).select(
            *_SEGMENT_KEYS, F.posexplode("steps").alias("step", "done")
        )
        return steps.select(*_SEGMENT_KEYS, "step", "done.*")

    def messages(self) -> DataFrame:
        """Return the repaired conversations as conv_id, turn (consecutive from 0), role and text."""
        preceding_window = (
            Window.partitionBy("conv_id")
            .orderBy("segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sizes = self.split.select(
            *_SEGMENT_KEYS, F.size(_non_deleted_steps()).alias("size")
        )
        starts = sizes.select(
            *_SEGMENT_KEYS,
            F.coalesce(F.sum("size").over(preceding_window), F.lit(0)).alias("start"),
        )
        segments = self.whole.withColumn("start", F.lit(0)).union(
            null_safe_join(self.split, starts, _SEGMENT_KEYS)
        )
        exploded = segments.select(
            "conv_id", "start", F.posexplode(_non_deleted_steps())
        )
        return exploded.selectExpr(
            "conv_id", "start + pos AS turn", "col.role", "col.text"
        )

    def report(self) -> DataFrame:
        """Return per-conversation counts of missing turns (``gaps``), faults and ``illegal`` adjacent role pairs,
        plus the repair ``cost``, the edit codes (``audit``) and the SHA-256 of the repaired ``role:text`` lines.

        Partial hashes cannot be merged, so the segments of a large conversation are streamed through one task.
        """
        edit_codes = F.transform(
            "steps", lambda step: F.repeat(step.edit, step.times.cast("int"))
        )
        lines = F.transform(
            _non_deleted_steps(),
            lambda step: F.concat(step.role, F.lit(":"), step.text),
        )
        serialized_cols = F.array_join(edit_codes, "").alias("audit"), F.array_join(
            lines, "\n"
        ).cast("binary").alias("lines")
        whole = self.whole.select("conv_id", *_COUNT_COLUMNS, *serialized_cols)
        whole = whole.withColumn("repaired_sha256", F.sha2("lines", 256)).drop("lines")
        schema = whole.schema.toNullable()
        segments = (
            self.split.select(*_SEGMENT_KEYS, *_COUNT_COLUMNS, *serialized_cols)
            .repartition("conv_id")
            .sortWithinPartitions(*_SEGMENT_KEYS)
        )
        arrow_schema = to_arrow_schema(schema)
        return whole.union(
            segments.mapInArrow(
                lambda batches: _merge_segments(batches, arrow_schema), schema
            )
        )


def repair_conversations(
    messages: DataFrame, segment_rows: int = 4_096, segment_bytes: int = 4 << 20
) -> RepairResult:
    """Find the minimum-cost repair for each conversation in ``messages`` (conv_id, turn, role, text).

    Messages are ordered by turn (nulls first), then role and text. Roles are matched on their first letter.
    Ties go to the lexicographically smallest sequence of edit codes: D(elete), I(nsert), K(eep) and R(erole).

    A null role or text is treated as a single space, and rows with a null conv_id form one conversation. Repeated
    rows count as duplicates. Texts are never split or truncated. Other columns are ignored, empty input gives empty
    output, and the segment size does not affect the result. ``gaps`` is null if it overflows a bigint.
    """
    scratch = ScratchSpace(messages.sparkSession)
    tables = EditTables()
    filled_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
        for name in ("role", "text")
    ]
    df = messages.select("conv_id", F.col("turn").cast("bigint"), *filled_cols)
    is_large = (F.count("*") > segment_rows) | (
        F.sum(F.octet_length("text")) > segment_bytes
    )
    large_ids = scratch.stage(
        df.groupBy("conv_id").agg(is_large.alias("large")).where("large").drop("large"),
        "large",
    )
    if large_ids.isEmpty():
        whole = _trace_segments(_build_single_segments(df), tables)
        return RepairResult(whole, whole.limit(0))
    sorted_df = scratch.stage(
        _sort_large_conversations(
            null_safe_join(df, large_ids, ["conv_id"], "left_semi")
        ),
        "ordered",
    )
    return RepairResult(
        _trace_segments(
            _build_single_segments(
                null_safe_join(df, large_ids, ["conv_id"], "left_anti")
            ),
            tables,
        ),
        _trace_segments(
            _build_linked_segments(sorted_df, tables, segment_rows, segment_bytes),
            tables,
        ),
    )


def _non_deleted_steps() -> Column:
    return F.filter("steps", lambda step: step.edit != DELETE)


def _with_faults(df: DataFrame) -> DataFrame:
    """Add the ``fault`` and ``symbol`` columns. The input must have a boolean ``repeated`` column."""
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE.decode())), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("repeated"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    base_symbol = 1 + 2 * F.array_position(F.lit(list("sua")), F.left("role", F.lit(1)))
    symbol = (
        F.when(F.isnull("fault"), base_symbol)
        .when(F.col("fault") == "truncated", base_symbol + 1)
        .otherwise(SKIP_SYMBOL)
    )
    return df.withColumn("fault", fault).withColumn("symbol", symbol.cast("tinyint"))


def _collect_sorted_messages(*sort_cols: str) -> Column:
    return F.sort_array(
        F.collect_list(F.struct(*sort_cols, "times", "fault", "symbol"))
    ).alias("messages")


def _build_single_segments(df: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    df = df.repartition("conv_id").withColumns(
        {"repeated": is_duplicate, "times": F.lit(1).cast("bigint")}
    )
    segments = (
        _with_faults(df)
        .groupBy("conv_id")
        .agg(_collect_sorted_messages(*_SORT_COLUMNS, "repeated"))
    )
    return segments.selectExpr(
        "*",
        "0L AS segment",
        f"{END_VECTOR} AS vector",
        f"{START} AS state",
        "true AS ends",
        "bigint(NULL) AS turn_before",
        "string(NULL) AS role_before",
    )


def _sort_large_conversations(df: DataFrame) -> DataFrame:
    """Globally sort the messages of large conversations, adding their faults and a ``position``.

    To avoid skewed sort keys, exact duplicates collapse to two rows: the first occurrence and one for the rest.
    """
    dedup_keys = ("conv_id", "role", "digest")
    df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    # Wrap turn in a struct so that null compares lowest instead of being ignored.
    turn_ranges = df.groupBy(*dedup_keys).agg(
        F.min(F.struct("turn")).alias("first"), F.max(F.struct("turn")).alias("last")
    )
    distinct_df = null_safe_join(
        df.groupBy(*dedup_keys, "turn", "text").count(),
        turn_ranges.where("first != last"),
        dedup_keys,
        "left",
    )
    stacked_df = distinct_df.selectExpr(
        "conv_id",
        *_SORT_COLUMNS,
        "stack(2, first IS NOT NULL AND NOT turn <=> first.turn, 1L, true, count - 1) AS (repeated, times)",
    )
    sorted_df = _with_faults(
        stacked_df.where("times > 0").orderBy(
            "conv_id", *_SORT_COLUMNS, "repeated", "times"
        )
    )
    return sorted_df.withColumns(
        {"position": F.monotonically_increasing_id(), "bytes": F.octet_length("text")}
    )


def _build_linked_segments(
    sorted_df: DataFrame, tables: EditTables, segment_rows: int, segment_bytes: int
) -> DataFrame:
    """Split conversations into segments, each with the boundary context needed to trace it independently."""
    run_window = Window.partitionBy("conv_id", "run").orderBy("position")
    segmented_df = sorted_df.withColumn("run", F.expr(f"position DIV {segment_rows}"))
    segmented_df = segmented_df.withColumn(
        "part", F.floor(F.sum("bytes").over(run_window) / segment_bytes)
    )

    def collect_segments(*columns: str) -> DataFrame:
        grouped = segmented_df.groupBy("conv_id", "run", "part")
        return grouped.agg(
            F.min("position").alias("segment"),
            _collect_sorted_messages("position", *columns),
        )

    @F.arrow_udf("binary")
    def summarise(symbols: pa.Array) -> pa.Array:
        return tables.summarise(symbols)

    def link_segments(group: pa.Table) -> pa.Table:
        group = group.sort_by("segment")
        vectors, states = (
            pa.array(values, pa.int32())
            for values in resolve_segment_boundaries(group["summary"].to_pylist())
        )
        return (
            group.drop_columns("summary")
            .append_column("vector", vectors)
            .append_column("state", states)
        )

    last_message = F.element_at("messages", -1)
    summaries = collect_segments("turn", "role").select(
        *_SEGMENT_KEYS,
        last_message.turn.alias("turn"),
        last_message.role.alias("role"),
        summarise("messages.symbol").alias("summary"),
    )
    schema = (
        summaries.drop("summary")
        .schema.toNullable()
        .add("vector", "integer")
        .add("state", "integer")
    )
    segment_window = Window.partitionBy("conv_id").orderBy("segment")
    boundaries = (
        summaries.groupBy("conv_id")
        .applyInArrow(link_segments, schema)
        .select(
            *_SEGMENT_KEYS,
            "vector",
            "state",
            F.lead("segment").over(segment_window).isNull().alias("ends"),
            *(
                F.lag(name).over(segment_window).alias(f"{name}_before")
                for name in ("turn", "role")
            ),
        )
    )
    return null_safe_join(collect_segments(*_SORT_COLUMNS), boundaries, _SEGMENT_KEYS)


def _trace_segments(segments: DataFrame, tables: EditTables) -> DataFrame:
    """Compute each segment's counts and edit ``steps``. The UDF receives symbols only, not message texts."""

    @F.arrow_udf(TRACE_SCHEMA)
    def trace_edits(
        symbols: pa.Array, vectors: pa.Array, states: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        return tables.trace(symbols, *map(np.asarray, (vectors, states, is_last)))

    def apply_step(step: Column) -> Column:
        message = F.get("messages", step.message)
        return F.struct(
            step.edit.alias("edit"),
            F.coalesce(message.times, F.lit(1)).alias("times"),
            message.turn.alias("turn"),
            message.fault.alias("fault"),
            F.coalesce(step.role, message.role).alias("role"),
            F.coalesce(message.text, F.lit("")).alias("text"),
        )

    counted_df = segments.withColumns(
        _count_expressions()
        | {"trace": trace_edits("messages.symbol", "vector", "state", "ends")}
    )
    cost = F.col("trace.cost") + EDIT_COSTS[DELETE] * (
        F.col("blank") + F.col("duplicate")
    )
    traced_df = counted_df.withColumns(
        {"cost": cost, "steps": F.transform("trace.steps", apply_step)}
    )
    return traced_df.select(*_SEGMENT_KEYS, *_COUNT_COLUMNS, "steps")


def _count_expressions() -> dict[str, Column]:
    def get_previous(index: Column, name: str) -> Column:
        return F.when(index == 0, F.col(f"{name}_before")).otherwise(
            F.get("messages", index - 1)[name]
        )

    def count_missing_turns(message: Column, index: Column) -> Column:
        previous_turn = get_previous(index, "turn")
        return F.when(
            message.turn > previous_turn,
            F.try_subtract(message.turn - 1, previous_turn),
        ).otherwise(0)

    def count_illegal_pairs(message: Column, index: Column) -> Column:
        role_pair = F.concat(
            *(
                F.left(role, F.lit(1))
                for role in (get_previous(index, "role"), message.role)
            )
        )
        return message.times - F.when(~role_pair.isin(*_VALID_ROLE_PAIRS), 0).otherwise(
            1
        )

    def count_faults(fault: str) -> Column:
        return F.transform(
            "messages",
            lambda message: F.when(message.fault == fault, message.times).otherwise(0),
        )

    message_counts = {
        "gaps": F.transform("messages", count_missing_turns),
        "illegal": F.transform("messages", count_illegal_pairs),
    }
    message_counts |= {fault: count_faults(fault) for fault in FAULTS}
    return {
        name: F.aggregate(counts, F.lit(0).cast("bigint"), F.try_add)
        for name, counts in message_counts.items()
    }


def _merge_segments(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    segments = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, group in groupby(segments, itemgetter("conv_id")):
        totals, audit, digest, separator = (
            dict.fromkeys(_COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in group:
            totals = {
                name: _checked_add(total, segment[name])
                for name, total in totals.items()
            }
            audit.append(segment["audit"])
            if segment["lines"]:
                digest.update(separator + segment["lines"])
                separator = b"\n"
        row = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)


def _checked_add(left: int | None, right: int | None) -> int | None:
    return (
        None if left is None or right is None or left + right >= 2**63 else left + right
    )
