"""Mix sources according to target weights, in fixed-length token blocks.

Each source's documents are concatenated in a seeded random order and split into blocks. Each output shard
samples its per-source slot counts from a multinomial distribution. A source's n-th slot maps to a block
through a pseudorandom permutation that changes every epoch, and blocks are joined to slots by index.
Any task can compute any shard from the seed, so reruns and task retries are deterministic.

A token is a sequence of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.functions.joins import null_safe_join
from gastally.functions.ranking import running_sums_by_blocks
from gastally.llm.arrays import expand_ranges, mix64
from gastally.llm.frames import (
    hash_range_bucket,
    deduplicate_by_key,
    num_partitions_for,
    unique_column_name,
    deduplicate_wide_rows,
)
from gastally.storage import ScratchSpace

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_TOKEN_WITH_SPACE_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
# Limited because every task holds one quota per source in memory.
MAX_SOURCES = 100_000
_FAN_OUT = 32
_FEISTEL_ROUNDS = 4
_SHARDS_PER_TASK = 256


@dataclass(frozen=True)
class MixPlan:
    """The plan for a data mix. Its DataFrames are lazy, and only ``blocks`` and ``rows`` re-read the texts."""

    docs: DataFrame
    block_tokens: int
    sources: DataFrame
    """Columns: source, source_number, source_size, target."""
    layout: DataFrame
    """Columns: doc_id, source_number, size, start (the document's token offset within its source)."""
    slots: DataFrame
    """Columns: shard, slot, source_number, epoch, block, length (the number of tokens in the slot)."""

    def pieces(self) -> DataFrame:
        """Return the token ranges in each slot: shard, slot, epoch, position, doc_id, start_token, stop_token."""
        block_start = F.col("block") * self.block_tokens
        stop_token = F.least(
            "stop_token", block_start + F.col("length") - F.col("start")
        )
        joined_df = (
            self._packed(self.layout)
            .join(self.slots, ["source_number", "block"])
            .withColumn("stop_token", stop_token)
        )
        return joined_df.where("start_token < stop_token").select(
            "shard", "slot", "epoch", "position", "doc_id", "start_token", "stop_token"
        )

    def usage(self) -> DataFrame:
        """Return per-document usage: doc_id, size, source_size, target, taken (tokens over all epochs), source."""
        tokens_used_df = (
            self.pieces()
            .groupBy("doc_id")
            .agg(F.expr("sum(stop_token - start_token) AS taken"))
        )
        usage_df = self.layout.join(tokens_used_df, "doc_id", "left").fillna(
            0, ["taken"]
        )
        return usage_df.join(F.broadcast(self.sources), "source_number").select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: shard, slot, source, epoch, block, tokens.

        Each has ``block_tokens`` tokens, except for a source's last block and the last slot it fills.
        """
        texts_df = _deduplicate_docs(self.docs, "doc_id", "text").join(
            self.layout, "doc_id"
        )
        packed_df = self._packed(
            texts_df.withColumn(
                "tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
            ).drop("text")
        )
        piece = F.struct(
            "position",
            _slice_tokens(F.col("tokens"), F.struct("start_token", "stop_token")).alias(
                "tokens"
            ),
        )
        blocks_df = packed_df.groupBy("source_number", "block").agg(
            F.array_sort(F.collect_list(piece)).alias("pieces")
        )
        filled_slots_df = blocks_df.join(self.slots, ["source_number", "block"]).join(
            F.broadcast(self.sources), "source_number"
        )
        tokens = F.slice(F.flatten("pieces.tokens"), 1, F.col("length").cast("int"))
        return filled_slots_df.select(
            "shard", "slot", "source", "epoch", "block", tokens.alias("tokens")
        )

    def rows(self) -> DataFrame:
        """Return the mix as rows of ``docs``, with one row per document for each epoch that samples from it.

        If an epoch samples only some of a document's blocks, ``text`` contains just those tokens and their whitespace.
        """
        spans = F.array_sort(F.collect_list(F.struct("start_token", "stop_token")))
        doc_epochs_df = (
            self.pieces()
            .groupBy("doc_id", "epoch")
            .agg(spans.alias("spans"), F.expr("sum(stop_token - start_token) AS taken"))
        )
        spans_col = unique_column_name(self.docs, "spans")
        doc_epochs_df = doc_epochs_df.join(self.layout, "doc_id").select(
            "doc_id",
            F.when(F.col("taken") < F.col("size"), F.col("spans")).alias(spans_col),
        )
        # The single-element array makes Spark tokenise each text once instead of once per span.
        excerpt = F.transform(
            F.array(F.regexp_extract_all("text", F.lit(_TOKEN_WITH_SPACE_PATTERN), 0)),
            lambda tokens: F.array_join(
                F.flatten(
                    F.transform(spans_col, lambda span: _slice_tokens(tokens, span))
                ),
                "",
            ),
        )[0]
        text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(excerpt)
        # Staging gives Spark size statistics, so the texts are shuffled only if this side is too large to broadcast.
        doc_epochs_df = ScratchSpace(self.docs.sparkSession).stage(
            doc_epochs_df, "passes"
        )
        mixed_df = (
            deduplicate_wide_rows(self.docs, "doc_id", _dedup_tiebreaker())
            .join(doc_epochs_df, "doc_id")
            .withColumn("text", text)
        )
        return mixed_df.to(self.docs.schema.toNullable())

    def _packed(self, layout_df: DataFrame) -> DataFrame:
        """Explode each document into one row per block it overlaps."""
        block_tokens = self.block_tokens
        block_index = F.explode(
            F.expr(
                f"sequence(start DIV {block_tokens}, (start + size - 1) DIV {block_tokens})"
            )
        )
        block_offset = F.col("block") * block_tokens - F.col("start")
        return (
            layout_df.where("size > 0")
            .withColumn("block", block_index)
            .withColumns(
                {
                    "position": F.greatest(-block_offset, F.lit(0)),
                    "start_token": F.greatest(block_offset, F.lit(0)),
                    "stop_token": F.least(block_offset + block_tokens, "size"),
                }
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 1_024,
    shard_slots: int = 8_192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, source, text) containing ``budget`` times their total token count.

    The budget is split across sources by ``weights``. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed by weight. Each source contributes its target, rounded to a whole token.

    A null source is valid and uses the key ``None``. Sources without a weight contribute nothing, nor do
    null and empty texts, which have size 0. Long texts span multiple blocks. Rows with a null id are dropped,
    and rows are deduplicated by id but not by text. Other columns are preserved only by ``MixPlan.rows``.
    Empty input produces an empty mix.
    """
    if (
        min(max_epochs, block_tokens, shard_slots) < 1
        or min(budget, seed, *weights.values()) < 0
    ):
        raise ValueError(
            "Sizes and epochs must be positive, and the budget, seed and weights not negative."
        )
    spark = docs.sparkSession
    scratch = ScratchSpace(spark)
    token_count = F.coalesce(
        F.regexp_count("text", F.lit(TOKEN_PATTERN)), F.lit(0)
    ).cast("bigint")
    doc_sizes_df = scratch.stage(
        _deduplicate_docs(docs, "doc_id", "source", token_count.alias("size")), "sizes"
    )
    source_totals = _collect_sources(
        doc_sizes_df.groupBy("source").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )

    source_names = source_totals["source"].to_pylist()
    source_sizes = source_totals["size"].to_numpy()
    source_weights = np.array([weights.get(name, 0) for name in source_names], float)
    targets = allocate_capped_targets(
        source_weights, source_sizes * float(max_epochs), budget * source_sizes.sum()
    )
    sources = {
        "source": source_totals["source"],
        "source_number": np.arange(len(source_names)),
        "source_size": source_sizes,
    }
    sources = spark.createDataFrame(pa.table(sources | {"target": targets}))

    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    keyed_df = null_safe_join(doc_sizes_df, F.broadcast(sources), ["source"]).select(
        "doc_id",
        "source_number",
        "size",
        F.col("size").alias("stop"),
        sort_key.alias("place"),
        hash_range_bucket(sort_key, sum(source_totals["rows"].to_pylist())).alias(
            "run"
        ),
    )
    cumulative_df = running_sums_by_blocks(
        keyed_df, ["source_number"], ["run"], ["place", "doc_id"], ["stop"]
    )
    layout_df = scratch.stage(
        cumulative_df.selectExpr(
            "doc_id", "source_number", "size", "stop - size AS start"
        ),
        "layout",
    )

    sampler = _SlotSampler(
        source_sizes, np.rint(targets).astype(np.int64), block_tokens, shard_slots, seed
    )
    num_partitions = max(
        min(sampler.shards, spark.sparkContext.defaultParallelism),
        sampler.shards // _SHARDS_PER_TASK,
    )
    slots_df = spark.range(sampler.shards, numPartitions=num_partitions).mapInArrow(
        sampler.fill_shards, sampler.SCHEMA
    )
    # Hint a sort-merge join: Spark would otherwise estimate one row per shard and broadcast the slots.
    return MixPlan(docs, block_tokens, sources, layout_df, slots_df.hint("merge"))


def collect_source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct sources sorted by code point, with null last."""
    return _collect_sources(docs.select("source").distinct())["source"].to_pylist()


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess until no target exceeds its cap."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def _dedup_tiebreaker() -> Column:
    return F.xxhash64("source", "text", F.isnull("source"))


def _deduplicate_docs(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", _dedup_tiebreaker(), *columns)


def _collect_sources(sources_df: DataFrame) -> pa.Table:
    table = (
        sources_df.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(table) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them first."
        )
    return table


def _slice_tokens(tokens: Column, span: Column) -> Column:
    start = span["start_token"].cast("int")
    stop = span["stop_token"].cast("int")
    return F.slice(tokens, start + 1, stop - start)


class _SlotSampler:
    """Seeded sampler that assigns a source and a block to every slot."""

    SCHEMA = "shard bigint, slot bigint, source_number bigint, epoch bigint, block bigint, length bigint"

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        block_tokens: int,
        shard_slots: int,
        seed: int,
    ) -> None:
        self.sizes = np.maximum(sizes, 1)
        self.quotas = quotas
        self.block_tokens = block_tokens
        self.shard_slots = shard_slots
        self.seed = seed
        self.blocks = -(-self.sizes // block_tokens)
        full_epochs, remainder = np.divmod(quotas, self.sizes)
        self.source_slots = full_epochs * self.blocks - (-remainder // block_tokens)
        self.shards = num_partitions_for(int(self.source_slots.sum()), shard_slots)

    def fill_shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self._fill, batch["id"].to_pylist())

    def _fill(self, shard: int) -> pa.RecordBatch:
        slot_offsets, slot_counts = self._source_counts(shard)
        source, source_slot = expand_ranges(slot_offsets, slot_offsets + slot_counts)
        epoch, index = np.divmod(source_slot, self.blocks[source])
        size = self.sizes[source]
        keys = mix64(
            mix64(source.astype(np.uint64) + np.uint64(self.seed << 32))
            + epoch.astype(np.uint64)
        )
        # A source's partial final block stays last in every epoch, so an epoch can be truncated at an exact token.
        block = permute(index, size // self.block_tokens, keys)
        remaining_tokens = (
            np.minimum(size, self.quotas[source] - epoch * size)
            - index * self.block_tokens
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self.seed, 0, shard]).permutation(
                    len(source)
                ),
                "source_number": source,
                "epoch": epoch,
                "block": block,
                "length": np.minimum(remaining_tokens, self.block_tokens),
            }
        )

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of slots each source fills before this shard and within it.

        Shards sample sequentially from the sources' remaining quotas. Groups of 32, 1,024, ... shards sample
        their combined counts first, so a task only replays the draws within the groups that contain its shard.
        """
        group_size = 1
        while group_size < self.shards:
            group_size *= _FAN_OUT
        slot_offsets = np.zeros_like(self.source_slots)
        remaining = self.source_slots
        while group_size > 1:
            group_size //= _FAN_OUT
            shard_group = shard // group_size
            for group in range(shard_group - shard_group % _FAN_OUT, shard_group + 1):
                counts = _sample_capped_multinomial(
                    np.random.default_rng([self.seed, group_size, group]),
                    group_size * self.shard_slots,
                    remaining,
                )
                slot_offsets, remaining = (
                    (slot_offsets, counts)
                    if group == shard_group
                    else (slot_offsets + counts, remaining - counts)
                )
        return slot_offsets, remaining


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample per-source slot counts in proportion to ``quotas``, resampling any slots that exceed a quota."""
    if num_slots >= quotas.sum():
        return quotas
    counts = np.zeros_like(quotas)
    while num_unfilled := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(num_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``. Out-of-range indices are left unchanged.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the value is in range.
    """
    values = index.astype(np.uint64)
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(index < size)
    while len(pending):
        shift = half_bits[pending]
        mask = (1 << shift) - 1
        high = values[pending] >> shift
        low = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (
                mix64(low + mix64(key[pending] + round_index)) & mask
            )
        values[pending] = high << shift | low
        pending = pending[values[pending] >= size[pending]]
    return values.astype(np.int64)
