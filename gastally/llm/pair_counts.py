"""Corpus-wide counts of token id pairs, stored in dense vectors indexed by a minimal perfect hash.

Distinct pairs are sharded by their first id, so each shard is small and can compute the maximum count per first
id locally. Each shard has its own perfect hash. The sparse per-task counts are converted to dense vectors and
summed by tree aggregation, so neither a hot pair nor a large number of input tasks overloads a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from gastally.llm.frames import num_partitions_for
from gastally.llm.perfect_hash import NOT_FOUND, PACKED_HASH_SCHEMA, PerfectHash
from gastally.storage import ScratchSpace

# A pair is encoded as (first_id << ID_BITS) + second_id.
ID_BITS = 32


class CountShard:
    """A deserialized shard of pair counts, used for lookups within a task."""

    def __init__(self, packed: Mapping[str, bytes]) -> None:
        self.hash = PerfectHash.unpack(packed)
        self.counts = np.frombuffer(packed["counts"], np.int64)
        _, first_id_indices = np.unique(self.hash.keys >> ID_BITS, return_inverse=True)
        max_counts = np.zeros(len(first_id_indices), np.int64)
        np.maximum.at(max_counts, first_id_indices, self.counts)
        self.is_best = self.counts == max_counts[first_id_indices]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's count (0 if not found) and whether it is the maximum for the pair's first id."""
        slots = self.hash.slots(pairs)
        return self.counts[slots] * (slots != NOT_FOUND), self.is_best[slots] & (
            slots != NOT_FOUND
        )


@dataclass(frozen=True)
class PairCounts:
    table: DataFrame
    """One row per non-empty shard: ``shard``, its serialized hash, and its dense ``counts`` vector."""
    shards: int
    pairs: int
    """The number of distinct pairs. The table uses just over 16 bytes per pair."""

    def rows(self) -> DataFrame:
        """Return one row per pair: a_id, b_id, count and ``is_best`` (whether count is the maximum for that a_id)."""

        def unpack_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                CountShard(packed) for batch in batches for packed in batch.to_pylist()
            ):
                ids = np.divmod(shard.hash.keys, 1 << ID_BITS)
                yield pa.record_batch(
                    [*ids, shard.counts, shard.is_best],
                    ["a_id", "b_id", "count", "is_best"],
                )

        return self.table.mapInArrow(
            unpack_shards, "a_id bigint, b_id bigint, count bigint, is_best boolean"
        )

    def join(
        self, df: DataFrame, num_rows: int, rows_per_task: int = 1 << 21
    ) -> DataFrame:
        """Add ``count`` and ``is_best`` for each row's ``pair``, using a salted cogroup with replicated shards."""

        def append_counts(rows: pa.Table, shard: pa.Table) -> pa.Table:
            counts = np.zeros(len(rows), np.int64)
            is_best = np.zeros(len(rows), bool)
            if len(shard):
                counts, is_best = CountShard(shard.to_pylist()[0]).look_up(
                    rows["pair"].to_numpy()
                )
            enriched = rows.append_column("count", [counts]).append_column(
                "is_best", [is_best]
            )
            return enriched.drop_columns(["shard", "lane"])

        num_salts = num_partitions_for(num_rows, self.shards * rows_per_task)
        schema = df.schema.toNullable().add("count", "long").add("is_best", "boolean")
        return _cogroup_with_shards(
            df, F.xxhash64(*df.columns), self.table, self.shards, num_salts
        ).applyInArrow(append_counts, schema)


def get_shard_ids(pairs: np.ndarray, num_shards: int) -> np.ndarray:
    return (pairs >> ID_BITS) % num_shards


def sum_pair_counts(
    partial_counts: DataFrame,
    shard_pairs: int = 1 << 16,
    leaf_rows: int = 1 << 20,
    fan_in: int = 16,
) -> PairCounts:
    """Sum ``partial_counts`` (pair, count), which should be pre-aggregated within each task. The input is read once."""
    output_scratch = ScratchSpace(partial_counts.sparkSession)
    with ScratchSpace(partial_counts.sparkSession) as scratch:
        partial_counts = scratch.stage(
            partial_counts.withColumn("task", F.spark_partition_id()), "partial"
        )
        distinct_pairs = scratch.stage(
            partial_counts.select("pair").distinct(), "pairs"
        )
        num_pairs = distinct_pairs.count()
        num_shards = num_partitions_for(num_pairs, shard_pairs)
        hashes = (
            _with_shard(distinct_pairs, num_shards)
            .groupBy("shard")
            .applyInArrow(_build_shard_hash, f"shard bigint, {PACKED_HASH_SCHEMA}")
        )
        hashes = scratch.stage(hashes, "hashes")

        num_salts, vector_schema = (
            num_partitions_for(partial_counts.count(), num_shards * leaf_rows),
            "shard bigint, lane bigint, counts binary",
        )
        vectors = _cogroup_with_shards(
            partial_counts, F.xxhash64("task", "pair"), hashes, num_shards, num_salts
        ).applyInArrow(_densify, vector_schema)
        while num_salts > 1:
            num_salts = num_partitions_for(num_salts, fan_in)
            grouped = vectors.withColumn("lane", F.col("lane") % num_salts).groupBy(
                "shard", "lane"
            )
            vectors = grouped.applyInArrow(_sum_count_vectors, vector_schema)
        table = hashes.join(vectors.drop("lane").hint("merge"), "shard")
        return PairCounts(output_scratch.stage(table, "counts"), num_shards, num_pairs)


def _with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    return df.withColumn("shard", F.shiftright("pair", ID_BITS) % num_shards)


def _cogroup_with_shards(
    df: DataFrame,
    salt_hash: Column,
    shard_table: DataFrame,
    num_shards: int,
    num_salts: int,
) -> PandasCogroupedOps:
    """Cogroup ``df`` with ``shard_table`` by shard and salt (``lane``), replicating each shard's row per salt."""
    salted = _with_shard(df, num_shards).withColumn(
        "lane", F.pmod(salt_hash, F.lit(num_salts))
    )
    replicated = shard_table.withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_salts - 1)))
    )
    return salted.groupBy("shard", "lane").cogroup(replicated.groupBy("shard", "lane"))


def _build_shard_hash(pairs: pa.Table) -> pa.Table:
    perfect_hash = PerfectHash.of(pairs["pair"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": pairs["shard"][0].as_py(), **perfect_hash.pack()}]
    )


def _densify(sparse: pa.Table, shard: pa.Table) -> pa.Table:
    perfect_hash = PerfectHash.unpack(shard.to_pylist()[0])
    counts = np.zeros(len(perfect_hash.keys), np.int64)
    np.add.at(
        counts,
        perfect_hash.slots(sparse["pair"].to_numpy()),
        sparse["count"].to_numpy(),
    )
    return _to_count_vector_row(shard, counts)


def _sum_count_vectors(vectors: pa.Table) -> pa.Table:
    return _to_count_vector_row(
        vectors,
        sum(np.frombuffer(counts.as_py(), np.int64) for counts in vectors["counts"]),
    )


def _to_count_vector_row(group: pa.Table, counts: np.ndarray) -> pa.Table:
    return (
        group.select(["shard", "lane"])
        .slice(0, 1)
        .append_column("counts", pa.array([counts.tobytes()]))
    )
