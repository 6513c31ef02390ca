"""Align two tokenizations of a corpus and count corresponding token pairs.

A text is split into *groups* at the token boundaries (byte offsets) shared by both tokenizers. Within a group, every
token of A is *linked* to every token of B. Groups can transfer per-token labels or logits from one model to another,
and the counts of linked ids map one vocabulary onto the other.

The first pass computes the document frequency of each pair of ids. The second realigns the documents and looks up
the counts of their links. Tokens are never stored, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.llm.arrays import expand_ranges, group_into_lists, run_start_mask
from gastally.llm.pair_counts import (
    CountShard,
    PairCounts,
    get_shard_ids,
    sum_pair_counts,
)
from gastally.llm.text import slice_by_bytes
from gastally.llm.word_alignment import (
    AlignedTexts,
    Aligner,
    TokenizerPair,
    join_segments,
)
from gastally.storage import ScratchSpace

_BATCH_BYTES = 1 << 20
_PAIRS_PER_FLUSH = 1 << 20
_INDEX_BITS = 32
_INDEX_MASK = (1 << _INDEX_BITS) - 1
_WORD_SIZE_COLUMNS = ("n_a", "n_b", "n_groups")
_SIZE_COLUMNS = (*_WORD_SIZE_COLUMNS, "n_links")
_SCORE_COLUMNS = ("n_best", "count_sum")


def count_links(
    docs: DataFrame, tokenizers: TokenizerPair, **size_options: int
) -> PairCounts:
    """For each pair of token ids, count the rows of ``docs`` (text) in which it is linked, including duplicate rows.

    ``size_options`` are forwarded to ``sum_pair_counts`` and do not affect the counts.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tuple(tokenizers))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = np.zeros(0, np.int64)
        for _, aligned in _iter_aligned_batches(batches, tokenizers_bc):
            batch_pairs, keys, _ = _index_text_pairs(aligned)
            keys.sort()
            pair_indices = keys[run_start_mask(keys)] & _INDEX_MASK
            pairs, inverse = np.unique(
                np.concatenate([pairs, batch_pairs]), return_inverse=True
            )
            counts = np.bincount(
                inverse,
                np.concatenate(
                    [counts, np.bincount(pair_indices, minlength=len(batch_pairs))]
                ),
            )
            if len(pairs) >= _PAIRS_PER_FLUSH:
                yield pa.record_batch({"pair": pairs, "count": counts.astype(np.int64)})
                pairs = counts = pairs[:0]
        yield pa.record_batch({"pair": pairs, "count": counts.astype(np.int64)})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "pair bigint, count bigint"
    )
    pair_counts = sum_pair_counts(partial_counts.where("count > 0"), **size_options)
    tokenizers_bc.destroy()
    return pair_counts


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: PairCounts | None = None,
    broadcast_pairs: int = 1 << 21,
) -> DataFrame:
    """Align ``docs`` (doc_id, text), returning doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, alignment per row.

    Each text is encoded with a leading space and no special tokens. ``alignment`` lists each group's token ids, as in
    ``a1,a2|b1;a3|b2,b3``. ``count_sum`` sums the ``counts`` of all links (by default from ``count_links`` on the
    same documents), and ``n_best`` is the number of links with the highest count for their A id, including ties.

    A text that is null, empty, or does not round-trip byte for byte through both tokenizers has no tokens and gets
    zeros and an empty alignment. Long texts are aligned in full, and a long group's links are counted, not enumerated.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    The counts are broadcast if they hold at most ``broadcast_pairs`` pairs (about 34 MB by default). Otherwise the
    links are shuffled and joined to the counts, with the same result.
    """
    counts = counts or count_links(docs, tokenizers)
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tuple(tokenizers))
    docs = docs.select("doc_id", "text")
    base_schema = f"doc_id {docs.dtypes[0][1]}, {', '.join(f'{name} bigint' for name in _SIZE_COLUMNS)}, alignment string"
    score_fn = (
        _score_by_broadcast if counts.pairs <= broadcast_pairs else _score_by_shuffle
    )
    return score_fn(docs, tokenizers_bc, counts, base_schema).select(
        "doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS, "alignment"
    )


def parse_alignment_groups(alignment: Column) -> Column:
    """Parse an ``alignment`` string into an array of groups, each a struct of token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        ids = [
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        ]
        return F.struct(ids[0].alias("a"), ids[1].alias("b"))

    return F.transform(F.array_remove(F.split(alignment, ";"), ""), parse_group)


def _iter_aligned_batches(
    batches: Iterable[pa.RecordBatch], shipped: Broadcast
) -> Iterator[tuple[pa.RecordBatch, AlignedTexts]]:
    aligner = Aligner(shipped.value)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _BATCH_BYTES):
            yield batch[chunk], aligner.align(batch["text"][chunk])


def _index_text_pairs(
    aligned: AlignedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs and, for each pair of each word of each text, a packed (text index, distinct
    pair index) key and the pair's index in the flattened per-word pairs.
    """
    encoded_pairs = aligned.words["pairs"].flatten().dictionary_encode()
    pair_offsets = aligned.words["pairs"].offsets.to_numpy()
    word_indices, flat_indices = expand_ranges(
        pair_offsets[aligned.ids], pair_offsets[aligned.ids + 1]
    )
    text_indices = np.repeat(
        np.arange(len(aligned.bounds) - 1), np.diff(aligned.bounds)
    )
    return (
        encoded_pairs.dictionary.to_numpy(),
        (text_indices << _INDEX_BITS)[word_indices]
        | encoded_pairs.indices.to_numpy()[flat_indices],
        flat_indices,
    )


def _count_links_per_pair(aligned: AlignedTexts) -> pa.ListArray:
    """For each text, list every distinct ``pair`` it contains with its number of ``links``."""
    pairs, keys, flat_indices = _index_text_pairs(aligned)
    keys, inverse = np.unique(keys, return_inverse=True)
    link_counts = np.zeros(len(keys), np.int64)
    np.add.at(
        link_counts, inverse, aligned.words["links"].flatten().to_numpy()[flat_indices]
    )
    pair_links = pa.record_batch(
        {"pair": pairs[keys & _INDEX_MASK], "links": link_counts}
    ).to_struct_array()
    return group_into_lists(pair_links, keys >> _INDEX_BITS, len(aligned.bounds) - 1)


def _describe(
    batch: pa.RecordBatch, aligned: AlignedTexts
) -> dict[str, np.ndarray | pa.Array]:
    return {
        "doc_id": batch["doc_id"],
        **{
            name: aligned.totals(aligned.words[name].to_numpy())
            for name in _WORD_SIZE_COLUMNS
        },
        "n_links": aligned.link_totals(1),
        "alignment": join_segments(
            aligned.words["alignment"].take(aligned.ids), aligned.bounds, ";"
        ).cast(pa.string()),
    }


def _score_by_broadcast(
    docs: DataFrame, shipped: Broadcast, counts: PairCounts, described: str
) -> DataFrame:
    counts_bc = docs.sparkSession.sparkContext.broadcast(
        counts.table.toArrow().to_pylist()
    )
    num_shards = counts.shards

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {packed["shard"]: CountShard(packed) for packed in counts_bc.value}
        for batch, aligned in _iter_aligned_batches(batches, shipped):
            encoded_pairs = aligned.words["pairs"].flatten().dictionary_encode()
            pairs = encoded_pairs.dictionary.to_numpy()
            pair_indices = encoded_pairs.indices.to_numpy()
            shard_ids = get_shard_ids(pairs, num_shards)
            pair_counts = np.zeros_like(pairs)
            is_best = np.zeros(len(pairs), bool)
            for shard_id, shard in shards.items():
                indices = np.flatnonzero(shard_ids == shard_id)
                pair_counts[indices], is_best[indices] = shard.look_up(pairs[indices])
            scores = {
                "n_best": aligned.link_totals(is_best[pair_indices]),
                "count_sum": aligned.link_totals(pair_counts[pair_indices]),
            }
            yield pa.record_batch(_describe(batch, aligned) | scores)

    return docs.mapInArrow(
        score_partition, f"{described}, n_best bigint, count_sum bigint"
    )


def _score_by_shuffle(
    docs: DataFrame, shipped: Broadcast, counts: PairCounts, described: str
) -> DataFrame:
    def list_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, aligned in _iter_aligned_batches(batches, shipped):
            yield pa.record_batch(
                _describe(batch, aligned) | {"pairs": _count_links_per_pair(aligned)}
            )

    # doc_id may be duplicated or null, so add a surrogate key, which is stable once materialized.
    aligned_docs = docs.mapInArrow(
        list_links, f"{described}, pairs array<struct<pair: bigint, links: bigint>>"
    )
    aligned_docs = ScratchSpace(docs.sparkSession).stage(
        aligned_docs.withColumn("row", F.monotonically_increasing_id()), "links"
    )
    doc_pairs = aligned_docs.select("row", F.inline("pairs"))
    scores = (
        counts.join(doc_pairs, doc_pairs.count())
        .groupBy("row")
        .agg(
            F.expr("sum(links) FILTER (WHERE is_best) AS n_best"),
            F.expr("sum(links * count) AS count_sum"),
        )
    )
    return aligned_docs.join(scores, "row", "left").fillna(0, list(_SCORE_COLUMNS))
