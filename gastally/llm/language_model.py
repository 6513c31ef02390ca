"""Score texts with an n-gram language model smoothed by deleted interpolation.

See Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse Data" (1980).
Each order interpolates its maximum-likelihood estimate with the next lower-order model,

    P_n(w | h) = weight * c(h, w) / c(h) + (1 - weight) * P_(n-1)(w | h without its first word),

down to a uniform distribution over the vocabulary plus one unknown word. The weight depends on the order
and on the context's frequency bucket, the bit length of c(h). To learn the weights, a fraction of the
training texts is held out ("deleted") from the counts, and expectation-maximisation fits the weights to them.
Scoring then uses the counts from all training texts. N-grams are identified by a 64-bit hash and never pruned.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.llm.arrays import offsets, segment_sums, mix64
from gastally.llm.corpus_counts import REQUEST_SCHEMA, CorpusCounts, pack, unpack
from gastally.llm.frames import num_partitions_for, releasing_shuffles
from gastally.llm.text import WHITESPACE, slice_by_bytes, split_words
from gastally.storage import ScratchSpace

# Chunk roles. The first two are also row indices into the count arrays.
_RETAINED, _DELETED, _UNSEEN = range(3)
_START, _END = range(2)
_NUM_BUCKETS = 64
_BINS_PER_OCTAVE = 32
_MAX_EM_ITERATIONS = 2_000
_EM_TOLERANCE = 1e-7

_CHUNK_SCHEMA = "chunk bigint, role int, tokens bigint, doc_ids array<bigint>, hashes binary, stream binary"
_SCORE_SCHEMA = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    scores: DataFrame
    """Columns: doc_id, trained, n_tokens, n_known (seen in training), base_score and score (both log10)."""
    train_tokens: int
    vocabulary: int
    weights: np.ndarray
    """Interpolation weights, indexed by order and by the bit length of the context count."""


def score_corpus(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    deleted_percent: int = 10,
    base_smoothing: float = 0.1,
    chunk_bytes: int = 4 << 20,
    bucket_keys: int = 2 << 20,
    hop_bits: int = 14,
) -> ScoredCorpus:
    """Train on the rows of ``docs`` (doc_id, text) where ``training`` is true, then score every row.

    ``score`` is the text's log10 probability under the interpolated model. ``base_score`` is a unigram baseline
    with ``base_smoothing`` added to each count. Identical texts are held out together, so that duplicates
    do not inflate the weights. The last three parameters only control how the work is partitioned.

    A null text is treated as empty and has only the end token. A text over ``chunk_bytes`` gets its own chunk.
    Duplicate rows and rows with a null id are all counted and returned. Other columns are ignored. With no
    training rows all scores are 0. Weights with no evidence default to 0.5. Empty input produces empty output.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    scratch = ScratchSpace(spark)
    is_held_out = (
        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(100)) < deleted_percent
    )
    role = F.when(
        training, F.when(is_held_out, _DELETED).otherwise(_RETAINED)
    ).otherwise(_UNSEEN)
    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text", role.alias("role"))
    chunks_df = scratch.stage(
        texts_df.mapInArrow(
            lambda batches: _encode(batches, chunk_bytes), _CHUNK_SCHEMA
        ),
        "chunks",
    )
    tokens_by_role = dict.fromkeys(range(3), 0) | dict(
        chunks_df.groupBy("role").sum("tokens").collect()
    )

    counter = CorpusCounts(
        2,
        num_partitions_for(sum(tokens_by_role.values()), bucket_keys).bit_length(),
        hop_bits,
    )
    # Process one order at a time, so executor disks only hold the shuffled requests for a single order.
    with releasing_shuffles(spark):
        counts_by_order = [
            scratch.stage(_lookup_ngram_counts(chunks_df, length, counter), "counts")
            for length in range(1, order + 1)
        ]
    counts_df = reduce(DataFrame.union, counts_by_order)
    retained_vocab_size, vocab_size = _vocabulary_sizes(chunks_df)

    def apply_with_counts(
        selected_chunks_df: DataFrame, selected_counts_df: DataFrame, func, schema: str
    ) -> DataFrame:
        def process_chunk(chunk: pa.Table, counts: pa.Table) -> pa.Table:
            totals = (
                counter.totals(counts.filter(pc.field("length") == length))
                for length in range(1, order + 1)
            )
            return func(_TokenChunk(chunk.to_pylist()[0]), totals)

        return (
            selected_chunks_df.groupBy("chunk")
            .cogroup(selected_counts_df.groupBy("asker"))
            .applyInArrow(process_chunk, schema)
        )

    def pack_held_out_events(
        chunk: _TokenChunk, totals: Iterable[np.ndarray]
    ) -> pa.Table:
        events = chunk.events(
            (by_role[_RETAINED] for by_role in totals), tokens_by_role[_RETAINED]
        )
        return pa.table({"events": [pack(np.array(list(events)))]})

    held_out_dfs = chunks_df.where(F.col("role") == _DELETED), counts_df.where(
        F.col("asker") % 3 == _DELETED
    )
    events_df = scratch.stage(
        apply_with_counts(*held_out_dfs, pack_held_out_events, "events binary"),
        "events",
    )
    weights = _fit_weights(events_df, order, retained_vocab_size)
    train_tokens = tokens_by_role[_RETAINED] + tokens_by_role[_DELETED]

    def score_chunk(chunk: _TokenChunk, totals: Iterable[np.ndarray]) -> pa.Table:
        events = list(
            chunk.events((by_role.sum(axis=0) for by_role in totals), train_tokens)
        )
        unigram_counts, _ = events[0]
        base_probs = (unigram_counts + base_smoothing) / (
            train_tokens + base_smoothing * (vocab_size + 1)
        )
        return pa.table(
            {
                "doc_id": pa.array(chunk.doc_ids, pa.int64()),
                "trained": np.full(len(chunk.doc_ids), chunk.role != _UNSEEN),
                "n_tokens": np.diff(chunk.bounds),
                "n_known": segment_sums(unigram_counts > 0, chunk.bounds).astype(
                    np.int64
                ),
                "base_score": segment_sums(np.log10(base_probs), chunk.bounds),
                "score": segment_sums(
                    np.log10(_interpolate(events, weights, vocab_size)), chunk.bounds
                ),
            }
        )

    return ScoredCorpus(
        apply_with_counts(chunks_df, counts_df, score_chunk, _SCORE_SCHEMA),
        train_tokens,
        vocab_size,
        weights,
    )


def _encode(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise texts into one row per single-role chunk. Chunk ids are unique, and ``id % 3`` is the role."""
    chunk_numbers = count(TaskContext.get().partitionId() << 24)
    for batch in batches:
        for role in (_RETAINED, _DELETED, _UNSEEN):
            role_batch = batch.filter(pc.equal(batch["role"], role))
            for chunk_slice in slice_by_bytes(role_batch["text"], chunk_bytes):
                words = split_words(role_batch["text"][chunk_slice], WHITESPACE)
                # Words never contain a space, so the start and end markers cannot collide with them.
                vocabulary = [b" start", b" end", *words.vocabulary.to_pylist()]
                marker_positions = np.repeat(words.bounds, 2)[1:-1]
                token_ids = np.insert(
                    words.ids + 2,
                    marker_positions,
                    np.resize([_START, _END], len(marker_positions)),
                )
                yield pa.record_batch(
                    {
                        "chunk": [next(chunk_numbers) * 3 + role],
                        "role": pa.array([role], pa.int32()),
                        "tokens": [len(words.ids) + len(marker_positions) // 2],
                        "doc_ids": pa.array(
                            [role_batch["doc_id"][chunk_slice].to_pylist()],
                            pa.list_(pa.int64()),
                        ),
                        "hashes": [
                            np.fromiter(
                                map(xxhash.xxh64_intdigest, vocabulary), np.uint64
                            ).tobytes()
                        ],
                        "stream": [pack(token_ids)],
                    }
                )


class _TokenChunk:
    """A chunk of tokenised texts, each delimited by a start marker and an end token."""

    def __init__(self, row: dict) -> None:
        self.role = row["role"]
        self.doc_ids = row["doc_ids"]
        token_ids = unpack(row["stream"])
        self._is_token = token_ids != _START
        self._starts = np.flatnonzero(~self._is_token)
        self._hashes = np.frombuffer(row["hashes"], np.uint64)[token_ids]
        self.bounds = offsets(np.diff(self._starts, append=len(token_ids)) - 1)

    def ngrams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position. N-grams never cross text boundaries."""
        keys = self._hashes
        for _ in range(length - 1):
            prefix_keys = np.roll(keys, 1)
            prefix_keys[self._starts] = 0
            keys = mix64(mix64(prefix_keys) + self._hashes)
        return keys

    def events(
        self, totals: Iterable[np.ndarray], total_tokens: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each token's n-gram count and context count, per order. ``totals`` are sorted by n-gram hash."""
        context_counts = np.full(self.bounds[-1], total_tokens)
        for length, ngram_counts in enumerate(totals, 1):
            counts_by_position = ngram_counts[
                np.unique(self.ngrams(length), return_inverse=True)[1]
            ]
            yield counts_by_position[self._is_token], context_counts
            # Only end tokens have no successor, so a context's count equals its count as an n-gram.
            context_counts = counts_by_position[:-1][self._is_token[1:]]


def _lookup_ngram_counts(
    chunks_df: DataFrame, length: int, counter: CorpusCounts
) -> DataFrame:
    """Look up how often each chunk's n-grams of the given ``length`` occur in the retained and held-out texts."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                row = batch.slice(index, 1).to_pylist()[0]
                keys, occurrences = np.unique(
                    _TokenChunk(row).ngrams(length), return_counts=True
                )
                yield counter.ask(
                    row["chunk"],
                    keys,
                    np.outer(np.arange(2) == row["role"], occurrences),
                )

    return counter.answer(
        chunks_df.mapInArrow(build_requests, REQUEST_SCHEMA)
    ).withColumn("length", F.lit(length))


def _vocabulary_sizes(chunks_df: DataFrame) -> tuple[int, int]:
    """Return the number of distinct tokens in the retained texts and in all training texts."""

    def extract_word_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for role in (_RETAINED, _DELETED):
                buffers = (
                    batch["hashes"].filter(pc.equal(batch["role"], role)).to_pylist()
                )
                hashes = pc.unique(
                    np.frombuffer(
                        b"".join(buffer[8 * _END :] for buffer in buffers), np.int64
                    )
                )
                yield pa.record_batch(
                    {"word": hashes, "role": np.full(len(hashes), role)}
                )

    words_df = chunks_df.select("role", "hashes").mapInArrow(
        extract_word_hashes, "word bigint, role bigint"
    )
    word_roles_df = words_df.groupBy("word").agg(F.min("role").alias("role"))
    return tuple(
        word_roles_df.agg(F.count_if(F.col("role") == _RETAINED), F.count("*")).first()
    )


def _bucket(context_counts: np.ndarray) -> np.ndarray:
    return np.frexp(context_counts)[1]


def _interpolate(
    events: Sequence[Sequence[np.ndarray]], weights: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return each token's interpolated probability, using only the orders that have ``weights``."""
    probability = np.full(len(events[0][0]), 1 / (vocab_size + 1))
    for bucket_weights, (ngram_counts, context_counts) in zip(weights, events):
        probability += bucket_weights[_bucket(context_counts)] * (
            ngram_counts / np.maximum(context_counts, 1) - probability
        )
    return probability


def _fit_weights(events_df: DataFrame, order: int, vocab_size: int) -> np.ndarray:
    """Fit the interpolation weights one order at a time, starting with unigrams."""
    weights = np.empty((0, _NUM_BUCKETS))
    for _ in range(order):
        weights = np.vstack(
            [
                weights,
                expectation_maximisation(
                    *_ratio_histogram(events_df, order, weights, vocab_size)
                ),
            ]
        )
    return weights


def _ratio_histogram(
    events_df: DataFrame, order: int, weights: np.ndarray, vocab_size: int
) -> list[np.ndarray]:
    """Count held-out tokens by bucket and by the ratio of the next order's estimate to the current model's.

    These are sufficient statistics for that order's weights. Ratios are grouped into bins that are 2% wide,
    which limits the histogram to a few thousand bins per bucket regardless of corpus size.
    """

    def bin_ratios(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed_events in (
            value.as_py() for batch in batches for value in batch["events"]
        ):
            events = unpack(packed_events).reshape(order, 2, -1)
            ngram_counts, context_counts = events[len(weights)]
            ratio = (
                ngram_counts
                / np.maximum(context_counts, 1)
                / _interpolate(events, weights, vocab_size)
            )
            bin_index = np.floor(np.log2(ratio + 2.0**-64) * _BINS_PER_OCTAVE).astype(
                np.int32
            )
            token_table = pa.table(
                {"bucket": _bucket(context_counts), "cell": bin_index, "ratio": ratio}
            )
            partial_histogram = token_table.group_by(
                ["bucket", "cell"], use_threads=False
            ).aggregate([("ratio", "sum"), ([], "count_all")])
            yield from partial_histogram.to_batches()

    partial_histograms_df = events_df.mapInArrow(
        bin_ratios, "bucket int, cell int, ratio_sum double, count_all bigint"
    )
    histogram_df = partial_histograms_df.groupBy("bucket", "cell").agg(
        F.expr("sum(ratio_sum) / sum(count_all) AS ratio"),
        F.sum("count_all").alias("tokens"),
    )
    return [
        column.to_numpy()
        for column in histogram_df.select("bucket", "ratio", "tokens").toArrow().columns
    ]


def expectation_maximisation(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Estimate each bucket's weight. A pseudocount of 0.5 per component keeps it strictly between 0 and 1."""
    totals = np.bincount(buckets, token_counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    for _ in range(_MAX_EM_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        responsibility = weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        previous_weights = weights
        weights = (
            np.bincount(buckets, token_counts * responsibility, _NUM_BUCKETS) + 0.5
        ) / (totals + 1)
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    # Unseen contexts have no maximum-likelihood estimate, so they back off fully to the lower order.
    weights[0] = 0
    return weights
