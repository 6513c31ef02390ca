"""Compute corpus-wide counts for the keys in each chunk of a corpus.

Aggregating one row per n-gram and joining back would shuffle many times the corpus size. Instead, each
chunk sends its distinct keys once, sorted and packed into one row per key range (bucket), and receives only
the totals, in the same order. A key therefore costs one entry per chunk regardless of its frequency, and
because keys are hashes, the buckets are evenly sized.

With a very large number of buckets, each request row would hold only one or two keys. Requests are then routed
through relays: intermediate aggregators that merge many chunks' requests for a wider range and forward them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastally.llm.arrays import offsets, run_start_mask

REQUEST_SCHEMA = "asker bigint, bucket bigint, keys binary, counts binary"
_REPLY_SCHEMA = "asker bigint, bucket bigint, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard, after grouping their bytes by significance (byte shuffle)."""
    values = np.ascontiguousarray(values, "<u8").ravel()
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([byte_width]) + zstandard.compress(
        values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view("<i8").ravel()


@dataclass(frozen=True)
class CorpusCounts:
    """Sums ``kinds`` counters per 64-bit key across ``2 ** bits`` buckets, with a fan-out of ``2 ** hop_bits`` per hop."""

    kinds: int
    bits: int
    hop_bits: int = 14

    def ask(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.RecordBatch:
        """Build request rows for ``keys``, which must be sorted, distinct and non-empty. ``counts`` has one row per counter."""
        buckets = (keys >> (64 - self._bits_at(hop))).astype(np.int64)
        starts = np.flatnonzero(run_start_mask(buckets))
        return pa.record_batch(
            {
                "asker": np.full(len(starts), requester_id),
                "bucket": buckets[starts],
                "keys": [
                    pack(np.diff(part, prepend=np.uint64(0)))
                    for part in np.split(keys, starts[1:])
                ],
                "counts": [pack(part) for part in np.split(counts, starts[1:], axis=1)],
            }
        )

    def answer(self, requests: DataFrame, hop: int = 1) -> DataFrame:
        """Return one reply row per request row, holding the corpus-wide counts of its keys."""
        remaining_bits = self.bits - self._bits_at(hop)

        def sum_counts(group: pa.Table) -> pa.Table:
            merged = _MergedRequests(group, self.kinds)
            return merged.replies(merged.counts)

        def forward_requests(group: pa.Table) -> pa.Table:
            merged = _MergedRequests(group, self.kinds)
            return pa.table(
                self.ask(group["relay"][0].as_py(), merged.keys, merged.counts, hop + 1)
            )

        def distribute_replies(group: pa.Table, replies: pa.Table) -> pa.Table:
            return _MergedRequests(group, self.kinds).replies(self.totals(replies))

        if not remaining_bits:
            return requests.groupBy("bucket").applyInArrow(sum_counts, _REPLY_SCHEMA)
        relay_id = F.shiftleft("bucket", remaining_bits) + F.pmod(
            F.xxhash64("asker"), F.lit(1 << remaining_bits)
        )
        relay_groups = requests.withColumn("relay", relay_id).groupBy("relay")
        replies = self.answer(
            relay_groups.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        return relay_groups.cogroup(replies.groupBy("asker")).applyInArrow(
            distribute_replies, _REPLY_SCHEMA
        )

    def totals(self, replies: pa.Table) -> np.ndarray:
        """Decode one requester's replies into corpus-wide counts, in the same shape as the counts it sent."""
        parts = replies.sort_by("bucket")["counts"].to_pylist()
        return np.hstack([unpack(part).reshape(self.kinds, -1) for part in parts])

    def _bits_at(self, hop: int) -> int:
        return min(self.bits, hop * self.hop_bits)


class _MergedRequests:
    """The requests for one bucket, merged into distinct keys with summed counts."""

    def __init__(self, requests: pa.Table, num_counters: int) -> None:
        self._requests = requests
        parts = [
            np.cumsum(unpack(part).view(np.uint64))
            for part in requests["keys"].to_pylist()
        ]
        self._cuts = offsets([len(part) for part in parts])[1:-1]
        self.keys, self._places = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.hstack(
            [
                unpack(part).reshape(num_counters, -1)
                for part in requests["counts"].to_pylist()
            ]
        )
        self.counts = np.array(
            [np.bincount(self._places, weights) for weights in counts], np.int64
        )

    def replies(self, totals: np.ndarray) -> pa.Table:
        parts = np.split(totals.take(self._places, axis=1), self._cuts, axis=1)
        return self._requests.select(["asker", "bucket"]).append_column(
            "counts", pa.array(map(pack, parts))
        )
