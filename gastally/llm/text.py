"""Vectorized tokenization of Arrow string arrays into words or character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gastally.llm.arrays import offsets

# Sets of word separator bytes. Non-ASCII bytes are never separators.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERICS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts(NamedTuple):
    """The concatenated words of a batch of texts, with A to Z lowercased."""

    vocabulary: pa.LargeBinaryArray
    """The distinct words."""
    ids: np.ndarray
    """Each word's index in the vocabulary."""
    bounds: np.ndarray
    """Word offsets: text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``."""
    edges: np.ndarray
    """The start and stop byte offsets of each word in the concatenated texts."""
    origins: np.ndarray
    """The start byte offset of each text."""

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> dict[str, np.ndarray]:
        """Convert half-open word ranges to word and byte offsets relative to the text that contains them."""
        text_indices = self.texts_of(starts)
        return {
            "start_word": starts - self.bounds[text_indices],
            "stop_word": stops - self.bounds[text_indices],
            "start_byte": self.edges[starts, 0] - self.origins[text_indices],
            "stop_byte": self.edges[stops - 1, 1] - self.origins[text_indices],
        }


SPAN_FIELDS = (
    "start_word: bigint, stop_word: bigint, start_byte: bigint, stop_byte: bigint"
)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of ``texts`` of at most ``max_bytes``. A longer text is not split and gets its own slice."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts on runs of ``separators``, which must include the space. A null text has no words."""
    encoded = as_bytes(texts)
    joined = b" ".join([b"", *encoded, b""]).lower()
    in_word = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    word_spans = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    buffers = [
        offsets(word_spans[:, 1] - word_spans[:, 0]),
        joined.translate(None, separators),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_spans), [None, *map(pa.py_buffer, buffers)]
    )
    dict_encoded = words.dictionary_encode()
    text_offsets = offsets(np.array([len(text) + 1 for text in encoded], np.int64))
    return TokenizedTexts(
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        np.searchsorted(word_spans[:, 0], text_offsets),
        word_spans,
        text_offsets,
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased texts, each padded with a space on both sides, and per-text offsets."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in as_bytes(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points, offsets(np.fromiter(map(len, padded), np.int64, len(padded)))


def hash_ngrams(
    code_points: np.ndarray, bounds: np.ndarray, orders: Sequence[int], hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams of the given ``orders`` into ``2 ** hash_bits`` buckets.

    Returns the concatenated bucket ids of all texts, and per-text offsets into them.
    """
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(code_points))
    hashes = np.full(len(code_points), 0x811C9DC5, np.uint32)
    buckets = np.empty((len(code_points), len(orders)), np.int32)
    for order in range(1, max(orders) + 1):
        last_code_points = code_points[order - 1 :]
        hashes[: len(last_code_points)] += last_code_points
        hashes ^= hashes >> 15
        hashes *= np.uint32(0x9E3779B1)
        if order in orders:
            buckets[:, orders.index(order)] = hashes >> (32 - hash_bits)
    in_bounds = remaining[:, None] >= np.array(orders)
    return buckets[in_bounds], offsets(in_bounds.sum(axis=1))[bounds]


def rare_ngrams(counts: np.ndarray, tail: float = 0.02) -> tuple[np.ndarray, float]:
    """Return a mask of the least frequent buckets, which together hold at most a ``tail`` fraction of all ``counts``.

    Also returns a leave-one-out estimate of the fraction of an unseen text's n-grams that fall in those buckets.
    """
    distinct_counts, num_buckets = np.unique(counts, return_counts=True)
    mass = distinct_counts.astype(float) * num_buckets
    threshold = distinct_counts[np.cumsum(mass) <= tail * mass.sum()].max(initial=0)
    return counts <= threshold, (mass[distinct_counts <= threshold + 1].sum() + 1) / (
        mass.sum() + 2
    )
