"""Encode words with two tokenizers and align their tokens into groups that cover the same byte span.

Neither tokenizer merges a space with a preceding non-whitespace character. Texts are therefore split at those
spaces into *words*, and each distinct word is encoded and aligned independently, only once.

In a run such as ``!!!!!!`` the token boundaries may never coincide, which produces one arbitrarily long group.
A group therefore stores each distinct id pair with its link count instead of storing every link.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from gastally.llm.arrays import expand_ranges, offsets
from gastally.llm.pair_counts import ID_BITS
from gastally.llm.text import as_bytes

_WORD_BATCH_SIZE = 32
_REMEMBERED_BYTES = 48 << 20
_MAX_WHITESPACE_CODE_POINT = 0x3000
# tiktoken's regex engine overflows its stack on a million consecutive whitespace characters.
_MAX_FAST_PATH_PHRASE_LENGTH = 1 << 16
# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class TokenizerPair(NamedTuple):
    """A byte-level BPE tokenizer (A) and a SentencePiece tokenizer that adds a leading space (B), with token bytes."""

    a: Tokenizer
    b: SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    quick_a: Encoding | None
    """Tokenizer A as a tiktoken encoding, which is five times as fast, or None if A is not compatible."""

    @classmethod
    def load(cls, a_file: str, b_file: str, folder: str | None = None) -> TokenizerPair:
        """Load both tokenizers from ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need the files."""
        folder = Path(folder or os.environ["TOKENIZER_DIR"])
        a = Tokenizer.from_file(str(folder / a_file))
        b = SentencePieceProcessor(model_file=str(folder / b_file))
        a.no_truncation()
        a.no_padding()
        # Byte-level BPE maps printable bytes to themselves and all others to code points starting at U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        a_tokens = map(a.id_to_token, range(a.get_vocab_size()))
        a_bytes = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in a_tokens
        ]
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if b.is_byte(id_)
                else piece.replace("▁", " ").encode()
            )
            for id_, piece in enumerate(map(b.id_to_piece, range(b.get_piece_size())))
        ]
        if len(
            _find_word_starts(b"\n".join([b"\n", *a_bytes, *b_bytes]), _blank_endings())
        ):
            raise ValueError("A tokenizer has tokens that span several words.")
        return cls(
            a,
            b,
            *(pa.array(vocab, pa.large_binary()) for vocab in (a_bytes, b_bytes)),
            _build_rank_encoding(a, a_bytes),
        )


class AlignedTexts(NamedTuple):
    words: pa.RecordBatch
    """One row per distinct word: n_a, n_b, n_groups, token id ``pairs``, their ``links`` counts and ``alignment``."""
    ids: np.ndarray
    """The words of all texts, as row indices into ``words``."""
    bounds: np.ndarray
    """Offsets into ``ids``: text ``i`` consists of ``ids[bounds[i]:bounds[i + 1]]``."""

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        return np.diff(offsets(per_word[self.ids])[self.bounds])

    def link_totals(self, per_pair: np.ndarray | int) -> np.ndarray:
        """Sum a per-pair value for each text, weighting each pair by its link count."""
        links = self.words["links"]
        return self.totals(
            np.diff(
                offsets(links.flatten().to_numpy() * per_pair)[links.offsets.to_numpy()]
            )
        )


class _TokenCounts(NamedTuple):
    """One tokenizer's distinct ids per group, with occurrence counts (``times``) and group offsets (``bounds``)."""

    groups: np.ndarray
    ids: np.ndarray
    times: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, bounds: np.ndarray) -> _TokenCounts:
        group_indices = np.arange(len(bounds))
        keys, counts = np.unique(
            np.repeat(group_indices[:-1], np.diff(bounds)) << ID_BITS | ids,
            return_counts=True,
        )
        groups, distinct_ids = np.divmod(keys, 1 << ID_BITS)
        return cls(groups, distinct_ids, counts, np.searchsorted(groups, group_indices))


class Aligner:
    """Per-task token aligner with a size-bounded cache of aligned words."""

    def __init__(self, tokenizers: Sequence) -> None:
        self._tokenizers = TokenizerPair(*tokenizers)
        # Treat special token strings as plain text. This setting does not survive pickling.
        self._tokenizers.a.encode_special_tokens = True
        self._blank_endings = _blank_endings()
        # A's two backends may use different Unicode versions, but they classify these characters identically.
        self._long_assigned = {
            char
            for char in map(chr, range(0x10000))
            if unicodedata.ucd_3_2_0.category(char) != "Cn"
        }
        self._known = self._align_words(pa.array([], pa.large_binary()))

    def align(self, texts: pa.Array) -> AlignedTexts:
        """Align each text with a space prepended. Texts that are null, empty or do not round-trip have no words."""
        dict_encoded, bounds = self._split(texts)
        if self._known.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = self._known.slice(0, len(self._known) // 2)
        # Build the hash table on this batch's words, which is far cheaper than hashing the whole cache.
        batch_indices = (
            pc.index_in(self._known["word"], dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._known) + np.arange(is_new.sum())
        self._known = pa.concat_batches(
            [self._known, self._align_words(dict_encoded.dictionary.filter(is_new))]
        )

        words = self._known.drop_columns("word").take(cache_indices)
        ids = dict_encoded.indices.to_numpy()
        is_lossless = (
            AlignedTexts(words, ids, bounds).totals(words["n_a"].to_numpy() == 0) == 0
        )
        return AlignedTexts(
            words,
            ids[np.repeat(is_lossless, np.diff(bounds))],
            offsets(np.diff(bounds) * is_lossless),
        )

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        prefixed_texts = [text and b" " + text for text in as_bytes(texts)]
        data = b"".join(prefixed_texts)
        text_offsets = _bounds(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_starts(data, self._blank_endings)] = True
        # B cannot encode a lone space, so a trailing space stays attached to the preceding word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray] | None:
        """Return A's and B's token ids for all words, or None unless both round-trip to the input bytes."""
        _, b, a_bytes, b_bytes, _ = self._tokenizers
        data = b"".join(words)
        word_offsets = _bounds(words)
        # Encode words in batches. Trailing whitespace ends a batch, since it could merge with the next word.
        is_batch_end = self._blank_endings[
            _get_preceding_byte_pairs(data, word_offsets)
        ] | (np.arange(len(word_offsets)) % _WORD_BATCH_SIZE == 0)
        batch_offsets = np.unique([*word_offsets[is_batch_end], len(data)]).tolist()
        phrases = [
            data[start:stop].decode(errors="replace")
            for start, stop in pairwise(batch_offsets)
        ]
        a_ids = np.array(
            [id_ for phrase in phrases for id_ in self._encode_a(phrase)], np.int64
        )
        b_ids = np.array(
            [id_ for phrase in phrases for id_ in b.encode(phrase[1:])], np.int64
        )
        is_lossless = all(
            _concat_bytes(token_bytes) == data
            for token_bytes in (a_bytes.take(a_ids), b_bytes.take(b_ids))
        )
        return (a_ids, b_ids) if is_lossless else None

    def _encode_a(self, phrase: str) -> list[int]:
        if (
            self._tokenizers.quick_a
            and len(phrase) <= _MAX_FAST_PATH_PHRASE_LENGTH
            and self._long_assigned.issuperset(phrase)
        ):
            return self._tokenizers.quick_a.encode_ordinary(phrase)
        return self._tokenizers.a.encode(phrase, add_special_tokens=False).ids

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        word_bytes = words.to_numpy(zero_copy_only=False).tolist()
        if not (encoded := self._encode(word_bytes)):
            word_bytes = [word if self._encode([word]) else b"" for word in word_bytes]
            encoded = self._encode(word_bytes)
        a_ids, b_ids = encoded
        a_ends = offsets(pc.binary_length(self._tokenizers.a_bytes).to_numpy()[a_ids])
        b_ends = offsets(pc.binary_length(self._tokenizers.b_bytes).to_numpy()[b_ids])
        shared_ends, a_groups, b_groups = np.intersect1d(
            a_ends, b_ends, assume_unique=True, return_indices=True
        )
        word_groups = np.searchsorted(shared_ends, _bounds(word_bytes))

        a = _TokenCounts.of(a_ids, a_groups)
        b = _TokenCounts.of(b_ids, b_groups)
        linked_a, linked_b = expand_ranges(b.bounds[a.groups], b.bounds[a.groups + 1])
        word_pairs = offsets(np.diff(a.bounds) * np.diff(b.bounds))[word_groups]
        id_strings = (
            join_segments(pa.array(ids), bounds, ",")
            for ids, bounds in ((a_ids, a_groups), (b_ids, b_groups))
        )
        groups = pc.binary_join_element_wise(
            *id_strings, pa.scalar("|", pa.large_string())
        )
        return pa.record_batch(
            {
                "word": words,
                "n_a": np.diff(a_groups[word_groups]).astype(np.int32),
                "n_b": np.diff(b_groups[word_groups]).astype(np.int32),
                "n_groups": np.diff(word_groups).astype(np.int32),
                "pairs": pa.LargeListArray.from_arrays(
                    word_pairs, a.ids[linked_a] << ID_BITS | b.ids[linked_b]
                ),
                "links": pa.LargeListArray.from_arrays(
                    word_pairs, a.times[linked_a] * b.times[linked_b]
                ),
                "alignment": join_segments(groups, word_groups, ";"),
            }
        )


def join_segments(values: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    """Join the values between consecutive ``bounds`` into one string per segment."""
    segments = pa.LargeListArray.from_arrays(bounds, values.cast(pa.large_string()))
    return pc.binary_join(segments, pa.scalar(separator, pa.large_string()))


def _build_rank_encoding(a: Tokenizer, a_bytes: list[bytes]) -> Encoding | None:
    """Convert A to a tiktoken encoding, or return None unless it is plain byte-level BPE with ids in merge order."""
    config = json.loads(a.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    ids = [a.token_to_id("".join(merge)) for merge in model.get("merges", ())]
    unsupported_features = (
        config["normalizer"],
        model.get("dropout"),
        [token for token in config["added_tokens"] if not token["special"]],
    )
    if (
        any(unsupported_features)
        or not (ids and pre_tokenizer.get("use_regex"))
        or ids != list(range(256, 256 + len(ids)))
    ):
        return None
    ranks = {token: rank for rank, token in enumerate(a_bytes[: ids[-1] + 1])}
    return Encoding(
        "a", pat_str=_BYTE_LEVEL_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _bounds(parts: list[bytes]) -> np.ndarray:
    return offsets(np.fromiter(map(len, parts), np.int64, len(parts)))


def _concat_bytes(parts: pa.LargeBinaryArray) -> bytes:
    list_array = pa.LargeListArray.from_arrays([0, len(parts)], parts)
    return pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))[0].as_py()


def _blank_endings() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether it may end in whitespace."""
    table = np.zeros((256, 256), bool)
    table[:, : ord(" ") + 1] = True
    for character in filter(
        str.isspace, map(chr, range(0x80, _MAX_WHITESPACE_CODE_POINT + 1))
    ):
        table[tuple(character.encode()[-2:])] = True
    return table.ravel()


def _get_preceding_byte_pairs(data: bytes, places: np.ndarray) -> np.ndarray:
    """Return the two bytes before each offset in ``places``, packed into one integer."""
    padded = np.frombuffer(b"  " + data, np.uint8)
    return padded[places].astype(np.int32) << 8 | padded[places + 1]


def _find_word_starts(data: bytes, whitespace_endings: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    return spaces[~whitespace_endings[_get_preceding_byte_pairs(data, spaces)]]
