"""A word-level FM-index over one shard of documents.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). Every method is
vectorised, so all phrases are searched, and all occurrences located, in a few array operations.
"""

from __future__ import annotations

import numpy as np

from gastally.llm.arrays import offsets, run_start_mask


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A balanced wavelet tree with one bit vector per level.

    Each level stores all left children before all right children (Claude and Navarro, "The Wavelet Matrix",
    2012), so traversal does not need node boundaries.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels: list[tuple[int, _RankBitVector, int]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << shift) != 0
            left_symbols = symbols.compress(~is_right)
            self._levels.append((shift, _RankBitVector(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaves = np.zeros(alphabet_size, np.int64)
        self._leaves[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Every symbol must be present in the tree."""
        for shift, bits, num_left in self._levels:
            ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, num_left + ones, positions - ones
            )
        return positions - self._leaves[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, num_left in self._levels:
            is_right = bits[positions]
            ones = bits.rank(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(is_right, num_left + ones, positions - ones)
        return symbols, positions - self._leaves[symbols]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text whose last symbol is unique.

    Uses prefix doubling, and each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits
        keys[: size - shift] |= symbols[shift:]
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = ranks[order[tied]] * size + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class FMIndex:
    """Finds phrases in documents encoded as word ids. Matches never cross document boundaries.

    ``word_ids`` must contain every id below ``vocab_size``, and ``bounds`` must split it into at least one document.
    The suffix array is sampled at every ``sample_rate``-th text position and at the start of each document.
    """

    def __init__(
        self,
        word_ids: np.ndarray,
        bounds: np.ndarray,
        vocab_size: int,
        sample_rate: int = 16,
    ) -> None:
        num_docs = len(bounds) - 1
        # End each document with a unique sentinel that sorts before all words, so suffix comparisons stop there.
        text = np.insert(word_ids + num_docs, bounds[1:], np.arange(num_docs))
        suffix_array = build_suffix_array(text)
        symbols = np.maximum(text - (num_docs - 1), 0)
        self._transform = WaveletTree(symbols[suffix_array - 1], vocab_size + 1)
        self._first_rows = offsets(np.bincount(symbols, minlength=vocab_size + 1))

        doc_starts = bounds[:-1] + np.arange(num_docs)
        is_sampled = np.zeros(len(text), bool)
        is_sampled[::sample_rate] = is_sampled[doc_starts] = True
        is_sampled = is_sampled[suffix_array]
        self._sampled = _RankBitVector(is_sampled)
        positions = suffix_array[is_sampled]
        self._samples = positions - (
            np.searchsorted(doc_starts, positions, "right") - 1
        )

    def search(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of suffix array rows that start with each phrase, using backward search.

        Row ``i`` of ``phrases`` starts with ``lengths[i]`` word ids; -1 marks a word missing from the shard's vocabulary.
        """
        rows = np.zeros((2, len(phrases)), np.int64)
        length_mask = np.arange(phrases.shape[1]) < lengths[:, None]
        active = np.flatnonzero(~(length_mask & (phrases < 0)).any(axis=1))
        rows[1, active] = self._first_rows[-1]
        num_matched = 0
        while len(active):
            num_matched += 1
            symbols = phrases[active, lengths[active] - num_matched] + 1
            rows[:, active] = self._first_rows[symbols] + self._transform.rank(
                symbols, rows[:, active]
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > num_matched)
            ]
        return rows[0], rows[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the offset in ``word_ids`` of each row's suffix, applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.read(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self._first_rows[symbols] + ranks
            steps = steps + 1
        return positions
