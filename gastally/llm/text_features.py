"""Language-agnostic layout and lexical features for text quality scoring.

Lexical features are based on character n-gram counts from good and poor examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.llm.arrays import offsets, segment_sums, run_start_mask, mix64
from gastally.llm.text import (
    WHITESPACE,
    TokenizedTexts,
    as_bytes,
    to_code_points,
    hash_ngrams,
    rare_ngrams,
    slice_by_bytes,
    split_words,
)

FEATURE_NAMES = (
    *(
        "capitals",
        "digits",
        "symbols",
        "exclamations",
        "sentence_ends",
        "stutters",
        "repeated_words",
        "repeated_lines",
    ),
    *("words", "word_length", "line_length", "good_ngrams", "rare_ngrams"),
)
_COUNTED_CHARACTERS = ("0123456789", "#$%&*+<=>@\\^_`{|}~", "!?")

NGRAM_ORDERS = (3, 4)
HASH_BITS = 18
# Additive smoothing, split in proportion to class size, shrinks a rare n-gram's log-ratio toward 0.
_PSEUDO_COUNTS = 20
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TextFeatureExtractor:
    values: np.ndarray
    """Two rows indexed by n-gram hash: the log-ratio of good to poor text frequency, and a flag for rare in good text."""

    @classmethod
    def of(cls, counts: np.ndarray) -> TextFeatureExtractor:
        """Build an extractor from the output of ``count_ngrams``."""
        class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        log_poor, log_good = np.log(counts / class_priors + _PSEUDO_COUNTS)
        return cls(
            np.stack([log_good - log_poor, rare_ngrams(counts[1])[0]]).astype(
                np.float32
            )
        )

    def features(self, text: Column, corrupt: bool = False) -> Column:
        """Return the full text's features in ``FEATURE_NAMES`` order. ``corrupt`` randomizes letters but keeps the layout."""

        @F.arrow_udf("array<double>")
        def describe_texts(texts: pa.Array) -> pa.Array:
            class_table = _build_character_class_table()
            feature_matrix = np.concatenate(
                [
                    self._describe(texts[chunk], class_table, corrupt)
                    for chunk in slice_by_bytes(texts, _BATCH_BYTES)
                ]
            )
            return pa.FixedSizeListArray.from_arrays(
                feature_matrix.ravel(), len(FEATURE_NAMES)
            ).cast(pa.list_(pa.float64()))

        return describe_texts(text)

    def _describe(
        self, texts: pa.Array, class_table: np.ndarray, corrupt: bool
    ) -> np.ndarray:
        words = split_words(texts, WHITESPACE)
        code_points, bounds = to_code_points(words.vocabulary)
        ngrams, bounds = hash_ngrams(
            _corrupt_letters(code_points) if corrupt else code_points,
            bounds,
            NGRAM_ORDERS,
            HASH_BITS,
        )
        word_stats = [
            np.diff(bounds),
            *(segment_sums(values[ngrams], bounds) for values in self.values),
        ]
        n_ngrams, *totals = (
            segment_sums(values[words.ids], words.bounds) for values in word_stats
        )
        return np.column_stack(
            [
                *_layout_features(texts, words, class_table),
                *(totals / np.maximum(n_ngrams, 1)),
            ]
        )


def _build_character_class_table() -> np.ndarray:
    """Map each code point to a class: 1 for uppercase, 2 and up for the ``_COUNTED_CHARACTERS`` sets, otherwise 0."""
    class_table = np.strings.isupper(
        np.arange(0x110000, dtype=np.uint32).view("<U1")
    ).astype(np.int8)
    for class_id, characters in enumerate(_COUNTED_CHARACTERS, 2):
        class_table[list(map(ord, characters))] = class_id
    return class_table


def _layout_features(
    texts: pa.Array, words: TokenizedTexts, class_table: np.ndarray
) -> list[np.ndarray]:
    """Compute the first eleven features: square roots of character, word and line ratios, and log-scaled lengths."""
    strings = [text.decode(errors="replace") for text in as_bytes(texts)]
    bounds = offsets(np.array([len(text) for text in strings]))
    char_classes = class_table[
        np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    ]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    keys = text_indices << 32 | words.ids
    word_masks = (
        np.asarray(pc.ends_with(words.vocabulary, "."))[words.ids],
        ~run_start_mask(keys),
        ~run_start_mask(np.sort(keys)),
    )
    lines = [list(filter(None, text.split("\n"))) for text in strings]
    n_characters, n_words, n_lines = np.maximum(
        [np.diff(bounds), np.diff(words.bounds), list(map(len, lines))], 1
    )
    class_positions = (
        np.flatnonzero(char_classes == class_id)
        for class_id in range(1, len(_COUNTED_CHARACTERS) + 2)
    )
    ratios = [
        *(
            np.diff(np.searchsorted(positions, bounds)) / n_characters
            for positions in class_positions
        ),
        *(segment_sums(mask, words.bounds) / n_words for mask in word_masks),
        [len(text_lines) - len(set(text_lines)) for text_lines in lines] / n_lines,
    ]
    return [
        *np.sqrt(ratios),
        *np.log1p([n_words, n_characters / n_words, n_words / n_lines]) / 10,
    ]


def count_ngrams(examples: DataFrame) -> np.ndarray:
    """Count n-grams in ``examples`` (text, label: 1 good, 0 poor), returning an array indexed by label and n-gram hash."""
    counts = (
        examples.mapInArrow(_count_ngrams, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        counts[0].to_numpy(), counts[1].to_numpy(), 2 << HASH_BITS
    ).reshape(2, -1)


def _corrupt_letters(code_points: np.ndarray) -> np.ndarray:
    """Replace each letter with one derived from a hash of it and its neighbours, so the result is deterministic."""
    widened = code_points.astype(np.uint64)
    replacements = (
        ord("a")
        + mix64(np.roll(widened, 1) << 42 | widened << 21 | np.roll(widened, -1)) % 26
    )
    return np.where(
        np.strings.isalpha(code_points.view("<U1")), replacements, widened
    ).astype(np.uint32)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 1 << HASH_BITS))
    for batch in batches:
        for label, label_totals in enumerate(totals):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for words in (
                split_words(texts[chunk], WHITESPACE)
                for chunk in slice_by_bytes(texts, _BATCH_BYTES)
            ):
                ngrams, bounds = hash_ngrams(
                    *to_code_points(words.vocabulary), NGRAM_ORDERS, HASH_BITS
                )
                label_totals += np.bincount(
                    ngrams,
                    np.bincount(words.ids).repeat(np.diff(bounds)),
                    1 << HASH_BITS,
                )
    nonzero_indices = np.flatnonzero(totals)
    yield pa.record_batch(
        {"cell": nonzero_indices, "count": totals.ravel()[nonzero_indices]}
    )
