"""Tokenize texts in any writing system into single-script words."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from gastally.llm.arrays import offsets
from gastally.llm.text import TokenizedTexts, as_bytes

# Unicode block ranges per script. Letters outside these ranges map to a single fallback script.
_UNICODE_BLOCKS = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
}
NO_LETTER, MARK, _OTHER, _FIRST = range(4)
NUM_SCRIPTS = _FIRST + len(_UNICODE_BLOCKS)
_HAN = _FIRST + list(_UNICODE_BLOCKS).index("Han")


def build_script_table() -> np.ndarray:
    """Build a lookup table by code point: a script id for letters, ``MARK`` for combining marks, else ``NO_LETTER``."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    table = np.full(len(code_points), _OTHER, np.int8)
    for script_id, blocks in enumerate(_UNICODE_BLOCKS.values(), _FIRST):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[~np.strings.isalpha(code_points.view("<U1"))] = NO_LETTER
    table[
        [
            code_point
            for code_point in range(0x20000)
            if unicodedata.category(chr(code_point)).startswith("M")
        ]
    ] = MARK
    return table


def split_by_script(texts: pa.Array, script_table: np.ndarray) -> TokenizedTexts:
    """Split texts into runs of same-script letters, including combining marks. A null text yields no words.

    Han, kana and Hangul can mix within a word. Such a word is attributed to the script listed last.
    """
    encoded = [text.decode(errors="replace").encode() for text in as_bytes(texts)]
    joined = b" ".join([b"", *encoded, b""]).lower()
    script_ids = np.minimum(
        script_table[np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)],
        _HAN,
    )
    if (is_mark := script_ids == MARK).any():
        script_ids = script_ids[
            np.maximum.accumulate(np.arange(len(script_ids)) * ~is_mark)
        ]
    run_starts = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
    char_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) & 0xC0 != 0x80)
    run_offsets = np.append(char_offsets[run_starts], len(joined))
    is_word = script_ids[run_starts] != NO_LETTER
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(run_starts),
        [None, pa.py_buffer(run_offsets), pa.py_buffer(joined)],
    )
    words = runs.filter(is_word).dictionary_encode()
    word_spans = (
        np.column_stack([run_offsets[:-1][is_word], run_offsets[1:][is_word]]) - 1
    )
    text_offsets = offsets(np.array([len(text) + 1 for text in encoded], np.int64))
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_spans[:, 0], text_offsets),
        word_spans,
        text_offsets,
    )
