"""Text expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last white-space character in Unicode is U+3000, the ideographic space.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """``text`` without white space of any kind at its edges; ``trim`` only removes blanks."""
    return F.btrim(text, F.lit(_WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def contains_any(text: Column | str, *words: str) -> Column:
    """Whether ``text`` contains one of ``words``, in any case."""
    return F.rlike(text, F.lit("(?i)" + "|".join(map(re.escape, words))))


def concat_distinct(text: Column | str, separator: str) -> Column:
    """Aggregate: the distinct non-empty values, sorted by code point and joined."""
    return F.array_join(F.sort_array(F.collect_set(null_if_empty(text))), separator)


def extract_auction_ids(contracts: Column | str) -> Column:
    """The distinct auctions that a contract text names as ``AUC-`` followed by digits."""
    return F.array_distinct(F.regexp_extract_all(contracts, F.lit("AUC-([0-9]+)")))
