"""Inverted index of byte trigrams, with Boolean queries derived from regular expressions.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Every text that matches a pattern also
satisfies the pattern's query, so the query can be used as a prefilter. ASCII letters are indexed in lowercase,
so one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import partial, reduce
from re import _constants as ops
from re import _parser
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from gastally.llm.arrays import run_start_mask
from gastally.llm.text import as_bytes

T = TypeVar("T")

# A subpattern with more exact strings than this is treated as matching any text, which can only add candidates.
_MAX_EXACT_STRINGS = 64
# This byte never occurs in UTF-8, so no query contains a trigram that spans two texts.
_SEPARATOR = b"\xff"


class TrigramQuery(NamedTuple):
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: frozenset[int | TrigramQuery]

    @property
    def trigrams(self) -> set[int]:
        return (
            self.evaluate(lambda trigram: {trigram}, set.union, set.union)
            if self.terms
            else set()
        )

    def evaluate(
        self,
        get_postings: Callable[[int], T],
        and_op: Callable[[T, T], T],
        or_op: Callable[[T, T], T],
    ) -> T:
        operands = (
            (
                term.evaluate(get_postings, and_op, or_op)
                if isinstance(term, TrigramQuery)
                else get_postings(term)
            )
            for term in self.terms
        )
        return reduce(and_op if self.needs_all else or_op, operands)


MATCH_ALL = TrigramQuery(True, frozenset())


def regex_to_trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Return a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    # Without the ASCII flag, characters such as the Kelvin sign match ASCII letters case-insensitively.
    return (
        _to_query(_analyze_sequence(_parser.parse(pattern.pattern, pattern.flags)))
        if pattern.flags & re.ASCII
        else MATCH_ALL
    )


def any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return (
        MATCH_ALL
        if MATCH_ALL in terms
        else next(iter(terms)) if len(terms) == 1 else TrigramQuery(False, terms)
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.needs_all else [query])
        ),
    )


# The result of analyzing a subpattern: the exact set of lowercased strings it matches, or else a query.
_MatchInfo = set[bytes] | TrigramQuery


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return any_of(
        TrigramQuery(True, frozenset(_extract_trigrams(exact_string).tolist()))
        for exact_string in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate the exact strings of adjacent nodes, up to the limit, to capture trigrams that span nodes."""
    conjuncts, exact_strings = [], {b""}
    for match_info in (_analyze_node(*node) for node in nodes):
        if isinstance(match_info, TrigramQuery):
            conjuncts += [_to_query(exact_strings), match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            conjuncts.append(_to_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of([*conjuncts, _to_query(exact_strings)]) if conjuncts else exact_strings
    )


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(set.union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return set.union(*branches)
    return any_of(map(_to_query, branches))


def _analyze_node(opcode: int, argument: object) -> _MatchInfo:
    match opcode, argument:
        case ops.LITERAL, code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}
        case ops.RANGE, (first, last) if last - first < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(ops.LITERAL, code_point)
                    for code_point in range(first, last + 1)
                ]
            )
        case ops.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case ops.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case ops.SUBPATTERN, (_, added_flags, _, nodes) if not added_flags & re.UNICODE:
            return _analyze_sequence(nodes)
        case ops.ATOMIC_GROUP, nodes:
            return _analyze_sequence(nodes)
        case ops.MAX_REPEAT | ops.MIN_REPEAT | ops.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            nodes,
        ):
            if max_count <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(nodes) * count)
                        for count in range(min_count, max_count + 1)
                    ]
                )
            return _to_query(_analyze_sequence(list(nodes) * min(min_count, 3)))
        case ops.AT | ops.ASSERT | ops.ASSERT_NOT, _:
            return {b""}
    return MATCH_ALL


def _extract_trigrams(data: bytes) -> np.ndarray:
    byte_values = np.frombuffer(data, np.uint8).astype(np.uint32)
    return byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]


class TrigramIndex:
    """Posting lists for one shard of texts: parallel ``trigrams`` and ``texts`` arrays, sorted by (trigram, text)."""

    def __init__(self, texts: pa.Array) -> None:
        encoded = as_bytes(texts)
        self._count = len(encoded)
        id_bits = (len(encoded) - 1).bit_length()
        # With up to 256 texts, an entry fits in 32 bits and sorts twice as fast.
        entry_dtype = np.uint32 if id_bits <= 8 else np.uint64
        entries = (
            _extract_trigrams(
                _SEPARATOR.join([*encoded, _SEPARATOR * 2]).lower()
            ).astype(entry_dtype, copy=False)
            << id_bits
        )
        entries |= np.repeat(
            np.arange(len(encoded), dtype=entry_dtype),
            [len(text) + 1 for text in encoded],
        )
        entries.sort()
        entries = entries[run_start_mask(entries)]
        self.trigrams = (entries >> id_bits).astype(np.int32)
        self.texts = (entries & (1 << id_bits) - 1).astype(np.int32)

    def postings(self, trigram: int) -> np.ndarray:
        start, stop = np.searchsorted(
            self.trigrams, np.array([trigram, trigram + 1], np.int32)
        )
        return self.texts[start:stop]

    def candidates(self, query: TrigramQuery) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``, in ascending order."""
        if query == MATCH_ALL:
            return np.arange(self._count)

        def lazy_intersect(left: Callable, right: Callable) -> Callable:
            return lambda: (
                np.intersect1d(left_ids, right(), assume_unique=True)
                if len(left_ids := left())
                else left_ids
            )

        def lazy_union(left: Callable, right: Callable) -> Callable:
            return lambda: (
                np.union1d(left_ids, right()) if len(left_ids := left()) else right()
            )

        # Postings are fetched lazily, since most intersections are empty after a trigram or two.
        return query.evaluate(
            lambda trigram: partial(self.postings, trigram), lazy_intersect, lazy_union
        )()
