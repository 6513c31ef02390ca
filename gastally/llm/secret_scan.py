"""Detect and mask credentials in texts.

Each task builds a trigram index for one shard of texts at a time. A rule's regex runs only on the candidates that
its trigram query selects, so extra rules are cheap; a rule without required trigrams falls back to a full scan.
Texts are not shuffled. The postings can also be persisted, so that new rules do not need a full corpus scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gastally.llm.arrays import run_start_mask
from gastally.llm.text import as_bytes, slice_by_bytes
from gastally.llm.trigrams import TrigramIndex, any_of, regex_to_trigram_query
from gastally.storage import ScratchSpace

_SHARD_BYTES = 1 << 20
_OFFSET_FIELDS = ("start", "stop", "secret_start", "secret_stop")
_FINDINGS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), *((name, pa.int64()) for name in _OFFSET_FIELDS)])
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. Character classes such as ``\\w`` and case folding are ASCII-only.

    The secret is the capture group named ``secret``, or the whole match if there is no such group. A match whose
    secret is shorter than ``min_length`` characters is dropped, and the search resumes after it.
    """

    kind: str
    pattern: str
    min_length: int = 1

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[\w+/.=-]+)""",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# In JSON or source code string literals, a key's line breaks appear as escape sequences.
_KEY_SPACE = r"(?:\s|\\[nr])*+"
_KEY_HEADERS = rf"(?:{_KEY_SPACE}[\w-]++:[^\n\\]{{0,200}}+){{0,8}}"
_KEY_BODY = rf"(?P<secret>(?:[A-Za-z0-9+/]{{16,}}+{_KEY_SPACE})++[\w+/]*=*)"
# Documented formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        + _KEY_HEADERS
        + _KEY_SPACE
        + _KEY_BODY,
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule(
        "bearer",
        r"""(?i)\bauthorization["']?: *["']?(?:bearer|basic) +(?P<secret>[\w.~+/-]+=*)""",
        12,
    ),
    SecretRule("url_password", r"://[^\s/:@]*+:(?P<secret>[^\s/@]++)@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Return doc_id and ``findings`` for each row of ``docs`` (doc_id, text). Findings sort by start, then rule order.

    A finding has a ``kind``, the match's ``start`` and ``stop``, and ``secret_start`` and ``secret_stop``. Offsets
    are in code points, with an exclusive stop. Each rule reports its leftmost non-overlapping matches.

    Null and empty texts have no findings. A text longer than ``shard_bytes`` gets its own shard. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    scanner = _SecretScanner(rules, shard_bytes)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [findings for _, findings in scanner.scan(texts)], _FINDINGS_TYPE
        )

    # Mark the UDF nondeterministic so Spark does not inline it into every expression that uses its result.
    return docs.select(
        "doc_id", scan_for_secrets.asNondeterministic()("text").alias("findings")
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "<SECRET>"
) -> DataFrame:
    """Return ``docs`` with each secret that ``find_secrets`` detects masked. Overlapping secrets share one mask."""
    scanner = _SecretScanner(rules, _SHARD_BYTES)

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked = [
            _mask_text(text, findings, mask) if findings else None
            for text, findings in scanner.scan(texts)
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn("text", F.coalesce(mask_texts("text"), "text"))


def build_trigram_postings(
    docs: DataFrame, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Build an inverted index (trigram, shard, doc_ids) of ``docs`` (doc_id, text) for ``find_secrets_with_index``.

    Rows with a null id are dropped. Each shard is identified by its first doc_id.
    """

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch[shard_slice]
            for batch in batches
            for shard_slice in slice_by_bytes(batch["text"], shard_bytes)
        ):
            index = TrigramIndex(shard["text"])
            list_offsets = np.flatnonzero(
                np.append(run_start_mask(index.trigrams), True)
            ).astype(np.int32)
            doc_ids = pa.ListArray.from_arrays(
                list_offsets, shard["doc_id"].take(index.texts)
            )
            shard_ids = pa.repeat(shard["doc_id"][0], len(doc_ids))
            yield pa.record_batch(
                {
                    "trigram": index.trigrams[list_offsets[:-1]],
                    "shard": shard_ids,
                    "doc_ids": doc_ids,
                }
            )

    texts = docs.select("doc_id", "text").where(F.isnotnull("doc_id"))
    id_type = texts.dtypes[0][1]
    postings = texts.mapInArrow(
        build_postings, f"trigram int, shard {id_type}, doc_ids array<{id_type}>"
    )
    return postings.sortWithinPartitions("trigram")


def find_secrets_with_index(
    docs: DataFrame, postings: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the ``find_secrets`` rows that have findings, using ``postings`` to prefilter ``docs``.

    ``postings`` must come from ``build_trigram_postings`` on the same documents. Only postings for the rules'
    trigrams are read, and only the candidate documents are scanned. Rows with a null id are dropped.
    """

    def get_posting_list(trigram: int) -> Column:
        return F.flatten(
            F.filter("lists", lambda entry: entry.trigram == trigram).doc_ids
        )

    query = any_of(regex_to_trigram_query(rule.compiled()) for rule in rules)
    docs = docs.where(F.isnotnull("doc_id"))
    if query.terms:
        query_postings = postings.where(F.col("trigram").isin(query.trigrams))
        shard_postings = query_postings.groupBy("shard").agg(
            F.collect_list(F.struct("trigram", "doc_ids")).alias("lists")
        )
        candidates = shard_postings.select(
            F.explode(
                query.evaluate(get_posting_list, F.array_intersect, F.concat)
            ).alias("doc_id")
        )
        # Stage the candidates so Spark knows their size and can choose between a broadcast and a shuffle join.
        docs = docs.join(
            ScratchSpace(docs.sparkSession).stage(candidates.distinct(), "candidates"),
            "doc_id",
            "left_semi",
        )
    return find_secrets(docs, rules).where(F.size("findings") > 0)


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule], shard_bytes: int) -> None:
        self._rules = [
            (rule, rule.compiled(), regex_to_trigram_query(rule.compiled()))
            for rule in rules
        ]
        self._shard_bytes = shard_bytes

    def scan(self, texts: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
        """Yield each text with its findings."""
        for shard_slice in slice_by_bytes(texts, self._shard_bytes):
            index = TrigramIndex(texts[shard_slice])
            shard_results = [
                (text.decode(errors="replace"), [])
                for text in as_bytes(texts[shard_slice])
            ]
            for rule, pattern, query in self._rules:
                secret_group = pattern.groupindex.get("secret", 0)
                for text, findings in map(
                    shard_results.__getitem__, index.candidates(query)
                ):
                    matches = (
                        match
                        for match in pattern.finditer(text)
                        if len(match[secret_group] or "") >= rule.min_length
                    )
                    findings += [
                        (rule.kind, *match.span(), *match.span(secret_group))
                        for match in matches
                    ]
            yield from (
                (text, sorted(findings, key=lambda finding: finding[1]))
                for text, findings in shard_results
            )


def _mask_text(text: str, findings: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for start, stop in sorted(finding[-2:] for finding in findings):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, stop)
    return "".join([*parts, text[cursor:]])
