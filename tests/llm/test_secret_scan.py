"""Test secret scanning against plain regular expressions. All credentials in this file are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from gastally.llm.queries import document_secrets
from gastally.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
    find_secrets_with_index,
    build_trigram_postings,
)
from gastally.llm.trigrams import MATCH_ALL, TrigramIndex, regex_to_trigram_query
from tests.compare import assert_rows_match, to_sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
)

FAKE_SECRET = "MadeUp" * 10
SECRETS_BY_FORMAT = {
    "private_key": "-----BEGIN TEST "
    + f"PRIVATE KEY-----\n{FAKE_SECRET}\n{FAKE_SECRET}\nAB==",
    "github": f"ghp_{FAKE_SECRET[:36]}",
    "slack": f"xoxb-{FAKE_SECRET[:12]}",
    "google": f"AIza{FAKE_SECRET[:35]}",
    "stripe": f"sk_live_{FAKE_SECRET[:24]}",
    "jwt": f"eyJ{FAKE_SECRET[:9]}.eyJ{FAKE_SECRET[:9]}.{FAKE_SECRET[:9]}",
    "bearer": f"Authorization: Bearer {FAKE_SECRET[:18]}",
    "url_password": "://someone:made-up@",
}
EDGE_CASES = [
    "password=12345 passwd=123456",
    "😀 API_KEY\" :  'abc.def' ApiKey=abcdef",
    "token:token: abcdefgh",
    "toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh",
    f"secret = {'ab' * 12} {'ab' * 11}c {'AB' * 12}",
    f"AKIA{'Z' * 15} AKIA{'Z' * 16} xAKIAAKIA{'7' * 30} akia{'z' * 16}",
    f"{'0' * 23}apikey={'f' * 24}",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASES,
    *SECRETS_BY_FORMAT.values(),
    f"{generate_text(1, 300_000)} token=at-the-very-end",
]


def expected_scan_result(doc_id, text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (assign_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            patterns.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    joined_spans = ",".join(span for *_, span in spans)
    counts = {f"n_{kind}": joined_spans.count(kind) for kind in patterns}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(joined_spans.encode()).hexdigest(),
        "spans": joined_spans,
    }


def generate_random_pattern(rng, depth=3):
    if not depth:
        return rng.choice(r"a b C ab bca é [ab] [a-c] [^a] . \w \b (?=a) (?!b)".split())
    parts = [
        generate_random_pattern(rng, rng.randrange(depth))
        for _ in range(rng.randint(1, 4))
    ]
    quantifier = rng.choice(
        ["", "", "", "", "?", "*", "+", "{2}", "{1,3}", "{2,9}?", "++"]
    )
    return f"({rng.choice(['', '?:', '?i:', '?>'])}{rng.choice(['', '', '|']).join(parts)}){quantifier}"


def test_trigram_index_has_no_false_negatives():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aabbcABCé ", k=rng.randint(0, 9))) for _ in range(300)
    ]
    indexes = {count: TrigramIndex(pa.array(texts[:count])) for count in (1, 256, 300)}
    num_selective_patterns = 0
    for _ in range(600):
        pattern = re.compile(generate_random_pattern(rng), re.ASCII)
        for count, index in indexes.items():
            candidates = set(index.candidates(regex_to_trigram_query(pattern)))
            assert candidates >= {
                i for i in range(count) if pattern.search(texts[i])
            }, pattern
        num_selective_patterns += len(candidates) < len(texts)
    assert num_selective_patterns > 100


def test_only_rules_without_required_trigrams_need_full_scan():
    queries = {rule.kind: regex_to_trigram_query(rule.compiled()) for rule in RULES}
    assert [kind for kind, query in queries.items() if query == MATCH_ALL] == ["hex"]
    index = TrigramIndex(
        pa.array(
            [
                generate_text(1, 500),
                "my PassWord",
                "pas swo rd",
                None,
                "AKIA7",
                "tok",
                "en",
            ]
        )
    )
    assert [
        index.candidates(queries[kind]).tolist() for kind in ("assign", "access", "jwt")
    ] == [[1], [4], []]
    assert (
        regex_to_trigram_query(re.compile("(?i)token"))
        == regex_to_trigram_query(re.compile("(?iu:token)", re.ASCII))
        == MATCH_ALL
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir, table):
    expected = [
        expected_scan_result(*row) for row in table("documents", "doc_id", "text")
    ]
    assert sum(row["n_assign"] for row in expected)
    assert_rows_match(document_secrets(spark, corpus_dir), expected)


def test_edge_cases_and_length_boundaries_match_brute_force(spark, tmp_path):
    rows = [*enumerate(TEXTS), (None, EDGE_CASES[0]), (11, TEXTS[11])]
    docs = add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    ).selectExpr("*", "1 AS findings")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_match(
        document_secrets(spark, str(tmp_path)).drop("spans"),
        [expected_scan_result(*row) for row in rows],
    )


@pytest.mark.parametrize("shard_bytes", [1, 1 << 20])
def test_detects_full_span_of_each_known_format(spark, shard_bytes):
    findings_df = find_secrets(
        documents(spark, [f"é {text} ." for text in SECRETS_BY_FORMAT.values()]),
        shard_bytes=shard_bytes,
    )
    assert to_sorted_tuples(
        findings_df.selectExpr("doc_id", "inline(findings)"), "doc_id kind start stop"
    ) == [
        (doc_id, kind, 2, 2 + len(text))
        for doc_id, (kind, text) in enumerate(SECRETS_BY_FORMAT.items())
    ]


def test_masks_credentials_in_file_and_source_code_formats(spark):
    pem_header = "-----BEGIN TEST " + "PRIVATE KEY"
    key_lines = [FAKE_SECRET, FAKE_SECRET, "AB=="]
    secrets_by_template = {
        f'"{pem_header}-----\\n*\\n-----END"': "\\n".join(key_lines),
        f"{pem_header}-----\r\nProc-Type: 4,ENCRYPTED\r\nDEK-Info: AES-128-CBC,00\r\n\r\n*\r\n-----END": "\r\n".join(
            key_lines
        ),
        f"{pem_header} BLOCK-----\nComment: made up\n\n*\n-----END": "\n".join(
            key_lines
        ),
        "redis://:*@host": "made-up",
        '{"Authorization": "Bearer *"}': FAKE_SECRET,
    }
    clean_texts = [
        f"{pem_header}-----\nNote: put yours here",
        "http://host:8080/a@b",
        '{"Authorization": "Bearer <yours>"}',
    ]
    texts = [
        template.replace("*", secret)
        for template, secret in secrets_by_template.items()
    ]
    masked_df = mask_secrets(documents(spark, texts + clean_texts), mask="*")
    assert to_sorted_tuples(masked_df, "doc_id text") == list(
        enumerate([*secrets_by_template, *clean_texts])
    )


def test_masking_replaces_only_secrets(spark):
    texts = [
        f'é token = "{"ab" * 20}" and AKIA{"Z" * 16}!',
        "ftp://someone:made-up@host",
        "clean",
        "",
        None,
    ]
    masked_df = mask_secrets(add_conflicting_columns(documents(spark, texts)), mask="*")
    expected = ['é token = "*" and *!', "ftp://someone:*@host", *texts[2:]]
    assert to_sorted_tuples(masked_df, "doc_id text") == list(enumerate(expected))
    assert masked_df.select(CONFLICTING_COLUMNS).distinct().collect() == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]


@pytest.mark.parametrize("kinds", [["assign", "github"], ["hex"], []])
def test_indexed_scan_from_saved_postings_matches_direct_scan(spark, tmp_path, kinds):
    docs = documents(spark, TEXTS[:-1])
    rules = [rule for rule in RULES if rule.kind in kinds]
    build_trigram_postings(docs, shard_bytes=200).write.parquet(f"{tmp_path}/postings")
    findings_df = find_secrets_with_index(
        docs, spark.read.parquet(f"{tmp_path}/postings"), rules
    )
    assert sorted(findings_df.collect()) == sorted(
        row for row in find_secrets(docs, rules).collect() if row.findings
    )


def test_indexed_scan_searches_only_candidates(spark):
    postings = build_trigram_postings(documents(spark, ["ticket-1", "nothing"]))
    findings_df = find_secrets_with_index(
        documents(spark, ["ticket-1", "ticket-2"]),
        postings,
        [SecretRule("ticket", r"ticket-\d+")],
    )
    assert to_sorted_tuples(findings_df, "doc_id") == [(0,)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not any(
        df.collect()
        for df in (find_secrets(docs), mask_secrets(docs), build_trigram_postings(docs))
    )
