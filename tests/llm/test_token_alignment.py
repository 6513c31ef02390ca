"""Test cross-tokenizer alignment against a reference that runs both tokenizers on full texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, product
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
import pytest

from gastally.llm import word_alignment
from gastally.llm.perfect_hash import NOT_FOUND, PerfectHash
from gastally.llm.queries import TOKENIZER_FILES, tokenizer_alignment
from gastally.llm.token_alignment import (
    align_documents,
    count_links,
    parse_alignment_groups,
)
from gastally.llm.word_alignment import TokenizerPair
from tests.compare import assert_rows_match, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
)

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder with the vocabularies")
    return TokenizerPair.load(*TOKENIZER_FILES)


def brute_force_token_groups(tokenizers, text):
    tokenizer_a, tokenizer_b = tokenizers[:2]
    tokenizer_a.encode_special_tokens = True
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in a_encoding.tokens]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(tokenizer_b.id_to_piece, b_ids)
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    end_offsets = [list(accumulate(map(len, side))) for side in (a_bytes, b_bytes)]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side, ids in enumerate((a_encoding.ids, b_ids)):
        group_index = 0
        for token, end in zip(ids, end_offsets[side]):
            groups[group_index][side].append(token)
            group_index += end in shared_boundaries
    return groups


def brute_force_alignment(tokenizers, rows):
    doc_groups = [brute_force_token_groups(tokenizers, text) for _, text in rows]
    doc_links = [
        [pair for group in groups for pair in product(*group)] for groups in doc_groups
    ]
    counts = Counter(pair for links in doc_links for pair in set(links))
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links):
        alignment = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(counts[pair] == max_counts[pair[0]] for pair in links),
            "count_sum": sum(counts[pair] for pair in links),
            "alignment": alignment,
            "groups_sha256": alignment
            and hashlib.sha256(alignment.encode()).hexdigest(),
        }


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 65, 20_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63 - 1, 2 * count + 9)
    perfect_hash = PerfectHash.unpack(PerfectHash.of(np.tile(keys[:count], 2)).pack())
    slots = perfect_hash.slots(keys)
    assert sorted(slots[:count]) == list(range(count))
    assert (perfect_hash.keys[slots[:count]] == keys[:count]).all()
    assert (slots[count:] == NOT_FOUND).all()


def test_sample_corpus_matches_brute_force(spark, corpus_dir, table, tokenizers):
    assert_rows_match(
        tokenizer_alignment(spark, corpus_dir),
        brute_force_alignment(tokenizers, table("documents", "doc_id", "text")),
    )


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0])
def test_edge_cases_match_brute_force_with_many_shards_and_deep_merge_tree(
    spark, tokenizers, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(word_alignment, "_REMEMBERED_BYTES", 0)
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\xa0\x85  　\x1c᠎",
        *"aé1.'日😀",
        "'s",
        "the",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        "a  ",
        "lone ▁ mark",
        "ﬁ ①",
        generate_text(1, 220_000),
        "x" * 5000,
        "same",
        "same",
    ]
    texts += [
        f"{prefix}{unit * 150} end"
        for prefix in ("", "b")
        for unit in ("!", "!?", "ha", "=", "abc")
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    ).selectExpr("*", "1 AS row", "2 AS pairs")
    counts = count_links(docs, tokenizers, shard_pairs=100, leaf_rows=30, fan_in=2)
    assert counts.shards > 2
    assert_rows_match(
        align_documents(docs, tokenizers, counts, broadcast_pairs),
        brute_force_alignment(tokenizers, rows),
    )


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0])
def test_unseen_links_have_zero_count(spark, tokenizers, broadcast_pairs):
    counts = count_links(
        documents(spark, ["the the", "the cat"]), tokenizers, shard_pairs=1
    )
    (the_group,), (cat_group,) = (
        brute_force_token_groups(tokenizers, word) for word in ("the", "cat")
    )
    assert to_sorted_tuples(counts.rows().where("is_best"), "count a_id b_id") == [
        (1, *cat_group[0], *cat_group[1]),
        (2, *the_group[0], *the_group[1]),
    ]
    aligned_df = align_documents(
        documents(spark, ["the dog and the bird"]), tokenizers, counts, broadcast_pairs
    )
    assert to_sorted_tuples(aligned_df, "n_links n_best count_sum") == [(5, 2, 4)]


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0])
def test_link_counts_beyond_32_bits_are_exact(spark, tokenizers, broadcast_pairs):
    text = "!" * 400_000
    num_links = sum(
        len(a) * len(b) for a, b in brute_force_token_groups(tokenizers, text)
    )
    assert num_links > 2**32
    aligned_df = align_documents(
        documents(spark, [text, text]), tokenizers, broadcast_pairs=broadcast_pairs
    )
    assert (
        to_sorted_tuples(aligned_df, "n_links n_best count_sum")
        == [(num_links, num_links, 2 * num_links)] * 2
    )


def test_aligns_text_with_a_million_consecutive_spaces(tokenizers):
    text = f"far{' ' * 1_100_000}apart"
    groups = brute_force_token_groups(tokenizers, text)
    aligned = word_alignment.Aligner(tokenizers).align(pa.array([text]))
    assert aligned.totals(aligned.words["n_groups"].to_numpy()).tolist() == [
        len(groups)
    ]
    assert aligned.link_totals(1).tolist() == [sum(len(a) * len(b) for a, b in groups)]


def test_fast_tokenizer_matches_original_tokenizer(tokenizers):
    legacy_chars = [
        char
        for char in map(chr, range(0x10000))
        if ucd_3_2_0.category(char) not in ("Cn", "Cs", "Co", "Lo")
    ]
    texts = [f"a{char}'s {char}{char} 1{char}.  {char}" for char in legacy_chars]
    texts += [
        token.decode(errors="ignore") * 2
        for token in tokenizers.a_bytes.to_pylist()[:-1]
    ]
    expected = [
        encoding.ids
        for encoding in tokenizers.a.encode_batch(texts, add_special_tokens=False)
    ]
    assert list(map(tokenizers.quick_a.encode_ordinary, texts)) == expected


def test_parses_alignment_groups_into_arrays(spark, tokenizers):
    texts = ["Antidisestablishment 日本 2024", None]
    aligned_df = align_documents(documents(spark, texts), tokenizers)
    parsed_df = aligned_df.select(
        "doc_id", parse_alignment_groups(aligned_df.alignment).alias("groups")
    )
    assert to_sorted_tuples(parsed_df, "doc_id groups") == list(
        enumerate(brute_force_token_groups(tokenizers, text) for text in texts)
    )


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_handles_corpus_without_tokens(spark, tokenizers, texts):
    assert_rows_match(
        align_documents(documents(spark, texts), tokenizers),
        brute_force_alignment(tokenizers, list(enumerate(texts))),
    )
