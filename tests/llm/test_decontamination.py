import hashlib
import random
import uuid
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gastally.llm import decontamination, queries
from gastally.llm.arrays import offsets
from gastally.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from gastally.llm.fm_index import FMIndex, build_suffix_array
from gastally.storage import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    add_conflicting_columns,
    tokenize_words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SMALL_SHARD_OPTIONS = {"shard_bytes": 200, "block_bytes": 30}
hypothesis_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


def brute_force_contamination(texts, items, ngram_size):
    """Yield each text's word count, contaminated word positions and matching benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text, WORD_PATTERN)
        for pos in range(max(len(words) - ngram_size + 1, bool(words))):
            items_by_ngram[tuple(words[pos : pos + ngram_size])].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for text in texts:
        words = tokenize_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[pos : pos + length])):
                    hit_positions.update(range(pos, pos + length))
                    matched_ids |= item_ids
        yield len(words), sorted(hit_positions), sorted(matched_ids - {None})


@hypothesis_settings
@given(st.lists(st.integers(1, 2), max_size=9), st.integers(1, 30))
def test_suffix_array_is_sorted_for_repetitive_texts(period, repeats):
    text = [*period * repeats, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=70), max_size=4),
    st.lists(st.integers(-1, 2), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences_within_document_boundaries(texts, phrase):
    texts = [*texts, [0, 1, 2], *texts]
    doc_offsets = offsets([len(text) for text in texts])
    index = FMIndex(np.array(sum(texts, []), np.int32), doc_offsets, 3, sample_rate=5)
    (first,), (stop,) = index.search(np.array([phrase]), np.array([len(phrase)]))
    expected = [
        start + pos
        for start, text in zip(doc_offsets, texts)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, stop))) == expected


def test_sample_documents_match_brute_force(spark, corpus_dir, table):
    ids, texts = zip(*sorted(table("documents", "doc_id", "text")))
    expected = [
        (
            i,
            n_words,
            len(hits),
            len(items),
            hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest(),
            bool(hits),
        )
        for i, (n_words, hits, items) in zip(
            ids,
            brute_force_contamination(texts, table("benchmark", "item_id", "text"), 10),
        )
    ]
    assert any(row[-1] for row in expected)
    assert (
        sorted(map(tuple, queries.benchmark_contamination(spark, corpus_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "limits", [{}, SMALL_SHARD_OPTIONS, SMALL_SHARD_OPTIONS | {"broadcast_bytes": 0}]
)
def test_edge_cases_match_brute_force_regardless_of_sharding(spark, limits):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(", ".join(rng.choices("abcdE", k=length)) for length in [30_000, *range(60)]),
    ]
    items = [(i, " ".join(rng.choices("abcde", k=7))) for i in range(8, 13)]
    items += [
        items[0],
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (4, "école"),
        (None, "a a a"),
        (5, "words 12"),
        (6, "same same"),
    ]
    docs_df = add_conflicting_columns(documents(spark, texts))
    benchmark_df = add_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    rows = (
        find_contamination(docs_df, benchmark_df, 4, **limits)
        .orderBy("doc_id")
        .collect()
    )
    hits_per_doc = [
        [pos for span in row.spans for pos in range(span.start_word, span.stop_word)]
        for row in rows
    ]
    assert [
        (row.n_words, hits, row["items"]) for row, hits in zip(rows, hits_per_doc)
    ] == list(brute_force_contamination(texts, items, 4))
    assert [row.n_hit for row in rows] == list(map(len, hits_per_doc))
    assert all(
        a.stop_word < b.start_word
        for row in rows
        for a, b in zip(row.spans, row.spans[1:])
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_builds_each_index_once_across_blocks_without_staging_text(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    def fm_index_spy(*args):
        (tmp_path / uuid.uuid4().hex).touch()
        return FMIndex(*args)

    monkeypatch.setattr(decontamination, "FMIndex", fm_index_spy)
    monkeypatch.delattr(ScratchSpace, "stage")
    docs_df = documents(spark, [f"it asks question {i}" for i in range(6)])
    benchmark_df = create_df(
        spark, [(i, f"Question {i}?") for i in range(20)], BENCHMARK_SCHEMA
    )
    result_df = find_contamination(
        docs_df,
        benchmark_df,
        shard_bytes=1,
        block_bytes=1,
        broadcast_bytes=broadcast_bytes,
    )
    assert [row["items"] for row in result_df.collect()] == [[i] for i in range(6)]
    assert len(list(tmp_path.iterdir())) == 6


def test_removes_contaminated_spans_or_drops_documents(spark):
    rows = [
        (1, "Déjà: What is,\nthe ANSWER here? Süß. is the answer"),
        (None, "what is it"),
        (3, None),
        (3, None),
        (4, ""),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    benchmark_df = create_df(
        spark, [("q1", "what is the answer here")], "item_id string, text string"
    )
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, 3)
    assert cleaned_df.columns == docs_df.columns
    assert [row.text for row in cleaned_df.collect()] == [
        "Déjà: ? Süß. ",
        "what is it",
        None,
        None,
        "",
    ]
    assert (
        drop_contaminated(docs_df, benchmark_df, 3).collect() == docs_df.collect()[1:]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert find_contamination(
        documents(spark, ["a b"]), create_df(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(0, 2, 0, [], [])]
