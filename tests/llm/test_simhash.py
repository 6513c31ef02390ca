import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gastally.llm import queries
from gastally.llm.bk_tree import BKForest
from gastally.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    group_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
    tokenize_words,
)


def simhash(text):
    words = tokenize_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        format(xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest(), "064b")
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def find_connected_components(fingerprints, radius):
    component_ids = {}
    for start in sorted(fingerprints):
        frontier = [] if start in component_ids else [start]
        while frontier:
            component_ids |= dict.fromkeys(frontier, start)
            frontier = [
                doc_id
                for doc_id, fingerprint in fingerprints.items()
                if doc_id not in component_ids
                and any(
                    (fingerprint ^ fingerprints[node]).bit_count() <= radius
                    for node in frontier
                )
            ]
    return component_ids


def generate_clustered_fingerprints(count):
    """Generate fingerprints by flipping a few bits of an earlier one; about a third derive from the first."""
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        parent = fingerprints[0] if rng.random() < 0.33 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return fingerprints


def test_sample_documents_match_brute_force(spark, corpus_dir, table):
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in table("documents", "doc_id", "text")
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in sorted(
            find_connected_components(fingerprints, 3).items()
        )
    ]
    assert (
        sorted(map(tuple, queries.near_duplicate_groups(spark, corpus_dir).collect()))
        == expected
    )


def test_fingerprints_of_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "again " * 70_000 + generate_text(0, 100)]
    actual = (
        documents(spark, texts).select(simhash_fingerprint(F.col("text"))).collect()
    )
    assert [value % 2**64 for (value,) in actual] == list(map(simhash, texts))


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_bk_forest_finds_exact_neighbours_within_bucket(radius):
    entries = sorted(
        {
            (fingerprint % 3, fingerprint)
            for fingerprint in generate_clustered_fingerprints(300)
        }
    )
    buckets = np.array([b for b, _ in entries])
    values = np.array([v for _, v in entries], np.uint64)
    actual = [
        pair
        for batch in BKForest.build(buckets, values).search(buckets, values, radius)
        for pair in zip(*batch)
    ]
    is_neighbour = (buckets[:, None] == buckets) & (
        np.bitwise_count(values[:, None] ^ values) <= radius
    )
    assert sorted(actual) == list(zip(*np.nonzero(is_neighbour)))


@pytest.mark.parametrize(
    ("radius", "key_bands", "broadcast_bytes"), [(3, 2, 0), (4, 1, 1 << 20)]
)
def test_split_shards_preserve_components_with_broadcast_or_shuffle(
    spark, radius, key_bands, broadcast_bytes
):
    fingerprints = dict(
        zip(
            random.Random(3).sample(range(-200, 200), 400),
            generate_clustered_fingerprints(400),
        )
    )
    fingerprints_df = create_df(
        spark,
        [(i, (v + 2**63) % 2**64 - 2**63) for i, v in fingerprints.items()],
        "doc_id bigint, fingerprint bigint",
    )
    grouped_df = group_fingerprints(
        fingerprints_df,
        radius,
        key_bands,
        part_rows=24,
        broadcast_bytes=broadcast_bytes,
    )
    assert dict(
        grouped_df.select("doc_id", "component_id").collect()
    ) == find_connected_components(fingerprints, radius)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 3_000)
    rows = [
        (7, text),
        (7, text),
        (3, text + " ka"),
        (9, text.upper()),
        (5, None),
        (4, ""),
        (None, "lost"),
        (8, "apart"),
    ]
    docs = add_conflicting_columns(
        create_df(spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert (
        deduplicated_df.orderBy("doc_id").collect()
        == docs.where("doc_id IN (3, 4, 8)").orderBy("doc_id").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
