from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from gastally.llm import mixing, queries
from gastally.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    permute,
    collect_source_names,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    add_conflicting_columns,
    tokenize_words,
)


def compute_water_filling_targets(sizes):
    """Compute per-source token targets by water-filling, processing sources in the order they reach their cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    budget = Fraction(3, 2) * sum(sizes.values())
    targets = {}
    for name in sorted(sizes, key=lambda name: Fraction(sizes[name], weights[name])):
        targets[name] = min(
            2 * sizes[name], budget * weights[name] / sum(weights.values())
        )
        budget -= targets[name]
        del weights[name]
    return targets


def assert_meets_targets(usage, rows):
    assert {row.doc_id: row.size for row in usage} == {
        doc_id: len(tokenize_words(text)) for doc_id, text, _ in rows
    }
    source_sizes = Counter()
    sampled_tokens = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(tokenize_words(text))
    targets = compute_water_filling_targets(source_sizes)
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[name] - target) <= 0.5 for name, target in targets.items()
    )


@pytest.fixture(scope="module")
def numbered(spark):
    """Create documents in which each token encodes its document ID and position."""
    lengths = [2_000, *range(90)]
    texts = [
        " " + " \n".join(f"{doc_id}:{pos}" for pos in range(length))
        for doc_id, length in enumerate(lengths)
    ]
    return add_conflicting_columns(documents(spark, texts, sources=("a", "b", None)))


def run_small_mix(docs_df, seed=0):
    return mix_sources(
        docs_df,
        {"a": 1, "b": 5, None: 1},
        1.0,
        2,
        block_tokens=16,
        shard_slots=8,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(numbered):
    return run_small_mix(numbered)


@pytest.fixture(scope="module")
def blocks(mix):
    return mix.blocks().orderBy("shard", "slot").collect()


def test_sample_documents_meet_source_targets(spark, corpus_dir, table):
    assert_meets_targets(
        queries.source_mix(spark, corpus_dir).collect(),
        table("documents", "doc_id", "text", "source"),
    )


def test_edge_case_rows_meet_source_targets(spark):
    rows = [
        (i, text, source)
        for i, (text, source) in enumerate(
            zip(EDGE_CASE_TEXTS, cycle(["é", None, "Z", "", "a"]))
        )
    ]
    rows.append((50, None, "only empty"))
    input_rows = [
        (i, text, None, source, None)
        for i, text, source in [*rows, rows[4], (None, "lost", "a")]
    ]
    assert_meets_targets(
        queries.standard_mix(create_df(spark, input_rows, DOCUMENTS_SCHEMA))
        .usage()
        .collect(),
        rows,
    )


def test_sources_are_ordered_by_code_point_with_nulls_last(spark):
    names = ["", "Z", "a", "￮", "😀", None]
    assert (
        collect_source_names(documents(spark, ["x"] * 6, sources=names[::-1])) == names
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    targets = allocate_capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([10.0, 45, 1000, 1000]), 80
    )
    assert targets.tolist() == [10, 45, 25, 0]


def test_shards_are_densely_packed_with_full_blocks(blocks):
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(i, 8) for i in range(len(blocks))
    ]
    assert len(blocks) > 8 * 32
    partial_block_counts = Counter(
        (row.source, row.epoch) for row in blocks if len(row.tokens) != 16
    )
    assert set(partial_block_counts.values()) == {1}


def test_samples_tokens_without_replacement_within_epoch(blocks):
    assert set(
        Counter((row.epoch, token) for row in blocks for token in row.tokens).values()
    ) == {1}


def test_blocks_usage_and_rows_are_consistent(mix, blocks, numbered):
    token_counts = Counter(token for row in blocks for token in row.tokens)
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert (
        Counter(dict(mix.usage().select("doc_id", "taken").collect())) == tokens_per_doc
    )
    mixed_df = mix.rows()
    assert mixed_df.dtypes == numbered.dtypes
    assert (
        Counter(token for row in mixed_df.collect() for token in row.text.split())
        == token_counts
    )
    upsampled_rows = numbered.where("source = 'b' AND text <> ' '").collect() * 2
    assert sorted(mixed_df.where("source = 'b'").collect()) == sorted(upsampled_rows)


def test_mix_depends_on_seed_but_not_partitioning(numbered, blocks):
    assert (
        run_small_mix(numbered.repartition(5))
        .blocks()
        .orderBy("shard", "slot")
        .collect()
        == blocks
    )
    assert (
        run_small_mix(numbered, seed=1).blocks().orderBy("shard", "slot").collect()
        != blocks
    )


def test_per_shard_source_counts_have_multinomial_variance():
    sampler = mixing._SlotSampler(
        np.array([10**6, 10**6]), np.array([75_000, 25_000]), 1, 100, seed=0
    )
    counts = np.array(
        [sampler._source_counts(shard)[1] for shard in range(sampler.shards)]
    )
    assert counts.sum(axis=0).tolist() == [75_000, 25_000]
    assert counts[:, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.3)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 64, 1000])
def test_permute_is_bijective(size):
    indices = np.arange(size + 1)
    permuted = permute(
        indices, np.full(size + 1, size), np.full(size + 1, 7, np.uint64)
    )
    assert sorted(permuted) == indices.tolist()
    assert permuted[-1] == size
    assert size < 64 or abs(np.corrcoef(indices, permuted)[0, 1]) < 0.3


def test_empty_input_returns_empty_mix(spark):
    mix = queries.standard_mix(documents(spark, []))
    assert mix.usage().collect() == mix.blocks().collect() == []


def test_slots_are_not_broadcast(mix, capsys):
    mix.pieces().explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_raises_on_too_many_sources(spark):
    docs_df = spark.range(mixing.MAX_SOURCES + 1).selectExpr(
        "id AS doc_id", "string(id) AS source", "'word' AS text"
    )
    with pytest.raises(ValueError, match="at most 100000 sources"):
        queries.standard_mix(docs_df)
