import math
import random
import uuid

import numpy as np
import pyarrow as pa
import pytest

from gastally.llm import queries, topk
from gastally.llm.ball_tree import BallTreeSearch, build_tree
from gastally.llm.topk import top_k_inner_products
from tests.compare import to_sorted_tuples
from tests.llm.corpus import create_df, add_conflicting_columns


def brute_force_top_k(query_rows, candidates, k, exclude_own=False):
    return sorted(
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in query_rows
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
                if not (exclude_own and vec_id == query_id)
            )[:k],
            1,
        )
    )


def search(spark, query_rows, candidates, k, element_type="bigint", **options):
    input_dfs = [
        add_conflicting_columns(
            create_df(spark, rows, f"{id_col} bigint, vector array<{element_type}>")
        )
        for id_col, rows in (("query_id", query_rows), ("vec_id", candidates))
    ]
    return sorted(map(tuple, top_k_inner_products(*input_dfs, k, **options).collect()))


def test_sample_embeddings_match_brute_force(spark, corpus_dir, table):
    vectors = [
        (i, [math.floor(256 * x) for x in vector])
        for i, vector in table("embeddings", "vec_id", "embedding")
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5, exclude_own=True
    )
    assert (
        sorted(map(tuple, queries.nearest_embeddings(spark, corpus_dir).collect()))
        == expected
    )


def test_breaks_ties_by_smaller_id_across_shards_blocks_and_batches(spark):
    rng = random.Random(1)
    rows = [
        (i - 50, [1, 2, -1] if i % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for i in range(300)
    ]
    actual = search(
        spark,
        rows[::7],
        rows,
        4,
        exclude_own=True,
        shard_rows=25,
        block_rows=20,
        leaf_rows=4,
    )
    assert actual == brute_force_top_k(rows[::7], rows, 4, exclude_own=True)


def test_batches_cover_each_requested_shard_once_with_bounded_size():
    demand = np.random.default_rng(1).integers(0, 5, 7_000) * 100
    batches = list(topk._plan_shard_batches(demand, 10_000))
    assert [
        shard for batch in batches for shard in batch if demand[shard]
    ] == np.flatnonzero(demand).tolist()
    assert max(demand[batch].sum() for batch in batches) < 10_000 + demand.max()
    assert len(batches) <= demand.sum() // 10_000 + 1
    assert not list(topk._plan_shard_batches(demand * 0, 10_000))


def test_builds_each_tree_once_and_prunes_distant_clusters(
    spark, tmp_path, monkeypatch
):
    def spy_build_tree(*args):
        (tmp_path / uuid.uuid4().hex).touch()
        return build_tree(*args)

    def spy_copies(trees, replica_counts, shards):
        replicas_df = original_copies(trees, replica_counts, shards)
        stored_shards.update(to_sorted_tuples(trees, "shard"))
        shards_read.append(
            {shard for (shard,) in to_sorted_tuples(replicas_df, "shard")}
        )
        assert shards_read[-1] <= set(shards)
        return replicas_df

    stored_shards = set()
    shards_read = []
    original_copies = topk._copies
    rng = random.Random(3)
    monkeypatch.setattr(topk, "build_tree", spy_build_tree)
    monkeypatch.setattr(topk, "_copies", spy_copies)
    rows = [
        (i, [1000 * (axis == i % 8) + rng.randint(-9, 9) for axis in range(8)])
        for i in range(800)
    ]
    query_rows = rows[::8]
    assert search(
        spark, query_rows, rows, 3, shard_rows=50, block_rows=20, leaf_rows=8
    ) == brute_force_top_k(query_rows, rows, 3)
    assert len(list(tmp_path.iterdir())) == len(stored_shards) >= 16
    assert len(set.union(*shards_read)) <= len(stored_shards) / 4


def test_many_small_batches_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(60)]
    assert search(
        spark, rows, rows, 3, shard_rows=12, block_rows=2, leaf_rows=4
    ) == brute_force_top_k(rows, rows, 3)


def test_ignores_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, -1.0, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
        (1, [1.0, 2.0]),
    ]
    assert search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 9, "double"
    ) == brute_force_top_k(valid_rows, valid_rows, 9)


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    candidates = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**60, 0])]
    assert search(spark, [(0, [2**30, 1])], candidates, 3) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
    ]


@pytest.mark.parametrize(("asked", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_queries_or_candidates_return_no_rows(spark, asked, candidates):
    assert search(spark, asked, candidates, 3) == []


@pytest.mark.parametrize(("floor", "most_leaves"), [(None, 8), (1e9, 0)])
def test_bounds_and_score_threshold_prune_leaves(monkeypatch, floor, most_leaves):
    points = np.random.default_rng(0).normal(size=(4096, 2))
    shard = pa.table({"vec_id": np.arange(len(points)), "vector": points.tolist()})
    threshold_columns = {
        "floor_score": pa.array([floor], pa.float64()),
        "floor_id": pa.array([None], pa.int64()),
    }
    scan_calls = []
    original_scan = BallTreeSearch._scan
    monkeypatch.setattr(
        BallTreeSearch, "_scan", lambda *args: scan_calls.append(original_scan(*args))
    )
    BallTreeSearch(
        pa.table({"query_id": [0], "vector": [[1.0, 0.5]]} | threshold_columns),
        build_tree(shard, 32),
        1,
        False,
    ).run()
    assert len(scan_calls) <= most_leaves
