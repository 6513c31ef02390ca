import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from gastally.llm import queries
from gastally.llm.sharding import assign_shards, shard_documents, text_digest, text_size
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    add_conflicting_columns,
)


def assign_longest_first(sizes, num_shards):
    loads, assignments = [0] * num_shards, {}
    for key in sorted(sizes, key=lambda key: (-sizes[key], key)):
        assignments[key] = loads.index(min(loads))
        loads[assignments[key]] += sizes[key]
    return assignments, loads


def assert_valid_shard_assignment(rows, group_col):
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_col]].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


def test_sample_documents_match_greedy_longest_first_assignment(
    spark, corpus_dir, table
):
    texts = {
        doc_id: text.encode() for doc_id, text in table("documents", "doc_id", "text")
    }
    sizes = Counter()
    for text in texts.values():
        sizes[hashlib.sha256(text).digest()] += len(text) + 1
    assignments, _ = assign_longest_first(sizes, 8)
    rows = queries.balanced_shards(spark, corpus_dir).collect()
    assert sorted((*row[:5], row.grown_shard) for row in rows) == [
        (
            i,
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            assignments[hashlib.sha256(text).digest()],
            None,
        )
        for i, text in sorted(texts.items())
    ]
    assert_valid_shard_assignment(rows, "text_crc32")


def test_parallel_assignment_balances_remaining_shards_with_skewed_group(spark):
    rng = random.Random(5)
    input_rows = [
        (
            (i, 0, 900)
            if i % 3 == 0
            else (i, rng.randrange(1, 3_000), int(rng.lognormvariate(5, 1.5)))
        )
        for i in range(6_000)
    ]
    df = create_df(spark, input_rows, "id int, family int, bytes int")
    sharded_rows = assign_shards(
        df, 5, F.col("family"), F.col("bytes"), F.col("id"), lane_groups=200
    ).collect()
    assert sorted(row[:3] for row in sharded_rows) == input_rows
    assert_valid_shard_assignment(sharded_rows, "family")
    *other_loads, hot_load = sorted(
        sum(row.bytes for row in sharded_rows if row.shard == shard)
        for shard in range(5)
    )
    assert hot_load == 2_000 * 900
    assert other_loads[-1] - other_loads[0] < 50


def test_preserves_edge_case_and_duplicate_rows_with_their_columns(spark):
    input_rows = [
        (i % 3 or None, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 300_000])
    ] * 3
    docs = add_conflicting_columns(create_df(spark, input_rows, DOCUMENTS_SCHEMA))
    sharded_df = shard_documents(docs.withColumn("slot", F.lit("old")), 3)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    rows = sharded_df.collect()
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, docs.collect()))
    assert_valid_shard_assignment(rows, "text")
    assert Counter(shard_documents(docs.repartition(4), 3).collect()) == Counter(rows)


def test_chunked_numbering_of_heavily_duplicated_row_matches_unchunked(spark):
    input_rows = (
        [(None, None)] * 300
        + [(7, "again")] * 21
        + [(8, "again")] * 20
        + [(i, f"text {i}") for i in range(559)]
    )
    docs = add_conflicting_columns(
        create_df(
            spark, [(*row, None, None, None) for row in input_rows], DOCUMENTS_SCHEMA
        )
    )
    docs = docs.withColumns(
        dict.fromkeys(["position", "run", "Copy", "a.b"], F.lit("mine"))
    ).repartition(5)
    text = F.col("text")
    chunked_df = assign_shards(
        docs, 3, text_digest(text), text_size(text), F.col("doc_id"), task_copies=20
    )
    unchunked_df = shard_documents(docs, 3)
    assert chunked_df.dtypes == unchunked_df.dtypes
    rows = chunked_df.collect()
    assert_valid_shard_assignment(rows, "text")
    assert Counter(rows) == Counter(unchunked_df.collect())


def test_duplicates_share_a_shard_but_are_rarely_adjacent(spark):
    docs = documents(spark, [f"text {i}" for i in range(1_000)])
    rows = shard_documents(docs.union(docs), 4).orderBy("shard", "slot").collect()
    assert_valid_shard_assignment(rows, "text")
    assert sum(row.doc_id == next_row.doc_id for row, next_row in pairwise(rows)) <= 12


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), 8).collect() == []
