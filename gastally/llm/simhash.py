"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Equal fingerprints are collapsed first, so any number of exact copies costs one node. The 64 bits are
cut into ``max_distance + key_bands`` bands. Two close fingerprints agree on at least ``key_bands`` of
them, so each choice of that many bands defines buckets, and every close pair shares one (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Buckets are hashed into shards, and each shard's
trees are built once and sent to the fingerprints that can have a neighbour in them. Up to a checked
size they are broadcast; beyond it each tree is shuffled to just those tasks, and no process holds them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastally.functions.components import connected_components
from gastally.functions.joins import join_skewed
from gastally.llm.bk_tree import BKForest
from gastally.llm.frames import (
    deduplicate_by_key,
    num_partitions_for,
    deduplicate_wide_rows,
)
from gastally.llm.text import as_bytes, slice_by_bytes
from gastally.storage import ScratchSpace

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_TREE_ARRAYS = ("ids", *BKForest._fields)
_TREE_SCHEMA = "shard bigint, part bigint, " + ", ".join(
    f"{name} array<bigint>" for name in _TREE_ARRAYS
)


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The text's SimHash as a bigint: a bit is 1 if it is set in over half of the shingles' XXH64 values.

    Words are cut at ASCII white space, A to Z count as lower case, and repeated shingles all count.
    A text of fewer words than a shingle is one shingle. Null and texts without words give 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            _compute_simhash(one, shingle_words)
            for run in slice_by_bytes(texts, 1 << 22)
            for one in as_bytes(texts[run])
        ]
        return pa.array(values, pa.int64())

    return simhash(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_bands: int = 2,
    part_rows: int = 8_192,
) -> DataFrame:
    """Group ``docs`` (doc_id, text): doc_id, fingerprint (bigint) and component_id for each document.

    Fingerprints link at up to ``max_distance`` differing bits, and ``component_id`` is the smallest doc_id
    that links lead to. Null and empty texts have fingerprint 0, which links like any other. Rows without
    an id take no part, a repeated id counts once, other columns are ignored, and no rows give no rows.
    All shingles of a text count, however long it is. ``key_bands`` and ``part_rows`` only divide the work.
    """
    hashed = simhash_fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = deduplicate_by_key(
        docs, "doc_id", F.xxhash64("text"), "doc_id", hashed
    )
    return group_fingerprints(fingerprints, max_distance, key_bands, part_rows)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep, with all its columns, the one row that has the smallest doc_id in each group of ``near_duplicates``."""
    dropped = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    # Staged, their size is known, so the texts are shuffled only if the ids are too many to broadcast.
    dropped = ScratchSpace(docs.sparkSession).stage(dropped, "dropped")
    return (
        deduplicate_wide_rows(docs, "doc_id", F.xxhash64("text"))
        .join(dropped, "doc_id", "anti")
        .to(docs.schema)
    )


def group_fingerprints(
    rows: DataFrame,
    max_distance: int = 3,
    key_bands: int = 2,
    part_rows: int = 8_192,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``component_id`` to rows of a unique ``doc_id`` and a non-null ``fingerprint``.

    More ``key_bands`` make more and smaller buckets. A shard of over ``part_rows`` entries, as a large
    group of near copies makes, is split into parts that search each other's trees. The trees are
    broadcast if together they take at most ``broadcast_bytes``.
    """
    if max_distance < 0 or key_bands < 1 or max_distance + key_bands > 64:
        raise ValueError(
            "Need max_distance >= 0, key_bands >= 1, and a sum of at most 64."
        )
    scratch = ScratchSpace(rows.sparkSession)
    rows = scratch.stage(
        rows.select(F.col("doc_id").cast("bigint"), "fingerprint"), "fingerprints"
    )
    nodes = scratch.stage(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes"
    )
    trees = scratch.stage(
        _build_shard_trees(nodes, _band_key_masks(max_distance, key_bands), part_rows),
        "trees",
    )
    links = _search_trees(trees, max_distance, broadcast_bytes).withColumn(
        "graph", F.lit(0)
    )
    lowest = connected_components(
        links, "graph", lambda edges: scratch.stage(edges, "links")
    )
    components = nodes.join(lowest, "node", "left").select(
        "fingerprint", F.coalesce("lower", "node").alias("component_id")
    )
    return join_skewed(rows, components, ["fingerprint"])


def _compute_simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    width = min(width, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _band_key_masks(max_distance: int, key_bands: int) -> list[int]:
    """The bits, as a signed bigint, of each choice of ``key_bands`` bands."""
    count = max_distance + key_bands
    bands = [sum(1 << bit for bit in range(band, 64, count)) for band in range(count)]
    return (
        np.array([sum(chosen) for chosen in combinations(bands, key_bands)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_shard_trees(nodes: DataFrame, masks: list[int], part_rows: int) -> DataFrame:
    """One row per part of a shard, holding its forest."""
    shards = num_partitions_for(2 * nodes.count() * len(masks), part_rows)
    keys = [
        F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(mask))
        for number, mask in enumerate(masks)
    ]
    entries = nodes.withColumn("bucket", F.explode(F.array(*keys))).withColumn(
        "shard", F.pmod("bucket", F.lit(shards))
    )
    sizes = entries.groupBy("shard").agg(
        F.ceil(F.count("*") / part_rows).alias("parts")
    )
    entries = join_skewed(entries, sizes, ["shard"]).withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), "parts")
    )
    return entries.groupBy("shard", "part").applyInArrow(
        _build_partition_forest, _TREE_SCHEMA
    )


def _build_partition_forest(entries: pa.Table) -> pa.Table:
    place = {name: entries[name][:1] for name in ("shard", "part")}
    entries = entries.sort_by([("bucket", "ascending"), ("node", "ascending")])
    if entries["parts"][0].as_py() == 1:
        # The whole shard is here, so a fingerprint that is alone in its bucket has nothing to find there.
        sizes = np.unique_counts(entries["bucket"].to_numpy()).counts
        entries = entries.filter(np.repeat(sizes > 1, sizes))
    forest = BKForest.build(
        entries["bucket"].to_numpy(), entries["fingerprint"].to_numpy().view(np.uint64)
    )
    arrays = zip(_TREE_ARRAYS, (entries["node"].to_numpy(), *forest))
    return pa.table(
        place
        | {
            name: pa.array([values.view(np.int64)], pa.list_(pa.int64()))
            for name, values in arrays
        }
    )


def _search_trees(trees: DataFrame, radius: int, broadcast_bytes: int) -> DataFrame:
    """Edges (node, lower) that connect what the links connect, at most one per node and searched tree."""
    trees = trees.where(F.size("ids") > 0)
    probes = trees.select(
        "shard", "part", F.struct("ids", "buckets", "fingerprints").alias("probes")
    )
    receivers = F.explode(F.sequence(F.lit(0), "part")).alias("part")
    copies = trees.select("shard", receivers, F.struct(*_TREE_ARRAYS).alias("tree"))
    nodes = copies.agg(F.sum(F.size("tree.ids"))).first()[0] or 0
    copies = copies.hint(
        "broadcast" if nodes * len(_TREE_ARRAYS) * 8 <= broadcast_bytes else "merge"
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking, tree in zip(batch["probes"], batch["tree"]):
                yield _spanning_edges(
                    _unpack_tree_arrays(asking), _unpack_tree_arrays(tree), radius
                )

    return probes.join(copies, ["shard", "part"]).mapInArrow(
        search, "node bigint, lower bigint"
    )


def _unpack_tree_arrays(row: pa.StructScalar) -> dict[str, np.ndarray]:
    arrays = {name: cell.values.to_numpy() for name, cell in row.items()}
    return arrays | {"fingerprints": arrays["fingerprints"].view(np.uint64)}


def _spanning_edges(
    probes: dict[str, np.ndarray], tree: dict[str, np.ndarray], radius: int
) -> pa.RecordBatch:
    ids, places = np.unique_inverse(np.concatenate([probes["ids"], tree.pop("ids")]))
    probe_places, node_places = np.split(places, [len(probes["ids"])])
    lowest = np.arange(len(ids))
    for asking, nodes in BKForest(**tree).search(
        probes["buckets"], probes["fingerprints"], radius
    ):
        lowest = _union_sets(lowest, probe_places[asking], node_places[nodes])
    linked = ids[lowest] != ids
    return pa.record_batch({"node": ids[linked], "lower": ids[lowest][linked]})


def _union_sets(lowest: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair; ``lowest`` names every element's set by its lowest member."""
    while (apart := lowest[left] != lowest[right]).any():
        left = lowest[left[apart]]
        right = lowest[right[apart]]
        np.minimum.at(lowest, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := lowest[lowest], lowest):
            lowest = jumped
    return lowest
