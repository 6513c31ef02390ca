"""Exact top-k inner product search, using one ball tree per shard.

Candidates are partitioned spatially into cells, and each cell into shards of bounded size. Each shard's tree is
built once and persisted. A query first searches its home shard, one shard of its best-matching cell. The remaining
shards are searched in batches that read only their own trees and prune with each query's current k-th best score:
a query is routed only to cells whose bounding ball can beat that score, and shards with no queries are never read.
Even without pruning, a batch shuffles at most roughly the input size and releases its shuffle data when it ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gastally.llm.arrays import expand_ranges, offsets, mix64
from gastally.llm.ball_tree import (
    ROOT,
    BallTreeSearch,
    to_padded_matrix,
    build_tree,
    bounding_ball,
    get_floor_scores,
    estimate_split_axis,
    can_reach_score,
)
from gastally.llm.frames import num_partitions_for, releasing_shuffles
from gastally.storage import ScratchSpace

# The cells and the sample used to fit them are collected to the driver. They affect performance, not results.
_MAX_CELLS = 1_024
_SAMPLES_PER_CELL = 32
_QUERY_BATCH_SIZE = 512
_REPLICA_BATCH_SIZE = 16_384


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = False,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the ``k`` highest inner products for each query as (query_id, rank, vec_id, score), ranked from 1.

    ``queries`` has ``query_id`` and ``vector``, ``candidates`` has ``vec_id`` and ``vector``; other columns
    are ignored. ``exclude_own`` skips the candidate with the same id as the query. Ties go to the smaller vec_id.
    A query gets fewer than ``k`` rows if there are too few candidates, so an empty input yields an empty result.

    Integer vectors produce exact bigint scores, which saturate rather than overflow; others produce doubles.
    Shorter vectors are zero-padded. Rows with a null id, a null vector, or a null or non-finite component
    are dropped. Rows are deduplicated by id, keeping the smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    hit_schema = f"query_id bigint, vec_id bigint, score {numeric_type}"
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def with_floor_scores(top_k: DataFrame) -> DataFrame:
        floors = top_k.where(F.col("rank") == k).selectExpr(
            "query_id", "score AS floor_score", "vec_id AS floor_id"
        )
        return queries.join(floors, "query_id", "left")

    def search_tree(query_block: pa.Table, tree: pa.Table) -> pa.Table:
        return BallTreeSearch(query_block, tree, k, exclude_own).run()

    def search_shard_batch(
        top_k: DataFrame, router: _Router, query_counts: np.ndarray, shards: range
    ) -> DataFrame:
        in_batch = (
            np.diff(np.clip(cell_index.first_shards, shards.start, shards.stop)) > 0
        )
        lanes = -(-query_counts // block_rows) * in_batch
        query_groups = _replicate_queries_to_shards(
            with_floor_scores(top_k), router, lanes
        ).groupBy("shard", "lane")
        hits = query_groups.cogroup(
            _copies(trees, lanes, shards).groupBy("shard", "lane")
        ).applyInArrow(search_tree, hit_schema)
        ranked = (
            top_k.drop("rank")
            .unionByName(hits)
            .withColumn("rank", F.row_number().over(rank_window))
        )
        with releasing_shuffles(spark):
            return scratch.stage(ranked.where(F.col("rank") <= k), "best")

    with ScratchSpace(spark) as scratch:
        queries = scratch.stage(
            _prepare_vectors(queries, "query_id", numeric_type), "queries"
        )
        top_k = spark.createDataFrame([], f"{hit_schema}, rank int").limit(0)
        trees, cell_index = _build_shard_trees(
            _prepare_vectors(candidates, "vec_id", numeric_type),
            shard_rows,
            leaf_rows,
            scratch,
        )
        if shards := range(cell_index.first_shards[-1]):
            top_k = search_shard_batch(
                top_k,
                cell_index.to_home,
                _count_queries_per_cell(
                    with_floor_scores(top_k), cell_index.to_home, cell_index
                ),
                shards,
            )
        if len(shards) > 1:
            query_counts = _count_queries_per_cell(
                with_floor_scores(top_k),
                partial(cell_index.to_others, shards),
                cell_index,
            )
            for shard_batch in _plan_shard_batches(
                np.repeat(query_counts, np.diff(cell_index.first_shards)),
                len(shards) * shard_rows,
            ):
                top_k = search_shard_batch(
                    top_k,
                    partial(cell_index.to_others, shard_batch),
                    query_counts,
                    shard_batch,
                )
        return ScratchSpace(spark).stage(
            top_k.select("query_id", "rank", "vec_id", "score"), "nearest"
        )


def is_finite_vector(vector: Column) -> Column:
    """Check that all components are finite. Never true if the vector or any component is null."""
    return F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )


def _prepare_vectors(rows: DataFrame, key: str, numeric_type: str) -> DataFrame:
    vector = F.col("vector")
    rows = rows.where(F.col(key).isNotNull() & is_finite_vector(vector))
    return rows.groupBy(F.col(key).cast("bigint").alias(key)).agg(
        F.min(vector.cast(f"array<{numeric_type}>")).alias("vector")
    )


# Parallel arrays: query row index, target cell, and the start and exclusive stop of the target shards in that cell.
_Routes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
_Router = Callable[[pa.RecordBatch], _Routes]


class _CellIndex(NamedTuple):
    """Bounding ball and shard range of each cell. Cell ``i`` owns shards ``[first_shards[i], first_shards[i + 1])``."""

    centers: np.ndarray
    radii: np.ndarray
    first_shards: np.ndarray

    def to_home(self, queries: pa.RecordBatch) -> _Routes:
        cells, home_shards = self._homes(queries)
        return np.arange(len(queries)), cells, home_shards, home_shards + 1

    def to_others(self, shard_batch: range, queries: pa.RecordBatch) -> _Routes:
        """Route each query to the batch's shards in cells that may beat its floor score, excluding its home shard."""
        vectors = self._vectors(queries)
        shard_bounds = np.clip(self.first_shards, shard_batch.start, shard_batch.stop)
        upper_bounds = (
            vectors @ self.centers.T
            + np.linalg.norm(vectors, axis=1, keepdims=True) * self.radii
        )
        rows, cells = np.nonzero(
            can_reach_score(upper_bounds, get_floor_scores(queries)[:, None])
            & (np.diff(shard_bounds) > 0)
        )
        home_shards = self._homes(queries)[1][rows]
        starts = shard_bounds[cells]
        stops = shard_bounds[cells + 1]
        home_starts, home_stops = (
            np.clip(bound, starts, stops) for bound in (home_shards, home_shards + 1)
        )
        return (
            np.tile(rows, 2),
            np.tile(cells, 2),
            np.append(starts, home_stops),
            np.append(home_starts, stops),
        )

    def _vectors(self, queries: pa.RecordBatch) -> np.ndarray:
        return to_padded_matrix(queries["vector"], self.centers.shape[1]).astype(float)

    def _homes(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's best-matching cell and home shard. Must be deterministic across shard batches."""
        cells = (
            _quantize(self._vectors(queries), axis=1) @ _quantize(self.centers).T
        ).argmax(axis=1)
        hashes = (mix64(queries["query_id"].to_numpy().astype(np.uint64)) >> 1).astype(
            np.int64
        )
        return (
            cells,
            self.first_shards[cells] + hashes % np.diff(self.first_shards)[cells],
        )


def _quantize(values: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to small integer values, so dot products do not depend on summation order, batching or hardware."""
    max_abs = np.abs(values).max(axis=axis, keepdims=True, initial=np.finfo(float).tiny)
    return np.rint(values / max_abs * 1_024)


def _build_shard_trees(
    candidates: DataFrame, shard_rows: int, leaf_rows: int, output_space: ScratchSpace
) -> tuple[DataFrame, _CellIndex]:
    """Build and persist one ball tree per shard, partitioned by ``cell``. Return the trees and the cell index."""

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(shard, leaf_rows)
        for name in ("shard", "cell"):
            tree = tree.append_column(name, pa.repeat(shard[name][0], len(tree)))
        return tree

    def compute_cell_ball(roots: pa.Table) -> pa.Table:
        center, radius = bounding_ball(
            to_padded_matrix(roots["center"]), roots["radius"].to_numpy()
        )
        return pa.table([roots["cell"][:1], [center], [radius]], schema=roots.schema)

    spark = candidates.sparkSession
    vector_type = dict(candidates.dtypes)["vector"]
    ball_schema = "center array<double>, radius double"
    schema = f"ball bigint, {ball_schema}, ids array<bigint>, vectors array<{vector_type}>, shard bigint, cell bigint"
    with ScratchSpace(spark) as scratch:
        candidates = scratch.stage(candidates, "candidates")
        num_regions = min(
            num_partitions_for(candidates.count(), shard_rows), _MAX_CELLS
        )
        assigned = candidates.withColumn(
            "region", _assign_region(candidates, num_regions)
        )
        assigned = scratch.stage(assigned, "placed") if num_regions > 1 else assigned
        region_sizes = assigned.groupBy("region").count().toArrow().sort_by("region")
        shard_counts = -(-region_sizes["count"].to_numpy() // shard_rows)
        first_shards = offsets(shard_counts)
        layout = {
            "region": region_sizes["region"],
            "cell": np.arange(len(shard_counts)),
            "first": first_shards[:-1],
            "parts": shard_counts,
        }
        sharded = assigned.join(
            F.broadcast(spark.createDataFrame(pa.table(layout))), "region"
        )
        sharded = sharded.selectExpr(
            "vec_id", "vector", "cell", "first + pmod(xxhash64(vec_id), parts) AS shard"
        )
        sharded.groupBy("shard").applyInArrow(build_shard_tree, schema).write.parquet(
            output_space.child("trees").path, partitionBy="cell"
        )
    trees = spark.read.schema(schema).parquet(output_space.child("trees").path)
    roots = trees.where(F.col("ball") == ROOT).select("cell", "center", "radius")
    cell_balls = (
        roots.groupBy("cell")
        .applyInArrow(compute_cell_ball, f"cell bigint, {ball_schema}")
        .toArrow()
        .sort_by("cell")
    )
    return trees, _CellIndex(
        to_padded_matrix(cell_balls["center"]),
        cell_balls["radius"].to_numpy(),
        first_shards,
    )


def _assign_region(candidates: DataFrame, num_regions: int) -> Column:
    """Assign each ``vector`` to one of at most ``num_regions`` regions, using hyperplane splits fitted on a sample."""
    if num_regions == 1:
        return F.lit(0)
    sample = (
        candidates.orderBy(F.xxhash64("vec_id"))
        .limit(num_regions * _SAMPLES_PER_CELL)
        .toArrow()
    )
    clusters = [to_padded_matrix(sample["vector"]).astype(float)]
    hyperplanes = []
    inertias = [_sum_squared_deviations(clusters[0])]
    while len(clusters) < num_regions and max(inertias) > 0:
        split_index = int(np.argmax(inertias))
        cluster = clusters[split_index]
        normal = estimate_split_axis(cluster)
        threshold = _best_split_threshold(cluster @ normal)
        hyperplanes.append((split_index, normal, threshold))
        is_above = cluster @ normal > threshold
        clusters[split_index], inertias[split_index] = cluster[
            ~is_above
        ], _sum_squared_deviations(cluster[~is_above])
        clusters.append(cluster[is_above])
        inertias.append(_sum_squared_deviations(cluster[is_above]))
    num_dims = clusters[0].shape[1]

    @F.arrow_udf("bigint")
    def find_region(vectors: pa.Array) -> pa.Array:
        points = to_padded_matrix(vectors, num_dims).astype(float)
        region_ids = np.zeros(len(vectors), np.int64)
        for child, (parent, normal, threshold) in enumerate(hyperplanes, 1):
            parent_rows = np.flatnonzero(region_ids == parent)
            region_ids[parent_rows[points[parent_rows] @ normal > threshold]] = child
        return pa.array(region_ids)

    return find_region("vector")


def _sum_squared_deviations(points: np.ndarray) -> float:
    return points.var(axis=0).sum() * len(points) if len(points) > 1 else 0.0


def _best_split_threshold(values: np.ndarray) -> float:
    """Return the split threshold that minimizes the within-group sum of squares."""
    values, left_counts = np.sort(values), np.arange(1, len(values))
    between_variance = np.cumsum(values - values.mean())[:-1] ** 2 / (
        left_counts * left_counts[::-1]
    )
    return values[between_variance.argmax() :][:2].mean()


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _QUERY_BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _QUERY_BATCH_SIZE)
    )


def _count_queries_per_cell(
    queries: DataFrame, router: _Router, cell_index: _CellIndex
) -> np.ndarray:
    """For each cell, return the average number of queries per shard that ``router`` sends to it, rounded up."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(cell_index.radii), np.int64)
        for _, cells, starts, stops in map(router, _split_batches(batches)):
            np.add.at(counts, cells, stops - starts)
        yield pa.record_batch({"cell": np.arange(len(counts)), "sent": counts})

    totals = np.zeros(len(cell_index.radii), np.int64)
    for cell, total in (
        queries.mapInArrow(count_partition, "cell bigint, sent bigint")
        .groupBy("cell")
        .sum("sent")
        .collect()
    ):
        totals[cell] = total
    return -(-totals // np.diff(cell_index.first_shards))


def _plan_shard_batches(query_counts: np.ndarray, budget: int) -> Iterator[range]:
    """Group shards into contiguous ranges of about ``budget`` routed queries each, skipping ranges with none."""
    active_shards = np.flatnonzero(query_counts)
    for shard_batch in np.split(
        active_shards,
        np.flatnonzero(np.diff(offsets(query_counts)[active_shards] // budget)) + 1,
    ):
        if len(shard_batch):
            yield range(shard_batch[0], shard_batch[-1] + 1)


def _replicate_queries_to_shards(
    queries: DataFrame, router: _Router, lanes: np.ndarray
) -> DataFrame:
    """Replicate each query to every ``shard`` it is routed to, salted across the cell's ``lanes`` to limit skew."""

    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rows, cells, starts, stops = router(batch)
            route_indices, shards = expand_ranges(starts, stops)
            for chunk in np.array_split(
                np.arange(len(shards)),
                num_partitions_for(len(shards), _REPLICA_BATCH_SIZE),
            ):
                replicas = batch.take(rows[route_indices[chunk]]).append_column(
                    "shard", pa.array(shards[chunk])
                )
                yield replicas.append_column(
                    "lane", pa.array(lanes[cells[route_indices[chunk]]])
                )

    replicated = queries.mapInArrow(
        replicate, queries.schema.toNullable().add("shard", "long").add("lane", "long")
    )
    return replicated.withColumn(
        "lane", F.pmod(F.xxhash64("query_id"), F.greatest("lane", F.lit(1)))
    )


def _copies(trees: DataFrame, lanes: np.ndarray, shards: range) -> DataFrame:
    """Replicate the trees of ``shards`` once per ``lane`` (salt value) of their cell."""
    is_selected = F.col("cell").isin(np.flatnonzero(lanes).tolist()) & F.col(
        "shard"
    ).between(shards[0], shards[-1])
    num_lanes = F.expr(f"array({', '.join(map(str, lanes))})[int(cell)]")
    return trees.where(is_selected).withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("bigint"), num_lanes - 1))
    )
