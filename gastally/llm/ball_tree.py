"""Ball tree index over one shard of vectors, with branch-and-bound maximum inner product search.

The tree and its bound follow Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (2012).
A tree is a table with one row per node (ball). The root is node 1; node ``n`` has children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gastally.llm.arrays import offsets

ROOT = 1
INT64_INFO = np.iinfo(np.int64)
# Pads each radius by far more than floating-point error could reduce its bound.
_BOUND_TOLERANCE = 1e-9


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector and then padded or truncated to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    components = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix[:, :width]


def bounding_ball(
    points: np.ndarray, radii: np.ndarray | float = 0
) -> tuple[np.ndarray, float]:
    """Return the center and radius of a ball enclosing the points, or the balls with these centers and ``radii``."""
    center = points.mean(axis=0)
    radius = (np.linalg.norm(points - center, axis=1) + radii).max()
    return (
        center,
        radius * (1 + _BOUND_TOLERANCE) + np.linalg.norm(center) * _BOUND_TOLERANCE,
    )


def estimate_split_axis(points: np.ndarray) -> np.ndarray:
    """Estimate the direction of greatest spread as the vector between two distant points."""
    pivot = points[np.linalg.norm(points - points.mean(axis=0), axis=1).argmax()]
    return pivot - points[np.linalg.norm(points - pivot, axis=1).argmax()]


def can_reach_score(bounds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return whether each upper bound can reach its score.

    Scores saturate at the minimum bigint, so that value also represents all lower scores.
    """
    return ~(bounds < scores) | (scores == INT64_INFO.min)


def get_floor_scores(queries: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return each query's ``floor_score``, filling nulls with the minimum possible score."""
    floor_scores = queries["floor_score"]
    return floor_scores.fill_null(
        INT64_INFO.min if pa.types.is_integer(floor_scores.type) else -np.inf
    ).to_numpy()


def build_tree(shard: pa.Table, leaf_size: int) -> pa.Table:
    """Build a ball tree from ``shard`` (vec_id, vector).

    Returns one row per node with ``ball``, ``center`` and ``radius``. Only leaves populate ``ids`` and ``vectors``.
    """
    points = to_padded_matrix(shard["vector"]).astype(float)
    queue = [(ROOT, np.arange(len(points)))]
    nodes = []
    leaf_indices = []
    for node_id, point_idx in queue:
        node_points = points[point_idx]
        nodes.append(
            dict(
                zip(
                    ("ball", "center", "radius"), (node_id, *bounding_ball(node_points))
                )
            )
        )
        leaf_indices.append(point_idx if len(point_idx) <= leaf_size else point_idx[:0])
        if len(point_idx) > leaf_size:
            queue += enumerate(
                np.array_split(
                    point_idx[
                        np.argsort(node_points @ estimate_split_axis(node_points))
                    ],
                    2,
                ),
                2 * node_id,
            )
    leaf_offsets = offsets([len(point_idx) for point_idx in leaf_indices]).astype(
        np.int32
    )
    tree = pa.Table.from_pylist(nodes)
    leaf_rows = shard.take(np.concatenate(leaf_indices))
    for name, source_col in (("ids", "vec_id"), ("vectors", "vector")):
        tree = tree.append_column(
            name,
            pa.ListArray.from_arrays(
                leaf_offsets, leaf_rows[source_col].combine_chunks()
            ),
        )
    return tree.set_column(1, "center", tree["center"].cast(pa.list_(pa.float64())))


class BallTreeSearch:
    """Vectorized branch-and-bound top-k search for a block of queries (query_id, vector, floor_score, floor_id)."""

    def __init__(
        self, block: pa.Table, tree: pa.Table, k: int, exclude_own: bool
    ) -> None:
        self.rows = {
            node_id: row for row, node_id in enumerate(tree["ball"].to_pylist())
        }
        self.centers = to_padded_matrix(tree["center"])
        self.radii = tree["radius"].to_numpy()
        ids, vectors = (tree[name].combine_chunks() for name in ("ids", "vectors"))
        self.leaf_bounds = offsets(ids.value_lengths().to_numpy())
        self.exact_points = to_padded_matrix(vectors.flatten())
        self.exact_queries = to_padded_matrix(
            block["vector"], self.exact_points.shape[1]
        )
        self.queries, self.points = self.exact_queries.astype(
            float
        ), self.exact_points.astype(float)
        self.query_ids = block["query_id"].to_numpy()
        self.point_ids = ids.flatten().to_numpy()
        self.norms = np.linalg.norm(self.queries, axis=1)
        self.exclude_own = exclude_own

        max_score_bound = self.norms.max(initial=0) * np.linalg.norm(
            self.points, axis=1
        ).max(initial=0)
        self.beyond_doubles = (
            self.exact_points.dtype.kind == "i" and max_score_bound >= 2**52
        )
        # Initialize every top-k slot with the k-th best result from earlier search rounds, which candidates must beat.
        self.floor_scores = get_floor_scores(block)[:, None]
        self.floor_ids = block["floor_id"].fill_null(INT64_INFO.max).to_numpy()[:, None]
        self.scores, self.ids = np.repeat(self.floor_scores, k, axis=1), np.repeat(
            self.floor_ids, k, axis=1
        )

    def run(self) -> pa.Table:
        """Return (query_id, vec_id, score) for up to ``k`` points per query that outrank the query's floor."""
        if self.rows:
            all_query_idx = np.arange(len(self.queries))
            self._visit(ROOT, all_query_idx, self._bounds(ROOT, all_query_idx))
        is_result = (self.scores != self.floor_scores) | (self.ids != self.floor_ids)
        query_ids = self.query_ids[np.nonzero(is_result)[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_result],
                "score": self.scores[is_result],
            }
        )

    def _bounds(self, node_id: int, query_idx: np.ndarray) -> np.ndarray:
        row = self.rows[node_id]
        return (
            self.queries[query_idx] @ self.centers[row]
            + self.norms[query_idx] * self.radii[row]
        )

    def _visit(self, node_id: int, query_idx: np.ndarray, bounds: np.ndarray) -> None:
        query_idx = query_idx[can_reach_score(bounds, self.scores[query_idx, -1])]
        if not len(query_idx):
            return
        left = 2 * node_id
        right = 2 * node_id + 1
        row = self.rows[node_id]
        if left not in self.rows:
            self._scan(np.arange(*self.leaf_bounds[row : row + 2]), query_idx)
            return
        # Each query visits the child with the higher upper bound first.
        left_bounds = self._bounds(left, query_idx)
        right_bounds = self._bounds(right, query_idx)
        left_first = left_bounds >= right_bounds
        self._visit(left, query_idx[left_first], left_bounds[left_first])
        self._visit(right, query_idx, right_bounds)
        self._visit(left, query_idx[~left_first], left_bounds[~left_first])

    def _products(self, point_idx: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
        if not self.beyond_doubles:
            return (self.queries[query_idx] @ self.points[point_idx].T).astype(
                self.scores.dtype
            )
        products = (
            self.exact_queries[query_idx].astype(object)
            @ self.exact_points[point_idx].astype(object).T
        )
        return np.clip(products, INT64_INFO.min, INT64_INFO.max).astype(np.int64)

    def _scan(self, point_idx: np.ndarray, query_idx: np.ndarray) -> None:
        scores = self._products(point_idx, query_idx)
        ids = self.point_ids[point_idx]
        kth_scores = self.scores[query_idx, -1:]
        kth_ids = self.ids[query_idx, -1:]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        if self.exclude_own:
            is_better &= ids != self.query_ids[query_idx, None]
        needs_update = is_better.any(axis=1)
        query_idx = query_idx[needs_update]
        is_better = is_better[needs_update]
        scores = np.hstack(
            [
                self.scores[query_idx],
                np.where(is_better, scores[needs_update], self.floor_scores[query_idx]),
            ]
        )
        ids = np.hstack(
            [self.ids[query_idx], np.where(is_better, ids, self.floor_ids[query_idx])]
        )
        top_k = np.lexsort((~ids, scores))[:, ::-1][:, : self.ids.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
