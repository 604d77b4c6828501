"""M-tree index over integer vectors, with best-first maximum inner product search.

The inner product is not a metric, so each vector gets an extra coordinate that raises its norm to
the maximum in the tree, while queries get a zero. The nearest vector then has the highest score.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_TREE_COLUMNS = ("page", "child", "radius", "parent_distance")
_LEAF = -1
# Relative margin by which a bound must be exceeded before pruning, to allow for rounding errors.
_TOLERANCE = 1e-6


def build_tree(rows: pa.Table, page_size: int) -> pa.Table:
    """Bulk-load a tree top-down from `shard`, `vec_id` and `vector` rows and return its entries.

    Page zero is the root. An entry with a `child` page routes to all vectors within its `radius`.
    `parent_distance` is the distance to the parent routing entry, or to the origin in the root.
    """
    rows = rows.sort_by("vec_id")
    points = _to_padded_matrix(rows["vector"]).astype(np.float64)
    squared_norms = np.square(points).sum(axis=1)
    points = np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)
    entries, n_pages = [], 1
    stack = [(0, np.arange(len(points)), np.linalg.norm(points, axis=1))]
    while stack:
        page, members, parent_dists = stack.pop()
        if len(members) <= page_size:
            entries += [
                (row, page, _LEAF, 0.0, dist)
                for row, dist in zip(members, parent_dists)
            ]
            continue
        for pivot, group in _partition_by_pivot(points[members], page_size, rng):
            pivot_dists = np.linalg.norm(
                points[members[group]] - points[members[pivot]], axis=1
            )
            entries.append(
                (members[pivot], page, n_pages, pivot_dists.max(), parent_dists[pivot])
            )
            stack.append((n_pages, members[group], pivot_dists))
            n_pages += 1
    row_idx, *columns = map(np.array, zip(*entries))
    tree = rows.take(row_idx)
    for name, column in zip(_TREE_COLUMNS, columns):
        tree = tree.append_column(name, pa.array(column))
    return tree


def _partition_by_pivot(
    points: np.ndarray, page_size: int, rng: np.random.Generator
) -> list[tuple[int, np.ndarray]]:
    """Group points by their nearest random pivot, or split evenly if all share the same pivot."""
    pivots = rng.choice(
        len(points), min(page_size, 2 * len(points) // page_size), replace=False
    )
    nearest = (points @ points[pivots].T).argmax(axis=1)
    if (nearest == nearest[0]).all():
        return [
            (group[0], group)
            for group in np.array_split(np.arange(len(points)), len(pivots))
        ]
    return [(pivots[i], np.flatnonzero(nearest == i)) for i in np.unique(nearest)]


class KnnSearch:
    """Best-first k-nearest-neighbor search of one tree for a batch of queries.

    A query prunes a branch once the triangle inequality puts all of it beyond the k-th best
    vector. `n_computed` counts the inner products evaluated after pruning.
    """

    def __init__(self, tree: pa.Table, queries: pa.Table, k: int) -> None:
        tree = tree.sort_by("page")
        self._ids, self._pages, self._child, self._radius, self._to_parent = (
            tree[name].to_numpy() for name in ("vec_id", *_TREE_COLUMNS)
        )
        vectors = _to_padded_matrix(tree["vector"])
        query_vectors = _to_padded_matrix(queries["vector"])
        n_dims = min(vectors.shape[1], query_vectors.shape[1])
        self._vectors = vectors[:, :n_dims]
        self._queries = query_vectors[:, :n_dims]
        self._query_ids = queries["vec_id"].to_numpy()
        self._longest = np.linalg.norm(vectors.astype(np.float64), axis=1).max()
        self._lengths = np.linalg.norm(self._queries.astype(np.float64), axis=1)
        self._reach = np.full(len(queries), np.inf)
        self.scores = np.full((len(queries), k), _LOWEST)
        self.ids = np.full((len(queries), k), _HIGHEST)
        self.n_computed = 0

    def run(self) -> KnnSearch:
        queue = [(0.0, 0, np.arange(len(self._queries)), self._lengths)]
        while queue:
            _, page, query_idx, parent_dists = heapq.heappop(queue)
            entries = np.arange(*np.searchsorted(self._pages, [page, page + 1]))
            lower_bounds = (
                np.abs(parent_dists[:, None] - self._to_parent[entries])
                - self._radius[entries]
            )
            is_candidate = lower_bounds <= self._reach[query_idx, None]
            query_idx = query_idx[is_candidate.any(axis=1)]
            entries = entries[is_candidate.any(axis=0)]
            if not len(entries):
                continue
            scores = self._inner_products(query_idx, entries)
            if self._child[entries[0]] == _LEAF:
                self._offer(query_idx, self._ids[entries], scores)
                continue
            for entry, dists in zip(entries, self._distances(query_idx, scores).T):
                bound = dists - self._radius[entry]
                if (in_range := bound <= self._reach[query_idx]).any():
                    branch = (
                        bound[in_range].min(),
                        self._child[entry],
                        query_idx[in_range],
                        dists[in_range],
                    )
                    heapq.heappush(queue, branch)
        return self

    def _inner_products(self, query_idx: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using Python integers if float64 could lose precision."""
        self.n_computed += len(query_idx) * len(entries)
        dtype = (
            np.float64
            if self._longest * self._lengths[query_idx].max() < 2.0**52
            else object
        )
        return (
            self._queries[query_idx].astype(dtype)
            @ self._vectors[entries].astype(dtype).T
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        squared_norm_sums = self._lengths[query_idx, None] ** 2 + self._longest**2
        return np.sqrt(np.maximum(squared_norm_sums - 2 * scores.astype(np.float64), 0))

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores = scores.clip(-_HIGHEST, _HIGHEST).astype(np.int64)
        scores[self._query_ids[query_idx, None] == ids] = _LOWEST
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = np.hstack([self.scores[query_idx], scores[can_improve]])
        ids = np.hstack([self.ids[query_idx], np.tile(ids, (len(query_idx), 1))])
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        filled_idx = query_idx[self.scores[query_idx, -1] > -_HIGHEST]
        margin = _TOLERANCE * (self._longest + self._lengths[filled_idx])
        self._reach[filled_idx] = (
            self._distances(filled_idx, self.scores[filled_idx, -1:])[:, 0] + margin
        )


def search(tree: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return the top `k` vectors in one tree for each query, ordered by descending score."""
    query_idx = ids = scores = np.empty(0, np.int64)
    if len(tree) and len(queries):
        result = KnnSearch(tree, queries, min(k, len(tree))).run()
        is_match = result.scores != _LOWEST
        query_idx = is_match.nonzero()[0]
        ids = result.ids[is_match]
        scores = result.scores[is_match]
    columns = [
        queries["vec_id"].take(query_idx),
        queries["variant"].take(query_idx),
        ids,
        scores,
    ]
    return pa.table(columns, ["query_id", "variant", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding the shorter vectors."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
