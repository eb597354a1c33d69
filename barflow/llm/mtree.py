"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one shard of vectors, used within a task.

The inner product is not a metric, so each vector is augmented with one coordinate that raises its
norm to M, the largest in the shard. For a query with 0 in that coordinate, the squared Euclidean
distance is |q|^2 + M^2 - 2 q.x, so the nearest vectors have the highest scores. Distances are only
used for pruning, with a tolerance for rounding error. Scores are exact integers.
"""

import heapq
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)

# Tolerance relative to the vector norms; 100 times the worst-case rounding error of a distance.
_MARGIN = 1e-5
# Lower bounds are quantized into this many levels. Queries at one level visit a page as a batch.
_PRIORITY_STEPS = 4


@dataclass(frozen=True)
class Page:
    """A tree node with one entry per row of `vectors`. Page 0 is the root.

    In a leaf, `targets` are vector ids. In an internal node they are the indices of child pages,
    whose vectors all lie within `radii` of the entry's vector. `parent_distances` are the distances
    to the routing entry that points to this page.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load the tree top-down, clustering around sampled vectors until clusters fit a page."""
    points = _augment_vectors(vectors, _squared_norms(vectors).max())
    pages = []
    build_queue = [(np.arange(len(ids)), None)]
    while len(pages) < len(build_queue):
        members, parent = build_queue[len(pages)]
        entries, targets, radii = members, ids[members], np.zeros(len(members))
        if len(members) > page_size:
            clusters = [
                members[cluster]
                for cluster in _cluster_points(points[members], page_size)
            ]
            entries = np.array(
                [cluster[_nearest_to_centroid(points[cluster])] for cluster in clusters]
            )
            radii = [
                _pairwise_distances(points[[entry]], points[cluster]).max()
                for entry, cluster in zip(entries, clusters)
            ]
            targets = len(build_queue) + np.arange(len(clusters))
            build_queue.extend(zip(clusters, entries))
        parent_distances = np.zeros(len(entries))
        if parent is not None:
            parent_distances = _pairwise_distances(points[[parent]], points[entries])[0]
        is_leaf = len(members) <= page_size
        pages.append(
            Page(is_leaf, targets, vectors[entries], np.array(radii), parent_distances)
        )
    return pages


class BestFirstSearch:
    """Best-first search of one tree for a batch of queries.

    After construction, `scores` and `ids` hold one row of top-k results per query, padded with
    `NO_SCORE`, and `evaluations` is the number of distances and scores computed.

    `cutoff` gives a score and an id per query, such as its k-th best result from other trees. Only
    results that rank ahead of it are returned, which lets the search prune pages from the start.
    """

    def __init__(
        self,
        pages: list[Page],
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        k: int,
        cutoff: tuple[np.ndarray | int, np.ndarray | int] = (NO_SCORE, 0),
    ):
        cutoff_score, cutoff_id = (np.reshape(value, (-1, 1)) for value in cutoff)
        self.scores = np.full((len(queries), k), cutoff_score, np.int64)
        self.ids = np.full((len(queries), k), cutoff_id, np.int64)
        self.evaluations = 0
        self._queries = queries
        self._own_ids = excluded_ids
        self._longest = max(_squared_norms(page.vectors).max() for page in pages)
        self._points = np.column_stack([queries.astype(float), np.zeros(len(queries))])
        self._at_score_zero = _squared_norms(queries) + self._longest
        self._scale = np.sqrt(_squared_norms(queries)) + np.sqrt(self._longest) + 1
        self._queue = []
        self._visitors = defaultdict(list)

        self._enqueue(0, 0, np.arange(len(queries)), np.zeros(len(queries)))
        while self._queue:
            priority, page_index = heapq.heappop(self._queue)
            query_rows, parent_distances = map(
                np.concatenate, zip(*self._visitors.pop((priority, page_index)))
            )
            self._visit(pages[page_index], query_rows, parent_distances)
        self.scores[(self.scores == cutoff_score) & (self.ids == cutoff_id)] = NO_SCORE

    def _enqueue(
        self,
        priority: int,
        page_index: int,
        query_rows: np.ndarray,
        parent_distances: np.ndarray,
    ) -> None:
        if (priority, page_index) not in self._visitors:
            heapq.heappush(self._queue, (priority, page_index))
        self._visitors[priority, page_index].append((query_rows, parent_distances))

    def _reach(self, query_rows: np.ndarray) -> np.ndarray:
        """Return each query's search radius, beyond which no vector can enter its top k."""
        kth_score = self.scores[query_rows, -1]
        distance = np.sqrt(
            np.maximum(self._at_score_zero[query_rows] - 2.0 * kth_score, 0)
        )
        return np.where(
            kth_score <= -MAX_SCORE,
            np.inf,
            distance + _MARGIN * self._scale[query_rows],
        )

    def _visit(
        self, page: Page, query_rows: np.ndarray, parent_distances: np.ndarray
    ) -> None:
        # Prune entries by the triangle inequality on stored distances, without reading any vectors.
        lower_bounds = (
            np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = lower_bounds <= self._reach(query_rows)[:, None]
        query_rows = query_rows[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        self.evaluations += len(query_rows) * len(entries)
        if not len(query_rows):
            return
        if page.is_leaf:
            self._offer(query_rows, page.targets[entries], page.vectors[entries])
            return
        distances = _pairwise_distances(
            self._points[query_rows],
            _augment_vectors(page.vectors[entries], self._longest),
        )
        lower_bounds = np.maximum(distances - page.radii[entries], 0)
        is_candidate = lower_bounds <= self._reach(query_rows)[:, None]
        priorities = np.ceil(
            lower_bounds / self._scale[query_rows, None] * _PRIORITY_STEPS
        ).astype(int)
        for column, child in enumerate(page.targets[entries].tolist()):
            for priority in np.unique(
                priorities[is_candidate[:, column], column]
            ).tolist():
                query_mask = is_candidate[:, column] & (
                    priorities[:, column] == priority
                )
                self._enqueue(
                    priority,
                    child,
                    query_rows[query_mask],
                    distances[query_mask, column],
                )

    def _offer(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        scores = _inner_products(self._queries[query_rows], vectors)
        kth_score = self.scores[query_rows, -1:]
        kth_id = self.ids[query_rows, -1:]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        if self._own_ids is not None:
            is_better &= ids != self._own_ids[query_rows, None]
        needs_update = is_better.any(axis=1)
        query_rows = query_rows[needs_update]
        scores = np.where(is_better[needs_update], scores[needs_update], NO_SCORE)
        ids = np.hstack([self.ids[query_rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_rows], scores])
        top_k_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_rows] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.ids[query_rows] = np.take_along_axis(ids, top_k_indices, axis=1)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clipped to the 64-bit range.

    Doubles are only exact below 2^53, so larger values fall back to Python integers.
    """
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).max(initial=0) * np.abs(right).sum(axis=1).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return exact.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def _cluster_points(points: np.ndarray, page_size: int) -> list[np.ndarray]:
    n_clusters = min(page_size, -(-2 * len(points) // page_size))
    distances = _pairwise_distances(
        points, points[np.linspace(0, len(points) - 1, n_clusters).astype(int)]
    )
    labels = distances.argmin(axis=1)
    # Split evenly on skew: duplicates would never separate, and near duplicates make a deep tree.
    if np.bincount(labels).max() > 0.9 * len(points):
        return np.array_split(np.lexsort((distances.min(axis=1), labels)), n_clusters)
    return [np.flatnonzero(labels == label) for label in np.unique(labels)]


def _nearest_to_centroid(points: np.ndarray) -> int:
    return _pairwise_distances(points.mean(axis=0, keepdims=True), points).argmin()


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _augment_vectors(vectors: np.ndarray, target_squared_norm: float) -> np.ndarray:
    extra_coordinate = np.sqrt(
        np.maximum(target_squared_norm - _squared_norms(vectors), 0)
    )
    return np.column_stack([vectors.astype(float), extra_coordinate])


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
