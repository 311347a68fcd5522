"""Balanced k-means centroids and an in-memory neighbour graph for nearest-centroid search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 24
_ENTRY_POINTS = 16
_SPLIT_ROUNDS, _POLISH_ROUNDS = 6, 4
# Distance matrices are computed in blocks of about this many cells.
_CELLS_PER_BLOCK = 2**22


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids and their adjacency lists for approximate nearest-neighbour search."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> CentroidGraph:
        """Fit ``num_clusters`` clusters of roughly equal size, dropping duplicate centroids."""
        sample = sample.astype(np.float32)
        centroids = np.array(_balanced_kmeans(sample, num_clusters))
        centroids = np.unique(_refine_centroids(sample, centroids), axis=0)
        nearest_ids, _ = find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE)
        # Ring edges keep the graph connected when clusters are far apart.
        ring_edges = (np.arange(len(centroids))[:, None] + [1, -1]) % len(centroids)
        return cls(centroids, np.hstack([nearest_ids[:, 1:], ring_edges]))

    def closure(self, points: np.ndarray, replicas: int, slack: float) -> np.ndarray:
        """Assign each point to up to ``replicas`` posting lists, padding the result with -1.

        Each point goes to its nearest centroid's list. Boundary points are also replicated to lists
        whose squared distance is at most ``1 + slack`` times the nearest. A list is skipped if its
        centroid is less than half as far from an already assigned centroid as from the point.
        """
        list_ids, distances = find_nearest_centroids(
            points.astype(np.float32), self.centroids, 2 * replicas
        )
        assigned = distances <= (1 + slack) * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            deltas = (
                self.centroids[list_ids[:, :rank]]
                - self.centroids[list_ids[:, rank, None]]
            )
            redundant = assigned[:, :rank] & (
                (deltas**2).sum(axis=2) < distances[:, rank, None] / 4
            )
            assigned[:, rank] &= ~redundant.any(axis=1) & (
                assigned[:, :rank].sum(axis=1) < replicas
            )
        return np.sort(np.where(assigned, list_ids, -1), axis=1)[:, -replicas:]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``width`` nearest centroids found by beam search, with squared distances.

        The search is vectorized: at each step, every query expands its nearest unexpanded centroid.
        """
        width = min(width, len(self.centroids))
        cells_per_query = max(
            len(self.centroids), self.neighbours.shape[1] * self.centroids.shape[1]
        )
        results = [
            self._walk(block, width)
            for block in _split_into_blocks(queries.astype(np.float32), cells_per_query)
        ]
        return tuple(np.concatenate(parts) for parts in zip(*results))

    def _walk(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        num_centroids = len(self.centroids)
        rows = np.arange(len(queries))[:, None]
        entry_points = np.linspace(
            0, num_centroids, min(num_centroids, max(width, _ENTRY_POINTS)), False
        ).astype(int)
        beam, distances = find_nearest_centroids(
            queries, self.centroids[entry_points], len(entry_points)
        )
        beam, unexpanded = entry_points[beam], np.full(
            beam.shape, len(entry_points) < num_centroids
        )
        visited = np.zeros((len(queries), num_centroids), bool)
        visited[:, entry_points] = True
        while unexpanded.any():
            beam_index = unexpanded.argmax(axis=1)[:, None]
            unexpanded[rows, beam_index] = False
            candidates = np.sort(self.neighbours[beam[rows, beam_index][:, 0]], axis=1)
            is_new = ~visited[rows, candidates] & (
                np.diff(candidates, axis=1, prepend=-1) > 0
            )
            visited[rows, candidates] = True
            deltas = self.centroids[candidates] - queries[:, None]
            candidate_distances = np.where(
                is_new, np.einsum("qnd,qnd->qn", deltas, deltas), np.inf
            )
            order = np.argsort(
                np.hstack([distances, candidate_distances]), axis=1, kind="stable"
            )
            best = order[:, : len(entry_points)]
            beam, distances, unexpanded = (
                np.hstack(pair)[rows, best]
                for pair in (
                    (beam, candidates),
                    (distances, candidate_distances),
                    (unexpanded, is_new),
                )
            )
        return beam[:, :width], distances[:, :width]


def find_nearest_centroids(
    points: np.ndarray,
    centroids: np.ndarray,
    k: int,
    penalties: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroids in order, and squared distances plus penalties."""
    k = min(k, len(centroids))
    offsets = (centroids**2).sum(axis=1) + penalties
    indexes, distances = [], []
    for block in _split_into_blocks(points, len(centroids)):
        block_distances = np.maximum(
            offsets - 2 * block @ centroids.T + (block**2).sum(axis=1)[:, None], 0
        )
        rows = np.arange(len(block))[:, None]
        top_k = np.argpartition(block_distances, k - 1, axis=1)[:, :k]
        top_k = top_k[rows, np.argsort(block_distances[rows, top_k], axis=1)]
        indexes.append(top_k)
        distances.append(block_distances[rows, top_k])
    return np.concatenate(indexes), np.concatenate(distances)


def _balanced_kmeans(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Run bisecting k-means, sizing each side of a split in proportion to its cluster count."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    left_size = len(points) * (num_clusters // 2) // num_clusters
    direction = points[0] - points[-1]
    for _ in range(_SPLIT_ROUNDS):
        order = np.argsort(points @ direction, kind="stable")
        left = points[order[:left_size]]
        right = points[order[left_size:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_kmeans(left, num_clusters // 2) + _balanced_kmeans(
        right, num_clusters - num_clusters // 2
    )


def _refine_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run a few global k-means iterations with a distance penalty on large clusters."""
    penalties = np.zeros(len(centroids), np.float32)
    for _ in range(_POLISH_ROUNDS):
        labels, distances = (
            result[:, 0]
            for result in find_nearest_centroids(points, centroids, 1, penalties)
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        penalties[:] = 0.02 * np.median(distances) * sizes / sizes.mean()
    return centroids


def _split_into_blocks(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    rows_per_block = max(_CELLS_PER_BLOCK // cells_per_row, 1)
    return np.split(rows, range(rows_per_block, len(rows), rows_per_block))
