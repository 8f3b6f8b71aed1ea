"""Exact top-k inner-product search over sparse vectors, using a ball tree (Ram and Gray, 2012).

Each node covers a range of vectors, which its two children split in half. For a query q, the score
of any vector within radius R of the node's centroid c is at most ``q.c + |q| R``, where ``|q|``
includes only the dimensions present in the node. Nodes are visited in descending order of this
upper bound, and pruned for each query whose k-th best score already exceeds it.

With thousands of dimensions, most of R comes from dimensions absent from a short query. Each node
therefore also has a per-dimension radius r, tightening the bound to ``q.c + min(|q| R, q.r)``.

Vector values are integers and centroids are rounded down, so ``q.c`` and all scores are exact.
Only ``|q|`` and R are floating-point numbers, and both are rounded up by more than their error.
"""

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from forgelens.llm import arrays

# Exceeds the relative error of a sum of 2 ** 31 positive doubles.
_TOLERANCE = 1e-6
_SPLIT_ROUNDS = 2


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix of positive values. Row i spans ``bounds[i] : bounds[i + 1]`` of the arrays."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = arrays.ranges(self.bounds[rows], lengths)
        return SparseRows(
            arrays.lengths_to_offsets(lengths),
            self.columns[indices],
            self.values[indices],
        )

    def transposed(self) -> "SparseRows":
        order = arrays.lexicographic_argsort(self.columns[None])
        offsets = arrays.lengths_to_offsets(np.bincount(self.columns))
        return SparseRows(
            offsets, arrays.owners(self.lengths)[order], self.values[order]
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector. All rows must be non-empty."""
        return np.add.reduceat(self.values * dense[self.columns], self.bounds[:-1])

    def combined(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(self.columns, self.values * np.repeat(weights, self.lengths))


class TopKResults:
    """Running top-k ``scores`` and ``ids`` for each query. Ties are broken by lowest id.

    All slots are initialized to the query's threshold: a score and id that a result must outrank.
    """

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self._floors = threshold_scores[:, None], threshold_ids[:, None]
        self.scores, self.ids = (
            np.repeat(threshold, k, axis=1) for threshold in self._floors
        )

    def offer(self, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a ``scores`` matrix (one row per query, one column per id) into the top k."""
        can_improve = scores.max(axis=1) >= self.scores[query_ids, -1]
        query_ids = query_ids[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_ids], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_ids], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_ids] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[query_ids] = np.take_along_axis(ids, top_indices, axis=1)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, id and score of every result that outranks its threshold."""
        is_result = (self.scores != self._floors[0]) | (self.ids != self._floors[1])
        return is_result.nonzero()[0], self.ids[is_result], self.scores[is_result]


@dataclass(frozen=True)
class BallTree:
    """Ball tree with ``ids`` in leaf order and ``radii`` in heap order (root at index 1).

    ``postings`` is an inverted index from each dimension to the positions in ``ids`` of the vectors
    that contain it. Centroids aren't stored, since prefix sums of postings give them for any node.
    """

    ids: np.ndarray
    radii: np.ndarray
    postings: SparseRows

    @classmethod
    def build(cls, ids: np.ndarray, vectors: SparseRows, leaf_size: int) -> "BallTree":
        """Build a tree. Requires at least one vector, no empty vectors and ``leaf_size >= 2``."""
        num_leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
        radii = np.zeros(2 * num_leaves)

        def build_subtree(node: int, indices: np.ndarray) -> np.ndarray:
            rows = vectors.take(indices)
            centroid = rows.combined(np.ones(len(rows))) // len(rows)
            sq_norms = np.add.reduceat(
                np.square(rows.values, dtype=float), rows.bounds[:-1]
            )
            centroid_dots = rows.dot(centroid)
            sq_distances = (sq_norms + centroid @ centroid) * (
                1 + _TOLERANCE
            ) - 2 * centroid_dots
            radii[node] = np.sqrt(sq_distances.max())
            if node >= num_leaves:
                return indices
            halves = np.split(
                indices[_balanced_split_order(rows, np.sqrt(sq_norms), centroid_dots)],
                [len(rows) // 2],
            )
            return np.concatenate(
                [
                    build_subtree(2 * node, halves[0]),
                    build_subtree(2 * node + 1, halves[1]),
                ]
            )

        order = build_subtree(1, np.arange(len(ids)))
        return cls(ids[order], radii, vectors.take(order).transposed())

    def search(
        self, queries: SparseRows, query_ids: np.ndarray, top_k: TopKResults
    ) -> int:
        """Update ``top_k`` for the given ``query_ids`` and return the number of scores computed.

        Queries traverse the tree as a batch, and each prunes subtrees using its own upper bound.
        A *probe* is one dimension of one query, with its range of postings within the node.
        """
        query_dims, rows = np.unique(queries.columns, return_inverse=True)
        postings = self.postings.take(query_dims)
        keys = arrays.owners(postings.lengths) << 32 | postings.columns
        prefix_sums = arrays.lengths_to_offsets(postings.values)
        range_max = _RangeMaxTable(postings)
        heap, num_scored = [], 0

        def enqueue(node: int, positions: range, probes: np.ndarray) -> None:
            query, weight, start, end = probes = probes[:, probes[2] < probes[3]]
            if len(query):
                run_starts, run_lengths = arrays.runs(query)
                centroid = (prefix_sums[end] - prefix_sums[start]) // len(positions)
                norms = np.sqrt(
                    np.add.reduceat(np.square(weight, dtype=float), run_starts)
                )
                margin = np.minimum(
                    np.ceil(norms * self.radii[node] * (1 + _TOLERANCE)).astype(
                        np.int64
                    ),
                    np.add.reduceat(
                        weight * (range_max.between(start, end) - centroid), run_starts
                    ),
                )
                upper_bounds = np.repeat(
                    np.add.reduceat(weight * centroid, run_starts) + margin, run_lengths
                )
                heappush(
                    heap, (-upper_bounds.max(), node, positions, probes, upper_bounds)
                )

        probe_query_ids = np.repeat(query_ids, queries.lengths)
        probes = np.stack(
            [
                probe_query_ids,
                queries.values,
                postings.bounds[rows],
                postings.bounds[rows + 1],
            ]
        )
        enqueue(1, range(len(self.ids)), probes)
        while heap:
            _, node, positions, probes, upper_bounds = heappop(heap)
            query, weight, start, end = probes[
                :, upper_bounds >= top_k.scores[probes[0], -1]
            ]
            if 2 * node < len(self.radii):
                mid = len(positions) // 2
                split = np.searchsorted(keys, keys[start] >> 32 << 32 | positions[mid])
                enqueue(
                    2 * node, positions[:mid], np.stack([query, weight, start, split])
                )
                enqueue(
                    2 * node + 1, positions[mid:], np.stack([query, weight, split, end])
                )
            elif len(query):
                (run_starts, run_lengths), hit_counts = arrays.runs(query), end - start
                posting_indices = arrays.ranges(start, hit_counts)
                score_offsets = np.repeat(
                    arrays.owners(run_lengths) * len(positions) - positions.start,
                    hit_counts,
                )
                products = (
                    np.repeat(weight, hit_counts) * postings.values[posting_indices]
                )
                scores = np.zeros((len(run_starts), len(positions)), np.int64)
                np.add.at(
                    scores.ravel(),
                    score_offsets + postings.columns[posting_indices],
                    products,
                )
                top_k.offer(
                    query[run_starts],
                    self.ids[positions.start : positions.stop],
                    scores,
                )
                num_scored += scores.size
        return num_scored


class _RangeMaxTable:
    """Sparse table for range-maximum queries within a row, using two ranges of length 2 ** n."""

    def __init__(self, rows: SparseRows):
        num_levels = int(rows.lengths.max(initial=1)).bit_length()
        self._table = np.tile(rows.values, (num_levels, 1))
        for level in range(num_levels - 1):
            maxima, step = self._table[level], 1 << level
            np.maximum(
                maxima[:-step], maxima[step:], out=self._table[level + 1, :-step]
            )

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        levels = np.frexp(end - start)[1] - 1
        return np.maximum(
            self._table[levels, start], self._table[levels, end - (1 << levels)]
        )


def _balanced_split_order(
    rows: SparseRows, norms: np.ndarray, centroid_dots: np.ndarray
) -> np.ndarray:
    """Order rows into two halves clustered by direction, using a few rounds of balanced 2-means."""
    order = np.argsort(centroid_dots / norms)
    for _ in range(_SPLIT_ROUNDS):
        labels = np.ones(len(rows))
        labels[order[: len(rows) // 2]] = -1
        order = np.argsort(rows.dot(rows.combined(labels / norms)) / norms - labels)
    return order
