"""A forest of random-projection trees with spill (Dasgupta and Freund, 2008; Liu et al., 2004).

Each node splits the unit sphere by a random hyperplane through the origin, and a vector close to it
*spills* to both sides. Directions are derived from a seed and the node ID, so any task can route
any vector through any tree. They are also data-independent, so the probability that two vectors
share a leaf depends only on their angle, regardless of the data distribution.

Nodes are numbered as in a binary heap, with the root at 1.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist, fmean

import numpy as np

from forgelens.llm import arrays

MAX_DEPTH = 60
MAX_TREES = 64

_DIRECTIONS_PER_LEVEL = 4
_MIN_CLUSTER_SIZE = 4
_COSINE_BINS = 40
# Approximate cost of sending a vector to one more leaf, measured in comparisons.
_ROW_TRANSFER_COST = 32
_SAMPLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and search settings for near-duplicate vectors.

    Attributes:
        threshold: Minimum cosine similarity of a near-duplicate pair.
        recall: Probability of finding a pair exactly at the threshold. Higher for closer pairs.
        spill: Fraction of vectors routed to both children at a split.
        leaf_size: Target average number of candidate neighbours per vector in each tree.
        strip_values: Approximate vector components per block. A task compares at most two blocks.
        sample_size: Approximate number of vectors sampled to size the trees; never twice as many.
        depth: Fixed tree depth. By default it is derived from the sample and ``leaf_size``.
    """

    threshold: float = 0.9
    recall: float = 0.99
    spill: float = 0.1
    leaf_size: int = 256
    strip_values: int = 1 << 20
    sample_size: int = 4_096
    depth: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1 and 0 <= self.spill < 1):
            raise ValueError("threshold, recall and spill must lie between 0 and 1")
        if min(self.leaf_size, self.strip_values, self.sample_size) < 1:
            raise ValueError("sizes must be positive")
        if not 0 <= (self.depth or 0) <= MAX_DEPTH:
            raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")

    @property
    def margin(self) -> float:
        """The spill margin around a hyperplane, in standard deviations of the projections."""
        return NormalDist().inv_cdf((1 + self.spill) / 2)

    def stay_together(self, cosine: float) -> float:
        """Return the probability that two vectors with this cosine share a child after a split.

        The mean of their projections and half their difference are independent and normal. The pair
        is separated if the latter's magnitude exceeds the former's by more than the margin.
        """
        margin, scale = self.margin, math.sqrt(1 - cosine)
        return fmean(
            math.erf((margin + mean) / scale) for mean in _margin_quantiles(cosine)
        )

    def shared_sides(self, cosine: float) -> float:
        """Return the expected number of children a pair shares at a split (two if both spill)."""
        margin, scale = self.margin, math.sqrt(1 - cosine)
        both_spill_prob = fmean(
            math.erf(max(margin - mean, 0) / scale)
            for mean in _margin_quantiles(cosine)
        )
        return self.stay_together(cosine) + both_spill_prob

    def trees_for(self, depths: np.ndarray) -> np.ndarray:
        """Return the number of trees needed to reach the target recall at each depth."""
        collision_probs = np.minimum(
            self.stay_together(self.threshold) ** depths, self.recall
        )
        return np.ceil(np.log1p(-self.recall) / np.log1p(-collision_probs))


@dataclass(frozen=True)
class Forest:
    """A spill-tree forest. Nodes at ``cell_depth`` are *cells*, each small enough for one task.

    A dense cluster holds the vectors within half the threshold angle of one of the ``centres``. By
    the triangle inequality its members are all near duplicates, so they need not be compared.
    """

    rule: SimilarityConfig
    trees: int
    depth: int
    cell_depth: int
    strip_size: int
    centres: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_vectors: int, config: SimilarityConfig
    ) -> "Forest":
        """Size a forest for ``num_vectors`` unit vectors from the pairwise angles in a sample.

        Depth increases until the leaves are small enough. Dense clusters can prevent that, so depth
        is also capped where extra levels would cost more in spill and trees than they save.
        """
        centroids = _find_cluster_centroids(sample, config.threshold)
        cosines, pair_fractions = _cosine_distribution(
            sample, centroids, config.threshold
        )
        depths = np.arange(MAX_DEPTH + 1)
        tree_counts = config.trees_for(depths)
        candidate_counts, comparison_counts = (
            np.array([per_split(cosine) for cosine in cosines]) ** depths[:, None]
            @ pair_fractions
            * num_vectors
            for per_split in (config.stay_together, config.shared_sides)
        )
        costs = tree_counts * (
            comparison_counts + _ROW_TRANSFER_COST * (1 + config.spill) ** depths
        )
        min_cost_depth = int(np.argmin(costs[tree_counts <= MAX_TREES]))
        auto_depth = min(
            int(np.sum(candidate_counts > config.leaf_size)), min_cost_depth
        )
        depth = auto_depth if config.depth is None else config.depth
        strip_size = max(config.strip_values // sample.shape[1], 1)
        cell_depth = min(int(np.sum(candidate_counts > strip_size / 2)), depth)
        return cls(
            config, int(tree_counts[depth]), depth, cell_depth, strip_size, centroids
        )

    def crowds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first dense cluster containing each vector, or -1 if none."""
        in_cluster = unit_vectors @ self.centres.T >= _cluster_cosine_threshold(
            self.rule.threshold
        )
        return np.where(in_cluster.any(axis=1), in_cluster.argmax(axis=1), -1)

    def project(self, unit_vectors: np.ndarray, tree_id: int) -> np.ndarray:
        """Project the vectors onto all of a tree's directions.

        Both factors are quantized so that every sum is exact and all machines route identically.
        """
        shape = unit_vectors.shape[1], self.depth * _DIRECTIONS_PER_LEVEL
        directions = np.random.RandomState([self.rule.seed, tree_id]).standard_normal(
            shape
        )
        return np.rint(unit_vectors * 2**24) @ np.rint(directions * 2**12) / 2**36

    def descend(
        self, projections: np.ndarray, node: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors from ``node`` down to ``depth``, returning all row and node assignments."""
        rows = np.arange(len(projections))
        nodes = np.full(len(projections), node)
        margin = self.rule.margin
        for level in range(node.bit_length() - 1, depth):
            split_projections = projections[rows, _select_direction(nodes, level)]
            left = split_projections <= margin
            right = split_projections >= -margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes

    def meeting_leaves(self, projections: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the leaf of each pair's midpoint if both vectors reach it, otherwise 0.

        Each column of ``pairs`` holds two row indices. A pair may share many leaves, so it is
        counted only in this one to avoid duplicates.
        """
        nodes = np.ones(pairs.shape[1], np.int64)
        both_reach_node = np.ones(pairs.shape[1], bool)
        for level in range(self.depth):
            first, second = projections[pairs, _select_direction(nodes, level)]
            right = first + second > 0
            required_margin = np.where(
                right, -np.minimum(first, second), np.maximum(first, second)
            )
            both_reach_node &= required_margin <= self.rule.margin
            nodes = 2 * nodes + right
        return nodes * both_reach_node


def _margin_quantiles(cosine: float) -> list[float]:
    """Return quantiles of the distance from a hyperplane to the mean of two projections."""
    mean_distribution = NormalDist(sigma=math.sqrt((1 + cosine) / 2))
    return [mean_distribution.inv_cdf(0.5 + step / 2000) for step in range(1000)]


def _cosine_distribution(
    sample: np.ndarray, centroids: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return cosine bin midpoints and the fraction of all pairs in each, omitting intra-cluster pairs."""
    in_cluster = (sample @ centroids.T >= _cluster_cosine_threshold(threshold)).astype(
        np.float32
    )
    needs_comparison = in_cluster[:_SAMPLE_BATCH_SIZE] @ in_cluster.T == 0
    np.fill_diagonal(needs_comparison, False)
    cosines = np.clip(sample[:_SAMPLE_BATCH_SIZE] @ sample.T, -1, 1)
    pair_counts, edges = np.histogram(cosines[needs_comparison], _COSINE_BINS, (-1, 1))
    return (edges[:-1] + edges[1:]) / 2, pair_counts / max(needs_comparison.size, 1)


def _select_direction(nodes: np.ndarray, level: int) -> np.ndarray:
    """Hash each node to one of its level's few directions, so one matrix product covers a tree."""
    direction_indices = arrays.mix64(nodes.astype(np.uint64)) % np.uint64(
        _DIRECTIONS_PER_LEVEL
    )
    return level * _DIRECTIONS_PER_LEVEL + direction_indices.astype(np.int64)


def _cluster_cosine_threshold(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus an epsilon to cover rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _find_cluster_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the centroids of the sample's dense clusters, largest first."""
    sample_f32 = sample.astype(np.float32)
    blocks = np.array_split(sample_f32, len(sample) // _SAMPLE_BATCH_SIZE + 1)
    degrees = np.concatenate(
        [np.sum(block @ sample_f32.T >= threshold, axis=1) for block in blocks]
    )
    centroids = []
    is_candidate = degrees >= _MIN_CLUSTER_SIZE
    for row in np.argsort(-degrees, kind="stable"):
        if is_candidate[row]:
            is_neighbour = is_candidate & (sample @ sample[row] >= threshold)
            centroid = sample[is_neighbour].sum(axis=0)
            centroid /= np.linalg.norm(centroid)
            if (
                np.sum(
                    sample[is_neighbour] @ centroid
                    >= _cluster_cosine_threshold(threshold)
                )
                >= _MIN_CLUSTER_SIZE
            ):
                centroids.append(centroid)
            is_candidate &= ~is_neighbour
    return np.reshape(centroids, (-1, sample.shape[1]))
