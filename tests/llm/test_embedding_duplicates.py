import math
from collections import Counter

import numpy as np
import pytest

from forgelens.llm import embedding_duplicates
from forgelens.llm.embedding_duplicates import (
    drop_embedding_duplicates,
    embedding_groups,
)
from forgelens.llm.projection_forest import SimilarityConfig, Forest
from forgelens.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import collect_by_key, row_counts


def table(spark, rows, element_type="double"):
    return create_literal_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def random_unit_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    values = np.random.default_rng(seed).standard_normal((count, dim))
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def rotate_to_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Rotate each unit vector in a random direction to exactly the given cosine similarity."""
    orthogonal = random_unit_vectors(seed, *vectors.shape)
    orthogonal -= vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_and_no_false_positives_near_threshold(spark):
    base = random_unit_vectors(1, 3_000, 64)
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:2_000], 0.9001, 2),
            rotate_to_cosine(base[2_000:], 0.8999, 3),
        ]
    )
    groups_df = embedding_groups(
        table(spark, list(enumerate(vectors.tolist())), "float")
    )
    link_counts = collect_by_key(groups_df, "vec_id", "n_links")
    link_counts = np.array([link_counts[n] for n in range(len(vectors))])
    exact_counts = np.sum(vectors @ vectors.T >= 0.9, axis=1) - 1
    assert np.all(link_counts <= exact_counts)
    assert link_counts.sum() >= 0.98 * exact_counts.sum()


def test_pairs_collide_at_predicted_rate_and_only_in_shared_leaves():
    config = SimilarityConfig(leaf_size=40)
    base = random_unit_vectors(1, 4_000, 256)
    forest = Forest.fit(base[:500], 4_000, config)
    vectors = np.vstack([base, rotate_to_cosine(base, 0.9, 2)])
    projections = forest.project(vectors, 0)
    pairs = np.arange(8_000).reshape(2, -1)
    leaf_assignments = set(zip(*forest.descend(projections, 1, forest.depth)))
    leaves = forest.meeting_leaves(projections, pairs)
    assert all(
        (row, leaf) in leaf_assignments
        for side in pairs
        for row, leaf in zip(side, leaves)
        if leaf
    )
    assert np.mean(leaves > 0) == pytest.approx(
        config.stay_together(0.9) ** forest.depth, abs=0.04
    )
    assert len(leaf_assignments) / 8_000 == pytest.approx(
        (1 + config.spill) ** forest.depth, rel=0.1
    )


def test_tree_depth_grows_with_row_count_unless_cluster_is_unsplittable():
    config = SimilarityConfig(spill=0.3)
    dense_cluster = rotate_to_cosine(
        random_unit_vectors(1, 1, 64).repeat(500, 0), 0.94, 2
    )
    assert Forest.fit(dense_cluster, 10**6, config).depth == 0
    depths = [
        Forest.fit(random_unit_vectors(3, 500, 64), count, config).depth
        for count in (10**3, 10**6, 10**9)
    ]
    assert 0 < depths[0] < depths[1] < depths[2]


@pytest.mark.parametrize("sample_size", [1_000, 3])
def test_small_tiles_count_links_once_for_clusters_chains_and_duplicates(
    spark, sample_size
):
    centroid = random_unit_vectors(1, 1, 8)
    parts = [
        rotate_to_cosine(centroid.repeat(n, 0), c, n)
        for n, c in [(90, 0.995), (60, 0.95), (50, 0.85)]
    ]
    parts += [
        rotate_to_cosine(rotate_to_cosine(centroid, 0.9, 5).repeat(40, 0), 0.99, 6),
        random_unit_vectors(7, 100, 8),
        parts[1][:9],
    ]
    rows = [(n * 7 % 349, vector) for n, vector in enumerate(np.vstack(parts).tolist())]
    config = SimilarityConfig(
        0.9, 1 - 1e-6, 0.3, strip_values=400, sample_size=sample_size, depth=4
    )
    groups_df = embedding_groups(table(spark, rows), config)
    assert row_counts(groups_df) == Counter(brute_force.find_embedding_groups(rows))


def test_large_dense_cluster_avoids_pair_explosion_and_task_skew(spark, monkeypatch):
    original_in_tiles = embedding_duplicates._in_tiles
    tile_stats = []

    def record_tile_stats(assigned_df, large_cells):
        tiled_df = original_in_tiles(assigned_df, large_cells)
        stats = (
            tiled_df.groupBy("cell", "tile")
            .count()
            .selectExpr("max(count)", "sum(count)")
            .first()
        )
        tile_stats.append((stats[0], stats[1] / assigned_df.count()))
        return tiled_df

    monkeypatch.setattr(embedding_duplicates, "_in_tiles", record_tile_stats)
    vectors = np.vstack(
        [
            rotate_to_cosine(random_unit_vectors(1, 1, 32).repeat(3_000, 0), 0.99, 2),
            random_unit_vectors(3, 6_000, 32),
        ]
    )
    config = SimilarityConfig(recall=0.8, strip_values=32 * 200)
    groups_df = embedding_groups(
        table(spark, list(enumerate(vectors.tolist()))), config
    )
    expected = {n: (2_999, 0) if n < 3_000 else (0, n) for n in range(9_000)}
    assert collect_by_key(groups_df, "vec_id", "n_links", "component_id") == expected
    assert all(
        max_size < 500 and replication < 2 for max_size, replication in tile_stats
    )


def test_truncated_vectors_do_not_build_one_forest_per_dimension(spark, monkeypatch):
    original_links = embedding_duplicates._links
    forest_dims = []

    def record_forest_dim(nodes, dim, *args):
        forest_dims.append(dim)
        return original_links(nodes, dim, *args)

    monkeypatch.setattr(embedding_duplicates, "_links", record_forest_dim)
    vectors = []
    for dim in range(2, 201):
        base = random_unit_vectors(dim, 20 if dim == 200 else 2, dim)
        above_threshold = rotate_to_cosine(base, 0.91, 0)
        below_threshold = rotate_to_cosine(base, 0.89, 1)
        vectors += np.vstack(
            [base, base[:1], above_threshold, below_threshold]
        ).tolist()
    rows = list(enumerate(vectors))
    groups_df = embedding_groups(
        table(spark, rows), SimilarityConfig(recall=1 - 1e-6, leaf_size=40)
    )
    assert row_counts(groups_df) == Counter(brute_force.find_embedding_groups(rows))
    assert forest_dims == [200]


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [0.0, 0.0]),
        (5, [1.0, None]),
        (6, [1.0]),
    ]
    rows += [
        (7, [math.nan, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [math.inf, 1.0]),
        (10, [2.0]),
    ]
    rows += [(11, [1.0, 0.0]), (11, [1.0, 0.0]), (11, [0.0, 1.0]), (None, [3.0, -0.0])]
    rows += [
        (None, [-1.0, -1.0]),
        (13, [1.0, 0.0, 0.0, 0.0]),
        (-13, [9.0, 3.0, 3.0, 1.0]),
    ]
    rows += [(14, [1.0] * 50_000), (15, [1.0] * 49_999 + [2.0]), (12, [-1.0])]
    corpus_df = with_clashing_columns(table(spark, rows))
    expected = brute_force.find_embedding_groups(rows)
    assert (13, 1, -13, False) in expected
    assert row_counts(embedding_groups(corpus_df)) == Counter(expected)


def test_deduplication_preserves_columns_and_handles_extreme_magnitudes(spark):
    rows = [(1, [1e300, 1e300]), (2, [1e-300, 1.1e-300]), (3, [1.0, -1.0]), (4, None)]
    corpus_df = with_clashing_columns(table(spark, rows))
    deduplicated_df = drop_embedding_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert sorted(row.vec_id for row in deduplicated_df.collect()) == [1, 3, 4]


def test_empty_input(spark):
    assert embedding_groups(table(spark, [])).isEmpty()
