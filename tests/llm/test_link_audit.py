"""Tests for measuring the projection forest's recall of similarity links between embeddings."""

import numpy as np

from forgelens.llm.embedding_duplicates import measure_link_recall, embedding_groups
from forgelens.llm.projection_forest import SimilarityConfig
from forgelens.operators.frames import create_literal_df
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import collect_by_key


def run_link_audit(spark, rows, config: SimilarityConfig = SimilarityConfig()) -> dict:
    embeddings_df = with_clashing_columns(
        create_literal_df(spark, rows, "vec_id long, v array<double>")
    )
    audit_df = measure_link_recall(
        embeddings_df,
        embedding_groups(embeddings_df, config, "v"),
        config,
        "v",
        every=2,
    )
    return collect_by_key(audit_df, "vec_id", "n_links", "n_exact")


def test_audit_reports_links_missed_by_undersized_forest(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 32)).repeat(2, axis=0)
    vectors += rng.normal(scale=0.25, size=vectors.shape)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_counts = np.sum(unit_vectors @ unit_vectors.T >= 0.9, axis=1) - 1

    config = SimilarityConfig(recall=0.3, depth=12, strip_values=2_500)
    link_counts = run_link_audit(spark, enumerate(vectors.tolist()), config)
    assert {vec_id: n_exact for vec_id, (_, n_exact) in link_counts.items()} == {
        vec_id: exact_counts[vec_id] for vec_id in range(0, len(vectors), 2)
    }
    assert all(n_links <= n_exact for n_links, n_exact in link_counts.values())
    total_found, total_exact = np.sum(list(link_counts.values()), axis=0)
    assert 0.3 < total_found / total_exact < 0.9


def test_edge_case_rows(spark):
    invalid_vectors = {
        4: None,
        6: [],
        8: [0.0, 0.0],
        10: [None, 1.0],
        12: [float("nan"), 1.0],
    }
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (None, [2.0, 0.1]),
        (2, [1.0]),
        *invalid_vectors.items(),
    ]
    assert run_link_audit(spark, rows) == {
        0: (4, 4),
        2: (0, 0),
        **dict.fromkeys(invalid_vectors, (0, 0)),
    }


def test_empty_input(spark):
    assert run_link_audit(spark, []) == {}
