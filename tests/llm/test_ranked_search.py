import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm.arrays import lengths_to_offsets
from forgelens.llm.ball_tree import BallTree, TopKResults, SparseRows
from forgelens.llm.ranked_search import Bm25, RankedIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_by_key, row_counts


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, columns = matrix.nonzero()
    return SparseRows(
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
        columns,
        matrix[rows, columns],
    )


def check_tree_search(
    vectors: np.ndarray, queries: np.ndarray, k: int, leaf_size: int
) -> int:
    """Assert that tree search matches brute force and return how many inner products it computed."""
    doc_ids = np.arange(len(vectors))[::-1]
    tree = BallTree.build(doc_ids, to_sparse_rows(vectors), leaf_size)
    top_k = TopKResults(k, np.zeros(len(queries), np.int64), np.full(len(queries), -1))
    n_scored = tree.search(to_sparse_rows(queries), np.arange(len(queries)), top_k)
    expected = [
        (query_index, doc_id, -neg_score)
        for query_index, scores in enumerate(queries @ vectors.T)
        for neg_score, doc_id in sorted(zip(-scores, doc_ids))[:k]
        if neg_score
    ]
    assert list(zip(*top_k.results())) == expected
    return n_scored


def items(spark, rows):
    return documents(spark, rows, 1).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.integers(1, 6),
    st.sampled_from([1, 333_333]),
)
def test_pruning_preserves_results_with_tight_bounds(seed, n_vectors, n_dims, scale):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(0, 3, (n_vectors, n_dims)) * scale
    vectors[:, 0] += 1
    vectors[0] += 1
    check_tree_search(
        vectors, rng.integers(0, 3, (5, n_dims)) * 7_001, k=3, leaf_size=2 + seed % 3
    )


def test_prunes_distant_subtrees_that_share_query_terms():
    rng = np.random.default_rng(0)
    topics = np.kron(np.eye(16, dtype=np.int64), np.full(4, 500))
    vectors = topics[rng.permutation(2_048) % 16] + rng.integers(1, 20, (2_048, 64))
    assert (
        check_tree_search(vectors, topics + 1, k=10, leaf_size=16) < 0.25 * 16 * 2_048
    )


def test_prunes_long_unclustered_vectors_for_short_queries():
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 100, (2_048, 1_000)) * (rng.random((2_048, 1_000)) < 0.05)
    queries = np.eye(20, 1_000, dtype=np.int64) + np.eye(20, 1_000, 500, np.int64)
    assert check_tree_search(vectors, queries, k=5, leaf_size=16) < 20 * 2_048 / 3


@pytest.mark.parametrize(("partitions", "block_entries"), [(17, 10**6), (2, 150)])
def test_multiple_segments_rounds_and_ties_match_brute_force(
    spark, partitions, block_entries
):
    rows = [
        (n * 37 % 401, generate_text(n % 150, 1 + n % 150, vocabulary=60))
        for n in range(400)
    ]
    rows += [(1_000 - n, generate_text(7, 9, vocabulary=60)) for n in range(200)]
    queries = [(n, generate_text(n, n, vocabulary=70)) for n in range(14)]
    index = RankedIndex.build(
        documents(spark, rows, partitions), segment_bytes=3_000, leaf_size=3
    )
    result_df = index.search(items(spark, queries), 7, block_entries)
    assert row_counts(result_df) == brute_force.rank_by_bm25(rows, queries, 7)


def test_saved_index_handles_edge_case_documents_and_queries(spark, tmp_path):
    queries = [
        (1, generate_text(1, 12)),
        (1, generate_text(4, 5)),
        (2, "AB, ab!"),
        (2, "AB, ab!"),
        (3, None),
    ]
    queries += [
        (4, "?!"),
        (None, generate_text(3, 10)),
        (5, "Één"),
        (6, "ÉÉN new"),
        (7, generate_text(2, 40_000)),
    ]
    built_index = RankedIndex.build(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    built_index.segments.write.parquet(str(tmp_path / "index"))
    loaded_index = RankedIndex(spark.read.parquet(str(tmp_path / "index")))
    result_df = loaded_index.search(with_clashing_columns(items(spark, queries)), 4)
    assert row_counts(result_df) == brute_force.rank_by_bm25(
        make_edge_case_rows(), queries, 4
    )


def test_bm25_b_controls_length_normalization(spark):
    corpus_df = documents(spark, ["cat", f"cat cat {generate_text(1, 50)}", "dog"], 1)
    for bm25, expected_doc_id in [(Bm25(b_percent=0), 1), (Bm25(b_percent=100), 0)]:
        result_df = RankedIndex.build(corpus_df, bm25).search(items(spark, ["cat"]), 1)
        assert collect_by_key(result_df, "rank", "doc_id") == {1: expected_doc_id}


def test_empty_tables(spark):
    assert (
        RankedIndex.build(documents(spark, [])).search(items(spark, ["a"]), 5).isEmpty()
    )
    assert (
        RankedIndex.build(documents(spark, ["a", None]))
        .search(items(spark, []), 5)
        .isEmpty()
    )
