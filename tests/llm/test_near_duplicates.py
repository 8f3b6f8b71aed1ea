from fractions import Fraction

import pytest

from forgelens.llm import crowded_sets, near_duplicates
from forgelens.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_by_key, row_counts


@pytest.mark.parametrize(("threshold", "short_list"), [(0.85, 16), (0.8, 2)])
def test_dense_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, threshold, short_list
):
    monkeypatch.setattr(crowded_sets, "BLOCK_MEMBERS", 16)
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 200)
    texts = [edited(base, seed, seed % 6) for seed in range(150)]
    texts += [edited(edited(base, 999, 4), seed, seed % 3) for seed in range(40)]
    texts += [f"{boilerplate} {generate_text(seed, seed)}" for seed in range(10, 60)]
    texts += [
        " ".join(generate_text(3, 2000).split()[start : start + 600])
        for start in range(0, 1400, 45)
    ]
    rows = list(enumerate(reversed(texts)))
    config = NearDuplicateConfig(threshold, short_list=short_list)
    groups_df = find_near_duplicate_groups(documents(spark, rows), config)
    assert row_counts(groups_df) == brute_force.near_duplicate_groups(
        rows, Fraction(str(threshold))
    )


@pytest.mark.parametrize(("count", "words", "edits"), [(400, 300, 4), (200, 6_000, 60)])
def test_dense_cluster_below_threshold_avoids_candidate_pair_explosion(
    spark, monkeypatch, count, words, edits
):
    original_links = near_duplicates._links
    candidate_counts = []

    def links_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    monkeypatch.setattr(crowded_sets, "BLOCK_MEMBERS", 64)
    base = generate_text(1, words)
    texts = [edited(base, seed, edits) for seed in range(count)]
    # Each of these is a near-duplicate of one cluster member, rarely the most representative one.
    texts += [
        edited(texts[seed], count + seed, edits + edits // 2) for seed in range(10)
    ]
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert row_counts(groups_df) == brute_force.near_duplicate_groups(rows)
    assert sum(candidate_counts) < 10 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text(1, 104),
        generate_text(1, 89),
        generate_text(2, 104),
        generate_text(2, 88),
        "a b",
        "A\tb",
        "a b c",
    ]
    components = collect_by_key(
        find_near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
    )
    assert components == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6}


def test_edge_case_rows(spark):
    corpus_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    expected = brute_force.near_duplicate_groups(make_edge_case_rows())
    assert row_counts(find_near_duplicate_groups(corpus_df)) == expected
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -9,
        *range(7),
        6,
        8,
        None,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_similarity_estimate_cutoff_allows_for_sampling_error():
    assert (
        0.6
        < NearDuplicateConfig().least_estimate
        < NearDuplicateConfig(sketch_size=512).least_estimate
        < 0.85
    )
    assert NearDuplicateConfig(threshold=1).least_estimate == 1
