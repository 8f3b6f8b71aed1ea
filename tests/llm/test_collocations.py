from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm.collocations import (
    PhraseMiningConfig,
    mine_collocations,
    mine_counted,
    score_phrases,
)
from forgelens.llm.ngram_counts import ShardingConfig, NgramCounts
from forgelens.llm.transducers import Phrases, Transducer, compose, union
from forgelens.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, generate_text, with_clashing_columns
from tests.support.compare import collect_by_key, row_counts

paths = st.lists(
    st.sampled_from(["a", "ab", "", "é", "a\0"]), min_size=1, max_size=4
).map(tuple)
tallies = st.dictionaries(paths, st.sampled_from([1, 1, 2, 300, 2**40]), max_size=25)


def transducer(counts: dict) -> Transducer:
    sorted_paths = sorted(counts)
    phrases = Phrases.from_arrow(pa.array(sorted_paths, pa.list_(pa.string())))
    phrases.counts[:] = [counts[path] for path in sorted_paths]
    return Transducer.from_bytes(Transducer.build(phrases).to_bytes())


def get_counts_by_path(table: pa.Table) -> dict:
    return {tuple(row["path"]): row["count"] for row in table.to_pylist()}


def corpus(spark, rows):
    texts_df = create_literal_df(spark, rows, "lang string, text string")
    return with_clashing_columns(texts_df.repartition(3))


def run_miner(source, *args, miner=mine_collocations):
    columns = "lang rank phrase count left_count right_count n_words score".split()
    return row_counts(miner(source, *args).select(*columns))


@settings(max_examples=200)
@given(tallies)
def test_transducer_stores_phrases_with_minimal_states(counts):
    fst = transducer(counts)
    assert list(get_counts_by_path(union([fst]).to_arrow()).items()) == sorted(
        counts.items()
    )
    suffix_sets = {
        frozenset(
            (p[n:], count) for p, count in counts.items() if p[:n] == path[:n] and p[n:]
        )
        for path in counts
        for n in range(len(path) + 1)
    }
    assert fst.start + 1 == max(len(suffix_sets), 1)


@settings(max_examples=200)
@given(tallies, tallies, tallies)
def test_union_sums_weights_and_composition_multiplies_them(first, second, third):
    fsts = [transducer(counts) for counts in (first, second, third)]
    assert get_counts_by_path(union(fsts).to_arrow()) == Counter(first) + Counter(
        second
    ) + Counter(third)
    acceptor = transducer(dict.fromkeys(first, 3))
    expected = {path: 3 * second[path] for path in first.keys() & second.keys()}
    assert get_counts_by_path(compose(acceptor, fsts[1]).to_arrow()) == expected


def test_skewed_bigram_is_split_across_ranges(spark):
    texts = [
        f"san lucas {generate_text(seed, 4, vocabulary=300)}" for seed in range(3_000)
    ]
    rows = [("es", ". ".join(texts[offset::30])) for offset in range(30)]
    counts = NgramCounts.build(
        corpus(spark, rows), 4, 1, ShardingConfig(9_000, 3_000, fan_out=4)
    )
    expected = brute_force.count_ngrams(rows, 4)
    assert len(counts.ranges.strides) == 3
    assert get_counts_by_path(counts.paths.toArrow()) == expected

    assignments = counts.ranges.locate(counts.paths.select("path")).collect()
    assert (
        len({row.range for row in assignments if row.path[1:3] == ["san", "lucas"]}) > 3
    )
    range_sizes = Counter(row.range for row in assignments)
    assert max(range_sizes.values()) < 4 * len(assignments) / counts.ranges.count

    lookup_paths = [
        *list(expected)[::40],
        ("es",),
        ("es",),
        ("es", "unheard"),
        ("fr",),
        (),
        ("es", None),
    ]
    result_df = counts.counts_of(
        create_literal_df(spark, [[p] for p in lookup_paths], "path array<string>")
    )
    assert get_counts_by_path(result_df.toArrow()) == {
        path: expected[path] for path in lookup_paths if path in expected
    }


@pytest.mark.parametrize(
    "rule", [PhraseMiningConfig(5, 3, 100, 2_000), PhraseMiningConfig(3, 6, 40, 25)]
)
def test_small_vocabulary_with_ties_matches_brute_force(spark, rule):
    rows = [
        ("en" if n % 3 else "de", generate_text(n, n, 7).replace("w6", ","))
        for n in range(90)
    ]
    rows += [("en", "as Soon\tAS  possible; as soon as it may well be")] * 7
    actual = run_miner(corpus(spark, rows), rule, ShardingConfig(1_000, 2_000))
    assert actual == brute_force.find_collocations(rows, *vars(rule).values())


def test_merged_crawl_counts_match_combined_corpus_after_reload(spark, tmp_path):
    rare_phrase_rows = [("en", "only together")] * 2
    first = [("en", generate_text(n, n, 7)) for n in range(40)] + rare_phrase_rows
    second = [
        ("de" if n % 4 else "en", generate_text(n, n, 9)) for n in range(40)
    ] + rare_phrase_rows
    sharding = ShardingConfig(1_000, 500, fan_out=6)
    crawl_counts = [
        NgramCounts.build(corpus(spark, rows), 5, 1, sharding)
        for rows in (first, second, [])
    ]
    crawl_counts[0].save(tmp_path / "counts")
    crawl_counts[0] = NgramCounts.load(spark, tmp_path / "counts")

    merged = NgramCounts.unite(crawl_counts, 1, sharding)
    assert len(merged.ranges.strides) == 2
    assert get_counts_by_path(merged.paths.toArrow()) == brute_force.count_ngrams(
        first + second, 5
    )
    actual = run_miner(
        crawl_counts, PhraseMiningConfig(least=3), sharding, miner=mine_counted
    )
    assert actual == brute_force.find_collocations(first + second, 5, 3, 100, 2_000)
    assert any(phrase == "only together" for _, _, phrase, *_ in actual)


@pytest.mark.parametrize("kinds", [[], [(5, 1), (5, 2)], [(5, 1), (4, 1)]])
def test_merge_rejects_missing_pruned_or_incompatible_counts(kinds):
    with pytest.raises(ValueError, match="complete"):
        NgramCounts.unite(
            [NgramCounts(None, None, *params) for params in kinds], least=3
        )


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        (language, text)
        for _, text in make_edge_case_rows()
        for language in (None, "und", "", "é n")
    ]
    rows += [
        ("en", "a a a a"),
        ("EN", "É b\x0bé b\x85é b\rÉ b"),
        ("x", "y" * 300_000 + " z"),
    ] * 2
    actual = run_miner(
        corpus(spark, rows),
        PhraseMiningConfig(least=2, top=50),
        ShardingConfig(shard_bytes=100_000),
    )
    assert actual == brute_force.find_collocations(rows, 5, 2, 100, 50)


def test_scores_stay_exact_beyond_64_bits(spark):
    pair_count = 3 * 10**12 + 1
    left_count = 7 * 10**12 + 3
    right_count = 9 * 10**12 + 7
    num_words = 2**62
    rows = [
        (["en"], num_words),
        (["en", "x"], left_count),
        (["en", "y"], right_count),
        (["en", "x", "y"], pair_count),
    ]
    counts_df = create_literal_df(spark, rows, "path array<string>, count long")
    scored_df = score_phrases(
        SimpleNamespace(paths=counts_df, counts_of=lambda _: counts_df), 100
    )
    assert collect_by_key(scored_df, "phrase", "score") == {
        "x y": 1000 * pair_count * num_words // (left_count * right_count)
    }


def test_empty_or_tiny_corpus_has_no_collocations(spark):
    assert not run_miner(corpus(spark, []))
    assert not run_miner(corpus(spark, [("en", None), (None, "too few words")]))
