from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm import repeated_passages
from forgelens.llm.arrays import Texts
from forgelens.llm.columnwise_bwt import sort_suffixes
from forgelens.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def run_passage_removal(corpus_df, *args):
    rows = remove_repeated_passages(corpus_df, *args).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


@settings(max_examples=150)
@given(
    st.lists(st.text("ab\0é", max_size=9), max_size=7),
    st.integers(1, 5),
    st.integers(2, 40),
)
def test_suffixes_and_common_prefixes_match_naive_sort(
    tmp_path, texts, depth, chunk_size
):
    strings = [text.encode() for text in texts]
    actual = sort_suffixes(
        Texts.of(pa.array(strings, pa.binary())), depth, str(tmp_path), chunk_size
    )
    expected = sorted(
        (string[offset:], -len(string), string_index, offset)
        for string_index, string in enumerate(strings)
        for offset in range(len(string) - depth + 1)
    )
    prefixes = [suffix[:depth] for suffix, *_ in expected]
    assert list(zip(actual.strings, actual.offsets)) == [
        entry[2:] for entry in expected
    ]
    assert actual.repeats.tolist() == [
        a == b for a, b in zip([None, *prefixes], prefixes)
    ]
    assert not list(tmp_path.iterdir())


def test_removes_only_repeats_of_at_least_50_bytes_from_later_documents(spark):
    passage = "".join(map(chr, range(60, 110)))
    texts = [
        f"{passage} {passage}",
        f"({passage})",
        f"!{passage[:49]}",
        passage[:25],
        passage[25:],
    ]
    assert run_passage_removal(documents(spark, texts)) == Counter(
        (doc_id, ((1, 51),), b"()") if doc_id == 1 else (doc_id, (), text.encode())
        for doc_id, text in enumerate(texts)
    )


@pytest.mark.parametrize(
    ("width", "collection", "crowd"), [(50, 500, 10**6), (50, 500, 3), (9, 10**5, 50)]
)
def test_overlapping_copies_and_boilerplate_match_brute_force(
    spark, width, collection, crowd
):
    texts = [edited(generate_text(1, 200), seed, seed) for seed in range(20)]
    texts += [
        f"{generate_text(seed, 9)} {generate_text(0, 6 + seed % 9)} é{generate_text(-seed, 9)}"
        for seed in range(60)
    ]
    texts += [generate_text(seed, 300, vocabulary=2) for seed in range(10)]
    rows = [(i * 7 % 90, text) for i, text in enumerate(texts)]
    expected = Counter(brute_force.repeated_passages(rows, width))
    assert (
        run_passage_removal(documents(spark, rows), width, collection, crowd)
        == expected
    )


def test_line_shared_by_all_documents_causes_no_row_explosion_or_skew(
    spark, monkeypatch
):
    original_disperse = repeated_passages._disperse_crowds
    span_stats = []

    def disperse_spy(spans_df, *args):
        rebalanced_df = original_disperse(spans_df, *args)
        for df in (spans_df, rebalanced_df):
            anchor_counts_df = df.filter("anchor IS NOT NULL").groupBy("anchor").count()
            span_stats.append(
                (df.count(), anchor_counts_df.selectExpr("max(count)").first()[0])
            )
        return rebalanced_df

    monkeypatch.setattr(repeated_passages, "_disperse_crowds", disperse_spy)
    shared_line = generate_text(0, 14)
    rows = [
        (n, f"{generate_text(n, 6)}\n{shared_line}\n{generate_text(n + 10**6, 6)}")
        for n in range(1, 12_001)
    ]
    actual = run_passage_removal(documents(spark, rows), 50, 20_000, 2_000)
    assert actual == Counter(brute_force.repeated_passages(rows, 50))
    (rows_before, max_group_size_before), (rows_after, max_group_size_after) = (
        span_stats
    )
    assert max_group_size_after <= 2_000 < max_group_size_before
    assert rows_after < 2 * rows_before


def test_passage_detection_depends_on_suffix_array(spark, monkeypatch):
    def build_empty_suffix_array(texts, *args):
        return sort_suffixes(Texts(texts.data[:0], texts.bounds[:1]), *args)

    corpus_df = documents(
        spark,
        [f"{generate_text(seed, 20)} {generate_text(0, 60)}" for seed in range(1, 6)],
        1,
    )
    monkeypatch.setattr(repeated_passages, "sort_suffixes", build_empty_suffix_array)
    assert not any(
        removed_spans for _, removed_spans, _ in run_passage_removal(corpus_df)
    )


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (20, "x" + generate_text(2, 20_000))]
    corpus_df = with_clashing_columns(documents(spark, rows))
    assert run_passage_removal(corpus_df) == Counter(
        brute_force.repeated_passages(rows, 50)
    )


def test_empty_input_and_null_or_short_texts(spark):
    assert not run_passage_removal(documents(spark, []))
    assert run_passage_removal(documents(spark, [None, "short"])) == Counter(
        [(0, (), b""), (1, (), b"short")]
    )
