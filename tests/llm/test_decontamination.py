from collections import Counter

import pyarrow as pa
import pytest

from forgelens.llm import phrase_index
from forgelens.llm.decontamination import measure_contamination, drop_contaminated
from forgelens.llm.phrase_index import PhraseIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import row_counts


def items(spark, rows):
    return documents(spark, rows, 1).withColumnRenamed("doc_id", "item_id")


def report(index, benchmark_df, window_size):
    rows = measure_contamination(index, benchmark_df, window_size).collect()
    return Counter((*row[:3], tuple(row.item_ids)) for row in rows)


def test_small_vocabulary_across_segments_matches_brute_force(spark):
    rows = [(n, generate_text(n, n * 3, vocabulary=4)) for n in range(40)]
    benchmark_rows = [(n, generate_text(100 + n, n, vocabulary=5)) for n in range(12)]
    index = PhraseIndex.build(documents(spark, rows), segment_bytes=300)
    assert index.segments.count() > 10
    for window_size in (1, 5):
        expected = brute_force.compute_contamination(rows, benchmark_rows, window_size)
        assert report(index, items(spark, benchmark_rows), window_size) == Counter(
            expected
        )


def test_edge_case_documents_and_items_match_brute_force(spark):
    benchmark_rows = [
        (10, generate_text(1, 12)),
        (9, generate_text(1, 25)),
        (9, "ÉÉN"),
        (2, "AB, ab!"),
        (2, "AB, ab!"),
    ]
    benchmark_rows += [(3, None), (4, "?!"), (None, generate_text(3, 10)), (5, "Één")]
    index = PhraseIndex.build(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    expected = brute_force.compute_contamination(
        make_edge_case_rows(), benchmark_rows, 10
    )
    assert report(
        index, with_clashing_columns(items(spark, benchmark_rows)), 10
    ) == Counter(expected)


@pytest.mark.parametrize("block_chars", [1, 1000])
def test_phrase_and_proximity_matches_stay_within_a_document(spark, block_chars):
    texts = [
        "x a b c y",
        "a x b y c",
        "a x x b x c",
        "c b a",
        "x a b",
        "c x",
        "b a a b z c d",
    ]
    index = PhraseIndex.build(documents(spark, texts, 1).orderBy("doc_id").coalesce(1))
    matches_df = index.search(
        items(spark, ["A b c", "c d"]), 3, slop=2, block_chars=block_chars
    )
    assert set(row_counts(matches_df.drop("segment", "row"))) == {
        (0, "0", 1, 4, True),
        (1, "0", 0, 5, False),
        (6, "0", 2, 6, False),
        (6, "1", 5, 7, True),
    }


def test_long_repetitive_item_is_deduplicated_to_one_window(spark):
    benchmark_rows = [
        ("long", "0 " * 2_000),
        ("short", "0 " * 10),
        ("other", "0 " * 12 + "1"),
    ]
    batch = pa.record_batch(
        dict(zip(("item_id", "text"), map(list, zip(*benchmark_rows))))
    )
    assert len(phrase_index._Windows.of(batch, 10).firsts) == 2
    index = PhraseIndex.build(documents(spark, ["0 " * 100_000 + "2"], 1))
    actual = report(index, items(spark, [text for _, text in benchmark_rows]), 10)
    assert actual == Counter([(0, 100_001, 100_000, ("0", "1", "2"))])


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    corpus_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    clean_df = drop_contaminated(corpus_df, items(spark, [generate_text(1, 10)]))
    assert row_counts(clean_df) == row_counts(corpus_df.filter("doc_id NOT IN (5, 7)"))


def test_empty_tables(spark):
    assert not report(PhraseIndex.build(documents(spark, [])), items(spark, ["a"]), 10)
    index = PhraseIndex.build(documents(spark, [None], 1))
    assert report(index, items(spark, []), 10) == report(index, items(spark, ["a"]), 10)
    assert report(index, items(spark, ["?"]), 10) == Counter([(0, 0, 0, ())])
