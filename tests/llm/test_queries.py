"""Tests for the operators and the pipeline on the sample tables, using production settings."""

import os
import re
import struct
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from forgelens.llm import queries
from forgelens.llm.bin_completion import best_fit_decreasing, lower_bound
from forgelens.plain_sql import plain_sql
from forgelens.sources import open_source
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_NAMES, edited, make_edge_case_rows, generate_text
from tests.support.compare import (
    assert_matches_sql,
    collect_by_key,
    row_counts,
    to_tuples,
)

# Matches the types of PII and secrets present in the sample data.
SENSITIVE_DATA_PATTERN = (
    r"\S+@\S+\w|\(\d+\) \d+-\d+|\d+(?:\.\d+){3}|AKIA\w+|[0-9a-f]{16,}"
)


@pytest.fixture(scope="module")
def small_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.001")


def read(folder, table_name, *columns):
    return to_tuples(
        pq.read_table(folder / f"{table_name}.parquet", columns=list(columns))
    )


def test_benchmark_contamination(spark, sample_folder):
    rows = read(sample_folder, "documents", "doc_id", "text")
    benchmark_rows = read(sample_folder, "benchmark", "item_id", "text")
    expected = Counter(
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in brute_force.compute_contamination(
            rows, benchmark_rows, 10
        )
    )
    result_df = queries.benchmark_contamination(spark, sample_folder)
    assert row_counts(result_df) == expected
    assert_matches_sql(result_df, sample_folder, plain_sql("benchmark_contamination"))


def test_near_duplicate_components(spark, sample_folder):
    expected = brute_force.near_duplicate_groups(
        read(sample_folder, "documents", "doc_id", "text")
    )
    result_df = queries.near_duplicate_components(spark, sample_folder)
    assert row_counts(result_df) == expected
    assert_matches_sql(result_df, sample_folder, plain_sql("near_duplicate_components"))


def test_repeated_passage_removal(spark, sample_folder):
    rows = read(sample_folder, "documents", "doc_id", "text")
    expected = Counter()
    for doc_id, removed_spans, kept_bytes in brute_force.repeated_passages(rows, 50):
        n_removed = sum(end - start for start, end in removed_spans)
        expected[
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        ] += 1
    assert (
        row_counts(queries.repeated_passage_removal(spark, sample_folder)) == expected
    )


@pytest.mark.parametrize(
    "name", ["benchmark_search_results", "embedding_components", "top_collocations"]
)
def test_query_matches_reference_sql(spark, sample_folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_folder), sample_folder, plain_sql(name)
    )


def test_packed_sequence_count_is_near_lower_bound(spark, sample_folder):
    chunks = queries.packed_pieces(spark, sample_folder).collect()
    lengths = [chunk.length for chunk in chunks]
    n_sequences = len({chunk.sequence_id for chunk in chunks})
    assert n_sequences <= min(
        len(best_fit_decreasing(lengths, 2048)), lower_bound(lengths, 2048) + 1
    )
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    rows = read(sample_folder, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    for chunk in chunks:
        chunk_tokens = tokens_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == crc32(
            struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens)
        )


def test_toxicity_on_held_out_labels(spark, sample_folder):
    results = collect_by_key(
        queries.toxicity_scores(spark, sample_folder), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (held_out, _) in results.items()
    )
    labels = read(sample_folder, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, results[doc_id][1]) for doc_id, toxic in labels if results[doc_id][0]
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, small_folder):
    source = open_source(spark, small_folder)
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    flipped_source = source.with_tables(
        labels=source.read("labels").withColumn("toxic", flipped_label)
    )
    original_scores, flipped_scores = (
        row_counts(queries.toxicity_scores(spark, s)) for s in (source, flipped_source)
    )
    assert original_scores == flipped_scores


def test_page_languages_match_language_in_url_path(spark, sample_folder):
    languages = collect_by_key(
        queries.page_languages(spark, sample_folder), "page_id", "language"
    )
    pages = read(sample_folder, "pages", "page_id", "url")
    assert sum(
        f"/{languages[page_id]}/" in url for page_id, url in pages
    ) >= 0.99 * len(pages)


def test_replaces_pii_and_leaves_other_texts_unchanged(spark, sample_folder):
    masked_texts = collect_by_key(
        queries.surrogate_texts(spark, sample_folder, "test key"), "doc_id", "text"
    )
    for doc_id, text in read(sample_folder, "documents", "doc_id", "text"):
        pii_values = re.findall(SENSITIVE_DATA_PATTERN, text)
        assert not any(value in masked_texts[doc_id] for value in pii_values)
        assert pii_values or masked_texts[doc_id] == text


def test_sharded_documents(spark, small_folder):
    sizes = collect_by_key(
        queries.sharded_documents(spark, small_folder), "doc_id", "n_bytes"
    )
    rows = read(small_folder, "documents", "doc_id", "text")
    assert sizes == {doc_id: len(text.encode()) for doc_id, text in rows}


def write_corpus(folder, document_rows, benchmark_rows):
    def write_table(table_name, rows, **column_types):
        columns = {
            n: pa.array([r[i] for r in rows], t)
            for i, (n, t) in enumerate(column_types.items())
        }
        extra_columns = {
            name: pa.nulls(len(rows), pa.string()) for name in CLASHING_NAMES
        }
        pq.write_table(
            pa.table(extra_columns | columns), folder / f"{table_name}.parquet"
        )

    write_table("documents", document_rows, doc_id=pa.int64(), text=pa.string())
    write_table("benchmark", benchmark_rows, item_id=pa.int64(), text=pa.string())
    write_table("labels", [], doc_id=pa.int64(), toxic=pa.int32())
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insults and the email address are synthetic test data.
    rows = [
        *make_edge_case_rows(),
        (20, f"{generate_text(20, 90)} idiot moron scum"),
        (21, generate_text(20, 90)),
        (22, edited(generate_text(20, 90), 1, 1)),
        (23, f"{generate_text(23, 50)} {generate_text(99, 10)}"),
        (24, "write to made.up@mail.example.com"),
    ]
    folder = write_corpus(tmp_path, rows, [(1, generate_text(99, 30))])
    docs_df = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_by_stage = []
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.columns == original_df.columns
        assert docs_df.filter("text LIKE '%made.up%'").isEmpty() == (
            stage_name == "packing"
        )
        stage_fn(spark, docs_df, folder).write.parquet(f"{folder}/{stage_name}")
        previous_df = docs_df
        docs_df = spark.read.parquet(f"{folder}/{stage_name}")
        dropped_rows = row_counts(previous_df.select("doc_id")) - row_counts(
            docs_df.select("doc_id")
        )
        dropped_ids_by_stage.append({doc_id for (doc_id,) in dropped_rows})
    assert dropped_ids_by_stage == [{20}, {5, 7, 9, 22, None}, {23}, set(), set()]


def test_pipeline_packs_exactly_the_documents_passing_all_filters(spark, small_folder):
    folder = str(small_folder)
    benchmark_rows = read(small_folder, "benchmark", "item_id", "text")
    corpus_df = spark.read.parquet(f"{folder}/documents.parquet")
    non_toxic = collect_by_key(
        corpus_pipeline.remove_toxic(spark, corpus_df, folder), "doc_id", "text"
    )
    groups = brute_force.near_duplicate_groups(list(non_toxic.items()), Fraction(4, 5))
    deduplicated = [
        (doc_id, non_toxic[doc_id]) for doc_id, _, _, is_kept in groups if is_kept
    ]
    clean_ids = {
        doc_id
        for doc_id, _, n_matched, _ in brute_force.compute_contamination(
            deduplicated, benchmark_rows, 10
        )
        if not n_matched
    }

    tokens_by_doc: dict[int, list[int]] = {}
    for chunk in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            struct.unpack(f"<{chunk.length}I", chunk.token_ids)
        )
    assert (
        tokens_by_doc.keys() == clean_ids
        and len(clean_ids) < len(deduplicated) < len(non_toxic) < corpus_df.count()
    )
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    for doc_id in clean_ids:
        text, pii_values = tokenizer.decode(tokens_by_doc[doc_id][:-1]), re.findall(
            SENSITIVE_DATA_PATTERN, non_toxic[doc_id]
        )
        assert not any(value in text for value in pii_values)
        assert pii_values or text == non_toxic[doc_id]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
