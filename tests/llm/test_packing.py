import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgelens.llm.bin_completion import best_fit_decreasing, complete_bins, lower_bound
from forgelens.llm.packing import (
    PackingQuality,
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    packing_quality,
)
from forgelens.llm.tokens import load_encoder
from forgelens.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def assert_valid_packing(bins, sizes, capacity):
    assert Counter(size for contents in bins for size in contents) == Counter(sizes)
    assert all(0 < sum(contents) <= capacity for contents in bins)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=9))
def test_completed_search_is_optimal(sizes):
    bins = complete_bins(sizes, 30, max_steps=10**6)
    assert_valid_packing(bins, sizes, 30)
    assert (
        lower_bound(sizes, 30) <= len(bins) == brute_force.compute_min_bins(sizes, 30)
    )


def test_search_is_optimal_when_best_fit_exceeds_lower_bound():
    rng = random.Random(1)
    cases = ([rng.randint(12, 55) for _ in range(10)] for _ in range(1500))
    hard_cases = [
        sizes
        for sizes in cases
        if len(best_fit_decreasing(sizes, 100)) > lower_bound(sizes, 100)
    ]
    assert len(hard_cases) > 100
    for sizes in hard_cases:
        bins = complete_bins(sizes, 100, max_steps=10**6)
        assert_valid_packing(bins, sizes, 100)
        assert len(bins) == brute_force.compute_min_bins(sizes, 100)


@pytest.mark.parametrize("steps", [0, 50, 100_000])
def test_step_limited_search_packs_all_items_and_is_no_worse_than_best_fit(steps):
    rng = random.Random(2)
    sizes = [rng.randint(300, 1000) for _ in range(3000)]
    bins = complete_bins(sizes, 2048, steps)
    greedy_bins = best_fit_decreasing(sizes, 2048)
    assert_valid_packing(bins, sizes, 2048)
    assert (
        len(bins) < len(greedy_bins)
        if steps > len(sizes)
        else len(bins) <= len(greedy_bins)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(vocabulary, name):
    tokenizer_json = vocabulary.with_name(name).read_text(encoding="utf-8")
    encode = load_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(3)
    parts = [*"abé字9٣ \n\t\x00\x85\xa0 '!😀", "'s", "'LL", " the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=size % 40)) for size in range(2000)]
    for text in [*texts, " " * 510_000 + "x"]:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    rows, capacity = make_edge_case_rows(), 64
    chunks_df = tokenize_and_chunk(
        with_clashing_columns(documents(spark, rows)), vocabulary, capacity
    )
    packed_df = pack(with_clashing_columns(chunks_df), capacity, pieces_per_search=500)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4") for row in sequence_rows
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    )

    tokenizer = Tokenizer.from_file(str(vocabulary))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            expected[doc_id, chunk_index, start, *token_ids[start:end]] += 1
    assert actual == expected
    assert max(map(len, sequences.values())) == capacity
    assert sum(map(len, sequences.values())) == sum(
        len(key) - 3 for key in expected.elements()
    )


def test_empty_input_produces_no_sequences(spark, vocabulary):
    packed_df = pack(tokenize_and_chunk(documents(spark, []), vocabulary))
    assert assemble_sequences(packed_df).isEmpty()
    assert packing_quality(packed_df) == PackingQuality(0, 0, 0)


def test_unlimited_search_closes_optimality_gap_left_by_early_stopping(spark):
    chunks_df = create_literal_df(spark, zip([4, 4, 3, 3, 3, 3] * 6), "length long")
    limited, unlimited = (
        packing_quality(pack(chunks_df, 10, steps_per_piece=steps), 10)
        for steps in (0, math.inf)
    )
    assert (limited, limited.gap) == (PackingQuality(14, 12, padding=20), 2)
    assert (unlimited, unlimited.gap) == (PackingQuality(12, 12, padding=0), 0)


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        pack(spark.range(9, 10).toDF("length"), capacity=8)
