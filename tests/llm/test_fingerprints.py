import pytest
from pyspark.sql.functions import col, lit

from forgelens.llm import edit_trials
from forgelens.llm.fingerprints import (
    CONTEXT_BYTES,
    MAX_CHUNKS,
    ChunkLimits,
    fingerprint,
    fingerprint_similarity,
    rolling_hashes,
    with_fingerprint,
)
from forgelens.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_by_key

NO_DAMPING = ChunkLimits(max_chunks=None, max_run=None)


def compare(spark, pairs):
    pairs_df = create_literal_df(spark, pairs, "a string, b string")
    scores = pairs_df.select(
        fingerprint_similarity(col("a"), col("b")),
        fingerprint_similarity(col("b"), col("a")),
    ).collect()
    assert all(forward == backward for forward, backward in scores)
    return [forward for forward, _ in scores]


def compare_texts(spark, pairs):
    return compare(
        spark, [(fingerprint(a.encode()), fingerprint(b.encode())) for a, b in pairs]
    )


def test_signatures_are_compared_only_at_common_block_size(spark):
    expected_by_pair = {
        ("6:abcd:xy", "6:abzd:pq"): 0.75,
        ("6:abcd:xy", "12:xz:q"): 0.5,
        ("6:abcd:xy", "24:abcd:xy"): 0.0,
        ("3::", "3::"): 1.0,
        ("3::", "3:a:a"): 0.0,
        ("3::", None): None,
    }
    assert compare(spark, list(expected_by_pair)) == list(expected_by_pair.values())


def test_chunk_boundaries_resynchronize_after_edits(spark):
    texts = [generate_text(seed, 100 * seed) for seed in range(1, 30)]
    assert (
        min(compare_texts(spark, [(t, "new " + edited(t, 1, 2)) for t in texts])) > 0.75
    )
    assert (
        min(
            compare_texts(
                spark, [(t, t + generate_text(0, len(t) // 12)) for t in texts]
            )
        )
        > 0.45
    )
    assert (
        max(
            compare_texts(spark, [(t, generate_text(0, len(t.split()))) for t in texts])
        )
        < 0.2
    )


def test_periodic_text_has_a_short_fingerprint():
    for seed in range(1, 200):
        assert (
            len(fingerprint(generate_text(seed, 3).encode() * 2000))
            < 2 * MAX_CHUNKS + 10
        )


def test_repeated_line_yields_one_chunk_or_run_truncated_by_limits():
    contents = [f"{generate_text(seed, 3)}\n".encode() * 100 for seed in range(100)]
    limited_sigs, full_sigs = (
        [fingerprint(t, limits).split(":")[1] for t in contents]
        for limits in (ChunkLimits(), NO_DAMPING)
    )
    assert min(map(len, full_sigs)) == 1
    assert any(
        len(limited) < 6 and len(full) > 99
        for limited, full in zip(limited_sigs, full_sigs)
    )


@pytest.mark.parametrize("count", [0, 1, 40])
def test_edit_trials_compare_text_with_edited_copy_and_next_document(
    spark, monkeypatch, count
):
    monkeypatch.setattr(edit_trials, "DOCUMENTS_PER_RANGE", 7)
    contents = [
        None if n == 1 else f"é😀{generate_text(n % 3, n * 2)}" for n in range(count)
    ]
    texts = {n * 37 % 101 - 50: content for n, content in enumerate(contents)}
    ids, expected = sorted(texts), {}
    for doc_id, next_id in zip(ids, ids[1:] + ids[:1]):
        text = texts[doc_id] or ""
        next_text = texts[next_id] or ""
        spliced = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        original_fp, spliced_fp, next_fp = map(
            brute_force.fingerprint, (text, spliced, next_text)
        )
        similarities = (
            pytest.approx(brute_force.compute_similarity(original_fp, other_fp))
            for other_fp in (spliced_fp, next_fp)
        )
        expected[doc_id] = (len(text), spliced, original_fp, spliced_fp, *similarities)
    corpus_df = with_clashing_columns(
        documents(spark, [*texts.items(), (None, "no id")])
    )
    trials_df = edit_trials.run_edit_trials(corpus_df)
    assert collect_by_key(trials_df, *trials_df.columns) == expected


def test_edit_trials_treat_duplicate_ids_as_consecutive_rows(spark):
    trials_df = edit_trials.run_edit_trials(
        documents(spark, [(1, "aaaa"), (1, "aaaa"), (2, "bbbb")])
    )
    assert sorted(row.edited for row in trials_df.collect()) == ["aaaa", "aaab", "bbba"]


def test_prefix_with_boundary_on_every_line_does_not_mask_remaining_text(spark):
    sample = generate_text(0, 20_000)
    end = rolling_hashes(sample.encode()).argmin() + 1
    prefix = "".join(
        f"{sample[end - CONTEXT_BYTES : end]}{row}\n" for row in range(MAX_CHUNKS)
    )
    text = prefix + generate_text(1, 5_000)
    unrelated_score, edited_score = compare_texts(
        spark,
        [
            (text, prefix + generate_text(2, 5_000)),
            (text, prefix + edited(generate_text(1, 5_000), 1, 2)),
        ],
    )
    assert unrelated_score < 0.5 and edited_score > 0.9


def test_edge_case_fingerprints_depend_only_on_text(spark):
    corpus_df = with_clashing_columns(
        documents(spark, make_edge_case_rows())
    ).withColumn("fingerprint", lit(1))
    rows = with_fingerprint(corpus_df).collect()
    assert (
        len(rows) == len(make_edge_case_rows())
        and list(rows[0].asDict()) == corpus_df.columns
    )
    assert all(
        row.fingerprint == brute_force.fingerprint(row.text or "") for row in rows
    )
    assert with_fingerprint(documents(spark, [])).isEmpty()
