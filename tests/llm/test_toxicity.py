import math
import random
import re
from itertools import product

import pytest

from forgelens.llm.lexicon import INSULTS, Lexicon, fold
from forgelens.llm.toxicity import drop_toxic, learn_lexicon, with_toxicity
from forgelens.operators.frames import create_literal_df
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns
from tests.support.compare import collect_by_key, row_counts

# The insults and their obfuscated variants below are synthetic test data.
LEXICON = Lexicon(
    {"idiot": 2, "loser*": 1, "scum": 1, "ass": 1, "go away": 0.5}, ("pond scum",)
)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IDIOT, idiot!!! @idiot idiot$$$", {"idiot": 4}),
        ("1d10t id!ot іdіοt ｉｄｉｏｔ ídíót id​iot", {"idiot": 6}),
        ("l0sers 1oser $cum a$$", {"loser*": 2, "scum": 1, "ass": 1}),
        ("go\n away", {"go away": 1}),
        ("idiots closer classic 455", {}),
        ("P0nd-scum is no scum", {"scum": 1}),
        ("", {}),
    ],
)
def test_matcher_detects_obfuscated_terms_and_respects_allowlist(text, expected):
    assert LEXICON.matcher()(fold(text)) == expected


def test_scores_are_weighted_and_length_normalized(spark):
    texts = ["idiot loser " + "fine " * 298, "idiot loser " + "fine " * 1498, "fine"]
    scores = collect_by_key(
        with_toxicity(documents(spark, texts), LEXICON), "doc_id", "score"
    )
    assert scores == pytest.approx(
        {0: 1 - math.exp(-3 / 2), 1: 1 - math.exp(-3 / 4), 2: 0}
    )


def test_detects_toxic_terms_at_end_of_long_text(spark):
    assert drop_toxic(
        documents(spark, ["fine " * 200_000 + "idiot " * 50]), LEXICON
    ).isEmpty()


def test_edge_case_rows_are_unchanged(spark):
    clean_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    corpus_df = clean_df.union(
        with_clashing_columns(documents(spark, [(5, "idiot"), (None, "idiot")]))
    )
    assert row_counts(drop_toxic(corpus_df, LEXICON)) == row_counts(clean_df)
    assert {row.score for row in with_toxicity(clean_df).collect()} == {0.0}
    assert with_toxicity(documents(spark, []), Lexicon({})).isEmpty()


def test_learned_lexicon_matches_unseen_variants_and_ignores_benign_cooccurring_terms(
    spark,
):
    rng = random.Random(1)

    def make_text(n_words: int, n_insults: int) -> str:
        benign_words = ["".join(rng.choices("bdkmnprsuv", k=3)) for _ in range(n_words)]
        toxic_words = [
            "grawx" + "".join(rng.choices("aeouy", k=4)) for _ in range(n_insults)
        ]
        return " ".join(benign_words + toxic_words)

    rows = [(doc_id, make_text(80, 3 * (doc_id % 5 == 0))) for doc_id in range(300)]
    rows += [(doc_id, "innocent " + rows[0][1]) for doc_id in range(-50, 0, 5)] + [
        (301, "innocent words")
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows if doc_id < 150] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows))
    lexicon = learn_lexicon(
        corpus_df, create_literal_df(spark, labels, "doc_id long, toxic int")
    )
    non_toxic_ids = {row.doc_id for row in drop_toxic(corpus_df, lexicon).collect()}
    assert non_toxic_ids == {doc_id for doc_id, _ in rows if doc_id % 5}


def test_learns_all_terms_in_large_toxic_vocabulary(spark):
    terms = list(map("".join, product("bcdfghjkmnpqr", repeat=3)))[:2_000]
    labels_df = spark.range(4_000).selectExpr("id AS doc_id", "1 AS toxic")
    lexicon = learn_lexicon(documents(spark, terms * 2), labels_df, Lexicon({}))
    assert lexicon.weights.keys() == set(terms)


def test_scores_match_per_term_regex_search(spark):
    def compute_expected_score(text: str) -> float:
        weighted_count = 0.0
        for term, weight in LEXICON.weights.items():
            pattern = rf"\b{term.replace('*', r'\w*')}\b"
            weighted_count += weight * len(
                re.findall(pattern, text.replace("pond scum", "pond"))
            )
        return 1 - math.exp(-weighted_count / math.sqrt(1 + len(text.split()) / 100))

    rng = random.Random(1)
    words = "idiot idiots losers pond scum go away class a a a".split()
    texts = [" ".join(rng.choices(words, k=length % 12)) for length in range(200)]
    scores = collect_by_key(
        with_toxicity(documents(spark, texts), LEXICON), "doc_id", "score"
    )
    assert scores == pytest.approx(dict(enumerate(map(compute_expected_score, texts))))


def test_returns_default_lexicon_without_toxic_examples(spark):
    for rows, labels in [
        (make_edge_case_rows(), [(0, 1), (5, 0)]),
        (make_edge_case_rows(), []),
        ([], [(1, 1)]),
    ]:
        labels_df = create_literal_df(spark, labels, "doc_id long, toxic int")
        assert learn_lexicon(documents(spark, rows), labels_df) == INSULTS
