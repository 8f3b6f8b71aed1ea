"""Score documents for toxicity with a weighted lexicon, and learn a lexicon from labelled data.

A document's *load* is the total weight of its matches, normalised by its length. Its score is
``1 - exp(-load)``, a noisy-OR model that treats each match as independent evidence of toxicity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, broadcast, col, count_if, xxhash64

from forgelens.llm.frames import stage, sanitize_text, with_derived_columns
from forgelens.llm.lexicon import INSULTS, Lexicon, fold

THRESHOLD = 0.7
SHORT_TEXT_WORDS = 100
MAX_EXAMPLES = 20_000
STEM_LENGTHS = (4, 5, 6)

_MIN_TOXIC_COUNT = 2
_MIN_WEIGHT = 0.05
_WEIGHT_PENALTY = 0.1
_EM_ITERATIONS = 300
_RESULT_TYPE = pa.struct({"score": pa.float64(), "terms": pa.list_(pa.string())})


def with_toxicity(documents: DataFrame, lexicon: Lexicon = INSULTS) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``terms``, without a shuffle.

    Both are computed from the full ``text`` and no other column. Null and empty texts score 0,
    empty input produces empty output, and cost is linear in text length.
    """
    return with_derived_columns(
        documents,
        _make_scorer(lexicon)(sanitize_text()),
        lambda result: {"score": result["score"], "terms": result["terms"]},
    )


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon = INSULTS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return documents.filter(_make_scorer(lexicon)(sanitize_text())["score"] < threshold)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = INSULTS,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend ``base_lexicon`` with words and stems learned from ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and fits a weight
    for each term that occurs mostly in toxic documents. Null labels are ignored, and conflicting
    labels resolve to toxic. If there are no toxic examples, the result equals ``base_lexicon``.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    @arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array([" ".join(fold(text.as_py())) for text in texts], pa.string())

    examples = (
        documents.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "toxic", normalize_texts("text").alias("text"))
    )
    with stage(examples) as staged:
        terms = _select_candidate_terms(staged.rows)
        weights = _fit(staged.rows, terms, base_lexicon.exceptions) if terms else []
    learned_weights = {
        term: max(round(float(weight), 3), base_lexicon.weights.get(term, 0))
        for term, weight in zip(terms, weights, strict=True)
        if weight >= _MIN_WEIGHT
    }
    return Lexicon({**base_lexicon.weights, **learned_weights}, base_lexicon.exceptions)


def _length_norm(n_words: int) -> float:
    """Return a sublinear length norm, so long texts dilute isolated matches but not frequent ones."""
    return math.sqrt(1 + n_words / SHORT_TEXT_WORDS)


def _make_scorer(lexicon: Lexicon):
    @arrow_udf("score double, terms array<string>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_terms = lexicon.matcher()

        def score_text(text: str) -> tuple[float, list[str]]:
            words = fold(text)
            counts = count_terms(words)
            weight = math.fsum(
                lexicon.weights[term] * count for term, count in counts.items()
            )
            return 1 - math.exp(-max(weight, 0) / _length_norm(len(words))), sorted(
                counts
            )

        for texts in batches:
            yield pa.array([score_text(text.as_py()) for text in texts], _RESULT_TYPE)

    return score_batches


def _select_candidate_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems that occur mostly in toxic examples."""
    stem_exprs = (
        f"transform(filter(words, w -> length(w) >= {length}), w -> left(w, {length}) || '*')"
        for length in STEM_LENGTHS
    )
    candidates = (
        examples.selectExpr("toxic", "array_distinct(split(text, ' ')) AS words")
        .selectExpr(
            "toxic", f"array_distinct(concat(words, {', '.join(stem_exprs)})) AS terms"
        )
        .selectExpr("toxic", "explode_outer(terms) AS term")
        .groupBy("term")
        .agg(F.count("*").alias("uses"), count_if("toxic").alias("toxic_uses"))
        .filter(
            f"term != '' AND toxic_uses >= {_MIN_TOXIC_COUNT} AND 2 * toxic_uses > uses"
        )
    )
    return sorted(candidates.select("term").toArrow()["term"].to_pylist())


def _fit(
    examples: DataFrame, terms: list[str], exceptions: tuple[str, ...]
) -> np.ndarray:
    """Fit term weights that maximise the label likelihood, using expectation maximisation.

    Responsibility for each toxic example is split among its terms. An L1 penalty suppresses terms
    that merely co-occur with toxic ones.
    """
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "toxic": pa.bool_(),
            "term": pa.int32(),
            "rate": pa.float64(),
        }
    )

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_terms = Lexicon(dict.fromkeys(terms, 1.0), exceptions).matcher()
        for batch in batches:
            rows = []
            for example in batch.to_pylist():
                words = example["text"].split()
                for term, count in count_terms(words).items():
                    rate = count / _length_norm(len(words))
                    rows.append(example | {"term": term_to_id[term], "rate": rate})
            yield pa.RecordBatch.from_pylist(rows, schema)

    matches = examples.mapInArrow(
        match_terms, "doc_id long, toxic boolean, term int, rate double"
    ).toArrow()
    matches = matches.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    doc_ids, is_toxic, term_ids, rates = (
        column.to_numpy() for column in matches.columns
    )
    exposure = np.bincount(term_ids, rates, len(terms)) + _WEIGHT_PENALTY
    example_ids = np.unique(doc_ids[is_toxic], return_inverse=True)[1]
    term_ids = term_ids[is_toxic]
    rates = rates[is_toxic]
    weights = np.ones(len(terms))
    for _ in range(_EM_ITERATIONS):
        loads = weights[term_ids] * rates
        scores = np.maximum(-np.expm1(-np.bincount(example_ids, loads)), 1e-12)
        weights = (
            np.bincount(term_ids, loads / scores[example_ids], len(terms)) / exposure
        )
    return weights
