"""Language identification for web pages, combining text, markup and host signals.

By Bayes' rule, a page's posterior over languages is proportional to the product of

* the likelihood of its text under a naive Bayes model of byte n-grams;
* the likelihood of its declared HTML language, with reliability estimated from the crawl;
* a host prior, smoothed towards the priors of its domain, its domain suffix and the whole crawl.

The text likelihood dominates for long pages; the other signals decide when there is little text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    element_at,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from forgelens.llm import arrays, urls
from forgelens.llm.frames import let, stage, sanitize_text
from forgelens.operators.joins import lookup_join

GRAM_BYTES = 4
FEATURE_BITS = 16
MAX_LANGUAGES = 256
# Weight of the parent prior at each level of the hierarchy, as a pseudo-count of pages.
PRIOR_STRENGTH = 5.0
# Priors that the crawl data updates: the accuracy of language declarations, and the fraction
# of a country's pages that are in its primary language.
DECLARATION_TRUST = 0.8
COUNTRY_SHARE = 0.7

# Country-code TLDs where each language is dominant.
COUNTRY_CODES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_BLOCK_BYTES = 1 << 19
_SMOOTHING = 0.01
_LETTER_BYTE_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)
# An unclosed script or style extends to the end of the page, as in a browser. An unclosed nav,
# footer or aside does not.
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)(?:\s[^<>]*+)?(?<!/)>.*?(?:</\1\s*>|\z)"
    r"|<(nav|footer|aside)(?:\s[^<>]*+)?(?<!/)>(?:[^<]++|<(?!/?\2[\s>]))*+</\2\s*>"
    r"|<[a-z/!][^<>]*+>|&#?\w+;"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, max_languages: int = MAX_LANGUAGES
    ) -> "LanguageModel":
        """Fit the model on ``text`` n-gram counts per ``lang``, ignoring rows that lack either.

        The model is broadcast and takes 256 kB per language. Raises ``ValueError`` if ``lang`` has
        more than ``max_languages`` distinct values, which suggests it is not a language column.
        """
        texts = documents.filter("lang IS NOT NULL").select(
            "lang", sanitize_text().alias("text")
        )
        language_rows = (
            texts.select("lang").distinct().limit(max_languages + 1).collect()
        )
        if len(language_rows) > max_languages:
            raise ValueError(f"lang has over {max_languages} values, the max_languages")
        languages = sorted(row.lang for row in language_rows)

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(languages) << FEATURE_BITS, np.int64)
            for block in arrays.split_text_batches(batches, _BLOCK_BYTES):
                rows, features = _extract_ngram_features(block["text"])
                language_ids = pc.index_in(
                    block["lang"], pa.array(languages)
                ).to_numpy()
                np.add.at(totals, language_ids[rows] << FEATURE_BITS | features, 1)
            cells = np.flatnonzero(totals)
            yield pa.record_batch({"cell": cells, "uses": totals[cells]})

        counts_df = (
            texts.mapInArrow(count_ngrams, "cell long, uses long")
            .groupBy("cell")
            .sum("uses")
        )
        cells, cell_counts = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        counts = np.zeros((len(languages), 1 << FEATURE_BITS))
        counts.flat[cells] = cell_counts
        observed_ids = np.flatnonzero(counts.any(axis=1))
        frequencies = counts[observed_ids] / counts[observed_ids].sum(
            axis=1, keepdims=True
        )
        smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << FEATURE_BITS)
        return cls(
            tuple(languages[i] for i in observed_ids),
            np.log(smoothed).astype(np.float32),
        )


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``language`` and ``probability`` for each row of ``page_id``, ``url`` and ``html``.

    Also returns ``host``, the ``declared`` language and ``text_language``, the text-only
    prediction. Signals that are null, empty or unknown to the model are ignored, so a page without
    any gets the crawl's most common language. Ties go to the language that sorts first, and a model
    without languages returns nulls. Duplicate rows count as separate pages. Empty input returns no
    rows, and cost is linear in page length.
    """
    languages = model.languages
    declared = [
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    ]
    parsed = pages.select(
        "page_id",
        urls.host(col("url")).alias("host"),
        lower(coalesce(*declared)).alias("declared"),
        regexp_replace(sanitize_text("html"), _NON_CONTENT_PATTERN, " ").alias("text"),
    )
    if not languages:
        null_columns = (
            f"string(NULL) AS {name}" for name in ("text_language", "language")
        )
        return parsed.selectExpr(
            "* EXCEPT (text)", *null_columns, "double(NULL) AS probability"
        )

    # Each page with text contributes one soft vote, split across languages by text likelihood.
    votes = when(
        col("likelihood").isNotNull(), _normalize_probabilities(col("likelihood"))
    )
    evidence = stage(
        parsed.withColumn("likelihood", _compute_text_likelihoods(parsed, model))
        .withColumn("votes", coalesce(votes, lit([0.0] * len(languages))))
        .withColumn("site", coalesce("host", lit("")))
        .drop("text")
    ).rows
    declared_index = zeroifnull(
        array_position(lit(list(languages)), col("declared"))
    ).cast("int")
    confusion_matrix = np.zeros((len(languages) + 1, len(languages)))
    for index, vote_totals in _sum_votes(
        evidence, [declared_index], len(languages)
    ).collect():
        confusion_matrix[index] = vote_totals

    posterior = _compute_host_prior(confusion_matrix.sum(axis=0), languages)
    factors = (
        lit(_compute_declaration_likelihoods(confusion_matrix).tolist())[
            declared_index
        ],
        col("likelihood"),
    )
    for factor in factors:
        posterior = zip_with(
            posterior, coalesce(factor, lit([1.0] * len(languages))), lambda a, b: a * b
        )

    def argmax_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(isnotnull(scores_col), element_at(lit(list(languages)), position))

    return (
        lookup_join(
            evidence, _aggregate_votes_by_host_level(evidence, len(languages)), "site"
        )
        .withColumn("posterior", posterior)
        .select(
            "page_id",
            "host",
            "declared",
            argmax_language("likelihood").alias("text_language"),
            argmax_language("posterior").alias("language"),
            (array_max("posterior") / _total(col("posterior"))).alias("probability"),
        )
    )


def _extract_ngram_features(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram that ends in, or just after, a letter."""
    texts = arrays.Texts.of(
        pc.utf8_lower(pc.binary_replace_slice(values, 0, 0, " " * GRAM_BYTES))
    )
    ngrams = arrays.pack_byte_ngrams(
        _LETTER_BYTE_TABLE[np.append(texts.data, 32)], GRAM_BYTES
    )[1:]
    is_feature = ngrams >> np.uint64(8 * GRAM_BYTES - 16) != 0x2020
    hashes = arrays.mix64(ngrams[is_feature]) >> np.uint64(64 - FEATURE_BITS)
    return arrays.owners(texts.lengths)[is_feature], hashes.view(np.int64)


def _compute_text_likelihoods(pages: DataFrame, model: LanguageModel) -> Column:
    """Return max-normalized likelihoods of ``text`` per language, or null if it has no letters."""
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    @arrow_udf("array<double>")
    def compute_likelihoods(texts: pa.Array) -> pa.Array:
        results = [pa.array([], pa.list_(pa.float64()))]
        for chunk in arrays.iter_weighted_slices(
            arrays.Texts.of(texts).lengths, _BLOCK_BYTES
        ):
            rows, features = _extract_ngram_features(texts[chunk])
            num_rows = chunk.stop - chunk.start
            log_likelihoods = np.column_stack(
                [
                    np.bincount(rows, p[features], num_rows)
                    for p in broadcast_log_probs.value
                ]
            )
            # N-grams overlap, so divide by GRAM_BYTES to count each byte only once.
            ratios = np.exp(
                (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
                / GRAM_BYTES
            )
            no_letters = np.bincount(rows, minlength=num_rows) == 0
            results.append(pa.array(list(ratios), results[0].type, mask=no_letters))
        return pa.concat_arrays(results)

    return compute_likelihoods("text")


def _sum_votes(
    df: DataFrame, keys: list, num_languages: int, output_col: str = "votes"
) -> DataFrame:
    sums = array(*(F.sum(col("votes")[i]) for i in range(num_languages)))
    return df.groupBy(*keys).agg(sums.alias(output_col))


def _aggregate_votes_by_host_level(
    evidence: DataFrame, num_languages: int
) -> DataFrame:
    """Return the site-, domain- and suffix-level vote totals for each ``site``."""
    site = col("site")
    levels = {"domain": urls.domain(site), "suffix": urls.suffix(site)}
    sites = stage(
        _sum_votes(evidence, ["site"], num_languages).withColumns(levels)
    ).rows
    hierarchy = sites.withColumnRenamed("votes", "site_votes")
    for level in levels:
        hierarchy = lookup_join(
            hierarchy,
            _sum_votes(sites, [level], num_languages, f"{level}_votes"),
            level,
        )
    return hierarchy


def _compute_host_prior(crawl_votes: np.ndarray, languages: tuple[str, ...]) -> Column:
    """Smooth the prior from crawl to site level, leaving out the page's own vote at each level."""

    def smooth(votes: Column, parent_prior: Column) -> Column:
        other_votes = zip_with(
            votes, "votes", lambda total, own: greatest(total - own, lit(0.0))
        )
        return _normalize_probabilities(
            zip_with(other_votes, parent_prior, lambda n, p: n + PRIOR_STRENGTH * p)
        )

    tld = substring_index("suffix", ".", -1)
    odds = COUNTRY_SHARE / (1 - COUNTRY_SHARE)
    country_boosts = [
        tld.isin(COUNTRY_CODES.get(lang, "").split()).cast("int") * odds
        for lang in languages
    ]
    prior = smooth(
        lit(crawl_votes.tolist()), lit([1 / len(languages)] * len(languages))
    )
    prior = _normalize_probabilities(
        zip_with(prior, array(*country_boosts), lambda p, boost: p + boost)
    )
    for level in ("suffix", "domain", "site"):
        prior = smooth(col(f"{level}_votes"), prior)
    return prior


def _compute_declaration_likelihoods(confusion_matrix: np.ndarray) -> np.ndarray:
    """Estimate P(declaration | language). Row 0 means no declaration and is uninformative."""
    num_languages = confusion_matrix.shape[1]
    prior = (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    smoothed = confusion_matrix[1:] + PRIOR_STRENGTH * prior
    return np.vstack([np.ones(num_languages), smoothed / smoothed.sum(axis=0)])


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_probabilities(values: Column) -> Column:
    def normalize(weights: Column) -> Column:
        return let(
            _total(weights),
            lambda total: transform(weights, lambda value: value / total),
        )

    return let(values, normalize)
