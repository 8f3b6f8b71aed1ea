"""Collocation mining: find phrases whose words co-occur more often than expected by chance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from forgelens.llm.frames import stage
from forgelens.llm.ngram_counts import ShardingConfig, NgramCounts
from forgelens.operators.joins import lookup_join
from forgelens.operators.ordered import SortedRows
from forgelens.operators.ranking import top_n_per_group
from forgelens.session import recommended
from forgelens.workspace import self_contained

_SALT_BUCKETS = 256
_PARTIAL_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class PhraseMiningConfig:
    """Thresholds and limits for phrase mining.

    Candidates have 2 to ``longest`` words and at least ``least`` occurrences. A candidate is
    dropped if a longer one that contains it has at least ``absorbing_percent`` percent of its
    count. The ``top`` highest-scoring phrases are kept per language.
    """

    longest: int = 5
    least: int = 100
    absorbing_percent: int = 100
    top: int = 2_000

    def __post_init__(self) -> None:
        if self.longest < 2 or min(self.least, self.absorbing_percent, self.top) < 1:
            raise ValueError(
                "phrases need two words, and all other settings must be positive"
            )


@self_contained
def mine_collocations(
    documents: DataFrame,
    rule: PhraseMiningConfig = PhraseMiningConfig(),
    division: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the top phrases in ``text`` per ``lang`` by ``score_phrases``, with 1-based ``rank``.

    Ties are broken by higher count, then by the phrase's UTF-8 order. Duplicate rows are counted.
    Null text is treated as empty, and a null language as ``und``. Empty input and languages without
    candidates produce no rows. Cost is linear in the total text length.
    """
    return _rank_phrases(
        NgramCounts.build(documents, rule.longest, rule.least, division), rule
    )


@self_contained
def mine_counted(
    corpora: Sequence[NgramCounts],
    rule: PhraseMiningConfig = PhraseMiningConfig(),
    division: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Compute ``mine_collocations`` for a union of corpora from their unfiltered n-gram counts.

    Count each crawl once with ``least`` set to 1 and save the result. Any combination of crawls can
    then be mined with any thresholds, without rereading the text.
    """
    if any(corpus.longest != rule.longest for corpus in corpora):
        raise ValueError(f"the counts must be of phrases of up to {rule.longest} words")
    return _rank_phrases(NgramCounts.unite(corpora, rule.least, division), rule)


def _rank_phrases(counts: NgramCounts, rule: PhraseMiningConfig) -> DataFrame:
    phrases = score_phrases(counts, rule.absorbing_percent)
    # Take the top N per salt bucket, then rank those across range partitions, so that no single
    # task processes an entire language.
    order = [desc("score"), desc("count"), "phrase"]
    salted = phrases.withColumn("heat", pmod(xxhash64("phrase"), lit(_SALT_BUCKETS)))
    with recommended(phrases.sparkSession, {_PARTIAL_LIMIT_SETTING: str(rule.top)}):
        top_per_bucket = stage(
            top_n_per_group(salted, ["lang", "heat"], order, rule.top)
        ).rows
    ranked = (
        SortedRows.of(top_per_bucket, ["lang"], order).with_running_total(lit(1)).rows
    )
    top_phrases = ranked.filter(col("before") < rule.top)
    return top_phrases.select(*phrases.columns, (col("before") + 1).alias("rank"))


def score_phrases(counts: NgramCounts, subsumption_percent: int) -> DataFrame:
    """Score each multi-word ``phrase`` per ``lang``, excluding those subsumed by a longer phrase.

    Splitting a phrase after ``cut`` words gives two parts, with counts ``left_count`` and
    ``right_count``. The ``score`` is 1000 times the ratio of the observed ``count`` to the count
    expected from those parts in ``n_words`` words, rounded down. The lowest-scoring split is used,
    with ties broken by the earliest split.
    """
    candidates = stage(counts.paths.filter("size(path) > 2")).rows
    splits = (
        _drop_subsumed_phrases(candidates, subsumption_percent)
        .withColumn("cut", expr("explode(sequence(1, size(path) - 2))"))
        .selectExpr(
            "*",
            "slice(path, 1, cut + 1) AS left_part",
            "array(path[0]) || slice(path, cut + 2, size(path)) AS right_part",
            "array(path[0]) AS language",
        )
    )
    splits = stage(splits).rows
    count_cols = {
        "left_part": "left_count",
        "right_part": "right_count",
        "language": "n_words",
    }
    part_counts = stage(
        counts.counts_of(splits.select(explode(array(*count_cols)).alias("path")))
    ).rows
    for join_key, count_col in count_cols.items():
        splits = lookup_join(
            splits, part_counts.toDF(join_key, count_col), join_key
        ).drop(join_key)

    phrase_count, left_count, right_count, n_words = (
        col(c).cast("decimal(19, 0)") for c in ("count", *count_cols.values())
    )
    score = call_function(
        "div", phrase_count * n_words * 1000, left_count * right_count
    ).alias("score")
    return (
        splits.groupBy("path", "count", "n_words")
        .agg(F.min(struct(score, "cut", "left_count", "right_count")).alias("weakest"))
        .selectExpr(
            "path[0] AS lang",
            "array_join(slice(path, 2, size(path)), ' ') AS phrase",
            "count",
            "n_words",
            "weakest.*",
        )
    )


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates contained in a longer one with at least ``percent`` percent of their count.

    Checking one-word extensions is enough, since longer extensions can't be more frequent.
    """
    subphrases_expr = "array(slice(path, 1, size(path) - 1), array(path[0]) || slice(path, 3, size(path)))"
    extension_counts = (
        candidates.filter("size(path) > 3")
        .selectExpr(f"explode({subphrases_expr}) AS path", "count")
        .groupBy("path")
        .agg(F.max("count").alias("longer"))
    )
    joined = candidates.join(extension_counts, "path", "left")
    return joined.filter(f"100 * zeroifnull(longer) < {percent:d} * count").drop(
        "longer"
    )
