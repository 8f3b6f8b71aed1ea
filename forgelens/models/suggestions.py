"""Reviewer recommendation and employer inference from historical co-occurrence.

Both count how often each label (``answer``) occurs with each feature value (``clue``). A label's
score is its highest share for any single feature, so the top labels overall are always among the
top labels of some feature. Pruning to those preserves exact results and limits join fan-out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, substring_index, when

from forgelens.functions.changes import is_code_review
from forgelens.functions.text import normalize_text
from forgelens.functions.times import TimestampLike, days_between, timestamp_ntz_literal
from forgelens.models.evaluation import report_quality
from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_group, top_n_per_group
from forgelens.plans.identity import employers_at, with_person
from forgelens.plans.reviews import first_uploads, issue_submitters
from forgelens.sinks.store import open_job_store
from forgelens.sources import Source, SourceLike, open_source
from forgelens.workspace import materialize

DEFAULT_CUTOFF = "2015-10-01"
# A past review's weight decays exponentially with this half-life.
HALF_LIFE_DAYS = 120
# Added to the score's denominator so that features with few observations rank low.
# Only an email domain is informative with as little as one observation.
_SMOOTHING_EXPR = "if(kind = 'domain', 1, 5)"
_FEATURE_KEY = ["kind", "clue"]


def suggest_reviewers(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    count: int = 5,
) -> DataFrame:
    """Return ranked reviewer suggestions for each review uploaded since ``cutoff``.

    Candidates are ranked by how often and how recently they reviewed the same project or submitter
    before the cutoff, falling back to the most active reviewers overall. Submitters are never
    suggested for their own reviews.
    """
    source = open_source(spark, source)
    changes = source.table("review_changes")
    issues = issue_submitters(source).select("issue_id", "project", "submitter")
    votes = with_person(
        changes.filter(is_code_review()), source, "changed_by", "answer"
    )
    pre_cutoff_time = when(
        col("changed_on") < timestamp_ntz_literal(cutoff), col("changed_on")
    )
    last_votes = votes.groupBy("issue_id", "answer").agg(
        F.max(pre_cutoff_time).alias("at")
    )
    is_not_submitter = "answer IS DISTINCT FROM submitter"
    reviews = materialize(
        lookup_join(last_votes, issues, "issue_id").filter(is_not_submitter)
    )
    weight = F.pow(
        lit(0.5), days_between("at", timestamp_ntz_literal(cutoff)) / HALF_LIFE_DAYS
    )
    is_new = col("first_upload") >= timestamp_ntz_literal(cutoff)
    uploads = materialize(first_uploads(changes, "issue_id").filter(is_new))

    with open_job_store(spark, output, "review_suggestions").update() as txn:
        examples = _extract_review_features(
            reviews.filter("at IS NOT NULL").withColumn("weight", weight)
        )
        # Keep one extra candidate in case the submitter is among them.
        top_labels = txn.replace(
            "precedents", _top_labels_per_feature(examples, count + 1)
        )
        candidates = (
            lookup_join(
                _extract_review_features(issues.join(uploads, "issue_id")),
                top_labels,
                _FEATURE_KEY,
            )
            .filter(is_not_submitter)
            .groupBy("issue_id", "answer")
            .agg(expr(f"max(support / (evidence + {_SMOOTHING_EXPR})) AS score"))
        )
        top_reviewers = top_n_per_group(
            candidates, "issue_id", [desc("score"), "answer"], count
        )
        top_reviewers = top_reviewers.selectExpr("issue_id", "place", "answer AS uuid")
        suggestions = txn.replace("suggestions", top_reviewers)
        actual = lookup_join(reviews, uploads, "issue_id", "semi").withColumnRenamed(
            "answer", "uuid"
        )
        report_quality(txn, "the review suggestions", **_hit_rate(suggestions, actual))
    return suggestions


def infer_affiliations(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    at: TimestampLike = DEFAULT_CUTOFF,
) -> DataFrame:
    """Infer each person's employer as of a date, for curators to confirm.

    The features are a person's email domain and the repositories and time zones of their commits.
    Their own enrollment is excluded from every count (leave-one-out), so predictions can be
    evaluated against ``known_org_id`` without leakage. A mismatch may indicate a stale record.
    """
    source = open_source(spark, source)
    employers = employers_at(source, at).withColumnRenamed("org_id", "known_org_id")
    features_df = materialize(
        lookup_join(_extract_person_features(source), employers, "uuid", "left")
    )
    examples = features_df.filter("known_org_id IS NOT NULL").selectExpr(
        *_FEATURE_KEY, "known_org_id AS answer", "1 AS weight"
    )
    with open_job_store(spark, output, "affiliations").update() as txn:
        # Two labels suffice: leaving one person out can only promote the second-ranked label.
        top_labels = txn.replace("precedents", _top_labels_per_feature(examples, 2))
        support = "nullif(support - int(answer <=> known_org_id), 0)"
        total_support = "evidence - int(known_org_id IS NOT NULL)"
        candidates = lookup_join(
            features_df, top_labels, _FEATURE_KEY, "left"
        ).withColumn(
            "score", expr(f"{support} / ({total_support} + {_SMOOTHING_EXPR})")
        )
        top_candidates = first_per_group(
            candidates, "uuid", [desc("score"), "answer"]
        ).selectExpr(
            "uuid",
            "known_org_id",
            "if(score IS NULL, NULL, answer) AS predicted_org_id",
        )
        predictions = txn.replace("predictions", top_candidates)
        metrics = predictions.filter("known_org_id IS NOT NULL").selectExpr(
            "count(*) AS persons",
            "avg(int(predicted_org_id <=> known_org_id)) AS accuracy",
        )
        report_quality(txn, "the inferred affiliations", **metrics.first().asDict())
    return predictions


def _top_labels_per_feature(examples: DataFrame, top_n: int) -> DataFrame:
    """Return each feature's top labels, their ``support`` and its total support (``evidence``)."""
    label_support = materialize(
        examples.groupBy(*_FEATURE_KEY, "answer").agg(F.sum("weight").alias("support"))
    )
    total_support = label_support.groupBy(*_FEATURE_KEY).agg(
        F.sum("support").alias("evidence")
    )
    top_labels = top_n_per_group(
        label_support, _FEATURE_KEY, [desc("support"), "answer"], top_n
    )
    return top_labels.drop("place").join(total_support, _FEATURE_KEY)


def _hit_rate(suggestions: DataFrame, actual: DataFrame) -> dict[str, float | None]:
    """Among new reviews with votes, compute the fraction where a suggested reviewer voted."""
    hits = (
        actual.join(suggestions, ["issue_id", "uuid"], "left")
        .groupBy("issue_id")
        .agg(expr("int(count(place) > 0) AS hit"))
    )
    return (
        hits.selectExpr("count(*) AS reviews", "avg(hit) AS hit_rate").first().asDict()
    )


def _extract_review_features(issues: DataFrame) -> DataFrame:
    features_expr = """stack(4, 'project', project, 'submitter', submitter,
                        'both', submitter || ' ' || project, 'anything', '') AS (kind, clue)"""
    return issues.selectExpr("*", features_expr).filter("clue IS NOT NULL")


def _extract_person_features(source: Source) -> DataFrame:
    """Return each known person's distinct features, always including the ``anything`` fallback."""
    persons = source.table("uidentities")
    domain = when(
        col("email").contains("@"), substring_index(normalize_text("email"), "@", -1)
    )
    profile_features = persons.withColumn("domain", domain).selectExpr(
        "uuid", "stack(2, 'domain', domain, 'anything', '') AS (kind, clue)"
    )
    raw_commit_features = with_person(
        source.table("scmlog"), source, "author_id"
    ).selectExpr(
        "uuid",
        """stack(2, 'repository', string(repository_id),
                    'zone', string(author_date_tz)) AS (kind, clue)""",
    )
    commit_features = lookup_join(
        raw_commit_features.distinct(), persons, "uuid", "semi"
    )
    return union_all([profile_features, commit_features]).filter("clue IS NOT NULL")
