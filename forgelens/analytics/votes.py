"""Vote analytics: reviewer profiles, merge approval audits and flaky CI checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, year

from forgelens.analytics._inputs import HUMAN_AUTHOR_FILTER
from forgelens.functions.changes import (
    VOTE_SCORES,
    has_patchset,
    is_code_review,
    is_test_result,
    patchset_number,
)
from forgelens.functions.times import truncate_to_month, seconds_between
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_group
from forgelens.plans.identity import with_person
from forgelens.plans.reviews import complete_events, issue_submitters, reviews
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import materialize

_SCORE_NAMES = ("minus_two", "minus_one", "plus_one", "plus_two")


def reviewer_vote_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize each human reviewer's votes by year: volume, score distribution and overruled votes."""
    source = open_source(spark, source)
    return build_vote_profiles(complete_events(source, reviews(source)))


def build_vote_profiles(events: DataFrame) -> DataFrame:
    """Aggregate votes per person and year, counting only their latest vote on each patchset.

    A vote is ``overruled`` if it vetoed a review that merged, or approved one that was abandoned.
    """
    human_votes = events.filter(
        is_code_review() & col("tag").isin(*VOTE_SCORES)
    ).filter(HUMAN_AUTHOR_FILTER)
    latest_votes = first_per_group(
        human_votes, ["uuid", "review", "patchset"], [desc("event_date"), desc("id")]
    )
    is_overruled = (
        "(tag = '-2' AND status = 'MERGED') OR (tag = '2' AND status = 'ABANDONED')"
    )
    return latest_votes.groupBy("uuid", year("event_date").alias("year"), "name").agg(
        *(
            expr(f"count_if(tag = '{score}') AS {name}")
            for score, name in zip(VOTE_SCORES, _SCORE_NAMES, strict=True)
        ),
        expr("count(DISTINCT review) AS reviews"),
        expr("count(DISTINCT project) AS projects"),
        expr(f"count_if({is_overruled}) AS overruled"),
    )


def merge_approval_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check whether each merged review had an independent approval on its final patchset.

    Only each person's latest vote on that patchset counts, across all their accounts. The verdict is
    ``vetoed``, ``approved``, ``self_approved`` or ``unapproved``, whichever applies first.
    """
    source = open_source(spark, source)
    changes = source.table("review_changes").withColumn(
        "final_patchset", patchset_number()
    )
    final_patchsets = changes.groupBy("issue_id").agg(
        F.max("final_patchset").alias("final_patchset")
    )
    merged_reviews = materialize(
        issue_submitters(source)
        .filter("status = 'MERGED'")
        .select("issue_id", "submitter")
        .join(final_patchsets, "issue_id", "left")
    )
    votes = changes.filter(is_code_review()).dropna(subset="changed_on")
    final_patchset_votes = lookup_join(
        votes, merged_reviews, ["issue_id", "final_patchset"]
    )
    votes_with_person = with_person(final_patchset_votes, source, "changed_by")
    latest_votes = first_per_group(
        votes_with_person, ["issue_id", "uuid"], [desc("changed_on"), desc("id")]
    )
    vote_summaries = latest_votes.groupBy("issue_id").agg(
        expr(
            "count_if(new_value = '2' AND uuid IS DISTINCT FROM submitter) AS approvers"
        ),
        expr("bool_or(new_value = '2') AS any_approval"),
        expr("bool_or(new_value = '-2') AS vetoed"),
    )
    return merged_reviews.join(vote_summaries, "issue_id", "left").selectExpr(
        "issue_id",
        "final_patchset",
        "coalesce(approvers, 0) AS approvers",
        """CASE WHEN vetoed THEN 'vetoed' WHEN approvers > 0 THEN 'approved'
                WHEN any_approval THEN 'self_approved' ELSE 'unapproved' END AS verdict""",
    )


def flaky_verifications(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Detect flaky CI systems: those that fail a patchset and later pass it unchanged.

    A check groups one account's results on one patchset and is assigned to the first result's month.
    ``lost_seconds`` sums the time from each flaky check's first failure to its next pass.
    """
    check_keys = ["changed_by", "issue_id", "old_value"]
    test_results = (
        open_source(spark, source)
        .table("review_changes")
        .filter(is_test_result() & has_patchset())
        .filter("new_value IN ('-1', '1')")
        .dropna(subset=[*check_keys, "changed_on"])
    )
    checks = materialize(
        test_results.groupBy(*check_keys).agg(
            truncate_to_month(F.min("changed_on")).alias("month"),
            expr("min(changed_on) FILTER (WHERE new_value = '-1') AS failed_on"),
        )
    )
    flaky_totals = (
        lookup_join(test_results.filter("new_value = '1'"), checks, check_keys)
        .filter("changed_on > failed_on")
        .groupBy(*check_keys, "month")
        .agg(F.min(seconds_between("failed_on", "changed_on")).alias("lost"))
        .groupBy("changed_by", "month")
        .agg(count("*").alias("flaky"), F.sum("lost").alias("lost_seconds"))
    )
    check_totals = checks.groupBy("changed_by", "month").agg(
        count("*").alias("checks"), count("failed_on").alias("failed")
    )
    return check_totals.join(flaky_totals, ["changed_by", "month"], "left").fillna(
        0, ["flaky", "lost_seconds"]
    )
