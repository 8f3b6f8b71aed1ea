"""Change traceability across reviews, commits and branches, and review keyword extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    explode,
    expr,
    log,
)

from forgelens.functions.text import extract_change_id, terms
from forgelens.functions.times import days_between
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_group, top_n_per_group
from forgelens.plans.commits import deduplicate_by_hash
from forgelens.plans.reviews import merge_times
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import materialize


def link_commits_to_reviews(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Match each commit to its review and identify commits that bypassed review.

    The join key is the last ``Change-Id`` trailer in the message. If several reviews match, a merged
    one is preferred, then the lowest id. ``link`` is ``merged``, ``not_merged``, ``unknown_change``
    or ``no_trailer``. Full messages are searched during the scan and never shuffled.
    """
    source = open_source(spark, source)
    commits = source.table("scmlog").select(
        "id", "rev", extract_change_id("message").alias("change_id")
    )
    reviews_by_change = (
        source.table("issues")
        .groupBy("change_id")
        .agg(
            expr("count(*) AS reviews"),
            expr("min(id) FILTER (WHERE status = 'MERGED') AS merged_id"),
            expr("min(id) AS any_id"),
        )
    )
    return lookup_join(
        deduplicate_by_hash(commits), reviews_by_change, "change_id", "left"
    ).selectExpr(
        "id",
        "rev AS hash",
        "change_id",
        "coalesce(reviews, 0) AS reviews",
        "coalesce(merged_id, any_id) AS issue_id",
        """CASE WHEN change_id IS NULL THEN 'no_trailer' WHEN any_id IS NULL THEN 'unknown_change'
                WHEN merged_id IS NULL THEN 'not_merged' ELSE 'merged' END AS link""",
    )


def backport_delays(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the days from a change's first merge on master to its merge on each stable branch.

    The delay is negative for a fix that was merged on the stable branch first.
    """
    source = open_source(spark, source)
    change_keys = ["change_id", "project"]
    merges = merge_times(source.table("review_changes")).withColumnRenamed(
        "issue_id", "id"
    )
    merged_reviews = (
        source.table("issues").dropna(subset=change_keys).join(merges, "id")
    )
    first_master_merges = first_per_group(
        merged_reviews.filter("branch = 'master'"), change_keys, ["merged_on", "id"]
    )
    original_reviews = first_master_merges.selectExpr(
        *change_keys, "id AS original_id", "merged_on AS original_merged_on"
    )
    return lookup_join(
        merged_reviews.filter("startswith(branch, 'stable/')"),
        original_reviews,
        change_keys,
    ).select(
        "id",
        "project",
        "branch",
        "original_id",
        "merged_on",
        days_between("original_merged_on", "merged_on").alias("delay_days"),
    )


def review_summary_terms(
    spark: SparkSession, source: SourceLike, *, count: int = 10
) -> DataFrame:
    """Return the most distinctive terms in each project's review titles, ranked by TF-IDF.

    Term frequency counts the project's reviews that use a term; document frequency counts projects.
    """
    issues = (
        open_source(spark, source).table("issues").dropna(subset=["project", "summary"])
    )
    term_frequencies = materialize(
        issues.select(
            "project", explode(array_distinct(terms("summary"))).alias("term")
        )
        .groupBy("project", "term")
        .agg(F.count("*").alias("reviews"))
    )
    projects_per_term = term_frequencies.groupBy("term").agg(
        F.count("*").alias("projects")
    )
    project_count = issues.agg(count_distinct("project")).scalar()
    scored_terms = lookup_join(term_frequencies, projects_per_term, "term").withColumn(
        "score", col("reviews") * log(1 + project_count / col("projects"))
    )
    top_terms = top_n_per_group(
        scored_terms, "project", [F.round("score", 9).desc(), "term"], count
    )
    return top_terms.select("project", "place", "term", "reviews", "score")
