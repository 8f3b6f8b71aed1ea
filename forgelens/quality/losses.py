"""Data quality reports on the rows that a build drops or leaves incomplete, with the reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.operators.nulls import filter_rows_with_nulls, with_null_column_names
from forgelens.plans import commits, identity, reviews
from forgelens.plans.repos import repos
from forgelens.sinks.store import save_table
from forgelens.sources import Source, SourceLike, open_source
from forgelens.sources.schemas import ATTRIBUTION_TABLES, REVIEW_TABLES
from forgelens.workspace import Intermediate, materialize


def incomplete_reviews(
    spark: SparkSession, source: SourceLike, output_path: str | None = None
) -> DataFrame:
    """Save the reviews that contain nulls, with the names of their null columns.

    These reviews still appear on the dashboard, but their events may be dropped.
    """
    incomplete_df = filter_rows_with_nulls(reviews.reviews(open_source(spark, source)))
    return save_table(
        incomplete_df.select("id", "review", "missing"),
        output_path,
        "incomplete_reviews",
        "id",
    )


def rejected_review_events(
    spark: SparkSession, source: SourceLike, output_path: str | None = None
) -> DataFrame:
    """Save the events excluded from the event table, with the names of their null columns."""
    source = open_source(spark, source)
    rejected_df = filter_rows_with_nulls(
        reviews.all_events(source, reviews.reviews(source))
    )
    return save_table(rejected_df, output_path, "rejected_events", key="id")


def stage_row_counts(
    spark: SparkSession, source: SourceLike, output_path: str | None = None
) -> DataFrame:
    """Save the row count of each stage of a default build, for comparison between runs."""
    source = open_source(spark, source).require(*ATTRIBUTION_TABLES, *REVIEW_TABLES)
    changes_df = source.table("review_changes")
    with Intermediate(reviews.lifecycles(changes_df)) as lifecycles:
        reviews_df = reviews.unique_reviews(source)
        events_df = reviews.all_events(
            source, reviews.with_lifecycle(reviews_df, lifecycles.rows)
        )
        submitters_df = identity.distinct_owner_profiles(
            source.table("issues"), source, "submitted_by"
        )
        count_dfs = [
            _count_by_stage(commits.unique_commits(source), commits="true"),
            _count_by_stage(commits.commit_authors(source), persons="true"),
            _count_by_stage(commits.active_orgs(source), orgs="true"),
            _count_by_stage(repos(source), repos="true"),
            _count_by_stage(reviews_df, reviews="true"),
            _count_by_stage(
                lifecycles.rows,
                opened="was_opened",
                closed="was_closed",
                patchsets="patchsets > 0",
            ),
            _count_by_stage(submitters_df, submitters="true"),
            _count_by_stage(
                identity.distinct_owner_profiles(changes_df, source, "changed_by"),
                actors="true",
            ),
            _count_by_stage(
                with_null_column_names(events_df),
                events="true",
                complete_events="missing = ''",
            ),
        ]
        return save_table(
            union_all(count_dfs), output_path, "stage_row_counts", key="stage"
        )


def commit_drop_reasons(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the first rule that excludes each log row from the default, master-only dashboard.

    ``kept_id`` identifies the row retained for the same hash, or is null if none was retained.
    """
    checked_df = materialize(_with_rejection_reason(open_source(spark, source)))
    # Wrap the hash in a struct to make the join key null-safe.
    keyed_df = checked_df.withColumn("commit", struct("rev"))
    retained_df = (
        keyed_df.filter("reason IS NULL")
        .groupBy("commit")
        .agg(F.min("id").alias("kept_id"))
    )
    return (
        lookup_join(keyed_df, retained_df, "commit", "left")
        .filter("id IS DISTINCT FROM kept_id")
        .selectExpr(
            "id", "rev", "coalesce(reason, 'duplicate_hash') AS reason", "kept_id"
        )
    )


def _with_rejection_reason(source: Source) -> DataFrame:
    """Return each log row's ``id`` and ``rev``, with the ``reason`` if a filter rejects it."""
    log_df = source.require(*ATTRIBUTION_TABLES).table("scmlog")
    is_main = col("name") == commits.MAIN_BRANCH
    branches_df = source.table("branches").select(
        col("id").alias("branch_id"), is_main.alias("main")
    )
    branch_flags_df = (
        lookup_join(source.table("actions"), branches_df, "branch_id", "left")
        .groupBy(col("commit_id").alias("id"))
        .agg(expr("bool_or(main IS TRUE) AS on_main"))
    )
    enrolled_df = (
        commits.with_author(log_df, source)
        .selectExpr("id", "true AS employed")
        .distinct()
    )
    profiles_df = identity.profiles(source).selectExpr("uuid", "true AS known")
    accounts_df = lookup_join(
        identity.account_owners(source, "author_id"), profiles_df, "uuid", "left"
    )
    flagged_df = log_df.join(branch_flags_df, "id", "left").join(
        enrolled_df, "id", "left"
    )
    return lookup_join(flagged_df, accounts_df, "author_id", "left").selectExpr(
        "id",
        "rev",
        """CASE WHEN uuid IS NULL THEN 'unmapped_author'
                WHEN known IS NULL THEN 'unknown_person'
                WHEN on_main IS NULL THEN 'no_actions'
                WHEN NOT on_main THEN 'not_on_master'
                WHEN employed IS NULL THEN 'outside_enrollments' END AS reason""",
    )


def _count_by_stage(df: DataFrame, **conditions: str) -> DataFrame:
    """Count the rows matching each stage's condition in one pass, returning a row per stage."""
    counts_df = df.selectExpr(
        *(
            f"count_if({condition}) AS {stage}"
            for stage, condition in conditions.items()
        )
    )
    return counts_df.unpivot([], list(conditions), "stage", "row_count")
