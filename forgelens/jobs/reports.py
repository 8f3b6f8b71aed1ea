"""Export the JSON files that browser dashboards load.

Each job reads its files back and returns the result, so it shows exactly what a dashboard loads.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forgelens.functions.times import TimestampLike
from forgelens.operators.joins import lookup_join
from forgelens.plans import commits
from forgelens.plans.repos import REPO_COLUMNS, repos
from forgelens.plans.reviews import REVIEW_COLUMNS, reviews
from forgelens.plans.scope import DEFAULT_DASHBOARD
from forgelens.session import run_concurrently
from forgelens.sinks.exports import Export, ExportFormat, Report
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import materialize, resolve_output_folder


def build_commit_exports(
    commits_df: DataFrame,
    persons_df: DataFrame,
    orgs_df: DataFrame,
    repos_df: DataFrame,
) -> dict[str, Export]:
    """Build the five exports of a commit dashboard: packed commits and their lookup tables."""

    def build_export(df: DataFrame, *sort_columns: str) -> Export:
        return Export(df, sort_columns, df.drop("dashboard").columns)

    return {
        "scm-commits": build_export(
            commits.pack_commits(commits_df, persons_df), "date", "id"
        ),
        "scm-messages": Export(
            commits_df,
            order=["author_date", "id"],
            columns=commits.commit_messages(commits_df).columns,
        ),
        "scm-orgs": build_export(orgs_df, "org_id", "org_name"),
        "scm-repos": Export(repos_df, order=["repo_id"], columns=REPO_COLUMNS),
        "scm-persons": build_export(persons_df, "id"),
    }


def build_review_exports(
    review_rows: DataFrame, order: Sequence[str] = ()
) -> dict[str, Export]:
    """Build a review dashboard's single export. Events are omitted as too large for a browser."""
    return {"scr-reviews": Export(review_rows, order, REVIEW_COLUMNS)}


def export_commit_report(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    all_branches: bool = False,
    since: TimestampLike | None = None,
    date_format: str = "epoch",
    number: Callable[[DataFrame], DataFrame] = commits.number_persons,
) -> DataFrame:
    """Export commits, messages, persons, organizations and repositories for a browser.

    Returns the exported commits joined to their lookup tables, as a dashboard would join them.
    ``number`` assigns the person ids, which by default are valid only within this export.
    """
    export_format = ExportFormat(date_format)
    source = open_source(spark, source)
    report = Report(spark, resolve_output_folder(spark, output, "commit_report"))
    star = commits.commit_star(source, all_branches=all_branches, since=since)
    commits_df, persons_df = run_concurrently(
        spark, lambda: materialize(star.commits), lambda: number(star.authors)
    )
    orgs_df = commits.with_unknown_org(star.orgs)
    report.write(
        build_commit_exports(commits_df, persons_df, orgs_df, repos(source)),
        export_format,
    )
    return unpack_commit_report(report)


def unpack_commit_report(report: Report) -> DataFrame:
    """Join the five commit exports into one denormalized row per exported commit."""
    messages_df = report.read("scm-messages").drop("position")
    persons_df = report.read("scm-persons").selectExpr(
        "id AS author", "uuid AS author_uuid", "name AS author_name"
    )
    orgs_by_id = report.read("scm-orgs").groupBy(col("org_id").alias("org"))
    repos_df = report.read("scm-repos").selectExpr(
        "repo_id AS repo", "repo_name", "project_name"
    )

    df = report.read("scm-commits").join(messages_df, "id", "left")
    df = lookup_join(df, persons_df, "author", "left")
    df = lookup_join(
        df, orgs_by_id.agg(F.min("org_name").alias("org_name")), "org", "left"
    )
    df = lookup_join(df, repos_df, "repo", "left")
    lookup_columns = (
        "author_uuid",
        "author_name",
        "org_name",
        "repo_name",
        "project_name",
    )
    return df.select("id", "position", "date", "tz", "message", "hash", *lookup_columns)


def export_review_report(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    date_format: str = "epoch",
    dashboard: str = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Export the review table for a browser, including incomplete reviews."""
    export_format = ExportFormat(date_format)
    report = Report(spark, resolve_output_folder(spark, output, "review_report"))
    report.write(
        build_review_exports(reviews(open_source(spark, source), dashboard)),
        export_format,
    )
    return report.read("scr-reviews").drop("position")


def export_readable_review_times(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    date_format: str = "iso",
) -> DataFrame:
    """Export each review's open time, close time and duration in seconds as pretty-printed JSON."""
    export_format = ExportFormat(date_format, indent=4)
    times_df = reviews(open_source(spark, source), profiles=False).selectExpr(
        "id", "review", "opened", "closed", "closed - opened AS duration"
    )
    report = Report(spark, resolve_output_folder(spark, output, "review_times"))
    report.write({"review-times": Export(times_df, order=["id"])}, export_format)
    return report.read("review-times").drop("position")
