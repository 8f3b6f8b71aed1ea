"""Build the dashboard tables and store them.

Jobs with an ``output`` overwrite their tables in the store at that path and return the main table
as stored. If it is omitted, they write to a new folder inside the session's shared folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from forgelens.functions.times import TimestampLike, parse_moment
from forgelens.operators.nulls import with_null_column_names
from forgelens.plans import commits, identity, reviews
from forgelens.plans.repos import repos
from forgelens.plans.scope import DEFAULT_DASHBOARD
from forgelens.session import map_concurrently
from forgelens.sinks.store import Transaction, open_job_store, save_table
from forgelens.sources import SourceLike, open_source

log = logging.getLogger(__name__)


def commit_table(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    all_branches: bool = True,
    since: TimestampLike | None = None,
    keep_unaffiliated: bool = False,
    dashboard: str = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Write ``commits``: one row per hash, with author, employer, repository, project and size.

    This table backs every commit chart. ``since`` is a lower bound on the local author date. All
    filters apply before deduplication by hash. The options are saved in the store's notes as
    ``commit_options``, so that later refreshes reuse them.
    """
    options = {
        "all_branches": all_branches,
        "since": since and parse_moment(since).isoformat(),
        "keep_unaffiliated": keep_unaffiliated,
        "dashboard": dashboard,
    }
    commits_df = commits.wide_commits(open_source(spark, source), **options)
    with open_job_store(spark, output, "commits").update() as txn:
        txn.notes["commit_options"] = options
        return txn.replace("commits", commits_df, key="id")


def master_commit_table(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write the commit table for master only, excluding backports and feature branches."""
    return commit_table(spark, source, output, all_branches=False)


def commits_keep_unaffiliated(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write the commit table, attributing commits made between enrollments to ``Unknown``.

    By default such commits are dropped, which hides work wherever enrollments have gaps.
    """
    return commit_table(spark, source, output, keep_unaffiliated=True)


def repo_table(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write ``repos``, assigning each repository to exactly one project.

    Unassigned repositories are ``Unclassified``. If the source has no assignment table, all
    repositories belong to the project ``Top level``.
    """
    return save_table(repos(open_source(spark, source)), output, "repos", key="repo_id")


def packed_commits(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    all_branches: bool = False,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Write ``packed_commits``, small enough for a browser, and their text as ``messages``.

    Foreign keys reference the results of ``commit_persons``, ``commit_orgs`` and ``repo_table``.
    """
    commits_df, persons_df = commits.commits_and_authors(
        open_source(spark, source), all_branches=all_branches, since=since
    )
    tables = {
        "packed_commits": commits.pack_commits(commits_df, persons_df),
        "messages": commits.commit_messages(commits_df),
    }
    with open_job_store(spark, output, "packed_commits").update() as txn:
        stored_tables = map_concurrently(
            spark, lambda name: txn.replace(name, tables[name], "id"), tables
        )
    return stored_tables["packed_commits"]


def commit_messages(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the hash and message excerpt of each commit on master, as shown in a commit list."""
    return commits.commit_messages(commits.unique_commits(open_source(spark, source)))


def commit_persons(
    spark: SparkSession,
    source: SourceLike,
    *,
    all_branches: bool = False,
    since: TimestampLike | None = None,
) -> DataFrame:
    """List the commit authors with the zero-based ids that packed commits reference."""
    source = open_source(spark, source)
    return commits.numbered_authors(source, all_branches=all_branches, since=since)


def commit_orgs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the employers that a dashboard can filter by: those with commits, and ``Unknown``."""
    return commits.active_orgs(open_source(spark, source))


def review_table(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    dashboard: str = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Write ``reviews``: one row per review number, with its submitter, time open and patchsets.

    Open reviews are measured up to the latest crawl. That time is logged and saved in the store's
    notes as ``retrieved_on``, because it determines their ``closed`` and ``timeopen`` values.
    """
    source = open_source(spark, source)
    reviews_df = reviews.reviews(source, dashboard)
    retrieved_on = reviews.retrieval_time(source).first().retrieved_on
    log.info("open reviews are measured up to %s", retrieved_on)
    with open_job_store(spark, output, "reviews").update() as txn:
        txn.notes["retrieved_on"] = retrieved_on and retrieved_on.isoformat()
        return txn.replace("reviews", reviews_df, key="id")


def review_event_table(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    dashboard: str = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Write ``review_events``: votes and status changes, enriched with their actor and review.

    Charts require every column, so events with nulls are routed to ``rejected_events`` instead.
    Both tables are produced in a single pass and a single write.
    """
    source = open_source(spark, source)
    events_df = reviews.all_events(
        source, reviews.reviews(source, dashboard), dashboard
    )
    with open_job_store(spark, output, "review_events").update() as txn:
        store_events(txn, events_df)
    log.info("rows stored: %s", txn.written)
    return txn.read("review_events")


def store_events(txn: Transaction, events_df: DataFrame) -> None:
    """Overwrite ``review_events`` with the complete rows and ``rejected_events`` with the rest."""
    table_columns = {
        "review_events": events_df.columns,
        "rejected_events": [*events_df.columns, "missing"],
    }
    destination = expr("if(missing = '', 'review_events', 'rejected_events')")
    txn.drop(*table_columns)
    txn.route(with_null_column_names(events_df), destination, table_columns, key="id")


def review_submitters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the known persons who have submitted a review, under any of their accounts."""
    source = open_source(spark, source)
    return identity.distinct_owner_profiles(
        source.table("issues"), source, "submitted_by"
    )


def event_actors(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the known persons with any review activity, including uploads."""
    source = open_source(spark, source)
    return identity.distinct_owner_profiles(
        source.table("review_changes"), source, "changed_by"
    )
