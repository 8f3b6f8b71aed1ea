"""Deduplicated commits, attributed to an author and to their employer at commit time.

A commit log row is included in a dashboard if its author is a known person, it touches a file on
a selected branch, and it was committed during one of the author's enrollments (or the author has
none). The remaining rows are deduplicated by hash, keeping the lowest id.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, lit, when

from forgelens.functions.text import TextCollation, extract_excerpt
from forgelens.functions.times import (
    ColumnLike,
    TimestampLike,
    timestamp_ntz_literal,
    to_utc,
    tz_offset_hours,
)
from forgelens.operators.frames import create_literal_df, union_all
from forgelens.operators.joins import lookup_join, left_join_one_to_many
from forgelens.operators.ordered import SortedRows
from forgelens.operators.periods import join_periods, filter_matched_periods
from forgelens.operators.ranges import Ranges
from forgelens.operators.ranking import deduplicate_wide_rows, first_per_group
from forgelens.plans import identity
from forgelens.plans.repos import with_repo
from forgelens.plans.scope import DEFAULT_DASHBOARD, PerCommunity, Scope, tag_dashboard
from forgelens.session import run_concurrently
from forgelens.sources import Source
from forgelens.sources.keys import get_local_key_name
from forgelens.sources.schemas import ATTRIBUTION_TABLES, COMMIT_TABLES
from forgelens.workspace import materialize

MAIN_BRANCH = "master"
# Placeholder organization for commits without a known employer.
UNKNOWN_ORG = {"org_id": 0, "org_name": "Unknown"}

# The columns of the commit table, in order.
COMMIT_COLUMNS = (
    "id",
    "author_date",
    "commit_date",
    "utc_author",
    "utc_commit",
    "message",
    "hash",
    "tz",
    "author_uuid",
    "author_name",
    "bot",
    "added",
    "removed",
    "org_id",
    "org_name",
    "repo_id",
    "repo_name",
    "project_id",
    "project_name",
    "branch_name",
    "dashboard",
)


def commit_log(source: Source, since: TimestampLike | None = None) -> DataFrame:
    """Return the commit log, optionally filtered to local author dates at or after ``since``."""
    log_df = source.table("scmlog")
    return (
        log_df
        if since is None
        else log_df.filter(col("author_date") >= timestamp_ntz_literal(since))
    )


def restrict_source(source: Source, log_df: DataFrame, id_ranges: Ranges) -> Source:
    """Restrict the source to the commits in ``log_df``, whose ids must lie within ``id_ranges``.

    The range filter prunes files when scanning actions and line counts, and only the actions of
    these commits are aggregated, so the cost scales with the size of the subset.
    """
    commit_ids = log_df.selectExpr("id AS commit_id")
    in_range = id_ranges.hold(get_local_key_name(commit_ids, "commit_id"))
    return source.with_tables(
        scmlog=log_df,
        actions=lookup_join(
            source.table("actions").filter(in_range), commit_ids, "commit_id", "semi"
        ),
        commits_lines=source.table("commits_lines").filter(in_range),
    )


def deduplicate_by_hash(log_df: DataFrame) -> DataFrame:
    """Keep the lowest-id row per hash, regardless of branch or author. Null hashes are dropped."""
    return first_per_group(log_df.filter("rev IS NOT NULL"), "rev", ["id"])


def commit_branches(source: Source, all_branches: bool) -> DataFrame:
    """Return ``id`` and minimum ``branch_name`` for commits touching a file on a selected branch.

    Actions are pre-aggregated to one row per commit before the join with the commit log.
    """
    landings = source.landings().filter(_branch_filter(source, all_branches))
    return landings.groupBy("id").agg(_lowest_branch(source, all_branches))


def _branch_filter(source: Source, all_branches: bool) -> Column:
    return (
        col("on_record")
        if all_branches
        else source.text_rules.is_any("name", MAIN_BRANCH)
    )


def _lowest_branch(source: Source, all_branches: bool) -> Column:
    """Aggregate the minimum branch name. If only one name is possible, a literal avoids a sort."""
    if all_branches or source.text_rules is TextCollation.LOOSE:
        return F.min(when(_branch_filter(source, all_branches), col("name"))).alias(
            "branch_name"
        )
    return lit(MAIN_BRANCH).alias("branch_name")


def with_author(
    log_df: DataFrame, source: Source, keep_unaffiliated: bool = False
) -> DataFrame:
    """Join commit log rows to their author's profile and candidate employers.

    Overlapping enrollments produce multiple rows per commit; rank them by ``employer_preference``.
    With ``keep_unaffiliated``, each commit also gets a fallback row without an employer.
    """
    authors = identity.profiles(source)
    employments = identity.employments(source)
    is_skewed = identity.has_skewed_employments(source)
    # In both cases, an author with no enrollments gets a null-start period, which always matches.
    if is_skewed:
        join_key = "uuid"
        log_df = identity.with_person(log_df, source, "author_id")
        periods = left_join_one_to_many(authors, employments, "uuid")
    else:
        # Replicate each person's few periods across their accounts to avoid a shuffle of the log.
        join_key = "author_id"
        authors = identity.account_profiles(source, "author_id", "inner")
        periods = lookup_join(authors, employments, "uuid", "left")
    periods = periods.withColumn("last_choice", lit(False))
    if keep_unaffiliated:
        periods = union_all([periods, authors.withColumn("last_choice", lit(True))])
    attributed_df = join_periods(
        log_df,
        periods,
        join_key,
        "commit_date",
        preference=employer_preference(),
        crowded=is_skewed,
    )
    return attributed_df.withColumnsRenamed(
        {"uuid": "author_uuid", "name": "author_name"}
    )


def employer_preference() -> list[ColumnLike]:
    """Return the sort order for a commit's candidate employers, lowest organization id first."""
    return ["last_choice", asc_nulls_last("org_id"), asc_nulls_last("org_name")]


def unique_commits(
    source: Source,
    *,
    all_branches: bool = False,
    since: TimestampLike | None = None,
    keep_unaffiliated: bool = False,
    dashboard: Scope = DEFAULT_DASHBOARD,
    line_counts: bool = False,
    sift: bool = False,
) -> DataFrame:
    """Return one row per dashboard and hash, with author and employer but no repository details.

    Messages are truncated to an excerpt at scan time. The two joins on commit id run first and
    share a shuffle; a second shuffle joins author and employer, and a third deduplicates.
    With ``sift``, duplicate hashes are found eagerly and only their rows enter the third shuffle.
    """
    source.require(*ATTRIBUTION_TABLES)
    log_df = _select_commit_fields(commit_log(source, since), source, dashboard)
    branch_commits = log_df.join(commit_branches(source, all_branches), "id")
    return _deduplicate_commits(
        branch_commits, source, keep_unaffiliated, line_counts, log_df if sift else None
    )


def _select_commit_fields(
    log_df: DataFrame, source: Source, dashboard: Scope
) -> DataFrame:
    return _with_dashboard(log_df, source, dashboard).select(
        "id",
        "author_id",
        "author_date",
        "commit_date",
        to_utc("author_date", "author_date_tz").alias("utc_author"),
        to_utc("commit_date", "commit_date_tz").alias("utc_commit"),
        extract_excerpt("message").alias("message"),
        col("rev").alias("hash"),
        tz_offset_hours("author_date_tz").alias("tz"),
        col("repository_id").alias("repo_id"),
        "dashboard",
    )


def _deduplicate_commits(
    commits: DataFrame,
    source: Source,
    keep_unaffiliated: bool,
    line_counts: bool,
    log_df: DataFrame | None = None,
) -> DataFrame:
    if line_counts:
        lines = source.table("commits_lines").withColumnRenamed("commit_id", "id")
        commits = commits.join(lines, "id", "left")
    candidates = with_author(commits, source, keep_unaffiliated)
    dedup_keys = [source.text_rules.key("hash"), "dashboard"]
    return (
        deduplicate_wide_rows(
            candidates,
            dedup_keys,
            ["id", *employer_preference()],
            log_df,
            ["id", "author_id"],
        )
        .drop("author_id", "last_choice", "valid_from", "valid_to")
        .fillna(UNKNOWN_ORG)
    )


def wide_commits(
    source: Source,
    *,
    all_branches: bool = False,
    since: TimestampLike | None = None,
    keep_unaffiliated: bool = False,
    dashboard: Scope = DEFAULT_DASHBOARD,
    sift: bool = False,
) -> DataFrame:
    """Build the full commit table: ``unique_commits`` with line counts, repository and project."""
    commits = unique_commits(
        source.require(*COMMIT_TABLES),
        all_branches=all_branches,
        since=since,
        keep_unaffiliated=keep_unaffiliated,
        dashboard=dashboard,
        line_counts=True,
        sift=sift,
    )
    return with_repo(commits, source).selectExpr(*COMMIT_COLUMNS)


def commit_authors(
    source: Source,
    *,
    all_branches: bool = False,
    since: TimestampLike | None = None,
    dashboard: Scope = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Return the profiles of commit authors per dashboard, regardless of enrollment dates.

    With ``all_branches``, any action qualifies a commit, even one on an unknown branch.
    """
    if all_branches:
        commit_ids = source.table("actions").selectExpr("commit_id AS id").distinct()
    else:
        commit_ids = commit_branches(source, all_branches=False)
    log_df = _with_dashboard(commit_log(source, since), source, dashboard).join(
        commit_ids, "id", "semi"
    )
    return identity.distinct_owner_profiles(log_df, source, "author_id", "dashboard")


def numbered_authors(
    source: Source, *, all_branches: bool = False, since: TimestampLike | None = None
) -> DataFrame:
    """Return the ``commit_authors`` of the whole source with sequential ids."""
    return number_persons(
        commit_authors(source, all_branches=all_branches, since=since)
    )


def number_persons(persons: DataFrame, per_dashboard: bool = False) -> DataFrame:
    """Assign profiles a zero-based ``id`` in ``uuid`` order. Ids are not stable across exports."""
    if per_dashboard:
        numbered = SortedRows.of(persons, ["dashboard"], ["uuid"]).with_running_total(
            lit(1)
        )
        return numbered.rows.selectExpr(
            "uuid", "name", "bot", "before AS id", "dashboard"
        )
    profiles = persons.select("uuid", "name", "bot")
    return SortedRows.of(profiles, by=[], order=["uuid"]).with_position("id").rows


class CommitStar(NamedTuple):
    """The results of ``unique_commits``, ``commit_authors`` and ``committing_orgs``."""

    commits: DataFrame
    authors: DataFrame
    orgs: DataFrame


def commit_star(
    source: Source,
    *,
    all_branches: bool = False,
    since: TimestampLike | None = None,
    dashboard: Scope = DEFAULT_DASHBOARD,
    line_counts: bool = False,
) -> CommitStar:
    """Build commits, authors and organizations, scanning the log and the actions once each.

    The outputs need different branch and date filters, so the log is materialized with flags.
    Rows before ``since`` are only needed for organizations, so their message and hash are nulled.
    """
    source.require(*ATTRIBUTION_TABLES)
    branch_flags = (
        source.landings()
        .groupBy("id")
        .agg(
            bool_or("on_record").alias("on_record"),
            bool_or(_branch_filter(source, all_branches)).alias("wanted"),
            _lowest_branch(source, all_branches),
        )
    )
    is_recent = (
        lit(True)
        if since is None
        else col("author_date") >= timestamp_ntz_literal(since)
    )
    text_columns = {name: when(is_recent, col(name)) for name in ("message", "hash")}
    projected_df = _select_commit_fields(
        commit_log(source), source, dashboard
    ).withColumns(text_columns)
    log_df = materialize(projected_df.join(branch_flags, "id"))
    recent_commits = log_df.filter(is_recent)
    branch_commits = recent_commits.filter("wanted").drop("on_record", "wanted")
    author_commits = recent_commits if all_branches else branch_commits
    return CommitStar(
        _deduplicate_commits(branch_commits, source, False, line_counts),
        identity.distinct_owner_profiles(
            author_commits, source, "author_id", "dashboard"
        ),
        _distinct_employers(log_df.filter("on_record"), source),
    )


def commits_and_authors(
    source: Source, *, all_branches: bool = False, since: TimestampLike | None = None
) -> list[DataFrame]:
    """Compute ``unique_commits`` and ``numbered_authors`` concurrently, materialized for reuse."""
    source.require(*ATTRIBUTION_TABLES)
    return run_concurrently(
        source.spark,
        lambda: materialize(
            unique_commits(source, all_branches=all_branches, since=since)
        ),
        lambda: numbered_authors(source, all_branches=all_branches, since=since),
    )


def active_orgs(source: Source) -> DataFrame:
    """Return the organizations listed on a dashboard that covers the whole source."""
    return with_unknown_org(committing_orgs(source))


def committing_orgs(source: Source, dashboard: Scope = DEFAULT_DASHBOARD) -> DataFrame:
    """Return the organizations whose members committed while enrolled, per dashboard.

    Includes duplicate commits, all known branches and all overlapping enrollments, so the result
    is valid for any branch or date options.
    """
    log_df = _with_dashboard(commit_log(source), source, dashboard)
    branch_commits = log_df.join(
        commit_branches(source, all_branches=True), "id", "semi"
    )
    return _distinct_employers(branch_commits, source)


def _distinct_employers(commits: DataFrame, source: Source) -> DataFrame:
    authors = identity.account_profiles(source, "author_id", "inner")
    matched_periods = filter_matched_periods(
        lookup_join(commits, authors, "author_id").select(
            "uuid", "commit_date", "dashboard"
        ),
        identity.employments(source).dropna(subset=list(UNKNOWN_ORG)),
        on="uuid",
        at="commit_date",
        crowded=identity.has_skewed_employments(source),
    )
    return matched_periods.select(*UNKNOWN_ORG, "dashboard").distinct()


def with_unknown_org(orgs: DataFrame, dashboards: DataFrame | None = None) -> DataFrame:
    """Add the placeholder organization for unaffiliated commits, once or per ``dashboard``."""
    if dashboards is not None:
        placeholder_columns = {name: lit(value) for name, value in UNKNOWN_ORG.items()}
        return union_all(
            [orgs, dashboards.select("dashboard").withColumns(placeholder_columns)]
        )
    known_orgs = orgs.select(*UNKNOWN_ORG)
    return union_all(
        [
            create_literal_df(
                orgs.sparkSession, [UNKNOWN_ORG.values()], known_orgs.schema
            ),
            known_orgs,
        ]
    )


def pack_commits(commits: DataFrame, persons: DataFrame) -> DataFrame:
    """Build a compact commit fact table with foreign keys to persons, organizations and repos.

    The ``dashboard`` column is kept if person ids are assigned per dashboard.
    """
    scope_columns = ["dashboard"] if "dashboard" in persons.columns else []
    author_ids = persons.selectExpr(
        "uuid AS author_uuid", "id AS author", *scope_columns
    )
    return lookup_join(
        commits, author_ids, ["author_uuid", *scope_columns], "left"
    ).selectExpr(
        "id",
        "author_date AS date",
        "author",
        "org_id AS org",
        "repo_id AS repo",
        "tz",
        *scope_columns,
    )


def commit_messages(commits: DataFrame) -> DataFrame:
    """Select the message and hash of each commit, which ``pack_commits`` omits."""
    return commits.select("id", "message", "hash")


def _with_dashboard(log_df: DataFrame, source: Source, dashboard: Scope) -> DataFrame:
    if not isinstance(dashboard, PerCommunity):
        return tag_dashboard(log_df, dashboard)
    repositories = tag_dashboard(source.table("repositories"), dashboard)
    return lookup_join(
        log_df,
        repositories.selectExpr("id AS repository_id", "dashboard"),
        "repository_id",
    )
