"""Organization analytics: commit shares, employer changes and enrollment data quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from forgelens.analytics._inputs import HUMAN_AUTHOR_FILTER, load_commits
from forgelens.functions.changes import is_scored_vote
from forgelens.functions.text import format_author_label
from forgelens.functions.times import truncate_to_quarter
from forgelens.operators.joins import lookup_join
from forgelens.operators.ordered import SortedRows
from forgelens.operators.periods import join_periods
from forgelens.plans.identity import employments, has_skewed_employments, with_person
from forgelens.plans.reviews import issue_submitters
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import materialize


def author_org_labels(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build a dashboard legend label for each author and organization they committed for."""
    return build_author_labels(load_commits(spark, source))


def build_author_labels(commits: DataFrame) -> DataFrame:
    """Return the label, commit count and commit date range for each author and organization."""
    label = format_author_label("author_name", "org_name").alias("label")
    return commits.groupBy("author_uuid", "org_id", "org_name", label).agg(
        count("*").alias("commits"),
        F.min("commit_date").alias("first_commit"),
        F.max("commit_date").alias("last_commit"),
    )


def quarterly_org_share(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank organizations by their share of each quarter's non-bot commits."""
    return compute_org_shares(load_commits(spark, source))


def compute_org_shares(commits: DataFrame) -> DataFrame:
    """Compute commit share and rank per quarter and organization name. Ties share a ``place``.

    Ranks come from a commit-count histogram, so no single task processes an entire quarter's rows.
    """
    totals = materialize(
        commits.filter(f"author_date IS NOT NULL AND {HUMAN_AUTHOR_FILTER}")
        .groupBy(truncate_to_quarter("author_date").alias("quarter"), "org_name")
        .agg(
            count("*").alias("commits"), count_distinct("author_uuid").alias("authors")
        )
    )
    quarter_window = Window.partitionBy("quarter")
    cumulative_org_count = F.sum("count").over(quarter_window.orderBy(desc("commits")))
    rankings = (
        totals.groupBy("quarter", "commits")
        .count()
        .select(
            "quarter",
            "commits",
            (col("commits") / expr("sum(commits * count)").over(quarter_window)).alias(
                "share"
            ),
            (cumulative_org_count - col("count") + 1).alias("place"),
        )
    )
    prev_quarter_totals = totals.selectExpr(
        "add_months(quarter, 3) AS quarter", "org_name", "commits AS earlier"
    )
    return (
        lookup_join(totals, rankings, ["quarter", "commits"])
        .join(prev_quarter_totals, ["quarter", "org_name"], "left")
        .selectExpr(
            *totals.columns,
            "share",
            "place",
            "commits - coalesce(earlier, 0) AS commits_change",
        )
    )


def organization_moves(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count employer changes between each author's consecutive commits."""
    return count_org_transitions(load_commits(spark, source))


def count_org_transitions(commits: DataFrame) -> DataFrame:
    """Count transitions per pair of previous and new employer, ignoring unaffiliated commits."""
    affiliated = commits.filter(
        f"utc_commit IS NOT NULL AND org_id != 0 AND {HUMAN_AUTHOR_FILTER}"
    )
    sorted_commits = SortedRows.of(
        affiliated.select("author_uuid", "utc_commit", "id", "org_id"),
        by=["author_uuid"],
        order=["utc_commit", "id"],
    )
    return (
        sorted_commits.with_previous("org_id")
        .rows.filter("previous.org_id != org_id")
        .groupBy(expr("previous.org_id AS from_org_id"), expr("org_id AS to_org_id"))
        .agg(
            count("*").alias("moves"),
            count_distinct("author_uuid").alias("persons"),
            F.min("utc_commit").alias("first_move"),
            F.max("utc_commit").alias("last_move"),
        )
    )


def enrollment_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report gaps and overlaps in employment records, with the number of affected commits.

    Commits in a ``gap`` are omitted from the dashboard; in an ``overlap`` the employer is ambiguous.
    """
    source = open_source(spark, source)
    conflicts = materialize(
        find_enrollment_gaps_and_overlaps(source.table("enrollments"))
    )
    affected_commits = join_periods(
        with_person(source.table("scmlog"), source, "author_id"),
        conflicts.selectExpr("uuid", "from_date AS valid_from", "to_date AS valid_to"),
        on="uuid",
        at="commit_date",
        preference=["valid_from"],
        crowded=has_skewed_employments(source),
    )
    commit_counts = affected_commits.groupBy(
        "uuid", col("valid_from").alias("from_date")
    ).agg(count_distinct("rev").alias("commits"))
    return conflicts.join(commit_counts, ["uuid", "from_date"], "left").selectExpr(
        *conflicts.columns, "coalesce(commits, 0) AS commits"
    )


def find_enrollment_gaps_and_overlaps(enrollments: DataFrame) -> DataFrame:
    """Find the maximal intervals in each person's history with no employer or multiple employers.

    Uses two sweep-line passes: the first merges a person's intervals per employer, and the second
    counts concurrent employers. Intervals with null or reversed bounds are ignored.
    """
    bounds = enrollments.filter("start_date < end_date").selectExpr(
        "uuid", "organization_id", "stack(2, start_date, 1, end_date, -1) AS (at, step)"
    )
    org_deltas = _find_running_sum_changes(
        bounds, ["uuid", "organization_id"], cap=1
    ).selectExpr("uuid", "at", "after - before AS step")
    change_points = SortedRows.of(
        _find_running_sum_changes(org_deltas, ["uuid"], cap=2),
        by=["uuid"],
        order=["at"],
    )
    return (
        change_points.with_previous("at")
        .rows.filter("previous IS NOT NULL AND before != 1")
        .selectExpr(
            "uuid",
            "if(before = 0, 'gap', 'overlap') AS kind",
            "previous.at AS from_date",
            "at AS to_date",
        )
    )


def _find_running_sum_changes(
    deltas: DataFrame, keys: list[str], cap: int
) -> DataFrame:
    """Find the timestamps where each group's running sum of ``step``, capped at ``cap``, changes."""
    net_deltas = deltas.groupBy(*keys, "at").agg(F.sum("step").alias("step"))
    running_totals = (
        SortedRows.of(net_deltas, keys, ["at"]).with_running_total("step").rows
    )
    capped_totals = running_totals.selectExpr(
        *keys,
        "at",
        f"least(before, {cap}) AS before",
        f"least(before + step, {cap}) AS after",
    )
    return capped_totals.filter("before != after")


def cross_org_review_matrix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count total and positive votes for each pair of reviewer and submitter organizations.

    Voter and submitter are each attributed to their employer at the time of the vote, or to
    organization 0 if they had none. Self-votes and duplicate votes are excluded.
    """
    source = open_source(spark, source)
    events = (
        source.table("review_changes")
        .filter(is_scored_vote())
        .dropna(subset="changed_on")
    )
    submitters = issue_submitters(source).select("issue_id", "submitter")
    votes = with_person(
        lookup_join(events, submitters, "issue_id"), source, "changed_by", "voter"
    )
    participants = votes.filter("voter != submitter").selectExpr(
        "*", "explode(array(voter, submitter)) AS uuid"
    )
    participants_with_org = join_periods(
        participants,
        employments(source).dropna(subset="org_id"),
        on="uuid",
        at="changed_on",
        preference=["org_id"],
        crowded=has_skewed_employments(source),
        how="left",
    )
    # A single aggregation merges the voter and submitter rows and deduplicates the votes.
    distinct_votes = participants_with_org.groupBy(
        "issue_id", "old_value", "new_value", "changed_by", "changed_on", "voter"
    ).agg(
        expr("coalesce(min(org_id) FILTER (WHERE uuid = voter), 0) AS reviewer_org_id"),
        expr(
            "coalesce(min(org_id) FILTER (WHERE uuid != voter), 0) AS submitter_org_id"
        ),
    )
    return distinct_votes.groupBy("reviewer_org_id", "submitter_org_id").agg(
        expr("count(*) AS votes"),
        expr("count_if(new_value IN ('1', '2')) AS positive_votes"),
        expr("count(DISTINCT issue_id) AS reviews"),
        expr("count(DISTINCT voter) AS reviewers"),
    )
