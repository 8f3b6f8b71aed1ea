"""Data quality checks on crawler output: invalid timestamps, stale statuses, duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, expr, lit, when

from forgelens.functions.times import days_between, truncate_to_month, to_utc
from forgelens.operators.joins import lookup_join
from forgelens.plans.commits import unique_commits
from forgelens.plans.reviews import complete_events, reviews
from forgelens.plans.scope import PerCommunity
from forgelens.sources import SourceLike, open_source

# Valid UTC offsets range from -12 to +14 hours and are multiples of 15 minutes.
_INVALID_OFFSET_EXPR = "{0} NOT BETWEEN -12 * 3600 AND 14 * 3600 OR {0} % 900 != 0"
# A date in or before 1970 (the Unix epoch) indicates an unset system clock.
_UNSET_CLOCK_EXPR = "year({0}) <= 1970"

LOOKBACK_DAYS = [1, 7, 30, 90, 365]


def check_commit_clocks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return commit log rows with invalid timestamps, listing the failed checks in ``problems``.

    Dashboards do not validate timestamps, so these commits appear with a 1970 date, an invalid
    time zone, or a commit date earlier than their author date.
    """

    def any_date_matches(template: str, suffix: str = "") -> str:
        return " OR ".join(
            template.format(name + suffix) for name in ("author_date", "commit_date")
        )

    authored_utc = to_utc("author_date", "author_date_tz")
    committed_utc = to_utc("commit_date", "commit_date_tz")
    checks = {
        "no_date": expr(any_date_matches("{0} IS NULL")),
        "no_offset": expr(any_date_matches("{0} IS NULL", "_tz")),
        "odd_offset": expr(any_date_matches(_INVALID_OFFSET_EXPR, "_tz")),
        "unset_clock": expr(any_date_matches(_UNSET_CLOCK_EXPR)),
        "landed_before_written": committed_utc < authored_utc,
    }
    problems = concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    )
    log_df = open_source(spark, source).table("scmlog")
    return log_df.select("id", "repository_id", problems.alias("problems")).filter(
        "problems != ''"
    )


def refresh_lookback_misses(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report how many commits ``refresh_commits`` would miss per community and lookback window.

    A refresh filters by author date, so it misses commits whose author-to-commit lag exceeds the
    window. For each ``lookback_days`` value, ``missed`` counts these late-arriving commits out of
    the dated ``commits`` in the community's commit table, across all branches.
    """
    commits = unique_commits(
        open_source(spark, source), all_branches=True, dashboard=PerCommunity()
    )
    lag_days = days_between("author_date", "commit_date").alias("days")
    grouped_by_lag = commits.groupBy(col("dashboard").alias("community"), lag_days)
    return (
        grouped_by_lag.count()
        .dropna()
        .withColumn("lookback_days", explode(lit(LOOKBACK_DAYS)))
        .groupBy("community", "lookback_days")
        .agg(
            expr("sum(count) AS commits"),
            expr("sum(if(days >= lookback_days, count, 0)) AS missed"),
        )
        .withColumn("share", expr("missed / commits"))
    )


def check_review_status(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return issues that need recrawling because their status contradicts their change history.

    ``expected`` is derived from the latest merge, abandon or restore event and defaults to
    ``OPEN``. Issues without any timestamped event are skipped.
    """
    source = open_source(spark, source)
    is_transition = (
        "field = 'status' AND new_value IN ('MERGED', 'ABANDONED', 'RESTORED')"
    )
    last_transition = (
        f"max_by(new_value, struct(changed_on, id)) FILTER (WHERE {is_transition})"
    )
    expected_statuses = (
        source.table("review_changes")
        .filter("changed_on IS NOT NULL")
        .groupBy("issue_id")
        .agg(
            expr(
                f"coalesce(nullif({last_transition}, 'RESTORED'), 'OPEN') AS expected"
            ),
            F.max("changed_on").alias("last_event"),
        )
    )
    issues = source.table("issues").selectExpr("id AS issue_id", "tracker_id", "status")
    return issues.join(expected_statuses, "issue_id").filter(
        "if(status IN ('NEW', 'DRAFT'), 'OPEN', status) IS DISTINCT FROM expected"
    )


def refetched_review_events(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count duplicate events that were refetched under a new id, per tracker and month.

    The event table keeps these duplicates, so ``copies`` is the amount its charts overcount by.
    Only rows in that table are counted, which excludes uploads, unmapped actors and rejected
    events. Issues without a tracker are included.
    """
    source = open_source(spark, source)
    dashboard_events = complete_events(source, reviews(source, profiles=False))
    changes = source.table("review_changes").join(dashboard_events, "id", "semi")
    event_counts = changes.groupBy(*changes.drop("id").columns).count()
    issue_trackers = source.table("issues").selectExpr("id AS issue_id", "tracker_id")
    return (
        lookup_join(event_counts, issue_trackers, "issue_id")
        .groupBy("tracker_id", truncate_to_month("changed_on").alias("month"))
        .agg(count("*").alias("events"), expr("sum(count - 1) AS copies"))
    )
