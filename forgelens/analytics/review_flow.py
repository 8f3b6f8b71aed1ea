"""Review throughput, backlog and wait time metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, product, when

from forgelens.analytics._inputs import HUMAN_AUTHOR_FILTER, load_reviews
from forgelens.functions.changes import (
    is_review_closing,
    is_code_review,
    is_negative_vote,
    is_upload,
)
from forgelens.functions.times import days_between, truncate_to_month, seconds_between
from forgelens.operators.joins import lookup_join
from forgelens.operators.ordered import SortedRows
from forgelens.plans.identity import account_profiles, with_person
from forgelens.plans.reviews import activity, first_uploads, issue_submitters
from forgelens.sinks.store import save_table
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import materialize

STALE_DAYS = 30
_CLOSED_REVIEW_FILTER = "status IN ('MERGED', 'ABANDONED')"


def monthly_review_outcomes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count closed reviews per project and month, with time to merge and patchsets per merge."""
    return aggregate_outcomes_by_month(load_reviews(spark, source))


def aggregate_outcomes_by_month(reviews: DataFrame) -> DataFrame:
    """Aggregate closed reviews to one row per project and closing month.

    The exact median keeps one counter per distinct value, and values are whole days, so its
    aggregation buffer stays small regardless of how many reviews a project has.
    """
    return (
        reviews.filter(
            f"project IS NOT NULL AND timeopen >= 0 AND {_CLOSED_REVIEW_FILTER}"
        )
        .groupBy("project", truncate_to_month("closed").alias("month"))
        .agg(
            expr("count_if(status = 'MERGED') AS merged"),
            expr("count_if(status = 'ABANDONED') AS abandoned"),
            expr("count(DISTINCT uuid) AS submitters"),
            expr("median(if(status = 'MERGED', timeopen, NULL)) AS median_days"),
            expr("avg(if(status = 'MERGED', patchsets, NULL)) AS mean_patchsets"),
        )
    )


def weekly_review_backlog(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each project's backlog of open reviews as of the start of every week."""
    return compute_weekly_backlog(load_reviews(spark, source))


def compute_weekly_backlog(reviews: DataFrame) -> DataFrame:
    """Return one row per project and week in which any review was open on Monday at 00:00.

    Each review is exploded into the Mondays it spans, which avoids a join with a calendar table.
    """
    one_microsecond = "INTERVAL 1 MICROSECOND"
    open_periods = reviews.filter("project IS NOT NULL AND opened < closed").selectExpr(
        "project",
        "uuid",
        "opened",
        f"next_day(date(opened - {one_microsecond}), 'Monday') AS first_monday",
        f"date(closed - {one_microsecond}) AS last_day",
    )
    first_monday_start = col("first_monday").cast("timestamp_ntz")
    review_weeks = (
        open_periods.filter("first_monday <= last_day")
        .withColumn("first_age", days_between("opened", first_monday_start))
        .withColumn(
            "later", expr("explode(sequence(0, datediff(last_day, first_monday), 7))")
        )
    )
    return review_weeks.groupBy(
        "project", expr("date_add(first_monday, later) AS week")
    ).agg(
        expr("count(*) AS open_reviews"),
        expr("count(DISTINCT uuid) AS submitters"),
        expr("max(first_age + later) AS oldest_days"),
        expr(f"count_if(first_age + later >= {STALE_DAYS}) AS stale_reviews"),
    )


def review_survival_curve(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate, per project, the probability that a review is still open after N days.

    Averaging only closed reviews underestimates review time, since the slowest are still open.
    """
    return compute_survival_curve(load_reviews(spark, source))


def compute_survival_curve(reviews: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve per project, right-censoring open reviews at their current age."""
    project_window = Window.partitionBy("project")
    at_risk = expr("sum(ended + censored)").over(project_window.orderBy(desc("days")))
    survival_probability = product(expr("1 - ended / at_risk")).over(
        project_window.orderBy("days")
    )
    return (
        reviews.filter("project IS NOT NULL AND timeopen >= 0")
        .groupBy("project", col("timeopen").alias("days"))
        .agg(
            expr(f"count_if({_CLOSED_REVIEW_FILTER}) AS ended"),
            expr(f"count_if(({_CLOSED_REVIEW_FILTER}) IS NOT TRUE) AS censored"),
        )
        .select("project", "days", at_risk.alias("at_risk"), "ended", "censored")
        .withColumn("still_open", survival_probability)
    )


def review_first_response(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure the time from each review's first upload to the first code review by another human."""
    source = open_source(spark, source)
    changes = source.table("review_changes")
    submitters = issue_submitters(source).select("issue_id", "submitter")
    uploads = materialize(
        first_uploads(changes, "issue_id").join(submitters, "issue_id")
    )
    human_accounts = account_profiles(source, "changed_by", "left").filter(
        HUMAN_AUTHOR_FILTER
    )
    first_responses = (
        lookup_join(
            lookup_join(changes.filter(is_code_review()), human_accounts, "changed_by"),
            uploads,
            "issue_id",
        )
        .filter("changed_on >= first_upload AND uuid IS DISTINCT FROM submitter")
        .groupBy("issue_id")
        .agg(
            expr(
                "min(struct(changed_on AS responded_on, id, uuid AS responder)) AS first"
            )
        )
    )
    return uploads.join(first_responses, "issue_id", "left").select(
        "issue_id",
        "first_upload",
        "first.responded_on",
        "first.responder",
        seconds_between("first_upload", "first.responded_on").alias("wait_seconds"),
    )


def review_waiting_split(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Split each review's wait time between reviewers and submitter to identify the bottleneck.

    Time after an upload is attributed to the reviewers, time after a negative vote to the submitter,
    and time after closing to neither. An upload that follows a negative vote counts as rework.
    """
    event_type = (
        when(is_upload(), "upload")
        .when(is_negative_vote(), "objection")
        .when(is_review_closing(), "closing")
    )
    changes = open_source(spark, source).table("review_changes")
    events = changes.select(
        "issue_id", "changed_on", "id", event_type.alias("signal")
    ).dropna()
    transitions = (
        SortedRows.of(events, by=["issue_id"], order=["changed_on", "id"])
        .with_previous("signal", "changed_on")
        .rows.withColumn("waited", seconds_between("previous.changed_on", "changed_on"))
    )
    return transitions.groupBy("issue_id").agg(
        expr("sum(if(previous.signal = 'upload', waited, 0)) AS reviewer_seconds"),
        expr("sum(if(previous.signal = 'objection', waited, 0)) AS submitter_seconds"),
        expr(
            "count_if(previous.signal = 'objection' AND signal = 'upload') AS rework_rounds"
        ),
        expr("max_by(signal, struct(changed_on, id)) AS last_signal"),
    )


def review_event_order(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Save all events with a global row number, ordered by review, patchset and time.

    Review and patchset sort as strings. ``pause_seconds`` is the time since the previous event in
    the same patchset.
    """
    source = open_source(spark, source)
    review_numbers = source.table("issues").selectExpr(
        "id AS issue_id", "issue AS review"
    )
    review_activity = lookup_join(
        activity(source.table("review_changes")), review_numbers, "issue_id"
    )
    events = with_person(review_activity, source, "changed_by", how="semi")
    columns = ("id", "review", "patchset", "event_date")
    sorted_events = SortedRows.of(
        events.select(*columns), ["review", "patchset"], ["event_date", "id"]
    )
    pause_seconds = when(
        expr("review IS NOT NULL AND patchset IS NOT NULL"),
        seconds_between("previous.event_date", "event_date"),
    )
    numbered_events = (
        sorted_events.with_position("position").with_previous("event_date").rows
    )
    return save_table(
        numbered_events.select(
            *columns, "position", pause_seconds.alias("pause_seconds")
        ),
        output,
        "event_order",
    )
