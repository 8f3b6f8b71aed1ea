"""Commit activity metrics by period, time zone, project and organization."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number, year

from forgelens.analytics._inputs import HUMAN_AUTHOR_FILTER, load_commits
from forgelens.functions.times import truncate_to_month, seconds_between
from forgelens.operators.ranking import exact_quantiles
from forgelens.sources import SourceLike
from forgelens.workspace import materialize

HOURS_PER_WEEK = 7 * 24


def monthly_project_activity(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count commits, authors, organizations and changed lines per project and month."""
    return aggregate_activity_by_month(
        load_commits(spark, source, projects=True, line_counts=True)
    )


def aggregate_activity_by_month(commits: DataFrame) -> DataFrame:
    """Aggregate by project and author-date month. ``new_authors`` counts first-time authors.

    Commits are pre-aggregated by author and month, so neither window runs over individual commits.
    """
    per_author = (
        commits.dropna(subset=["project_id", "author_date"])
        .groupBy(
            "project_id",
            "author_uuid",
            truncate_to_month("author_date").alias("month"),
            "org_id",
        )
        .agg(
            expr("count(*) AS commits"),
            expr("count_if(bot = 1) AS bot_commits"),
            expr("coalesce(sum(added), 0) AS added"),
            expr("coalesce(sum(removed), 0) AS removed"),
        )
        .withColumn(
            "debut",
            F.min("month").over(Window.partitionBy("project_id", "author_uuid")),
        )
    )
    monthly = per_author.groupBy("project_id", "month").agg(
        expr("sum(commits) AS commits"),
        expr("sum(bot_commits) AS bot_commits"),
        expr("count(DISTINCT author_uuid) AS authors"),
        expr("count(DISTINCT nullif(org_id, 0)) AS organizations"),
        expr("count(DISTINCT author_uuid) FILTER (WHERE month = debut) AS new_authors"),
        expr("sum(added) AS added"),
        expr("sum(removed) AS removed"),
    )
    cumulative_window = Window.partitionBy("project_id").orderBy("month")
    return monthly.withColumn(
        "commits_to_date", F.sum("commits").over(cumulative_window)
    )


def timezone_distribution(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the yearly distribution of non-bot commits and authors by UTC offset."""
    return aggregate_activity_by_timezone(load_commits(spark, source))


def aggregate_activity_by_timezone(commits: DataFrame) -> DataFrame:
    """Aggregate non-bot commits by year and ``tz``.

    An author counts toward ``authors`` in every time zone they committed from, but toward
    ``home_authors`` only in the one where they committed most. Ties go to the westernmost zone.
    """
    tz_rank_window = Window.partitionBy("year", "author_uuid").orderBy(
        desc("count"), "tz"
    )
    per_timezone = (
        commits.filter(HUMAN_AUTHOR_FILTER)
        .dropna(subset=["author_date", "tz"])
        .groupBy(year("author_date").alias("year"), "author_uuid", "tz")
        .count()
        .withColumn("is_home", row_number().over(tz_rank_window) == 1)
        .groupBy("year", "tz")
        .agg(
            F.sum("count").alias("commits"),
            count("*").alias("authors"),
            count_if("is_home").alias("home_authors"),
        )
    )
    yearly_total = F.sum("commits").over(Window.partitionBy("year"))
    return per_timezone.withColumn("share", col("commits") / yearly_total)


def commit_punch_card(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each organization's non-bot commits by weekday and hour in the author's local time."""
    return build_punch_card(load_commits(spark, source))


def build_punch_card(commits: DataFrame) -> DataFrame:
    """Return all 168 hours of the week per organization, zero-filled. Monday is weekday 1.

    Each organization's counts (at most 168) are collected into a map used to populate the grid.
    """
    hourly_counts = (
        commits.filter(f"author_date IS NOT NULL AND {HUMAN_AUTHOR_FILTER}")
        .groupBy(
            "org_id", expr("weekday(author_date) * 24 + hour(author_date) AS cell")
        )
        .count()
        .groupBy("org_id")
        .agg(
            expr("map_from_entries(collect_list(struct(cell, count))) AS cells"),
            F.sum("count").alias("total"),
        )
    )
    grid = hourly_counts.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS cell"
    )
    return grid.selectExpr(
        "org_id",
        "int(cell div 24) + 1 AS weekday",
        "cell % 24 AS hour",
        "coalesce(cells[cell], 0) AS commits",
        "coalesce(cells[cell], 0) / total AS share",
    )


def commit_filter_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Precompute dashboard totals for every combination of project, organization and year filters.

    Distinct author counts are not additive, so the browser needs a row for each combination.
    """
    return build_totals_cube(
        load_commits(spark, source, projects=True, line_counts=True)
    )


def build_totals_cube(commits: DataFrame) -> DataFrame:
    """Build a cube of commit totals over project, organization and year.

    ``filters`` marks the active filters (e.g. ``p-y``) to distinguish an unset filter from a null
    value. The cube multiplies its input rows, so they are pre-aggregated by author and repository.
    """
    dimensions = {"project_id": "p", "org_id": "o", "year": "y"}
    flag_exprs = (
        f"if(grouping({name}) = 0, '{flag}', '-')" for name, flag in dimensions.items()
    )
    measures = ("commits", "authors", "repositories", "added", "removed")
    return (
        commits.withColumn("year", year("author_date"))
        .groupBy(*dimensions, "author_uuid", "repo_id")
        .agg(
            expr("count(*) AS commits"),
            expr("coalesce(sum(added), 0) AS added"),
            expr("coalesce(sum(removed), 0) AS removed"),
        )
        .cube(*dimensions)
        .agg(
            expr(f"concat({', '.join(flag_exprs)}) AS filters"),
            expr("sum(commits) AS commits"),
            expr("count(DISTINCT author_uuid) AS authors"),
            expr("count(DISTINCT repo_id) AS repositories"),
            expr("sum(added) AS added"),
            expr("sum(removed) AS removed"),
        )
        .select("filters", *dimensions, *measures)
    )


def commit_landing_lag(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure the lag between author time and commit time for each repository."""
    return compute_commit_lag_stats(load_commits(spark, source))


def compute_commit_lag_stats(commits: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum seconds between UTC author and commit times.

    Commits with a negative lag count as ``clock_errors`` and are excluded from these statistics.
    """
    lag_histogram = materialize(
        commits.dropna(subset=["repo_id", "utc_author", "utc_commit"])
        .groupBy("repo_id", seconds_between("utc_author", "utc_commit").alias("lag"))
        .count()
    )
    totals = lag_histogram.groupBy("repo_id").agg(
        expr("sum(count) AS commits"),
        expr("sum(if(lag < 0, count, 0)) AS clock_errors"),
        expr("max(lag) FILTER (WHERE lag >= 0) AS max_seconds"),
    )
    probabilities = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    quantiles = exact_quantiles(
        lag_histogram.filter("lag >= 0"), ["repo_id"], "lag", probabilities
    )
    return totals.join(quantiles, "repo_id", "left").select(
        "repo_id", "commits", "clock_errors", *probabilities, "max_seconds"
    )
