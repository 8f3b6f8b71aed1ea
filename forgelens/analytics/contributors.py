"""Contributor activity, concentration and retention metrics."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    when,
    year,
)

from forgelens.analytics._inputs import HUMAN_AUTHOR_FILTER, load_commits
from forgelens.functions.changes import is_code_review
from forgelens.functions.text import normalize_text
from forgelens.functions.times import truncate_to_quarter, to_utc
from forgelens.operators.graph import link_by_shared_value, with_component
from forgelens.operators.ordered import SortedRows
from forgelens.operators.ranking import top_n_per_group
from forgelens.plans.commits import deduplicate_by_hash
from forgelens.plans.identity import profiles, with_person
from forgelens.plans.repos import with_community
from forgelens.sources import SourceLike, open_source

# Cumulative percentage of a project's commits at which the core and regular tiers end.
CORE_PERCENT = 80
REGULAR_PERCENT = 95


def contributor_overview(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize each known person's activity across all their commit and review accounts.

    Counts are of distinct commits and reviews, so forks and refetched events don't inflate them.
    ``first_seen`` and ``last_seen`` are in UTC.
    """
    source = open_source(spark, source)
    source.require(
        "scmlog", "issues", "review_changes", "people_uidentities", "uidentities"
    )

    def group_by_person(table_name: str, account_col: str) -> GroupedData:
        return with_person(source.table(table_name), source, account_col).groupBy(
            "uuid"
        )

    commit_time_utc = to_utc("commit_date", "commit_date_tz")
    commit_stats = group_by_person("scmlog", "author_id").agg(
        count_distinct("rev").alias("commits"),
        F.min(commit_time_utc).alias("first_commit"),
        F.max(commit_time_utc).alias("last_commit"),
    )
    submission_stats = group_by_person("issues", "submitted_by").agg(
        count_distinct("issue").alias("reviews_submitted")
    )
    review_event_stats = group_by_person("review_changes", "changed_by").agg(
        count_distinct(when(is_code_review(), col("issue_id"))).alias("reviews_voted"),
        F.min("changed_on").alias("first_change"),
        F.max("changed_on").alias("last_change"),
    )
    count_cols = ["commits", "reviews_submitted", "reviews_voted"]
    return (
        profiles(source)
        .join(commit_stats, "uuid", "left")
        .join(submission_stats, "uuid", "left")
        .join(review_event_stats, "uuid", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "uuid",
            "name",
            "bot",
            *count_cols,
            "least(first_commit, first_change) AS first_seen",
            "greatest(last_commit, last_change) AS last_seen",
        )
    )


def duplicate_identity_clusters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster likely duplicate identities by transitive matches on full name or email address.

    Matching ignores case and surrounding spaces. Single-word names such as ``root`` and addresses
    without ``@`` are too ambiguous to use as match keys.
    """
    identities = open_source(spark, source).table("uidentities")

    def to_key(column: str, required_substring: str) -> Column:
        value = normalize_text(column)
        return when(
            value.contains(required_substring), concat(lit(f"{column}:"), value)
        )

    keys = identities.select(
        "uuid", explode(array(to_key("name", " "), to_key("email", "@")))
    )
    edges = link_by_shared_value(keys.dropna(), "uuid", "col")
    return with_component(identities.select("uuid"), "uuid", edges).selectExpr(
        "uuid", "component AS cluster", "size AS cluster_size"
    )


def top_project_authors(
    spark: SparkSession, source: SourceLike, *, count: int = 10
) -> DataFrame:
    """Return each project's top non-bot authors and their employer at their latest commit to it."""
    return rank_top_authors(
        load_commits(spark, source, projects=True, line_counts=True), count
    )


def rank_top_authors(commits: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` authors per project, ranked by commits and then by changed lines."""
    author_stats = (
        commits.filter(f"project_id IS NOT NULL AND {HUMAN_AUTHOR_FILTER}")
        .groupBy("project_id", "author_uuid", "author_name")
        .agg(
            expr("max_by(org_name, struct(utc_commit, id)) AS org_name"),
            expr("count(*) AS commits"),
            expr("sum(coalesce(added, 0) + coalesce(removed, 0)) AS lines"),
        )
    )
    sort_order = [desc("commits"), desc("lines"), "author_uuid"]
    return top_n_per_group(author_stats, "project_id", sort_order, count).select(
        "project_id",
        "place",
        "author_uuid",
        "author_name",
        "org_name",
        "commits",
        "lines",
    )


def contributor_tiers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Classify each project's authors as core, regular or casual, and track yearly tier changes."""
    return assign_contributor_tiers(load_commits(spark, source, projects=True))


def assign_contributor_tiers(commits: DataFrame) -> DataFrame:
    """Return the current and previous year's tier for each project, year and non-bot author.

    In descending order of commit count, authors are ``core`` until the cumulative share reaches
    80%, ``regular`` until 95%, and ``casual`` after that.
    """
    counts = (
        commits.filter(
            f"project_id IS NOT NULL AND author_date IS NOT NULL AND {HUMAN_AUTHOR_FILTER}"
        )
        .groupBy("project_id", year("author_date").alias("year"), "author_uuid")
        .agg(F.count("*").alias("commits"))
    )
    ranked = SortedRows.of(
        counts, ["project_id", "year"], [desc("commits"), "author_uuid"]
    )
    tiered = ranked.with_running_total("commits").rows.selectExpr(
        *counts.columns,
        f"""CASE WHEN before * 100 < total * {CORE_PERCENT} THEN 'core'
                 WHEN before * 100 < total * {REGULAR_PERCENT} THEN 'regular'
                 ELSE 'casual' END AS tier""",
    )
    prev_year_window = (
        Window.partitionBy("project_id", "author_uuid")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return tiered.withColumn("previous_tier", F.max("tier").over(prev_year_window))


def project_concentration(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure each project's dependence on its top authors (bus factor) and organizations."""
    return compute_concentration_metrics(load_commits(spark, source, projects=True))


def compute_concentration_metrics(commits: DataFrame) -> DataFrame:
    """Count the fewest authors, and organizations, with over half of a project's non-bot commits.

    ``gini`` is the Gini coefficient of commits per author. All three metrics use a histogram of
    commits per contributor (under sqrt(2 * commits) rows), which avoids pairwise comparisons.
    """
    contributions = commits.filter(
        f"project_id IS NOT NULL AND {HUMAN_AUTHOR_FILTER}"
    ).selectExpr(
        "project_id",
        "stack(2, 'author', author_uuid, 'org', string(nullif(org_id, 0))) AS (kind, contributor)",
    )
    histogram = (
        contributions.dropna()
        .groupBy("project_id", "kind", "contributor")
        .agg(F.count("*").alias("each"))
        .groupBy("project_id", "kind", "each")
        .agg(F.count("*").alias("heads"), F.sum("each").alias("made"))
    )
    group_window = Window.partitionBy("project_id", "kind")
    cumulative_window = group_window.orderBy(desc("each"))
    cumulative_histogram = histogram.withColumns(
        {
            "all_heads": F.sum("heads").over(group_window),
            "all_made": F.sum("made").over(group_window),
            "heads_above": F.sum("heads").over(cumulative_window) - col("heads"),
            "made_above": F.sum("made").over(cumulative_window) - col("made"),
        }
    )
    bin_metrics = cumulative_histogram.selectExpr(
        "*",
        """if(2 * made_above <= all_made AND all_made < 2 * (made_above + made),
              heads_above + (all_made div 2 - made_above) div each + 1, NULL) AS factor""",
        # Gini term: commits are weighted +1 per contributor with fewer, -1 per one with more.
        "(made / all_made) * (all_heads - heads - 2 * heads_above) / all_heads AS inequality",
    )
    return bin_metrics.groupBy("project_id").agg(
        expr("sum(made) FILTER (WHERE kind = 'author') AS commits"),
        expr("sum(heads) FILTER (WHERE kind = 'author') AS authors"),
        expr("max(factor) FILTER (WHERE kind = 'author') AS author_factor"),
        expr("max(factor) FILTER (WHERE kind = 'org') AS org_factor"),
        expr("sum(inequality) FILTER (WHERE kind = 'author') AS gini"),
    )


def author_retention_cohorts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute retention for cohorts of authors grouped by the quarter of their first commit.

    ``age`` is in quarters since then. ``last_seen_authors`` counts authors last active at that age.
    """
    source = open_source(spark, source)
    commits = deduplicate_by_hash(source.table("scmlog")).filter(
        "author_date IS NOT NULL"
    )
    active_quarters = with_person(commits, source, "author_id").select(
        "uuid", truncate_to_quarter("author_date").alias("quarter")
    )
    author_window = Window.partitionBy("uuid")
    age_expr = "4 * (year(quarter) - year(cohort)) + quarter(quarter) - quarter(cohort)"
    cohorts = (
        active_quarters.distinct()
        .withColumn("cohort", F.min("quarter").over(author_window))
        .withColumn("final", F.max("quarter").over(author_window))
        .groupBy("cohort", expr(age_expr).alias("age"))
        .agg(
            expr("count(*) AS active_authors"),
            expr("count_if(quarter = final) AS last_seen_authors"),
        )
        .withColumn(
            "cohort_size", F.sum("last_seen_authors").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts.selectExpr("*", "active_authors / cohort_size AS retention")


def rolling_active_authors(
    spark: SparkSession, source: SourceLike, *, days: int = 90
) -> DataFrame:
    """Count each community's distinct authors per day and over a trailing ``days``-day window.

    Each author's active day emits a +1 delta, followed by a -1 on their next active day or when
    the window expires, whichever is first. A running sum of these deltas gives the exact count
    without replicating each row ``days`` times.
    """
    source = open_source(spark, source)
    commits = with_community(
        source.table("scmlog").filter("commit_date IS NOT NULL"), source
    )
    active_days = with_person(commits, source, "author_id").selectExpr(
        "community", "uuid", "date(commit_date) AS day"
    )
    next_active_day = lead("day").over(
        Window.partitionBy("community", "uuid").orderBy("day")
    )
    daily_deltas = (
        active_days.distinct()
        .withColumn("expiry", least(next_active_day, date_add("day", days)))
        .selectExpr("community", "stack(2, day, 1, expiry, -1) AS (day, step)")
        .groupBy("community", "day")
        .agg(expr("count_if(step = 1) AS authors"), expr("sum(step) AS change"))
    )
    community_window = Window.partitionBy("community")
    date_window = community_window.orderBy("day")
    last_active_day = expr("max(if(authors > 0, day, NULL))").over(community_window)
    count_intervals = daily_deltas.select(
        "community",
        "authors",
        col("day").alias("first_day"),
        least(date_sub(lead("day").over(date_window), 1), last_active_day).alias(
            "last_day"
        ),
        F.sum("change").over(date_window).alias("recent"),
    ).filter("first_day <= last_day")
    day_offsets = expr("explode(sequence(0, datediff(last_day, first_day)))")
    return count_intervals.withColumn("offset", day_offsets).selectExpr(
        "community",
        "date_add(first_day, offset) AS day",
        "if(offset = 0, authors, 0) AS authors_today",
        f"recent AS authors_{days}d",
    )
