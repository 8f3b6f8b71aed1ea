"""Approximate aggregations using fixed-size sketches that can be merged across tasks and months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    year,
)

from forgelens.functions.changes import has_patchset, is_code_review, is_test_result
from forgelens.functions.times import truncate_to_month, seconds_between
from forgelens.operators.joins import lookup_join
from forgelens.plans.identity import with_person
from forgelens.plans.repos import with_community
from forgelens.plans.reviews import first_uploads
from forgelens.sinks.store import save_table
from forgelens.sources import Source, SourceLike, open_source

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Tracking this many accounts bounds the error of each count at 0.022% of all rows.
TRACKED_ACCOUNTS = 10_000
# Given that bound, a 0.075% threshold reports every account at 0.1% or more and none below 0.05%.
BUSY_ACCOUNT_MIN_SHARE = 0.00075
MERGE_BRANCHES = 512


def approx_active_authors(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Estimate each community's distinct commits and authors per month, per year and overall.

    Monthly sketches are stored as ``activity_sketches``. Longer periods are rolled up from those
    sketches, so adding a month does not require rescanning historical commits.
    """
    sketches = build_monthly_sketches(open_source(spark, source))
    stored_sketches = save_table(
        sketches, output, "activity_sketches", key=["community", "month"]
    )
    return merge_sketches_by_period(stored_sketches)


def build_monthly_sketches(source: Source) -> DataFrame:
    """Compute row counts and HLL sketches of hashes and authors per community and commit month."""
    commits = with_community(
        source.table("scmlog").dropna(subset=["rev", "commit_date"]), source
    )
    return (
        with_person(commits, source, "author_id")
        .groupBy("community", truncate_to_month("commit_date").alias("month"))
        .agg(
            count("*").alias("log_rows"),
            hll_sketch_agg("rev", DISTINCT_SKETCH_BITS).alias("commits"),
            hll_sketch_agg("uuid", DISTINCT_SKETCH_BITS).alias("authors"),
        )
    )


def merge_sketches_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_monthly_sketches`` output by period, e.g. ``2015-03``, ``2015``, ``all``."""
    periods = expr(
        "explode(array(left(string(month), 7), left(string(month), 4), 'all'))"
    )
    return (
        sketches.withColumn("period", periods)
        .groupBy("community", "period")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            hll_sketch_estimate(hll_union_agg("commits")).alias("commits"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("authors"),
        )
    )


def approx_vote_delay_percentiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate monthly p50, p90 and p99 delays from patchset upload to review and test votes."""
    patchset_keys = ["issue_id", "old_value"]
    changes = open_source(spark, source).table("review_changes").filter(has_patchset())
    votes = changes.filter(is_code_review() | is_test_result())
    delays = (
        lookup_join(votes, first_uploads(changes, *patchset_keys), patchset_keys)
        .filter("changed_on >= first_upload")
        .withColumn("delay", seconds_between("first_upload", "changed_on"))
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "delay", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        delays.groupBy("field", truncate_to_month("changed_on").alias("month"))
        .agg(count("*").alias("votes"), estimates.alias("delays"))
        .selectExpr(
            "field",
            "month",
            "votes",
            *(
                f"delays[{index}] AS p{pct}_seconds"
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def approx_busiest_accounts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find heavy-hitter accounts, usually bots, with at least 0.1% of a year's review events.

    Each task shuffles one frequent-items sketch per year instead of a count per account. Sketches
    are merged in two stages, so no single task has to read all of them.
    """
    changes = open_source(spark, source).table("review_changes")
    merge_expr = f"approx_top_k_combine(sketch, {TRACKED_ACCOUNTS})"
    per_year = (
        changes.dropna(subset=["changed_by", "changed_on"])
        .withColumn("branch", spark_partition_id() % MERGE_BRANCHES)
        .groupBy(year("changed_on").alias("year"), "branch")
        .agg(
            expr(f"approx_top_k_accumulate(changed_by, {TRACKED_ACCOUNTS}) AS sketch"),
            count("*").alias("events"),
        )
        .groupBy("year")
        .agg(
            expr(
                f"approx_top_k_estimate({merge_expr}, {int(2 / BUSY_ACCOUNT_MIN_SHARE)}) AS busiest"
            ),
            F.sum("events").alias("year_events"),
        )
    )
    accounts = per_year.selectExpr(
        "year", "inline(busiest) AS (changed_by, events)", "year_events"
    )
    return accounts.filter(col("events") >= col("year_events") * BUSY_ACCOUNT_MIN_SHARE)
