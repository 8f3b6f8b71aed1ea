"""Deduplicate person records by merging their identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, expr

from forgelens.analytics.contributors import duplicate_identity_clusters
from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join, left_join_one_to_many
from forgelens.operators.ordered import SortedRows
from forgelens.session import run_concurrently
from forgelens.sinks.store import open_job_store
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import materialize

_PROFILE_COLUMNS = ("name", "email", "is_bot")


def merge_identities(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Merge each cluster of duplicate persons into its lowest uuid, so that charts count it once.

    Writes ``uidentities``, ``people_uidentities`` and ``enrollments`` with their source columns,
    for use with ``Source.with_tables``, plus ``successors``, which maps each replaced uuid to its
    canonical uuid. Each profile field takes the first non-null value in member uuid order.

    Returns one row per person and enrollment (a single row for a person with no enrollments), with
    counts of merged ``members`` and accounts.
    """
    source = open_source(spark, source).require(
        "uidentities", "people_uidentities", "enrollments"
    )
    duplicates_df = duplicate_identity_clusters(spark, source).filter("uuid != cluster")
    with open_job_store(spark, output, "identities").update() as txn:
        successors_df = txn.replace(
            "successors", duplicates_df.selectExpr("uuid", "cluster successor")
        )

        def remap_uuids(table: str) -> DataFrame:
            df = lookup_join(source.table(table), successors_df, "uuid", "left")
            uuid_columns = {
                "member": col("uuid"),
                "uuid": coalesce("successor", "uuid"),
            }
            return df.withColumns(uuid_columns).drop("successor")

        def write_table(table: str, df: DataFrame) -> DataFrame:
            return txn.replace(table, df.select(*source.table(table).columns))

        profile_aggs = (
            expr(f"min_by({c}, nvl2({c}, member, NULL)) AS {c}")
            for c in _PROFILE_COLUMNS
        )
        persons_df, accounts_df, enrollments_df = run_concurrently(
            spark,
            lambda: write_table(
                "uidentities",
                remap_uuids("uidentities").groupBy("uuid").agg(*profile_aggs),
            ),
            lambda: write_table(
                "people_uidentities", remap_uuids("people_uidentities")
            ),
            lambda: write_table(
                "enrollments",
                merge_overlapping_enrollments(
                    remap_uuids("enrollments").drop("member")
                ),
            ),
        )

    accounts_and_members_df = union_all(
        [accounts_df, successors_df.selectExpr("successor AS uuid", "uuid AS member")]
    )
    counts_df = accounts_and_members_df.groupBy("uuid").agg(
        expr("count(member) + 1 AS members"),
        expr("count_if(family = 'scm') AS scm_accounts"),
        expr("count_if(family = 'scr') AS scr_accounts"),
    )
    default_counts = {"members": 1, "scm_accounts": 0, "scr_accounts": 0}
    return left_join_one_to_many(
        persons_df.join(counts_df, "uuid", "left").fillna(default_counts),
        enrollments_df,
        "uuid",
    )


def merge_overlapping_enrollments(enrollments_df: DataFrame) -> DataFrame:
    """Transitively merge overlapping or adjacent intervals per person and organization.

    Intervals with a null bound or ``start_date >= end_date`` are only deduplicated. For the rest, a
    sweep line over start and end points keeps a running count of open intervals, and a new merged
    interval begins at each start where that count is zero.
    """
    group_keys = ["uuid", "organization_id"]
    distinct_df = materialize(enrollments_df.distinct())
    is_valid_interval = expr("start_date < end_date").eqNullSafe(True)
    bounds_df = distinct_df.filter(is_valid_interval).selectExpr(
        "*", "stack(2, start_date, 1, end_date, -1) AS (instant, step)"
    )
    starts_df = (
        SortedRows.of(
            bounds_df, group_keys, ["instant", desc("step"), *distinct_df.columns]
        )
        .with_running_total("step")
        .rows.filter("step = 1")
        .selectExpr(*distinct_df.columns, "if(before = 0, start_date, NULL) AS opening")
    )
    sort_keys = ["start_date", asc_nulls_last("opening"), *distinct_df.columns]
    merged_df = (
        SortedRows.of(starts_df, group_keys, sort_keys)
        .with_latest("opening")
        .rows.groupBy(*group_keys, col("latest").alias("start_date"))
        .agg(
            expr("max(end_date) end_date"),
            expr("min(organization_name) organization_name"),
        )
    )
    return union_all([distinct_df.filter(~is_valid_interval), merged_df])
