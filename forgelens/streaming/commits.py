"""Streaming jobs over the commit log. All other tables come from a static source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from forgelens.functions.times import to_utc
from forgelens.operators.frames import union_all
from forgelens.operators.joins import join_null_safe
from forgelens.operators.ranges import Ranges
from forgelens.plans.commits import COMMIT_COLUMNS, restrict_source, wide_commits
from forgelens.plans.identity import with_person
from forgelens.plans.scope import DEFAULT_DASHBOARD
from forgelens.sources import SourceLike, open_source
from forgelens.sources.schemas import COMMIT_TABLES
from forgelens.streaming.runner import (
    MicroBatch,
    merge_partial_aggregates,
    keep_current,
    aggregate_with_new_flag,
)
from forgelens.workspace import Intermediate


def stream_commit_table(
    log: DataFrame,
    source: SourceLike,
    output: str,
    *,
    all_branches: bool = True,
    dashboard: str = DEFAULT_DASHBOARD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``commits``, the commit table for all log rows received so far.

    Each micro-batch uses the same plan as the batch job. A duplicate hash replaces the stored row
    only if its id is lower, so arrival order doesn't matter. Streaming state tracks the minimum id
    per hash, so only duplicates with a higher id need a lookup in the stored table, and that
    lookup is limited to ids near the minimum.
    """
    source = open_source(log.sparkSession, source).require(*COMMIT_TABLES)
    hash_stats = log.groupBy("rev").agg(
        F.min("id").alias("lowest"), count("*").alias("copies")
    )

    def process_batch(batch: MicroBatch) -> None:
        def drop_superseded(df: DataFrame, id_ranges: Ranges) -> DataFrame:
            # The range filter may return stale rows. That is safe: their replacements have lower ids.
            stored = batch.stored(
                "commits", df.select("hash", "id"), id_ranges.hold("id")
            )
            incoming = df.filter("id > lowest").selectExpr("hash", "id AS challenger")
            superseded = join_null_safe(stored, incoming, "hash", "inner").filter(
                "id < challenger"
            )
            return df.join(superseded.selectExpr("challenger AS id"), "id", "anti")

        log_rows = batch.rows.filter("copies IS NULL").select(*log.columns)
        options = {"all_branches": all_branches, "dashboard": dashboard}
        commits = wide_commits(
            restrict_source(source, log_rows, batch.ranges), **options
        )
        duplicates = batch.rows.filter("copies > 1").selectExpr(
            "rev AS hash", "lowest", "copies"
        )
        lookup_id = expr("if(id > lowest, lowest, NULL)")
        with_stats = join_null_safe(commits, duplicates, "hash", "left").withColumn(
            "rival", lookup_id
        )
        with Intermediate(
            with_stats, low=F.min("rival"), high=F.max("rival")
        ) as candidates:
            bounds = candidates.metrics["low"], candidates.metrics["high"]
            upserts = drop_superseded(
                candidates.rows, Ranges.covering(candidates.rows, "rival", bounds)
            )
            # If the lowest id was filtered out, the hash may be stored under an intermediate id.
            if "commits" in batch.update.tables:
                unresolved = upserts.filter("id > lowest AND copies > 2")
                if None not in (
                    id_range := unresolved.agg(F.min("lowest"), F.max("id")).first()[:]
                ):
                    upserts = drop_superseded(upserts, Ranges((id_range,)))
            batch.update.upsert("commits", upserts.select(*COMMIT_COLUMNS), key="hash")

    stream = union_all([log, hash_stats])
    cluster_by = {"commits": "id"}
    return keep_current(
        stream, output, process_batch, span="id", clusters=cluster_by, every=every
    )


def stream_daily_commit_counts(
    log: DataFrame, source: SourceLike, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_counts``: exact distinct commit and author counts per repository and UTC day.

    Streaming state deduplicates hashes and accounts per repository and day. Since a person may
    have several accounts, ``daily_authors`` tracks the people already counted.
    """
    source = open_source(log.sparkSession, source).require("people_uidentities")
    group_keys = ["repository_id", "day"]
    events = (
        log.withColumn("day", to_utc("commit_date", "commit_date_tz").cast("date"))
        .dropna(subset=[*group_keys, "rev"])
        .selectExpr(
            *group_keys, "stack(2, rev, NULL, NULL, author_id) AS (rev, author_id)"
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        authors = (
            with_person(batch.rows, source, "author_id")
            .select(*group_keys, "uuid")
            .distinct()
        )
        stored = batch.stored("daily_authors", authors)
        new_authors = batch.update.append(
            "daily_authors", authors.join(stored, authors.columns, "anti")
        )
        hashes = batch.rows.filter("rev IS NOT NULL")
        increments = [
            hashes.selectExpr(*group_keys, "1L AS commits", "0L AS authors"),
            new_authors.selectExpr(*group_keys, "0L AS commits", "1L AS authors"),
        ]
        merge_partial_aggregates(
            batch,
            "daily_counts",
            union_all(increments),
            group_keys,
            commits="sum",
            authors="sum",
        )

    deduplicated = aggregate_with_new_flag(events, events.columns).filter("is_new")
    cluster_by = dict.fromkeys(["daily_authors", "daily_counts"], "day")
    return keep_current(
        deduplicated,
        output,
        process_batch,
        span="day",
        clusters=cluster_by,
        every=every,
    )
