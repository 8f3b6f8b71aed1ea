"""Streaming jobs over review changes. All other tables come from a static source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when
from pyspark.sql.streaming import StreamingQuery

from forgelens.functions.changes import has_patchset, is_upload, is_test_result
from forgelens.functions.times import seconds_between
from forgelens.operators.frames import create_literal_df, union_all
from forgelens.operators.joins import lookup_join
from forgelens.plans import reviews
from forgelens.plans.identity import account_profiles
from forgelens.plans.scope import DEFAULT_DASHBOARD
from forgelens.sinks.store import TableStore
from forgelens.sources import SourceLike, open_source
from forgelens.streaming.runner import (
    MicroBatch,
    merge_partial_aggregates,
    keep_current,
    aggregate_with_new_flag,
)
from forgelens.workspace import Intermediate

VERDICT_DEADLINE_HOURS = 24

_EVENT = ("issue_id", "field", "patchset", "tag", "changed_by", "event_date")
_FEED_TABLES = {
    "feed": (*_EVENT, "review", "project", "branch", "uuid", "name", "bot"),
    "quarantine": ("id", *_EVENT, "reason"),
}
_ISSUE_LAYOUT = {
    "span": "issue_id",
    "clusters": {
        "reviews": "id",
        **dict.fromkeys(["lifecycles", "verdicts", "latencies"], "issue_id"),
    },
}


def stream_review_table(
    changes: DataFrame,
    source: SourceLike,
    output: str,
    *,
    dashboard: str = DEFAULT_DASHBOARD,
    reload_source: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``reviews``, the review table for all changes received so far.

    The initial load stores every review with an empty history. Each micro-batch then upserts only
    the reviews it affects. Timestamps are merged by maximum and a patchset is counted when first
    seen, so duplicates and arrival order don't matter. After issues or people are added to the
    source, restart with ``reload_source``; the changes don't need to be replayed.
    """
    spark = changes.sparkSession
    store = TableStore(spark, output)
    if reload_source or "submitted" not in store.snapshot().tables:
        with store.update() as update:
            submitted = reviews.unique_reviews(open_source(spark, source), dashboard)
            submitted = update.replace("submitted", submitted.orderBy("id"))
            if "lifecycles" in update.tables:
                initial_lifecycles = update.read("lifecycles")
            else:
                initial_lifecycles = reviews.lifecycles(
                    create_literal_df(spark, [], changes.schema)
                )
            update.replace(
                "reviews",
                reviews.with_lifecycle(submitted, initial_lifecycles),
                key="id",
            )

    def process_batch(batch: MicroBatch) -> None:
        is_new_patchset = (
            when(col("is_new") & has_patchset(), 1).otherwise(0).cast("long")
        )
        partials = batch.rows.withColumn("patchsets", is_new_patchset).drop(
            "is_new", "old_value"
        )
        combiners = {
            name: "sum" if name == "patchsets" else "max"
            for name in partials.columns[1:]
        }
        lifecycles = merge_partial_aggregates(
            batch, "lifecycles", partials, ["issue_id"], **combiners
        )
        candidates = batch.near(batch.update.read("submitted"), "id")
        batch.update.upsert(
            "reviews", reviews.with_lifecycle(candidates, lifecycles, "inner"), "id"
        )

    valid_changes = changes.filter("issue_id IS NOT NULL")
    per_patchset = aggregate_with_new_flag(
        valid_changes, ["issue_id", "old_value"], *reviews.lifecycle_aggregates()
    )
    return keep_current(
        per_patchset, output, process_batch, every=every, **_ISSUE_LAYOUT
    )


def stream_review_activity_feed(
    changes: DataFrame, source: SourceLike, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated events to ``feed``, enriched with their review and actor.

    Rows with a missing timestamp, unknown issue or unmapped actor go to ``quarantine`` instead,
    with their ``id`` and the ``reason``. Only the feed is deduplicated.
    """
    source = open_source(changes.sparkSession, source)
    issues = source.table("issues").selectExpr(
        "id AS issue_id", "issue AS review", "project", "branch", "true AS known"
    )
    actors = account_profiles(source, "changed_by", "left")
    reason = expr(
        """CASE WHEN event_date IS NULL THEN 'no_time' WHEN known IS NULL THEN 'unknown_issue'
                WHEN uuid IS NULL THEN 'unmapped_actor' END"""
    )

    def process_batch(batch: MicroBatch) -> None:
        enriched = lookup_join(batch.rows, batch.near(issues), "issue_id", "left")
        validated = lookup_join(enriched, actors, "changed_by", "left").withColumn(
            "reason", reason
        )
        output_df = validated.filter("if(is_new, reason IS NULL, reason IS NOT NULL)")
        batch.update.route(
            output_df, expr("if(is_new, 'feed', 'quarantine')"), _FEED_TABLES
        )

    # Each micro-batch contains the raw rows plus one deduplicated row per new event.
    events = reviews.activity(changes)
    stream = union_all(
        [events, aggregate_with_new_flag(events, _EVENT).filter("is_new")]
    )
    return keep_current(stream, output, process_batch, every=every, **_ISSUE_LAYOUT)


def stream_verification_latency(
    changes: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latencies``: the time from patchset upload to first test result, up to 24 hours.

    A patchset is ``overdue`` until a result within that deadline is seen. All result timestamps
    are stored in ``verdicts``, because a late-arriving upload can make any of them the first.
    """
    keys = ["issue_id", "patchset"]
    events = (
        changes.filter(has_patchset() & (is_upload() | is_test_result()))
        .dropna(subset=["issue_id", "changed_on"])
        .select("issue_id", col("old_value").alias("patchset"), "changed_on", "field")
    )
    deadline = f"uploaded_on + INTERVAL {VERDICT_DEADLINE_HOURS} HOURS"

    def process_batch(batch: MicroBatch) -> None:
        batch.update.append(
            "verdicts", batch.rows.filter(is_test_result()).drop("field").distinct()
        )
        test_results = batch.near(batch.update.read("verdicts"))
        uploads = batch.rows.filter(~is_test_result()).selectExpr(
            *keys, "changed_on AS uploaded_on"
        )
        stored = batch.touched("latencies", uploads, keys)
        earliest = expr("min(uploaded_on) AS uploaded_on")
        with Intermediate(
            union_all([stored, uploads]).groupBy(*keys).agg(earliest)
        ) as first_uploads:
            verified = (
                lookup_join(test_results, first_uploads.rows, keys)
                .filter(f"changed_on BETWEEN uploaded_on AND {deadline}")
                .groupBy(*keys)
                .agg(F.min("changed_on").alias("verified_on"))
            )
            latency_columns = {
                "latency_seconds": seconds_between("uploaded_on", "verified_on"),
                "overdue": isnull("verified_on"),
            }
            latencies = first_uploads.rows.join(verified, keys, "left").withColumns(
                latency_columns
            )
            batch.update.upsert("latencies", latencies, keys)

    return keep_current(events, output, process_batch, every=every, **_ISSUE_LAYOUT)
