"""Streaming jobs that track account activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from forgelens.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    integer_divide,
    seconds_between,
)
from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranges import Ranges
from forgelens.sources import SourceLike, open_source
from forgelens.streaming.runner import MicroBatch, keep_current
from forgelens.workspace import Intermediate

SESSION_GAP_HOURS = 2

_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_HOURS} HOURS"


def stream_unmapped_accounts(
    log: DataFrame,
    changes: DataFrame,
    source: SourceLike,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``unmapped_accounts``, which shows curators whose activity is being dropped.

    Activity is aggregated per account before the join with the account mapping, so even a
    high-volume bot contributes only one row to the join.
    """
    key = ["family", "people_id"]
    mapped = open_source(log.sparkSession, source).table("people_uidentities")
    activity = union_all(
        [
            log.selectExpr(
                "'scm' AS family", "author_id AS people_id", "commit_date AS seen"
            ),
            changes.selectExpr(
                "'scr' AS family", "changed_by AS people_id", "changed_on AS seen"
            ),
        ]
    )
    totals = (
        activity.filter("people_id IS NOT NULL")
        .groupBy(*key)
        .agg(
            count("*").alias("lost_rows"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.update.upsert(
            "unmapped_accounts", batch.rows.join(mapped, key, "anti"), key
        )

    return keep_current(totals, output, process_batch, every=every)


def stream_reviewer_sessions(
    changes: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``sessions``: each account's votes, sessionized on gaps of over two hours.

    A late vote may extend a stored session or merge two; superseded sessions are deleted. Time is
    divided into slots the length of the session gap. Votes in one slot always share a session, so
    they are pre-aggregated, leaving at most twelve rows per day even for a bot. ``visits`` stores
    the reviews in each slot for the distinct count.
    """
    votes = (
        changes.filter("field IN ('Code-Review', 'Workflow')")
        .dropna(subset=["changed_by", "changed_on"])
        .select(
            "changed_by",
            "issue_id",
            "changed_on",
            _get_time_slot("changed_on").alias("slot"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.update.append("visits", batch.rows.drop("changed_on").distinct())
        metrics = {
            "first": F.min(_get_time_slot("started")),
            "last": F.max(_get_time_slot("ended")),
        }
        with Intermediate(_assign_sessions(batch), **metrics) as intervals:
            slots = _aggregate_session_slots(intervals.rows)
            bounds = intervals.metrics["first"], intervals.metrics["last"]
            slot_ranges = Ranges.covering(slots, "slot", bounds)
            visits = batch.update.read("visits", slot_ranges.hold("slot"))
            sessions = (
                lookup_join(visits, slots, ["changed_by", "slot"])
                .groupBy(*slots.drop("slot").columns)
                .agg(count_distinct("issue_id").alias("reviews"))
            )
            superseded = intervals.rows.filter("NOT is_new AND started != session")
            batch.update.upsert(
                "sessions", sessions, ["changed_by", "started"], deleted=superseded
            )

    cluster_by = {"visits": "slot", "sessions": "started"}
    return keep_current(
        votes, output, process_batch, span="slot", clusters=cluster_by, every=every
    )


def _assign_sessions(batch: MicroBatch) -> DataFrame:
    """Label the batch's slots and the affected stored sessions with their ``session`` start time."""
    slots = (
        batch.rows.groupBy("changed_by", "slot")
        .agg(
            F.min("changed_on").alias("started"),
            F.max("changed_on").alias("ended"),
            count("*").alias("events"),
        )
        .drop("slot")
    )

    def is_within_gap(first_slot: int, last_slot: int) -> Column:
        # Sessions only grow, and the tombstone of a deleted session has a null end.
        ends_in_range = (col("ended") >= _get_slot_start(first_slot - 1)) | isnull(
            "ended"
        )
        return ends_in_range & (col("started") < _get_slot_start(last_slot + 2))

    accounts = batch.rows.select("changed_by").distinct()
    candidates = batch.stored("sessions", slots, batch.ranges.any(is_within_gap))
    stored = lookup_join(candidates, accounts, "changed_by", "semi").withColumn(
        "is_new", lit(False)
    )

    window = Window.partitionBy("changed_by").orderBy("started", "is_new")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_all([slots.withColumn("is_new", lit(True)), stored])
        .withColumn(
            "reach", expr(f"max(ended + {_SESSION_GAP_INTERVAL})").over(preceding_rows)
        )
        .withColumn(
            "session", expr("max(if(started <= reach, NULL, started))").over(window)
        )
        .withColumn(
            "changed", F.max("is_new").over(Window.partitionBy("changed_by", "session"))
        )
        .filter("changed")
    )


def _aggregate_session_slots(intervals: DataFrame) -> DataFrame:
    """Aggregate intervals into sessions and explode each into one row per ``slot`` it spans."""
    sessions = intervals.groupBy("changed_by", col("session").alias("started")).agg(
        F.max("ended").alias("ended"), F.sum("events").alias("events")
    )
    return sessions.withColumn(
        "slot", explode(sequence(_get_time_slot("started"), _get_time_slot("ended")))
    )


def _get_slot_start(slot: int) -> Column:
    return timestamp_ntz_literal("0001-01-01") + expr(
        f"INTERVAL {slot * SESSION_GAP_HOURS} HOURS"
    )


def _get_time_slot(timestamp_column: str) -> Column:
    seconds = seconds_between(timestamp_ntz_literal("0001-01-01"), timestamp_column)
    return integer_divide(seconds, SESSION_GAP_HOURS * SECONDS_PER_HOUR)
