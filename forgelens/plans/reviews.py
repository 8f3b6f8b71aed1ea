"""Query plans for code reviews, their lifecycles and their events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    when,
)

from forgelens.functions.changes import (
    has_patchset,
    is_dashboard_event,
    is_review_closing,
    is_merge,
    is_review_opening,
    is_upload,
)
from forgelens.functions.text import TextCollation
from forgelens.functions.times import days_between
from forgelens.operators.frames import union_all
from forgelens.operators.joins import KeySet, lookup_join, split_by_key_frequency
from forgelens.operators.nulls import drop_rows_with_nulls
from forgelens.operators.ranking import deduplicate_wide_rows
from forgelens.plans.identity import account_owners, account_profiles, with_person
from forgelens.plans.scope import DEFAULT_DASHBOARD, PerCommunity, Scope, tag_dashboard
from forgelens.session import max_broadcast_rows
from forgelens.sources import Source

# The columns of the review table, in order.
REVIEW_COLUMNS = (
    "id",
    "review",
    "summary",
    "submitter",
    "status",
    "uuid",
    "branch",
    "url",
    "githash",
    "project",
    "opened",
    "closed",
    "timeopen",
    "patchsets",
    "name",
    "bot",
    "dashboard",
)
# Event-level columns, and the context columns joined from the event's review.
_BASE_EVENT_COLUMNS = (
    "id",
    "review",
    "uuid",
    "field",
    "patchset",
    "tag",
    "event_date",
    "name",
    "bot",
)
CONTEXT_COLUMNS = (
    "opened",
    "closed",
    "branch",
    "project",
    "patchsets",
    "status",
    "timeopen",
)
EVENT_COLUMNS = (*_BASE_EVENT_COLUMNS, *CONTEXT_COLUMNS, "dashboard")
# Prefiltering events only pays off if the selected dashboards cover less than this share of issues.
_MAX_PREFILTER_FRACTION = 0.9


def lifecycle_aggregates(
    collation: TextCollation = TextCollation.EXACT,
) -> list[Column]:
    """Return aggregates over changes for whether and when a review was last opened and closed.

    ``was_opened`` and ``was_closed`` are true even if the matching changes have null timestamps.
    """
    is_opening = is_review_opening(collation)
    is_closing = is_review_closing(collation)
    return [
        bool_or(is_opening).alias("was_opened"),
        bool_or(is_closing).alias("was_closed"),
        F.max(when(is_opening, col("changed_on"))).alias("last_opening"),
        F.max(when(is_closing, col("changed_on"))).alias("last_closing"),
    ]


def lifecycles(
    changes: DataFrame, collation: TextCollation = TextCollation.EXACT
) -> DataFrame:
    """Compute ``lifecycle_aggregates`` and the ``patchsets`` count per ``issue_id`` in one pass.

    Nearly all patchset values are small integers. These are tracked in a bitmask, so map-side
    aggregation emits one row per review instead of one per patchset. Only the remaining values
    need a distinct count.
    """
    fits_bitmask = f"old_value IN {tuple(map(str, range(1, 64)))}"
    bitmask_count = expr(
        f"bit_count(bit_or(if({fits_bitmask}, shiftleft(1L, int(old_value)), 0L)))"
    )
    other_count = count_distinct(
        when(has_patchset() & ~expr(fits_bitmask), col("old_value"))
    )
    normalized_df = changes.withColumn("old_value", collation.key("old_value"))
    return normalized_df.groupBy("issue_id").agg(
        *lifecycle_aggregates(collation),
        (bitmask_count + other_count).alias("patchsets"),
    )


def retrieval_time(source: Source) -> DataFrame:
    """Return one row with ``retrieved_on``, the latest crawl time of any tracker (null if none)."""
    return source.table("trackers").agg(F.max("retrieved_on").alias("retrieved_on"))


def dashboard_trackers(source: Source, dashboard: Scope) -> DataFrame:
    """Return each dashboard's trackers, with ``retrieved_on`` set to the latest among them.

    Adding that timestamp with a join would make the planner overestimate this small table and
    shuffle the issues by tracker to join it.
    """
    trackers = _tagged_trackers(source, dashboard)
    if not isinstance(dashboard, PerCommunity):
        return trackers.withColumn("retrieved_on", retrieval_time(source).scalar())
    latest_retrieval = F.max("retrieved_on").over(Window.partitionBy("dashboard"))
    return trackers.filter("dashboard IS NOT NULL").withColumn(
        "retrieved_on", latest_retrieval
    )


def unique_reviews(
    source: Source, dashboard: Scope = DEFAULT_DASHBOARD, *, profiles: bool = True
) -> DataFrame:
    """Return one row per dashboard and review number, without the event-derived columns.

    Issues must have a known tracker and a mapped submitter; of those, the lowest id per review
    number is kept. If ``profiles`` is false, the submitter's ``name`` and ``bot`` are not joined.
    """
    return _deduplicate_reviews(_tracked_issues(source, dashboard), source, profiles)


def _tracked_issues(source: Source, dashboard: Scope) -> DataFrame:
    return lookup_join(
        source.table("issues"), dashboard_trackers(source, dashboard), "tracker_id"
    )


def _deduplicate_reviews(
    issues: DataFrame,
    source: Source,
    profiles: bool,
    base_issues: DataFrame | None = None,
) -> DataFrame:
    if profiles:
        submitters = account_profiles(source, "submitted_by", "left")
    else:
        submitters = account_owners(source, "submitted_by")
    mapped_issues = lookup_join(issues, submitters, "submitted_by")
    dedup_keys = [source.text_rules.key("issue"), "dashboard"]
    join_keys = ["id", "submitted_by"]
    return deduplicate_wide_rows(
        mapped_issues, dedup_keys, ["id"], base_issues, join_keys
    ).withColumnsRenamed(
        {"issue": "review", "submitted_by": "submitter", "change_id": "githash"}
    )


def with_lifecycle(
    reviews_df: DataFrame, lifecycles_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``unique_reviews`` to their ``lifecycles`` and derive the lifecycle columns.

    Open reviews use the retrieval time as their close time, so ``timeopen`` is their age. Reviews
    that were never opened have null times. Reopening a review does not clear its close time.
    """
    return _review_rows(_with_history(reviews_df, lifecycles_df, how))


def _with_history(issues: DataFrame, lifecycles_df: DataFrame, how: str) -> DataFrame:
    return issues.join(lifecycles_df.withColumnRenamed("issue_id", "id"), "id", how)


def _review_rows(joined_df: DataFrame) -> DataFrame:
    closed_at = when(col("was_opened"), coalesce("last_closing", "retrieved_on"))
    derived_columns = {
        "opened": col("last_opening"),
        "closed": closed_at,
        "timeopen": days_between("last_opening", closed_at),
        "patchsets": expr("nullif(patchsets, 0)"),
    }
    enriched_df = joined_df.withColumns(derived_columns)
    return enriched_df.selectExpr(
        *(name for name in REVIEW_COLUMNS if name in enriched_df.columns)
    )


def reviews(
    source: Source,
    dashboard: Scope = DEFAULT_DASHBOARD,
    *,
    profiles: bool = True,
    sift: bool = False,
) -> DataFrame:
    """Build the review table: submitter, open and close times, days open and patchset count.

    Lifecycles are joined first, as crawler issues were just joined to their extension table by id.
    With ``sift``, duplicate review numbers are found eagerly and only their issues are shuffled
    for deduplication.
    """
    source.require("issues", "review_changes", "trackers", "people_uidentities")
    tracked_issues = _tracked_issues(source, dashboard)
    lifecycles_df = union_all(
        lifecycles(changes, source.text_rules) for changes in source.histories()
    )
    issues = _with_history(tracked_issues, lifecycles_df, "left")
    return _review_rows(
        _deduplicate_reviews(issues, source, profiles, tracked_issues if sift else None)
    )


def activity(
    changes: DataFrame, collation: TextCollation = TextCollation.EXACT
) -> DataFrame:
    """Filter changes to dashboard events and rename columns to match the dashboard schema."""
    return changes.filter(is_dashboard_event(collation)).withColumnsRenamed(
        {"old_value": "patchset", "new_value": "tag", "changed_on": "event_date"}
    )


def all_events(
    source: Source, review_rows: DataFrame, dashboard: Scope = DEFAULT_DASHBOARD
) -> DataFrame:
    """Return events with a known issue and a mapped actor, including rows with nulls.

    Context columns come from ``review_rows`` by review *number*, so they may belong to a different
    issue. They are resolved per issue first, so the events need only two lookup joins.

    A single bot can generate 10% of all events, which would skew a shuffle by account. The most
    frequent accounts are therefore broadcast, and only the remaining events are shuffled again.
    Events of unselected communities are filtered out before any shuffle.
    """
    issues = source.table("issues").selectExpr(
        "id AS issue_id", "issue AS review", "tracker_id"
    )
    if isinstance(dashboard, PerCommunity):
        issues = lookup_join(issues, _tagged_trackers(source, dashboard), "tracker_id")
    else:
        issues = tag_dashboard(issues, dashboard)
    join_keys = ["review", "dashboard"]
    context = lookup_join(
        issues, review_rows.select(*join_keys, *CONTEXT_COLUMNS), join_keys, "left"
    )

    def enrich_events(event_dfs: list[DataFrame], actors: DataFrame) -> DataFrame:
        # The planner overestimates a join's output size. Without the hint it would sort the events,
        # or broadcast them if the source is small.
        joined_df = union_all(
            lookup_join(events, context.hint("shuffle_hash"), "issue_id")
            for events in event_dfs
        )
        return lookup_join(joined_df, actors, "changed_by").selectExpr(*EVENT_COLUMNS)

    event_dfs = [activity(changes, source.text_rules) for changes in source.histories()]
    actors = account_profiles(source, "changed_by", "left")
    broadcast_limit = max_broadcast_rows(source.spark)
    if not broadcast_limit:
        return enrich_events(event_dfs, actors)
    if issue_keys := _selected_issues(source, dashboard):
        event_dfs = [issue_keys.split(events)[0] for events in event_dfs]
    if account_owners(source, "changed_by").count() <= broadcast_limit:
        return enrich_events(event_dfs, broadcast(actors))
    hot_actors, cold_actors = split_by_key_frequency(
        actors, union_all(event_dfs), "changed_by", broadcast_limit
    )
    if cold_actors is None:
        return enrich_events(event_dfs, broadcast(hot_actors))
    hot_keys = broadcast(hot_actors.select("changed_by"))
    # Each task builds a hash table from its cold accounts and streams the much larger event side.
    return union_all(
        enrich_events(
            [events.join(hot_keys, "changed_by", how) for events in event_dfs],
            actor_lookup,
        )
        for how, actor_lookup in (
            ("semi", broadcast(hot_actors)),
            ("anti", cold_actors.hint("shuffle_hash")),
        )
    )


def _selected_issues(source: Source, dashboard: Scope) -> KeySet | None:
    """Return the selected communities' issue ids, or None if they cover nearly all issues."""
    if not isinstance(dashboard, PerCommunity) or dashboard.names is None:
        return None
    issues = source.table("issues").selectExpr("id AS issue_id", "tracker_id")
    tagged_issues = lookup_join(
        issues, _tagged_trackers(source, dashboard), "tracker_id", "left"
    )
    selected_count, total_count = tagged_issues.agg(
        count("dashboard"), count("*")
    ).first()
    keys = tagged_issues.filter("dashboard IS NOT NULL").select("issue_id")
    return (
        KeySet(keys, selected_count)
        if selected_count < _MAX_PREFILTER_FRACTION * total_count
        else None
    )


def complete_events(
    source: Source, review_rows: DataFrame, dashboard: Scope = DEFAULT_DASHBOARD
) -> DataFrame:
    """Build the event table: ``all_events`` without the rows that contain a null."""
    return drop_rows_with_nulls(all_events(source, review_rows, dashboard))


def first_uploads(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``first_upload``, the earliest non-null upload time, grouped by ``group_cols``."""
    uploads = changes.filter(is_upload()).dropna(subset=[*group_cols, "changed_on"])
    return uploads.groupBy(*group_cols).agg(F.min("changed_on").alias("first_upload"))


def merge_times(changes: DataFrame) -> DataFrame:
    """Return ``merged_on``, the latest non-null merge time, for each ``issue_id`` that has one."""
    merges = changes.filter(is_merge()).dropna(subset=["issue_id", "changed_on"])
    return merges.groupBy("issue_id").agg(F.max("changed_on").alias("merged_on"))


def issue_submitters(source: Source) -> DataFrame:
    """Return all issues, keyed by ``issue_id``, with the ``submitter`` uuid (null if unmapped)."""
    issues = source.table("issues").withColumnRenamed("id", "issue_id")
    return with_person(issues, source, "submitted_by", "submitter", "left")


def _tagged_trackers(source: Source, dashboard: Scope) -> DataFrame:
    trackers = tag_dashboard(source.table("trackers"), dashboard)
    return trackers.selectExpr("id AS tracker_id", "dashboard", "retrieved_on")
