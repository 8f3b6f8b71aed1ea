"""Sync stored tables to match a full rebuild by scanning the source and recomputing what changed.

Changes are detected automatically, without a watermark (see ``incremental``). The first sync is a
full build. An interrupted sync leaves the tables unchanged, and a rerun completes it.

With ``delivery``, the dashboard's search index is updated too: the first delivery sends every
document, and later ones send only upserts and deletes. Changes from a later sync without
``delivery`` stay queued for the next sync that sets it.

With ``max_loss``, a crawl that would shrink a table by more than that fraction is rejected
(see ``incremental.guard``), and nothing changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forgelens.incremental.commits import SyncedCommits
from forgelens.incremental.family import SyncReport, deliver_changes
from forgelens.incremental.reviews import SyncedReviews, stored_events
from forgelens.jobs.refresh import commit_options
from forgelens.operators.comparison import outcomes
from forgelens.operators.frames import union_all
from forgelens.plans.reviews import retrieval_time
from forgelens.plans.scope import DEFAULT_DASHBOARD, PerCommunity
from forgelens.sinks.bulk import DeliveryConfig
from forgelens.sinks.store import TableStore
from forgelens.sources import SourceLike, open_source
from forgelens.sources.schemas import COMMIT_TABLES, REVIEW_TABLES


def get_last_sync_report(store: TableStore, table: str) -> SyncReport:
    """Return the latest sync report for ``commits`` or ``review_events``."""
    return SyncReport(**store.snapshot().notes["syncs"][table]["report"])


def sync_commits(
    spark: SparkSession,
    source: SourceLike,
    stored: str,
    *,
    all_branches: bool | None = None,
    keep_unaffiliated: bool | None = None,
    dashboard: str | None = None,
    delivery: DeliveryConfig | None = None,
    batches: str | None = None,
    max_loss: float | None = None,
) -> DataFrame:
    """Sync the stored ``commits`` with a new crawl, recomputing only the affected hashes.

    Detects late-arriving, edited and deleted commits of any age, as well as corrections to persons,
    employers, projects and branches. Returns every commit stored before or after the sync, with its
    ``outcome``: ``inserted``, ``updated``, ``deleted`` or ``unchanged``.
    """
    source = open_source(spark, source).require(*COMMIT_TABLES)
    store = TableStore(spark, stored)
    previous_snapshot = store.snapshot()
    with store.update(SyncedCommits.clusters) as txn:
        options = commit_options(txn, all_branches, keep_unaffiliated, dashboard)
        previous_df = txn.read("commits") if "commits" in txn.tables else None
        table_group = SyncedCommits(source, **options)
        table_group.sync(txn, indexed=delivery is not None, max_loss=max_loss)
    if delivery:
        deliver_changes(store, [table_group], batches, delivery)
    touched = txn.touched_since(previous_snapshot, "commits")
    return outcomes(previous_df, txn.read("commits"), "id", touched).select(
        "row.*", "outcome"
    )


def sync_review_events(
    spark: SparkSession,
    source: SourceLike,
    stored: str,
    *,
    dashboard: str = DEFAULT_DASHBOARD,
    delivery: DeliveryConfig | None = None,
    batches: str | None = None,
    max_loss: float | None = None,
) -> DataFrame:
    """Sync the stored ``reviews``, ``review_events`` and ``rejected_events`` with a new crawl.

    An existing event is updated when its actor, its review or the retrieval time changes, so it may
    become complete or incomplete. Returns every event stored before or after the sync, with its
    ``outcome`` and its ``old_place`` and ``new_place``: ``events``, ``rejects`` or null.
    """
    source = open_source(spark, source).require(*REVIEW_TABLES)
    store = TableStore(spark, stored)
    retrieved_on = retrieval_time(source).selectExpr("string(retrieved_on)").first()[0]
    previous_snapshot = store.snapshot()
    with store.update(SyncedReviews.clusters) as txn:
        previous_df = stored_events(txn) if "review_events" in txn.tables else None
        table_group = SyncedReviews(source, dashboard)
        table_group.sync(txn, indexed=delivery is not None, max_loss=max_loss)
        txn.notes["retrieved_on"] = retrieved_on and retrieved_on.replace(" ", "T")
    if delivery:
        deliver_changes(store, [table_group], batches, delivery)

    def get_destination_column(side: str) -> Column:
        missing = col(f"{side}.missing")
        return (
            when(missing == "", "events")
            .when(missing != "", "rejects")
            .alias(f"{side}_place")
        )

    touched = txn.touched_since(previous_snapshot, "review_events", "rejected_events")
    outcomes_df = outcomes(previous_df, stored_events(txn), "id", touched)
    return outcomes_df.select(
        "row.*", get_destination_column("old"), get_destination_column("new"), "outcome"
    ).drop("missing")


def crawl_changes(spark: SparkSession, source: SourceLike, stored: str) -> DataFrame:
    """List a new crawl's inserts, updates and deletes since the last sync without applying them.

    A sync propagates deletes, so use this dry run to detect a broken crawl first. Each ``change``
    has a ``key``, the source id of an entity whose type depends on the ``subject``:

    * a commit, for its row in the ``log`` and for its ``files``, branches and line counts;
    * an account, for its owner's profile or employers: ``authors`` and review ``accounts``;
    * a repository with its project, for ``repositories``, and a branch, for ``branches``;
    * a review event, for ``changes``;
    * an issue, for its number or tracker in ``numbers``, and for other fields in ``issues``;
    * a tracker, for ``trackers`` and for the ``retrieval`` time that applies to it.
    """
    source = open_source(spark, source)
    snapshot = TableStore(spark, stored).snapshot()
    change_dfs = []
    for group_cls in (SyncedCommits, SyncedReviews):
        sync_config = group_cls.record(snapshot).get("basis")
        if sync_config and not sync_config["pooled"]:
            text_rules = sync_config["text_rules"]
            scope = sync_config["dashboard"] or PerCommunity()
            subjects = group_cls(source.comparing(text_rules), scope).subjects()
            change_dfs.append(group_cls.tree.compare(snapshot, subjects).listed())
    if not change_dfs:
        raise ValueError(f"nothing in {stored} was synced from a single source")
    return union_all(change_dfs)
