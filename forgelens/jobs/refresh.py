"""Refresh stored tables incrementally, without a full rewrite.

``stored`` is the ``output`` of an earlier ``commit_table`` or ``review_table`` run. Each job
commits atomically, so an interrupted job leaves the table unchanged and is safe to rerun.

Commits are rebuilt with the table's original build options. The dashboard name may change, but
changing ``all_branches`` or ``keep_unaffiliated`` would corrupt the table and is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forgelens.functions.times import TimestampLike, parse_moment
from forgelens.operators.comparison import differences
from forgelens.operators.frames import create_literal_df
from forgelens.operators.ranges import Ranges
from forgelens.plans.commits import commit_log, restrict_source, wide_commits
from forgelens.plans.reviews import reviews
from forgelens.plans.scope import DEFAULT_DASHBOARD
from forgelens.sinks import outbox
from forgelens.sinks.bulk import DeliveryConfig
from forgelens.sinks.store import TableStore, Transaction
from forgelens.sources import SourceLike, open_source
from forgelens.sources.schemas import COMMIT_TABLES
from forgelens.workspace import materialize

# Default build options for a commit table that has none recorded.
_DEFAULT_OPTIONS = {
    "all_branches": True,
    "since": None,
    "keep_unaffiliated": False,
    "dashboard": DEFAULT_DASHBOARD,
}


def refresh_commits(
    spark: SparkSession,
    source: SourceLike,
    stored: str,
    *,
    since: TimestampLike,
    all_branches: bool | None = None,
    keep_unaffiliated: bool | None = None,
    dashboard: str | None = None,
) -> DataFrame:
    """Recompute the commits authored since a date, upsert them by id, and return the full table.

    This is the cheap nightly run: it never reads the stored rows. Unlike ``sync_commits``, it has
    two limitations. Late-arriving commits authored before ``since`` are missed, and a hash appears
    twice if the date filter causes deduplication to select a different copy.

    A ``since`` earlier than the table's start date backfills it and permanently moves that date.
    """
    source = open_source(spark, source).require(*COMMIT_TABLES)
    with TableStore(spark, stored).update() as txn:
        options = commit_options(txn, all_branches, keep_unaffiliated, dashboard)
        if options["since"] is not None:
            options["since"] = min(
                map(parse_moment, (options["since"], since))
            ).isoformat()
        log_df = commit_log(source, since)
        recent_source = restrict_source(source, log_df, Ranges.covering(log_df, "id"))
        txn.upsert("commits", wide_commits(recent_source, **options), key="id")
        return txn.read("commits")


def refresh_reviews(
    spark: SparkSession,
    source: SourceLike,
    stored: str,
    *,
    dashboard: str = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Upsert a new crawl into the stored reviews, writing only the rows that changed.

    Returns the full table with an ``outcome`` per review: ``inserted``, ``updated``,
    ``unchanged``, or ``kept`` if the review is missing from the new crawl.
    """
    incoming_df = reviews(open_source(spark, source), dashboard)
    with TableStore(spark, stored).update() as txn:
        existing_df = (
            txn.read("reviews") if "reviews" in txn.tables else incoming_df.limit(0)
        )
        changes_df = materialize(differences(existing_df, incoming_df, "id"))
        txn.upsert(
            "reviews", changes_df.filter("new IS NOT NULL").select("new.*"), key="id"
        )
    outcomes_df = changes_df.selectExpr(
        "id",
        """CASE WHEN old.id IS NULL THEN 'inserted' WHEN new.id IS NULL THEN 'kept'
                ELSE 'updated' END AS outcome""",
    )
    return (
        txn.read("reviews")
        .join(outcomes_df, "id", "left")
        .fillna({"outcome": "unchanged"})
    )


def reattribute_commits(
    spark: SparkSession,
    source: SourceLike,
    stored: str,
    *,
    all_branches: bool | None = None,
    keep_unaffiliated: bool | None = None,
    dashboard: str | None = None,
    index: str | None = None,
    batches: str | None = None,
    delivery: DeliveryConfig = DeliveryConfig(),
) -> DataFrame:
    """Reconcile the stored commits with a full rebuild after enrollment corrections.

    Only changed rows are written. Returns the commits that changed employer (``update``), that now
    pass the enrollment filter (``insert``) or that no longer do (``delete``). If the table is
    mirrored to a search ``index``, the upserts and deletes are sent there too.
    """
    store = TableStore(spark, stored)
    with store.update() as txn:
        options = commit_options(txn, all_branches, keep_unaffiliated, dashboard)
        rebuilt_df = wide_commits(open_source(spark, source), **options)
        changes_df = materialize(differences(txn.read("commits"), rebuilt_df, "id"))
        txn.upsert(
            "commits",
            changes_df.filter("new IS NOT NULL").select("new.*"),
            key="id",
            deleted=changes_df.filter("new IS NULL"),
        )
        if index:
            index_changes_df = changes_df.withColumn("target", lit(index))
            outbox.enqueue_keys(
                txn, outbox.get_document_keys({"commit": index_changes_df})
            )
    if index:
        documents = {"commit": store.read("commits").withColumn("target", lit(index))}
        targets_df = create_literal_df(spark, [[index]], "target string")
        outbox.deliver(store, targets_df, {}, documents, batches, delivery)
    reattributed_df = changes_df.filter(
        "NOT (old.org_id <=> new.org_id AND old.org_name <=> new.org_name)"
    )
    return reattributed_df.selectExpr(
        "id",
        "if(new.id IS NULL, old.hash, new.hash) AS hash",
        "coalesce(new.author_uuid, old.author_uuid) AS author_uuid",
        """CASE WHEN old.id IS NULL THEN 'insert' WHEN new.id IS NULL THEN 'delete'
                ELSE 'update' END AS action""",
        "old.org_id AS old_org_id",
        "old.org_name AS old_org_name",
        "new.org_id AS new_org_id",
        "new.org_name AS new_org_name",
    )


def commit_options(
    txn: Transaction,
    all_branches: bool | None,
    keep_unaffiliated: bool | None,
    dashboard: str | None,
) -> dict:
    """Validate build options against the stored ones, then save and return the merged options."""
    stored_options = txn.notes.get("commit_options", {})
    options = _DEFAULT_OPTIONS | stored_options
    for name, value in (
        ("all_branches", all_branches),
        ("keep_unaffiliated", keep_unaffiliated),
    ):
        if value is not None:
            if stored_options.get(name, value) != value:
                raise ValueError(
                    f"the stored commits were built with {name}={stored_options[name]}"
                )
            options[name] = value
    options["dashboard"] = dashboard or options["dashboard"]
    txn.notes["commit_options"] = options
    return options
