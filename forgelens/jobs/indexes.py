"""Publish the dashboard tables to a search index.

The caller provides the transport: pass a ``DeliveryConfig`` whose sender posts one batch. Without a
sender, a job is a dry run that still writes and validates every batch. Publish jobs stop at the
first failed batch and, on success, return the published documents. Upload jobs record delivery
receipts instead and are resumable, as is any publish job with ``receipts`` enabled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgelens.functions.times import TimestampLike
from forgelens.plans.commits import wide_commits
from forgelens.plans.repos import repos
from forgelens.plans.reviews import complete_events, reviews
from forgelens.plans.scope import DEFAULT_DASHBOARD
from forgelens.session import shuffle_cleanup
from forgelens.sinks.bulk import BulkLoad, DeliveryConfig
from forgelens.sinks.receipts import Upload
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import (
    Intermediate,
    materialize,
    resolve_output_folder,
    scratch_tables,
)


def index_name(dashboard: str, family: str) -> str:
    """Return the index name for a dashboard's commits (family ``scm``) or reviews (``scr``)."""
    return f"{dashboard.lower()}-{family}"


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    index: str | Column,
    output: str | None,
    delivery: DeliveryConfig,
) -> BulkLoad:
    """Write one table per document type as batches for ``index``, then send them."""
    upload = Upload(spark, resolve_output_folder(spark, output, "bulk_load"))
    if delivery.receipts:
        upload.begin(tables, index, delivery)
        upload.run(delivery)
    else:
        upload.load.write(tables, index, delivery)
        upload.load.send(delivery)
    return upload.load


def publish_commit_index(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    delivery: DeliveryConfig = DeliveryConfig(),
    all_branches: bool = True,
    since: TimestampLike | None = None,
    dashboard: str = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Publish repositories and commits to the index ``<dashboard>-scm``."""
    source = open_source(spark, source)
    commits_df = wide_commits(
        source, all_branches=all_branches, since=since, dashboard=dashboard
    )
    tables = {"commit": commits_df, "repo": repos(source)}
    index = index_name(dashboard, "scm")
    return publish(spark, tables, index, output, delivery).read()


def publish_review_index(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    delivery: DeliveryConfig = DeliveryConfig(),
    dashboard: str = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Publish reviews and their complete events to the index ``<dashboard>-scr``.

    The index stores an event's patchset as an integer; non-integer values are published as null.
    """
    source = open_source(spark, source)
    index = index_name(dashboard, "scr")
    with Intermediate(reviews(source, dashboard)) as staged_reviews:
        tables = {
            "review": staged_reviews.rows,
            "event": complete_events(source, staged_reviews.rows, dashboard),
        }
        return publish(spark, tables, index, output, delivery).read()


def upload_indexes(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    *,
    delivery: DeliveryConfig,
    all_branches: bool = True,
    since: TimestampLike | None = None,
    dashboard: str = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Send all documents for a dashboard's two indexes once, recording a receipt for each.

    The sender must return the index's response. A failed batch does not block the others and is
    retried by the next ``resume_upload``. Use ``Upload(spark, output)`` to check whether a retry is
    needed and to inspect the quarantine of rejected documents. Returns each document's current
    outcome.
    """
    source = open_source(spark, source)
    upload = Upload(spark, output)
    commits_df = wide_commits(
        source, all_branches=all_branches, since=since, dashboard=dashboard
    )
    with scratch_tables(), shuffle_cleanup(spark):
        reviews_df = materialize(reviews(source, dashboard))
        tables_by_family = {
            "scm": {"commit": commits_df, "repo": repos(source)},
            "scr": {
                "review": reviews_df,
                "event": complete_events(source, reviews_df, dashboard),
            },
        }
        tables = {
            doc_type: df.withColumn("target", lit(index_name(dashboard, family)))
            for family, family_tables in tables_by_family.items()
            for doc_type, df in family_tables.items()
        }
        upload.begin(tables, col("target"), delivery)
    return resume_upload(spark, output, delivery=delivery)


def resume_upload(
    spark: SparkSession, output: str, *, delivery: DeliveryConfig
) -> DataFrame:
    """Send documents the index has not yet accepted or rejected, and return all document outcomes.

    Needs only the state that earlier runs stored at ``output``. Sends nothing if no documents are
    pending.
    """
    upload = Upload(spark, output)
    upload.run(delivery)
    return upload.outcomes()
