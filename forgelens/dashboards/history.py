"""Point-in-time queries, change history and restatements for synced dashboards.

These jobs read the journal (``incremental.journal``) that syncs write under their ``output`` when
given a crawl timestamp. They do not require a source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from forgelens.functions.times import TimestampLike
from forgelens.incremental import journal
from forgelens.incremental.commits import SyncedCommits
from forgelens.incremental.reviews import SyncedReviews
from forgelens.operators.frames import union_all
from forgelens.sinks.documents import DOCUMENT_TYPES
from forgelens.sinks.store import Snapshot, TableStore
from forgelens.sinks.targets import summarize_documents

_SYNCED_FAMILIES = (SyncedCommits, SyncedReviews)
_CRAWL_TIME_EXPR = "CAST(crawled_on AS timestamp_ntz) AS crawled_on"


def documents_as_of(
    spark: SparkSession, output: str, timestamp: TimestampLike
) -> dict[str, DataFrame]:
    """Return full documents by type, as of the last crawl at or before ``timestamp``.

    There are no documents before the first sync. Raises an error if documents existed at
    ``timestamp`` but the journal does not cover it.
    """
    snapshot = _load_journal_snapshot(spark, output)
    documents = {}
    for family in _SYNCED_FAMILIES:
        if current_documents := family.documents(snapshot):
            if not (span := family.journal_span(snapshot)):
                raise ValueError(f"{output} has no journal of its {family.name}")
            documents |= journal.as_of(snapshot, span, current_documents, timestamp)
    return documents


def dashboards_as_of(
    spark: SparkSession, output: str, timestamp: TimestampLike
) -> DataFrame:
    """Return one summary row per document as of ``timestamp`` (see ``documents_as_of``)."""
    return summarize_documents(
        documents_as_of(spark, output, timestamp), detailed=False
    )


def document_changes(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per crawl and changed document, with its ``outcome`` and updated ``fields``."""
    snapshot = _load_journal_snapshot(spark, output)

    def get_changes(doc_type: str) -> DataFrame:
        field_names = DOCUMENT_TYPES[doc_type].fields
        changed_fields_sql = ", ".join(
            f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in field_names
        )
        return journal.entries(snapshot, doc_type).selectExpr(
            _CRAWL_TIME_EXPR,
            "target",
            f"'{doc_type}' AS doc_type",
            "doc_id",
            "outcome",
            f"if(outcome = 'updated', concat_ws(',', {changed_fields_sql}), NULL) AS fields",
        )

    return union_all(map(get_changes, DOCUMENT_TYPES))


def restated_months(spark: SparkSession, output: str) -> DataFrame:
    """Compute the net ``change`` in monthly document counts per crawl, dashboard and document type.

    Commits are counted by commit date, reviews by closing date and events by event date. Undated
    documents, such as repositories, have a null ``month``. Rows with a net change of zero are omitted.
    """
    snapshot = _load_journal_snapshot(spark, output)

    def get_signed_versions(doc_type: str) -> DataFrame:
        unpivot_expr = "stack(2, -1, old, 1, new) AS (sign, version)"
        versions = journal.entries(snapshot, doc_type).selectExpr(
            _CRAWL_TIME_EXPR, unpivot_expr
        )
        return versions.filter("version IS NOT NULL").select(
            "version.*", "crawled_on", "sign"
        )

    versions_by_type = {
        doc_type: get_signed_versions(doc_type) for doc_type in DOCUMENT_TYPES
    }
    month = trunc(col("doc_date").cast("date"), "month").alias("month")
    return (
        summarize_documents(
            versions_by_type, detailed=False, keep=["crawled_on", "sign"]
        )
        .groupBy("crawled_on", "dashboard", "doc_type", month)
        .agg(F.sum("sign").alias("change"))
        .filter("change != 0")
    )


def _load_journal_snapshot(spark: SparkSession, output: str) -> Snapshot:
    snapshot = TableStore(spark, f"{output}/synced").snapshot()
    if not any(family.journal_span(snapshot) for family in _SYNCED_FAMILIES):
        raise ValueError(f"{output} has no journal; syncs keep one if given crawled_on")
    return snapshot
