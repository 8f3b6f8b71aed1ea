"""Table storage for the documents in a dashboard's search index.

A store has one table per document type, partitioned by *target*, the index name. Loading upserts
documents by id and leaves the others unchanged.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgelens.operators.frames import create_literal_df, union_all
from forgelens.sinks.documents import DOCUMENT_TYPES, SPARK_TYPES
from forgelens.sinks.outbox import Documents, enqueue_deletes
from forgelens.sinks.store import TableStore, Transaction

# Summary columns for each document type: label, person UUID and timestamp.
_SUMMARY_EXPRESSIONS = {
    "repo": ("repo_name", "CAST(NULL AS string)", "CAST(NULL AS timestamp_ntz)"),
    "commit": ("hash", "author_uuid", "utc_commit"),
    "review": ("review", "uuid", "closed"),
    "event": ("review", "uuid", "event_date"),
}
# Extra columns of a detailed summary, with the source field for each document type that has one.
_DETAIL_EXPRESSIONS = {
    "name": {"commit": "author_name", "review": "name", "event": "name"},
    "project": {
        "repo": "project_name",
        "commit": "project_name",
        "review": "project",
        "event": "project",
    },
    "branch": {"commit": "branch_name", "review": "branch", "event": "branch"},
    "repo_name": {"repo": "repo_name", "commit": "repo_name"},
    "org_name": {"commit": "org_name"},
    "added": {"commit": "added"},
    "patchsets": {"review": "patchsets", "event": "patchsets"},
}


def upsert_documents(
    txn: Transaction, doc_type: str, df: DataFrame, deleted: DataFrame | None = None
) -> DataFrame:
    """Upsert rows with a ``target`` and an optional ``dashboard`` column; return them as stored."""
    doc_spec = DOCUMENT_TYPES[doc_type]
    if "dashboard" not in df.columns:
        df = df.withColumn("dashboard", lit(None).cast("string"))
    documents_df = doc_spec.conform(df, "dashboard", "target")
    return txn.upsert(
        doc_type, documents_df, ["target", doc_spec.key], "target", deleted
    )


@dataclass(frozen=True)
class TargetLoad:
    """An in-progress load into one target, with the ``documents`` written so far."""

    update: Transaction
    target: str
    documents: dict[str, DataFrame] = field(default_factory=dict)

    def add(self, doc_type: str, df: DataFrame) -> DataFrame:
        with_target_df = df.withColumn("target", lit(self.target))
        self.documents[doc_type] = upsert_documents(
            self.update, doc_type, with_target_df
        )
        return self.documents[doc_type]


@contextmanager
def loading(store: TableStore, target: str, delete_old: bool) -> Iterator[TargetLoad]:
    """Load a target atomically, enqueuing deletes for the documents that ``delete_old`` removes."""
    with store.update() as txn:
        previous_docs = (
            read_documents(store, [target]) if delete_old and txn.tables else None
        )
        if previous_docs:
            txn.drop_partitions([target])
        yield (target_load := TargetLoad(txn, target))
        if previous_docs:
            empty_docs = {
                doc_type: df.limit(0) for doc_type, df in previous_docs.items()
            }
            enqueue_deletes(txn, previous_docs, empty_docs | target_load.documents)


def read_documents(
    store: TableStore, targets: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read the documents of every type from one snapshot, optionally filtered by ``targets``."""
    snapshot = store.snapshot()
    target_filter = lit(True) if targets is None else col("target").isin(*targets)

    def read(doc_type: str) -> DataFrame:
        if doc_type in snapshot.tables:
            return snapshot.read(doc_type).filter(target_filter)
        return create_empty_documents(store.spark, doc_type)

    return {doc_type: read(doc_type) for doc_type in DOCUMENT_TYPES}


def create_empty_documents(spark: SparkSession, doc_type: str) -> DataFrame:
    fields = {
        **DOCUMENT_TYPES[doc_type].fields,
        "dashboard": "keyword",
        "target": "keyword",
    }
    schema = ", ".join(
        f"{name} {SPARK_TYPES[field_type]}" for name, field_type in fields.items()
    )
    return create_literal_df(spark, [], schema)


def list_documents(
    store: TableStore, targets: Iterable[str] | None = None, detailed: bool = False
) -> DataFrame:
    """Return one summary row per stored document, with a common schema for all types."""
    return summarize_documents(read_documents(store, targets), detailed)


def summarize_documents(
    documents: Documents, detailed: bool, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one summary row per document, with the columns in ``keep`` appended."""
    detail_exprs = _DETAIL_EXPRESSIONS if detailed else {}

    def summarize(doc_type: str, df: DataFrame) -> DataFrame:
        label, person_uuid, timestamp = _SUMMARY_EXPRESSIONS[doc_type]
        return df.selectExpr(
            "dashboard",
            "target",
            f"'{doc_type}' AS doc_type",
            f"{DOCUMENT_TYPES[doc_type].key} AS id",
            f"{label} AS label",
            f"{person_uuid} AS uuid",
            f"{timestamp} AS doc_date",
            *(
                f"{fields.get(doc_type, 'NULL')} AS {name}"
                for name, fields in detail_exprs.items()
            ),
            *keep,
        )

    return union_all(summarize(*entry) for entry in documents.items())


def read_target_documents(store: TableStore, target: str) -> DataFrame:
    """Read one target's documents with all their fields, preceded by ``doc_type`` and ``doc_id``."""
    return union_all(
        df.drop("target").selectExpr(
            f"'{doc_type}' AS doc_type",
            f"{DOCUMENT_TYPES[doc_type].key} AS doc_id",
            *DOCUMENT_TYPES[doc_type].fields,
        )
        for doc_type, df in read_documents(store, [target]).items()
    )
