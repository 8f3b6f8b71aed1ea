"""Keep a stored target and the search index of the same name in sync."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forgelens.operators.comparison import differences
from forgelens.operators.frames import create_literal_df
from forgelens.session import map_concurrently
from forgelens.sinks import outbox
from forgelens.sinks.bulk import BulkLoad, DeliveryConfig
from forgelens.sinks.documents import DOCUMENT_TYPES
from forgelens.sinks.store import TableStore
from forgelens.sinks.targets import upsert_documents, loading, read_documents
from forgelens.workspace import Intermediate


@dataclass(frozen=True)
class MirroredTarget:
    """A target whose writes are committed atomically and then replicated to its search index.

    If delivery fails, the call is safe to retry and still sends the pending upserts and deletes.
    """

    store: TableStore
    name: str
    batches: str | None = None
    delivery: DeliveryConfig = field(default_factory=DeliveryConfig)

    def load(
        self, tables: Mapping[str, DataFrame], delete_old: bool = False
    ) -> BulkLoad:
        """Load one table per document type. ``delete_old`` deletes other documents of any type."""
        with loading(self.store, self.name, delete_old) as run:
            map_concurrently(
                self.store.spark,
                lambda doc_type: run.add(doc_type, tables[doc_type]),
                tables,
            )
        return self.publish(run.documents)

    def correct(self, doc_type: str, rebuilt_df: DataFrame) -> BulkLoad:
        """Reconcile one document type with ``rebuilt_df``, writing and sending only the changes."""
        doc_spec = DOCUMENT_TYPES[doc_type]
        stored_df = read_documents(self.store, [self.name])[doc_type]
        with Intermediate(
            differences(stored_df, doc_spec.conform(rebuilt_df), doc_spec.key)
        ) as diff:
            changes_df = diff.rows.withColumn("target", lit(self.name))
            with self.store.update() as txn:
                upserts_df = changes_df.filter("new IS NOT NULL").select(
                    "new.*", "target"
                )
                upsert_documents(
                    txn, doc_type, upserts_df, deleted=changes_df.filter("new IS NULL")
                )
                outbox.enqueue_keys(
                    txn, outbox.get_document_keys({doc_type: changes_df})
                )
        return self.publish({})

    def publish(self, new_docs: outbox.Documents) -> BulkLoad:
        """Send newly stored documents and any pending outbox entries to the index."""
        targets_df = create_literal_df(self.store.spark, [[self.name]], "target string")
        stored_docs = read_documents(self.store, [self.name])
        return outbox.deliver(
            self.store, targets_df, new_docs, stored_docs, self.batches, self.delivery
        )
