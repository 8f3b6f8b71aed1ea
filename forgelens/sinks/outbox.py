"""Transactional outbox that syncs updates and deletes of stored documents to a search index.

A job enqueues the keys of changed documents in the store's ``outbox`` table, in the transaction
that changes them. A delivery sends each document's current state, or a delete action if it no
longer exists, and only then dequeues its key. A failed delivery is thus retried by the next one.

With ``receipts`` enabled, pending changes go to an ``Upload`` instead, which tolerates failed
responses. Unsettled documents are re-enqueued, and documents that the index rejects stay in the
store's ``refused`` table until a later version is accepted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from forgelens.operators.frames import union_all
from forgelens.operators.joins import KeySet, lookup_join
from forgelens.session import shuffle_cleanup
from forgelens.sinks.bulk import BulkLoad, DeliveryConfig
from forgelens.sinks.documents import DOCUMENT_TYPES
from forgelens.sinks.receipts import Upload
from forgelens.sinks.store import Snapshot, TableStore, Transaction
from forgelens.workspace import Intermediate, resolve_output_folder, scratch_tables

OUTBOX, REFUSED = "outbox", "refused"
DOCUMENT_KEY = ["target", "doc_type", "doc_id"]

_DOCUMENT_KEY_SCHEMA = "target string, doc_type string, doc_id long"

# One DataFrame per document type, each with a ``target`` column.
Documents = Mapping[str, DataFrame]
# A target filter: a DataFrame with a ``target`` column, or a predicate on that column.
Targets = DataFrame | Column


def get_document_keys(documents: Documents) -> DataFrame:
    return union_all(
        df.selectExpr(
            "target",
            f"'{doc_type}' AS doc_type",
            f"{DOCUMENT_TYPES[doc_type].key} AS doc_id",
        )
        for doc_type, df in documents.items()
    )


def enqueue_keys(txn: Transaction, keys_df: DataFrame) -> DataFrame:
    """Enqueue document keys for the next delivery and return them as stored."""
    return txn.upsert(OUTBOX, keys_df, DOCUMENT_KEY)


def enqueue_deletes(txn: Transaction, before: Documents, after: Documents) -> DataFrame:
    """Enqueue the keys of documents that are in ``before`` but not in ``after``."""
    return enqueue_keys(
        txn,
        get_document_keys(before).join(get_document_keys(after), DOCUMENT_KEY, "anti"),
    )


def get_pending_keys(snapshot: Snapshot) -> DataFrame:
    """Return the document keys awaiting delivery."""
    return snapshot.read_or_empty(OUTBOX, _DOCUMENT_KEY_SCHEMA)


def refused(snapshot: Snapshot) -> DataFrame:
    """Return the keys whose latest action was rejected, with ``reason``, ``detail`` and ``text``."""
    schema = f"{_DOCUMENT_KEY_SCHEMA}, reason string, detail string, text string"
    return snapshot.read_or_empty(REFUSED, schema)


def deliver(
    store: TableStore,
    targets: Targets,
    new_docs: Documents,
    stored_docs: Documents,
    output: str | None,
    config: DeliveryConfig,
) -> BulkLoad:
    """Send a run's ``new_docs`` and all pending outbox changes for ``targets``.

    Each key gets at most one action, so batches are idempotent and may arrive in any order. Any
    interrupted upload is finished first, so stale data never overwrites newer data.
    """
    _resume_upload(store, config)
    upload = Upload(
        store.spark, resolve_output_folder(store.spark, output, "bulk_load")
    )
    with scratch_tables(), shuffle_cleanup(store.spark):
        documents, deleted_keys = _get_pending_changes(
            store.snapshot(), targets, new_docs, stored_docs
        )
        if use_receipts := config.receipts and bool(documents):
            upload.begin(
                documents, col("target"), config, deleted_keys, superseding=True
            )
        else:
            upload.load.write(documents, col("target"), config, deleted_keys)
            upload.load.send(config)
    if use_receipts or deleted_keys is not None:
        with store.update() as txn:
            if deleted_keys is not None:
                txn.replace(
                    OUTBOX,
                    _filter_by_targets(get_pending_keys(txn), targets, "anti"),
                    DOCUMENT_KEY,
                )
            if use_receipts:
                txn.notes["upload"] = upload.load.folder.path
        _resume_upload(store, config)
    return upload.load


def _filter_by_targets(keys_df: DataFrame, targets: Targets, how: str) -> DataFrame:
    if isinstance(targets, Column):
        return keys_df.filter(targets if how == "semi" else ~targets)
    return lookup_join(keys_df, targets, "target", how)


def _get_pending_changes(
    snapshot: Snapshot, targets: Targets, new_docs: Documents, stored_docs: Documents
) -> tuple[Documents, DataFrame | None]:
    """Return the documents to send and the keys to delete (``None`` if no keys are pending).

    Stored documents are looked up by the pending keys or, if most are pending, by their complement.
    """
    if OUTBOX not in snapshot.tables:
        return new_docs, None
    counts = {
        doc_type: count_if(col("doc_type") == doc_type) for doc_type in DOCUMENT_TYPES
    }
    pending = Intermediate(
        _filter_by_targets(get_pending_keys(snapshot), targets, "semi"), **counts
    )
    if not any(pending.metrics.values()):
        return new_docs, None
    backlog_df = (
        pending.rows.join(get_document_keys(new_docs), DOCUMENT_KEY, "anti")
        if new_docs
        else pending.rows
    )

    def lookup_pending_documents(doc_type: str) -> DataFrame:
        if not pending.metrics[doc_type]:
            return stored_docs[doc_type].limit(0)
        key_cols = ["target", DOCUMENT_TYPES[doc_type].key]
        keys_df = (
            backlog_df.filter(col("doc_type") == doc_type)
            .select("target", "doc_id")
            .toDF(*key_cols)
        )
        pending_keys = KeySet(keys_df, pending.metrics[doc_type])
        if (
            pending_keys.is_small
            or doc_type in new_docs
            or 2 * pending_keys.size < stored_docs[doc_type].count()
        ):
            return pending_keys.matching(stored_docs[doc_type])
        keyed_df = stored_docs[doc_type].dropna(subset=key_cols)
        return KeySet.of(
            keyed_df.select(*key_cols).join(keys_df, key_cols, "anti")
        ).others(keyed_df)

    changed = {doc_type: lookup_pending_documents(doc_type) for doc_type in stored_docs}
    combined = {
        doc_type: union_all([new_docs[doc_type], changed[doc_type]])
        for doc_type in new_docs
        if doc_type in changed
    }
    return {**new_docs, **changed, **combined}, backlog_df.join(
        get_document_keys(changed), DOCUMENT_KEY, "anti"
    )


def _resume_upload(store: TableStore, config: DeliveryConfig) -> None:
    """Finish the store's in-progress upload, if there is one, and record its results."""
    if (folder := store.snapshot().notes.get("upload")) is None:
        return
    upload = Upload(store.spark, folder)
    progress = upload.finish_run(config)
    with store.update() as txn:
        del txn.notes["upload"]
        if progress.unsettled:
            enqueue_keys(txn, _extract_document_keys(upload.unsettled()))
        if progress.refused or REFUSED in txn.tables:
            accepted_keys = _extract_document_keys(
                upload.receipts().filter("answer = 'accepted'")
            )
            resolved_keys = accepted_keys.join(refused(txn), DOCUMENT_KEY, "semi")
            rejected_df = _extract_document_keys(
                upload.quarantine(), "reason", "detail", "text"
            )
            txn.upsert(REFUSED, rejected_df, DOCUMENT_KEY, deleted=resolved_keys)


def _extract_document_keys(receipts_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract document keys from receipts, taking a missing type from the index name's suffix."""
    return receipts_df.selectExpr(
        "nvl2(doc_type, index_name, regexp_replace(index_name, '-[a-z]+$', '')) AS target",
        "coalesce(doc_type, substring_index(index_name, '-', -1)) AS doc_type",
        "bigint(doc_id) AS doc_id",
        *extra_cols,
    )
