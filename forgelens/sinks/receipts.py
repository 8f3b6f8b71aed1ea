"""Resumable uploads that tolerate partial failures by recording a receipt for every document.

The sender returns the body of the index's bulk response, which has one item per action.
A receipt's ``answer`` is ``accepted``, ``refused`` (permanently rejected, with a ``reason``),
``busy``, or ``none`` if the sender raised or returned no usable response. The last two leave a
document *unsettled*, meaning that it needs a retry.

The first run sends the batches of a ``BulkLoad``. Later runs regroup the unsettled documents into
full batches and retry them. Receipts are checkpointed after each step, so an interrupted run
resumes where it stopped. Only an interrupted step or a retried task sends duplicates.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    max_by,
    min_by,
    pmod,
    regexp_extract,
    rtrim,
    split,
    substring_index,
    xxhash64,
)

from forgelens.operators.frames import union_all
from forgelens.sinks.bulk import BulkLoad, DeliveryConfig, Sender, write_batches
from forgelens.sinks.store import TableStore, Transaction

log = logging.getLogger(__name__)

BATCHES_PER_STEP = 10_000
# HTTP status codes to retry, in addition to 5xx server errors.
RETRYABLE_STATUSES = (408, 429)

_DOCUMENT_KEY = ["index_name", "doc_type", "doc_id"]
_RECEIPT_COLUMNS = ["run", "batch", *_DOCUMENT_KEY, "answer", "reason", "detail"]
# Receipts of documents that were not accepted also store the payload.
_TABLE_COLUMNS = {
    "accepted": _RECEIPT_COLUMNS,
    "quarantine": [*_RECEIPT_COLUMNS, "text"],
    "unsettled": [*_RECEIPT_COLUMNS, "text"],
}
_BATCH_SCHEMA = "batch string, value string"
_ACTION_SEPARATOR_PATTERN = r'\n(?=\{"(?:index|delete)":\{)'
_RESPONSE_ITEM_SCHEMA = "map<string, struct<_index string, _type string, _id string, status int, error string>>"


@dataclass(frozen=True)
class UploadProgress:
    """The latest run number and the document counts by status for the whole upload."""

    run: int
    accepted: int
    refused: int
    unsettled: int

    @property
    def is_complete(self) -> bool:
        return not self.unsettled


class Upload:
    """A resumable upload: a ``BulkLoad`` folder and the ``receipts`` for its latest batches."""

    def __init__(
        self, spark: SparkSession, path: str, batches_per_step: int = BATCHES_PER_STEP
    ):
        self.spark = spark
        self.load = BulkLoad(spark, path)
        self._ledger = TableStore(spark, f"{path}/receipts")
        self._batches_per_step = batches_per_step

    def begin(
        self,
        tables: Mapping[str, DataFrame],
        index: str | Column,
        config: DeliveryConfig,
        deleted_keys: DataFrame | None = None,
        superseding: bool = False,
    ) -> None:
        """Write the batches of a new upload, like ``BulkLoad.write``.

        The previous upload must be complete unless this one is ``superseding`` its unsettled documents.
        """
        if not (superseding or self.progress().is_complete):
            raise ValueError(
                f"the upload in {self.load.folder.path} has unsettled documents"
            )
        self.load.write(tables, index, config, deleted_keys)
        with self._ledger.update() as txn:
            txn.drop(*_TABLE_COLUMNS)
            doc_count = sum(self.load.written.values())
            txn.notes = {"documents": doc_count, "accepted": 0, "refused": 0, "run": 0}
            self._open_run(
                txn, list(self.load.batch_folders().values()), doc_count, config
            )

    def run(self, config: DeliveryConfig) -> UploadProgress:
        """Send each unsettled document once, or resume an interrupted run. Failed sends don't raise."""
        state = self._ledger.snapshot().notes
        if not state:
            raise ValueError(f"no upload was begun in {self.load.folder.path}")
        if state["step"] == state["steps"] and (
            unsettled_count := self.progress().unsettled
        ):
            with self._ledger.update() as txn:
                self._open_run(txn, [self._rebatch(config)], unsettled_count, config)
        return self.finish_run(config)

    def finish_run(self, config: DeliveryConfig) -> UploadProgress:
        """Send any remaining batches of the latest run."""
        state = self._ledger.snapshot().notes
        for _ in range(state["step"], state["steps"]):
            self._step(config)
        progress = self.progress()
        if not progress.is_complete:
            log.warning("the upload is incomplete and needs another run: %s", progress)
        return progress

    def progress(self) -> UploadProgress:
        state = self._ledger.snapshot().notes
        run, accepted, refused = (
            state.get(name, 0) for name in ("run", "accepted", "refused")
        )
        return UploadProgress(
            run, accepted, refused, state.get("documents", 0) - accepted - refused
        )

    def receipts(self) -> DataFrame:
        """Return one row per document and ``run``, with the ``batch`` it was sent in."""
        snapshot = self._ledger.snapshot()
        return union_all(
            snapshot.read(table).select(*_RECEIPT_COLUMNS) for table in _TABLE_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the receipts of rejected documents, with the payload in ``text``."""
        return self._ledger.read("quarantine")

    def unsettled(self) -> DataFrame:
        """Return the latest run's receipts of documents to retry, with the payload in ``text``."""
        snapshot = self._ledger.snapshot()
        return snapshot.read("unsettled", col("run") == snapshot.notes["run"])

    def outcomes(self) -> DataFrame:
        """Return each document's ``first_answer``, latest ``outcome`` and number of ``attempts``."""
        return (
            self.receipts()
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                min_by("answer", "run").alias("first_answer"),
                max_by("answer", "run").alias("outcome"),
                F.max("reason").alias("reason"),
                count("*").alias("attempts"),
            )
        )

    def _open_run(
        self,
        txn: Transaction,
        folders: list[str],
        doc_count: int,
        config: DeliveryConfig,
    ) -> None:
        num_steps = max(
            math.ceil(doc_count / config.batch_size / self._batches_per_step), 1
        )
        txn.notes.update(
            run=txn.notes["run"] + 1, folders=folders, step=0, steps=num_steps
        )

    def _rebatch(self, config: DeliveryConfig) -> str:
        folder = self._ledger.folder / self._ledger.folder.new_data_folder("batches")
        doc_type = regexp_extract("batch", "=(.*)/", 1).alias("doc_type")
        write_batches(
            self.unsettled().select(doc_type, "text"), folder, config.batch_size
        )
        return folder

    def _step(self, config: DeliveryConfig) -> None:
        with self._ledger.update() as txn:
            state = txn.notes
            files_df = self.spark.read.text(
                state["folders"], wholetext=True, recursiveFileLookup=True
            )
            batch_name = substring_index("_metadata.file_path", "/", -2)
            in_current_step = (
                pmod(xxhash64(batch_name), lit(state["steps"])) == state["step"]
            )
            batches_df = files_df.filter(in_current_step).select(
                batch_name.alias("batch"), "value"
            )
            if config.connections:
                batches_df = batches_df.coalesce(config.connections)
            receipts_df = _parse_receipts(_send_batches(batches_df, config.sender))
            table_expr = "decode(answer, 'accepted', 'accepted', 'refused', 'quarantine', 'unsettled')"
            txn.route(
                receipts_df.withColumn("run", lit(state["run"])),
                expr(table_expr),
                _TABLE_COLUMNS,
            )
            state["accepted"] += txn.written["accepted"]
            state["refused"] += txn.written["quarantine"]
            state["step"] += 1


def _send_batches(batches_df: DataFrame, sender: Sender) -> DataFrame:
    """Send each batch and add its ``response``, or the ``failure`` if the sender raised."""

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            records.slice(i, 1)
            for records in record_batches
            for i in range(len(records))
        ):
            try:
                response, failure = sender(batch["value"][0].as_py()), None
            except Exception as error:
                response, failure = None, repr(error)
            with_response = batch.append_column(
                "response", pa.array([response], pa.string())
            )
            yield with_response.append_column(
                "failure", pa.array([failure], pa.string())
            )

    return batches_df.mapInArrow(
        send_partition, f"{_BATCH_SCHEMA}, response string, failure string"
    )


def _parse_receipts(responses_df: DataFrame) -> DataFrame:
    """Match response items to actions by position. A mismatched id counts as no response."""
    payloads = split(rtrim("value", lit("\n")), _ACTION_SEPARATOR_PATTERN).alias("text")
    items = coalesce(
        from_json("response", f"items array<{_RESPONSE_ITEM_SCHEMA}>")["items"], array()
    )
    return (
        responses_df.select(
            "batch", "failure", inline(arrays_zip(payloads, items.alias("item")))
        )
        .filter("text IS NOT NULL")
        .withColumn(
            "action",
            map_entries(
                from_json(substring_index("text", "\n", 1), _RESPONSE_ITEM_SCHEMA)
            ),
        )
        .selectExpr("*", "action[0].value AS asked", "item[action[0].key] AS told")
        .withColumn(
            "answer",
            expr(
                f"""CASE WHEN told._id IS DISTINCT FROM asked._id OR told.status IS NULL THEN 'none'
                    WHEN told.status BETWEEN 200 AND 299 THEN 'accepted'
                    WHEN told.status = 404 AND action[0].key = 'delete' THEN 'accepted'
                    WHEN told.status >= 500 OR told.status IN {RETRYABLE_STATUSES} THEN 'busy'
                    ELSE 'refused' END"""
            ),
        )
        .selectExpr(
            "batch",
            "asked._index AS index_name",
            "asked._type AS doc_type",
            "asked._id AS doc_id",
            "answer",
            """if(answer = 'refused',
                  coalesce(get_json_object(told.error, '$.type'), told.error, string(told.status)),
                  NULL) AS reason""",
            "if(answer = 'none', failure, get_json_object(told.error, '$.reason')) AS detail",
            "if(answer = 'accepted', NULL, text) AS text",
        )
    )
