"""Write and send batches in the search index bulk format: an action line, then a document line.

Batches are staged in files before they are sent, so a retry after a failed request or a lost
executor sends an identical payload. Every action includes its document's id, which makes retries
idempotent. A removal is a delete action without a document line.

The files are gzipped because every document repeats its field names. Senders receive plain text.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    lit,
    replace,
    struct,
    to_json,
)

from forgelens.files import HadoopDirectory
from forgelens.functions.encoding import encode_for_json
from forgelens.operators.frames import create_literal_df, union_all
from forgelens.session import (
    OPEN_FILE_SETTINGS,
    map_concurrently,
    shuffle_cleanup,
    recommended,
)
from forgelens.sinks.documents import DOCUMENT_TYPES
from forgelens.sinks.versions import VersionedFolder

DEFAULT_BATCH_SIZE = 10_000

_MAPPING_FILE = "mapping.json"
_REMOVALS = "removals"
# Action line prefixes. They can't match inside a document, where the quotes would be escaped.
_INDEX_ACTION_PREFIX = '{"index":{'
_DELETE_ACTION_PREFIX = '{"delete":{'
_ACTION_METADATA_SCHEMA = "_index string, _type string, _id string"
_DOCUMENT_KEY_SCHEMA = "index_name string, doc_type string, doc_id string"

# Sends one batch's payload from an executor. With receipts enabled, it returns the response body.
# Otherwise it raises if any part of the batch was rejected.
Sender = Callable[[str], str | None]


def encode_index_actions(
    df: DataFrame, doc_type: str, index: str | Column, typed: bool = True
) -> DataFrame:
    """Encode each row as an action line and a document line, in the column ``text``.

    Documents use ISO dates and explicit nulls. ``index`` is an index name or a per-row expression.
    """
    doc_spec = DOCUMENT_TYPES[doc_type]
    conformed_df = doc_spec.conform(df.withColumn("_index", lit(index)), "_index")
    metadata = _action_metadata(col("_index"), lit(doc_type), col(doc_spec.key), typed)
    document = struct(
        *(encode_for_json(conformed_df.schema[name], "iso") for name in doc_spec.fields)
    )
    lines = concat_ws(
        "\n",
        to_json(struct(metadata.alias("index"))),
        to_json(document, {"ignoreNullFields": "false"}),
    )
    return conformed_df.select(lines.alias("text"))


def encode_delete_actions(
    deletes_df: DataFrame, index: str | Column, typed: bool = True
) -> DataFrame:
    """Encode each ``doc_type`` and ``doc_id`` as a delete action, in the column ``text``."""
    metadata = _action_metadata(lit(index), col("doc_type"), col("doc_id"), typed)
    return deletes_df.select(to_json(struct(metadata.alias("delete"))).alias("text"))


def _action_metadata(
    index: Column, doc_type: Column, doc_id: Column, typed: bool
) -> Column:
    if typed:
        target_columns = [index.alias("_index"), doc_type.alias("_type")]
    else:
        target_columns = [concat(index, lit("-"), doc_type).alias("_index")]
    return struct(*target_columns, doc_id.cast("string").alias("_id"))


def write_batches(actions_df: DataFrame, folder: str, batch_size: int) -> None:
    """Write ``text`` to batch files by ``doc_type``. Partitioning the write avoids empty files."""
    writer = actions_df.write.partitionBy("doc_type").option(
        "maxRecordsPerFile", batch_size
    )
    with recommended(actions_df.sparkSession, OPEN_FILE_SETTINGS):
        writer.text(folder, compression="gzip")


def dry_run_sender() -> Sender:
    """Return a sender that validates each batch's line structure without sending it."""

    def validate_batch(batch: str) -> None:
        if (
            not batch.endswith("\n")
            or (batch.count("\n") - batch.count(_DELETE_ACTION_PREFIX)) % 2
        ):
            raise ValueError(
                "a batch must consist of whole lines, in pairs but for removals"
            )

    return validate_batch


@dataclass(frozen=True)
class DeliveryConfig:
    """Settings for sending documents to a search index.

    Attributes:
        sender: Posts one batch. The default only validates batches and posts nothing.
        typed: Whether actions include a ``_type``. Disable it for a server that allows one type per
            index; each type then goes to the index ``<index>-<type>``.
        connections: Maximum number of tasks sending at once. A cluster can easily overload an
            index.
        receipts: Whether to store the index's response for every document. If enabled, a failed
            batch doesn't stop the others, and only the documents still pending are retried.
    """

    sender: Sender = field(default_factory=dry_run_sender)
    batch_size: int = DEFAULT_BATCH_SIZE
    typed: bool = True
    connections: int | None = None
    receipts: bool = False

    def __post_init__(self) -> None:
        if self.batch_size < 1 or (
            self.connections is not None and self.connections < 1
        ):
            raise ValueError("batch_size and connections must be positive")


class BulkLoad:
    """A folder with the batch files and index mappings of the latest load.

    After a ``write``, ``written`` holds the action count for each document type and ``removals``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path, retention=1)
        self.written: dict[str, int] = {}

    def write(
        self,
        tables: Mapping[str, DataFrame],
        index: str | Column,
        config: DeliveryConfig,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Write each document type's table as batch files, along with its ``mapping.json``."""
        version, _ = self.folder.current()
        action_dfs = {
            name: encode_index_actions(tables[name], name, index, config.typed)
            for name in tables
        }
        if deletes_df is not None:
            action_dfs[_REMOVALS] = encode_delete_actions(
                deletes_df, index, config.typed
            )
        self.written = {}

        def write_actions(name: str) -> str:
            location = self.folder.new_data_folder(name)
            observation = Observation()
            folder = HadoopDirectory(self.spark, self.folder / location)
            observed_df = action_dfs[name].observe(
                observation, count("*").alias("actions")
            )
            output_df = observed_df.withColumn("doc_type", lit(name))
            write_batches(output_df, folder / "batches", config.batch_size)
            self.written[name] = observation.get["actions"]
            if name in tables:
                type_mapping = DOCUMENT_TYPES[name].mapping()
                index_mapping = {name: type_mapping} if config.typed else type_mapping
                folder.create_text(_MAPPING_FILE, json.dumps(index_mapping))
            return location

        with shuffle_cleanup(self.spark):
            self.folder.publish(
                version + 1, map_concurrently(self.spark, write_actions, action_dfs)
            )

    def mapping(self, doc_type: str) -> dict:
        location = self.folder.current()[1][doc_type]
        return json.loads(self.folder.read_text(f"{location}/{_MAPPING_FILE}"))

    def send(self, config: DeliveryConfig) -> None:
        """Pass every batch to the sender, with at-least-once delivery."""
        sender = config.sender
        max_connections = config.connections

        def send_partition(batches: Iterator[Row]) -> None:
            for batch in batches:
                sender(batch.value)

        if folders := list(self.batch_folders().values()):
            batches_df = self.spark.read.text(
                folders, wholetext=True, recursiveFileLookup=True
            )
            (
                batches_df.coalesce(max_connections) if max_connections else batches_df
            ).foreachPartition(send_partition)

    def read(self, *doc_types: str) -> DataFrame:
        """Read the staged documents of the given types, or of all types by default.

        Each row has ``index_name``, ``doc_type``, ``doc_id`` and the document's fields.
        """
        folders = self.batch_folders()
        selected_types = doc_types or [name for name in folders if name != _REMOVALS]
        if not selected_types:
            return create_literal_df(self.spark, [], _DOCUMENT_KEY_SCHEMA)
        return union_all(
            self._decode(doc_type, folders[doc_type]) for doc_type in selected_types
        )

    def removals(self) -> DataFrame:
        """Return the ``index_name``, ``doc_type`` and ``doc_id`` of each staged delete action."""
        if (folder := self.batch_folders().get(_REMOVALS)) is None:
            return create_literal_df(self.spark, [], _DOCUMENT_KEY_SCHEMA)
        actions_df = self.spark.read.json(
            folder, f"delete struct<{_ACTION_METADATA_SCHEMA}>", mode="FAILFAST"
        )
        return actions_df.select("delete.*").toDF("index_name", "doc_type", "doc_id")

    def actions(self) -> DataFrame:
        """Return the document key and ``action`` (``index`` or ``delete``) of each batch entry."""
        if not (folders := list(self.batch_folders().values())):
            return create_literal_df(
                self.spark, [], f"{_DOCUMENT_KEY_SCHEMA}, action string"
            )
        lines_df = self.spark.read.text(folders, recursiveFileLookup=True)
        line = col("value")
        action_lines_df = lines_df.filter(
            line.startswith(_INDEX_ACTION_PREFIX)
            | line.startswith(_DELETE_ACTION_PREFIX)
        )
        parsed_df = action_lines_df.select(
            explode(from_json(line, f"map<string, struct<{_ACTION_METADATA_SCHEMA}>>"))
        )
        return parsed_df.select("value.*", "key").toDF(
            "index_name", "doc_type", "doc_id", "action"
        )

    def batch_folders(self) -> dict[str, str]:
        _, manifest = self.folder.current()
        return {
            doc_type: self.folder / f"{location}/batches"
            for doc_type, location in manifest.items()
        }

    def _decode(self, doc_type: str, folder: str) -> DataFrame:
        """Split the files on the action prefix and parse each action and document as one object."""
        pairs_df = self.spark.read.text(folder, lineSep=_INDEX_ACTION_PREFIX).filter(
            "value != ''"
        )
        merged_json = replace("value", lit("}}\n{"), lit(',"document":{'))
        doc_schema = DOCUMENT_TYPES[doc_type].json_schema()
        parsed = from_json(
            concat(lit("{"), merged_json, lit("}")),
            f"{_ACTION_METADATA_SCHEMA}, document struct<{doc_schema}>",
            {"mode": "FAILFAST"},
        )
        return pairs_df.select(parsed.alias("pair")).selectExpr(
            "pair._index AS index_name",
            "pair._type AS doc_type",
            "pair._id AS doc_id",
            "pair.document.*",
        )
