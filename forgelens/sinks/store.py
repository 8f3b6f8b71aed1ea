"""Named Parquet tables with overwrite, append and upsert support in multi-table transactions.

An upsert writes only the incoming rows, as a new segment (a *load*). Reads anti-join older segments
against the keys of newer ones, so refresh cost scales with the change rather than the table size.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit
from pyspark.sql.types import StructType

from forgelens.operators.frames import column_names, create_literal_df, union_all
from forgelens.operators.joins import KeySet
from forgelens.session import OPEN_FILE_SETTINGS, shuffle_cleanup, recommended
from forgelens.sinks.versions import VersionedFolder
from forgelens.sources import MissingTable, Source
from forgelens.workspace import resolve_output_folder

# Compact a table when its segment count or its worst-case read amplification (rows scanned per
# row returned) exceeds these limits.
MAX_LOADS = 12
MAX_READ_OVERHEAD = 3

# Clustered and partitioned writes sort each task's rows. Spark sizes tasks by their compressed
# shuffle or file input, but the materialized rows are over ten times larger.
SORTED_WRITE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}

_DELETED_COLUMN = "_deleted"


@dataclass
class _Segment:
    """The files from a single write, and any partitions dropped from it since."""

    folder: str
    rows: int
    dropped: list[str] = field(default_factory=list)


@dataclass
class _TableMetadata:
    columns: dict[str, str]
    key: list[str]
    partition_by: str | None
    loads: list[_Segment] = field(default_factory=list)

    @property
    def file_schema(self) -> str:
        fields = {**self.columns, _DELETED_COLUMN: "boolean"}
        return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())

    def first_load_to_merge(self) -> int | None:
        """Return the index of the first segment to compact, or ``None`` if no compaction is due.

        Large segments are deferred until newer ones hold at least as many rows in total.
        """
        sizes = [segment.rows for segment in self.loads]
        if self.key and sum(sizes) > MAX_READ_OVERHEAD * max(sizes, default=0):
            return 0
        if len(sizes) <= MAX_LOADS:
            return None
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return next(candidates, len(sizes) - 2)


class Snapshot:
    """A view of a store's tables and job metadata (``notes``) at a single version."""

    def __init__(self, folder: VersionedFolder):
        self._folder = folder
        self.spark = folder.spark
        self.version, manifest = folder.current()
        self.notes: dict = manifest.get("notes", {})
        self._tables = {
            name: _TableMetadata(
                **{
                    **table,
                    "loads": [_Segment(**segment) for segment in table["loads"]],
                }
            )
            for name, table in manifest.get("tables", {}).items()
        }

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def stamp(self, name: str) -> list[dict] | None:
        """Return a fingerprint for tracking changes in ``notes``; ``None`` for a missing table."""
        return asdict(self._tables[name])["loads"] if name in self._tables else None

    def read(self, name: str, where: Column | None = None) -> DataFrame:
        """Read a table, optionally filtered by the ``where`` predicate.

        The predicate is pushed down to every segment scan, so it must not match a row while
        rejecting a newer version of that row. Predicates on key columns are always safe.
        """
        if name not in self._tables:
            raise MissingTable(f"{name} in {self._folder.path}")
        table = self._tables[name]
        return (
            self._latest(table, table.loads, where)
            .filter(isnull(_DELETED_COLUMN))
            .drop(_DELETED_COLUMN)
        )

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it doesn't exist yet."""
        return (
            self.read(name)
            if name in self._tables
            else create_literal_df(self.spark, [], schema)
        )

    def touched_since(self, baseline: "Snapshot", *names: str) -> KeySet | None:
        """Return the keys upserted or deleted in the named tables since ``baseline``.

        The tables must share the same key columns. Return ``None`` if the changes can't be derived
        from the segments because a table is new, was replaced or has been compacted.
        """
        key_dfs, row_count = [], 0
        for name in names:
            table, previous = self._tables.get(name), baseline._tables.get(name)
            if (
                not (table and previous)
                or table.loads[: len(previous.loads)] != previous.loads
            ):
                return None
            added = table.loads[len(previous.loads) :]
            dfs = [self._read_load(table, segment) for segment in added] or [
                self._latest(table, [])
            ]
            key_dfs += [df.select(*table.key) for df in dfs]
            row_count += sum(segment.rows for segment in added)
        return KeySet(union_all(key_dfs), row_count)

    def _latest(
        self,
        table: _TableMetadata,
        loads: Sequence[_Segment],
        where: Column | None = None,
    ) -> DataFrame:
        """Return the latest row for each key in the given segments, including tombstones."""
        dfs = [self._read_load(table, segment) for segment in loads]
        if where is not None:
            dfs = [df.filter(where) for df in dfs]
        if not dfs:
            return create_literal_df(self.spark, [], table.file_schema)
        if not table.key or len(dfs) == 1:
            return union_all(dfs)
        ranked_dfs = [
            df.withColumn("_age", lit(-index)) for index, df in enumerate(dfs)
        ]
        newer_keys_df = union_all(ranked_dfs[1:]).selectExpr(
            *(f"{c} AS _newer{c}" for c in [*table.key, "_age"])
        )
        key_condition = " AND ".join(f"{key} <=> _newer{key}" for key in table.key)
        changed_keys = KeySet(
            union_all(dfs[1:]).select(*table.key), sum(s.rows for s in loads[1:])
        )
        is_selective = not changed_keys.is_small and changed_keys.size < loads[0].rows
        candidate_df, *unchanged_dfs = (
            changed_keys.split(union_all(ranked_dfs[:-1]))
            if is_selective
            else [union_all(ranked_dfs[:-1])]
        )
        current_df = candidate_df.join(
            newer_keys_df, expr(f"{key_condition} AND _newer_age < _age"), "anti"
        )
        return union_all([current_df, *unchanged_dfs]).drop("_age").unionByName(dfs[-1])

    def _read_load(self, table: _TableMetadata, segment: _Segment) -> DataFrame:
        df = self.spark.read.schema(table.file_schema).parquet(
            self._folder / segment.folder
        )
        if not table.partition_by:
            return df
        if segment.dropped:
            df = df.filter(~col(table.partition_by).isin(segment.dropped))
        return df.selectExpr(*table.columns, _DELETED_COLUMN)


class Transaction(Snapshot):
    """Changes that are committed atomically. Until then, only this transaction can read them.

    ``replace``, ``append`` and ``upsert`` return the written rows, read back from their files for
    downstream reuse. ``written`` holds the row count of each table's latest write. Different tables
    may be written from separate threads. ``clusters`` maps a table to the column its files are
    sorted by, which enables data skipping for filters on that column.
    """

    def __init__(self, folder: VersionedFolder, clusters: Mapping[str, str]):
        super().__init__(folder)
        self._clusters = clusters
        self.written: dict[str, int] = {}

    def replace(
        self, name: str, rows: DataFrame, key: str | Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows``. Specify ``key`` if it will be upserted later."""
        self.drop(name)
        return self._add(name, rows, column_names(key), None)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table that has no key."""
        return self._add(name, rows, [], None)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: str | Sequence[str],
        partition_by: str | None = None,
        deleted: DataFrame | None = None,
    ) -> DataFrame:
        """Insert rows, replacing any existing rows with the same key.

        ``deleted`` holds the keys to delete. Keys must be unique across ``rows`` and ``deleted``.
        ``partition_by`` must be a string column that is part of the key.
        """
        return self._add(name, rows, column_names(key), partition_by, deleted)

    def route(
        self,
        rows: DataFrame,
        destination: Column,
        columns: Mapping[str, Sequence[str]],
        key: str | Sequence[str] = (),
    ) -> None:
        """Append each row to the table named by ``destination``, using a single write.

        ``columns`` maps each table to its columns. If ``key`` is given, rows are upserted instead.
        """
        folder = self._folder.new_data_folder("routed")
        observation = Observation()
        count_exprs = (count_if(col("table") == name).alias(name) for name in columns)
        routed_df = rows.withColumn("table", destination).observe(
            observation, *count_exprs
        )
        self._save(routed_df, folder, "table")
        for name, count in observation.get.items():
            table = self._table(
                name, rows.select(*columns[name]).schema, column_names(key), None
            )
            self._attach(name, table, _Segment(f"{folder}/table={name}", count))

    def drop(self, *names: str) -> None:
        """Drop tables from the store, ignoring any that don't exist."""
        for name in names:
            self._tables.pop(name, None)

    def drop_partitions(self, values: Iterable[str]) -> None:
        """Drop the given partitions from every partitioned table, ignoring any that don't exist."""
        values = set(values)
        for table in self._tables.values():
            if table.partition_by:
                for segment in table.loads:
                    segment.dropped = sorted(values.union(segment.dropped))
                table.loads = [
                    s for s in table.loads if not self._read_load(table, s).isEmpty()
                ]

    def _add(
        self,
        name: str,
        rows: DataFrame,
        key: list[str],
        partition_by: str | None,
        deleted: DataFrame | None = None,
    ) -> DataFrame:
        table = self._table(name, rows.schema, key, partition_by)
        if deleted is not None:
            rows = union_all(
                [rows, deleted.select(*key, lit(True).alias(_DELETED_COLUMN))]
            )
        segment = self._write(name, table, rows)
        self._attach(name, table, segment)
        return (
            self._read_load(table, segment)
            .filter(isnull(_DELETED_COLUMN))
            .drop(_DELETED_COLUMN)
        )

    def _table(
        self, name: str, schema: StructType, key: list[str], partition_by: str | None
    ) -> _TableMetadata:
        layout = (
            {c.name: c.dataType.simpleString() for c in schema},
            key,
            partition_by,
        )
        table = self._tables.setdefault(name, _TableMetadata(*layout))
        if (table.columns, table.key, table.partition_by) != layout:
            raise ValueError(
                f"the stored table {name} has other columns, keys or partitions"
            )
        return table

    def _attach(self, name: str, table: _TableMetadata, segment: _Segment) -> None:
        self.written[name] = segment.rows
        if segment.rows:
            table.loads.append(segment)
        if (start := table.first_load_to_merge()) is not None:
            compacted_df = self._latest(table, table.loads[start:])
            if start == 0:
                compacted_df = compacted_df.filter(isnull(_DELETED_COLUMN))
            if name in self._clusters:
                compacted_df = compacted_df.repartitionByRange(
                    self._clusters[name], *table.key
                )
            table.loads[start:] = [self._write(name, table, compacted_df)]

    def _write(self, name: str, table: _TableMetadata, rows: DataFrame) -> _Segment:
        folder = self._folder.new_data_folder(name)
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        if name in self._clusters:
            observed_df = observed_df.sortWithinPartitions(self._clusters[name])
        self._save(
            observed_df, folder, table.partition_by, is_sorted=name in self._clusters
        )
        return _Segment(folder, **observation.get)

    def _save(
        self,
        rows: DataFrame,
        folder: str,
        partition_by: str | None,
        is_sorted: bool = False,
    ) -> None:
        """Write Parquet with zstd, as the default codec can't compress these hex-heavy tables."""
        spark = rows.sparkSession
        settings = (
            OPEN_FILE_SETTINGS | SORTED_WRITE_SETTINGS
            if partition_by or is_sorted
            else {}
        )
        with shuffle_cleanup(spark), recommended(spark, settings):
            rows.write.parquet(
                self._folder / folder, partitionBy=partition_by, compression="zstd"
            )

    def _publish(self) -> None:
        tables = {name: asdict(self._tables[name]) for name in self.tables}
        self._folder.publish(self.version + 1, {"tables": tables, "notes": self.notes})


class TableStore(Source):
    """A folder of versioned tables. Implements ``Source`` so any job can read imported tables."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, str(path))
        self.folder = VersionedFolder(spark, path)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.folder)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def update(
        self, clusters: Mapping[str, str] | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction and commit it on exit, unless the block raises."""
        transaction = Transaction(self.folder, clusters or {})
        yield transaction
        transaction._publish()


def open_job_store(spark: SparkSession, output: str | None, job: str) -> TableStore:
    """Open the store at ``output``, defaulting to a new folder named after the job."""
    return TableStore(spark, resolve_output_folder(spark, output, job))


def save_table(
    rows: DataFrame, output: str | None, name: str, key: str | Sequence[str] = ()
) -> DataFrame:
    """Overwrite one table in the store at ``output`` and return the stored rows."""
    with open_job_store(rows.sparkSession, output, name).update() as transaction:
        return transaction.replace(name, rows, key)
