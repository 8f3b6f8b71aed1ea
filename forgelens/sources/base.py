"""Sources of named input tables, read lazily and validated against their declared schemas."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from copy import copy
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from forgelens.files import HadoopDirectory
from forgelens.functions.text import TextCollation
from forgelens.operators.joins import lookup_join
from forgelens.session import map_concurrently
from forgelens.sources.schemas import as_declared, validate_columns, declared_schema


class MissingTable(LookupError):
    """Raised when a source has no table with the requested name."""


class Source(ABC):
    """Base class for sources of input tables.

    Each table is opened once, so all plans built from one source object see the same files.
    ``location`` identifies the source in run metadata and never contains credentials.
    ``text_rules`` is the collation used to compare its strings when building dashboard tables.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.text_rules = TextCollation.EXACT
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a raw table. Raises ``MissingTable`` if and only if it doesn't exist."""

    def table(self, name: str) -> DataFrame:
        """Return an input table with exactly its declared columns and types."""
        if name not in self._opened:
            self._opened[name] = self._read_declared(name)
        return self._opened[name]

    def optional_table(self, name: str) -> DataFrame | None:
        """Like ``table``, but return ``None`` if the table doesn't exist. Other errors propagate."""
        try:
            return self.table(name)
        except MissingTable:
            return None

    def require(self, *names: str) -> "Source":
        """Open and validate these tables concurrently, to fail fast before a job writes anything."""
        map_concurrently(self.spark, self.table, set(names) - set(self._opened))
        return self

    def with_tables(self, **tables: DataFrame) -> "Source":
        """Return a source with some tables overridden, for example by a streaming micro-batch."""
        return FrameSource(self.spark, tables, self)

    def comparing(self, collation: TextCollation | str | None) -> "Source":
        """Return a copy with ``collation`` as its ``text_rules``, or this source if it is ``None``."""
        if collation is None:
            return self
        source_copy = copy(self)
        source_copy.text_rules = TextCollation(collation)
        return source_copy

    def landings(self) -> DataFrame:
        """Return each action's commit ``id`` and branch ``name``; ``on_record`` flags known branches."""
        branches_df = self.table("branches").selectExpr(
            "id AS branch_id", "name", "true AS on_record"
        )
        actions_df = self.table("actions").selectExpr("commit_id AS id", "branch_id")
        return lookup_join(actions_df, branches_df, "branch_id", "left").drop(
            "branch_id"
        )

    def histories(self) -> list[DataFrame]:
        """Return the review changes as DataFrames that share no issues and are best joined separately."""
        return [self.table("review_changes")]

    def parquet_path(self, name: str) -> str | None:
        """Return a table's path if it is plain Parquet that can share a scan with other sources."""
        return None

    def _read_declared(self, name: str) -> DataFrame:
        return self._conform(name, self.read(name))

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return as_declared(name, df)


SourceLike = Source | str | PathLike


class ParquetSource(Source):
    """A folder with one Parquet file or directory per table, named ``<table><suffix>``."""

    def __init__(
        self, spark: SparkSession, folder: str | PathLike, suffix: str = ".parquet"
    ):
        super().__init__(spark, f"{folder}/*{suffix}".removesuffix("/*.parquet"))
        self.folder = HadoopDirectory(spark, folder)
        self._suffix = suffix
        self._stored: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._stored:
            if not self.folder.exists(name + self._suffix):
                raise MissingTable(self._path(name))
            self._stored[name] = self.spark.read.parquet(self._path(name))
        return self._stored[name]

    def parquet_path(self, name: str) -> str | None:
        is_partitioned = self.folder.last(f"{name}{self._suffix}/*=*")
        return (
            None if is_partitioned else f"{self.folder.qualified}/{name}{self._suffix}"
        )

    def _read_declared(self, name: str) -> DataFrame:
        # Validate first: with an explicit schema, Spark silently reads missing columns as nulls.
        validate_columns(name, self.read(name).columns)
        return self.spark.read.schema(declared_schema(name)).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return self.folder / (name + self._suffix)


class CatalogSource(Source):
    """The tables of one database in the session's catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, f"catalog {database}")
        self.database = database

    def read(self, name: str) -> DataFrame:
        qualified_name = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise MissingTable(qualified_name)
        return self.spark.table(qualified_name)


class FrameSource(Source):
    """A source backed by existing DataFrames, with an optional fallback source for other tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        fallback: Source | None = None,
    ):
        super().__init__(
            spark, f"frames over {fallback.location}" if fallback else "frames"
        )
        self._tables = dict(tables)
        self._fallback = fallback
        if fallback:
            self.text_rules = fallback.text_rules

    def read(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if self._fallback is None:
            raise MissingTable(name)
        return self._fallback.read(name)

    def parquet_path(self, name: str) -> str | None:
        use_fallback = self._fallback is not None and name not in self._tables
        return self._fallback.parquet_path(name) if use_fallback else None

    def _read_declared(self, name: str) -> DataFrame:
        if name not in self._tables and self._fallback is not None:
            return self._fallback.table(name)
        return super()._read_declared(name)

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return (self._fallback or super())._conform(name, df)


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Return a ``Source`` unchanged, or open a path as a ``ParquetSource``."""
    return source if isinstance(source, Source) else ParquetSource(spark, source)
