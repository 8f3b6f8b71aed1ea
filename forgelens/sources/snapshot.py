"""Snapshot a live database so that each table is read only once."""

from collections.abc import Callable
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame

from forgelens.sources.base import ParquetSource, Source
from forgelens.sources.schemas import as_declared
from forgelens.workspace import intermediate_folder


class SnapshotSource(ParquetSource):
    """Copies each table of another source to the shared intermediate folder on first access.

    A run reads most tables in several plans. With a snapshot, all plans see the same rows and the
    server is queried once. ``conform`` selects the columns to copy. The copies last only for the
    lifetime of the application.
    """

    def __init__(
        self,
        source: Source,
        conform: Callable[[str, DataFrame], DataFrame] = as_declared,
    ):
        super().__init__(source.spark, intermediate_folder(source.spark) / uuid4().hex)
        self.location = source.location
        self.text_rules = source.text_rules
        self._live, self._shaped = source, conform
        self._locks: dict[str, Lock] = {}

    def read(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._stored:
                self._shaped(name, self._live.read(name)).write.parquet(
                    self._path(name)
                )
            return super().read(name)

    def parquet_path(self, name: str) -> str | None:
        self.read(name)
        return super().parquet_path(name)
