"""Helpers for small control files on any Spark file system: local, HDFS or an object store."""

from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed via Hadoop FileSystem, using the session's credentials and config."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that don't share Spark's file system defaults."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    @property
    def qualified(self) -> str:
        """The absolute path, including scheme and authority."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def scanned_as(self) -> str:
        """The path in the format used by Spark's ``_metadata.file_path`` column."""
        return self._hadoop_path(self.qualified).toUri().toString()

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each entry matching a glob pattern, keyed by name."""
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        statuses = self._system.globStatus(self._locate(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._locate(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def replace_text(self, name: str, text: str) -> None:
        """Create or overwrite a file atomically by renaming a temporary file over it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        # Use the OS rename locally, since Hadoop's local file system deletes the old file first.
        if self._system.getScheme() == "file":
            local_dir = Path(self._hadoop_path(self.path).toUri().getPath())
            (local_dir / temp_name).write_text(text, encoding="utf-8")
            (local_dir / temp_name).replace(local_dir / name)
            return
        self.write_text(temp_name, text)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._locate(temp_name), self._locate(name), options)

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"cannot rename {self / name} to {new_name}")


class TemporaryHadoopDirectory(HadoopDirectory):
    """A new, uniquely named directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/intermediate-{uuid4().hex}")
        temp_path = self._hadoop_path(self.path)
        self._system.mkdirs(temp_path)
        self._system.deleteOnExit(temp_path)

    def remove(self, name: str) -> None:
        self._system.delete(self._locate(name), True)
