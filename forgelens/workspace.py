"""Manage the shared folder that holds intermediate tables and, by default, job outputs.

Intermediate results are written as Parquet instead of being cached. This lets them survive
executor loss, truncates the lineage of iterative jobs, and gives the planner accurate sizes.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forgelens.files import TemporaryHadoopDirectory
from forgelens.session import SHUFFLE_CLEANUP_SETTING, recommended

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Intermediate tables created in this thread's active `scratch_tables` block, if any.
_step_intermediates: ContextVar[list["Intermediate"]] = ContextVar("made_in_step")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes in the cluster.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelens-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path named after the job."""
    return (
        str(output)
        if output
        else f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    )


@cache
def intermediate_folder(spark: SparkSession) -> TemporaryHadoopDirectory:
    """Return this application's temporary directory in the shared folder."""
    return TemporaryHadoopDirectory(spark, get_shared_folder(spark))


class Intermediate:
    """A DataFrame materialized as Parquet in the shared folder.

    ``rows`` reads it back, using the ``spark`` session if one is given. ``metrics`` holds the
    values of the aggregates passed by keyword. They are observed during the write, so a loop can
    check for convergence without a second pass.
    """

    def __init__(
        self, rows: DataFrame, spark: SparkSession | None = None, /, **metrics: Column
    ):
        spark = spark or rows.sparkSession
        self._folder = intermediate_folder(spark)
        self._name = uuid4().hex
        _step_intermediates.get([]).append(self)
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        rows.write.parquet(self._folder / self._name)
        self.metrics: dict[str, Any] = observation.get if metrics else {}
        self.rows = spark.read.schema(rows.schema).parquet(self._folder / self._name)

    def followed_by(self, rows: DataFrame, **metrics: Column) -> "Intermediate":
        """Materialize the next iteration's result, then delete this one."""
        successor = Intermediate(rows, **metrics)
        self.discard()
        return successor

    def discard(self) -> None:
        self._folder.remove(self._name)

    def __enter__(self) -> "Intermediate":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` and read them back, so a plan can reuse them without recomputation."""
    return Intermediate(rows).rows


@contextmanager
def scratch_tables() -> Iterator[list[Intermediate]]:
    """Track the intermediate tables this thread creates in the block and delete them on exit."""
    intermediates: list[Intermediate] = []
    token = _step_intermediates.set(intermediates)
    try:
        yield intermediates
    finally:
        _step_intermediates.reset(token)
        for table in intermediates:
            table.discard()


def self_contained(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to materialize its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        with scratch_tables() as intermediates:
            df = step(*args, **kwargs)
            with recommended(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
                result = Intermediate(df)
            intermediates.remove(result)
        _step_intermediates.get([]).append(result)
        return result.rows

    return wrapper
