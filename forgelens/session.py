"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8
# Approximate on-disk size of a lookup table row, such as a hash or a person's profile.
_LOOKUP_ROW_BYTES = 40

# Streams never drop late rows, so state outgrows the heap and must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# When writing to a few tables or targets, keep a file open for each to avoid sorting the rows.
OPEN_FILE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

RUNTIME_SETTINGS = {
    SPLIT_SKEWED_JOINS: "true",
    # Use a shuffled hash join when every build-side partition is small, to avoid sorting the
    # larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **OPEN_FILE_SETTINGS,
    **STATE_SETTINGS,
}

STARTUP_SETTINGS = {
    # One dashboard run generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Reference counts for the settings applied by active `recommended` blocks, per session and key.
_holders: Counter[tuple[SparkSession, str]] = Counter()
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which ``settings`` extend or override.

    Values set by the cluster or ``spark-submit`` also take precedence over the runtime defaults.
    """
    builder = SparkSession.builder.appName("forgelens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in RUNTIME_SETTINGS.items():
        set_if_unset(spark, key, value)
    return spark


def set_if_unset(spark: SparkSession, key: str, value: str) -> bool:
    """Apply a runtime setting unless it is already set, and return whether it was applied."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    return is_unset


@contextmanager
def recommended(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set.

    Each stays in effect until the last block using it exits, including blocks in other threads.
    """
    with _overrides_lock:
        acquired_keys = [
            key
            for key, value in settings.items()
            if set_if_unset(spark, key, value) or _holders[spark, key]
        ]
        _holders.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in acquired_keys:
                _holders[spark, key] -= 1
                if not _holders[spark, key]:
                    del _holders[spark, key]
                    spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each write in this block, without waiting for GC."""
    return recommended(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def max_broadcast_rows(spark: SparkSession) -> int:
    """Estimate how many lookup rows fit within the session's broadcast threshold (may be 0)."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    size, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold).groups()
    return max(int(size), 0) * 1024 ** "bkmgtp".index(unit or "b") // _LOOKUP_ROW_BYTES


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark action per item concurrently, so small jobs can use idle cores.

    The actions inherit the caller's job group and tags. Exceptions propagate to the caller.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run distinct actions with ``map_concurrently`` and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
