"""Collect Spark shuffle metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Row count of the largest shuffle, total shuffle bytes, and summed peak execution memory."""

    most_rows: int = 0
    bytes: int = 0
    memory: int = 0


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = ShuffleMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    assert len(job_ids), "nothing ran"
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing: the status store evicts skipped stages first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.most_rows = max(metrics.most_rows, stage.shuffleWriteRecords())
            metrics.bytes += stage.shuffleWriteBytes()
            metrics.memory += stage.peakExecutionMemory()
