"""Collect shuffle and broadcast metrics for the Spark jobs started by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    """Shuffled row count, broadcast count, and peak execution memory of the stage that shuffled the most rows."""

    shuffled_rows: int = 0
    broadcasts: int = 0
    shuffle_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Measure the resource usage of jobs started in the ``with`` block. Metrics are populated on exit."""
    usage = ResourceUsage()
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield usage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    usage.shuffled_rows = sum(
        store.lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
        if tracker.getStageInfo(n)
    )
    usage.broadcasts = sum(
        "broadcast exchange" in store.job(job_id).jobTags().mkString()
        for job_id in job_ids
    )
    attempts = [store.lastStageAttempt(n) for n in stage_ids if tracker.getStageInfo(n)]
    if attempts:
        usage.shuffle_memory = max(
            attempts, key=lambda attempt: attempt.shuffleWriteRecords()
        ).peakExecutionMemory()
