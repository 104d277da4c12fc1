"""Collect shuffle and memory metrics for the Spark jobs run in a block."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def measured(spark):
    """Yield metrics populated on exit: ``shuffled_rows`` and the highest per-stage ``memory``, summed over tasks."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, so some may be missing.
    stages = [
        store.lastStageAttempt(sid) for sid in stage_ids if tracker.getStageInfo(sid)
    ]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.memory = max(stage.peakExecutionMemory() for stage in stages)
