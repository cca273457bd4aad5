"""Test helper for collecting Spark I/O and shuffle metrics."""

import contextlib
import uuid
from collections import Counter

from py4j.protocol import Py4JJavaError


@contextlib.contextmanager
def measured_work(spark):
    """Yield a counter that is populated on exit with the row counts read, shuffled and written by the block's jobs.

    The ``returned`` key holds the total size in bytes of the task results sent to the driver.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    n_skipped = sum(store.job(job_id).numSkippedStages() for job_id in job_ids)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        try:
            stage = store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In long sessions Spark soon evicts skipped stages from the status store. They did no work, so ignore them.
            n_skipped -= 1
            if n_skipped < 0 or "No stage with id" not in str(error):
                raise
            continue
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
        metrics.update(returned=stage.resultSize())
