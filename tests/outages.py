"""Fault injection that simulates worker loss by invalidating the shuffle output of running jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark aborts a stage after four consecutive failed attempts.
_MAX_FAILURES_PER_JOB = 2


@contextmanager
def losing_machines(spark: SparkSession) -> Iterator[None]:
    """Report this worker as lost to Spark's scheduler whenever a new active job is detected.

    This invalidates all existing shuffle output, so dependent tasks fail and upstream stages rerun.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    failures_by_job = Counter()
    stop_event = threading.Event()

    def inject_failures() -> None:
        while not stop_event.wait(0.002):
            active_job_ids = tracker.getActiveJobsIds()
            failure_counts = [failures_by_job[job_id] for job_id in active_job_ids]
            if 0 in failure_counts and max(failure_counts) < _MAX_FAILURES_PER_JOB:
                scheduler.workerRemoved("machine", host, "lost by the test")
                failures_by_job.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        injector_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    injector_future.result()
    assert failures_by_job, "no job ran inside the block"
