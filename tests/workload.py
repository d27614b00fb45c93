"""Helpers to generate synthetic presence logs and collect row counts from the Spark event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crosspaths.sources.scratch import materialize


@dataclass
class WorkloadMetrics:
    result: object
    scanned: int
    shuffled: int
    most_in_one_task: int
    written: int


def measure(
    spark: SparkSession, folder: Path, work: Callable[[], object]
) -> WorkloadMetrics:
    """Run ``work`` with a dedicated event log in ``folder`` and aggregate its task metrics."""
    jvm = spark._jvm
    scala_sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = scala_sc.getConf().set("spark.eventLog.rolling.enabled", "false")
    conf.set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    scala_sc.listenerBus().waitUntilEmpty()
    scala_sc.addSparkListener(listener)
    try:
        result = work()
        scala_sc.listenerBus().waitUntilEmpty()
    finally:
        scala_sc.removeSparkListener(listener)
        listener.stop()
    task_end_lines = (
        line
        for line in (folder / log_name).open()
        if "SparkListenerTaskEnd" in line[:40]
    )
    task_metrics = [
        task
        for line in task_end_lines
        if (task := json.loads(line).get("Task Metrics"))
    ]
    shuffle_read_counts = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    ]
    scanned = sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
    written = sum(task["Output Metrics"]["Records Written"] for task in task_metrics)
    return WorkloadMetrics(
        result, scanned, sum(shuffle_read_counts), max(shuffle_read_counts), written
    )


def write_synthetic_log(
    spark, n_stays, station_expr, person_expr, enter_expr, duration_expr
) -> DataFrame:
    """Write and return a multi-file log of stays defined by SQL expressions over their ``id``."""
    events = spark.range(n_stays).selectExpr(
        f"string({station_expr}) AS station_id",
        f"stack(2, bigint({enter_expr}), 1, bigint({enter_expr}) + {duration_expr}, 2) AS (ts, kind)",
        f"string({person_expr}) AS person_id",
    )
    return materialize(events, "log")


def every(spark, step, n_people) -> DataFrame:
    return spark.range(0, n_people, step).selectExpr("string(id) AS person_id")
