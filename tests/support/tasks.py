"""Collect input, output and shuffle row counts from Spark's task metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    """Maximum shuffle rows read by a single task, and total rows shuffled, written and scanned."""

    fullest_task: int
    shuffled: int
    written: int
    scanned: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> TaskMetrics:
    """Run the action and aggregate the metrics of its tasks."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    shuffle_read_counts = []
    rows_written = 0
    rows_scanned = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000).iterator()
        while tasks.hasNext():
            metrics = tasks.next().taskMetrics()
            if metrics.isDefined():
                shuffle_read_counts.append(
                    metrics.get().shuffleReadMetrics().recordsRead()
                )
                rows_written += metrics.get().outputMetrics().recordsWritten()
                rows_scanned += metrics.get().inputMetrics().recordsRead()
    return TaskMetrics(
        max(shuffle_read_counts), sum(shuffle_read_counts), rows_written, rows_scanned
    )
