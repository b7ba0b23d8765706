"""Helpers for measuring the shuffle cost of Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Disable automatic broadcast joins so that small tables are planned like large ones.
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@dataclass
class QueryCost:
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[QueryCost]:
    """Measure the jobs started in the ``with`` block. The yielded cost is populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    cost = QueryCost()
    sc.addJobTag(job_tag)
    try:
        yield cost
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            cost.rows_shuffled += (
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
