"""Helpers for measuring Spark workloads using stage and operator metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class StageMetrics(NamedTuple):
    num_tasks: int
    rows_shuffled: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        stage = status_store.lastStageAttempt(stage_id)
        stages.append(
            StageMetrics(stage.numCompleteTasks(), stage.shuffleWriteRecords())
        )


def max_operator_output_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the largest output row count of any physical operator."""

    def iter_row_counts(node) -> Iterator[int]:
        if node.metrics().contains("numOutputRows"):
            yield node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_row_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    df.collect()
    return max(iter_row_counts(df._jdf.queryExecution().executedPlan()))
