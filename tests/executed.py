"""Capture executed Spark query plans so tests can assert on how a job runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_latest_execution_id()
    yield plans
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans.extend(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def filter_write_plans(table: str, plans: list[str]) -> list[str]:
    """Return the plans that write to ``table`` in a table store."""
    return [
        plan
        for plan in plans
        if f"/{table}/write="
        in plan.partition(") Execute InsertInto")[2].split("\n\n")[0]
    ]
