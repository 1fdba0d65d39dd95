"""Fixtures for the text operators."""

import pytest


@pytest.fixture
def only_spark_functions(spark):
    """Fail the test if any query it runs has a Python UDF in its physical plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_latest_execution_id()
    yield
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        if (execution := status_store.execution(execution_id)).isDefined():
            plan = execution.get().physicalPlanDescription()
            assert not any(
                node in plan for node in ("EvalPython", "InArrow", "InPandas")
            )
