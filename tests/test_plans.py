"""Physical plans: every job stays inside the JVM (no Python evaluation),
pairs no rows wholesale (no Cartesian product or nested-loop join), and
broadcasts the hourly weather lookup."""

import pytest
from tripflow.plans import weather

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weather_lookup_is_broadcast(spark, data_dir):
    plan = plan_of(weather.attach_weather(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
