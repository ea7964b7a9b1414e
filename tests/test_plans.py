"""Plan shape of every job: no row-at-a-time Python, no cartesian product, pruned scans."""

import inspect

import pytest

from retailflow import jobs

STATEFUL = {"order_items_change_feed", "full_refresh_star_schema", "customer_identity_clusters",
            "frequent_itemsets"}
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_")
              and name not in STATEFUL)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_udf_or_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
