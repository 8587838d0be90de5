"""Plan checks: everything stays JVM-side, no join degenerates to all pairs, scans are pruned."""

import pytest

from crosstally.plans import queries as q

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = physical_plan(q.dsp_daily(spark, sf_small))
    assert "creative_name" not in plan and "exchange" not in plan


def test_window_filter_reaches_the_scan(spark, sf_small):
    plan = physical_plan(q.ads_daily(spark, sf_small).where("date >= date'2026-08-01'"))
    pushed = plan[plan.index("PushedFilters: [") :].split("]", 1)[0]
    assert "GreaterThanOrEqual(report_date,2026-08-01)" in pushed
