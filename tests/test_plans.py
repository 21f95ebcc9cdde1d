"""Physical plans of the batch jobs: no pair explosions, no row-at-a-time Python."""

import os

import pytest

from orderly.plans import messages, text

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_scans_read_only_needed_columns(spark, data_root):
    df = messages.daily_active_users(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "[value#" in scan and "seq#" not in scan and "msg_key" not in scan
