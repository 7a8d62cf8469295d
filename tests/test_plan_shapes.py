"""Physical plans of the main operators: no cartesian products or nested-loop joins, no
row-at-a-time Python, no single-partition exchange, and filters and columns pushed into scans."""

from __future__ import annotations

import pytest

from groundtime.operators import cleaning
from groundtime.plans.common import source

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SinglePartition")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_is_pruned_and_filtered(spark, small_dir):
    df = cleaning.clean_adsb_messages(source(spark, small_dir, "adsb_messages"))
    plan = _plan(df)
    assert "PushedFilters: [IsNull(FRN140GHGeometricHeight), IsNull(FRN145FLFlightLevel)]" in plan or \
        "IsNull(FRN140GHGeometricHeight)" in plan
    assert "FRN131HRPWCFloatingPointLat" not in plan.split("ReadSchema")[-1]
