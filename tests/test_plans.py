"""Physical-plan checks: the row-level jobs stay in built-in expressions and
never gather a whole table into one partition."""

from __future__ import annotations

import pytest

from roadlens.plans import  telemetry


def plan_text(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString()


def test_resample_is_a_hash_aggregate(spark, small_dir):
    plan = plan_text(telemetry.clean_series(telemetry.read_vdp_log(spark, small_dir)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_features_are_computed_for_windows_alone(spark, small_dir):
    plan = plan_text(telemetry.cut_windows(telemetry.window_plan(spark, small_dir)))
    frames = [line for line in plan.splitlines() if "lag(OTHLDIS" in line and "windowspecdefinition" in line]
    assert frames and all("windowspecdefinition(new_trip_id" in line for line in frames)
