"""Job-level behaviour: written stages, resuming from them, options and clear input errors."""

from __future__ import annotations

import pytest

from groundtime.plans import cleaning, flightplans
from groundtime.sources.tables import table_path
from tests.conftest import rows_of


def test_plan_feature_job_resumes(spark, small_dir, tmp_path):
    plans, airports = table_path(small_dir, "flight_plans"), table_path(small_dir, "airports")
    out = str(tmp_path / "plans")
    first = rows_of(flightplans.plan_feature_job(spark, plans, airports, out))
    resumed = flightplans.plan_feature_job(spark, "/nonexistent", "/nonexistent", str(tmp_path / "x"),
                                           resume_path=out)
    assert rows_of(resumed) == first


def test_clean_all_reports_and_fails_clearly(spark, small_dir, tmp_path):
    paths = {"radar": table_path(small_dir, "radar_returns"), "adsb": table_path(small_dir, "adsb_messages"),
             "met": table_path(small_dir, "met_obs"), "plan": table_path(small_dir, "flight_plans")}
    rows = {r["source"]: r for r in cleaning.clean_all_job(spark, paths, str(tmp_path / "c")).collect()}
    assert set(rows) == {"radar", "adsb", "met", "plan"}
    assert rows["plan"]["rows_in"] == rows["plan"]["rows_out"]
    reused = {r["source"]: r for r in cleaning.clean_all_job(spark, paths, str(tmp_path / "c")).collect()}
    assert reused == rows
    with pytest.raises(FileNotFoundError, match="radar_returns"):
        cleaning.clean_all_job(spark, {**paths, "radar": str(tmp_path / "missing")}, str(tmp_path / "d"))
