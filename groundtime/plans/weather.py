"""Weather jobs: the monthly station profile and weather at each plan's departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundtime.operators import cleaning, weather
from groundtime.plans.common import source


def visibility_wind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    met = cleaning.clean_met_observations(source(spark, tables_dir, "met_obs"))
    return weather.visibility_wind_profile(met)


def plan_departure_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    met = cleaning.clean_met_observations(source(spark, tables_dir, "met_obs"), keep=("unnamed_0_1",))
    plans = source(spark, tables_dir, "flight_plans")
    return weather.latest_report_before(plans, met)
