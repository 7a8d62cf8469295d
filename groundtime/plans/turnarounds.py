"""Turnaround jobs: radar turnarounds, ADS-B ground visits and cumulative ground time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundtime.operators import cleaning, turnarounds
from groundtime.plans.common import materialise, source


def radar_returns_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.usable_radar_returns(source(spark, tables_dir, "radar_returns"))


def ground_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_adsb_messages(source(spark, tables_dir, "adsb_messages"))


def radar_turnaround_table(spark: SparkSession, tables_dir: str, out: str | None = None,
                           bridge_level: bool = False) -> DataFrame:
    """Radar turnarounds (descent directly followed by a climb, 15 min to 1 day), written as a table."""
    df = turnarounds.radar_turnarounds(radar_returns_usable(spark, tables_dir),
                                       bridge_level=bridge_level)
    return materialise(spark, df, "radar_turnarounds", out)


def radar_turnaround_table_bridged(spark: SparkSession, tables_dir: str,
                                   out: str | None = None) -> DataFrame:
    """Radar turnarounds with level returns skipped, written as a table."""
    return radar_turnaround_table(spark, tables_dir, out, bridge_level=True)


def ground_visit_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """ADS-B ground visits split at gaps over one hour, 15 min to 1 day long, written as a table."""
    df = turnarounds.ground_visits(ground_messages(spark, tables_dir))
    return materialise(spark, df, "adsb_ground_visits", out)


def cumulative_ground_time_table(spark: SparkSession, tables_dir: str, out: str | None = None,
                                 key: str = "start") -> DataFrame:
    """Cumulative ADS-B ground time, one row per start second (``key="start"``) or per
    aircraft and start (``key="hex_start"``), written as a table."""
    df = turnarounds.cumulative_ground_time(ground_messages(spark, tables_dir), key=key)
    return materialise(spark, df, "adsb_cumulative", out)


def cumulative_ground_time_by_hex(spark: SparkSession, tables_dir: str,
                                  out: str | None = None) -> DataFrame:
    return cumulative_ground_time_table(spark, tables_dir, out, key="hex_start")


def visit_gap_sensitivity(spark: SparkSession, tables_dir: str, gaps=(1800, 3600, 7200)) -> DataFrame:
    """Visit counts and median lengths of ADS-B ground visits for several split gaps."""
    return turnarounds.visit_gap_sensitivity(ground_messages(spark, tables_dir), gaps)
