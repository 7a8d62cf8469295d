"""Visits tied to flight plans and airports, and unusable rows. The small rows are made up."""

from __future__ import annotations

import math

import pytest
from groundtime.plans import flights as jobs
from groundtime.plans import sql
from tests.conftest import duck_rows, rows_of

MESSAGES = "HexCode string, UnixTime long, row_id long, Callsign string, Latitude double, Longitude double"
VISITS = "Hexcode string, StartTime long, EndTime long"


def messages(spark):
    return spark.createDataFrame([
        ("A", 1000, 1, "OLD1  ", math.nan, 0.0), ("A", 2000, 2, "ABC1  ", 50.0, 1.0), ("A", 2000, 3, "  ", 10.0, 10.0),
        ("B", 1500, 4, "ABC1", 95.0, 0.0), ("C", 1500, 5, None, -10.0, -180.0), ("A", 9000, 6, "LATE", 0.0, 0.0)], MESSAGES)


def visits(spark):
    return spark.createDataFrame([("A", 1000, 4000), ("B", 1200, 3400), ("C", 1500, 3000)], VISITS)


def test_unusable_rows(spark, mid_dir, tmp_path):
    got = jobs.unusable_rows(spark, mid_dir, str(tmp_path))
    expected = duck_rows(sql.load("unusable_rows"), mid_dir, ["radar_returns", "adsb_messages", "met_obs", "flight_plans", "airports"])
    assert rows_of(got) == expected and len(expected) > 100
    assert set(spark.read.parquet(f"{tmp_path}/met").columns) > {"station", "cloud_height_layer_3", "reasons"}
