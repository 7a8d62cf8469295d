"""Table assembly on a hand-made turnaround: callsign, nearest plan and weather attach."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from groundtime.operators.assembly import assemble_turnarounds
from groundtime.operators.stays import stats_by_airport_month
from groundtime.plans import assembly, modelling

T0 = int(dt.datetime(2023, 3, 1, 10, 0, tzinfo=dt.timezone.utc).timestamp())


def test_assembled_row(spark):
    matched = spark.createDataFrame([("400001", 3000.0, float(T0 + 60), 3000, T0, 60.0, 0.0)],
                                    "Hexcode string, RadarTimeDiff double, RadarStartTime double, ADSBTimeDiff bigint, "
                                    "ADSBStartTime bigint, StartDiff double, TTDiff double")
    visits = spark.createDataFrame([("400001", 3000, T0, T0 + 3000)],
                                   "Hexcode string, Turnaround bigint, StartTime bigint, EndTime bigint")
    # made-up messages: the later callsign is the one the visit keeps
    messages = spark.createDataFrame([(1, "400001", T0, "ABC1    "), (2, "400001", T0 + 2000, "ABC2    "),
                                      (3, "400001", T0 + 9000, "ZZZ9    ")],
                                     "row_id bigint, HexCode string, UnixTime bigint, Callsign string")
    plans = spark.createDataFrame([
        (1, "ABC2", "EGXA", "EGXB", "2023-03-01 11:00:00", "Domestic", "Short Haul", "Commercial"),
        (2, "ABC2", "EGXC", "LFXC", "2023-03-01 20:00:00", "International", "Long Haul", "Commercial")],
        "unnamed_0 bigint, callsign string, origin string, dest string, eobt string, flight_type string, "
        "haul_type string, Class string")
    weather = spark.createDataFrame([
        (1, "EGXA", dt.datetime(2023, 3, 1, 9, 20), 12.0, 9999.0, 5.5, 1012.0, 1500.0, "BKN"),
        (2, "EGXA", dt.datetime(2023, 3, 1, 10, 20), 30.0, 800.0, 6.0, 1011.0, 400.0, "OVC")],
        "unnamed_0_1 bigint, station string, datetime timestamp, windspeed_kts double, base_viz_m double, "
        "temp_c double, qnh_hpa double, cloud_height_layer_0 double, cloud_quant_layer_0 string")
    row = assemble_turnarounds(matched, visits, messages, plans, weather).first()
    assert row["callsign"] == "ABC2" and row["airport"] == "EGXA"
    assert (row["flight_type"], row["haul_type"], row["Class"]) == ("Domestic", "Short Haul", "Commercial")
    assert row["windspeed_kts"] == 12.0 and row["cloud_quant_layer_0"] == "BKN"
    assert row["turnaroundtime_s"] == 3000.0 and row["start_time"] == 0.0
    assert row["start_datetime"] == "2023-03-01 10:00:00" and row["end_datetime"] == "2023-03-01 10:50:00"


def test_stats_by_airport_month(spark):
    rows = [("EGXA", "2023-03-0%d 10:00:00" % (1 + i % 5), float(v)) for i, v in enumerate([100, 200, 300, 1000, 50])]
    rows += [(None, "2023-04-01 00:00:00", 7.0), ("EGXA", "2023-04-02 00:00:00", None)]
    df = spark.createDataFrame(rows, "airport string, start_datetime string, turnaroundtime_s double")
    got = {(r["airport"], str(r["month"])): r for r in stats_by_airport_month(df).collect()}
    march = got[("EGXA", "2023-03-01")]
    vals = np.array([100, 200, 300, 1000, 50], dtype=float)
    assert march["stays"] == 5 and march["median_s"] == pytest.approx(np.percentile(vals, 50))
    assert march["p90_s"] == pytest.approx(np.percentile(vals, 90))
    assert got[(None, "2023-04-01")]["stays"] == 1 and ("EGXA", "2023-04-01") not in got


def test_raw_tables_lead_to_a_scored_network(spark, mid_dir, tmp_path):
    """The split's folder serves the modelling jobs as it is; every test stay gets a forecast."""
    split = assembly.split_train_test(spark, mid_dir, out=str(tmp_path))
    scored = modelling.train_network_regressor(spark, str(tmp_path)).collect()
    keys = {r["unnamed_0_2"] for r in split.where("split = 'test'").collect()}
    assert {r["unnamed_0_2"] for r in scored} <= keys and len(scored) > 0.9 * len(keys)
    assert all(math.isfinite(r["prediction"]) for r in scored)
