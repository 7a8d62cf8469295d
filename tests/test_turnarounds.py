"""Hand-derived turnaround cases and properties of the ordering helper."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from groundtime.operators import cleaning, turnarounds
from groundtime.operators.sequence import with_previous


def _text(seconds: float) -> str:
    return (dt.datetime(2023, 1, 1) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _radar(spark, rows):
    data = [(i, hex_, _text(t), None if climb is None else float(climb), 0, None, None, "S")
            for i, (hex_, t, climb) in enumerate(rows)]
    return spark.createDataFrame(
        data, "unnamed_0 bigint, mode_s_hex string, datetime_utc string, climb_rate_calc double, "
              "track_number int, flight_level double, ground_speed_kts double, sensor_id string")


# made-up aircraft returns and messages for the test
BASE = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc).timestamp()
RADAR_CASES = [("A", 0, -5), ("A", 1800, 7), ("B", 0, -5), ("B", 600, 0), ("B", 2000, 4),
               ("C", 0, -3), ("C", 500, None), ("C", 900, 2), ("D", 0, -3), ("D", 899, 2),
               ("E", 0, -1), ("E", 86400, 1), ("F", 0, -1), ("F", 86401, 1)]


def test_radar_turnaround_cases(spark):
    usable = cleaning.usable_radar_returns(_radar(spark, RADAR_CASES))
    got = {(r[0], r[1], r[2] - BASE) for r in turnarounds.radar_turnarounds(usable).collect()}
    assert got == {("A", 1800.0, 0.0), ("C", 900.0, 0.0), ("E", 86400.0, 0.0)}
    bridged = turnarounds.radar_turnarounds(usable, bridge_level=True).collect()
    assert ("B", 2000.0, 0.0) in {(r[0], r[1], r[2] - BASE) for r in bridged}


def test_radar_unreadable_times_and_nan_are_skipped(spark):
    df = spark.createDataFrame(
        [(1, "A", "n/a", -1.0), (2, "A", "2023-13-45 99:00:00.000", 1.0),
         (3, "A", "2023-01-01 00:00:00.500", float("nan")), (4, None, "2023-01-01 00:00:00", 1.0),
         (5, "A", "2023-01-01 00:00:00.250", -2.0)],
        "unnamed_0 bigint, mode_s_hex string, datetime_utc string, climb_rate_calc double")
    rows = cleaning.clean_radar_returns(df).collect()
    assert [r["row_id"] for r in rows] == [5]
    assert abs(rows[0]["unix_time"] - (BASE + 0.25)) < 1e-6


def _messages(spark, rows):
    return spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(rows)],
                                 "row_id bigint, HexCode string, UnixTime bigint")


ADSB = [("A", t) for t in (0, 600, 1200, 3600, 3601, 50000, 51500)] + [("B", t) for t in (100, 600, 1500)]


def test_cumulative_keyed_on_start(spark):
    got = {tuple(r) for r in turnarounds.cumulative_ground_time(_messages(spark, ADSB), key="start").collect()}
    assert got == {("A", 1200, 600, 1200), ("A", 3600, 1200, 3600)}


def test_cumulative_keyed_on_hex_and_start(spark):
    got = {tuple(r) for r in turnarounds.cumulative_ground_time(_messages(spark, ADSB)).collect()}
    assert got == {("A", 1200, 600, 1200), ("A", 3600, 1200, 3600), ("B", 1400, 600, 1500)}


def test_ground_visits(spark):
    rows = ADSB + [("A", 1200), (None, 5), ("B", None)]  # a copy, a missing address, a missing time
    got = {tuple(r) for r in turnarounds.ground_visits(_messages(spark, rows)).collect()}
    assert got == {("A", 3601, 0, 3601), ("A", 1500, 50000, 51500), ("B", 1400, 100, 1500)}


def test_adsb_time_by_position(spark):
    from groundtime.functions import adsb_message_seconds
    df = spark.createDataFrame([("05 Mar 2021 10:00:00",), ("05-Mar-2021 10:00:00.123",),
                                ("05 Xxx 2021 10:00:00",), ("05 MAR 2021 10:00:00",),
                                ("31 Feb 2021 10:00:00",), (None,)], "t string")
    got = [r[0] for r in df.select(adsb_message_seconds("t")).collect()]
    assert got == [1614938400, 1614938400, None, None, None, None]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 20000)), min_size=1, max_size=60))
def test_with_previous_equals_plain_lag(spark, rows):
    df = spark.createDataFrame([(i, k, float(t)) for i, (k, t) in enumerate(rows)], "id bigint, k string, t double")
    got = with_previous(df, "k", "t", "id", ["t", "id"], bucket_seconds=1000.0)
    got = {r["id"]: (r["prev"]["id"] if r["prev"] else None) for r in got.collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r["id"]: r["p"] for r in df.select("id", F.lag("id").over(w).alias("p")).collect()}
    assert got == want


def test_plain_lag_matches_on_random_busy_key(spark):
    random.seed(3)
    rows = [(i, "000000" if random.random() < 0.6 else "X", float(random.randint(0, 200000))) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, k string, t double")
    got = {r["id"]: (r["prev"]["id"] if r["prev"] else None)
           for r in with_previous(df, "k", "t", "id", ["id"], bucket_seconds=3600.0).collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r["id"]: r["p"] for r in df.select("id", F.lag("id").over(w).alias("p")).collect()}
    assert got == want


def test_visit_gap_sensitivity(spark):
    # made-up ground messages for the test
    rows = [("A", t) for t in (0, 1000, 2900, 6000, 7000, 20000, 21000)]
    out = {r["gap"]: (r["visits"], r["median_s"]) for r in
           turnarounds.visit_gap_sensitivity(_messages(spark, rows), (1800, 3600, 7200)).collect()}
    # 1800: [0,2900] (2900 s) and [6000,7000] (1000 s) and [20000,21000] (1000 s)
    # 3600: [0,7000] and [20000,21000]; 7200: [0,7000], then 13000 s apart: [20000,21000]
    assert out == {1800: (3, 1000.0), 3600: (2, 4000.0), 7200: (2, 4000.0)}
