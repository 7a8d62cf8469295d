"""Plan features and cleaning rules on small hand-made rows."""

from __future__ import annotations

from groundtime.operators import cleaning

PLAN_SCHEMA = ("unnamed_0 bigint, callsign string, origin string, dest string, milcivil string, "
               "aircraft_type string, eobt string, filed_at string, route_grex string, scs string")


def _airports(spark):
    # made-up airports and coordinates for the test
    rows = [(1, "EGXA", 0.0, 0.0), (2, "EGXB", 0.0, 8.99), (3, "LFXC", 0.0, 9.0), (4, "EGXB", 0.0, 50.0)]
    return spark.createDataFrame([(i, c, "n", "t", "GB", la, lo, None) for i, c, la, lo in rows],
                                 "airport_id bigint, icao_code string, airport_name string, airport_type string, "
                                 "iso_country string, latitude_deg double, longitude_deg double, elevation_ft double")


def _plans(spark, rows):
    # made-up flight plans for the test
    return spark.createDataFrame([(i, cs, o, d, mc, "A320", "2023-01-01 10:00:00", "2023-01-01 08:00:00", "[a", "255")
                                  for i, (cs, o, d, mc) in enumerate(rows)], PLAN_SCHEMA)


def test_ground_filter_wind_visibility_route_and_sentinel(spark):
    adsb = spark.createDataFrame([(1, "A", None, "05 Mar 2021 10:00:00", None, None, 0.0, 0.0),
                                  (2, "A", None, "05 Mar 2021 10:00:00", 0.0, None, 0.0, 0.0),
                                  (3, "A", None, "05 Mar 2021 10:00:00", None, 35.0, 0.0, 0.0)],
                                 "unnamed_0 bigint, FRN80TATargetAddress string, FRN170TITargetId string, "
                                 "FRN73TMRPDateTimeOfMessageRec string, FRN140GHGeometricHeight double, "
                                 "FRN145FLFlightLevel double, FRN131HRPWCFloatingPointLat double, "
                                 "FRN131HRPWCFloatingPointLong double")
    assert [r["row_id"] for r in cleaning.clean_adsb_messages(adsb).collect()] == [1]
    met = spark.createDataFrame([(1, 1, "EGXA", "2023-01-01 00:20:00", "> 10k", 49.9, "N", None),
                                 (2, 2, "EGXA", "2023-01-01 01:20:00", "800", 50.0, "N", None),
                                 (3, 3, "EGXA", "bad", None, None, "CALM", None),
                                 (4, 4, "EGXA", "2023-01-01 02:20:00", "x", float("nan"), "N", None)],
                                "unnamed_0_1 bigint, unnamed_0 bigint, station string, datetime string, "
                                "base_viz_m string, windspeed_kts double, wind_rose_dir string, empty double")
    out = cleaning.clean_met_observations(met)
    assert out.columns == ["station", "datetime", "base_viz_m", "windspeed_kts"]
    rows = out.collect()
    assert [r["base_viz_m"] for r in rows] == [9999.0, None, None]
    assert rows[1]["datetime"] is None and rows[2]["windspeed_kts"] is None
    plans = spark.createDataFrame([(1, "[a", "255"), (2, "[a]", "1255"), (3, None, "25"), (4, "[b", None)],
                                  "unnamed_0 bigint, route_grex string, scs string")
    got = [(r["route_grex"], r["scs"]) for r in cleaning.clean_flight_plans(plans).orderBy("unnamed_0").collect()]
    assert got == [("[a]", None), ("[a]", None), (None, "25"), ("[b]", None)]


def test_stack_folder_by_name(spark, tmp_path):
    from groundtime.plans.cleaning import stack_folder_by_name
    (tmp_path / "m1.csv").write_text("x,y\n1,a\n")
    (tmp_path / "m2.csv").write_text("y,x\nb,2\n")
    out = stack_folder_by_name(spark, str(tmp_path))
    assert sorted((int(r["x"]), r["y"]) for r in out.collect()) == [(1, "a"), (2, "b")]


def test_csv_hex_codes_stay_text(spark, tmp_path):
    from groundtime.sources.tables import read_table
    (tmp_path / "r.csv").write_text(
        ",mode_s_hex,datetime_utc,climb_rate_calc,track_number,flight_level,ground_speed_kts,sensor_id\n"
        "0,400123,2023-01-01 00:00:00,NA,1,,,S\n1,4006E2,2023-01-01 00:00:01,-5,2,,,S\n")
    rows = read_table(spark, str(tmp_path / "r.csv"), "radar_returns", fmt="csv").collect()
    assert [r["mode_s_hex"] for r in rows] == ["400123", "4006E2"]
    assert rows[0]["climb_rate_calc"] is None and rows[1]["unnamed_0"] == 1


def test_missing_input_raises(spark, tmp_path):
    import pytest
    from groundtime.sources.tables import read_table
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent.parquet"), "radar_returns")


def test_stack_folder_with_declared_types(spark, tmp_path):
    from groundtime.plans.cleaning import stack_folder_by_name
    (tmp_path / "m1.csv").write_text("x,y\n1,a\n")
    (tmp_path / "m2.csv").write_text("y,x\nb,2\n")
    out = stack_folder_by_name(spark, str(tmp_path), schema="x bigint, y string")
    assert dict(out.dtypes) == {"x": "bigint", "y": "string"}
    assert sorted((r["x"], r["y"]) for r in out.collect()) == [(1, "a"), (2, "b")]
