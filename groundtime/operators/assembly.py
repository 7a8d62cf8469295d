"""Assembly of the modelling table from matched turnarounds, plan features and weather.

Rules of the merge:

* a turnaround is an ADS-B ground visit matched one-to-one with a radar turnaround;
* its callsign is the last callsign the aircraft transmitted during the visit;
* its flight plan is the plan with that callsign whose off-block time lies nearest the end of
  the visit, within ``plan_tolerance_s``; the plan gives the airport (its origin) and the
  flight type, haul type and class;
* its weather is the latest cleaned report at that airport at or before the visit start,
  at most ``max_age_s`` old.

Every lookup is an equi-join on a key plus a time bucket, so no aircraft, callsign or station
is ever gathered into one task, and every lookup is a left join: a turnaround is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions import parse_utc_text
from groundtime.operators.weather import latest_report_before

HOUR = 3600


def visit_callsigns(visits: DataFrame, messages: DataFrame) -> DataFrame:
    """Last non-blank callsign heard from each visit's aircraft between its start and end.

    ``messages`` carry ``HexCode``, ``UnixTime`` and ``Callsign``; padding spaces are trimmed.
    Visits last at most a day, so each is copied into the day buckets it spans (two at most).
    """
    m = (messages.select("HexCode", "UnixTime", F.trim("Callsign").alias("callsign"))
         .where(F.col("HexCode").isNotNull() & F.col("UnixTime").isNotNull()
                & F.col("callsign").isNotNull() & (F.col("callsign") != ""))
         .withColumn("_d", F.floor(F.col("UnixTime") / 86400)))
    v = visits.select("Hexcode", "StartTime", "EndTime").withColumn(
        "_d", F.explode(F.sequence(F.floor(F.col("StartTime") / 86400), F.floor(F.col("EndTime") / 86400))))
    j = v.join(m, (v["Hexcode"] == m["HexCode"]) & (v["_d"] == m["_d"])
               & m["UnixTime"].between(v["StartTime"], v["EndTime"]), "inner")
    return (j.groupBy(v["Hexcode"], "StartTime")
            .agg(F.max_by("callsign", F.struct("UnixTime", "callsign")).alias("callsign")))


def nearest_plan(turns: DataFrame, plans: DataFrame, tolerance_s: int = 6 * HOUR) -> DataFrame:
    """For each turnaround (``_key``, ``callsign``, ``EndTime``) the plan with that callsign whose
    off-block time is nearest the visit end within ``tolerance_s`` (ties to the lower index)."""
    p = (plans.select("unnamed_0", "callsign", "origin", "flight_type", "haul_type", "Class",
                      F.unix_seconds(parse_utc_text("eobt")).alias("_eobt"))
         .where(F.col("callsign").isNotNull() & F.col("_eobt").isNotNull())
         .withColumn("_h", F.floor(F.col("_eobt") / HOUR)))
    spread = -(-tolerance_s // HOUR)
    t = (turns.select("_key", "callsign", "EndTime").where(F.col("callsign").isNotNull())
         .withColumn("_h", F.explode(F.sequence(F.floor(F.col("EndTime") / HOUR) - spread,
                                                 F.floor(F.col("EndTime") / HOUR) + spread))))
    j = t.join(p, ["callsign", "_h"], "inner").where(
        F.abs(F.col("_eobt") - F.col("EndTime")) <= tolerance_s)
    best = j.groupBy("_key").agg(F.min_by(
        F.struct("origin", "flight_type", "haul_type", "Class", "_eobt"),
        F.struct(F.abs(F.col("_eobt") - F.col("EndTime")), F.col("unnamed_0"))).alias("p"))
    return best.select("_key", "p.*")


def assemble_turnarounds(matched: DataFrame, visits: DataFrame, messages: DataFrame,
                         plan_features: DataFrame, weather: DataFrame,
                         period_start: str | None = None, plan_tolerance_s: int = 6 * HOUR,
                         max_age_s: int = 3 * HOUR) -> DataFrame:
    """The modelling table: one row per matched turnaround with plan and weather columns, in the
    stay-table layout plus ``airport`` (the plan's origin, where the aircraft stood).

    ``matched`` are matched pairs (``Hexcode``, ``ADSBStartTime``, ``ADSBTimeDiff``, ...),
    ``visits`` the ADS-B visits they came from, ``messages`` cleaned ground messages with
    callsigns, ``weather`` cleaned reports keeping ``unnamed_0_1``. ``start_time`` counts seconds
    from ``period_start`` (default: the earliest turnaround start).
    """
    turns = matched.select(F.col("Hexcode"), F.col("ADSBStartTime").alias("StartTime"),
                           F.col("ADSBTimeDiff").alias("Turnaround"))
    turns = turns.join(visits.select("Hexcode", "StartTime", "EndTime"), ["Hexcode", "StartTime"], "left")
    turns = turns.join(visit_callsigns(visits, messages), ["Hexcode", "StartTime"], "left")
    turns = turns.withColumn("_key", F.xxhash64("Hexcode", "StartTime"))
    turns = turns.join(nearest_plan(turns, plan_features, plan_tolerance_s), "_key", "left")
    probe = turns.select(F.col("_key").alias("unnamed_0"), F.col("origin"),
                         F.date_format(F.timestamp_seconds("StartTime"), "yyyy-MM-dd HH:mm:ss").alias("eobt"))
    wx = latest_report_before(probe, weather, max_age_s,
                              ("windspeed_kts", "base_viz_m", "temp_c", "qnh_hpa",
                               "cloud_height_layer_0", "cloud_quant_layer_0"))
    wx = wx.withColumnRenamed("unnamed_0", "_key").drop("origin")
    out = turns.join(wx, "_key", "left")
    if period_start is None:
        base = F.lit(turns.agg(F.min("StartTime")).first()[0] or 0)
    else:
        base = F.unix_seconds(F.to_timestamp(F.lit(period_start)))
    def ts(c):
        return F.date_format(F.timestamp_seconds(c), "yyyy-MM-dd HH:mm:ss")

    return out.select(
        F.col("_key").alias("unnamed_0_2"),
        ts(F.col("obs_time").cast("long")).alias("datetime"),
        (F.col("StartTime") - base).cast("double").alias("start_time"),
        F.col("Turnaround").cast("double").alias("turnaroundtime_s"),
        ts("StartTime").alias("start_datetime"), ts("EndTime").alias("end_datetime"),
        F.col("Hexcode").alias("mode_s_hex"), "callsign", "flight_type", "haul_type", "Class",
        "cloud_quant_layer_0", "cloud_height_layer_0", "windspeed_kts", "base_viz_m", "temp_c",
        "qnh_hpa", F.lit(None).cast("double").alias("gust_kts"), F.col("origin").alias("airport"))
