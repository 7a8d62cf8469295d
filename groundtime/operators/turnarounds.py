"""Turnaround detection from radar returns and ADS-B ground messages.

All three methods need each row's predecessor in time order per aircraft; they use
:func:`groundtime.operators.sequence.with_previous`, which keeps a busy aircraft address (such as
the ADS-B default address shared by ground transmitters) spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.operators.joins import lookup_join
from groundtime.operators.percentiles import exact_percentiles
from groundtime.operators.sequence import with_previous

MIN_TT = 900
MAX_TT = 86400
GAP = 3600


def radar_turnarounds(returns: DataFrame, min_tt: float = MIN_TT, max_tt: float = MAX_TT,
                      bridge_level: bool = False, bucket_seconds: float = 3600.0) -> DataFrame:
    """A descending return directly followed by a climbing one marks a landing and departure.

    ``returns`` are usable radar returns (``row_id``, ``mode_s_hex``, ``climb_rate_calc``,
    ``unix_time``) with level returns still present. Per aircraft, in (time, row_id) order, each
    consecutive pair with climb < 0 then climb > 0 gives ``st_time`` (the descending return's
    epoch seconds) and ``time_diff`` (the gap); gaps from ``min_tt`` to ``max_tt`` are kept.
    A level return between the two prevents the pair unless ``bridge_level`` removes level
    returns first.
    """
    r = returns.select("row_id", "mode_s_hex", "climb_rate_calc", "unix_time")
    if bridge_level:
        r = r.where(F.col("climb_rate_calc") != 0)
    p = with_previous(r, "mode_s_hex", "unix_time", "row_id", ["unix_time", "climb_rate_calc"],
                      bucket_seconds=bucket_seconds)
    gap = F.col("unix_time") - F.col("prev.unix_time")
    return (p.where((F.col("prev.climb_rate_calc") < 0) & (F.col("climb_rate_calc") > 0)
                    & gap.between(min_tt, max_tt))
            .select("mode_s_hex", gap.alias("time_diff"),
                    F.col("prev.unix_time").alias("st_time")))


def _timed_messages(messages: DataFrame) -> DataFrame:
    """Ground messages usable for turnarounds: address and time both present."""
    return (messages.where(F.col("HexCode").isNotNull() & F.col("UnixTime").isNotNull())
            .select("row_id", "HexCode", "UnixTime"))


def ground_visits(messages: DataFrame, gap: int = GAP, min_tt: int = MIN_TT,
                  max_tt: int = MAX_TT, bucket_seconds: float = 3600.0) -> DataFrame:
    """Split each aircraft's ground messages into visits at gaps over ``gap`` seconds.

    A visit starts at an aircraft's first message and at every message more than ``gap`` seconds
    after its predecessor. Each start row carries its predecessor's time, which is the end of the
    previous visit, so visit ends come from a window over start rows only. Visits per aircraft
    are bounded by the covered time span divided by ``gap``, which keeps that window small.
    Returns ``Hexcode``, ``Turnaround``, ``StartTime``, ``EndTime`` for visits lasting
    ``min_tt`` to ``max_tt`` seconds.
    """
    m = _timed_messages(messages)
    p = with_previous(m, "HexCode", "UnixTime", "row_id", ["UnixTime"],
                      bucket_seconds=bucket_seconds)
    starts = (p.where(F.col("prev").isNull()
                      | (F.col("UnixTime") - F.col("prev.UnixTime") > gap))
              .select("HexCode", F.col("UnixTime").alias("StartTime"),
                      F.col("prev.UnixTime").alias("prev_end")))
    last = m.groupBy("HexCode").agg(F.max("UnixTime").alias("last_time"))
    w = Window.partitionBy("HexCode").orderBy("StartTime")
    visits = starts.withColumn("next_prev_end", F.lead("prev_end").over(w))
    visits = lookup_join(visits, last, "HexCode", "inner")
    end = F.coalesce(F.col("next_prev_end"), F.col("last_time"))
    return (visits.select(F.col("HexCode").alias("Hexcode"),
                          (end - F.col("StartTime")).alias("Turnaround"),
                          "StartTime", end.alias("EndTime"))
            .where(F.col("Turnaround").between(min_tt, max_tt)))


def cumulative_ground_time(messages: DataFrame, thresh: int = GAP, min_tt: int = MIN_TT,
                           max_tt: int = MAX_TT, key: str = "hex_start",
                           bucket_seconds: float = 3600.0) -> DataFrame:
    """Ground time measured from each aircraft's first ground message ever.

    For every message after an aircraft's first, ``Turnaround`` is its time minus that first
    time, ``StartTime`` the previous message's time and ``EndTime`` its own. Rows with
    ``min_tt <= Turnaround <= min(thresh, max_tt)`` are kept, then deduplicated: ``key="hex_start"``
    keeps the smallest ``EndTime`` per aircraft and start; ``key="start"`` keeps one row per start
    second across all aircraft (smallest address, then smallest end), as a table keyed on the
    start time alone would. Only messages within the window after the first one can qualify. They
    are found by address and hour, so the messages of one address are spread by time throughout.
    """
    upper = min(thresh, max_tt)
    m = _timed_messages(messages)
    first = m.groupBy("HexCode").agg(F.min("UnixTime").alias("first_time"))
    hours = F.sequence(F.floor(F.col("first_time") / 3600), F.floor((F.col("first_time") + upper) / 3600))
    m = lookup_join(m.withColumn("hour", F.floor(F.col("UnixTime") / 3600)),
                    first.withColumn("hour", F.explode(hours)), ["HexCode", "hour"], "inner").where(
        F.col("UnixTime") - F.col("first_time") <= upper).drop("hour")
    p = with_previous(m, "HexCode", "UnixTime", "row_id", ["UnixTime"],
                      bucket_seconds=bucket_seconds)
    rows = (p.where(F.col("prev").isNotNull())
            .select(F.col("HexCode").alias("Hexcode"),
                    (F.col("UnixTime") - F.col("first_time")).alias("Turnaround"),
                    F.col("prev.UnixTime").alias("StartTime"),
                    F.col("UnixTime").alias("EndTime"))
            .where(F.col("Turnaround").between(min_tt, upper)))
    if key == "hex_start":
        best = (rows.groupBy("Hexcode", "StartTime")
                .agg(F.min(F.struct("EndTime", "Turnaround")).alias("b")))
        return best.select("Hexcode", "b.Turnaround", "StartTime", "b.EndTime")
    if key == "start":
        best = (rows.groupBy("StartTime")
                .agg(F.min(F.struct("Hexcode", "EndTime", "Turnaround")).alias("b")))
        return best.select("b.Hexcode", "b.Turnaround", "StartTime", "b.EndTime")
    raise ValueError("key must be 'hex_start' or 'start'")


def visit_gap_sensitivity(messages: DataFrame, gaps=(1800, 3600, 7200), min_tt: int = MIN_TT,
                          max_tt: int = MAX_TT) -> DataFrame:
    """Ground visits and their median length for several split gaps, to choose the gap.

    One row per gap: ``visits`` counts the visits of ``min_tt`` to ``max_tt`` seconds and
    ``median_s`` is their exact median length.
    """
    parts = [ground_visits(messages, g, min_tt, max_tt).withColumn("gap", F.lit(int(g))) for g in gaps]
    visits = reduce(DataFrame.unionByName, parts)
    counts = visits.groupBy("gap").agg(F.count("*").alias("visits"))
    median = exact_percentiles(visits, "Turnaround", [50], ["gap"]).select("gap", F.col("value").alias("median_s"))
    return counts.join(median, "gap", "left").select(F.col("gap").cast("int"), "visits", "median_s")
