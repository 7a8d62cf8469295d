"""Streaming jobs over folders where raw export files land.

Each job reads new files as micro-batches, keeps per-aircraft state with
``applyInPandasWithState``, and appends each micro-batch's changes under
``<out>/updates/batch=<id>`` with overwrite semantics, so a replayed batch after a restart
rewrites its own folder instead of duplicating rows. The current result is the latest version
of every key. Checkpoints live under ``<out>/_checkpoint``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from groundtime.operators import cleaning, turnarounds
from groundtime.session import pin_utc
from groundtime.sources.tables import SCHEMAS
from groundtime.streaming import state as st


def _reader(spark: SparkSession, folder: str, name: str, glob: str | None, files_per_batch: int):
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxFilesPerTrigger", files_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def stream_clean_adsb(spark: SparkSession, landing: str, out: str, glob: str | None = None,
                      files_per_batch: int = 1, available_now: bool = True):
    """Append cleaned ground messages from files landing in ``landing`` to the table ``out``.

    The file sink and its checkpoint commit each micro-batch exactly once, so a stop and
    restart neither loses nor repeats rows.
    """
    pin_utc(spark)
    raw = _reader(spark, landing, "adsb_messages", glob, files_per_batch)
    writer = cleaning.clean_adsb_messages(raw).writeStream.format("parquet").option("path", out)
    return _run(writer, f"{out}/_checkpoint", available_now)


def _versioned_sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")
    return write


def stream_ground_visits(spark: SparkSession, landing: str, out: str, glob: str | None = None,
                         files_per_batch: int = 1, gap: int = turnarounds.GAP,
                         min_tt: int = turnarounds.MIN_TT, max_tt: int = turnarounds.MAX_TT,
                         available_now: bool = True):
    """Keep every aircraft's ground visits current as ADS-B messages land, however late.

    State per aircraft is its list of message clusters (at most one per ``gap`` of covered
    time); each micro-batch re-emits the visits of the aircraft it touched.
    """
    pin_utc(spark)
    raw = _reader(spark, landing, "adsb_messages", glob, files_per_batch)
    msgs = (cleaning.clean_adsb_messages(raw)
            .where(F.col("HexCode").isNotNull() & F.col("UnixTime").isNotNull())
            .select("HexCode", "UnixTime"))
    fn = partial(st.visit_update, gap=gap, min_tt=min_tt, max_tt=max_tt)
    updates = msgs.groupBy("HexCode").applyInPandasWithState(
        fn, "Hexcode string, Turnaround long, StartTime long, EndTime long, present boolean",
        "starts array<long>, ends array<long>", "update", GroupStateTimeout.NoTimeout)
    writer = updates.writeStream.outputMode("update").foreachBatch(_versioned_sink(out))
    return _run(writer, f"{out}/_checkpoint", available_now)


def current_ground_visits(spark: SparkSession, out: str) -> DataFrame:
    """The visits as of the last committed micro-batch: each aircraft's latest emission."""
    u = spark.read.parquet(f"{out}/updates")
    latest = u.groupBy("Hexcode").agg(F.max("batch").alias("batch"))
    return (u.join(latest, ["Hexcode", "batch"]).where("present")
            .select("Hexcode", "Turnaround", "StartTime", "EndTime"))


def stream_radar_turnarounds(spark: SparkSession, landing: str, out: str, glob: str | None = None,
                             files_per_batch: int = 1, min_tt: float = turnarounds.MIN_TT,
                             max_tt: float = turnarounds.MAX_TT, bridge_level: bool = False,
                             available_now: bool = True):
    """Keep radar turnarounds current as returns land, however late.

    State per aircraft holds the first and last return of each run without a gap of ``min_tt``,
    so it grows with the aircraft's movements and not with its returns. A late return can only change pairs starting within ``max_tt`` of it, so each micro-batch re-emits just the
    UTC days those pairs fall in, for the aircraft it touched.
    """
    pin_utc(spark)
    raw = _reader(spark, landing, "radar_returns", glob, files_per_batch)
    usable = cleaning.usable_radar_returns(raw).select("mode_s_hex", "row_id", "unix_time",
                                                       "climb_rate_calc")
    fn = partial(st.radar_update, min_tt=min_tt, max_tt=max_tt, bridge_level=bridge_level)
    updates = usable.groupBy("mode_s_hex").applyInPandasWithState(
        fn, "mode_s_hex string, day long, time_diff double, st_time double, present boolean",
        "t array<double>, k array<long>, c array<double>", "update", GroupStateTimeout.NoTimeout)
    writer = updates.writeStream.outputMode("update").foreachBatch(_versioned_sink(out))
    return _run(writer, f"{out}/_checkpoint", available_now)


def current_radar_turnarounds(spark: SparkSession, out: str) -> DataFrame:
    """Turnarounds as of the last committed micro-batch: latest emission per aircraft and day."""
    u = spark.read.parquet(f"{out}/updates")
    latest = u.groupBy("mode_s_hex", "day").agg(F.max("batch").alias("batch"))
    return (u.join(latest, ["mode_s_hex", "day", "batch"]).where("present")
            .select("mode_s_hex", "time_diff", "st_time"))
