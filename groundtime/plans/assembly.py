"""The merge and split jobs: raw tables to the modelling table, and that table to train/test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import cleaning, flightplans as fp, matching, stays, turnarounds
from groundtime.operators.assembly import assemble_turnarounds
from groundtime.operators.shuffles import random_split
from groundtime.plans.common import materialise, source
from groundtime.session import work_dir
from groundtime.sources.stages import write_stage


def assemble_turnaround_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Matched turnarounds with callsign, plan features and departure-airport weather."""
    base = out or work_dir(spark, "assembled")
    messages = cleaning.clean_adsb_messages(source(spark, tables_dir, "adsb_messages"), keep_callsign=True)
    messages = materialise(spark, messages, "messages", f"{base}/messages")
    visits = materialise(spark, turnarounds.ground_visits(messages), "visits", f"{base}/visits")
    radar = turnarounds.radar_turnarounds(
        cleaning.usable_radar_returns(source(spark, tables_dir, "radar_returns")))
    radar = materialise(spark, radar, "radar", f"{base}/radar")
    matched = matching.greedy_match(radar, visits)
    plans = fp.plan_features(cleaning.clean_flight_plans(source(spark, tables_dir, "flight_plans")),
                             source(spark, tables_dir, "airports"))
    weather = cleaning.clean_met_observations(source(spark, tables_dir, "met_obs"), keep=("unnamed_0_1",))
    table = assemble_turnarounds(matched, visits, messages, plans, weather)
    return materialise(spark, table, "table", f"{base}/table")


def split_train_test(spark: SparkSession, tables_dir: str, fraction: float = 0.8, seed: int = 314,
                     out: str | None = None) -> DataFrame:
    """Seeded exact split of the assembled table, as one table with the column ``split``.

    Both parts are also written under ``out`` as ``stay_train.parquet`` and ``stay_test.parquet``,
    so that ``out`` is a folder of tables for every modelling job.
    """
    base = out or work_dir(spark, "train_test")
    table = assemble_turnaround_table(spark, tables_dir, f"{base}/assembled")
    split = random_split(table, fraction, seed)
    split.write.mode("overwrite").partitionBy("split").parquet(f"{base}/split")
    written = spark.read.parquet(f"{base}/split")
    leftovers = {"unnamed_0_1": F.lit(None).cast("long"), "unnamed_0": F.lit(None).cast("long")}
    for part in ("train", "test"):
        rows = written.where(F.col("split") == part).drop("split").withColumns(leftovers)
        write_stage(rows, f"{base}/stay_{part}.parquet")
    return written


def turnaround_stats_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground-time statistics of matched turnarounds per airport and month."""
    return stays.stats_by_airport_month(assemble_turnaround_table(spark, tables_dir))
