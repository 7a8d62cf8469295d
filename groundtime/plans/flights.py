"""Jobs on ground visits as flights and places, and the list of unusable raw rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import cleaning, flights, turnarounds
from groundtime.plans.common import materialise, source
from groundtime.plans.flightplans import plan_features
from groundtime.plans.matching import matched_visits
from groundtime.session import work_dir
from groundtime.sources.stages import write_stage


def _messages_and_visits(spark: SparkSession, tables_dir: str, keep: str) -> tuple[DataFrame, DataFrame]:
    messages = cleaning.clean_adsb_messages(source(spark, tables_dir, "adsb_messages"), **{keep: True})
    messages = materialise(spark, messages.where("HexCode is not null and UnixTime is not null"), "messages")
    return messages, materialise(spark, turnarounds.ground_visits(messages), "visits")


def departure_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its planned off-block time each flight seen leaving left the ground."""
    messages, visits = _messages_and_visits(spark, tables_dir, "keep_callsign")
    return flights.departure_delays(visits, messages, source(spark, tables_dir, "flight_plans"))


def start_offsets_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radar start minus ADS-B start of matched turnarounds per class and haul type of the flight."""
    messages = cleaning.clean_adsb_messages(source(spark, tables_dir, "adsb_messages"), keep_callsign=True)
    return flights.start_offsets_by_class(matched_visits(spark, tables_dir), messages, plan_features(spark, tables_dir))


def visit_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport nearest to the aircraft in every ADS-B ground visit."""
    messages, visits = _messages_and_visits(spark, tables_dir, "keep_position")
    return flights.locate_visits(visits, messages, source(spark, tables_dir, "airports"))


def unusable_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every raw row that later jobs can't use fully, once per reason. The rows themselves are
    written with all their columns to one table per source under ``out``."""
    names = {"radar": "radar_returns", "adsb": "adsb_messages", "met": "met_obs", "plan": "flight_plans", "airports": "airports"}
    keys = {"radar": "unnamed_0", "adsb": "unnamed_0", "met": "unnamed_0_1", "plan": "unnamed_0"}
    base = out or work_dir(spark, "unusable")
    found = flights.unusable_rows({key: source(spark, tables_dir, name, keep_extra=True) for key, name in names.items()})
    listed = []
    for name, rows in found.items():
        write_stage(rows, f"{base}/{name}")
        listed.append(spark.read.parquet(f"{base}/{name}").select(
            F.lit(name).alias("source"), F.col(keys[name]).alias("row_id"), F.explode("reasons").alias("reason")).distinct())
    return reduce(DataFrame.unionByName, listed)
