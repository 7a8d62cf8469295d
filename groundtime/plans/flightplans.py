"""Flight plan jobs: plan features, lookups, distances and plan summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundtime.operators import cleaning, flightplans as fp
from groundtime.plans.common import source
from groundtime.session import pin_utc, work_dir
from groundtime.sources.stages import read_stage, stage_exists, write_stage
from groundtime.sources.tables import read_table, table_path


def plan_feature_job(spark: SparkSession, plans_path: str, airports_path: str, out: str,
                     prefix: str = fp.DOMESTIC_PREFIX, class_match: str = "prefix",
                     resume_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Clean plans, label flight type, haul type and class, drop military plans, and write the
    result to ``out`` (replacing earlier output). A complete table of the same options at
    ``resume_path`` is returned instead of recomputing."""
    pin_utc(spark)
    about = repr((prefix, class_match))
    if resume_path and stage_exists(spark, resume_path, about):
        return read_stage(spark, resume_path)
    plans = cleaning.clean_flight_plans(read_table(spark, plans_path, "flight_plans", fmt))
    airports = read_table(spark, airports_path, "airports", fmt)
    write_stage(fp.plan_features(plans, airports, prefix, class_match), out, about=about)
    return read_stage(spark, out)


def plan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan features with the commercial class decided by airline prefix."""
    return plan_feature_job(spark, table_path(tables_dir, "flight_plans"),
                            table_path(tables_dir, "airports"), work_dir(spark, "plan_features"))


def plan_features_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan features with the class rule that compares a prefix with whole callsigns."""
    return plan_feature_job(spark, table_path(tables_dir, "flight_plans"),
                            table_path(tables_dir, "airports"),
                            work_dir(spark, "plan_features_as_written"), class_match="callsign")


def airport_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    plans = source(spark, tables_dir, "flight_plans").select("unnamed_0", "origin", "dest")
    return fp.with_coordinates(plans, source(spark, tables_dir, "airports")).select(
        "unnamed_0", "origin", "dest", "origin_lat", "origin_lon", "dest_lat", "dest_lon")


def route_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.route_distances(source(spark, tables_dir, "flight_plans"),
                              source(spark, tables_dir, "airports"))


def domestic_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.domestic_airports(source(spark, tables_dir, "flight_plans"))


def callsign_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.callsign_sets(source(spark, tables_dir, "flight_plans"))


def operator_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    plans = cleaning.clean_flight_plans(source(spark, tables_dir, "flight_plans"))
    feats = fp.plan_features(plans, source(spark, tables_dir, "airports"))
    return fp.operator_share(feats)


def daily_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    plans = cleaning.clean_flight_plans(source(spark, tables_dir, "flight_plans"))
    return fp.daily_movements(plans)
