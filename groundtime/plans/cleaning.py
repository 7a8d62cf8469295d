"""Cleaning jobs: each source alone, all four together, and folder stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundtime.operators import cleaning
from groundtime.plans.common import materialise, source
from groundtime.session import pin_utc, work_dir
from groundtime.sources.csvfiles import numbers_typed, read_csv
from groundtime.sources.stages import read_stage, stage_exists, write_stage
from groundtime.sources.tables import read_table, table_path


def clean_radar_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed radar returns with epoch time; rows missing hex, climb or time and level returns go."""
    df = cleaning.clean_radar_returns(source(spark, tables_dir, "radar_returns"))
    return materialise(spark, df, "clean_radar", out)


def clean_adsb_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """ADS-B ground messages with address and whole-second time, replacing earlier output."""
    df = cleaning.clean_adsb_messages(source(spark, tables_dir, "adsb_messages"))
    return materialise(spark, df, "clean_adsb", out)


def clean_met_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Weather reports without index, redundant or empty columns and with implausible wind removed."""
    df = cleaning.clean_met_observations(source(spark, tables_dir, "met_obs"))
    return materialise(spark, df, "clean_met", out)


def clean_plan_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flight plans with closed route lists and sentinel codes nulled."""
    df = cleaning.clean_flight_plans(source(spark, tables_dir, "flight_plans", keep_extra=True))
    return materialise(spark, df, "clean_plans", out)


def met_without_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather reports with every all-null column removed, other values unchanged."""
    return cleaning.drop_empty_columns(source(spark, tables_dir, "met_obs", keep_extra=True))


def clean_all_job(spark: SparkSession, paths: dict[str, str], out_dir: str,
                  reuse_adsb: bool = True, max_wind_kts: float = 50.0,
                  fmt: str = "parquet") -> DataFrame:
    """Clean radar, ADS-B, weather and plans; write each to ``out_dir/<source>``; report counts.

    ``paths`` maps ``radar``, ``adsb``, ``met`` and ``plan`` to raw tables in format ``fmt`` (Parquet or CSV); a missing input
    raises before any work starts. Radar and ADS-B stages are partitioned by UTC day (messages
    without a time land in the null-day partition). Each table is written with overwrite semantics through the
    commit protocol, so a restarted job rewrites rather than duplicates. A complete cleaned
    ADS-B table already at ``out_dir/adsb`` is reused when ``reuse_adsb`` is set.
    """
    pin_utc(spark)
    names = {"radar": "radar_returns", "adsb": "adsb_messages", "met": "met_obs", "plan": "flight_plans"}
    raw = {k: read_table(spark, paths[k], names[k], fmt) for k in names}
    cleaners = {
        "radar": cleaning.clean_radar_returns,
        "adsb": cleaning.clean_adsb_messages,
        "met": lambda df: cleaning.clean_met_observations(df, max_wind_kts=max_wind_kts),
        "plan": cleaning.clean_flight_plans,
    }
    # telemetry stages are partitioned by UTC day so later jobs prune to the days they need
    # and rows are range-partitioned by (day, time, row) first, so each task writes a contiguous
    # time span (few files per day, time-ordered within files) and neither a single day nor the
    # messages without a time land in one task
    day_of = {"radar": (F.to_date("datetime_utc"), "unix_time"),
              "adsb": (F.to_date(F.timestamp_seconds("UnixTime")), "UnixTime")}
    rows = []
    for key in ("radar", "adsb", "met", "plan"):
        target = f"{out_dir}/{key}"
        if key == "adsb" and reuse_adsb and stage_exists(spark, target):
            rows.append((key, raw[key].count(), read_stage(spark, target).count()))
            continue
        # rows written are observed during the write itself (above any re-partitioning, whose
        # sampling pass would otherwise be counted too); rows read come from a count, which a
        # Parquet scan answers from file metadata
        kept = Observation(f"{key}_out")
        cleaned = cleaners[key](raw[key])
        if key in day_of:
            day, time_col = day_of[key]
            n = int(spark.conf.get("spark.sql.shuffle.partitions"))
            cleaned = cleaned.withColumn("day", day).repartitionByRange(n, "day", time_col, "row_id")
        cleaned = cleaned.observe(kept, F.count(F.lit(1)).alias("n"))
        write_stage(cleaned, target, partition_by=["day"] if key in day_of else None)
        rows.append((key, raw[key].count(), kept.get["n"]))
    return spark.createDataFrame(rows, "source string, rows_in bigint, rows_out bigint")


def clean_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = {"radar": table_path(tables_dir, "radar_returns"),
             "adsb": table_path(tables_dir, "adsb_messages"),
             "met": table_path(tables_dir, "met_obs"), "plan": table_path(tables_dir, "flight_plans")}
    return clean_all_job(spark, paths, work_dir(spark, "clean_all"))


def stack_folder_by_name(spark: SparkSession, folder: str, fmt: str = "csv",
                         schema: str | None = None) -> DataFrame:
    """Read every file of a folder (for example one per month) and stack them by column name.

    Pass ``schema`` (a DDL string naming the columns' types) to cast the columns of CSV files,
    values that don't fit becoming null; other columns stay text. Without it, columns that hold
    nothing but plain numbers in all files become numbers, which takes one more pass.
    """
    if fmt != "csv":
        return spark.read.option("mergeSchema", True).format(fmt).load(folder)
    stacked = read_csv(spark, folder)
    if not schema:
        return numbers_typed(stacked)
    types = {f.name: f.dataType for f in StructType.fromDDL(schema).fields}
    return stacked.select(*[F.col(f"`{c}`").try_cast(types.get(c, "string")).alias(c) for c in stacked.columns])
