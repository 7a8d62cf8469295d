"""Jobs over the stay tables and the ADS-B visits: stacking, profiles, cuts and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import cleaning, features as fx, stays as st, turnarounds
from groundtime.operators.percentiles import approx_percentiles, exact_percentiles
from groundtime.operators.shuffles import random_split as split_rows
from groundtime.plans.common import source, stays

QS = [1, 5, 25, 50, 75, 95, 99]


def stack_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test stays stacked by column name, the split label after the key."""
    df = stays(spark, tables_dir)
    rest = [c for c in df.columns if c not in ("unnamed_0_2", "split")]
    return df.select("unnamed_0_2", "split", *rest)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.table_profile({"train": source(spark, tables_dir, "stay_train", keep_extra=True),
                             "test": source(spark, tables_dir, "stay_test", keep_extra=True)})


def flight_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.flight_flags(stays(spark, tables_dir))


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.fill_nulls(stays(spark, tables_dir))


def target_cut_both_splits(spark: SparkSession, tables_dir: str, num: float = 8000,
                           op: str = "<") -> DataFrame:
    return st.target_cut(stays(spark, tables_dir), num, op).select(
        "unnamed_0_2", "split", "turnaroundtime_s")


def target_slice_train(spark: SparkSession, tables_dir: str, num: float = 8000,
                       op: str = "<") -> DataFrame:
    return st.target_slice(source(spark, tables_dir, "stay_train"), num, op)


def mask_cells(spark: SparkSession, tables_dir: str, vals=None) -> DataFrame:
    return st.mask_cells(source(spark, tables_dir, "stay_train"), vals)


def stats_by_haul_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.stats_by_group(stays(spark, tables_dir), ("haul_type", "Class"))


def target_percentiles(spark: SparkSession, tables_dir: str, qs=None) -> DataFrame:
    """Exact interpolated percentiles of ground time over both splits."""
    qs = list(qs or QS)
    res = exact_percentiles(stays(spark, tables_dir), "turnaroundtime_s", qs)
    return res.select(F.col("q").cast("int").alias("q"), "value")


def approx_target_percentiles(spark: SparkSession, tables_dir: str, qs=None,
                              relative_error: float = 0.01) -> DataFrame:
    return approx_percentiles(stays(spark, tables_dir), "turnaroundtime_s", list(qs or QS),
                              relative_error)


def trim_target_outliers(spark: SparkSession, tables_dir: str, level: float = 1.0) -> DataFrame:
    return fx.trim_outliers(stays(spark, tables_dir), level).select(
        "unnamed_0_2", "split", "turnaroundtime_s")


def random_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8,
                 seed: int = 314) -> DataFrame:
    return split_rows(stays(spark, tables_dir).select("unnamed_0_2"), fraction, seed)


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnarounds.ground_visits(
        cleaning.clean_adsb_messages(source(spark, tables_dir, "adsb_messages")))


def aircraft_turnaround_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.aircraft_summary(_visits(spark, tables_dir))


def hourly_ground_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.hourly_occupancy(_visits(spark, tables_dir))


def approx_distinct_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.approx_distinct_per_day(source(spark, tables_dir, "adsb_messages"))
