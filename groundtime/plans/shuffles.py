"""Seeded shuffle jobs on the stay tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundtime.operators import shuffles
from groundtime.plans.common import source


def shuffle_feature(spark: SparkSession, tables_dir: str, column: str = "windspeed_kts",
                    seed: int = 314) -> DataFrame:
    return shuffles.permute_column(source(spark, tables_dir, "stay_test"), column, seed)


def shuffle_within_subgroup(spark: SparkSession, tables_dir: str, column: str = "windspeed_kts",
                            group: str = "haul_type", seed: int = 314) -> DataFrame:
    return shuffles.permute_within_groups(source(spark, tables_dir, "stay_test"), column, group, seed)
