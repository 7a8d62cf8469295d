"""Shared plumbing for jobs: reading named source tables and materialising results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.session import pin_utc, work_dir
from groundtime.sources.stages import read_stage, write_stage
from groundtime.sources.tables import read_table, table_path


def source(spark: SparkSession, tables_dir: str, name: str, keep_extra: bool = False) -> DataFrame:
    """Read ``name`` from a folder of Parquet tables, bound to its declared schema."""
    pin_utc(spark)
    schema_name = name
    return read_table(spark, table_path(tables_dir, name), schema_name, keep_extra=keep_extra)


def stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test stays stacked by column name, with a ``split`` column."""
    train = source(spark, tables_dir, "stay_train").withColumn("split", F.lit("train"))
    test = source(spark, tables_dir, "stay_test").withColumn("split", F.lit("test"))
    return train.unionByName(test)


def materialise(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a stage table (under the checkpoint folder unless ``path`` is given) and
    return the table read back, which also cuts the lineage."""
    path = path or work_dir(spark, name)
    write_stage(df, path, partition_by)
    return read_stage(spark, path)
