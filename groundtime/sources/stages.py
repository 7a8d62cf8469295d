"""Stage tables: write a step's output once, and resume from it instead of recomputing."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

#: File beside a table's data that holds the options it was made with.
ABOUT = "_about"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def stage_exists(spark: SparkSession, path: str, about: str | None = None) -> bool:
    """True when a complete table sits at ``path`` (its writer left a success marker), made with
    the options ``about`` if these are given."""
    fs, hpath = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")):
        return False
    note = jvm.org.apache.hadoop.fs.Path(hpath, ABOUT)
    if about is None:
        return True
    if not fs.exists(note):
        return False
    stream = fs.open(note)
    try:
        return stream.readUTF() == about
    finally:
        stream.close()


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None, about: str = "") -> None:
    """Write a stage as Parquet in place of an earlier table at the same path.

    The new table is written beside the old one and takes its place once it is complete, so a
    failed or stopped job leaves the old table readable. That stays next to the new one, under a
    name with ``.replaced-`` in it, for the user to delete. ``about`` notes the table's options.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    fresh = f"{path}.writing-{uuid4().hex}"
    fs, new = _jvm_path(spark, fresh)
    try:
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(fresh)
        stream = fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new, ABOUT))
        stream.writeUTF(about)
        stream.close()
    except Exception:
        fs.delete(new, True)
        raise
    _, place = _jvm_path(spark, path)
    if fs.exists(place):
        fs.rename(place, _jvm_path(spark, f"{path}.replaced-{uuid4().hex}")[1])
    if not fs.rename(new, place):
        raise OSError(f"could not move the new table to {path}")


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
