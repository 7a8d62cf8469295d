"""Shared rules for document text: words, white space and once-evaluated column values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.session import checkpoint_root

#: White space is the ASCII space and the controls from tab to carriage return; a word is what lies between.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def whole(text: str) -> Column:
    """The text column with null as the empty string."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def total(numbers: Column) -> Column:
    """Sum of an array of longs; 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def row_mark(df: DataFrame) -> Column:
    """A hash over all columns. Maps can't be hashed, so columns that hold any count as JSON text."""
    return F.xxhash64(*[F.to_json(F.struct(f"`{f.name}`")) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`")
                        for f in df.schema.fields])


def keep_marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose hash over all columns is in ``marks.mark``; equal rows stay together."""
    named = docs.select(row_mark(docs).alias("mark"), F.struct("*").alias("doc"))
    return named.join(marks, "mark", "left_semi").select("doc.*")
