"""Reading headed CSV exports whose files may order their columns differently.

Spark binds the columns of one CSV read by position. Here only files with the same header are read
together, and the groups are stacked by column name. Every cell stays the text it was, but for the
usual marks of a missing value, so an address such as ``4006E2`` is never taken for a number.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cells that stand for a missing value, next to empty ones.
MISSING = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files under ``folder`` (a path or glob; matched folders are listed one level deep),
    hidden and marker files skipped, sorted by path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.globStatus(path) or []:
        for entry in fs.listStatus(status.getPath()) if status.isDirectory() else [status]:
            if entry.isFile() and not entry.getPath().getName().startswith(("_", ".")):
                out.append(entry.getPath().toString())
    return sorted(out)


def header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a file's first line, the only one that is read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").lstrip("﻿")]), []))


def normal_name(name: str) -> str:
    """Headers of row numbers, such as ``Unnamed: 0.1`` or none at all, become ``unnamed_0_1`` and
    ``unnamed_0``; others stay as written."""
    if not name or name == "_c0":
        return "unnamed_0"
    return name.lower().replace(":", "").replace(".", "_").replace(" ", "_") if name.lower().startswith("unnamed") else name


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """All headed CSV files at ``path`` as text columns, stacked by name.

    Columns that some files lack are null there. ``multiline`` allows line breaks inside quoted
    cells, at the price that a file can't be split among tasks. A path without files raises
    ``FileNotFoundError``.
    """
    files = list_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no files at {path}")
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: header(spark, file), files))
    frames = []
    for names in dict.fromkeys(headers):
        if names:
            frame = spark.read.csv([f for f, h in zip(files, headers) if h == names], header=True, multiLine=multiline,
                                   escape='"', schema=", ".join(f"c{n} string" for n in range(len(names))))
            frames.append(frame.select(*[F.when(~F.col(f"c{n}").isin(MISSING), F.col(f"c{n}")).alias(normal_name(name))
                                         for n, name in enumerate(names)]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def numbers_typed(df: DataFrame) -> DataFrame:
    """``df`` with each text column whose every value is a plain whole or decimal number as bigint
    or double. Exponents and leading zeros are signs of a code, and such a column stays text."""
    whole, decimal = r"^-?(0|[1-9][0-9]{0,17})$", r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"
    tests = [F.coalesce(F.bool_and(F.col(f"`{c}`").rlike(form)), F.lit(False)) for c in df.columns for form in (whole, decimal)]
    found = df.agg(*[t.alias(f"t{n}") for n, t in enumerate(tests)]).first()
    kinds = ["bigint" if found[2 * n] else "double" if found[2 * n + 1] else "string" for n in range(len(df.columns))]
    return df.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in zip(df.columns, kinds)])
