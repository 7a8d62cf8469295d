"""Importing folders of CSV exports as typed tables, with control totals.

The totals of a column don't depend on the order or the grouping of its rows. Computed on the
exporting side as well, they show whether every cell arrived and kept its value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType

from groundtime.functions import nan_to_null
from groundtime.session import pin_utc
from groundtime.sources.stages import write_stage
from groundtime.sources.tables import read_table


def control_totals(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``data_type``, ``rows``, ``filled`` cells, ``text_chars``
    (summed length of text) and ``number_total`` (sum of absolute values); one pass over ``df``.

    Numbers are summed as decimals of twelve places, so any order gives the same total. NaN and
    empty text count as missing. Totals that don't suit a column's type are null.
    """
    sums, entries = [], []
    for n, field in enumerate(df.schema.fields):
        cell, none = F.col(f"`{field.name}`"), F.lit(None)
        chars, total = none.cast("long"), none.cast("double")
        if isinstance(field.dataType, StringType):
            cell = F.nullif(cell, F.lit(""))
            sums.append(F.sum(F.char_length(cell)).alias(f"total{n}"))
            chars = F.coalesce(F.col(f"total{n}"), F.lit(0)).cast("long")
        elif isinstance(field.dataType, (IntegralType, FractionalType)):
            places = 0 if isinstance(field.dataType, IntegralType) else 12
            cell = nan_to_null(cell.cast("double")) if places else cell
            sums.append(F.sum(F.abs(cell.cast(f"decimal(38,{places})"))).alias(f"total{n}"))
            total = F.coalesce(F.col(f"total{n}").cast("double"), F.lit(0.0))
        sums.append(F.count(cell).alias(f"filled{n}"))
        entries.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
                                F.col("rows"), F.col(f"filled{n}").alias("filled"), chars.alias("text_chars"), total.alias("number_total")))
    return df.agg(F.count("*").alias("rows"), *sums).select(F.inline(F.array(*entries)))


def import_exports(spark: SparkSession, folders: dict[str, str], out: str) -> DataFrame:
    """Read each source's CSV files, write them as the typed table ``<source>.parquet`` under
    ``out``, and return the control totals of what was written, with ``source``.

    ``folders`` maps source names to paths. Columns bind by name, and those that a source's schema
    doesn't name are kept as text. Cells may hold line breaks, so one file is read by one task:
    export large tables as many files. A path without files raises ``FileNotFoundError``.
    """
    pin_utc(spark)
    tables = {name: read_table(spark, path, name, "csv", keep_extra=True, multiline=True) for name, path in folders.items()}
    totals = []
    for name, table in tables.items():
        write_stage(table, f"{out}/{name}.parquet")
        totals.append(control_totals(spark.read.parquet(f"{out}/{name}.parquet")).withColumn("source", F.lit(name)))
    return reduce(DataFrame.unionByName, totals).select("source", "column_name", "data_type", "rows", "filled", "text_chars", "number_total")
