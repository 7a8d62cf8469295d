"""Importing CSV exports: odd text survives, columns bind by name, totals don't depend on order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from groundtime.sources.imports import control_totals, import_exports

SCHEMA = ("airport_id bigint, icao_code string, airport_name string, airport_type string, iso_country string, latitude_deg double, "
          "longitude_deg double, elevation_ft double, note string")
#: Made-up rows with line breaks, quotes, spaces, codes that look like numbers, and marks of missing values.
ROWS = [(1, "4006E2", "Two\nlines, \"quoted\"", " padded ", "NA", 51.25, -0.1, None, "ünï 漢"),
        (2, "007", "", "small", "GB", 0.1, 0.2, 1e-7, None), (3, None, "a\\b", "n/a", "FR", -48.123456789, 179.9, 350.0, "x")]


def test_import_and_totals(spark, tmp_path):
    table = spark.createDataFrame(ROWS, SCHEMA)
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.where("airport_id = 1").write.csv(f"{tmp_path}/airports", **options)
    table.where("airport_id > 1").select(*table.columns[::-1]).write.mode("append").csv(f"{tmp_path}/airports", **options)
    totals = import_exports(spark, {"airports": f"{tmp_path}/airports"}, f"{tmp_path}/out")
    got = {r.column_name: (r.data_type, r.rows, r.filled, r.text_chars, r.number_total) for r in totals.collect()}
    assert got["icao_code"] == ("string", 3, 2, 9, None)
    assert got["airport_name"] == ("string", 3, 2, len(ROWS[0][2]) + 3, None)
    assert got["airport_type"] == ("string", 3, 2, 13, None) and got["iso_country"] == ("string", 3, 2, 4, None)
    assert got["airport_id"] == ("bigint", 3, 3, None, 6.0) and got["elevation_ft"] == ("double", 3, 2, None, 350.0000001)
    assert got["note"] == ("string", 3, 2, 6, None)
    back = {r.airport_id: r for r in spark.read.parquet(f"{tmp_path}/out/airports.parquet").collect()}
    assert back[1].airport_name == ROWS[0][2] and back[1].airport_type == " padded " and back[3].airport_name == "a\\b"


def test_totals_ignore_the_order(spark):
    table = spark.range(2000).select((F.col("id") * 0.1).alias("x"), F.when(F.col("id") % 2 == 0, F.lit("ab")).alias("t"))
    first = control_totals(table).collect()
    assert control_totals(table.orderBy(F.rand(1)).repartition(7)).collect() == first
    assert control_totals(table.limit(0)).collect()[0].number_total == 0.0


def test_missing_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        import_exports(spark, {"airports": f"{tmp_path}/none"}, f"{tmp_path}/out")
