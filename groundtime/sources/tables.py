"""Declared schemas of the raw surveillance, weather, plan and stay tables.

Raw exports are bound to these schemas by column *name*: declared columns are selected and cast
(text that does not fit the type becomes null), missing declared columns raise, and columns the
schema does not name are left out unless ``keep_extra`` is set. Binding by name protects the jobs
from files whose column order differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)
from pyspark.errors import AnalysisException

from groundtime.sources.csvfiles import read_csv


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D, I = StringType(), LongType(), DoubleType(), IntegerType()

SCHEMAS: dict[str, StructType] = {
    "airports": _schema(("airport_id", L), ("icao_code", S), ("airport_name", S), ("airport_type", S),
                        ("iso_country", S), ("latitude_deg", D), ("longitude_deg", D),
                        ("elevation_ft", D)),
    "radar_returns": _schema(("unnamed_0", L), ("mode_s_hex", S), ("datetime_utc", S),
                             ("climb_rate_calc", D), ("track_number", I), ("flight_level", D),
                             ("ground_speed_kts", D), ("sensor_id", S)),
    "adsb_messages": _schema(("unnamed_0", L), ("FRN80TATargetAddress", S), ("FRN170TITargetId", S),
                             ("FRN73TMRPDateTimeOfMessageRec", S), ("FRN140GHGeometricHeight", D),
                             ("FRN145FLFlightLevel", D), ("FRN131HRPWCFloatingPointLat", D),
                             ("FRN131HRPWCFloatingPointLong", D)),
    "met_obs": _schema(("unnamed_0_1", L), ("unnamed_0", L), ("station", S), ("datetime", S),
                       ("base_viz_m", S), ("windspeed_kts", D), ("wind_rose_dir", S),
                       ("wind_dir_deg", D), ("temp_c", D), ("dewpoint_c", D), ("qnh_hpa", D),
                       ("cloud_quant_layer_0", S), ("cloud_height_layer_0", D),
                       ("cloud_quant_layer_1", S), ("cloud_height_layer_1", D),
                       ("cloud_height_layer_3", D), ("present_weather", S)),
    "flight_plans": _schema(("unnamed_0", L), ("callsign", S), ("origin", S), ("dest", S),
                            ("milcivil", S), ("aircraft_type", S), ("eobt", S), ("filed_at", S),
                            ("route_grex", S), ("scs", S)),
    "stay": _schema(("unnamed_0_2", L), ("unnamed_0_1", L), ("unnamed_0", L), ("datetime", S),
                    ("start_time", D), ("turnaroundtime_s", D), ("start_datetime", S),
                    ("end_datetime", S), ("mode_s_hex", S), ("callsign", S), ("flight_type", S),
                    ("haul_type", S), ("Class", S), ("cloud_quant_layer_0", S),
                    ("cloud_height_layer_0", D), ("windspeed_kts", D), ("base_viz_m", D),
                    ("temp_c", D), ("qnh_hpa", D), ("gust_kts", D)),
}
SCHEMAS["stay_train"] = SCHEMAS["stay"]
SCHEMAS["stay_test"] = SCHEMAS["stay"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bind(df: DataFrame, schema: StructType, keep_extra: bool = False) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        if df.schema[field.name].dataType != field.dataType:
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               keep_extra: bool = False, multiline: bool = False) -> DataFrame:
    """Read one raw table and bind it to its declared schema.

    ``fmt="csv"`` reads headed text files, each in its own column order; marks of missing values
    become null, and values are cast by name (so a hex code like ``4006E2`` stays text).
    ``multiline`` accepts line breaks inside quoted cells.
    A missing path raises ``FileNotFoundError`` naming the table.
    """
    schema = SCHEMAS[name]
    try:
        if fmt == "parquet":
            df = spark.read.parquet(path)
        elif fmt == "csv":
            df = read_csv(spark, path, multiline)
        else:
            raise ValueError(f"unknown format {fmt}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"{name}: no input at {path}") from exc
        raise
    return bind(df, schema, keep_extra=keep_extra)
