"""Cleaning of the four raw sources.

Each function takes a raw DataFrame bound to its declared schema and returns the cleaned one.
All are narrow (no shuffle): filters and projections that Catalyst pushes into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from groundtime.functions import (adsb_message_seconds, censored_visibility, close_route_list,
                                  epoch_seconds, nan_to_null, null_if_contains, parse_utc_text)

# ---------------------------------------------------------------- radar


def usable_radar_returns(raw: DataFrame) -> DataFrame:
    """Typed radar returns with an aircraft, a climb rate (NaN is missing) and a readable time.

    Level returns (climb exactly 0) are kept: turnaround detection needs them in the sequence.
    """
    climb = nan_to_null("climb_rate_calc")
    ts = parse_utc_text("datetime_utc")
    return (raw.select(F.col("unnamed_0").alias("row_id"), "mode_s_hex",
                       ts.alias("datetime_utc"), climb.alias("climb_rate_calc"))
            .where(F.col("mode_s_hex").isNotNull() & F.col("climb_rate_calc").isNotNull()
                   & F.col("datetime_utc").isNotNull())
            .withColumn("unix_time", epoch_seconds("datetime_utc")))


def clean_radar_returns(raw: DataFrame) -> DataFrame:
    """Usable radar returns without level returns: row_id, hex, parsed time, climb, epoch seconds."""
    return usable_radar_returns(raw).where(F.col("climb_rate_calc") != 0)


# ---------------------------------------------------------------- ADS-B


def ground_message_filter():
    """A message sent on the ground reports neither geometric height nor flight level."""
    return F.col("FRN140GHGeometricHeight").isNull() & F.col("FRN145FLFlightLevel").isNull()


def clean_adsb_messages(raw: DataFrame, keep_callsign: bool = False, keep_position: bool = False) -> DataFrame:
    """Ground messages with their address (``HexCode``) and whole-second epoch time (``UnixTime``).

    Whole-row copies stay; rows with a null address or time stay too. ``keep_callsign`` also
    carries the callsign, which the table assembly uses to find each visit's flight plan, and
    ``keep_position`` latitude and longitude.
    """
    cols = [F.col("unnamed_0").alias("row_id"),
            F.col("FRN80TATargetAddress").alias("HexCode"),
            adsb_message_seconds("FRN73TMRPDateTimeOfMessageRec").alias("UnixTime")]
    if keep_callsign:
        cols.append(F.col("FRN170TITargetId").alias("Callsign"))
    if keep_position:
        cols += [F.col("FRN131HRPWCFloatingPointLat").alias("Latitude"),
                 F.col("FRN131HRPWCFloatingPointLong").alias("Longitude")]
    return raw.where(ground_message_filter()).select(*cols)


# ---------------------------------------------------------------- weather


def empty_columns(df: DataFrame) -> list[str]:
    """Columns with no value in any row (NaN counts as no value); one aggregation pass."""
    exprs = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            col = nan_to_null(col)
        exprs.append(F.count(col).alias(field.name))
    counts = df.agg(*exprs).first().asDict()
    return [name for name, n in counts.items() if n == 0]


def drop_empty_columns(df: DataFrame, empty: list[str] | None = None) -> DataFrame:
    """Remove every column that is null in all rows; pass ``empty`` to reuse a fitted list."""
    return df.drop(*(empty if empty is not None else empty_columns(df)))


# Weather columns that are saved row indices of earlier exports or repeat another column.
MET_REDUNDANT = ["unnamed_0_1", "unnamed_0", "wind_rose_dir"]


def clean_met_observations(raw: DataFrame, empty: list[str] | None = None,
                           max_wind_kts: float = 50.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weather reports: drop index, redundant and empty columns, parse time and visibility,
    turn NaN wind into null and remove implausible wind (``max_wind_kts`` or more).

    ``empty`` reuses a fitted list of empty columns; ``keep`` exempts columns from dropping
    (the as-of weather join keeps the export index to order corrections).
    """
    empty = empty if empty is not None else empty_columns(raw)
    dropped = (set(MET_REDUNDANT) | set(empty)) - set(keep)
    df = raw.withColumns({
        "datetime": parse_utc_text("datetime"),
        "base_viz_m": censored_visibility("base_viz_m"),
        "windspeed_kts": nan_to_null("windspeed_kts"),
    })
    df = df.where(F.col("windspeed_kts").isNull() | (F.col("windspeed_kts") < max_wind_kts))
    return df.select(*[c for c in df.columns if c not in dropped])


# ---------------------------------------------------------------- plans


def clean_flight_plans(raw: DataFrame, sentinel: str = "255") -> DataFrame:
    """Close unterminated route lists and null sentinel ``scs`` codes; all else unchanged."""
    return raw.withColumns({
        "route_grex": close_route_list("route_grex"),
        "scs": null_if_contains("scs", sentinel),
    })
