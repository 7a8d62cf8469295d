"""Value repairs and text rules used by the cleaning and plan jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text a weather export writes for visibility above ten kilometres, and the value it means.
CENSORED_VISIBILITY_TEXT = "> 10k"
CENSORED_VISIBILITY_M = 9999.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col) -> Column:
    """NaN becomes null, so comparisons behave as they do for a missing value."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def censored_visibility(col) -> Column:
    """Visibility text in metres as a double; ``> 10k`` is 9999.0, non-numeric text is null."""
    c = _c(col)
    return (F.when(c == F.lit(CENSORED_VISIBILITY_TEXT), F.lit(CENSORED_VISIBILITY_M))
            .otherwise(c.try_cast("double")))


def close_route_list(col) -> Column:
    """Append the closing ``]`` to a route list that lacks it; null stays null."""
    c = _c(col)
    return F.when(c.isNotNull() & ~c.endswith("]"), F.concat(c, F.lit("]"))).otherwise(c)


def null_if_contains(col, marker: str = "255") -> Column:
    """Null out a sentinel code: any value whose text contains ``marker`` anywhere."""
    c = _c(col)
    return F.when(~c.cast("string").contains(marker), c)


def is_valid_callsign(col) -> Column:
    """Airline-style callsign: three letters then a digit (Unicode classes); null is invalid."""
    return F.coalesce(_c(col).rlike(r"^\p{L}{3}\p{Nd}"), F.lit(False))


def callsign_prefix(col, length: int = 3) -> Column:
    """First ``length`` characters of a callsign (the whole text when shorter)."""
    return F.substring(_c(col), 1, length)
