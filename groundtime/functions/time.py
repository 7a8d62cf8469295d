"""Time parsing. Text times are UTC; the session time zone is pinned to UTC by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of radar, weather, plan and stay times; up to six fraction digits are accepted.
UTC_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Month names of the ADS-B message time, matched with exact case.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_utc_text(col, fmt: str = UTC_TEXT_FORMAT) -> Column:
    """Timestamp from ``YYYY-MM-DD HH:MM:SS[.fff]`` text; unreadable or impossible text gives null."""
    return F.try_to_timestamp(_c(col), F.lit(fmt))


def epoch_seconds(ts) -> Column:
    """Epoch seconds of a timestamp as a double, fraction kept (computed in microseconds)."""
    return F.unix_micros(_c(ts)) / F.lit(1_000_000.0)


def parse_utc_seconds(col) -> Column:
    """Whole epoch seconds of UTC text, null when unreadable."""
    return F.unix_seconds(parse_utc_text(col))


def adsb_message_seconds(col) -> Column:
    """Whole epoch seconds of an ADS-B message time, read by character position.

    Characters 1-2 are the day, 4-6 the month name (``Jan`` to ``Dec``, exact case), 8-11 the
    year and 13-20 ``HH:MM:SS``; separators and any trailing fraction are ignored. An unknown
    month, an impossible date or null text gives null.
    """
    text = _c(col)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 4, 3))
    iso = F.concat(F.substring(text, 8, 4), F.lit("-"),
                   F.lpad(month.cast("string"), 2, "0"), F.lit("-"),
                   F.substring(text, 1, 2), F.lit(" "), F.substring(text, 13, 8))
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(month > 0, F.unix_seconds(parsed))
