"""Column expressions: time parsing, text repair, callsign rules, distances and calendar features.

Every function returns a ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation with no Python in the row path.
"""

from groundtime.functions.time import (adsb_message_seconds, epoch_seconds, parse_utc_text,
                                       parse_utc_seconds)
from groundtime.functions.values import (callsign_prefix, censored_visibility, close_route_list,
                                         is_valid_callsign, nan_to_null, null_if_contains)
from groundtime.functions.calendar import cyclic_pair

__all__ = [
    "adsb_message_seconds", "epoch_seconds", "parse_utc_text", "parse_utc_seconds",
    "callsign_prefix", "censored_visibility", "close_route_list", "is_valid_callsign",
    "nan_to_null", "null_if_contains", "cyclic_pair",
]
