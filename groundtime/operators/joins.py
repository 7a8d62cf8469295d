"""Join helpers: broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side with at most this many rows is broadcast; a larger one is shuffled instead and
# left to adaptive execution (which also splits skewed partitions of the large side).
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Count at most ``max_rows + 1`` rows of ``small``; cheap for the small tables it guards."""
    return small.limit(max_rows + 1).count() <= max_rows


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_ROW_LIMIT, count_first: bool = False) -> DataFrame:
    """Join a lookup table without ever broadcasting an unchecked side.

    ``count_first=True`` counts the lookup side first (meant for stored or fixed-size tables,
    where the count is cheap) and broadcasts it only under ``max_rows``. Otherwise (for lookups
    derived by aggregating a large table, where an extra count would cost a full pass) the join
    is left to adaptive execution, which measures the lookup side once its stage has run and
    switches to a broadcast only below ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
    beyond it the join stays a shuffle join, with skewed partitions split.
    """
    if count_first and fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
