"""Exact global ranks without a single-partition window, and seeded random orders.

``row_number()`` over an unpartitioned window moves every row into one task. Here rows are
range-partitioned and sorted by the ordering columns; ``monotonically_increasing_id`` then
encodes each row's partition and position inside it, per-partition row counts (one small row
per partition) give each partition's offset, and rank = offset + position. The sorted table is
checkpointed once so the counts and the positions come from the same physical layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.operators.joins import lookup_join
from groundtime.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of ``cols`` and ``seed``: a random order that ignores partitioning."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def global_rank(df: DataFrame, order: list[str], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based rank of each row by ``order`` (which must identify rows uniquely)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_ = sorted_.checkpoint(eager=True)
    with_pos = (sorted_.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
                .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = with_pos.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    # one row per partition: a tiny table, so an unpartitioned running sum is fine here
    offsets = counts.withColumn("_off", F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    ranked = with_pos.join(F.broadcast(offsets), "_pid", "inner")
    return ranked.withColumn(out, F.col("_off") + F.col("_pos") + 1).drop("_mid", "_pid", "_pos", "_off")


def rank_within_groups(df: DataFrame, group: str, order: list[str], out: str = "rank") -> DataFrame:
    """1-based rank inside each ``group`` value (null is a group), computed from the global rank
    by ``(group, order)`` minus the group's starting offset, so a large group never sits in one
    task."""
    g = F.struct(F.col(group).alias("g")).alias("_grp")
    keyed = df.withColumn("_grp", g)
    ranked = global_rank(keyed, ["_grp", *order], "_grank")
    firsts = ranked.groupBy("_grp").agg(F.min("_grank").alias("_first")).checkpoint(eager=True)
    return (lookup_join(ranked, firsts, "_grp", "inner", count_first=True)
            .withColumn(out, F.col("_grank") - F.col("_first") + 1)
            .drop("_grank", "_first", "_grp"))
