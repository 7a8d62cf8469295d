"""Previous-row lookups per key that stay parallel when one key holds a large share of rows.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of a 100 TB table would sit in a single task. Here each key's rows are cut into
time buckets: the lag runs within ``(key, bucket)``, and the first row of every bucket takes the
last row of the nearest earlier non-empty bucket from a small per-bucket summary (one row per
key and bucket, built with map-side partial aggregation). The result equals the plain lag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_seq_bucket"
PREV = "_seq_prev"


def with_previous(df: DataFrame, key: str, time_col: str, tiebreak: str, carry: list[str],
                  bucket_seconds: float = 3600.0, out: str = "prev") -> DataFrame:
    """Add struct column ``out`` holding ``carry`` of the previous row of the same ``key``.

    Rows are ordered by ``(time_col, tiebreak)``; ``time_col`` must be non-null numeric seconds.
    The first row of each key gets null.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    order = F.struct(F.col(time_col).alias("t"), F.col(tiebreak).alias("k"))
    d = df.withColumn(BUCKET, F.floor(F.col(time_col) / F.lit(float(bucket_seconds))))
    inner = Window.partitionBy(key, BUCKET).orderBy(F.col(time_col), F.col(tiebreak))
    d = d.withColumn(PREV, F.lag(payload).over(inner))
    last = (d.groupBy(key, BUCKET)
            .agg(F.max_by(payload, order).alias("_last")))
    across = Window.partitionBy(key).orderBy(BUCKET)
    edges = last.select(key, BUCKET, F.lag("_last").over(across).alias("_edge"))
    d = d.join(edges, [key, BUCKET], "left")
    return (d.withColumn(out, F.coalesce(F.col(PREV), F.col("_edge")))
            .drop(PREV, "_edge", BUCKET))


def prev_field(out: str, name: str) -> Column:
    return F.col(f"{out}.{name}")
