"""Exact and approximate percentiles that never gather a whole group into one task.

Spark's ``percentile`` aggregate is exact but keeps every distinct value of a group in one
aggregation buffer. :func:`exact_percentiles` instead finds the wanted order statistics in three
distributed passes:

1. ``percentile_approx`` (a mergeable sketch of bounded size) cuts each group into about
   ``buckets`` value ranges of similar row counts;
2. rows are counted per (group, range), and running counts over these few rows per group locate
   the range that holds each wanted rank;
3. only rows of those ranges are counted per distinct value, and a running count inside each
   range finds the exact value at the rank.

A range holds about ``n / buckets`` rows, and a value repeated many times collapses to one row
in step 3, so no task ever holds a whole group. Linear interpolation between the two order
statistics around ``q/100 * (n - 1)`` matches the usual exact definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.operators.joins import lookup_join
from groundtime.session import checkpoint_root


# Largest group that Spark's one-buffer ``percentile`` aggregate may take (values held in memory).
DIRECT_GROUP_LIMIT = 1_000_000


def exact_percentiles(df: DataFrame, value: str, qs: list[float], by: list[str] | None = None,
                      buckets: int = 200, accuracy: int = 20000,
                      direct_limit: int = DIRECT_GROUP_LIMIT) -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per group.

    ``qs`` are percentages (0 to 100). Nulls and NaN are ignored. Returns ``by`` columns, ``q``
    (as given, double) and ``value``; groups with no value are absent. A null group key is a
    group of its own. When a first counting pass proves every group holds at most
    ``direct_limit`` values, Spark's exact ``percentile`` aggregate runs in one pass instead.
    """
    by = list(by or [])
    v = F.col(value).cast("double")
    data = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # null-safe grouping keys: wrap each key so a null key joins like any other value
    keys = [F.struct(F.col(c).alias("k")).alias(f"_g{i}") for i, c in enumerate(by)]
    keys = keys or [F.lit(0).alias("_g_all")]
    data = data.select(*keys, "_v")
    gcols = [f"_g{i}" for i in range(len(by))] or ["_g_all"]
    largest = data.groupBy(*gcols).count().agg(F.max("count")).first()[0]
    if largest is None or largest <= direct_limit:
        fr = F.array(*[F.lit(float(q) / 100.0) for q in qs])
        res = data.groupBy(*gcols).agg(F.percentile("_v", fr).alias("_p"))
        res = res.select(*gcols, F.posexplode("_p").alias("_i", "value"))
        qcol = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1)
        return res.select(*[F.col(f"_g{i}.k").alias(c) for i, c in enumerate(by)],
                          qcol.alias("q"), "value")

    probes = [i / buckets for i in range(1, buckets)]
    checkpoint_root(df.sparkSession)
    # pass 1: one sketch row per group, stored, so the lookup below is counted before it is broadcast
    cuts = data.groupBy(*gcols).agg(
        F.percentile_approx("_v", probes, accuracy).alias("_cuts"), F.count("*").alias("_n"))
    cuts = cuts.checkpoint(eager=True)
    ranked = lookup_join(data, cuts, gcols, "inner", count_first=True)
    ranked = ranked.withColumn("_bucket", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))))

    # pass 2: rows per (group, range), a small stored table
    counts = ranked.groupBy(*gcols, "_bucket", "_n").agg(F.count("*").alias("_cnt")).checkpoint(eager=True)
    gw = Window.partitionBy(*gcols).orderBy("_bucket")
    counts = counts.withColumn("_end", F.sum("_cnt").over(
        gw.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    counts = counts.withColumn("_start", F.col("_end") - F.col("_cnt"))

    # wanted ranks (0-based) per group and q: the floor and ceiling of q/100 * (n - 1)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    wanted = (counts.select(*gcols, "_n").distinct()
              .select(*gcols, "_n", F.explode(qarr).alias("q"))
              .withColumn("_pos", F.col("q") / 100.0 * (F.col("_n") - 1))
              .withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos")))
    ranks = wanted.select(*gcols, F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()
    located = ranks.join(counts, gcols, "inner").where(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end")))
    located = located.select(*gcols, "_rank", "_bucket", "_start")

    targets = located.select(*gcols, "_bucket").distinct()
    # pass 3: only rows of the ranges holding a wanted rank, counted per distinct value
    inside = lookup_join(ranked, targets, gcols + ["_bucket"], "left_semi", count_first=True)
    per_value = inside.groupBy(*gcols, "_bucket", "_v").agg(F.count("*").alias("_c"))
    vw = Window.partitionBy(*gcols, "_bucket").orderBy("_v")
    per_value = per_value.withColumn("_upto", F.sum("_c").over(
        vw.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = (located.join(per_value, gcols + ["_bucket"], "inner")
             .where(F.col("_upto") > F.col("_rank") - F.col("_start"))
             .groupBy(*gcols, "_rank").agg(F.min("_v").alias("_at")))

    lo = found.select(*gcols, F.col("_rank").alias("_lo"), F.col("_at").alias("_vlo"))
    hi = found.select(*gcols, F.col("_rank").alias("_hi"), F.col("_at").alias("_vhi"))
    res = wanted.join(lo, gcols + ["_lo"], "inner").join(hi, gcols + ["_hi"], "inner")
    interp = F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    return res.select(*[F.col(f"_g{i}.k").alias(c) for i, c in enumerate(by)],
                      F.col("q"), interp.alias("value"))


def percentile_values(df: DataFrame, value: str, qs: list[float]) -> dict[float, float]:
    """Exact percentiles of a whole column as a small ``{q: value}`` dictionary for the driver."""
    rows = exact_percentiles(df, value, qs).collect()
    return {float(r["q"]): r["value"] for r in rows}


def approx_percentiles(df: DataFrame, value: str, qs: list[int],
                       relative_error: float = 0.01) -> DataFrame:
    """Approximate percentiles with rank error at most ``relative_error * n``; each result is an
    input value. One sketch per partition, merged once; the sketch is sized for half the allowed
    error, so merging rounding never pushes a result past the bound."""
    accuracy = int(round(2.0 / relative_error))
    v = F.col(value).cast("double")
    data = df.select(v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    fr = [q / 100.0 for q in qs]
    res = data.agg(F.percentile_approx("_v", fr, accuracy).alias("_p"))
    return res.select(F.posexplode("_p").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(int(q)) for q in qs]), F.col("_i") + 1).alias("q"), "value")


def group_percentile(value: Column, q: float) -> Column:
    """Exact percentile inside a group known to be small (for example one aircraft's visits)."""
    return F.percentile(value, F.lit(q / 100.0))
