"""Operations on the train and test stay tables and summaries of ground visits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, DoubleType, FloatType

from groundtime.functions import adsb_message_seconds, nan_to_null
from groundtime.operators.percentiles import exact_percentiles, group_percentile


def stack_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test rows stacked by column name (never by position) with a ``split`` column."""
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type and non-null count (NaN counts as null) of every column of each named table."""
    parts = []
    for split, df in tables.items():
        exprs = [F.count(F.lit(1)).alias("_rows")]
        entries = []
        for i, field in enumerate(df.schema.fields):
            col = F.col(f"`{field.name}`")
            if isinstance(field.dataType, (DoubleType, FloatType)):
                col = nan_to_null(col)
            exprs.append(F.count(col).alias(f"_c{i}"))
            entries.append(F.struct(F.lit(field.name).alias("column_name"),
                                    F.lit(field.dataType.simpleString()).alias("data_type"),
                                    F.col(f"_c{i}").alias("non_null")))
        agg = df.agg(*exprs)
        parts.append(agg.select(F.lit(split).alias("split"), F.explode(F.array(*entries)).alias("e"),
                                F.col("_rows").alias("rows"))
                     .select("split", "e.column_name", "e.data_type", "e.non_null", "rows"))
    return reduce(DataFrame.unionByName, parts)


def flight_flags(stays: DataFrame, international: str = "International",
                 long_haul: str = "Long Haul") -> DataFrame:
    """Boolean flags from the flight type and haul type text (exact match; null is false)."""
    return stays.select("unnamed_0_2", "split",
                        F.coalesce(F.col("flight_type") == international, F.lit(False)).alias("international"),
                        F.coalesce(F.col("haul_type") == long_haul, F.lit(False)).alias("long_haul"))


def fill_nulls(df: DataFrame, number: float = 0, text: str = "Unknown") -> DataFrame:
    """Null or NaN numbers become ``number``; null text becomes ``text``."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.coalesce(nan_to_null(c), F.lit(number).cast(field.dataType))
        elif isinstance(field.dataType, NumericType):
            c = F.coalesce(c, F.lit(number).cast(field.dataType))
        elif isinstance(field.dataType, StringType):
            c = F.coalesce(c, F.lit(text))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _target_compare(op: str, num: float, inclusive_below: bool):
    t = F.col("turnaroundtime_s")
    if op == "<":
        return (t <= num) if inclusive_below else (t < num)
    if op == ">":
        return t > num
    raise ValueError(f"operator must be '<' or '>', got {op!r}")


def target_cut(stays: DataFrame, num: float = 8000, op: str = "<") -> DataFrame:
    """Rows whose ground time is strictly below (``'<'``) or above (``'>'``) ``num`` seconds."""
    return stays.where(_target_compare(op, num, inclusive_below=False))


def target_slice(train: DataFrame, num: float = 8000, op: str = "<") -> DataFrame:
    """Training rows at or below ``num`` (``'<'``, inclusive) or strictly above it (``'>'``)."""
    return train.where(_target_compare(op, num, inclusive_below=True))


DEFAULT_MASK_VALUES = ["International", "Long Haul", "Commercial", "OVC"]


def mask_cells(df: DataFrame, vals=None, key: str = "unnamed_0_2") -> DataFrame:
    """Keep every row and column but null each cell whose value is not in ``vals``.

    Only values of a compatible type can match (text with text, numbers with numbers), so with
    a list of words every numeric cell is blanked. ``row_key`` keeps the unmasked key.
    """
    vals = DEFAULT_MASK_VALUES if vals is None else list(vals)
    texts = [v for v in vals if isinstance(v, str)]
    numbers = [v for v in vals if isinstance(v, (int, float)) and not isinstance(v, bool)]
    cols = [F.col(key).alias("row_key")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            allowed = texts
        elif isinstance(field.dataType, NumericType):
            allowed = numbers
        else:
            allowed = []
        kept = F.when(c.isin(allowed), c) if allowed else F.lit(None)
        cols.append(kept.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stats_by_group(stays: DataFrame, by=("haul_type", "Class")) -> DataFrame:
    """Count, mean, median and 90th percentile of ground time per group (null is a group)."""
    by = list(by)
    data = stays.where(F.col("turnaroundtime_s").isNotNull())
    basic = data.groupBy(*by).agg(F.count("*").alias("stays"),
                                  F.avg("turnaroundtime_s").alias("mean_s"))
    pct = exact_percentiles(data, "turnaroundtime_s", [50, 90], by)
    wide = (pct.groupBy(*by).agg(F.max(F.when(F.col("q") == 50, F.col("value"))).alias("median_s"),
                                 F.max(F.when(F.col("q") == 90, F.col("value"))).alias("p90_s")))
    cond = reduce(lambda a, b: a & b, [basic[c].eqNullSafe(wide[c]) for c in by])
    return basic.join(wide, cond, "left").select(*[basic[c] for c in by], "stays", "mean_s",
                                                  "median_s", "p90_s")


def aircraft_summary(visits: DataFrame) -> DataFrame:
    """Per aircraft: visits, total and median ground time, first and last visit start.

    One aircraft's visits are bounded by its time span divided by the visit gap, so the exact
    per-group percentile is safe here.
    """
    return (visits.groupBy("Hexcode")
            .agg(F.count("*").alias("visits"), F.sum("Turnaround").cast("bigint").alias("ground_s"),
                 group_percentile(F.col("Turnaround"), 50).alias("median_s"),
                 F.timestamp_seconds(F.min("StartTime")).alias("first_start"),
                 F.timestamp_seconds(F.max("StartTime")).alias("last_start")))


def hourly_occupancy(visits: DataFrame) -> DataFrame:
    """Aircraft on the ground per UTC hour and the ground seconds they spent in it.

    A visit covers ``[StartTime, EndTime)``; it is exploded into the hours it overlaps (at most
    25 for a visit of up to a day), so the work grows with the visits, not with time.
    """
    v = visits.where(F.col("EndTime") > F.col("StartTime"))
    h = v.withColumn("_h", F.explode(F.sequence(F.floor(F.col("StartTime") / 3600),
                                                F.floor((F.col("EndTime") - 1) / 3600))))
    lo = F.greatest(F.col("StartTime"), F.col("_h") * 3600)
    hi = F.least(F.col("EndTime"), (F.col("_h") + 1) * 3600)
    h = h.withColumn("_overlap", hi - lo).where(F.col("_overlap") > 0)
    return (h.groupBy("_h")
            .agg(F.countDistinct("Hexcode").alias("aircraft"),
                 F.sum("_overlap").cast("bigint").alias("ground_seconds"))
            .select(F.timestamp_seconds(F.col("_h") * 3600).alias("hour_start"), "aircraft",
                    "ground_seconds"))


def approx_distinct_per_day(raw_messages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct aircraft addresses heard per UTC day (HyperLogLog++, all messages)."""
    t = adsb_message_seconds("FRN73TMRPDateTimeOfMessageRec")
    m = (raw_messages.select(F.col("FRN80TATargetAddress").alias("hex"), t.alias("t"))
         .where(F.col("hex").isNotNull() & F.col("t").isNotNull()))
    return (m.groupBy(F.to_date(F.timestamp_seconds("t")).alias("day"))
            .agg(F.approx_count_distinct("hex", rsd).alias("aircraft")))


def stats_by_airport_month(turns: DataFrame) -> DataFrame:
    """Per airport and UTC month of the stay start: stays, mean, exact median and 90th percentile
    of ground time, from an assembled turnaround table (``airport``, ``start_datetime``)."""
    month = F.trunc(F.to_date(F.try_to_timestamp(F.col("start_datetime"),
                                                 F.lit("yyyy-MM-dd HH:mm:ss"))), "month")
    data = (turns.where(F.col("turnaroundtime_s").isNotNull())
            .select("airport", month.alias("month"), "turnaroundtime_s"))
    return stats_by_group(data, ("airport", "month"))
