"""Preparation of the modelling table: outlier trim, category codes, calendar features,
sparse-column selection, null filling and scaling.

Fitted steps return small state (numbers, column lists, code tables) that is applied to any
split and can be saved; only such statistics reach the Spark driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from groundtime.functions import cyclic_pair, nan_to_null
from groundtime.operators.joins import fits_broadcast
from groundtime.operators.percentiles import exact_percentiles, percentile_values
from groundtime.operators.ranking import rank_within_groups
from groundtime.session import checkpoint_root

TARGET = "turnaroundtime_s"


# ---------------------------------------------------------------- outliers


def trim_bounds(stays: DataFrame, level: float = 1.0, target: str = TARGET) -> tuple[float, float]:
    """Upper cut at percentile ``100 - level`` of all targets, then lower cut at percentile
    ``level`` of the targets below that cut (the lower bound is recomputed after the first cut).
    Without targets below the upper cut both cuts are equal, so that nothing lies between them."""
    data = stays.where(F.col(target).isNotNull())
    upper = percentile_values(data, target, [100 - level]).get(float(100 - level), 0.0)
    below = data.where(F.col(target) < upper)
    lower = percentile_values(below, target, [level]).get(float(level), upper)
    return upper, lower


def trim_outliers(stays: DataFrame, level: float = 1.0, target: str = TARGET,
                  bounds: tuple[float, float] | None = None) -> DataFrame:
    """Rows strictly between the two cuts of :func:`trim_bounds`; null targets go."""
    upper, lower = bounds or trim_bounds(stays, level, target)
    return stays.where((F.col(target) < upper) & (F.col(target) > lower))


# ---------------------------------------------------------------- sparse columns


def non_null_counts(df: DataFrame, columns: list[str] | None = None) -> tuple[dict[str, int], int]:
    """Non-null (and non-NaN) count of each column and the row count, in one pass."""
    columns = columns or df.columns
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for name in columns:
        c = F.col(f"`{name}`")
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        exprs.append(F.count(c).alias(name))
    row = df.agg(*exprs).first().asDict()
    rows = row.pop("__rows")
    return row, rows


def share_of(rows: int, fraction: float) -> int:
    """``fraction`` of ``rows``, rounded down; the fraction counts as the decimal number it is written as."""
    return int(Decimal(repr(fraction)) * rows)


def sparse_column_fit(train: DataFrame, threshold: float = 0.35,
                      columns: list[str] | None = None) -> list[tuple[str, int, bool]]:
    """(column, non-null count, kept) for each column: kept when it has at least
    ``floor(threshold * rows)`` values in ``train``. The list is reused for other splits."""
    counts, rows = non_null_counts(train, columns)
    need = share_of(rows, threshold)
    return [(name, n, n >= need) for name, n in counts.items()]


# ---------------------------------------------------------------- category codes

# Text columns of the stay table and the names of their integer codes.
CATEGORY_COLUMNS = [("mode_s_hex", "hex"), ("callsign", "callsign"), ("flight_type", "international"),
                    ("haul_type", "long_haul"), ("cloud_quant_layer_0", "cloud_det_lay_0"),
                    ("Class", "type")]
UNKNOWN = "Unknown"
# Distinct values of one column that a single task may number with a window.
WINDOW_CODE_LIMIT = 5_000_000


@dataclass
class CategoryCodes:
    """Code tables learned from training rows: per column, sorted distinct values get 0, 1, ...

    ``table`` holds ``(column, value, code)`` for all columns together: distinct values per
    column, numbered by an exact distributed rank, then checkpointed.
    """
    table: DataFrame
    columns: list[tuple[str, str]] = field(default_factory=lambda: list(CATEGORY_COLUMNS))
    broadcastable: bool = True

    @staticmethod
    def fit(train: DataFrame, columns=None) -> "CategoryCodes":
        columns = list(columns or CATEGORY_COLUMNS)
        pairs = train.select(F.explode(F.array(*[
            F.struct(F.lit(src).alias("column"),
                     F.coalesce(F.col(src), F.lit(UNKNOWN)).alias("value"))
            for src, _ in columns])).alias("p")).select("p.column", "p.value").distinct()
        # Spark orders strings by code point, which is the order the codes follow. A column whose
        # distinct values are proven few is numbered by a window; a larger one by the exact
        # distributed rank, which never puts one column's values into a single task.
        checkpoint_root(train.sparkSession)
        largest = pairs.groupBy("column").count().agg(F.max("count")).first()[0] or 0
        if largest <= WINDOW_CODE_LIMIT:
            table = pairs.withColumn("code", (F.row_number().over(
                Window.partitionBy("column").orderBy("value")) - 1).cast("int"))
        else:
            ranked = rank_within_groups(pairs, "column", ["value"], "_rank")
            table = ranked.select("column", "value", (F.col("_rank") - 1).cast("int").alias("code"))
        table = table.checkpoint(eager=True)
        return CategoryCodes(table, columns, fits_broadcast(table))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one code column per text column; values not seen in training get -1.

        A code column named like its source (``callsign``) replaces the source text.
        """
        out = df
        for src, dst in self.columns:
            key = f"_v_{dst}"
            out = out.withColumn(key, F.coalesce(F.col(src), F.lit(UNKNOWN)))
            codes = self.table.where(F.col("column") == src).select(
                F.col("value").alias(key), F.col("code").alias(f"_code_{dst}"))
            if self.broadcastable:
                codes = F.broadcast(codes)
            out = out.join(codes, key, "left").drop(key)
        replaced = [dst for _, dst in self.columns if dst in out.columns]
        out = out.drop(*replaced)
        return out.withColumns({dst: F.coalesce(F.col(f"_code_{dst}"), F.lit(-1)).cast("int")
                                for _, dst in self.columns}).drop(
            *[f"_code_{dst}" for _, dst in self.columns])

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, columns=None) -> "CategoryCodes":
        table = spark.read.parquet(path)
        return CategoryCodes(table, list(columns or CATEGORY_COLUMNS), fits_broadcast(table))


# ---------------------------------------------------------------- calendar

CALENDAR_FORMAT = "yyyy-MM-dd HH:mm:ss"


def calendar_features(df: DataFrame, second_sin: str = "sin") -> dict[str, object]:
    """Month, day and cyclic hour, minute and second columns for the stay start and end.

    ``second_sin="cos"`` reproduces an encoding in which the second's sine column repeats its
    cosine. Unreadable times give null features.
    """
    cols = {}
    for p, src in (("start", "start_datetime"), ("end", "end_datetime")):
        ts = F.try_to_timestamp(F.col(src), F.lit(CALENDAR_FORMAT))
        cols[f"{p}_month"] = F.month(ts)
        cols[f"{p}_day"] = F.dayofmonth(ts)
        for part, fn, period in (("hour", F.hour, 24), ("minute", F.minute, 60),
                                 ("second", F.second, 60)):
            s, c = cyclic_pair(fn(ts), period)
            if part == "second" and second_sin == "cos":
                s = c
            cols[f"{p}_{part}_sin"] = s
            cols[f"{p}_{part}_cos"] = c
    return cols


CALENDAR_COLUMNS = [f"{p}_{x}" for p in ("start", "end") for x in
                    ("month", "day", "hour_sin", "hour_cos", "minute_sin", "minute_cos",
                     "second_sin", "second_cos")]


# ---------------------------------------------------------------- scaling

SCALERS = ("minmax", "maxabs", "robust", "standard")


@dataclass
class AffineScaler:
    """``(x - center) / scale`` per column, statistics fitted on one split; a zero scale is 1."""
    kind: str
    stats: dict[str, tuple[float, float]]

    @staticmethod
    def fit(train: DataFrame, columns: list[str], kind: str = "minmax") -> "AffineScaler":
        kind = kind.lower()
        if kind not in SCALERS:
            raise ValueError(f"scaler must be one of {SCALERS}")
        vals = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
        stats: dict[str, tuple[float, float]] = {}
        if kind == "robust":
            long = train.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("_col"), v.alias("_x")) for c, v in vals.items()])).alias("e"))
            long = long.select("e._col", "e._x")
            pct = exact_percentiles(long, "_x", [25, 50, 75], ["_col"]).collect()
            got = {(r["_col"], r["q"]): r["value"] for r in pct}
            for c in columns:
                q1, med, q3 = (got.get((c, 25.0)), got.get((c, 50.0)), got.get((c, 75.0)))
                stats[c] = (med, _nonzero(None if q1 is None else q3 - q1))
            return AffineScaler(kind, stats)
        exprs = []
        for c, v in vals.items():
            if kind == "minmax":
                exprs += [F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
            elif kind == "maxabs":
                exprs += [F.max(F.abs(v)).alias(f"{c}__abs")]
            else:
                exprs += [F.avg(v).alias(f"{c}__avg"), F.stddev_pop(v).alias(f"{c}__sd")]
        row = train.agg(*exprs).first().asDict()
        for c in columns:
            if kind == "minmax":
                lo, hi = row[f"{c}__lo"], row[f"{c}__hi"]
                stats[c] = (lo, _nonzero(None if lo is None else hi - lo))
            elif kind == "maxabs":
                stats[c] = (0.0, _nonzero(row[f"{c}__abs"]))
            else:
                stats[c] = (row[f"{c}__avg"], _nonzero(row[f"{c}__sd"]))
        return AffineScaler(kind, stats)

    def column(self, name: str, col=None):
        center, scale = self.stats[name]
        c = nan_to_null((col if col is not None else F.col(name)).cast("double"))
        return (c - F.lit(center).cast("double")) / F.lit(scale).cast("double")

    def inverse_column(self, name: str, col=None):
        center, scale = self.stats[name]
        c = (col if col is not None else F.col(name)).cast("double")
        return c * F.lit(scale).cast("double") + F.lit(center).cast("double")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(c) for c in self.stats})

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.inverse_column(c) for c in self.stats})

    def to_json(self) -> str:
        return json.dumps({"kind": self.kind, "stats": self.stats})

    @staticmethod
    def from_json(text: str) -> "AffineScaler":
        d = json.loads(text)
        return AffineScaler(d["kind"], {k: tuple(v) for k, v in d["stats"].items()})


def _nonzero(x):
    if x is None:
        return 1.0
    return 1.0 if x == 0 else float(x)
