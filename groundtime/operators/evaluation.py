"""Regression metrics, error tables and diagnostic series, all as aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.operators.ranking import global_rank

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def stand_in_predictions(stays: DataFrame) -> DataFrame:
    """Label and a stand-in prediction (end minus start in seconds) for rows that have both.

    Keeps ``unnamed_0_2`` and ``split`` when present. Rows with a null label or an unreadable
    time are skipped.
    """
    start = F.try_to_timestamp(F.col("start_datetime"), F.lit(TIME_FORMAT))
    end = F.try_to_timestamp(F.col("end_datetime"), F.lit(TIME_FORMAT))
    keep = [c for c in ("unnamed_0_2", "split") if c in stays.columns]
    return (stays.select(*keep, F.col("turnaroundtime_s").alias("label"),
                         (F.unix_seconds(end) - F.unix_seconds(start)).cast("double").alias("prediction"))
            .where(F.col("label").isNotNull() & F.col("prediction").isNotNull()))


def _r2(ss_res, ss_tot):
    return (F.when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - ss_res / ss_tot))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: list[str] | None = None) -> DataFrame:
    """rows, MAE, MSE, RMSE and R2 per group in one aggregation pass.

    R2 is ``1 - SSres / SStot``; with a constant label it is 1 for a perfect fit, else 0.
    SStot uses the population variance, which Spark accumulates in a numerically stable way.
    """
    by = by or []
    e = F.col(prediction) - F.col(label)
    agg = df.groupBy(*by).agg(F.count("*").alias("rows"), F.avg(F.abs(e)).alias("mae"),
                              F.avg(e * e).alias("mse"), F.sum(e * e).alias("_ss_res"),
                              (F.var_pop(label) * F.count("*")).alias("_ss_tot"))
    return agg.select(*by, "rows", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      _r2(F.col("_ss_res"), F.col("_ss_tot")).alias("r2"))


def huber(error, delta: float = 1.0):
    """Huber loss of an error column: quadratic within ``delta``, linear beyond."""
    a = F.abs(error)
    return F.when(a <= delta, 0.5 * error * error).otherwise(delta * (a - 0.5 * delta))


def huber_loss(df: DataFrame, center: float, scale: float, delta: float = 1.0,
               by: list[str] | None = None) -> DataFrame:
    """Mean Huber loss per group, on labels and predictions scaled by ``(x - center) / scale``."""
    by = by or []
    e = (F.col("prediction") - F.col("label")) / F.lit(float(scale))
    return df.groupBy(*by).agg(F.count("*").alias("rows"), F.avg(huber(e, delta)).alias("huber"))


def error_table(df: DataFrame, key: str = "unnamed_0_2") -> DataFrame:
    e = F.col("prediction") - F.col("label")
    return df.select(key, F.col("label").alias("true_value"),
                     F.col("prediction").alias("predicted_value"),
                     F.abs(e).alias("absolute_error"), (e * e).alias("squared_error"))


def preview(df: DataFrame, key: str = "unnamed_0_2", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k: each task keeps only its ``n`` best)."""
    return df.orderBy(key).limit(n)


def in_range_r2(df: DataFrame) -> DataFrame:
    """R2 over rows whose label is below the largest prediction; rows 0 and null R2 when none."""
    top = df.agg(F.max("prediction")).first()[0]
    inner = df.where(F.col("label") < F.lit(top)) if top is not None else df.limit(0)
    e = F.col("prediction") - F.col("label")
    agg = inner.agg(F.count("*").alias("rows"), F.sum(e * e).alias("_ss_res"),
                    (F.var_pop("label") * F.count("*")).alias("_ss_tot"))
    return agg.select("rows", F.when(F.col("rows") > 0, _r2(F.col("_ss_res"), F.col("_ss_tot")))
                      .alias("r2"))


def prediction_series(df: DataFrame, key: str = "unnamed_0_2") -> DataFrame:
    """Actual against predicted, ranked by actual (ties by key), with deciles and the y=x range."""
    ranked = global_rank(df, ["label", key], "actual_rank")
    n, low, high = df.agg(F.count("*"), F.least(F.min("label"), F.min("prediction")),
                          F.greatest(F.max("label"), F.max("prediction"))).first()
    return ranked.select(key, "actual_rank",
                         F.ceil(10 * F.col("actual_rank") / F.lit(max(n, 1))).cast("int").alias("decile"),
                         F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
                         F.lit(low).cast("double").alias("low"), F.lit(high).cast("double").alias("high"))
