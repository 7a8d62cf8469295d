"""Evaluation jobs on stand-in predictions (stay end minus start) of the stay tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import evaluation as ev
from groundtime.plans.common import source, stays


def _predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.stand_in_predictions(stays(spark, tables_dir))


def _predicted_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.stand_in_predictions(source(spark, tables_dir, "stay_test"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.regression_metrics(_predicted(spark, tables_dir), by=["split"])


def huber_loss(spark: SparkSession, tables_dir: str, delta: float = 1.0) -> DataFrame:
    """Huber loss per split on labels min-max scaled with the training labels' statistics."""
    pred = _predicted(spark, tables_dir)
    lo, hi = pred.where(F.col("split") == "train").agg(F.min("label"), F.max("label")).first()
    scale = 1.0 if lo is None or hi == lo else float(hi - lo)
    return ev.huber_loss(pred, lo or 0.0, scale, delta, by=["split"])


def error_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.error_table(_predicted_test(spark, tables_dir))


def error_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ev.preview(ev.error_table(_predicted_test(spark, tables_dir)), n=n)


def in_range_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.in_range_r2(_predicted_test(spark, tables_dir))


def prediction_vs_actual_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.prediction_series(_predicted_test(spark, tables_dir))
