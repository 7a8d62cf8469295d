"""Feature preparation jobs: sparse columns, category codes, calendar features, scalers and
the whole modelling table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.operators import features as fx
from groundtime.operators.preparation import Preparation
from groundtime.plans.common import materialise, source, stays
from groundtime.session import work_dir

# Numeric stay columns the scaling jobs transform.
SCALED_COLUMNS = ["turnaroundtime_s", "cloud_height_layer_0", "windspeed_kts", "base_viz_m",
                  "temp_c", "qnh_hpa"]


def sparse_columns(spark: SparkSession, tables_dir: str, threshold: float = 0.35) -> DataFrame:
    """Non-null count per training column and whether it is filled enough to keep."""
    fitted = fx.sparse_column_fit(source(spark, tables_dir, "stay_train"), threshold)
    table = spark.createDataFrame(fitted, "column_name string, non_null bigint, kept boolean")
    # the fitted list is stored so new rows can be given the same columns
    return materialise(spark, table, "sparse_columns")


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    both = stays(spark, tables_dir)
    codes = fx.CategoryCodes.fit(both.where(F.col("split") == "train"))
    codes.save(work_dir(spark, "category_codes"))
    out = codes.transform(both)
    return out.select("unnamed_0_2", "split", *[dst for _, dst in fx.CATEGORY_COLUMNS])


def calendar_cyclic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    both = stays(spark, tables_dir)
    cal = fx.calendar_features(both)
    return both.select("unnamed_0_2", "split", *[v.alias(k) for k, v in cal.items()])


def _scaled(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    both = stays(spark, tables_dir)
    scaler = fx.AffineScaler.fit(both.where(F.col("split") == "train"), SCALED_COLUMNS, kind)
    save_scaler(spark, scaler, work_dir(spark, f"scaler_{kind}"))
    return scaler.transform(both).select("unnamed_0_2", "split", *SCALED_COLUMNS)


def save_scaler(spark: SparkSession, scaler: fx.AffineScaler, path: str) -> None:
    """Store a fitted scaler's statistics (one JSON line) for reuse on new rows."""
    spark.createDataFrame([(scaler.to_json(),)], "stats string").coalesce(1) \
        .write.mode("overwrite").text(path)


def load_scaler(spark: SparkSession, path: str) -> fx.AffineScaler:
    return fx.AffineScaler.from_json(spark.read.text(path).first()[0])


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "minmax")


def scale_maxabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "maxabs")


def scale_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "robust")


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "standard")


def inverse_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scaler's forward then inverse transform; every value returns to its input."""
    both = stays(spark, tables_dir)
    train = both.where(F.col("split") == "train")
    parts = []
    for kind in fx.SCALERS:
        scaler = fx.AffineScaler.fit(train, SCALED_COLUMNS, kind)
        back = scaler.inverse(scaler.transform(both))
        parts.append(back.select("unnamed_0_2", F.lit(kind).alias("scaler"), "split",
                                 *SCALED_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def prepare_model_table(spark: SparkSession, tables_dir: str, scaler: str = "minmax",
                        out: str | None = None) -> DataFrame:
    """Trim, encode, add calendar features, drop sparse columns, fill nulls and scale both
    splits; save the fitted state and write the prepared table."""
    train = source(spark, tables_dir, "stay_train")
    test = source(spark, tables_dir, "stay_test")
    prep = Preparation.fit(train, test, scaler=scaler)
    base = out or work_dir(spark, "prepared")
    prep.save(f"{base}/state", spark)
    both = stays(spark, tables_dir)
    prepared = prep.transform(both)
    prepared.write.mode("overwrite").partitionBy("split").parquet(f"{base}/table")
    back = spark.read.parquet(f"{base}/table")
    return back.select(*prepared.columns)
