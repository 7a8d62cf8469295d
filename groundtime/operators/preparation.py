"""The whole preparation of the modelling table, as a fitted and reusable object."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.functions import nan_to_null
from groundtime.operators import features as fx
from groundtime.operators.stays import stack_splits

KEY = "unnamed_0_2"
LABEL = "tt_s"
# Numeric stay columns offered to the model, with their names in the prepared table.
NUMERIC_COLUMNS = [("cloud_height_layer_0", "cloud_h_lay_0"), ("windspeed_kts", "windspeed_kts"),
                   ("base_viz_m", "base_viz_m"), ("temp_c", "temp_c"), ("qnh_hpa", "qnh_hpa"),
                   ("gust_kts", "gust_kts")]
CODE_COLUMNS = [dst for _, dst in fx.CATEGORY_COLUMNS]


@dataclass
class Preparation:
    """Fitted preparation: trim bounds, code tables, kept numeric columns and the scaler."""
    bounds: tuple[float, float]
    codes: fx.CategoryCodes
    kept_numeric: list[str]
    scaler: fx.AffineScaler
    second_sin: str = "sin"
    end_features: bool = True

    @property
    def calendar_columns(self) -> list[str]:
        return [c for c in fx.CALENDAR_COLUMNS if self.end_features or not c.startswith("end_")]

    @property
    def feature_columns(self) -> list[str]:
        return CODE_COLUMNS + self.kept_numeric + self.calendar_columns

    @staticmethod
    def fit(train: DataFrame, test: DataFrame | None = None, scaler: str = "minmax",
            level: float = 1.0, threshold: float = 0.35, bounds_from: str = "both",
            second_sin: str = "sin", end_features: bool = True) -> "Preparation":
        """Fit on the stays: bounds from both splits (``bounds_from="train"`` for train only),
        everything else from the kept training rows. ``end_features=False`` leaves out the
        calendar features of the stay end, which together with the start nearly spell out the
        ground time itself."""
        both = stack_splits(train, test) if test is not None else train.withColumn("split", F.lit("train"))
        bounds = fx.trim_bounds(both if bounds_from == "both" else
                                both.where(F.col("split") == "train"), level)
        kept_train = fx.trim_outliers(both.where(F.col("split") == "train"), bounds=bounds)
        kept_train = kept_train.persist()
        codes = fx.CategoryCodes.fit(kept_train)
        numeric = kept_train.select(*[nan_to_null(F.col(s)).alias(d) for s, d in NUMERIC_COLUMNS])
        sparse = fx.sparse_column_fit(numeric, threshold)
        kept_numeric = [name for name, _, keep in sparse if keep]
        unscaled = _assemble(kept_train, codes, kept_numeric, second_sin, end_features)
        cols = [c for c in unscaled.columns if c not in (KEY, "split")]
        fitted = fx.AffineScaler.fit(unscaled, cols, scaler)
        kept_train.unpersist()
        return Preparation(bounds, codes, kept_numeric, fitted, second_sin, end_features)

    def transform(self, stays: DataFrame, trim: bool = True) -> DataFrame:
        """Prepared rows of ``stays`` (needs ``split``): trimmed, coded, filled and scaled."""
        rows = fx.trim_outliers(stays, bounds=self.bounds) if trim else stays
        return self.scaler.transform(_assemble(rows, self.codes, self.kept_numeric, self.second_sin,
                                               self.end_features))

    def label_to_seconds(self, col):
        return self.scaler.inverse_column(LABEL, col)

    def save(self, path: str, spark: SparkSession) -> None:
        self.codes.save(f"{path}/codes")
        meta = {"bounds": self.bounds, "kept_numeric": self.kept_numeric,
                "scaler": self.scaler.to_json(), "second_sin": self.second_sin,
                "end_features": self.end_features}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Preparation":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return Preparation(tuple(meta["bounds"]), fx.CategoryCodes.load(spark, f"{path}/codes"),
                           meta["kept_numeric"], fx.AffineScaler.from_json(meta["scaler"]),
                           meta["second_sin"], meta.get("end_features", True))


def _assemble(rows: DataFrame, codes: fx.CategoryCodes, kept_numeric: list[str],
              second_sin: str, end_features: bool = True) -> DataFrame:
    coded = codes.transform(rows)
    cal = {k: v for k, v in fx.calendar_features(coded, second_sin).items()
           if end_features or not k.startswith("end_")}
    numeric = {d: nan_to_null(F.col(s)) for s, d in NUMERIC_COLUMNS if d in kept_numeric}
    cols = [F.col(KEY), F.col("split"), F.col(fx.TARGET).alias(LABEL)]
    cols += [F.col(c) for c in CODE_COLUMNS]
    cols += [v.alias(k) for k, v in numeric.items()]
    cols += [v.alias(k) for k, v in cal.items()]
    df = coded.select(*cols)
    fill = [c for c in df.columns if c not in (KEY, "split")]
    return df.select(KEY, "split", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                     for c in fill])
