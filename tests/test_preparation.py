"""Feature preparation, scaling, metrics and percentiles on hand-made columns."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from groundtime.operators import evaluation as ev, features as fx
from groundtime.operators.percentiles import approx_percentiles, exact_percentiles


def test_trim_recomputes_lower_bound(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 102)], "turnaroundtime_s double")
    upper, lower = fx.trim_bounds(df)
    assert upper == pytest.approx(100.0) and lower == pytest.approx(1.98)
    kept = sorted(r[0] for r in fx.trim_outliers(df).collect())
    assert kept == [float(v) for v in range(2, 100)]


def test_sparse_columns(spark):
    rows = [(float(i) if i < 3 else None, float(i) if i < 2 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "three double, two double")
    assert {n: k for n, _, k in fx.sparse_column_fit(df, 0.35)} == {"three": True, "two": False}
    assert [fx.share_of(n, 0.35) for n in (179, 180, 340, 0)] == [62, 63, 119, 0]


def test_category_codes(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    test = spark.createDataFrame([("a",), (None,), ("z",)], "c string")
    codes = fx.CategoryCodes.fit(train, [("c", "code")])
    assert [r["code"] for r in codes.transform(train.withColumn("i", F.monotonically_increasing_id())).orderBy("i").collect()] == [2, 1, 0]
    assert [r["code"] for r in codes.transform(test.withColumn("i", F.monotonically_increasing_id())).orderBy("i").collect()] == [1, 0, -1]


@pytest.mark.parametrize("kind,expected", [
    ("minmax", [0, 0.1111, 0.2222, 1]), ("maxabs", [0.1, 0.2, 0.3, 1]),
    ("robust", [-0.5, -0.1667, 0.1667, 2.5]), ("standard", [-0.8485, -0.5657, -0.2828, 1.6971])])
def test_scalers_and_inverse(spark, kind, expected):
    df = spark.createDataFrame([(float(v), 5.0) for v in (1, 2, 3, 10)] + [(None, None)], "x double, c double")
    scaler = fx.AffineScaler.fit(df, ["x", "c"], kind)
    out = scaler.transform(df).collect()
    assert [round(r["x"], 4) for r in out[:4]] == pytest.approx(expected, abs=1e-4)
    assert out[4]["x"] is None
    assert {r["c"] for r in out[:4]} == {1.0 if kind == "maxabs" else 0.0}
    back = scaler.inverse(scaler.transform(df)).collect()
    assert [r["x"] for r in back[:4]] == pytest.approx([1, 2, 3, 10])
    assert fx.AffineScaler.from_json(scaler.to_json()).stats == scaler.stats


def test_cyclic_calendar(spark):
    df = spark.createDataFrame([("2023-05-09 06:15:30", "not recorded")], "start_datetime string, end_datetime string")
    for second_sin, want in (("sin", 1.0), ("cos", 0.0)):
        cols = fx.calendar_features(df, second_sin)
        r = df.select(*[v.alias(k) for k, v in cols.items()]).first()
        assert (r["start_hour_sin"], round(r["start_hour_cos"], 9)) == (2.0, 1.0)
        assert (r["start_minute_sin"], round(r["start_minute_cos"], 9)) == (2.0, 1.0)
        assert round(r["start_second_sin"], 9) == want and round(r["start_second_cos"], 9) == 0.0
        assert r["end_month"] is None and r["end_hour_sin"] is None


def test_metrics_huber_in_range(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 4.0), (10.0, 8.0)], "label double, prediction double")
    m = ev.regression_metrics(df).first()
    assert (m["mae"], m["mse"]) == (1.0, 1.5)
    assert m["rmse"] == pytest.approx(1.2247, abs=1e-4) and m["r2"] == pytest.approx(0.88)
    assert ev.huber_loss(df, 0.0, 1.0).first()["huber"] == pytest.approx(0.625)
    r = ev.in_range_r2(df).first()
    assert r["rows"] == 3 and r["r2"] == pytest.approx(0.0)
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "label double, prediction double")
    assert ev.regression_metrics(const).first()["r2"] == 1.0


@pytest.mark.parametrize("direct_limit", [0, 10**9])
def test_exact_percentiles_match_numpy(spark, direct_limit):
    random.seed(5)
    rows = [(random.choice(["a", "b", None]), float(random.choice([1, 5, 5, 7])) if random.random() < 0.4
             else random.random() * 100) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0, 1, 25, 50, 90, 99, 100]
    got = {(r["g"], r["q"]): r["value"] for r in exact_percentiles(df, "v", qs, ["g"], direct_limit=direct_limit).collect()}
    for g in ("a", "b", None):
        vals = np.array([v for k, v in rows if k == g])
        for q in qs:
            assert got[(g, float(q))] == pytest.approx(float(np.percentile(vals, q)))


def test_approx_percentiles_rank_error(spark):
    vals = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    n = len(vals)
    for r in approx_percentiles(df, "v", [1, 50, 99]).collect():
        below = sum(v <= r["value"] for v in vals)
        above = sum(v >= r["value"] for v in vals)
        assert below >= (r["q"] / 100 - 0.01) * n and above >= (1 - r["q"] / 100 - 0.01) * n
        assert r["value"] in set(vals)
    assert not math.isnan(n)


def test_preparation_without_end_features_and_reload(spark, small_dir, tmp_path):
    from groundtime.operators.preparation import Preparation
    from groundtime.operators.stays import stack_splits
    from groundtime.plans.common import source
    train, test = source(spark, small_dir, "stay_train"), source(spark, small_dir, "stay_test")
    prep = Preparation.fit(train, test, scaler="standard", end_features=False)
    assert not [c for c in prep.feature_columns if c.startswith("end_")]
    prepared = prep.transform(stack_splits(train, test))
    assert set(prepared.columns) == {"unnamed_0_2", "split", "tt_s", *prep.feature_columns}
    prep.save(str(tmp_path / "prep"), spark)
    again = Preparation.load(spark, str(tmp_path / "prep"))
    assert again.feature_columns == prep.feature_columns and again.scaler.stats == prep.scaler.stats
    a = {r["unnamed_0_2"]: r["tt_s"] for r in prepared.collect()}
    b = {r["unnamed_0_2"]: r["tt_s"] for r in again.transform(stack_splits(train, test)).collect()}
    assert a == b
