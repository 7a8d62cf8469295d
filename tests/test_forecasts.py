"""Forecasts from what is known at landing, and the Spark ML estimators behind them."""

from __future__ import annotations

import datetime as dt
import json
import statistics

import pytest
from groundtime.plans import modelling

LANDED = int(dt.datetime(2023, 3, 1, 10, 0, tzinfo=dt.timezone.utc).timestamp())
PLAN = "unnamed_0 bigint, callsign string, origin string, dest string, eobt string, filed_at string"
MESSAGE = "row_id bigint, HexCode string, UnixTime bigint, Callsign string"
REPORT = ("unnamed_0_1 bigint, station string, datetime timestamp, windspeed_kts double, base_viz_m double, temp_c double, "
          "qnh_hpa double, cloud_height_layer_0 double, cloud_quant_layer_0 string")


def report(row: int, hour: int, minute: int, wind: float) -> tuple:
    return row, "EGXA", dt.datetime(2023, 3, 1, hour, minute), wind, 9999.0, 5.0, 1012.0, 1500.0, "BKN"


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows whose label follows from ``kind`` and ``size`` alone."""
    rows = [(n, "abc"[n % 3], float(n * 7 % 50), float(n * 13 % 11), 1000.0 * (n % 3) + 20.0 * (n * 7 % 50)) for n in range(900)]
    return spark.createDataFrame(rows, "unnamed_0_2 bigint, kind string, size double, other double, label double")


def test_training_goes_on_from_the_saved_network(spark, mid_dir, tmp_path):
    rows = modelling.continue_network_training(spark, mid_dir, epochs=3, learning_rate=0.0005, out=str(tmp_path)).collect()
    first, second = ([r for r in rows if r.phase == phase] for phase in (1, 2))
    assert [r.epoch for r in first] == list(range(len(first))) and [r.epoch for r in second] == list(range(len(second)))
    assert len(second) <= 4 and first[0].train_loss is None and second[0].train_loss is None
    assert second[0].val_loss == pytest.approx(first[-1].val_loss, rel=1e-9)
    assert second[1].train_loss < first[1].train_loss


def test_models_are_compared_on_the_same_stays(spark, small_dir):
    rows = modelling.model_error_by_segment(spark, small_dir).collect()
    stays = {}
    for r in rows:
        stays.setdefault((r.haul_type, r.Class), {})[r.model] = r.stays
    assert stays and all(len(s) == 3 and len(set(s.values())) == 1 for s in stays.values())
    assert all(r.mae_s >= abs(r.bias_s) - 1e-6 for r in rows)
