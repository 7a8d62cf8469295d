"""Model jobs: the network and forest regressors, their losses, persistence, subgroups and
feature importance, all on the prepared stay tables."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.models import forest, importance, mlp
from groundtime.models.network import NetworkModel, fit_network
from groundtime.operators import features as fx
from groundtime.operators import stays as st
from groundtime.operators.percentiles import percentile_values
from groundtime.operators.preparation import LABEL, Preparation
from groundtime.operators.shuffles import minibatches
from groundtime.plans.common import materialise, source
from groundtime.session import work_dir


def prepared(spark: SparkSession, tables_dir: str, scaler: str = "standard",
             cut: float | None = None) -> tuple[Preparation, DataFrame]:
    """Fit the preparation on the stays (optionally cut below ``cut`` seconds first) and return
    it with the prepared rows of both splits, written once so later steps reuse them."""
    train = source(spark, tables_dir, "stay_train")
    test = source(spark, tables_dir, "stay_test")
    if cut is not None:
        train, test = st.target_cut(train, cut, "<"), st.target_cut(test, cut, "<")
    prep = Preparation.fit(train, test, scaler=scaler)
    both = st.stack_splits(train, test)
    table = materialise(spark, prep.transform(both), "prepared", partition_by=["split"])
    return prep, table


def _split(table: DataFrame, name: str) -> DataFrame:
    return table.where(F.col("split") == name)


def _network_fit(spark, tables_dir, spec=mlp.TRAIN_PRESET, cut=None, with_validation=True):
    prep, table = prepared(spark, tables_dir, "standard", cut)
    feats = prep.feature_columns
    train, test = _split(table, "train"), _split(table, "test")
    model, history = fit_network(train, feats, LABEL, spec,
                                 validation=test if with_validation else None)
    return prep, table, model, history


def _in_seconds(prep: Preparation, scored: DataFrame) -> DataFrame:
    return scored.select("unnamed_0_2", prep.label_to_seconds(F.col(LABEL)).alias("label"),
                         prep.label_to_seconds(F.col("prediction")).alias("prediction"))


def train_network_regressor(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fit the network on prepared training stays, save model, scalers, codes and loss history,
    and return every prepared test stay's label and prediction in seconds."""
    base = out or work_dir(spark, "network")
    prep, table, model, history = _network_fit(spark, tables_dir)
    prep.save(f"{base}/preparation", spark)
    model.save(spark, f"{base}/model")
    spark.createDataFrame(history, "epoch int, train_loss double, val_loss double") \
        .write.mode("overwrite").parquet(f"{base}/history")
    return _in_seconds(prep, model.predict(_split(table, "test")))


def loss_history_early_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-epoch training and validation loss, stopping when training loss stops improving."""
    _, _, _, history = _network_fit(spark, tables_dir)
    return spark.createDataFrame(history, "epoch int, train_loss double, val_loss double")


def loss_history_validation_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook network, stopping once validation loss has not improved for a quarter of
    the epochs."""
    _, _, _, history = _network_fit(spark, tables_dir, mlp.NOTEBOOK_PRESET)
    return spark.createDataFrame(history, "epoch int, train_loss double, val_loss double")


def continue_network_training(spark: SparkSession, tables_dir: str, epochs: int | None = None,
                              huber_delta: float | None = None, learning_rate: float | None = None,
                              out: str | None = None) -> DataFrame:
    """Train the network, save it, and train the saved one further with new settings.

    Returns the losses per phase and epoch; epoch 0 has the loss of the weights a phase starts
    with. Settings that aren't given stay as they were. Both phases' models are written under
    ``out``.
    """
    base = out or work_dir(spark, "network_continued")
    prep, table = prepared(spark, tables_dir, "standard")
    train, test = _split(table, "train"), _split(table, "test")
    spec, init, losses = mlp.TRAIN_PRESET, None, []
    for phase in (1, 2):
        if phase == 2:
            init = NetworkModel.load(spark, f"{base}/phase-1")
            given = {"epochs": epochs, "huber_delta": huber_delta, "learning_rate": learning_rate}
            spec = replace(init.spec, **{k: v for k, v in given.items() if v is not None})
        start = NetworkModel(spec, init.params if init else mlp.init_params(spec, len(prep.feature_columns)), prep.feature_columns)
        model, history = fit_network(train, prep.feature_columns, LABEL, spec, validation=test, init=init)
        model.save(spark, f"{base}/phase-{phase}")
        losses += [(phase, 0, None, start.loss(test, LABEL)), *((phase, *epoch) for epoch in history)]
    return spark.createDataFrame(losses, "phase int, epoch int, train_loss double, val_loss double")


def model_error_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error and bias, in seconds, of forest, network and the training median on the
    same test stays, for each haul type and class."""
    scored = []
    for name in ("forest", "network"):
        prep, table, *_, model = _forest(spark, tables_dir) if name == "forest" else _network_fit(spark, tables_dir, with_validation=False)[:3]
        rows = model.predict(_split(table, "test"))
        scored.append(rows.select("unnamed_0_2", F.lit(name).alias("model"), prep.label_to_seconds(F.col("prediction")).alias("prediction")))
    kept = fx.trim_outliers(st.stack_splits(source(spark, tables_dir, "stay_train"), source(spark, tables_dir, "stay_test")), bounds=prep.bounds)
    median = percentile_values(_split(kept, "train"), fx.TARGET, [50]).get(50.0, 0.0)
    test = _split(kept, "test").select("unnamed_0_2", "haul_type", "Class", fx.TARGET)
    scored.append(test.select("unnamed_0_2", F.lit("median").alias("model"), F.lit(median).alias("prediction")))
    error = F.col("prediction") - F.col(fx.TARGET)
    return reduce(DataFrame.unionByName, scored).join(test, "unnamed_0_2").groupBy("model", "haul_type", "Class").agg(
        F.count("*").alias("stays"), F.avg(F.abs(error)).alias("mae_s"), F.avg(error).alias("bias_s"))


def train_network_on_short_stays(spark: SparkSession, tables_dir: str, cut: float = 8000) -> DataFrame:
    """Refit on stays shorter than ``cut`` seconds (cut before preparation) and predict them."""
    prep, table, model, _ = _network_fit(spark, tables_dir, cut=cut, with_validation=False)
    return _in_seconds(prep, model.predict(_split(table, "test")))


def score_test_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a saved network and score every prepared test stay in inference mode."""
    base = work_dir(spark, "network")
    train_network_regressor(spark, tables_dir, base)
    prep = Preparation.load(spark, f"{base}/preparation")
    model = NetworkModel.load(spark, f"{base}/model")
    test = prep.transform(st.stack_splits(source(spark, tables_dir, "stay_train"),
                                          source(spark, tables_dir, "stay_test"))
                          .where(F.col("split") == "test"))
    scored = model.predict(test)
    return scored.select("unnamed_0_2", prep.label_to_seconds(F.col("prediction")).alias("prediction"))


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict, save model and preparation, reload them in a new session and predict again from
    the raw test stays; both predictions side by side."""
    base = work_dir(spark, "network_reload")
    before = train_network_regressor(spark, tables_dir, base).select(
        "unnamed_0_2", F.col("prediction").alias("prediction_before"))
    fresh = spark.newSession()
    prep = Preparation.load(fresh, f"{base}/preparation")
    model = NetworkModel.load(fresh, f"{base}/model")
    raw = st.stack_splits(source(fresh, tables_dir, "stay_train"), source(fresh, tables_dir, "stay_test"))
    after = model.predict(prep.transform(raw.where(F.col("split") == "test")))
    after = after.select("unnamed_0_2", prep.label_to_seconds(F.col("prediction")).alias("prediction_after"))
    after = materialise(fresh, after, "reloaded")
    return before.join(after, "unnamed_0_2", "inner")


def _forest(spark, tables_dir):
    prep, table = prepared(spark, tables_dir, "minmax")
    feats = prep.feature_columns
    model = forest.fit_forest(_split(table, "train"), feats, LABEL)
    return prep, table, feats, model


def train_forest_regressor(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fit the forest on min-max prepared training stays; report metrics on both splits, save
    the forest, and return the test stays' label and prediction in scaled units."""
    base = out or work_dir(spark, "forest")
    prep, table, feats, model = _forest(spark, tables_dir)
    model.save(f"{base}/model")
    scored = materialise(spark, model.predict(table), "scored")
    from groundtime.operators.evaluation import regression_metrics
    regression_metrics(scored.select("split", F.col(LABEL).alias("label"), "prediction"),
                       by=["split"]).write.mode("overwrite").parquet(f"{base}/metrics")
    return scored.where(F.col("split") == "test").select(
        "unnamed_0_2", F.col(LABEL).alias("label"), "prediction")


def forest_feature_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, feats, model = _forest(spark, tables_dir)
    return spark.createDataFrame(model.feature_weights(), "feature string, weight double")


def kmeans_subgroups(spark: SparkSession, tables_dir: str, k: int = 7, seed: int = 314) -> DataFrame:
    prep, table = prepared(spark, tables_dir, "standard")
    return forest.kmeans_subgroups(_split(table, "test"), prep.feature_columns, k, seed)


def _importance(spark, tables_dir, grouped: bool, metrics) -> DataFrame:
    prep, table, model, _ = _network_fit(spark, tables_dir, with_validation=False)
    test = _split(table, "test")
    group = None
    if grouped:
        clusters = forest.kmeans_subgroups(test, prep.feature_columns)
        test = test.join(clusters.select("unnamed_0_2", "cluster"), "unnamed_0_2")
        group = "cluster"
    return importance.permutation_importance(model, test, LABEL, metrics=metrics, group=group)


def feature_importance_by_permutation(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _importance(spark, tables_dir, False, ("mse",))
    return res.select("feature", "mean_delta", "std_delta", "rank")


def feature_importance_by_subgroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _importance(spark, tables_dir, True, ("mse",))
    return res.select("feature", "mean_delta", "std_delta", "rank")


def importance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _importance(spark, tables_dir, True, ("mse", "mae", "r2"))
    return res.select("metric", "feature", "mean_delta", "rank")


def minibatch_assignment(spark: SparkSession, tables_dir: str, epochs: int = 25,
                         batch_size: int = 64, seed: int = 314) -> DataFrame:
    _, table = prepared(spark, tables_dir, "minmax")
    return minibatches(_split(table, "train"), epochs, batch_size, seed)


def export_model_table_csv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the prepared training rows as headed CSV (no index column) and read them back."""
    path = out or work_dir(spark, "model_table_csv")
    _, table = prepared(spark, tables_dir, "minmax")
    train = _split(table, "train").drop("split")
    train.write.mode("overwrite").option("header", True).csv(path)
    back = spark.read.option("header", True).schema(train.schema).csv(path)
    return back
