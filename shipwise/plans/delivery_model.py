"""Delivery-model jobs: train, save, evaluate and score orders.

Models live under ``<spark.checkpoint.dir>/shipwise/models/<run name>``. A
run name ties a model to the raw tables it was trained from, so a job over
the same tables reuses the saved model and never mixes another data set's
vocabularies or scaler into its inputs.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.functions.stats import order_statistic
from shipwise.functions.timing import micros_between
from shipwise.operators import features as ft
from shipwise.operators import preprocessing as pp
from shipwise.operators import regressor as rg
from shipwise.plans.modelling import FEATURE_INPUTS, features_at_approval, materialized_features, prepared_set
from shipwise.plans.store import exists, fingerprint, replace_with, written
from shipwise.session import fresh_dir, work_root
from shipwise.sources.tables import Tables

# Named network shapes: (hidden width, hidden layers, learning rate, epochs).
CONFIGS = {
    "default": (10, 4, 1e-3, 150),
    "2layer": (10, 2, 1e-3, 150),
    "4layer": (10, 4, 1e-3, 150),
    "wide2layer": (32, 2, 1e-4, 100),
}


def models_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/shipwise/models"


def run_path(spark: SparkSession, tables_dir: str, name: str = "default", history: str = "all") -> str:
    key = fingerprint(spark, tables_dir, FEATURE_INPUTS, f"prepared:middle75:seed42:{history}")
    return f"{models_root(spark)}/{name}-{key}"


def test_errors(prepared: DataFrame, model: rg.NetworkModel) -> dict:
    """Test-split MSE and MAE of unclamped predictions against clipped labels."""
    test = prepared.filter(F.col("split") == "test").withColumn("pred", rg.predict_column(model))
    r = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("pred") - F.col("delivery_days")) ** 2).alias("mse"),
        F.avg(F.abs(F.col("pred") - F.col("delivery_days"))).alias("mae"),
    ).collect()[0]
    return {"n_rows": r["n"], "mse": r["mse"] or 0.0, "mae": r["mae"] or 0.0}


def train(
    spark: SparkSession, tables_dir: str, name: str = "default", history: str = "all", **overrides
) -> rg.NetworkModel:
    """Trains on the prepared set of ``tables_dir``, records test errors and
    saves the model under its run name."""
    prepared, state, _ = prepared_set(spark, tables_dir, history)
    hidden, layers, lr, epochs = CONFIGS[name]
    params = {"hidden_dim": hidden, "num_hidden": layers, "lr": lr, "epochs": epochs, **overrides}
    model = rg.fit(prepared, state, name=name, **params)
    model.test_metrics = test_errors(prepared, model)
    final = run_path(spark, tables_dir, name, history)
    tmp = f"{final}.tmp-{uuid.uuid4().hex}"
    rg.save_model(spark, model, tmp)
    replace_with(spark, tmp, final)
    return model


def saved_model(spark: SparkSession, tables_dir: str, name: str = "default") -> rg.NetworkModel:
    """The saved model for these tables; fails when there is none."""
    return rg.load_model(spark, run_path(spark, tables_dir, name))


def trained_model(spark: SparkSession, tables_dir: str, name: str = "default", history: str = "all") -> rg.NetworkModel:
    """The saved model for these tables, trained first if there is none yet."""
    path = run_path(spark, tables_dir, name, history)
    if exists(spark, f"{path}/network/_SUCCESS"):
        return rg.load_model(spark, path)
    return train(spark, tables_dir, name, history)


def train_delivery_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the default network and returns its per-epoch history."""
    model = train(spark, tables_dir)
    rows = [(h["epoch"], h["train_loss"], h["val_loss"], h["is_best"]) for h in model.history]
    return spark.createDataFrame(rows, "epoch int, train_loss double, val_loss double, is_best boolean")


def evaluation_rows(spark: SparkSession, tables_dir: str, model: rg.NetworkModel | None = None) -> DataFrame:
    """Test orders with actual, predicted (clamped) and promised days."""
    return scored_split(spark, tables_dir, model or saved_model(spark, tables_dir), "test")


def scored_split(spark: SparkSession, tables_dir: str, model: rg.NetworkModel, split: str) -> DataFrame:
    """Orders of one split with actual, predicted (clamped) and promised days."""
    prepared, _, _ = prepared_set(spark, tables_dir)
    promised = materialized_features(spark, tables_dir).select("order_id", "estimated_days")
    return (
        prepared.filter(F.col("split") == split)
        .join(promised, "order_id", "inner")
        .select(
            "order_id",
            F.col("delivery_days_raw").alias("actual_days"),
            rg.clamp(rg.predict_column(model), model).alias("predicted_days"),
            "estimated_days",
        )
    )


def evaluation_summary(rows: DataFrame) -> DataFrame:
    """Both mean absolute errors over the evaluated rows."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias("model_mae"),
        F.avg(F.abs(F.col("estimated_days") - F.col("actual_days"))).alias("promise_mae"),
    )


def evaluate_delivery_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores the test split with the saved model; fails when there is none.

    Writes the scored orders and, beside them, the mean absolute errors of the
    model and of the promised date (``rows`` and ``errors`` under ``out_dir``)."""
    rows = evaluation_rows(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "evaluation")
    rows.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    evaluation_summary(rows).write.parquet(f"{out}/errors")
    return rows


def test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    prepared, _, _ = prepared_set(spark, tables_dir)
    m = test_errors(prepared, model)
    return spark.createDataFrame([(m["n_rows"], m["mse"], m["mae"])], "n_rows bigint, mse double, mae double")


def model_error_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = evaluation_rows(spark, tables_dir)
    states = materialized_features(spark, tables_dir).select("order_id", "customer_state")
    return (
        rows.join(states, "order_id", "inner")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias("model_mae"),
            F.avg(F.abs(F.col("estimated_days") - F.col("actual_days"))).alias("promise_mae"),
        )
    )


def predicted_days(model: rg.NetworkModel, features: DataFrame) -> DataFrame:
    """``features`` with clamped predictions, ``predicted_days``, made from the
    model's saved vocabularies, train medians and scaler."""
    st = model.state
    if not st.vocabularies or not st.train_medians:
        raise ValueError("the saved model lacks vocabularies or medians")
    rows = pp.impute(pp.encode_all(features, st.vocabularies), ft.NUMERIC_FEATURES, st.train_medians, by=None)
    return rows.withColumn("predicted_days", rg.clamp(rg.predict_column(model, rg.scale_columns(model)), model))


def score_open_orders_with(model: rg.NetworkModel, open_features: DataFrame) -> DataFrame:
    """Predicted days and date for open orders, from the model's saved
    vocabularies, train medians and scaler."""
    rows = predicted_days(model, open_features).withColumnRenamed("predicted_days", "prediction_delivery_days")
    return rows.select("order_id", "prediction_delivery_days", "order_approved_at").select(
        "order_id",
        "prediction_delivery_days",
        F.timestamp_add(
            "MICROSECOND", F.round(F.col("prediction_delivery_days") * 86_400_000_000.0).cast("long"), "order_approved_at"
        ).alias("predicted_delivery_at"),
    )


def score_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    features = ft.open_order_features(t.shop_orders, t.order_items, t.customers, t.sellers, t.products, t.category_names)
    return score_open_orders_with(saved_model(spark, tables_dir), features)


def promise_buffer(validation: DataFrame) -> float:
    """The fewest days to add to ``predicted_days`` so that no more orders are
    late against the sum than against ``estimated_days``.

    If k orders are late today, the buffer is what the (k + 1)th worst
    prediction lacks, in whole microseconds."""
    totals = validation.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("actual_days") > F.col("estimated_days")).alias("late")).first()
    if totals["n"] == totals["late"]:
        return 0.0
    lacking = order_statistic(validation.select((F.col("actual_days") - F.col("predicted_days")).alias("days")), "days", totals["n"] - totals["late"] - 1)
    return max(0.0, math.ceil(lacking * 86_400_000_000) / 86_400_000_000)


def set_delivery_promises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shorter promise for test orders: the prediction and a buffer chosen on
    validation orders. Saves the buffer with the model; fails without a saved
    model."""
    model = saved_model(spark, tables_dir)
    buffer = promise_buffer(written(scored_split(spark, tables_dir, model, "validation"), "validation-predictions"))
    aside = fresh_dir(spark, "promise-buffer")
    spark.createDataFrame([(buffer,)], "buffer_days double").write.parquet(aside)
    replace_with(spark, aside, f"{run_path(spark, tables_dir)}/promise")
    rows = scored_split(spark, tables_dir, model, "test")
    return rows.select("order_id", "actual_days", "estimated_days", "predicted_days", (F.col("predicted_days") + buffer).alias("promised_days"))


#: Orders a quarter's model needs to learn from, and quarters trained side by side.
LEAST_TRAIN_ROWS, SIDE_BY_SIDE = 100, 4


def backtest_delivery_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each quarter, the errors of a model that learned from the orders
    delivered before it, of the promised date and of a constant.

    Seller history is taken as it stood at each approval, and everything fitted
    comes from the quarter's train rows, so no number knows the future."""
    rows = features_at_approval(spark, tables_dir).drop("split")
    start = F.date_trunc("quarter", "order_approved_at").cast("timestamp_ntz")
    delivered = micros_between(start, "order_approved_at") + F.round(F.col("delivery_days") * 86_400_000_000).cast("bigint")
    # An order is known from the first quarter that begins after its delivery.
    quarters = [r[0] for r in rows.select(start.alias("start")).distinct().orderBy("start").collect()]

    def known(at) -> Column:
        return (F.col("order_approved_at") < F.lit(at)) & (delivered < micros_between(start, F.lit(at)))

    def replay(at) -> tuple | None:
        train, test = rows.filter(known(at)), rows.filter(start == F.lit(at))
        learned = train.agg(F.count(F.lit(1)).alias("n"), F.avg("delivery_days").alias("mean")).first()
        if learned["n"] < LEAST_TRAIN_ROWS:
            return None
        prepared, state = pp.prepare(pp.split_assignment(train, fractions=(0.8, 0.2, 0.0)))
        hidden, layers, lr, epochs = CONFIGS["default"]
        shape = {"hidden_dim": hidden, "num_hidden": layers, "lr": lr, "epochs": epochs}
        model = rg.fit(written(prepared, "backtest-rows"), state, **shape, side_by_side=SIDE_BY_SIDE)
        off = lambda days: F.avg(F.abs(days - F.col("delivery_days")))
        scored = predicted_days(model, test.withColumn("promised", F.col("estimated_days")))
        errors = scored.agg(F.count(F.lit(1)), off(F.col("predicted_days")), off(F.col("promised")), off(F.lit(learned["mean"]))).first()
        return f"{at.year}-Q{(at.month + 2) // 3}", learned["n"], *errors

    # The last quarters learn from the most orders. They go first, so that none of them is left to run alone.
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        found = [r for r in pool.map(replay, reversed(quarters)) if r][::-1]
    return spark.createDataFrame(found, "quarter string, n_train bigint, n_test bigint, model_mae double, promise_mae double, constant_mae double")


def leakage_free_model_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of the standard model, whose seller-history inputs include
    every delivered order's label (test labels too), beside a model trained
    and evaluated on seller history from train orders only. The gap sizes how
    much the label leak flatters the standard model."""
    rows = []
    for history in ("all", "train"):
        model = trained_model(spark, tables_dir, history=history)
        prepared, _, _ = prepared_set(spark, tables_dir, history)
        test = prepared.filter(F.col("split") == "test").withColumn("pred", rg.predict_column(model))
        r = test.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("pred") - F.col("delivery_days")) ** 2).alias("mse"),
            F.avg(F.abs(F.col("pred") - F.col("delivery_days"))).alias("mae"),
            F.avg(F.abs(rg.clamp(F.col("pred"), model) - F.col("delivery_days_raw"))).alias("mae_raw"),
        ).collect()[0]
        rows.append((history, r["n"], r["mse"] or 0.0, r["mae"] or 0.0, r["mae_raw"] or 0.0))
    return spark.createDataFrame(
        rows, "seller_history string, n_test bigint, mse double, mae double, mae_clamped_vs_raw double"
    )


def open_order_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders predicted to arrive after their promised date, with the
    predicted delay in days, latest first."""
    t = Tables(spark, tables_dir)
    scored = score_open_orders(spark, tables_dir)
    promised = t.shop_orders.select("order_id", "order_estimated_delivery_date")
    return (
        scored.join(promised, "order_id", "inner")
        .withColumn(
            "predicted_delay_days",
            F.timestamp_diff("MICROSECOND", F.col("order_estimated_delivery_date"), F.col("predicted_delivery_at"))
            / F.lit(86_400_000_000.0),
        )
        .filter(F.col("predicted_delay_days") > 0)
        .select("order_id", "predicted_delivery_at", "order_estimated_delivery_date", "predicted_delay_days")
        .orderBy(F.desc("predicted_delay_days"), "order_id")
    )


def model_calibration_by_decile(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Predicted against actual delivery days on the test split, per bin of
    prediction. Bin edges are prediction quantiles from a mergeable sketch,
    so no step sorts the whole split; each bin reports its size, mean
    prediction, mean actual days and mean absolute error, showing where the
    model over- or under-promises."""
    rows = evaluation_rows(spark, tables_dir)
    probs = [i / bins for i in range(1, bins)]
    edges = rows.agg(F.percentile_approx("predicted_days", probs, 10_000).alias("q")).collect()[0]["q"] or []
    decile = F.lit(0)
    for e in edges:
        decile = decile + (F.col("predicted_days") > F.lit(e)).cast("int")
    return (
        rows.withColumn("decile", (decile + 1).cast("int"))
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.min("predicted_days").alias("min_predicted_days"),
            F.max("predicted_days").alias("max_predicted_days"),
            F.avg("predicted_days").alias("mean_predicted_days"),
            F.avg("actual_days").alias("mean_actual_days"),
            F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias("mae"),
        )
    )
