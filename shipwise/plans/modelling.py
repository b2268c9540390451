"""Feature-table jobs and the training-set preparation built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import features as ft
from shipwise.operators import preprocessing as pp
from shipwise.operators import seller_record as sr
from shipwise.plans.store import build_once, fingerprint, store_dir, stored_table
from shipwise.sources.tables import Tables

FEATURE_INPUTS = ("shop_orders", "order_items", "customers", "sellers", "products", "category_names")


def order_features_of(t: Tables) -> DataFrame:
    return ft.order_features(t.shop_orders, t.order_items, t.customers, t.sellers, t.products, t.category_names)


def materialized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table written once to the shared work folder and read back,
    so multi-pass jobs (split, quantiles, training epochs) scan a plain table
    instead of re-running the joins, and a lost executor recomputes nothing."""
    return stored_table(
        spark, "order_features", tables_dir, FEATURE_INPUTS, lambda: order_features_of(Tables(spark, tables_dir))
    )


def build_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the feature table keyed by ``order_id`` and returns it."""
    return materialized_features(spark, tables_dir)


def seller_delivery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ft.seller_history(t.order_items, t.shop_orders)


def feature_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.feature_overview(materialized_features(spark, tables_dir))


def late_rate_by_state_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.late_rate_by_state_pair(materialized_features(spark, tables_dir))


# ------------------------------------------------------ training-set jobs


def split_features(spark: SparkSession, tables_dir: str, fractions=(0.6, 0.2, 0.2), seed: int = 42) -> DataFrame:
    """Feature rows with their exact split, written once per input."""
    return stored_table(
        spark,
        "split_features",
        tables_dir,
        FEATURE_INPUTS,
        lambda: pp.split_assignment(materialized_features(spark, tables_dir), "order_id", fractions, seed),
        extra=f"{fractions}:{seed}",
    )


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_features(spark, tables_dir).filter(F.col("split") == "train")


def train_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows whose seller history uses train orders only, so no row's
    own label (or any validation or test label) feeds its seller inputs.
    Written once per input."""

    def build() -> DataFrame:
        t = Tables(spark, tables_dir)
        train_ids = split_features(spark, tables_dir).filter(F.col("split") == "train").select("order_id")
        return ft.order_features(
            t.shop_orders, t.order_items, t.customers, t.sellers, t.products, t.category_names, history_orders=train_ids
        )

    return stored_table(spark, "train_history_features", tables_dir, FEATURE_INPUTS, build)


def seller_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = materialized_features(spark, tables_dir)
    build = lambda: sr.seller_timeline(features, Tables(spark, tables_dir).order_items)
    return stored_table(spark, "seller_timeline", tables_dir, FEATURE_INPUTS, build)


def seller_history_at_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's seller as known when the order was approved, so that no
    model input holds a later outcome."""
    build = lambda: sr.history_at_approval(seller_timeline(spark, tables_dir))
    return stored_table(spark, "seller_history_at_approval", tables_dir, FEATURE_INPUTS, build)


def features_at_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with their split, and seller history as it stood at each approval."""
    past = seller_history_at_approval(spark, tables_dir).select("order_id", "seller_mean_delivery_days", "seller_late_rate")
    rows = split_features(spark, tables_dir)
    build = lambda: rows.drop("seller_mean_delivery_days", "seller_late_rate").join(past, "order_id", "left").select(rows.columns)
    return stored_table(spark, "features_at_approval", tables_dir, FEATURE_INPUTS, build)


def prepared_set(
    spark: SparkSession, tables_dir: str, history: str = "all", target: str = "delivery_days"
) -> tuple[DataFrame, pp.PreparedState, str]:
    """The prepared training set and its fitted state, written together in
    one folder (``rows`` and ``state``) and reused while the inputs hold.

    ``history='train'`` prepares the feature rows whose seller history comes
    from train orders only, ``history='approval'`` those whose seller history
    is as it stood at each approval; the split is the same, as it depends on
    the order key alone. ``target`` is 'delivery_days' or 'is_late'."""
    path = store_dir(
        spark, "prepared", fingerprint(spark, tables_dir, FEATURE_INPUTS, f"middle75:seed42:{history}:{target}")
    )

    def write(folder: str) -> None:
        sources = {"all": split_features, "train": train_history_features, "approval": features_at_approval}
        source = sources[history](spark, tables_dir)
        prepared, state = pp.prepare(source, target=target)
        prepared.write.parquet(f"{folder}/rows")
        rows = spark.read.parquet(f"{folder}/rows")
        state.n_rows = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        pp.save_state(spark, state, f"{folder}/state")

    build_once(spark, path, "state/_SUCCESS", write)
    return spark.read.parquet(f"{path}/rows"), pp.load_state(spark, f"{path}/state"), path


def prepare_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_set(spark, tables_dir)[0]


def prepare_lateness_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model inputs of ``prepare_training_set`` with ``is_late`` as target.
    Vocabularies, medians and scaler are saved beside the rows."""
    return prepared_set(spark, tables_dir, target="is_late")[0]


def train_validation_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_features(spark, tables_dir).select("order_id", "split")


def _bounds_frame(spark: SparkSession, lo, hi) -> DataFrame:
    return spark.createDataFrame([(lo, hi)], "lower double, upper double")


def target_clip_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounds_frame(spark, *pp.middle_bounds(train_rows(spark, tables_dir)))


def target_iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounds_frame(spark, *pp.iqr_bounds(train_rows(spark, tables_dir)))


def approx_target_clip_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounds_frame(spark, *pp.approx_middle_bounds(train_rows(spark, tables_dir)))


def categorical_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = pp.fit_vocabularies(train_rows(spark, tables_dir), list(ft.CATEGORICALS))
    return pp.vocabulary_table(spark, vocab)


def imputation_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pp.split_medians(split_features(spark, tables_dir), ft.NUMERIC_FEATURES)


def approx_imputation_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pp.split_medians(split_features(spark, tables_dir), ft.NUMERIC_FEATURES, approx=True)


def standardization_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, state, _ = prepared_set(spark, tables_dir)
    rows = [(i, f, state.means[i], state.stds[i], state.scales[i]) for i, f in enumerate(state.features)]
    return spark.createDataFrame(rows, "position int, feature string, mean double, std double, scale double")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, state, _ = prepared_set(spark, tables_dir)
    return prepared.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(state.features)).alias("n_features"),
        F.lit(state.clip_lower).cast("double").alias("clip_lower"),
        F.lit(state.clip_upper).cast("double").alias("clip_upper"),
        F.min("delivery_days").alias("target_min"),
        F.max("delivery_days").alias("target_max"),
        F.avg("delivery_days").alias("target_mean"),
    )
