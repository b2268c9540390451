"""Lateness-driver jobs: principal components of the scaled feature rows and
their relation to late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators import features as ft
from shipwise.operators import pca as pc
from shipwise.plans.modelling import FEATURE_INPUTS, materialized_features
from shipwise.plans.store import build_once, fingerprint, store_dir, stored_table, write_tables
from shipwise.session import fresh_dir


def scaled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_table(
        spark, "pca_inputs", tables_dir, FEATURE_INPUTS, lambda: pc.scaled_inputs(materialized_features(spark, tables_dir))
    )


def _fitted(spark: SparkSession, tables_dir: str):
    """Scaled rows and the fitted components with their correlations, fitted
    once per input and kept as a small text table beside the stored rows."""
    scaled = scaled_rows(spark, tables_dir)
    path = store_dir(spark, "pca_fit", fingerprint(spark, tables_dir, FEATURE_INPUTS, "k15"))

    def write(folder: str) -> None:
        model = pc.fit_pca(scaled)
        model.r = pc.correlations(pc.pca_scores(scaled, model), model)
        spark.createDataFrame([(model.to_json(),)], "value string").coalesce(1).write.text(folder)

    build_once(spark, path, "_SUCCESS", write)
    return scaled, pc.PcaResult.from_json(spark.read.text(path).collect()[0]["value"])


def _correlated(spark: SparkSession, tables_dir: str):
    _, model = _fitted(spark, tables_dir)
    return model, pc.correlation_table(spark, model, model.r), pc.loadings_table(spark, model)


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pc.explained_variance(spark, _fitted(spark, tables_dir)[1])


def pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled, model = _fitted(spark, tables_dir)
    return pc.pca_scores(scaled, model)


def pca_component_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _correlated(spark, tables_dir)[1].select("component", "r", "rank")


def pca_top_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, corr, loadings = _correlated(spark, tables_dir)
    return pc.top_loadings(loadings, corr)


def pca_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, corr, loadings = _correlated(spark, tables_dir)
    return pc.feature_importance(loadings, corr)


def pca_loading_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, corr, loadings = _correlated(spark, tables_dir)
    return pc.loading_profile(loadings, corr)


def lateness_drivers_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole lateness analysis written as tables: feature overview,
    explained variance, correlations, top loadings, importance and the
    loading profile. Returns one row per written table with its row count."""
    out = out_dir or fresh_dir(spark, "lateness_drivers")
    model, corr, loadings = _correlated(spark, tables_dir)
    sections = {
        "feature_overview": ft.feature_overview(materialized_features(spark, tables_dir)),
        "explained_variance": pc.explained_variance(spark, model),
        "component_correlation": corr.select("component", "r", "rank"),
        "loadings": loadings,
        "top_loadings": pc.top_loadings(loadings, corr),
        "feature_importance": pc.feature_importance(loadings, corr),
        "loading_profile": pc.loading_profile(loadings, corr),
    }
    return write_tables(spark, sections, out)
