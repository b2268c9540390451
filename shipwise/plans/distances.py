"""Distance jobs: places on the map, seller-to-customer distances and slow routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators import distances as ds
from shipwise.plans.modelling import FEATURE_INPUTS, materialized_features
from shipwise.plans.store import build_once, fingerprint, store_dir
from shipwise.sources.tables import Tables


def distance_tables(spark: SparkSession, tables_dir: str) -> str:
    """Folder with ``rejected_points`` (survey points off the globe),
    ``locations`` (one place per zip prefix) and ``distances`` (one per order),
    written once per input."""
    path = store_dir(spark, "distances", fingerprint(spark, tables_dir, (*FEATURE_INPUTS, "geolocation")))

    def write(folder: str) -> None:
        t = Tables(spark, tables_dir)
        points = ds.survey_points(t.geolocation)
        points.write.partitionBy("valid").parquet(f"{folder}/points")
        points = spark.read.schema(points.schema).parquet(f"{folder}/points")
        points.filter("not valid").drop("valid").write.parquet(f"{folder}/rejected_points")
        ds.prefix_locations(points).write.parquet(f"{folder}/locations")
        locations = spark.read.parquet(f"{folder}/locations")
        ds.order_distances(materialized_features(spark, tables_dir), t.customers, t.sellers, locations).write.parquet(f"{folder}/distances")

    build_once(spark, path, "distances/_SUCCESS", write)
    return path


def build_order_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres between the seller and the customer of every delivered order."""
    return spark.read.parquet(f"{distance_tables(spark, tables_dir)}/distances")


def slow_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State pairs whose deliveries take longer than their distance explains."""
    return ds.slow_routes(materialized_features(spark, tables_dir), build_order_distances(spark, tables_dir))
