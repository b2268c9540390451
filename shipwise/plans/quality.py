"""Jobs that watch the data: links between the raw tables, complaints, and drift of scoring requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import complaints, drift, table_links
from shipwise.operators import features as ft
from shipwise.operators import preprocessing as pp
from shipwise.functions.requests import with_validation
from shipwise.operators.scoring import distinct_requests
from shipwise.plans.modelling import materialized_features
from shipwise.plans.store import write_tables, written
from shipwise.session import fresh_dir
from shipwise.sources.tables import Tables


def audit_table_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks every link between the raw tables. Rows that point nowhere are
    written for repair, one table per link, to ``out_dir``."""
    t = Tables(spark, tables_dir)
    sides = [(link, t.get(link.child), t.get(link.parent)) for link in table_links.LINKS]
    write_tables(spark, {link.name: table_links.orphan_rows(link, *tables) for link, *tables in sides}, out_dir or fresh_dir(spark, "orphan_rows"))
    return reduce(DataFrame.unionByName, (table_links.link_summary(link, *tables) for link, *tables in sides))


def complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more frequent each word is in bad reviews than in others."""
    return complaints.complaint_terms(Tables(spark, tables_dir).order_reviews)


def request_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model input, how far requests differ from the orders the model learned from."""
    features = materialized_features(spark, tables_dir)
    orders = pp.encode_all(features, pp.fit_vocabularies(features, list(ft.CATEGORICALS)))
    orders = orders.select(F.array(*(F.col(c).cast("double") for c in ft.FEATURES)).alias("values"))
    requests = with_validation(distinct_requests(Tables(spark, tables_dir).score_requests))
    sets = {"order": orders, "request": requests.filter("valid").select(F.col("inputs").alias("values"))}
    return drift.drift(written(drift.value_counts(sets, ft.FEATURES), "drift-counts"), "order", "request", ft.FEATURES)
