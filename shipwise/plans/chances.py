"""Jobs that pick orders for support: the chance of a late arrival and of a bad review.

Each saves its model under the shared work folder: the regression in
``chance``, and the fitted preparation (vocabularies, medians and scaler) in
``state``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import preprocessing as pp
from shipwise.operators.chance import fit_chance, with_chance
from shipwise.plans.modelling import prepared_set
from shipwise.plans.operations import stored_facts
from shipwise.plans.store import replace_with, written
from shipwise.session import fresh_dir, work_root

#: What is known of an order at its delivery, from the order facts.
REVIEW_INPUTS = [
    "delivery_days",
    "estimated_days",
    "delay_days",
    "days_late",
    "late",
    "revenue",
    "freight",
    "n_items",
    "payment_value",
    "max_installments",
    "n_payments",
]


def _save(spark: SparkSession, name: str, model: LogisticRegressionModel, state: pp.PreparedState) -> None:
    aside = fresh_dir(spark, name)
    model.write().save(f"{aside}/chance")
    pp.save_state(spark, state, f"{aside}/state")
    replace_with(spark, aside, f"{work_root(spark)}/shipwise/models/{name}")


def train_late_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and saves a model for late arrivals; returns the chance for each
    test order. Seller history is taken as it stood at each approval, so every
    input is known when the order is approved."""
    rows, state, _ = prepared_set(spark, tables_dir, history="approval", target="is_late")
    model = fit_chance(rows, "is_late")
    _save(spark, "late-risk", model, state)
    return with_chance(rows.filter("split = 'test'"), model, "late_probability").select("order_id", "is_late", "late_probability")


def predict_bad_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and saves a model for bad reviews; returns the chance for test
    orders and for orders without a review yet."""
    late = F.greatest(F.col("delay_days"), F.lit(0.0))
    facts = stored_facts(spark, tables_dir).withColumn("late", F.col("is_late").cast("int")).withColumn("days_late", F.least(late, F.lit(10.0)))
    facts = facts.select("order_id", F.when(F.col("review_score").isNotNull(), F.col("bad_review")).alias("bad_review"), *REVIEW_INPUTS)
    reviewed = pp.split_assignment(facts.filter("bad_review is not null"))
    rows = written(reviewed.unionByName(facts.filter("bad_review is null").withColumn("split", F.lit("unreviewed"))), "review-inputs")

    state = pp.PreparedState(features=REVIEW_INPUTS)
    train = rows.filter("split = 'train'")
    medians = pp.medians_dict(pp.split_medians(train, REVIEW_INPUTS, by=None).collect(), by=None)
    # An input without any value tells nothing.
    state.split_medians = {"train": {name: 0.0 if median is None else median for name, median in medians.items()}}
    rows = pp.impute(rows, REVIEW_INPUTS, state.train_medians, by=None)
    state.means, state.stds, state.scales = pp.fit_scaler(rows.filter("split = 'train'"), REVIEW_INPUTS)
    rows = written(rows.select("order_id", "split", "bad_review", pp.scaled_array(REVIEW_INPUTS, state.means, state.scales).alias("features")), "review-features")
    model = fit_chance(rows, "bad_review")
    _save(spark, "bad-reviews", model, state)
    asked = rows.filter("split in ('test', 'unreviewed')")
    return with_chance(asked, model, "bad_review_probability").select("order_id", "bad_review", "bad_review_probability")
