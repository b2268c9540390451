"""Models for late arrivals, bad reviews and promises: splits, saved state and what they must beat."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from shipwise.functions.stats import order_statistic
from shipwise.operators.chance import fit_chance, log_loss, with_chance
from shipwise.operators.preprocessing import load_state
from shipwise.plans import chances, delivery_model
from shipwise.plans.operations import stored_facts
from shipwise.session import work_root


def rows_with_signal(spark, useful: bool):
    """Made-up rows: the first input decides, or nothing does."""
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        x = rng.gauss(0, 1)
        rows.append((["train", "validation", "test"][i % 3], [x, rng.gauss(0, 1)], int(rng.random() < (0.7 if useful and x > 1 else 0.1))))
    return spark.createDataFrame(rows, "split string, features array<double>, late int")


@pytest.mark.parametrize("useful", [True, False])
def test_chance_beats_the_rate_if_inputs_tell(spark, useful):
    rows = rows_with_signal(spark, useful)
    rate = rows.filter("split = 'train'").agg(F.avg("late")).first()[0]
    test = with_chance(rows.filter("split = 'test'"), fit_chance(rows, "late"), "chance")
    model, constant = test.agg(F.avg(log_loss("late", F.col("chance"))), F.avg(log_loss("late", F.lit(rate)))).first()
    assert model < constant - 0.05 if useful else model < constant + 0.005


def test_one_outcome_only(spark):
    rows = rows_with_signal(spark, True).withColumn("late", F.lit(0))
    found = with_chance(rows, fit_chance(rows, "late"), "chance").agg(F.min("chance"), F.max("chance")).first()
    assert 0 <= found[0] <= found[1] < 0.01


def test_bad_review_rows_and_saved_model(spark, sf01):
    found = chances.predict_bad_reviews(spark, sf01)
    facts = stored_facts(spark, sf01)
    reviewed = facts.filter("review_score is not null").count()
    counts = found.agg(F.count("bad_review"), F.count_if(F.col("bad_review").isNull()), F.min("bad_review_probability"), F.max("bad_review_probability")).first()
    assert counts[0] == reviewed - int(0.6 * reviewed + 1e-9) - int(0.2 * reviewed + 1e-9)
    assert counts[1] == facts.count() - reviewed
    assert 0 <= counts[2] <= counts[3] <= 1
    folder = f"{work_root(spark)}/shipwise/models/bad-reviews"
    assert LogisticRegressionModel.load(f"{folder}/chance").numFeatures == len(load_state(spark, f"{folder}/state").scales)


def test_late_risk_covers_the_test_orders(spark, sf01):
    found = chances.train_late_risk_model(spark, sf01).agg(F.count(F.lit(1)), F.min("late_probability"), F.max("late_probability")).first()
    assert found[0] > 0 and 0 <= found[1] <= found[2] <= 1


def test_buffer_is_the_smallest_that_holds(spark):
    rng = random.Random(8)
    for late in (0.0, 0.1, 0.6, 1.0):
        rows = [(a := rng.uniform(1, 30), a + (-1 if rng.random() < late else 1) * rng.random(), rng.uniform(5, 20)) for _ in range(200)]
        buffer = delivery_model.promise_buffer(spark.createDataFrame(rows, "actual_days double, estimated_days double, predicted_days double"))
        allowed = sum(actual > promised for actual, promised, _ in rows)
        broken = lambda more: sum(actual > predicted + more for actual, _, predicted in rows)
        assert broken(buffer) <= allowed
        assert buffer == 0 or broken(buffer - 1e-6) > allowed


def test_order_statistic_of_many_values(spark):
    values = [random.Random(1).choice([i, 7]) for i in range(3000)] + [None]
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    ordered = sorted(v for v in values if v is not None)
    for rank in (0, 1, 1500, 2998, 2999):
        assert order_statistic(df, "v", rank, few=20) == ordered[rank]


def test_no_promise_without_a_model(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        delivery_model.set_delivery_promises(spark, str(tmp_path))
