"""Chances of yes-or-no outcomes, by logistic regression.

Spark fits the model on the train rows for each of a few penalties; the one
with the smallest log loss over the validation rows stays. The last penalty
leaves nothing but the train rows' rate, so inputs that tell nothing do no
harm.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENALTIES = (0.0, 0.01, 0.1, 1e6)
_SMALLEST = 1e-15


def log_loss(label: str, chance: Column) -> Column:
    """What a chance costs once the outcome is known; less is better."""
    safe = F.least(F.greatest(chance, F.lit(_SMALLEST)), F.lit(1 - _SMALLEST))
    return -F.when(F.col(label).cast("int") == 1, F.ln(safe)).otherwise(F.ln(1 - safe))


def with_chance(rows: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    """``rows`` with the chance of a yes, from their ``features``."""
    scored = model.transform(rows.withColumn("_inputs", array_to_vector("features")))
    return scored.select(*rows.columns, vector_to_array("_probability")[1].alias(name))


def fit_chance(rows: DataFrame, label: str, penalties: tuple[float, ...] = PENALTIES) -> LogisticRegressionModel:
    """Fits on the rows whose ``split`` is train, guided by the validation rows.

    ``rows`` is a stored table with standardised ``features``."""
    train = rows.filter("split = 'train'").select(array_to_vector("features").alias("_inputs"), F.col(label).cast("double").alias("_label"))
    validation = rows.filter("split = 'validation'")
    best, least = None, float("inf")
    for penalty in penalties:
        fitting = LogisticRegression(featuresCol="_inputs", labelCol="_label", probabilityCol="_probability", regParam=penalty, standardization=False)
        model = fitting.fit(train)
        loss = with_chance(validation, model, "_chance").agg(F.avg(log_loss(label, F.col("_chance")))).first()[0]
        if best is None or (loss is not None and loss < least):
            best, least = model, float("inf") if loss is None else loss
    return best
