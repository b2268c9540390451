"""Model jobs for tables that have no saved model yet.

The jobs themselves only load a saved model and fail without one. Each
function here trains the default model first, unless it is saved already, and
then runs the job of the same name.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shipwise.plans import delivery_model, requests, streams


def _after_training(job: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    @functools.wraps(job)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        delivery_model.trained_model(spark, tables_dir)
        return job(spark, tables_dir)

    return run


evaluate_delivery_model = _after_training(delivery_model.evaluate_delivery_model)
test_metrics = _after_training(delivery_model.test_metrics)
model_error_by_state = _after_training(delivery_model.model_error_by_state)
model_calibration_by_decile = _after_training(delivery_model.model_calibration_by_decile)
score_open_orders = _after_training(delivery_model.score_open_orders)
set_delivery_promises = _after_training(delivery_model.set_delivery_promises)
open_order_risk = _after_training(delivery_model.open_order_risk)
score_request_batch = _after_training(requests.score_request_batch)
score_request_stream = _after_training(streams.score_request_stream)
score_stream_model_switch = _after_training(streams.score_stream_model_switch)
