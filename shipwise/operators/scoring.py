"""Scoring requests: validation results, reject counts, arrival lag and
batch scoring with a saved network.

Requests repeat only as identical deliveries, so one copy per ``request_id``
is kept by a keyed de-duplication (a shuffle on ``request_id``, which is
unique per request and so never skewed). Scoring is a narrow projection:
the saved scaler as column arithmetic, then one Arrow-batched call of the
network per batch of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.requests import with_validation
from shipwise.functions.timing import hours_between
from shipwise.operators import regressor as rg


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request. Rows sharing a request_id are identical copies, so
    whole-row distinct keeps exactly one, as a hash aggregation."""
    return requests.distinct()


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request with its validity and failing inputs."""
    return with_validation(distinct_requests(requests)).select("request_id", "valid", "reasons")


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """Invalid requests per failing input, plus 'any' for all invalid ones.
    Input rows are one per request and a reason appears once per request, so
    plain counts are distinct-request counts; one pass, one shuffle."""
    tagged = F.when(F.col("valid"), F.col("reasons")).otherwise(F.concat(F.col("reasons"), F.array(F.lit("any"))))
    return (
        validated.select(F.explode(tagged).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def late_flag(hours: float = 1.0):
    return hours_between("sent_at", "received_at") > F.lit(hours)


def request_arrival_lag(requests: DataFrame) -> DataFrame:
    """Per day of receipt: requests, missing send times, late arrivals and the
    largest lag in hours."""
    return (
        distinct_requests(requests)
        .withColumn("lag_hours", hours_between("sent_at", "received_at"))
        .groupBy(F.to_date("received_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(F.col("sent_at").isNull()).alias("n_no_sent_at"),
            F.count_if(F.col("lag_hours") > 1.0).alias("n_late"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
    )


def score_valid(validated: DataFrame, model: rg.NetworkModel, k: int = 5) -> DataFrame:
    """Scores validated rows (with ``inputs``): clamped prediction and the
    ``k`` strongest signed contributions, both to 4 decimals."""
    st = model.state
    scaled = F.array(*[(F.col("inputs")[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(st.means, st.scales))])
    explained = validated.withColumn("_e", rg.explain_column(model, scaled, k))
    return explained.select(
        "request_id",
        F.round(rg.clamp(F.col("_e.raw"), model), 4).alias("prediction_delivery_days"),
        rg.named_contributions(F.col("_e"), model).alias("top_contributing_features"),
        F.lit(model.name).alias("model_name"),
    )


def validated_for_scoring(requests: DataFrame) -> DataFrame:
    """De-duplicated requests with ``valid``, ``reasons`` and ``inputs``.

    Materialise this (write it, or persist a micro-batch) before splitting it
    with :func:`split_scored`: a filter on ``valid`` over the unmaterialised
    expression would be pushed down and re-evaluate the whole body check
    inside the scan for every rule it references."""
    return with_validation(requests).select("request_id", "received_at", "body", "reasons", "valid", "inputs")


def split_scored(validated: DataFrame, model: rg.NetworkModel) -> tuple[DataFrame, DataFrame]:
    """(predictions, rejects) from materialised :func:`validated_for_scoring` rows."""
    predictions = score_valid(validated.filter(F.col("valid")), model)
    rejects = validated.filter(~F.col("valid")).select("request_id", "received_at", "body", "reasons")
    return predictions, rejects


# Reference SQL (DuckDB) for the request summaries that need no parsing.
REQUEST_ARRIVAL_LAG_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
l AS (SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 3600e6 AS lag_hours FROM r)
SELECT received_at::DATE AS day, count(*) AS n_requests, count(*) FILTER (WHERE sent_at IS NULL) AS n_no_sent_at,
       count(*) FILTER (WHERE lag_hours > 1.0) AS n_late, max(lag_hours) AS max_lag_hours
FROM l GROUP BY day
"""

DISTINCT_REQUESTS_SQL = """
SELECT DISTINCT ON (request_id) request_id, sent_at, received_at, body FROM score_requests
"""
