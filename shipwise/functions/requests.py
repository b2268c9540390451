"""Validation of scoring-request bodies as column expressions.

A body must be a JSON object holding the 17 model inputs under their exact
(case-sensitive) names, each a finite number; a string that spells a decimal
number counts as one. Everything is built-in Spark expressions, so the same
checks run unchanged in batch jobs and in streaming queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.operators.features import FEATURES

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

BODY_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType(), True) for f in FEATURES]))

_AS_VALUE = T.StructType([T.StructField("body", T.StringType(), True)])

# Per input: (lower bound or None, upper bound or None, must be whole).
RULES: dict[str, tuple[float | None, float | None, bool]] = {
    "estimated_days": (None, None, False),
    "approval_delay_hours": (None, None, False),
    "purchase_weekday": (0, 6, True),
    "purchase_hour": (0, 23, True),
    "purchase_month": (1, 12, True),
    "total_price": (0, None, False),
    "total_freight": (0, None, False),
    "n_items": (1, None, True),
    "n_sellers": (1, None, True),
    "shipping_slack_days": (None, None, False),
    "total_weight_g": (0, None, False),
    "seller_mean_delivery_days": (0, None, False),
    "seller_late_rate": (0, 1, False),
    "same_state": (0, 1, True),
    "category_encoded": (0, None, True),
    "customer_state_code": (0, None, True),
    "seller_state_code": (0, None, True),
}


def parsed_body(body: str | Column = "body") -> Column:
    """The objects in the body, with one text field per input.

    The body is read as the content of an array, so whatever follows the
    first object is parsed too and can't go unnoticed. A body that closes the
    array itself is no value of an object, and gives null."""
    c = F.col(body) if isinstance(body, str) else body
    as_value = F.from_json(F.concat(F.lit('{"body":'), c, F.lit("}")), _AS_VALUE, {"allowSingleQuotes": "false"})
    return F.when(as_value["body"].isNotNull(), _as_content(c))


def _as_content(c: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), c, F.lit("]")), BODY_SCHEMA, {"allowSingleQuotes": "false"})


def body_is_object(parsed: Column, body: Column) -> Column:
    """Whether the body is a single JSON object."""
    return F.coalesce(body.isNotNull() & (F.size(parsed) == 1) & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def input_value(parsed: Column, name: str) -> Column:
    """The input as a double when it is a decimal number, else null."""
    raw = F.get(parsed, F.lit(0))[name]
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))


def value_ok(v: Column, name: str) -> Column:
    """Whether the parsed value ``v`` (a double or null) satisfies the input's
    rule: present, finite, in range and whole where required."""
    lo, hi, whole = RULES[name]
    ok = v.isNotNull() & ~F.isnan(v) & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf")))
    if lo is not None:
        ok = ok & (v >= F.lit(float(lo)))
    if hi is not None:
        ok = ok & (v <= F.lit(float(hi)))
    if whole:
        ok = ok & (v == F.rint(v))
    return F.coalesce(ok, F.lit(False))


def _reasons_from(values: list[Column], is_object: Column) -> Column:
    per_field = F.array_compact(F.array(*[F.when(~value_ok(v, f), F.lit(f)) for v, f in zip(values, FEATURES)]))
    return F.when(is_object, per_field).otherwise(F.array(F.lit("body")))


def reasons(body: str | Column = "body") -> Column:
    """Failing or missing input names in input order; ['body'] when the body
    is not a JSON object; empty exactly when the request is valid."""
    c = F.col(body) if isinstance(body, str) else body
    parsed = parsed_body(c)
    return _reasons_from([input_value(parsed, f) for f in FEATURES], body_is_object(parsed, c))


def with_validation(requests: DataFrame) -> DataFrame:
    """Adds ``reasons``, ``valid`` and the 17 inputs as doubles (``inputs``).

    The body is parsed once and every input is converted once, in their own
    projections, so the checks read plain columns instead of repeating the
    parse and conversion for every rule."""
    cols = requests.columns
    names = [f"_v{i}" for i in range(len(FEATURES))]
    parsed = requests.withColumn("_parsed", parsed_body("body"))
    values = parsed.select(
        *cols,
        body_is_object(F.col("_parsed"), F.col("body")).alias("_is_object"),
        *[input_value(F.col("_parsed"), f).alias(n) for f, n in zip(FEATURES, names)],
    )
    return values.select(
        *cols,
        _reasons_from([F.col(n) for n in names], F.col("_is_object")).alias("reasons"),
        F.array(*[F.col(n) for n in names]).alias("inputs"),
    ).withColumn("valid", F.size("reasons") == 0)
