"""Declared schemas of the raw marketplace exports and typed reads by name.

Every table is read with an explicit schema, so columns are matched by name,
extra columns in the files are never read, and Catalyst can prune and push
filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _D, _TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _D),
        ("freight_value", _D),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _D),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _S),
        ("review_answer_timestamp", _S),
    ),
    "customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_length", _I),
        ("product_description_length", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _D),
        ("product_length_cm", _D),
        ("product_height_cm", _D),
        ("product_width_cm", _D),
    ),
    "category_names": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "score_requests": _schema(
        ("request_id", _S),
        ("sent_at", _TS),
        ("received_at", _TS),
        ("body", _S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Survey points that place zip prefixes on the map. Only the distance jobs need them.
GEOLOCATION = _schema(
    ("geolocation_id", _S),
    ("geolocation_zip_code_prefix", _S),
    ("geolocation_lat", _D),
    ("geolocation_lng", _D),
    ("geolocation_city", _S),
    ("geolocation_state", _S),
)
_ALL_SCHEMAS = SCHEMAS | {"geolocation": GEOLOCATION}


def table_path(tables_dir: str, name: str, fmt: str = "parquet", files: dict[str, str] | None = None) -> str:
    """Path of one table: ``<dir>/<name>.<fmt>`` unless ``files`` names it."""
    file = (files or {}).get(name, f"{name}.{fmt}")
    return f"{tables_dir.rstrip('/')}/{file}"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headered CSV export read by column name, not position.

    Every field is read as text (quoted fields may span lines and double their
    quotes), then the declared columns are picked by header name and cast; an
    empty or malformed value becomes null instead of failing the job, and a
    declared column missing from the file is null. Such files cannot be split,
    so this is for exports; convert them once with the loader.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            text = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
            cols.append((text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_table(
    spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet", files: dict[str, str] | None = None
) -> DataFrame:
    """One raw table, typed by its declared schema and read by column name.

    ``fmt`` is 'parquet' (the default) or 'csv' for headered CSV exports;
    ``files`` maps table names to file names that differ from ``<name>.<fmt>``.
    """
    path = table_path(tables_dir, name, fmt, files)
    if fmt == "csv":
        return read_csv_table(spark, path, _ALL_SCHEMAS[name])
    return spark.read.schema(_ALL_SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy, typed access to the raw tables of one folder.

    ``Tables(spark, dir).order_items`` reads ``dir/order_items.parquet`` with
    its declared schema. Nothing is read until a query runs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in _ALL_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
