"""Whether the raw tables fit together: links that point nowhere, and rows nothing points to.

Both sides of a link are reduced to one row per value before they meet, so a
value that half of all rows share is one row in the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Link:
    """A column of ``child`` that names rows of ``parent``."""

    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}-{self.parent}"


LINKS = [
    Link("order_items", "order_id", "shop_orders", "order_id"),
    Link("order_payments", "order_id", "shop_orders", "order_id"),
    Link("order_reviews", "order_id", "shop_orders", "order_id"),
    Link("shop_orders", "customer_id", "customers", "customer_id"),
    Link("order_items", "product_id", "products", "product_id"),
    Link("order_items", "seller_id", "sellers", "seller_id"),
    Link("products", "product_category_name", "category_names", "product_category_name"),
    Link("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    Link("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def link_summary(link: Link, child: DataFrame, parent: DataFrame) -> DataFrame:
    """One row: rows of the child, those without a value, those whose value the
    parent lacks (and how many such values), and parent values never named."""
    named = child.groupBy(F.col(link.column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = parent.select(F.col(link.parent_column).alias("value"), F.lit(True).alias("known")).filter("value is not null").distinct()
    both = named.join(known, "value", "full")
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return both.agg(
        rows(F.lit(True)).alias("n_rows"),
        rows(F.col("value").isNull()).alias("null_rows"),
        rows(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
        F.count_if(F.col("n").isNull()).alias("unused_values"),
    ).select(F.lit(link.child).alias("child"), F.lit(link.parent).alias("parent"), "*")


def orphan_rows(link: Link, child: DataFrame, parent: DataFrame) -> DataFrame:
    """The whole child rows whose value the parent lacks, with the link they break."""
    missing = child.filter(F.col(link.column).isNotNull()).join(
        parent.select(F.col(link.parent_column).alias(link.column)).distinct(), link.column, "left_anti"
    )
    return missing.select(F.lit(link.column).alias("broken_link"), F.lit(link.parent).alias("missing_in"), *child.columns)


# Reference SQL (DuckDB).
TABLE_LINKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{k.child}' AS child, '{k.parent}' AS parent, count(*) AS n_rows, count(*) - count({k.column}) AS null_rows,
  count({k.column}) FILTER (WHERE {k.column} NOT IN (SELECT {k.parent_column} FROM {k.parent} WHERE {k.parent_column} IS NOT NULL)) AS orphan_rows,
  count(DISTINCT {k.column}) FILTER (WHERE {k.column} NOT IN (SELECT {k.parent_column} FROM {k.parent} WHERE {k.parent_column} IS NOT NULL)) AS orphan_values,
  (SELECT count(DISTINCT {k.parent_column}) FROM {k.parent} WHERE {k.parent_column} NOT IN (SELECT {k.column} FROM {k.child} WHERE {k.column} IS NOT NULL)) AS unused_values
FROM {k.child}"""
    for k in LINKS
)
