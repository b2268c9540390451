"""Typed-table loader: reads every raw table by name with its declared schema,
parses review date text, sets rule-breaking rows aside and writes one typed
table per source table.

Rows are never de-duplicated or trimmed. A row breaking a rule goes to
``_quarantine/<table>`` with the names of the rules it broke, instead of the
typed table. Each table is a single narrow pass (scan, parse, flag, write).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.functions.timing import date_unparsed, parse_review_date
from shipwise.sources.tables import SCHEMAS, read_table

REVIEW_DATE_COLUMNS = ("review_creation_date", "review_answer_timestamp")


def _breaks(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, condition that breaks it) for one table."""
    if table == "order_items":
        return [
            ("order_item_id_below_1", F.col("order_item_id") < 1),
            ("negative_price", F.col("price") < 0),
            ("negative_freight_value", F.col("freight_value") < 0),
        ]
    if table == "order_payments":
        return [
            ("payment_sequential_below_1", F.col("payment_sequential") < 1),
            ("negative_payment_value", F.col("payment_value") < 0),
        ]
    if table == "order_reviews":
        return [("review_score_outside_1_5", ~F.col("review_score").between(1, 5))]
    return []


def typed_table(df: DataFrame, table: str) -> DataFrame:
    """The table with review dates parsed and a ``broken_rules`` array."""
    if table == "order_reviews":
        for c in REVIEW_DATE_COLUMNS:
            df = df.withColumn(c, parse_review_date(c))
    checks = rules(table)
    if checks:
        broken = F.array_compact(F.array(*[F.when(_breaks(cond), F.lit(name)) for name, cond in checks]))
    else:
        broken = F.array().cast("array<string>")
    return df.withColumn("broken_rules", broken)


def load_table(
    spark: SparkSession, tables_dir: str, table: str, out_dir: str, fmt: str = "parquet", files: dict | None = None
) -> tuple:
    """Writes one typed table and its quarantine; returns the summary row.

    Each output is one scan of the source with the rules evaluated inline;
    nothing is cached, so a lost executor only re-reads its own split. Every
    row lands in exactly one output, so the counts come from the written
    files' metadata."""
    raw = read_table(spark, tables_dir, table, fmt, files)
    flagged = typed_table(raw, table)
    ok = F.size("broken_rules") == 0
    typed_path, quarantine_path = f"{out_dir}/{table}.parquet", f"{out_dir}/_quarantine/{table}"
    flagged.filter(ok).drop("broken_rules").write.parquet(typed_path)
    flagged.filter(~ok).write.parquet(quarantine_path)
    written = spark.read.parquet(typed_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    unparsed = 0
    if table == "order_reviews":
        total = sum(date_unparsed(c) for c in REVIEW_DATE_COLUMNS)
        unparsed = raw.agg(F.coalesce(F.sum(total), F.lit(0)).alias("u")).collect()[0]["u"]
    return (table, written + quarantined, written, quarantined, int(unparsed))


def load_source_tables(
    spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet", files: dict | None = None
) -> DataFrame:
    """Loads all nine raw tables (Parquet, or headered CSV exports with
    ``fmt='csv'``) into typed Parquet tables ``<out_dir>/<table>.parquet``,
    which every job can then read as its tables folder."""
    from concurrent.futures import ThreadPoolExecutor

    # The tables are independent: load several at once as concurrent jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(lambda t: load_table(spark, tables_dir, t, out_dir, fmt, files), SCHEMAS))
    return spark.createDataFrame(
        rows, "table string, rows_read bigint, rows_written bigint, rows_quarantined bigint, dates_unparsed bigint"
    )


# Reference SQL (DuckDB) for the loader's summary.
LOAD_SUMMARY_SQL = """
WITH r AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE review_score < 1 OR review_score > 5) AS q,
         sum(CASE WHEN review_creation_date IS NOT NULL AND review_creation_date <> ''
                   AND try_strptime(CASE WHEN regexp_full_match(review_creation_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                                         THEN review_creation_date END, '%Y-%m-%d %H:%M:%S') IS NULL THEN 1 ELSE 0 END)
       + sum(CASE WHEN review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> ''
                   AND try_strptime(CASE WHEN regexp_full_match(review_answer_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                                         THEN review_answer_timestamp END, '%Y-%m-%d %H:%M:%S') IS NULL THEN 1 ELSE 0 END) AS u
  FROM order_reviews
)
SELECT 'shop_orders' AS "table", count(*) AS rows_read, count(*) AS rows_written, 0::BIGINT AS rows_quarantined,
       0::BIGINT AS dates_unparsed FROM shop_orders
UNION ALL
SELECT 'order_items', count(*), count(*) - count(*) FILTER (WHERE order_item_id < 1 OR price < 0 OR freight_value < 0),
       count(*) FILTER (WHERE order_item_id < 1 OR price < 0 OR freight_value < 0), 0 FROM order_items
UNION ALL
SELECT 'order_payments', count(*), count(*) - count(*) FILTER (WHERE payment_sequential < 1 OR payment_value < 0),
       count(*) FILTER (WHERE payment_sequential < 1 OR payment_value < 0), 0 FROM order_payments
UNION ALL
SELECT 'order_reviews', n, n - q, q, u FROM r
UNION ALL SELECT 'customers', count(*), count(*), 0, 0 FROM customers
UNION ALL SELECT 'sellers', count(*), count(*), 0, 0 FROM sellers
UNION ALL SELECT 'products', count(*), count(*), 0, 0 FROM products
UNION ALL SELECT 'category_names', count(*), count(*), 0, 0 FROM category_names
UNION ALL SELECT 'score_requests', count(*), count(*), 0, 0 FROM score_requests
"""
