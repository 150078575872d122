"""Geographic and data-quality jobs: brute force, SQL and balance checks."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from starling.plans import quality, silver
from starling.schemas import RAW_SCHEMAS, SILVER_SOURCES
from starling.session import Tables
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


ORPHAN_SQL = """
SELECT 'raw_order_items.order_id' AS relation, count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_keys
FROM raw_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'raw_orders.customer_id', count(*), count(DISTINCT customer_id) FROM raw_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'raw_order_items.seller_id', count(*), count(DISTINCT seller_id) FROM raw_order_items
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL)
"""


def test_orphan_report_matches_oracle(spark, dataset):
    folder, con = dataset
    df = quality.raw_orphan_report_query(spark, folder).where(
        F.col("relation").isin("raw_order_items.order_id", "raw_orders.customer_id", "raw_order_items.seller_id")
    )
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, ORPHAN_SQL, df.columns), "orphans")


def test_quarantine_balances_kept_rows(spark, dataset):
    folder, _ = dataset
    raw = Tables(spark, folder)
    counts = {(r["table_name"]): r["n"] for r in quality.quarantine_counts(quality.rejected_rows(raw))
              .groupBy("table_name").agg(F.sum("rejected_rows").alias("n")).collect()}
    s = silver.Silver(raw)
    for table in ("customers", "geolocation", "orders", "order_items", "payments", "reviews", "sellers"):
        kept = s.table(table).count()
        assert kept + counts.get(table, 0) == raw[SILVER_SOURCES[table]].count(), table


def test_quarantine_keeps_rows_as_delivered(spark):
    raw = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    # made-up customers: one with a prefix that is no number, and one delivered three times in two spellings
    rows = [("c1", "u1", "12a", "rio", "rj"), ("c2", "u2", "77", "rio", "rj"), ("c2", "u2", "77", "rio", "rj"),
            ("c2", "u2", "077", "RIO", "rj")]
    raw["raw_customers"] = spark.createDataFrame(rows, RAW_SCHEMAS["raw_customers"])
    got = {(r["reason"], json.loads(r["row"])["customer_zip_code_prefix"], r["copies"])
           for r in quality.rejected_rows(raw).collect()}
    assert got == {("incomplete", "12a", 1), ("duplicate_key", "77", 2)}


PROFILE_SQL = """
SELECT 'raw_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS row_count,
       count(*) - count(review_comment_message) AS null_count,
       count(DISTINCT review_comment_message) AS distinct_values,
       max(length(review_comment_message)) AS max_length
FROM raw_reviews
"""


def test_column_profile_matches_oracle(spark, dataset):
    folder, con = dataset
    df = quality.column_profile_query(spark, folder).where(
        (F.col("table_name") == "raw_reviews") & (F.col("column_name") == "review_comment_message")
    )
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, PROFILE_SQL, df.columns), "profile")


@pytest.mark.parametrize("name", ["payment_reconciliation", "duplicate_rows_report", "validate_raw_inputs",
                                  "category_translation_coverage"])
def test_quality_reports_run(spark, dataset, name):
    folder, _ = dataset
    df = getattr(quality, name + "_query")(spark, folder)
    assert df.count() > 0
