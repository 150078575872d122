"""Silver and gold tables against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.plans import gold, silver
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

SILVER_ORACLES = {
    "customers": silver.CLEAN_CUSTOMERS_SQL,
    "geolocation": silver.CLEAN_GEOLOCATION_SQL,
    "orders": silver.CLEAN_ORDERS_SQL,
    "order_items": silver.CLEAN_ORDER_ITEMS_SQL,
    "payments": silver.CLEAN_PAYMENTS_SQL,
    "reviews": silver.CLEAN_REVIEWS_SQL,
    "sellers": silver.CLEAN_SELLERS_SQL,
    "products": silver.CLEAN_PRODUCTS_SQL,
}


@pytest.mark.parametrize("name", list(SILVER_ORACLES))
def test_silver_matches_oracle(spark, dataset, name):
    folder, con = dataset
    df = silver.silver_of(spark, folder).table(name)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, SILVER_ORACLES[name], df.columns), name)


def test_dim_date_matches_oracle(spark, dataset):
    folder, con = dataset
    df = gold.gold_of(spark, folder).dim_date
    sql = gold.DIM_DATE_SQL.format(orders=silver.CLEAN_ORDERS_SQL)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, df.columns), "dim_date")


@pytest.mark.parametrize("fanout", [False, True])
def test_order_metrics_match_oracle(spark, dataset, fanout):
    folder, con = dataset
    g = gold.gold_of(spark, folder)
    df = g.order_metrics_fanout if fanout else g.order_metrics
    total = "p.total * o.order_rows * greatest(coalesce(r.review_rows, 0), 1)" if fanout else "p.total"
    sql = gold.ORDER_METRICS_SQL.format(
        orders=silver.CLEAN_ORDERS_SQL,
        payments=silver.CLEAN_PAYMENTS_SQL,
        reviews=silver.CLEAN_REVIEWS_SQL,
        total_expr=total,
    )
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, df.columns), "order_metrics")


def test_fact_sales_rows_and_unique_keys(spark, dataset):
    folder, con = dataset
    fact = gold.gold_of(spark, folder).fact_sales
    metrics_sql = gold.ORDER_METRICS_SQL.format(
        orders=silver.CLEAN_ORDERS_SQL, payments=silver.CLEAN_PAYMENTS_SQL,
        reviews=silver.CLEAN_REVIEWS_SQL, total_expr="p.total",
    )
    dates_sql = gold.DIM_DATE_SQL.format(orders=silver.CLEAN_ORDERS_SQL)
    sql = f"""
    SELECT i.order_id, m.customer_id AS customer_key, i.product_id AS product_key,
           i.seller_id AS seller_key, d.date_key, m.order_purchase_timestamp,
           m.order_delivered_customer_date, m.delivered_date, m.estimated_date,
           i.price AS item_price, i.freight_value AS item_freight_value,
           m.total_order_value, m.avg_review_score, m.payment_types
    FROM ({silver.CLEAN_ORDER_ITEMS_SQL}) i JOIN ({metrics_sql}) m ON i.order_id = m.order_id
    LEFT JOIN ({dates_sql}) d ON m.order_date = d.full_date
    """
    cols = [c for c in fact.columns if c != "fact_key"]
    assert_same_rows(rows_of_spark(fact, cols), rows_of_duck(con, sql, cols), "fact_sales")
    stats = fact.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("fact_key").alias("k")).first()
    assert stats["n"] == stats["k"]
    assert fact.where(F.col("fact_key").isNull()).count() == 0


def test_dimensions_join_the_same_lookup(spark, dataset):
    folder, con = dataset
    g = gold.gold_of(spark, folder)
    lookup_sql = gold.GEO_LOOKUP_SQL_TEMPLATE.format(geo=silver.CLEAN_GEOLOCATION_SQL)
    assert_same_rows(
        rows_of_spark(g.geo_lookup), rows_of_duck(con, lookup_sql, g.geo_lookup.columns), "geo_lookup"
    )
    customers_sql = f"""
    SELECT c.customer_id AS customer_key, c.customer_id AS customer_id_original,
           c.customer_unique_id, c.zip_code, c.city AS customer_city, c.state AS customer_state,
           g.latitude, g.longitude, g.geo_city, g.geo_state
    FROM ({silver.CLEAN_CUSTOMERS_SQL}) c LEFT JOIN ({lookup_sql}) g ON c.zip_code = g.zip_prefix
    """
    df = g.dim_customers
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, customers_sql, df.columns), "dim_customers")
    sellers_sql = f"""
    SELECT s.seller_id AS seller_key, s.seller_id AS seller_id_original, s.zip_code, s.city, s.state,
           g.latitude, g.longitude
    FROM ({silver.CLEAN_SELLERS_SQL}) s LEFT JOIN ({lookup_sql}) g ON s.zip_code = g.zip_prefix
    """
    df = g.dim_sellers
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sellers_sql, df.columns), "dim_sellers")


def test_key_checks_find_planted_violations(spark):
    from tests.conftest import data_dir

    folder = data_dir("odd")
    pk = gold.check_primary_keys_query(spark, folder)
    fk = gold.check_foreign_keys_query(spark, folder)
    tables = {r["table_name"] for r in pk.select("table_name").distinct().collect()}
    assert "dim_products" in tables and "fact_sales" not in tables
    assert fk.where(F.col("key_value").isNull()).count() == 0
    assert fk.where(F.col("fk_column") == "customer_key").count() > 0
