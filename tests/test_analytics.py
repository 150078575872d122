"""Analytic reports and the conformed layer against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.plans import analytics as A
from starling.plans import conformed as C
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

ORACLES = {
    "orders_latest_state": (C.orders_latest_state_query, C.latest_state_sql()),
    "sales_lines": (C.sales_lines_query, C.sales_lines_sql()),
    "monthly_revenue_by_category": (A.monthly_revenue_by_category_query, A.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "category_freight_share": (A.category_freight_share_query, A.CATEGORY_FREIGHT_SHARE_SQL),
    "delivery_performance_by_state": (A.delivery_performance_by_state_query, A.DELIVERY_PERFORMANCE_BY_STATE_SQL),
    "seller_scorecard": (A.seller_scorecard_query, A.SELLER_SCORECARD_SQL),
    "customer_rfm": (A.customer_rfm_query, A.CUSTOMER_RFM_SQL),
    "repeat_purchase_cohorts": (A.repeat_purchase_cohorts_query, A.REPEAT_PURCHASE_COHORTS_SQL),
    "top_products_per_category": (A.top_products_per_category_query, A.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "payment_mix_by_month": (A.payment_mix_by_month_query, A.PAYMENT_MIX_BY_MONTH_SQL),
    "revenue_rollup_state_category": (A.revenue_rollup_state_category_query, A.REVENUE_ROLLUP_STATE_CATEGORY_SQL),
    "basket_size_distribution": (A.basket_size_distribution_query, A.BASKET_SIZE_DISTRIBUTION_SQL),
    "order_status_funnel_by_month": (A.order_status_funnel_by_month_query, A.ORDER_STATUS_FUNNEL_BY_MONTH_SQL),
    "purchase_gap_days": (A.purchase_gap_days_query, A.PURCHASE_GAP_DAYS_SQL),
    "running_revenue_by_day": (A.running_revenue_by_day_query, A.RUNNING_REVENUE_BY_DAY_SQL),
    "moving_avg_orders_7d": (A.moving_avg_orders_7d_query, A.MOVING_AVG_ORDERS_7D_SQL),
    "seller_late_rank": (A.seller_late_rank_query, A.SELLER_LATE_RANK_SQL),
    "state_to_state_flows": (A.state_to_state_flows_query, A.STATE_TO_STATE_FLOWS_SQL),
    "freight_ratio_outliers": (A.freight_ratio_outliers_query, A.FREIGHT_RATIO_OUTLIERS_SQL),
    "review_answer_latency": (A.review_answer_latency_query, A.REVIEW_ANSWER_LATENCY_SQL),
    "first_order_per_buyer": (A.first_order_per_buyer_query, A.FIRST_ORDER_PER_BUYER_SQL),
    "order_value_anomalies": (A.order_value_anomalies_query, A.ORDER_VALUE_ANOMALIES_SQL),
    "order_lifecycle_durations": (A.order_lifecycle_durations_query, A.ORDER_LIFECYCLE_DURATIONS_SQL),
    "seller_review_trend": (A.seller_review_trend_query, A.SELLER_REVIEW_TREND_SQL),
}


@pytest.mark.parametrize("name", list(ORACLES))
def test_report_matches_oracle(spark, dataset, name):
    folder, con = dataset
    query, sql = ORACLES[name]
    df = query(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, df.columns), name)


def test_latest_state_is_order_independent(spark, dataset):
    """Merging captures in two halves equals merging them all at once."""
    folder, _ = dataset
    raw = spark.read.parquet(f"{folder}/raw_orders.parquet")
    captures = C.parse_order_captures(raw)
    a, b = captures.randomSplit([0.5, 0.5], seed=7)
    staged = C.merge_captures(C.merge_captures(a).unionByName(C.merge_captures(b)))
    whole = C.merge_captures(captures)
    assert_same_rows(rows_of_spark(staged), rows_of_spark(whole), "merge")


def test_running_revenue_never_decreases(spark, dataset):
    folder, _ = dataset
    rows = A.running_revenue_by_day_query(spark, folder).orderBy("purchase_date").collect()
    cum = [r["cumulative_revenue"] for r in rows]
    assert all(x <= y + 1e-9 for x, y in zip(cum, cum[1:]))
    total = A.Marketplace(spark, folder).lines.agg(F.sum("price")).first()[0]
    assert abs(cum[-1] - total) < 1e-6 * max(1.0, abs(total))


def test_rollup_levels_add_up(spark, dataset):
    folder, _ = dataset
    df = A.revenue_rollup_state_category_query(spark, folder)
    by_level = {r["level"]: r["lines"] for r in df.groupBy("level").agg(F.sum("lines").alias("lines")).collect()}
    assert by_level[0] == by_level[1] == by_level[2]
