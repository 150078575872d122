"""Price changes: each sale against the product's last earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.sequence import previous_in_group
from starling.plans.conformed import Conformed, sales_lines_sql
from starling.session import Tables


def sale_price_changes(lines: DataFrame) -> DataFrame:
    """Add previous_ts, previous_price and price_change to the sales lines.

    Lines sold at the same time are not earlier than one another.  Of several lines at the
    latest earlier time, the one with the greatest order_id, then order_item_id counts.
    Each time of sale is reduced to that line before times are put in order, month by
    month, so a product that holds much of all sales is spread over many tasks.
    """
    dated = lines.where("product_id IS NOT NULL AND purchase_ts IS NOT NULL")
    last = F.max(F.struct("order_id", "order_item_id", "price"))["price"].alias("price")
    moments = dated.groupBy("product_id", "purchase_ts").agg(last)
    before = previous_in_group(moments, ["product_id"], ["purchase_ts"], ["purchase_ts", "price"], F.trunc("purchase_ts", "month"))
    before = before.select("product_id", "purchase_ts", F.col("prev_purchase_ts").alias("previous_ts"), F.col("prev_price").alias("previous_price"))
    return lines.join(before, ["product_id", "purchase_ts"], "left").select(
        "order_id", "order_item_id", "product_id", "purchase_ts", "price", "previous_ts", "previous_price",
        (F.col("price") - F.col("previous_price")).alias("price_change"),
    )


def sale_price_changes_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return sale_price_changes(Conformed(Tables(spark, raw_root)).lines)


SALE_PRICE_CHANGES_SQL = f"""
WITH lines AS ({sales_lines_sql()}), moments AS (
  SELECT product_id, purchase_ts, price FROM lines WHERE product_id IS NOT NULL AND purchase_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, purchase_ts ORDER BY order_id DESC, order_item_id DESC) = 1
), before AS (
  SELECT product_id, purchase_ts, lag(purchase_ts) OVER sales AS previous_ts, lag(price) OVER sales AS previous_price
  FROM moments WINDOW sales AS (PARTITION BY product_id ORDER BY purchase_ts)
)
SELECT l.order_id, l.order_item_id, l.product_id, l.purchase_ts, l.price, b.previous_ts, b.previous_price,
       l.price - b.previous_price AS price_change
FROM lines l LEFT JOIN before b ON l.product_id = b.product_id AND l.purchase_ts = b.purchase_ts
"""
