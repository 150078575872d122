"""Conformed order state and sales lines, the base of the analytic jobs.

``orders_latest_state`` merges the several captures an order can have (a stale
``shipped`` capture followed by the ``delivered`` one, exact repeats) into one
row per order.  The choice is a maximum over a total order, so it is
associative and commutative: merging batches in any grouping gives the same
table, which is what lets the streaming upsert reuse the same rule.

``sales_lines`` are the sold units: one row per (order_id, order_item_id) of a
live order, with the order's purchase time and customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import wall_clock_ts
from starling.operators import pick_one
from starling.session import Tables, new_workdir
from starling.sources.keyed import merge_into, read_keyed

# Lifecycle rank of an order status; the furthest capture of an order wins.
STATUS_RANK = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 4,
    "shipped": 5,
    "delivered": 6,
    "canceled": 6,
    "unavailable": 6,
}

LATEST_COLUMNS = (
    "order_id", "customer_id", "order_status",
    "purchase_ts", "approved_at", "carrier_at", "delivered_at", "estimated_at",
)

LATEST_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LATEST_COLUMNS[:3]]
    + [T.StructField(c, T.TimestampNTZType()) for c in LATEST_COLUMNS[3:]]
)

DEAD_STATUSES = ("canceled", "unavailable")


def status_rank(c: Column) -> Column:
    expr = F.lit(0)
    for status, rank in STATUS_RANK.items():
        expr = F.when(c == status, F.lit(rank)).otherwise(expr)
    return expr


def parse_order_captures(raw_orders: DataFrame) -> DataFrame:
    """Raw order captures with parsed timestamps, in the latest-state layout."""
    return raw_orders.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        wall_clock_ts("order_purchase_timestamp").alias("purchase_ts"),
        wall_clock_ts("order_approved_at").alias("approved_at"),
        wall_clock_ts("order_delivered_carrier_date").alias("carrier_at"),
        wall_clock_ts("order_delivered_customer_date").alias("delivered_at"),
        wall_clock_ts("order_estimated_delivery_date").alias("estimated_at"),
    )


def capture_priority() -> list[Column]:
    """Furthest status first, then the most filled-in capture."""
    filled = sum(
        F.col(c).isNotNull().cast("int")
        for c in ("customer_id", "purchase_ts", "approved_at", "carrier_at", "delivered_at", "estimated_at")
    )
    return [status_rank(F.col("order_status")), filled]


def merge_captures(captures: DataFrame) -> DataFrame:
    """One row per order_id: the capture that is largest by priority, then values.

    A partial aggregate, so an order with very many captures is reduced
    map-side before the shuffle.
    """
    return pick_one(captures.select(*LATEST_COLUMNS), ["order_id"], capture_priority(), largest=True)


def orders_latest_state(raw_orders: DataFrame) -> DataFrame:
    return merge_captures(parse_order_captures(raw_orders))


def live_orders(latest: DataFrame) -> DataFrame:
    """Orders with a purchase time that were neither canceled nor unavailable."""
    return latest.where(F.col("purchase_ts").isNotNull() & ~F.col("order_status").isin(*DEAD_STATUSES))


def sales_lines(raw_items: DataFrame, latest: DataFrame) -> DataFrame:
    """Each sold unit once, joined to its live order.

    Repeats of a line collapse to one row, preferring a row with a freight
    value.  The collapse is a partial aggregate on (order_id, order_item_id);
    the join to orders is a shuffle join on order_id that AQE can split when an
    order is skewed.
    """
    items = raw_items.select(
        "order_id",
        F.col("order_item_id").try_cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        F.col("price").try_cast("double").alias("price"),
        F.col("freight_value").try_cast("double").alias("freight_value"),
    ).where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("seller_id").isNotNull() & F.col("price").isNotNull()
    )
    lines = pick_one(items, ["order_id", "order_item_id"], [F.col("freight_value").isNotNull()], largest=True)
    orders = live_orders(latest).select("order_id", "purchase_ts", "customer_id")
    return lines.join(orders, "order_id", "inner").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "purchase_ts",
        "customer_id",
    )


def _desc(cols):
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


ORDERS_LATEST_STATE_SQL = """
WITH c AS (
  SELECT order_id, customer_id, order_status,
         {ts_purchase} AS purchase_ts, {ts_approved} AS approved_at, {ts_carrier} AS carrier_at,
         {ts_delivered} AS delivered_at, {ts_estimated} AS estimated_at
  FROM raw_orders WHERE order_id IS NOT NULL
), r AS (
  SELECT *,
    CASE order_status WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
      WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 WHEN 'canceled' THEN 6
      WHEN 'unavailable' THEN 6 ELSE 0 END AS status_rank,
    (customer_id IS NOT NULL)::INT + (purchase_ts IS NOT NULL)::INT + (approved_at IS NOT NULL)::INT
      + (carrier_at IS NOT NULL)::INT + (delivered_at IS NOT NULL)::INT + (estimated_at IS NOT NULL)::INT AS filled
  FROM c
)
SELECT order_id, customer_id, order_status, purchase_ts, approved_at, carrier_at, delivered_at, estimated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_rank DESC, filled DESC, """ + _desc(
    LATEST_COLUMNS[1:]
) + """) AS rn FROM r) WHERE rn = 1
"""


def latest_state_sql() -> str:
    from starling.plans.silver import ts_sql

    return ORDERS_LATEST_STATE_SQL.format(
        ts_purchase=ts_sql("order_purchase_timestamp"),
        ts_approved=ts_sql("order_approved_at"),
        ts_carrier=ts_sql("order_delivered_carrier_date"),
        ts_delivered=ts_sql("order_delivered_customer_date"),
        ts_estimated=ts_sql("order_estimated_delivery_date"),
    )


def sales_lines_sql() -> str:
    return f"""
WITH i AS (
  SELECT order_id, order_item_id, product_id, seller_id, price, freight_value
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price IS NOT NULL
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
    ORDER BY (freight_value IS NOT NULL) DESC, {_desc(['product_id', 'seller_id', 'price', 'freight_value'])}) AS rn
  FROM i) WHERE rn = 1
), o AS ({latest_state_sql()})
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
       o.purchase_ts, o.customer_id
FROM l JOIN o ON l.order_id = o.order_id
WHERE o.purchase_ts IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
"""


class Conformed:
    """Latest order state and sales lines over one set of raw tables."""

    def __init__(self, raw: Tables):
        self.raw = raw
        self._latest: DataFrame | None = None
        self._lines: DataFrame | None = None

    @property
    def latest(self) -> DataFrame:
        if self._latest is None:
            self._latest = orders_latest_state(self.raw["raw_orders"])
        return self._latest

    @property
    def lines(self) -> DataFrame:
        if self._lines is None:
            self._lines = sales_lines(self.raw["raw_order_items"], self.latest)
        return self._lines


def orders_latest_state_query(spark: SparkSession, raw_root: str) -> DataFrame:
    """Merge the captures into a new keyed table, which later ones can update, and read it."""
    target = new_workdir(spark, "order_state")
    merge_into(Conformed(Tables(spark, raw_root)).latest, target, "order_id", 0, merge_captures)
    return read_keyed(spark, target, LATEST_SCHEMA)


def sales_lines_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return Conformed(Tables(spark, raw_root)).lines
