"""Reports for running the marketplace: paid money by line, open orders, expected demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions import money_sum
from starling.plans import silver
from starling.plans.analytics import Marketplace, with_category, with_state
from starling.plans.conformed import latest_state_sql, live_orders, sales_lines_sql

#: First Monday of the weeks to forecast, and their number.
FORECAST_FROM = date(2023, 10, 2)
FORECAST_WEEKS = 13
#: Numbers of past weeks whose mean may serve as the forecast.
MEMORIES = (13, 26, 52)


def allocate_payments_to_lines(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's payments, by type, divided over its lines in proportion to price plus freight.

    Lines that cost nothing together share equally.  Money paid for an order without sales
    lines stays in one row per type with a NULL line, so that sums agree with the payments.
    """
    paid = payments.where(F.col("payment_value").isNotNull()).groupBy("order_id", "payment_type").agg(
        money_sum("payment_value").alias("paid"))
    cost = (F.col("price") + F.coalesce("freight_value", F.lit(0.0))).alias("cost")
    costs = lines.select("order_id", "order_item_id", cost)
    totals = costs.groupBy("order_id").agg(money_sum("cost").alias("total"), F.count("*").alias("n"))
    part = F.when(F.col("n").isNull(), F.col("paid")).when(F.col("total") == 0, F.col("paid") / F.col("n")).otherwise(
        F.col("paid") * F.col("cost") / F.col("total"))
    return paid.join(totals, "order_id", "left").join(costs, "order_id", "left").select(
        "order_id", "order_item_id", "payment_type", part.alias("paid_value"))


def order_backlog_by_day(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """Open and overdue orders at the end of each day per customer state.

    An order adds one on the day it opens and on the day it becomes overdue, and takes both
    back on the day it arrives.  Running sums over these changes, at most one row per state
    and day, give the backlog, so no order is repeated for the days it stays open.
    """
    orders = live_orders(latest).where("order_status <> 'delivered' OR delivered_at IS NOT NULL")
    orders = with_state(orders, customers).select(
        "state", F.to_date("purchase_ts").alias("bought"), F.to_date("estimated_at").alias("due"),
        F.coalesce(F.to_date("delivered_at"), F.lit(date(9999, 12, 31))).alias("done"),
    )
    overdue = F.least("done", F.greatest("bought", F.coalesce(F.date_add("due", 1), F.col("done"))))
    changes = orders.where("bought < done").select("state", F.inline(F.array(*(
        F.struct(day.alias("day"), F.lit(o).alias("opened"), F.lit(d).alias("delayed"))
        for day, o, d in ((F.col("bought"), 1, 0), (overdue, 0, 1), (F.col("done"), -1, -1))
    ))))
    daily = changes.groupBy("state", "day").agg(F.sum("opened").alias("opened"), F.sum("delayed").alias("delayed"))
    by_day = Window.partitionBy("state").orderBy("day")
    levels = daily.select(
        "state", "day", F.sum("opened").over(by_day).alias("open_orders"),
        F.sum("delayed").over(by_day).alias("overdue_orders"), F.lead("day").over(by_day).alias("next"),
    )
    last = orders.agg(F.max("bought").alias("last"))
    days = F.sequence("day", F.least(F.date_sub("next", 1), F.col("last")))
    return levels.crossJoin(last).where("open_orders > 0 AND day <= last").select(
        F.explode(days).alias("backlog_date"), "state", "open_orders", "overdue_orders")


def category_demand_forecast(lines: DataFrame, products: DataFrame, start: date = FORECAST_FROM,
                             weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Lines sold per category in each of ``weeks`` weeks from ``start``, a Monday, with their forecast.

    The forecast is the category's mean over its last 13, 26 or 52 weeks: the one that would
    have forecast the ``weeks`` weeks before ``start`` best.  Later lines have no part in it.
    """
    week = F.trunc(F.to_date("purchase_ts"), "week")
    sold = with_category(lines, products).groupBy("category", week.alias("week_start")).agg(F.count("*").alias("n"))
    age = F.datediff(F.lit(start), "week_start") / 7

    def mean(skip: int, memory: int):
        return F.sum(F.when((age > skip) & (age <= skip + memory), F.col("n")).otherwise(0)) / memory

    recent = F.sum(F.when(age <= weeks, F.col("n")).otherwise(0))
    # The squared error over the recent weeks, less their sum of squares, which all choices share.
    choices = [F.struct((weeks * mean(weeks, m) ** 2 - 2 * recent * mean(weeks, m)).alias("error"), mean(0, m).alias("mean"))
               for m in MEMORIES]
    learned = sold.where(F.col("week_start") < F.lit(start)).groupBy("category").agg(
        F.array_min(F.array(*choices))["mean"].alias("forecast_lines"))
    ahead = F.explode(F.array(*(F.date_add(F.lit(start), 7 * i) for i in range(weeks))))
    return learned.select("category", ahead.alias("week_start"), "forecast_lines").join(
        sold, ["category", "week_start"], "left"
    ).select("category", "week_start", F.coalesce("n", F.lit(0)).alias("actual_lines"), "forecast_lines")


def allocate_payments_to_lines_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return allocate_payments_to_lines(m.silver.payments, m.lines)


def order_backlog_by_day_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return order_backlog_by_day(m.latest, m.silver.customers)


def category_demand_forecast_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return category_demand_forecast(m.lines, m.silver.products)


# DuckDB statements of the same reports over the raw tables as views.

ALLOCATE_PAYMENTS_TO_LINES_SQL = f"""
WITH p AS (SELECT order_id, payment_type, sum(payment_value) AS paid FROM ({silver.CLEAN_PAYMENTS_SQL})
           WHERE payment_value IS NOT NULL GROUP BY ALL),
l AS (SELECT order_id, order_item_id, price + coalesce(freight_value, 0) AS cost FROM ({sales_lines_sql()})),
t AS (SELECT order_id, sum(cost) AS total, count(*) AS n FROM l GROUP BY order_id)
SELECT p.order_id, l.order_item_id, p.payment_type,
       CASE WHEN t.n IS NULL THEN paid WHEN total = 0 THEN paid / n ELSE paid * cost / total END AS paid_value
FROM p LEFT JOIN t ON p.order_id = t.order_id LEFT JOIN l ON p.order_id = l.order_id
"""

ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH o AS ({latest_state_sql()}), cu AS ({silver.CLEAN_CUSTOMERS_SQL}),
b AS (SELECT CAST(purchase_ts AS DATE) AS bought, CAST(delivered_at AS DATE) AS done,
             CAST(estimated_at AS DATE) AS due, cu.state
      FROM o LEFT JOIN cu ON o.customer_id = cu.customer_id
      WHERE purchase_ts IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
        AND (order_status <> 'delivered' OR delivered_at IS NOT NULL)),
days AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day AS backlog_date, state, count(*) AS open_orders, count(*) FILTER (due < day) AS overdue_orders
FROM days JOIN b ON bought <= day AND (done IS NULL OR done > day) GROUP BY ALL
"""
