"""Reviews that sellers get while some of their orders are overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions import calendar_date
from starling.plans.conformed import Conformed, latest_state_sql, sales_lines_sql
from starling.plans.silver import CLEAN_REVIEWS_SQL, Silver
from starling.session import Tables


def late_spells(seller_orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Maximal runs of days on each of which some delivered order of the seller was overdue.

    Orders are first reduced to one row per seller and first overdue day, so the window of a
    seller is never longer than the calendar, however many orders they have.
    """
    first, last = F.date_add(calendar_date("estimated_at"), 1), calendar_date("delivered_at")
    late = latest.where("order_status = 'delivered'").select("order_id", first.alias("first"), last.alias("last")).where("first <= last")
    by_day = seller_orders.join(late, "order_id").groupBy("seller_id", "first").agg(F.max("last").alias("last"), F.count("*").alias("orders"))
    in_order = Window.partitionBy("seller_id").orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = by_day.withColumn("starts", F.coalesce(F.col("first") > F.date_add(reached, 1), F.lit(True)).cast("int"))
    return starts.withColumn("spell", F.sum("starts").over(in_order)).groupBy("seller_id", "spell").agg(
        F.min("first").alias("spell_start"), F.max("last").alias("spell_end"), F.sum("orders").alias("late_orders"),
    ).drop("spell")


def seller_late_spell_reviews(lines: DataFrame, latest: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every late spell of every seller with the reviews written during it, for any of the seller's orders.

    A seller's spells don't overlap, so the only spell that can hold a day is the last one
    that began by then.  It is carried along the seller's days instead of comparing every
    review with every spell.
    """
    seller_orders = lines.select("seller_id", "order_id").distinct()
    spells = late_spells(seller_orders, latest)
    scored = reviews.where("review_score BETWEEN 1 AND 5 AND review_creation_date IS NOT NULL")
    per_order = scored.groupBy("order_id", F.col("review_creation_date").alias("day")).agg(
        F.count("*").alias("reviews"), F.sum("review_score").alias("score"))
    per_day = per_order.join(seller_orders, "order_id").groupBy("seller_id", "day").agg(
        F.sum("reviews").alias("reviews"), F.sum("score").alias("score"))
    spell = F.struct("spell_start", "spell_end", "late_orders")
    days = spells.select("seller_id", F.col("spell_start").alias("day"), spell.alias("spell")).unionByName(per_day, allowMissingColumns=True)
    by_day = Window.partitionBy("seller_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    placed = days.withColumn("during", F.max("spell").over(by_day)).where("day <= during.spell_end")
    return placed.groupBy("seller_id", "during").agg(
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"), (F.sum("score") / F.sum("reviews")).alias("avg_score"),
    ).select("seller_id", "during.*", "reviews", "avg_score")


def seller_late_spell_reviews_query(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = Tables(spark, raw_root)
    conformed = Conformed(raw)
    return seller_late_spell_reviews(conformed.lines, conformed.latest, Silver(raw).reviews)


SELLER_LATE_SPELL_REVIEWS_SQL = f"""
WITH lines AS ({sales_lines_sql()}), latest AS ({latest_state_sql()}), reviews AS ({CLEAN_REVIEWS_SQL}),
seller_orders AS (SELECT DISTINCT seller_id, order_id FROM lines),
overdue AS (
  SELECT seller_id, order_id,
         unnest(generate_series(estimated_at::DATE + 1, delivered_at::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM seller_orders JOIN latest USING (order_id)
  WHERE order_status = 'delivered' AND delivered_at::DATE > estimated_at::DATE
), runs AS (
  SELECT seller_id, day, day - (row_number() OVER (PARTITION BY seller_id ORDER BY day))::INTEGER AS run
  FROM (SELECT DISTINCT seller_id, day FROM overdue)
), spells AS (
  SELECT seller_id, min(day) AS spell_start, max(day) AS spell_end FROM runs GROUP BY seller_id, run
), late AS (
  SELECT s.seller_id, spell_start, count(DISTINCT order_id) AS late_orders
  FROM spells s JOIN overdue o ON o.seller_id = s.seller_id AND day BETWEEN spell_start AND spell_end
  GROUP BY s.seller_id, spell_start
), scored AS (
  SELECT seller_id, review_creation_date AS day, review_score
  FROM reviews JOIN seller_orders USING (order_id) WHERE review_score BETWEEN 1 AND 5
)
SELECT s.seller_id, s.spell_start, spell_end, any_value(late_orders) AS late_orders,
       count(review_score) AS reviews, avg(review_score) AS avg_score
FROM spells s JOIN late USING (seller_id, spell_start)
LEFT JOIN scored r ON r.seller_id = s.seller_id AND r.day BETWEEN s.spell_start AND spell_end
GROUP BY s.seller_id, s.spell_start, spell_end
"""
