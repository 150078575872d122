"""Marketplace analytics over the conformed sales lines and order state.

Every report is a lazy DataFrame plan: aggregations combine map-side before
their shuffle, lookups (categories, customer states) are equi-joins that AQE
turns into broadcasts when the runtime size is small, and windows only run
over already-aggregated rows (one per day, product, seller or buyer-order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions import money_sum, month_text
from starling.operators import pick_one
from starling.plans.conformed import DEAD_STATUSES, Conformed
from starling.plans.silver import Silver
from starling.session import Tables

ORDER_STATUSES = (
    "delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved",
)
PAYMENT_BUCKETS = {"credit_card": "credit_card", "bank slip": "bank_slip", "voucher": "voucher",
                   "debit_card": "debit_card"}


class Marketplace:
    """Silver tables plus the conformed layer over one set of raw tables."""

    def __init__(self, spark: SparkSession, raw_root: str):
        self.spark = spark
        self.raw = Tables(spark, raw_root)
        self.silver = Silver(self.raw)
        self.conformed = Conformed(self.raw)

    @property
    def lines(self) -> DataFrame:
        return self.conformed.lines

    @property
    def latest(self) -> DataFrame:
        return self.conformed.latest


# ---------------------------------------------------------------- lookups

def product_categories(products: DataFrame) -> DataFrame:
    """product_id -> category; disagreeing rows prefer a value other than Unknown."""
    return products.groupBy("product_id").agg(
        F.coalesce(
            F.max(F.when(F.col("product_category") != "Unknown", F.col("product_category"))),
            F.lit("Unknown"),
        ).alias("category")
    )


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    cats = product_categories(products)
    return lines.join(cats, "product_id", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("Unknown"))
    )


def customer_places(customers: DataFrame) -> DataFrame:
    """customer_id -> (buyer, state); clean customers hold one row per id."""
    return customers.select("customer_id", F.col("customer_unique_id").alias("buyer"), "state")


def with_buyer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines of known buyers only (inner join to clean customers)."""
    return lines.join(customer_places(customers).drop("state"), "customer_id", "inner")


def with_state(df: DataFrame, customers: DataFrame, name: str = "state") -> DataFrame:
    places = customer_places(customers).select("customer_id", F.col("state").alias(name))
    return df.join(places, "customer_id", "left")


def delivered(latest: DataFrame) -> DataFrame:
    """Delivered orders with delivery and estimate times, flagged when late."""
    return latest.where(
        (F.col("order_status") == "delivered")
        & F.col("delivered_at").isNotNull()
        & F.col("estimated_at").isNotNull()
    ).withColumn("late", F.to_date("delivered_at") > F.to_date("estimated_at"))


def seconds_between(start: str, end: str):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


# ---------------------------------------------------------------- reports

def monthly_revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    df = with_category(lines, products).withColumn("month", month_text("purchase_ts"))
    return df.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("price").alias("revenue"),
        F.coalesce(money_sum("freight_value"), F.lit(0.0)).alias("freight"),
    )


def category_freight_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Freight as a share of item price per month and category, over lines that state a freight."""
    df = with_category(lines.where(F.col("freight_value").isNotNull()), products)
    sums = df.withColumn("month", month_text("purchase_ts")).groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("price").alias("item_price"), money_sum("freight_value").alias("freight"),
    )
    price = F.when(F.col("item_price") != 0, F.col("item_price"))
    return sums.withColumn("freight_share", F.col("freight") / price)


def delivery_performance_by_state(latest: DataFrame, customers: DataFrame) -> DataFrame:
    d = delivered(latest).where(F.col("purchase_ts").isNotNull())
    d = with_state(d, customers).withColumn("month", month_text("purchase_ts"))
    return d.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(F.col("late").cast("long")).alias("late_orders"),
        (F.sum(F.col("late").cast("long")) / F.count(F.lit(1))).alias("late_rate"),
        F.avg(seconds_between("purchase_ts", "delivered_at") / 86400.0).alias("avg_delivery_days"),
    )


def seller_scorecard(lines: DataFrame, latest: DataFrame, reviews: DataFrame) -> DataFrame:
    volume = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("price").alias("revenue"),
    )
    seller_orders = lines.select("seller_id", "order_id").distinct()
    scored = reviews.where(F.col("review_score").between(1, 5)).select("order_id", "review_score")
    review = seller_orders.join(scored, "order_id").groupBy("seller_id").agg(
        F.avg("review_score").alias("avg_review")
    )
    late = (
        seller_orders.join(delivered(latest).select("order_id", "late"), "order_id")
        .groupBy("seller_id")
        .agg(F.avg(F.col("late").cast("double")).alias("late_share"))
    )
    return volume.join(review, "seller_id", "left").join(late, "seller_id", "left").select(
        "seller_id", "lines", "orders", "revenue", "avg_review", "late_share"
    )


def customer_rfm(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per buyer.

    The as-of date (the day after the last purchase) is one scalar, computed
    with a single aggregate and passed as a literal.
    """
    last_day = lines.agg(F.max(F.to_date("purchase_ts")).alias("d")).first()["d"]
    per_buyer = with_buyer(lines, customers).groupBy("buyer").agg(
        F.max("purchase_ts").alias("last_purchase"),
        F.countDistinct("order_id").alias("frequency"),
        money_sum("price").alias("monetary"),
    )
    as_of = F.date_add(F.lit(last_day), 1) if last_day is not None else F.lit(None).cast("date")
    return per_buyer.select(
        F.col("buyer").alias("customer_unique_id"),
        "last_purchase",
        F.datediff(as_of, F.to_date("last_purchase")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def repeat_purchase_cohorts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    months = with_buyer(lines, customers).select(
        "buyer", F.trunc(F.to_date("purchase_ts"), "month").alias("m")
    ).distinct()
    first = months.groupBy("buyer").agg(F.min("m").alias("cohort_m"))
    active = months.join(first, "buyer").withColumn(
        "months_since",
        ((F.year("m") - F.year("cohort_m")) * 12 + F.month("m") - F.month("cohort_m")).cast("int"),
    )
    counts = active.groupBy("cohort_m", "months_since").agg(F.count(F.lit(1)).alias("active_buyers"))
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_m").select(
        month_text("cohort_m").alias("cohort"),
        "months_since",
        "active_buyers",
        "cohort_size",
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention"),
    )


def top_products_per_category(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category.

    The rank filter lets Spark keep only the top rows per category in each
    partition before the window's shuffle, so a huge category costs ``k``
    rows per partition.
    """
    per_product = with_category(lines, products).groupBy("category", "product_id").agg(
        money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("category", "rank", "product_id", "revenue", "lines")


def payment_mix_by_month(payments: DataFrame, latest: DataFrame) -> DataFrame:
    orders = latest.where(F.col("purchase_ts").isNotNull()).select(
        "order_id", month_text("purchase_ts").alias("month")
    )
    bucket = F.lit("other")
    for value, name in PAYMENT_BUCKETS.items():
        bucket = F.when(F.col("payment_type") == value, F.lit(name)).otherwise(bucket)
    paid = payments.where(F.col("payment_value").isNotNull()).withColumn("bucket", bucket)
    names = list(PAYMENT_BUCKETS.values()) + ["other"]
    pivot = paid.join(orders, "order_id").groupBy("month").pivot("bucket", names).agg(money_sum("payment_value"))
    pivot = pivot.fillna(0.0, subset=names)
    return pivot.select("month", *names, sum(F.col(n) for n in names).alias("total"))


def revenue_rollup_state_category(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    df = with_state(with_category(lines, products), customers)
    rolled = df.rollup("state", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("price").alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select("state", "category", level.cast("int").alias("level"), "lines", "revenue")


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    baskets = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("basket_size"), money_sum("price").alias("revenue")
    )
    sizes = baskets.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue")
    )
    # one row per distinct basket size: a tiny, bounded window
    total = F.sum("orders").over(Window.partitionBy())
    return sizes.select("basket_size", "orders", (F.col("orders") / total).alias("share_of_orders"), "revenue")


def order_status_funnel_by_month(latest: DataFrame) -> DataFrame:
    bucket = F.when(F.col("order_status").isin(*ORDER_STATUSES), F.col("order_status")).otherwise(F.lit("other"))
    names = list(ORDER_STATUSES) + ["other"]
    df = latest.where(F.col("purchase_ts").isNotNull()).select(
        month_text("purchase_ts").alias("month"), bucket.alias("bucket")
    )
    pivot = df.groupBy("month").pivot("bucket", names).count().fillna(0, subset=names)
    return pivot.select("month", *[F.col(n).cast("long") for n in names],
                        sum(F.col(n) for n in names).cast("long").alias("total"))


def buyer_purchases(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (buyer, order) at the order's purchase time."""
    return with_buyer(lines, customers).select("buyer", "order_id", "purchase_ts").distinct()


def purchase_gap_days(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Days between each buyer's consecutive orders.

    The previous purchase comes from a per-(buyer, day) window stitched across
    days, so a buyer with a very large share of all orders is spread over as
    many tasks as it has purchase days.
    """
    from starling.operators.sequence import previous_in_group

    p = buyer_purchases(lines, customers)
    prev = previous_in_group(p, ["buyer"], ["purchase_ts", "order_id"], ["order_id", "purchase_ts"],
                             F.to_date("purchase_ts"))
    return prev.where(F.col("prev_order_id").isNotNull()).select(
        F.col("buyer").alias("customer_unique_id"),
        "order_id",
        F.col("prev_order_id").alias("previous_order_id"),
        F.datediff(F.to_date("purchase_ts"), F.to_date("prev_purchase_ts")).alias("gap_days"),
    )


def running_revenue_by_day(lines: DataFrame) -> DataFrame:
    daily = lines.groupBy(F.to_date("purchase_ts").alias("purchase_date")).agg(
        F.sum(F.col("price").cast("decimal(18,4)")).alias("rev")
    )
    # one row per calendar day: the ordered window is bounded by the calendar
    w = Window.orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "purchase_date",
        F.col("rev").cast("double").alias("revenue"),
        F.sum("rev").over(w).cast("double").alias("cumulative_revenue"),
    )


def calendar_spine(dates: DataFrame, column: str) -> DataFrame:
    """Every date from the earliest to the latest value of ``column``."""
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias(column)
    )


def moving_avg_orders_7d(latest: DataFrame) -> DataFrame:
    live = latest.where(F.col("purchase_ts").isNotNull() & ~F.col("order_status").isin(*DEAD_STATUSES))
    daily = live.groupBy(F.to_date("purchase_ts").alias("purchase_date")).agg(F.count(F.lit(1)).alias("orders"))
    days = calendar_spine(daily, "purchase_date").join(daily, "purchase_date", "left").fillna(0, subset=["orders"])
    w = Window.orderBy("purchase_date").rowsBetween(-6, Window.currentRow)
    return days.select("purchase_date", F.col("orders").cast("long"), F.avg("orders").over(w).alias("avg_7d"))


def seller_late_rank(lines: DataFrame, latest: DataFrame, min_delivered: int = 20) -> DataFrame:
    seller_orders = lines.select("seller_id", "order_id").distinct()
    stats = (
        seller_orders.join(delivered(latest).select("order_id", "late"), "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum(F.col("late").cast("long")).alias("late_orders"))
        .where(F.col("delivered_orders") >= min_delivered)
        .withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))
    )
    # Sellers with equal rates share a rank, so only the distinct rates are put in order.
    rates = stats.groupBy("late_rate").agg(F.count("*").alias("n"))
    upwards = Window.orderBy("late_rate")
    below = F.sum("n").over(upwards) - F.col("n")
    others = F.sum("n").over(upwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - 1
    ranks = rates.select("late_rate", F.coalesce(F.try_divide(below, others), F.lit(0.0)).alias("pct_rank"))
    return stats.join(ranks, "late_rate").select("seller_id", "delivered_orders", "late_orders", "late_rate", "pct_rank")


def state_to_state_flows(lines: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    seller_states = sellers.where(F.col("seller_id").isNotNull()).select(
        "seller_id", F.col("state").alias("seller_state")
    )
    df = with_state(lines, customers, "customer_state").join(seller_states, "seller_id", "left")
    return df.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("price").alias("revenue"),
        F.avg("freight_value").alias("avg_freight"),
    )


def freight_ratio_outliers(lines: DataFrame, products: DataFrame, sigmas: float = 3.0) -> DataFrame:
    df = with_category(lines, products).where(
        F.col("freight_value").isNotNull() & (F.col("price") > 0)
    ).withColumn("ratio", F.col("freight_value") / F.col("price"))
    stats = df.groupBy("category").agg(F.avg("ratio").alias("mu"), F.stddev_pop("ratio").alias("sd"))
    return (
        df.join(stats, "category")
        .where(F.col("ratio") > F.col("mu") + sigmas * F.col("sd"))
        .select("order_id", "order_item_id", "category", "ratio",
                F.try_divide(F.col("ratio") - F.col("mu"), F.col("sd")).alias("z"))
    )


def review_answer_latency(reviews: DataFrame) -> DataFrame:
    r = reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    hours = F.timestamp_diff(
        "SECOND", F.col("review_creation_date").cast("timestamp_ntz"), F.col("review_answer_timestamp")
    ) / 3600.0
    r = r.select(month_text("review_creation_date").alias("month"), hours.alias("h"))
    return r.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("h").alias("avg_latency_hours"),
        F.max("h").alias("max_latency_hours"),
        F.sum((F.col("h") <= 48).cast("long")).alias("answered_within_48h"),
    )


def order_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: value, purchase time, customer and the category of its priciest line.

    The priciest line (ties by smallest line number) is a max over a struct,
    a partial aggregate like the sums beside it.
    """
    df = with_category(lines, products)
    return df.groupBy("order_id").agg(
        money_sum("price").alias("order_value"),
        F.max("purchase_ts").alias("purchase_ts"),
        F.max("customer_id").alias("customer_id"),
        F.max(F.struct(F.col("price"), (-F.col("order_item_id")).alias("neg_item"), F.col("category")))[
            "category"
        ].alias("top_category"),
    )


def first_order_per_buyer(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    orders = order_values(lines, products)
    buyers = customer_places(customers).drop("state")
    with_b = orders.join(buyers, "customer_id", "inner")
    firsts = pick_one(
        with_b.select("buyer", "purchase_ts", "order_id", "order_value", "top_category"),
        ["buyer"],
        ["purchase_ts", "order_id"],
    )
    return firsts.select(
        F.col("buyer").alias("customer_unique_id"), "order_id", "purchase_ts", "order_value", "top_category"
    )


def order_value_anomalies(lines: DataFrame, products: DataFrame, sigmas: float = 4.0,
                          min_orders: int = 30) -> DataFrame:
    orders = order_values(lines, products).select(
        "order_id", F.col("top_category").alias("category"), month_text("purchase_ts").alias("month"),
        "order_value",
    )
    stats = orders.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("order_value").alias("mu"),
        F.stddev_pop("order_value").alias("sd"),
    ).where(F.col("n") >= min_orders)
    return (
        orders.join(stats, ["category", "month"])
        .where(F.col("order_value") > F.col("mu") + sigmas * F.col("sd"))
        .select("order_id", "category", "month", "order_value",
                F.try_divide(F.col("order_value") - F.col("mu"), F.col("sd")).alias("z"))
    )


def order_lifecycle_durations(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """How long each lifecycle step takes, per purchase month and customer state.

    Steps: purchase -> approval (hours), approval -> carrier hand-off (days),
    carrier -> customer (days) and purchase -> customer (days), each averaged
    over the orders where both ends are known and in order; orders counts the
    orders with a purchase time.  Built from the merged order state, so a
    stale capture of an order never contributes a step.
    """
    def step(start: str, end: str, per: float):
        ok = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start))
        return F.when(ok, F.timestamp_diff("SECOND", F.col(start), F.col(end)) / per)

    df = with_state(latest.where(F.col("purchase_ts").isNotNull()), customers).withColumn(
        "month", month_text("purchase_ts")
    )
    return df.groupBy("month", "state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(step("purchase_ts", "approved_at", 3600.0)).alias("avg_approval_hours"),
        F.avg(step("approved_at", "carrier_at", 86400.0)).alias("avg_to_carrier_days"),
        F.avg(step("carrier_at", "delivered_at", 86400.0)).alias("avg_carrier_to_customer_days"),
        F.avg(step("purchase_ts", "delivered_at", 86400.0)).alias("avg_total_days"),
    )


def seller_review_trend(lines: DataFrame, reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Monthly mean review score per seller with a trailing three-month mean.

    A review (score 1..5) counts once for each seller with a line in its
    order, in the month of its creation date.  Sellers with at least
    ``min_reviews`` such reviews get one row per month with reviews:
    reviews, avg_score, and trailing_3m_avg = score sum over count for that
    month and the two calendar months before it.  The window runs per seller
    over its months only (at most one row per month).
    """
    seller_orders = lines.select("seller_id", "order_id").distinct()
    scored = reviews.where(F.col("review_score").between(1, 5) & F.col("review_creation_date").isNotNull())
    per = seller_orders.join(scored.select("order_id", "review_score", "review_creation_date"), "order_id")
    monthly = per.groupBy("seller_id", F.trunc("review_creation_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score_sum")
    )
    totals = monthly.groupBy("seller_id").agg(F.sum("reviews").alias("total")).where(F.col("total") >= min_reviews)
    kept = monthly.join(totals.select("seller_id"), "seller_id").withColumn(
        "mi", F.year("m") * 12 + F.month("m")
    )
    w = Window.partitionBy("seller_id").orderBy("mi").rangeBetween(-2, 0)
    return kept.select(
        "seller_id",
        month_text("m").alias("month"),
        "reviews",
        (F.col("score_sum") / F.col("reviews")).alias("avg_score"),
        (F.sum("score_sum").over(w) / F.sum("reviews").over(w)).alias("trailing_3m_avg"),
    )


# ---------------------------------------------------- (spark, root) queries

def monthly_revenue_by_category_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return monthly_revenue_by_category(m.lines, m.silver.products)


def category_freight_share_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return category_freight_share(m.lines, m.silver.products)


def delivery_performance_by_state_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return delivery_performance_by_state(m.latest, m.silver.customers)


def seller_scorecard_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return seller_scorecard(m.lines, m.latest, m.silver.reviews)


def customer_rfm_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return customer_rfm(m.lines, m.silver.customers)


def repeat_purchase_cohorts_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return repeat_purchase_cohorts(m.lines, m.silver.customers)


def top_products_per_category_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return top_products_per_category(m.lines, m.silver.products)


def payment_mix_by_month_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return payment_mix_by_month(m.silver.payments, m.latest)


def revenue_rollup_state_category_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return revenue_rollup_state_category(m.lines, m.silver.customers, m.silver.products)


def basket_size_distribution_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return basket_size_distribution(Marketplace(spark, raw_root).lines)


def order_status_funnel_by_month_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return order_status_funnel_by_month(Marketplace(spark, raw_root).latest)


def purchase_gap_days_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return purchase_gap_days(m.lines, m.silver.customers)


def running_revenue_by_day_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return running_revenue_by_day(Marketplace(spark, raw_root).lines)


def moving_avg_orders_7d_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return moving_avg_orders_7d(Marketplace(spark, raw_root).latest)


def seller_late_rank_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return seller_late_rank(m.lines, m.latest)


def state_to_state_flows_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return state_to_state_flows(m.lines, m.silver.customers, m.silver.sellers)


def freight_ratio_outliers_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return freight_ratio_outliers(m.lines, m.silver.products)


def review_answer_latency_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return review_answer_latency(Marketplace(spark, raw_root).silver.reviews)


def first_order_per_buyer_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return first_order_per_buyer(m.lines, m.silver.customers, m.silver.products)


def order_lifecycle_durations_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return order_lifecycle_durations(m.latest, m.silver.customers)


def seller_review_trend_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return seller_review_trend(m.lines, m.silver.reviews)


def order_value_anomalies_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return order_value_anomalies(m.lines, m.silver.products)


# ------------------------------------------------------------ oracle SQL
# DuckDB statements of the same reports over the raw tables, composed from the
# silver and conformed statements.  Money is summed as DECIMAL where a ranking
# or a running total depends on exact equality.

def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes.items())


def _bases():
    from starling.plans import conformed as c
    from starling.plans import silver as s

    cats = (
        "SELECT product_id, coalesce(max(CASE WHEN product_category <> 'Unknown' THEN product_category END),"
        f" 'Unknown') AS category FROM ({s.CLEAN_PRODUCTS_SQL}) p GROUP BY product_id"
    )
    return {
        "l": c.sales_lines_sql(),
        "o": c.latest_state_sql(),
        "cu": s.CLEAN_CUSTOMERS_SQL,
        "cat": cats,
        "r": s.CLEAN_REVIEWS_SQL,
        "pay": s.CLEAN_PAYMENTS_SQL,
        "s": s.CLEAN_SELLERS_SQL,
    }


def _sql(body: str, *names: str, **extra: str) -> str:
    b = _bases()
    return _with(**{n: b[n] for n in names}, **extra) + "\n" + body


_LATE = "CASE WHEN CAST(o.delivered_at AS DATE) > CAST(o.estimated_at AS DATE) THEN 1 ELSE 0 END"
_DELIVERED = "o.order_status = 'delivered' AND o.delivered_at IS NOT NULL AND o.estimated_at IS NOT NULL"

MONTHLY_REVENUE_BY_CATEGORY_SQL = _sql("""
SELECT strftime(l.purchase_ts, '%Y-%m') AS month, coalesce(cat.category, 'Unknown') AS category,
       count(*) AS lines, count(DISTINCT l.order_id) AS orders, sum(l.price) AS revenue,
       coalesce(sum(l.freight_value), 0) AS freight
FROM l LEFT JOIN cat ON l.product_id = cat.product_id GROUP BY 1, 2
""", "l", "cat")

CATEGORY_FREIGHT_SHARE_SQL = _sql("""
SELECT strftime(l.purchase_ts, '%Y-%m') AS month, coalesce(cat.category, 'Unknown') AS category,
       count(*) AS lines, sum(l.price) AS item_price, sum(l.freight_value) AS freight,
       sum(l.freight_value) / nullif(sum(l.price), 0) AS freight_share
FROM l LEFT JOIN cat ON l.product_id = cat.product_id WHERE l.freight_value IS NOT NULL GROUP BY 1, 2
""", "l", "cat")

DELIVERY_PERFORMANCE_BY_STATE_SQL = _sql(f"""
SELECT cu.state, strftime(o.purchase_ts, '%Y-%m') AS month, count(*) AS delivered_orders,
       sum({_LATE}) AS late_orders, sum({_LATE}) / count(*) AS late_rate,
       avg(epoch(o.delivered_at - o.purchase_ts) / 86400.0) AS avg_delivery_days
FROM o LEFT JOIN cu ON o.customer_id = cu.customer_id
WHERE {_DELIVERED} AND o.purchase_ts IS NOT NULL
GROUP BY 1, 2
""", "o", "cu")

SELLER_SCORECARD_SQL = _sql(f"""
, so AS (SELECT DISTINCT seller_id, order_id FROM l)
, v AS (SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(price) AS revenue
        FROM l GROUP BY 1)
, rv AS (SELECT so.seller_id, avg(r.review_score) AS avg_review FROM so JOIN r ON so.order_id = r.order_id
         WHERE r.review_score BETWEEN 1 AND 5 GROUP BY 1)
, lt AS (SELECT so.seller_id, avg({_LATE}::DOUBLE) AS late_share FROM so JOIN o ON so.order_id = o.order_id
         WHERE {_DELIVERED} GROUP BY 1)
SELECT v.seller_id, v.lines, v.orders, v.revenue, rv.avg_review, lt.late_share
FROM v LEFT JOIN rv ON v.seller_id = rv.seller_id LEFT JOIN lt ON v.seller_id = lt.seller_id
""", "l", "o", "r")

CUSTOMER_RFM_SQL = _sql("""
, b AS (SELECT l.*, cu.customer_unique_id AS buyer FROM l JOIN cu ON l.customer_id = cu.customer_id)
, as_of AS (SELECT max(CAST(purchase_ts AS DATE)) + 1 AS d FROM l)
SELECT buyer AS customer_unique_id, max(purchase_ts) AS last_purchase,
       CAST((SELECT d FROM as_of) - CAST(max(purchase_ts) AS DATE) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, sum(price) AS monetary
FROM b GROUP BY buyer
""", "l", "cu")

REPEAT_PURCHASE_COHORTS_SQL = _sql("""
, m AS (SELECT DISTINCT cu.customer_unique_id AS buyer, CAST(date_trunc('month', l.purchase_ts) AS DATE) AS m
        FROM l JOIN cu ON l.customer_id = cu.customer_id)
, f AS (SELECT buyer, min(m) AS cm FROM m GROUP BY 1)
, a AS (SELECT f.cm, (year(m.m) - year(f.cm)) * 12 + month(m.m) - month(f.cm) AS ms, count(*) AS active
        FROM m JOIN f ON m.buyer = f.buyer GROUP BY 1, 2)
, z AS (SELECT cm, count(*) AS size FROM f GROUP BY 1)
SELECT strftime(a.cm, '%Y-%m') AS cohort, CAST(a.ms AS INTEGER) AS months_since, a.active AS active_buyers,
       z.size AS cohort_size, a.active / z.size AS retention
FROM a JOIN z ON a.cm = z.cm
""", "l", "cu")

TOP_PRODUCTS_PER_CATEGORY_SQL = _sql("""
, pp AS (SELECT coalesce(cat.category, 'Unknown') AS category, l.product_id,
                sum(CAST(l.price AS DECIMAL(18,4))) AS revenue, count(*) AS lines
         FROM l LEFT JOIN cat ON l.product_id = cat.product_id GROUP BY 1, 2)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, CAST(revenue AS DOUBLE) AS revenue, lines
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rk FROM pp)
WHERE rk <= 10
""", "l", "cat")

PAYMENT_MIX_BY_MONTH_SQL = _sql("""
, x AS (SELECT strftime(o.purchase_ts, '%Y-%m') AS month,
               CASE pay.payment_type WHEN 'credit_card' THEN 'credit_card' WHEN 'bank slip' THEN 'bank_slip'
                 WHEN 'voucher' THEN 'voucher' WHEN 'debit_card' THEN 'debit_card' ELSE 'other' END AS b,
               pay.payment_value AS v
        FROM pay JOIN o ON pay.order_id = o.order_id
        WHERE pay.payment_value IS NOT NULL AND o.purchase_ts IS NOT NULL)
SELECT month,
       coalesce(sum(v) FILTER (WHERE b = 'credit_card'), 0) AS credit_card,
       coalesce(sum(v) FILTER (WHERE b = 'bank_slip'), 0) AS bank_slip,
       coalesce(sum(v) FILTER (WHERE b = 'voucher'), 0) AS voucher,
       coalesce(sum(v) FILTER (WHERE b = 'debit_card'), 0) AS debit_card,
       coalesce(sum(v) FILTER (WHERE b = 'other'), 0) AS other,
       sum(v) AS total
FROM x GROUP BY month
""", "pay", "o")

REVENUE_ROLLUP_STATE_CATEGORY_SQL = _sql("""
, x AS (SELECT cu.state, coalesce(cat.category, 'Unknown') AS category, l.price
        FROM l LEFT JOIN cu ON l.customer_id = cu.customer_id LEFT JOIN cat ON l.product_id = cat.product_id)
SELECT state, category, 0 AS level, count(*) AS lines, sum(price) AS revenue FROM x GROUP BY state, category
UNION ALL SELECT state, NULL, 1, count(*), sum(price) FROM x GROUP BY state
UNION ALL SELECT NULL, NULL, 2, count(*), sum(price) FROM x
""", "l", "cu", "cat")

BASKET_SIZE_DISTRIBUTION_SQL = _sql("""
, b AS (SELECT order_id, count(*) AS size, sum(price) AS rev FROM l GROUP BY 1)
SELECT CAST(size AS INTEGER) AS basket_size, count(*) AS orders,
       count(*) / (SELECT count(*) FROM b) AS share_of_orders, sum(rev) AS revenue
FROM b GROUP BY size
""", "l")

ORDER_STATUS_FUNNEL_BY_MONTH_SQL = _sql("""
, x AS (SELECT strftime(purchase_ts, '%Y-%m') AS month, order_status AS s FROM o WHERE purchase_ts IS NOT NULL)
SELECT month,
""" + ",\n".join(f"       count(*) FILTER (WHERE s = '{s}') AS {s}" for s in ORDER_STATUSES) + """,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN (""" + ", ".join(f"'{s}'" for s in ORDER_STATUSES) + """)) AS other,
       count(*) AS total
FROM x GROUP BY month
""", "o")

PURCHASE_GAP_DAYS_SQL = _sql("""
, p AS (SELECT DISTINCT cu.customer_unique_id AS buyer, l.order_id, l.purchase_ts
        FROM l JOIN cu ON l.customer_id = cu.customer_id)
, w AS (SELECT *, lag(order_id) OVER (PARTITION BY buyer ORDER BY purchase_ts, order_id) AS prev,
               lag(purchase_ts) OVER (PARTITION BY buyer ORDER BY purchase_ts, order_id) AS prev_ts FROM p)
SELECT buyer AS customer_unique_id, order_id, prev AS previous_order_id,
       CAST(CAST(purchase_ts AS DATE) - CAST(prev_ts AS DATE) AS INTEGER) AS gap_days
FROM w WHERE prev IS NOT NULL
""", "l", "cu")

RUNNING_REVENUE_BY_DAY_SQL = _sql("""
, d AS (SELECT CAST(purchase_ts AS DATE) AS purchase_date, sum(CAST(price AS DECIMAL(18,4))) AS rev
        FROM l GROUP BY 1)
SELECT purchase_date, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (ORDER BY purchase_date) AS DOUBLE) AS cumulative_revenue
FROM d
""", "l")

MOVING_AVG_ORDERS_7D_SQL = _sql("""
, d AS (SELECT CAST(purchase_ts AS DATE) AS dt, count(*) AS n FROM o
        WHERE purchase_ts IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') GROUP BY 1)
, s AS (SELECT CAST(unnest(generate_series(CAST(min(dt) AS TIMESTAMP), CAST(max(dt) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS dt FROM d)
, j AS (SELECT s.dt, coalesce(d.n, 0) AS n FROM s LEFT JOIN d ON s.dt = d.dt)
SELECT dt AS purchase_date, n AS orders,
       avg(n) OVER (ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM j
""", "o")

SELLER_LATE_RANK_SQL = _sql(f"""
, so AS (SELECT DISTINCT seller_id, order_id FROM l)
, st AS (SELECT so.seller_id, count(*) AS d, sum({_LATE}) AS lt FROM so JOIN o ON so.order_id = o.order_id
         WHERE {_DELIVERED} GROUP BY 1 HAVING count(*) >= 20)
SELECT seller_id, d AS delivered_orders, lt AS late_orders, lt / d AS late_rate,
       percent_rank() OVER (ORDER BY lt / d) AS pct_rank
FROM st
""", "l", "o")

STATE_TO_STATE_FLOWS_SQL = _sql("""
, x AS (SELECT ss.state AS seller_state, cu.state AS customer_state, l.price, l.freight_value
        FROM l LEFT JOIN (SELECT seller_id, state FROM s WHERE seller_id IS NOT NULL) ss ON l.seller_id = ss.seller_id
        LEFT JOIN cu ON l.customer_id = cu.customer_id)
SELECT seller_state, customer_state, count(*) AS lines, sum(price) AS revenue, avg(freight_value) AS avg_freight
FROM x GROUP BY 1, 2
""", "l", "cu", "s")

FREIGHT_RATIO_OUTLIERS_SQL = _sql("""
, x AS (SELECT l.order_id, l.order_item_id, coalesce(cat.category, 'Unknown') AS category,
               l.freight_value / l.price AS ratio
        FROM l LEFT JOIN cat ON l.product_id = cat.product_id WHERE l.freight_value IS NOT NULL AND l.price > 0)
, st AS (SELECT category, avg(ratio) AS mu, stddev_pop(ratio) AS sd FROM x GROUP BY 1)
SELECT x.order_id, x.order_item_id, x.category, x.ratio, (x.ratio - st.mu) / st.sd AS z
FROM x JOIN st ON x.category = st.category WHERE x.ratio > st.mu + 3 * st.sd
""", "l", "cat")

REVIEW_ANSWER_LATENCY_SQL = _sql("""
, x AS (SELECT strftime(review_creation_date, '%Y-%m') AS month,
               epoch(review_answer_timestamp - CAST(review_creation_date AS TIMESTAMP)) / 3600.0 AS h
        FROM r WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT month, count(*) AS reviews, avg(h) AS avg_latency_hours, max(h) AS max_latency_hours,
       count(*) FILTER (WHERE h <= 48) AS answered_within_48h
FROM x GROUP BY 1
""", "r")

_ORDER_VALUES = """
, lc AS (SELECT l.*, coalesce(cat.category, 'Unknown') AS category FROM l LEFT JOIN cat ON l.product_id = cat.product_id)
, top AS (SELECT order_id, category AS top_category FROM (
          SELECT order_id, category, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id) AS rn
          FROM lc) WHERE rn = 1)
, ov AS (SELECT lc.order_id, max(purchase_ts) AS purchase_ts, max(customer_id) AS customer_id,
                sum(price) AS order_value, max(top.top_category) AS top_category
         FROM lc JOIN top ON lc.order_id = top.order_id GROUP BY 1)
"""

FIRST_ORDER_PER_BUYER_SQL = _sql(_ORDER_VALUES + """
, b AS (SELECT cu.customer_unique_id AS buyer, ov.* FROM ov JOIN cu ON ov.customer_id = cu.customer_id)
SELECT buyer AS customer_unique_id, order_id, purchase_ts, order_value, top_category
FROM (SELECT *, row_number() OVER (PARTITION BY buyer ORDER BY purchase_ts, order_id) AS rn FROM b) WHERE rn = 1
""", "l", "cat", "cu")

ORDER_VALUE_ANOMALIES_SQL = _sql(_ORDER_VALUES + """
, x AS (SELECT order_id, top_category AS category, strftime(purchase_ts, '%Y-%m') AS month, order_value FROM ov)
, st AS (SELECT category, month, count(*) AS n, avg(order_value) AS mu, stddev_pop(order_value) AS sd
         FROM x GROUP BY 1, 2 HAVING count(*) >= 30)
SELECT x.order_id, x.category, x.month, x.order_value, (x.order_value - st.mu) / st.sd AS z
FROM x JOIN st ON x.category = st.category AND x.month = st.month WHERE x.order_value > st.mu + 4 * st.sd
""", "l", "cat")

_STEP = "CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL AND {b} >= {a} THEN epoch({b} - {a}) / {per} END"

ORDER_LIFECYCLE_DURATIONS_SQL = _sql(f"""
SELECT strftime(o.purchase_ts, '%Y-%m') AS month, cu.state, count(*) AS orders,
       avg({_STEP.format(a="o.purchase_ts", b="o.approved_at", per="3600.0")}) AS avg_approval_hours,
       avg({_STEP.format(a="o.approved_at", b="o.carrier_at", per="86400.0")}) AS avg_to_carrier_days,
       avg({_STEP.format(a="o.carrier_at", b="o.delivered_at", per="86400.0")}) AS avg_carrier_to_customer_days,
       avg({_STEP.format(a="o.purchase_ts", b="o.delivered_at", per="86400.0")}) AS avg_total_days
FROM o LEFT JOIN cu ON o.customer_id = cu.customer_id
WHERE o.purchase_ts IS NOT NULL
GROUP BY 1, 2
""", "o", "cu")

SELLER_REVIEW_TREND_SQL = _sql("""
, so AS (SELECT DISTINCT seller_id, order_id FROM l)
, mo AS (SELECT so.seller_id, CAST(date_trunc('month', r.review_creation_date) AS DATE) AS m,
                count(*) AS reviews, sum(r.review_score) AS score_sum
         FROM so JOIN r ON so.order_id = r.order_id
         WHERE r.review_score BETWEEN 1 AND 5 AND r.review_creation_date IS NOT NULL GROUP BY 1, 2)
, k AS (SELECT seller_id FROM mo GROUP BY 1 HAVING sum(reviews) >= 10)
, x AS (SELECT mo.*, year(m) * 12 + month(m) AS mi FROM mo JOIN k ON mo.seller_id = k.seller_id)
SELECT seller_id, strftime(m, '%Y-%m') AS month, reviews, score_sum / reviews AS avg_score,
       sum(score_sum) OVER w / sum(reviews) OVER w AS trailing_3m_avg
FROM x WINDOW w AS (PARTITION BY seller_id ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
""", "l", "r")
