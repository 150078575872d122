"""Sketch-based estimates and reproducible sampling.

Distinct buyers use mergeable HLL sketches (``hll_sketch_agg``), so per-part
sketches can be unioned later; price quantiles use Spark's bounded-memory
quantile summary; heavy hitters are exact counts, which a partial aggregate
computes with one row per seller and partition; the stratified sample ranks a
hash of the key inside a thin candidate band per stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions import month_text
from starling.plans.analytics import Marketplace, customer_places, with_category

# HLL sketch size (log2 of buckets): about 1.6% standard error; exact while
# a sketch holds few distinct values.
HLL_LG_K = 12
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_state_month(lines: DataFrame, customers: DataFrame) -> DataFrame:
    df = lines.join(customer_places(customers), "customer_id", "inner").select(
        "state", month_text("purchase_ts").alias("month"), "buyer"
    )
    sketches = df.groupBy("state", "month").agg(F.hll_sketch_agg("buyer", HLL_LG_K).alias("sketch"))
    return sketches.select("state", "month", F.hll_sketch_estimate("sketch").alias("approx_buyers"))


def approx_price_quantiles_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    df = with_category(lines, products)
    q = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select("category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_heavy_hitter_sellers(raw_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all item lines, with their counts."""
    rows = raw_items.where(F.col("seller_id").isNotNull())
    counts = rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines").alias("total"))
    return counts.crossJoin(total).where(F.col("approx_lines") >= share * F.col("total")).drop("total")


def uniform_hash(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from a key and a seed, stable across runs."""
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly max(1, round(fraction * n)) rows of every stratum of n rows.

    Each row draws a hashed uniform number; the sample is the rows with the
    smallest numbers in their stratum.  Only rows under a per-stratum
    threshold a few standard deviations above the expected cut-off are
    ranked, so a stratum holding a third of the table ranks about
    ``fraction`` of its rows.  A stratum whose band came up short is ranked in
    full, so the size is always exact.  The result depends only on keys and
    seed, not on partitioning.
    """
    sized = df.groupBy(F.col(stratum).alias("__s")).agg(F.count(F.lit(1)).alias("__n")).withColumn(
        "__k", F.greatest(F.lit(1), F.round(F.col("__n") * fraction)).cast("long")
    ).withColumn(
        "__t", F.least(F.lit(1.0), (F.col("__k") + 6 * F.sqrt(F.col("__k")) + 10) / F.col("__n"))
    )
    drawn = df.withColumn("__u", uniform_hash(F.col(key), seed))
    tagged = drawn.join(sized, drawn[stratum].eqNullSafe(sized["__s"]))
    band = tagged.where(F.col("__u") < F.col("__t"))
    short = band.groupBy("__s").agg(F.count(F.lit(1)).alias("__m")).join(
        sized, "__s", "right"
    ).where(F.coalesce(F.col("__m"), F.lit(0)) < F.col("__k")).select("__s")
    full = tagged.join(short, tagged["__s"].eqNullSafe(short["__s"]), "left_semi")
    pool = band.join(short, band["__s"].eqNullSafe(short["__s"]), "left_anti").unionByName(full)
    w = Window.partitionBy("__s").orderBy("__u", key)
    ranked = pool.withColumn("__r", F.row_number().over(w))
    return ranked.where(F.col("__r") <= F.col("__k")).drop("__s", "__n", "__k", "__t", "__u", "__r")


def stratified_order_sample(latest: DataFrame, customers: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    orders = latest.join(customer_places(customers).select("customer_id", "state"), "customer_id", "left")
    sample = stratified_sample(orders.select("state", "order_id", "purchase_ts"), "state", "order_id",
                               fraction, seed)
    return sample.select("state", "order_id", "purchase_ts")


def approx_distinct_buyers_by_state_month_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return approx_distinct_buyers_by_state_month(m.lines, m.silver.customers)


def approx_price_quantiles_by_category_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return approx_price_quantiles_by_category(m.lines, m.silver.products)


def approx_heavy_hitter_sellers_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return approx_heavy_hitter_sellers(Marketplace(spark, raw_root).raw["raw_order_items"])


def stratified_order_sample_query(spark: SparkSession, raw_root: str) -> DataFrame:
    m = Marketplace(spark, raw_root)
    return stratified_order_sample(m.latest, m.silver.customers)
