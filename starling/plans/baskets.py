"""Basket analysis: products bought together.

Co-purchase pairs prune products bought in fewer than ``min_orders`` orders
before pairing (a pair can never be more frequent than either product), list
pairs only inside baskets of bounded size, and count large baskets through
membership joins, so no single basket expands into all of its pairs.

Bundles are the connected components of the graph that links products bought
in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.components import connected_components
from starling.plans.analytics import Marketplace
from starling.session import shared_root


def _pairs(members: DataFrame) -> DataFrame:
    """(product_a, product_b, order_id) for every two products of one basket, a < b."""
    a = members.select("order_id", F.col("product_id").alias("product_a"))
    b = members.select("order_id", F.col("product_id").alias("product_b"))
    return a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))


def product_copurchase_pairs(lines: DataFrame, min_orders: int = 3, large_basket: int = 64) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders`` orders.

    Products bought in fewer than ``min_orders`` orders cannot be in such a
    pair and are dropped first.  Pairs are listed only inside baskets of at
    most ``large_basket`` products, a bounded number per basket.  For larger
    baskets the count of a pair already listed is found by joining the pair
    with those baskets' memberships, and new pairs are listed only among
    products that appear in at least ``min_orders`` large baskets (a pair
    found nowhere else needs that many).  So one huge order never expands into
    all of its pairs, and every count stays exact.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("m"))
    tagged = kept.join(sizes, "order_id")
    small = tagged.where(F.col("m") <= large_basket).select("order_id", "product_id")
    large = tagged.where(F.col("m") > large_basket).select("order_id", "product_id")

    listed = _pairs(small).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("s"))
    in_large = (
        listed.select("product_a", "product_b")
        .join(large.select(F.col("product_id").alias("product_a"), "order_id"), "product_a")
        .join(large.select(F.col("product_id").alias("product_b"), "order_id"), ["product_b", "order_id"])
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("l"))
    )
    counted = listed.join(in_large, ["product_a", "product_b"], "left").select(
        "product_a", "product_b", (F.col("s") + F.coalesce(F.col("l"), F.lit(0))).alias("orders")
    )
    recurring = large.groupBy("product_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= min_orders)
    large_only = (
        _pairs(large.join(recurring.select("product_id"), "product_id", "left_semi"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
        .join(listed.select("product_a", "product_b"), ["product_a", "product_b"], "left_anti")
    )
    return counted.unionByName(large_only).where(F.col("orders") >= min_orders)


PRODUCT_COPURCHASE_PAIRS_SQL = """
WITH l AS ({lines}), b AS (SELECT DISTINCT order_id, product_id FROM l)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def product_bundle_components(lines: DataFrame) -> DataFrame:
    """The bundle of every product: those linked to it, directly or through others, by a common order.

    Each order links its products to the smallest of them, so no pairs are listed.
    """
    members = lines.select("order_id", "product_id").distinct()
    first = members.groupBy("order_id").agg(F.min("product_id").alias("first"))
    comps = connected_components(members.join(first, "order_id").select("product_id", "first"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"), "component_size"
    )


def product_copurchase_pairs_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return product_copurchase_pairs(Marketplace(spark, raw_root).lines)


def product_bundle_components_query(spark: SparkSession, raw_root: str) -> DataFrame:
    shared_root(spark)
    return product_bundle_components(Marketplace(spark, raw_root).lines)
