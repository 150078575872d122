"""Erase buyers' identities, addresses and review texts from every stored layer.

``store_layers`` keeps customers and reviews as delivered (bronze), cleaned (silver) and
modelled (the customer dimension), all in the same buckets by the hash of the customer
or order ID.  An erasure renews only the buckets that its buyers are in, layer by layer,
each from the one below, and replaces them in place, so no earlier version remains.

A request first writes down the IDs that it covers, since the erased rows no longer tell
them.  The rewritten rows are staged before they replace the old ones.  A run that was
stopped can thus be started again at any point; a request that is done changes nothing.
The folder of a request holds IDs and rows without erased values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans import gold as G
from starling.plans import silver as S
from starling.sources.files import path_exists, write_parquet, write_partitioned

BUCKETS = 64
#: The key of each table, and the columns that an erasure sets to NULL.
ERASED = {
    "raw_customers": ("customer_id", (
        "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")),
    "raw_reviews": ("order_id", ("review_comment_title", "review_comment_message")),
}


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _in_buckets(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn("bucket", bucket_of(key)).repartition("bucket")


def _read(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame:
    return spark.read.parquet(path).where(F.col("bucket").isin(buckets))


def store_layers(customers: DataFrame, reviews: DataFrame, lookup: DataFrame, root: str) -> None:
    """Store raw customers and reviews with the layers above them under ``root``; ``lookup`` has the postal prefixes."""
    for name, rows in (("raw_customers", customers), ("raw_reviews", reviews)):
        write_partitioned(_in_buckets(rows, ERASED[name][0]), f"{root}/bronze/{name}", ["bucket"])
    renew_layers(customers.sparkSession, root, lookup, {name: list(range(BUCKETS)) for name in ERASED})


def replace_buckets(rows: DataFrame, path: str, buckets: list[int]) -> None:
    """Replace these buckets of a table by ``rows``; a bucket without new rows becomes empty."""
    write_partitioned(rows, path, ["bucket"])
    filled = {r[0] for r in rows.select("bucket").distinct().collect()}
    none = rows.drop("bucket").limit(0).coalesce(1)
    for bucket in set(buckets) - filled:
        if path_exists(rows.sparkSession, f"{path}/bucket={bucket}"):
            write_parquet(none, f"{path}/bucket={bucket}")


def renew_layers(spark: SparkSession, root: str, lookup: DataFrame, buckets: dict[str, list[int]]) -> None:
    """Renew the given buckets of the silver tables and of the customer dimension from bronze.

    All rows of a customer lie in one bucket, so cleaning a bucket gives the same rows as
    cleaning the whole table.
    """
    for name, clean in (("customers", S.clean_customers), ("reviews", S.clean_reviews)):
        some = buckets[f"raw_{name}"]
        rows = clean(_read(spark, f"{root}/bronze/raw_{name}", some).drop("bucket"))
        replace_buckets(_in_buckets(rows, ERASED[f"raw_{name}"][0]), f"{root}/silver/{name}", some)
    some = buckets["raw_customers"]
    customers = _read(spark, f"{root}/silver/customers", some).drop("bucket")
    replace_buckets(_in_buckets(G.dim_customers(customers, lookup), "customer_key"), f"{root}/gold/dim_customers", some)


def _once(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as stored under ``path`` by this or an earlier run."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_parquet(rows, path)
    return spark.read.parquet(path)


def erase_buyers(spark: SparkSession, root: str, buyers: DataFrame, orders: DataFrame, lookup: DataFrame, request: str) -> DataFrame:
    """Erase ``buyers`` (customer_unique_id) from all layers under ``root``; return the rows covered.

    ``orders`` are the raw orders, ``request`` is the request's own name.  Covered are all
    customer rows with a customer_id that one of the buyers has, and all reviews of orders
    with such a customer_id; rows stay, with NULL in the columns of ``ERASED``.  The result
    has table_name, total_rows and erased_rows, the rows covered.
    """
    work = f"{root}/erasures/{request}"
    known = spark.read.parquet(f"{root}/bronze/raw_customers").join(buyers, "customer_unique_id", "left_semi")
    customer_ids = _once(spark, known.select("customer_id").distinct(), f"{work}/raw_customers_ids")
    order_ids = _once(spark, orders.join(customer_ids, "customer_id", "left_semi").select("order_id").distinct(), f"{work}/raw_reviews_ids")
    covered = {"raw_customers": customer_ids, "raw_reviews": order_ids}
    buckets = {name: sorted(r[0] for r in ids.select(bucket_of(ERASED[name][0])).distinct().collect()) for name, ids in covered.items()}
    if not path_exists(spark, f"{work}/done/_SUCCESS"):
        for name, ids in covered.items():
            key, columns = ERASED[name]
            rows = _read(spark, f"{root}/bronze/{name}", buckets[name])
            marked = rows.join(ids.withColumn("__erased", F.lit(True)), key, "left").select(
                *[F.when(F.col("__erased").isNull(), F.col(c)).alias(c) if c in columns else c for c in rows.columns],
            )
            staged = _once(spark, marked, f"{work}/{name}")
            write_partitioned(staged.repartition("bucket"), f"{root}/bronze/{name}", ["bucket"])
        renew_layers(spark, root, lookup, buckets)
        write_parquet(spark.range(1), f"{work}/done")
    counts = []
    for name, ids in covered.items():
        rows = spark.read.parquet(f"{root}/bronze/{name}").select(ERASED[name][0])
        hit = rows.join(ids, ERASED[name][0], "left_semi").agg(F.count("*").alias("erased_rows"))
        total = rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("total_rows"))
        counts.append(total.join(hit))
    return counts[0].union(counts[1])
