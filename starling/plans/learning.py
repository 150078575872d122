"""Machine-learning jobs on Spark ML: review risk, delivery time, buyer segments.

Features are built per order with DataFrame aggregations over the sales
lines and joins to the dimensions, and checkpointed once, so the many passes
of model fitting read a stored table instead of re-running the lineage.
Models train on orders purchased before a cut-off date and score the orders
after it, so no later information leaks into training.  Buyer segmentation standardizes recency, frequency and
monetary value, fits k-means and then runs Lloyd steps until the centroids
stop moving, so every centroid is the mean of its members and every buyer
sits with a nearest centroid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import great_circle_km
from starling.plans.analytics import Marketplace, customer_rfm, order_values
from starling.plans.geo import geo_prefix_centroids
from starling.session import shared_root

CUTOFF = dt.datetime(2023, 7, 1)
SECONDS_PER_DAY = 86400.0


def _days(start: str, end: str):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / SECONDS_PER_DAY


def order_features(m: Marketplace) -> DataFrame:
    """One row per sold order with purchase-time facts and its route.

    Columns: order_id, purchase_ts, delivered_at, estimated_at, n_lines,
    price, freight, max_price, weight_kg, volume_cm3, top_category,
    customer_state, seller_state, distance_km, est_days, month, weekday.
    """
    lines = m.lines
    products = m.silver.products.groupBy("product_id").agg(
        F.max("product_weight_kg").alias("w"), F.max("product_volume_cm3").alias("v")
    )
    geo = geo_prefix_centroids(m.raw["raw_geolocation"]).select("zip_prefix", "latitude", "longitude")
    cust = m.silver.customers.join(
        geo.withColumnRenamed("zip_prefix", "zip_code"), "zip_code", "left"
    ).select("customer_id", F.col("state").alias("customer_state"),
             F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng"))
    sell = m.silver.sellers.where(F.col("seller_id").isNotNull()).join(
        geo.withColumnRenamed("zip_prefix", "zip_code"), "zip_code", "left"
    ).select("seller_id", F.col("state").alias("seller_state"),
             F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    per_line = lines.join(products, "product_id", "left").join(sell, "seller_id", "left")
    per_order = per_line.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("price").alias("price"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
        F.max("price").alias("max_price"),
        F.sum("w").alias("weight_kg"),
        F.sum("v").alias("volume_cm3"),
        F.max(F.struct("price", "seller_state", "s_lat", "s_lng")).alias("main"),
    )
    tops = order_values(lines, m.silver.products).select("order_id", "top_category")
    orders = m.latest.select("order_id", "customer_id", "purchase_ts", "delivered_at", "estimated_at",
                             "order_status")
    df = orders.join(per_order, "order_id", "left").join(tops, "order_id", "left").join(cust, "customer_id", "left")
    return df.select(
        "order_id", "order_status", "purchase_ts", "delivered_at", "estimated_at", "n_lines", "price",
        "freight", "max_price", "weight_kg", "volume_cm3", "top_category", "customer_state",
        F.col("main.seller_state").alias("seller_state"),
        great_circle_km(F.col("c_lat"), F.col("c_lng"), F.col("main.s_lat"), F.col("main.s_lng")).alias(
            "distance_km"),
        _days("purchase_ts", "estimated_at").alias("est_days"),
        F.month("purchase_ts").cast("double").alias("month"),
        F.dayofweek("purchase_ts").cast("double").alias("weekday"),
    )


_CATEGORICAL = ("top_category", "customer_state", "seller_state")
_NUMERIC_AT_PURCHASE = ("n_lines", "price", "freight", "max_price", "weight_kg", "volume_cm3", "distance_km",
                        "est_days", "month", "weekday")


def _pipeline(numeric: list[str], model) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in _CATEGORICAL]
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_ix" for c in _CATEGORICAL], outputCol="features", handleInvalid="keep"
    )
    return Pipeline(stages=[*indexers, assembler, model])


def _fill(df: DataFrame, numeric: list[str]) -> DataFrame:
    return df.fillna(-1.0, subset=numeric).fillna("none", subset=list(_CATEGORICAL))


def _wall_clock(moment: dt.datetime):
    """A literal that compares with wall-clock times whatever the session's time zone is."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def low_review_classifier(m: Marketplace, cutoff: dt.datetime = CUTOFF, seed: int = 7) -> DataFrame:
    """Probability that an order's reviews average 2 or less, from facts known at delivery."""
    labels = (
        m.silver.reviews.where(F.col("review_score").between(1, 5))
        .groupBy("order_id").agg((F.avg("review_score") <= 2).cast("int").alias("label"))
    )
    feats = order_features(m).where(F.col("purchase_ts").isNotNull()).withColumns({
        "delay_days": _days("estimated_at", "delivered_at"),
        "delivery_days": _days("purchase_ts", "delivered_at"),
        "late": (F.to_date("delivered_at") > F.to_date("estimated_at")).cast("double"),
        "delivered": F.col("delivered_at").isNotNull().cast("double"),
        "dead": F.col("order_status").isin("canceled", "unavailable").cast("double"),
    })
    numeric = list(_NUMERIC_AT_PURCHASE) + ["delay_days", "delivery_days", "late", "delivered", "dead"]
    data = _fill(feats.join(labels, "order_id"), numeric).withColumn(
        "label_d", F.col("label").cast("double")
    ).checkpoint()
    train = data.where(F.col("purchase_ts") < _wall_clock(cutoff))
    test = data.where(F.col("purchase_ts") >= _wall_clock(cutoff))
    model = _pipeline(numeric, GBTClassifier(labelCol="label_d", maxIter=25, maxDepth=4, seed=seed,
                                             maxBins=1024)).fit(train)
    scored = model.transform(test)
    return scored.select("order_id", vector_to_array("probability")[1].alias("probability"),
                         F.col("label").cast("int").alias("label"))


def delivery_days_regression(m: Marketplace, cutoff: dt.datetime = CUTOFF, seed: int = 7) -> DataFrame:
    """Delivery time in days predicted at purchase; absolute-error boosting."""
    feats = order_features(m).where(
        (F.col("order_status") == "delivered") & F.col("purchase_ts").isNotNull()
        & F.col("delivered_at").isNotNull()
    ).withColumn("actual_days", _days("purchase_ts", "delivered_at"))
    numeric = list(_NUMERIC_AT_PURCHASE)
    data = _fill(feats, numeric).checkpoint()
    train = data.where(F.col("purchase_ts") < _wall_clock(cutoff))
    test = data.where(F.col("purchase_ts") >= _wall_clock(cutoff))
    model = _pipeline(numeric, GBTRegressor(labelCol="actual_days", lossType="absolute", maxIter=40,
                                            maxDepth=5, seed=seed, maxBins=1024)).fit(train)
    return model.transform(test).select(
        "order_id", "actual_days", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days")
    )


# ------------------------------------------------------------------ k-means

def _nearest(centers: list[list[float]], cols: list[str]):
    dists = [
        F.sqrt(sum((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, center)))
        for center in centers
    ]
    best = F.least(*dists)
    seg = F.lit(None).cast("int")
    for i in reversed(range(len(dists))):
        seg = F.when(dists[i] == best, F.lit(i)).otherwise(seg)
    return seg, best


def customer_segments_kmeans(rfm: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Five buyer segments over standardized recency, log frequency and log value.

    Standardization uses population mean and standard deviation (six scalars
    from one aggregate).  Spark ML's k-means seeds the centroids; Lloyd steps
    then alternate assignment (nearest of k literal centroids, a per-row
    expression) and update (one grouped mean) until no buyer changes segment.  Only k centroids ever reach the driver.
    """
    cols = ["r", "f", "m"]
    raw = rfm.select(
        "customer_unique_id",
        F.col("recency_days").cast("double").alias("r0"),
        F.log1p(F.col("frequency").cast("double")).alias("f0"),
        F.log1p(F.col("monetary").cast("double")).alias("m0"),
    )
    stats = raw.agg(*[F.avg(f"{c}0").alias(f"mu_{c}") for c in cols],
                    *[F.stddev_pop(f"{c}0").alias(f"sd_{c}") for c in cols]).first()
    feats = raw.select("customer_unique_id", *[
        ((F.col(f"{c}0") - stats[f"mu_{c}"]) / (stats[f"sd_{c}"] or 1.0)).alias(c) for c in cols
    ]).checkpoint()
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    seeded = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9).fit(vec)
    centers = [list(map(float, c)) for c in seeded.clusterCenters()]
    while True:
        seg, dist = _nearest(centers, cols)
        means = feats.withColumn("segment", seg).groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols])
        found = {r["segment"]: [r[c] for c in cols] for r in means.collect()}
        empty = [i for i in range(len(centers)) if i not in found]
        if empty:
            # empty segments restart at the buyers farthest from their centroids
            far = feats.withColumn("d", dist).groupBy(*cols).agg(F.max("d").alias("d"))
            rows = far.where("d > 0").orderBy(F.col("d").desc(), *cols).limit(len(empty)).collect()
            found |= {i: [r[c] for c in cols] for i, r in zip(empty, rows)}
        old, centers = centers, [found.get(i, centers[i]) for i in range(len(centers))]
        if empty and not rows:  # fewer distinct buyers than segments
            break
        moved = _nearest(centers, cols)[0] != _nearest(old, cols)[0]
        if not empty and feats.where(moved).isEmpty():
            break
    seg, dist = _nearest(centers, cols)
    return feats.select("customer_unique_id", seg.alias("segment"), dist.alias("distance"))


# ---------------------------------------------------- (spark, root) queries

def low_review_classifier_query(spark: SparkSession, raw_root: str) -> DataFrame:
    shared_root(spark)
    return low_review_classifier(Marketplace(spark, raw_root))


def delivery_days_regression_query(spark: SparkSession, raw_root: str) -> DataFrame:
    shared_root(spark)
    return delivery_days_regression(Marketplace(spark, raw_root))


def customer_segments_kmeans_query(spark: SparkSession, raw_root: str) -> DataFrame:
    shared_root(spark)
    m = Marketplace(spark, raw_root)
    return customer_segments_kmeans(customer_rfm(m.lines, m.silver.customers))

