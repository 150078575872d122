"""Model quality laws on held-out orders, and k-means fixed-point laws."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starling.plans import learning
from starling.plans.analytics import Marketplace, customer_rfm
from tests.conftest import data_dir


def test_low_review_classifier_ranks_held_out_orders(spark):
    m = Marketplace(spark, data_dir("sf0.01"))
    scored = learning.low_review_classifier(m).cache()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(
        scored.withColumn("y", F.col("label").cast("double"))
    )
    assert auc >= 0.70
    late = m.latest.select("order_id", (F.to_date("delivered_at") > F.to_date("estimated_at")).alias("late"))
    means = {r["late"]: r["p"] for r in scored.join(late, "order_id").where(F.col("late").isNotNull())
             .groupBy("late").agg(F.avg("probability").alias("p")).collect()}
    assert means[True] > means[False]
    assert scored.join(m.latest, "order_id").where(F.col("purchase_ts") < F.lit(learning.CUTOFF)).count() == 0


def test_delivery_regression_beats_the_median(spark):
    m = Marketplace(spark, data_dir("sf0.01"))
    pred = learning.delivery_days_regression(m).cache()
    assert pred.where(F.col("predicted_days") < 0).count() == 0
    days = F.timestamp_diff("SECOND", F.col("purchase_ts"), F.col("delivered_at")) / 86400.0
    train = m.latest.where((F.col("order_status") == "delivered") & F.col("delivered_at").isNotNull()
                           & (F.col("purchase_ts") < F.lit(learning.CUTOFF)))
    median = train.agg(F.percentile(days, 0.5)).first()[0]
    mae = pred.agg(F.avg(F.abs(F.col("actual_days") - F.col("predicted_days")))).first()[0]
    base = pred.agg(F.avg(F.abs(F.col("actual_days") - F.lit(median)))).first()[0]
    assert mae < base


def test_kmeans_is_a_fixed_point(spark):
    m = Marketplace(spark, data_dir("sf0.01"))
    rfm = customer_rfm(m.lines, m.silver.customers)
    seg = learning.customer_segments_kmeans(rfm).collect()
    assert {r["segment"] for r in seg} == set(range(5))
    rows = rfm.collect()
    feats = {}
    cols = [[float(r["recency_days"]), math.log1p(r["frequency"]), math.log1p(r["monetary"])] for r in rows]
    mus = [sum(c[i] for c in cols) / len(cols) for i in range(3)]
    sds = [math.sqrt(sum((c[i] - mus[i]) ** 2 for c in cols) / len(cols)) or 1.0 for i in range(3)]
    for r, c in zip(rows, cols):
        feats[r["customer_unique_id"]] = [(c[i] - mus[i]) / sds[i] for i in range(3)]
    members = {k: [] for k in range(5)}
    for r in seg:
        members[r["segment"]].append(feats[r["customer_unique_id"]])
    centers = {k: [sum(p[i] for p in ps) / len(ps) for i in range(3)] for k, ps in members.items()}
    for r in seg:
        p = feats[r["customer_unique_id"]]
        d = {k: math.dist(p, c) for k, c in centers.items()}
        assert math.isclose(r["distance"], d[r["segment"]], rel_tol=1e-6, abs_tol=1e-9)
        assert d[r["segment"]] <= min(d.values()) * (1 + 1e-6) + 1e-12
