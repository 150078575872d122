"""Connected components over long chains, and jobs in other session time zones."""

from __future__ import annotations

from starling.plans import learning
from starling.plans.analytics import Marketplace
from starling.plans.baskets import product_bundle_components
from tests.conftest import data_dir


def test_a_long_chain_is_one_bundle(spark):
    chain = [(f"o{i}", f"p{1000 - i - j}") for i in range(300) for j in (0, 1)] + [("x", "alone")]
    rows = product_bundle_components(spark.createDataFrame(chain, "order_id string, product_id string")).collect()
    assert {(r.component_id, r.component_size) for r in rows} == {("alone", 1), (min(p for _, p in chain if p != "alone"), 301)}


def test_every_delivered_order_from_the_cutoff_is_predicted(spark):
    m = Marketplace(spark, data_dir("sf0.01"))
    wanted = m.latest.where("order_status = 'delivered' AND delivered_at IS NOT NULL")
    wanted = {r.order_id for r in wanted.where(f"purchase_ts >= timestamp_ntz'{learning.CUTOFF}'").select("order_id").collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r.order_id for r in learning.delivery_days_regression(m).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == wanted
