"""Erased values are in no stored file; everything else stays as it was."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starling.plans import erasure, gold
from starling.plans import silver as S
from starling.session import Tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

LAYERS = ("bronze/raw_customers", "bronze/raw_reviews", "silver/customers", "silver/reviews", "gold/dim_customers")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(spark, request):
    return Tables(spark, data_dir(request.param))


def expected(raw, buyers):
    """The raw tables after the erasure, and how many rows it covers."""
    customers = raw["raw_customers"].toPandas()
    ids = set(customers[customers.customer_unique_id.isin(buyers)].customer_id)
    orders = raw["raw_orders"].toPandas()
    order_ids = set(orders[orders.customer_id.isin(ids)].order_id)
    tables, counts = {}, {}
    for name, covered in (("raw_customers", ids), ("raw_reviews", order_ids)):
        key, columns = erasure.ERASED[name]
        hit = F.col(key).isin(list(covered))
        tables[name] = raw[name].withColumns({c: F.when(~hit, F.col(c)) for c in columns})
        counts[name] = (raw[name].count(), raw[name].where(hit).count())
    return tables, counts


def test_erasure_reaches_every_layer_and_survives_stops(spark, raw, scratch_dir, monkeypatch):
    root, lookup = f"{scratch_dir}/{uuid.uuid4().hex}", gold.geo_lookup(S.clean_geolocation(raw["raw_geolocation"]))
    erasure.store_layers(raw["raw_customers"], raw["raw_reviews"], lookup, root)
    some = raw["raw_customers"].where("customer_unique_id IS NOT NULL").select("customer_unique_id").distinct().orderBy("customer_unique_id").limit(25)
    buyers = [r[0] for r in some.collect()]
    asked = spark.createDataFrame([(b,) for b in buyers], "customer_unique_id string")

    def erase():
        found = erasure.erase_buyers(spark, root, asked, raw["raw_orders"], lookup, "first")
        return {r.table_name: (r.total_rows, r.erased_rows) for r in found.collect()}

    whole = erasure.write_partitioned
    for allowed in (0, 1):
        # The run stops before the customers, then before the reviews are replaced.
        left = [allowed]

        def stopping(*args, left=left):
            left[0] -= 1
            return whole(*args) if left[0] >= 0 else 1 / 0

        with monkeypatch.context() as m:
            m.setattr(erasure, "write_partitioned", stopping)
            with pytest.raises(ZeroDivisionError):
                erase()
    tables, counts = expected(raw, buyers)
    assert erase() == counts
    built = {
        "bronze/raw_customers": tables["raw_customers"], "bronze/raw_reviews": tables["raw_reviews"],
        "silver/customers": S.clean_customers(tables["raw_customers"]), "silver/reviews": S.clean_reviews(tables["raw_reviews"]),
    }
    built["gold/dim_customers"] = gold.dim_customers(built["silver/customers"], lookup)
    for name, table in built.items():
        stored = spark.read.parquet(f"{root}/{name}").select(table.columns)
        assert_same_rows(rows_of_spark(stored), rows_of_spark(table), name)
    everything = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    for name in (*LAYERS, "erasures/first/raw_customers"):
        stored = everything.parquet(f"{root}/{name}")
        if "customer_unique_id" in stored.columns:
            assert stored.join(asked, "customer_unique_id", "left_semi").isEmpty()
    assert erase() == counts
