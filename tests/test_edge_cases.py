"""Edge cases of the cleaning and modelling rules, with ANSI mode on and off.

Every row in this module is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starling.plans import gold, silver
from starling.schemas import RAW_SCHEMAS


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_customers_cast_case_and_complete_row(spark, ansi):
    df = raw(spark, "raw_customers", [
        ("c1", "u1", "01037", "SÃO paulo", "sp"),
        ("c2", "u2", "x", "campinas", "SP"),
        ("c3", "u3", "12345", None, "SP"),
        ("c3", "u3", "12345", "mogi-guacu", "SP"),
        ("c4", "u4", " 4.5 ", "d'oeste", "rj"),
    ])
    out = {r["customer_id"]: tuple(r) for r in silver.clean_customers(df).collect()}
    assert out["c1"] == ("c1", "u1", 1037, "São Paulo", "SP")
    assert "c2" not in out
    assert out["c3"] == ("c3", "u3", 12345, "Mogi-guacu", "SP")
    assert out["c4"] == ("c4", "u4", 4, "D'oeste", "RJ")


def test_geolocation_rounding_and_null_prefix(spark, ansi):
    df = raw(spark, "raw_geolocation", [
        ("01000", -23.5455, 0.5005, "a", "sp"), (None, 1.0, 1.0, "b", "sp"), (None, 2.0, 2.0, "c", "sp"),
    ])
    rows = silver.clean_geolocation(df).collect()
    assert len(rows) == 2
    one = [r for r in rows if r["zip_prefix"] == 1000][0]
    assert (one["latitude"], one["longitude"]) == (-23.546, 0.501)
    assert gold.geo_lookup(silver.clean_geolocation(df)).count() == 1


def test_orders_delay_and_unparseable_time(spark, ansi):
    df = raw(spark, "raw_orders", [
        ("o1", "c1", "delivered", "2021-01-01 10:00:00", None, None, "2021-01-02 00:01:00", "2021-01-01 23:59:00"),
        ("o2", "c1", "created", "n/a", "05/01/2021 10:00", None, None, "2021-01-20"),
        ("o3", None, "created", "2021-01-01 10:00:00", None, None, None, None),
    ])
    out = {r["order_id"]: r for r in silver.clean_orders(df).collect()}
    assert set(out) == {"o1", "o2"}
    assert out["o1"]["delivery_delay"] == 1
    assert out["o2"]["order_purchase_timestamp"] is None and out["o2"]["order_approved_at"] is None
    assert out["o2"]["order_estimated_delivery_date"] == dt.datetime(2021, 1, 20)
    dates = gold.dim_date(silver.clean_orders(df)).collect()
    assert [d["full_date"] for d in dates] == [dt.date(2021, 1, 1)]


def test_items_keep_duplicates_and_null_prices(spark, ansi):
    df = raw(spark, "raw_order_items", [
        ("o1", 1, "p1", "s1", "x", 10.0, 1.0), ("o1", 1, "p1", "s1", "x", 10.0, 1.0),
        ("o1", 2, "p2", "s1", "x", None, None), ("o1", 3, None, "s1", "x", 5.0, 1.0),
    ])
    assert silver.clean_order_items(df).count() == 3


def test_payment_recode_is_exact(spark, ansi):
    df = raw(spark, "raw_payments", [
        ("o1", 1, "boleto", "3", 1.0), ("o1", 2, "Boleto", "n/a", 1.0), ("o1", 3, None, "0", 1.0),
        ("o1", 4, "BOLETO ", " 2", 1.0), (None, 5, "boleto", "1", 1.0),
    ])
    out = sorted((r["payment_sequential"], r["payment_type"], r["payment_installments"])
                 for r in silver.clean_payments(df).collect())
    assert out == [(1, "bank slip", 3), (2, "Boleto", None), (3, None, 0), (4, "BOLETO ", 2)]


def test_review_scores(spark, ansi):
    df = raw(spark, "raw_reviews", [
        ("r1", "o1", "4.5", None, None, "2021-01-01 00:00:00", "2021-01-02 10:00:00"),
        ("r2", "o1", "n/a", None, None, "2021-01-01", "bad"),
        ("r3", "o1", "9", None, None, None, None),
        ("r4", "o1", " 5", None, None, None, None),
        (None, "o1", "5", None, None, None, None),
    ])
    out = {r["review_id"]: r for r in silver.clean_reviews(df).collect()}
    assert [out[k]["review_score"] for k in ("r1", "r2", "r3", "r4")] == [4, None, 9, 5]
    assert out["r1"]["review_creation_date"] == dt.date(2021, 1, 1)
    assert out["r2"]["review_answer_timestamp"] is None


def test_products_translation_and_volume(spark, ansi):
    products = raw(spark, "raw_products", [
        ("p1", "beleza", 1, 1, 1, 500, 2000, 2000, 2000),
        ("p2", "sem_traducao", 1, 1, 1, 0, 10, None, 10),
        ("p3", None, None, None, None, None, 1, 1, 1),
    ])
    lookup = spark.createDataFrame([("beleza", "beauty")], RAW_SCHEMAS["raw_category_translation"])
    out = {r["product_id"]: r for r in silver.clean_products(products, lookup).collect()}
    assert out["p1"]["product_category"] == "beauty" and out["p1"]["product_volume_cm3"] == 8e9
    assert out["p1"]["product_weight_kg"] == 0.5
    assert out["p2"]["product_category"] == "sem_traducao" and out["p2"]["product_volume_cm3"] is None
    assert out["p3"]["product_category"] == "Unknown"


def test_dim_date_attributes(spark, ansi):
    df = raw(spark, "raw_orders", [
        ("o1", "c", "x", "2018-01-07 10:00:00", None, None, None, None),
        ("o2", "c", "x", "2018-01-07 11:00:00", None, None, None, None),
        ("o3", "c", "x", "2018-01-10 11:00:00", None, None, None, None),
        ("o4", "c", "x", None, None, None, None, None),
    ])
    rows = gold.dim_date(silver.clean_orders(df)).orderBy("date_key").collect()
    assert [(r["full_date"], r["date_key"]) for r in rows] == [(dt.date(2018, 1, 7), 1), (dt.date(2018, 1, 10), 2)]
    first = rows[0]
    assert (first["day_name"], first["day_of_week"], first["is_weekend"], first["quarter"]) == ("Sunday", 1, True, 1)


def _metrics_inputs(spark, order_rows):
    orders = silver.clean_orders(raw(spark, "raw_orders", order_rows))
    payments = silver.clean_payments(raw(spark, "raw_payments", [
        ("o1", 1, "credit_card", "1", 60.0), ("o1", 2, "voucher", "1", 40.0)]))
    reviews = silver.clean_reviews(raw(spark, "raw_reviews", [
        ("r1", "o1", "5", None, None, None, None), ("r2", "o1", "2", None, None, None, None)]))
    return orders, payments, reviews


def test_order_metrics_count_payments_once(spark, ansi):
    row = ("o1", "c1", "delivered", "2021-01-01 10:00:00", None, None, None, None)
    other = ("o2", "c2", "created", "2021-01-02 10:00:00", None, None, None, None)
    orders, payments, reviews = _metrics_inputs(spark, [row, other])
    m = {r["order_id"]: r for r in gold.order_metrics(orders, payments, reviews).collect()}
    assert m["o1"]["total_order_value"] == 100 and m["o1"]["avg_review_score"] == 3.5
    assert m["o1"]["payment_types"] == "credit_card, voucher"
    assert m["o2"]["total_order_value"] is None and m["o2"]["payment_types"] == ""
    assert m["o2"]["avg_review_score"] is None
    fan = {r["order_id"]: r for r in gold.order_metrics(orders, payments, reviews, fanout=True).collect()}
    assert fan["o1"]["total_order_value"] == 200
    orders2, _, _ = _metrics_inputs(spark, [row, row])
    fan2 = gold.order_metrics(orders2, payments, reviews, fanout=True).collect()
    assert len(fan2) == 1 and fan2[0]["total_order_value"] == 400


def test_fact_drops_orphans_on_both_sides(spark, ansi):
    orders, payments, reviews = _metrics_inputs(spark, [
        ("o1", "c1", "delivered", "2021-01-01 10:00:00", None, None, None, None),
        ("o9", "c9", "created", "2021-01-02 10:00:00", None, None, None, None),
    ])
    items = silver.clean_order_items(raw(spark, "raw_order_items", [
        ("o1", 1, "p1", "s1", "x", 10.0, 1.0), ("o404", 1, "p1", "s1", "x", 10.0, 1.0)]))
    fact = gold.fact_sales(items, gold.order_metrics(orders, payments, reviews), gold.dim_date(orders))
    rows = fact.collect()
    assert [r["order_id"] for r in rows] == ["o1"] and rows[0]["date_key"] == 1
