"""The incrementally kept star against a full build from the same rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starling.plans import incremental_star as star
from starling.plans.gold import Gold
from starling.plans.jobs import KeyViolationError
from starling.plans.silver import Silver
from starling.schemas import GOLD_KEYS, RAW_SCHEMAS
from starling.sources import keyed
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import RAW_NAMES, data_dir


def deliveries(spark, folder, order):
    """Every raw table dealt at random over deliveries, so that an order's rows arrive apart."""
    parts = []
    for n in order:
        whole = {t: spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in RAW_NAMES}
        dealt = F.pmod(F.xxhash64(F.col("_metadata.row_index")), F.lit(len(order))) == n
        parts.append({t: df.where(dealt) for t, df in whole.items()})
    return parts


def assert_equals_full_build(spark, root, delivered):
    raw = {t: delivered[0][t] for t in RAW_NAMES}
    for part in delivered[1:]:
        raw = {t: raw[t].unionByName(part[t]) for t in RAW_NAMES}
    built = Gold(Silver(raw))
    for name, table in star.read_star(spark, root).items():
        expected = getattr(built, name)
        assert table.columns == expected.columns
        columns = [c for c in table.columns if c != "fact_key"]
        assert_same_rows(rows_of_spark(table.select(columns)), rows_of_spark(expected.select(columns)), name)


@pytest.mark.parametrize(("folder", "order"), [("sf0.001", (2, 0, 1)), ("odd", (0, 1))])
def test_equals_a_full_build_after_every_delivery(spark, scratch_dir, folder, order):
    root, done = f"{scratch_dir}/{uuid.uuid4().hex}", []
    for n, part in enumerate(deliveries(spark, folder, order)):
        star.apply_delivery(spark, part, root, f"d{n}")
        done.append(part)
        assert_equals_full_build(spark, root, done)
    before = rows_of_spark(star.read_star(spark, root)["fact_sales"].drop("fact_key"))
    assert star.apply_delivery(spark, done[-1], root, f"d{len(order) - 1}") == {}
    assert_same_rows(rows_of_spark(star.read_star(spark, root)["fact_sales"].drop("fact_key")), before, "repeated")
    keys = star.read_star(spark, root)["fact_sales"].select("fact_key")
    assert keys.distinct().count() == keys.count()


def test_order_parts_move_once_to_merge_and_be_stored(spark):
    parts = star.order_parts(deliveries(spark, "sf0.001", (0,))[0])
    merged = star.merge_parts(keyed._deal(parts, "order_id", keyed.LEAST_BUCKETS, star.PART))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_a_stopped_delivery_is_invisible_and_can_be_replaced(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/{uuid.uuid4().hex}"
    first, stopped, other = deliveries(spark, "sf0.001", (0, 1, 2))
    star.apply_delivery(spark, first, root, "first")
    for step in ("fact_lines", "new_violations"):
        with monkeypatch.context() as m:
            m.setattr(star, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                star.apply_delivery(spark, stopped, root, "stopped")
    assert_equals_full_build(spark, root, [first])
    # Another delivery takes the version number of the stopped one; nothing of that may shine through.
    other = {t: df if t != "raw_customers" else df.limit(0) for t, df in other.items()}
    star.apply_delivery(spark, other, root, "other")
    assert_equals_full_build(spark, root, [first, other])


def test_violations_and_missing_tables(spark, scratch_dir):
    """Made-up rows: an item whose customer, product and seller are unknown."""
    def rows(table, **values):
        schema = RAW_SCHEMAS[table]
        return spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema)

    root = f"{scratch_dir}/{uuid.uuid4().hex}"
    raw = {
        "raw_orders": rows("raw_orders", order_id="o", customer_id="c", order_purchase_timestamp="2023-05-02 10:00:00"),
        "raw_order_items": rows("raw_order_items", order_id="o", order_item_id=1, product_id="p", seller_id="s", price=2.0),
    }
    with pytest.raises(KeyViolationError):
        star.apply_delivery(spark, raw, root, "d", strict=True)
    assert star.applied_deliveries(spark, root) == {}
    assert star.apply_delivery(spark, raw, root, "d") == dict.fromkeys(GOLD_KEYS, 0) | {"fact_sales": 3}
    assert star.read_star(spark, root)["fact_sales"].first().date_key == 1
