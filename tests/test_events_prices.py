"""Sessions, event properties and price changes against plain computations."""

from __future__ import annotations

import collections
import datetime as dt
import random
import uuid

from pyspark.sql import types as T

from starling.plans import events, prices
from starling.plans.conformed import Conformed
from starling.session import Tables
from starling.streaming import sessions
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

START = dt.datetime(2024, 1, 1, 23, 0)


def plain_sessions(rows):
    by_user = collections.defaultdict(set)
    for event_id, ts, user, kind in rows:
        if user is not None and ts is not None:
            by_user[user].add((ts, event_id, kind == "purchase"))
    found = []
    for user, seen in by_user.items():
        current = []
        for event in [*sorted(seen), None]:
            if current and (event is None or event[0] - current[-1][0] > dt.timedelta(minutes=30)):
                found.append((user, current[0][0], current[-1][0], len({e for _, e, _ in current}), len({e for _, e, p in current if p})))
                current = []
            current.append(event)
    return sorted(found)


def test_sessions_equal_a_batch_computation_whatever_the_batches(spark, scratch_dir):
    """Made-up events in random order: late ones join sessions, one user has a third of all."""
    draw = random.Random(4)
    rows = [
        (draw.randrange(300), START + dt.timedelta(minutes=draw.randrange(6000)) if draw.random() > 0.02 else None,
         draw.choice([1, 1, 1, 2, 3, 4, 5, 6, None]), draw.choice(["purchase", "view", "Purchase", None]))
        for _ in range(500)
    ]
    rows += [(900, START, 7, "view"), (901, START + dt.timedelta(minutes=60), 7, "view"), (900, START, 7, "view"),
             (902, START + dt.timedelta(minutes=30), 7, "purchase"), (903, START + dt.timedelta(minutes=91), 7, "view")]
    work, source = (f"{scratch_dir}/{uuid.uuid4().hex}" for _ in range(2))
    for cut in ((0, 200), (200, 502), (502, 505)):
        # Each run continues where the one before stopped.
        part = spark.createDataFrame(rows[slice(*cut)], sessions.SOURCE_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(source)
        found = sessions.run_user_sessions(spark, source, work)
        assert sorted(map(tuple, found.collect())) == plain_sessions(rows[:cut[1]])
    assert [r[3:] for r in plain_sessions(rows) if r[0] == 7] == [(3, 1), (1, 0)]


def test_event_properties(spark):
    """Made-up events with changing, mistyped and broken properties."""
    def at(hour):
        return dt.datetime(2024, 1, 1, hour)

    rows = [
        ("a", at(1), '{"k": 1, "s": "1"}'), ("a", at(3), '{"k": 1.5}'), ("a", None, '{"k": "x", "K": null}'), (None, at(2), '{"k": true}'),
        ("b", at(1), None), ("b", at(2), "[1]"), ("b", at(3), "7"), ("b", at(4), "null"), ("b", at(5), "{}"), ("b", at(6), '{"a": '),
        ("b", at(7), ""), ("b", at(8), '{"o": {"k": 1}, "l": [1], " k": -1e3}'), ("b", at(9), '{"a": 1} x'), ("b", at(9), '{"a": 1} {"a": 1}'),
        ("b", at(9), '{"a": 1}] x'), ("b", at(9), '1} x'), ("b", at(9), '1, 2'),
    ]
    schema = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("props", T.StringType())])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in events.event_property_catalog(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("a", "k", "number"): (2, at(1), at(3)), ("a", "s", "string"): (1, at(1), at(1)), ("a", "k", "string"): (1, None, None),
        ("a", "K", "null"): (1, None, None), (None, "k", "boolean"): (1, at(2), at(2)), ("b", None, "missing"): (1, at(1), at(1)),
        ("b", None, "not_object"): (3, at(2), at(4)), ("b", None, "malformed"): (7, at(6), at(9)), ("b", "o", "object"): (1, at(8), at(8)),
        ("b", "l", "array"): (1, at(8), at(8)), ("b", " k", "number"): (1, at(8), at(8)),
    }


def test_price_changes_equal_the_sql(spark, dataset):
    folder, con = dataset
    found = prices.sale_price_changes_query(spark, folder)
    assert_same_rows(rows_of_spark(found), rows_of_duck(con, prices.SALE_PRICE_CHANGES_SQL, found.columns), "sale_price_changes")


def test_price_changes_of_a_product_with_a_third_of_all_sales(spark, dataset):
    folder, _ = dataset
    columns = ["order_id", "order_item_id", "product_id", "purchase_ts", "price"]
    rows = [tuple(r) for r in Conformed(Tables(spark, folder)).lines.select(columns).limit(900).collect()]
    rows = [(o, i, q if n % 3 else "hot", t, p) for n, (o, i, q, t, p) in enumerate(rows)]
    schema = "order_id string, order_item_id int, product_id string, purchase_ts timestamp_ntz, price double"
    found = {(r[0], r[1]): r[5:7] for r in prices.sale_price_changes(spark.createDataFrame(rows, schema)).collect()}
    for order_id, item, product, ts, _ in rows[:300]:
        earlier = [(t, o, i, p) for o, i, q, t, p in rows if q == product and t is not None and ts is not None and t < ts]
        last = max(earlier, key=lambda e: e[:3], default=None)
        assert found[order_id, item] == ((last[0], last[3]) if last else (None, None))
