"""Reviews during late spells against SQL, and changes between facts against counted rows."""

from __future__ import annotations

import collections
import datetime as dt

from starling.plans import changes, late_spells
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

FACT = (
    "fact_key long, order_id string, order_purchase_timestamp timestamp_ntz, item_price double, "
    "total_order_value double, payment_types string"
)


def test_late_spells_match_the_sql(spark, dataset):
    folder, con = dataset
    found = late_spells.seller_late_spell_reviews_query(spark, folder)
    assert_same_rows(rows_of_spark(found), rows_of_duck(con, late_spells.SELLER_LATE_SPELL_REVIEWS_SQL, found.columns), "spells")


def test_adjacent_and_nested_spells(spark):
    """Made-up orders: one inside another, one that follows the next day, and one after a day's gap."""
    def day(n):
        return dt.datetime(2024, 1, n, 12)

    late = [("a", 1, 9), ("b", 3, 5), ("c", 9, 11), ("d", 12, 13), ("e", 20, 20)]
    latest = spark.createDataFrame([(o, "delivered", day(e), day(d)) for o, e, d in late],
                                   "order_id string, order_status string, estimated_at timestamp_ntz, delivered_at timestamp_ntz")
    lines = spark.createDataFrame([("s", o) for o, *_ in late for _ in range(2)], "seller_id string, order_id string")
    reviews = spark.createDataFrame([("e", 5, day(2)), ("e", 5, day(2)), ("a", 1, day(11)), ("a", 1, day(12)), ("b", 9, day(4))],
                                    "order_id string, review_score int, review_creation_date date")
    found = late_spells.seller_late_spell_reviews(lines, latest, reviews).orderBy("spell_start").collect()
    assert [(r.spell_start.day, r.spell_end.day, r.late_orders, r.reviews, r.avg_score) for r in found] == [(2, 11, 3, 3, 11 / 3), (13, 13, 1, 0, None)]


def test_changes_equal_the_difference_of_counted_rows(spark):
    """Made-up facts with repeated rows, NULLs and values that only look different."""
    time = dt.datetime(2024, 1, 1, 8)
    same = [("a", time, 1.0, 2.0, "card, voucher"), (None, None, None, None, None), ("b", time, 1.0, 3.0, "")] * 2
    old = [*same, ("a", time, 5.0, 2.0, "card"), ("c", None, 1.0, 1.0, "card"), ("c", None, 1.0, 1.0, "card")]
    new = [*same[1:], ("a", time, 1.0, 2.0000001, "voucher, card"), ("a", time, 6.0, 2.0, "card"), ("c", None, 1.0, 1.0, "card"), same[1]]
    old_fact, new_fact = (spark.createDataFrame([(i + k, *r) for i, r in enumerate(rows)], FACT) for k, rows in ((0, old), (50, new)))

    def counted(rows):
        return collections.Counter(same[0] if r[2:4] == (1.0, 2.0000001) else r for r in rows)

    expected = {("added", n, *r) for r, n in (counted(new) - counted(old)).items()}
    expected |= {("removed", n, *r) for r, n in (counted(old) - counted(new)).items()}
    assert {tuple(r) for r in changes.fact_changes(old_fact, new_fact).collect()} == expected
    swap = {"added": "removed", "removed": "added"}
    assert {(swap[c], *r) for c, *r in changes.fact_changes(new_fact, old_fact).collect()} == expected
    assert changes.fact_changes(old_fact, old_fact).isEmpty()
