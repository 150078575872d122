"""Sketches, samples, baskets, text and history against brute force."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starling.plans import approximate, baskets, history, review_text, silver
from starling.plans.analytics import Marketplace, customer_places, with_category
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

LINE_SCHEMA = ("order_id string, order_item_id int, product_id string, seller_id string, price double, "
               "freight_value double, purchase_ts timestamp_ntz, customer_id string")


def make_lines(spark, baskets_by_order):
    rows = []
    for order, products in baskets_by_order.items():
        for i, p in enumerate(products, start=1):
            rows.append((order, i, p, "s", 1.0, None, None, "c"))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_calendar_spine_matches_oracle(spark, dataset):
    folder, con = dataset
    df = history.dim_date_calendar_spine_query(spark, folder)
    sql = history.DIM_DATE_CALENDAR_SPINE_SQL.format(orders=silver.CLEAN_ORDERS_SQL)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, df.columns), "spine")


def test_address_history_versions(spark, dataset):
    folder, _ = dataset
    m = Marketplace(spark, folder)
    hist = history.customer_address_history(m.silver.customers, m.latest)
    events = m.silver.customers.join(m.latest.where(F.col("purchase_ts").isNotNull()), "customer_id")
    assert hist.agg(F.sum("order_count")).first()[0] == events.count()
    per_buyer = defaultdict(list)
    for r in hist.collect():
        per_buyer[r["customer_unique_id"]].append(r)
    for versions in per_buyer.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert [r["is_current"] for r in versions] == [False] * (len(versions) - 1) + [True]
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"] and a["zip_code"] != b["zip_code"]


def test_distinct_buyer_estimates_within_bounds(spark, dataset):
    folder, _ = dataset
    m = Marketplace(spark, folder)
    est = approximate.approx_distinct_buyers_by_state_month(m.lines, m.silver.customers)
    exact = (
        m.lines.join(customer_places(m.silver.customers), "customer_id")
        .groupBy("state", F.date_format("purchase_ts", "yyyy-MM").alias("month"))
        .agg(F.countDistinct("buyer").alias("exact"))
    )
    rows = est.join(exact, [est["state"].eqNullSafe(exact["state"]), est["month"] == exact["month"]]).collect()
    assert len(rows) == exact.count() == est.count()
    errs = [abs(r["approx_buyers"] - r["exact"]) / r["exact"] for r in rows]
    assert all(r["approx_buyers"] == r["exact"] for r in rows if r["exact"] < 100)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_price_quantiles_hit_the_rank(spark, dataset):
    folder, _ = dataset
    m = Marketplace(spark, folder)
    got = {r["category"]: r for r in approximate.approx_price_quantiles_by_category(m.lines, m.silver.products)
           .collect()}
    prices = defaultdict(list)
    for r in with_category(m.lines, m.silver.products).select("category", "price").collect():
        prices[r["category"]].append(r["price"])
    for cat, vals in prices.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (cat, q)


def test_heavy_hitters_bounds(spark, dataset):
    folder, _ = dataset
    items = spark.read.parquet(f"{folder}/raw_order_items.parquet").where(F.col("seller_id").isNotNull())
    n = items.count()
    exact = {r["seller_id"]: r["count"] for r in items.groupBy("seller_id").count().collect()}
    got = {r["seller_id"]: r["approx_lines"] for r in approximate.approx_heavy_hitter_sellers(items).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(got[s] - exact[s]) <= 0.001 * n for s in got)


def test_stratified_sample_sizes_and_stability(spark, dataset):
    folder, _ = dataset
    m = Marketplace(spark, folder)
    a = approximate.stratified_order_sample(m.latest, m.silver.customers)
    b = approximate.stratified_order_sample(m.latest.repartition(13), m.silver.customers)
    assert sorted(r["order_id"] for r in a.collect()) == sorted(r["order_id"] for r in b.collect())
    strata = (
        m.latest.join(customer_places(m.silver.customers), "customer_id", "left")
        .groupBy("state").count().collect()
    )
    got = Counter(r["state"] for r in a.collect())
    for r in strata:
        assert got[r["state"]] == max(1, int(math.floor(0.01 * r["count"] + 0.5))), r["state"]
    assert a.select("order_id").distinct().count() == a.count()


@pytest.mark.parametrize("large_basket", [64, 2, 1])
def test_copurchase_pairs_match_brute_force(spark, large_basket):
    # made-up baskets: repeated products in one order, a product in one order only, big baskets
    data = {"o1": ["a", "b", "c", "a"], "o2": ["a", "b"], "o3": ["b", "a", "c"], "o4": ["c", "d"],
            "o5": ["a", "c"], "o6": ["d"], "o7": ["a", "b", "c", "d", "e"], "o8": ["b", "c", "d", "e"],
            "o9": ["c", "d", "e", "f"], "o10": [f"h{i}" for i in range(30)] + ["a"]}
    got = {(r["product_a"], r["product_b"]): r["orders"]
           for r in baskets.product_copurchase_pairs(make_lines(spark, data), large_basket=large_basket).collect()}
    pairs = Counter()
    for products in data.values():
        ps = sorted(set(products))
        for i in range(len(ps)):
            for j in range(i + 1, len(ps)):
                pairs[(ps[i], ps[j])] += 1
    assert got == {p: c for p, c in pairs.items() if c >= 3}


def test_bundle_components_match_union_find(spark):
    # a long chain, a star, a single-product order, and a repeated line
    data = {f"c{i}": [f"p{i:02d}", f"p{i + 1:02d}"] for i in range(12)}
    data.update({"s1": ["x1", "x0"], "s2": ["x2", "x0"], "s3": ["z"], "s4": ["x1", "x1"]})
    got = {r["product_id"]: (r["component_id"], r["component_size"])
           for r in baskets.product_bundle_components(make_lines(spark, data)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for products in data.values():
        for p in products[1:]:
            ra, rb = find(products[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        find(products[0])
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    assert got == expected


def test_keyword_counts_match_python(spark, dataset):
    folder, _ = dataset
    reviews = Marketplace(spark, folder).silver.reviews
    got = [(r["score_group"], r["rank"], r["word"], r["occurrences"], r["reviews"])
           for r in review_text.review_keyword_counts(reviews).collect()]
    occ, rev = defaultdict(Counter), defaultdict(Counter)
    for r in reviews.select("review_score", "review_comment_message").collect():
        s, msg = r["review_score"], r["review_comment_message"]
        if msg is None or s is None or not 1 <= s <= 5 or s == 3:
            continue
        g = "low" if s <= 2 else "high"
        words = [w for w in re.split(r"[^\w]|[\d_]", unicodedata.normalize("NFC", msg).lower()) if w]
        words = [w for part in words for w in re.findall(r"[^\W\d_]+", part)]
        occ[g].update(words)
        rev[g].update(set(words))
    expected = []
    for g in occ:
        ranked = sorted(occ[g].items(), key=lambda kv: (-kv[1], kv[0]))[:50]
        expected += [(g, i + 1, w, c, rev[g][w]) for i, (w, c) in enumerate(ranked)]
    assert sorted(got) == sorted(expected)


def test_sequence_operators_equal_plain_windows(spark):
    from pyspark.sql import Window

    from starling.operators.sequence import previous_in_group, running_sum_in_group

    # made-up events: one hot key over many days (with equal times), two small keys
    rows = [("hot", f"2021-01-{1 + i % 20:02d} {i % 3:02d}:00:00", f"o{i:04d}", i % 2) for i in range(600)]
    rows += [("a", "2021-02-01 10:00:00", "x1", 1), ("a", "2021-02-03 10:00:00", "x2", 0), ("b", "2021-03-01 00:00:00",
                                                                                            "y1", 1)]
    df = spark.createDataFrame(rows, "k string, t string, id string, v int").withColumn(
        "ts", F.col("t").cast("timestamp_ntz")).drop("t")
    w = Window.partitionBy("k").orderBy("ts", "id")
    plain = df.select("k", "id", F.lag("id").over(w).alias("prev_id"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    got = previous_in_group(df, ["k"], ["ts", "id"], ["id"], F.to_date("ts")).select("k", "id", "prev_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.select("k", "id", "prev_id").collect()))
    sums = running_sum_in_group(df, ["k"], ["ts", "id"], "v", F.to_date("ts"), "cum").select("k", "id", "cum")
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, plain.select("k", "id", "cum").collect()))
