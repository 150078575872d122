"""Streaming jobs equal their batch definitions, across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starling.functions import wall_clock_ts
from starling.plans import conformed
from starling.plans.silver import Silver
from starling.schemas import RAW_SCHEMAS
from starling.session import Tables
from starling.sources.keyed import merge_into, read_keyed
from starling.streaming import orders as streams
from starling.streaming import reviews
from starling.streaming.common import drain, file_stream
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"starling-{prefix}-")


def stage(spark, table, files, folder=None, start=0, stop=None, ordered=None):
    """Write ``table`` in file order as numbered Parquet files with rising mtimes."""
    folder = folder or fresh(f"stream-{table}")
    df = ordered if ordered is not None else arrival_order(spark, table)
    total = df.count()
    size = -(-total // files)
    for n in range(start, stop if stop is not None else files):
        chunk = df.where((F.col("arrival") >= n * size) & (F.col("arrival") < (n + 1) * size))
        path = os.path.join(folder, f"part-{n:05d}.parquet")
        pq.write_table(chunk.orderBy("arrival").drop("arrival").toArrow(), path)
        os.utime(path, (1_600_000_000 + n, 1_600_000_000 + n))
    return folder, size


def arrival_order(spark, table, folder="sf0.01"):
    df = spark.read.parquet(f"{data_dir(folder)}/{table}.parquet").withColumn("__i", F.monotonically_increasing_id())
    return df.withColumn("arrival", F.row_number().over(Window.orderBy("__i")) - 1).drop("__i")


def test_upsert_equals_latest_state(spark):
    folder, _ = stage(spark, "raw_orders", 7)
    got = streams.run_order_state_upsert(spark, folder, fresh("upsert"))
    expected = conformed.orders_latest_state_query(spark, data_dir("sf0.01"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected, got.columns), "upsert")


def test_replayed_batch_changes_nothing_in_a_keyed_table(spark):
    captures = conformed.parse_order_captures(spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet"))
    target, merge = fresh("keyed"), conformed.merge_captures
    late = F.crc32("order_id") % 3 == 0
    merge_into(merge(captures.where(~late | (F.col("order_status") == "shipped"))), target, "order_id", 0, merge)
    tables = []
    for _ in range(2):
        merge_into(merge(captures.where(late)), target, "order_id", 1, merge)
        tables.append(rows_of_spark(read_keyed(spark, target, conformed.LATEST_SCHEMA)))
    assert_same_rows(tables[0], rows_of_spark(merge(captures)), "keyed")
    assert_same_rows(tables[1], tables[0], "replayed")


def test_hourly_counts_survive_a_restart(spark):
    ordered = arrival_order(spark, "raw_orders")
    folder = fresh("hourly-src")
    work = fresh("hourly")
    stage(spark, "raw_orders", 6, folder, 0, 3, ordered)
    drain(streams.start_hourly_counts(file_stream(spark, folder, RAW_SCHEMAS["raw_orders"]),
                                      f"{work}/checkpoint", f"{work}/sink"))
    stage(spark, "raw_orders", 6, folder, 3, 6, ordered)
    drain(streams.start_hourly_counts(file_stream(spark, folder, RAW_SCHEMAS["raw_orders"]),
                                      f"{work}/checkpoint", f"{work}/sink"))
    got = streams.hourly_counts_table(spark, f"{work}/sink")
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_orders.parquet")
    expected = (
        raw.where(F.col("order_id").isNotNull())
        .select("order_id", wall_clock_ts("order_purchase_timestamp").alias("ts")).where(F.col("ts").isNotNull())
        .groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"))
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected, got.columns), "hourly")


def test_review_dedup_passes_each_identity_once(spark):
    folder, _ = stage(spark, "raw_reviews", 5)
    got = reviews.run_review_dedup(spark, folder, fresh("dedup"))
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_reviews.parquet").where(F.col("review_id").isNotNull())
    assert got.count() == raw.select("review_id", "order_id").distinct().count()
    assert got.select("review_id", "order_id").distinct().count() == got.count()
    assert got.exceptAll(raw).count() == 0


def test_review_scores_equal_batch(spark):
    folder, _ = stage(spark, "raw_reviews", 4)
    raw = Tables(spark, data_dir("sf0.01"))
    products = Silver(raw).products
    got = reviews.run_review_scores(spark, folder, raw["raw_order_items"], products, fresh("scores"))
    cats = reviews.order_categories(raw["raw_order_items"], products)
    scored = Silver(raw).reviews.where(F.col("review_score").between(1, 5))
    expected = (
        scored.join(cats, "order_id", "left")
        .withColumn("category", F.coalesce("category", F.lit("Unknown")))
        .groupBy(F.col("review_creation_date").alias("review_date"), "category")
        .agg(F.count("*").alias("reviews"), F.avg("review_score").alias("avg_score"))
    )
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected, got.columns), "scores")


def late_rows_in_one_pass(ordered, batch_rows, delay_hours=24):
    """Late rows when batch b holds arrivals [b * batch_rows, (b + 1) * batch_rows)."""
    rows = ordered.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_status", "arrival", wall_clock_ts("order_purchase_timestamp").alias("purchase_ts")
    ).withColumn("batch", F.floor(F.col("arrival") / batch_rows))
    per_batch = rows.groupBy("batch").agg(F.percentile_approx("purchase_ts", 0.5, 10_000).alias("m"))
    before = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.withColumn("seen", F.max("m").over(before))
    out = rows.where(F.col("purchase_ts").isNotNull()).join(marks, "batch").withColumn(
        "window_start", F.date_trunc("hour", "purchase_ts").cast("timestamp_ntz")
    ).withColumn("watermark", F.col("seen") - F.expr(f"INTERVAL {delay_hours} HOURS"))
    return out.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.col("watermark")).select(
        "order_id", "order_status", "purchase_ts", "window_start", "watermark"
    )


@pytest.mark.parametrize(("files", "zone"), [(3, "UTC"), (8, "America/New_York")])
def test_late_quarantine_matches_its_batch_definition(spark, files, zone):
    ordered = arrival_order(spark, "raw_orders")
    folder, size = stage(spark, "raw_orders", files, ordered=ordered)
    expected = rows_of_spark(late_rows_in_one_pass(ordered, size))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows_of_spark(streams.run_late_row_quarantine(spark, folder, fresh("late")).drop("batch_id"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, expected, "late")


def test_daily_revenue_finalizes_days_without_inventing_rows(spark):
    from starling.streaming import revenue

    folder, _ = stage(spark, "raw_order_items", 6)
    latest = conformed.orders_latest_state_query(spark, data_dir("sf0.01"))
    got = {r["purchase_date"]: (r["lines"], r["revenue"]) for r in
           revenue.run_daily_revenue(spark, folder, latest, fresh("daily")).collect()}
    lines = conformed.sales_lines_query(spark, data_dir("sf0.01"))
    batch = {r["d"]: (r["lines"], r["revenue"]) for r in lines.groupBy(F.to_date("purchase_ts").alias("d")).agg(
        F.count("*").alias("lines"), F.sum("price").alias("revenue")).collect()}
    assert got and set(got) <= set(batch)
    for day, (lines, rev) in got.items():
        assert lines <= batch[day][0] and rev <= batch[day][1] + 1e-6
    exact = sum(1 for day, v in got.items() if v[0] == batch[day][0])
    assert exact >= 0.9 * len(got)
