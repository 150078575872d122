"""Sources, sinks and whole-dataset jobs: round trips and laws."""

from __future__ import annotations

import csv
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from starling.plans import jobs, silver
from starling.schemas import RAW_TABLES, RAW_SCHEMAS
from starling.session import Tables
from starling.sources import files, incremental
from starling.sources.files import read_csv
from tests.conftest import data_dir


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"starling-{prefix}-")


def write_csv(df, path, line_end="\n", bom=False):
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        out = csv.writer(fh, quoting=csv.QUOTE_NOTNULL, lineterminator=line_end)
        out.writerow(df.columns)
        for row in df.toLocalIterator():
            out.writerow(list(row))


@pytest.fixture(scope="module")
def csv_folder(spark):
    """The sf0.001 raw tables delivered as CSV, plus files that are not tables."""
    folder = fresh("csv")
    src = data_dir("sf0.001")
    for t in RAW_TABLES:
        crlf = t == "raw_category_translation"
        write_csv(spark.read.parquet(f"{src}/{t}.parquet"), f"{folder}/{t}.csv", "\r\n" if crlf else "\n", crlf)
    # made-up files that must not be taken as tables
    with open(f"{folder}/b.CSV", "w") as fh:
        fh.write("x\n1\n")
    with open(f"{folder}/c.txt", "w") as fh:
        fh.write("x\n1\n")
    os.makedirs(f"{folder}/sub")
    with open(f"{folder}/sub/d.csv", "w") as fh:
        fh.write("x\n1\n")
    return folder


def test_csv_awkward_shapes(spark):
    path = os.path.join(fresh("awkward"), "t.csv")
    # made-up rows: BOM, CRLF, no final newline, quoted CRLF and doubled quotes
    with open(path, "wb") as fh:
        fh.write('﻿a,b,c\r\n1,"say ""hi"", ok",\r\n2,"line1\r\nline2",""\r\n3,x,y'.encode())
    rows = [tuple(r) for r in read_csv(spark, path).collect()]
    assert read_csv(spark, path).columns == ["a", "b", "c"]
    assert rows == [("1", 'say "hi", ok', None), ("2", "line1\r\nline2", ""), ("3", "x", "y")]


def test_declared_csv_scan_round_trips_reviews(spark):
    src = spark.read.parquet(f"{data_dir('sf0.01')}/raw_reviews.parquet")
    path = os.path.join(fresh("reviews"), "raw_reviews.csv")
    write_csv(src, path)
    back = read_csv(spark, path, RAW_SCHEMAS["raw_reviews"])
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_a_large_file_with_line_breaks_in_values_is_split(spark, monkeypatch, line_end):
    src = spark.read.parquet(f"{data_dir('sf0.01')}/raw_reviews.parquet")
    path = os.path.join(fresh("split"), "raw_reviews.csv")
    write_csv(src, path, line_end)
    monkeypatch.setattr(files, "SPLIT_BYTES", os.path.getsize(path) // 20)
    assert files.spans_lines(spark, path)
    back = read_csv(spark, path, RAW_SCHEMAS["raw_reviews"])
    assert back.rdd.getNumPartitions() >= 20
    assert back.columns == src.columns
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_records_over_several_splits(spark):
    """Made-up lines: a record that fills a whole split, a quote inside a plain value, an empty split."""
    splits = [['a,"b', 'c'], ['d', 'e'], [], ['",f', '5" pipe,x'], ['"y""', '",1', '2,"3"']]
    lines = spark.sparkContext.parallelize(range(len(splits)), len(splits)).flatMap(lambda n: splits[n])
    assert files.csv_records(lines, "\n").collect() == ['a,"b\nc\nd\ne\n",f', '5" pipe,x', '"y""\n",1', '2,"3"']


def test_directory_ingest_only_takes_csv_and_replaces(spark, csv_folder):
    bronze = fresh("bronze")
    first = {r["table_name"]: r["row_count"] for r in jobs.ingest_directory(spark, csv_folder, bronze).collect()}
    assert set(first) == set(RAW_TABLES)
    for t in RAW_TABLES:
        assert first[t] == spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").count()
    trans = spark.read.parquet(f"{bronze}/raw_category_translation")
    assert trans.columns == ["product_category_name", "product_category_name_english"]
    assert trans.where(F.col("product_category_name_english").endswith("\r")).count() == 0
    jobs.ingest_directory(spark, csv_folder, bronze)
    assert spark.read.parquet(f"{bronze}/raw_orders").count() == first["raw_orders"]


def test_directory_ingest_splits_large_files(spark, monkeypatch, csv_folder):
    monkeypatch.setattr(files, "SPLIT_BYTES", os.path.getsize(f"{csv_folder}/raw_reviews.csv") // 4)
    bronze = fresh("bronze")
    counts = dict(jobs.ingest_directory(spark, csv_folder, bronze).collect())
    back, src = (spark.read.parquet(p) for p in (f"{bronze}/raw_reviews", f"{data_dir('sf0.001')}/raw_reviews.parquet"))
    assert counts["raw_reviews"] == src.count() and len(back.inputFiles()) >= 4
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_parquet_overwrite_keeps_only_second_write(spark):
    orders = spark.read.parquet(f"{data_dir('sf0.01')}/raw_orders.parquet")
    back = jobs.parquet_overwrite_roundtrip(orders.limit(5), orders, os.path.join(fresh("rt"), "t"))
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_full_refresh_is_repeatable_and_audited(spark, csv_folder):
    work = fresh("refresh")
    audit: list = []
    first = {r["table_name"]: tuple(r) for r in jobs.full_refresh(spark, csv_folder, work, audit=audit).collect()}
    loc1 = jobs.published_location(spark, f"{work}/gold")
    fact1 = jobs.read_published(spark, f"{work}/gold", "fact_sales").drop("fact_key")
    second = {r["table_name"]: tuple(r) for r in jobs.full_refresh(spark, csv_folder, work).collect()}
    loc2 = jobs.published_location(spark, f"{work}/gold")
    fact2 = jobs.read_published(spark, f"{work}/gold", "fact_sales").drop("fact_key")
    assert first == second and loc1 != loc2
    assert fact1.exceptAll(fact2).count() == 0 and fact2.exceptAll(fact1).count() == 0
    direct = silver.Silver(Tables(spark, data_dir("sf0.001")))
    counts = {(layer, t): n for layer, t, n in audit}
    assert counts[("silver", "customers")] == direct.customers.count()
    assert counts[("gold", "fact_sales")] == fact1.count()
    assert counts[("raw", "raw_orders")] == spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet").count()


def test_strict_mode_publishes_nothing(spark):
    work = fresh("strict")
    jobs.clean_all_silver(Tables(spark, data_dir("odd")), f"{work}/silver")
    with pytest.raises(jobs.KeyViolationError):
        jobs.build_gold_star(spark, jobs.StoredSilver(spark, f"{work}/silver"), f"{work}/gold", strict=True)
    assert jobs.published_location(spark, f"{work}/gold") is None


def test_silver_rerun_writes_identical_tables(spark):
    work = fresh("silver")
    raw = Tables(spark, data_dir("odd"))
    a = {r["table_name"]: tuple(r) for r in jobs.clean_all_silver(raw, f"{work}/a").collect()}
    b = {r["table_name"]: tuple(r) for r in jobs.clean_all_silver(raw, f"{work}/b").collect()}
    assert a == b
    for name in ("customers", "geolocation", "sellers"):
        x, y = spark.read.parquet(f"{work}/a/{name}"), spark.read.parquet(f"{work}/b/{name}")
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_incremental_ingest_takes_each_file_once(spark):
    src = data_dir("sf0.001")
    staged, landing, work = fresh("split"), fresh("landing"), fresh("inc")
    tables = ["raw_orders", "raw_reviews"]
    for t in tables:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        a, b = df.randomSplit([0.5, 0.5], seed=3)
        write_csv(a, f"{staged}/{t}__1.csv")
        write_csv(b, f"{staged}/{t}__2.csv")
    for t in tables:
        shutil.copy(f"{staged}/{t}__1.csv", landing)
    incremental.ingest_new_files(spark, landing, f"{work}/bronze", f"{work}/ck", tables)
    incremental.ingest_new_files(spark, landing, f"{work}/bronze", f"{work}/ck", tables)
    for t in tables:
        shutil.copy(f"{staged}/{t}__2.csv", landing)
    incremental.ingest_new_files(spark, landing, f"{work}/bronze", f"{work}/ck", tables)
    counts = {r["table_name"]: r["row_count"] for r in incremental.bronze_counts(spark, f"{work}/bronze", tables)
              .collect()}
    for t in tables:
        assert counts[t] == spark.read.parquet(f"{src}/{t}.parquet").count()
        files = incremental.ingested_files(spark, f"{work}/bronze", t).collect()
        assert sorted(r["_source_file"] for r in files) == [f"{t}__1.csv", f"{t}__2.csv"]


def test_incremental_ingest_splits_files_and_resumes_after_a_stop(spark, monkeypatch):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/raw_reviews.parquet")
    landing, work = fresh("landing"), fresh("inc")
    for n in (1, 2):
        write_csv(src, f"{landing}/raw_reviews__{n}.csv")
    monkeypatch.setattr(files, "SPLIT_BYTES", os.path.getsize(f"{landing}/raw_reviews__1.csv") // 4)

    def stop_at_second(spark, path, schema):
        if path.endswith("__2.csv"):
            raise InterruptedError
        return read_csv(spark, path, schema)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(incremental, "read_csv", stop_at_second)
        incremental.ingest_new_files(spark, landing, f"{work}/bronze", f"{work}/ck", ["raw_reviews"])
    incremental.ingest_new_files(spark, landing, f"{work}/bronze", f"{work}/ck", ["raw_reviews"])
    bronze = spark.read.parquet(f"{work}/bronze/raw_reviews")
    assert bronze.columns == [*src.columns, "_source_file"] and len(bronze.inputFiles()) >= 8
    rows, twice = bronze.drop("_source_file"), src.union(src)
    assert rows.exceptAll(twice).count() == 0 and twice.exceptAll(rows).count() == 0


def test_jdbc_publish_twice_and_read_back(spark):
    import uuid

    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    work = fresh("jdbc")
    jobs.clean_all_silver(Tables(spark, data_dir("sf0.001")), f"{work}/silver")
    stored = jobs.StoredSilver(spark, f"{work}/silver")
    for _ in range(2):
        result = jobs.build_gold_star(spark, stored, f"{work}/gold",
                                      publisher=lambda t: jobs.publish_jdbc(t, url, props))
    expected = {r["table_name"]: r["row_count"] for r in result.collect()}
    got = {r["table_name"]: r["row_count"] for r in jobs.published_row_counts(spark, url, props).collect()}
    assert got == expected
    daily = jobs.published_daily_sales(spark, url, props)
    fact = jobs.read_published(spark, f"{work}/gold", "fact_sales")
    assert daily.agg(F.sum("lines")).first()[0] == fact.where(F.col("date_key").isNotNull()).count()


def test_partitioned_export(spark):
    orders = silver.clean_orders(Tables(spark, data_dir("sf0.01"))["raw_orders"])
    path = os.path.join(fresh("export"), "orders")
    parts = jobs.export_silver_partitioned(orders, path)
    before = {(r["purchase_year"], r["purchase_month"]): r["rows"] for r in parts.collect()}
    assert sum(before.values()) == orders.count()
    one = spark.read.parquet(path).where((F.col("purchase_year") == 2022) & (F.col("purchase_month") == 3))
    expected = orders.where((F.year("order_purchase_timestamp") == 2022) & (F.month("order_purchase_timestamp") == 3))
    assert one.count() == expected.count()
    jobs.export_silver_partitioned(expected, path)
    again = {(r["purchase_year"], r["purchase_month"]): r["rows"] for r in
             spark.read.parquet(path).groupBy("purchase_year", "purchase_month").agg(F.count("*").alias("rows"))
             .collect()}
    assert again == before


def test_missing_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        Tables(spark, fresh("empty"))["customers"]


def test_preview_shows_schema_and_rows(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/raw_sellers.parquet")
    text = jobs.preview(df, "raw_sellers")
    assert text.startswith("raw_sellers: struct<seller_id:string") and len(text.splitlines()) == 5
