"""Whole-dataset jobs: ingest, clean, model, check and publish.

``ingest_directory``  CSV folder -> one untransformed bronze table per file.
``clean_all_silver``  nine raw tables -> eight silver tables.
``build_gold_star``   silver tables -> four dimensions and the sales fact,
                      key checks, then an all-or-nothing publish.
``full_refresh``      the three in order, in one session.

Every write replaces its target, so a rerun after a stop repeats the same
work and produces the same tables.  Gold tables are first written to a
run-specific folder and checked there; publishing appends one record to a
commit log naming that run, so readers switch from one complete table set to
the next and never see a mix of two runs.  Row counts are observed during the
writes themselves (``DataFrame.observe``), not by re-running the lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans import gold as G
from starling.plans import silver as S
from starling.schemas import GOLD_KEYS, RAW_TABLES, SILVER_SOURCES
from starling.session import Tables, new_workdir
from starling.sources.files import (
    count_observed, file_stem, list_csv_files, path_exists, read_csv, write_parquet,
)

CLEANERS: dict[str, Callable[..., DataFrame]] = {
    "customers": S.clean_customers,
    "geolocation": S.clean_geolocation,
    "orders": S.clean_orders,
    "order_items": S.clean_order_items,
    "payments": S.clean_payments,
    "reviews": S.clean_reviews,
    "sellers": S.clean_sellers,
}

COMMIT_LOG = "_published"


class KeyViolationError(RuntimeError):
    """Raised in strict mode when the gold tables break a key constraint."""


def _rows(obs) -> int:
    return int(obs.get["rows"])


# ------------------------------------------------------------------ bronze

def ingest_directory(spark: SparkSession, folder: str, bronze_root: str) -> DataFrame:
    """Each ``*.csv`` directly in ``folder`` becomes ``<bronze_root>/<stem>``.

    Values stay text exactly as delivered.  A malformed file raises and stops
    the ingestion at that file.  Returns (table_name, row_count).
    """
    results = []
    for path in list_csv_files(spark, folder):
        name = file_stem(path)
        df, obs = count_observed(read_csv(spark, path), f"ingest_{name}_{uuid.uuid4().hex}")
        write_parquet(df, f"{bronze_root}/{name}")
        results.append((name, _rows(obs)))
    return spark.createDataFrame(results, "table_name string, row_count bigint")


# ------------------------------------------------------------------ silver

def run_concurrently(tasks: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions from a few threads so their jobs overlap.

    Spark schedules jobs from several threads side by side, so small tables
    do not leave the cluster idle while they are written one by one.  The
    first failure is re-raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def clean_all_silver(raw: Tables, silver_root: str) -> DataFrame:
    """Write the eight silver tables; return (table_name, rows_in, rows_out).

    The eight writes are independent and run concurrently.
    """
    spark = raw.spark
    tag = uuid.uuid4().hex

    # inputs are resolved once, before any thread starts
    inputs = {t: raw[t] for t in set(SILVER_SOURCES.values()) | {"raw_category_translation"}}

    def build(name: str, source: str):
        def task():
            src, seen = count_observed(inputs[source], f"in_{name}_{tag}")
            if name == "products":
                cleaned = S.clean_products(src, inputs["raw_category_translation"])
            else:
                cleaned = CLEANERS[name](src)
            out, written = count_observed(cleaned, f"out_{name}_{tag}")
            write_parquet(out, f"{silver_root}/{name}")
            return _rows(seen), _rows(written)
        return task

    done = run_concurrently({name: build(name, source) for name, source in SILVER_SOURCES.items()})
    results = [(name, *done[name]) for name in SILVER_SOURCES]
    return spark.createDataFrame(results, "table_name string, rows_in bigint, rows_out bigint")


class StoredSilver:
    """Silver tables read back from ``<silver_root>/<name>``."""

    def __init__(self, spark: SparkSession, silver_root: str):
        self._tables = Tables(spark, silver_root)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SILVER_SOURCES:
            return self._tables[name]
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return self._tables[name]


# -------------------------------------------------------------------- gold

def stage_gold(spark: SparkSession, silver, staging_root: str) -> dict[str, int]:
    """Write the five gold tables under ``staging_root``; return their row counts.

    The four dimensions are written first (concurrently), then the fact,
    which reads the written date dimension so its date keys match the
    published one.
    """
    model = G.Gold(silver)
    tag = uuid.uuid4().hex
    dims = ("dim_customers", "dim_products", "dim_sellers", "dim_date")
    frames = {name: getattr(model, name) for name in dims}

    def write(name: str):
        def task():
            df, obs = count_observed(frames[name], f"{name}_{tag}")
            write_parquet(df, f"{staging_root}/{name}")
            return _rows(obs)
        return task

    counts = run_concurrently({name: write(name) for name in dims})
    dates = spark.read.parquet(f"{staging_root}/dim_date")
    fact = G.fact_sales(silver.order_items, model.order_metrics, dates)
    df, obs = count_observed(fact, f"fact_sales_{tag}")
    write_parquet(df, f"{staging_root}/fact_sales")
    counts["fact_sales"] = _rows(obs)
    return counts


def gold_violations(spark: SparkSession, root: str) -> dict[str, int]:
    """Primary-key violations per table, plus foreign-key orphans on the fact."""
    tables = {name: spark.read.parquet(f"{root}/{name}") for name in GOLD_KEYS}
    pk = G.primary_key_violations(tables).groupBy("table_name").count()
    fk = G.foreign_key_orphans(tables).agg(F.count(F.lit(1)).alias("n"))
    out = {name: 0 for name in GOLD_KEYS}
    for r in pk.collect():
        out[r["table_name"]] += r["count"]
    out["fact_sales"] += fk.first()["n"]
    return out


def publish_parquet(spark: SparkSession, gold_root: str, run_id: str, staged: str) -> None:
    """Make the staged run current by appending it to the commit log."""
    record = spark.createDataFrame(
        [(run_id, staged, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "run_id string, location string, published_at timestamp_ntz",
    )
    record.write.mode("append").parquet(f"{gold_root}/{COMMIT_LOG}")


def published_location(spark: SparkSession, gold_root: str) -> str | None:
    """The folder of the most recently published gold run, if any."""
    log = f"{gold_root}/{COMMIT_LOG}"
    if not path_exists(spark, log):
        return None
    last = spark.read.parquet(log).orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    return last["location"] if last else None


def read_published(spark: SparkSession, gold_root: str, table: str) -> DataFrame:
    location = published_location(spark, gold_root)
    if location is None:
        raise FileNotFoundError(f"nothing published under {gold_root}")
    return spark.read.parquet(f"{location}/{table}")


def read_published_star(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """All five gold tables of one run, whatever is published meanwhile."""
    location = published_location(spark, gold_root)
    if location is None:
        raise FileNotFoundError(f"nothing published under {gold_root}")
    return {name: spark.read.parquet(f"{location}/{name}") for name in GOLD_KEYS}


def build_gold_star(spark: SparkSession, silver, gold_root: str, *, strict: bool = False,
                    publisher: Callable[[dict[str, DataFrame]], None] | None = None) -> DataFrame:
    """Model, check and publish the star; return (table_name, row_count, violations).

    ``publisher`` receives the checked tables (dimensions first, then the
    fact) to also publish them elsewhere, e.g. over JDBC.  With
    ``strict=True`` nothing is published when any violation is found.
    """
    run_id = uuid.uuid4().hex
    staged = f"{gold_root}/runs/{run_id}"
    counts = stage_gold(spark, silver, staged)
    violations = gold_violations(spark, staged)
    if strict and any(violations.values()):
        raise KeyViolationError(f"key violations: {violations}")
    tables = {name: spark.read.parquet(f"{staged}/{name}") for name in GOLD_KEYS}
    if publisher is not None:
        publisher(tables)
    publish_parquet(spark, gold_root, run_id, staged)
    rows = [(name, counts[name], violations[name]) for name in GOLD_KEYS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, violations bigint")


# ----------------------------------------------------------------- refresh

def full_refresh(spark: SparkSession, csv_folder: str, work_root: str, *, strict: bool = False,
                 audit: list | None = None) -> DataFrame:
    """CSV folder -> bronze -> silver -> published gold, in one run.

    ``audit``, when given, receives (layer, table_name, row_count) rows for
    every table read or written, counted by the same run.
    """
    bronze_root, silver_root, gold_root = (f"{work_root}/{layer}" for layer in ("bronze", "silver", "gold"))
    ingested = ingest_directory(spark, csv_folder, bronze_root)
    silver_counts = clean_all_silver(Tables(spark, bronze_root), silver_root)
    result = build_gold_star(spark, StoredSilver(spark, silver_root), gold_root, strict=strict)
    if audit is not None:
        audit += [("raw", r["table_name"], r["row_count"]) for r in ingested.collect()
                  if r["table_name"] in RAW_TABLES]
        audit += [("silver", r["table_name"], r["rows_out"]) for r in silver_counts.collect()]
        audit += [("gold", r["table_name"], r["row_count"]) for r in result.collect()]
    return result


def audit_frame(spark: SparkSession, audit: list) -> DataFrame:
    return spark.createDataFrame(audit, "layer string, table_name string, row_count bigint")


# ---------------------------------------------------- (spark, root) queries

def clean_all_silver_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return clean_all_silver(Tables(spark, raw_root), new_workdir(spark, "silver"))


def build_gold_star_query(spark: SparkSession, raw_root: str) -> DataFrame:
    work = new_workdir(spark, "star")
    clean_all_silver(Tables(spark, raw_root), f"{work}/silver")
    return build_gold_star(spark, StoredSilver(spark, f"{work}/silver"), f"{work}/gold")


def export_silver_partitioned(orders: DataFrame, path: str) -> DataFrame:
    """Write clean orders partitioned by purchase year and month; count per partition."""
    from starling.sources.files import write_partitioned

    parted = orders.withColumns({
        "purchase_year": F.year("order_purchase_timestamp"),
        "purchase_month": F.month("order_purchase_timestamp"),
    })
    write_partitioned(parted, path, ["purchase_year", "purchase_month"])
    spark = orders.sparkSession
    back = spark.read.parquet(path)
    return back.groupBy("purchase_year", "purchase_month").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("purchase_year").cast("int"), F.col("purchase_month").cast("int"), "rows"
    )


def export_silver_partitioned_query(spark: SparkSession, raw_root: str) -> DataFrame:
    orders = S.clean_orders(Tables(spark, raw_root)["raw_orders"])
    return export_silver_partitioned(orders, new_workdir(spark, "orders_by_month"))


def parquet_overwrite_roundtrip(first: DataFrame, second: DataFrame, path: str) -> DataFrame:
    """Write ``first``, then replace it with ``second``, and read the location."""
    write_parquet(first, path)
    write_parquet(second, path)
    return second.sparkSession.read.parquet(path)


# -------------------------------------------------------------------- JDBC

def preview(df: DataFrame, name: str, rows: int = 5) -> str:
    """The schema and a few rows of a table, as text for the job log."""
    sample = df.limit(rows).collect()
    lines = [f"{name}: {df.schema.simpleString()}"] + [f"  {tuple(r)}" for r in sample]
    return "\n".join(lines)


def publish_jdbc(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                 show_preview: bool = False, connections: int = 8) -> None:
    """Replace the five database tables, dimensions before the fact, over at most ``connections`` at a time.

    With ``show_preview`` each table's schema and five rows are logged before
    it is written.
    """
    import logging

    from starling.sources.jdbc import write_table

    log = logging.getLogger("starling.publish")
    for name in ("dim_customers", "dim_products", "dim_sellers", "dim_date", "fact_sales"):
        if show_preview:
            log.info(preview(tables[name], name))
        write_table(tables[name], url, name, properties, num_partitions=connections)


def published_row_counts(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """Row counts of the published tables, counted inside the database."""
    from starling.sources.jdbc import read_query

    sql = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in GOLD_KEYS
    )
    df = read_query(spark, url, sql, properties)
    return df.select(F.trim(F.lower(F.col(df.columns[0]))).alias("table_name"),
                     F.col(df.columns[1]).cast("long").alias("row_count"))


def published_date_orphans(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """Fact rows whose date key is missing from the published date dimension.

    Runs as one SQL statement inside the database, over integer keys.
    """
    from starling.sources.jdbc import read_query

    sql = (
        'SELECT f."date_key" AS date_key, COUNT(*) AS fact_rows FROM fact_sales f '
        'LEFT JOIN dim_date d ON f."date_key" = d."date_key" '
        'WHERE f."date_key" IS NOT NULL AND d."date_key" IS NULL GROUP BY f."date_key"'
    )
    df = read_query(spark, url, sql, properties)
    return df.select(F.col(df.columns[0]).cast("int").alias("date_key"),
                     F.col(df.columns[1]).cast("long").alias("fact_rows"))


def published_daily_sales(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """Lines and revenue per purchase date, computed inside the database.

    Joins the published fact to the published date dimension on the integer
    date key, so the database does the work and only one row per day returns.
    """
    from starling.sources.jdbc import read_query

    sql = (
        'SELECT d."full_date" AS full_date, COUNT(*) AS lines, SUM(f."item_price") AS revenue '
        'FROM fact_sales f JOIN dim_date d ON f."date_key" = d."date_key" GROUP BY d."full_date"'
    )
    df = read_query(spark, url, sql, properties)
    return df.select(F.col(df.columns[0]).cast("date").alias("full_date"),
                     F.col(df.columns[1]).cast("long").alias("lines"),
                     F.col(df.columns[2]).cast("double").alias("revenue"))
