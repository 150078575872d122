"""Data-quality reports over the raw extracts.

Orphan keys, payment reconciliation, duplicates, column profiles, category
coverage, rule violations, and a quarantine of the rows cleaning drops.
Each report reads a table once per aggregate and unions small per-table
results; no per-row work leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import lenient_int, money_sum, title_case, wall_clock_ts
from starling.plans.conformed import Conformed
from starling.schemas import RAW_TABLES
from starling.session import Tables

# child table, child column, parent table, parent column
RAW_RELATIONS = (
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_payments", "order_id", "raw_orders", "order_id"),
    ("raw_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
)

# Natural key of each raw table.
NATURAL_KEYS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_payments": ("order_id", "payment_sequential"),
    "raw_reviews": ("review_id",),
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
    "raw_category_translation": ("product_category_name",),
    "raw_geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
}

# Columns the silver cleaning parses as integers / timestamps, per raw table
# (the carrier hand-off date passes through cleaning as text).
INT_TEXT_COLUMNS = {
    "raw_customers": ("customer_zip_code_prefix",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
    "raw_sellers": ("seller_zip_code_prefix",),
    "raw_payments": ("payment_installments",),
    "raw_reviews": ("review_score",),
}
TIMESTAMP_TEXT_COLUMNS = {
    "raw_orders": ("order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
                   "order_estimated_delivery_date"),
    "raw_order_items": ("shipping_limit_date",),
    "raw_reviews": ("review_creation_date", "review_answer_timestamp"),
}


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def raw_orphan_report(raw: Tables) -> DataFrame:
    """Child rows and distinct values whose parent key is missing, per relation."""
    parts = []
    for child, col, parent, pcol in RAW_RELATIONS:
        values = raw[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("k")).agg(
            F.count(F.lit(1)).alias("c")
        )
        keys = raw[parent].select(F.col(pcol).alias("k")).where(F.col("k").isNotNull()).distinct()
        missing = values.join(keys, "k", "left_anti")
        parts.append(
            missing.agg(
                F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_keys"),
            ).select(F.lit(f"{child}.{col}").alias("relation"), "orphan_rows", "orphan_keys")
        )
    return union_all(parts)


def payment_reconciliation(latest: DataFrame, raw_items: DataFrame, raw_payments: DataFrame,
                           tolerance: float = 0.05) -> DataFrame:
    """Orders whose payments differ from item price plus freight."""
    from starling.operators import pick_one

    items = raw_items.select(
        "order_id", F.col("order_item_id").try_cast("int").alias("order_item_id"),
        F.col("price").try_cast("double").alias("price"),
        F.col("freight_value").try_cast("double").alias("freight_value"),
    ).where(F.col("order_id").isNotNull() & F.col("price").isNotNull())
    lines = pick_one(items, ["order_id", "order_item_id"], [F.col("freight_value").isNotNull()], largest=True)
    item_totals = lines.groupBy("order_id").agg(
        money_sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0.0))).alias("items_total")
    )
    pays = raw_payments.select(
        "order_id", F.col("payment_sequential").try_cast("int").alias("payment_sequential"),
        F.col("payment_value").try_cast("double").alias("payment_value"),
    ).where(F.col("order_id").isNotNull() & F.col("payment_value").isNotNull())
    pay_rows = pick_one(pays, ["order_id", "payment_sequential"])
    pay_totals = pay_rows.groupBy("order_id").agg(money_sum("payment_value").alias("payments_total"))
    joined = latest.select("order_id").join(item_totals, "order_id", "left").join(pay_totals, "order_id", "left")
    cents = "decimal(30,4)"  # exact, so that a difference of just the tolerance is not above it
    diff = F.col("payments_total").cast(cents) - F.col("items_total").cast(cents)
    one_missing = F.col("items_total").isNull() != F.col("payments_total").isNull()
    return joined.where(one_missing | (F.abs(diff) > F.lit(str(tolerance)).cast(cents))).select(
        "order_id", "items_total", "payments_total", diff.cast("double").alias("difference")
    )


def duplicate_rows_report(raw: Tables) -> DataFrame:
    parts = []
    for name in RAW_TABLES:
        df = raw[name]
        key = list(NATURAL_KEYS[name])
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        totals = rows.agg(F.sum("c").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        keyed = (
            df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
            .groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
            .agg(F.count(F.when(F.col("c") > 1, 1)).alias("repeated_keys"))
        )
        parts.append(
            totals.join(keyed, how="inner").select(
                F.lit(name).alias("table_name"),
                F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                "distinct_rows", "repeated_keys",
            )
        )
    return union_all(parts)


def column_profile(raw: Tables) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, longest text.

    Each table is unpivoted to (column, value-as-text) and counted per value
    with a partial aggregate; text keeps its exact bytes, so case, padding and
    Unicode form all count as different values.
    """
    parts = []
    for name in RAW_TABLES:
        df = raw[name]
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"),
                     F.lit(isinstance(df.schema[c].dataType, T.StringType)).alias("is_text"))
            for c in df.columns
        ])).alias("cell")
        per_value = df.select(cells).select("cell.*").groupBy("column_name", "v", "is_text").agg(
            F.count(F.lit(1)).alias("c")
        )
        profile = per_value.groupBy("column_name").agg(
            F.sum("c").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).alias("null_count"),
            F.count("v").alias("distinct_values"),
            F.max(F.when(F.col("is_text"), F.length("v"))).alias("max_length"),
        )
        parts.append(profile.select(
            F.lit(name).alias("table_name"), "column_name", F.col("row_count").cast("long"),
            F.col("null_count").cast("long"), F.col("distinct_values").cast("long"),
            F.col("max_length").cast("int"),
        ))
    return union_all(parts)


def category_translation_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    counts = products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("product_rows"))
    lookup = translation.select("product_category_name", F.col("product_category_name_english").alias("english"))
    joined = counts.join(lookup, "product_category_name", "left")
    return joined.select(
        "product_category_name", "product_rows",
        F.col("english").isNotNull().alias("translated"), "english",
    )


def validate_raw_inputs(raw: Tables) -> DataFrame:
    """NULL, unparseable and out-of-range values per column of eight raw tables."""
    parts = []
    for name in RAW_TABLES:
        if name == "raw_category_translation":
            continue
        df = raw[name]
        checks = []
        for c in df.columns:
            checks.append((c, "null", F.col(c).isNull()))
        for c in INT_TEXT_COLUMNS.get(name, ()):
            checks.append((c, "unparseable", F.col(c).isNotNull() & lenient_int(c).isNull()))
        for c in TIMESTAMP_TEXT_COLUMNS.get(name, ()):
            checks.append((c, "unparseable", F.col(c).isNotNull() & wall_clock_ts(c).isNull()))
        if name == "raw_reviews":
            checks.append(("review_score", "out_of_range", ~lenient_int("review_score").between(1, 5)))
        if name == "raw_payments":
            checks.append(("payment_installments", "out_of_range", lenient_int("payment_installments") < 1))
            checks.append(("payment_value", "out_of_range", F.col("payment_value") < 0))
        if name == "raw_order_items":
            checks.append(("price", "out_of_range", F.col("price") < 0))
        counts = df.agg(*[
            F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)
        ])
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
            for i, (c, rule, _) in enumerate(checks)
        ]))
        parts.append(counts.select(rows.alias("r")).select(
            F.lit(name).alias("table_name"), "r.column_name", "r.rule", "r.violations"
        ).where(F.col("violations") > 0))
    return union_all(parts)


def _rejected(rows: DataFrame, table: str, reason: str, raw_row: Column, copies: Column) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"), F.lit(reason).alias("reason"),
        F.to_json(raw_row, {"ignoreNullFields": "false"}).alias("row"), copies.cast("long").alias("copies"),
    )


def _with_null(df: DataFrame, columns: list[Column], table: str, reason: str) -> DataFrame:
    """The rows of ``df`` with a NULL among ``columns``."""
    missing = reduce(lambda a, b: a | b, [c.isNull() for c in columns])
    return _rejected(df.where(missing), table, reason, F.struct(*df.columns), F.lit(1))


def _beyond_one_per_key(df: DataFrame, clean: list[Column], table: str) -> DataFrame:
    """All rows but the one that cleaning keeps of each key, the first of the ``clean`` columns.

    Identical rows are counted before anything else, so that no key's rows meet in one task.
    """
    rows = df.select(F.struct(*clean).alias("clean"), F.struct(*df.columns).alias("raw"))
    key = F.col("clean").getField(rows.schema["clean"].dataType.names[0])
    groups = rows.groupBy("clean", "raw").agg(F.count("*").alias("copies")).select(
        key.alias("key"), F.struct("clean", "raw").alias("row"), "copies")
    kept = groups.groupBy(F.col("key").alias("kept_key")).agg(F.min("row").alias("kept"))
    marked = groups.join(kept, F.col("key").eqNullSafe(F.col("kept_key")))
    left = F.col("copies") - F.col("row").eqNullSafe(F.col("kept")).cast("int")
    return _rejected(marked.where(left > 0), table, "duplicate_key", F.col("row.raw"), left)


def rejected_rows(raw: Tables) -> DataFrame:
    """Raw rows that cleaning drops: table_name, reason, row, copies.

    ``row`` is the row as it was delivered, as JSON, so that the cause of its rejection can
    be seen; ``copies`` counts identical rows that were dropped for the same reason.
    """
    required = {
        "orders": ["order_id", "customer_id"],
        "order_items": ["order_id", "product_id", "seller_id"],
        "payments": ["order_id"],
        "reviews": ["review_id", "order_id"],
    }
    customers = [
        F.col("customer_id"), F.col("customer_unique_id"), lenient_int("customer_zip_code_prefix").alias("zip_code"),
        title_case("customer_city").alias("city"), F.upper("customer_state").alias("state"),
    ]
    places = [
        lenient_int("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.round("geolocation_lat", 3).alias("latitude"), F.round("geolocation_lng", 3).alias("longitude"),
        title_case("geolocation_city").alias("city"), F.upper("geolocation_state").alias("state"),
    ]
    sellers = [
        F.col("seller_id"), lenient_int("seller_zip_code_prefix").alias("zip_code"),
        title_case("seller_city").alias("city"), F.upper("seller_state").alias("state"),
    ]
    complete = reduce(lambda a, b: a & b, [c.isNotNull() for c in customers])
    return union_all([
        *(_with_null(raw[f"raw_{table}"], [F.col(c) for c in ids], table, "missing_required")
          for table, ids in required.items()),
        _with_null(raw["raw_customers"], customers, "customers", "incomplete"),
        _beyond_one_per_key(raw["raw_customers"].where(complete), customers, "customers"),
        _beyond_one_per_key(raw["raw_geolocation"], places, "geolocation"),
        _beyond_one_per_key(raw["raw_sellers"], sellers, "sellers"),
    ])


def quarantine_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("table_name", "reason").agg(F.sum("copies").alias("rejected_rows"))


# ---------------------------------------------------- (spark, root) queries

def raw_orphan_report_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return raw_orphan_report(Tables(spark, raw_root))


def payment_reconciliation_query(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = Tables(spark, raw_root)
    return payment_reconciliation(Conformed(raw).latest, raw["raw_order_items"], raw["raw_payments"])


def duplicate_rows_report_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return duplicate_rows_report(Tables(spark, raw_root))


def column_profile_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return column_profile(Tables(spark, raw_root))


def category_translation_coverage_query(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = Tables(spark, raw_root)
    return category_translation_coverage(raw["raw_products"], raw["raw_category_translation"])


def validate_raw_inputs_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return validate_raw_inputs(Tables(spark, raw_root))


def quarantine_rejected_rows_query(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the rejected rows to a quarantine table, then count them from it."""
    from starling.session import new_workdir

    path = new_workdir(spark, "quarantine")
    rejected_rows(Tables(spark, raw_root)).write.mode("overwrite").parquet(path)
    return quarantine_counts(spark.read.parquet(path))


# ------------------------------------------------------------ oracle SQL
# DuckDB statements of the same reports over the raw tables as views.

def _sql_parsers():
    from starling.plans import silver as s

    return s.int_sql, s.ts_sql


RAW_ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS relation, count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_keys "
    f"FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol in RAW_RELATIONS
)


def payment_reconciliation_sql() -> str:
    from starling.plans.conformed import latest_state_sql

    return f"""
WITH o AS ({latest_state_sql()}),
i AS (SELECT * FROM (SELECT order_id, price, freight_value, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY (freight_value IS NOT NULL) DESC, price DESC NULLS LAST, freight_value DESC NULLS LAST) AS rn
      FROM raw_order_items WHERE order_id IS NOT NULL AND price IS NOT NULL) WHERE rn = 1),
it AS (SELECT order_id,
              CAST(sum(CAST(price + coalesce(freight_value, 0) AS DECIMAL(18,4))) AS DOUBLE) AS items_total
       FROM i GROUP BY order_id),
p AS (SELECT * FROM (SELECT order_id, payment_value, row_number() OVER (
        PARTITION BY order_id, payment_sequential ORDER BY payment_value) AS rn
      FROM raw_payments WHERE order_id IS NOT NULL AND payment_value IS NOT NULL) WHERE rn = 1),
pt AS (SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,4))) AS DOUBLE) AS payments_total
       FROM p GROUP BY order_id)
SELECT o.order_id, it.items_total, pt.payments_total, pt.payments_total - it.items_total AS difference
FROM o LEFT JOIN it ON o.order_id = it.order_id LEFT JOIN pt ON o.order_id = pt.order_id
WHERE (it.items_total IS NULL) <> (pt.payments_total IS NULL)
   OR abs(pt.payments_total - it.items_total) > 0.05
"""


CATEGORY_TRANSLATION_COVERAGE_SQL = """
SELECT p.product_category_name, count(*) AS product_rows,
       any_value(t.product_category_name_english) IS NOT NULL AS translated,
       any_value(t.product_category_name_english) AS english
FROM raw_products p LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name
GROUP BY p.product_category_name
"""


def _duplicates_sql(name: str) -> str:
    key = NATURAL_KEYS[name]
    nn = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS total_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
        f"(SELECT count(*) FROM (SELECT {', '.join(key)} FROM {name} WHERE {nn} "
        f"GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys"
    )


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(_duplicates_sql(n) for n in RAW_TABLES)


def _profile_sql(name: str) -> str:
    from starling.schemas import RAW_SCHEMAS

    parts = []
    for f in RAW_SCHEMAS[name].fields:
        text = isinstance(f.dataType, T.StringType)
        longest = f"max(length({f.name}))" if text else "CAST(NULL AS INTEGER)"
        parts.append(
            f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_values, "
            f"CAST({longest} AS INTEGER) AS max_length FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(n) for n in RAW_TABLES)


def _rules_sql(name: str) -> str:
    from starling.schemas import RAW_SCHEMAS

    int_sql, ts_sql = _sql_parsers()
    checks = [(f.name, "null", f"{f.name} IS NULL") for f in RAW_SCHEMAS[name].fields]
    checks += [(c, "unparseable", f"{c} IS NOT NULL AND ({int_sql(c)}) IS NULL")
               for c in INT_TEXT_COLUMNS.get(name, ())]
    checks += [(c, "unparseable", f"{c} IS NOT NULL AND ({ts_sql(c)}) IS NULL")
               for c in TIMESTAMP_TEXT_COLUMNS.get(name, ())]
    if name == "raw_reviews":
        checks.append(("review_score", "out_of_range", f"({int_sql('review_score')}) NOT BETWEEN 1 AND 5"))
    if name == "raw_payments":
        checks.append(("payment_installments", "out_of_range", f"({int_sql('payment_installments')}) < 1"))
        checks.append(("payment_value", "out_of_range", "payment_value < 0"))
    if name == "raw_order_items":
        checks.append(("price", "out_of_range", "price < 0"))
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, "
        f"count(*) FILTER (WHERE {cond}) AS violations FROM {name}"
        for c, rule, cond in checks
    )


VALIDATE_RAW_INPUTS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    _rules_sql(n) for n in RAW_TABLES if n != "raw_category_translation"
) + "\n) WHERE violations > 0"
