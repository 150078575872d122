"""Keep the star schema up to date from deliveries of raw rows.

A delivery may hold any rows of the nine raw tables, in any order: an order's items,
payments, reviews and captures can arrive long before or after it.  What earlier
deliveries said is kept in keyed tables that merge, so a delivery costs as much as the
buckets it touches and earlier raw rows are never read again:

``order_parts``  per order: distinct lines and order captures with their number of
                 copies, the sum and types of payments, and the sum and number of scores.
``fact``         the fact rows of each order, renewed wherever its parts changed.
Five small ones  customers, sellers and postal prefixes with one row a key, product and
                 translation rows, and the purchase dates.

What a later delivery may change for many old rows at once is attached on reading:
date keys, which an earlier purchase date renumbers, and the places of postal prefixes.

A delivery counts once the log of applied deliveries names it, which is the last thing
written.  Readers see the tables as of the last logged delivery.  One that is stopped
midway is invisible and can be applied again; one that is logged is not applied twice.
Deliveries are applied one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import calendar_date
from starling.operators import dedupe
from starling.plans import gold as G
from starling.plans import silver as S
from starling.plans.jobs import KeyViolationError, run_concurrently
from starling.schemas import GOLD_KEYS, RAW_SCHEMAS
from starling.sources.files import path_exists
from starling.sources.keyed import PLACE, merge_into, read_keyed, read_version, write_buckets

LOG = "_applied"


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


TEXT, INT, LONG, DOUBLE = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DATE, TIME = T.DateType(), T.TimestampNTZType()
PARTS_SCHEMA = _struct(
    order_id=TEXT,
    item=_struct(product_id=TEXT, seller_id=TEXT, price=DOUBLE, freight_value=DOUBLE),
    capture=_struct(customer_id=TEXT, purchased=TIME, delivered=TIME, estimated_date=DATE),
    copies=LONG, paid=T.DecimalType(28, 4), payment_types=T.ArrayType(TEXT), score_sum=LONG, scores=LONG,
)
#: Parts of an order that are equal in these merge.
PART = ("order_id", "item", "capture")
FACT_SCHEMA = _struct(
    order_id=TEXT, customer_key=TEXT, product_key=TEXT, seller_key=TEXT, order_date=DATE, order_purchase_timestamp=TIME,
    order_delivered_customer_date=TIME, delivered_date=DATE, estimated_date=DATE, item_price=DOUBLE, item_freight_value=DOUBLE,
    total_order_value=DOUBLE, avg_review_score=DOUBLE, payment_types=TEXT,
)
#: The small tables: schema, key, and how old and new rows of a key become one state.
STATES: dict[str, tuple[T.StructType, str, Callable[[DataFrame], DataFrame]]] = {
    "customers": (_struct(customer_id=TEXT, customer_unique_id=TEXT, zip_code=INT, city=TEXT, state=TEXT),
                  "customer_id", lambda rows: dedupe(rows, ["customer_id"])),
    "geolocation": (_struct(zip_prefix=INT, latitude=DOUBLE, longitude=DOUBLE, city=TEXT, state=TEXT),
                    "zip_prefix", lambda rows: dedupe(rows, ["zip_prefix"])),
    "sellers": (_struct(seller_id=TEXT, zip_code=INT, city=TEXT, state=TEXT),
                "seller_id", lambda rows: dedupe(rows, ["seller_id"])),
    "products": (RAW_SCHEMAS["raw_products"], "product_id", lambda rows: rows),
    "translations": (RAW_SCHEMAS["raw_category_translation"], "product_category_name", lambda rows: rows),
    "dates": (_struct(full_date=DATE), "full_date", lambda rows: rows.distinct()),
}


def order_parts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """What the delivered orders, items, payments and reviews say about each order."""
    def part(rows: DataFrame, **values) -> DataFrame:
        columns = {f.name: F.lit(None) for f in PARTS_SCHEMA} | {"order_id": F.col("order_id"), "copies": F.lit(1)} | values
        return rows.select([columns[f.name].cast(f.dataType).alias(f.name) for f in PARTS_SCHEMA])

    orders = S.clean_orders(raw["raw_orders"])
    capture = F.struct("customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
                       calendar_date("order_estimated_delivery_date"))
    items = part(S.clean_order_items(raw["raw_order_items"]), item=F.struct("product_id", "seller_id", "price", "freight_value"))
    kind = F.col("payment_type")
    payments = part(S.clean_payments(raw["raw_payments"]), paid=F.col("payment_value").cast("decimal(18,4)"),
                    payment_types=F.when(kind.isNotNull(), F.array(kind)))
    reviews = part(S.clean_reviews(raw["raw_reviews"]), score_sum=F.col("review_score"),
                   scores=F.col("review_score").isNotNull().cast("int"))
    return part(orders, capture=capture).union(items).union(payments).union(reviews)


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row for each distinct line, capture, and rest (payments and reviews) of an order, in its place."""
    merged = parts.groupBy(*PLACE, *PART).agg(
        F.sum("copies").alias("copies"), F.sum("paid").alias("paid"),
        F.array_distinct(F.flatten(F.collect_set("payment_types"))).alias("payment_types"),
        F.sum("score_sum").alias("score_sum"), F.sum("scores").alias("scores"),
    )
    return merged.select(*PLACE, *[F.col(f.name).cast(f.dataType) for f in PARTS_SCHEMA])


def fact_lines(parts: DataFrame) -> DataFrame:
    """The fact rows of the orders whose merged parts are given, without the keys that reading adds."""
    lines = parts.where("item IS NOT NULL").select("order_id", "item", F.explode(F.expr("array_repeat(0, CAST(copies AS int))")))
    captures = parts.where("capture IS NOT NULL").select("order_id", "capture")
    rest = parts.where("item IS NULL AND capture IS NULL").select(
        "order_id", F.col("paid").cast("double").alias("total_order_value"),
        (F.col("score_sum") / F.nullif("scores", F.lit(0))).alias("avg_review_score"),
        F.array_join(F.array_sort("payment_types"), ", ").alias("payment_types"),
    )
    purchased, delivered = F.col("capture.purchased"), F.col("capture.delivered")
    return lines.join(captures, "order_id").join(rest, "order_id", "left").select(
        "order_id", F.col("capture.customer_id").alias("customer_key"), F.col("item.product_id").alias("product_key"),
        F.col("item.seller_id").alias("seller_key"), calendar_date(purchased).alias("order_date"),
        purchased.alias("order_purchase_timestamp"), delivered.alias("order_delivered_customer_date"),
        calendar_date(delivered).alias("delivered_date"), "capture.estimated_date",
        F.col("item.price").alias("item_price"), F.col("item.freight_value").alias("item_freight_value"),
        "total_order_value", "avg_review_score", F.coalesce("payment_types", F.lit("")).alias("payment_types"),
    )


def small_states(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The delivered rows for each of ``STATES``."""
    dates = S.clean_orders(raw["raw_orders"]).select(calendar_date("order_purchase_timestamp").alias("full_date"))
    return {
        "customers": S.clean_customers(raw["raw_customers"]),
        "geolocation": S.clean_geolocation(raw["raw_geolocation"]),
        "sellers": S.clean_sellers(raw["raw_sellers"]),
        "products": raw["raw_products"],
        "translations": raw["raw_category_translation"],
        "dates": dates.where("full_date IS NOT NULL").distinct(),
    }


def star_tables(state: Callable[[str], DataFrame], fact: DataFrame) -> dict[str, DataFrame]:
    """The five gold tables over the stored ones; ``state`` gives a small one by name."""
    lookup = G.geo_lookup(state("geolocation"))
    dates = G.dim_date(state("dates").select(F.col("full_date").cast("timestamp_ntz").alias("order_purchase_timestamp")))
    keyed = fact.join(dates.select("full_date", "date_key"), F.col("order_date") == F.col("full_date"), "left")
    columns = [c for c in FACT_SCHEMA.names if c != "order_date"]
    columns.insert(columns.index("order_purchase_timestamp"), "date_key")
    return {
        "dim_customers": G.dim_customers(state("customers"), lookup),
        "dim_products": G.dim_products(S.clean_products(state("products"), state("translations"))),
        "dim_sellers": G.dim_sellers(state("sellers"), lookup),
        "dim_date": dates,
        "fact_sales": keyed.select(F.monotonically_increasing_id().alias("fact_key"), *columns),
    }


def applied_deliveries(spark: SparkSession, root: str) -> dict[str, int]:
    """The version that each applied delivery made."""
    log = f"{root}/{LOG}"
    return dict(spark.read.parquet(log).select("delivery", "version").collect()) if path_exists(spark, log) else {}


def read_star(spark: SparkSession, root: str, delivery: str | None = None) -> dict[str, DataFrame]:
    """The five gold tables as of the last applied delivery, or as of ``delivery``."""
    applied = applied_deliveries(spark, root)
    if not applied:
        raise FileNotFoundError(f"no delivery applied under {root}")
    after = (applied[delivery] if delivery else max(applied.values())) + 1

    def state(name: str) -> DataFrame:
        return read_keyed(spark, f"{root}/{name}", STATES[name][0], after)

    return star_tables(state, read_keyed(spark, f"{root}/fact", FACT_SCHEMA, after))


def new_violations(spark: SparkSession, root: str, version: int) -> dict[str, int]:
    """Broken keys among the rows that ``version`` wrote.

    All rows of a key lie in one bucket and dimensions only gain keys, so no other row
    can have become wrong.
    """
    def written(name: str) -> DataFrame:
        return read_version(spark, f"{root}/{name}", STATES[name][0], version)

    def whole(name: str) -> DataFrame:
        return read_keyed(spark, f"{root}/{name}", STATES[name][0], version + 1)

    fact = read_version(spark, f"{root}/fact", FACT_SCHEMA, version)
    found = {name: 0 for name in GOLD_KEYS}
    keys = G.primary_key_violations(star_tables(written, fact)).groupBy("table_name").count()
    found |= dict(keys.collect())
    found["fact_sales"] += G.foreign_key_orphans(star_tables(whole, fact)).count()
    return found


def apply_delivery(spark: SparkSession, raw: Mapping[str, DataFrame], root: str, delivery: str, *, strict: bool = False) -> dict[str, int]:
    """Bring the star under ``root`` up to date with the raw rows of ``delivery``, a name of its own.

    ``raw`` has the delivered rows by raw table; tables may be missing or empty.  Returns
    the key violations among renewed rows by gold table; with ``strict`` any of them
    keeps the delivery from being published.  A delivery that was applied before changes
    nothing and returns no counts.
    """
    applied = applied_deliveries(spark, root)
    if delivery in applied:
        return {}
    version = max(applied.values(), default=0) + 1
    raw = {name: raw[name] if name in raw else spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}

    def merged(name: str, rows: DataFrame) -> Callable[[], int]:
        schema, key, merge = STATES[name]
        rows = rows.select([F.col(f.name).cast(f.dataType) for f in schema])
        return lambda: merge_into(rows, f"{root}/{name}", key, version, merge)

    tasks = {name: merged(name, rows) for name, rows in small_states(raw).items()}
    tasks["parts"] = lambda: merge_into(order_parts(raw), f"{root}/order_parts", "order_id", version, merge_parts, by=PART)
    buckets = run_concurrently(tasks)["parts"]
    renewed = fact_lines(read_version(spark, f"{root}/order_parts", PARTS_SCHEMA, version))
    write_buckets(renewed, f"{root}/fact", "order_id", version, buckets)
    violations = new_violations(spark, root, version)
    if strict and any(violations.values()):
        raise KeyViolationError(f"key violations: {violations}")
    record = spark.createDataFrame([(delivery, version)], "delivery string, version int")
    record.coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")
    return violations
