"""Gold star schema: four dimensions, order metrics and the item-level fact.

Dimensions are keyed by the business IDs.  Order metrics aggregate each child
table (payments, reviews) to one row per order before any join, so a payment
is counted once however many reviews or order captures there are; the
reconciling ``fanout`` variant multiplies the total back to the figure a
join-then-sum produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from starling.functions import calendar_date, money_sum
from starling.operators import key_violations, orphans
from starling.plans.silver import Silver, silver_of
from starling.schemas import FACT_FOREIGN_KEYS, GOLD_KEYS


def geo_lookup(geolocation: DataFrame) -> DataFrame:
    """One row per known (non-NULL) postal prefix of the cleaned points."""
    return geolocation.where(F.col("zip_prefix").isNotNull()).select(
        "zip_prefix",
        "latitude",
        "longitude",
        F.col("city").alias("geo_city"),
        F.col("state").alias("geo_state"),
    )


GEO_LOOKUP_SQL_TEMPLATE = "SELECT zip_prefix, latitude, longitude, city AS geo_city, state AS geo_state FROM ({geo}) g WHERE zip_prefix IS NOT NULL"


def dim_customers(customers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Customers keyed by per-order customer ID, with their prefix's place."""
    joined = customers.join(lookup, customers["zip_code"] == lookup["zip_prefix"], "left")
    return joined.select(
        customers["customer_id"].alias("customer_key"),
        customers["customer_id"].alias("customer_id_original"),
        "customer_unique_id",
        "zip_code",
        customers["city"].alias("customer_city"),
        customers["state"].alias("customer_state"),
        "latitude",
        "longitude",
        "geo_city",
        "geo_state",
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Products keyed by product ID; repeated product rows stay (and are reported)."""
    return products.select(
        F.col("product_id").alias("product_key"),
        F.col("product_id").alias("product_id_original"),
        "product_category",
        F.col("product_weight_kg").cast("double"),
        F.col("product_volume_cm3").cast("double"),
    )


def dim_sellers(sellers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sellers keyed by seller ID, with their prefix's coordinates."""
    joined = sellers.join(lookup, sellers["zip_code"] == lookup["zip_prefix"], "left")
    return joined.select(
        sellers["seller_id"].alias("seller_key"),
        sellers["seller_id"].alias("seller_id_original"),
        "zip_code",
        sellers["city"],
        sellers["state"],
        "latitude",
        "longitude",
    )


def calendar_attributes(date_col: str = "full_date") -> dict:
    """Year, month, day, quarter, day of week (Sunday = 1), name and weekend flag."""
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
        "day_of_week": F.dayofweek(d),
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }


def dim_date(orders: DataFrame) -> DataFrame:
    """Distinct purchase dates numbered 1..N in date order.

    The distinct dates are found with a partial aggregate; only the small
    result (one row per calendar day) is numbered in a single ordered window.
    """
    dates = (
        orders.select(calendar_date("order_purchase_timestamp").alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    numbered = dates.withColumn("date_key", F.row_number().over(Window.orderBy("full_date")))
    return numbered.withColumns(calendar_attributes()).select(
        "full_date", "date_key", "year", "month", "day", "quarter", "day_of_week", "day_name", "is_weekend"
    )


DIM_DATE_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS full_date
  FROM ({orders}) o WHERE order_purchase_timestamp IS NOT NULL
)
SELECT full_date, CAST(row_number() OVER (ORDER BY full_date) AS INTEGER) AS date_key,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
       strftime(full_date, '%A') AS day_name,
       dayofweek(full_date) IN (0, 6) AS is_weekend
FROM d
"""

_ORDER_GRAIN = (
    "order_id", "customer_id", "order_date", "delivered_date", "estimated_date",
    "order_purchase_timestamp", "order_delivered_customer_date",
)


def order_metrics(orders: DataFrame, payments: DataFrame, reviews: DataFrame, *, fanout: bool = False) -> DataFrame:
    """Per-order payment total, payment types and mean review score.

    One row per distinct order grain (order, customer, three calendar dates and
    two timestamps).  Payments and reviews are each aggregated to one row per
    order_id before joining, so all three inputs arrive hash-partitioned by
    order_id and no child row is multiplied by another.  With ``fanout=True``
    the total is multiplied by the collapsed order rows and by the order's
    review rows (at least 1), the figure a join-before-aggregate gives.
    """
    grain = (
        orders.select(
            "order_id",
            "customer_id",
            calendar_date("order_purchase_timestamp").alias("order_date"),
            calendar_date("order_delivered_customer_date").alias("delivered_date"),
            calendar_date("order_estimated_delivery_date").alias("estimated_date"),
            "order_purchase_timestamp",
            "order_delivered_customer_date",
        )
        .groupBy(*_ORDER_GRAIN)
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    pay = payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_order_value"),
        F.array_join(F.array_sort(F.collect_set("payment_type")), ", ").alias("payment_types"),
    )
    rev = reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_rows"),
    )
    joined = grain.join(pay, "order_id", "left").join(rev, "order_id", "left")
    total = F.col("total_order_value")
    if fanout:
        total = total * F.col("order_rows") * F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    return joined.select(
        *_ORDER_GRAIN,
        total.cast("double").alias("total_order_value"),
        F.coalesce(F.col("payment_types"), F.lit("")).alias("payment_types"),
        F.col("avg_review_score").cast("double"),
    )


ORDER_METRICS_SQL = """
WITH o AS (
  SELECT order_id, customer_id,
         CAST(order_purchase_timestamp AS DATE) AS order_date,
         CAST(order_delivered_customer_date AS DATE) AS delivered_date,
         CAST(order_estimated_delivery_date AS DATE) AS estimated_date,
         order_purchase_timestamp, order_delivered_customer_date,
         count(*) AS order_rows
  FROM ({orders}) x GROUP BY ALL
), p AS (
  SELECT order_id, sum(payment_value) AS total,
         coalesce(array_to_string(list_sort(list_distinct(list(payment_type))), ', '), '') AS payment_types
  FROM ({payments}) x GROUP BY order_id
), r AS (
  SELECT order_id, avg(review_score) AS avg_review_score, count(*) AS review_rows
  FROM ({reviews}) x GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_date, o.delivered_date, o.estimated_date,
       o.order_purchase_timestamp, o.order_delivered_customer_date,
       {total_expr} AS total_order_value,
       coalesce(p.payment_types, '') AS payment_types,
       r.avg_review_score
FROM o LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN r ON o.order_id = r.order_id
"""


def fact_sales(items: DataFrame, metrics: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per item line and metrics row of its order, with dimension keys.

    Items and metrics meet in a shuffle join on order_id.  The date dimension
    holds one row per calendar day; adaptive execution measures it at run
    time and broadcasts it when small, keeping a shuffle join otherwise.
    ``fact_key`` is unique per row and needs no shuffle or global ordering;
    its values depend on the physical layout.
    """
    joined = items.join(metrics, "order_id", "inner")
    dated = joined.join(
        dates.select("full_date", "date_key"),
        joined["order_date"] == F.col("full_date"),
        "left",
    )
    return dated.select(
        F.monotonically_increasing_id().alias("fact_key"),
        "order_id",
        F.col("customer_id").alias("customer_key"),
        F.col("product_id").alias("product_key"),
        F.col("seller_id").alias("seller_key"),
        "date_key",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "delivered_date",
        "estimated_date",
        F.col("price").cast("double").alias("item_price"),
        F.col("freight_value").cast("double").alias("item_freight_value"),
        "total_order_value",
        "avg_review_score",
        "payment_types",
    )


class Gold:
    """The gold tables over one set of silver tables, built lazily."""

    def __init__(self, silver: Silver):
        self.silver = silver
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def geo_lookup(self) -> DataFrame:
        return self._get("geo_lookup", lambda: geo_lookup(self.silver.geolocation))

    @property
    def dim_customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: dim_customers(self.silver.customers, self.geo_lookup))

    @property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: dim_products(self.silver.products))

    @property
    def dim_sellers(self) -> DataFrame:
        return self._get("dim_sellers", lambda: dim_sellers(self.silver.sellers, self.geo_lookup))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date(self.silver.orders))

    @property
    def order_metrics(self) -> DataFrame:
        return self._get(
            "order_metrics",
            lambda: order_metrics(self.silver.orders, self.silver.payments, self.silver.reviews),
        )

    @property
    def order_metrics_fanout(self) -> DataFrame:
        return self._get(
            "order_metrics_fanout",
            lambda: order_metrics(self.silver.orders, self.silver.payments, self.silver.reviews, fanout=True),
        )

    @property
    def fact_sales(self) -> DataFrame:
        return self._get(
            "fact_sales", lambda: fact_sales(self.silver.order_items, self.order_metrics, self.dim_date)
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in GOLD_KEYS}


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated keys across the five gold tables."""
    parts = [key_violations(tables[name], key, name) for name, key in GOLD_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact key values absent from their dimension; NULL keys pass."""
    fact = tables["fact_sales"]
    parts = [
        orphans(fact, column, tables[dim], dim_column)
        for column, (dim, dim_column) in FACT_FOREIGN_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_of(spark: SparkSession, raw_root: str) -> Gold:
    return Gold(silver_of(spark, raw_root))


def geo_lookup_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_of(spark, raw_root).geo_lookup


def dim_customers_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_of(spark, raw_root).dim_customers


def dim_products_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_of(spark, raw_root).dim_products


def dim_sellers_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_of(spark, raw_root).dim_sellers


def dim_date_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_of(spark, raw_root).dim_date


def order_metrics_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_of(spark, raw_root).order_metrics


def order_metrics_fanout_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_of(spark, raw_root).order_metrics_fanout


def fact_sales_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_of(spark, raw_root).fact_sales


def check_primary_keys_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return primary_key_violations(gold_of(spark, raw_root).tables())


def check_foreign_keys_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return foreign_key_orphans(gold_of(spark, raw_root).tables())


# ------------------------------------------------------------ oracle SQL
# DuckDB statements of the gold tables over the raw tables, composed from the
# silver statements (``fact_key`` values are layout-dependent and not stated).

def _silver_sql():
    from starling.plans import silver as s

    return s


GEO_LOOKUP_SQL = GEO_LOOKUP_SQL_TEMPLATE.format(geo=_silver_sql().CLEAN_GEOLOCATION_SQL)

DIM_CUSTOMERS_SQL = f"""
SELECT c.customer_id AS customer_key, c.customer_id AS customer_id_original, c.customer_unique_id, c.zip_code,
       c.city AS customer_city, c.state AS customer_state, g.latitude, g.longitude, g.geo_city, g.geo_state
FROM ({_silver_sql().CLEAN_CUSTOMERS_SQL}) c LEFT JOIN ({GEO_LOOKUP_SQL}) g ON c.zip_code = g.zip_prefix
"""

DIM_SELLERS_SQL = f"""
SELECT s.seller_id AS seller_key, s.seller_id AS seller_id_original, s.zip_code, s.city, s.state,
       g.latitude, g.longitude
FROM ({_silver_sql().CLEAN_SELLERS_SQL}) s LEFT JOIN ({GEO_LOOKUP_SQL}) g ON s.zip_code = g.zip_prefix
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id AS product_key, product_id AS product_id_original, product_category,
       CAST(product_weight_kg AS DOUBLE) AS product_weight_kg, product_volume_cm3
FROM ({_silver_sql().CLEAN_PRODUCTS_SQL}) p
"""

DIM_DATE_ORACLE_SQL = DIM_DATE_SQL.format(orders=_silver_sql().CLEAN_ORDERS_SQL)


def order_metrics_sql(fanout: bool = False) -> str:
    s = _silver_sql()
    total = "p.total * o.order_rows * greatest(coalesce(r.review_rows, 0), 1)" if fanout else "p.total"
    return ORDER_METRICS_SQL.format(orders=s.CLEAN_ORDERS_SQL, payments=s.CLEAN_PAYMENTS_SQL,
                                    reviews=s.CLEAN_REVIEWS_SQL, total_expr=total)


FACT_ROWS_SQL = f"""
SELECT i.order_id, m.customer_id AS customer_key, i.product_id AS product_key, i.seller_id AS seller_key,
       d.date_key, m.order_purchase_timestamp, m.order_delivered_customer_date, m.delivered_date,
       m.estimated_date, i.price AS item_price, i.freight_value AS item_freight_value,
       m.total_order_value, m.avg_review_score, m.payment_types
FROM ({_silver_sql().CLEAN_ORDER_ITEMS_SQL}) i JOIN ({order_metrics_sql()}) m ON i.order_id = m.order_id
LEFT JOIN ({DIM_DATE_ORACLE_SQL}) d ON m.order_date = d.full_date
"""


def _orphan_sql(column: str, dim_sql: str) -> str:
    return (
        f"SELECT '{column}' AS fk_column, CAST({column} AS VARCHAR) AS key_value, count(*) AS fact_rows "
        f"FROM f WHERE {column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT {column} FROM ({dim_sql}) x WHERE {column} IS NOT NULL) GROUP BY {column}"
    )


CHECK_FOREIGN_KEYS_SQL = f"WITH f AS ({FACT_ROWS_SQL})\n" + "\nUNION ALL\n".join([
    _orphan_sql("customer_key", DIM_CUSTOMERS_SQL),
    _orphan_sql("product_key", DIM_PRODUCTS_SQL),
    _orphan_sql("seller_key", DIM_SELLERS_SQL),
    _orphan_sql("date_key", DIM_DATE_ORACLE_SQL),
])
