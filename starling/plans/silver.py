"""Silver cleaning: type, standardize and deduplicate the raw extracts.

Each ``clean_*`` function is a lazy ``DataFrame -> DataFrame`` transform.  The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables
registered as views; the tests compare both.

Keyed deduplication keeps the smallest row of a key by the output columns
(ascending, NULLs first), a deterministic choice among the rows the key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import calendar_date, lenient_int, title_case, wall_clock_ts
from starling.operators import dedupe
from starling.session import Tables

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# DuckDB spellings of the lenient parsers, shared by the SQL below.
_INT_SQL = (
    "CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') "
    "THEN TRY_CAST(regexp_extract({x}, '([+-]?[0-9]+)', 1) AS INTEGER) "
    "WHEN regexp_full_match({x}, '\\s*[0-9]+\\.[0-9]+\\s*') "
    "THEN TRY_CAST(regexp_extract({x}, '([0-9]+)', 1) AS INTEGER) END"
)
_TS_SQL = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "THEN TRY_CAST({x} AS TIMESTAMP) END"
)
_TITLE_SQL = (
    "array_to_string(list_transform(string_split({x}, ' '), "
    "lambda w: upper(w[1]) || lower(w[2:])), ' ')"
)


def int_sql(x: str) -> str:
    return _INT_SQL.format(x=x)


def ts_sql(x: str) -> str:
    return _TS_SQL.format(x=x)


def title_sql(x: str) -> str:
    return _TITLE_SQL.format(x=x)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Integer postal prefix, title-case city, upper-case state.

    Rows with any NULL among the five outputs are dropped first, then one row
    per customer_id is kept, so a customer with one complete row survives.
    """
    typed = raw.select(
        F.col("customer_id"),
        F.col("customer_unique_id"),
        lenient_int("customer_zip_code_prefix").alias("zip_code"),
        title_case("customer_city").alias("city"),
        F.upper("customer_state").alias("state"),
    ).dropna("any")
    return dedupe(typed, ["customer_id"])


CLEAN_CUSTOMERS_SQL = f"""
WITH typed AS (
  SELECT customer_id, customer_unique_id,
         {int_sql('customer_zip_code_prefix')} AS zip_code,
         {title_sql('customer_city')} AS city,
         upper(customer_state) AS state
  FROM raw_customers
), complete AS (
  SELECT * FROM typed
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
    AND zip_code IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
)
SELECT customer_id, customer_unique_id, zip_code, city, state FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
    ORDER BY customer_unique_id, zip_code, city, state) AS rn
  FROM complete) WHERE rn = 1
"""


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """Integer prefix, coordinates rounded to 3 places, cased city and state.

    One row per prefix (NULL is one prefix); the row is a real point of the
    prefix, not a centroid.
    """
    typed = raw.select(
        lenient_int("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.round(F.col("geolocation_lat").try_cast("double"), 3).alias("latitude"),
        F.round(F.col("geolocation_lng").try_cast("double"), 3).alias("longitude"),
        title_case("geolocation_city").alias("city"),
        F.upper("geolocation_state").alias("state"),
    )
    return dedupe(typed, ["zip_prefix"])


CLEAN_GEOLOCATION_SQL = f"""
WITH typed AS (
  SELECT {int_sql('geolocation_zip_code_prefix')} AS zip_prefix,
         round(geolocation_lat, 3) AS latitude,
         round(geolocation_lng, 3) AS longitude,
         {title_sql('geolocation_city')} AS city,
         upper(geolocation_state) AS state
  FROM raw_geolocation
)
SELECT zip_prefix, latitude, longitude, city, state FROM (
  SELECT *, row_number() OVER (PARTITION BY zip_prefix
    ORDER BY latitude NULLS FIRST, longitude NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS rn
  FROM typed) WHERE rn = 1
"""


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse the four lifecycle timestamps and derive ``delivery_delay``.

    delivery_delay is the delivery's calendar date minus the estimate's, in
    days (positive is late).  Orders without order_id or customer_id are
    dropped; repeated captures stay.
    """
    parsed = raw.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    parsed = parsed.withColumns({c: wall_clock_ts(c) for c in ORDER_TIMESTAMPS})
    return parsed.withColumn(
        "delivery_delay",
        F.datediff(
            calendar_date("order_delivered_customer_date"),
            calendar_date("order_estimated_delivery_date"),
        ),
    )


CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {ts_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
       {ts_sql('order_approved_at')} AS order_approved_at,
       order_delivered_carrier_date,
       {ts_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
       {ts_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date,
       CAST(CAST({ts_sql('order_delivered_customer_date')} AS DATE)
          - CAST({ts_sql('order_estimated_delivery_date')} AS DATE) AS INTEGER) AS delivery_delay
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
"""


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Price and freight as doubles; lines need order, product and seller IDs.

    Repeated lines, NULL prices and lines of unknown orders all stay.
    """
    kept = raw.where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & F.col("seller_id").isNotNull()
    )
    return kept.withColumns({
        "order_item_id": F.col("order_item_id").try_cast("int"),
        "price": F.col("price").try_cast("double"),
        "freight_value": F.col("freight_value").try_cast("double"),
    })


CLEAN_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value
FROM raw_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
"""


def clean_payments(raw: DataFrame) -> DataFrame:
    """Typed value and instalments; exactly ``boleto`` is recoded to ``bank slip``.

    The recode is case- and space-sensitive; payments without an order are
    dropped.
    """
    kept = raw.where(F.col("order_id").isNotNull())
    return kept.withColumns({
        "payment_sequential": F.col("payment_sequential").try_cast("int"),
        "payment_type": F.when(F.col("payment_type") == "boleto", F.lit("bank slip")).otherwise(
            F.col("payment_type")
        ),
        "payment_installments": lenient_int("payment_installments"),
        "payment_value": F.col("payment_value").try_cast("double"),
    })


CLEAN_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential,
       CASE WHEN payment_type = 'boleto' THEN 'bank slip' ELSE payment_type END AS payment_type,
       {int_sql('payment_installments')} AS payment_installments,
       CAST(payment_value AS DOUBLE) AS payment_value
FROM raw_payments
WHERE order_id IS NOT NULL
"""


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Integer score (no range check), creation date, answer timestamp.

    Reviews need a review_id and an order_id; title and message pass through
    unchanged.
    """
    kept = raw.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
    return kept.withColumns({
        "review_score": lenient_int("review_score"),
        "review_creation_date": calendar_date(wall_clock_ts("review_creation_date")),
        "review_answer_timestamp": wall_clock_ts("review_answer_timestamp"),
    })


CLEAN_REVIEWS_SQL = f"""
SELECT review_id, order_id, {int_sql('review_score')} AS review_score,
       review_comment_title, review_comment_message,
       CAST({ts_sql('review_creation_date')} AS DATE) AS review_creation_date,
       {ts_sql('review_answer_timestamp')} AS review_answer_timestamp
FROM raw_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
"""


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Standardized like customers, one row per seller_id, nothing dropped.

    At most one NULL-ID seller survives.
    """
    typed = raw.select(
        F.col("seller_id"),
        lenient_int("seller_zip_code_prefix").alias("zip_code"),
        title_case("seller_city").alias("city"),
        F.upper("seller_state").alias("state"),
    )
    return dedupe(typed, ["seller_id"])


CLEAN_SELLERS_SQL = f"""
WITH typed AS (
  SELECT seller_id, {int_sql('seller_zip_code_prefix')} AS zip_code,
         {title_sql('seller_city')} AS city, upper(seller_state) AS state
  FROM raw_sellers
)
SELECT seller_id, zip_code, city, state FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id
    ORDER BY zip_code NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS rn
  FROM typed) WHERE rn = 1
"""


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translate categories and derive weight in kg and volume in cm3.

    The category is the English name, else the original, else ``Unknown``.
    Volume multiplies doubles, so large products do not overflow.  The lookup
    holds one row per category name; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    lookup = translation.select("product_category_name", "product_category_name_english")
    measures = ("product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
                "product_length_cm", "product_height_cm", "product_width_cm")
    products = products.withColumns({c: F.col(c).try_cast("bigint") for c in measures if c in products.columns})
    joined = products.join(lookup, "product_category_name", "left")
    dims = [F.col(c).cast("double") for c in ("product_length_cm", "product_height_cm", "product_width_cm")]
    return joined.select(
        "product_id",
        "product_category_name",
        *[c for c in products.columns if c not in ("product_id", "product_category_name")],
        "product_category_name_english",
        F.coalesce("product_category_name_english", "product_category_name", F.lit("Unknown")).alias(
            "product_category"
        ),
        (F.col("product_weight_g").cast("double") / 1000.0).alias("product_weight_kg"),
        (dims[0] * dims[1] * dims[2]).alias("product_volume_cm3"),
    )


CLEAN_PRODUCTS_SQL = """
SELECT p.product_id, p.product_category_name, p.product_name_length,
       p.product_description_length, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm,
       t.product_category_name_english,
       coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS product_category,
       p.product_weight_g / 1000.0 AS product_weight_kg,
       CAST(p.product_length_cm AS DOUBLE) * CAST(p.product_height_cm AS DOUBLE)
         * CAST(p.product_width_cm AS DOUBLE) AS product_volume_cm3
FROM raw_products p
LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name
"""


class Silver:
    """The eight silver tables over one set of raw tables, built lazily."""

    def __init__(self, raw: Tables):
        self.raw = raw
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: clean_customers(self.raw["raw_customers"]))

    @property
    def geolocation(self) -> DataFrame:
        return self._get("geolocation", lambda: clean_geolocation(self.raw["raw_geolocation"]))

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: clean_orders(self.raw["raw_orders"]))

    @property
    def order_items(self) -> DataFrame:
        return self._get("order_items", lambda: clean_order_items(self.raw["raw_order_items"]))

    @property
    def payments(self) -> DataFrame:
        return self._get("payments", lambda: clean_payments(self.raw["raw_payments"]))

    @property
    def reviews(self) -> DataFrame:
        return self._get("reviews", lambda: clean_reviews(self.raw["raw_reviews"]))

    @property
    def sellers(self) -> DataFrame:
        return self._get("sellers", lambda: clean_sellers(self.raw["raw_sellers"]))

    @property
    def products(self) -> DataFrame:
        return self._get(
            "products",
            lambda: clean_products(self.raw["raw_products"], self.raw["raw_category_translation"]),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


SILVER_NAMES = ("customers", "geolocation", "orders", "order_items", "payments", "reviews", "sellers", "products")


def silver_of(spark: SparkSession, raw_root: str) -> Silver:
    return Silver(Tables(spark, raw_root))


def clean_customers_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return silver_of(spark, raw_root).customers


def clean_geolocation_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return silver_of(spark, raw_root).geolocation


def clean_orders_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return silver_of(spark, raw_root).orders


def clean_order_items_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return silver_of(spark, raw_root).order_items


def clean_payments_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return silver_of(spark, raw_root).payments


def clean_reviews_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return silver_of(spark, raw_root).reviews


def clean_sellers_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return silver_of(spark, raw_root).sellers


def clean_products_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return silver_of(spark, raw_root).products
