"""Declared schemas of the nine raw marketplace inputs and the layer names.

The raw extracts deliver text wherever the source system delivers text
(timestamps, postal prefixes, instalments, scores), so those columns are
declared as strings and typed by the silver cleaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "raw_order_items": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "raw_payments": _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", S), ("payment_value", D),
    ),
    "raw_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", S),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "raw_customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "raw_geolocation": _struct(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S),
    ),
    "raw_sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S),
    ),
    "raw_products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_length", L),
        ("product_description_length", L), ("product_photos_qty", L),
        ("product_weight_g", L), ("product_length_cm", L), ("product_height_cm", L),
        ("product_width_cm", L),
    ),
    "raw_category_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Silver table name -> raw table it is cleaned from.
SILVER_SOURCES: dict[str, str] = {
    "customers": "raw_customers",
    "geolocation": "raw_geolocation",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "payments": "raw_payments",
    "reviews": "raw_reviews",
    "sellers": "raw_sellers",
    "products": "raw_products",
}

GOLD_TABLES: tuple[str, ...] = (
    "dim_customers", "dim_products", "dim_sellers", "dim_date", "fact_sales",
)

# Primary key of each gold table.
GOLD_KEYS: dict[str, str] = {
    "dim_customers": "customer_key",
    "dim_products": "product_key",
    "dim_sellers": "seller_key",
    "dim_date": "date_key",
    "fact_sales": "fact_key",
}

# Foreign keys of the fact: fact column -> (dimension, dimension column).
FACT_FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "customer_key": ("dim_customers", "customer_key"),
    "product_key": ("dim_products", "product_key"),
    "seller_key": ("dim_sellers", "seller_key"),
    "date_key": ("dim_date", "date_key"),
}


def string_schema(columns: list[str]) -> T.StructType:
    """An all-text schema, used to ingest delivered files untransformed."""
    return _struct(*[(c, S) for c in columns])
