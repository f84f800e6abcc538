"""Declared schemas of the nine landing tables.

Landing feeds are read with these schemas instead of inferring types, so a
file with a drifted or missing column fails loudly or reads as NULL rather
than silently changing types downstream.  Every field is nullable: keys and
required values are checked after the read, not enforced by the reader.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LANDING_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
        ("extracted_at", TS),
    ),
    "customers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", StringType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
        ("extracted_at", TS),
    ),
    "order_items": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
        ("extracted_at", TS),
    ),
    "products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_length", IntegerType()),
        ("product_description_length", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
        ("product_length_cm", IntegerType()),
        ("product_height_cm", IntegerType()),
        ("product_width_cm", IntegerType()),
        ("extracted_at", TS),
    ),
    "sellers": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", StringType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
        ("extracted_at", TS),
    ),
    "order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
        ("extracted_at", TS),
    ),
    "order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
        ("extracted_at", TS),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", StringType()),
        ("geolocation_lat", DoubleType()),
        ("geolocation_lng", DoubleType()),
        ("geolocation_city", StringType()),
        ("geolocation_state", StringType()),
    ),
    "product_category_translation": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
}

# The seven change feeds: every row carries the extract that delivered it.
FEEDS = (
    "shop_orders",
    "customers",
    "order_items",
    "products",
    "sellers",
    "order_payments",
    "order_reviews",
)

# Reference tables without an extract stamp; staged once with a fixed load time.
REFERENCE_TABLES = ("geolocation", "product_category_translation")

LANDING_TABLES = FEEDS + REFERENCE_TABLES

# Key parts that a landing row needs before the vault can use it.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "geolocation": ("geolocation_zip_code_prefix",),
    "product_category_translation": ("product_category_name",),
}

# Business keys of each feed, as used for per-extract uniqueness and monitoring.
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_reviews": ("review_id",),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "order_payments": ("order_id", "payment_sequential"),
}


def columns_of(table: str, with_extract: bool = False) -> list[str]:
    """Column names of a landing table, without ``extracted_at`` unless asked."""
    return [
        f.name
        for f in LANDING_SCHEMAS[table].fields
        if with_extract or f.name != "extracted_at"
    ]
