"""The order-analytics vault: what each stored table is, and how layers connect.

Raw vault (insert-only): four hubs, two links, seven satellites.
Business vault (upsert by key): order status and four rollups.
Marts (upsert by key): order, customer, product and seller analytics.

:func:`build_raw` turns staged feeds into raw-vault rows, and
:func:`build_derived` turns raw-vault tables into business-vault and mart
tables.  Both are lazy; callers decide what to write.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from vaultflow.operators import business, marts
from vaultflow.operators.vault import (
    HubSpec,
    LinkSpec,
    SatSpec,
    load_hub,
    load_link,
    load_satellite,
)

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

RAW_SPECS: dict[str, HubSpec | LinkSpec | SatSpec] = {
    "hub_order": HubSpec("hub_order", "shop_orders", "order_id", "order_hk"),
    "hub_customer": HubSpec("hub_customer", "customers", "customer_id", "customer_hk"),
    "hub_product": HubSpec("hub_product", "products", "product_id", "product_hk"),
    "hub_seller": HubSpec("hub_seller", "sellers", "seller_id", "seller_hk"),
    "link_order_customer": LinkSpec(
        "link_order_customer",
        "shop_orders",
        parts=(("order_id", "text"), ("customer_id", "text")),
        hk="order_customer_hk",
        parents=(("order_hk", "order_id"), ("customer_hk", "customer_id")),
    ),
    "link_order_item": LinkSpec(
        "link_order_item",
        "order_items",
        parts=(
            ("order_id", "text"),
            ("order_item_id", "number"),
            ("product_id", "text"),
            ("seller_id", "text"),
        ),
        hk="order_item_hk",
        parents=(("order_hk", "order_id"), ("product_hk", "product_id"), ("seller_hk", "seller_id")),
        carry=("order_item_id",),
    ),
    "sat_order": SatSpec(
        "sat_order",
        "shop_orders",
        hk="order_hk",
        key_parts=(("order_id", "text"),),
        # The status is hashed untrimmed: a trailing space is a new version.
        payload=(("order_status", "raw"), *[(c, "timestamp") for c in ORDER_TIMESTAMPS]),
        required=("order_id",),
    ),
    "sat_customer": SatSpec(
        "sat_customer",
        "customers",
        hk="customer_hk",
        key_parts=(("customer_id", "text"),),
        payload=(
            ("customer_unique_id", "text"),
            ("customer_zip_code_prefix", "text"),
            ("customer_city", "text"),
            ("customer_state", "text"),
        ),
        required=("customer_id",),
    ),
    "sat_product": SatSpec(
        "sat_product",
        "products",
        hk="product_hk",
        key_parts=(("product_id", "text"),),
        payload=(
            ("product_category_name", "text"),
            ("product_name_length", "number"),
            ("product_description_length", "number"),
            ("product_photos_qty", "number"),
            ("product_weight_g", "number"),
            ("product_length_cm", "number"),
            ("product_height_cm", "number"),
            ("product_width_cm", "number"),
        ),
        required=("product_id",),
    ),
    "sat_seller": SatSpec(
        "sat_seller",
        "sellers",
        hk="seller_hk",
        key_parts=(("seller_id", "text"),),
        payload=(
            ("seller_zip_code_prefix", "text"),
            ("seller_city", "text"),
            ("seller_state", "text"),
        ),
        required=("seller_id",),
    ),
    "sat_order_item": SatSpec(
        "sat_order_item",
        "order_items",
        hk="order_item_hk",
        key_parts=(
            ("order_id", "text"),
            ("order_item_id", "number"),
            ("product_id", "text"),
            ("seller_id", "text"),
        ),
        payload=(
            ("shipping_limit_date", "timestamp"),
            ("price", "number"),
            ("freight_value", "number"),
        ),
        required=("order_id", "order_item_id", "product_id", "seller_id"),
    ),
    "sat_order_payment": SatSpec(
        "sat_order_payment",
        "order_payments",
        hk="order_payment_hk",
        key_parts=(("order_id", "text"), ("payment_sequential", "number")),
        payload=(
            ("payment_type", "text"),
            ("payment_installments", "number"),
            ("payment_value", "number"),
        ),
        required=("order_id", "payment_sequential"),
    ),
    "sat_order_review": SatSpec(
        "sat_order_review",
        "order_reviews",
        hk="order_review_hk",
        key_parts=(("order_id", "text"), ("review_id", "text")),
        payload=(
            ("review_score", "number"),
            ("review_comment_title", "text"),
            ("review_comment_message", "text"),
            ("review_creation_date", "timestamp"),
            ("review_answer_timestamp", "timestamp"),
        ),
        required=("review_id", "order_id"),
        carry=("review_id", "order_id"),
    ),
}

RAW_TABLES = tuple(RAW_SPECS)
BUSINESS_TABLES = (
    "bv_order_status",
    "bv_order_metrics",
    "bv_product_metrics",
    "bv_seller_metrics",
    "bv_customer_metrics",
)
MART_TABLES = (
    "pl_order_analytics",
    "pl_customer_analytics",
    "pl_product_analytics",
    "pl_seller_analytics",
)
DERIVED_TABLES = BUSINESS_TABLES + MART_TABLES
STORED_TABLES = RAW_TABLES + DERIVED_TABLES

# The merge key of each upserted table.
DERIVED_KEYS = {
    "bv_order_status": "order_hk",
    "bv_order_metrics": "order_hk",
    "bv_product_metrics": "product_hk",
    "bv_seller_metrics": "seller_hk",
    "bv_customer_metrics": "customer_hk",
    "pl_order_analytics": "order_hk",
    "pl_customer_analytics": "customer_hk",
    "pl_product_analytics": "product_hk",
    "pl_seller_analytics": "seller_hk",
}

# The feeds each stored table derives from.
TABLE_FEEDS = {
    **{name: (spec.source,) for name, spec in RAW_SPECS.items()},
    "bv_order_status": ("shop_orders",),
    "bv_order_metrics": ("order_items",),
    "bv_product_metrics": ("order_items",),
    "bv_seller_metrics": ("order_items",),
    "bv_customer_metrics": ("shop_orders", "order_items"),
    "pl_order_analytics": ("shop_orders", "order_items"),
    "pl_customer_analytics": ("shop_orders", "order_items", "customers"),
    "pl_product_analytics": ("order_items", "products"),
    "pl_seller_analytics": ("order_items", "sellers"),
}


def load_raw_table(
    name: str,
    staged: DataFrame,
    existing: DataFrame | None = None,
    compare: str = "history",
) -> DataFrame:
    """Rows to append to one raw-vault table from its staged feed."""
    spec = RAW_SPECS[name]
    if isinstance(spec, HubSpec):
        return load_hub(staged, spec, existing)
    if isinstance(spec, LinkSpec):
        return load_link(staged, spec, existing)
    return load_satellite(staged, spec, existing, compare=compare)


def build_raw(
    staged: dict[str, DataFrame],
    existing: dict[str, DataFrame] | None = None,
    tables: tuple[str, ...] = RAW_TABLES,
) -> dict[str, DataFrame]:
    """Raw-vault rows to append for every table whose feed is staged."""
    out = {}
    for name in tables:
        source = RAW_SPECS[name].source
        if source not in staged:
            continue
        prior = existing.get(name) if existing else None
        out[name] = load_raw_table(name, staged[source], prior)
    return out


def build_derived(raw: dict[str, DataFrame], run_ts: datetime | None = None) -> dict[str, DataFrame]:
    """All business-vault and mart tables, built in full from raw-vault tables."""
    items = raw["link_order_item"], raw["sat_order_item"]
    status = business.bv_order_status(raw["hub_order"], raw["sat_order"])
    orders, products, sellers = business.bv_order_metrics(*items), business.bv_product_metrics(*items), business.bv_seller_metrics(*items)
    customers = business.bv_customer_metrics(raw["link_order_customer"], status, orders)
    return {
        "bv_order_status": status,
        "bv_order_metrics": orders,
        "bv_product_metrics": products,
        "bv_seller_metrics": sellers,
        "bv_customer_metrics": customers,
        "pl_order_analytics": marts.pl_order_analytics(status, orders, run_ts),
        "pl_customer_analytics": marts.pl_customer_analytics(customers, raw["hub_customer"], run_ts),
        "pl_product_analytics": marts.pl_product_analytics(products, raw["hub_product"], raw["sat_product"], run_ts),
        "pl_seller_analytics": marts.pl_seller_analytics(sellers, raw["hub_seller"], raw["sat_seller"], run_ts),
    }
