"""Presentation marts: business-vault rows with natural keys, attributes and ratios.

``run_ts`` is the mart run's time, stored as ``pl_load_date``; one value per
run.  ``keys`` restricts a build to the given entity keys, as in the business
vault.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.classify import safe_ratio, zero_if_null
from vaultflow.operators.business import _restrict, current_versions
from vaultflow.sources.landing import ts_lit


def _run_time(run_ts: datetime | None) -> Column:
    if run_ts is None:
        return F.localtimestamp()
    return ts_lit(run_ts)


def pl_order_analytics(
    order_status: DataFrame,
    order_metrics: DataFrame,
    run_ts: datetime | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Classified orders with zero-filled totals and freight as a fraction of order value."""
    status = _restrict(order_status, "order_hk", keys)
    metrics = order_metrics.select(
        "order_hk", "item_count", "total_product_value", "total_freight_value", "total_order_value"
    )
    joined = status.join(metrics, "order_hk", "left").select(
        "order_hk",
        "order_id",
        "order_status",
        "business_order_status",
        "delivery_performance",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        zero_if_null("item_count").cast("bigint").alias("item_count"),
        zero_if_null("total_product_value").cast("decimal(22,2)").alias("total_product_value"),
        zero_if_null("total_freight_value").cast("decimal(22,2)").alias("total_freight_value"),
        zero_if_null("total_order_value").cast("decimal(22,2)").alias("total_order_value"),
        "load_date",
    )
    return joined.select(
        *[c for c in joined.columns if c != "load_date"],
        safe_ratio("total_freight_value", "total_order_value").alias("freight_percentage"),
        "load_date",
        _run_time(run_ts).alias("pl_load_date"),
    )


def pl_customer_analytics(
    customer_metrics: DataFrame,
    hub_customer: DataFrame,
    run_ts: datetime | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Customer metrics with the natural id and average order value (freight included)."""
    metrics = _restrict(customer_metrics, "customer_hk", keys)
    hub = hub_customer.select("customer_hk", "customer_id")
    return metrics.join(hub, "customer_hk", "inner").select(
        "customer_hk",
        "customer_id",
        "total_orders",
        "total_product_spend",
        "total_freight_spend",
        "total_spend",
        safe_ratio("total_spend", "total_orders").alias("average_order_value"),
        "last_order_date",
        "load_date",
        _run_time(run_ts).alias("pl_load_date"),
    )


def pl_product_analytics(
    product_metrics: DataFrame,
    hub_product: DataFrame,
    sat_product: DataFrame,
    run_ts: datetime | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Product metrics with the natural id, current category and average item price."""
    metrics = _restrict(product_metrics, "product_hk", keys)
    hub = hub_product.select("product_hk", "product_id")
    current = current_versions(sat_product, "product_hk", keys).select(
        "product_hk", "product_category_name"
    )
    return (
        metrics.join(hub, "product_hk", "inner")
        .join(current, "product_hk", "left")
        .select(
            "product_hk",
            "product_id",
            "product_category_name",
            "total_items_sold",
            "total_product_revenue",
            "total_freight_value",
            "total_revenue",
            safe_ratio("total_product_revenue", "total_items_sold").alias("average_item_price"),
            "load_date",
            _run_time(run_ts).alias("pl_load_date"),
        )
    )


def pl_seller_analytics(
    seller_metrics: DataFrame,
    hub_seller: DataFrame,
    sat_seller: DataFrame,
    run_ts: datetime | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Seller metrics with the natural id, current city and state and average item price."""
    metrics = _restrict(seller_metrics, "seller_hk", keys)
    hub = hub_seller.select("seller_hk", "seller_id")
    current = current_versions(sat_seller, "seller_hk", keys).select(
        "seller_hk", "seller_city", "seller_state"
    )
    return (
        metrics.join(hub, "seller_hk", "inner")
        .join(current, "seller_hk", "left")
        .select(
            "seller_hk",
            "seller_id",
            "seller_city",
            "seller_state",
            "total_items_sold",
            "total_product_revenue",
            "total_freight_value",
            "total_revenue",
            safe_ratio("total_product_revenue", "total_items_sold").alias("average_item_price"),
            "load_date",
            _run_time(run_ts).alias("pl_load_date"),
        )
    )
