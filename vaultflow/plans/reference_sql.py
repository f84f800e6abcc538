"""Reference SQL for the vault tables, in DuckDB's dialect.

Each statement computes, over the landing tables registered as views under
their own names, what the Spark job of the same name returns after loading
every extract in order.  They are independent statements written as a plain
relational specification (no incremental logic), used by the tests to check
the Spark jobs row for row.  ``pl_load_date`` is the mart run's time, so it
is the statement's own run time here and is not compared.
"""

from __future__ import annotations


def _t(col: str) -> str:
    return f"trim({col}, ' ')"


def _ts(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%g')"


def _num(col: str) -> str:
    return f"CAST({col} AS VARCHAR)"


def _hashdiff(fields: list[str]) -> str:
    return "sha256(concat_ws('||', " + ", ".join(f"coalesce({f}, '')" for f in fields) + "))"


def _not_null(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


def _satellite(hk: str, hk_expr: str, fields: list[str], stored: list[str], source: str, required: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in stored)
    cols = ", ".join(stored)
    return f"""(
  SELECT {hk}, hashdiff, {cols}, load_date, 'LANDING' AS record_source
  FROM (
    SELECT *, row_number() OVER (PARTITION BY {hk}, hashdiff ORDER BY load_date, {order}) AS rn
    FROM (
      SELECT {hk_expr} AS {hk}, {_hashdiff(fields)} AS hashdiff, {cols}, extracted_at AS load_date
      FROM {source} WHERE {_not_null(required)}
    )
  ) WHERE rn = 1
)"""


ORDER_TS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# Raw-vault tables as DuckDB subqueries.
HUB_ORDER_SQL = """(
  SELECT sha256(k) AS order_hk, k AS order_id, min(extracted_at) AS load_date, 'LANDING' AS record_source
  FROM (SELECT trim(order_id, ' ') AS k, extracted_at FROM shop_orders WHERE order_id IS NOT NULL)
  GROUP BY k
)"""
HUB_CUSTOMER_SQL = """(
  SELECT sha256(k) AS customer_hk, k AS customer_id, min(extracted_at) AS load_date, 'LANDING' AS record_source
  FROM (SELECT trim(customer_id, ' ') AS k, extracted_at FROM customers WHERE customer_id IS NOT NULL)
  GROUP BY k
)"""
HUB_PRODUCT_SQL = """(
  SELECT sha256(k) AS product_hk, k AS product_id, min(extracted_at) AS load_date, 'LANDING' AS record_source
  FROM (SELECT trim(product_id, ' ') AS k, extracted_at FROM products WHERE product_id IS NOT NULL)
  GROUP BY k
)"""
HUB_SELLER_SQL = """(
  SELECT sha256(k) AS seller_hk, k AS seller_id, min(extracted_at) AS load_date, 'LANDING' AS record_source
  FROM (SELECT trim(seller_id, ' ') AS k, extracted_at FROM sellers WHERE seller_id IS NOT NULL)
  GROUP BY k
)"""
LINK_ORDER_CUSTOMER_SQL = """(
  SELECT sha256(o || '||' || c) AS order_customer_hk, sha256(o) AS order_hk, sha256(c) AS customer_hk,
         min(extracted_at) AS load_date, 'LANDING' AS record_source
  FROM (SELECT trim(order_id, ' ') AS o, trim(customer_id, ' ') AS c, extracted_at FROM shop_orders
        WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
  GROUP BY o, c
)"""
LINK_ORDER_ITEM_SQL = """(
  SELECT sha256(o || '||' || CAST(i AS VARCHAR) || '||' || p || '||' || s) AS order_item_hk,
         sha256(o) AS order_hk, sha256(p) AS product_hk, sha256(s) AS seller_hk, i AS order_item_id,
         min(extracted_at) AS load_date, 'LANDING' AS record_source
  FROM (SELECT trim(order_id, ' ') AS o, order_item_id AS i, trim(product_id, ' ') AS p,
               trim(seller_id, ' ') AS s, extracted_at FROM order_items
        WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL)
  GROUP BY o, i, p, s
)"""
SAT_ORDER_SQL = _satellite(
    "order_hk",
    "sha256(trim(order_id, ' '))",
    ["order_status"] + [_ts(c) for c in ORDER_TS],
    ["order_status"] + ORDER_TS,
    "shop_orders",
    ["order_id"],
)
SAT_CUSTOMER_SQL = _satellite(
    "customer_hk",
    "sha256(trim(customer_id, ' '))",
    [_t(c) for c in ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]],
    ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "customers",
    ["customer_id"],
)
_PRODUCT_NUMS = [
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
SAT_PRODUCT_SQL = _satellite(
    "product_hk",
    "sha256(trim(product_id, ' '))",
    [_t("product_category_name")] + [_num(c) for c in _PRODUCT_NUMS],
    ["product_category_name"] + _PRODUCT_NUMS,
    "products",
    ["product_id"],
)
SAT_SELLER_SQL = _satellite(
    "seller_hk",
    "sha256(trim(seller_id, ' '))",
    [_t(c) for c in ["seller_zip_code_prefix", "seller_city", "seller_state"]],
    ["seller_zip_code_prefix", "seller_city", "seller_state"],
    "sellers",
    ["seller_id"],
)
SAT_ORDER_ITEM_SQL = _satellite(
    "order_item_hk",
    "sha256(trim(order_id, ' ') || '||' || CAST(order_item_id AS VARCHAR) || '||' || trim(product_id, ' ') || '||' || trim(seller_id, ' '))",
    [_ts("shipping_limit_date"), _num("price"), _num("freight_value")],
    ["shipping_limit_date", "price", "freight_value"],
    "order_items",
    ["order_id", "order_item_id", "product_id", "seller_id"],
)
SAT_ORDER_PAYMENT_SQL = _satellite(
    "order_payment_hk",
    "sha256(trim(order_id, ' ') || '||' || CAST(payment_sequential AS VARCHAR))",
    [_t("payment_type"), _num("payment_installments"), _num("payment_value")],
    ["payment_type", "payment_installments", "payment_value"],
    "order_payments",
    ["order_id", "payment_sequential"],
)
SAT_ORDER_REVIEW_SQL = _satellite(
    "order_review_hk",
    "sha256(trim(order_id, ' ') || '||' || trim(review_id, ' '))",
    [
        _num("review_score"),
        _t("review_comment_title"),
        _t("review_comment_message"),
        _ts("review_creation_date"),
        _ts("review_answer_timestamp"),
    ],
    [
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ],
    "order_reviews",
    ["review_id", "order_id"],
)


def _current(sat_sql: str, hk: str) -> str:
    return f"""(
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {hk} ORDER BY load_date DESC, hashdiff DESC) AS rn
    FROM {sat_sql}
  ) WHERE rn = 1
)"""


BV_ORDER_STATUS_SQL = f"""(
  SELECT h.order_hk, h.order_id, c.order_status, {", ".join("c." + t for t in ORDER_TS)},
    CASE WHEN c.order_status = 'delivered' AND c.order_delivered_customer_date IS NOT NULL THEN 'COMPLETED'
         WHEN c.order_status = 'canceled' THEN 'CANCELLED'
         WHEN c.order_status IN ('created', 'approved', 'processing', 'shipped', 'invoiced') THEN 'IN_PROGRESS'
         ELSE 'OTHER' END AS business_order_status,
    CASE WHEN c.order_delivered_customer_date <= c.order_estimated_delivery_date THEN 'ON_TIME'
         WHEN c.order_delivered_customer_date > c.order_estimated_delivery_date THEN 'LATE'
         ELSE 'NOT_DELIVERED' END AS delivery_performance,
    c.load_date, c.record_source
  FROM {HUB_ORDER_SQL} h JOIN {_current(SAT_ORDER_SQL, "order_hk")} c ON h.order_hk = c.order_hk
)"""

_CURRENT_ITEMS = f"""(
  SELECT l.order_item_hk, l.order_hk, l.product_hk, l.seller_hk, c.price, c.freight_value, c.load_date, c.record_source
  FROM {LINK_ORDER_ITEM_SQL} l JOIN {_current(SAT_ORDER_ITEM_SQL, "order_item_hk")} c
    ON l.order_item_hk = c.order_item_hk
)"""


def _rollup(group: str, names: tuple[str, str, str, str]) -> str:
    n, p, f, t = names
    return f"""(
  SELECT {group}, count(DISTINCT order_item_hk) AS {n},
    CAST(sum(price) AS DECIMAL(22,2)) AS {p}, CAST(sum(freight_value) AS DECIMAL(22,2)) AS {f},
    CAST(sum(price + freight_value) AS DECIMAL(22,2)) AS {t},
    max(load_date) AS load_date, max(record_source) AS record_source
  FROM {_CURRENT_ITEMS} GROUP BY {group}
)"""


BV_ORDER_METRICS_SQL = _rollup(
    "order_hk", ("item_count", "total_product_value", "total_freight_value", "total_order_value")
)
BV_PRODUCT_METRICS_SQL = _rollup(
    "product_hk", ("total_items_sold", "total_product_revenue", "total_freight_value", "total_revenue")
)
BV_SELLER_METRICS_SQL = _rollup(
    "seller_hk", ("total_items_sold", "total_product_revenue", "total_freight_value", "total_revenue")
)
BV_CUSTOMER_METRICS_SQL = f"""(
  SELECT l.customer_hk, count(DISTINCT l.order_hk) AS total_orders,
    CAST(sum(m.total_product_value) AS DECIMAL(22,2)) AS total_product_spend,
    CAST(sum(m.total_freight_value) AS DECIMAL(22,2)) AS total_freight_spend,
    CAST(sum(m.total_order_value) AS DECIMAL(22,2)) AS total_spend,
    max(s.order_purchase_timestamp) AS last_order_date,
    max(m.load_date) AS load_date, max(m.record_source) AS record_source
  FROM {LINK_ORDER_CUSTOMER_SQL} l
  JOIN {BV_ORDER_STATUS_SQL} s ON l.order_hk = s.order_hk
  JOIN {BV_ORDER_METRICS_SQL} m ON l.order_hk = m.order_hk
  GROUP BY l.customer_hk
)"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) ELSE 0.0 END"


PL_ORDER_ANALYTICS_SQL = f"""(
  SELECT *, {_ratio("total_freight_value", "total_order_value")} AS freight_percentage,
         CAST(now() AS TIMESTAMP) AS pl_load_date
  FROM (
    SELECT s.order_hk, s.order_id, s.order_status, s.business_order_status, s.delivery_performance,
      {", ".join("s." + t for t in ORDER_TS)},
      CAST(coalesce(m.item_count, 0) AS BIGINT) AS item_count,
      CAST(coalesce(m.total_product_value, 0) AS DECIMAL(22,2)) AS total_product_value,
      CAST(coalesce(m.total_freight_value, 0) AS DECIMAL(22,2)) AS total_freight_value,
      CAST(coalesce(m.total_order_value, 0) AS DECIMAL(22,2)) AS total_order_value,
      s.load_date
    FROM {BV_ORDER_STATUS_SQL} s LEFT JOIN {BV_ORDER_METRICS_SQL} m ON s.order_hk = m.order_hk
  )
)"""
PL_ORDER_ANALYTICS_SQL = f"""(
  SELECT order_hk, order_id, order_status, business_order_status, delivery_performance,
    {", ".join(ORDER_TS)}, item_count, total_product_value, total_freight_value, total_order_value,
    freight_percentage, load_date, pl_load_date
  FROM {PL_ORDER_ANALYTICS_SQL}
)"""
PL_CUSTOMER_ANALYTICS_SQL = f"""(
  SELECT m.customer_hk, h.customer_id, m.total_orders, m.total_product_spend, m.total_freight_spend,
    m.total_spend, {_ratio("m.total_spend", "m.total_orders")} AS average_order_value,
    m.last_order_date, m.load_date, CAST(now() AS TIMESTAMP) AS pl_load_date
  FROM {BV_CUSTOMER_METRICS_SQL} m JOIN {HUB_CUSTOMER_SQL} h ON m.customer_hk = h.customer_hk
)"""
PL_PRODUCT_ANALYTICS_SQL = f"""(
  SELECT m.product_hk, h.product_id, c.product_category_name, m.total_items_sold, m.total_product_revenue,
    m.total_freight_value, m.total_revenue,
    {_ratio("m.total_product_revenue", "m.total_items_sold")} AS average_item_price,
    m.load_date, CAST(now() AS TIMESTAMP) AS pl_load_date
  FROM {BV_PRODUCT_METRICS_SQL} m JOIN {HUB_PRODUCT_SQL} h ON m.product_hk = h.product_hk
  LEFT JOIN {_current(SAT_PRODUCT_SQL, "product_hk")} c ON m.product_hk = c.product_hk
)"""
PL_SELLER_ANALYTICS_SQL = f"""(
  SELECT m.seller_hk, h.seller_id, c.seller_city, c.seller_state, m.total_items_sold, m.total_product_revenue,
    m.total_freight_value, m.total_revenue,
    {_ratio("m.total_product_revenue", "m.total_items_sold")} AS average_item_price,
    m.load_date, CAST(now() AS TIMESTAMP) AS pl_load_date
  FROM {BV_SELLER_METRICS_SQL} m JOIN {HUB_SELLER_SQL} h ON m.seller_hk = h.seller_hk
  LEFT JOIN {_current(SAT_SELLER_SQL, "seller_hk")} c ON m.seller_hk = c.seller_hk
)"""

_STAGE_COLUMNS = {
    "stage_orders": ("shop_orders", "order_id, customer_id, order_status, " + ", ".join(ORDER_TS)),
    "stage_customers": (
        "customers",
        "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state",
    ),
    "stage_order_items": (
        "order_items",
        "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value",
    ),
    "stage_products": ("products", "product_id, product_category_name, " + ", ".join(_PRODUCT_NUMS)),
    "stage_sellers": ("sellers", "seller_id, seller_zip_code_prefix, seller_city, seller_state"),
    "stage_order_payments": (
        "order_payments",
        "order_id, payment_sequential, payment_type, payment_installments, payment_value",
    ),
    "stage_order_reviews": (
        "order_reviews",
        "review_id, order_id, review_score, review_comment_title, review_comment_message, "
        "review_creation_date, review_answer_timestamp",
    ),
}
STAGED_FEED_SQL = {
    name: f"SELECT {cols}, extracted_at AS load_date, 'LANDING' AS record_source FROM {table}"
    for name, (table, cols) in _STAGE_COLUMNS.items()
}
STAGE_GEOLOCATION_SQL = (
    "SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, "
    "geolocation_state, TIMESTAMP '2016-10-01 03:00:00' AS load_date, 'LANDING' AS record_source "
    "FROM geolocation"
)
STAGE_PRODUCT_CATEGORY_TRANSLATION_SQL = (
    "SELECT product_category_name, product_category_name_english, "
    "TIMESTAMP '2016-10-01 03:00:00' AS load_date, 'LANDING' AS record_source "
    "FROM product_category_translation"
)

VAULT_TABLE_SQL = {
    "hub_order": HUB_ORDER_SQL,
    "hub_customer": HUB_CUSTOMER_SQL,
    "hub_product": HUB_PRODUCT_SQL,
    "hub_seller": HUB_SELLER_SQL,
    "link_order_customer": LINK_ORDER_CUSTOMER_SQL,
    "link_order_item": LINK_ORDER_ITEM_SQL,
    "sat_order": SAT_ORDER_SQL,
    "sat_customer": SAT_CUSTOMER_SQL,
    "sat_product": SAT_PRODUCT_SQL,
    "sat_seller": SAT_SELLER_SQL,
    "sat_order_item": SAT_ORDER_ITEM_SQL,
    "sat_order_payment": SAT_ORDER_PAYMENT_SQL,
    "sat_order_review": SAT_ORDER_REVIEW_SQL,
    "bv_order_status": BV_ORDER_STATUS_SQL,
    "bv_order_metrics": BV_ORDER_METRICS_SQL,
    "bv_product_metrics": BV_PRODUCT_METRICS_SQL,
    "bv_seller_metrics": BV_SELLER_METRICS_SQL,
    "bv_customer_metrics": BV_CUSTOMER_METRICS_SQL,
    "pl_order_analytics": PL_ORDER_ANALYTICS_SQL,
    "pl_customer_analytics": PL_CUSTOMER_ANALYTICS_SQL,
    "pl_product_analytics": PL_PRODUCT_ANALYTICS_SQL,
    "pl_seller_analytics": PL_SELLER_ANALYTICS_SQL,
}


def vault_table_sql(name: str) -> str:
    """A runnable SELECT for one vault table."""
    return f"SELECT * FROM {VAULT_TABLE_SQL[name]} AS t"


def all_reference_sql() -> dict[str, str]:
    """Every reference statement by query name."""
    out = {name: vault_table_sql(name) for name in VAULT_TABLE_SQL}
    out.update(STAGED_FEED_SQL)
    out["stage_geolocation"] = STAGE_GEOLOCATION_SQL
    out["stage_product_category_translation"] = STAGE_PRODUCT_CATEGORY_TRANSLATION_SQL
    return out
