"""Reference SQL for the reports, in DuckDB's dialect.

Each statement is an independent relational specification of the report of
the same name, over the landing tables registered as views under their own
names.  The tests compare the Spark jobs with them row for row.  Vault
tables come from :mod:`vaultflow.plans.reference_sql`.
"""

from __future__ import annotations

from vaultflow.plans.reference_sql import (
    BV_CUSTOMER_METRICS_SQL,
    BV_ORDER_METRICS_SQL,
    BV_ORDER_STATUS_SQL,
    BV_PRODUCT_METRICS_SQL,
    BV_SELLER_METRICS_SQL,
    HUB_CUSTOMER_SQL,
    HUB_ORDER_SQL,
    HUB_PRODUCT_SQL,
    HUB_SELLER_SQL,
    LINK_ORDER_CUSTOMER_SQL,
    LINK_ORDER_ITEM_SQL,
    PL_CUSTOMER_ANALYTICS_SQL,
    PL_ORDER_ANALYTICS_SQL,
    PL_PRODUCT_ANALYTICS_SQL,
    SAT_CUSTOMER_SQL,
    SAT_ORDER_ITEM_SQL,
    SAT_ORDER_REVIEW_SQL,
    SAT_ORDER_SQL,
    SAT_SELLER_SQL,
    _current,
)

LATEST_CUSTOMER_ATTRIBUTES_SQL = f"""
SELECT h.customer_hk, h.customer_id, s.customer_unique_id, s.customer_zip_code_prefix, s.customer_city,
       s.customer_state, s.load_date AS valid_since, s.versions
FROM {HUB_CUSTOMER_SQL} h
JOIN (
  SELECT *, count(*) OVER (PARTITION BY customer_hk) AS versions,
         row_number() OVER (PARTITION BY customer_hk ORDER BY load_date DESC, hashdiff DESC) AS rn
  FROM {SAT_CUSTOMER_SQL}
) s ON h.customer_hk = s.customer_hk AND s.rn = 1
"""

_LATEST = f"({LATEST_CUSTOMER_ATTRIBUTES_SQL})"

_STATE = "CASE WHEN trim(customer_state, ' ') IS NULL OR trim(customer_state, ' ') = '' THEN 'UNKNOWN' ELSE trim(customer_state, ' ') END"

CUSTOMER_MOVES_SQL = f"""
SELECT s.customer_hk, h.customer_id, s.versions, s.first_zip, s.current_zip, s.first_loaded, s.current_loaded
FROM (
  SELECT customer_hk, count(*) AS versions,
    arg_min({{'v': customer_zip_code_prefix}}, (load_date, hashdiff)).v AS first_zip,
    arg_max({{'v': customer_zip_code_prefix}}, (load_date, hashdiff)).v AS current_zip,
    min(load_date) AS first_loaded, max(load_date) AS current_loaded
  FROM {SAT_CUSTOMER_SQL} GROUP BY customer_hk HAVING count(*) >= 2
) s JOIN {HUB_CUSTOMER_SQL} h ON s.customer_hk = h.customer_hk
"""

ITEM_REPRICING_REPORT_SQL = f"""
SELECT s.order_item_hk, l.order_hk, s.versions, s.first_price, s.current_price,
       CAST(s.current_price - s.first_price AS DECIMAL(13,2)) AS price_change, s.first_loaded, s.current_loaded
FROM (
  SELECT order_item_hk, count(*) AS versions,
    arg_min({{'v': price}}, (load_date, hashdiff)).v AS first_price,
    arg_max({{'v': price}}, (load_date, hashdiff)).v AS current_price,
    min(load_date) AS first_loaded, max(load_date) AS current_loaded
  FROM {SAT_ORDER_ITEM_SQL} GROUP BY order_item_hk HAVING count(*) >= 2
) s JOIN {LINK_ORDER_ITEM_SQL} l ON s.order_item_hk = l.order_item_hk
"""

ORDER_STATUS_TIMELINE_SQL = f"""
SELECT order_hk, hashdiff, order_status, load_date AS valid_from,
  lead(load_date) OVER w AS valid_to, lag(order_status) OVER w AS previous_status,
  CAST(row_number() OVER w AS INTEGER) AS version_number
FROM {SAT_ORDER_SQL}
WINDOW w AS (PARTITION BY order_hk ORDER BY load_date, hashdiff)
"""

STATE_REVENUE_SQL = f"""
WITH pairs AS (
  SELECT m.order_hk, l.customer_hk, m.total_order_value, {_STATE} AS customer_state
  FROM {PL_ORDER_ANALYTICS_SQL} m
  JOIN {LINK_ORDER_CUSTOMER_SQL} l ON m.order_hk = l.order_hk
  LEFT JOIN {_LATEST} c ON l.customer_hk = c.customer_hk
)
SELECT customer_state, count(DISTINCT order_hk) AS orders, count(DISTINCT customer_hk) AS customers,
  CAST((SELECT sum(v) FROM (SELECT DISTINCT p2.order_hk, p2.total_order_value AS v FROM pairs p2
        WHERE p2.customer_state = p.customer_state)) AS DECIMAL(38,2)) AS order_value
FROM pairs p GROUP BY customer_state
"""

_DELIVERED = f"""(
  SELECT DISTINCT m.order_hk, {_STATE} AS customer_state, m.delivery_performance,
    date_diff('microsecond', m.order_purchase_timestamp, m.order_delivered_customer_date) / 86400000000.0 AS delivery_days,
    date_diff('microsecond', m.order_delivered_customer_date, m.order_estimated_delivery_date) / 86400000000.0 AS slack_days
  FROM {PL_ORDER_ANALYTICS_SQL} m
  JOIN {LINK_ORDER_CUSTOMER_SQL} l ON m.order_hk = l.order_hk
  LEFT JOIN {_LATEST} c ON l.customer_hk = c.customer_hk
  WHERE m.delivery_performance IN ('ON_TIME', 'LATE')
)"""

DELIVERY_DAYS_BY_STATE_SQL = f"""
SELECT customer_state, count(*) AS delivered_orders, avg(delivery_days) AS mean_delivery_days,
  max(delivery_days) AS max_delivery_days, avg(slack_days) AS mean_slack_days,
  avg(CASE WHEN delivery_performance = 'LATE' THEN 1.0 ELSE 0.0 END) AS late_share
FROM {_DELIVERED} GROUP BY customer_state
"""

_ORDER_PERSONS = f"""
  SELECT DISTINCT c.customer_unique_id, s.order_hk, s.order_purchase_timestamp
  FROM {{orders}} s
  JOIN {LINK_ORDER_CUSTOMER_SQL} l ON s.order_hk = l.order_hk
  JOIN {_LATEST} c ON l.customer_hk = c.customer_hk
  WHERE c.customer_unique_id IS NOT NULL
"""

ORDER_PERSONS_SQL = _ORDER_PERSONS.format(orders=BV_ORDER_STATUS_SQL)

COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM ({ORDER_PERSONS_SQL})
), cohorts AS (
  SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY customer_unique_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
  s.cohort_size, count(*) AS active_persons, count(*) / s.cohort_size::DOUBLE AS retention
FROM active a JOIN cohorts c USING (customer_unique_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size
"""

RFM_SCORES_SQL = f"""
WITH po AS (
  SELECT DISTINCT c.customer_unique_id, m.order_hk, m.order_purchase_timestamp, m.total_order_value
  FROM {PL_ORDER_ANALYTICS_SQL} m
  JOIN {LINK_ORDER_CUSTOMER_SQL} l ON m.order_hk = l.order_hk
  JOIN {_LATEST} c ON l.customer_hk = c.customer_hk
  WHERE c.customer_unique_id IS NOT NULL AND m.item_count > 0
), people AS (
  SELECT customer_unique_id,
    CAST(floor(date_diff('microsecond', max(order_purchase_timestamp), TIMESTAMP '2018-11-01 00:00:00') / 86400000000.0) AS INTEGER) AS recency_days,
    count(*) AS frequency, CAST(sum(total_order_value) AS DECIMAL(38,2)) AS monetary
  FROM po GROUP BY customer_unique_id
)
SELECT customer_unique_id, recency_days, frequency, monetary,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score
FROM people
"""

PERSON_SPEND_ROLLUP_SQL = f"""
SELECT c.customer_unique_id, count(*) AS customer_ids, sum(m.total_orders) AS total_orders,
  CAST(sum(m.total_spend) AS DECIMAL(38,2)) AS total_spend, max(m.last_order_date) AS last_order_date,
  CASE WHEN sum(m.total_orders) > 0 THEN sum(m.total_spend)::DOUBLE / sum(m.total_orders)::DOUBLE ELSE 0.0 END AS average_order_value
FROM {PL_CUSTOMER_ANALYTICS_SQL} m JOIN {_LATEST} c ON m.customer_hk = c.customer_hk
GROUP BY c.customer_unique_id
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS orders,
  count(*) FILTER (WHERE item_count > 0) AS orders_with_items, sum(item_count) AS items,
  CAST(sum(total_product_value) AS DECIMAL(38,2)) AS product_value,
  CAST(sum(total_freight_value) AS DECIMAL(38,2)) AS freight_value,
  CAST(sum(total_order_value) AS DECIMAL(38,2)) AS order_value,
  count(*) FILTER (WHERE business_order_status = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE business_order_status = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE delivery_performance = 'LATE') AS late,
  CASE WHEN count(*) FILTER (WHERE delivery_performance IN ('ON_TIME', 'LATE')) > 0
       THEN count(*) FILTER (WHERE delivery_performance = 'LATE')::DOUBLE
            / count(*) FILTER (WHERE delivery_performance IN ('ON_TIME', 'LATE')) END AS late_share
FROM {PL_ORDER_ANALYTICS_SQL} GROUP BY month
"""

CATEGORY_REVENUE_SQL = f"""
WITH g AS (
  SELECT product_category_name, count(*) AS products, sum(total_items_sold) AS items_sold,
    CAST(sum(total_product_revenue) AS DECIMAL(38,2)) AS product_revenue,
    CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
  FROM {PL_PRODUCT_ANALYTICS_SQL} GROUP BY product_category_name
)
SELECT g.product_category_name, t.product_category_name_english AS english_name, products, items_sold,
  product_revenue, total_revenue, total_revenue::DOUBLE / (SELECT sum(total_revenue) FROM g)::DOUBLE AS revenue_share
FROM g LEFT JOIN product_category_translation t ON g.product_category_name = t.product_category_name
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT product_category_name, rank, product_id, total_revenue, total_items_sold FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name
             ORDER BY total_revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM {PL_PRODUCT_ANALYTICS_SQL}
) WHERE rank <= 5
"""

SELLER_DELIVERY_SCORECARD_SQL = f"""
SELECT h.seller_hk, h.seller_id, count(*) AS orders,
  count(*) FILTER (WHERE s.business_order_status = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE s.delivery_performance = 'ON_TIME') AS on_time,
  count(*) FILTER (WHERE s.delivery_performance = 'LATE') AS late,
  count(*) FILTER (WHERE s.delivery_performance = 'NOT_DELIVERED') AS not_delivered,
  CASE WHEN count(*) FILTER (WHERE s.delivery_performance IN ('ON_TIME', 'LATE')) > 0
       THEN count(*) FILTER (WHERE s.delivery_performance = 'LATE')::DOUBLE
            / count(*) FILTER (WHERE s.delivery_performance IN ('ON_TIME', 'LATE')) END AS late_share
FROM (SELECT DISTINCT seller_hk, order_hk FROM {LINK_ORDER_ITEM_SQL}) l
JOIN {BV_ORDER_STATUS_SQL} s ON l.order_hk = s.order_hk
JOIN {HUB_SELLER_SQL} h ON h.seller_hk = l.seller_hk
GROUP BY h.seller_hk, h.seller_id
"""

MART_TOTALS_RECONCILIATION_SQL = f"""
WITH o AS (SELECT sum(item_count) i, sum(total_product_value) p, sum(total_freight_value) f, sum(total_order_value) t FROM {BV_ORDER_METRICS_SQL}),
 pr AS (SELECT sum(total_items_sold) i, sum(total_product_revenue) p, sum(total_freight_value) f, sum(total_revenue) t FROM {BV_PRODUCT_METRICS_SQL}),
 se AS (SELECT sum(total_items_sold) i, sum(total_product_revenue) p, sum(total_freight_value) f, sum(total_revenue) t FROM {BV_SELLER_METRICS_SQL}),
 cu AS (SELECT NULL::DECIMAL(38,2) i, sum(total_product_spend) p, sum(total_freight_spend) f, sum(total_spend) t FROM {BV_CUSTOMER_METRICS_SQL}),
 rows AS (
  SELECT 'items' AS measure, o.i AS a, pr.i AS b, se.i AS c, cu.i AS d FROM o, pr, se, cu
  UNION ALL SELECT 'product_value', o.p, pr.p, se.p, cu.p FROM o, pr, se, cu
  UNION ALL SELECT 'freight_value', o.f, pr.f, se.f, cu.f FROM o, pr, se, cu
  UNION ALL SELECT 'total_value', o.t, pr.t, se.t, cu.t FROM o, pr, se, cu)
SELECT measure, CAST(a AS DECIMAL(38,2)) AS by_order, CAST(b AS DECIMAL(38,2)) AS by_product,
  CAST(c AS DECIMAL(38,2)) AS by_seller, CAST(d AS DECIMAL(38,2)) AS by_customer,
  (a IS NOT DISTINCT FROM b) AND (a IS NOT DISTINCT FROM c) AS orders_match_sellers
FROM rows
"""

_CURRENT_REVIEWS = f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_review_hk ORDER BY load_date DESC, hashdiff DESC) AS rn
    FROM {SAT_ORDER_REVIEW_SQL}
  ) WHERE rn = 1
)"""
_HAS_MESSAGE = "(review_comment_message IS NOT NULL AND trim(review_comment_message, ' ') <> '')"

REVIEW_SCORE_BY_DELIVERY_SQL = f"""
SELECT s.delivery_performance, count(*) AS reviews, avg(r.review_score::DOUBLE) AS mean_score,
  avg(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share,
  avg(CASE WHEN {_HAS_MESSAGE} THEN 1.0 ELSE 0.0 END) AS message_share
FROM {_CURRENT_REVIEWS} r JOIN {BV_ORDER_STATUS_SQL} s ON sha256(trim(r.order_id, ' ')) = s.order_hk
WHERE r.review_score IS NOT NULL
GROUP BY s.delivery_performance
"""

REVIEW_RESPONSE_TIMES_SQL = f"""
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month, count(*) AS reviews,
  avg(date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600000000.0) AS mean_answer_hours,
  count(*) FILTER (WHERE review_answer_timestamp < review_creation_date) AS answered_before_created,
  avg(CASE WHEN {_HAS_MESSAGE} THEN 1.0 ELSE 0.0 END) AS message_share
FROM {_CURRENT_REVIEWS} GROUP BY month
"""

_COUNTED_PAYMENTS = """(
  SELECT order_id, payment_sequential,
    arg_max({'v': payment_type}, (extracted_at, payment_value, payment_type, payment_installments)).v AS payment_type,
    arg_max({'v': payment_installments}, (extracted_at, payment_value, payment_type, payment_installments)).v AS payment_installments,
    arg_max({'v': payment_value}, (extracted_at, payment_value, payment_type, payment_installments)).v AS payment_value
  FROM (SELECT trim(order_id, ' ') AS order_id, payment_sequential, payment_type, payment_installments,
               payment_value, extracted_at
        FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)
  GROUP BY order_id, payment_sequential
)"""

PAYMENT_MIX_SQL = f"""
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
  CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value, avg(payment_installments::DOUBLE) AS mean_installments,
  max(payment_installments) AS max_installments, count(*) FILTER (WHERE payment_installments = 0) AS zero_installments
FROM {_COUNTED_PAYMENTS} GROUP BY payment_type
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH paid AS (
  SELECT order_id, count(*) AS payments, sum(payment_value) AS paid_value FROM {_COUNTED_PAYMENTS} GROUP BY order_id
), j AS (
  SELECT coalesce(m.order_id, p.order_id) AS order_id, m.total_order_value, m.order_id IS NOT NULL AS in_mart,
    coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid_value, 0) AS DECIMAL(22,2)) AS paid_value
  FROM {PL_ORDER_ANALYTICS_SQL} m FULL OUTER JOIN paid p ON m.order_id = p.order_id
)
SELECT order_id, total_order_value, payments, paid_value,
  CAST(paid_value - total_order_value AS DECIMAL(23,2)) AS difference,
  CASE WHEN NOT in_mart THEN 'no_order' WHEN payments = 0 THEN 'unpaid'
       WHEN abs(paid_value - total_order_value) <= 0.01 THEN 'match'
       WHEN paid_value - total_order_value > 0 THEN 'overpaid' ELSE 'underpaid' END AS status
FROM j
"""

ZIP_CENTROIDS_SQL = """
WITH g AS (
  SELECT trim(geolocation_zip_code_prefix, ' ') AS zip_prefix, geolocation_lat, geolocation_lng,
         lower(trim(geolocation_city, ' ')) AS city, geolocation_state AS state
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
), pts AS (
  SELECT zip_prefix, count(*) AS points, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT zip_prefix, geolocation_lat, geolocation_lng FROM g) GROUP BY zip_prefix
), cities AS (
  SELECT zip_prefix, city FROM (
    SELECT zip_prefix, city, row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city) AS rn
    FROM g GROUP BY zip_prefix, city) WHERE rn = 1
), states AS (
  SELECT zip_prefix, state FROM (
    SELECT zip_prefix, state, row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, state) AS rn
    FROM g GROUP BY zip_prefix, state) WHERE rn = 1
)
SELECT o.zip_prefix, o.observations, p.points, p.lat, p.lng, c.city, s.state
FROM (SELECT zip_prefix, count(*) AS observations FROM g GROUP BY zip_prefix) o
JOIN pts p USING (zip_prefix) LEFT JOIN cities c USING (zip_prefix) LEFT JOIN states s USING (zip_prefix)
"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_hk, product_hk FROM {LINK_ORDER_ITEM_SQL}),
 n AS (SELECT product_hk, count(*) AS n FROM b GROUP BY product_hk)
SELECT x.product_hk AS product_a, y.product_hk AS product_b, count(*) AS orders,
  na.n AS orders_a, nb.n AS orders_b, count(*) / na.n::DOUBLE AS confidence_a_to_b
FROM b x JOIN b y ON x.order_hk = y.order_hk AND x.product_hk < y.product_hk
JOIN n na ON na.product_hk = x.product_hk JOIN n nb ON nb.product_hk = y.product_hk
GROUP BY x.product_hk, y.product_hk, na.n, nb.n HAVING count(*) >= 2
"""

ORDER_SHIPPING_DISTANCE_SQL = f"""
WITH cent AS ({ZIP_CENTROIDS_SQL}),
 sel AS (
  SELECT seller_hk, trim(seller_zip_code_prefix, ' ') AS zip FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_hk ORDER BY load_date DESC, hashdiff DESC) AS rn
    FROM {SAT_SELLER_SQL}) WHERE rn = 1)
SELECT li.order_item_hk, li.order_hk, li.seller_hk, lc.customer_hk,
  2 * 6371.0 * asin(sqrt(pow(sin(radians(cc.lat - sc.lat) / 2), 2)
     + cos(radians(sc.lat)) * cos(radians(cc.lat)) * pow(sin(radians(cc.lng - sc.lng) / 2), 2))) AS distance_km
FROM {LINK_ORDER_ITEM_SQL} li
JOIN {LINK_ORDER_CUSTOMER_SQL} lc ON li.order_hk = lc.order_hk
JOIN {_LATEST} c ON c.customer_hk = lc.customer_hk
JOIN cent cc ON cc.zip_prefix = trim(c.customer_zip_code_prefix, ' ')
JOIN sel s ON s.seller_hk = li.seller_hk
JOIN cent sc ON sc.zip_prefix = s.zip
"""

def _orphans(link_sql: str, link: str, col: str, hub_sql: str, hub: str) -> str:
    return f"""SELECT '{link}' AS link_name, '{col}' AS parent_key, '{hub}' AS hub_name, count(*) AS link_rows,
  count(*) FILTER (WHERE h.{col} IS NULL) AS orphan_rows, count(DISTINCT CASE WHEN h.{col} IS NULL THEN l.{col} END) AS orphan_keys
FROM {link_sql} l LEFT JOIN {hub_sql} h ON l.{col} = h.{col}"""


VAULT_ORPHAN_KEYS_SQL = " UNION ALL ".join(
    [
        _orphans(LINK_ORDER_CUSTOMER_SQL, "link_order_customer", "order_hk", HUB_ORDER_SQL, "hub_order"),
        _orphans(LINK_ORDER_CUSTOMER_SQL, "link_order_customer", "customer_hk", HUB_CUSTOMER_SQL, "hub_customer"),
        _orphans(LINK_ORDER_ITEM_SQL, "link_order_item", "order_hk", HUB_ORDER_SQL, "hub_order"),
        _orphans(LINK_ORDER_ITEM_SQL, "link_order_item", "product_hk", HUB_PRODUCT_SQL, "hub_product"),
        _orphans(LINK_ORDER_ITEM_SQL, "link_order_item", "seller_hk", HUB_SELLER_SQL, "hub_seller"),
    ]
)

def _hours(later: str, earlier: str) -> str:
    return f"date_diff('microsecond', {earlier}, {later}) / 3600000000.0"


ORDER_LEAD_TIMES_SQL = f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS orders,
  count(order_approved_at) AS approved_orders,
  avg({_hours("order_approved_at", "order_purchase_timestamp")}) AS mean_approval_hours,
  avg({_hours("order_delivered_carrier_date", "order_approved_at")}) AS mean_handoff_hours,
  avg({_hours("order_delivered_customer_date", "order_delivered_carrier_date")}) AS mean_transit_hours,
  count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) AS carrier_before_purchase
FROM {BV_ORDER_STATUS_SQL} GROUP BY month
"""

_COMPLAINTS = f"""(
  SELECT order_review_hk, review_score, unnest(list_distinct(list_concat(
    regexp_extract_all(lower(coalesce(review_comment_title, '')), '[\\p{{L}}\\p{{M}}]+'),
    regexp_extract_all(lower(coalesce(review_comment_message, '')), '[\\p{{L}}\\p{{M}}]+')))) AS word
  FROM {_current(SAT_ORDER_REVIEW_SQL, "order_review_hk")} WHERE review_score IS NOT NULL
)"""

REVIEW_COMPLAINT_WORDS_SQL = f"""
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE review_score <= 2) AS low_reviews,
  avg(review_score) AS mean_score,
  count(*) FILTER (WHERE review_score <= 2) / count(*)::DOUBLE / nullif((
    SELECT count(DISTINCT order_review_hk) FILTER (WHERE review_score <= 2) / count(DISTINCT order_review_hk)::DOUBLE
    FROM {_COMPLAINTS}), 0) AS lift
FROM {_COMPLAINTS} GROUP BY word
"""

PAYMENT_ITEM_ALLOCATION_SQL = f"""
WITH paid AS (
  SELECT sha256(o) AS order_hk, CAST(sum(v) * 100 AS HUGEINT) AS cents FROM (
    SELECT trim(order_id, ' ') AS o, payment_sequential, arg_max(payment_value, (extracted_at, payment_value)) AS v
    FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY o, payment_sequential
  ) GROUP BY o
), items AS (
  SELECT l.*, CAST(greatest(coalesce(s.price + s.freight_value, 0), 0) * 100 AS HUGEINT) AS v
  FROM {LINK_ORDER_ITEM_SQL} l LEFT JOIN {_current(SAT_ORDER_ITEM_SQL, "order_item_hk")} s USING (order_item_hk)
), weighed AS (
  SELECT *, CASE WHEN sum(v) OVER (PARTITION BY order_hk) = 0 THEN 1 ELSE v END AS w FROM items
), cut AS (
  SELECT *, cents * w // sum(w) OVER o AS part, cents * w % sum(w) OVER o AS rest
  FROM weighed JOIN paid USING (order_hk) WINDOW o AS (PARTITION BY order_hk)
), ranked AS (
  SELECT *, cents - sum(part) OVER (PARTITION BY order_hk) AS spare,
    row_number() OVER (PARTITION BY order_hk ORDER BY rest DESC, order_item_hk) AS turn FROM cut
)
SELECT order_hk, order_item_hk, product_hk, seller_hk,
  CAST((part + CASE WHEN turn <= spare THEN 1 ELSE 0 END) / 100 AS DECIMAL(22,2)) AS paid_value FROM ranked
UNION ALL
SELECT order_hk, NULL, NULL, NULL, CAST(cents / 100 AS DECIMAL(22,2)) FROM paid WHERE order_hk NOT IN (SELECT order_hk FROM items)
"""


def _addresses(party: str, hub: str, sat: str) -> str:
    return f"""
  SELECT '{party}' AS party, h.{party}_id AS id, trim(s.{party}_zip_code_prefix, ' ') AS z,
    trim(s.{party}_city, ' ') AS c, trim(s.{party}_state, ' ') AS st
  FROM {hub} h JOIN {_current(sat, f"{party}_hk")} s USING ({party}_hk)"""


ADDRESS_CLEANSING_SQL = f"""
WITH stored AS ({_addresses("customer", HUB_CUSTOMER_SQL, SAT_CUSTOMER_SQL)}
  UNION ALL {_addresses("seller", HUB_SELLER_SQL, SAT_SELLER_SQL)}
), full_zip AS (
  SELECT *, regexp_full_match(z, '[0-9]{{1,4}}') AS short, CASE WHEN short THEN lpad(z, 5, '0') ELSE z END AS zip FROM stored
)
SELECT party, id, zip, CASE WHEN g.zip_prefix IS NULL THEN nullif(lower(c), '') ELSE g.city END AS city,
  CASE WHEN g.zip_prefix IS NULL THEN nullif(st, '') ELSE g.state END AS state,
  CASE WHEN g.zip_prefix IS NULL THEN 'unmatched' WHEN short THEN 'repaired' ELSE 'known' END AS status
FROM full_zip LEFT JOIN ({ZIP_CENTROIDS_SQL}) g ON zip = g.zip_prefix
"""

REPORT_SQL = {
    "review_complaint_words": REVIEW_COMPLAINT_WORDS_SQL,
    "payment_item_allocation": PAYMENT_ITEM_ALLOCATION_SQL,
    "address_cleansing": ADDRESS_CLEANSING_SQL,
    "order_lead_times": ORDER_LEAD_TIMES_SQL,
    "vault_orphan_keys": VAULT_ORPHAN_KEYS_SQL,
    "latest_customer_attributes": LATEST_CUSTOMER_ATTRIBUTES_SQL,
    "customer_moves": CUSTOMER_MOVES_SQL,
    "item_repricing_report": ITEM_REPRICING_REPORT_SQL,
    "order_status_timeline": ORDER_STATUS_TIMELINE_SQL,
    "state_revenue": STATE_REVENUE_SQL,
    "delivery_days_by_state": DELIVERY_DAYS_BY_STATE_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "person_spend_rollup": PERSON_SPEND_ROLLUP_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "category_revenue": CATEGORY_REVENUE_SQL,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY_SQL,
    "seller_delivery_scorecard": SELLER_DELIVERY_SCORECARD_SQL,
    "mart_totals_reconciliation": MART_TOTALS_RECONCILIATION_SQL,
    "review_score_by_delivery": REVIEW_SCORE_BY_DELIVERY_SQL,
    "review_response_times": REVIEW_RESPONSE_TIMES_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "zip_centroids": ZIP_CENTROIDS_SQL,
    "product_pairs_bought_together": PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL,
    "order_shipping_distance": ORDER_SHIPPING_DISTANCE_SQL,
}
