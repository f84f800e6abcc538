"""Reports built on the vault and marts.

Every function takes the stored tables it needs as DataFrames and returns a
lazy result.  Joins are equi-joins on hash keys, aggregations are partial
(map-side) before their shuffle, and "current version" lookups are one
window per key.  Nothing here collects rows to the driver except a single
scalar where a report needs a grand total.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.functions.classify import LATE, ON_TIME, days_between, micros_between, safe_ratio
from vaultflow.functions.hashing import sha256_hex, trim_spaces
from vaultflow.operators.business import current_versions
from vaultflow.operators.ranking import global_rank, tile_of_rank
from vaultflow.session import checkpoint_dir
from vaultflow.sources.landing import ts_lit

EARTH_RADIUS_KM = 6371.0


def _month(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(c), "month")


def _share(cond: Column) -> Column:
    """Share of rows where ``cond`` holds, as a double."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def _has_message(c: str = "review_comment_message") -> Column:
    return F.col(c).isNotNull() & (trim_spaces(c) != "")


def customer_state(c: str = "customer_state") -> Column:
    """State trimmed of U+0020; 'UNKNOWN' when missing or empty."""
    s = trim_spaces(c)
    return F.when(s.isNull() | (s == ""), F.lit("UNKNOWN")).otherwise(s)


# ---------------------------------------------------------------------------
# Current attributes and histories


def latest_customer_attributes(hub_customer: DataFrame, sat_customer: DataFrame) -> DataFrame:
    """One row per customer: newest stored person id and address, and its version count."""
    w = Window.partitionBy("customer_hk")
    newest = (
        sat_customer.withColumn("versions", F.count(F.lit(1)).over(w))
        .withColumn(
            "_rn",
            F.row_number().over(w.orderBy(F.col("load_date").desc(), F.col("hashdiff").desc())),
        )
        .where("_rn = 1")
    )
    return hub_customer.select("customer_hk", "customer_id").join(newest, "customer_hk").select(
        "customer_hk",
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        F.col("load_date").alias("valid_since"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def _first_and_last(df: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Per key: version count and the first and last version (by load date, then hashdiff)."""
    order = F.struct("load_date", "hashdiff", *carried)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.min(order).alias("_first"), F.max(order).alias("_last")
    )


def customer_moves(hub_customer: DataFrame, sat_customer: DataFrame) -> DataFrame:
    """Customers with two or more stored versions: first and current zip prefix."""
    fl = _first_and_last(sat_customer, "customer_hk", ["customer_zip_code_prefix"]).where(
        "versions >= 2"
    )
    return fl.join(hub_customer.select("customer_hk", "customer_id"), "customer_hk").select(
        "customer_hk",
        "customer_id",
        "versions",
        F.col("_first.customer_zip_code_prefix").alias("first_zip"),
        F.col("_last.customer_zip_code_prefix").alias("current_zip"),
        F.col("_first.load_date").alias("first_loaded"),
        F.col("_last.load_date").alias("current_loaded"),
    )


def item_repricing_report(link_order_item: DataFrame, sat_order_item: DataFrame) -> DataFrame:
    """Items with two or more stored versions: first and current price."""
    fl = _first_and_last(sat_order_item, "order_item_hk", ["price"]).where("versions >= 2")
    first, cur = F.col("_first.price"), F.col("_last.price")
    return fl.join(link_order_item.select("order_item_hk", "order_hk"), "order_item_hk").select(
        "order_item_hk",
        "order_hk",
        "versions",
        first.alias("first_price"),
        cur.alias("current_price"),
        (cur - first).cast("decimal(13,2)").alias("price_change"),
        F.col("_first.load_date").alias("first_loaded"),
        F.col("_last.load_date").alias("current_loaded"),
    )


def order_status_timeline(sat_order: DataFrame) -> DataFrame:
    """Effective-dated order history: validity interval and previous status per version."""
    w = Window.partitionBy("order_hk").orderBy("load_date", "hashdiff")
    return sat_order.select(
        "order_hk",
        "hashdiff",
        "order_status",
        F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(w).alias("valid_to"),
        F.lag("order_status").over(w).alias("previous_status"),
        F.row_number().over(w).alias("version_number"),
    )


def current_seller_attributes(sat_seller: DataFrame) -> DataFrame:
    return current_versions(sat_seller, "seller_hk")


# ---------------------------------------------------------------------------
# Orders by customer and person


def _orders_with_customers(orders: DataFrame, link_order_customer: DataFrame) -> DataFrame:
    return orders.join(link_order_customer.select("order_hk", "customer_hk"), "order_hk")


def state_revenue(
    order_mart: DataFrame, link_order_customer: DataFrame, latest_customers: DataFrame
) -> DataFrame:
    """Orders, customers and order value per current customer state."""
    pairs = _orders_with_customers(
        order_mart.select("order_hk", "total_order_value"), link_order_customer
    ).join(latest_customers.select("customer_hk", "customer_state"), "customer_hk", "left")
    pairs = pairs.withColumn("customer_state", customer_state())
    per_order = (
        pairs.groupBy("customer_state", "order_hk")
        .agg(F.max("total_order_value").alias("v"))
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("v").cast("decimal(38,2)").alias("order_value"))
    )
    per_customer = (
        pairs.select("customer_state", "customer_hk")
        .distinct()
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return per_order.join(per_customer, "customer_state").select(
        "customer_state", "orders", "customers", "order_value"
    )


def _delivered_pairs(
    order_mart: DataFrame, link_order_customer: DataFrame, latest_customers: DataFrame
) -> DataFrame:
    """Distinct (order, state) pairs of delivered orders with delivery and slack days."""
    delivered = order_mart.where(F.col("delivery_performance").isin(ON_TIME, LATE)).select(
        "order_hk",
        "delivery_performance",
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias(
            "delivery_days"
        ),
        days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias(
            "slack_days"
        ),
    )
    return (
        _orders_with_customers(delivered, link_order_customer)
        .join(latest_customers.select("customer_hk", "customer_state"), "customer_hk", "left")
        .select(
            "order_hk",
            customer_state().alias("customer_state"),
            "delivery_performance",
            "delivery_days",
            "slack_days",
        )
        .distinct()
    )


def delivery_days_by_state(order_mart, link_order_customer, latest_customers) -> DataFrame:
    """Mean and longest delivery days, mean slack and late share per customer state."""
    pairs = _delivered_pairs(order_mart, link_order_customer, latest_customers)
    return pairs.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").alias("mean_delivery_days"),
        F.max("delivery_days").alias("max_delivery_days"),
        F.avg("slack_days").alias("mean_slack_days"),
        _share(F.col("delivery_performance") == LATE).alias("late_share"),
    )


def approx_delivery_days_quantiles(
    order_mart, link_order_customer, latest_customers, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, p90 and p99 of delivery days per state (bounded-memory sketch)."""
    pairs = _delivered_pairs(order_mart, link_order_customer, latest_customers)
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    return (
        pairs.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"))
        .select(
            "customer_state",
            "delivered_orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def _order_persons(
    orders: DataFrame, link_order_customer: DataFrame, latest_customers: DataFrame
) -> DataFrame:
    """Orders paired with the current person of each linked customer; no person, no row."""
    return _orders_with_customers(orders, link_order_customer).join(
        latest_customers.select("customer_hk", "customer_unique_id").where(
            F.col("customer_unique_id").isNotNull()
        ),
        "customer_hk",
    )


def cohort_retention(order_status, link_order_customer, latest_customers) -> DataFrame:
    """Monthly purchase cohorts of persons and the share ordering again in later months."""
    orders = order_status.select("order_hk", _month("order_purchase_timestamp").alias("month"))
    active = (
        _order_persons(orders, link_order_customer, latest_customers)
        .select("customer_unique_id", "month")
        .distinct()
    )
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_unique_id")
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_persons"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_persons",
            (F.col("active_persons") / F.col("cohort_size")).cast("double").alias("retention"),
        )
    )


def rfm_scores(
    order_mart: DataFrame,
    link_order_customer: DataFrame,
    latest_customers: DataFrame,
    as_of: datetime | str = "2018-11-01 00:00:00",
) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5) for every buying person.

    Each score sorts all persons by one measure with ties going by person id,
    and cuts the list into five near-equal tiles.  The sort is a distributed
    range sort with exact global ranks (see :mod:`vaultflow.operators.ranking`).
    """
    orders = order_mart.where(F.col("item_count") > 0).select(
        "order_hk", "order_purchase_timestamp", "total_order_value"
    )
    per_person_order = (
        _order_persons(orders, link_order_customer, latest_customers)
        .select("customer_unique_id", "order_hk", "order_purchase_timestamp", "total_order_value")
        .distinct()
    )
    people = per_person_order.groupBy("customer_unique_id").agg(
        F.floor(
            micros_between(ts_lit(as_of), F.max("order_purchase_timestamp")) / 86_400_000_000
        )
        .cast("int")
        .alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_order_value").cast("decimal(38,2)").alias("monetary"),
    )
    checkpoint_dir(people.sparkSession)
    people = people.checkpoint(eager=True)  # counted, sampled and sorted below
    total = people.count()
    uid = F.col("customer_unique_id").asc()
    ranked = global_rank(people, [F.col("recency_days").desc(), uid], "_r")
    ranked = global_rank(ranked, [F.col("frequency").asc(), uid], "_f")
    ranked = global_rank(ranked, [F.col("monetary").asc(), uid], "_m")
    return ranked.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        tile_of_rank(F.col("_r"), total, 5).alias("r_score"),
        tile_of_rank(F.col("_f"), total, 5).alias("f_score"),
        tile_of_rank(F.col("_m"), total, 5).alias("m_score"),
    )


def person_spend_rollup(customer_mart: DataFrame, latest_customers: DataFrame) -> DataFrame:
    """Customer-mart totals rolled up to persons (current customer_unique_id)."""
    joined = customer_mart.join(
        latest_customers.select("customer_hk", "customer_unique_id"), "customer_hk"
    )
    return (
        joined.groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("customer_ids"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_spend").cast("decimal(38,2)").alias("total_spend"),
            F.max("last_order_date").alias("last_order_date"),
        )
        .withColumn("average_order_value", safe_ratio("total_spend", "total_orders"))
    )


# ---------------------------------------------------------------------------
# Sales by time, product, category and seller


def monthly_sales(order_mart: DataFrame) -> DataFrame:
    """Monthly order volume, value and delivery outcome by purchase month."""
    perf = F.col("delivery_performance")
    status = F.col("business_order_status")
    late = F.sum(F.when(perf == LATE, 1).otherwise(0))
    delivered = F.sum(F.when(perf.isin(ON_TIME, LATE), 1).otherwise(0))
    return (
        order_mart.groupBy(_month("order_purchase_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.when(F.col("item_count") > 0, 1).otherwise(0)).cast("bigint").alias("orders_with_items"),
            F.sum("item_count").cast("bigint").alias("items"),
            F.sum("total_product_value").cast("decimal(38,2)").alias("product_value"),
            F.sum("total_freight_value").cast("decimal(38,2)").alias("freight_value"),
            F.sum("total_order_value").cast("decimal(38,2)").alias("order_value"),
            F.sum(F.when(status == "COMPLETED", 1).otherwise(0)).cast("bigint").alias("completed"),
            F.sum(F.when(status == "CANCELLED", 1).otherwise(0)).cast("bigint").alias("cancelled"),
            late.cast("bigint").alias("late"),
            F.when(delivered > 0, late / delivered).cast("double").alias("late_share"),
        )
    )


def category_revenue(product_mart: DataFrame, translation: DataFrame) -> DataFrame:
    """Revenue per stored category spelling with its English name and revenue share."""
    groups = product_mart.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_items_sold").cast("bigint").alias("items_sold"),
        F.sum("total_product_revenue").cast("decimal(38,2)").alias("product_revenue"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
    )
    # The groups are one row per category spelling, so this window is small.
    grand = F.nullif(F.sum("total_revenue").over(Window.partitionBy()).cast("double"), F.lit(0.0))
    names = translation.select(
        "product_category_name", F.col("product_category_name_english").alias("english_name")
    )
    shares = groups.withColumn("revenue_share", F.col("total_revenue").cast("double") / grand)
    return shares.join(names, "product_category_name", "left").select(
        "product_category_name",
        "english_name",
        "products",
        "items_sold",
        "product_revenue",
        "total_revenue",
        "revenue_share",
    )


def top_products_by_category(product_mart: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` highest-revenue products per category (ties by product id).

    ``row_number() <= top`` lets Spark insert a per-partition group limit
    before the shuffle, so a huge category sends at most ``top`` rows per task.
    """
    w = Window.partitionBy("product_category_name").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        product_mart.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("product_category_name", "rank", "product_id", "total_revenue", "total_items_sold")
    )


def seller_delivery_scorecard(
    link_order_item: DataFrame, order_status: DataFrame, hub_seller: DataFrame
) -> DataFrame:
    """Per seller: orders served, completed, on time, late and undelivered."""
    served = link_order_item.select("seller_hk", "order_hk").distinct()
    perf = F.col("delivery_performance")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    on_time, late = n(perf == ON_TIME), n(perf == LATE)
    return (
        served.join(
            order_status.select("order_hk", "business_order_status", "delivery_performance"),
            "order_hk",
        )
        .groupBy("seller_hk")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            n(F.col("business_order_status") == "COMPLETED").alias("completed"),
            on_time.alias("on_time"),
            late.alias("late"),
            n(perf == "NOT_DELIVERED").alias("not_delivered"),
        )
        .join(hub_seller.select("seller_hk", "seller_id"), "seller_hk")
        .select(
            "seller_hk",
            "seller_id",
            "orders",
            "completed",
            "on_time",
            "late",
            "not_delivered",
            F.when(
                (F.col("on_time") + F.col("late")) > 0,
                F.col("late") / (F.col("on_time") + F.col("late")),
            )
            .cast("double")
            .alias("late_share"),
        )
    )


def mart_totals_reconciliation(
    order_metrics: DataFrame,
    product_metrics: DataFrame,
    seller_metrics: DataFrame,
    customer_metrics: DataFrame,
) -> DataFrame:
    """Lifetime item counts and money totals as seen by each rollup."""

    def totals(df: DataFrame, label: str, cols: tuple[str | None, str, str, str]) -> DataFrame:
        measures = ["items", "product_value", "freight_value", "total_value"]
        sums = [
            (F.sum(c) if c else F.lit(None)).cast("decimal(38,2)").alias(m)
            for m, c in zip(measures, cols)
        ]
        one = df.agg(*sums)
        stacked = ", ".join(f"'{m}', {m}" for m in measures)
        return one.selectExpr(f"stack(4, {stacked}) as (measure, value)").withColumn(
            "source", F.lit(label)
        )

    parts = (
        totals(order_metrics, "by_order", ("item_count", "total_product_value", "total_freight_value", "total_order_value"))
        .unionByName(totals(product_metrics, "by_product", ("total_items_sold", "total_product_revenue", "total_freight_value", "total_revenue")))
        .unionByName(totals(seller_metrics, "by_seller", ("total_items_sold", "total_product_revenue", "total_freight_value", "total_revenue")))
        .unionByName(totals(customer_metrics, "by_customer", (None, "total_product_spend", "total_freight_spend", "total_spend")))
    )
    wide = parts.groupBy("measure").pivot(
        "source", ["by_order", "by_product", "by_seller", "by_customer"]
    ).agg(F.first("value"))
    o, p, s = F.col("by_order"), F.col("by_product"), F.col("by_seller")
    return wide.select(
        "measure",
        "by_order",
        "by_product",
        "by_seller",
        "by_customer",
        (o.eqNullSafe(p) & o.eqNullSafe(s)).alias("orders_match_sellers"),
    )


# ---------------------------------------------------------------------------
# Reviews and payments


def current_reviews(sat_order_review: DataFrame) -> DataFrame:
    return current_versions(sat_order_review, "order_review_hk")


def review_score_by_delivery(sat_order_review: DataFrame, order_status: DataFrame) -> DataFrame:
    """Mean review score and low-score share per delivery performance."""
    reviews = current_reviews(sat_order_review).where(F.col("review_score").isNotNull()).select(
        sha256_hex(trim_spaces("order_id")).alias("order_hk"),
        "review_score",
        _has_message().alias("_msg"),
    )
    return (
        reviews.join(order_status.select("order_hk", "delivery_performance"), "order_hk")
        .groupBy("delivery_performance")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(F.col("review_score").cast("double")).alias("mean_score"),
            _share(F.col("review_score") <= 2).alias("low_share"),
            _share(F.col("_msg")).alias("message_share"),
        )
    )


def review_response_times(sat_order_review: DataFrame) -> DataFrame:
    """Monthly review volume and answer delay in hours (negative when answered early)."""
    reviews = current_reviews(sat_order_review)
    hours = micros_between(F.col("review_answer_timestamp"), F.col("review_creation_date")) / 3_600_000_000
    return reviews.groupBy(_month("review_creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(hours).alias("mean_answer_hours"),
        F.sum(
            F.when(F.col("review_answer_timestamp") < F.col("review_creation_date"), 1).otherwise(0)
        )
        .cast("bigint")
        .alias("answered_before_created"),
        _share(_has_message()).alias("message_share"),
    )


def counted_payments(order_payments: DataFrame) -> DataFrame:
    """One row per (trimmed order id, payment sequence): its latest extract's row.

    Within that extract, differing rows resolve to the greatest payment value
    (then the greatest type and installments, so the choice is deterministic).
    """
    rows = order_payments.where(
        F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull()
    ).select(
        trim_spaces("order_id").alias("order_id"),
        "payment_sequential",
        F.struct(
            "extracted_at", "payment_value", "payment_type", "payment_installments"
        ).alias("_r"),
    )
    return rows.groupBy("order_id", "payment_sequential").agg(F.max("_r").alias("_r")).select(
        "order_id",
        "payment_sequential",
        F.col("_r.payment_type").alias("payment_type"),
        F.col("_r.payment_installments").alias("payment_installments"),
        F.col("_r.payment_value").alias("payment_value"),
    )


def payment_mix(order_payments: DataFrame) -> DataFrame:
    """Payments by method: count, orders, value and installment behaviour."""
    p = counted_payments(order_payments)
    return p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(38,2)").alias("total_value"),
        F.avg(F.col("payment_installments").cast("double")).alias("mean_installments"),
        F.max("payment_installments").alias("max_installments"),
        F.sum(F.when(F.col("payment_installments") == 0, 1).otherwise(0)).cast("bigint").alias(
            "zero_installments"
        ),
    )


def payment_reconciliation(order_mart: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Each order's item value against what was paid for it."""
    paid = counted_payments(order_payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid_value")
    )
    mart = order_mart.select("order_id", "total_order_value", F.lit(True).alias("_in_mart"))
    joined = mart.join(paid, "order_id", "full_outer")
    payments = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    paid_value = F.coalesce(F.col("paid_value"), F.lit(0)).cast("decimal(22,2)")
    diff = (paid_value - F.col("total_order_value")).cast("decimal(23,2)")
    status = (
        F.when(F.col("_in_mart").isNull(), "no_order")
        .when(payments == 0, "unpaid")
        .when(F.abs(diff) <= F.lit(0.01), "match")
        .when(diff > 0, "overpaid")
        .otherwise("underpaid")
    )
    return joined.select(
        "order_id",
        "total_order_value",
        payments.alias("payments"),
        paid_value.alias("paid_value"),
        diff.alias("difference"),
        status.alias("status"),
    )


# ---------------------------------------------------------------------------
# Geography


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One coordinate, city and state per zip prefix from the noisy geolocation table."""
    geo = geolocation.select(
        trim_spaces("geolocation_zip_code_prefix").alias("zip_prefix"),
        "geolocation_lat",
        "geolocation_lng",
        F.lower(trim_spaces("geolocation_city")).alias("city"),
        F.col("geolocation_state").alias("state"),
    ).where(F.col("zip_prefix").isNotNull())
    counts = geo.groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("observations"))
    points = (
        geo.select("zip_prefix", "geolocation_lat", "geolocation_lng")
        .distinct()
        .groupBy("zip_prefix")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
        )
    )

    def mode(col: str) -> DataFrame:
        w = Window.partitionBy("zip_prefix").orderBy(F.col("n").desc(), F.col(col).asc())
        return (
            geo.groupBy("zip_prefix", col)
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1")
            .select("zip_prefix", col)
        )

    return (
        counts.join(points, "zip_prefix")
        .join(mode("city"), "zip_prefix", "left")
        .join(mode("state"), "zip_prefix", "left")
        .select("zip_prefix", "observations", "points", "lat", "lng", "city", "state")
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def order_shipping_distance(
    link_order_item: DataFrame,
    link_order_customer: DataFrame,
    latest_customers: DataFrame,
    sat_seller: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Seller-to-customer distance per (item, linked customer) from current zip centroids."""
    cent = centroids.select("zip_prefix", "lat", "lng")
    cust = latest_customers.select(
        "customer_hk", trim_spaces("customer_zip_code_prefix").alias("zip_prefix")
    ).join(cent, "zip_prefix").select(
        "customer_hk", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
    )
    sell = current_seller_attributes(sat_seller).select(
        "seller_hk", trim_spaces("seller_zip_code_prefix").alias("zip_prefix")
    ).join(cent, "zip_prefix").select(
        "seller_hk", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")
    )
    return (
        link_order_item.select("order_item_hk", "order_hk", "seller_hk")
        .join(link_order_customer.select("order_hk", "customer_hk"), "order_hk")
        .join(cust, "customer_hk")
        .join(sell, "seller_hk")
        .select(
            "order_item_hk",
            "order_hk",
            "seller_hk",
            "customer_hk",
            haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias(
                "distance_km"
            ),
        )
    )


def approx_distinct_persons_by_state(latest_customers: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Exact customers and HyperLogLog++ estimate of distinct persons per state.

    The sketch has a fixed number of registers per state (set by ``rsd``), so
    memory per group does not grow with the data.
    """
    return latest_customers.groupBy(customer_state().alias("customer_state")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("persons_estimate"),
    )


# ---------------------------------------------------------------------------
# Market baskets


def product_pairs_bought_together(link_order_item: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different products sharing at least ``min_orders`` baskets.

    A basket is an order's set of distinct products.  A product in fewer than
    ``min_orders`` baskets cannot be in a qualifying pair, so it is dropped
    first.  The rest join on their order; each task sums the pairs it makes
    before they are shuffled, and adaptive execution splits an order with very
    many products over several tasks.
    """
    baskets = link_order_item.select("order_hk", "product_hk").distinct()
    per_product = baskets.groupBy("product_hk").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_product.where(F.col("n") >= min_orders).select("product_hk")
    members = baskets.join(frequent, "product_hk", "left_semi")
    a = members.select("order_hk", F.col("product_hk").alias("product_a"))
    b = members.select("order_hk", F.col("product_hk").alias("product_b"))
    counts = (
        a.join(b, "order_hk")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    na = per_product.select(F.col("product_hk").alias("product_a"), F.col("n").alias("orders_a"))
    nb = per_product.select(F.col("product_hk").alias("product_b"), F.col("n").alias("orders_b"))
    return counts.join(na, "product_a").join(nb, "product_b").select(
        "product_a",
        "product_b",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("orders_a").cast("bigint").alias("orders_a"),
        F.col("orders_b").cast("bigint").alias("orders_b"),
        (F.col("orders") / F.col("orders_a")).cast("double").alias("confidence_a_to_b"),
    )


# ---------------------------------------------------------------------------
# Heavy hitters


def approx_seller_heavy_hitters(link_order_item: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all items, in one pass and bounded memory.

    A frequent-items sketch tracks ``100 / share`` sellers at most, however many there are.  Its estimates exceed the
    true counts by less than a tenth of ``share``, so every seller at or above ``share`` is found and none far below it.
    """
    most, tracked = int(2 / share), int(100 / share)
    found = link_order_item.where(F.col("seller_hk").isNotNull()).agg(
        F.expr(f"approx_top_k(seller_hk, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return found.select("total", F.inline("top")).where(F.col("count") >= share * F.col("total")).select(
        F.col("item").alias("seller_hk"), F.col("count").cast("bigint").alias("estimated_items")
    )


def order_lead_times(order_status: DataFrame) -> DataFrame:
    """Monthly fulfilment lead times in hours over each order's current version.

    Steps are purchase -> approval, approval -> carrier hand-off and carrier ->
    customer; each mean covers the orders that have both of its dates.  A
    carrier date stamped before the purchase is counted, and kept in the means.
    """

    def hours(later: str, earlier: str) -> Column:
        return micros_between(F.col(later), F.col(earlier)) / 3_600_000_000

    return order_status.groupBy(_month("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_approved_at").alias("approved_orders"),
        F.avg(hours("order_approved_at", "order_purchase_timestamp")).alias("mean_approval_hours"),
        F.avg(hours("order_delivered_carrier_date", "order_approved_at")).alias("mean_handoff_hours"),
        F.avg(hours("order_delivered_customer_date", "order_delivered_carrier_date")).alias("mean_transit_hours"),
        F.sum(
            F.when(F.col("order_delivered_carrier_date") < F.col("order_purchase_timestamp"), 1).otherwise(0)
        )
        .cast("bigint")
        .alias("carrier_before_purchase"),
    )
