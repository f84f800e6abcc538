"""Business vault: order classification and lifetime rollups.

Every rollup reads only the *current* version of each satellite key (greatest
``load_date``, ties to the greater ``hashdiff``), so a repriced item or a
re-sent order is never counted twice, and totals are lifetime totals.

Each builder accepts ``keys``: an optional one-column frame of group keys to
rebuild.  Incremental runs pass the keys touched by a batch; the builder then
semi-joins its inputs to those keys *before* aggregating, so only touched
entities are recomputed, each over all of its current rows.

Skew: the product and seller rollups group on keys where one value can hold a
large share of all items.  ``groupBy().agg()`` aggregates partially on the map
side first, so the hot key reaches the final stage as one partial row per
input partition instead of all of its items.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.functions.classify import IN_PROGRESS, business_order_status, delivery_performance
from vaultflow.operators.vault import latest_per_key
from vaultflow.sources.landing import ts_lit

ORDER_PAYLOAD = (
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ITEM_MEASURES = {
    "order_hk": ("item_count", "total_product_value", "total_freight_value", "total_order_value"),
    "product_hk": ("total_items_sold", "total_product_revenue", "total_freight_value", "total_revenue"),
    "seller_hk": ("total_items_sold", "total_product_revenue", "total_freight_value", "total_revenue"),
}


ITEM_ROLLUPS = {"order_hk": "bv_order_metrics", "product_hk": "bv_product_metrics", "seller_hk": "bv_seller_metrics"}


def _restrict(df: DataFrame, key: str, keys: DataFrame | None) -> DataFrame:
    if keys is None:
        return df
    return df.join(keys.select(key).distinct(), key, "left_semi")


def current_versions(sat: DataFrame, hk: str, keys: DataFrame | None = None) -> DataFrame:
    """The newest stored version of each satellite key."""
    return latest_per_key(_restrict(sat, hk, keys), hk)


def bv_order_status(
    hub_order: DataFrame, sat_order: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Each order's current version with its business status and delivery performance."""
    current = current_versions(sat_order, "order_hk", keys).select(
        "order_hk", *ORDER_PAYLOAD, "load_date", "record_source"
    )
    hub = _restrict(hub_order, "order_hk", keys).select("order_hk", "order_id")
    return hub.join(current, "order_hk", "inner").select(
        "order_hk",
        "order_id",
        *ORDER_PAYLOAD,
        business_order_status().alias("business_order_status"),
        delivery_performance().alias("delivery_performance"),
        "load_date",
        "record_source",
    )


def overdue_orders(
    hub_order: DataFrame, sat_order: DataFrame, extracts: Sequence[datetime], keys: DataFrame | None = None
) -> DataFrame:
    """When each order was first past its estimate and still under way, judged at the times of ``extracts``.

    Returns ``order_hk``, ``order_id``, ``first_overdue_at``, the ``estimated_delivery`` at that time, ``resolved_at``
    (the first later extract at which it wasn't overdue) and ``due``: the time after which an order that never was
    overdue has to be judged again.  An order's newest version at an extract counts until the next version's extract.
    """
    estimate, order = F.col("order_estimated_delivery_date"), Window.partitionBy("order_hk")
    waits = F.when(business_order_status() == IN_PROGRESS, estimate)  # null for an order that can't become overdue
    version = F.max_by(F.struct(waits.alias("estimate")), "hashdiff").alias("version")
    states = (
        _restrict(sat_order, "order_hk", keys)
        .groupBy("order_hk", "load_date")
        .agg(version)
        .select("order_hk", "load_date", "version.estimate")
        .withColumn("until", F.lead("load_date").over(order.orderBy("load_date")))
    )
    times = F.array(*[ts_lit(at) for at in sorted(extracts)])
    counts = lambda at: (at >= F.col("load_date")) & (F.col("until").isNull() | (at < F.col("until")))
    overdue = F.array_min(F.filter(times, lambda at: counts(at) & (at > F.col("estimate"))))
    first = F.min(F.when(F.col("overdue").isNotNull(), F.struct("overdue", "estimate"))).over(order)
    judged = states.withColumn("overdue", overdue).withColumn("first", first)
    # Within a version's time an order stays overdue, so only the start of a later version can resolve it.
    fine = F.col("overdue").isNull() | (F.col("overdue") > F.col("load_date"))
    found = judged.groupBy("order_hk").agg(
        F.first("first").alias("first"),
        F.min(F.when((F.col("load_date") > F.col("first.overdue")) & fine, F.col("load_date"))).alias("resolved_at"),
        F.max_by("estimate", "load_date").alias("estimate"),
    )
    return _restrict(hub_order, "order_hk", keys).select("order_hk", "order_id").join(found, "order_hk").select(
        "order_hk",
        "order_id",
        F.col("first.overdue").alias("first_overdue_at"),
        F.col("first.estimate").alias("estimated_delivery"),
        "resolved_at",
        F.when(F.col("first").isNull(), F.col("estimate")).alias("due"),
    )


def item_rollup(
    link_order_item: DataFrame,
    sat_order_item: DataFrame,
    group: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Item count and lifetime money sums per order, product or seller.

    The count is of distinct item keys; link rows are unique per item key and
    each has one current version, so a plain count is exact and avoids the
    two-shuffle distinct aggregate.  ``price + freight_value`` is summed row
    by row, so an item missing either value is left out of that total only.
    """
    link = _restrict(link_order_item, group, keys).select("order_item_hk", group)
    sat = sat_order_item
    if keys is not None:
        sat = sat.join(link.select("order_item_hk"), "order_item_hk", "left_semi")
    current = current_versions(sat, "order_item_hk").select(
        "order_item_hk", "price", "freight_value", "load_date", "record_source"
    )
    return link.join(current, "order_item_hk", "inner").groupBy(group).agg(*_item_totals(ITEM_MEASURES[group]))


def _item_totals(names: Sequence[str]) -> list[Column]:
    count_name, product_name, freight_name, total_name = names
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum("price").alias(product_name),
        F.sum("freight_value").alias(freight_name),
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(22,2)").alias(total_name),
        F.max("load_date").alias("load_date"),
        F.max("record_source").alias("record_source"),
    ]


def item_rollups(link_order_item: DataFrame, sat_order_item: DataFrame) -> DataFrame:
    """The item rollups of all orders, products and sellers, with the items' current versions found once.

    ``by`` names the group's key column and ``key`` is its value; :func:`rollup_by` takes one rollup out.  Digests are
    given as bytes.  Items are matched by half of theirs, 128 bits, so that less is moved.
    """
    half = lambda digest: F.substring(digest, 1, 16).alias(digest)
    versions = sat_order_item.select(half("order_item_hk"), half("hashdiff"), "price", "freight_value", "load_date", "record_source")
    current = current_versions(versions, "order_item_hk").drop("hashdiff")
    groups = F.explode(F.array(*[F.struct(F.lit(c).alias("by"), F.col(c).alias("key")) for c in ITEM_MEASURES]))
    items = link_order_item.select(half("order_item_hk"), *ITEM_MEASURES).join(current, "order_item_hk")
    items = items.select(groups.alias("group"), "price", "freight_value", "load_date", "record_source")
    return items.groupBy("group.by", "group.key").agg(*_item_totals(("items", "price", "freight", "total")))


def rollup_by(rollups: DataFrame, group: str) -> DataFrame:
    """One rollup of :func:`item_rollups`, as :func:`item_rollup` returns it."""
    names = zip(("items", "price", "freight", "total"), ITEM_MEASURES[group], strict=True)
    rows = rollups.where(F.col("by") == group)
    return rows.select(F.col("key").alias(group), *[F.col(a).alias(b) for a, b in names], "load_date", "record_source")


def item_changes(
    link_order_item: DataFrame, sat_order_item: DataFrame, loaded: DataFrame, mark: datetime
) -> DataFrame:
    """Items with a version loaded after ``mark``: their keys, and their measures ``before`` and ``now``.

    ``loaded`` holds the satellite rows after the mark.  ``before`` is null for an item that is new.
    """
    measures = F.struct(
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total"),
        "load_date",
        "record_source",
    )
    order = F.struct("load_date", "hashdiff")
    versions = sat_order_item.join(loaded.select("order_item_hk").distinct(), "order_item_hk", "left_semi")
    changed = versions.groupBy("order_item_hk").agg(
        F.max_by(measures, F.when(F.col("load_date") <= ts_lit(mark), order)).alias("before"),
        F.max_by(measures, order).alias("now"),
    )
    links = link_order_item.select("order_item_hk", "order_hk", "product_hk", "seller_hk")
    return links.join(changed, "order_item_hk")


def needs_recount() -> Column:
    """True for a change that a difference can't express.

    A value that went missing may have been its group's only one, and a replaced record source its greatest.
    """
    lost = [F.col(f"before.{c}").isNotNull() & F.col(f"now.{c}").isNull() for c in ("price", "freight_value", "total")]
    other = F.col("before.record_source") > F.col("now.record_source")
    return F.coalesce(reduce(lambda a, b: a | b, lost) | other, F.lit(False))


def shifted_rollup(stored: DataFrame, changes: DataFrame, group: str) -> DataFrame:
    """The new rows of an item rollup whose items changed: the stored totals plus each item's difference.

    The work grows with the changed items, however many a product or seller has.  Groups with a change that
    :func:`needs_recount` are left out.
    """
    count_name, *sums = ITEM_MEASURES[group]
    shifts = []
    for name, measure in zip(sums, ("price", "freight_value", "total"), strict=True):
        now, before = (F.coalesce(f"{side}.{measure}", F.lit(0)) for side in ("now", "before"))
        shifts += [F.sum(now - before).alias(f"_{name}"), F.count(f"now.{measure}").alias(f"_{name}_seen")]
    moved = changes.groupBy(group).agg(
        F.count_if(F.col("before").isNull()).alias("_new"),
        *shifts,
        F.max("now.load_date").alias("_load_date"),
        F.max("now.record_source").alias("_record_source"),
        F.bool_or(needs_recount()).alias("_recount"),
    )

    def total(name: str) -> Column:
        shifted = F.coalesce(name, F.lit(0)) + F.col(f"_{name}")
        return F.when(F.col(name).isNotNull() | (F.col(f"_{name}_seen") > 0), shifted).cast("decimal(22,2)").alias(name)

    touched = stored.join(moved.select(group), group, "left_semi")
    return moved.where(~F.col("_recount")).join(touched, group, "left").select(
        group,
        (F.coalesce(count_name, F.lit(0)) + F.col("_new")).alias(count_name),
        *[total(name) for name in sums],
        F.col("_load_date").alias("load_date"),
        F.greatest("record_source", "_record_source").alias("record_source"),
    )


def bv_order_metrics(link_order_item, sat_order_item, keys=None) -> DataFrame:
    """Per order: items and lifetime sums over current item versions."""
    return item_rollup(link_order_item, sat_order_item, "order_hk", keys)


def bv_product_metrics(link_order_item, sat_order_item, keys=None) -> DataFrame:
    """Per product: items sold and lifetime sums over current item versions."""
    return item_rollup(link_order_item, sat_order_item, "product_hk", keys)


def bv_seller_metrics(link_order_item, sat_order_item, keys=None) -> DataFrame:
    """Per seller: items sold and lifetime sums over current item versions."""
    return item_rollup(link_order_item, sat_order_item, "seller_hk", keys)


def bv_customer_metrics(
    link_order_customer: DataFrame,
    order_status: DataFrame,
    order_metrics: DataFrame,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Per customer id: orders with items, summed order totals, latest purchase.

    Every order the customer was ever linked to counts, cancelled ones too;
    an order linked to two customers counts for both.  Link rows are unique per
    (order, customer), so counting rows counts distinct orders.
    """
    link = _restrict(link_order_customer, "customer_hk", keys).select("order_hk", "customer_hk")
    status = order_status.select("order_hk", "order_purchase_timestamp")
    metrics = order_metrics.select(
        "order_hk",
        "total_product_value",
        "total_freight_value",
        "total_order_value",
        "load_date",
        "record_source",
    )
    return (
        link.join(status, "order_hk", "inner")
        .join(metrics, "order_hk", "inner")
        .groupBy("customer_hk")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_product_value").alias("total_product_spend"),
            F.sum("total_freight_value").alias("total_freight_spend"),
            F.sum("total_order_value").alias("total_spend"),
            F.max("order_purchase_timestamp").alias("last_order_date"),
            F.max("load_date").alias("load_date"),
            F.max("record_source").alias("record_source"),
        )
        .select(
            "customer_hk",
            "total_orders",
            F.col("total_product_spend").cast("decimal(22,2)").alias("total_product_spend"),
            F.col("total_freight_spend").cast("decimal(22,2)").alias("total_freight_spend"),
            F.col("total_spend").cast("decimal(22,2)").alias("total_spend"),
            "last_order_date",
            "load_date",
            "record_source",
        )
    )
