"""What was true when: as-of joins over stored versions, the periods in which links held, and changes of the order mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.functions.classify import business_order_status, delivery_performance, safe_ratio
from vaultflow.functions.hashing import as_text, composite_key, trim_spaces
from vaultflow.operators import business
from vaultflow.operators.vault import LinkSpec, require_keys
from vaultflow.sources.landing import ts_lit


def valid_versions(versions: DataFrame, key: str, tie: str) -> DataFrame:
    """One version per key and load date (ties to the greater ``tie``), with the time span in which it counts.

    A version counts from its ``load_date`` (``valid_from``) until the next one's (``valid_to``, null for the newest).
    The first one also counts for all time before, so its ``valid_from`` is null.
    """
    # One shuffle by key serves the grouping, the window and a join by key.
    rest = [c for c in versions.columns if c not in (key, "load_date")]
    one = versions.repartition(key).groupBy(key, "load_date").agg(F.max_by(F.struct(*rest), tie).alias("_row"))
    one = one.select(key, "load_date", "_row.*")
    order = Window.partitionBy(key).orderBy("load_date")
    return one.select(
        *[c for c in one.columns if c != "load_date"],
        F.when(F.lag("load_date").over(order).isNotNull(), F.col("load_date")).alias("valid_from"),
        F.lead("load_date").over(order).alias("valid_to"),
    )


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, tie: str, columns: Sequence[str], at: str = "sold_at") -> DataFrame:
    """``facts`` with ``columns`` of the version that counted at each fact's own time; null where its key has none.

    Spans don't overlap, so each fact meets one version and keeps its one row.
    """
    spans = valid_versions(versions.select(key, "load_date", *dict.fromkeys([tie, *columns])), key, tie)
    spans = spans.select(F.col(key).alias("_key"), *columns, "valid_from", "valid_to")
    in_span = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(at))) & (
        F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))
    )
    return facts.join(spans, (F.col(key) == F.col("_key")) & in_span, "left").drop("_key", "valid_from", "valid_to")


def sales_as_sold(
    link_order_item: DataFrame,
    link_order_customer: DataFrame,
    item_values: DataFrame,
    order_status: DataFrame,
    sat_customer: DataFrame,
    sat_product: DataFrame,
    sat_seller: DataFrame,
) -> DataFrame:
    """Every order item with its customer, product and seller as they were when it was first loaded.

    ``item_values`` holds each item's current price and freight.  Later moves and recategorisations change no sale.
    """
    text = lambda c: F.when(trim_spaces(c) != "", trim_spaces(c)).alias(c)
    facts = link_order_item.select("order_item_hk", "order_hk", "product_hk", "seller_hk", F.col("load_date").alias("sold_at"))
    orders = order_status.select("order_hk", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    facts = join_as_of(facts, link_order_customer, "order_hk", "order_customer_hk", ["customer_hk"])
    facts = facts.join(orders, "order_hk", "left")  # next to the other join by order, so that facts move once for both
    facts = join_as_of(facts, sat_customer, "customer_hk", "hashdiff", ["customer_state"])
    facts = join_as_of(facts, sat_product, "product_hk", "hashdiff", ["product_category_name"])
    facts = join_as_of(facts, sat_seller, "seller_hk", "hashdiff", ["seller_state"])
    values = item_values.select("order_item_hk", "price", "freight_value")
    return facts.join(values, "order_item_hk", "left").select(
        "order_item_hk",
        "order_hk",
        "customer_hk",
        "product_hk",
        "seller_hk",
        "purchase_date",
        text("customer_state"),
        text("product_category_name"),
        text("seller_state"),
        "price",
        "freight_value",
    )


def link_periods(feed: DataFrame, corrected: DataFrame, extract: str, spec: LinkSpec, owner: Sequence[str], name: str) -> DataFrame:
    """When each link of ``spec`` held: ``link`` (its ``name``), ``link_hk``, ``valid_from`` and ``valid_to``.

    ``feed`` and ``corrected`` are staged rows; the latter replace the feed's rows of ``extract``.  ``owner`` names the
    key parts that have one link at a time, of which the greatest hash counts where an extract shows several.  A link
    holds until an extract shows another one for its owner, and may hold again later.  One that never held, such as
    one that only the replaced rows show, has a single row with both times set to its earliest extract.
    """
    kinds = dict(spec.parts)
    staged = feed.withColumn("counts", F.col("load_date") != ts_lit(extract)).unionByName(
        corrected.withColumn("counts", F.lit(True)), allowMissingColumns=True
    )
    rows = require_keys(staged, list(kinds)).select(
        composite_key(spec.parts).alias("link_hk"), F.struct(*[as_text(c, kinds[c]) for c in owner]).alias("owner"), "load_date", "counts"
    )
    shown = rows.where("counts").groupBy("owner", "load_date").agg(F.max("link_hk").alias("link_hk"))
    order = Window.partitionBy("owner").orderBy("load_date")
    starts = shown.withColumn("before", F.lag("link_hk").over(order)).where("before IS NULL OR before != link_hk")
    held = starts.select("link_hk", F.col("load_date").alias("valid_from"), F.lead("load_date").over(order).alias("valid_to"))
    earliest = rows.groupBy("link_hk").agg(F.min("load_date").alias("valid_from"))
    never = earliest.join(held, "link_hk", "left_anti").withColumn("valid_to", F.col("valid_from"))
    return held.unionByName(never).select(F.lit(name).alias("link"), "link_hk", "valid_from", "valid_to")


def order_mart_changes(
    hub_order: DataFrame, sat_order: DataFrame, link_order_item: DataFrame, sat_order_item: DataFrame
) -> DataFrame:
    """Every change of the order mart: an order's row after each load that made or changed it.

    An order's row can only change when a version of it or of its items is loaded.  So the mart isn't built again
    for each load: items give the differences they made to the totals, and a running total per order gives the rest.
    """
    last = lambda *columns: F.max_by(F.struct(*columns), "hashdiff")
    orders = sat_order.groupBy("order_hk", "load_date").agg(last(*business.ORDER_PAYLOAD, "load_date").alias("order"))
    value = {"product": F.col("price"), "freight": F.col("freight_value"), "order": F.col("price") + F.col("freight_value")}
    names = [f"total_{name}_value" for name in value]
    totals = [F.coalesce(v, F.lit(0)).alias(name) for name, v in zip(names, value.values(), strict=True)]
    loads = sat_order_item.groupBy("order_item_hk", "load_date").agg(last(*totals).alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_item_hk").orderBy("load_date"))
    change = lambda c: (F.col(f"now.{c}") - F.coalesce(F.col(f"before.{c}"), F.lit(0))).cast("decimal(22,2)")
    items = (
        loads.withColumn("before", before)
        .join(link_order_item.select("order_item_hk", "order_hk"), "order_item_hk")
        .groupBy("order_hk", "load_date")
        .agg(F.count_if(F.col("before").isNull()).alias("item_count"), *[F.sum(change(c)).alias(c) for c in names])
    )
    so_far = Window.partitionBy("order_hk").orderBy("load_date")
    sums = [
        F.coalesce(F.sum("item_count").over(so_far), F.lit(0)).alias("item_count"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("decimal(22,2)").alias(c) for c in names],
    ]
    states = (
        orders.join(items, ["order_hk", "load_date"], "full")
        .select("order_hk", F.col("load_date").alias("changed_at"), F.last("order", ignorenulls=True).over(so_far).alias("order"), *sums)
        .where(F.col("order").isNotNull())
        .select("changed_at", "order_hk", "order.*", "item_count", *names)
    )
    rows = states.select(
        "changed_at",
        "order_hk",
        "order_status",
        business_order_status().alias("business_order_status"),
        delivery_performance().alias("delivery_performance"),
        *business.ORDER_PAYLOAD[1:],
        "item_count",
        *names,
        safe_ratio("total_freight_value", "total_order_value").alias("freight_percentage"),
        "load_date",
    )
    row = F.struct(*[c for c in rows.columns if c not in ("changed_at", "order_hk")])
    earlier = F.lag(row).over(Window.partitionBy("order_hk").orderBy("changed_at"))
    changed = rows.withColumn("earlier", earlier).where(~F.col("earlier").eqNullSafe(row))
    return changed.join(hub_order.select("order_hk", "order_id"), "order_hk").select(
        "changed_at",
        F.when(F.col("earlier").isNull(), "insert").otherwise("update").alias("change"),
        "order_hk",
        "order_id",
        *[c for c in rows.columns if c not in ("changed_at", "order_hk")],
    )
