"""Spread what was paid for an order over its items, to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.functions.hashing import sha256_hex
from vaultflow.operators.analytics import counted_payments
from vaultflow.operators.business import current_versions


def payment_item_allocation(link_order_item: DataFrame, sat_order_item: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Each item's part of its order's payments, in proportion to price plus freight.

    Parts are rounded down to the cent, and the cents left over go to the items that lost most by it, so an order's
    rows add up exactly to what was paid.  Items without a positive value share equally where no other item has one.
    A paid order without items keeps one row.  All amounts are whole cents, so nothing is lost to floating point.
    """
    cents = lambda amount: (amount * 100).cast("decimal(20,0)")
    paid = (
        counted_payments(order_payments)
        .groupBy(sha256_hex(F.col("order_id")).alias("order_hk"))
        .agg(cents(F.sum("payment_value")).alias("paid"))
    )
    value = F.greatest(F.coalesce(F.col("price") + F.col("freight_value"), F.lit(0)), F.lit(0))
    items = link_order_item.select("order_hk", "order_item_hk", "product_hk", "seller_hk").join(
        current_versions(sat_order_item, "order_item_hk").select("order_item_hk", cents(value).alias("value")),
        "order_item_hk",
        "left",
    )
    order = Window.partitionBy("order_hk")
    weight = F.when(F.max("value").over(order) > 0, F.coalesce("value", F.lit(0))).otherwise(1).cast("decimal(16,0)")
    shares = (
        paid.join(items, "order_hk", "left")
        .withColumn("weight", weight)
        .withColumn("weights", F.sum("weight").over(order).cast("decimal(18,0)"))
        .withColumn("product", (F.col("paid") * F.col("weight")).cast("decimal(38,0)"))
        .withColumn("cut", F.pmod("product", F.col("weights")))
        .withColumn("part", ((F.col("product") - F.col("cut")) / F.col("weights")).cast("decimal(20,0)"))
        .withColumn("left_over", F.col("paid") - F.sum("part").over(order))
        .withColumn("turn", F.row_number().over(order.orderBy(F.desc("cut"), "order_item_hk")))
    )
    part = F.col("part") + F.when(F.col("turn") <= F.col("left_over"), 1).otherwise(0)
    return shares.select("order_hk", "order_item_hk", "product_hk", "seller_hk", (part / 100).cast("decimal(22,2)").alias("paid_value"))
