"""Reports answered from small stored summaries instead of the rows themselves.

* One summary per order month tells how many persons ordered in any span of months.
* One summary per column and extract tells how far an extract's numbers moved from those of the extract before.

A summary has a fixed greatest size however many rows it stands for, and summaries of one month or extract never
change those of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.operators.analytics import _month, _order_persons

#: Distinct counts are off by about 0.4%.
PERSONS_LOG_SIZE = 16
#: Ranks are off by about 0.1%.
QUANTILES_SIZE = 4096
#: Points at which two distributions are compared.
GRID = 1000

#: Columns whose numbers are watched for drift.
WATCHED = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_installments", "payment_value"),
    "order_reviews": ("review_score",),
    "products": (
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
}


def person_summaries(order_status: DataFrame, link_order_customer: DataFrame, latest_customers: DataFrame) -> DataFrame:
    """(month, orders, persons): orders with a known person, and a sketch of these persons, per order month."""
    orders = order_status.select("order_hk", _month("order_purchase_timestamp").alias("month"))
    return (
        _order_persons(orders, link_order_customer, latest_customers)
        .groupBy("month")
        .agg(F.countDistinct("order_hk").alias("orders"), F.hll_sketch_agg("customer_unique_id", PERSONS_LOG_SIZE).alias("persons"))
    )


def active_persons(summaries: DataFrame) -> DataFrame:
    """Orders and the estimated number of distinct persons for every span of months.

    An order has one month, so orders add up; persons don't, so their sketches are united.
    """
    so_far = Window.orderBy("month")  # one small row per month
    spans = summaries.select("month", F.collect_list("month").over(so_far).alias("starts"))
    spans = spans.select("month", F.explode("starts").alias("first_month")).join(summaries, "month")
    span = Window.partitionBy("first_month").orderBy("month")
    return spans.select(
        "first_month",
        F.col("month").alias("last_month"),
        F.sum("orders").over(span).alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("persons").over(span)).cast("double").alias("persons_estimate"),
    )


def number_summaries(rows: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, extracted_at, row_count, value_count, numbers): one row per watched column and extract.

    ``numbers`` is a quantile sketch.  All columns are summarised in one pass over the rows.
    """
    columns = WATCHED[table]
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("value_count"),
            F.kll_sketch_agg_double(F.col(c).cast("double"), QUANTILES_SIZE).alias("numbers"),
        )
        for c in columns
    ]
    wide = rows.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("row_count"), F.array(*parts).alias("columns"))
    return wide.select("extracted_at", "row_count", F.explode("columns").alias("c")).select(
        F.lit(table).alias("table_name"), "c.column_name", "extracted_at", "row_count", "c.value_count", "c.numbers"
    )


def extract_drift(summaries: DataFrame) -> DataFrame:
    """Each extract's numbers against those of the extract before.

    ``distance`` is the largest difference between the shares of values up to any number: 0 for equal distributions,
    1 for ones that don't overlap, and null where either extract has no value.
    """
    ranks = F.array(*[F.lit((i + 0.5) / GRID) for i in range(GRID)])
    key = ["table_name", "column_name", "extracted_at"]
    points = summaries.select(
        *key, "row_count", "value_count",
        F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("numbers", ranks)).alias("points"),
    )
    before = F.lag("points").over(Window.partitionBy("table_name", "column_name").orderBy("extracted_at"))
    pairs = points.withColumn("before", before)
    # Each point adds or takes off its share; the running total at a number is the difference of the shares up to it.
    step = lambda side, sign: pairs.where("points IS NOT NULL AND before IS NOT NULL").select(
        *key, F.explode(side).alias("value"), F.lit(sign).alias("step")
    )
    steps = step("points", 1).unionByName(step("before", -1)).groupBy(*key, "value").agg(F.sum("step").alias("step"))
    gap = F.abs(F.sum("step").over(Window.partitionBy(*key).orderBy("value")))
    distances = steps.select(*key, gap.alias("gap")).groupBy(*key).agg((F.max("gap") / GRID).alias("distance"))
    return pairs.join(distances, key, "left").select(
        *key, "value_count", (1 - F.col("value_count") / F.col("row_count")).alias("null_share"), "distance"
    )
