"""Data-quality checks on landing feeds and stored tables.

A check returns the violating rows or their counts; a rule passes when its
failure count is 0.  Checks over one table are folded into as few scans as
possible: all not-null and accepted-value rules of a table are one
aggregate, and each unique rule is one grouped count.  Reports union the
per-table results, so they are one Spark job over many small plans.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.functions.classify import BUSINESS_STATUSES, DELIVERY_LABELS, KNOWN_RAW_STATUSES
from vaultflow.functions.hashing import fingerprint, trim_spaces
from vaultflow.sources.schemas import FEED_KEYS, REQUIRED_KEYS


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# ---------------------------------------------------------------------------
# Column checks (not_null, unique, accepted_values)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``col`` outside ``values`` (exact match), with their counts."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(col).count()


# The project's column rules, per table: (column, checks), where checks holds
# "not_null", "unique" and "accepted_values".  These are the 158 rules.
_NN, _U, _A = "not_null", "unique", "accepted_values"
QUALITY_RULES: dict[str, list[tuple[str, tuple[str, ...]]]] = {
    "stg_orders": [("order_id", (_NN, _U)), ("customer_id", (_NN,))],
    "stg_customers": [("customer_id", (_NN, _U))],
    "stg_products": [("product_id", (_NN, _U))],
    "stg_sellers": [("seller_id", (_NN, _U))],
    "stg_order_items": [("order_id", (_NN,)), ("order_item_id", (_NN,))],
    "stg_order_payments": [("order_id", (_NN,))],
    "stg_order_reviews": [("review_id", (_NN,)), ("order_id", (_NN,))],
    "hub_order": [("order_hk", (_NN, _U)), ("order_id", (_NN, _U)), ("load_date", (_NN,)), ("record_source", (_NN,))],
    "hub_customer": [("customer_hk", (_NN, _U)), ("customer_id", (_NN, _U)), ("load_date", (_NN,))],
    "hub_product": [("product_hk", (_NN, _U)), ("product_id", (_NN, _U)), ("load_date", (_NN,))],
    "hub_seller": [("seller_hk", (_NN, _U)), ("seller_id", (_NN, _U)), ("load_date", (_NN,))],
    "link_order_customer": [("order_customer_hk", (_NN, _U)), ("order_hk", (_NN,)), ("customer_hk", (_NN,)), ("load_date", (_NN,))],
    "link_order_item": [("order_item_hk", (_NN, _U)), ("order_hk", (_NN,)), ("product_hk", (_NN,)), ("seller_hk", (_NN,)), ("load_date", (_NN,))],
    "sat_order": [("order_hk", (_NN,)), ("hashdiff", (_NN,)), ("load_date", (_NN,))],
    "sat_customer": [("customer_hk", (_NN,)), ("hashdiff", (_NN,)), ("load_date", (_NN,))],
    "sat_product": [("product_hk", (_NN,)), ("hashdiff", (_NN,)), ("load_date", (_NN,))],
    "sat_seller": [("seller_hk", (_NN,)), ("hashdiff", (_NN,)), ("load_date", (_NN,))],
    "sat_order_item": [("order_item_hk", (_NN,)), ("hashdiff", (_NN,)), ("load_date", (_NN,))],
    "sat_order_payment": [("order_payment_hk", (_NN,)), ("hashdiff", (_NN,)), ("load_date", (_NN,))],
    "sat_order_review": [("order_review_hk", (_NN,)), ("hashdiff", (_NN,)), ("load_date", (_NN,))],
    "bv_order_status": [("order_hk", (_NN,)), ("order_id", (_NN,)), ("order_status", (_NN,)), ("business_order_status", (_NN, _A)), ("delivery_performance", (_NN, _A)), ("load_date", (_NN,)), ("record_source", (_NN,))],
    "bv_order_metrics": [("order_hk", (_NN, _U)), ("item_count", (_NN,)), ("total_product_value", (_NN,)), ("total_freight_value", (_NN,)), ("total_order_value", (_NN,)), ("load_date", (_NN,)), ("record_source", (_NN,))],
    "bv_customer_metrics": [("customer_hk", (_NN, _U)), ("total_orders", (_NN,)), ("total_product_spend", (_NN,)), ("total_freight_spend", (_NN,)), ("total_spend", (_NN,)), ("last_order_date", (_NN,)), ("load_date", (_NN,)), ("record_source", (_NN,))],
    "bv_product_metrics": [("product_hk", (_NN, _U)), ("total_items_sold", (_NN,)), ("total_product_revenue", (_NN,)), ("total_freight_value", (_NN,)), ("total_revenue", (_NN,)), ("load_date", (_NN,)), ("record_source", (_NN,))],
    "bv_seller_metrics": [("seller_hk", (_NN, _U)), ("total_items_sold", (_NN,)), ("total_product_revenue", (_NN,)), ("total_freight_value", (_NN,)), ("total_revenue", (_NN,)), ("load_date", (_NN,)), ("record_source", (_NN,))],
    "pl_order_analytics": [("order_hk", (_NN, _U)), ("order_id", (_NN, _U)), ("business_order_status", (_NN, _A)), ("delivery_performance", (_NN, _A)), ("item_count", (_NN,)), ("total_product_value", (_NN,)), ("total_freight_value", (_NN,)), ("total_order_value", (_NN,)), ("freight_percentage", (_NN,)), ("load_date", (_NN,)), ("pl_load_date", (_NN,))],
    "pl_customer_analytics": [("customer_hk", (_NN, _U)), ("customer_id", (_NN, _U)), ("total_orders", (_NN,)), ("total_product_spend", (_NN,)), ("total_freight_spend", (_NN,)), ("total_spend", (_NN,)), ("average_order_value", (_NN,)), ("last_order_date", (_NN,)), ("load_date", (_NN,)), ("pl_load_date", (_NN,))],
    "pl_product_analytics": [("product_hk", (_NN, _U)), ("product_id", (_NN, _U)), ("total_items_sold", (_NN,)), ("total_product_revenue", (_NN,)), ("total_freight_value", (_NN,)), ("total_revenue", (_NN,)), ("average_item_price", (_NN,)), ("load_date", (_NN,)), ("pl_load_date", (_NN,))],
    "pl_seller_analytics": [("seller_hk", (_NN, _U)), ("seller_id", (_NN, _U)), ("total_items_sold", (_NN,)), ("total_product_revenue", (_NN,)), ("total_freight_value", (_NN,)), ("total_revenue", (_NN,)), ("average_item_price", (_NN,)), ("load_date", (_NN,)), ("pl_load_date", (_NN,))],
}

# Allowed values of the accepted-values rules.
ACCEPTED_VALUES = {
    "business_order_status": BUSINESS_STATUSES,
    "delivery_performance": DELIVERY_LABELS,
}

# Staged feeds named by the rules, and the landing table each stages.
STAGED_RULE_TABLES = {
    "stg_orders": "shop_orders",
    "stg_customers": "customers",
    "stg_products": "products",
    "stg_sellers": "sellers",
    "stg_order_items": "order_items",
    "stg_order_payments": "order_payments",
    "stg_order_reviews": "order_reviews",
}


def rule_count(rules: dict[str, list[tuple[str, tuple[str, ...]]]] = QUALITY_RULES) -> int:
    return sum(len(checks) for cols in rules.values() for _, checks in cols)


def _broken(df: DataFrame, rules: list[tuple[int, str, str]]) -> DataFrame:
    """(rule, value) for every row and rule (number, column, check) that can count as a failure.

    That is every value of a column that should be unique, and otherwise only the offending ones.  ``value`` is a
    fingerprint, since the report only counts.
    """
    found = []
    for number, col, check in rules:
        c = F.col(col)
        bad = {_NN: c.isNull(), _U: c.isNotNull(), _A: c.isNotNull() & ~c.isin(*ACCEPTED_VALUES.get(col, ()))}[check]
        found.append(F.when(bad, F.struct(F.lit(number).alias("rule"), fingerprint([c]).alias("value"))))
    return df.select(F.explode(F.filter(F.array(*found), lambda x: x.isNotNull())).alias("x")).select("x.*")


def quality_report(
    tables: dict[str, DataFrame],
    rules: dict[str, list[tuple[str, tuple[str, ...]]]] = QUALITY_RULES,
) -> DataFrame:
    """Evaluate every rule in one report: (table_name, column_name, check_name, failures).

    Each table is read once, and all rules share one grouping by rule and value.
    """
    flat = [(t, col, check) for t, columns in rules.items() for col, checks in columns for check in checks]
    numbered = {t: [(i, col, check) for i, (of, col, check) in enumerate(flat) if of == t] for t in rules}
    values = _union(_broken(tables[t], own) for t, own in numbered.items()).groupBy("rule", "value").count()
    spark = values.sparkSession
    shape = "rule int, table_name string, column_name string, check_name string"
    listed = spark.createDataFrame([(i, *rule) for i, rule in enumerate(flat)], shape)
    failures = (
        F.when(F.col("check_name") == _NN, F.col("count"))
        .when(F.col("check_name") == _U, (F.col("count") > 1).cast("bigint"))
        .otherwise(F.col("count").isNotNull().cast("bigint"))
    )
    return (
        listed.join(values, "rule", "left")
        .groupBy("table_name", "column_name", "check_name")
        .agg(F.coalesce(F.sum(failures), F.lit(0)).cast("bigint").alias("failures"))
    )


# ---------------------------------------------------------------------------
# Landing-feed profiles and audits


def null_value_profile(landing: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every landing table, with the table's row count."""
    parts = []
    for table, df in landing.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_total")] + [
            _count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)
        ]
        stacked = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
        parts.append(
            df.agg(*aggs).selectExpr(
                f"'{table}' as table_name",
                f"stack({len(cols)}, {stacked}) as (column_name, null_rows)",
                "_total as total_rows",
            )
        )
    return _union(parts).select(
        "table_name",
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def key_value_text(df: DataFrame, parts: Sequence[str]) -> Column:
    """Trimmed key parts joined by ``||``, integers as decimal digits."""
    types = dict(df.dtypes)
    texts = [trim_spaces(p) if types[p] == "string" else F.col(p).cast("string") for p in parts]
    return F.concat_ws("||", *texts)


def keys_present(parts: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in parts])


def duplicate_keys_per_batch(feeds: dict[str, DataFrame]) -> DataFrame:
    """Business keys seen more than once within one extract of a feed.

    The first grouping is on every column, which collapses exact repeats
    cheaply; the second groups those distinct rows by (extract, key).
    """
    parts = []
    for table, keys in FEED_KEYS.items():
        if table not in feeds:
            continue
        df = feeds[table]
        cols = df.columns
        distinct_rows = (
            df.where(keys_present(keys))
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_n"))
            .select("extracted_at", key_value_text(df, keys).alias("key_value"), "_n")
        )
        parts.append(
            distinct_rows.groupBy("extracted_at", "key_value")
            .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
            .where("occurrences >= 2")
            .withColumn("table_name", F.lit(table))
        )
    return _union(parts).select(
        "table_name",
        "extracted_at",
        "key_value",
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )


def status_value_audit(shop_orders: DataFrame) -> DataFrame:
    """Raw order-status spellings outside the known lower-case set, with row and order counts."""
    s = F.col("order_status")
    return (
        shop_orders.where(s.isNotNull() & ~s.isin(*KNOWN_RAW_STATUSES))
        .groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(trim_spaces("order_id")).alias("order_count"),
        )
    )


# Key columns audited for stray white space, per feed.
WHITESPACE_KEY_COLUMNS = {
    "shop_orders": ("order_id", "customer_id"),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("review_id", "order_id"),
}


def whitespace_key_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Padded key values, and values that merge or stay apart after U+0020 trimming."""
    padded = r"^[ \t\r\n]|[ \t\r\n]\z"
    tab_edge = r"^\t|\t\z"
    parts = []
    for table, cols in WHITESPACE_KEY_COLUMNS.items():
        if table not in feeds:
            continue
        for col in cols:
            values = (
                feeds[table]
                .where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("v"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("t", trim_spaces("v"))
                .withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("t")))
            )
            parts.append(
                values.agg(
                    F.sum(F.when(F.col("v").rlike(padded), F.col("rows")).otherwise(0)).alias("padded_rows"),
                    _count_if(F.col("v").rlike(padded)).alias("padded_values"),
                    _count_if(F.col("spellings") >= 2).alias("space_trim_merges"),
                    _count_if(F.col("t").rlike(tab_edge)).alias("tab_survivors"),
                ).select(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    *[
                        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("padded_rows", "padded_values", "space_trim_merges", "tab_survivors")
                    ],
                )
            )
    return _union(parts)


# Relations between feeds: (child table, child column, parent table, parent column).
RELATIONS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "product_category_translation", "product_category_name"),
)


def referential_integrity_report(landing: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows, orphans (no parent ever) and early rows (parent arrives later).

    The parent side is first reduced to one row per key with its earliest
    extract, so the join never multiplies child rows; a hot child key is
    split by adaptive skew-join handling.
    """
    parts = []
    for child_t, child_c, parent_t, parent_c in RELATIONS:
        child, parent = landing[child_t], landing[parent_t]
        timed = "extracted_at" in child.columns and "extracted_at" in parent.columns
        p_first = parent.where(F.col(parent_c).isNotNull()).groupBy(
            trim_spaces(parent_c).alias("_k")
        ).agg(
            (F.min("extracted_at") if timed else F.lit(None).cast("timestamp_ntz")).alias("_first")
        )
        c_rows = child.where(F.col(child_c).isNotNull()).select(
            trim_spaces(child_c).alias("_k"),
            (F.col("extracted_at") if timed else F.lit(None).cast("timestamp_ntz")).alias("_at"),
        )
        joined = c_rows.join(p_first.withColumn("_seen", F.lit(True)), "_k", "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("child_rows"),
                _count_if(F.col("_seen").isNull()).alias("orphan_rows"),
                _count_if(F.col("_first") > F.col("_at")).alias("early_rows"),
            ).select(
                F.lit(f"{child_t}.{child_c}->{parent_t}.{parent_c}").alias("relation"),
                F.col("child_rows").cast("bigint").alias("child_rows"),
                F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.coalesce("early_rows", F.lit(0)).cast("bigint").alias("early_rows"),
            )
        )
    return _union(parts)


# ---------------------------------------------------------------------------
# Ingest quarantine


def split_quarantine(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(passed rows, quarantined rows).  A row lacking a required key part is set aside.

    Quarantined rows keep every source column and gain ``table_name`` and
    ``reason``.  Empty or blank strings are not NULL and pass.
    """
    bad = ~keys_present(REQUIRED_KEYS[table])
    passed = df.where(~bad)
    quarantined = df.where(bad).select(
        F.lit(table).alias("table_name"), F.lit("null_key").alias("reason"), *df.columns
    )
    return passed, quarantined


def quarantine_counts(landing: dict[str, DataFrame]) -> DataFrame:
    """Quarantined and source rows per table and reason (only reasons that occur)."""
    parts = []
    for table, df in landing.items():
        bad = ~keys_present(REQUIRED_KEYS[table])
        parts.append(
            df.agg(
                _count_if(bad).alias("quarantined_rows"), F.count(F.lit(1)).alias("source_rows")
            ).select(
                F.lit(table).alias("table_name"),
                F.lit("null_key").alias("reason"),
                F.col("quarantined_rows").cast("bigint").alias("quarantined_rows"),
                F.col("source_rows").cast("bigint").alias("source_rows"),
            )
        )
    return _union(parts).where("quarantined_rows > 0")


# Parent hubs of each link's hash-key columns: (link, column, hub).
LINK_PARENTS = (
    ("link_order_customer", "order_hk", "hub_order"),
    ("link_order_customer", "customer_hk", "hub_customer"),
    ("link_order_item", "order_hk", "hub_order"),
    ("link_order_item", "product_hk", "hub_product"),
    ("link_order_item", "seller_hk", "hub_seller"),
)


def vault_orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per link and parent: link rows, rows whose parent key has no hub row, and such keys.

    Links recompute their parents' hash keys instead of looking them up, so a
    child row that arrives before (or without) its parent leaves a link whose
    parent hub row is missing.  The hub side is one row per key, so the left
    join never multiplies link rows; a hot parent key is handled by adaptive
    skew-join splitting.
    """
    out = []
    for link, col, hub in LINK_PARENTS:
        rows = tables[link].select(F.col(col).alias("_k"))
        flagged = rows.join(
            tables[hub].select(F.col(col).alias("_k"), F.lit(True).alias("_has_parent")), "_k", "left"
        )
        orphan = F.col("_has_parent").isNull()
        out.append(
            flagged.agg(
                F.count(F.lit(1)).cast("bigint").alias("link_rows"),
                _count_if(orphan).alias("orphan_rows"),
                F.count_distinct(F.when(orphan, F.col("_k"))).cast("bigint").alias("orphan_keys"),
            ).select(
                F.lit(link).alias("link_name"),
                F.lit(col).alias("parent_key"),
                F.lit(hub).alias("hub_name"),
                "link_rows",
                F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                "orphan_keys",
            )
        )
    return _union(out)
