"""Named jobs: each takes a Spark session and a landing folder and returns a DataFrame.

These are the entry points a scheduler (or a notebook) calls.  Table jobs
return the stored table as defined by loading every landing extract in order
(see :class:`vaultflow.plans.replay.LandingVault`); report jobs return a
report over those tables.  All of them are lazy plans over the landing files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.hashing import digests_as_text
from vaultflow.operators import analytics
from vaultflow.operators.staging import stage
from vaultflow.plans.replay import LandingVault
from vaultflow.sources.landing import landing_path, read_landing, ts_lit

REFERENCE_LOAD_TS = "2016-10-01 03:00:00"


def _vault(spark: SparkSession, landing_dir: str) -> LandingVault:
    return LandingVault(spark, landing_dir, reference_load_ts=REFERENCE_LOAD_TS)


def _table(name: str):
    def job(spark: SparkSession, landing_dir: str) -> DataFrame:
        return _vault(spark, landing_dir).table(name)

    job.__name__ = name
    job.__doc__ = f"The stored table {name}, after loading every landing extract in order."
    return job


def _staged(table: str, load_ts: str | None = None):
    def job(spark: SparkSession, landing_dir: str) -> DataFrame:
        return stage(read_landing(spark, landing_dir, table), table, load_ts)

    job.__doc__ = f"Landing table {table} staged with load audit columns."
    return job


# Staging
stage_orders = _staged("shop_orders")
stage_customers = _staged("customers")
stage_order_items = _staged("order_items")
stage_products = _staged("products")
stage_sellers = _staged("sellers")
stage_order_payments = _staged("order_payments")
stage_order_reviews = _staged("order_reviews")
stage_geolocation = _staged("geolocation", REFERENCE_LOAD_TS)
stage_product_category_translation = _staged("product_category_translation", REFERENCE_LOAD_TS)

# Raw vault
hub_order = _table("hub_order")
hub_customer = _table("hub_customer")
hub_product = _table("hub_product")
hub_seller = _table("hub_seller")
link_order_customer = _table("link_order_customer")
link_order_item = _table("link_order_item")
sat_order = _table("sat_order")
sat_customer = _table("sat_customer")
sat_product = _table("sat_product")
sat_seller = _table("sat_seller")
sat_order_item = _table("sat_order_item")
sat_order_payment = _table("sat_order_payment")
sat_order_review = _table("sat_order_review")

# Business vault and marts
bv_order_status = _table("bv_order_status")
bv_order_metrics = _table("bv_order_metrics")
bv_product_metrics = _table("bv_product_metrics")
bv_seller_metrics = _table("bv_seller_metrics")
bv_customer_metrics = _table("bv_customer_metrics")
pl_order_analytics = _table("pl_order_analytics")
pl_customer_analytics = _table("pl_customer_analytics")
pl_product_analytics = _table("pl_product_analytics")
pl_seller_analytics = _table("pl_seller_analytics")


def sat_seller_latest_compare(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Seller satellite loaded with compare-to-latest: a return to an old address is stored."""
    from vaultflow.plans import pipeline

    store = pipeline.open_store(spark, _root(spark, root, "seller-versions"))
    return pipeline.load_seller_versions(store, _vault(spark, landing_dir).staged("sellers"))


# Reports
def latest_customer_attributes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current person id and address per customer."""
    v = _vault(spark, landing_dir)
    return analytics.latest_customer_attributes(v.table("hub_customer"), v.table("sat_customer"))


def customer_moves(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers whose stored address changed."""
    v = _vault(spark, landing_dir)
    return analytics.customer_moves(v.table("hub_customer"), v.table("sat_customer"))


def item_repricing_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order items whose stored price changed between versions."""
    v = _vault(spark, landing_dir)
    return analytics.item_repricing_report(v.table("link_order_item"), v.table("sat_order_item"))


def order_status_timeline(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Effective-dated history of every stored order version."""
    return analytics.order_status_timeline(_vault(spark, landing_dir).table("sat_order"))


def _latest_customers(v: LandingVault) -> DataFrame:
    return analytics.latest_customer_attributes(v.table("hub_customer"), v.table("sat_customer"))


def state_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, customers and order value per current customer state."""
    v = _vault(spark, landing_dir)
    return analytics.state_revenue(
        v.table("pl_order_analytics"), v.table("link_order_customer"), _latest_customers(v)
    )


def delivery_days_by_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivery speed and slack per customer state."""
    v = _vault(spark, landing_dir)
    return analytics.delivery_days_by_state(
        v.table("pl_order_analytics"), v.table("link_order_customer"), _latest_customers(v)
    )


def approx_delivery_days_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate delivery-day percentiles per customer state."""
    v = _vault(spark, landing_dir)
    return analytics.approx_delivery_days_quantiles(
        v.table("pl_order_analytics"), v.table("link_order_customer"), _latest_customers(v)
    )


def cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly cohorts of persons and their repeat-order retention."""
    v = _vault(spark, landing_dir)
    return analytics.cohort_retention(
        v.table("bv_order_status"), v.table("link_order_customer"), _latest_customers(v)
    )


def rfm_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintiles per buying person."""
    v = _vault(spark, landing_dir)
    return analytics.rfm_scores(
        v.table("pl_order_analytics"), v.table("link_order_customer"), _latest_customers(v)
    )


def person_spend_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer-mart totals per person."""
    v = _vault(spark, landing_dir)
    return analytics.person_spend_rollup(v.table("pl_customer_analytics"), _latest_customers(v))


def monthly_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly order volume, value and delivery outcome."""
    return analytics.monthly_sales(_vault(spark, landing_dir).table("pl_order_analytics"))


def category_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per product category with its English name."""
    v = _vault(spark, landing_dir)
    return analytics.category_revenue(
        v.table("pl_product_analytics"), v.landing("product_category_translation")
    )


def top_products_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five highest-revenue products per category."""
    return analytics.top_products_by_category(_vault(spark, landing_dir).table("pl_product_analytics"))


def seller_delivery_scorecard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per seller: orders served and how they were delivered."""
    v = _vault(spark, landing_dir)
    return analytics.seller_delivery_scorecard(
        v.table("link_order_item"), v.table("bv_order_status"), v.table("hub_seller")
    )


def mart_totals_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Do order, product, seller and customer rollups agree?"""
    v = _vault(spark, landing_dir)
    return analytics.mart_totals_reconciliation(
        v.table("bv_order_metrics"),
        v.table("bv_product_metrics"),
        v.table("bv_seller_metrics"),
        v.table("bv_customer_metrics"),
    )


def review_score_by_delivery(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Review scores by delivery performance."""
    v = _vault(spark, landing_dir)
    return analytics.review_score_by_delivery(v.table("sat_order_review"), v.table("bv_order_status"))


def review_response_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly review volume and answer delays."""
    return analytics.review_response_times(_vault(spark, landing_dir).table("sat_order_review"))


def payment_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Payments by method."""
    return analytics.payment_mix(read_landing(spark, landing_dir, "order_payments"))


def payment_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Item value against payments per order."""
    v = _vault(spark, landing_dir)
    return analytics.payment_reconciliation(v.table("pl_order_analytics"), v.landing("order_payments"))


def zip_centroids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One coordinate and place name per zip prefix."""
    return analytics.zip_centroids(read_landing(spark, landing_dir, "geolocation"))


def order_shipping_distance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seller-to-customer distance per order item."""
    v = _vault(spark, landing_dir)
    return analytics.order_shipping_distance(
        v.table("link_order_item"),
        v.table("link_order_customer"),
        _latest_customers(v),
        v.table("sat_seller"),
        analytics.zip_centroids(v.landing("geolocation")),
    )


def approx_distinct_persons_by_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct persons per customer state."""
    return analytics.approx_distinct_persons_by_state(_latest_customers(_vault(spark, landing_dir)))


# Data quality
def null_value_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """NULLs per column of every landing table."""
    from vaultflow.operators import quality

    return quality.null_value_profile(_vault(spark, landing_dir).all_landing())


def duplicate_keys_per_batch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Business keys repeated within one extract."""
    from vaultflow.operators import quality

    return quality.duplicate_keys_per_batch(_vault(spark, landing_dir).all_landing())


def status_value_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw order statuses outside the known set."""
    from vaultflow.operators import quality

    return quality.status_value_audit(read_landing(spark, landing_dir, "shop_orders"))


def whitespace_key_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Key values with stray white space."""
    from vaultflow.operators import quality

    return quality.whitespace_key_audit(_vault(spark, landing_dir).all_landing())


def referential_integrity_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orphans and early arrivals for every relation between feeds."""
    from vaultflow.operators import quality

    return quality.referential_integrity_report(_vault(spark, landing_dir).all_landing())


def quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All 158 column rules over staged feeds and every stored table."""
    from vaultflow.operators import quality

    v = _vault(spark, landing_dir)
    tables = {name: v.staged(t) for name, t in quality.STAGED_RULE_TABLES.items()}
    tables.update({t: v.table(t) for t in quality.QUALITY_RULES if t not in tables})
    return quality.quality_report(tables)


# Stored runs.  ``root`` is where the vault is written; by default a fresh
# folder under the session's shared checkpoint folder.
def _root(spark: SparkSession, root: str | None, name: str) -> str:
    from vaultflow.session import scratch_location

    return root or scratch_location(spark, name)


def vault_full_refresh(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild every stored table from empty, run the quality report, report rows per table.

    All pending extracts load as one commit; a stopped run resumes at the
    first uncommitted extract.  The quality report is written beside the
    vault under ``reports/quality``.
    """
    from vaultflow.operators import quality
    from vaultflow.plans import pipeline

    store = pipeline.open_store(spark, _root(spark, root, "vault"))
    pipeline.full_refresh(store, landing_dir)
    tables = {name: stage(read_landing(spark, landing_dir, t), t) for name, t in quality.STAGED_RULE_TABLES.items()}
    tables.update({t: store.read(t) for t in quality.QUALITY_RULES if t not in tables})
    quality.quality_report(tables).coalesce(1).write.mode("errorifexists").parquet(
        f"{store.root}/reports/{store.new_version('quality')}"
    )
    return pipeline.row_counts(store)


def vault_high_water_marks(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """High-water mark of every stored table after loading every extract."""
    from vaultflow.plans import pipeline

    store = pipeline.open_store(spark, _root(spark, root, "vault"))
    pipeline.full_refresh(store, landing_dir)
    return pipeline.high_water_marks({t: store.read(t) for t in pipeline.STORED_TABLES})


def vault_incremental_run(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Load the newest landing extract into an existing vault; report rows appended per batch.

    With an empty ``root`` the existing vault is first built from every older
    extract (one commit); the newest extract is then loaded incrementally.
    Pending extracts of an existing vault load one commit each.
    """
    from vaultflow.plans import pipeline

    store = pipeline.open_store(spark, _root(spark, root, "vault-incremental"))
    pending = pipeline.pending_batches(store, landing_dir)
    if len(pending) > 1 and not store.committed_batches():
        pipeline.load_landing(store, landing_dir, batches_per_commit=None, until=pending[-2])
    pipeline.load_landing(store, landing_dir, batches_per_commit=1)
    landing = {t: read_landing(spark, landing_dir, t) for t in pipeline.FEEDS}
    return pipeline.rows_appended_per_batch(store, pipeline.extract_batches(landing))


def vault_replay_no_change(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """After a complete load, reload every landing row once more and count what changed."""
    from datetime import datetime

    from vaultflow.plans import pipeline

    store = pipeline.open_store(spark, _root(spark, root, "vault-replay"))
    pipeline.full_refresh(store, landing_dir)
    store.refresh()
    replay_ts = datetime(2019, 2, 1)
    before = {t: store.read(t) for t in pipeline.STORED_TABLES}
    # Raw tables are append-only: their state before the replay is every row older than it.
    before.update({t: before[t].where(F.col("load_date") < ts_lit(replay_ts)) for t in pipeline.RAW_TABLES})
    pipeline.replay_all(store, landing_dir, replay_ts)
    store.refresh()
    after = {t: store.read(t) for t in pipeline.STORED_TABLES}
    return pipeline.changed_rows(before, after)


def vault_compaction(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Compact a vault after several loads, and count rows that the rewrite lost or gained (none).

    With an empty ``root`` the vault is first loaded, seven extracts to a commit.
    """
    from vaultflow.plans import pipeline

    store = pipeline.open_store(spark, _root(spark, root, "vault-compaction"))
    pipeline.load_landing(store, landing_dir, batches_per_commit=7)
    return pipeline.compact_vault(store)


def incremental_equivalence_check(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Build the vault extract by extract and in one go, in separate folders, and compare."""
    from vaultflow.plans import pipeline

    base = _root(spark, root, "vault-equivalence")
    inc = pipeline.open_store(spark, f"{base}/incremental")
    full = pipeline.open_store(spark, f"{base}/full")
    # The two builds share nothing, so they run side by side.
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=2) as pool:
        builds = [
            pool.submit(pipeline.load_landing, inc, landing_dir, 1),
            pool.submit(pipeline.full_refresh, full, landing_dir),
        ]
        for b in builds:
            b.result()
    tables = pipeline.STORED_TABLES
    diff = pipeline.compare_tables({t: inc.read(t) for t in tables}, {t: full.read(t) for t in tables})
    return diff.select(
        "table_name",
        F.col("only_left").alias("only_incremental"),
        F.col("only_right").alias("only_full"),
    )


def order_mart_as_of(spark: SparkSession, landing_dir: str, as_of: str = "2018-01-01 03:00:00") -> DataFrame:
    """The order mart as it stood after the extract of ``as_of`` (vault rows loaded by then)."""
    from datetime import datetime

    v = LandingVault(
        spark, landing_dir, reference_load_ts=REFERENCE_LOAD_TS, until=datetime.fromisoformat(as_of)
    )
    return v.table("pl_order_analytics").drop("pl_load_date")


def product_pairs_bought_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products bought together in at least two orders."""
    return analytics.product_pairs_bought_together(_vault(spark, landing_dir).table("link_order_item"))


def approx_seller_heavy_hitters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sellers with at least 1% of all order items."""
    from vaultflow.session import checkpoint_dir

    checkpoint_dir(spark)
    return analytics.approx_seller_heavy_hitters(_vault(spark, landing_dir).table("link_order_item"))


def landing_ingest_quarantine(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Set aside landing rows lacking a required key part; count them by table and reason.

    Quarantined rows (with table name, reason and all source columns) and
    passed rows are written under ``root``: ``quarantine/<table>`` and
    ``passed/<table>``.
    """
    from vaultflow.operators import quality

    out = _root(spark, root, "ingest")
    landing = _vault(spark, landing_dir).all_landing()
    for table, df in landing.items():
        passed, bad = quality.split_quarantine(df, table)
        bad.write.mode("errorifexists").parquet(f"{out}/quarantine/{table}")
        passed.write.mode("errorifexists").parquet(f"{out}/passed/{table}")
    return quality.quarantine_counts(landing)


def late_delivery_classifier(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Late-delivery probability for orders purchased from 2018-04-01, trained on earlier ones.

    The fitted model is saved under ``root`` for reuse.
    """
    from vaultflow.operators import ml

    v = _vault(spark, landing_dir)
    feats = ml.order_features(
        v.table("pl_order_analytics"),
        v.table("link_order_customer"),
        _latest_customers(v),
        v.table("link_order_item"),
    )
    return ml.late_delivery_scores(feats, model_path=f"{_root(spark, root, 'late-model')}/model-{os.urandom(4).hex()}")


def review_score_predictor(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Predicted review score of orders reviewed from 2018-04-01, trained on earlier reviews.

    Features are what is known when the review is written: delivery outcome
    and speed, basket, freight and the seller's earlier scores.
    """
    from vaultflow.operators import ml

    v = _vault(spark, landing_dir)
    feats = ml.review_features(
        v.table("pl_order_analytics"),
        v.table("link_order_item"),
        analytics.current_reviews(v.table("sat_order_review")),
    )
    return ml.review_score_predictions(feats, model_path=f"{_root(spark, root, 'review-model')}/model-{os.urandom(4).hex()}")


def vault_orphan_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Link rows whose parent hub row is missing, per link and parent."""
    from vaultflow.operators import quality

    v = _vault(spark, landing_dir)
    return quality.vault_orphan_keys({t: v.table(t) for t in ("link_order_customer", "link_order_item", "hub_order", "hub_customer", "hub_product", "hub_seller")})


def order_lead_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly purchase-to-approval, hand-off and transit hours."""
    return analytics.order_lead_times(_vault(spark, landing_dir).table("bv_order_status"))


def corrected_extract_backfill(
    spark: SparkSession, landing_dir: str, extract: str = "2018-01-01 03:00:00", root: str | None = None
) -> DataFrame:
    """Put the corrected copy of a faulty extract in its place, and report what changed per stored table.

    ``<table>_corrected`` in the landing folder is the complete copy of the extract for orders, items and payments.
    Rows sent by mistake go, and corrected ones count as if sent at first, so later extracts still supersede them.
    """
    from datetime import datetime

    from vaultflow.plans import pipeline

    store = pipeline.open_store(spark, _root(spark, root, "vault-backfill"))
    pipeline.full_refresh(store, landing_dir)
    corrected = _corrected(spark, landing_dir, ("shop_orders", "order_items", "order_payments"), extract)
    return pipeline.load_correction(store, landing_dir, corrected, datetime.fromisoformat(extract))


def vault_extract_rollback(
    spark: SparkSession, landing_dir: str, extract: str = "2018-01-01 03:00:00", root: str | None = None
) -> DataFrame:
    """Undo one extract after all were loaded, and count the rows that went or changed per stored table."""
    from datetime import datetime

    from vaultflow.plans import pipeline

    store = pipeline.open_store(spark, _root(spark, root, "vault-rollback"))
    pipeline.full_refresh(store, landing_dir)
    return pipeline.roll_back_extract(store, landing_dir, datetime.fromisoformat(extract))


def _corrected(spark: SparkSession, landing_dir: str, tables: tuple[str, ...], extract: str) -> dict[str, DataFrame]:
    """The corrected copies of a faulty extract, ``<table>_corrected`` in the landing folder, stamped as that extract."""
    return {
        t: spark.read.parquet(landing_path(landing_dir, f"{t}_corrected")).withColumn("extracted_at", ts_lit(extract))
        for t in tables
    }


def _written(df: DataFrame, folder: str, by: str | None = None) -> DataFrame:
    """Write a table, in one folder per value of ``by`` if given, and read it back."""
    df.write.mode("errorifexists").partitionBy(*[by] if by else []).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def sales_fact_as_sold(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Write the fact table of all order items with customer, product and seller as they were at the sale."""
    from vaultflow.operators import business, history

    v = _vault(spark, landing_dir)
    facts = history.sales_as_sold(
        v.packed("link_order_item"),
        v.packed("link_order_customer"),
        business.current_versions(v.packed("sat_order_item"), "order_item_hk"),
        v.packed("bv_order_status"),
        v.packed("sat_customer"),
        v.packed("sat_product"),
        v.packed("sat_seller"),
    )
    return _written(digests_as_text(facts), f"{_root(spark, root, 'sales')}/sales_fact_as_sold")


def link_end_dates(
    spark: SparkSession, landing_dir: str, extract: str = "2018-01-01 03:00:00", root: str | None = None
) -> DataFrame:
    """Write when each order-customer and order-item link held, with the corrected copy of ``extract`` in its place."""
    from vaultflow.operators import history
    from vaultflow.plans.model import RAW_SPECS

    v = _vault(spark, landing_dir)
    corrected = _corrected(spark, landing_dir, ("shop_orders", "order_items"), extract)
    periods = [
        history.link_periods(v.staged(feed), stage(corrected[feed], feed), extract, RAW_SPECS[f"link_{name}"], owner, name)
        for name, feed, owner in (
            ("order_customer", "shop_orders", ("order_id",)),
            ("order_item", "order_items", ("order_id", "order_item_id")),
        )
    ]
    return _written(periods[0].unionByName(periods[1]), f"{_root(spark, root, 'links')}/link_periods")


def order_mart_changes(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Write the order mart's changes, in one folder per extract, so that a consumer reads only the newest."""
    from vaultflow.operators import history

    v = _vault(spark, landing_dir)
    changes = history.order_mart_changes(*[v.table(t) for t in ("hub_order", "sat_order", "link_order_item", "sat_order_item")])
    return _written(changes, f"{_root(spark, root, 'changes')}/order_mart_changes", by="changed_at")


def payment_item_allocation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each order item's part of what was paid for its order."""
    from vaultflow.operators import allocation

    v = _vault(spark, landing_dir)
    return allocation.payment_item_allocation(v.table("link_order_item"), v.table("sat_order_item"), v.landing("order_payments"))


def address_cleansing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current customer and seller addresses with repaired zip prefixes and one city name per prefix."""
    from vaultflow.operators import addresses

    v = _vault(spark, landing_dir)
    parties = [v.table(t) for t in ("hub_customer", "sat_customer", "hub_seller", "sat_seller")]
    return addresses.cleansed_addresses(*parties, analytics.zip_centroids(v.landing("geolocation")))


def review_complaint_words(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The words of reviews, with how often reviews that contain them score low."""
    from vaultflow.operators import reviews

    return reviews.complaint_words(_vault(spark, landing_dir).table("sat_order_review"))


def active_persons_by_period(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Store a summary of the ordering persons of each month, and estimate their number for any span of months."""
    from vaultflow.operators import summaries

    v = _vault(spark, landing_dir)
    months = summaries.person_summaries(v.table("bv_order_status"), v.table("link_order_customer"), _latest_customers(v))
    return summaries.active_persons(_written(months, f"{_root(spark, root, 'persons')}/month_summaries"))


def extract_drift_report(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Summarise the numbers of extracts that ``root`` has no summary of, and compare each extract with the one before.

    Extracts summarised by an earlier call with the same ``root`` aren't read again.
    """
    from vaultflow.operators import summaries
    from vaultflow.sources.landing import extract_window
    from vaultflow.sources.store import read_or_empty

    folder = f"{_root(spark, root, 'drift')}/extract_summaries"
    shape = summaries.number_summaries(read_landing(spark, landing_dir, "products"), "products").schema
    done = dict(read_or_empty(spark, folder, shape).groupBy("table_name").agg(F.max("extracted_at")).collect())
    new = [
        summaries.number_summaries(extract_window(read_landing(spark, landing_dir, t), after=done.get(t)), t)
        for t in summaries.WATCHED
    ]
    reduce(DataFrame.unionByName, new).write.mode("append").parquet(folder)
    return summaries.extract_drift(spark.read.schema(shape).parquet(folder))
