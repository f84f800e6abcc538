"""Structured Streaming over landing feeds.

A feed arrives as files of landing rows (one or more per extract, extracts in
ascending order).  Each job reads them with the declared schema and handles
every micro-batch in ``foreachBatch``:

* raw-vault rows are appended with the same loaders as batch runs; the
  loaders anti-join the target's contents, so a micro-batch replayed after a
  restart appends nothing twice;
* maintained tables are upserted by key into a new snapshot named after the
  micro-batch id, and committed to the store's commit log last.

Progress is recorded durably in the query's checkpoint folder; together
with the idempotent writes this gives exactly-once results across restarts.
A row's ``load_date`` is its ``extracted_at``, never its arrival time, so the
final tables equal a batch build over the same rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultflow.functions.hashing import sha256_hex, trim_spaces
from vaultflow.operators import business
from vaultflow.operators.incremental import FLOOR, merge_upsert
from vaultflow.operators.quality import key_value_text, keys_present
from vaultflow.operators.staging import DEFAULT_SOURCE, stage
from vaultflow.plans.pipeline import append_unseen, stored_schemas
from vaultflow.sources.landing import ts_lit
from vaultflow.sources.schemas import FEED_KEYS, LANDING_SCHEMAS
from vaultflow.sources.store import TableStore, read_or_empty


def read_feed_stream(
    spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1
) -> DataFrame:
    """A streaming DataFrame of landing rows arriving as Parquet files in ``folder``."""
    return (
        spark.readStream.schema(LANDING_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def order_status_handler(store: TableStore, record_source: str = DEFAULT_SOURCE):
    """foreachBatch handler: append hub_order and sat_order rows, upsert bv_order_status."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage(batch, "shop_orders", None, record_source)
        staged = staged.persist()
        last = staged.agg(F.max("load_date")).first()[0]
        if last is None:
            # An empty micro-batch: nothing to append, upsert or commit.
            staged.unpersist()
            return
        for name in ("hub_order", "sat_order"):
            append_unseen(store, name, staged)
        keys = staged.where(F.col("order_id").isNotNull()).select(
            sha256_hex(trim_spaces("order_id")).alias("order_hk")
        ).distinct()
        fresh = business.bv_order_status(store.read("hub_order"), store.read("sat_order"), keys)
        version = store.write_upsert("bv_order_status", fresh)
        store.commit(batch_id + 1, last, {"bv_order_status": version}, _now())
        staged.unpersist()

    return handle


def run_order_status_stream(
    stream: DataFrame, store: TableStore, checkpoint: str, record_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Process every available order version; return the maintained bv_order_status."""
    _run(stream, order_status_handler(store, record_source), checkpoint, "order_status")
    store.refresh()
    return store.read("bv_order_status")


def item_satellite_handler(store: TableStore, record_source: str = DEFAULT_SOURCE):
    """foreachBatch handler: append link_order_item and sat_order_item rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage(batch, "order_items", None, record_source).persist()
        for name in ("link_order_item", "sat_order_item"):
            append_unseen(store, name, staged)
        staged.unpersist()

    return handle


def run_item_satellite_stream(
    stream: DataFrame, store: TableStore, checkpoint: str, record_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Process every available item row; return the stored order-item satellite."""
    _run(stream, item_satellite_handler(store, record_source), checkpoint, "item_satellite")
    return store.read("sat_order_item")


# ---------------------------------------------------------------------------
# Overdue orders

OVERDUE = "overdue_orders"
_OVERDUE_COLUMNS = (
    "order_hk string, order_id string, first_overdue_at timestamp_ntz, estimated_delivery timestamp_ntz, "
    "resolved_at timestamp_ntz, due timestamp_ntz"
)


def open_alert_store(spark: SparkSession, root: str) -> TableStore:
    """A vault store that also keeps one row per order in ``overdue_orders``."""
    return TableStore(spark, root, stored_schemas(spark) | {OVERDUE: StructType.fromDDL(_OVERDUE_COLUMNS)}, {OVERDUE: "order_hk"})


class OverdueAlerts:
    """foreachBatch handler that raises an alert when an order is past its estimate and still under way.

    An order can become overdue without a new row.  So each order under way keeps its estimate as ``due``, which works
    as a timer: once a complete extract is later than it, the order is judged again.  Only orders with new rows or a
    passed timer are touched, and their rows are committed together with the extract they were judged at.

    An extract may be split over micro-batches, so it is complete once a later one has arrived.
    """

    def __init__(self, store: TableStore, record_source: str = DEFAULT_SOURCE):
        self.store = store
        self.record_source = record_source
        self.extracts_path = f"{store.root}/extracts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        staged = stage(batch, "shop_orders", None, self.record_source).persist()
        for name in ("hub_order", "sat_order"):
            append_unseen(self.store, name, staged)
        # Extracts without a usable row count too.  There is one value per extract.
        staged.select("load_date").distinct().coalesce(1).write.mode("append").parquet(self.extracts_path)
        staged.unpersist()
        complete = self.extracts()[:-1]
        seq, mark = self.store.commit_state()
        if complete and (mark is None or complete[-1] > mark):
            version = self.store.write_upsert(OVERDUE, self.judged(complete))
            self.store.commit(seq + 1, complete[-1], {OVERDUE: version}, _now())

    def extracts(self) -> list[datetime]:
        """The extracts that have arrived, ascending; the last one may still be arriving."""
        seen = read_or_empty(self.store.spark, self.extracts_path, "load_date timestamp_ntz")
        return [at for (at,) in seen.where("load_date IS NOT NULL").distinct().orderBy("load_date").collect()]

    def judged(self, extracts: list[datetime]) -> DataFrame:
        """New rows of ``overdue_orders`` as of the last of ``extracts``."""
        until, mark = extracts[-1], self.store.commit_state()[1] or FLOOR
        known = self.store.read("sat_order").where(F.col("load_date") <= ts_lit(until))
        passed = self.store.read(OVERDUE).where(F.col("due") < ts_lit(until)).select("order_hk")
        touched = known.where(F.col("load_date") > ts_lit(mark)).select("order_hk").unionByName(passed).distinct()
        return business.overdue_orders(self.store.read("hub_order"), known, extracts, touched)

    def current(self) -> DataFrame:
        """All alerts, with those of the newest extract as far as it has arrived."""
        alerts, extracts = self.store.read(OVERDUE), self.extracts()
        if extracts:
            alerts = merge_upsert(alerts, self.judged(extracts), "order_hk", validate=False)
        return alerts.where("first_overdue_at IS NOT NULL").drop("due")


def run_overdue_stream(
    stream: DataFrame, store: TableStore, checkpoint: str, record_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Process every available order version; return one row per order that was ever overdue."""
    alerts = OverdueAlerts(store, record_source)
    _run(stream, alerts, checkpoint, OVERDUE)
    store.refresh()
    return alerts.current()


# ---------------------------------------------------------------------------
# Extract monitor


def monitor_handler(spark: SparkSession, root: str, table: str):
    """foreachBatch handler keeping first-seen keys, row fingerprints and row counts.

    State lives in three append-only tables under ``root``: ``keys`` (key and
    the extract that first carried it), ``rows`` (a fingerprint of all
    columns but ``extracted_at``, and its first extract) and ``counts``
    (rows per extract and micro-batch).  An extract is complete once a later
    extract has been seen; its report row is then appended to ``report``
    exactly once.
    """
    keys_path, rows_path = f"{root}/keys", f"{root}/rows"
    counts_path, report_path = f"{root}/counts", f"{root}/report"
    key_parts = FEED_KEYS[table]
    report_schema = "table_name string, extracted_at timestamp_ntz, rows bigint, new_keys bigint, repeat_rows bigint"
    content = [c for c in LANDING_SCHEMAS[table].fieldNames() if c != "extracted_at"]

    def read(path: str, schema: str) -> DataFrame:
        return read_or_empty(spark, path, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        keyed = batch.where(keys_present(key_parts))
        new_keys = (
            keyed.groupBy(key_value_text(batch, key_parts).alias("key_value"))
            .agg(F.min("extracted_at").alias("first_seen"))
            .join(read(keys_path, "key_value string, first_seen timestamp_ntz"), "key_value", "left_anti")
        )
        new_keys.write.mode("append").parquet(keys_path)
        # Two independent 64-bit hashes of the columns as stored; nulls are told apart by their own flags.
        values = [*content, *[F.col(c).isNull() for c in content]]
        fingerprint = F.concat_ws("-", F.xxhash64(*values).cast("string"), F.xxhash64(F.lit(1), *values).cast("string"))
        new_rows = (
            keyed.groupBy(fingerprint.alias("fp"))
            .agg(F.min("extracted_at").alias("first_seen"))
            .join(read(rows_path, "fp string, first_seen timestamp_ntz"), "fp", "left_anti")
        )
        new_rows.write.mode("append").parquet(rows_path)
        batch.groupBy("extracted_at").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(keys_present(key_parts)).alias("keyed_rows")
        ).withColumn(
            "batch_id", F.lit(batch_id)
        ).write.mode("append").parquet(counts_path)
        batch.unpersist()
        store_complete()

    def report(per_extract: DataFrame) -> DataFrame:
        """The report rows of the extracts in ``per_extract``."""

        def new_in(path: str, column: str, out: str) -> DataFrame:
            first = read(path, f"{column} string, first_seen timestamp_ntz")
            return first.groupBy(F.col("first_seen").alias("extracted_at")).agg(F.count(F.lit(1)).alias(out))

        return (
            per_extract.join(new_in(keys_path, "key_value", "new_keys"), "extracted_at", "left")
            .join(new_in(rows_path, "fp", "new_rows"), "extracted_at", "left")
            .select(
                F.lit(table).alias("table_name"),
                "extracted_at",
                F.col("rows").cast("bigint").alias("rows"),
                F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
                (F.col("keyed_rows") - F.coalesce("new_rows", F.lit(0))).cast("bigint").alias("repeat_rows"),
            )
        )

    def open_extracts() -> DataFrame:
        """Row counts of the extracts that the stored report lacks."""
        counts = read(counts_path, "extracted_at timestamp_ntz, rows bigint, keyed_rows bigint, batch_id bigint")
        # A replayed micro-batch may have written its counts twice: keep one per batch id.
        return (
            counts.dropDuplicates(["extracted_at", "batch_id"])
            .join(read(report_path, report_schema).select("extracted_at"), "extracted_at", "left_anti")
            .groupBy("extracted_at")
            .agg(F.sum("rows").alias("rows"), F.sum("keyed_rows").alias("keyed_rows"))
        )

    def store_complete() -> None:
        waiting = open_extracts()
        latest = waiting.agg(F.max("extracted_at")).first()[0]
        if latest is not None:
            report(waiting.where(F.col("extracted_at") < F.lit(latest))).write.mode("append").parquet(report_path)

    def current() -> DataFrame:
        """The stored report, and the newest extract as far as it has arrived."""
        return read(report_path, report_schema).unionByName(report(open_extracts()))

    handle.current = current
    return handle


def run_extract_monitor(
    spark: SparkSession, stream: DataFrame, table: str, root: str, checkpoint: str
) -> DataFrame:
    """Monitor one feed's stream to its end; return one report row per extract."""
    handler = monitor_handler(spark, root, table)
    _run(stream, handler, checkpoint, f"monitor_{table}")
    return handler.current()
