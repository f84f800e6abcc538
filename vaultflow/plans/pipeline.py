"""Stored vault runs: incremental batches, full refresh, replay checks.

A *batch* is one or more landing extracts loaded together.  Each batch:

1. rejects a load time older than the last committed batch (rows of a batch
   that stopped before its commit don't count, so it can be loaded again);
2. appends unseen keys and versions to the 13 raw-vault tables (the loaders
   anti-join against each target's own contents, so a re-run appends
   nothing twice);
3. rebuilds, for every business-vault table and mart, only the keys touched
   at or since the last committed load time - each over all of its current rows, so totals
   stay lifetime totals - and writes just their rows; a table none of whose raw
   inputs gained a row keeps its current version;
4. commits all new versions with one append to the commit log.

Because every step is idempotent and the commit comes last, a run that stops
anywhere can be restarted: it resumes at the first batch not committed.

Tables are written in four layers; those of one layer only read earlier ones,
so driver threads submit them together and Spark runs their jobs side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultflow.functions.hashing import digests_as_bytes, digests_as_text, fingerprint, hash_key
from vaultflow.operators import business, marts
from vaultflow.operators.incremental import FLOOR, DuplicateKeyError, check_merge_keys
from vaultflow.operators.staging import DEFAULT_SOURCE, stage
from vaultflow.plans.model import (
    DERIVED_KEYS,
    RAW_SPECS,
    RAW_TABLES,
    STORED_TABLES,
    build_derived,
    load_raw_table,
)
from vaultflow.operators.vault import SatSpec, hash_key_expr, load_satellite, unseen
from vaultflow.sources.landing import extract_batches, extract_window, read_landing, ts_lit
from vaultflow.sources.schemas import FEEDS, LANDING_SCHEMAS, LANDING_TABLES
from vaultflow.sources.store import TableStore, evened

#: Landing tables without extracts; staged once, with the first batch.
LOOKUP_TABLES = tuple(t for t in LANDING_TABLES if t not in FEEDS)
#: Seller satellite that also stores returns to an earlier address.
SELLER_VERSIONS = "sat_seller_versions"


def stored_schemas(spark: SparkSession) -> dict[str, StructType]:
    """Schemas of the 22 stored tables, derived from the loaders' own output."""
    empty = {t: stage(spark.createDataFrame([], LANDING_SCHEMAS[t]), t, None if t in FEEDS else FLOOR) for t in LANDING_TABLES}
    raw = {name: load_raw_table(name, empty[RAW_SPECS[name].source]) for name in RAW_TABLES}
    derived = build_derived(raw, run_ts=FLOOR)
    lookups = {t: empty[t] for t in LOOKUP_TABLES}
    schemas = {name: df.schema for name, df in (raw | derived | lookups).items()}
    return schemas | {SELLER_VERSIONS: schemas["sat_seller"]}


def open_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, stored_schemas(spark), DERIVED_KEYS)


def high_water_marks(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, high_water_mark): greatest load_date per table, 1900-01-01 if empty."""
    parts = [
        df.agg(F.max("load_date").alias("m")).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("m"), ts_lit(FLOOR)).alias("high_water_mark"),
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def _run_layer(tasks: Sequence[Callable[[], object]], threads: int) -> None:
    """Run the tasks of one layer from ``threads`` driver threads and wait for all."""
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()


def append_unseen(store: TableStore, name: str, staged: DataFrame, compare: str = "history", whole: bool = False) -> None:
    """Append a raw table's unseen keys or versions.

    Where Spark knows ``staged`` to be small, its keys are sent to the stored ones, which then stay where they are.
    ``whole`` is for a batch about as large as the table.
    """
    stored = store.read(name)
    if compare == "latest" and isinstance(RAW_SPECS[name], SatSpec):
        rows = load_raw_table(name, staged, stored, compare)
    elif store.load_folders(name):
        rows = digests_as_text(unseen(digests_as_bytes(load_raw_table(name, staged)), digests_as_bytes(stored), raw_key(name), whole))
    else:
        rows = load_raw_table(name, staged)
    store.append_raw(name, rows)


def _kept(frames: dict[str, DataFrame], threads: int) -> dict[str, DataFrame]:
    """The frames that have rows, each read once and kept, so that Spark knows their sizes."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        kept = {name: df.persist() for name, df in frames.items()}
        counts = dict(zip(kept, pool.map(DataFrame.count, kept.values()), strict=True))
    for name in [name for name, rows in counts.items() if not rows]:
        kept.pop(name).unpersist()
    return kept


@dataclass
class BatchResult:
    seq: int
    first_load: datetime
    last_load: datetime
    versions: dict[str, str] = field(default_factory=dict)


class VaultRun:
    """Loads staged batches into a :class:`TableStore`."""

    def __init__(
        self,
        store: TableStore,
        record_source: str = DEFAULT_SOURCE,
        threads: int = 8,
        run_ts: datetime | None = None,
        validate: bool = True,
        compare: str = "history",
    ):
        self.validate = validate
        self.compare = compare
        self.store = store
        self.spark = store.spark
        self.record_source = record_source
        self.threads = threads
        self.run_ts = run_ts

    def load(self, staged: dict[str, DataFrame], first_load: datetime, last_load: datetime, whole: bool = False) -> BatchResult:
        """Load staged feeds whose load dates lie in ``[first_load, last_load]``.

        ``whole`` says that they hold about as much as the vault.
        """
        mark = self.store.commit_state()[1]
        if mark and first_load < mark:
            raise ValueError(f"load time {first_load} is older than the last committed batch {mark}")
        self.append(staged, keep=mark is not None and not whole, whole=whole)
        return self.publish(first_load, last_load, {t: staged[t] for t in LOOKUP_TABLES if t in staged})

    def append(self, staged: dict[str, DataFrame], keep: bool = True, whole: bool = False) -> None:
        """Append a batch's unseen rows to the raw tables.

        With ``keep`` each feed is read once and held meanwhile; a first load, which is all rows, isn't worth it.
        """
        feeds = {t: df for t, df in staged.items() if t in FEEDS}
        feeds = _kept(feeds, self.threads) if keep else feeds
        names = [name for name in RAW_TABLES if RAW_SPECS[name].source in feeds]
        _run_layer(
            [partial(append_unseen, self.store, name, feeds[RAW_SPECS[name].source], self.compare, whole) for name in names],
            self.threads,
        )
        if keep:
            for df in feeds.values():
                df.unpersist()

    def publish(
        self, first_load: datetime, last_load: datetime, lookups: dict[str, DataFrame] | None = None
    ) -> BatchResult:
        """Bring the derived tables up to the raw rows loaded until ``last_load``, and commit them."""
        store = self.store
        # Every commit brings all tables up to its batch, so its load time is the mark of them all.
        done, mark = store.commit_state()
        seq, mark = done + 1, mark or FLOOR
        versions = {name: store.write_snapshot(name, df) for name, df in (lookups or {}).items()}

        # Derived tables show the vault as of this batch.  Later rows may be there already.
        raw = {name: digests_as_bytes(store.read(name).where(F.col("load_date") <= ts_lit(last_load))) for name in RAW_TABLES}
        # Touched keys come from raw rows loaded since the mark: only these carry the time they were loaded.  Derived
        # rows carry business dates, which a late-arriving parent can leave behind the mark.  Rows at the mark itself
        # are in the derived tables already, unless this batch has the same load time.
        again = first_load == mark
        loads = {name: store.read_loads(name, mark, last_load, inclusive=again) for name in RAW_TABLES}
        new = {name: None if df is None else digests_as_bytes(df) for name, df in loads.items()}
        current: dict[str, DataFrame] = {}
        run_ts = self.run_ts or _now()
        changes = None
        if new["sat_order_item"] is not None and seq > 1:
            changes = business.item_changes(raw["link_order_item"], raw["sat_order_item"], new["sat_order_item"], mark)
            changes = changes.persist()
            recount = changes.agg(F.coalesce(F.bool_or(business.needs_recount()), F.lit(False))).first()[0] or again

        rollups = None
        if not all(store.layers(name) for name in business.ITEM_ROLLUPS.values()):
            rollups = business.item_rollups(raw["link_order_item"], raw["sat_order_item"]).persist()
            rollups.count()  # so that the tables made from it don't wait for each other

        def keys(column: str, *frames: DataFrame | None) -> DataFrame | None:
            """The distinct keys in the frames that exist; None without any."""
            found = [df.select(column).where(F.col(column).isNotNull()) for df in frames if df is not None]
            return reduce(DataFrame.unionByName, found).distinct() if found else None

        def upsert(name: str, touched: DataFrame | None, build: Callable[[DataFrame | None], DataFrame]) -> None:
            first_build = not store.layers(name)
            if touched is None and not first_build:
                current[name] = digests_as_bytes(store.read(name))
                return
            # A table never committed is built in full.  Touched keys that now build no row keep their old one: the
            # vault is insert-only, so an entity never disappears from a derived table.
            versions[name] = store.write_upsert(name, digests_as_text(build(None if first_build else touched)))
            current[name] = digests_as_bytes(store.read_with(name, versions[name]))

        def rollup(name: str, group: str) -> None:
            def build(touched: DataFrame | None) -> DataFrame:
                if touched is None:
                    return business.rollup_by(rollups, group)
                if again:
                    return business.item_rollup(raw["link_order_item"], raw["sat_order_item"], group, touched)
                shifted = business.shifted_rollup(digests_as_bytes(store.read(name)), changes, group)
                if not recount:
                    return shifted
                whole = changes.where(business.needs_recount())
                return shifted.unionByName(
                    business.item_rollup(raw["link_order_item"], raw["sat_order_item"], group, whole)
                )

            upsert(name, keys(group, changes), build)

        def linked(orders: DataFrame | None) -> DataFrame | None:
            return None if orders is None else raw["link_order_customer"].join(orders, "order_hk", "left_semi")

        status_keys = keys("order_hk", new["sat_order"], new["hub_order"])
        order_keys = keys("order_hk", status_keys, changes)
        customer_keys = keys("customer_hk", new["link_order_customer"], linked(order_keys))
        layers = [
            [
                lambda: upsert(
                    "bv_order_status",
                    status_keys,
                    lambda k: business.bv_order_status(raw["hub_order"], raw["sat_order"], k),
                ),
                lambda: rollup("bv_order_metrics", "order_hk"),
                lambda: rollup("bv_product_metrics", "product_hk"),
                lambda: rollup("bv_seller_metrics", "seller_hk"),
            ],
            [
                lambda: upsert(
                    "bv_customer_metrics",
                    customer_keys,
                    lambda k: business.bv_customer_metrics(
                        raw["link_order_customer"], current["bv_order_status"], current["bv_order_metrics"], k
                    ),
                ),
                lambda: upsert(
                    "pl_order_analytics",
                    order_keys,
                    lambda k: marts.pl_order_analytics(
                        current["bv_order_status"], current["bv_order_metrics"], run_ts, k
                    ),
                ),
                lambda: upsert(
                    "pl_product_analytics",
                    keys("product_hk", changes, new["hub_product"], new["sat_product"]),
                    lambda k: marts.pl_product_analytics(
                        current["bv_product_metrics"], raw["hub_product"], raw["sat_product"], run_ts, k
                    ),
                ),
                lambda: upsert(
                    "pl_seller_analytics",
                    keys("seller_hk", changes, new["hub_seller"], new["sat_seller"]),
                    lambda k: marts.pl_seller_analytics(
                        current["bv_seller_metrics"], raw["hub_seller"], raw["sat_seller"], run_ts, k
                    ),
                ),
            ],
            [
                lambda: upsert(
                    "pl_customer_analytics",
                    keys("customer_hk", customer_keys, new["hub_customer"]),
                    lambda k: marts.pl_customer_analytics(
                        current["bv_customer_metrics"], raw["hub_customer"], run_ts, k
                    ),
                ),
            ],
        ]
        for layer in layers:
            _run_layer(layer, self.threads)
            if rollups is not None:
                rollups.unpersist()
        if changes is not None:
            changes.unpersist()
        if self.validate:
            self._check_keys({name: version for name, version in versions.items() if name in DERIVED_KEYS})
        store.commit(seq, last_load, versions, _now())
        return BatchResult(seq, first_load, last_load, versions)

    def _check_keys(self, versions: dict[str, str]) -> None:
        """Refuse to commit rows with a NULL or repeated key, since merging them would lose or double a row."""
        written = [
            self.spark.read.schema(self.store.schemas[name])
            .parquet(self.store.derived_path(name, version))
            .select(F.lit(name).alias("table_name"), F.col(DERIVED_KEYS[name]).alias("key"))
            for name, version in versions.items()
        ]
        if not written:
            return
        keys = reduce(DataFrame.unionByName, written)
        try:  # 64 bits of each key clear nearly every batch
            check_merge_keys(keys.select(F.when(F.col("key").isNotNull(), F.xxhash64("table_name", "key")).alias("hash")), "hash")
        except DuplicateKeyError:
            check_merge_keys(keys, ["table_name", "key"])


# ---------------------------------------------------------------------------
# Landing-driven runs


def _stage_extracts(
    spark: SparkSession,
    landing_dir: str,
    after: datetime | None,
    until: datetime | None,
    record_source: str,
) -> dict[str, DataFrame]:
    """The seven feeds' rows with extracts in ``(after, until]``, staged as a replay."""
    out = {}
    for t in FEEDS:
        df = read_landing(spark, landing_dir, t)
        cond: Column = F.col("extracted_at").isNotNull()
        if after is not None:
            cond = cond & (F.col("extracted_at") > ts_lit(after))
        if until is not None:
            cond = cond & (F.col("extracted_at") <= ts_lit(until))
        out[t] = stage(df.where(cond), t, None, record_source)
    return out


def pending_batches(store: TableStore, landing_dir: str) -> list[datetime]:
    """Landing extracts not yet committed to the store, ascending."""
    spark = store.spark
    landing = {t: read_landing(spark, landing_dir, t) for t in FEEDS}
    done = store.committed_batches()
    last = done[-1] if done else None
    return [b for b in extract_batches(landing) if last is None or b > last]


def load_landing(
    store: TableStore,
    landing_dir: str,
    batches_per_commit: int | None = 1,
    record_source: str = DEFAULT_SOURCE,
    threads: int = 8,
    on_batch: Callable[[BatchResult], None] | None = None,
    until: datetime | None = None,
) -> list[BatchResult]:
    """Load every pending landing extract in ascending order.

    ``batches_per_commit=1`` commits each extract separately (the
    incremental schedule); ``None`` loads everything pending as one commit
    (a fast rebuild).  Both leave the same rows, apart from ``pl_load_date``.
    ``until`` stops after that extract.
    """
    spark = store.spark
    pending = [b for b in pending_batches(store, landing_dir) if until is None or b <= until]
    if not pending:
        return []
    size = batches_per_commit or len(pending)
    done = store.committed_batches()
    prev = done[-1] if done else None
    runner = VaultRun(store, record_source, threads)
    chunks = [pending[i : i + size] for i in range(0, len(pending), size)]
    starts = [prev, *[chunk[-1] for chunk in chunks]]
    results = []

    def append(i: int) -> None:
        runner.append(_stage_extracts(spark, landing_dir, starts[i], chunks[i][-1], record_source), keep=starts[i] is not None)

    # Derived tables only read raw rows up to their batch, so the next batch's raw rows are appended meanwhile.
    with ThreadPoolExecutor(max_workers=1) as ahead:
        appended = ahead.submit(append, 0)
        for i, chunk in enumerate(chunks):
            appended.result()
            if i + 1 < len(chunks):
                appended = ahead.submit(append, i + 1)
            first = starts[i] is None
            lookups = {t: stage(read_landing(spark, landing_dir, t), t, chunk[0], record_source) for t in LOOKUP_TABLES if first}
            result = runner.publish(chunk[0], chunk[-1], lookups)
            results.append(result)
            if on_batch:
                on_batch(result)
    return results


def full_refresh(store: TableStore, landing_dir: str, threads: int = 8) -> list[BatchResult]:
    """Build every stored table from an empty store, all pending extracts in one commit."""
    return load_landing(store, landing_dir, batches_per_commit=None, threads=threads)


def row_counts(store: TableStore, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count")
        )
        for t in tables
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def rows_appended_per_batch(store: TableStore, batches: Sequence[datetime]) -> DataFrame:
    """(extracted_at, table_name, rows_appended) for every batch and raw-vault table."""
    spark = store.spark
    # One row per (batch, raw table): a few hundred rows, built from the batch list.
    grid = spark.createDataFrame(
        [(b, t) for b in batches for t in RAW_TABLES], "extracted_at timestamp_ntz, table_name string"
    )
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [
            store.read(t)
            .groupBy(F.col("load_date").alias("extracted_at"))
            .agg(F.count(F.lit(1)).alias("rows_appended"))
            .withColumn("table_name", F.lit(t))
            for t in RAW_TABLES
        ],
    )
    return (
        grid.join(counts, ["extracted_at", "table_name"], "left")
        .select(
            "extracted_at",
            "table_name",
            F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"),
        )
    )


def table_differences(
    before: dict[str, DataFrame],
    after: dict[str, DataFrame],
    keys: dict[str, list[str]] | None = None,
    ignore: Sequence[str] = ("pl_load_date",),
) -> DataFrame:
    """What differs between two states of tables, on all but the ``ignore`` columns.  One row per ``table_name``:

    * ``row_count``: rows after;
    * ``lost`` and ``gained``: rows before without an equal one after, and the reverse, counting repeats;
    * ``removed``: rows before whose key has no row after;
    * ``changed``: rows before and after with the same key that differ.

    Sums over the fingerprints of all rows tell which load dates of a table are equal, so only rows of the others are
    moved, as fingerprints too.  Without ``keys`` a row is its own key.  Where tables have load dates, a key is expected
    at one of them only, as in all stored tables.
    """
    rows, totals = {}, []
    for name in after:
        columns = [c for c in after[name].columns if c not in ignore]
        both = before[name].select(*columns, F.lit(-1).alias("_side")).unionByName(
            after[name].select(*columns, F.lit(1).alias("_side"))
        )
        row = fingerprint(columns)
        known = reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys[name]]) if keys else None
        key = F.when(known, fingerprint(keys[name])) if keys else row
        loaded = (F.col("load_date") if "load_date" in columns else ts_lit(FLOOR)).alias("loaded")
        rows[name] = both.select(key.alias("key"), row.alias("row"), "_side", loaded)
        halves = [half for c in ("row.a", "row.b") for half in (F.shiftrightunsigned(c, 32), F.col(c).bitwiseAND(0xFFFFFFFF))]
        moved = [F.coalesce(F.sum(F.col("_side") * half), F.lit(0)) != 0 for half in (F.lit(1), *halves)]
        totals.append(
            rows[name].groupBy("loaded").agg(
                F.count_if(F.col("_side") == 1).alias("row_count"), reduce(lambda x, y: x | y, moved).alias("differs")
            ).select(F.lit(name).alias("table_name"), "*")
        )
    found = reduce(DataFrame.unionByName, totals).collect()  # one row per table and load date
    differing = {name: [r.loaded for r in found if r.table_name == name and r.differs] for name in after}
    alike = {name: sum(r.row_count for r in found if r.table_name == name and not r.differs) for name in after}
    counts = ("row_count", "lost", "gained", "removed", "changed")
    shape = "table_name string, " + ", ".join(f"{c} bigint" for c in counts)
    same = [(name, alike[name], 0, 0, 0, 0) for name in after if not differing[name]]
    parts = [after[next(iter(after))].sparkSession.createDataFrame(same, shape)]
    old, new = F.count_if(F.col("_side") == -1), F.count_if(F.col("_side") == 1)
    for name in [name for name in after if differing[name]]:
        here = reduce(lambda x, y: x | y, [F.col("loaded").eqNullSafe(F.lit(None) if at is None else ts_lit(at)) for at in differing[name]])
        moving = rows[name].where(here).drop("loaded")
        # With real keys, which hardly repeat, one shuffle by key serves both groupings.
        dealt = moving.repartition("key") if keys else moving
        pairs = dealt.groupBy("key", "row").agg(old.alias("old"), new.alias("new")).groupBy("key").agg(
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
            F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("lost"),
            F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("gained"),
            F.sum(F.col("old") * F.col("new")).alias("equal"),
        )
        keyed = F.col("key").isNotNull()
        sums = (
            F.col("new"),
            F.col("lost"),
            F.col("gained"),
            F.when(~keyed | (F.col("new") == 0), F.col("old")),
            F.when(keyed, F.col("old") * F.col("new") - F.col("equal")),
        )
        parts.append(
            pairs.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(c) for x, c in zip(sums, counts, strict=True)])
            .withColumn("row_count", F.col("row_count") + alike[name])
            .select(F.lit(name).alias("table_name"), *counts)
        )
    return reduce(DataFrame.unionByName, parts)


def compare_tables(
    left: dict[str, DataFrame], right: dict[str, DataFrame], ignore: Sequence[str] = ("pl_load_date",)
) -> DataFrame:
    """(table_name, only_left, only_right): multiset differences on all but ``ignore`` columns."""
    found = table_differences(left, right, ignore=ignore)
    return found.select("table_name", F.col("lost").alias("only_left"), F.col("gained").alias("only_right"))


def raw_key(name: str) -> list[str]:
    """The columns by which a raw table knows a row that it has seen."""
    return [RAW_SPECS[name].hk, *(["hashdiff"] if isinstance(RAW_SPECS[name], SatSpec) else [])]


def _row_key(name: str) -> list[str]:
    """The columns that identify a row of a stored table."""
    if name in DERIVED_KEYS:
        return [DERIVED_KEYS[name]]
    hk = RAW_SPECS[name].hk
    return [hk, "hashdiff", "load_date"] if name.startswith("sat_") else [hk]


def changed_rows(
    before: dict[str, DataFrame], after: dict[str, DataFrame], ignore: Sequence[str] = ("pl_load_date",)
) -> DataFrame:
    """(table_name, rows_added, rows_changed) between two states of the stored tables.

    ``rows_added`` are rows present after but not before; ``rows_changed``
    are keys whose row differs in a kept column.  A satellite row is identified
    by hash key, hashdiff and load date, a hub or link row by its hash key.
    """
    found = table_differences(before, after, {name: _row_key(name) for name in after}, ignore)
    return found.select("table_name", F.col("gained").alias("rows_added"), F.col("changed").alias("rows_changed"))


def replay_all(
    store: TableStore, landing_dir: str, load_ts: datetime, record_source: str = DEFAULT_SOURCE
) -> BatchResult:
    """Reload every landing row of the seven feeds as one batch stamped ``load_ts``."""
    spark = store.spark
    staged = {
        t: stage(read_landing(spark, landing_dir, t), t, load_ts, record_source) for t in FEEDS
    }
    return VaultRun(store, record_source).load(staged, load_ts, load_ts, whole=True)


def replace_extract(
    store: TableStore,
    landing_dir: str,
    extract_ts: datetime,
    corrected: dict[str, DataFrame],
    record_source: str = DEFAULT_SOURCE,
) -> None:
    """Make the stored tables what they would be had the extract ``extract_ts`` held other rows.

    ``corrected`` maps each feed to replace to its rows for that extract; an empty frame takes the extract's rows
    away.  Only keys that the old or the new rows name can change: raw rows that the extract brought are derived again
    from later landing extracts, and all other rows stay.  So do derived rows of other orders and customers; products and
    sellers are summed again.  Every table is written beside its current version, and one commit switches to all of
    them, so a stop midway changes nothing.  Repeating the call changes no row.
    """
    seq, last = store.commit_state()
    faulty = F.col("extracted_at") == ts_lit(extract_ts)
    replaced, later, given = {}, {}, {}
    for table, rows in corrected.items():
        sent = read_landing(store.spark, landing_dir, table)
        rows = rows.select(*sent.columns)
        replaced[table] = stage(sent.where(faulty).unionByName(rows), table, None, record_source)
        later[table] = stage(extract_window(sent, after=extract_ts, until=last), table, None, record_source)
        given[table] = None if rows.isEmpty() else stage(rows, table, None, record_source)

    def rewrite(name: str) -> tuple[str, str]:
        """Store a raw table anew.  Rows that other extracts brought are copied and not moved.

        A row carries the first load of its key or version.  So only rows that this extract brought can go or come from a
        later extract instead, and only rows of later extracts can turn out to have been in the corrected one.
        """
        spec, key, stored = RAW_SPECS[name], raw_key(name), digests_as_bytes(store.read(name))
        here, half = F.col("load_date") == ts_lit(extract_ts), lambda digest: F.substring(digest, 1, 16).alias("_half")
        kept = stored.where(~here)
        brought = stored.where(here).select(half(spec.hk)).distinct().persist()
        brought.count()  # Spark then knows how few keys these are, and leaves the later rows where they are
        rows = later[spec.source].join(brought, half(F.unhex(hash_key_expr(spec))) == F.col("_half"), "left_semi")
        new = given[spec.source]
        loaded = digests_as_bytes(load_raw_table(name, rows if new is None else rows.unionByName(new))).persist()
        loaded.count()
        if new is not None:
            after = F.col("load_date") > ts_lit(extract_ts)
            kept = kept.where(~after).unionByName(unseen(kept.where(after), loaded.where(here), key, whole=True))
        fresh = evened(digests_as_text(unseen(loaded, kept, key)), F.col("load_date"))
        version = store.write_compacted(name, digests_as_text(kept).unionByName(fresh))
        brought.unpersist()
        loaded.unpersist()
        return name, version

    with ThreadPoolExecutor(max_workers=4) as pool:
        versions = dict(pool.map(rewrite, [name for name in RAW_TABLES if RAW_SPECS[name].source in corrected]))
    links = digests_as_bytes(store.read("link_order_customer"))
    raw = {name: store.read_compacted(name, versions[name]) if name in versions else store.read(name) for name in RAW_TABLES}
    raw = {name: digests_as_bytes(df) for name, df in raw.items()}

    def named(column: str, *feeds: str) -> list[DataFrame]:
        """The hash keys of the business keys that old and new rows of ``feeds`` name."""
        keys = F.unhex(hash_key(column)).alias(column.replace("_id", "_hk"))
        return [replaced[t].where(F.col(column).isNotNull()).select(keys) for t in feeds if t in replaced]

    def distinct(frames: list[DataFrame]) -> DataFrame:
        found = reduce(DataFrame.unionByName, frames).distinct().persist()
        found.count()
        return found

    none = links.select("order_hk").limit(0)
    orders = distinct([none, *named("order_id", "shop_orders", "order_items")])
    bought = links.unionByName(raw["link_order_customer"]).join(orders, "order_hk", "left_semi").select("customer_hk")
    customers = distinct([bought, *named("customer_id", "shop_orders", "customers")])
    rollups = business.item_rollups(raw["link_order_item"], raw["sat_order_item"]).persist()
    run_ts = _now()

    def keep(name: str, rows: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """Store a derived table: ``rows``, and the current rows of all keys but the ``touched`` ones."""
        if touched is not None:
            rows = digests_as_bytes(store.read(name)).join(touched, DERIVED_KEYS[name], "left_anti").unionByName(rows)
        versions[name] = store.write_snapshot(name, digests_as_text(rows))
        return digests_as_bytes(store.read_with(name, versions[name]))

    status = keep("bv_order_status", business.bv_order_status(raw["hub_order"], raw["sat_order"], orders), orders)
    metrics = {by: keep(name, business.rollup_by(rollups, by)) for by, name in business.ITEM_ROLLUPS.items()}
    rollups.unpersist()
    spent = business.bv_customer_metrics(raw["link_order_customer"], status, metrics["order_hk"], customers)
    spent = keep("bv_customer_metrics", spent, customers)
    keep("pl_order_analytics", marts.pl_order_analytics(status, metrics["order_hk"], run_ts, orders), orders)
    keep("pl_customer_analytics", marts.pl_customer_analytics(spent, raw["hub_customer"], run_ts, customers), customers)
    keep("pl_product_analytics", marts.pl_product_analytics(metrics["product_hk"], raw["hub_product"], raw["sat_product"], run_ts))
    keep("pl_seller_analytics", marts.pl_seller_analytics(metrics["seller_hk"], raw["hub_seller"], raw["sat_seller"], run_ts))
    orders.unpersist()
    customers.unpersist()
    store.commit(seq + 1, last, versions, _now())


def load_correction(
    store: TableStore, landing_dir: str, corrected: dict[str, DataFrame], extract_ts: datetime
) -> DataFrame:
    """Load a corrected copy of an extract in its place: (table_name, rows_added, rows_changed) per stored table."""
    before = {t: store.read(t) for t in STORED_TABLES}
    replace_extract(store, landing_dir, extract_ts, corrected)
    return changed_rows(before, {t: store.read(t) for t in STORED_TABLES})


def roll_back_extract(store: TableStore, landing_dir: str, extract_ts: datetime) -> DataFrame:
    """Undo an extract in all feeds: (table_name, row_count, rows_removed, rows_changed) per stored table."""
    before = {t: store.read(t) for t in STORED_TABLES}
    nothing = {t: store.spark.createDataFrame([], LANDING_SCHEMAS[t]) for t in FEEDS}
    replace_extract(store, landing_dir, extract_ts, nothing)
    keys = {name: [DERIVED_KEYS[name]] if name in DERIVED_KEYS else raw_key(name) for name in STORED_TABLES}
    found = table_differences(before, {t: store.read(t) for t in STORED_TABLES}, keys)
    return found.select("table_name", "row_count", F.col("removed").alias("rows_removed"), F.col("changed").alias("rows_changed"))


def load_seller_versions(store: TableStore, staged_sellers: DataFrame) -> DataFrame:
    """Append sellers' address versions, each compared with the newest one stored; returns the stored table."""
    rows = load_satellite(staged_sellers, RAW_SPECS["sat_seller"], store.read(SELLER_VERSIONS), compare="latest")
    store.append_raw(SELLER_VERSIONS, rows)
    return store.read(SELLER_VERSIONS)


def compact_vault(store: TableStore) -> DataFrame:
    """Compact all stored tables and compare each with itself before: (table_name, row_count, rows_lost, rows_gained)."""
    before = {t: store.read(t) for t in STORED_TABLES}
    store.compact(STORED_TABLES, _now())
    found = table_differences(before, {t: store.read(t) for t in STORED_TABLES}, ignore=())
    return found.select("table_name", "row_count", F.col("lost").alias("rows_lost"), F.col("gained").alias("rows_gained"))
