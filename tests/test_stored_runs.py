"""Stored runs that stop, repeat a load time or correct earlier rows, on made-up landing tables."""

from __future__ import annotations

import tempfile
import time
from datetime import datetime

import pytest

from tests.test_golden import BASE, T1, T2, T3, d, item, order, rows_by, with_rows, write_landing
from vaultflow.operators.staging import stage
from vaultflow.plans import pipeline
from vaultflow.plans.replay import LandingVault
from vaultflow.sources.landing import read_landing


def new_store(spark):
    return pipeline.open_store(spark, tempfile.mkdtemp(prefix="vault-"))


def assert_equals_rebuild(spark, store, folder):
    store.refresh()
    lazy = LandingVault(spark, folder)
    names = pipeline.STORED_TABLES
    diff = pipeline.compare_tables({t: store.read(t) for t in names}, {t: lazy.table(t) for t in names}).collect()
    assert {r.table_name: (r.only_left, r.only_right) for r in diff} == {t: (0, 0) for t in names}


def test_a_full_refresh_that_stopped_after_one_table_can_be_restarted(spark):
    folder = write_landing(spark, with_rows(sellers=[("s9", "02000", "city", "SP", T3)]))
    store = new_store(spark)
    staged = stage(read_landing(spark, folder, "sellers"), "sellers")
    store.append_raw("hub_seller", pipeline.load_raw_table("hub_seller", staged))
    pipeline.full_refresh(store, folder)
    assert_equals_rebuild(spark, store, folder)
    assert all(store.layers(t) for t in pipeline.LOOKUP_TABLES)


def test_a_second_load_at_the_same_load_time_reaches_the_marts(spark):
    late = item("o4", 1, "p1", "s1", "20.00", "5.00")
    store = new_store(spark)
    pipeline.load_landing(store, write_landing(spark, BASE))
    folder = write_landing(spark, with_rows(order_items=[late]))
    pipeline.VaultRun(store).load(pipeline._stage_extracts(spark, folder, None, T1, "LANDING"), T1, T1)
    assert_equals_rebuild(spark, store, folder)


def test_a_correction_replaces_the_rows_of_its_extract(spark):
    """A corrected seller counts once, an order sent by mistake goes, and later extracts stay the newest."""
    sent = {
        "shop_orders": [order("o7", "c1", "shipped", 7, None, d(20), at=T2), order("o4", "c2", "delivered", 4, d(15), d(20), at=T2)],
        "order_items": [item("o7", 1, "p1", "s1", "9.00", "1.00", at=T2), item("o4", 1, "p2", "s1", "20.00", "5.00", at=T2), item("o1", 1, "p1", "s1", "99.00", "9.00", at=T3)],
    }
    fixed = {
        "shop_orders": [order("o4", "c2", "shipped", 4, None, d(20), at=T2)],
        "order_items": [item("o4", 1, "p2", "s2", "21.00", "5.00", at=T2), item("o1", 1, "p1", "s1", "97.00", "7.00", at=T2)],
    }
    folder = write_landing(spark, with_rows(**sent))
    store = new_store(spark)
    pipeline.full_refresh(store, folder)
    copies = write_landing(spark, fixed)
    corrected = {t: read_landing(spark, copies, t) for t in fixed}
    changes = {r.table_name: r for r in pipeline.load_correction(store, folder, corrected, T2).collect()}
    assert (changes["hub_order"].rows_added, changes["pl_order_analytics"].rows_changed) == (0, 1)
    orders = rows_by(store.read("pl_order_analytics"), "order_id", ["order_status", "item_count"])
    assert "o7" not in orders and orders["o4"] == ("shipped", 1)
    late = {t: [x for x in rows if x[-1] == T3] for t, rows in sent.items()}
    truth = write_landing(spark, with_rows(**{t: late[t] + fixed[t] for t in sent}))
    assert_equals_rebuild(spark, store, truth)


def test_an_extract_can_be_rolled_back_and_stays_away(spark):
    bad = with_rows(
        shop_orders=[order("o7", "c1", "shipped", 7, None, d(20), at=T2), order("o4", "c2", "delivered", 4, d(15), d(20), at=T2)],
        order_items=[item("o4", 1, "p1", "s1", "20.00", "5.00", at=T2), item("o4", 1, "p1", "s1", "20.00", "5.00", at=T3)],
    )
    folder = write_landing(spark, bad)
    store = new_store(spark)
    pipeline.full_refresh(store, folder)
    report = {r.table_name: tuple(r)[1:] for r in pipeline.roll_back_extract(store, folder, T2).collect()}
    assert report["hub_order"] == (6, 1, 0) and report["sat_order"] == (6, 2, 0)
    assert report["sat_order_item"] == (5, 0, 1)  # a later extract sent the item again
    good = {t: [x for x in rows if x[-1] != T2] for t, rows in bad.items()}
    pipeline.load_landing(store, folder)
    assert_equals_rebuild(spark, store, write_landing(spark, good))


def test_changed_rows_sees_a_changed_raw_row(spark):
    hub = spark.createDataFrame([("k1", "o1", T1, "A"), ("k2", "o2", T1, "A")], "order_hk string, order_id string, load_date timestamp_ntz, record_source string")
    changed = hub.replace("o2", "other", "order_id")
    row = pipeline.changed_rows({"hub_order": hub}, {"hub_order": changed}).first()
    assert (row.rows_added, row.rows_changed) == (1, 1)


def test_stored_digests_take_half_of_their_text(spark):
    """Made-up keys: 64 hex digits hold 32 bytes, and a stored table has little else."""
    store = new_store(spark)
    rows = spark.range(20_000, numPartitions=1).selectExpr("sha2(string(id), 256) order_hk", "string(id) order_id", "timestamp_ntz'2018-01-01' load_date", "'A' record_source")
    store.append_raw("hub_order", rows)
    assert store._size(store.raw_path("hub_order")) < 20_000 * 45


def test_differences_count_repeated_missing_and_changed_rows(spark):
    shape = "k string, v int"
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3), ("d", 4)], shape)
    new = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 4), ("d", 4)], shape)
    row = pipeline.table_differences({"t": old, "same": old}, {"t": new, "same": old}, {"t": ["k"], "same": ["k"]}).collect()
    assert {tuple(r) for r in row} == {("t", 5, 2, 2, 0, 1), ("same", 5, 0, 0, 0, 0)}
    diff = pipeline.compare_tables({"t": old}, {"t": new}).first()
    assert (diff.only_left, diff.only_right) == (2, 2)


def test_a_correction_moves_only_what_it_touches(spark):
    """Rows of untouched orders stay as stored, and the comparison moves rows of differing load dates only."""
    folder = write_landing(spark, with_rows(shop_orders=[order("o4", "c2", "delivered", 4, d(15), d(20), at=T2)]))
    store = new_store(spark)
    pipeline.full_refresh(store, folder)
    stamp = lambda: {r.order_id: r.pl_load_date for r in store.read("pl_order_analytics").collect()}
    before = stamp()
    time.sleep(1.1)  # load times are whole seconds
    fixed = read_landing(spark, write_landing(spark, {"shop_orders": [order("o4", "c2", "shipped", 4, None, d(20), at=T2)]}), "shop_orders")
    report = {r.table_name: tuple(r)[1:] for r in pipeline.load_correction(store, folder, {"shop_orders": fixed}, T2).collect()}
    assert report["pl_order_analytics"] == (1, 1) and report["hub_order"] == (0, 0)
    assert {k for k, at in stamp().items() if before[k] != at} == {"o4"}


def test_seller_versions_compare_with_stored_rows(spark):
    address = lambda city, at: ("s1", "02000", city, "SP", at)
    store = new_store(spark)
    for city, at in (("A", T1), ("B", T2), ("B", T3), ("A", datetime(2018, 5, 1))):
        rows = read_landing(spark, write_landing(spark, {"sellers": [address(city, at)]}), "sellers")
        stored = pipeline.load_seller_versions(store, stage(rows, "sellers"))
    assert [r.seller_city for r in stored.orderBy("load_date").collect()] == ["A", "B", "A"]


def test_an_upsert_writes_only_touched_keys_and_compaction_changes_no_row(spark):
    store = new_store(spark)
    pipeline.load_landing(store, write_landing(spark, BASE))
    rows = with_rows(shop_orders=[order("o4", "c2", "delivered", 4, d(15), d(20), at=T2)])
    folder = write_landing(spark, rows)
    pipeline.load_landing(store, folder)
    report = pipeline.compact_vault(store).collect()
    assert {(r.rows_lost, r.rows_gained) for r in report} == {(0, 0)} and len(report) == len(pipeline.STORED_TABLES)
    assert len(store.layers("pl_order_analytics")) == 1
    done = store.last_seq()
    store.compact(pipeline.STORED_TABLES, T3)
    assert store.last_seq() == done
    later = write_landing(spark, with_rows(shop_orders=[*rows["shop_orders"][len(BASE["shop_orders"]):], order("o4", "c2", "delivered", 4, d(16), d(20), at=T3)]))
    pipeline.load_landing(store, later)
    _, delta = store.layers("pl_order_analytics")
    written = spark.read.parquet(store.derived_path("pl_order_analytics", delta))
    assert [r.order_id for r in written.collect()] == ["o4"]
    assert_equals_rebuild(spark, store, later)


def test_rollups_follow_repricings_and_lost_values(spark):
    """Item totals kept by difference equal a rebuild, also where a group loses its only price."""
    extracts = [
        item("o4", 1, "p2", "s1", "20.00", "5.00", at=T2),
        item("o1", 1, "p1", "s1", "11.00", None, at=T2),
        item("o4", 1, "p2", "s1", None, "5.00", at=T3),
        item("o5", 1, "p1", "s2", "7.00", "1.00", at=T3),
    ]
    folder = write_landing(spark, with_rows(order_items=extracts))
    store = new_store(spark)
    pipeline.load_landing(store, folder)
    assert_equals_rebuild(spark, store, folder)


def test_a_rollback_copies_rows_that_earlier_extracts_brought(spark):
    """They aren't derived again, so they stay also where the landing zone no longer holds their extract."""
    again = [order("o1", "c1", "delivered", 1, d(5), d(10), at=T2), order("o7", "c1", "shipped", 7, None, d(20), at=T2)]
    store = new_store(spark)
    pipeline.full_refresh(store, write_landing(spark, with_rows(shop_orders=again)))
    hubs = lambda: {r.order_id for r in store.read("hub_order").collect()}
    before = hubs()
    left = write_landing(spark, {"shop_orders": again})
    nothing = read_landing(spark, left, "shop_orders").limit(0)
    pipeline.replace_extract(store, left, T2, {"shop_orders": nothing})
    assert hubs() == before - {"o7"} and "o1" in before
