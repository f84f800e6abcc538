"""Streaming jobs over made-up arriving extracts: same rows as a batch build, restart-safe."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tests.test_golden import BASE, T1, T2, T3, d, item, order, with_rows, write_landing
from vaultflow.plans import pipeline
from vaultflow.plans.replay import LandingVault
from vaultflow.sources.landing import read_landing, ts_lit
from vaultflow.streaming import (
    open_alert_store,
    read_feed_stream,
    run_extract_monitor,
    run_order_status_stream,
    run_overdue_stream,
)
from vaultflow.streaming.feeds import item_satellite_handler


def deliver(spark, landing: str, table: str, feed: str) -> None:
    """Write each extract of ``table`` as two files, in extract order."""
    df = read_landing(spark, landing, table)
    stamps = sorted(r[0] for r in df.select("extracted_at").distinct().collect())
    for i, stamp in enumerate(stamps):
        part = df.where(F.col("extracted_at") == ts_lit(stamp))
        tmp = tempfile.mkdtemp(prefix="part-")
        part.repartition(2).write.mode("overwrite").parquet(f"{tmp}/x")
        for j, name in enumerate(sorted(f for f in os.listdir(f"{tmp}/x") if f.endswith(".parquet"))):
            target = f"{feed}/e{i:03d}-{j}.parquet"
            os.rename(f"{tmp}/x/{name}", target)
            os.utime(target, (1_600_000_000 + 10 * (2 * i + j),) * 2)


ROWS = with_rows(
    shop_orders=[
        order("o4", "c2", "delivered", 4, d(15), d(20), at=T2),
        order("o4", "c2", "delivered", 4, d(15), d(20), at=T2),
        order("o7", "c1", "created", 7, None, d(25), at=T2),
    ],
    order_items=[item("o2", 1, "p1", "s1", "90.00", "20.00", at=T2)],
)


def test_order_status_stream_equals_batch_and_survives_restart(spark):
    landing = write_landing(spark, ROWS)
    base = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{base}/feed")
    deliver(spark, landing, "shop_orders", f"{base}/feed")
    store = pipeline.open_store(spark, f"{base}/vault")
    stream = read_feed_stream(spark, f"{base}/feed", "shop_orders")
    out = run_order_status_stream(stream, store, f"{base}/ckpt")
    batch = LandingVault(spark, landing).table("bv_order_status")
    diff = pipeline.compare_tables({"s": out}, {"s": batch}).first()
    assert (diff.only_left, diff.only_right) == (0, 0)
    hub_rows = store.read("hub_order").count()
    # A restart with the same checkpoint finds nothing new and changes nothing.
    again = run_order_status_stream(
        read_feed_stream(spark, f"{base}/feed", "shop_orders"), store, f"{base}/ckpt"
    )
    assert store.read("hub_order").count() == hub_rows
    assert pipeline.compare_tables({"s": again}, {"s": batch}).first().only_left == 0


def test_item_batches_replayed_append_nothing_twice(spark):
    landing = write_landing(spark, ROWS)
    store = pipeline.open_store(spark, tempfile.mkdtemp(prefix="vault-"))
    handle = item_satellite_handler(store)
    rows = read_landing(spark, landing, "order_items")
    handle(rows, 0)
    handle(rows, 0)  # the same micro-batch delivered again after a failure
    batch = LandingVault(spark, landing)
    for t in ("sat_order_item", "link_order_item"):
        diff = pipeline.compare_tables({t: store.read(t)}, {t: batch.table(t)}).first()
        assert (diff.only_left, diff.only_right) == (0, 0)


def test_extract_monitor_counts(spark):
    rows = {**BASE, "customers": BASE["customers"] + [("c1", "u1", "01000", "city", "SP", T2), ("c4", "u4", "01000", "x", "SP", T2)]}
    landing = write_landing(spark, rows)
    base = tempfile.mkdtemp(prefix="monitor-")
    os.makedirs(f"{base}/feed")
    deliver(spark, landing, "customers", f"{base}/feed")
    stream = read_feed_stream(spark, f"{base}/feed", "customers", files_per_trigger=1)
    rep = {r.extracted_at: r for r in run_extract_monitor(spark, stream, "customers", f"{base}/state", f"{base}/ckpt").collect()}
    assert (rep[T1].rows, rep[T1].new_keys, rep[T1].repeat_rows) == (3, 3, 0)
    # c1 is sent again unchanged (a repeat); c4 is new.
    assert (rep[T2].rows, rep[T2].new_keys, rep[T2].repeat_rows) == (2, 1, 1)
    assert isinstance(rep[T2].extracted_at, datetime)


def test_extract_monitor_counts_an_extract_that_arrives_in_two_runs(spark):
    base = tempfile.mkdtemp(prefix="monitor-")
    os.makedirs(f"{base}/feed")
    rows = [(f"c{i}", None if i == 3 else f"u{i}", "01000", "city", "SP", T1) for i in (1, 2, 3)] + [(None, "u", "0", "x", "SP", T1)]
    for i, part in enumerate((rows[:1], rows[1:])):
        deliver(spark, write_landing(spark, {"customers": part}), "customers", f"{base}/feed")
        for name in [x for x in os.listdir(f"{base}/feed") if x.startswith("e")]:
            os.rename(f"{base}/feed/{name}", f"{base}/feed/run{i}-{name}")
        stream = read_feed_stream(spark, f"{base}/feed", "customers")
        report = run_extract_monitor(spark, stream, "customers", f"{base}/state", f"{base}/ckpt").collect()
    assert [(r.rows, r.new_keys, r.repeat_rows) for r in report] == [(4, 3, 0)]


def test_overdue_orders_are_found_without_new_rows_and_once(spark):
    t0, t4 = datetime(2018, 1, 8, 3), datetime(2018, 5, 1, 3)
    new = lambda oid, status, due, at: order(oid, "c1", status, 1, d(9) if status == "delivered" else None, due, at=at)
    feb, march = datetime(2018, 2, 10), datetime(2018, 3, 10)
    first = [
        new("late", "shipped", d(20), t0),  # becomes overdue at T1, which has no row for it
        new("back", "shipped", d(5), t0),  # overdue at once, then delivered, then under way again
        new("back", "delivered", d(5), T1),
        new("moved", "shipped", d(20), t0),  # overdue until its estimate moves
        new("moved", "shipped", march, T2),
        new("fine", "shipped", feb, t0),
        new("fine", "delivered", feb, T1),
        new("never", "created", None, t0),
        new("edge", "shipped", T2, t0),  # due exactly at an extract, so overdue only at the next
    ]
    second = [new("back", "approved", d(5), T3), new("late", "canceled", d(20), t4)]
    base = tempfile.mkdtemp(prefix="overdue-")
    os.makedirs(f"{base}/feed")
    expected = {
        "late": (T1, d(20), None),
        "back": (t0, d(5), T1),
        "moved": (T1, d(20), T2),
    }
    later = {"late": (T1, d(20), t4), "edge": (T3, T2, None)}
    for run, (rows, alerts) in enumerate(((first, expected), (second, expected | later))):
        deliver(spark, write_landing(spark, {"shop_orders": rows}), "shop_orders", f"{base}/feed")
        for name in [x for x in os.listdir(f"{base}/feed") if x.startswith("e")]:
            os.rename(f"{base}/feed/{name}", f"{base}/feed/run{run}-{name}")
        stream = read_feed_stream(spark, f"{base}/feed", "shop_orders")
        # A new store each time, as after a restart.
        got = run_overdue_stream(stream, open_alert_store(spark, f"{base}/vault"), f"{base}/ckpt").collect()
        assert {r.order_id: (r.first_overdue_at, r.estimated_delivery, r.resolved_at) for r in got} == alerts
        assert len(got) == len(alerts)
