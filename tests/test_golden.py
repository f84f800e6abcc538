"""Hand-worked cases on small made-up feeds (all ids, names and amounts are invented).

The first load has six orders over three customers, three products and two
sellers; the expected marts were worked out by hand.  Later cases change one
thing each in a later extract.
"""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultflow.operators.analytics import latest_customer_attributes
from vaultflow.plans import DERIVED_TABLES, pipeline
from vaultflow.plans.jobs import sat_seller_latest_compare
from vaultflow.plans.replay import LandingVault
from vaultflow.sources.schemas import LANDING_SCHEMAS, LANDING_TABLES

T1, T2, T3 = datetime(2018, 2, 1, 3), datetime(2018, 3, 1, 3), datetime(2018, 4, 1, 3)


def d(day: int, hour: int = 0) -> datetime:
    return datetime(2018, 1, day, hour)


def m(x: str) -> Decimal:
    return Decimal(x)


def order(oid, cid, status, bought, delivered, estimated, at=T1):
    return (oid, cid, status, d(bought), d(bought, 1), None, delivered, estimated, at)


def item(oid, n, pid, sid, price, freight, at=T1):
    return (oid, n, pid, sid, d(5), None if price is None else m(price), None if freight is None else m(freight), at)


BASE = {
    "shop_orders": [
        order("o1", "c1", "delivered", 1, d(10), d(10)),
        order("o2", "c1", "delivered", 2, d(10, 9), d(10)),
        order("o3", "c2", "canceled", 3, None, d(20)),
        order("o4", "c2", "shipped", 4, None, d(20)),
        order("o5", "c3", "delivered", 5, None, d(20)),
        order("o6", "c3", "delivered", 6, d(12), None),
    ],
    "order_items": [
        item("o1", 1, "p1", "s1", "100.00", "10.00"),
        item("o1", 2, "p2", "s2", "50.00", "40.00"),
        item("o2", 1, "p1", "s1", "80.00", "20.00"),
        item("o3", 1, "p2", "s1", "30.00", "0.00"),
    ],
    "customers": [(f"c{i}", f"u{i}", "01000", "city", "SP", T1) for i in (1, 2, 3)],
    "products": [(f"p{i}", "cat", 10, 100, 1, 500, 10, 10, 10, T1) for i in (1, 2, 3)],
    "sellers": [(f"s{i}", "02000", "city", "SP", T1) for i in (1, 2)],
}


def write_landing(spark, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    for t in LANDING_TABLES:
        spark.createDataFrame(tables.get(t, []), LANDING_SCHEMAS[t]).coalesce(1).write.parquet(
            f"{folder}/{t}.parquet"
        )
    return folder


def with_rows(**extra) -> dict[str, list[tuple]]:
    out = {k: list(v) for k, v in BASE.items()}
    for k, rows in extra.items():
        out[k] = out.get(k, []) + rows
    return out


def rows_by(df, key, cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


MEASURES = ["total_product_value", "total_freight_value", "total_order_value"]


def test_first_load_marts(spark):
    v = LandingVault(spark, write_landing(spark, BASE))
    orders = rows_by(
        v.table("pl_order_analytics"),
        "order_id",
        ["item_count", *MEASURES, "freight_percentage", "business_order_status", "delivery_performance"],
    )
    assert orders["o1"] == (2, m("150.00"), m("50.00"), m("200.00"), 0.25, "COMPLETED", "ON_TIME")
    assert orders["o2"] == (1, m("80.00"), m("20.00"), m("100.00"), 0.2, "COMPLETED", "LATE")
    assert orders["o3"] == (1, m("30.00"), m("0.00"), m("30.00"), 0.0, "CANCELLED", "NOT_DELIVERED")
    assert orders["o4"][0] == 0 and orders["o4"][5:] == ("IN_PROGRESS", "NOT_DELIVERED")
    assert orders["o5"][5:] == ("OTHER", "NOT_DELIVERED")
    assert orders["o6"][5:] == ("COMPLETED", "NOT_DELIVERED")

    customers = rows_by(
        v.table("pl_customer_analytics"),
        "customer_id",
        ["total_orders", "total_product_spend", "total_freight_spend", "total_spend", "average_order_value", "last_order_date"],
    )
    assert customers == {
        "c1": (2, m("230.00"), m("70.00"), m("300.00"), 150.0, d(2)),
        "c2": (1, m("30.00"), m("0.00"), m("30.00"), 30.0, d(3)),
    }
    products = rows_by(
        v.table("pl_product_analytics"),
        "product_id",
        ["total_items_sold", "total_product_revenue", "total_freight_value", "total_revenue", "average_item_price"],
    )
    assert products == {
        "p1": (2, m("180.00"), m("30.00"), m("210.00"), 90.0),
        "p2": (2, m("80.00"), m("40.00"), m("120.00"), 40.0),
    }
    sellers = rows_by(
        v.table("pl_seller_analytics"),
        "seller_id",
        ["total_items_sold", "total_product_revenue", "total_freight_value", "total_revenue", "average_item_price"],
    )
    assert sellers == {
        "s1": (3, m("210.00"), m("30.00"), m("240.00"), 70.0),
        "s2": (1, m("50.00"), m("40.00"), m("90.00"), 50.0),
    }


def test_hash_vectors(spark):
    v = LandingVault(spark, write_landing(spark, BASE))
    assert rows_by(v.table("hub_order"), "order_id", ["order_hk"])["o1"] == (
        "2352da7280f1decc3acf1ba84eb945c9fc2b7b541094e1d0992dbffd1b6664cc",
    )
    link = v.table("link_order_customer").collect()
    assert "40c672f0d365796e9fd776990a282a462b8d7e83fe3ace43c0522c5bdeae9d71" in {
        r.order_customer_hk for r in link
    }
    items = v.table("link_order_item").collect()
    assert "e840dbd1ee18eda183d949cfa585f0f0d54c33c311aa52abf7f73e3c21b05c98" in {r.order_item_hk for r in items}
    sat = v.table("sat_order_item").collect()
    # (o1, 1) has shipping limit 2018-01-05 00:00, price 100.00, freight 10.00.
    assert "0f371b022c9144670cf13746a2f9cce684947a745bcd2076d2892dad3be33b0c" in {r.hashdiff for r in sat}


def test_duplicate_and_padded_and_null_keys(spark):
    rows = with_rows(
        order_items=[item("o2", 1, "p1", "s1", "80.00", "20.00"), item("o9", None, "p1", "s1", "5.00", "1.00")],
        shop_orders=[order(" o1", "c1", "delivered", 1, d(10), d(10))],
    )
    v = LandingVault(spark, write_landing(spark, rows))
    assert v.table("hub_order").where("order_id = 'o1'").count() == 1
    assert v.table("link_order_customer").count() == 6
    o2 = rows_by(v.table("pl_order_analytics"), "order_id", ["item_count", "total_product_value"])["o2"]
    assert o2 == (1, m("80.00"))
    assert v.table("link_order_item").where(F.col("order_item_id").isNull()).count() == 0


def test_repricing_and_status_change_use_current_versions(spark):
    rows = with_rows(
        order_items=[item("o2", 1, "p1", "s1", "90.00", "20.00", at=T2)],
        shop_orders=[order("o4", "c2", "delivered", 4, d(15), d(20), at=T2)],
    )
    v = LandingVault(spark, write_landing(spark, rows))
    orders = rows_by(v.table("pl_order_analytics"), "order_id", ["total_product_value", "business_order_status", "delivery_performance"])
    assert orders["o2"][0] == m("90.00")
    assert orders["o4"][1:] == ("COMPLETED", "ON_TIME")
    assert v.table("bv_order_status").where("order_id = 'o4'").count() == 1


def test_null_freight_is_left_out_of_row_total(spark):
    rows = {**BASE, "order_items": [item("o1", 1, "p1", "s1", "100.00", "10.00"), item("o1", 2, "p2", "s2", "50.00", None)]}
    v = LandingVault(spark, write_landing(spark, rows))
    o1 = rows_by(v.table("pl_order_analytics"), "order_id", MEASURES)["o1"]
    assert o1 == (m("150.00"), m("10.00"), m("110.00"))


def test_order_moving_customer_counts_for_both(spark):
    rows = with_rows(shop_orders=[order("o1", "c2", "delivered", 1, d(10), d(10), at=T2)])
    v = LandingVault(spark, write_landing(spark, rows))
    customers = rows_by(v.table("pl_customer_analytics"), "customer_id", ["total_orders"])
    assert customers["c1"] == (2,) and customers["c2"] == (2,)


def test_seller_returning_address(spark):
    rows = with_rows(
        sellers=[("s1", "02000", "other", "SP", T2), ("s1", "02000", "city", "SP", T3)],
    )
    folder = write_landing(spark, rows)
    v = LandingVault(spark, folder)
    s1_key = v.table("hub_seller").where("seller_id = 's1'").select("seller_hk")
    sat = v.table("sat_seller").join(s1_key, "seller_hk")
    assert sat.count() == 2
    s1 = rows_by(v.table("pl_seller_analytics"), "seller_id", ["seller_city"])["s1"]
    assert s1 == ("other",)
    latest = sat_seller_latest_compare(spark, folder).join(s1_key, "seller_hk")
    assert latest.count() == 3
    newest = latest.orderBy(F.col("load_date").desc()).first()
    assert newest.seller_city == "city"


def test_null_and_empty_city_are_one_version(spark):
    rows = with_rows(customers=[("c1", "u1", "01000", None, "SP", T2), ("c1", "u1", "01000", "", "SP", T3)])
    rows["customers"] = [r for r in rows["customers"] if r[0] != "c1" or r[5] != T1]
    v = LandingVault(spark, write_landing(spark, rows))
    cust = latest_customer_attributes(v.table("hub_customer"), v.table("sat_customer"))
    assert rows_by(cust, "customer_id", ["versions"])["c1"] == (1,)


def test_stored_runs_replay_restart_and_reject(spark):
    rows = with_rows(
        order_items=[item("o4", 1, "p1", "s1", "20.00", "5.00", at=T2)],
        products=[("p2", "new", 10, 100, 1, 500, 10, 10, 10, T3)],
    )
    folder = write_landing(spark, rows)
    store = pipeline.open_store(spark, tempfile.mkdtemp(prefix="vault-"))
    pipeline.load_landing(store, folder, batches_per_commit=1)
    assert store.committed_batches() == [T1, T2, T3]
    store.refresh()
    p = rows_by(store.read("pl_product_analytics").join(store.read("hub_product"), "product_hk"), "product_id",
                ["total_items_sold", "total_product_revenue", "product_category_name"])
    assert p["p1"] == (3, m("200.00"), "cat")
    assert p["p2"][2] == "new"

    # The same rows again, later: nothing in the raw vault changes.
    before = {t: store.read(t).count() for t in pipeline.RAW_TABLES}
    pipeline.replay_all(store, folder, datetime(2018, 5, 1))
    assert {t: store.read(t).count() for t in pipeline.RAW_TABLES} == before
    store.refresh()
    assert rows_by(store.read("pl_product_analytics").join(store.read("hub_product"), "product_hk"),
                   "product_id", ["total_items_sold"])["p1"] == (3,)

    # A load time older than a target's high-water mark is rejected.
    run = pipeline.VaultRun(store)
    staged = pipeline._stage_extracts(spark, folder, T1, T2, "LANDING")
    with pytest.raises(ValueError):
        run.load(staged, T2, T2)

    # The lazy definition and the stored tables agree.
    lazy = LandingVault(spark, folder)
    diff = pipeline.compare_tables(
        {t: store.read(t) for t in DERIVED_TABLES}, {t: lazy.table(t) for t in DERIVED_TABLES}
    ).collect()
    assert all(r.only_left == 0 and r.only_right == 0 for r in diff)


def test_restart_after_partial_batch(spark):
    folder = write_landing(spark, with_rows(order_items=[item("o4", 1, "p1", "s1", "20.00", "5.00", at=T2)]))
    store = pipeline.open_store(spark, tempfile.mkdtemp(prefix="vault-"))
    pipeline.load_landing(store, folder, until=T1)
    # A run that appended T2's raw rows and then stopped before committing.
    staged = pipeline._stage_extracts(spark, folder, T1, T2, "LANDING")
    for name in pipeline.RAW_TABLES:
        source = pipeline.RAW_SPECS[name].source
        store.append_raw(name, pipeline.load_raw_table(name, staged[source], store.read(name)))
    raw_after_crash = {t: store.read(t).count() for t in pipeline.RAW_TABLES}
    pipeline.load_landing(store, folder)
    assert {t: store.read(t).count() for t in pipeline.RAW_TABLES} == raw_after_crash
    store.refresh()
    o4 = rows_by(store.read("pl_order_analytics"), "order_id", ["item_count"])["o4"]
    assert o4 == (1,)
