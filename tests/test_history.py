"""As-of facts and link periods on made-up landing tables with results worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import datetime

from tests.test_golden import T1, T2, T3, item, order, with_rows, write_landing
from vaultflow.plans import jobs
from vaultflow.plans.replay import LandingVault
from vaultflow.sources.schemas import LANDING_SCHEMAS


def test_sales_keep_the_attributes_of_their_time(spark):
    folder = write_landing(
        spark,
        with_rows(
            order_items=[item("o4", 1, "p9", "s1", "20.00", "5.00", at=T2), item("o4", 1, "p9", "s1", "21.00", "5.00", at=T3)],
            sellers=[("s1", "02000", "city", "RJ ", T2), ("s1", "02000", "city", "BA", T3)],
            products=[("p9", " ", 1, 1, 1, 1, 1, 1, 1, T3), ("p1", "new", 10, 100, 1, 500, 10, 10, 10, T3)],
        ),
    )
    facts = jobs.sales_fact_as_sold(spark, folder, root=tempfile.mkdtemp(prefix="sales-"))
    v = LandingVault(spark, folder)
    named = facts.join(v.table("hub_order"), "order_hk").join(v.table("hub_seller"), "seller_hk")
    got = {(r.order_id, str(r.price)): (r.seller_state, r.product_category_name, r.customer_state, r.purchase_date.day) for r in named.collect()}
    assert got == {
        ("o1", "100.00"): ("SP", "cat", "SP", 1),
        ("o1", "50.00"): ("SP", "cat", "SP", 1),
        ("o2", "80.00"): ("SP", "cat", "SP", 2),
        ("o3", "30.00"): ("SP", "cat", "SP", 3),
        ("o4", "21.00"): ("RJ", None, "SP", 4),  # the product's first version came later and has no category
    }


def test_link_periods_end_return_and_withdraw(spark):
    moved = [item("o9", 1, "p1", s, "1.00", "1.00", at=at) for s, at in (("s1", T1), ("s2", T2), ("s1", T3), ("s1", datetime(2018, 5, 1)))]
    folder = write_landing(spark, {"order_items": [*moved, item("o8", 1, "p1", "s1", "1.00", "1.00", at=T2)], "shop_orders": [order("o1", "c1", "x", 1, None, None)]})
    # The corrected copy of T2 leaves out o8 and names another seller for o9.
    copies = {"order_items": [item("o9", 1, "p1", "s3", "1.00", "1.00", at=T2)], "shop_orders": []}
    for table, rows in copies.items():
        spark.createDataFrame(rows, LANDING_SCHEMAS[table]).drop("extracted_at").write.parquet(f"{folder}/{table}_corrected.parquet")
    found = jobs.link_end_dates(spark, folder, extract=str(T2), root=tempfile.mkdtemp(prefix="links-")).collect()
    items = sorted((r.valid_from, r.valid_to or datetime.max) for r in found if r.link == "order_item")
    assert items == [(T1, T2), (T2, T2), (T2, T2), (T2, T3), (T3, datetime.max)]
    assert [(r.valid_from, r.valid_to) for r in found if r.link == "order_customer"] == [(T1, None)]
    returned = [r.link_hk for r in found if r.link == "order_item" and r.valid_from in (T1, T3)]
    assert len(returned) == 2 and len(set(returned)) == 1


def test_order_mart_changes_lead_from_each_mart_to_the_next(spark):
    folder = write_landing(
        spark,
        with_rows(
            shop_orders=[
                order("o1", "c1", "delivered", 1, datetime(2018, 1, 10), datetime(2018, 1, 10), at=T2),  # sent again, no change
                order("o4", "c2", "delivered", 4, datetime(2018, 1, 9), datetime(2018, 1, 20), at=T2),
                order("o4", "c2", "canceled", 4, None, datetime(2018, 1, 20), at=T2),
                order("o9", "c2", "created", 4, None, None, at=T3),
            ],
            order_items=[
                item("o2", 1, "p1", "s1", "90.00", None, at=T2),  # a new price, and no freight
                item("o2", 2, "p1", "s1", "5.00", "1.00", at=T3),
                item("o9", 1, "p1", "s1", "7.00", "1.00", at=T2),  # before its order
                item("o3", 1, "p2", "s1", "30.00", "0.00", at=T3),
            ],
        ),
    )
    changes = jobs.order_mart_changes(spark, folder, root=tempfile.mkdtemp(prefix="changes-")).collect()
    columns = [c for c in changes[0].__fields__ if c not in ("changed_at", "change")]
    mart = {}
    for at in (T1, T2, T3):
        now = [r for r in changes if r.changed_at == at]
        assert all((r.change == "update") == (r.order_id in mart) for r in now)
        new = {r.order_id: tuple(r[c] for c in columns) for r in now}
        assert not any(mart.get(k) == row for k, row in new.items()) and len(new) == len(now)
        mart |= new
        assert mart == {r.order_id: tuple(r[c] for c in columns) for r in jobs.order_mart_as_of(spark, folder, str(at)).collect()}
    assert sorted((r.order_id, r.changed_at) for r in changes if r.changed_at > T1) == [("o2", T2), ("o2", T3), ("o4", T2), ("o9", T3)]


def test_spans_of_versions_need_one_shuffle(spark):
    from vaultflow.operators.history import valid_versions

    rows = spark.range(9).selectExpr("id % 3 AS k", "timestamp_ntz'2018-01-01' AS load_date", "id AS tie")
    plan = valid_versions(rows, "k", "tie")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
