"""Ranking, baskets and approximate sketches against exact brute-force answers."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from vaultflow.operators import analytics
from vaultflow.operators.ranking import global_rank, tile_of_rank
from vaultflow.plans import jobs
from vaultflow.plans.replay import LandingVault


def test_global_rank_and_tiles_match_brute_force(spark):
    rng = random.Random(5)
    # Made-up values: one value held by a third of the rows, the rest spread out.
    rows = [(f"id{i:05d}", 7 if i % 3 == 0 else rng.randint(0, 50)) for i in range(997)]
    df = spark.createDataFrame(rows, "uid string, v int")
    ranked = global_rank(df, [F.col("v").desc(), F.col("uid").asc()], "r", partitions=6)
    total = len(rows)
    got = {r.uid: (r.r, r.t) for r in ranked.withColumn("t", tile_of_rank(F.col("r"), total, 5)).collect()}
    expected = sorted(rows, key=lambda x: (-x[1], x[0]))
    q, rem = divmod(total, 5)
    sizes = [q + 1] * rem + [q] * (5 - rem)
    tiles = [t + 1 for t, size in enumerate(sizes) for _ in range(size)]
    assert {uid: (i + 1, tiles[i]) for i, (uid, _) in enumerate(expected)} == got


def test_product_pairs_with_large_baskets_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    # Made-up baskets: many small orders, two large ones sharing products.
    for o in range(300):
        for p in rng.sample(range(40), rng.randint(1, 4)):
            rows.append((f"o{o}", f"p{p:02d}"))
    for big in ("big1", "big2"):
        for p in range(0, 40, 2):
            rows.append((big, f"p{p:02d}"))
    rows.append(("big1", "p99"))
    rows.append(("big2", "p99"))
    link = spark.createDataFrame(rows, "order_hk string, product_hk string")
    got = analytics.product_pairs_bought_together(link).toPandas()
    pdf = pd.DataFrame(rows, columns=["o", "p"]).drop_duplicates()
    pairs = pdf.merge(pdf, on="o").query("p_x < p_y").groupby(["p_x", "p_y"]).size()
    pairs = pairs[pairs >= 2]
    n = pdf.groupby("p").size()
    assert len(got) == len(pairs)
    for r in got.itertuples():
        assert pairs[(r.product_a, r.product_b)] == r.orders
        assert r.orders_a == n[r.product_a] and r.orders_b == n[r.product_b]
        assert math.isclose(r.confidence_a_to_b, r.orders / r.orders_a)


def test_heavy_hitters_guarantees(spark, sf01):
    link = LandingVault(spark, sf01).table("link_order_item")
    exact = {r.seller_hk: r.n for r in link.groupBy("seller_hk").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.seller_hk: r.estimated_items for r in jobs.approx_seller_heavy_hitters(spark, sf01).collect()}
    for seller, n in exact.items():
        if n >= 0.01 * total:
            assert seller in got
        if n < 0.009 * total:
            assert seller not in got
    for seller, est in got.items():
        assert abs(est - exact[seller]) <= 0.001 * total


def test_heavy_hitters_among_more_sellers_than_the_sketch_tracks(spark):
    # Made-up items: four sellers with 4, 5, 6 and 7 percent of them, and 40,000 small ones.
    size = {"a": 8_000, "b": 10_000, "c": 12_000, "d": 14_000}
    small = spark.range(156_000).select(F.concat(F.lit("s"), F.col("id") % 40_000).alias("seller_hk"))
    for seller, n in size.items():
        small = small.union(spark.range(n).select(F.lit(seller).alias("seller_hk")))
    found = analytics.approx_seller_heavy_hitters(small.repartition(7), share=0.05).collect()
    assert {r.seller_hk for r in found} == {"b", "c", "d"}
    for r in found:
        assert abs(r.estimated_items - size[r.seller_hk]) <= 0.005 * 200_000


def test_distinct_persons_and_quantiles_within_bounds(spark, sf01):
    v = LandingVault(spark, sf01)
    latest = analytics.latest_customer_attributes(v.table("hub_customer"), v.table("sat_customer"))
    exact = (
        latest.groupBy(analytics.customer_state().alias("s"))
        .agg(F.count_distinct("customer_unique_id").alias("p"), F.count(F.lit(1)).alias("c"))
        .collect()
    )
    est = {r.customer_state: r for r in jobs.approx_distinct_persons_by_state(spark, sf01).collect()}
    for r in exact:
        e = est[r.s]
        assert e.customers == r.c
        allowed = 0.03 * r.p if r.p >= 1000 else max(0.05 * r.p, 5)
        assert abs(e.persons_estimate - r.p) <= allowed

    pairs = analytics._delivered_pairs(
        v.table("pl_order_analytics"), v.table("link_order_customer"), latest
    ).toPandas()
    quant = {r.customer_state: r for r in jobs.approx_delivery_days_quantiles(spark, sf01).collect()}
    for state, grp in pairs.groupby("customer_state"):
        values = sorted(grp.delivery_days)
        n = len(values)
        q = quant[state]
        assert q.delivered_orders == n
        for p, v_ in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            assert v_ in values
            below = sum(1 for x in values if x <= v_)
            assert abs(below - math.ceil(p * n)) <= 0.01 * n + 1
