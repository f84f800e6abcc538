"""Top-k search against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultflow.llm import topk


@pytest.mark.parametrize("block", [8192, 50])
def test_equals_all_inner_products(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", block)
    monkeypatch.setattr(topk, "QUERY_BLOCK", block // 10)
    rng = np.random.default_rng(4)
    vectors = {i: (rng.normal(size=8) / 4).tolist() for i in range(400)}
    vectors |= {i: vectors[i - 300] for i in range(400, 500)}  # ties
    vectors |= {600: [0.1, 0.2], 601: [0.3, -0.5], 602: [1.0, 1.0]}
    odd = {700: None, 720: [], 740: [0.1] * 7 + [math.nan], 760: [0.1] * 7 + [math.inf], 780: [None] + [0.1] * 7}
    rows = [*vectors.items(), *odd.items(), (None, [0.5] * 8), (20, vectors[20])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("own"))
    got = {}
    for r in topk.top_k(df, F.col("vec_id") % 20 == 0, 7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    scaled = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    for q in (i for i in vectors if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(scaled[q], v, strict=True)), i) for i, v in scaled.items() if i != q and len(v) == len(scaled[q])]
        want = {k + 1: (i, -s) for k, (s, i) in enumerate(sorted(scores)[:7])}
        assert got.pop(q) == want
    assert not got
    assert topk.top_k(df.limit(0), F.col("vec_id") % 20 == 0, 7).count() == 0
