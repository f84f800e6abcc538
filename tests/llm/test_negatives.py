"""Hard negatives against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultflow.llm import negatives


def expected(vectors, anchors, n_positives, n_negatives):
    """All rows by comparing every anchor with every vector; ``vectors`` maps ids to (label, float32 components)."""
    scaled = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, (_, v) in vectors.items()}
    rows = set()
    for a in anchors:
        others = [(-sum(x * y for x, y in zip(scaled[a], v, strict=True)), i) for i, v in scaled.items() if i != a and len(v) == len(scaled[a])]
        same = sorted(x for x in others if vectors[x[1]][0] == vectors[a][0])
        other = sorted(x for x in others if vectors[x[1]][0] != vectors[a][0])
        for p, positive in same[:n_positives]:
            hard = [x for x in other if 30 * -p <= 100 * -x[0] <= 90 * -p][:n_negatives]
            rows |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(hard)}
    return rows


@pytest.mark.parametrize("block", [8192, 60])
def test_equals_all_inner_products(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "VECTOR_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block // 10)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 20)) / 5
    vectors = {i: (i % 4, (centres[i % 3] + rng.normal(size=20) / 9).tolist()) for i in range(400)}
    vectors |= {i: (i % 3, vectors[i - 350][1]) for i in range(400, 450)}  # ties
    vectors |= {500: (1, [0.1, 0.2]), 501: (1, [0.3, 0.5]), 502: (2, [0.2, 0.1]), 510: (9, [0.5] * 20), 520: (7, [-0.5, 0.1, 0.3])}
    odd = [(600, None, [0.1] * 20), (610, 1, None), (620, 1, []), (630, 1, [0.1] * 19 + [math.nan]), (640, 2, [None] + [0.1] * 19)]
    odd += [(None, 1, [0.5] * 20), (10, *vectors[10]), (650, 1, [math.inf] * 20)]
    rows = [*[(i, label, v) for i, (label, v) in vectors.items()], *odd]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("own"))
    got = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, 5, 10)
    want = expected(vectors, [i for i in vectors if i % 10 == 0], 5, 10)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 500
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
